"""Typed raw load: landed rows become the seven typed raw tables.

Landed columns are matched to the declared raw schema by name, ignoring case
and order; extra columns are dropped and missing ones are NULL. Values are
converted with ``try_cast`` (sales with the point-of-sale text rules); a row
with a non-missing value that does not convert goes to a rejects table, with
its landed values as text and the first failing column as ``reason``. Every
row is either appended or rejected.

Each raw table and its rejects are append-only batch folders in a table
store; a batch counts once committed. The load history is derived from the
loaded rows themselves (the source names in committed raw and reject
batches), so a load that stopped part-way resumes by loading exactly the
sources not yet present: nothing is appended twice and nothing is missed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwise.functions.parsing import missing_text
from shelfwise.sources.landed import RAW_SCHEMAS, RAW_TABLES, SALES_CONVERSIONS
from shelfwise.sources.store import TableStore

LOAD_SUMMARY_SCHEMA = "table_name string, loaded_rows bigint, rejected_rows bigint"
LEDGER = "sources"  # the note with the place of a batch's list of sources
SOURCE = "_source"  # source name (file, shard or sheet) every raw row keeps


def match_columns(landed: DataFrame, table: str) -> DataFrame:
    """Landed columns under their declared names, matched case-insensitively;
    missing ones NULL, extra ones dropped; source name and instant kept."""
    by_lower = {c.lower(): c for c in landed.columns}
    cols = []
    for field in StructType.fromDDL(RAW_SCHEMAS[table]).fields:
        src = by_lower.get(field.name.lower())
        cols.append((F.col(src) if src else F.lit(None).cast("string")).alias(field.name))
    return landed.select(*cols, F.col(SOURCE), F.col("ingestion_timestamp"))


def _whole_number(text: Column) -> Column:
    """Text to bigint through a wide decimal, so '12.0' loads and 12.5 does not."""
    d = text.try_cast("decimal(38,10)")
    return F.when(d == F.floor(d), d.try_cast("bigint"))


def _typed_value(value: Column, landed_type: str, declared: str) -> tuple[Column, Column | None]:
    """(typed value, failure condition) of one landed column."""
    if landed_type == declared or declared == "string":
        return value.cast(declared), None
    text = value.cast("string")
    converted = _whole_number(F.trim(text)) if declared == "bigint" else F.trim(text).try_cast(declared)
    missing = missing_text(text)
    return F.when(missing, F.lit(None).cast(declared)).otherwise(converted), ~missing & converted.isNull()


def convert(matched: DataFrame, table: str) -> DataFrame:
    """Typed columns, the landed text of each (``_text_<name>``) and
    ``_reject_reason``, the first column in declared order that failed."""
    fields = StructType.fromDDL(RAW_SCHEMAS[table]).fields
    landed_types = dict(matched.dtypes)
    typed, reasons = [], [F.lit(None).cast("string")]
    sales_rules = dict(SALES_CONVERSIONS) if table == "sales" else {}
    for field in fields:
        declared = field.dataType.simpleString()
        if field.name in sales_rules:
            value = sales_rules[field.name](F.col(field.name))
            failed = value.isNull() & ~missing_text(F.col(field.name))
        else:
            value, failed = _typed_value(F.col(field.name), landed_types[field.name], declared)
        typed.append(value.cast(declared).alias(field.name))
        if failed is not None:
            reasons.append(F.when(failed, F.lit(field.name)))
    texts = [F.col(f.name).cast("string").alias(f"_text_{f.name}") for f in fields]
    return matched.select(*typed, SOURCE, "ingestion_timestamp", *texts, F.coalesce(*reasons).alias("_reject_reason"))


@dataclass
class RawLoad:
    """Loads landed datasets into the typed raw tables of a store.

    A load batch holds both the appended and the rejected rows of its sources
    (rejected rows carry their landed text and a reason), so one committed
    write records both: a stop can never leave a source half loaded.
    """

    spark: SparkSession
    store: TableStore
    # What a row that does not convert does: "continue" rejects the row,
    # "skip_file" rejects every row of its source, "abort" raises.
    on_error: str = "continue"

    def _batches(self, table: str) -> DataFrame | None:
        return self.store.read_batches("raw", table)

    def raw(self, table: str) -> DataFrame | None:
        """The typed raw table: loaded rows with their source name and instant."""
        b = self._batches(table)
        if b is None:
            return None
        fields = StructType.fromDDL(RAW_SCHEMAS[table]).fieldNames()
        return b.where(F.col("_reject_reason").isNull()).select(*fields, SOURCE, "ingestion_timestamp")

    def rejects(self, table: str) -> DataFrame | None:
        """Rejected rows with their landed values as text and the reason."""
        b = self._batches(table)
        if b is None:
            return None
        fields = StructType.fromDDL(RAW_SCHEMAS[table]).fieldNames()
        return b.where(F.col("_reject_reason").isNotNull()).select(
            *[F.col(f"_text_{f}").alias(f) for f in fields],
            SOURCE,
            "ingestion_timestamp",
            F.col("_reject_reason").alias("reason"),
        )

    def loaded_sources(self, table: str) -> DataFrame | None:
        """Distinct source names in committed batches: the load history. It is read
        from the batches' ledgers; only a batch without one is read itself."""
        batches = self.store.committed_paths("raw", table)
        if not batches:
            return None
        listed = [self.store.noted(batch, LEDGER) or batch for batch in batches]
        return self.spark.read.schema(f"{SOURCE} string").parquet(*listed).distinct()

    def _list_sources(self, table: str, batch: str) -> None:
        """Write the ledger of a committed batch, one row per source, and note it there."""
        sources = self.spark.read.schema(f"{SOURCE} string").parquet(batch).distinct()
        self.store.note(batch, LEDGER, self.store.append_batch(sources, "raw_sources", table))

    def create_tables(self) -> None:
        """Create each raw table that does not exist yet, empty."""
        for table in RAW_TABLES:
            if self._batches(table) is None:
                fields = StructType.fromDDL(RAW_SCHEMAS[table]).fieldNames()
                schema = (
                    f"{RAW_SCHEMAS[table]}, {SOURCE} string, ingestion_timestamp timestamp, "
                    + ", ".join(f"_text_{f} string" for f in fields)
                    + ", _reject_reason string"
                )
                self.store.append_batch(self.spark.createDataFrame([], schema), "raw", table)

    def load_table(self, table: str, landed: DataFrame, source_column: str | None) -> bool:
        """Append the sources of ``table`` not loaded before as one batch;
        returns whether anything was appended."""
        src = F.col(source_column) if source_column else F.lit(table)
        rows = landed.withColumn(SOURCE, src.cast("string"))
        history = self.loaded_sources(table)
        # Sources not loaded yet: one row per file or shard, read from the
        # source-name column alone, so an up-to-date table costs no conversion.
        pending = rows.select(SOURCE).distinct()
        if history is not None:
            # Both sides have one row per loaded source: a small anti-join.
            pending = pending.join(history, SOURCE, "left_anti")
            rows = rows.join(history, SOURCE, "left_anti")
        if pending.isEmpty():
            return False
        converted = convert(match_columns(rows, table), table)
        fields = StructType.fromDDL(RAW_SCHEMAS[table]).fieldNames()
        if self.on_error == "skip_file":
            bad = converted.where(F.col("_reject_reason").isNotNull()).select(SOURCE).distinct()
            converted = converted.join(bad.withColumn("_bad", F.lit(True)), SOURCE, "left").select(
                *[c for c in converted.columns if c != "_reject_reason"],
                F.when(F.col("_bad"), F.coalesce(F.col("_reject_reason"), F.lit("source_rejected")))
                .otherwise(F.col("_reject_reason")).alias("_reject_reason"),
            )
        elif self.on_error == "abort":
            failed = converted.where(F.col("_reject_reason").isNotNull()).select(SOURCE, "_reject_reason").first()
            if failed is not None:
                raise ValueError(f"{table}: {failed[SOURCE]} has a value that does not convert ({failed['_reject_reason']})")
        rejected = F.col("_reject_reason").isNotNull()
        batch = converted.select(
            *fields,
            SOURCE,
            "ingestion_timestamp",
            *[F.when(rejected, F.col(f"_text_{f}")).alias(f"_text_{f}") for f in fields],
            "_reject_reason",
        )
        self._list_sources(table, self.store.append_batch(batch, "raw", table))
        return True

    def load_all(self, landed: dict[str, tuple[DataFrame | None, str | None]]) -> DataFrame:
        """Create absent raw tables, then load every raw table in order,
        stopping at the first that fails. ``landed`` maps a raw table to
        (landed rows, source-name column)."""
        self.create_tables()
        for table in RAW_TABLES:
            rows, source_column = landed.get(table, (None, None))
            if rows is not None:
                self.load_table(table, rows, source_column)
        return self.summary()

    def summary(self) -> DataFrame:
        """Loaded and rejected rows of each raw table, from one aggregate each."""
        parts = []
        for table in RAW_TABLES:
            b = self._batches(table)
            if b is None:
                parts.append(self.spark.createDataFrame([(table, 0, 0)], LOAD_SUMMARY_SCHEMA))
                continue
            parts.append(
                b.agg(
                    F.lit(table).alias("table_name"),
                    F.count(F.when(F.col("_reject_reason").isNull(), 1)).alias("loaded_rows"),
                    F.count(F.when(F.col("_reject_reason").isNotNull(), 1)).alias("rejected_rows"),
                )
            )
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
