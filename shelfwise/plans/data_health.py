"""Data-health reports over the landed and bronze tables: duplicate and orphan
keys, exact repeats, untidy key spellings, surrogate-key collisions, late
point-of-sale rows and unconvertible rows."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.parsing import parse_sale_timestamp
from shelfwise.functions.text import clean_id
from shelfwise.operators.dedup import latest_first, latest_per_key
from shelfwise.plans.bronze import bronze
from shelfwise.plans.quality import BRONZE_KEYS, BRONZE_RELATIONSHIPS
from shelfwise.plans.silver import SILVER_MODELS
from shelfwise.session import configure, new_run_folder
from shelfwise.sources.landed import LANDED_TABLES, RAW_TABLES, SALES_VERDICT_SQL, raw_tables, read_landed, sales_rejects
from shelfwise.sources.store import TableStore

# Landed key column of each table that declares a unique key.
LANDED_KEYS = (
    ("suppliers", "supplier_id"),
    ("warehouses", "warehouse_id"),
    ("store_locations", "store_id"),
    ("products", "product_id"),
    ("sales_shards", "transaction_id"),
    ("shipments", "shipment_id"),
)


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def duplicate_keys(models: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for model, col in BRONZE_KEYS:
        counts = models[model].where(F.col(col).isNotNull()).groupBy(F.col(col).alias("value")).agg(
            F.count(F.lit(1)).alias("occurrences")
        )
        parts.append(
            counts.where(F.col("occurrences") > 1).select(
                F.lit(model).alias("model"), F.lit(col).alias("column_name"), "value", "occurrences"
            )
        )
    return _union_all(parts)


def orphan_keys(models: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for child, col, parent, pcol in BRONZE_RELATIONSHIPS:
        values = models[child].where(F.col(col).isNotNull()).groupBy(F.col(col).alias("value")).agg(
            F.count(F.lit(1)).alias("rows")
        )
        parents = models[parent].select(F.col(pcol).alias("value")).where(F.col("value").isNotNull())
        orphans = values.join(parents.distinct(), "value", "left_anti")
        parts.append(
            orphans.select(F.lit(child).alias("model"), F.lit(col).alias("column_name"), "value", "rows")
        )
    return _union_all(parts)


def exact_repeats(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, different rows and repeats of each table.

    Rows are counted by a 256-bit digest of all their values, NULL apart from any
    text, so that tasks hold and exchange 32 bytes a row however wide it is.
    """
    parts = []
    for name, df in tables.items():
        values = F.to_json(F.array(*[F.col(c).cast("string") for c in df.columns]))
        per_row = df.groupBy(F.unhex(F.sha2(values, 256)).alias("_row")).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            per_row.agg(
                F.lit(name).alias("table_name"),
                F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
                F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
            ).withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows"))
        )
    return _union_all(parts)


def untidy_keys(tables: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for name, col in LANDED_KEYS:
        raw = tables[name].where(F.col(col).isNotNull())
        per_spelling = raw.groupBy(F.col(col).alias("raw")).agg(F.count(F.lit(1)).alias("n"))
        per_clean = per_spelling.groupBy(clean_id("raw").alias("clean_id")).agg(
            F.count(F.lit(1)).alias("spellings"), F.sum("n").cast("bigint").alias("rows")
        )
        parts.append(
            per_clean.where(F.col("spellings") > 1).select(
                F.lit(name).alias("table_name"), "clean_id", "spellings", "rows"
            )
        )
    return _union_all(parts)


def surrogate_collisions(inventories_bronze: DataFrame) -> DataFrame:
    """Surrogate keys shared by several silver inventory rows, with the number
    of distinct raw (warehouse, product, day) groups behind them."""
    model = SILVER_MODELS["silver_inventories"]
    order = latest_first(inventories_bronze.drop("_ingested_at", "_source_file_path"), "source_file", model.group_keys)
    winners = latest_per_key(inventories_bronze, list(model.group_keys), order)
    keyed = winners.select(
        model.project(winners)[0],
        F.struct("warehouse_id", "product_id", "snapshot_date").alias("_raw"),
    )
    agg = keyed.groupBy("inventory_pk").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("_raw").alias("raw_triples")
    )
    return agg.where(F.col("rows") > 1)


SHARD_NAME = r"^sales_([0-9]{4})_([0-9]{2})_([0-9]{2})$"


def shard_day(name: str) -> Column:
    """The day in a shard's name; NULL if it has none."""
    parts = [F.regexp_extract(name, SHARD_NAME, i) for i in (1, 2, 3)]
    return F.when(F.col(name).rlike(SHARD_NAME), F.try_to_date(F.concat_ws("-", *parts), "yyyy-MM-dd"))


def late_arrivals(shards: DataFrame) -> DataFrame:
    rows = shards.select(
        "shard_name",
        shard_day("shard_name").alias("shard_day"),
        F.to_date(parse_sale_timestamp("transaction_timestamp")).alias("sale_day"),
    )
    late = F.col("sale_day") < F.col("shard_day")
    return rows.groupBy("shard_name", "shard_day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(late, 1)).alias("late_rows"),
        F.max(F.when(late, F.datediff("shard_day", "sale_day"))).cast("int").alias("max_days_late"),
    )


def discover_shards(shard_names: DataFrame, pattern: str = "sales_%") -> DataFrame:
    """Distinct shard names matching a LIKE pattern, numbered in name order.

    The number of shards is the number of landing days, so the final ordering
    window over distinct names is small.
    """
    names = shard_names.where(F.col("shard_name").like(pattern)).distinct()
    w = F.row_number().over(Window.orderBy("shard_name"))
    return names.select("shard_name", w.cast("bigint").alias("ordinal"))


def pending_shards(shards: DataFrame, landed_before: datetime, pattern: str = "sales_%") -> DataFrame:
    discovered = shards.select("shard_name").where(F.col("shard_name").like(pattern)).distinct()
    landed = shards.where(F.col("ingestion_timestamp") < F.lit(landed_before)).select("shard_name").distinct()
    return discovered.join(landed, "shard_name", "left_anti")


# -- jobs over a folder of landed tables


def _bronze_models(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    configure(spark)
    run_ts = datetime.now(timezone.utc)
    return {f"bronze_{n}": bronze(df, n, run_ts) for n, df in raw_tables(spark, folder).items()}


def duplicate_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Key values delivered more than once to a bronze model with a unique key."""
    return duplicate_keys(_bronze_models(spark, folder))


def orphan_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Foreign-key values with no parent row, with the rows carrying them."""
    return orphan_keys(_bronze_models(spark, folder))


def exact_repeat_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows landed more than once with identical values, per landed table."""
    configure(spark)
    return exact_repeats({n: read_landed(spark, folder, n) for n in LANDED_TABLES})


def untidy_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Keys delivered under several spellings that clean to one id."""
    configure(spark)
    return untidy_keys({n: read_landed(spark, folder, n) for n, _ in LANDED_KEYS})


def surrogate_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory surrogate keys held by more than one silver row."""
    configure(spark)
    raw = raw_tables(spark, folder)["inventories"]
    return surrogate_collisions(bronze(raw, "inventories", keep_source=True))


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per shard, rows recording sales from before the shard's own day."""
    configure(spark)
    return late_arrivals(read_landed(spark, folder, RAW_TABLES["sales"][0]))


def reject_unparseable_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Landed sales rows whose text cannot be typed, with the failing column,
    stored as a rejects table."""
    configure(spark)
    rejects = sales_rejects(read_landed(spark, folder, RAW_TABLES["sales"][0]))
    return TableStore(spark, new_run_folder(spark, "rejects")).write(rejects, "quality", "sales_rejects")


def discover_sales_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard names the sales ingestion picks up, in reading order."""
    configure(spark)
    return discover_shards(read_landed(spark, folder, RAW_TABLES["sales"][0]).select("shard_name"))


PENDING_CUTOFF = datetime(2026, 3, 1, tzinfo=timezone.utc)


def pending_sales_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shards discovered but not landed before 2026-03-01 00:00 UTC."""
    configure(spark)
    return pending_shards(read_landed(spark, folder, RAW_TABLES["sales"][0]), PENDING_CUTOFF)


# Expected-result SQL (DuckDB dialect) over the landed tables registered as views
# (bronze models given as common table expressions where needed).
def _dup_sql(model: str, col: str) -> str:
    return (
        f"SELECT '{model}' AS model, '{col}' AS column_name, {col} AS value, count(*) AS occurrences "
        f"FROM {model} WHERE {col} IS NOT NULL GROUP BY {col} HAVING count(*) > 1"
    )


DUPLICATE_KEYS_SQL = "\nUNION ALL\n".join(_dup_sql(m, c) for m, c in BRONZE_KEYS)


def _orphan_sql(child: str, col: str, parent: str, pcol: str) -> str:
    return (
        f"SELECT '{child}' AS model, '{col}' AS column_name, c.{col} AS value, count(*) AS rows "
        f"FROM {child} c WHERE c.{col} IS NOT NULL AND c.{col} NOT IN "
        f"(SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL) GROUP BY c.{col}"
    )


ORPHAN_KEYS_SQL = "\nUNION ALL\n".join(_orphan_sql(*r) for r in BRONZE_RELATIONSHIPS)

EXACT_REPEATS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) "
    f"AS distinct_rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated_rows FROM {t}"
    for t in LANDED_TABLES
)

UNTIDY_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, upper(trim({c})) AS clean_id, count(DISTINCT {c}) AS spellings, count(*) AS rows "
    f"FROM {t} WHERE {c} IS NOT NULL GROUP BY upper(trim({c})) HAVING count(DISTINCT {c}) > 1"
    for t, c in LANDED_KEYS
)

SURROGATE_COLLISIONS_SQL = """
WITH w AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY warehouse_id, product_id, snapshot_date
                ORDER BY ingestion_timestamp DESC NULLS LAST, source_file DESC NULLS LAST,
                         quantity_available DESC NULLS LAST, reorder_threshold DESC NULLS LAST) AS rn
                 FROM inventories) WHERE rn = 1),
k AS (SELECT md5(concat_ws('-', coalesce(trim(upper(CAST(warehouse_id AS VARCHAR))), '__NULL__'),
                                coalesce(trim(upper(CAST(product_id AS VARCHAR))), '__NULL__'),
                                coalesce(trim(upper(CAST(snapshot_date AS VARCHAR))), '__NULL__'))) AS inventory_pk,
             coalesce(warehouse_id, chr(1)) || chr(0) || coalesce(product_id, chr(1)) || chr(0)
               || coalesce(CAST(snapshot_date AS VARCHAR), chr(1)) AS triple
      FROM w)
SELECT inventory_pk, count(*) AS rows, count(DISTINCT triple) AS raw_triples
FROM k GROUP BY inventory_pk HAVING count(*) > 1
"""

LATE_ARRIVALS_SQL = f"""
SELECT shard_name, shard_day, count(*) AS rows, count(*) FILTER (WHERE sale_day < shard_day) AS late_rows,
       CAST(max(date_diff('day', sale_day, shard_day)) FILTER (WHERE sale_day < shard_day) AS INTEGER) AS max_days_late
FROM (SELECT shard_name,
             CASE WHEN regexp_matches(shard_name, '^sales_[0-9]{{4}}_[0-9]{{2}}_[0-9]{{2}}$')
                  THEN try_cast(replace(substr(shard_name, 7), '_', '-') AS DATE) END AS shard_day,
             CAST(ts_val AS DATE) AS sale_day
      FROM ({SALES_VERDICT_SQL}))
GROUP BY shard_name, shard_day
"""

DISCOVER_SHARDS_SQL = """
SELECT shard_name, row_number() OVER (ORDER BY shard_name) AS ordinal
FROM (SELECT DISTINCT shard_name FROM sales_shards WHERE shard_name LIKE 'sales_%')
"""

PENDING_SHARDS_SQL = """
SELECT DISTINCT shard_name FROM sales_shards WHERE shard_name LIKE 'sales_%'
EXCEPT
SELECT DISTINCT shard_name FROM sales_shards WHERE ingestion_timestamp < TIMESTAMPTZ '2026-03-01 00:00:00+00'
"""
