"""Reports on landed data: what keeping blanks changes, and where every source row went."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.plans.pipeline import LANDING_DATASETS, Sources, land_all, landed_for_load
from shelfwise.sources.landing import FILE_DATASETS, LandingRun, read_landing
from shelfwise.sources.rawload import SOURCE, RawLoad
from shelfwise.sources.store import TableStore


def _cells_per_column(landed: DataFrame, dataset: str, counted: str, condition) -> DataFrame:
    """Rows, and cells that meet ``condition``, of each CSV file and source column."""
    columns = [c for c in landed.columns if c not in ("source_file", "ingestion_timestamp")]
    csv = landed.where(F.col("source_file").endswith(".csv"))
    counts = csv.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.count(F.when(condition(F.col(c)), 1)).alias(counted)) for c in columns
        ]).alias("cells"),
    )
    name = F.col("source_file").substr(F.lit(len(dataset) + 2), F.length("source_file"))
    return counts.select(F.lit(dataset).alias("dataset"), name.alias("file_name"), "rows", F.inline("cells"))


def blank_handling(spark: SparkSession, file_root: str, root: str) -> DataFrame:
    """Land the source files with blanks kept as text and again with blanks as missing
    values, into separate folders, and count both kinds of cell per CSV column."""
    keys = ["dataset", "file_name", "column_name"]
    kept = LandingRun(spark, f"{root}/blanks-kept")
    missing = LandingRun(spark, f"{root}/blanks-missing", preserve_empty=False)
    parts = []
    for run in (kept, missing):
        run.land_files(file_root, FILE_DATASETS)
    for dataset in FILE_DATASETS:
        as_text = read_landing(spark, kept.landing_root, dataset)
        as_null = read_landing(spark, missing.landing_root, dataset)
        if as_text is not None:
            blanks = _cells_per_column(as_text, dataset, "blank_cells", lambda c: c == "")
            nulls = _cells_per_column(as_null, dataset, "null_cells", lambda c: c.isNull()).drop("rows")
            parts.append(blanks.join(nulls, keys).select("dataset", "file_name", "column_name", "rows", "blank_cells", "null_cells"))
    if not parts:
        return spark.createDataFrame(
            [], "dataset string, file_name string, column_name string, rows bigint, blank_cells bigint, null_cells bigint"
        )
    return reduce(DataFrame.unionByName, parts)


COUNTS = ("source_rows", "landed_rows", "loaded_rows", "rejected_rows")


def account_for_sources(spark: SparkSession, sources: Sources, root: str) -> DataFrame:
    """Land and load what earlier runs left undone below ``root``, then follow the rows
    of every file, shard and sheet to the raw table or its rejects."""
    landing = land_all(spark, sources, root)
    load = RawLoad(spark, TableStore(spark, f"{root}/warehouse"))
    load.load_all(landed_for_load(spark, landing.landing_root))
    parts = []

    def add(dataset: str, rows: DataFrame | None, source: str | None, counted: str) -> None:
        if rows is not None:
            name = F.col(source) if source else F.lit(dataset)
            per_source = rows.groupBy(name.cast("string").alias("source")).agg(F.count(F.lit(1)).alias(counted))
            parts.append(per_source.withColumn("dataset", F.lit(dataset)))

    for dataset in FILE_DATASETS:
        held = landing.file_rows(sources.file_root, dataset)
        parts.append(held.select(F.lit(dataset).alias("dataset"), F.col("source_file").alias("source"), F.col("count").alias("source_rows")))
        add(dataset, read_landing(spark, landing.landing_root, dataset), "source_file", "landed_rows")
    shards = sources.shards.discover("sales_%")
    if shards:
        names = spark.createDataFrame([("sales", name, 0) for name in shards], "dataset string, source string, source_rows bigint")
        parts.append(names)
        add("sales", sources.shards.read_many(shards), "shard_name", "source_rows")
    add("sales", read_landing(spark, landing.landing_root, "sales"), "shard_name", "landed_rows")
    add("store_locations", landing.read_sheet(sources.sheet_csv), None, "source_rows")
    add("store_locations", read_landing(spark, landing.landing_root, "store_locations"), None, "landed_rows")
    for table, dataset in LANDING_DATASETS.items():
        add(dataset, load.raw(table), SOURCE, "loaded_rows")
        add(dataset, load.rejects(table), SOURCE, "rejected_rows")
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    sums = rows.groupBy("dataset", "source").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS])
    in_folder = F.col("dataset").isin(*FILE_DATASETS)
    path = F.expr("substring(source, length(dataset) + 2)")
    balanced = (F.col("source_rows") == F.col("landed_rows")) & (
        F.col("landed_rows") == F.col("loaded_rows") + F.col("rejected_rows")
    )
    return sums.select(
        "dataset", F.when(in_folder, path).otherwise(F.col("source")).alias("source_name"), *COUNTS, balanced.alias("balanced")
    )
