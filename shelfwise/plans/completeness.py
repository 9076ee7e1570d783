"""How completely deliveries fill their columns, to notice a field that a source stopped sending."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.session import configure
from shelfwise.sources.landed import read_landed

# Each table that arrives in deliveries, and the column that names a row's delivery.
DELIVERED = {
    "suppliers": "source_file",
    "warehouses": "source_file",
    "products": "source_file",
    "inventories": "source_file",
    "sales_shards": "shard_name",
    "shipments": "source_file",
}
BLANKS = ("", "None", "nan", "NaN", "NaT")  # how exports spell a missing value


def _missing(column: str, kind: str) -> Column:
    blank = F.trim(column).isin(*BLANKS) if kind == "string" else F.lit(False)
    return F.count_if(F.col(column).isNull() | blank)


def fill_rates(table: DataFrame, name: str, source: str) -> DataFrame:
    """One row per delivery and column with its missing values, beside those of all earlier deliveries.

    The table is read once. The window spans one row per delivery; deliveries
    landed at the same instant are not earlier than one another.
    """
    columns = [(c, kind) for c, kind in table.dtypes if c not in (source, "ingestion_timestamp")]
    deliveries = table.groupBy(F.col(source).alias("source_name")).agg(
        F.unix_micros(F.max("ingestion_timestamp")).alias("landed"),
        F.count(F.lit(1)).alias("rows"),
        F.array(*[F.struct(F.lit(c).alias("column_name"), _missing(c, kind).alias("missing_rows")) for c, kind in columns]).alias("columns"),
    )
    each = deliveries.select("source_name", "landed", "rows", F.inline("columns"))
    earlier = Window.partitionBy("column_name").orderBy("landed").rangeBetween(Window.unboundedPreceding, -1)
    rows, missing = (F.sum(F.when(F.col("landed").isNotNull(), F.col(c))).over(earlier) for c in ("rows", "missing_rows"))
    return each.select(
        F.lit(name).alias("table_name"),
        "source_name",
        "column_name",
        "rows",
        "missing_rows",
        (F.col("missing_rows") / F.col("rows")).alias("missing_share"),
        F.when(F.col("landed").isNotNull(), missing / rows).alias("earlier_share"),
    )


def delivery_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Share of missing values per delivery and column, against all earlier deliveries of the table."""
    configure(spark)
    return reduce(DataFrame.union, [fill_rates(read_landed(spark, folder, t), t, source) for t, source in DELIVERED.items()])
