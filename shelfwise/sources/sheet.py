"""Worksheet handling: day-first date columns and nullable type inference.

A worksheet is exported as a CSV with a header row. Column types are inferred
in one aggregate pass: for each column and candidate type the number of
non-NULL values that do not convert is counted, and the first candidate with
no failures wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.parsing import parse_day_first_date
from shelfwise.session import configure
from shelfwise.sources.landed import day_first_date_sql, parse_sheet_dates, read_landed

# Candidate types in order of preference, with what an exact conversion of the
# whole text looks like.
_BIGINT_TEXT = r"^[+-]?[0-9]+\z"
_DOUBLE_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_LEADING_ZERO = r"^[+-]?0[0-9]"
_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _converts(c: Column, kind: str) -> Column:
    if kind == "bigint":
        # Exactly: the number must read like the text, which '00123' does not.
        return c.rlike(_BIGINT_TEXT) & (c.try_cast("bigint").cast("string") == c).eqNullSafe(True)
    if kind == "double":
        # Twenty digits, say, do not fit: the double is another number.
        same = c.try_cast("double").try_cast("decimal(38,18)") == c.try_cast("decimal(38,18)")
        return c.rlike(_DOUBLE_TEXT) & ~c.rlike(_LEADING_ZERO) & same.eqNullSafe(True)
    if kind == "date":
        return c.rlike(_DATE_TEXT) & F.try_to_date(c, "yyyy-MM-dd").isNotNull()
    return F.lit(True)


CANDIDATES = ("bigint", "double", "date", "string")


def infer_types(sheet: DataFrame, skip: tuple[str, ...] = ("ingestion_timestamp",)) -> DataFrame:
    """(column_name, inferred_type) per column: the first of bigint, double,
    date, string every non-NULL value converts to exactly; typed (non-text)
    columns keep their type and all-NULL columns are string."""
    dtypes = dict(sheet.dtypes)
    text_cols = [c for c in sheet.columns if c not in skip and dtypes[c] == "string"]
    aggs = [F.count(F.col(c)).alias(f"{c}__n") for c in text_cols]
    for c in text_cols:
        for kind in CANDIDATES[:-1]:
            aggs.append(F.count(F.when(F.col(c).isNotNull() & ~_converts(F.col(c), kind), 1)).alias(f"{c}__{kind}"))
    stats = sheet.agg(*aggs) if aggs else None
    rows = []
    for c in sheet.columns:
        if c in skip:
            continue
        if dtypes[c] != "string":
            rows.append(F.struct(F.lit(c).alias("column_name"), F.lit(dtypes[c]).alias("inferred_type")))
            continue
        chosen = F.lit("string")
        for kind in reversed(CANDIDATES[:-1]):
            chosen = F.when(F.col(f"{c}__{kind}") == 0, F.lit(kind)).otherwise(chosen)
        chosen = F.when(F.col(f"{c}__n") == 0, F.lit("string")).otherwise(chosen)
        rows.append(F.struct(F.lit(c).alias("column_name"), chosen.alias("inferred_type")))
    base = stats if stats is not None else sheet.limit(1)
    return base.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


# -- jobs over a folder of landed tables


def normalize_sheet_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Store opening dates parsed day first, next to the original text."""
    configure(spark)
    sheet = read_landed(spark, folder, "store_locations")
    return sheet.select(
        "store_id",
        F.col("store_open_date").alias("store_open_date_text"),
        parse_day_first_date(F.col("store_open_date")).alias("store_open_date"),
    )


def infer_sheet_types(spark: SparkSession, folder: str) -> DataFrame:
    """Narrowest nullable type of each store worksheet column."""
    configure(spark)
    return infer_types(parse_sheet_dates(read_landed(spark, folder, "store_locations")))


# Expected-result SQL (DuckDB dialect) over the landed store sheet.
SHEET_DATES_SQL = f"""
SELECT store_id, store_open_date AS store_open_date_text, {day_first_date_sql('store_open_date')} AS store_open_date
FROM store_locations
"""
