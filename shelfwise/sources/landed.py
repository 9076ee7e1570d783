"""Landed raw tables and their typed raw-table form.

A folder of landed tables holds one Parquet dataset per table
(``<folder>/<name>.parquet``): the seven supply-chain tables exactly as the
loading jobs receive them. Five are already typed; point-of-sale rows arrive
as text and the store worksheet carries its opening date as text.
``raw_tables`` gives all seven in their typed raw form, each keeping its
source name column so deduplication can break ties by it.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.parsing import (
    missing_text,
    parse_day_first_date,
    parse_decimal,
    parse_sale_timestamp,
    parse_whole_number,
)

LANDED_TABLES = (
    "suppliers",
    "warehouses",
    "store_locations",
    "products",
    "inventories",
    "sales_shards",
    "shipments",
)

# Raw tables in load order, the landed table each comes from, and the column
# naming the file, shard or sheet a row came from (None: one sheet, no name).
RAW_TABLES = {
    "suppliers": ("suppliers", "source_file"),
    "warehouses": ("warehouses", "source_file"),
    "store_locations": ("store_locations", None),
    "products": ("products", "source_file"),
    "inventories": ("inventories", "source_file"),
    "sales": ("sales_shards", "shard_name"),
    "shipments": ("shipments", "source_file"),
}

# Business columns of each raw table in declared order (ingestion_timestamp follows).
RAW_COLUMNS = {
    "suppliers": ("supplier_id", "supplier_name", "category", "country"),
    "warehouses": ("warehouse_id", "city", "state"),
    "store_locations": ("store_id", "store_name", "city", "state", "region", "store_open_date"),
    "products": ("product_id", "product_name", "category", "brand", "supplier_id", "unit_price"),
    "inventories": ("warehouse_id", "product_id", "quantity_available", "reorder_threshold", "snapshot_date"),
    "sales": (
        "transaction_id",
        "store_id",
        "product_id",
        "quantity_sold",
        "unit_price",
        "discount_pct",
        "sale_amount",
        "transaction_timestamp",
    ),
    "shipments": (
        "shipment_id",
        "warehouse_id",
        "store_id",
        "product_id",
        "quantity_shipped",
        "shipment_date",
        "expected_delivery_date",
        "actual_delivery_date",
        "carrier",
    ),
}

# Declared raw types, as Spark DDL.
RAW_SCHEMAS = {
    "suppliers": "supplier_id string, supplier_name string, category string, country string",
    "warehouses": "warehouse_id string, city string, state string",
    "store_locations": "store_id string, store_name string, city string, state string, region string, store_open_date date",
    "products": "product_id string, product_name string, category string, brand string, supplier_id string, unit_price decimal(12,2)",
    "inventories": "warehouse_id string, product_id string, quantity_available bigint, reorder_threshold bigint, snapshot_date date",
    "sales": "transaction_id string, store_id string, product_id string, quantity_sold bigint, unit_price decimal(12,2), discount_pct decimal(5,2), sale_amount decimal(15,2), transaction_timestamp timestamp_ntz",
    "shipments": "shipment_id string, warehouse_id string, store_id string, product_id string, quantity_shipped bigint, shipment_date date, expected_delivery_date date, actual_delivery_date date, carrier string",
}

# Sales text columns that are converted, in input order, with their parser.
SALES_CONVERSIONS = (
    ("quantity_sold", parse_whole_number),
    ("unit_price", lambda c: parse_decimal(c, 12)),
    ("discount_pct", lambda c: parse_decimal(c, 5)),
    ("sale_amount", lambda c: parse_decimal(c, 15)),
    ("transaction_timestamp", parse_sale_timestamp),
)
SALES_ID_COLUMNS = ("transaction_id", "store_id", "product_id")


def read_landed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One landed table of a folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _with_conversions(shards: DataFrame) -> DataFrame:
    """Shard rows with their sales values converted, as ``_t_<name>``.

    The values pass through a one-element array: a filter on them would
    otherwise be moved ahead of the conversion, which would then run twice.
    """
    typed = F.struct(*[parse(F.col(name)).alias(f"_t_{name}") for name, parse in SALES_CONVERSIONS])
    return shards.select("*", F.inline(F.array(typed)))


def _failed(name: str) -> Column:
    return F.col(f"_t_{name}").isNull() & ~missing_text(F.col(name))


_CONVERTED = tuple(name for name, _ in SALES_CONVERSIONS)


def type_sales(shards: DataFrame) -> DataFrame:
    """Typed raw sales: converted shard rows, rejected rows left out.

    Keeps ``shard_name`` and ``ingestion_timestamp`` after the business columns.
    """
    converted = _with_conversions(shards).where(~reduce(or_, map(_failed, _CONVERTED)))
    typed = [F.col(f"_t_{name}").alias(name) for name in _CONVERTED]
    return converted.select(*SALES_ID_COLUMNS, *typed, "shard_name", "ingestion_timestamp")


def sales_rejects(shards: DataFrame) -> DataFrame:
    """Shard rows with a value that cannot be converted, with the first failing
    column as ``reason``; input columns unchanged, repeats kept."""
    reason = F.coalesce(*[F.when(_failed(name), F.lit(name)) for name in _CONVERTED])
    converted = _with_conversions(shards).withColumn("reason", reason)
    return converted.where(F.col("reason").isNotNull()).select(*shards.columns, "reason")


def parse_sheet_dates(sheet: DataFrame) -> DataFrame:
    """Parse every column whose lower-cased name contains 'date' day first."""
    return sheet.select(
        *[
            parse_day_first_date(F.col(c)).alias(c)
            if "date" in c.lower() and dict(sheet.dtypes)[c] == "string"
            else F.col(c)
            for c in sheet.columns
        ]
    )


def to_raw(landed: DataFrame, name: str) -> DataFrame:
    """Typed raw rows of raw table ``name`` from its landed rows."""
    if name == "sales":
        return type_sales(landed)
    if name == "store_locations":
        return parse_sheet_dates(landed)
    return landed


class RawInput:
    """A raw table as landed rows plus the typing that turns them into raw rows.

    ``rows(where)`` filters the landed rows first and types only what is
    left: an incremental run converts its delta, not the whole history (a
    filter written after the typing would be merged behind the conversion
    checks by the optimizer). ``where`` may only use columns the landed and
    typed rows share, such as ``ingestion_timestamp``.
    """

    def __init__(self, landed: DataFrame, name: str, typed: bool = False):
        self.landed, self.name, self.typed = landed, name, typed

    def rows(self, where: Column | None = None) -> DataFrame:
        df = self.landed if where is None else self.landed.where(where)
        return df if self.typed else to_raw(df, self.name)


def as_raw_input(source: "RawInput | DataFrame", name: str) -> RawInput:
    """A RawInput for either landed rows typed on demand or typed rows."""
    return source if isinstance(source, RawInput) else RawInput(source, name, typed=True)


def raw_input(spark: SparkSession, folder: str, name: str) -> RawInput:
    return RawInput(read_landed(spark, folder, RAW_TABLES[name][0]), name)


def raw_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One typed raw table derived from a folder of landed tables."""
    return raw_input(spark, folder, name).rows()


def raw_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All seven typed raw tables of a folder of landed tables."""
    return {name: raw_table(spark, folder, name) for name in RAW_TABLES}


def raw_inputs(spark: SparkSession, folder: str) -> dict[str, RawInput]:
    """All seven raw tables of a folder of landed tables, typed on demand."""
    return {name: raw_input(spark, folder, name) for name in RAW_TABLES}


# Expected-result SQL (DuckDB dialect) stating the same conversions over the landed
# tables registered as views under their names; the tests compare the Spark
# jobs with it.
_NULL_TOKENS_SQL = "('', 'None', 'nan', 'NaN', 'NaT')"


def _present_sql(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR trim({c}) IN {_NULL_TOKENS_SQL} THEN NULL ELSE trim({c}) END"


SALES_VERDICT_SQL = rf"""
WITH txt AS (
  SELECT *,
    {_present_sql('quantity_sold')} AS q_txt,
    {_present_sql('unit_price')} AS up_txt,
    {_present_sql('discount_pct')} AS dp_txt,
    {_present_sql('sale_amount')} AS sa_txt,
    {_present_sql('transaction_timestamp')} AS ts_txt
  FROM sales_shards
), typed AS (
  SELECT *,
    CASE WHEN regexp_matches(q_txt, '^[+-]?[0-9]+(\.0*)?$')
         THEN try_cast(regexp_extract(q_txt, '^([+-]?[0-9]+)', 1) AS BIGINT) END AS q_val,
    CASE WHEN regexp_matches(up_txt, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$')
         THEN try_cast(up_txt AS DECIMAL(12,2)) END AS up_val,
    CASE WHEN regexp_matches(dp_txt, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$')
         THEN try_cast(dp_txt AS DECIMAL(5,2)) END AS dp_val,
    CASE WHEN regexp_matches(sa_txt, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$')
         THEN try_cast(sa_txt AS DECIMAL(15,2)) END AS sa_val,
    CASE WHEN regexp_matches(ts_txt, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\.[0-9]{{1,6}})?$')
         THEN try_cast(replace(ts_txt, 'T', ' ') AS TIMESTAMP) END AS ts_val
  FROM txt
)
SELECT *,
  CASE WHEN q_txt IS NOT NULL AND q_val IS NULL THEN 'quantity_sold'
       WHEN up_txt IS NOT NULL AND up_val IS NULL THEN 'unit_price'
       WHEN dp_txt IS NOT NULL AND dp_val IS NULL THEN 'discount_pct'
       WHEN sa_txt IS NOT NULL AND sa_val IS NULL THEN 'sale_amount'
       WHEN ts_txt IS NOT NULL AND ts_val IS NULL THEN 'transaction_timestamp' END AS reason
FROM typed
"""

TYPED_SALES_SQL = f"""
SELECT transaction_id, store_id, product_id, q_val AS quantity_sold, up_val AS unit_price,
       dp_val AS discount_pct, sa_val AS sale_amount, ts_val AS transaction_timestamp,
       shard_name, ingestion_timestamp
FROM ({SALES_VERDICT_SQL}) WHERE reason IS NULL
"""

REJECTED_SALES_SQL = f"""
SELECT transaction_id, store_id, product_id, quantity_sold, unit_price, discount_pct, sale_amount,
       transaction_timestamp, shard_name, ingestion_timestamp, reason
FROM ({SALES_VERDICT_SQL}) WHERE reason IS NOT NULL
"""


def day_first_date_sql(v: str) -> str:
    """DuckDB expression parsing ``v`` in the day-first sheet layouts."""
    branches = []
    for pattern, (y, m, d) in DAY_FIRST_DATE_LAYOUTS_SQL:
        iso = (
            f"regexp_extract({v}, '{pattern}', {y}) || '-' || lpad(regexp_extract({v}, '{pattern}', {m}), 2, '0')"
            f" || '-' || lpad(regexp_extract({v}, '{pattern}', {d}), 2, '0')"
        )
        branches.append(f"WHEN regexp_matches({v}, '{pattern}') THEN try_cast({iso} AS DATE)")
    return "CASE " + " ".join(branches) + " END"


DAY_FIRST_DATE_LAYOUTS_SQL = (
    (r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$", (3, 2, 1)),
    (r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})$", (3, 2, 1)),
    (r"^([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})$", (3, 2, 1)),
    (r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$", (1, 2, 3)),
)

TYPED_STORES_SQL = f"""
SELECT store_id, store_name, city, state, region, {day_first_date_sql('store_open_date')} AS store_open_date,
       ingestion_timestamp
FROM store_locations
"""

# Typed raw tables as DuckDB relations, keyed by raw table name.
RAW_TABLES_SQL = {
    "suppliers": "SELECT * FROM suppliers",
    "warehouses": "SELECT * FROM warehouses",
    "store_locations": TYPED_STORES_SQL,
    "products": "SELECT * FROM products",
    "inventories": "SELECT * FROM inventories",
    "sales": TYPED_SALES_SQL,
    "shipments": "SELECT * FROM shipments",
}


def read_landed_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """One landed table as a file stream with the table's own schema.

    A table stored as a folder of files is streamed from that folder; a table
    stored as a single file is streamed from its parent folder with a file
    name filter, because the file source lists folders.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
