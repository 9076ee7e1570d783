"""Hourly gross sales with an event-time watermark over landing runs.

Each landing run (distinct ``ingestion_timestamp``) is processed in landing
order. Before a run, the watermark is the latest sale time seen in earlier
runs minus the allowed lateness; a sale of the run older than the watermark
is dropped. The per-run marks are one row per landing run, so they are
computed on that small table and broadcast back; the sales themselves are
only filtered and summed into hourly windows.

``run_hourly_stream`` applies the same rule to the landed sales read as a
stream: every micro-batch stores, under its batch id, its partial hourly sums
and the latest sale time of each of its landing runs. The watermark of a run
comes from the runs stored before it, and the result is the sum of all
partials. Rewriting a batch's partials is idempotent, so a replayed batch
after a failure changes nothing. Runs must arrive in landing order, as they
do when each landing writes new files (the file source takes new files in
modification-time order).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.session import configure, new_run_folder
from shelfwise.sources.landed import read_landed_stream, raw_table, type_sales
from shelfwise.sources.store import TableStore

HOURLY_DDL = "window_start timestamp_ntz, window_end timestamp_ntz, sales_rows bigint, gross_amount decimal(25,2)"


def _late_filter(rows: DataFrame, marks: DataFrame) -> DataFrame:
    # One row per landing run: bounded by the number of runs, not by the data.
    return rows.join(F.broadcast(marks), "ingestion_timestamp").where(
        F.col("_watermark").isNull() | (F.col("transaction_timestamp") >= F.col("_watermark"))
    )


def _hourly(rows: DataFrame) -> DataFrame:
    hourly = rows.groupBy(F.window("transaction_timestamp", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("sales_rows"),
        F.sum("sale_amount").cast("decimal(25,2)").alias("gross_amount"),
    )
    return hourly.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "sales_rows", "gross_amount"
    )


def _run_maxima(rows: DataFrame) -> DataFrame:
    return rows.groupBy("ingestion_timestamp").agg(F.max("transaction_timestamp").alias("_run_max"))


def _marks(run_maxima: DataFrame, lateness_hours: int, seen_before=None) -> DataFrame:
    """Watermark per landing run: latest sale of earlier runs minus lateness."""
    earlier = Window.orderBy("ingestion_timestamp").rowsBetween(Window.unboundedPreceding, -1)
    prior = F.max("_run_max").over(earlier)
    if seen_before is not None:
        prior = F.greatest(prior, F.lit(seen_before).cast("timestamp_ntz"))
    return run_maxima.select(
        "ingestion_timestamp", (prior - F.expr(f"INTERVAL {int(lateness_hours)} HOURS")).alias("_watermark")
    )


def hourly_with_watermark(sales: DataFrame, lateness_hours: int = 48) -> DataFrame:
    rows = sales.where(F.col("transaction_timestamp").isNotNull())
    return _hourly(_late_filter(rows, _marks(_run_maxima(rows), lateness_hours)))


def run_hourly_stream(
    spark: SparkSession, stream: DataFrame, store: TableStore, checkpoint: str, lateness_hours: int = 48
) -> DataFrame:
    """Drain the available landed sales (text) stream into stored hourly sums."""
    partials_path = f"{store.root}/stream/hourly_partials"
    runs_path = f"{store.root}/stream/hourly_runs"

    def fold(batch: DataFrame, batch_id: int) -> None:
        rows = type_sales(batch).where(F.col("transaction_timestamp").isNotNull()).persist()
        maxima = _run_maxima(rows).persist()
        before = None
        if store.exists_path(runs_path):
            stored = spark.read.parquet(runs_path).where(F.col("_batch") < batch_id)
            first = maxima.agg(F.unix_micros(F.min("ingestion_timestamp"))).first()[0]
            if first is not None:
                earlier = stored.where(F.col("ingestion_timestamp") < F.timestamp_micros(F.lit(first)))
                # Wall-clock times travel as text, free of the driver's time zone.
                before = earlier.agg(F.max("_run_max").cast("string")).first()[0]
        partial = _hourly(_late_filter(rows, _marks(maxima, lateness_hours, before)))
        # Both writes replace only this batch's partition, so a replay is harmless.
        for df, path in ((partial, partials_path), (maxima, runs_path)):
            (
                df.withColumn("_batch", F.lit(batch_id))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("_batch")
                .parquet(path)
            )
        maxima.unpersist()
        rows.unpersist()

    query = (
        stream.writeStream.foreachBatch(fold)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if not store.exists_path(partials_path):
        return spark.createDataFrame([], HOURLY_DDL)
    partials = spark.read.parquet(partials_path)
    return partials.groupBy("window_start", "window_end").agg(
        F.sum("sales_rows").cast("bigint").alias("sales_rows"),
        F.sum("gross_amount").cast("decimal(25,2)").alias("gross_amount"),
    )


def hourly_sales_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly gross sales from the landed sales stream, dropping sales more
    than two days behind the event-time watermark."""
    configure(spark)
    run = new_run_folder(spark, "stream-hourly")
    return run_hourly_stream(
        spark, read_landed_stream(spark, folder, "sales_shards"), TableStore(spark, run), f"{run}/checkpoint"
    )


def hourly_sales_watermark_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The same result computed as one batch job over the landed sales."""
    configure(spark)
    return hourly_with_watermark(raw_table(spark, folder, "sales"))


# Expected-result SQL (DuckDB dialect) over typed sales given as ``typed_sales``.
HOURLY_WATERMARK_SQL = """
WITH r AS (SELECT * FROM typed_sales WHERE transaction_timestamp IS NOT NULL),
b AS (SELECT ingestion_timestamp, max(transaction_timestamp) AS bmax FROM r GROUP BY 1),
m AS (SELECT ingestion_timestamp,
             max(bmax) OVER (ORDER BY ingestion_timestamp ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - INTERVAL 48 HOURS AS wm FROM b),
k AS (SELECT r.* FROM r JOIN m USING (ingestion_timestamp) WHERE m.wm IS NULL OR r.transaction_timestamp >= m.wm)
SELECT date_trunc('hour', transaction_timestamp) AS window_start,
       date_trunc('hour', transaction_timestamp) + INTERVAL 1 HOUR AS window_end,
       count(*) AS sales_rows, CAST(sum(sale_amount) AS DECIMAL(25,2)) AS gross_amount
FROM k GROUP BY 1, 2
"""
