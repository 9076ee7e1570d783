"""Runs that stop part-way, odd sources, and settings that must not change results."""

import pytest
from pyspark.sql import functions as F

from shelfwise.functions import parsing
from shelfwise.operators.incremental import high_water_mark, newer_than
from shelfwise.operators.ordered import global_running_sum
from shelfwise.plans.layer_jobs import raw_inputs
from shelfwise.plans.refresh import Refresh
from shelfwise.session import new_run_folder
from shelfwise.sources.landing import LandingRun, _split_records, committed_batches, read_landing
from shelfwise.sources.rawload import convert
from shelfwise.sources.sheet import infer_types
from shelfwise.sources.store import TableStore


def test_half_written_batch_is_landed_again_once(spark, tmp_path):
    files = tmp_path / "files" / "suppliers"
    files.mkdir(parents=True)
    (files / "a.csv").write_text("supplier_id,country\nS1,US\nS2,FR\n")
    (files / "empty.csv").write_text("supplier_id,country\n")
    (files / "cut.json").write_text('[{"supplier_id": "S3"')  # deliberately cut off
    run = LandingRun(spark, str(tmp_path / "landing"))
    # What a write that died leaves behind: rows, but no completion mark.
    half = f"{run.dataset_folder('suppliers')}/batch-dead"
    rows = spark.createDataFrame([("S1", "suppliers/a.csv")], "supplier_id string, source_file string")
    rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).partitionBy("source_file").parquet(half)
    first = {r.file_name: (r.rows, r.status) for r in run.land_files(str(tmp_path / "files"), ["suppliers"]).collect()}
    assert first == {"a.csv": (2, "landed"), "empty.csv": (0, "landed"), "cut.json": (None, "failed")}
    again = {r.file_name: r.status for r in run.land_files(str(tmp_path / "files"), ["suppliers"]).collect()}
    assert again == {"a.csv": "already_landed", "empty.csv": "already_landed", "cut.json": "failed"}
    assert read_landing(spark, run.landing_root, "suppliers").count() == 2
    assert committed_batches(spark, run.dataset_folder("suppliers"))


def test_marts_follow_silver_after_a_stop(spark, tiny):
    store = TableStore(spark, new_run_folder(spark, "refresh"))
    run = Refresh(spark, store, raw_inputs(spark, tiny))
    run.refresh_silver()
    assert run.refresh_gold()
    assert not run.refresh_gold()
    # Silver moves on and the run stops before the marts.
    store.write(store.read("silver", "silver_shipments").limit(5), "silver", "silver_shipments")
    assert run.refresh_gold()
    assert store.read("gold", "gold_supplier_performance").count() == 5
    assert not run.refresh_gold()


@pytest.mark.parametrize("text", ["3\n", "2026-01-02 03:04:05\n", "03/04/2012\n"])
def test_a_final_line_break_is_not_ignored(spark, text):
    row = spark.createDataFrame([(text,)], "t string").select(
        parsing.parse_whole_number("t").alias("a"),
        parsing.parse_sale_timestamp("t").alias("b"),
        parsing.parse_day_first_date("t").alias("c"),
    )
    assert tuple(row.first()) == (None, None, None)


def test_loading_looks_at_each_sales_value_once_for_all_reasons(spark):
    names = "transaction_id store_id product_id quantity_sold unit_price discount_pct sale_amount transaction_timestamp _source"
    values = [("t", "s", "p", "1.5", "x", "0.1", "NaN", "2026-01-02 03:04:05", "a"), ("t", "s", "p", "2.0", " 3 ", None, "", "x", "a")]
    landed = spark.createDataFrame(values, ", ".join(f"{n} string" for n in names.split()))
    found = convert(landed.withColumn("ingestion_timestamp", F.current_timestamp()), "sales")
    assert [r._reject_reason for r in found.collect()] == ["quantity_sold", "transaction_timestamp"]
    # Four patterns, each for the value and for its reason.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") <= 8


def test_ids_with_leading_zeros_stay_text(spark):
    columns = "store_id string, floors string, share string, long_id string, large string"
    sheet = spark.createDataFrame([("00123", "12", "0.5", "12345678901234567890", "1e5"), (None, "7", "3", "1.5", "2")], columns)
    types = {r.column_name: r.inferred_type for r in infer_types(sheet).collect()}
    assert types == {"store_id": "string", "floors": "bigint", "share": "double", "long_id": "string", "large": "double"}


def test_sheet_ids_land_as_the_same_text(spark, tmp_path):
    (tmp_path / "sheet.csv").write_text("store_id,city,Opening Date\n123,Lyon,03/04/2012\n12345678901234567890,7,31/02/2020\n")
    landed = LandingRun(spark, str(tmp_path / "landing")).land_sheet(f"{tmp_path}/sheet.csv", "Stores")
    found = sorted(tuple(map(str, r))[:3] for r in landed.drop("ingestion_timestamp").collect())
    assert found == [("123", "Lyon", "2012-04-03"), ("12345678901234567890", "7", "None")]


def test_mark_means_the_same_instant_in_any_time_zone(spark, monkeypatch):
    import time

    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        # 05:30 and 06:30 UTC are both 01:30 in New York on that day.
        rows = spark.sql("select timestamp_micros(unix_micros(timestamp'2026-11-01T05:30:00Z') + id * 3600000000) as ingestion_timestamp from range(2)")
        assert newer_than(rows, high_water_mark(rows)).count() == 0
        assert newer_than(rows, high_water_mark(rows.orderBy("ingestion_timestamp").limit(1))).count() == 1
    finally:
        monkeypatch.undo()
        time.tzset()


def test_running_sum_without_exchange_reuse(spark):
    rows = spark.range(2000).select(F.col("id"), (F.col("id") % 7).alias("value"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = global_running_sum(rows, [F.col("id").asc()], "value", "total", partitions=5).orderBy("id").collect()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    total = 0
    for row in got:
        total += row.value
        assert row.total == total


# Documents made up for the test; a brace in a value, a nested record and a cut-off end are not split.
@pytest.mark.parametrize("document, rows", [
    ('[{"id": "a", "n": 1.0, "x": null},\n {"n": 2, "id": "b"} , {"id": ", {"}]\n', 3),
    ('[{"id": "a}b", "n": 1}, {"id": "c", "n": 2}]', 2),
    ('[{"id": "a", "n": {"deep": 1}}, {"id": "c", "n": null}]', 2),
    ('[{"id": "a"}, {"id": "b"', None),
    ('[{"id": "a"}, {"id": "b"}, ]x', None),
])
def test_large_json_documents_are_split_without_changing_the_rows(spark, tmp_path, document, rows):
    folder = tmp_path / "files" / "products"
    folder.mkdir(parents=True)
    (folder / "one file.json").write_text(document)
    found = []
    for name, limit in (("split", 0), ("whole", 1 << 30)):
        run = LandingRun(spark, str(tmp_path / name), split_json_above=limit)
        outcome = run.land_files(str(tmp_path / "files"), ["products"]).first()
        assert (outcome.rows, outcome.status) == (rows, "landed" if rows else "failed")
        if rows:
            landed = read_landing(spark, run.landing_root, "products").drop("ingestion_timestamp")
            found.append(sorted(map(str, (sorted(r.asDict().items()) for r in landed.collect()))))
    assert not rows or found[0] == found[1]


def test_splitting_a_plain_array_keeps_its_records(spark, tmp_path):
    (tmp_path / "a.json").write_text("[" + ",".join('{"id": "%d", "n": %d}' % (i, i) for i in range(5000)) + "]")
    records = _split_records(spark, str(tmp_path / "a.json"))
    assert sorted(int(r.id) for r in records.collect()) == list(range(5000))
