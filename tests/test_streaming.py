"""Streaming jobs: the stored result does not depend on how the feed is split
into micro-batches, and matches the expected-result SQL."""

import os
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from shelfwise.plans.silver import with_relations_sql
from shelfwise.session import new_run_folder
from shelfwise.sources.landed import TYPED_SALES_SQL, read_landed_stream
from shelfwise.sources.store import TableStore
from shelfwise.streaming import hourly, sales_refresh, shipment_status, stock_position, stockout_alerts
from shelfwise.streaming.sales_refresh import CURRENT_SALES_SQL
from tests.frames import assert_same, duck, spark_rows


def _split_copy(spark, folder, name, parts):
    """Copy a landed table into ``parts`` files grouped by landing instant."""
    out = tempfile.mkdtemp(prefix="shelfwise-feed-")
    df = spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
    df.repartition(parts, "ingestion_timestamp").write.parquet(os.path.join(out, f"{name}.parquet"))
    return out


def _run(spark, runner, folder, name, max_files=None):
    root = tempfile.mkdtemp(prefix="shelfwise-stream-")
    stream = read_landed_stream(spark, folder, name, max_files_per_trigger=max_files)
    return runner(spark, stream, TableStore(spark, root), os.path.join(root, "checkpoint"))


@pytest.mark.parametrize("which", ["odd", "tiny"])
def test_current_sales_independent_of_batches(spark, request, which):
    folder = request.getfixturevalue(which)
    split = _split_copy(spark, folder, "sales_shards", 5)
    whole = _run(spark, sales_refresh.run_sales_refresh, folder, "sales_shards")
    pieces = _run(spark, sales_refresh.run_sales_refresh, split, "sales_shards", max_files=1)
    audit = ["bronze_ingested_at", "_transformed_at"]
    cols = [c for c in whole.columns if c not in audit]
    assert spark_rows(whole, cols) == spark_rows(pieces, cols)
    sql = with_relations_sql({"typed_sales": TYPED_SALES_SQL}, CURRENT_SALES_SQL)
    assert_same(whole, duck(folder), sql, drop=audit)


@pytest.mark.parametrize(
    "runner,name",
    [
        (shipment_status.run_shipment_status, "shipments"),
        (stockout_alerts.run_stockout_alerts, "inventories"),
    ],
)
def test_stream_state_independent_of_batches(spark, odd, runner, name):
    split = _split_copy(spark, odd, name, 4)
    whole = _run(spark, runner, odd, name)
    pieces = _run(spark, runner, split, name, max_files=1)
    assert spark_rows(whole) == spark_rows(pieces)


def test_restart_from_checkpoint_neither_loses_nor_repeats(spark, odd):
    split = _split_copy(spark, odd, "shipments", 4)
    root = tempfile.mkdtemp(prefix="shelfwise-stream-")
    store = TableStore(spark, root)
    ck = os.path.join(root, "checkpoint")
    first = shipment_status.run_shipment_status(spark, read_landed_stream(spark, split, "shipments", 1), store, ck)
    versions = store.version_count("stream", "shipment_status")
    again = shipment_status.run_shipment_status(spark, read_landed_stream(spark, split, "shipments", 1), store, ck)
    assert store.version_count("stream", "shipment_status") == versions
    assert spark_rows(first) == spark_rows(again)


def test_hourly_stream_equals_batch_rule(spark, odd, tmp_path):
    # One file per landing run, modified in landing order, several per micro-batch.
    landed = pq.read_table(os.path.join(odd, "sales_shards.parquet"))
    folder = tmp_path / "sales_shards.parquet"
    folder.mkdir()
    instants = sorted(landed.column("ingestion_timestamp").unique().to_pylist())
    for i, instant in enumerate(instants):
        path = folder / f"run-{i:05d}.parquet"
        part = landed.filter(pc.equal(landed.column("ingestion_timestamp"), pa.scalar(instant, landed.schema.field("ingestion_timestamp").type)))
        pq.write_table(part, str(path))
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    root = tempfile.mkdtemp(prefix="shelfwise-stream-")
    stream = read_landed_stream(spark, str(tmp_path), "sales_shards", max_files_per_trigger=7)
    got = hourly.run_hourly_stream(spark, stream, TableStore(spark, root), os.path.join(root, "checkpoint"))
    want = hourly.hourly_sales_watermark_batch(spark, odd)
    assert spark_rows(got) == spark_rows(want)


def test_stock_positions_follow_recounts_and_resent_shipments(spark, odd):
    whole = [read_landed_stream(spark, odd, name) for name in ("inventories", "shipments")]
    folder = new_run_folder(spark, "positions")
    expected = stock_position.run_stock_position(spark, *whole, TableStore(spark, f"{folder}/whole"), f"{folder}/whole-progress")
    split = [_split_copy(spark, odd, name, 3) for name in ("inventories", "shipments")]
    store = TableStore(spark, f"{folder}/split")
    feeds = [read_landed_stream(spark, path, name, 1) for path, name in zip(split, ("inventories", "shipments"), strict=True)]
    found = stock_position.run_stock_position(spark, *feeds, store, f"{folder}/split-progress")
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()
    # A further run without new rows keeps the stored positions.
    stock_position.run_stock_position(spark, *feeds, store, f"{folder}/split-progress")
    assert store.version_count("stream", "stock_position") == 1
