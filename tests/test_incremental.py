"""Incremental refresh, replay, rerun, publishing and raw loads."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shelfwise.operators.incremental import high_water_mark
from shelfwise.plans import incremental_jobs, load_jobs, refresh
from shelfwise.plans.layer_jobs import gated_refresh, lazy_silver
from shelfwise.plans.quality import SUITES
from shelfwise.plans.refresh import Refresh
from shelfwise.plans.silver import SILVER_MODELS, silver_from_raw
from shelfwise.sources import rawload
from shelfwise.sources.landed import raw_table, raw_tables, sales_rejects
from shelfwise.sources.rawload import RawLoad
from shelfwise.sources.store import TableStore
from tests.frames import spark_rows

AUDIT = ["bronze_ingested_at", "_transformed_at"]


def _store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="shelfwise-store-"))


def _expected_two_runs(spark, raw, name, cutoff):
    """Brute force: first build before the cutoff, then replace keys of the
    delta computed from rows newer than the first run's mark."""
    model = SILVER_MODELS[name]
    first = silver_from_raw(model, raw.where(F.col("ingestion_timestamp") < F.lit(cutoff)))
    mark = first.agg(F.max("ingestion_timestamp")).first()[0]
    delta = silver_from_raw(model, raw.where(F.col("ingestion_timestamp") > F.lit(mark)) if mark else raw)
    keys = list(model.upsert_keys)
    kept = first.join(delta.select(*keys), keys, "left_anti").select(*delta.columns)
    return kept.unionByName(delta)


@pytest.mark.parametrize("name", ["silver_sales", "silver_inventories", "silver_shipments", "silver_products"])
@pytest.mark.parametrize("which", ["odd", "tiny"])
def test_second_run_upserts_newer_rows(spark, request, which, name):
    folder = request.getfixturevalue(which)
    raw = raw_table(spark, folder, SILVER_MODELS[name].raw)
    got = incremental_jobs.two_run_refresh(spark, _store(spark), raw, name, incremental_jobs.FIRST_RUN_CUTOFF)
    want = _expected_two_runs(spark, raw, name, incremental_jobs.FIRST_RUN_CUTOFF)
    cols = [c for c in got.columns if c not in AUDIT]
    assert spark_rows(got, cols) == spark_rows(want, cols)


def test_replay_equals_first_build_when_ids_are_tidy(spark, tiny):
    raw = raw_table(spark, tiny, "sales").where(
        F.col("transaction_id").isNotNull() & (F.col("transaction_id") == F.upper(F.trim("transaction_id")))
    )
    got = incremental_jobs.replay_batches(spark, _store(spark), raw, "silver_sales")
    want = silver_from_raw(SILVER_MODELS["silver_sales"], raw)
    cols = [c for c in got.columns if c not in AUDIT]
    assert spark_rows(got, cols) == spark_rows(want, cols)


def test_replay_resumes_from_the_stored_mark(spark, odd):
    raw = raw_table(spark, odd, "sales")
    store = _store(spark)
    instants = sorted(r[0] for r in raw.select("ingestion_timestamp").distinct().collect())
    stop = instants[len(instants) // 2]
    incremental_jobs.replay_batches(spark, store, raw.where(F.col("ingestion_timestamp") <= F.lit(stop)), "silver_sales")
    resumed = incremental_jobs.replay_batches(spark, store, raw, "silver_sales")
    straight = incremental_jobs.replay_batches(spark, _store(spark), raw, "silver_sales")
    cols = [c for c in resumed.columns if c not in AUDIT]
    assert spark_rows(resumed, cols) == spark_rows(straight, cols)
    assert store.version_count("silver", "silver_sales") == len(instants)


def test_replay_rewrites_the_table_once(spark, odd):
    store, raw = _store(spark), raw_table(spark, odd, "sales")
    incremental_jobs.replay_batches(spark, store, raw, "silver_sales")
    folder = store.table_folder("silver", "silver_sales")
    assert store.version_count("silver", "silver_sales") > 2
    assert len([x for x in os.listdir(folder) if x.startswith("rows-")]) == 1
    # A refresh works in what a stopped replay left as changes.
    last = store.current_path("silver", "silver_sales")
    os.remove(f"{last}/_SUCCESS")
    assert store.parts("silver", "silver_sales").changes
    Refresh(spark, store, {"sales": raw}).refresh_silver_table("silver_sales")
    assert not store.parts("silver", "silver_sales").changes
    cols = [c for c in store.read_version(last).columns if c not in AUDIT]
    assert spark_rows(store.read("silver", "silver_sales"), cols) == spark_rows(store.read_version(last), cols)


def test_rerun_changes_nothing(spark, odd):
    rows = incremental_jobs.rerun_refresh_idempotent(spark, odd).collect()
    silver = lazy_silver(spark, odd)
    assert {r.table_name for r in rows} == set(SILVER_MODELS)
    for r in rows:
        assert r.changed_rows == 0
        assert r.rows_after == silver[r.table_name].count()


def test_empty_delta_writes_no_version(spark, odd):
    store = _store(spark)
    raw = raw_tables(spark, odd)
    Refresh(spark, store, raw).refresh_silver()
    before = {n: store.version_count("silver", n) for n in SILVER_MODELS}
    assert not Refresh(spark, store, raw).refresh_silver()
    assert {n: store.version_count("silver", n) for n in SILVER_MODELS} == before


def test_the_mark_is_noted_with_the_version(spark, odd, monkeypatch):
    store = _store(spark)
    raw = raw_tables(spark, odd)
    early = {n: df.where(F.col("ingestion_timestamp") < "2026-03-01") for n, df in raw.items()}
    Refresh(spark, store, early).refresh_silver()
    with monkeypatch.context() as patched:
        # Neither a refresh with new rows nor one without reads stored rows for the mark.
        patched.setattr(refresh, "high_water_mark", None)
        assert Refresh(spark, store, raw).refresh_silver()
        assert not Refresh(spark, store, raw).refresh_silver()
    for name in SILVER_MODELS:
        path = store.current_path("silver", name)
        assert Refresh(spark, store, raw).stored_mark(path) == high_water_mark(store.read_version(path))


def test_an_empty_raw_table_has_no_mark(spark, odd):
    store, raw = _store(spark), raw_table(spark, odd, "products")
    assert Refresh(spark, store, {"products": raw.limit(0)}).refresh_silver_table("silver_products")
    assert Refresh(spark, store, {"products": raw}).refresh_silver_table("silver_products")
    assert store.read("silver", "silver_products").count() > 0


def test_row_stamped_at_the_mark_waits_for_full_refresh(spark, odd):
    store = _store(spark)
    raw = raw_table(spark, odd, "products")
    mark = raw.agg(F.max("ingestion_timestamp")).first()[0]
    Refresh(spark, store, {"products": raw}).refresh_silver_table("silver_products")
    # A product landed late but stamped exactly at the mark (made up for the test).
    late = spark.createDataFrame(
        [("P-LATE", "Late Widget", "Tools", "Acme", "SUP-1", None, "products/late.csv", mark)], raw.schema
    )
    grown = raw.unionByName(late)
    Refresh(spark, store, {"products": grown}).refresh_silver_table("silver_products")
    assert store.read("silver", "silver_products").where(F.col("product_id") == "P-LATE").count() == 0
    Refresh(spark, store, {"products": grown}).refresh_silver_table("silver_products", full_refresh=True)
    assert store.read("silver", "silver_products").where(F.col("product_id") == "P-LATE").count() == 1


def test_publish_layers_lists_eighteen_relations(spark, odd):
    rows = incremental_jobs.publish_layers(spark, odd).collect()
    assert len(rows) == 18
    kinds = {(r.namespace, r.kind) for r in rows}
    assert kinds == {("bronze", "view"), ("silver", "table"), ("gold", "table")}
    assert spark.table("bronze.bronze_sales").count() == raw_table(spark, odd, "sales").count()
    assert spark.table("silver.silver_sales").count() == lazy_silver(spark, odd)["silver_sales"].count()


def test_load_counts_every_row_once_and_reload_matches(spark, odd):
    loaded = {r.table_name: r for r in load_jobs.load_raw_tables(spark, odd).collect()}
    for table, (landed, _) in load_jobs.landed_inputs(spark, odd).items():
        assert loaded[table].loaded_rows + loaded[table].rejected_rows == landed.count()
    rejects = spark.read.parquet(os.path.join(odd, "sales_shards.parquet"))
    assert loaded["sales"].rejected_rows == sales_rejects(rejects).count()
    reloaded = {r.table_name: r.rows for r in load_jobs.reload_after_stop(spark, odd).collect()}
    assert reloaded == {t: r.loaded_rows for t, r in loaded.items()}


def test_failed_gate_skips_later_layers_and_warn_lets_them_run(spark, odd):
    blocked = {r.layer: r for r in gated_refresh(spark, odd).collect()}
    assert blocked["bronze"].status == "failed" and blocked["bronze"].failed_checks > 0
    assert (blocked["silver"].status, blocked["silver"].failed_checks) == ("skipped", None)
    assert (blocked["gold"].status, blocked["gold"].failed_checks) == ("skipped", None)
    bronze_checks = frozenset((c.model, c.column, c.kind) for c in SUITES["bronze"]().checks)
    relaxed = {r.layer: r for r in gated_refresh(spark, odd, warn=bronze_checks).collect()}
    assert relaxed["bronze"].status == "passed"
    assert relaxed["silver"].status in ("passed", "failed")
    assert relaxed["bronze"].checks == 20 and relaxed["silver"].checks == 17 and relaxed["gold"].checks == 9


def test_an_idle_load_reads_the_ledger_only(spark, tmp_path, monkeypatch):
    store = TableStore(spark, str(tmp_path))
    load = RawLoad(spark, store)
    schema = "supplier_id string, source_file string, ingestion_timestamp timestamp"
    landed = spark.createDataFrame([("S1", "a", None), ("S2", "a", None), ("S3", "b", None), ("S4", None, None)], schema)
    assert load.load_table("suppliers", landed.where("source_file = 'a'"), "source_file")
    assert load.load_table("suppliers", landed.where("source_file is not null"), "source_file")
    assert load.raw("suppliers").count() == 3
    with monkeypatch.context() as patched:
        patched.setattr(TableStore, "read_version", None)
        patched.setattr(TableStore, "read_batches", None)
        assert not load.load_table("suppliers", landed.where("source_file is not null"), "source_file")
    # A load that stopped before it listed its sources is read for them.
    (newest,) = store.committed_paths("raw", "suppliers")[-1:]
    os.remove(f"{newest}/_{rawload.LEDGER}")
    assert not load.load_table("suppliers", landed.where("source_file is not null"), "source_file")
