"""Published names always have data, and a run without new rows writes nothing."""

import os
import threading

from pyspark.sql import functions as F

from shelfwise.plans.load_jobs import landed_inputs
from shelfwise.plans.marts import MARTS
from shelfwise.plans.pipeline import load_and_publish
from shelfwise.plans.quality import every_check
from shelfwise.session import new_run_folder
from shelfwise.sources.landed import RAW_TABLES
from shelfwise.sources.store import PART, TableStore


def files_below(root: str) -> set[str]:
    root = root.removeprefix("file:")
    return {os.path.join(folder, name) for folder, _, names in os.walk(root) for name in names}


def test_readers_never_miss_a_name_and_idle_runs_write_nothing(spark, tiny):
    store = TableStore(spark, new_run_folder(spark, "published"))
    landed = landed_inputs(spark, tiny)
    early = {t: (df.where(F.col("ingestion_timestamp") < "2026-03-01"), source) for t, (df, source) in landed.items()}
    load_and_publish(spark, store, early, every_check())
    names = [f"bronze.bronze_{t}" for t in RAW_TABLES] + ["silver.silver_suppliers", "silver.silver_sales"]
    names += [f"gold.{mart.name}" for mart in MARTS]
    before = {name: spark.table(name).count() for name in names}
    failures, seen, done = [], set(), threading.Event()

    def poll():
        while not done.is_set():
            for name in names:
                try:
                    seen.add((name, spark.table(name).limit(1).count()))
                except Exception as error:  # any failure is one a reader would see
                    failures.append(f"{name}: {error}")

    reader = threading.Thread(target=poll)
    reader.start()
    try:
        load_and_publish(spark, store, landed, every_check())
    finally:
        done.set()
        reader.join()
    assert not failures
    assert seen == {(name, 1) for name in names}
    after = {name: spark.table(name).count() for name in names}
    assert after["bronze.bronze_shipments"] == landed["shipments"][0].count() > before["bronze.bronze_shipments"]
    for mart in MARTS:
        shown, stored = spark.table(f"gold.{mart.name}").drop(PART), store.read("gold", mart.name)
        assert shown.exceptAll(stored).count() == stored.exceptAll(shown).count() == 0

    files, ingested = files_below(store.root), spark.table("bronze.bronze_sales").first()._ingested_at
    load_and_publish(spark, store, landed, every_check())
    assert files_below(store.root) == files
    assert spark.table("bronze.bronze_sales").first()._ingested_at == ingested

    # Another store can take over the names.
    other = TableStore(spark, new_run_folder(spark, "published"))
    load_and_publish(spark, other, early, every_check())
    assert {name: spark.table(name).count() for name in names} == before
