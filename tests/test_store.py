"""Write-once table versions: a write that died part-way is never read, and
the next write goes above it."""

import os

from shelfwise.operators.incremental import upsert
from shelfwise.sources.store import TableStore


def test_uncommitted_version_is_ignored_and_skipped(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    assert store.read("silver", "t") is None
    store.write(spark.createDataFrame([(1,)], "x int"), "silver", "t")
    # A version folder left by a write that stopped before its commit.
    broken = tmp_path / "silver" / "t" / "v000002"
    broken.mkdir()
    (broken / "part-00000.parquet").write_bytes(b"not a complete file")
    assert store.current_path("silver", "t").endswith("v000001")
    assert [r.x for r in store.read("silver", "t").collect()] == [1]
    store.write(spark.createDataFrame([(2,)], "x int"), "silver", "t")
    assert store.current_path("silver", "t").endswith("v000003")
    assert [r.x for r in store.read("silver", "t").collect()] == [2]
    assert os.path.exists(broken)


def test_append_batches_read_only_committed(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.append_batch(spark.createDataFrame([(1,)], "x int"), "raw", "t")
    broken = tmp_path / "raw" / "t" / "v000002"
    broken.mkdir()
    store.append_batch(spark.createDataFrame([(3,)], "x int"), "raw", "t")
    assert sorted(r.x for r in store.read_batches("raw", "t").collect()) == [1, 3]


def test_merge_rewrites_only_touched_parts(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    rows = [("a", 1, "2026-01-01"), ("b", 1, "2026-01-02"), ("c", 1, "2026-01-03"), (None, 1, None)]

    def frame(values):
        return spark.createDataFrame(values, "k string, v int, day string").selectExpr("k", "v", "date(day) as day")

    def merge(values):
        store.merge_parts(frame(values), "silver", "t", ["k"], "day", lambda old, new: upsert(old, new, ["k"]))
        return sorted(map(tuple, store.read("silver", "t").selectExpr("k", "v", "string(day)").collect()), key=str)

    store.write_parts(frame(rows), "silver", "t", "day")
    before = store.parts("silver", "t").folders
    # b moves from its day, which becomes empty, to the day of c.
    assert merge([("b", 2, "2026-01-03")]) == sorted([rows[0], ("b", 2, "2026-01-03"), *rows[2:]], key=str)
    after = store.parts("silver", "t").folders
    assert {day for day in before if after.get(day) == before[day]} == {"2026-01-01", "__HIVE_DEFAULT_PARTITION__"}
    assert "2026-01-02" not in after
    store.drop_replaced_parts("silver", "t")
    assert not os.path.exists(before["2026-01-03"]) and os.path.exists(before["2026-01-01"])
    # NULL keys are never replaced.
    assert merge([(None, 2, "2026-01-01")]).count((None, 1, None)) == 1
    assert store.read("silver", "t").count() == 5


def test_parts_of_an_empty_table(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    empty = spark.createDataFrame([], "k string, day date")
    assert store.write_parts(empty, "silver", "t", "day").count() == 0
    one = spark.sql("select 'a' as k, date'2026-01-01' as day")
    store.merge_parts(one, "silver", "t", ["k"], "day", lambda old, new: upsert(old, new, ["k"]))
    assert [tuple(r)[0] for r in store.read("silver", "t").collect()] == ["a"]


def test_changes_are_read_at_once_and_written_into_parts_once(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    # The first table has b twice, from two runs; a change of b replaces both.
    runs = [
        [("a", 1, 1), ("b", 1, 1), ("b", 2, 2), ("c", 1, 1), ("c", 2, 2), (None, 1, 1)],
        [("b", 3, 3), ("b", 4, 3), (None, 3, 3)],
        [("a", 5, 4), (None, 4, 4)],
        [("b", 6, 5), ("d", 6, 5)],
    ]
    frames = [spark.createDataFrame(rows, "k string, v int, run int") for rows in runs]
    store.write_parts(frames[0], "silver", "t", "v % 2")
    want = frames[0]
    for i, delta in enumerate(frames[1:], 1):
        delta.write.parquet(f"{tmp_path}/run{i}")
        store.apply_changes(f"{tmp_path}/run{i}", delta.schema, "silver", "t", ["k"], "run", "v % 2" if i == 3 else None)
        want = upsert(want, delta, ["k"])
        assert sorted(map(str, store.read("silver", "t").collect())) == sorted(map(str, want.collect()))
    assert store.version_count("silver", "t") == 4
    assert not store.parts("silver", "t").changes
    assert len(list((tmp_path / "silver" / "t").glob("rows-*"))) == 2
