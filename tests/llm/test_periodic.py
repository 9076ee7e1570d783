"""Runs of repeating words against a search of every period."""

import hashlib
import random

import pytest

from shelfwise.llm import periodic
from tests.llm.rows import documents


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """Every stretch that keeps a period, period by period; multiples of a period are left out."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at - start + period >= max(6, 4 * period):
                found.setdefault((start, at - start + period), period)
            at += at == start
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda x: (x[0], x[2]))


def collapsed(words: list, runs: list[tuple[int, int, int]]) -> str:
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in gone)


def repetitive(generator: random.Random) -> str:
    words = []
    for _ in range(generator.randint(0, 7)):
        unit = [generator.choice("aaabbcd") for _ in range(generator.randint(1, 9))]
        words += unit * generator.randint(1, 9)
    return generator.choice([" ", "\n", " \t "]).join(words)


def test_runs_equal_a_search_of_every_period(spark):
    generator = random.Random(4)
    texts = [repetitive(generator) for _ in range(1500)]
    # A text may not go on in the next one, and words may hold other white space.
    texts += ["x x x x", "x x x x", "é ü " * 9, "a " * 5000, " ".join(map(str, [*range(700)] * 5)), "x x x x x", "x x x x x x"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in periodic.word_runs(docs.repartition(3)).collect():
        words = [x.decode() for x in texts[row.doc_id].encode().split()]
        expected = plain_runs(words)
        assert [tuple(run) for run in row.runs] == expected
        assert row.collapsed == collapsed(words, expected)


def test_odd_rows_and_the_longest_run(spark):
    assert periodic.run_summary(documents(spark, 0)).collect() == []
    assert periodic.run_summary(documents(spark)).count() == documents(spark).count()
    rows = [(1, None), (2, ""), (3, "a a a a a a b b b b b b"), (None, "a b a b a b a b a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' runs", "map(1, 2) collapsed", "7 start")
    found = {row.doc_id: row for row in periodic.run_summary(docs).collect()}
    nothing = hashlib.sha256(b"").hexdigest()
    assert found[1][1:] == found[2][1:] == (0, None, None, None, None, nothing, nothing)
    # Of equally long runs the first.
    assert found[3][1:6] == (2, 0, 6, 1, 6000)
    assert found[3].runs_sha256 == hashlib.sha256(b"0,6,1\n6,6,1\n").hexdigest()
    assert found[3].collapsed_sha256 == hashlib.sha256(b"a b").hexdigest()
    assert found[None][1:6] == (1, 0, 9, 2, 4500)


@pytest.mark.parametrize("batch", [1, 200])
def test_batches_do_not_change_the_result(spark, batch, monkeypatch):
    import pyarrow as pa

    texts = [repetitive(random.Random(seed)).encode() for seed in range(60)]
    whole = pa.RecordBatch.from_arrays([pa.array(range(60)), pa.array(texts)], names=["doc_id", "text"])
    expected = pa.Table.from_batches(periodic._batches(iter([whole]))).to_pylist()
    monkeypatch.setattr(periodic, "BATCH_BYTES", batch)
    assert pa.Table.from_batches(periodic._batches(iter([whole]))).to_pylist() == expected
