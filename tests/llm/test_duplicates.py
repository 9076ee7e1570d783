"""Exact and near duplicates and repeated passages, each against a plain version."""

import hashlib
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from shelfwise.llm import components, cuckoo, exact_dedup, jaccard_join, repeats, run_index
from tests.llm.rows import documents, passage


def test_filter_finds_all_live_keys_and_forgets_removed_ones():
    keys = np.random.default_rng(1).integers(1, 2**63, 5000).astype(np.uint64)
    found = cuckoo.CuckooFilter(6000)
    assert found.insert(keys)
    assert found.contains(keys).all()
    found.remove(keys[:2500])
    assert found.contains(keys[2500:]).all()
    assert found.contains(keys[:2500]).mean() < 0.01


def test_index_grows_past_its_first_capacity():
    live = exact_dedup.LiveDigests()
    rows = [(hashlib.sha256(str(i).encode()).digest(), i, 1, 1) for i in range(9000)]
    for start in range(0, 9000, 1000):
        live.add(rows[start : start + 1000])
    assert len(live.entries) == 9000
    assert live.capacity > exact_dedup.FIRST_CAPACITY


def test_one_row_of_each_text_stays(spark):
    rows = exact_dedup.resolve(documents(spark)).collect()
    groups = defaultdict(list)
    for row in rows:
        groups[row.text or ""].append(row)
        assert row.text_sha256 == hashlib.sha256((row.text or "").encode()).hexdigest()
    for group in groups.values():
        ids = [row.doc_id for row in group if row.doc_id is not None]
        assert {row.keep_id for row in group} == {max(ids, default=None)}
        assert {row.group_size for row in group} == {len(group)}
        assert [row.doc_id for row in group if row.kept] == [max(ids, default=None)]


def test_index_takes_new_documents_and_forgets_texts(spark):
    docs = documents(spark).select("doc_id", "text")
    index = exact_dedup.build_index(docs.where("doc_id < 20"))
    grown = exact_dedup.build_index(docs.where("doc_id >= 20 or doc_id is null"), index, docs.where("text = 'one'"))
    expected = exact_dedup.build_index(docs.where("coalesce(text, '') <> 'one'"))
    assert {tuple(r) for r in grown.collect()} == {tuple(r) for r in expected.collect()}


def _shingles(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _expected_groups(rows):
    sets, group = [_shingles(text) for _, text in rows], list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    smallest = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None)
                for g in group}
    return Counter((rows[i][0], len(sets[i]), smallest[group[i]]) for i in range(len(rows)))


@pytest.mark.parametrize("block", [4096, 3])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(jaccard_join, "BLOCK", block)
    generator = random.Random(4)
    rows = [(r.doc_id, r.text) for r in documents(spark).collect()]
    for family in range(12):
        words = [f"w{generator.randrange(10**6)}" for _ in range(generator.choice([6, 9, 11, 13, 15, 60]))]
        for _ in range(9):
            copy = list(words)
            for _ in range(generator.randrange(4)):
                copy[generator.choice([0, -1, generator.randrange(len(copy))])] = f"x{generator.randrange(9)}"
            rows.append((1000 + len(rows), " ".join(copy[: generator.randint(len(copy) - 2, len(copy))])))
    found = jaccard_join.link(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter(map(tuple, found.collect())) == _expected_groups(rows)


def test_one_row_of_each_near_duplicate_group_stays(spark):
    near = [passage(20, 120), f"{passage(20, 120)} more", f"{passage(20, 120)} and more"]
    unnamed = [passage(21, 120), f"{passage(21, 120)} more"]
    clean = passage(22, 120)
    # Ids repeat across unlike texts and across near copies, and are null; one row occurs twice.
    rows = [(1, near[0]), (1, near[1]), (2, near[2]), (2, clean), (None, unnamed[0]), (None, unnamed[1]), (3, None)]
    rows += [(4, passage(23, 50))] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = [(r.doc_id, r.text) for r in jaccard_join.near_duplicates_stage(spark, docs, "").collect()]
    assert len(found) == 5 and set(found) <= set(rows)
    assert {(2, clean), (3, None), (4, passage(23, 50))} <= set(found)
    assert sum(r in found for r in [(1, near[0]), (1, near[1])]) == 1
    assert sum((None, text) in found for text in unnamed) == 1


def test_components_of_a_long_chain_and_a_ring(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 102), (102, 100)]
    found = components.components(spark.createDataFrame(edges, "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == {i: 0 for i in range(41)} | {i: 100 for i in (100, 101, 102)}


def test_components_are_found_in_steps_with_few_exchanges(spark, monkeypatch, capsys):
    exchanges, stored = [], components.stored

    def noted(df, purpose):
        df.explain()
        exchanges.append(capsys.readouterr().out.count("Exchange "))
        return stored(df, purpose)

    monkeypatch.setattr(components, "stored", noted)
    chain = stored(spark.range(40).selectExpr("id as a", "id + 1 as b"), "chain")
    assert components.components(chain).where("component = 0").count() == 41
    assert len(exchanges) > 1 and max(exchanges) <= 4


def test_index_lengths_match_a_plain_search():
    generator = random.Random(2)
    for _ in range(40):
        text = bytes(generator.choices(b"abc", k=generator.randint(1, 90))) * generator.randint(1, 2)
        n = len(text)

        def shared(i, j):
            return next((k for k in range(n) if max(i, j) + k >= n or text[i + k] != text[j + k]), 0)

        expected = [max((shared(i, j) for j in range(n) if j != i), default=0) for i in range(n)]
        assert run_index.RunLengthIndex(np.frombuffer(text, np.uint8)).matches().tolist() == expected


@pytest.mark.parametrize("indexed", [8000, 1])
def test_repeated_passages_match_counting_all_strings(spark, indexed):
    docs = documents(spark)
    texts = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    size = repeats.LENGTH
    counts = Counter(t[p : p + size] for _, t in texts for p in range(len(t) - size + 1))
    expected = Counter()
    for doc_id, text in texts:
        gone = np.zeros(len(text), dtype=bool)
        for p in range(len(text) - size + 1):
            if counts[text[p : p + size]] > 1:
                gone[p : p + size] = True
        spans = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        kept = np.frombuffer(text, dtype=np.uint8)[~gone].tobytes()
        expected[doc_id, len(text), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()] += 1
    assert Counter(map(tuple, repeats.remove_repeats(docs, indexed).collect())) == expected


def test_memory_of_the_search_does_not_grow_with_its_blocks():
    size, blocks = 250, 16000
    shared = np.random.default_rng(5).integers(97, 123, (blocks // 2, size), dtype=np.uint8)
    # Pairs of blocks with one anchor differ in their first 50 bytes only.
    texts = [b"ab"[i % 2 : i % 2 + 1] * 50 + shared[i // 2].tobytes() for i in range(blocks)]
    rows = pa.RecordBatch.from_pydict({
        "anchor": np.arange(blocks) // 2, "copies": np.full(blocks, 1), "variants": np.full(blocks, 2),
        "row": np.arange(blocks), "start": np.zeros(blocks, dtype=np.int64), "length": np.full(blocks, 50 + size), "text": texts,
    })
    tracemalloc.start()
    found = [list(b.to_pydict().values()) for b in repeats._search(rows.slice(at, 999) for at in range(0, blocks, 999))]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sorted(r for b in found for r in zip(*b, strict=True)) == [(i, 50, 50 + size) for i in range(blocks)]
    assert peak < 100e6


def test_empty_tables(spark):
    none = documents(spark, 0)
    assert exact_dedup.resolve(none).count() == 0
    assert jaccard_join.link(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0
