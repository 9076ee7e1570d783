"""Shards fit their limit, split only where they must, and hold every document once."""

from collections import defaultdict

import pytest

from shelfwise.llm import sharding
from tests.llm.rows import documents


@pytest.mark.parametrize("pass_bits", [16, 2])
def test_only_oversized_buckets_split(spark, monkeypatch, pass_bits):
    monkeypatch.setattr(sharding, "PASS_BITS", pass_bits)
    rows = spark.range(600).selectExpr("id as doc_id", "repeat('é', cast(id % 50 as int)) as text")
    found = sharding.assign(rows, 1500).collect()
    assert sorted(r.doc_id for r in found) == list(range(600))
    sizes = defaultdict(int)
    for row in found:
        assert row.bytes == len(row.text.encode())
        sizes[row.shard] += row.bytes
    assert all(row.shard_bytes == sizes[row.shard] <= 1500 for row in found)
    for shard in sizes:
        # The bucket that a shard was split from did not fit.
        assert sum(size for other, size in sizes.items() if other.startswith(shard[:-1])) > 1500
        assert not any(other != shard and other.startswith(shard) for other in sizes)


def test_odd_rows_and_large_documents(spark):
    docs = documents(spark)
    found = sharding.assign(docs, 2000).collect()
    assert len(found) == docs.count()
    for row in found:
        alone = {r.text for r in found if r.shard == row.shard} == {row.text}
        assert row.shard_bytes <= 2000 or alone
    assert {r.shard for r in sharding.assign(docs, 1 << 30).collect()} == {"all"}
    assert sharding.assign(documents(spark, 0)).count() == 0
