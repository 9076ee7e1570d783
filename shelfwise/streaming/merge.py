"""Keyed max-merge of a micro-batch into a stored table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from shelfwise.operators.dedup import latest_per_key
from shelfwise.sources.store import TableStore


def merge_greatest(
    store: TableStore, name: str, batch: DataFrame, keys: Sequence[str], order: Sequence[Column], divided_by: str
) -> DataFrame:
    """Store, per key, the greatest row in ``order`` among the stored rows and
    the batch. Idempotent and commutative, so the stored result does not
    depend on how input was split into batches or on a batch being replayed.

    Only the parts of the table (by ``divided_by``) that the batch touches are rewritten."""

    def greatest(stored: DataFrame | None, new: DataFrame) -> DataFrame:
        rows = new if stored is None else stored.select(*new.columns).unionByName(new)
        return latest_per_key(rows, list(keys), order)

    staged = store.write(batch, "staging", name)
    merged = store.merge_parts(staged, "stream", name, keys, divided_by, greatest)
    store.drop_replaced_parts("stream", name)
    return merged
