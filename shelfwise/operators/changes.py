"""What differs between two versions of a stored table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def changed_groups(before: DataFrame, after: DataFrame, by: Column, columns: Sequence[str]) -> DataFrame:
    """``group``: the values of ``by`` whose rows differ in ``columns``; repeated rows count, order does not.

    Each row counts with a hash of its values, positive in one version and negative in the other,
    so one grouping with partial sums tells the groups apart. NULL is a group too.
    """
    values = [x for c in columns for x in (F.col(c), F.col(c).isNull())]
    sides = [
        df.select(by.alias("group"), F.lit(sign).alias("sign"), F.xxhash64(*values).alias("hash"))
        for df, sign in ((before, -1), (after, 1))
    ]
    # Halves of the hash, so that their sums stay within 64 bits.
    halves = (F.lit(1), F.col("hash").bitwiseAND(0xFFFFFFFF), F.shiftright("hash", 32))
    sums = sides[0].union(sides[1]).groupBy("group").agg(
        *[F.sum(F.col("sign") * half).alias(f"sum{i}") for i, half in enumerate(halves)]
    )
    return sums.where("sum0 != 0 or sum1 != 0 or sum2 != 0").select("group")
