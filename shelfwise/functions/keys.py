"""Surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_PART = "__NULL__"


def surrogate_key(*cols: Column | str) -> Column:
    """Lower-case hex MD5 of the parts joined by '-'.

    Each part is cast to text (dates as yyyy-MM-dd), upper-cased and trimmed,
    and a NULL part is spelled ``__NULL__``; ``concat_ws`` would otherwise drop
    it. Parts are not escaped, so ('A-B', 'C') and ('A', 'B-C') share a key,
    which keeps keys compatible with those already stored.
    """
    parts = [
        F.coalesce(F.trim(F.upper((F.col(c) if isinstance(c, str) else c).cast("string"))), F.lit(NULL_PART))
        for c in cols
    ]
    return F.md5(F.concat_ws("-", *parts))
