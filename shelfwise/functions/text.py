"""Key and text cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_id(c: Column | str) -> Column:
    """Clean form of an id: upper case after trimming outer spaces.

    Spark's ``trim`` removes U+0020 only, so tabs and other whitespace stay;
    ``upper`` applies full Unicode case mapping.
    """
    return F.upper(F.trim(F.col(c) if isinstance(c, str) else c))


def trim_text(c: Column | str) -> Column:
    """Descriptive text with outer spaces removed and case kept."""
    return F.trim(F.col(c) if isinstance(c, str) else c)
