"""Text-to-type conversion of landed values.

Landed point-of-sale rows and worksheet cells arrive as text. These rules turn
them into typed values without a Python round trip: each check is a regular
expression plus a ``try_cast``, so a bad value becomes NULL (or a reject
reason) instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end in \\z, the very end of the text: $ would let a final line break pass.

# Spellings of a missing value written by the extractors, after trimming spaces.
NULL_TOKENS = ("", "None", "nan", "NaN", "NaT")

_DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
_WHOLE_TEXT = r"^([+-]?[0-9]+)(\.0*)?\z"
_TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"

# Day-first sheet date layouts, with the (year, month, day) group of each match.
DAY_FIRST_DATE_LAYOUTS = (
    (r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z", (3, 2, 1)),  # d/M/yyyy
    (r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})\z", (3, 2, 1)),  # d-M-yyyy
    (r"^([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})\z", (3, 2, 1)),  # d.M.yyyy
    (r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z", (1, 2, 3)),  # yyyy-MM-dd
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_text(c: Column | str) -> Column:
    """True when a landed text value means 'no value'."""
    v = _col(c)
    return v.isNull() | F.trim(v).isin(*NULL_TOKENS)


# The patterns below match no spelling of a missing value, so those become NULL too.


def parse_whole_number(c: Column | str) -> Column:
    """A decimal number with a zero fraction ('3', '3.0', '-1') as bigint."""
    # Other text gives no digits, which are no number.
    return F.regexp_extract(F.trim(_col(c)), _WHOLE_TEXT, 1).try_cast("bigint")


def parse_decimal(c: Column | str, precision: int, scale: int = 2) -> Column:
    """A decimal number rounded half away from zero to ``scale`` places.

    NULL when the text is not a number or the value does not fit.
    """
    v = F.trim(_col(c))
    return F.when(v.rlike(_DECIMAL_TEXT), v.try_cast(f"decimal({precision},{scale})"))


def parse_sale_timestamp(c: Column | str) -> Column:
    """'yyyy-MM-dd HH:mm:ss' with an optional fraction of up to six digits and
    a space or 'T' between date and time, as a wall-clock timestamp."""
    v = F.trim(_col(c))
    return F.when(v.rlike(_TIMESTAMP_TEXT), v.try_cast("timestamp_ntz"))


def parse_day_first_date(c: Column | str) -> Column:
    """Parse a whole, untrimmed value in one of the day-first layouts.

    Impossible days (31/02/2020), other spellings and NULL give NULL.
    """
    v = _col(c)
    out = F.lit(None).cast("date")
    for pattern, (y, m, d) in reversed(DAY_FIRST_DATE_LAYOUTS):
        iso = F.concat_ws(
            "-",
            F.regexp_extract(v, pattern, y),
            F.lpad(F.regexp_extract(v, pattern, m), 2, "0"),
            F.lpad(F.regexp_extract(v, pattern, d), 2, "0"),
        )
        out = F.when(v.rlike(pattern), F.try_to_date(iso, "yyyy-MM-dd")).otherwise(out)
    return out
