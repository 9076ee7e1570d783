"""Business labels derived from measures. CASE branches run in order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label sets the quality checks accept.
PRICE_SEGMENTS = ("HIGH_VALUE", "MEDIUM_VALUE", "STANDARD_VALUE")
STOCK_STATUSES = ("OUT_OF_STOCK", "LOW_STOCK", "HEALTHY")
DELIVERY_STATUSES = ("IN_TRANSIT", "ON_TIME", "LATE")
REPLENISHMENT_PRIORITIES = ("CRITICAL", "URGENT", "WARNING", "STABLE")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def price_segment(price: Column | str) -> Column:
    """Above 500 is high value, above 100 medium, anything else (NULL too) standard."""
    p = _col(price)
    return (
        F.when(p > 500, "HIGH_VALUE")
        .when(p > 100, "MEDIUM_VALUE")
        .otherwise("STANDARD_VALUE")
    )


def stock_status(quantity: Column | str, threshold: Column | str) -> Column:
    """Zero is out of stock, at or below the threshold is low, else healthy.

    A NULL quantity or threshold falls through to healthy, and a negative
    quantity is low rather than out of stock.
    """
    q, t = _col(quantity), _col(threshold)
    return (
        F.when(q == 0, "OUT_OF_STOCK")
        .when(q <= t, "LOW_STOCK")
        .otherwise("HEALTHY")
    )


def delivery_delay_days(actual: Column | str, expected: Column | str) -> Column:
    """Days between expected and actual delivery; negative when early."""
    return F.datediff(_col(actual), _col(expected)).cast("bigint")


def delivery_status(actual: Column | str, expected: Column | str) -> Column:
    """In transit without an actual date, on time when not after the expected
    date, otherwise late (including a missing expected date)."""
    a, e = _col(actual), _col(expected)
    return (
        F.when(a.isNull(), "IN_TRANSIT")
        .when(a <= e, "ON_TIME")
        .otherwise("LATE")
    )


def replenishment_priority(status: Column | str, segment: Column | str) -> Column:
    s, g = _col(status), _col(segment)
    return (
        F.when((s == "OUT_OF_STOCK") & (g == "HIGH_VALUE"), "CRITICAL")
        .when(s == "OUT_OF_STOCK", "URGENT")
        .when(s == "LOW_STOCK", "WARNING")
        .otherwise("STABLE")
    )


def flag(condition: Column) -> Column:
    """A 0/1 integer flag; NULL conditions give 0."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0)).cast("int")
