"""Counts of repeated rows on made-up tables."""

from pyspark.sql import functions as F

from shelfwise.plans.data_health import exact_repeats


def test_rows_repeat_only_if_every_value_does(spark):
    rows = [("a", "b", 1), ("a", "b", 1), ("a,b", None, 1), ("a", None, 1), (None, "a", 1), (None, "a", 1), ("a", "", 1), ("a", "null", 1)]
    table = spark.createDataFrame(rows, "x string, y string, micros long").withColumn("at", F.timestamp_micros("micros"))
    late = table.limit(1).withColumn("at", F.timestamp_micros(F.lit(2)))
    assert [tuple(r) for r in exact_repeats({"t": table.union(late)}).collect()] == [("t", 9, 7, 2)]


def test_tasks_hold_digests_instead_of_rows(spark):
    table = spark.range(10).selectExpr("id", "repeat('wide', 100) as wide")
    plan = exact_repeats({"t": table})._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [" in plan and "Aggregate [id#" not in plan
