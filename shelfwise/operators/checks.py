"""Declarative data checks evaluated as Spark aggregates.

A check fails when it finds violations:

* ``unique``: distinct non-NULL values occurring more than once;
* ``not_null``: rows where the column is NULL;
* ``accepted_values``: distinct non-NULL values outside a list;
* ``relationships``: child rows whose non-NULL value matches no parent value.

A suite reads every model once and shuffles once: each row hands out the values
its model's checks look at, tagged with what they are for, and values are counted
per tag where they are read. A parent's keys meet the children's values in the same
count. Only the small report reaches the driver.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPORT_SCHEMA = "layer string, model string, column_name string, check_name string, failures bigint, status string"


@dataclass(frozen=True)
class Check:
    model: str
    column: str
    kind: str  # unique | not_null | accepted_values | relationships
    values: tuple[str, ...] = ()
    parent_model: str | None = None
    parent_column: str | None = None
    severity: str = "error"  # error blocks a gate; warn is reported only


@dataclass
class Suite:
    layer: str
    checks: list[Check] = field(default_factory=list)

    def __len__(self) -> int:
        return len(self.checks)


def run_suite(suite: Suite, models: Mapping[str, DataFrame]) -> DataFrame:
    """The suite's report: one row per check with its failure count and status
    ('pass' when there are no failures, else 'fail'). Severity does not change
    the status; it only decides whether a failure blocks a gate."""
    # A subject is a column to be checked by itself, or a column together with its parent's.
    subjects: dict[tuple, int] = {}
    uses: dict[str, list[Column]] = {}

    def use(model: str, column: str, subject: int, parent: bool) -> None:
        counted = [F.lit(0 if parent else 1).alias("rows"), F.lit(1 if parent else 0).alias("parents")]
        uses.setdefault(model, []).append(F.struct(F.lit(subject).alias("subject"), F.col(column).cast("string").alias("value"), *counted))

    rows = []
    foreign = F.lit(False)
    for check in suite.checks:
        key = (check.model, check.column, check.parent_model, check.parent_column)
        if key not in subjects:
            subjects[key] = len(subjects)
            use(check.model, check.column, subjects[key], parent=False)
            if check.parent_model:
                use(check.parent_model, check.parent_column, subjects[key], parent=True)
        if check.kind == "accepted_values":
            foreign = foreign | ((F.col("subject") == subjects[key]) & ~F.col("value").isin(*check.values))
        texts = zip(("layer", "model", "column_name", "check_name"), (suite.layer, check.model, check.column, check.kind), strict=True)
        rows.append(F.struct(F.lit(subjects[key]).alias("subject"), *[F.lit(text).alias(name) for name, text in texts]))
    handed_out = reduce(DataFrame.union, [models[model].select(F.inline(F.array(*of))) for model, of in uses.items()])
    values = handed_out.groupBy("subject", "value").agg(F.sum("rows").alias("rows"), F.sum("parents").alias("parents"))
    known = F.col("value").isNotNull()
    found = values.groupBy("subject").agg(
        F.count_if(known & (F.col("rows") > 1)).alias("unique"),
        F.sum(F.when(~known, F.col("rows"))).alias("not_null"),
        F.count_if(known & foreign).alias("accepted_values"),
        F.sum(F.when(known & (F.col("parents") == 0), F.col("rows"))).alias("relationships"),
    )
    kinds = ("unique", "not_null", "accepted_values", "relationships")
    failures = F.coalesce(*[F.when(F.col("check_name") == kind, F.col(kind)) for kind in kinds], F.lit(0))
    # One row per check.
    checks = handed_out.sparkSession.range(0, 1, 1, 1).select(F.inline(F.array(*rows)))
    report = checks.join(F.broadcast(found), "subject", "left").withColumn("failures", failures.cast("bigint"))
    status = F.when(F.col("failures") == 0, "pass").otherwise("fail").alias("status")
    return report.select("layer", "model", "column_name", "check_name", "failures", status)


def suite_sql(suite: Suite) -> str:
    """Expected-result SQL (DuckDB dialect) of a suite's report, over relations named
    like the suite's models."""
    parts = []
    for k in suite.checks:
        if k.kind == "unique":
            failures = (
                f"(SELECT count(*) FROM (SELECT {k.column} FROM {k.model} WHERE {k.column} IS NOT NULL "
                f"GROUP BY {k.column} HAVING count(*) > 1))"
            )
        elif k.kind == "not_null":
            failures = f"(SELECT count(*) FROM {k.model} WHERE {k.column} IS NULL)"
        elif k.kind == "accepted_values":
            values = ", ".join(f"'{v}'" for v in k.values)
            failures = (
                f"(SELECT count(DISTINCT {k.column}) FROM {k.model} "
                f"WHERE {k.column} IS NOT NULL AND {k.column} NOT IN ({values}))"
            )
        else:
            failures = (
                f"(SELECT count(*) FROM {k.model} c WHERE c.{k.column} IS NOT NULL AND NOT EXISTS "
                f"(SELECT 1 FROM {k.parent_model} p WHERE p.{k.parent_column} = c.{k.column}))"
            )
        parts.append(
            f"SELECT '{suite.layer}' AS layer, '{k.model}' AS model, '{k.column}' AS column_name, "
            f"'{k.kind}' AS check_name, CAST({failures} AS BIGINT) AS failures, "
            f"CASE WHEN {failures} = 0 THEN 'pass' ELSE 'fail' END AS status"
        )
    return "\nUNION ALL\n".join(parts)
