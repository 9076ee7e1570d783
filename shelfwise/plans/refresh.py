"""Layered refresh: bronze, silver and gold with a quality gate after each.

Bronze models are lazy projections of the raw tables. Silver tables are stored
and maintained incrementally: a run looks up the mark noted with the stored version,
takes only raw rows strictly newer than it, ranks and cleans them and upserts
them by the cleaned key; an empty delta leaves the stored table untouched.
Each gold mart remembers the silver versions it was built from and recomputes the
days that changed since, also after a run that stopped part-way.
After each layer its checks run; a failing blocking check stops the run before
the next layer, leaving the failed layer written.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.checks import REPORT_SCHEMA, run_suite
from shelfwise.operators.incremental import high_water_mark, newer_than_mark, upsert
from shelfwise.plans.bronze import bronze
from shelfwise.plans.marts import MARTS, refresh_mart
from shelfwise.plans.quality import SUITES
from shelfwise.plans.silver import SILVER_MODELS, SilverModel, silver
from shelfwise.sources.landed import RawInput
from shelfwise.sources.store import TableStore

MARK = "high_water_mark"  # observed while a silver version is written and noted beside it
LAYERS = ("bronze", "silver", "gold")
LAYER_SUMMARY_SCHEMA = "layer string, checks int, failed_checks int, status string"


@dataclass
class LayerOutcome:
    layer: str
    checks: int
    failed_checks: int | None
    status: str  # passed | failed | skipped


def write_silver(store: TableStore, rows: DataFrame, model: SilverModel) -> None:
    """Store ``rows`` as the whole silver table."""
    if model.divided_by:
        store.write_parts(rows, "silver", model.name, model.divided_by)
    else:
        store.write(rows, "silver", model.name)


def upsert_silver(store: TableStore, delta: DataFrame, model: SilverModel) -> None:
    """Upsert stored delta rows; tables kept in parts rewrite only the parts concerned."""
    if model.divided_by:
        store.merge_parts(
            delta, "silver", model.name, model.upsert_keys, model.divided_by,
            lambda stored, new: upsert(stored, new, model.upsert_keys),
        )
    else:
        store.write(upsert(store.read("silver", model.name), delta, model.upsert_keys), "silver", model.name)


@dataclass
class Refresh:
    """One refresh run over a set of typed raw tables into a table store."""

    spark: SparkSession
    store: TableStore
    raw: dict[str, RawInput | DataFrame]  # typed raw tables, or landed rows typed on demand
    run_ts: datetime = field(default_factory=lambda: datetime.now(timezone.utc))
    warn: frozenset = frozenset()  # (model, column, check) triples that only warn

    def raw_rows(self, name: str, where=None) -> DataFrame:
        """Typed raw rows of one table, filtered before typing when possible."""
        source = self.raw[name]
        if isinstance(source, RawInput):
            return source.rows(where)
        return source if where is None else source.where(where)

    # -- bronze
    def bronze_models(self) -> dict[str, DataFrame]:
        return {f"bronze_{n}": bronze(self.raw_rows(n), n, self.run_ts) for n in self.raw}

    # -- silver
    def refresh_silver_table(self, name: str, full_refresh: bool = False, known_nonempty: bool = False) -> bool:
        """Refresh one silver table; returns whether a new version was written.

        ``full_refresh`` rebuilds from every raw row, ignoring the mark.
        """
        model = SILVER_MODELS[name]
        stored = self.store.current_path("silver", name)
        mark = None if full_refresh or stored is None else self.stored_mark(stored)
        delta_raw = self.raw_rows(model.raw, newer_than_mark(mark))
        listing = None if stored is None else self.store.listing(stored)
        # Changes that a stopped replay left beside the parts are worked in even without new rows.
        settled = listing is None or not listing.changes
        if stored is not None and settled and not full_refresh and not known_nonempty and delta_raw.isEmpty():
            return False
        delta = silver(model, bronze(delta_raw, model.raw, self.run_ts, keep_source=True), self.run_ts)
        newest = Observation()
        delta = delta.observe(newest, F.max(F.unix_micros("ingestion_timestamp")).alias(MARK))
        if stored is None or full_refresh:
            write_silver(self.store, delta, model)
        else:
            upsert_silver(self.store, self.store.write(delta, "staging", name), model)
        marks = [x for x in (mark, newest.get[MARK]) if x is not None]
        self.store.note(self.store.current_path("silver", name), MARK, json.dumps(max(marks, default=None)))
        return True

    def stored_mark(self, version: str) -> int | None:
        """The version's high-water mark, as noted when it was written; versions without a note are read."""
        noted = self.store.noted(version, MARK)
        return high_water_mark(self.store.read_version(version)) if noted is None else json.loads(noted)

    def refresh_silver(self, full_refresh: bool = False) -> bool:
        changed = False
        for name in SILVER_MODELS:
            changed |= self.refresh_silver_table(name, full_refresh)
        return changed

    def silver_models(self) -> dict[str, DataFrame]:
        return {name: self.store.read("silver", name) for name in SILVER_MODELS}

    # -- gold
    def refresh_gold(self) -> bool:
        """Bring every mart up to the current silver tables; returns whether one was not."""
        return any([refresh_mart(self.store, mart) for mart in MARTS])

    def gold_models(self) -> dict[str, DataFrame]:
        return {mart.name: self.store.read("gold", mart.name) for mart in MARTS}

    # -- checks
    def check(self, layer: str, models: dict[str, DataFrame]) -> tuple[list, list]:
        """Run a layer's suite, store its report when it differs from the stored
        one, and return the report rows (at most 20) and the blocking failures."""
        suite = SUITES[layer](self.warn)
        rows = run_suite(suite, models).collect()
        stored = self.store.read("quality", f"{layer}_report")
        if stored is None or sorted(map(tuple, stored.collect())) != sorted(map(tuple, rows)):
            self.store.write(self.spark.createDataFrame(rows, REPORT_SCHEMA), "quality", f"{layer}_report")
        blocking = {(c.model, c.column, c.kind) for c in suite.checks if c.severity != "warn"}
        failed = [r for r in rows if r["status"] == "fail" and (r["model"], r["column_name"], r["check_name"]) in blocking]
        return rows, failed

    # -- the gated run
    def run(self, full_refresh: bool = False) -> list[LayerOutcome]:
        outcomes: list[LayerOutcome] = []
        blocked = False
        for layer in LAYERS:
            n_checks = len(SUITES[layer](self.warn))
            if blocked:
                outcomes.append(LayerOutcome(layer, n_checks, None, "skipped"))
                continue
            if layer == "bronze":
                models = self.bronze_models()
            elif layer == "silver":
                self.refresh_silver(full_refresh)
                models = self.silver_models()
            else:
                self.refresh_gold()
                models = self.gold_models()
            rows, failed = self.check(layer, models)
            n_failed = sum(1 for r in rows if r["status"] == "fail")
            blocked = bool(failed)
            outcomes.append(LayerOutcome(layer, n_checks, n_failed, "failed" if blocked else "passed"))
        return outcomes


def outcomes_frame(spark: SparkSession, outcomes: list[LayerOutcome]) -> DataFrame:
    return spark.createDataFrame(
        [(o.layer, o.checks, o.failed_checks, o.status) for o in outcomes], LAYER_SUMMARY_SCHEMA
    )

