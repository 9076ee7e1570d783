"""Demand forecasts and late-delivery risk.

Both run as distributed Spark jobs: the forecast is a closed-form weighted
aggregate per (product, region), the risk model a Spark ML pipeline whose
training and scoring are ordinary distributed stages.
"""

from __future__ import annotations

import logging
from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.plans.layer_jobs import lazy_silver
from shelfwise.plans.sales import store_attribute
from shelfwise.session import configure, new_run_folder
from shelfwise.sources.store import TableStore

log = logging.getLogger(__name__)

HORIZON_WEEKS = 4
SMOOTHING = 0.3


def level_weight(day: str, first: date, last: date, alpha: float) -> Column:
    """What a unit sold on ``day`` adds to the smoothed weekly level at the end of a
    history from ``first`` to ``last``, in weeks counted back from its last day."""
    oldest = (last - first).days // 7
    age = F.floor(F.datediff(F.lit(last), F.col(day)) / 7)
    return F.pow(F.lit(1 - alpha), age.cast("double")) * F.when(age == oldest, 1.0).otherwise(alpha)


def weekly_demand_forecast(
    sales: DataFrame, stores: DataFrame, horizon: int = HORIZON_WEEKS, alpha: float = SMOOTHING
) -> DataFrame:
    """Unit forecast per (product, region) for the ``horizon`` weeks after the
    history: the exponentially smoothed weekly level, s_1 = x_1 and
    s_w = alpha x_w + (1 - alpha) s_(w-1), carried flat.

    The history is every dated sale, in weeks counted back from the last sale
    day, so the latest week is a full one. The level is a fixed weighted sum of
    the weekly units, so each sale adds its units times its week's weight in one
    aggregate; weeks without sales need no rows.
    """
    region = store_attribute(stores, "region")
    sold = sales.where(F.col("product_id").isNotNull() & F.col("transaction_date").isNotNull())
    first, last = sold.agg(F.min("transaction_date"), F.max("transaction_date")).first()
    first, last = first or date(1970, 1, 1), last or date(1970, 1, 1)
    weight = level_weight("transaction_date", first, last, alpha)
    per_store = sold.groupBy("store_id", "product_id").agg(
        F.sum(F.coalesce(F.col("quantity_sold"), F.lit(0)).cast("double") * weight).alias("level"),
        F.sum("quantity_sold").alias("units"),
    )
    j = per_store.join(region, "store_id", "left")
    per_region = j.groupBy("product_id", "region").agg(
        F.sum("level").alias("level"), F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("history_units")
    )
    starts = [last + timedelta(days=1 + 7 * i) for i in range(horizon)]
    return per_region.select(
        "product_id",
        "region",
        F.explode(F.array(*[F.lit(d) for d in starts])).alias("week_start"),
        F.col("level").alias("forecast_units"),
        "history_units",
    )


BASELINE_WEEKS = 4


def backtest_forecast(
    sales: DataFrame, stores: DataFrame, horizon: int = HORIZON_WEEKS, alpha: float = SMOOTHING
) -> DataFrame:
    """Forecast the last ``horizon`` whole weeks from earlier sales only, beside what
    was sold and a baseline, the mean of the four weeks before them.

    History, baseline and actual units are sums over disjoint days, so one pass over
    the sales yields them all.
    """
    sold = sales.where(F.col("product_id").isNotNull() & F.col("transaction_date").isNotNull())
    first, last = sold.agg(F.min("transaction_date"), F.max("transaction_date")).first()
    first, last = first or date(1970, 1, 1), last or date(1970, 1, 1)
    monday = first + timedelta(days=-first.weekday() % 7)
    end = last - timedelta(days=(last.weekday() + 1) % 7)
    weeks = max(0, min(horizon, ((end - monday).days + 1) // 7))
    start = end + timedelta(days=1 - 7 * weeks)
    starts = [start + timedelta(days=7 * i) for i in range(weeks)]
    units = F.coalesce(F.col("quantity_sold"), F.lit(0)).cast("bigint")

    def between(since: date, days: int) -> Column:
        until = since + timedelta(days=days - 1)
        in_days = F.col("transaction_date").between(F.lit(since), F.lit(until))
        return F.sum(F.when(in_days, units).otherwise(0))

    weighted = units.cast("double") * level_weight("transaction_date", first, start - timedelta(days=1), alpha)
    per_store = sold.where(F.col("transaction_date") <= F.lit(end)).groupBy("store_id", "product_id").agg(
        F.sum(F.when(F.col("transaction_date") < F.lit(start), weighted).otherwise(0.0)).alias("level"),
        between(start - timedelta(days=7 * BASELINE_WEEKS), 7 * BASELINE_WEEKS).alias("before"),
        *[between(week, 7).alias(f"week_{i}") for i, week in enumerate(starts)],
    )
    sums = ["level", "before", *[f"week_{i}" for i in range(weeks)]]
    per_region = per_store.join(store_attribute(stores, "region"), "store_id", "left").groupBy("region", "product_id").agg(
        *[F.sum(c).alias(c) for c in sums]
    )
    actual = F.array(*[F.struct(F.lit(week).alias("week_start"), F.col(f"week_{i}").alias("actual_units")) for i, week in enumerate(starts)])
    return per_region.select(
        "region",
        "product_id",
        F.inline(actual.cast("array<struct<week_start:date,actual_units:bigint>>")),
        (F.col("before") / float(BASELINE_WEEKS)).alias("baseline_units"),
        F.greatest(F.col("level"), F.lit(0.0)).alias("forecast_units"),
    )


def forecast_errors(backtest: DataFrame) -> DataFrame:
    """Squared errors of forecast and baseline per region and week."""
    def squared(c: str) -> Column:
        return F.sum(F.pow(F.col(c) - F.col("actual_units"), F.lit(2.0)))

    return backtest.groupBy("region", "week_start").agg(
        squared("forecast_units").alias("forecast_squared_error"),
        squared("baseline_units").alias("baseline_squared_error"),
    )


TRAIN_BEFORE = date(2026, 3, 1)
CATEGORICAL = ("carrier", "warehouse_id", "store_state", "weekday")
NUMERIC = ("lead_days", "lead_missing", "quantity")


def risk_features(shipments: DataFrame, stores: DataFrame) -> DataFrame:
    """Features known when a shipment leaves: lane, carrier, weekday, promised
    lead time and size. Never the actual date or the status."""
    state = store_attribute(stores, "state", "store_state")
    s = shipments.join(state, "store_id", "left")
    lead = F.datediff("expected_delivery_date", "shipment_date")
    return s.select(
        "shipment_id",
        "shipment_date",
        "delivery_status",
        F.coalesce(F.col("carrier"), F.lit("unknown")).alias("carrier"),
        F.coalesce(F.col("warehouse_id"), F.lit("unknown")).alias("warehouse_id"),
        F.coalesce(F.col("store_state"), F.lit("unknown")).alias("store_state"),
        F.coalesce(F.dayofweek("shipment_date").cast("string"), F.lit("unknown")).alias("weekday"),
        F.coalesce(lead, F.lit(0)).cast("double").alias("lead_days"),
        F.when(lead.isNull(), 1.0).otherwise(0.0).alias("lead_missing"),
        F.greatest(F.coalesce(F.col("quantity_shipped"), F.lit(0)), F.lit(0)).cast("double").alias("quantity"),
    )


def late_risk(shipments: DataFrame, stores: DataFrame, train_before: date = TRAIN_BEFORE) -> tuple[DataFrame, float | None]:
    """Train on shipments dated before ``train_before`` that were delivered,
    score every shipment dated on or after it; returns the scores and the
    AUC over scored shipments that were delivered."""
    feats = risk_features(shipments, stores)
    delivered = F.col("delivery_status").isin("ON_TIME", "LATE")
    label = F.when(F.col("delivery_status") == "LATE", 1.0).otherwise(0.0)
    train = feats.where((F.col("shipment_date") < F.lit(train_before)) & delivered).withColumn("label", label)
    scored_rows = feats.where(F.col("shipment_date") >= F.lit(train_before))
    stages = [
        StringIndexer(inputCols=list(CATEGORICAL), outputCols=[f"{c}_ix" for c in CATEGORICAL], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_oh" for c in CATEGORICAL],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=[f"{c}_oh" for c in CATEGORICAL] + list(NUMERIC), outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ]
    # A fitted model holds its training summary and with it the session, which tasks
    # cannot receive once anything was observed in it. A stored model has no summary.
    path = new_run_folder(shipments.sparkSession, "late-risk-model")
    Pipeline(stages=stages).fit(train).save(path)
    model = PipelineModel.load(path)
    scored = model.transform(scored_rows).withColumn("late_probability", vector_to_array("probability")[1])
    evaluated = scored.where(delivered).withColumn("label", label)
    auc = None
    if not evaluated.isEmpty():
        auc = BinaryClassificationEvaluator(rawPredictionCol="late_probability", labelCol="label").evaluate(evaluated)
    return scored.select("shipment_id", "late_probability"), auc


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next four weeks' unit demand per product and region."""
    configure(spark)
    s = lazy_silver(spark, folder)
    return weekly_demand_forecast(s["silver_sales"], s["silver_store_locations"])


def demand_forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """The forecast of the last four whole weeks beside what was sold. Its errors per
    region and week are stored next to it."""
    configure(spark)
    s = lazy_silver(spark, folder)
    store = TableStore(spark, new_run_folder(spark, "forecast-backtest"))
    backtest = store.write(backtest_forecast(s["silver_sales"], s["silver_store_locations"]), "models", "forecast_backtest")
    store.write(forecast_errors(backtest), "models", "forecast_backtest_errors")
    return backtest


def late_delivery_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Late probability of shipments dated from March 2026, learned from
    earlier delivered shipments. The achieved AUC is logged and stored as a
    one-row metrics table next to the stored scores."""
    configure(spark)
    s = lazy_silver(spark, folder)
    scores, auc = late_risk(s["silver_shipments"], s["silver_store_locations"])
    log.warning("late_delivery_risk AUC over delivered scored shipments: %s", auc)
    store = TableStore(spark, new_run_folder(spark, "late-risk"))
    metrics = spark.createDataFrame([("auc_delivered_scored", auc)], "metric string, value double")
    store.write(metrics, "models", "late_delivery_risk_metrics")
    return store.write(scores, "models", "late_delivery_risk_scores")
