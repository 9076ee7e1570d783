import pytest

from shelfwise.plans import layer_jobs
from shelfwise.plans.gold import GOLD_SQL, with_gold_sql
from shelfwise.plans.quality import quality_report_sql
from tests.frames import assert_same, duck


@pytest.mark.parametrize("name", sorted(GOLD_SQL))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_gold_matches_expected_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    df = layer_jobs.lazy_gold(layer_jobs.lazy_silver(spark, folder))[name]
    assert_same(df, duck(folder), with_gold_sql(f"SELECT * FROM {name}"))


@pytest.mark.parametrize("layer", ["bronze", "silver", "gold"])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_quality_report_matches_expected_sql(spark, request, which, layer):
    folder = request.getfixturevalue(which)
    job = getattr(layer_jobs, f"quality_report_{layer}")
    assert_same(job(spark, folder), duck(folder), quality_report_sql(layer))


def test_regional_demand_sums_sales_once(spark, sf001):
    df = layer_jobs.lazy_gold(layer_jobs.lazy_silver(spark, sf001))["gold_regional_demand"]
    assert df._jdf.queryExecution().optimizedPlan().toString().count("Aggregate [") == 1
