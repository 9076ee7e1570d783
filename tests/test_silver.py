import pytest

from shelfwise.plans.silver import SILVER_SQL
from shelfwise.plans.layer_jobs import lazy_silver
from tests.frames import assert_same, duck

AUDIT = ("bronze_ingested_at", "_transformed_at")


@pytest.mark.parametrize("name", sorted(SILVER_SQL))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_silver_matches_expected_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    df = lazy_silver(spark, folder)[name]
    assert_same(df, duck(folder), SILVER_SQL[name], drop=AUDIT)
