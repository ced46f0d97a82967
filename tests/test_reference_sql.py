import pytest

from tests.compare import assert_same, duck
from tests.conftest import sample
from vitrine import jobs
from vitrine.plans.reference_sql import available, reference_sql

# Jobs slow enough (streams, model fits, full refresh) to check on one sample only.
HEAVY = {"refresh_warehouse", "online_revenue_live", "upsert_online_order_status",
         "demand_forecast", "demand_model_fit", "demand_predictions", "demand_evaluation"}
STREAMS = {"online_revenue_live", "upsert_online_order_status"}
NAMES = [n for n in available() if n not in STREAMS]


@pytest.fixture(scope="module")
def ducks():
    return {s: duck(sample(s)) for s in ("sf0.001", "odd")}


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_small_sample(spark, ducks, name):
    assert_same(getattr(jobs, name)(spark, sample("sf0.001")), ducks["sf0.001"], reference_sql(name))


@pytest.mark.parametrize("name", [n for n in NAMES if n not in HEAVY])
def test_matches_reference_sql_on_odd_rows(spark, ducks, name):
    assert_same(getattr(jobs, name)(spark, sample("odd")), ducks["odd"], reference_sql(name))
