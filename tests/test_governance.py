import pytest

from tests.builders import small_sources
from vitrine.plans import aggregates, catalogue, governance
from vitrine.plans.warehouse import Warehouse


@pytest.fixture
def daily_and_stores(spark):
    w = Warehouse(small_sources(spark))
    return aggregates.store_daily(w.fact_store_sales, w.dim_store), w.dim_store


def test_store_manager_sees_one_store_without_margins(daily_and_stores):
    daily, _ = daily_and_stores
    view = governance.role_view(daily, "store_daily", "store_manager", store_id=1)
    assert {r.store_id for r in view.collect()} == {1}
    assert "gross_margin" not in view.columns and "margin_rate" not in view.columns


def test_country_manager_sees_own_country_with_margins(daily_and_stores):
    daily, stores = daily_and_stores
    view = governance.role_view(daily, "store_daily", "country_manager", dim_store=stores,
                                country_code="PU")
    assert {r.store_id for r in view.collect()} == {1, 2}
    assert "gross_margin" in view.columns
    assert governance.role_view(daily, "store_daily", "country_manager", dim_store=stores,
                                country_code="pu").count() == 0


def test_country_views_add_up_to_group(daily_and_stores):
    daily, stores = daily_and_stores
    total = sum(r.net_revenue for r in daily.collect())
    parts = sum(r.net_revenue for code in ("PU", "PD") for r in governance.role_view(
        daily, "store_daily", "country_manager", dim_store=stores, country_code=code).collect())
    assert parts == total


def test_unknown_role_missing_scope_or_table_raise(daily_and_stores):
    daily, _ = daily_and_stores
    with pytest.raises(PermissionError):
        governance.role_view(daily, "store_daily", "intern")
    with pytest.raises(PermissionError):
        governance.role_view(daily, "store_daily", "store_manager")
    with pytest.raises(PermissionError):
        governance.role_view(daily, "store_daily", "logistics")


def test_level1_drops_confidential_columns(spark):
    fact = Warehouse(small_sources(spark)).fact_store_sales
    view = governance.role_view(fact, "fact_store_sales", "marketing")
    assert "cost_amount" not in view.columns and "gross_margin" not in view.columns
    assert "net_amount" in view.columns and view.count() == fact.count()


def test_kpi_audiences(spark):
    w = Warehouse(small_sources(spark))
    assert catalogue.indicator_for(w, 7, "cfo").count() == 3
    with pytest.raises(PermissionError):
        catalogue.indicator_for(w, 7, "marketing")
    assert catalogue.indicator_for(w, 11, "logistics").count() == catalogue.INDICATORS[11][1](w).count()
    assert {r.store_id for r in catalogue.indicator_for(w, 3, "store_manager", store_id=2).collect()} == {2}


def test_managers_see_indicators_of_their_own_stores(spark):
    w = Warehouse(small_sources(spark))
    # Line 16 is of a store outside the dimension, lines 12 and 13 of store 2.
    country = catalogue.all_for(w, "country_manager", country_code="PU").collect()
    assert {r.kpi_number for r in country} == {1, 2, 3, 4, 5, 8, 14, 15, 17}
    revenue = {(r.subject, str(r.period_start)): r.value for r in country if r.kpi_number == 2}
    assert revenue == {("Pays Un", "2026-06-26"): 300.25, ("Pays Un", "2026-06-27"): -0.25}
    repairs = {(r.subject, str(r.period_start)): r.value for r in country if r.kpi_number == 15}
    assert repairs == {("Pays Un", "2026-01-01"): 12.5}
    store = catalogue.all_for(w, "store_manager", store_id=2).collect()
    assert {r.subject for r in store if r.kpi_number in (1, 3, 4, 10)} == {"2"}
    units = {r.subject: r.value for r in catalogue.indicator_for(w, 14, "country_manager", country_code="PU")
             .selectExpr("brand_name AS subject", "CAST(units_sold AS DOUBLE) AS value").collect() if r.value is not None}
    assert units == {"Marque X": 2.0, "Marque Y": 1.0}
    assert catalogue.all_for(w, "country_manager", country_code="??").count() == 0
    for bad in (lambda: catalogue.indicator_for(w, 2, "country_manager"), lambda: catalogue.indicator_for(w, 2, "nobody"),
                lambda: catalogue.indicator_for(w, 8, "store_manager", store_id=1)):
        with pytest.raises(PermissionError):
            bad()
