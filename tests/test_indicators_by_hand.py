"""Indicators of the small extracts, worked out by hand from their rows."""

import datetime as dt
from decimal import Decimal as D

import pytest

from tests.builders import small_sources
from vitrine.plans import aggregates, customers, dimensions, kpis, quality
from vitrine.plans.warehouse import Warehouse

day = dt.date
WEEK, NEXT_WEEK = day(2026, 6, 22), day(2026, 6, 29)      # Mondays
JANUARY, MARCH, JUNE, JULY = (day(2026, m, 1) for m in (1, 3, 6, 7))

# Store 1 sold 3 x 100.00 and 1 x 0.25 (cost unknown) on 26 June, store 2
# -1 x 0.25 and 0 x 7.00 on the 27th, store 4 2 x 5.00 on 2 July.  Stores 1
# and 2 are in Pays Un, store 3 in Pays Deux, store 4 in no known country.
CASES = {
    "sales_count": (lambda w: kpis.sales_count(w.fact_store_sales),
                    {(1, day(2026, 6, 26), 2), (2, day(2026, 6, 27), 2), (4, day(2026, 7, 2), 1)}),
    "net_revenue": (lambda w: kpis.net_revenue(w.fact_store_sales, w.dim_store),
                    {("Pays Un", day(2026, 6, 26), D("300.25")), ("Pays Un", day(2026, 6, 27), D("-0.25"))}),
    "units_sold": (lambda w: kpis.units_sold(w.fact_store_sales),
                   {(1, day(2026, 6, 26), 4), (2, day(2026, 6, 27), -1), (4, day(2026, 7, 2), 2)}),
    "purchase_cost": (lambda w: kpis.purchase_cost(w.fact_store_sales),
                      {(1, WEEK, D("210.00")), (2, WEEK, D("-0.10")), (4, NEXT_WEEK, D("6.00"))}),
    "gross_margin": (lambda w: kpis.gross_margin(w.fact_store_sales),
                     {(1, JUNE, D("90.00")), (2, JUNE, D("-0.15")), (4, JULY, D("4.00"))}),
    # 54.00, and 0.045 rounded away from zero once up and once down.
    "vat_collected": (lambda w: kpis.vat_collected(w.fact_store_sales, w.dim_store), {("Pays Un", JUNE, D("54.00"))}),
    "period_totals": (lambda w: aggregates.period_totals(w.fact_store_sales, w.dim_store, "year"),
                      {("Pays Un", JANUARY, 4, D("300.00"), 3)}),
    "internal_orders": (lambda w: kpis.internal_orders(w.fact_supply),
                        {(2, day(2025, 12, 29), 2), (3, day(2026, 1, 5), 1), (2, day(2026, 1, 5), 1), (1, day(2026, 1, 5), 1)}),
    # Orders received 2 hours after, 1 hour before and 25 hours before they
    # were placed; whole days are rounded down.
    "lead_time": (lambda w: kpis.lead_time(w.fact_supply), {(2, JANUARY, 3, 0.0), (3, JANUARY, 1, -1.0), (1, JANUARY, 1, -2.0)}),
    "repair_cost": (lambda w: kpis.repair_cost(w.fact_returns, w.dim_store),
                    {("Pays Un", JANUARY, 2, D("12.50")), ("Pays Deux", JANUARY, 1, None)}),
    "online_orders": (lambda w: kpis.online_orders(w.fact_online_sales), {(day(2026, 3, 1), 1), (day(2026, 3, 2), 1)}),
    "online_revenue": (lambda w: kpis.online_revenue(w.fact_online_sales),
                       {(1, day(2026, 2, 23), 1, D("20.00")), (3, day(2026, 3, 2), 1, D("10.00"))}),
    "delivery_cost": (lambda w: kpis.delivery_cost(w.fact_online_sales), {(MARCH, 2, 0.0)}),
    "distribution_centers": (lambda w: dimensions.distribution_centers(w.sources.purchase_orders), {(1, 2), (3, 1)}),
    "all_channel_sales": (lambda w: aggregates.all_channel_sales(w.fact_store_sales, w.fact_online_sales),
                          {("boutique", 1, 20260626, 2, D("300.25")), ("boutique", 2, 20260627, 2, D("-0.25")),
                           ("boutique", 4, 20260702, 1, D("10.00")), ("en_ligne", 1, 20260301, 1, D("20.00")),
                           ("en_ligne", 3, 20260302, 1, D("10.00"))}),
    "recency_frequency_spend": (lambda w: customers.recency_frequency_spend(w.fact_store_sales),
                                {(2, day(2026, 6, 26), 189, 1, D("300.25")), (4, day(2026, 7, 2), 183, 1, D("10.00"))}),
}


@pytest.fixture(scope="module")
def warehouse(spark):
    return Warehouse(small_sources(spark))


@pytest.mark.parametrize("name", CASES)
def test_indicator(warehouse, name):
    build, expected = CASES[name]
    rows = [tuple(r) for r in build(warehouse).collect()]
    assert len(rows) == len(expected) and set(rows) == expected


def test_buyers_by_country(warehouse):
    rows = {r.country_name: tuple(r)[1:] for r in customers.customer_behavior_by_country(
        warehouse.fact_store_sales, warehouse.dim_customer).collect()}
    assert tuple(map(float, rows["Pays Un"])) == (1, 0, 300.25)


def test_reconciliation_names_each_difference(spark):
    schema = "store_id long, sale_date_key int, sales_count long, net_revenue decimal(12,2), gross_margin decimal(12,2), units_sold long"
    same = (1, 20260101, 2, D("10.00"), None, 3)
    published = spark.createDataFrame([same, (2, 20260101, 1, D("5.00"), D("1.00"), 1), (3, 20260101, 1, D("1.00"), D("1.00"), 1)], schema)
    recomputed = spark.createDataFrame([same, (2, 20260101, 1, D("5.01"), None, 1)], schema)
    rows = [tuple(r) for r in quality.reconcile(published, recomputed).collect()]
    assert {r for r in rows if r[0] < 3} == {(2, 20260101, "net_revenue", "5.00", "5.01"), (2, 20260101, "gross_margin", "1.00", None)}
    assert sorted(r[2] for r in rows if r[0] == 3) == ["gross_margin", "net_revenue", "sales_count", "units_sold"]
