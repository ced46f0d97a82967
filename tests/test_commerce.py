"""Commercial analyses and publications on small rows with known answers."""

import datetime as dt
from decimal import Decimal as D

import numpy as np

from tests.builders import ROWS, small_sources
from vitrine import jobs
from vitrine.plans import commerce, forecast
from vitrine.sources import sinks

T = dt.datetime


def test_pairs_of_products_and_their_lift(spark):
    lines = [(1, 1), (1, 2), (1, 2), (2, 1), (2, 2), (3, 1), (4, 3)]
    priced = spark.createDataFrame([(r, p, 1, True) for r, p in lines] + [(4, 1, -1, True), (4, 2, 1, False)],
                                   "receipt_id long, product_id long, quantity int, amounts_fit boolean")
    rows = commerce.bought_together(commerce.baskets(priced)).collect()
    assert [tuple(r) for r in rows] == [(1, 2, 2, 3, 2, 4 * 2 / 6)]


def test_cohorts_count_months_over_the_year_end(spark):
    sales = spark.createDataFrame(
        [(2, 20251231, D(5)), (2, 20260101, D(7)), (3, 20251201, D(1)), (1, 20251201, D(9)), (None, 20251201, D(9))],
        "customer_id long, sale_date_key int, net_amount decimal(12,2)")
    rows = sorted(tuple(r) for r in commerce.retention_cohorts(sales).collect())
    month = dt.date(2025, 12, 1)
    assert rows == [(month, 0, 2, 2, 100.0, D(6)), (month, 1, 2, 1, 50.0, D(7))]


def test_a_cancelled_order_stays_cancelled(spark):
    order = lambda event, order_id, time, status: (event, order_id, time, time, 2, 1, 1, 1, D(20), D(0), status)
    events = [order(1, 1, T(2026, 1, 31, 23), "commandee"), order(2, 1, T(2026, 2, 1, 0, 30), "LIVREE"), order(2, 1, T(2026, 2, 1, 0, 30), "LIVREE"),
              order(3, 2, T(2026, 1, 5), "annulee"), order(4, 2, T(2026, 1, 6), "livree"), order(5, 3, T(2026, 1, 7), "expediee")]
    histories = commerce.order_histories(small_sources(spark, web_orders=events).web_orders)
    assert [tuple(r) for r in commerce.delivery_tracking(histories).collect()] == [(1, dt.date(2026, 1, 1), 3, 1, 1, 1, 1.5)]


def test_backtest_trains_on_earlier_years_only(spark):
    rng = np.random.default_rng(1)
    rows = [(int(rng.integers(1, 5)), y * 10000 + 101 + k, int(rng.integers(0, 50)), int(rng.integers(0, 50)))
            for y, n in ((2024, 12), (2025, 20), (2026, 7)) for k in range(n)]
    features = spark.createDataFrame(rows, "store_id long, sale_date_key int, previous_units long, units_sold long")
    found = {r.test_year: r for r in forecast.backtest(features).collect()}
    assert sorted(found) == [2025, 2026] and (found[2026].train_rows, found[2026].test_rows) == (32, 7)
    x = np.array(rows, float)
    for year, row in found.items():
        old, new = x[x[:, 1] < year * 10000], x[x[:, 1] // 10000 == year]
        inputs = lambda a: np.column_stack([np.ones(len(a)), a[:, 0], a[:, 2]])
        fit = np.linalg.lstsq(inputs(old), old[:, 3], rcond=None)[0]
        assert np.isclose(row.model_mse, np.mean((inputs(new) @ fit - new[:, 3]) ** 2))
        assert np.isclose(row.naive_mse, np.mean((new[:, 2] - new[:, 3]) ** 2))
    assert forecast.backtest(features.limit(0)).collect() == []


def test_publications_replace_their_tables(spark, work_dir):
    sources = small_sources(spark)
    for name in ROWS:
        sources.table(name).write.parquet(f"{work_dir}/{name}.parquet")
    root = f"{work_dir}/published"
    first, again = (sorted(jobs.publish_sorted_facts(spark, work_dir, root).collect()) for _ in range(2))
    assert first == again and [tuple(r) for r in first] == [
        ("fact_returns", 3, 1, 2), ("fact_store_sales", 5, 20260626, 20260702), ("fact_supply", 5, 20260101, 20260108)]
    stored = [r.product_id for r in sinks.read_published(spark, root, "fact_returns").collect()]
    assert stored == sorted(stored)
    counts = jobs.publish_kpi_catalogue(spark, work_dir, root).collect()
    assert [r.kpi_number for r in sorted(counts)] == list(range(1, 21))
    assert all(r.row_count == getattr(jobs, r.table_name)(spark, work_dir).count() for r in counts if r.kpi_number in (1, 10, 17))
