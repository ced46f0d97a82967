import datetime as dt

from vitrine.plans import product_forecast as pf

FACT = "store_id long, product_id long, sale_date_key int, quantity int"


def forecasts(spark, sales):
    rows = pf.examples(pf.monthly_units(spark.createDataFrame(sales, FACT)))
    return {(r.month_start, r.store_id, r.product_id): r for r in pf.forecast_units(rows, pf.fit_blends(rows)).collect()}


def sales():
    """Store 1 sells 6 of product 1 a month, store 2 one of product 2 each January."""
    steady = [(1, 1, (2023 + m // 12) * 10000 + (m % 12 + 1) * 100 + 5, 3) for m in range(36) for _ in range(2)]
    return steady + [(2, 2, year * 10000 + 131, 1) for year in (2023, 2024, 2025)]


def test_months_pairs_and_units(spark):
    found = forecasts(spark, sales())
    months = {m for m, *_ in found}
    assert (min(months), max(months), len(months)) == (dt.date(2025, 1, 1), dt.date(2026, 1, 1), 13)
    steady = found[dt.date(2026, 1, 1), 1, 1]
    assert steady.units_last_year == 72 and abs(steady.forecast - 6) < 0.1
    # The January sale is within the twelve months before each month.
    assert all(found[m, 2, 2].units_last_year == 1 and found[m, 2, 2].forecast >= 0 for m in months)


def test_later_sales_do_not_change_a_forecast(spark):
    before = forecasts(spark, [s for s in sales() if s[2] < 20250901])
    after = forecasts(spark, sales())
    shared = before.keys() & after.keys()
    assert len({m for m, *_ in shared}) == 9 and all(before[k] == after[k] for k in shared)


def test_little_or_no_history(spark):
    assert forecasts(spark, []) == {}
    found = forecasts(spark, [(1, 1, 20260105, 12), (1, None, 20260106, -4)])
    assert {(k[0], k[2]): (r.units_last_year, round(r.forecast, 6)) for k, r in found.items()} == {
        (dt.date(2026, 2, 1), 1): (12, 1.0), (dt.date(2026, 2, 1), None): (-4, 0.0)}
