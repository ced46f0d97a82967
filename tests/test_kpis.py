import datetime as dt
from decimal import Decimal as D

from tests.builders import small_sources
from vitrine.plans import kpis
from vitrine.plans.warehouse import Warehouse

FACT = ("sale_line_id bigint, product_id bigint, store_id bigint, sale_date_key int, "
        "quantity int, net_amount decimal(12,2), vat_amount decimal(12,2), "
        "cost_amount decimal(12,2), gross_margin decimal(12,2)")


def fact(spark, rows):
    return spark.createDataFrame(rows, FACT)


def stores(spark):
    return spark.createDataFrame([(1, "Pays Un"), (2, "Pays Deux")], "store_id bigint, country_name string")


def test_average_basket_counts_lines(spark):
    f = fact(spark, [(1, 1, 1, 20260105, 1, D("100"), D("18"), D("1"), D("99")),
                     (2, 1, 1, 20260107, 1, D("300"), D("54"), D("1"), D("299"))])
    row = kpis.average_basket(f).first()
    assert (row.week_start, row.sales_count, row.average_basket) == (dt.date(2026, 1, 5), 2, 200.0)


def test_revenue_growth_does_not_bridge_gaps(spark):
    f = fact(spark, [(1, 1, 1, 20260110, 1, D("100"), D("0"), D("0"), D("0")),
                     (2, 1, 1, 20260210, 1, D("150"), D("0"), D("0"), D("0")),
                     (3, 1, 1, 20260410, 1, D("90"), D("0"), D("0"), D("0"))])
    rows = sorted(kpis.revenue_growth(f, stores(spark)).collect(), key=lambda r: r.month_start)
    assert [r.growth_pct for r in rows] == [None, 50.0, None]
    yoy = fact(spark, [(1, 1, 1, 20250310, 1, D("200"), D("0"), D("0"), D("0")),
                       (2, 1, 1, 20260310, 1, D("150"), D("0"), D("0"), D("0"))])
    rows = sorted(kpis.revenue_growth(yoy, stores(spark), 12).collect(), key=lambda r: r.month_start)
    assert [r.growth_pct for r in rows] == [None, -25.0]


def test_stockout_rate_latest_reading_active_only(spark):
    rows = {(r.store_id, r.count_date): r
            for r in kpis.stockout_rate(small_sources(spark).stock_levels).collect()}
    a = rows[(1, dt.date(2026, 2, 1))]
    assert (a.active_products, a.low_products, a.stockout_rate) == (2, 1, 50.0)
    b = rows[(2, dt.date(2026, 2, 1))]
    assert (b.active_products, b.low_products, b.stockout_rate) == (1, 0, 0.0)


def test_fill_rate_counts_missing_receipts_as_ordered(spark):
    supply = spark.createDataFrame([(1, 1, 20260101, 10, 8), (2, 1, 20260102, 10, None)],
                                   "order_line_id bigint, store_id bigint, order_date_key int, "
                                   "quantity_ordered int, quantity_received int")
    assert kpis.fill_rate(supply).first().fill_rate == 40.0


def test_return_rate_sums_each_side_first(spark):
    f = fact(spark, [(1, 7, 1, 20260105, 2, D("1"), D("0"), D("0"), D("0")),
                     (2, 7, 1, 20260106, 3, D("1"), D("0"), D("0"), D("0")),
                     (3, 7, 1, 20260107, 5, D("1"), D("0"), D("0"), D("0"))])
    returns = spark.createDataFrame([(1, 7, 20260120, 1)], "return_line_id bigint, product_id bigint, "
                                    "deposit_date_key int, quantity_returned int")
    products = spark.createDataFrame([(7, "Marque X")], "product_id bigint, brand_name string")
    row = kpis.return_rate(returns, f, products).first()
    assert (row.units_returned, row.units_sold, row.return_rate) == (1, 10, 10.0)


def test_resolution_days_and_open_cases(spark):
    w = Warehouse(small_sources(spark))
    rows = {r.store_id: r for r in kpis.resolution_days(w.fact_returns).collect()}
    assert (rows[1].resolved, rows[1].avg_resolution_days) == (1, 1.0)
    assert (rows[2].resolved, rows[2].avg_resolution_days) == (0, None)
    assert rows[3].avg_resolution_days == 11.0


def test_online_share_one_sided_months(spark):
    f = fact(spark, [(1, 1, 1, 20260105, 1, D("100"), D("0"), D("0"), D("0"))])
    web = spark.createDataFrame([(9, 2, 20260205, D("40"))], "online_order_id bigint, "
                                "delivering_store_id bigint, order_date_key int, net_amount decimal(12,2)")
    rows = {(r.country_name, r.month_start): r.online_share
            for r in kpis.online_share(web, f, stores(spark)).collect()}
    assert rows == {("Pays Un", dt.date(2026, 1, 1)): 0.0, ("Pays Deux", dt.date(2026, 2, 1)): 100.0}


def test_margin_rate_by_category_is_ratio_of_sums(spark):
    f = fact(spark, [(1, 1, 1, 20260105, 1, D("100"), D("0"), D("0"), D("50")),
                     (2, 1, 1, 20260106, 1, D("300"), D("0"), D("0"), D("30"))])
    products = spark.createDataFrame([(1, "Chargeurs")], "product_id bigint, category_name string")
    assert kpis.margin_rate_by_category(f, products).first().margin_rate == 20.0
