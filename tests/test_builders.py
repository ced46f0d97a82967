import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from tests.builders import small_sources
from vitrine.plans import aggregates, dimensions, facts
from vitrine.plans.warehouse import Warehouse


def test_calendar_default_range(spark):
    cal = dimensions.build_dim_date(spark)
    assert cal.count() == 6209
    assert cal.where("is_holiday").count() == 51
    first = cal.orderBy("date_key").first()
    assert (first.date_key, first.day_name, first.month_name, first.iso_week) == (20110101, "Samedi", "Janvier", 52)


def test_calendar_reversed_range_is_empty(spark):
    assert dimensions.build_dim_date(spark, dt.date(2026, 1, 2), dt.date(2026, 1, 1)).count() == 0


def test_dimensions(spark):
    w = Warehouse(small_sources(spark))
    stores = {r.store_id: r for r in w.dim_store.collect()}
    assert set(stores) == {1, 2, 3}
    assert stores[1].is_distribution_center and stores[3].is_distribution_center
    assert stores[2].is_distribution_center is False
    assert (stores[3].country_name, stores[3].country_code) == ("Pays Deux", "PD")
    assert stores[2].address is None
    products = {r.product_id: r for r in w.dim_product.collect()}
    assert set(products) == {1, 2} and products[2].barcode is None
    assert (products[1].brand_name, products[1].category_name) == ("Marque X", "Chargeurs")
    customers = {r.customer_id: r for r in w.dim_customer.collect()}
    assert set(customers) == {2, 3}
    assert customers[2].full_name == "  Awa " and customers[2].email == "AWA@EXAMPLE.TEST "
    assert w.dim_customer.columns == ["customer_id", "full_name", "email", "city_name", "country_name"]


def test_fact_store_sales(spark):
    w = Warehouse(small_sources(spark))
    rows = {r.sale_line_id: r for r in w.fact_store_sales.collect()}
    assert set(rows) == {10, 11, 12, 13, 16}
    r = rows[10]
    assert (r.sale_date_key, r.store_id, r.customer_id) == (20260626, 1, 2)
    assert (r.net_amount, r.vat_amount, r.gross_amount, r.cost_amount, r.gross_margin) == (
        D("300.00"), D("54.00"), D("354.00"), D("210.00"), D("90.00"))
    assert rows[11].cost_amount is None and rows[11].vat_amount == D("0.05")
    assert rows[12].vat_amount == D("-0.05") and rows[12].payment_method is None
    assert rows[12].customer_id is None and rows[12].sale_date_key == 20260627
    overflow = facts.overflowing_sale_lines(w.sources.receipt_lines, w.sources.receipts)
    assert [r.sale_line_id for r in overflow.collect()] == [14]


def test_default_payment_method_only_when_column_missing(spark):
    s = small_sources(spark)
    without = facts.build_fact_store_sales(s.receipt_lines, s.receipts.drop("payment_method"))
    assert {r.payment_method for r in without.collect()} == {"Espèces"}
    with_col = facts.build_fact_store_sales(s.receipt_lines, s.receipts)
    assert None in {r.payment_method for r in with_col.collect()}


def test_fact_supply(spark):
    w = Warehouse(small_sources(spark))
    rows = {r.order_line_id: r for r in w.fact_supply.collect()}
    assert set(rows) == {1, 2, 3, 4, 5}
    assert (rows[1].receipt_date_key, rows[1].lead_time_days, rows[1].quantity_received) == (20260102, 0, 8)
    assert rows[2].quantity_received is None
    assert rows[3].lead_time_days == -1 and rows[5].lead_time_days == -2
    assert rows[4].receipt_date_key is None and rows[4].lead_time_days is None
    assert rows[5].order_status == "RECUE"
    s = w.sources
    received = facts.build_fact_supply(s.purchase_lines.drop("quantity_received"), s.purchase_orders)
    assert all(r.quantity_received == r.quantity_ordered for r in received.collect())


def test_fact_returns_ids_and_defaults(spark):
    w = Warehouse(small_sources(spark))
    rows = sorted(w.fact_returns.collect(), key=lambda r: r.return_line_id)
    assert [r.return_line_id for r in rows] == [1, 2, 3]
    assert [r.store_id for r in rows] == [3, 2, 1]
    assert rows[1].quantity_returned == 1 and rows[1].repair_cost is None
    assert rows[1].resolution_status == "en_cours" and rows[1].resolution_date_key is None
    bare = facts.build_fact_returns(w.sources.aftersales_returns.drop("quantity", "repair_cost"))
    assert {(r.quantity_returned, r.repair_cost) for r in bare.collect()} == {(1, D("0.00"))}


def test_fact_online_sales_latest_state(spark):
    w = Warehouse(small_sources(spark))
    rows = {r.online_order_id: r for r in w.fact_online_sales.collect()}
    assert rows[500].delivery_status == "expediee" and rows[500].order_date_key == 20260301
    assert rows[501].delivery_status == "annulee" and rows[501].delivery_fee is None


def test_store_daily_and_signed_rate(spark):
    w = Warehouse(small_sources(spark))
    daily = {(r.store_id, r.sale_date_key): r
             for r in aggregates.store_daily(w.fact_store_sales, w.dim_store).collect()}
    assert set(daily) == {(1, 20260626), (2, 20260627)}
    a = daily[(1, 20260626)]
    assert (a.sales_count, a.net_revenue, a.gross_margin, a.units_sold) == (2, D("300.25"), D("90.00"), 4)
    assert abs(a.margin_rate - 90.0 / 300.25 * 100) < 1e-9
    assert daily[(2, 20260627)].margin_rate == 0.0
    signed = {(r.store_id, r.sale_date_key): r.margin_rate
              for r in aggregates.store_daily(w.fact_store_sales, w.dim_store, signed=True).collect()}
    assert abs(signed[(2, 20260627)] - 60.0) < 1e-9


def test_incremental_merge_gives_full_rebuild(spark):
    w = Warehouse(small_sources(spark))
    full = aggregates.store_daily(w.fact_store_sales, w.dim_store)
    stale = full.withColumn("sales_count", F.lit(0).cast("bigint"))
    touched = aggregates.touched_store_days(w.sources.receipts, dt.datetime(2026, 7, 1))
    restated = aggregates.restate_store_days(full, touched)
    assert [(r.store_id, r.sale_date_key) for r in restated.collect()] == [(2, 20260627)]
    merged = aggregates.merge_by_key(stale.where("store_id = 2"), restated, ["store_id", "sale_date_key"])
    assert merged.collect() == full.where("store_id = 2").collect()


def test_published_types_follow_the_declarations(spark):
    from vitrine.plans.schemas import conform, schema_of
    w = Warehouse(small_sources(spark))
    for name, df in w.tables().items():
        assert conform(df, name).schema.simpleString() == schema_of(name).simpleString()
    import pytest
    with pytest.raises(ValueError):
        conform(w.dim_store.drop("country_code"), "dim_store")


def test_calendar_roles_keep_missing_dates(spark):
    w = Warehouse(small_sources(spark))
    with_dates = dimensions.with_calendar(w.fact_supply, w.dim_date, "receipt_date_key", "receipt")
    rows = {r.order_line_id: r for r in with_dates.collect()}
    assert rows[4].receipt_full_date is None and rows[1].receipt_day_name == "Vendredi"


def test_receipt_fields_only_for_received_statuses(spark):
    s = small_sources(spark)
    fact = facts.build_fact_supply(s.purchase_lines, s.purchase_orders,
                                   received_statuses=["recue", "partielle"])
    rows = {r.order_line_id: r for r in fact.collect()}
    assert rows[1].receipt_date_key == 20260102 and rows[3].lead_time_days == -1
    assert rows[5].receipt_date_key == 20260107
    assert rows[4].quantity_received is None


def test_country_vat_rates(spark):
    w = Warehouse(small_sources(spark))
    rates = spark.createDataFrame([("PU", D("0.20"))], "country_code string, vat_rate decimal(5,4)")
    s = w.sources
    fact = facts.build_fact_store_sales(s.receipt_lines, s.receipts,
                                        store_vat_rates=facts.store_vat_rates(w.dim_store, rates))
    rows = {r.sale_line_id: r for r in fact.collect()}
    assert rows[10].vat_amount == D("60.00")
    assert rows[16].vat_amount == D("1.80")


def test_restatement_limited_to_touched_days(spark):
    w = Warehouse(small_sources(spark))
    s = w.sources
    restated = aggregates.restated_store_daily(s.receipt_lines, s.receipts, w.dim_store,
                                               dt.datetime(2026, 7, 1))
    full = aggregates.store_daily(w.fact_store_sales, w.dim_store)
    assert restated.collect() == full.where("store_id = 2").collect()


def test_restate_and_merge_publishes_full_aggregate(spark, work_dir):
    from vitrine.plans import refresh
    from vitrine.sources import sinks
    w = Warehouse(small_sources(spark))
    full = aggregates.store_daily(w.fact_store_sales, w.dim_store)
    stale = full.withColumn("sales_count", F.lit(99).cast("bigint"))
    sinks.publish_tables(spark, work_dir, {"store_daily": stale})
    restated = refresh.restate_and_merge(w, work_dir, dt.datetime(2026, 7, 1))
    assert [(r.store_id, r.sales_count) for r in restated.collect()] == [(2, 2)]
    live = {(r.store_id, r.sales_count) for r in sinks.read_published(spark, work_dir, "store_daily").collect()}
    assert live == {(1, 99), (2, 2)}
