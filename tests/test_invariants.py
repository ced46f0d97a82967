from pyspark.sql import functions as F

from tests.conftest import sample
from vitrine import jobs


def test_amount_identities(spark):
    fact = jobs.build_fact_store_sales(spark, sample("sf0.01"))
    bad = fact.where((F.col("net_amount") + F.col("vat_amount") != F.col("gross_amount"))
                     | (F.col("net_amount") - F.col("cost_amount") != F.col("gross_margin")))
    assert bad.count() == 0


def test_daily_totals_equal_fact_totals(spark):
    folder = sample("sf0.01")
    w = jobs.warehouse(spark, folder)
    in_stores = w.fact_store_sales.join(w.dim_store.select("store_id"), "store_id", "left_semi")
    fact = in_stores.agg(F.count(F.lit(1)), F.sum("net_amount"), F.sum("quantity")).first()
    daily = jobs.store_daily_performance(spark, folder).agg(
        F.sum("sales_count"), F.sum("net_revenue"), F.sum("units_sold")).first()
    assert tuple(fact) == tuple(daily)


def test_results_do_not_depend_on_partition_count(spark):
    folder = sample("sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append((sorted(jobs.store_daily_performance(spark, folder).collect()),
                            sorted(jobs.build_fact_returns(spark, folder).collect()),
                            sorted(jobs.top_products_by_country(spark, folder).collect())))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_geography_levels_add_up(spark):
    rows = jobs.geography_rollup(spark, sample("sf0.01")).collect()
    by_level = {}
    for r in rows:
        by_level.setdefault((r.sale_year, r.level), 0)
        by_level[(r.sale_year, r.level)] += r.net_revenue
    for year in {r.sale_year for r in rows}:
        totals = {lvl: by_level[(year, lvl)] for lvl in ("store", "city", "country", "group")}
        assert len(set(totals.values())) == 1


def test_any_grain_indicators_match_the_fixed_reports(spark):
    from vitrine.plans import aggregates, kpis
    w = jobs.warehouse(spark, sample("sf0.01"))
    generic = kpis.sales_indicators(w.fact_store_sales, "month", ["country_name"], dim_store=w.dim_store)
    fixed = aggregates.monthly_country_finance(w.fact_store_sales, w.dim_store)
    cols = ["country_name", "month_start", "sales_count", "units_sold", "net_revenue",
            "vat_collected", "purchase_cost", "gross_margin", "margin_rate"]
    assert sorted(generic.select(*cols).collect()) == sorted(fixed.select(*cols).collect())
    by_brand = kpis.sales_indicators(w.fact_store_sales, "year", ["brand_name", "store_id"],
                                     dim_product=w.dim_product)
    in_catalogue = w.fact_store_sales.join(w.dim_product.select("product_id"), "product_id", "left_semi")
    assert by_brand.agg(F.sum("sales_count")).first()[0] == in_catalogue.count()
    basket = kpis.sales_indicators(w.fact_store_sales, "week", ["store_id"])
    fixed_basket = kpis.average_basket(w.fact_store_sales)
    assert sorted(basket.select("store_id", "week_start", "sales_count", "average_basket").collect()) == \
        sorted(fixed_basket.select("store_id", "week_start", "sales_count", "average_basket").collect())
