"""The twenty indicators of the KPI catalogue.

Each indicator is a ratio of sums or a count over one fact, at the grain its
catalogue entry names.  Facts are aggregated by ids and date keys before any
dimension join, ratios are computed from the summed totals (never as a mean
of row ratios) and are NULL on a zero denominator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions import dates, money
from vitrine.operators.rows import drill_across, latest_by
from vitrine.plans.aggregates import with_store_geography


def _day(key: str) -> Column:
    return dates.key_to_date(F.col(key))


def _month(key: str) -> Column:
    return dates.month_start(_day(key))


def _week(key: str) -> Column:
    return dates.week_start(_day(key))


def _total(name: str, alias: str | None = None) -> Column:
    return F.sum(name).cast(money.TOTAL).alias(alias or name)


# --- store sales -----------------------------------------------------------

def sales_count(fact_store_sales: DataFrame) -> DataFrame:
    """KPI 1: sale lines per store and day (lines, not receipts)."""
    return (fact_store_sales.groupBy("store_id", _day("sale_date_key").alias("sale_date"))
            .agg(F.count(F.lit(1)).alias("sales_count")))


def net_revenue(fact_store_sales: DataFrame, dim_store: DataFrame) -> DataFrame:
    """KPI 2: revenue before tax per country and day."""
    per_store = (fact_store_sales.groupBy("store_id", "sale_date_key")
                 .agg(F.sum("net_amount").alias("net_revenue")))
    return (with_store_geography(per_store, dim_store)
            .groupBy("country_name", _day("sale_date_key").alias("sale_date"))
            .agg(_total("net_revenue")))


def units_sold(fact_store_sales: DataFrame) -> DataFrame:
    """KPI 3: units per store and day, returns as negative lines included."""
    return (fact_store_sales.groupBy("store_id", _day("sale_date_key").alias("sale_date"))
            .agg(F.sum("quantity").cast("bigint").alias("units_sold")))


def average_basket(fact_store_sales: DataFrame) -> DataFrame:
    """KPI 4: net revenue per sale line, per store and ISO week."""
    return (fact_store_sales.groupBy("store_id", _week("sale_date_key").alias("week_start"))
            .agg(F.count(F.lit(1)).alias("sales_count"), F.sum("net_amount").alias("net_revenue"))
            .withColumn("average_basket", money.ratio(F.col("net_revenue"), F.col("sales_count"))))


def country_month_revenue(fact_store_sales: DataFrame, dim_store: DataFrame) -> DataFrame:
    return month_revenue(fact_store_sales, dim_store, ("country_name",))


def month_revenue(fact_store_sales: DataFrame, dim_store: DataFrame, places: tuple[str, ...]) -> DataFrame:
    """Net revenue per month and place, from sums per store."""
    per_store = (fact_store_sales.groupBy("store_id", _month("sale_date_key").alias("month_start"))
                 .agg(F.sum("net_amount").alias("net_revenue")))
    return (with_store_geography(per_store, dim_store, attributes=places)
            .groupBy(*places, "month_start").agg(_total("net_revenue")))


def revenue_growth(fact_store_sales: DataFrame, dim_store: DataFrame,
                   months_back: int = 1, places: tuple[str, ...] = ("country_name",)) -> DataFrame:
    """KPI 5: revenue growth in percent per country, or by the columns
    ``places`` of the store dimension, against the month ``months_back``
    earlier (1: month on month, 12: year on year).  NULL when that month has
    no sales or zero revenue; gaps are not bridged."""
    current = month_revenue(fact_store_sales, dim_store, places)
    earlier = current.select(
        *places,
        F.add_months("month_start", months_back).alias("month_start"),
        F.col("net_revenue").alias("_previous"))
    growth = money.percent(F.col("net_revenue") - F.col("_previous"), F.col("_previous"))
    return (current.join(earlier, [*places, "month_start"], "left")
            .select(*places, "month_start", "net_revenue", growth.alias("growth_pct")))


def purchase_cost(fact_store_sales: DataFrame) -> DataFrame:
    """KPI 6: cost of goods sold per store and ISO week."""
    return (fact_store_sales.groupBy("store_id", _week("sale_date_key").alias("week_start"))
            .agg(F.sum("cost_amount").alias("purchase_cost")))


def gross_margin(fact_store_sales: DataFrame) -> DataFrame:
    """KPI 7: gross margin per store and month."""
    return (fact_store_sales.groupBy("store_id", _month("sale_date_key").alias("month_start"))
            .agg(F.sum("gross_margin").alias("gross_margin")))


def margin_rate_by_category(fact_store_sales: DataFrame, dim_product: DataFrame) -> DataFrame:
    """KPI 8: margin over revenue in percent per product category and
    month; 0 when revenue is not positive."""
    per_product = (fact_store_sales.groupBy("product_id", _month("sale_date_key").alias("month_start"))
                   .agg(F.sum("net_amount").alias("net_revenue"),
                        F.sum("gross_margin").alias("gross_margin")))
    return (per_product.join(dim_product.select("product_id", "category_name"), "product_id")
            .groupBy("category_name", "month_start")
            .agg(_total("net_revenue"), _total("gross_margin"))
            .withColumn("margin_rate", money.margin_rate(F.col("gross_margin"), F.col("net_revenue"))))


def vat_collected(fact_store_sales: DataFrame, dim_store: DataFrame) -> DataFrame:
    """KPI 9: VAT per country and month."""
    per_store = (fact_store_sales.groupBy("store_id", _month("sale_date_key").alias("month_start"))
                 .agg(F.sum("vat_amount").alias("vat_collected")))
    return (with_store_geography(per_store, dim_store)
            .groupBy("country_name", "month_start").agg(_total("vat_collected")))


# --- stock and supply ------------------------------------------------------

def stockout_rate(stock_levels: DataFrame) -> DataFrame:
    """KPI 10: share of active products at or below their alert threshold,
    per store and count day, from each product's latest count that day."""
    counts = stock_levels.withColumn("count_date", F.col("taken_at").cast("date"))
    latest = latest_by(counts, ["store_id", "product_id", "count_date"],
                       ["taken_at", "reading_id"], ["is_active", "on_hand", "alert_threshold"])
    low = F.col("is_active") & (F.col("on_hand") <= F.col("alert_threshold"))
    return (latest.groupBy("store_id", "count_date")
            .agg(F.count_if(F.col("is_active")).alias("active_products"),
                 F.count_if(F.coalesce(low, F.lit(False))).alias("low_products"))
            .withColumn("stockout_rate",
                        money.percent(F.col("low_products"), F.col("active_products"))))


def lead_time(fact_supply: DataFrame) -> DataFrame:
    """KPI 11: mean lead time in days per store and order month."""
    return (fact_supply.groupBy("store_id", _month("order_date_key").alias("month_start"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.avg("lead_time_days").alias("avg_lead_time_days")))


def internal_orders(fact_supply: DataFrame) -> DataFrame:
    """KPI 12: purchase-order lines per store and ISO week."""
    return (fact_supply.groupBy("store_id", _week("order_date_key").alias("week_start"))
            .agg(F.count(F.lit(1)).alias("order_lines")))


def _fill_measures() -> list[Column]:
    return [F.sum("quantity_ordered").cast("bigint").alias("ordered"),
            F.sum(F.coalesce(F.col("quantity_received"), F.lit(0))).cast("bigint").alias("received")]


def fill_rate(fact_supply: DataFrame) -> DataFrame:
    """KPI 13: received over ordered quantity in percent per store and
    order month; a NULL receipt counts as ordered and not received."""
    return (fact_supply.groupBy("store_id", _month("order_date_key").alias("month_start"))
            .agg(*_fill_measures())
            .withColumn("fill_rate", money.percent(F.col("received"), F.col("ordered"))))


def center_supply_performance(supply_with_centers: DataFrame) -> DataFrame:
    """Per distribution centre and order month: lines, mean lead time and
    fill rate of the orders it serves."""
    return (supply_with_centers.where(F.col("center_id").isNotNull())
            .groupBy("center_id", _month("order_date_key").alias("month_start"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.avg("lead_time_days").alias("avg_lead_time_days"), *_fill_measures())
            .select("center_id", "month_start", "lines", "avg_lead_time_days",
                    money.percent(F.col("received"), F.col("ordered")).alias("fill_rate")))


# --- after-sales -----------------------------------------------------------

def _brand_totals(df: DataFrame, key: str, qty: str, dim_product: DataFrame,
                  period: Column, name: str, alias: str) -> DataFrame:
    per_product = df.groupBy("product_id", period.alias(name)).agg(F.sum(qty).alias(alias))
    return (per_product.join(dim_product.select("product_id", "brand_name"), "product_id")
            .groupBy("brand_name", name).agg(F.sum(alias).cast("bigint").alias(alias)))


def return_rate(fact_returns: DataFrame, fact_store_sales: DataFrame, dim_product: DataFrame,
                grain: str = "month") -> DataFrame:
    """KPI 14: units returned over units sold in percent per brand and
    month (or year).  Each side is summed on its own and then matched, so
    no row-level join multiplies rows."""
    if grain == "month":
        name, returned_p, sold_p = "month_start", _month("deposit_date_key"), _month("sale_date_key")
    else:
        name = "year"
        returned_p = (F.col("deposit_date_key") / 10000).cast("int")
        sold_p = (F.col("sale_date_key") / 10000).cast("int")
    returned = _brand_totals(fact_returns, "deposit_date_key", "quantity_returned",
                             dim_product, returned_p, name, "units_returned")
    sold = _brand_totals(fact_store_sales, "sale_date_key", "quantity",
                         dim_product, sold_p, name, "units_sold")
    return (drill_across(returned, sold, ["brand_name", name])
            .select("brand_name", name,
                    F.coalesce(F.col("units_returned"), F.lit(0)).cast("bigint").alias("units_returned"),
                    "units_sold",
                    money.percent(F.coalesce(F.col("units_returned"), F.lit(0)),
                                  F.col("units_sold")).alias("return_rate")))


def return_rate_by_product(returns: DataFrame, fact_store_sales: DataFrame) -> DataFrame:
    """KPI 14 by product: units returned over units sold in percent per month."""
    returned = (returns.groupBy("product_id", _month("deposit_date_key").alias("month_start"))
                .agg(F.sum("quantity_returned").alias("units_returned")))
    sold = (fact_store_sales.groupBy("product_id", _month("sale_date_key").alias("month_start"))
            .agg(F.sum("quantity").alias("units_sold")))
    units = F.coalesce(F.col("units_returned"), F.lit(0)).cast("bigint")
    return (drill_across(returned, sold, ["product_id", "month_start"])
            .select("product_id", "month_start", units.alias("units_returned"), "units_sold",
                    money.percent(units, F.col("units_sold")).alias("return_rate")))


def repair_cost(fact_returns: DataFrame, dim_store: DataFrame) -> DataFrame:
    """KPI 15: returns and internal repair cost per country and deposit month."""
    per_store = (fact_returns.groupBy("store_id", _month("deposit_date_key").alias("month_start"))
                 .agg(F.count(F.lit(1)).alias("returns"), F.sum("repair_cost").alias("repair_cost")))
    return (with_store_geography(per_store, dim_store)
            .groupBy("country_name", "month_start")
            .agg(F.sum("returns").cast("bigint").alias("returns"),
                 F.sum("repair_cost").cast("decimal(20,2)").alias("repair_cost")))


def resolution_days(fact_returns: DataFrame) -> DataFrame:
    """KPI 16: mean calendar days from deposit to resolution per store and
    deposit month; open cases are left out of the mean."""
    days = dates.days_between_keys(F.col("deposit_date_key"), F.col("resolution_date_key"))
    return (fact_returns.groupBy("store_id", _month("deposit_date_key").alias("month_start"))
            .agg(F.count("resolution_date_key").alias("resolved"),
                 F.avg(days).alias("avg_resolution_days")))


# --- e-commerce ------------------------------------------------------------

def online_orders(fact_online_sales: DataFrame) -> DataFrame:
    """KPI 17: web orders per order day, all statuses."""
    return (fact_online_sales.groupBy(_day("order_date_key").alias("order_date"))
            .agg(F.count(F.lit(1)).alias("online_orders")))


def online_revenue(fact_online_sales: DataFrame) -> DataFrame:
    """KPI 18: web revenue per delivering store and ISO week."""
    return (fact_online_sales.groupBy("delivering_store_id", _week("order_date_key").alias("week_start"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("net_amount").alias("online_revenue")))


def online_share(fact_online_sales: DataFrame, fact_store_sales: DataFrame,
                 dim_store: DataFrame) -> DataFrame:
    """KPI 19: web share of store plus web revenue in percent per country
    and month."""
    store = (fact_store_sales.groupBy("store_id", _month("sale_date_key").alias("month_start"))
             .agg(F.sum("net_amount").alias("store_revenue"))
             .withColumn("web_revenue", F.lit(None).cast(money.TOTAL)))
    web = (fact_online_sales.groupBy(F.col("delivering_store_id").alias("store_id"),
                                     _month("order_date_key").alias("month_start"))
           .agg(F.sum("net_amount").alias("web_revenue"))
           .withColumn("store_revenue", F.lit(None).cast(money.TOTAL)))
    both = store.unionByName(web)
    totals = (with_store_geography(both, dim_store)
              .groupBy("country_name", "month_start")
              .agg(F.coalesce(F.sum("store_revenue"), F.lit(0)).cast(money.TOTAL).alias("store_revenue"),
                   F.coalesce(F.sum("web_revenue"), F.lit(0)).cast(money.TOTAL).alias("web_revenue")))
    return totals.withColumn(
        "online_share",
        money.percent(F.col("web_revenue"), F.col("web_revenue") + F.col("store_revenue")))


def delivery_cost(fact_online_sales: DataFrame) -> DataFrame:
    """KPI 20: orders and mean delivery fee (free deliveries included) per
    order month."""
    return (fact_online_sales.groupBy(_month("order_date_key").alias("month_start"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.avg(F.col("delivery_fee").cast("double")).alias("avg_delivery_fee")))


# --- any grain, any grouping -----------------------------------------------

STORE_ATTRIBUTES = ("store_name", "city_name", "country_name", "country_code")
PRODUCT_ATTRIBUTES = ("product_name", "category_name", "brand_name")
_PERIODS = {"day": "sale_date", "week": "week_start", "month": "month_start", "year": "year_start"}


def sales_indicators(fact_store_sales: DataFrame, grain: str = "day", by=("store_id",),
                     dim_store: DataFrame | None = None,
                     dim_product: DataFrame | None = None) -> DataFrame:
    """The store-sales indicators (KPIs 1-4 and 6-9) for one period grain
    ('day', 'week', 'month' or 'year') and any grouping ``by``: fact
    columns, store attributes (needs ``dim_store``) or product attributes
    (needs ``dim_product``).  Rows of stores or products missing from a
    joined dimension are left out.

    The fact is first summed per period and the ids the grouping needs, so
    the dimension joins and the final shuffle see partial sums only.
    """
    by = list(by)
    day = dates.key_to_date(F.col("sale_date_key"))
    period = {"day": day, "week": dates.week_start(day), "month": dates.month_start(day),
              "year": F.trunc(day, "year")}[grain]
    name = _PERIODS[grain]
    store_attrs = [c for c in by if c in STORE_ATTRIBUTES]
    product_attrs = [c for c in by if c in PRODUCT_ATTRIBUTES]
    fact_cols = [c for c in by if c not in store_attrs and c not in product_attrs]
    ids = list(dict.fromkeys(fact_cols + (["store_id"] if store_attrs else [])
                             + (["product_id"] if product_attrs else [])))
    partial = (fact_store_sales.groupBy(period.alias(name), *ids)
               .agg(F.count(F.lit(1)).alias("sales_count"),
                    F.sum("quantity").alias("units_sold"),
                    F.sum("net_amount").alias("net_revenue"),
                    F.sum("vat_amount").alias("vat_collected"),
                    F.sum("cost_amount").alias("purchase_cost"),
                    F.sum("gross_margin").alias("gross_margin")))
    if store_attrs:
        partial = partial.join(dim_store.select("store_id", *store_attrs), "store_id")
    if product_attrs:
        partial = partial.join(dim_product.select("product_id", *product_attrs), "product_id")
    totals = (partial.groupBy(name, *by)
              .agg(F.sum("sales_count").cast("bigint").alias("sales_count"),
                   F.sum("units_sold").cast("bigint").alias("units_sold"),
                   *[_total(c) for c in ("net_revenue", "vat_collected", "purchase_cost",
                                         "gross_margin")]))
    return (totals
            .withColumn("average_basket", money.ratio(F.col("net_revenue"), F.col("sales_count")))
            .withColumn("margin_rate", money.margin_rate(F.col("gross_margin"), F.col("net_revenue"))))
