"""Commercial analyses: customer loyalty, products bought together,
promotions, web deliveries, replenishment and category operations.

Facts are summed on ids and months before they meet a dimension, so joins
see partial sums and a busy product or store is spread over the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions import dates, money
from vitrine.operators.asof import latest_before

COUNTER_CUSTOMER = 1          # stands for buyers at the till who are not known
DELIVERED, CANCELLED, PENDING = "livree", "annulee", "en_attente"

_MICROS_PER_HOUR = 3_600_000_000


def _month(key: str) -> Column:
    return dates.month_start(dates.key_to_date(F.col(key)))


def retention_cohorts(fact_store_sales: DataFrame) -> DataFrame:
    """Per month of first purchase and months since then: the customers who
    bought, their share of the cohort and their revenue.  Sales to unknown
    customers are left out."""
    monthly = (fact_store_sales.where(F.col("customer_id") != COUNTER_CUSTOMER)
               .groupBy("customer_id", _month("sale_date_key").alias("month_start"))
               .agg(F.sum("net_amount").alias("net_revenue")))
    # The window holds a row for each month in which the customer bought.
    first = F.min("month_start").over(Window.partitionBy("customer_id"))
    since = dates.month_index(F.col("month_start")) - dates.month_index(F.col("cohort_month"))
    cohorts = (monthly.withColumn("cohort_month", first)
               .groupBy("cohort_month", since.cast("int").alias("months_since"))
               .agg(F.count(F.lit(1)).alias("buyers"),
                    F.sum("net_revenue").cast(money.TOTAL).alias("net_revenue")))
    # All customers of a cohort buy in its own month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("buyers"))).over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "buyers",
        money.percent(F.col("buyers"), F.col("cohort_size")).alias("retention_pct"), "net_revenue")


def baskets(priced_lines: DataFrame) -> DataFrame:
    """The different products bought on each receipt, in order; returned
    products (quantities below one) are not bought."""
    return (priced_lines.where(F.col("amounts_fit") & (F.col("quantity") > 0))
            .groupBy("receipt_id").agg(F.sort_array(F.collect_set("product_id")).alias("products")))


def bought_together(baskets: DataFrame) -> DataFrame:
    """Every pair of products found on one receipt, with the receipts that
    hold both or either and the lift over chance."""
    first = baskets.select("products", F.posexplode("products").alias("at", "product_a"))
    later = F.slice("products", F.col("at") + 2, F.size("products"))
    pairs = (first.select("product_a", F.explode(later).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("receipts_together")))
    single = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("receipts"))
    of = lambda side: single.select(F.col("product").alias(f"product_{side}"), F.col("receipts").alias(f"receipts_{side}"))
    all_receipts = baskets.select(F.count(F.lit(1))).scalar()
    by_chance = money.as_double(F.col("receipts_a")) * F.col("receipts_b")
    return (pairs.join(of("a"), "product_a").join(of("b"), "product_b")
            .select("product_a", "product_b", "receipts_together", "receipts_a", "receipts_b",
                    (money.as_double(F.col("receipts_together")) * all_receipts / by_chance).alias("lift")))


def promotion_performance(priced_lines: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Per category and month, sales below list price beside those at full
    price: lines, units, revenue, discount given and margin rate."""
    discounted = F.col("unit_price") < F.col("list_price")
    given = F.when(discounted, F.col("quantity").cast("decimal(10,0)") * (F.col("list_price") - F.col("unit_price"))).otherwise(0)
    products = dim_product.select("product_id", "category_name", "list_price")
    return (priced_lines.where("amounts_fit").join(products, "product_id")
            .groupBy("category_name", _month("sale_date_key").alias("month_start"), discounted.alias("discounted"))
            .agg(F.count(F.lit(1)).alias("sales_count"), F.sum("quantity").alias("units_sold"),
                 F.sum("net_amount").cast(money.TOTAL).alias("net_revenue"),
                 F.sum(given).cast(money.TOTAL).alias("discount_given"),
                 money.margin_rate(F.sum("gross_margin"), F.sum("net_amount")).alias("margin_rate")))


def order_histories(web_orders: DataFrame) -> DataFrame:
    """One row per web order: its latest product, store and quantity, its
    first event, its first delivery event and whether it was ever cancelled."""
    status = F.lower("delivery_status")
    last = F.max(F.struct("event_time", "event_id", "product_id", "delivering_store_id", "quantity"))
    return (web_orders.groupBy("order_id")
            .agg(last.alias("last"), F.min("event_time").alias("ordered_at"),
                 F.min(F.when(status == DELIVERED, F.col("event_time"))).alias("delivered_at"),
                 F.coalesce(F.bool_or(status == CANCELLED), F.lit(False)).alias("cancelled"))
            .select("order_id", "last.product_id", "last.delivering_store_id", "last.quantity",
                    "ordered_at", "delivered_at", "cancelled"))


def delivery_tracking(histories: DataFrame) -> DataFrame:
    """Per delivering store and order month: how web orders ended and the
    mean hours from order to delivery."""
    delivered = ~F.col("cancelled") & F.col("delivered_at").isNotNull()
    hours = F.timestamp_diff("MICROSECOND", F.col("ordered_at"), F.col("delivered_at")) / F.lit(_MICROS_PER_HOUR)
    return (histories.groupBy("delivering_store_id", dates.month_start(F.col("ordered_at")).alias("month_start"))
            .agg(F.count(F.lit(1)).alias("orders"), F.count_if(delivered).alias("delivered"),
                 F.count_if("cancelled").alias("cancelled"),
                 F.count_if(~F.col("cancelled") & F.col("delivered_at").isNull()).alias("in_progress"),
                 F.avg(F.when(delivered, hours)).alias("avg_delivery_hours")))


def replenishment_plan(stock_levels: DataFrame, fact_store_sales: DataFrame, histories: DataFrame,
                       fact_supply: DataFrame) -> DataFrame:
    """Per store and active product, the stock expected since its last count
    and the units to order so that it is above its alert threshold."""
    counts = (stock_levels.groupBy("store_id", "product_id")
              .agg(F.max(F.struct("taken_at", "reading_id", "on_hand", "alert_threshold", "is_active")).alias("r"))
              .where("r.is_active")
              .select("store_id", "product_id", F.col("r.taken_at").cast("date").alias("count_date"), "r.on_hand", "r.alert_threshold"))
    none = F.lit(0)

    def moved(df: DataFrame, store: str, day: Column, sold: Column = none, received: Column = none, ordered: Column = none) -> DataFrame:
        return df.select(F.col(store).alias("store_id"), "product_id", day.alias("day"),
                         sold.alias("sold"), received.alias("received"), ordered.alias("ordered"))

    pending = F.when(F.lower("order_status") == PENDING, F.col("quantity_ordered"))
    moves = (moved(fact_store_sales, "store_id", dates.key_to_date(F.col("sale_date_key")), sold=F.col("quantity"))
             .union(moved(histories.where("not cancelled"), "delivering_store_id", F.col("ordered_at").cast("date"), sold=F.col("quantity")))
             .union(moved(fact_supply, "store_id", dates.key_to_date(F.col("receipt_date_key")),
                          received=F.col("quantity_received"), ordered=pending)))
    # A product has at most a row for each day here, however well it sells.
    daily = moves.groupBy("store_id", "product_id", "day").agg(*[F.sum(c).alias(c) for c in ("sold", "received", "ordered")])
    since = lambda c: F.coalesce(F.sum(F.when(F.col("day") > F.col("count_date"), F.col(c))), none).cast("bigint")
    totals = (counts.join(daily, ["store_id", "product_id"], "left")
              .groupBy("store_id", "product_id", "count_date", "on_hand", "alert_threshold")
              .agg(since("sold").alias("sold_since"), since("received").alias("received_since"),
                   F.coalesce(F.sum("ordered"), none).cast("bigint").alias("on_order")))
    expected = F.col("on_hand") + F.col("received_since") - F.col("sold_since")
    missing = F.col("alert_threshold") + 1 - F.col("expected_stock") - F.col("on_order")
    return totals.withColumn("expected_stock", expected).select(
        "store_id", "product_id", "count_date", "on_hand", "sold_since", "received_since", "expected_stock", "on_order",
        F.greatest(F.coalesce(missing, none), none).cast("bigint").alias("to_order"))


def category_operations(fact_supply: DataFrame, returns: DataFrame, fact_online_sales: DataFrame,
                        dim_product: DataFrame) -> DataFrame:
    """Supply, after-sales and web indicators side by side per product
    category and month.  Each side is summed on its own, then matched."""
    def side(fact: DataFrame, key: str, **sums: Column) -> DataFrame:
        per_product = fact.groupBy("product_id", _month(key).alias("month_start")).agg(*[F.sum(c).alias(n) for n, c in sums.items()])
        return (per_product.join(dim_product.select("product_id", "category_name"), "product_id")
                .groupBy("category_name", "month_start").agg(*[F.sum(n).alias(n) for n in sums]))

    one = F.lit(1)
    given = lambda c: c.isNotNull().cast("int")
    lead, fee = F.col("lead_time_days"), F.col("delivery_fee")
    days = dates.days_between_keys(F.col("deposit_date_key"), F.col("resolution_date_key"))
    supply = side(fact_supply, "order_date_key", order_lines=one, lead=lead, leads=given(lead), ordered=F.col("quantity_ordered"),
                  received=F.coalesce(F.col("quantity_received"), F.lit(0)))
    after_sales = side(returns, "deposit_date_key", returns=one, repair_cost=F.col("repair_cost"), days=days, resolved=given(days))
    web = side(fact_online_sales, "order_date_key", online_orders=one, online_revenue=F.col("net_amount"), fees=fee, paid=given(fee))
    keys = ["category_name", "month_start"]
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
    return supply.join(after_sales, keys, "full").join(web, keys, "full").select(
        *keys, count("order_lines"), money.ratio(F.col("lead"), F.col("leads")).alias("avg_lead_time_days"),
        money.percent(F.col("received"), F.col("ordered")).alias("fill_rate"),
        count("returns"), F.col("repair_cost").cast("decimal(20,2)").alias("repair_cost"),
        money.ratio(F.col("days"), F.col("resolved")).alias("avg_resolution_days"),
        count("online_orders"), F.col("online_revenue").cast(money.TOTAL).alias("online_revenue"),
        money.ratio(F.col("fees"), F.col("paid")).alias("avg_delivery_fee"))


def stock_at_sale(priced_lines: DataFrame, stock_levels: DataFrame) -> DataFrame:
    """For every sale line, the last count of its product in its store before
    the sale, its age in days, and whether it was low (active and at or below
    its threshold).  Lines without an earlier count have NULLs."""
    sales = priced_lines.where("amounts_fit").select("sale_line_id", "store_id", "product_id", "sold_at")
    counts = stock_levels.select("store_id", "product_id", "taken_at", "reading_id", "on_hand", "alert_threshold", "is_active")
    known = latest_before(sales, counts, ["store_id", "product_id"], "sold_at", "taken_at", "reading_id")
    low = F.col("reading.is_active") & (F.col("reading.on_hand") <= F.col("reading.alert_threshold"))
    return known.select(
        "sale_line_id", "reading.reading_id", "reading.on_hand",
        F.date_diff(F.col("sold_at").cast("date"), F.col("reading.taken_at").cast("date")).alias("count_age_days"),
        F.when(F.col("reading").isNotNull(), F.coalesce(low, F.lit(False))).alias("low_stock"))
