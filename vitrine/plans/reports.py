"""Operational reports built on the warehouse: payment mix, customer
segments, stock alerts and after-sales outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions import dates, money, text
from vitrine.plans.aggregates import with_store_geography
from vitrine.plans.customers import customer_segments


def payment_method_mix(fact_store_sales: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Per country, month and payment method (spellings folded to one
    label): lines, net revenue and the method's share of the country's
    monthly revenue."""
    month = dates.month_start(dates.key_to_date(F.col("sale_date_key")))
    per_store = (fact_store_sales
                 .groupBy("store_id", month.alias("month_start"),
                          text.canonical_payment_method(F.col("payment_method")).alias("payment_method"))
                 .agg(F.count(F.lit(1)).alias("lines"), F.sum("net_amount").alias("net_revenue")))
    mix = (with_store_geography(per_store, dim_store)
           .groupBy("country_name", "month_start", "payment_method")
           .agg(F.sum("lines").cast("bigint").alias("lines"),
                F.sum("net_revenue").cast(money.TOTAL).alias("net_revenue")))
    # The window holds one row per payment method of a country and month.
    total = F.sum("net_revenue").over(Window.partitionBy("country_name", "month_start"))
    return mix.withColumn("revenue_share_pct", money.percent(F.col("net_revenue"), total))


def segments(rfm: DataFrame) -> DataFrame:
    """Customers labelled recent or lapsed, frequent or occasional, high or
    low spend."""
    return customer_segments(rfm).select("customer_id", "recency_days", "active_days",
                                         "net_spend", "segment")


def stock_alerts(stock_levels: DataFrame) -> DataFrame:
    """Active products at or below their alert threshold at each store's
    last count day, from each product's latest reading of that day."""
    counts = stock_levels.withColumn("count_date", F.col("taken_at").cast("date"))
    last_day = counts.groupBy("store_id").agg(F.max("count_date").alias("count_date"))
    that_day = counts.join(last_day, ["store_id", "count_date"], "left_semi")
    latest = (that_day.groupBy("store_id", "product_id", "count_date")
              .agg(F.max(F.struct("taken_at", "reading_id", "is_active", "on_hand",
                                  "alert_threshold")).alias("_r")))
    return (latest.where(F.col("_r.is_active") & (F.col("_r.on_hand") <= F.col("_r.alert_threshold")))
            .select("store_id", "product_id", "count_date",
                    F.col("_r.on_hand").alias("on_hand"),
                    F.col("_r.alert_threshold").alias("alert_threshold")))


def returns_by_outcome(fact_returns: DataFrame, dim_store: DataFrame) -> DataFrame:
    """After-sales cases per country, deposit month and outcome (status
    folded to upper case): cases, units, repair cost and mean days to
    resolution of the closed ones."""
    days = dates.days_between_keys(F.col("deposit_date_key"), F.col("resolution_date_key"))
    month = dates.month_start(dates.key_to_date(F.col("deposit_date_key")))
    per_store = (fact_returns
                 .groupBy("store_id", month.alias("month_start"),
                          text.canonical_status(F.col("resolution_status")).alias("outcome"))
                 .agg(F.count(F.lit(1)).alias("cases"),
                      F.sum("quantity_returned").alias("units"),
                      F.sum("repair_cost").alias("repair_cost"),
                      F.sum(days).alias("_days"), F.count(days).alias("_closed")))
    return (with_store_geography(per_store, dim_store)
            .groupBy("country_name", "month_start", "outcome")
            .agg(F.sum("cases").cast("bigint").alias("cases"),
                 F.sum("units").cast("bigint").alias("units"),
                 F.sum("repair_cost").cast("decimal(20,2)").alias("repair_cost"),
                 money.ratio(F.sum("_days"), F.sum("_closed")).alias("avg_resolution_days")))


def receipt_baskets(priced_lines: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Till receipts per store and month: receipts, lines, lines per receipt
    and mean receipt value.  The catalogue's basket indicator counts lines;
    this one counts the receipts themselves.  Lines left out of the fact
    (amount overflow) are left out here too."""
    kept = priced_lines.where("amounts_fit")
    per_receipt = (kept.groupBy("store_id", "receipt_id", "sale_date_key")
                   .agg(F.count(F.lit(1)).alias("lines"), F.sum("net_amount").alias("value")))
    month = dates.month_start(dates.key_to_date(F.col("sale_date_key")))
    per_store = (per_receipt.groupBy("store_id", month.alias("month_start"))
                 .agg(F.count(F.lit(1)).alias("receipts"),
                      F.sum("lines").cast("bigint").alias("lines"),
                      F.sum("value").alias("net_revenue")))
    return (per_store.join(dim_store.select("store_id"), "store_id", "left_semi")
            .select("store_id", "month_start", "receipts", "lines",
                    money.ratio(F.col("lines"), F.col("receipts")).alias("lines_per_receipt"),
                    money.ratio(F.col("net_revenue"), F.col("receipts")).alias("avg_receipt_value")))


def stock_valuation(stock_levels: DataFrame, products: DataFrame) -> DataFrame:
    """Value at list price of the active stock each store counted on its
    last count day (negative miscounts count as zero); products missing
    from the catalogue are counted in units but not valued."""
    counts = stock_levels.withColumn("count_date", F.col("taken_at").cast("date"))
    last_day = counts.groupBy("store_id").agg(F.max("count_date").alias("count_date"))
    that_day = counts.join(last_day, ["store_id", "count_date"], "left_semi")
    latest = (that_day.groupBy("store_id", "product_id", "count_date")
              .agg(F.max(F.struct("taken_at", "reading_id", "is_active", "on_hand")).alias("_r"))
              .where(F.col("_r.is_active"))
              .select("store_id", "product_id", "count_date",
                      F.greatest(F.col("_r.on_hand"), F.lit(0)).alias("units")))
    prices = products.dropDuplicates(["id"]).select(F.col("id").alias("product_id"), "list_price")
    valued = latest.join(prices, "product_id", "left")
    return (valued.groupBy("store_id", "count_date")
            .agg(F.count(F.lit(1)).alias("active_products"),
                 F.sum("units").cast("bigint").alias("units_on_hand"),
                 F.sum(F.col("units").cast("decimal(10,0)") * F.col("list_price"))
                 .cast(money.TOTAL).alias("stock_value")))
