"""Customer analysis: behaviour by country and recency-frequency-spend.

Sales are first reduced to one row per customer and sale day, then to one
row per customer, before joining the customer dimension; the join then
meets one row per customer on each side.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions import dates, money

# Customer id of the anonymous counter customer.
COUNTER_CUSTOMER_ID = 1


def customer_days(fact_store_sales: DataFrame) -> DataFrame:
    """Per customer: distinct sale days, last sale day and net spend."""
    per_day = (fact_store_sales.where(F.col("customer_id").isNotNull())
               .groupBy("customer_id", "sale_date_key")
               .agg(F.sum("net_amount").alias("net_spend")))
    return (per_day.groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("active_days"),
                 F.max("sale_date_key").alias("last_sale_key"),
                 F.sum("net_spend").cast(money.TOTAL).alias("net_spend")))


def customer_behavior_by_country(fact_store_sales: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Per customer country: buyers, share of buyers with sales on two or
    more days, and revenue per buyer."""
    per_customer = customer_days(fact_store_sales).join(
        dim_customer.select("customer_id", "country_name"), "customer_id")
    return (per_customer.groupBy("country_name")
            .agg(F.count(F.lit(1)).alias("buyers"),
                 F.count_if(F.col("active_days") >= 2).alias("_repeat"),
                 F.sum("net_spend").alias("_revenue"))
            .select("country_name", "buyers",
                    money.percent(F.col("_repeat"), F.col("buyers")).alias("repeat_buyer_pct"),
                    money.ratio(F.col("_revenue"), F.col("buyers")).alias("revenue_per_buyer")))


def recency_frequency_spend(fact_store_sales: DataFrame,
                            as_of: _dt.date = _dt.date(2027, 1, 1)) -> DataFrame:
    """Per identified customer (the counter customer excluded): last sale
    day, days since it at ``as_of``, distinct sale days and net spend."""
    named = fact_store_sales.where(F.col("customer_id") != COUNTER_CUSTOMER_ID)
    last = dates.key_to_date(F.col("last_sale_key"))
    return customer_days(named).select(
        "customer_id", last.alias("last_sale_date"),
        F.datediff(F.lit(as_of), last).alias("recency_days"),
        F.col("active_days").cast("bigint").alias("active_days"), "net_spend")


def customer_segments(rfm: DataFrame, recent_days: int = 90, frequent_days: int = 5,
                      big_spend=1000) -> DataFrame:
    """Label customers from their recency, frequency and spend; the
    thresholds are parameters of the marketing team."""
    return rfm.withColumn(
        "segment",
        F.concat_ws("-",
                    F.when(F.col("recency_days") <= recent_days, "recent").otherwise("lapsed"),
                    F.when(F.col("active_days") >= frequent_days, "frequent").otherwise("occasional"),
                    F.when(F.col("net_spend") >= big_spend, "high").otherwise("low")))
