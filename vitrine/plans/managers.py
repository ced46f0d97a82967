"""Monthly indicators for country and store managers.

The facts passed in hold the manager's own stores only, so nothing of
other stores is read into a figure.  Each fact is summed per month, and the
few monthly rows are then matched.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions import dates, money
from vitrine.plans import kpis


def _month(key: str) -> Column:
    return dates.month_start(dates.key_to_date(F.col(key))).alias("month_start")


def _sales(fact_store_sales: DataFrame) -> DataFrame:
    return fact_store_sales.groupBy(_month("sale_date_key")).agg(
        F.count(F.lit(1)).alias("sales_count"), F.sum("quantity").alias("units_sold"),
        F.sum("net_amount").cast(money.TOTAL).alias("net_revenue"), F.sum("gross_margin").alias("gross_margin"))


def _returns(returns: DataFrame) -> DataFrame:
    return returns.groupBy(_month("deposit_date_key")).agg(
        F.sum("quantity_returned").alias("units_returned"), F.sum("repair_cost").cast("decimal(20,2)").alias("repair_cost"))


def _web(fact_online_sales: DataFrame) -> DataFrame:
    return fact_online_sales.groupBy(_month("order_date_key")).agg(F.count(F.lit(1)).alias("online_orders"))


def _monthly(*sides: DataFrame) -> DataFrame:
    return reduce(lambda a, b: a.join(b, "month_start", "full"), sides)


def _zero(name: str, kind: object = "bigint") -> Column:
    return F.coalesce(F.col(name), F.lit(0)).cast(kind).alias(name)


def _sales_columns() -> list[Column]:
    return [F.col("month_start"), _zero("sales_count"), _zero("net_revenue", money.TOTAL), _zero("units_sold"),
            money.ratio(F.col("net_revenue"), F.col("sales_count")).alias("average_basket")]


def _return_rate() -> Column:
    return money.percent(F.coalesce(F.col("units_returned"), F.lit(0)), F.col("units_sold")).alias("return_rate")


def country_indicators(fact_store_sales: DataFrame, returns: DataFrame, fact_online_sales: DataFrame) -> DataFrame:
    """Sales, growth against the month before, margin, returns, repair cost
    and web orders of one country per month."""
    sales = _sales(fact_store_sales)
    before = sales.select(F.add_months("month_start", 1).alias("month_start"), F.col("net_revenue").alias("previous"))
    growth = money.percent(F.col("net_revenue") - F.col("previous"), F.col("previous"))
    return _monthly(sales.join(before, "month_start", "left"), _returns(returns), _web(fact_online_sales)).select(
        *_sales_columns(), growth.alias("growth_pct"),
        F.when(F.col("sales_count") > 0, money.margin_rate(F.col("gross_margin"), F.col("net_revenue"))).alias("margin_rate"),
        _return_rate(), "repair_cost", _zero("online_orders"))


def store_indicators(fact_store_sales: DataFrame, stock_levels: DataFrame, returns: DataFrame,
                     fact_online_sales: DataFrame) -> DataFrame:
    """Sales, stock-outs, returns and web orders of one store per month,
    without costs or margins."""
    stock = (kpis.stockout_rate(stock_levels).groupBy(dates.month_start(F.col("count_date")).alias("month_start"))
             .agg(F.sum("low_products").alias("low"), F.sum("active_products").alias("active")))
    return _monthly(_sales(fact_store_sales), stock, _returns(returns), _web(fact_online_sales)).select(
        *_sales_columns(), money.percent(F.col("low"), F.col("active")).alias("stockout_rate"),
        _return_rate(), _zero("online_orders"))
