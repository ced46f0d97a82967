"""Store performance aggregates and multi-fact reports.

Every aggregate groups the fact on its narrowest keys first (ids and date
keys) and joins descriptive attributes afterwards, so the shuffle carries
partial sums instead of fact rows, and the dimension join sees one row per
group.  The store dimension is broadcast when the caller marked it so
after a size check (see ``operators.joins``); the calendar is bounded by
its date range and always broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions import dates, money
from vitrine.operators.rows import top_k_per_group

STORE_ATTRIBUTES = ["store_id", "store_name", "city_name", "country_name"]

STORE_DAILY_COLUMNS = [
    "store_id", "store_name", "city_name", "country_name", "sale_date_key",
    "sales_count", "net_revenue", "gross_margin", "units_sold", "margin_rate",
]


def _sales_measures() -> list[Column]:
    return [F.count(F.lit(1)).alias("sales_count"),
            F.sum("net_amount").alias("net_revenue"),
            F.sum("gross_margin").alias("gross_margin"),
            F.sum("quantity").cast("bigint").alias("units_sold")]


def store_daily(fact_store_sales: DataFrame, dim_store: DataFrame,
                signed: bool = False) -> DataFrame:
    """Per store and sale day: lines, net revenue, gross margin, units and
    margin rate.  Sales of stores absent from the dimension are left out.

    ``signed`` selects the alternate margin rate that keeps its sign and
    gives infinities on zero revenue.
    """
    daily = fact_store_sales.groupBy("store_id", "sale_date_key").agg(*_sales_measures())
    joined = daily.join(dim_store.select(*STORE_ATTRIBUTES), "store_id")
    if signed:
        joined = joined.dropna(subset=STORE_ATTRIBUTES + ["sale_date_key"])
        rate = money.margin_rate_signed(F.col("gross_margin"), F.col("net_revenue"))
    else:
        rate = money.margin_rate(F.col("gross_margin"), F.col("net_revenue"))
    return joined.withColumn("margin_rate", rate).select(*STORE_DAILY_COLUMNS)


def touched_store_days(receipts: DataFrame, cutoff) -> DataFrame:
    """(store_id, sale_date_key) of receipts updated at or after ``cutoff``;
    the sale day comes from the receipt's creation time."""
    return (receipts.where(F.col("updated_at") >= F.lit(cutoff))
            .select("store_id", dates.date_key(F.col("created_at")).alias("sale_date_key"))
            .distinct())


def restated_store_daily(receipt_lines: DataFrame, receipts: DataFrame, dim_store: DataFrame,
                         cutoff) -> DataFrame:
    """Daily rows of the store days touched since ``cutoff``, computed over
    every sale of those days (not only the changed receipts).

    Only the receipts of touched store days, and then only their lines, go
    on to the dedupe, join and aggregation; the rest of the history is
    scanned once and filtered out by two semi-joins.
    """
    from vitrine.plans.facts import build_fact_store_sales
    touched = touched_store_days(receipts, cutoff)
    day_receipts = (receipts.withColumn("_day", dates.date_key(F.col("created_at")))
                    .join(touched.withColumnRenamed("sale_date_key", "_day"),
                          ["store_id", "_day"], "left_semi")
                    .drop("_day"))
    day_lines = receipt_lines.join(day_receipts.select(F.col("id").alias("receipt_id")),
                                   "receipt_id", "left_semi")
    return store_daily(build_fact_store_sales(day_lines, day_receipts), dim_store)


def restate_store_days(store_daily_rows: DataFrame, touched: DataFrame) -> DataFrame:
    """The daily rows of the touched store days only."""
    return (store_daily_rows.join(touched, ["store_id", "sale_date_key"], "left_semi")
            .select(*STORE_DAILY_COLUMNS))


def merge_by_key(stored: DataFrame, restated: DataFrame, keys: list[str]) -> DataFrame:
    """``stored`` with every row whose key is in ``restated`` replaced."""
    kept = stored.join(restated.select(*keys), keys, "left_anti").select(*stored.columns)
    return kept.unionByName(restated)


def all_channel_sales(fact_store_sales: DataFrame, fact_online_sales: DataFrame) -> DataFrame:
    """Store and web lines and revenue per store and day, tagged by channel
    ('boutique' in store, 'en_ligne' on the web, all statuses)."""
    store = (fact_store_sales.groupBy("store_id", F.col("sale_date_key").alias("date_key"))
             .agg(F.count(F.lit(1)).alias("lines"), F.sum("net_amount").alias("net_revenue"))
             .withColumn("channel", F.lit("boutique")))
    web = (fact_online_sales
           .groupBy(F.col("delivering_store_id").alias("store_id"),
                    F.col("order_date_key").alias("date_key"))
           .agg(F.count(F.lit(1)).alias("lines"), F.sum("net_amount").cast(money.TOTAL).alias("net_revenue"))
           .withColumn("channel", F.lit("en_ligne")))
    cols = ["channel", "store_id", "date_key", "lines", "net_revenue"]
    return store.select(*cols).unionByName(web.select(*cols))


def geography_rollup(fact_store_sales: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Net revenue and units per sale year at store, city, country and
    group level in one result; columns above a level are NULL."""
    per_store = (fact_store_sales
                 .groupBy((F.col("sale_date_key") / 10000).cast("int").alias("sale_year"), "store_id")
                 .agg(F.sum("net_amount").alias("net_revenue"),
                      F.sum("quantity").cast("bigint").alias("units_sold"))
                 .join(dim_store.select("store_id", "city_name", "country_name"), "store_id"))
    year, country, city, store = "sale_year", "country_name", "city_name", "store_id"
    rolled = per_store.groupingSets(
        [[year, country, city, store], [year, country, city], [year, country], [year]],
        year, country, city, store,
    ).agg(F.sum("net_revenue").alias("net_revenue"),
          F.sum("units_sold").cast("bigint").alias("units_sold"),
          F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, "store").when(F.col("_gid") == 1, "city")
             .when(F.col("_gid") == 3, "country").otherwise("group"))
    return rolled.select(year, level.alias("level"), country, city, store,
                         F.col("net_revenue").cast(money.TOTAL).alias("net_revenue"),
                         "units_sold")


def with_store_geography(df: DataFrame, dim_store: DataFrame, key: str = "store_id",
                         attributes=("country_name",)) -> DataFrame:
    """Inner join of a fact or aggregate to store attributes (broadcast
    when the caller marked the store dimension for it)."""
    stores = dim_store.select(F.col("store_id").alias(key), *attributes)
    return df.join(stores, key)


def period_totals(fact_store_sales: DataFrame, dim_store: DataFrame, grain: str) -> DataFrame:
    """Lines, revenue and units per country and period of the sale day.

    ``grain`` is 'day', 'week' (ISO weeks identified by their Monday),
    'month' or 'year'.
    """
    day = dates.key_to_date(F.col("sale_date_key"))
    period = {"day": day, "week": dates.week_start(day), "month": dates.month_start(day),
              "year": F.trunc(day, "year")}[grain]
    name = {"day": "sale_date", "week": "week_start", "month": "month_start",
            "year": "year_start"}[grain]
    per_store = (fact_store_sales.groupBy("store_id", period.alias(name))
                 .agg(F.count(F.lit(1)).alias("sales_count"),
                      F.sum("net_amount").alias("net_revenue"),
                      F.sum("quantity").cast("bigint").alias("units_sold")))
    return (with_store_geography(per_store, dim_store)
            .groupBy("country_name", name)
            .agg(F.sum("sales_count").cast("bigint").alias("sales_count"),
                 F.sum("net_revenue").cast(money.TOTAL).alias("net_revenue"),
                 F.sum("units_sold").cast("bigint").alias("units_sold")))


def sales_calendar_profile(fact_store_sales: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Sales per year, French weekday name and holiday flag, from the
    calendar dimension's attributes."""
    per_day = (fact_store_sales.groupBy("sale_date_key")
               .agg(F.count(F.lit(1)).alias("sales_count"),
                    F.sum("net_amount").alias("net_revenue"),
                    F.sum("quantity").cast("bigint").alias("units_sold")))
    calendar = dim_date.select(F.col("date_key").alias("sale_date_key"), "year",
                               "day_name", "is_holiday")
    return (per_day.join(F.broadcast(calendar), "sale_date_key")
            .groupBy("year", "day_name", "is_holiday")
            .agg(F.count(F.lit(1)).alias("sale_days"),
                 F.sum("sales_count").cast("bigint").alias("sales_count"),
                 F.sum("net_revenue").cast(money.TOTAL).alias("net_revenue"),
                 F.sum("units_sold").cast("bigint").alias("units_sold")))


def monthly_country_finance(fact_store_sales: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Per country and month: lines, units, revenue, VAT, purchase cost,
    margin and margin rate together."""
    month = dates.month_start(dates.key_to_date(F.col("sale_date_key")))
    per_store = (fact_store_sales.groupBy("store_id", month.alias("month_start"))
                 .agg(F.count(F.lit(1)).alias("sales_count"),
                      F.sum("quantity").cast("bigint").alias("units_sold"),
                      F.sum("net_amount").alias("net_revenue"),
                      F.sum("vat_amount").alias("vat_collected"),
                      F.sum("cost_amount").alias("purchase_cost"),
                      F.sum("gross_margin").alias("gross_margin")))
    by_country = (with_store_geography(per_store, dim_store)
                  .groupBy("country_name", "month_start")
                  .agg(F.sum("sales_count").cast("bigint").alias("sales_count"),
                       F.sum("units_sold").cast("bigint").alias("units_sold"),
                       *[F.sum(c).cast(money.TOTAL).alias(c) for c in
                         ["net_revenue", "vat_collected", "purchase_cost", "gross_margin"]]))
    return by_country.withColumn(
        "margin_rate", money.margin_rate(F.col("gross_margin"), F.col("net_revenue")))


def weekly_store_scorecard(fact_store_sales: DataFrame, fact_online_sales: DataFrame) -> DataFrame:
    """Per store and ISO week: in-store lines, revenue, units and average
    basket beside the web revenue the store delivered."""
    week = dates.week_start(dates.key_to_date(F.col("sale_date_key")))
    store = (fact_store_sales.groupBy("store_id", week.alias("week_start"))
             .agg(F.count(F.lit(1)).alias("sales_count"),
                  F.sum("net_amount").alias("net_revenue"),
                  F.sum("quantity").cast("bigint").alias("units_sold"))
             .withColumn("average_basket", money.ratio(F.col("net_revenue"), F.col("sales_count"))))
    web_week = dates.week_start(dates.key_to_date(F.col("order_date_key")))
    web = (fact_online_sales.groupBy(F.col("delivering_store_id").alias("store_id"),
                                     web_week.alias("week_start"))
           .agg(F.sum("net_amount").alias("online_revenue")))
    return (store.join(web, ["store_id", "week_start"], "full")
            .select("store_id", "week_start", "sales_count", "net_revenue", "units_sold",
                    "average_basket",
                    F.coalesce(F.col("online_revenue"), F.lit(0)).cast(money.TOTAL)
                    .alias("online_revenue")))


def top_products_by_country(fact_store_sales: DataFrame, dim_store: DataFrame,
                            k: int = 10) -> DataFrame:
    """The ``k`` products with the highest net revenue per country and sale
    year (ties by product id)."""
    per_store = (fact_store_sales
                 .groupBy("store_id", (F.col("sale_date_key") / 10000).cast("int").alias("sale_year"),
                          "product_id")
                 .agg(F.sum("net_amount").alias("net_revenue"),
                      F.sum("quantity").cast("bigint").alias("units_sold")))
    per_country = (with_store_geography(per_store, dim_store)
                   .groupBy("country_name", "sale_year", "product_id")
                   .agg(F.sum("net_revenue").cast(money.TOTAL).alias("net_revenue"),
                        F.sum("units_sold").cast("bigint").alias("units_sold")))
    ranked = top_k_per_group(per_country, ["country_name", "sale_year"],
                             [F.desc("net_revenue"), F.asc("product_id")], k)
    return ranked.select("country_name", "sale_year", "rank", "product_id",
                         "net_revenue", "units_sold")


def approx_distinct_buyers(fact_store_sales: DataFrame, dim_store: DataFrame,
                           lg_config_k: int = 16) -> DataFrame:
    """Estimated distinct buying customers per country and month.

    Uses mergeable HyperLogLog sketches (Apache DataSketches): each
    partition builds a fixed-size sketch per group and only sketches are
    shuffled.  Small groups stay in the sketch's exact list mode; large ones
    have a relative standard error of about 1.04 / 2^(lg_config_k / 2)
    (0.4% at the default 16).
    """
    month = dates.month_start(dates.key_to_date(F.col("sale_date_key")))
    buyers = fact_store_sales.where(F.col("customer_id").isNotNull())
    return (with_store_geography(buyers, dim_store)
            .groupBy("country_name", month.alias("month_start"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_config_k))
                 .alias("buyers_estimate")))


def approx_line_amount_quantiles(fact_store_sales: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact line count and approximate median and 90th percentile of line
    net amounts per store and month (mergeable quantile sketches; rank
    error at most 1/accuracy of the group)."""
    month = dates.month_start(dates.key_to_date(F.col("sale_date_key")))
    q = F.percentile_approx(F.col("net_amount").cast("double"), [0.5, 0.9], accuracy)
    return (fact_store_sales.groupBy("store_id", month.alias("month_start"))
            .agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
            .select("store_id", "month_start", "lines",
                    F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))
