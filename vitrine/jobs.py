"""Entry points: one function per job, taking a session and the folder that
holds the operational extracts (one Parquet dataset per table).

Each returns a DataFrame; jobs that write (publishing, incremental loads,
layouts, model training, streams) write under a fresh folder below
``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine import session
from vitrine.functions.dates import null_sentinel
from vitrine.operators.rows import top_k_per_group
from vitrine.plans import (aggregates, buyers, catalogue, commerce, corrections, customer_groups as grouping, customers, dimensions,
                           facts, forecast, governance, kpis, layout, managers, product_forecast, quality, refresh, reports)
from vitrine.plans.schemas import conform
from vitrine.plans.warehouse import Warehouse
from vitrine.sources import sinks
from vitrine.sources.raw import SourceTables
from vitrine.streaming import online_orders as oo
from vitrine.streaming import store_sales


def warehouse(spark: SparkSession, folder: str) -> Warehouse:
    return Warehouse(SourceTables(spark, folder))


def _stored(spark: SparkSession, name: str, table: DataFrame) -> DataFrame:
    """``table`` published in a fresh folder under its warehouse name, read back."""
    root = session.new_work_dir(spark, name)
    sinks.publish_tables(spark, root, {name: conform(table, name)})
    return sinks.read_published(spark, root, name)


# --- dimensions and facts --------------------------------------------------

def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar dimension over its default range."""
    return dimensions.build_dim_date(spark)


def build_dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Products with brand and category names."""
    return _stored(spark, "dim_product", warehouse(spark, folder).dim_product)


def build_dim_store(spark: SparkSession, folder: str) -> DataFrame:
    """Stores with geography and the distribution-centre flag."""
    return _stored(spark, "dim_store", warehouse(spark, folder).dim_store)


def build_dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with identity, e-mail and geography only."""
    return _stored(spark, "dim_customer", warehouse(spark, folder).dim_customer)


def build_fact_store_sales(spark: SparkSession, folder: str) -> DataFrame:
    """One row per sale line with amounts, sale date key and payment method.
    Lines whose amounts overflow go to the table ``quarantine`` beside it."""
    w = warehouse(spark, folder)
    root = session.new_work_dir(spark, "fact_store_sales")
    priced = f"{root}/priced_lines"
    facts.priced_sale_lines(w.sources.receipt_lines, w.sources.receipts).write.parquet(priced)
    lines = spark.read.parquet(priced)
    sinks.publish_tables(spark, root, {
        "fact_store_sales": conform(facts.fact_from_priced(lines), "fact_store_sales"),
        "quarantine": lines.where("not amounts_fit")})
    sinks.remove_own_output(spark, priced)
    return sinks.read_published(spark, root, "fact_store_sales")


def build_fact_supply(spark: SparkSession, folder: str) -> DataFrame:
    """One row per purchase-order line with dates, quantities and lead time."""
    return _stored(spark, "fact_supply", warehouse(spark, folder).fact_supply)


def supply_lead_time_sentinel(spark: SparkSession, folder: str) -> DataFrame:
    """Lead times as a loader that erases -1 through a NULL sentinel stores them."""
    return warehouse(spark, folder).fact_supply.select(
        "order_line_id", "receipt_date_key",
        null_sentinel(F.col("lead_time_days")).alias("lead_time_days"))


def build_fact_returns(spark: SparkSession, folder: str) -> DataFrame:
    """One row per after-sales ticket with dense ids, date keys and defaults."""
    return _stored(spark, "fact_returns", warehouse(spark, folder).fact_returns)


def assign_return_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Dense increasing ids of the after-sales tickets."""
    return facts.return_ids(SourceTables(spark, folder).aftersales_returns)


def build_fact_online_sales(spark: SparkSession, folder: str) -> DataFrame:
    """One row per web order in its latest known state."""
    return _stored(spark, "fact_online_sales", warehouse(spark, folder).fact_online_sales)


def distinct_distribution_centers(spark: SparkSession, folder: str) -> DataFrame:
    """Stores named as distribution centre, with the orders naming each."""
    return dimensions.distribution_centers(SourceTables(spark, folder).purchase_orders)


# --- daily store aggregate -------------------------------------------------

def store_daily_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Per store and sale day: lines, revenue, margin, units, margin rate."""
    return _stored(spark, "store_daily", _daily(spark, folder))


def _daily(spark: SparkSession, folder: str) -> DataFrame:
    w = warehouse(spark, folder)
    return aggregates.store_daily(w.fact_store_sales, w.dim_store)


def store_daily_signed(spark: SparkSession, folder: str) -> DataFrame:
    """The daily aggregate with a signed margin rate (infinite on zero revenue)."""
    w = warehouse(spark, folder)
    return aggregates.store_daily(w.fact_store_sales, w.dim_store, signed=True)


def store_daily_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first ten daily rows by store, then day."""
    return _daily(spark, folder).orderBy("store_id", "sale_date_key").limit(10)


def store_daily_incremental(spark: SparkSession, folder: str,
                            cutoff: _dt.datetime = _dt.datetime(2026, 12, 1)) -> DataFrame:
    """Restated daily rows of the store days touched by receipts changed
    since ``cutoff``, computed from those days' sales only."""
    w = warehouse(spark, folder)
    return aggregates.restated_store_daily(w.sources.receipt_lines, w.sources.receipts,
                                           w.dim_store, cutoff)


def restate_store_daily(spark: SparkSession, folder: str, root: str,
                        cutoff: _dt.datetime = _dt.datetime(2026, 12, 1)) -> DataFrame:
    """Restate the touched store days and merge them into the store_daily
    published under ``root``; returns the restated rows as published."""
    return refresh.restate_and_merge(warehouse(spark, folder), root, cutoff)


def all_channel_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Store and web lines and revenue per store and day, by channel."""
    w = warehouse(spark, folder)
    return aggregates.all_channel_sales(w.fact_store_sales, w.fact_online_sales)


# --- indicators ------------------------------------------------------------

def kpi_sales_count(spark: SparkSession, folder: str) -> DataFrame:
    """KPI 1: sale lines per store and day."""
    return kpis.sales_count(warehouse(spark, folder).fact_store_sales)


def kpi_net_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """KPI 2: revenue before tax per country and day."""
    w = warehouse(spark, folder)
    return kpis.net_revenue(w.fact_store_sales, w.dim_store)


def kpi_units_sold(spark: SparkSession, folder: str) -> DataFrame:
    """KPI 3: units per store and day."""
    return kpis.units_sold(warehouse(spark, folder).fact_store_sales)


def kpi_average_basket(spark: SparkSession, folder: str) -> DataFrame:
    """KPI 4: revenue per sale line per store and ISO week."""
    return kpis.average_basket(warehouse(spark, folder).fact_store_sales)


def kpi_revenue_growth(spark: SparkSession, folder: str) -> DataFrame:
    """KPI 5: month-on-month revenue growth per country."""
    w = warehouse(spark, folder)
    return kpis.revenue_growth(w.fact_store_sales, w.dim_store, 1)


def revenue_growth_year_on_year(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue growth against the same month a year earlier, per country."""
    w = warehouse(spark, folder)
    return kpis.revenue_growth(w.fact_store_sales, w.dim_store, 12)


def kpi_purchase_cost(spark: SparkSession, folder: str) -> DataFrame:
    """KPI 6: cost of goods sold per store and ISO week."""
    return kpis.purchase_cost(warehouse(spark, folder).fact_store_sales)


def kpi_gross_margin(spark: SparkSession, folder: str) -> DataFrame:
    """KPI 7: gross margin per store and month."""
    return kpis.gross_margin(warehouse(spark, folder).fact_store_sales)


def kpi_margin_rate(spark: SparkSession, folder: str) -> DataFrame:
    """KPI 8: margin rate per product category and month."""
    w = warehouse(spark, folder)
    return kpis.margin_rate_by_category(w.fact_store_sales, w.dim_product)


def kpi_vat_collected(spark: SparkSession, folder: str) -> DataFrame:
    """KPI 9: VAT per country and month."""
    w = warehouse(spark, folder)
    return kpis.vat_collected(w.fact_store_sales, w.dim_store)


def kpi_stockout_rate(spark: SparkSession, folder: str) -> DataFrame:
    """KPI 10: share of active products at or below their alert threshold."""
    return kpis.stockout_rate(SourceTables(spark, folder).stock_levels)


def kpi_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    """KPI 11: mean lead time per store and order month."""
    return kpis.lead_time(warehouse(spark, folder).fact_supply)


def kpi_internal_orders(spark: SparkSession, folder: str) -> DataFrame:
    """KPI 12: purchase-order lines per store and ISO week."""
    return kpis.internal_orders(warehouse(spark, folder).fact_supply)


def kpi_fill_rate(spark: SparkSession, folder: str) -> DataFrame:
    """KPI 13: received over ordered quantity per store and order month."""
    return kpis.fill_rate(warehouse(spark, folder).fact_supply)


def center_supply_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, lead time and fill rate per distribution centre and month."""
    s = SourceTables(spark, folder)
    return kpis.center_supply_performance(facts.supply_lines(s.purchase_lines, s.purchase_orders))


def kpi_return_rate(spark: SparkSession, folder: str) -> DataFrame:
    """KPI 14: units returned over units sold per brand and month."""
    w = warehouse(spark, folder)
    return kpis.return_rate(w.returns, w.fact_store_sales, w.dim_product).select(
        "brand_name", "month_start", "units_returned", "units_sold", "return_rate")


def brand_return_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The ten brands with the most units returned per year, with return rate."""
    w = warehouse(spark, folder)
    yearly = kpis.return_rate(w.returns, w.fact_store_sales, w.dim_product, grain="year")
    ranked = top_k_per_group(yearly.where(F.col("units_returned") > 0), ["year"],
                             [F.desc("units_returned"), F.asc("brand_name")], 10)
    return ranked.select("year", "rank", "brand_name", "units_returned", "units_sold",
                         "return_rate")


def kpi_repair_cost(spark: SparkSession, folder: str) -> DataFrame:
    """KPI 15: internal repair cost per country and deposit month."""
    w = warehouse(spark, folder)
    return kpis.repair_cost(w.returns, w.dim_store)


def kpi_resolution_days(spark: SparkSession, folder: str) -> DataFrame:
    """KPI 16: mean days to resolve an after-sales case per store and month."""
    return kpis.resolution_days(warehouse(spark, folder).returns)


def kpi_online_orders(spark: SparkSession, folder: str) -> DataFrame:
    """KPI 17: web orders per order day."""
    return kpis.online_orders(warehouse(spark, folder).fact_online_sales)


def kpi_online_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """KPI 18: web revenue per delivering store and ISO week."""
    return kpis.online_revenue(warehouse(spark, folder).fact_online_sales)


def kpi_online_share(spark: SparkSession, folder: str) -> DataFrame:
    """KPI 19: web share of revenue per country and month."""
    w = warehouse(spark, folder)
    return kpis.online_share(w.fact_online_sales, w.fact_store_sales, w.dim_store)


def kpi_delivery_cost(spark: SparkSession, folder: str) -> DataFrame:
    """KPI 20: mean delivery fee per order month."""
    return kpis.delivery_cost(warehouse(spark, folder).fact_online_sales)


# --- reports ---------------------------------------------------------------

def geography_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly revenue at store, city, country and group level."""
    w = warehouse(spark, folder)
    return aggregates.geography_rollup(w.fact_store_sales, w.dim_store)


def period_totals_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per country and ISO week."""
    w = warehouse(spark, folder)
    return aggregates.period_totals(w.fact_store_sales, w.dim_store, "week")


def sales_calendar_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per year, weekday name and holiday flag."""
    w = warehouse(spark, folder)
    return aggregates.sales_calendar_profile(w.fact_store_sales, w.dim_date)


def monthly_country_finance(spark: SparkSession, folder: str) -> DataFrame:
    """Finance dashboard per country and month."""
    w = warehouse(spark, folder)
    return aggregates.monthly_country_finance(w.fact_store_sales, w.dim_store)


def weekly_store_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """In-store measures and delivered web revenue per store and week."""
    w = warehouse(spark, folder)
    return aggregates.weekly_store_scorecard(w.fact_store_sales, w.fact_online_sales)


def top_products_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Ten best-selling products by revenue per country and year."""
    w = warehouse(spark, folder)
    return aggregates.top_products_by_country(w.fact_store_sales, w.dim_store)


def approx_distinct_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct buyers per country and month."""
    w = warehouse(spark, folder)
    return aggregates.approx_distinct_buyers(w.fact_store_sales, w.dim_store)


def approx_line_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of line amounts per store and month."""
    return aggregates.approx_line_amount_quantiles(warehouse(spark, folder).fact_store_sales)


def customer_behavior_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Buyers, repeat share and revenue per buyer per customer country."""
    w = warehouse(spark, folder)
    return customers.customer_behavior_by_country(w.fact_store_sales, w.dim_customer)


def customer_recency_frequency_spend(spark: SparkSession, folder: str, as_of=_dt.date(2027, 1, 1)):
    """Per-customer recency, frequency and spend."""
    return customers.recency_frequency_spend(warehouse(spark, folder).fact_store_sales, as_of)


# --- role views ------------------------------------------------------------

def level1_sales_view(spark: SparkSession, folder: str) -> DataFrame:
    """Sales fact without level-2 columns."""
    return governance.role_view(warehouse(spark, folder).fact_store_sales,
                                "fact_store_sales", "commercial")


def logistics_supply_view(spark: SparkSession, folder: str) -> DataFrame:
    """Supply fact as the logistics role sees it."""
    return governance.role_view(warehouse(spark, folder).fact_supply, "fact_supply", "logistics")


def flagship_country_code(w: Warehouse) -> DataFrame:
    """Country code of the country holding store 1, as a one-row frame."""
    return w.dim_store.where(F.col("store_id") == 1).select("country_code")


def country_scope_view(spark: SparkSession, folder: str, country_code: str | None = None):
    """Daily store performance of one country (default: store 1's country)."""
    w = warehouse(spark, folder)
    if country_code is None:
        row = flagship_country_code(w).first()
        country_code = row["country_code"] if row else ""
    receipts = governance.restrict_to_country(w.sources.receipts, w.dim_store, country_code)
    daily = aggregates.store_daily(facts.build_fact_store_sales(w.sources.receipt_lines, receipts), w.dim_store)
    return governance.role_view(daily, "store_daily", "country_manager",
                                dim_store=w.dim_store, country_code=country_code)


def store_manager_view(spark: SparkSession, folder: str, store_id: int = 1):
    """One store's daily performance without margins."""
    w = warehouse(spark, folder)
    receipts = governance.restrict_to_store(w.sources.receipts, store_id)
    daily = aggregates.store_daily(facts.build_fact_store_sales(w.sources.receipt_lines, receipts), w.dim_store)
    return governance.role_view(daily, "store_daily", "store_manager", store_id=store_id)


def revenue_growth_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Month-on-month revenue growth per city, in percent."""
    w = warehouse(spark, folder)
    return kpis.revenue_growth(w.fact_store_sales, w.dim_store, places=("country_name", "city_name"))


def return_rate_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Units returned over units sold per product and month, in percent."""
    w = warehouse(spark, folder)
    return kpis.return_rate_by_product(w.returns, w.fact_store_sales)


# --- quality ---------------------------------------------------------------

def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Source keys occurring more than once."""
    return quality.check_primary_keys(SourceTables(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Fact keys pointing to no dimension row."""
    return quality.check_foreign_keys(warehouse(spark, folder).tables(numbered=False))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts of required warehouse columns."""
    return quality.check_not_null(warehouse(spark, folder).tables(numbered=False))


def check_value_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Over-long text and overflowing amounts."""
    w = warehouse(spark, folder)
    return quality.check_value_bounds(w.tables(numbered=False), quality.priced_lines(w.sources.receipt_lines))


def quarantine_sale_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw sale lines breaking a constraint, one row per reason.  The full
    raw lines are written to a quarantine table beside the result."""
    issues = quality.sale_line_issues(warehouse(spark, folder))
    target = session.new_work_dir(spark, "quarantine_sale_lines")
    sinks.replace_table(issues, target)
    return spark.read.parquet(target).select("sale_line_id", "reason")


def reconcile_store_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Differences between the published daily aggregate and a recomputation."""
    w = warehouse(spark, folder)
    root = session.new_work_dir(spark, "reconcile_store_daily")
    daily = aggregates.store_daily(w.fact_store_sales, w.dim_store)
    sinks.publish_tables(spark, root, {"store_daily": daily})
    published = sinks.read_published(spark, root, "store_daily")
    return quality.reconcile(published, aggregates.store_daily(w.fact_store_sales, w.dim_store))


# --- forecast --------------------------------------------------------------

def demand_features(spark: SparkSession, folder: str) -> DataFrame:
    """Units of each store day with the store's previous sale row's units."""
    return forecast.demand_features(_daily(spark, folder))


def demand_split(spark: SparkSession, folder: str) -> DataFrame:
    """Key-derived 80/20 train/test flag of the feature rows."""
    return forecast.demand_split(forecast.demand_features(_daily(spark, folder))).select(
        "store_id", "sale_date_key", "is_test")


def _training(spark: SparkSession, folder: str):
    """The persisted split and its training and test rows; persisted
    because the fit and the scoring read it several times (one row per
    store and sale day)."""
    split = forecast.demand_split(forecast.demand_features(_daily(spark, folder))).persist()
    return split, split.where(~F.col("is_test")), split.where(F.col("is_test"))


def _one_row(spark: SparkSession, df: DataFrame, schema: str, *persisted: DataFrame) -> DataFrame:
    """Compute a one-row result now and release the persisted inputs."""
    rows = df.collect()
    for frame in persisted:
        frame.unpersist()
    return spark.createDataFrame(rows, schema)


def _kept(spark: SparkSession, job: str, df: DataFrame, *persisted: DataFrame) -> DataFrame:
    """Write a result now, release the persisted inputs and read it back."""
    path = session.new_work_dir(spark, job)
    df.write.parquet(path)
    for frame in persisted:
        frame.unpersist()
    return spark.read.parquet(path)


_FIT_SCHEMA = "intercept double, coef_store double, coef_previous double, train_rows bigint"


def demand_model_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients of the demand model and its number of training rows;
    the model is saved under the work folder."""
    split, train, _ = _training(spark, folder)
    if not forecast.has_rows(train):
        split.unpersist()
        return spark.createDataFrame([], _FIT_SCHEMA)
    model = forecast.fit_demand_model(train)
    forecast.save_model(model, session.new_work_dir(spark, "demand_model"))
    return _one_row(spark, forecast.model_row(model, train), _FIT_SCHEMA, split)


def demand_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions of the demand model for the held-out store days."""
    split, train, test = _training(spark, folder)
    if not forecast.has_rows(train):
        split.unpersist()
        return spark.createDataFrame([], "store_id bigint, sale_date_key int, "
                                         "units_sold bigint, prediction double")
    return _kept(spark, "demand_predictions", forecast.predict_demand(forecast.fit_demand_model(train), test), split)


_EVAL_SCHEMA = "train_rows bigint, test_rows bigint, mse double, r2 double"


def demand_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Test-set MSE and R^2 of the demand model."""
    split, train, test = _training(spark, folder)
    if not forecast.has_rows(train):
        split.unpersist()
        return spark.createDataFrame([], _EVAL_SCHEMA)
    model = forecast.fit_demand_model(train)
    evaluation = forecast.evaluate_demand(forecast.predict_demand(model, test), train.count())
    return _one_row(spark, evaluation, _EVAL_SCHEMA, split)


def demand_forecast(spark: SparkSession, folder: str, model_dir: str | None = None) -> DataFrame:
    """Whole forecast job: features, split, fit, save, reload, score and
    evaluate.  No model is trained below ten daily or feature rows."""
    daily = _daily(spark, folder).persist()
    split = forecast.demand_split(forecast.demand_features(daily)).persist()
    train, test = split.where(~F.col("is_test")), split.where(F.col("is_test"))
    if not (forecast.has_rows(daily) and forecast.has_rows(split) and forecast.has_rows(train)):
        split.unpersist()
        daily.unpersist()
        return spark.createDataFrame([], _EVAL_SCHEMA)
    path = model_dir or session.new_work_dir(spark, "demand_model")
    forecast.save_model(forecast.fit_demand_model(train), path)
    model = forecast.load_model(path)
    evaluation = forecast.evaluate_demand(forecast.predict_demand(model, test), train.count())
    return _one_row(spark, evaluation, _EVAL_SCHEMA, split, daily)


def stock_cover_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days of stock cover per store: active units on hand at the last count
    over the model's predicted units for the day after the last sale."""
    daily = _daily(spark, folder).persist()
    split = forecast.demand_split(forecast.demand_features(daily)).persist()
    train = split.where(~F.col("is_test"))
    stock = forecast.latest_stock(SourceTables(spark, folder).stock_levels)
    if not forecast.has_rows(train):
        split.unpersist()
        daily.unpersist()
        return stock.select("store_id", "count_date", "stock_units",
                            F.lit(None).cast("double").alias("predicted_daily_units"),
                            F.lit(None).cast("double").alias("cover_days"))
    model = forecast.fit_demand_model(train)
    predicted = forecast.predict_demand(model, forecast.next_day_rows(daily))
    return _kept(spark, "stock_cover_days", forecast.stock_cover(stock, predicted), split, daily)


# --- publishing and layouts ------------------------------------------------

def refresh_warehouse(spark: SparkSession, folder: str, root: str | None = None, strict: bool = False):
    """Nightly refresh: rebuild, validate and publish the nine tables;
    returns the row count of each published table."""
    return refresh.refresh_warehouse(warehouse(spark, folder),
                                     root or session.new_work_dir(spark, "warehouse"), strict)


def publish_store_daily(spark: SparkSession, folder: str, root: str | None = None, skip_if_empty: bool = False):
    """Publish a fresh daily store aggregate and read the live version back."""
    return refresh.publish_store_daily(warehouse(spark, folder),
                                       root or session.new_work_dir(spark, "store_daily"),
                                       skip_if_empty)


def sales_by_month_layout(spark: SparkSession, folder: str, path: str | None = None):
    """Write the sales fact by sale month and report each month folder."""
    return refresh.sales_by_month(warehouse(spark, folder).fact_store_sales,
                                  path or session.new_work_dir(spark, "sales_by_month"))


def apply_source_changes(receipt_lines: DataFrame, receipts: DataFrame, root: str) -> DataFrame:
    """Correct the sales fact under ``root`` after changes in the extracts."""
    changes = corrections.StoredSales(root).correct(receipt_lines, receipts)
    return changes.select("sale_line_id", "change", "sale_date_key", "store_id", "quantity", "net_amount")


# --- streams ---------------------------------------------------------------

def _stream_session(spark: SparkSession, state_partitions: int | None) -> SparkSession:
    """A clone of the session whose shuffle partitions, and so the state
    partitions of its streams, are ``state_partitions`` (default: the
    cluster's parallelism); the number is fixed in the checkpoint at the
    first start.  The caller's session settings are left untouched."""
    stream_spark = spark.newSession()
    for key in ("spark.sql.session.timeZone", "spark.sql.ansi.enabled"):
        stream_spark.conf.set(key, spark.conf.get(key))
    partitions = state_partitions or spark.sparkContext.defaultParallelism
    stream_spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    return stream_spark


def _stream(spark, landing, job, build, reader, files_per_batch, state_partitions):
    """Run a stream over the landing folder to its end and read its log."""
    work = session.new_work_dir(spark, job)
    oo.run_to_log(build(oo.read_events(_stream_session(spark, state_partitions), landing, files_per_batch)),
                  f"{work}/log", f"{work}/checkpoint")
    return reader(spark, f"{work}/log")


def online_orders_live(spark: SparkSession, landing: str, files_per_batch: int | None = 1,
                       state_partitions: int | None = None) -> DataFrame:
    """Live distinct orders per day from event files landing in ``landing``."""
    return _stream(spark, landing, "online_orders_live", oo.live_order_counts,
                   oo.read_live_order_counts, files_per_batch, state_partitions)


def online_revenue_live(spark: SparkSession, landing: str, files_per_batch: int | None = 1,
                        state_partitions: int | None = None) -> DataFrame:
    """Live web revenue per delivering store and order day."""
    return _stream(spark, landing, "online_revenue_live", oo.order_first_seen,
                   oo.read_live_revenue, files_per_batch, state_partitions)


def upsert_online_order_status(spark: SparkSession, landing: str, files_per_batch: int | None = 1,
                               state_partitions: int | None = None) -> DataFrame:
    """Latest state of every web order, merged into one stored table as events arrive."""
    work = session.new_work_dir(spark, "upsert_online_order_status")
    events = oo.read_events(_stream_session(spark, state_partitions), landing, files_per_batch)
    oo.run_to_table(oo.order_latest_status(events), oo.status_table(f"{work}/table"), f"{work}/checkpoint")
    return oo.status_table(f"{work}/table").read(spark)


def overdue_web_orders(spark: SparkSession, landing: str, days: int = 7, files_per_batch: int | None = 1,
                       state_partitions: int | None = None) -> DataFrame:
    """Web orders neither delivered nor cancelled within ``days``, from the event stream."""
    work = session.new_work_dir(spark, "overdue_web_orders")
    events = oo.read_events(_stream_session(spark, state_partitions), landing, files_per_batch)
    oo.run_to_table(oo.order_progress(events), oo.progress_table(f"{work}/table"), f"{work}/checkpoint")
    return oo.overdue_orders(oo.progress_table(f"{work}/table").read(spark), days)


def store_revenue_live(spark: SparkSession, lines_landing: str, receipts_landing: str, files_per_batch: int | None = 1,
                       state_partitions: int | None = None) -> DataFrame:
    """Store revenue per day from receipts and lines that arrive as two streams."""
    work = session.new_work_dir(spark, "store_revenue_live")
    reader = _stream_session(spark, state_partitions)
    store_sales.run_store_revenue(store_sales.read_files(reader, lines_landing, store_sales.LINES, files_per_batch),
                                  store_sales.read_files(reader, receipts_landing, store_sales.RECEIPTS, files_per_batch),
                                  f"{work}/table", f"{work}/checkpoint")
    return store_sales.revenue_table(f"{work}/table").read(spark)


# --- operational reports ---------------------------------------------------

def payment_method_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue share of each payment method per country and month."""
    w = warehouse(spark, folder)
    return reports.payment_method_mix(w.fact_store_sales, w.dim_store)


def customer_segments(spark: SparkSession, folder: str, as_of=_dt.date(2027, 1, 1)):
    """Customers labelled by recency, frequency and spend."""
    return reports.segments(customers.recency_frequency_spend(
        warehouse(spark, folder).fact_store_sales, as_of))


def stock_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Active products at or below their alert threshold at each store's last count."""
    return reports.stock_alerts(SourceTables(spark, folder).stock_levels)


def returns_by_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """After-sales cases, units, cost and resolution time per country, month and outcome."""
    w = warehouse(spark, folder)
    return reports.returns_by_outcome(w.returns, w.dim_store)


def receipt_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Receipts, lines per receipt and mean receipt value per store and month."""
    w = warehouse(spark, folder)
    s = w.sources
    return reports.receipt_baskets(facts.priced_sale_lines(s.receipt_lines, s.receipts), w.dim_store)


def stock_valuation(spark: SparkSession, folder: str) -> DataFrame:
    """List-price value of each store's active stock at its last count."""
    s = SourceTables(spark, folder)
    return reports.stock_valuation(s.stock_levels, s.products)


def sales_indicators(spark: SparkSession, folder: str, grain: str = "day",
                     by=("store_id",)) -> DataFrame:
    """Store-sales indicators at any period grain and grouping."""
    w = warehouse(spark, folder)
    by = list(by)
    needs_store = any(c in kpis.STORE_ATTRIBUTES for c in by)
    needs_product = any(c in kpis.PRODUCT_ATTRIBUTES for c in by)
    return kpis.sales_indicators(w.fact_store_sales, grain, by,
                                 dim_store=w.dim_store if needs_store else None,
                                 dim_product=w.dim_product if needs_product else None)


def category_weekly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales indicators per product category and ISO week, for merchandising."""
    return sales_indicators(spark, folder, "week", ["category_name"])


# --- commercial analyses ---------------------------------------------------

def _written(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """``df`` written once for several uses, read back."""
    path = session.new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def customer_groups(spark: SparkSession, folder: str, groups: int = 5, path: str | None = None) -> DataFrame:
    """Groups of similar customers found in the data; their means are saved
    under ``path``, so that new customers can be assigned later."""
    rows = _written(spark, "customer_measures", customer_recency_frequency_spend(spark, folder))
    path = path or session.new_work_dir(spark, "customer_groups")
    sinks.replace_table(grouping.find_groups(rows, groups), path)
    return grouping.assign_groups(rows, spark.read.parquet(path))


def product_demand_forecast(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Units each store is expected to sell of each product next month, and
    what the same method forecast for the last twelve; the fitted weights are
    saved under ``path``."""
    monthly = _written(spark, "monthly_units", product_forecast.monthly_units(warehouse(spark, folder).fact_store_sales))
    rows = _written(spark, "forecast_inputs", product_forecast.examples(monthly))
    path = path or session.new_work_dir(spark, "product_forecast")
    sinks.replace_table(product_forecast.fit_blends(rows), path)
    return product_forecast.forecast_units(rows, spark.read.parquet(path))


def customer_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Customers by month of first purchase: how many buy again, and when."""
    return commerce.retention_cohorts(warehouse(spark, folder).fact_store_sales)


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products on one receipt, and how far they exceed chance."""
    s = SourceTables(spark, folder)
    baskets = commerce.baskets(facts.priced_sale_lines(s.receipt_lines, s.receipts))
    return commerce.bought_together(_written(spark, "baskets", baskets))


def promotion_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Discounted beside full-price sales per product category and month."""
    w = warehouse(spark, folder)
    return commerce.promotion_performance(facts.priced_sale_lines(w.sources.receipt_lines, w.sources.receipts), w.dim_product)


def returning_buyers(spark: SparkSession, folder: str, first: tuple[int, int] = (20250101, 20251231),
                     second: tuple[int, int] = (20260101, 20261231)) -> DataFrame:
    """Customers who bought in each of two periods and in both, per store."""
    stored = buyers.summary_table(session.new_work_dir(spark, "buyer_summaries"))
    stored.merge(buyers.summaries(warehouse(spark, folder).fact_store_sales))
    return buyers.returning_buyers(stored.read(spark), first, second)


def publish_sales_for_all_reads(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Publish the sales fact for reads by day, store and product, and report
    how many of its files each read touches."""
    root = root or session.new_work_dir(spark, "sales_for_all_reads")
    return layout.publish_for_all_reads(warehouse(spark, folder).fact_store_sales, root, "fact_store_sales",
                                        ["sale_date_key", "store_id", "product_id"])


def stock_at_sale(spark: SparkSession, folder: str) -> DataFrame:
    """What the last stock count said of each product when it was sold."""
    s = SourceTables(spark, folder)
    return commerce.stock_at_sale(facts.priced_sale_lines(s.receipt_lines, s.receipts), s.stock_levels)


def web_delivery_tracking(spark: SparkSession, folder: str) -> DataFrame:
    """How web orders end and how long delivery takes, per store and month."""
    return commerce.delivery_tracking(commerce.order_histories(SourceTables(spark, folder).web_orders))


def replenishment_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Expected stock and units to order per store and product."""
    w = warehouse(spark, folder)
    return commerce.replenishment_plan(w.sources.stock_levels, w.fact_store_sales,
                                       commerce.order_histories(w.sources.web_orders), w.fact_supply)


def category_operations_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Supply, after-sales and web indicators per product category and month."""
    w = warehouse(spark, folder)
    return commerce.category_operations(w.fact_supply, w.returns, w.fact_online_sales, w.dim_product)


def store_demand_models(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """A demand model for each store beside the shared one, both tested on
    held-out days; the models are saved as a table under ``path``."""
    split = _written(spark, "demand_split", forecast.demand_split(forecast.demand_features(_daily(spark, folder))))
    path = path or session.new_work_dir(spark, "store_demand_models")
    sinks.replace_table(forecast.fit_store_models(split), path)
    train, test = split.where("not is_test"), split.where("is_test")
    shared = forecast.predict_demand(forecast.fit_demand_model(train), test) if forecast.has_rows(train) else None
    return forecast.compare_store_models(spark.read.parquet(path), test, shared)


def demand_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """The demand model tested on each year after training on those before."""
    return forecast.backtest(_written(spark, "demand_features", demand_features(spark, folder)))


# --- managers --------------------------------------------------------------

def country_manager_kpis(spark: SparkSession, folder: str, country_code: str | None = None) -> DataFrame:
    """Monthly indicators of one country (default: store 1's country)."""
    w = warehouse(spark, folder)
    s = w.sources
    if country_code is None:
        row = flagship_country_code(w).first()
        country_code = row["country_code"] if row else ""
    own = lambda df, key="store_id": governance.restrict_to_country(df, w.dim_store, country_code, key)
    # Receipts and returns are narrowed before any work on them; an order's
    # store is known only from its latest event.
    return managers.country_indicators(
        facts.build_fact_store_sales(s.receipt_lines, own(s.receipts)),
        facts.return_tickets(own(s.aftersales_returns)), own(w.fact_online_sales, "delivering_store_id"))


def store_manager_kpis(spark: SparkSession, folder: str, store_id: int = 1) -> DataFrame:
    """Monthly indicators of one store, without costs or margins."""
    w = warehouse(spark, folder)
    s = w.sources
    own = lambda df, key="store_id": governance.restrict_to_store(df, store_id, key)
    return managers.store_indicators(
        facts.build_fact_store_sales(s.receipt_lines, own(s.receipts)), own(s.stock_levels),
        facts.return_tickets(own(s.aftersales_returns)), own(w.fact_online_sales, "delivering_store_id"))


def kpis_by_role(spark: SparkSession, folder: str, country_code: str | None = None, store_id: int = 1) -> DataFrame:
    """Every indicator open to the manager of a country (default: store 1's)
    and of a store, from their own stores' rows."""
    w = warehouse(spark, folder).staged(session.new_work_dir(spark, "kpi_state"))
    if country_code is None:
        row = flagship_country_code(w).first()
        country_code = row["country_code"] if row else ""
    return catalogue.all_for(w, "country_manager", country_code=country_code).unionByName(
        catalogue.all_for(w, "store_manager", store_id=store_id))


# --- publications ----------------------------------------------------------

def publish_kpi_catalogue(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """All indicators of the catalogue, computed from one state of the data
    and published together under ``root`` (a fresh folder by default); returns
    each table's number of rows."""
    root = root or session.new_work_dir(spark, "kpi_catalogue")
    w = warehouse(spark, folder).staged(session.new_work_dir(spark, "kpi_state"))
    sinks.publish_tables(spark, root, {name: build(w) for name, build in catalogue.INDICATORS.values()})
    counts = [sinks.read_published(spark, root, name).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(number).alias("kpi_number"), F.lit(name).alias("table_name"), "row_count")
              for number, (name, _) in catalogue.INDICATORS.items()]
    return reduce(DataFrame.union, counts)


def publish_sorted_facts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The sales, supply and returns facts, each sorted for its usual reads
    and published together under ``root`` (a fresh folder by default);
    returns rows and key range of each."""
    root = root or session.new_work_dir(spark, "sorted_facts")
    w = warehouse(spark, folder)
    sinks.publish_tables(spark, root, {
        name: refresh.in_read_order(conform(getattr(w, name), name), name) for name in refresh.READ_ORDER})
    ranges = [sinks.read_published(spark, root, name).agg(
                  F.count(F.lit(1)).alias("row_count"), F.min(by[0]).cast("bigint").alias("first_key"), F.max(by[0]).cast("bigint").alias("last_key"))
              .select(F.lit(name).alias("table_name"), "row_count", "first_key", "last_key")
              for name, by in refresh.READ_ORDER.items()]
    return reduce(DataFrame.union, ranges)
