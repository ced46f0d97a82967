"""The nightly refresh: rebuild, validate and publish the warehouse.

Every run rebuilds all tables from the sources (a snapshot, never an
append), writes them as one new version, validates the written version and
only then publishes it, so readers switch to the nine new tables at once and
a failed or stopped run leaves the previous version visible.

A version folder holds the nine tables, ``reports/validation`` (findings of
the checks), ``reports/quarantine`` (rejected sale lines with their raw row
and each reason) and, while the run lasts, ``staging/checked_sale_lines``.

Validation has two tiers.  Faults that would make the published figures
wrong fail the run: a repeated warehouse key, or a daily aggregate that does
not reconcile with the sales fact.  Findings about the sources (orphan keys,
missing values, over-long text) are written to a validation report beside
the version; ``strict=True`` fails the run on those too.  Sale lines left out
of the fact are written, with their full raw row and each reason, to a
quarantine table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.checks import union_all
from vitrine.plans import aggregates, quality
from vitrine.plans.schemas import conform
from vitrine.plans.warehouse import Warehouse
from vitrine.sources import sinks

# Primary key of each published table.
TABLE_KEYS = {
    "dim_date": ["date_key"], "dim_product": ["product_id"], "dim_store": ["store_id"],
    "dim_customer": ["customer_id"], "fact_store_sales": ["sale_line_id"],
    "fact_supply": ["order_line_id"], "fact_returns": ["return_line_id"],
    "fact_online_sales": ["online_order_id"], "store_daily": ["store_id", "sale_date_key"],
}


class ValidationError(RuntimeError):
    pass


def repeated_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows of (table_name, copies) for keys occurring more than once."""
    return union_all([
        df.groupBy(*TABLE_KEYS[name]).agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1).select(F.lit(name).alias("table_name"), "copies")
        for name, df in tables.items()])


def validation_report(tables: dict[str, DataFrame], priced_lines: DataFrame) -> DataFrame:
    """Findings of the foreign-key, NULL and bounds checks, one row per
    check, table and column, with the number of offending rows.
    ``priced_lines`` are the sale lines with a receipt, before the overflow
    filter."""
    fk = (quality.check_foreign_keys(tables)
          .groupBy(F.col("fact_table").alias("table_name"), "column_name")
          .agg(F.sum("rows").alias("rows")).withColumn("check", F.lit("foreign_key")))
    nn = (quality.check_not_null(tables)
          .select("table_name", "column_name", F.col("null_rows").alias("rows"))
          .withColumn("check", F.lit("not_null")))
    bounds = (quality.check_value_bounds(tables, priced_lines)
              .groupBy("table_name", "column_name", F.col("issue").alias("check"))
              .agg(F.count(F.lit(1)).alias("rows")))
    cols = ["check", "table_name", "column_name", "rows"]
    return union_all([fk.select(*cols), nn.select(*cols), bounds.select(*cols)])


# Facts and the columns that they are mostly read by; the last one is unique,
# so that the rows of a busy day or a best-selling product spread over tasks.
READ_ORDER = {
    "fact_store_sales": ["sale_date_key", "store_id", "sale_line_id"],
    "fact_supply": ["order_date_key", "order_line_id"],
    "fact_returns": ["product_id", "return_line_id"],
}


def in_read_order(table: DataFrame, name: str) -> DataFrame:
    """``table`` sorted for its usual reads, which then skip most row groups."""
    return table.orderBy(*READ_ORDER[name]) if name in READ_ORDER else table


def refresh_warehouse(warehouse: Warehouse, root: str, strict: bool = False) -> DataFrame:
    """Rebuild, validate and publish the warehouse under ``root``; returns
    the row count of every published table.

    The sale lines, the largest extract, are read and checked once: the
    checked lines are staged in the new version's folder, and both the
    sales fact and the quarantine are filters of that staging.  The daily
    aggregate is computed from the written sales fact.
    """
    spark: SparkSession = warehouse.spark
    version, base = sinks.begin_version(root)
    staged = f"{base}/staging/checked_sale_lines"
    quality.checked_sale_lines(warehouse).write.parquet(staged)
    checked = spark.read.parquet(staged)
    raw_columns = warehouse.sources.receipt_lines.columns

    tables = {name: df for name, df in warehouse.tables().items() if name != "fact_store_sales"}
    tables["fact_store_sales"] = quality.fact_from_checked(checked)
    outputs = {f"{base}/{name}": in_read_order(conform(df, name), name) for name, df in tables.items()}
    outputs[f"{base}/reports/quarantine"] = quality.issues_from_checked(checked, raw_columns)
    sinks.write_all(outputs)
    written = {name: spark.read.parquet(f"{base}/{name}") for name in tables}
    daily = aggregates.store_daily(written["fact_store_sales"], written["dim_store"])
    conform(daily, "store_daily").write.parquet(f"{base}/store_daily")
    written["store_daily"] = spark.read.parquet(f"{base}/store_daily")

    priced = checked.withColumnRenamed("id", "sale_line_id")
    recomputed = aggregates.store_daily(written["fact_store_sales"], written["dim_store"])
    repeated, unreconciled, _ = sinks.run_concurrently(
        lambda: repeated_keys(written).limit(1).count(),
        lambda: quality.reconcile(written["store_daily"], recomputed).limit(1).count(),
        lambda: validation_report(written, priced).write.parquet(f"{base}/reports/validation"))
    sinks.remove_own_output(spark, staged)
    if repeated:
        raise ValidationError("a published table repeats its key")
    if unreconciled:
        raise ValidationError("store_daily does not reconcile with fact_store_sales")
    if strict and spark.read.parquet(f"{base}/reports/validation").limit(1).count():
        raise ValidationError("validation findings in strict mode")
    sinks.commit_version(spark, root, version, written)
    return union_all([df.agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "row_count")
                      for name, df in written.items()])


def publish_store_daily(warehouse: Warehouse, root: str, skip_if_empty: bool = False) -> DataFrame:
    """Publish a fresh daily store aggregate under ``root`` and return the
    live version read back.  An input without sales publishes an empty
    table unless ``skip_if_empty`` keeps the previous version.  A written
    version that repeats a store day is refused and the previous one stays
    live."""
    spark = warehouse.spark
    daily = aggregates.store_daily(warehouse.fact_store_sales, warehouse.dim_store)
    if skip_if_empty and daily.isEmpty() and sinks.live_version(spark, root, "store_daily"):
        return sinks.read_published(spark, root, "store_daily")

    def validate(written):
        if repeated_keys(written).limit(1).count():
            raise ValidationError("store_daily repeats a store day")

    sinks.publish_tables(spark, root, {"store_daily": conform(daily, "store_daily")},
                         validate=validate)
    return sinks.read_published(spark, root, "store_daily")


def restate_and_merge(warehouse: Warehouse, root: str, cutoff) -> DataFrame:
    """Incremental refresh of store_daily under ``root``: restate the store
    days touched by receipts changed since ``cutoff``, merge them over the
    live version by key (restated rows replace stored ones) and publish the
    result as a new version.  Returns the restated rows, which are written
    once beside the version and read back, so they are computed once."""
    spark = warehouse.spark
    s = warehouse.sources
    restated = conform(aggregates.restated_store_daily(s.receipt_lines, s.receipts,
                                                       warehouse.dim_store, cutoff), "store_daily")
    restated_path = f"{root.rstrip('/')}/restated/{uuid.uuid4().hex}"
    restated.write.parquet(restated_path)
    restated = spark.read.parquet(restated_path)
    keys = ["store_id", "sale_date_key"]
    stored = (sinks.read_published(spark, root, "store_daily")
              if sinks.live_version(spark, root, "store_daily") else None)
    merged = restated if stored is None else aggregates.merge_by_key(stored, restated, keys)

    def validate(written):
        if repeated_keys(written).limit(1).count():
            raise ValidationError("store_daily repeats a store day")

    sinks.publish_tables(spark, root, {"store_daily": merged}, validate=validate)
    return restated


def load_new_sale_lines(incoming: DataFrame, target: str) -> DataFrame:
    """Incremental load: append to the stored sales fact at ``target`` the
    incoming lines whose sale_line_id it does not hold; stored rows win and
    loading the same batch again changes nothing."""
    return sinks.insert_missing(incoming.sparkSession, incoming, target, ["sale_line_id"])


def sales_by_month(fact_store_sales: DataFrame, path: str) -> DataFrame:
    """Write the sales fact with one folder per sale month, sorted by store
    and day inside each; returns per month folder its rows and first and
    last date keys, read back from what was written."""
    sinks.write_by_month(fact_store_sales, path, "sale_date_key", ["store_id", "sale_date_key"])
    laid = fact_store_sales.sparkSession.read.parquet(path)
    return (laid.groupBy(F.col("sale_month").cast("int").alias("sale_month"))
            .agg(F.count(F.lit(1)).alias("rows"), F.min("sale_date_key").alias("first_date_key"),
                 F.max("sale_date_key").alias("last_date_key")))
