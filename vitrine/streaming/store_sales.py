"""Store revenue while tills still report.

Receipts and their lines arrive as two streams of files, each in any order
and with repeats.  The sales fact is defined once, for tables and for
streams: on streams, Spark keeps lines until their receipt arrives, and
receipts for lines still to come, without a limit of time.  A line therefore
leaves the join once, in the batch that completes it, and its amounts are
added to the stored totals of its store and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.money import TOTAL
from vitrine.plans.facts import build_fact_store_sales
from vitrine.sources.merged import MergedTable
from vitrine.streaming.sinks import started

RECEIPTS = ("id bigint, store_id bigint, customer_id bigint, created_at timestamp_ntz, updated_at timestamp_ntz, "
            "payment_method string")
LINES = ("id bigint, receipt_id bigint, product_id bigint, quantity int, unit_price decimal(10,2), unit_cost decimal(10,2), "
         "created_at timestamp_ntz, updated_at timestamp_ntz")
REVENUE = "store_id bigint, sale_date date, sales_count bigint, units_sold bigint, net_revenue decimal(22,2)"


def read_files(spark: SparkSession, landing: str, schema: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of rows from the Parquet files landing in ``landing``."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def revenue_table(path: str) -> MergedTable:
    """The stored totals; a bucket is a year, so new sales touch one or two."""
    return MergedTable(path, REVENUE, ["store_id", "sale_date"],
                       F.year("sale_date"), summed=("sales_count", "units_sold", "net_revenue"))


def store_day_totals(fact: DataFrame) -> DataFrame:
    """Lines, units and revenue of each store and sale day."""
    day = F.to_date(F.col("sale_date_key").cast("string"), "yyyyMMdd").alias("sale_date")
    return fact.groupBy("store_id", day).agg(
        F.count(F.lit(1)).alias("sales_count"), F.sum("quantity").alias("units_sold"),
        F.sum("net_amount").cast(TOTAL).alias("net_revenue"))


def run_store_revenue(lines: DataFrame, receipts: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                      processing_time: str | None = None):
    """Keep the table at ``path`` up to date with both streams.

    With ``available_now`` it takes in what has landed and stops.  A restart
    with the same ``checkpoint`` goes on where the last run stopped: a batch
    that was stored but not yet noted as done is not added again.
    """
    table = revenue_table(path)

    def store(batch: DataFrame, number: int) -> None:
        table.merge(store_day_totals(batch), checkpoint, number)

    return started(build_fact_store_sales(lines, receipts), "append", store, checkpoint, available_now, processing_time)
