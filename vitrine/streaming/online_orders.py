"""Web order events as a stream.

Events arrive as files in a landing folder, in arrival order.  Four jobs
read them:

* live order counts (KPI 17 in real time): distinct orders per day of their
  'commandee' event, with one hour of tolerated lateness; state older than
  the watermark is evicted, so batch KPI 17 stays the official figure;
* live web revenue (KPI 18): per delivering store and order day, each order
  once on the day of its earliest event, with no lateness limit;
* order status upsert: each order's latest state, never rolled back by late
  or repeated events;
* overdue orders: those neither delivered nor cancelled in time.

Each job keeps its progress and state in a checkpoint folder.  The first two
write micro-batches to an idempotent log, the others merge them into a
stored table, so a restart resumes without loss or double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DecimalType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)

from vitrine.sources.merged import MergedTable
from vitrine.streaming.sinks import BatchLog, started

EVENT_SCHEMA = StructType([
    StructField("event_id", LongType()), StructField("order_id", LongType()),
    StructField("event_time", TimestampNTZType()), StructField("received_at", TimestampNTZType()),
    StructField("customer_id", LongType()), StructField("product_id", LongType()),
    StructField("delivering_store_id", LongType()), StructField("quantity", IntegerType()),
    StructField("net_amount", DecimalType(12, 2)), StructField("delivery_fee", DecimalType(10, 2)),
    StructField("delivery_status", StringType()),
])

ORDERED = "commandee"


def read_events(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of order events from the Parquet files landing in ``landing``."""
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _event_ts(events: DataFrame) -> DataFrame:
    # Watermarks need a zoned timestamp; with the session in UTC the cast
    # keeps the wall-clock value.
    return events.withColumn("event_ts", F.col("event_time").cast("timestamp"))


def live_order_counts(events: DataFrame, window: str = "1 day",
                      lateness: str = "1 hour") -> DataFrame:
    """Distinct ordered orders per event-time window (update mode).  An
    order counts once in a window, at whatever times its event repeats."""
    ordered = (_event_ts(events).where(F.col("delivery_status") == ORDERED)
               .withWatermark("event_ts", lateness)
               .withColumn("w", F.window("event_ts", window))
               .dropDuplicates(["order_id", "w"]))
    counts = ordered.groupBy("w").agg(
        F.count(F.lit(1)).alias("online_orders"))
    return counts.select(F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                         F.col("w.end").cast("timestamp_ntz").alias("window_end"),
                         "online_orders")


def order_first_seen(events: DataFrame) -> DataFrame:
    """Per order: earliest event time, store and amount (update mode, no
    lateness limit, so the state holds one row per order)."""
    return events.groupBy("order_id").agg(
        F.min("event_time").alias("first_event_time"),
        F.max("delivering_store_id").alias("delivering_store_id"),
        F.max("net_amount").alias("net_amount"))


def order_latest_status(events: DataFrame) -> DataFrame:
    """Per order: the latest event (event time, then event id) and the
    number of distinct events (update mode).  Repeats are dropped by event
    id first, so the per-order aggregation only counts; both states are
    spread by their keys, and an order with very many events never holds
    them all in one state row."""
    latest = F.max(F.struct("event_time", "event_id", "delivery_status", "net_amount"))
    return (events.dropDuplicates(["event_id"]).groupBy("order_id")
            .agg(latest.alias("_l"), F.count(F.lit(1)).alias("events"))
            .select(F.col("order_id").alias("online_order_id"),
                    F.col("_l.delivery_status").alias("delivery_status"),
                    F.col("_l.net_amount").alias("net_amount"),
                    F.col("_l.event_time").alias("last_event_time"), "events"))


def run_to_log(stream: DataFrame, log_path: str, checkpoint: str, available_now: bool = True,
               processing_time: str | None = None):
    """Start ``stream`` in update mode writing each micro-batch to a batch
    log.  With ``available_now`` it processes what has landed and stops."""
    return started(stream, "update", BatchLog(log_path).write, checkpoint, available_now, processing_time)


LIVE_COUNTS_SCHEMA = "window_start timestamp_ntz, window_end timestamp_ntz, online_orders bigint"


def read_live_order_counts(spark: SparkSession, log_path: str) -> DataFrame:
    return BatchLog(log_path).read_latest(spark, ["window_start"], ["window_end", "online_orders"],
                                          LIVE_COUNTS_SCHEMA)


FIRST_SEEN_SCHEMA = ("order_id bigint, first_event_time timestamp_ntz, "
                     "delivering_store_id bigint, net_amount decimal(12,2)")


def read_live_revenue(spark: SparkSession, log_path: str) -> DataFrame:
    """Web revenue per delivering store and order day from the stored
    per-order state."""
    orders = BatchLog(log_path).read_latest(
        spark, ["order_id"], ["first_event_time", "delivering_store_id", "net_amount"],
        FIRST_SEEN_SCHEMA)
    return (orders.groupBy("delivering_store_id",
                           F.col("first_event_time").cast("date").alias("order_date"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("net_amount").alias("online_revenue")))


STATUS_SCHEMA = ("online_order_id bigint, delivery_status string, net_amount decimal(12,2), "
                 "last_event_time timestamp_ntz, events bigint")


def status_table(path: str, orders_per_bucket: int = 1_000_000) -> MergedTable:
    """The stored state of every order.  Events mostly concern recent orders,
    whose ids are close, so a merge rewrites few buckets."""
    return MergedTable(path, STATUS_SCHEMA, ["online_order_id"], F.floor(F.col("online_order_id") / orders_per_bucket))


def run_to_table(stream: DataFrame, table: MergedTable, checkpoint: str, available_now: bool = True,
                 processing_time: str | None = None):
    """Start ``stream`` in update mode merging each micro-batch into ``table``.
    A batch repeated after a stop replaces the same rows again."""
    return started(stream, "update", lambda batch, batch_id: table.merge(batch), checkpoint, available_now, processing_time)


TRACKED_SCHEMA = ("online_order_id bigint, ordered_at timestamp_ntz, last_event_time timestamp_ntz, "
                  "delivering_store_id bigint, delivery_status string, closed boolean")
CLOSING = ("livree", "annulee")


def order_progress(events: DataFrame) -> DataFrame:
    """Per order: when it was placed, its latest state, and whether it was ever
    delivered or cancelled (update mode, no lateness limit).  Repeated events
    and their order change nothing."""
    latest = F.max(F.struct("event_time", "event_id", "delivering_store_id", "delivery_status"))
    return (events.groupBy("order_id")
            .agg(F.min("event_time").alias("ordered_at"), latest.alias("_l"),
                 F.max(F.lower("delivery_status").isin(*CLOSING)).alias("closed"))
            .select(F.col("order_id").alias("online_order_id"), "ordered_at", F.col("_l.event_time").alias("last_event_time"),
                    F.col("_l.delivering_store_id").alias("delivering_store_id"),
                    F.col("_l.delivery_status").alias("delivery_status"), "closed"))


def progress_table(path: str, orders_per_bucket: int = 1_000_000) -> MergedTable:
    """The stored progress of every order."""
    return MergedTable(path, TRACKED_SCHEMA, ["online_order_id"], F.floor(F.col("online_order_id") / orders_per_bucket))


def overdue_orders(progress: DataFrame, days: int = 7) -> DataFrame:
    """Orders neither delivered nor cancelled that were due before the latest
    event of the stream.  An order joins the list as others' events move the
    time on, without one of its own, and leaves it when it is closed late."""
    now = progress.agg(F.max("last_event_time")).first()[0]
    due = F.col("ordered_at") + F.expr(f"INTERVAL {24 * int(days)} HOURS")
    return (progress.where(~F.col("closed")).withColumn("due_at", due).where(F.col("due_at") < F.lit(now).cast("timestamp_ntz"))
            .select("online_order_id", "delivering_store_id", "ordered_at", "due_at", "delivery_status"))
