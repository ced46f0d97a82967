"""The latest earlier reading for each event."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(events: DataFrame, readings: DataFrame, keys: list[str], event_time: str, reading_time: str,
                  tie: str, period: str = "month") -> DataFrame:
    """``events`` with ``reading``: the last row of ``readings`` with the same
    ``keys`` at or before the event's time, as a struct, or NULL.

    Of readings at one time, that with the greatest ``tie`` counts.  Both
    sides are cut into periods (a unit of ``date_trunc``), so the events of a
    busy key spread over many tasks.  Each period starts with the reading
    carried over from those before it, which takes one small row for every
    key and period.
    """
    at = lambda time: F.date_trunc(period, F.col(time)).alias("_period")
    row = F.struct(F.col(reading_time).alias("_time"), F.col(tie).alias("_tie"), F.struct(*readings.columns).alias("row"))
    read = readings.select(*keys, at(reading_time), row.alias("_reading"))

    last = read.groupBy(*keys, "_period").agg(F.max("_reading").alias("_last"))
    wanted = events.select(*keys, at(event_time)).distinct()
    known = (last.unionByName(wanted, allowMissingColumns=True).groupBy(*keys, "_period").agg(F.max("_last").alias("_last")))
    before = Window.partitionBy(*keys).orderBy("_period").rowsBetween(Window.unboundedPreceding, -1)
    carried = known.select(*keys, "_period", F.last("_last", ignorenulls=True).over(before).alias("_reading")).where("_reading is not null")

    # A reading at the time of an event comes before it.
    by_time = read.unionByName(carried).select("*", F.col("_reading._time").alias("_time"), F.lit(0).alias("_is_event"))
    events = events.select(*keys, at(event_time), F.col(event_time).alias("_time"), F.lit(1).alias("_is_event"),
                           F.struct(*events.columns).alias("_event"))
    upto = Window.partitionBy(*keys, "_period").orderBy("_time", "_is_event", "_reading._tie").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = by_time.unionByName(events, allowMissingColumns=True)
    found = F.last("_reading", ignorenulls=True).over(upto)
    return (both.withColumn("_found", found).where("_event is not null")
            .select("_event.*", F.col("_found.row").alias("reading")))
