"""Row-level operators: dedupe, latest state per key, dense ids, top-k."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import new_work_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in 33 bits


def drill_across(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Line up measures of two facts already aggregated at the same grain:
    a full outer join on the shared keys, so a key present on one side
    only keeps NULL measures for the other."""
    return left.join(right, keys, "full")


def distinct_by_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep one row per key, for extracts whose rows with an equal key are
    exact copies.  The aggregation is partial on the map side, so a key
    copied many times collapses before the shuffle."""
    return df.dropDuplicates(keys)


def distinct_for_join(df: DataFrame, join_key: str, key: str) -> DataFrame:
    """Keep one row per ``key`` of an extract that is joined on ``join_key``
    next; rows with an equal key are copies, so they agree on both.

    The rows are shuffled and sorted once, by ``join_key``, and copies are
    left out as they pass.  The join reads them in that order, so a task holds
    its rows in one sort, not in a hash table or a second sort as well.
    Streams are not sorted; theirs are told apart by the keys seen so far.
    """
    if df.isStreaming:
        return distinct_by_key(df, [key])
    copies = Window.partitionBy(*dict.fromkeys([join_key, key])).orderBy(key)
    dealt = df if join_key == key else df.repartition(join_key)
    return dealt.withColumn("_copy", F.row_number().over(copies)).where("_copy = 1").drop("_copy")


def latest_by(df: DataFrame, keys: list[str], order_cols: list[str],
              value_cols: list[str]) -> DataFrame:
    """One row per key holding the values of its latest row.

    "Latest" is the greatest ``order_cols`` tuple.  Implemented as a max
    over a struct, which aggregates partially before the shuffle, so a key
    with very many rows never lands whole on one task.
    """
    columns = order_cols + [v for v in value_cols if v not in order_cols]
    latest = df.groupBy(*keys).agg(
        F.max(F.struct(*[F.col(c) for c in columns])).alias("_latest"))
    return latest.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in columns])


def dense_sequence_ids(df: DataFrame, order_cols: list[str], id_col: str,
                       partitions: int | None = None) -> DataFrame:
    """Number rows 1..N in ``order_cols`` order, with no gaps or repeats.

    ``order_cols`` must identify a row.  Rows are range-partitioned on the
    ordering and sorted inside each partition; each row takes its position
    inside its partition, and the sizes of earlier partitions (one small
    row per partition) give the offset.  No step gathers all rows into one
    task, and a hot value of the first column is split across ranges.

    The positioned rows are written once to a fresh folder under
    ``spark.checkpoint.dir`` and read back before they are used twice:
    positions depend on how adaptive execution coalesces the range
    partitions, so both uses must read one materialisation.  The written
    table also cuts the lineage, so a lost executor never recomputes
    positions differently.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = new_work_dir(spark, "dense_ids")
    (df.repartitionByRange(n, *order_cols)
     .sortWithinPartitions(*order_cols)
     .withColumn("_mid", F.monotonically_increasing_id())
     .write.parquet(path))
    positioned = spark.read.parquet(path)
    located = (positioned
               .withColumn("_part", F.shiftright("_mid", _LOCAL_BITS))
               .withColumn("_pos", F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1))
               .drop("_mid"))
    sizes = located.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: bounded by the partition count, never by the data.
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part")
                             .rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"))
    return (located.join(F.broadcast(offsets), "_part")
            .withColumn(id_col, F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_pos") + 1)
            .drop("_part", "_pos", "_offset"))


def top_k_per_group(df: DataFrame, group_cols: list[str], order_by: list,
                    k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order_by`` order, numbered
    1..k.  Spark plans a partial group limit before the shuffle, so only
    ``k`` rows per group and partition move."""
    w = Window.partitionBy(*group_cols).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
