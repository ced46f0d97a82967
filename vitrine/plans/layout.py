"""One stored order of rows for several kinds of reads.

Sorting a table by day helps reads by day only.  Here each row gets its rank
in every read column, and rows are stored along a curve that takes the bits
of all ranks in turn.  A file then holds a small range of each column, and a
read by any of them skips most files by their statistics.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.operators.rows import dense_sequence_ids
from vitrine.sources import sinks

RANK_BITS = 5           # ranks go from 0 to 2**RANK_BITS - 1
LEAST_FILES = 128


def rank(column: str, cuts: list) -> Column:
    """How many of ``cuts`` lie below the value."""
    return F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut < F.col(column)))


def curve(ranks: list[Column]) -> Column:
    """The place of a row on the curve, from its ranks."""
    bits = [F.shiftleft(F.shiftright(r, bit).bitwiseAND(1), bit * len(ranks) + k)
            for bit in range(RANK_BITS) for k, r in enumerate(ranks)]
    return reduce(lambda a, b: a.bitwiseOR(b), bits)


def along_curve(df: DataFrame, columns: list[str], files: int) -> DataFrame:
    """``df`` in ``files`` partitions of about equal size along the curve."""
    steps = 2 ** RANK_BITS
    cuts = df.agg(*[F.percentile_approx(c, [k / steps for k in range(1, steps)]).alias(c) for c in columns]).first()
    place = curve([rank(c, cuts[c] or []) for c in columns])
    # Rows at one place are split by their values, so a best-seller fills
    # several files.
    return df.repartitionByRange(files, place, *columns, *[c for c in df.columns if c not in columns]).sortWithinPartitions(*columns)


def publish_for_all_reads(df: DataFrame, root: str, name: str, columns: list[str], files: int | None = None) -> DataFrame:
    """Publish ``df`` as ``name`` under ``root`` for reads by any of
    ``columns``, and return per column its ``row_count``, ``distinct_values``
    and the mean percentage of files that may hold one of its values."""
    spark = df.sparkSession
    files = files or max(LEAST_FILES, int(spark.conf.get("spark.sql.shuffle.partitions")))
    sinks.publish_tables(spark, root, {name: along_curve(df, columns, files)})
    stored = sinks.read_published(spark, root, name)

    stored = stored.withColumn("_file", F.input_file_name())
    n_files, n_rows = stored.agg(F.count_distinct("_file"), F.count(F.lit(1))).first()
    reports = []
    for c in columns:
        # Numbered in order, the values in a file's range are counted by its ends.
        values = dense_sequence_ids(stored.select(F.col(c).alias("value")).where("value is not null").distinct(), ["value"], "nth")
        ends = stored.groupBy("_file").agg(F.min(c).alias("low"), F.max(c).alias("high"))
        held = (ends.join(values.select(F.col("value").alias("low"), F.col("nth").alias("first")), "low")
                .join(values.select(F.col("value").alias("high"), F.col("nth").alias("last")), "high"))
        read = held.agg(F.sum(F.col("last") - F.col("first") + 1)).first()[0]
        reports.append(values.agg(F.count("value").alias("distinct_values")).select(
            F.lit(c).alias("read_column"), F.lit(n_rows).cast("bigint").alias("row_count"), "distinct_values",
            F.try_divide(F.lit(read).cast("double") * 100, F.col("distinct_values") * n_files).cast("double").alias("files_read_pct")))
    return reduce(DataFrame.unionByName, reports)
