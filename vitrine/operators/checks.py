"""Data-quality operators that replace database constraints.

Parquet tables enforce no keys, NULL rules or lengths, so each constraint is
a distributed query returning the offending rows.  Keys are counted with
partial aggregation before any join, so a key repeated very often is
reduced on the map side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def duplicate_keys(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Key values occurring in two or more rows, as text, with their copies."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select(F.lit(table_name).alias("table_name"),
                    F.col(key).cast("string").alias("key_value"), "copies"))


def orphan_keys_by_column(fact: DataFrame, fact_table: str,
                          references: dict[str, tuple[str, DataFrame, str]]) -> DataFrame:
    """Orphan keys of several columns of one fact in a single pass.

    ``references`` maps a fact column to (dimension name, dimension,
    dimension key).  The fact is scanned once: each row yields one
    (column, key) pair per reference, the pairs are counted with partial
    aggregation, and one anti-join against the union of the dimension keys
    keeps those with no dimension row.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(d).alias("dim_name"),
                 F.col(c).cast("bigint").alias("key_value"))
        for c, (d, _, _) in references.items()])).alias("_p")
    keys = (fact.select(pairs).select("_p.*")
            .where(F.col("key_value").isNotNull())
            .groupBy("column_name", "dim_name", "key_value")
            .agg(F.count(F.lit(1)).alias("rows")))
    dims = {d: (dim, k) for d, dim, k in references.values()}
    known = union_all([dim.select(F.lit(d).alias("dim_name"), F.col(k).cast("bigint").alias("key_value"))
                       for d, (dim, k) in dims.items()])
    return (keys.join(known, ["dim_name", "key_value"], "left_anti")
            .select(F.lit(fact_table).alias("fact_table"), "column_name", "key_value", "rows"))


def null_counts(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """One row per listed column holding NULLs, with their number; one scan."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    long = counts.unpivot([], columns, "column_name", "null_rows")
    return (long.where(F.col("null_rows") > 0)
            .select(F.lit(table_name).alias("table_name"), "column_name",
                    F.col("null_rows").cast("bigint").alias("null_rows")))


def too_long(df: DataFrame, table_name: str, key: str, limits: dict[str, int]) -> DataFrame:
    """One row per row key and text column longer than its limit (Unicode
    characters); one scan for all columns of the table."""
    flagged = F.array_compact(F.array(*[
        F.when(F.char_length(F.col(c)) > n, F.lit(c)) for c, n in limits.items()]))
    return (df.select(F.col(key).cast("bigint").alias("key_value"), flagged.alias("_cols"))
            .where(F.size("_cols") > 0)
            .select(F.lit(table_name).alias("table_name"),
                    F.explode("_cols").alias("column_name"), "key_value",
                    F.lit("too_long").alias("issue")))
