"""Comparing two stored copies of a table.

Both copies are cut into the same small parts by a hash of the key.  A part
has a checksum that does not depend on the order of its rows; checksums of
parts are added up to those of larger ones.  The comparison descends only
where these differ, and looks at single rows only in the smallest parts that
do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART_ROWS = 64          # rows in one of the smallest parts, about
FAN_OUT = 1024          # small parts in a large one


def _sums(rows: DataFrame, part: str, count: str, total: str) -> DataFrame:
    return rows.groupBy(part).agg(F.sum(count).alias("n"), F.sum(total).alias("total"))


def _unequal(first: DataFrame, second: DataFrame, part: str) -> DataFrame:
    """Parts whose number of rows or checksum differs between the copies."""
    both = first.join(second.select(part, F.col("n").alias("m"), F.col("total").alias("sum")), part, "full")
    same = F.col("n").eqNullSafe(F.col("m")) & F.col("total").eqNullSafe(F.col("sum"))
    return both.where(~same).select(part)


def differences(first: DataFrame, second: DataFrame, key: str) -> DataFrame:
    """Rows that differ: the key, ``difference`` (only_first, only_second or
    changed) and, for each column that changed, its name.

    ``first`` and ``second`` are stored tables with one row for each ``key``
    and the same columns.  NULL equals NULL, and text is compared exactly.
    """
    columns = [c for c in first.columns if c != key]
    parts = max(first.count(), second.count()) // PART_ROWS + 1
    small = F.pmod(F.xxhash64(key), F.lit(parts))
    # A NULL counts at its place.  Sums in decimals cannot overflow.
    digest = F.xxhash64(key, *[x for c in columns for x in (F.col(c), F.col(c).isNull())]).cast("decimal(38,0)")
    marked = [df.withColumn("_part", small) for df in (first, second)]
    sums = [_sums(df.select("_part", F.lit(1).alias("one"), digest.alias("digest")), "_part", "one", "digest")
            .withColumn("_large", F.floor(F.col("_part") / FAN_OUT)) for df in marked]
    large = _unequal(*[_sums(s, "_large", "n", "total") for s in sums], "_large")
    parts_apart = _unequal(*[s.join(large, "_large", "left_semi") for s in sums], "_part")
    left, right = (df.join(parts_apart, "_part", "left_semi").select(key, F.struct(*columns).alias(side))
                   for df, side in zip(marked, ("first", "second")))
    both = left.join(right, key, "full")
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"first.{c}").eqNullSafe(F.col(f"second.{c}")), F.lit(c)) for c in columns]))
    kind = F.when(F.col("second").isNull(), "only_first").when(F.col("first").isNull(), "only_second").otherwise("changed")
    found = both.select(key, kind.alias("difference"), F.when(kind == "changed", changed).alias("_changed"))
    return (found.where("_changed is null or size(_changed) > 0")
            .select(key, "difference", F.explode_outer("_changed").alias("changed_column")))
