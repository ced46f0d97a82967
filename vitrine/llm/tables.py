"""Tables that several operators build on the way."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.session import new_work_dir

# A group with over 1/FREQUENT of all rows gets its sum by broadcast.
FREQUENT = 1000


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh folder on shared storage and read back.

    This computes it once for several uses, and a lost executor costs a
    read, not its computation.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_group_sum(rows: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """``rows`` with the sum of ``value`` over all rows of its ``group``; nulls
    are one group.

    Sums are built before rows meet.  Those of frequent groups, at most
    FREQUENT of them, are broadcast, so that no task gets all rows of one.
    """
    rows = written(rows, "group_sums")
    sums = written(rows.groupBy(F.col(group).alias("_group")).agg(F.sum(value).alias(name), F.count(F.lit(1)).alias("_n")), "group_sums")
    many = F.col("_n") * FREQUENT > rows.count()
    same = rows[group].eqNullSafe(F.col("_group"))
    frequent = F.broadcast(sums.where(many))
    return (rows.join(frequent, same).unionByName(rows.join(frequent, same, "left_anti").join(sums.where(~many), same))
            .drop("_group", "_n"))
