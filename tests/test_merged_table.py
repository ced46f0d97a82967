"""Merging small batches into a stored table."""

import re

import pytest
from pyspark.sql import functions as F

from vitrine.sources import merged
from vitrine.sources.merged import MergedTable, StreamMismatch

SCHEMA = "id long, name string"


def rows(table, spark):
    return sorted(map(tuple, table.read(spark).collect()))


def test_a_merge_rewrites_only_the_buckets_it_touches(spark, work_dir):
    table = MergedTable(work_dir, SCHEMA, ["id"], F.floor(F.col("id") / 10))
    assert rows(table, spark) == []
    table.merge(spark.createDataFrame([(i, "a") for i in range(30)], SCHEMA))
    before = table._live(spark)[1]
    table.merge(spark.createDataFrame([(5, "b"), (31, "b")], SCHEMA))
    after = table._live(spark)[1]
    assert {b for b in after if after[b] != before.get(b)} == {0, 3}
    assert rows(table, spark) == [(i, "b" if i in (5, 31) else "a") for i in [*range(30), 31]]
    assert not table.merge(spark.createDataFrame([], SCHEMA))


def test_sums_take_each_batch_once_and_one_stream(spark, work_dir):
    table = MergedTable(work_dir, "id long, n long", ["id"], F.lit(0), summed=("n",))
    batch = spark.createDataFrame([(1, 2), (1, 3), (2, 1)], "id long, n long")
    assert table.merge(batch, "tills", 0) and not table.merge(batch, "tills", 0)
    assert rows(table, spark) == [(1, 5), (2, 1)]
    table.merge(batch, "tills", 1)
    assert rows(table, spark) == [(1, 10), (2, 2)]
    with pytest.raises(StreamMismatch):
        table.merge(batch, "other tills", 2)


def test_replaced_folders_go_after_a_while(spark, work_dir, monkeypatch):
    monkeypatch.setattr(merged, "GRACE", 1)
    table = MergedTable(work_dir, SCHEMA, ["id"], F.lit(0))
    for name in "abcd":
        table.merge(spark.createDataFrame([(1, name)], SCHEMA))
    assert rows(table, spark) == [(1, "d")]
    assert spark.read.parquet(f"{work_dir}/data/*/bucket=0").count() == 2


def test_removed_rows_and_an_emptied_table(spark, work_dir):
    table = MergedTable(work_dir, SCHEMA, ["id"], F.floor(F.col("id") / 10))
    ids = lambda *numbers: spark.createDataFrame([(i, str(i)) for i in numbers], SCHEMA)
    table.merge(ids(1, 2, 11))
    table.merge(ids(3), removed=ids(11, 1, 99))
    assert rows(table, spark) == [(2, "2"), (3, "3")]
    table.merge(ids(), removed=ids(2, 3))
    assert rows(table, spark) == []
    table.merge(ids(4))
    assert rows(table, spark) == [(4, "4")] and [tuple(r) for r in table.read_keys(ids(4, 50)).collect()] == [(4, "4")]


def test_replacing_rows_are_shuffled_once(spark, work_dir):
    table = MergedTable(work_dir, SCHEMA, ["id"], F.floor(F.col("id") / 10))
    present = spark.createDataFrame([(1, "a")], SCHEMA)
    combined = table._combined(present, present.withColumn("_gone", F.lit(False))).sortWithinPartitions("bucket", "id")
    plan = combined._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"Exchange \w+\((\w+)#", plan) == ["bucket"]


def test_stored_rows_are_not_written_again(spark, work_dir, monkeypatch):
    table = MergedTable(f"{work_dir}/table", SCHEMA, ["id"], F.floor(F.col("id") / 10))
    spark.createDataFrame([(1, "a"), (12, "b")], SCHEMA).write.parquet(f"{work_dir}/rows")
    monkeypatch.setattr(merged, "remove_own_output", lambda *_: pytest.fail("something was staged"))
    assert table.merge(spark.read.parquet(f"{work_dir}/rows"), stored=True)
    assert rows(table, spark) == [(1, "a"), (12, "b")]
