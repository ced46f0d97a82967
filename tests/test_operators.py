import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from vitrine.operators.checks import duplicate_keys, null_counts, orphan_keys_by_column, too_long
from vitrine.operators.rows import dense_sequence_ids, latest_by, top_k_per_group


def test_dense_ids_match_a_global_row_number(spark):
    rnd = random.Random(7)
    # Many rows share the first ordering column, as a busy day would.
    rows = [(rnd.choice([1, 1, 1, 2, 3]) if i % 3 else rnd.randint(0, 50), f"T-{i}") for i in range(3000)]
    df = spark.createDataFrame(rows, "day int, code string").repartition(7)
    got = dense_sequence_ids(df, ["day", "code"], "rid", partitions=5)
    brute = df.withColumn("rid", F.row_number().over(Window.orderBy("day", "code")))
    assert sorted(got.collect()) == sorted(brute.collect())
    ids = [r.rid for r in got.collect()]
    assert sorted(ids) == list(range(1, 3001))


def test_dense_ids_on_empty_input(spark):
    df = spark.createDataFrame([], "day int, code string")
    assert dense_sequence_ids(df, ["day", "code"], "rid").count() == 0


def test_latest_by_breaks_ties_on_second_column(spark):
    df = spark.createDataFrame([(1, 10, 1, "a"), (1, 10, 2, "b"), (1, 9, 3, "c"), (2, 5, 1, None)],
                               "k int, t int, i int, v string")
    got = {r.k: (r.t, r.i, r.v) for r in latest_by(df, ["k"], ["t", "i"], ["v"]).collect()}
    assert got == {1: (10, 2, "b"), 2: (5, 1, None)}


def test_top_k_per_group_matches_sorting(spark):
    rows = [(g, i, (i * 37) % 11) for g in range(3) for i in range(25)]
    df = spark.createDataFrame(rows, "g int, item int, score int")
    got = top_k_per_group(df, ["g"], [F.desc("score"), F.asc("item")], 4).collect()
    for g in range(3):
        expected = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))[:4]
        mine = sorted([r for r in got if r.g == g], key=lambda r: r["rank"])
        assert [(r.g, r.item, r.score) for r in mine] == expected
        assert [r["rank"] for r in mine] == [1, 2, 3, 4]


def test_duplicate_keys_and_null_counts(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, None)], "id bigint, v string")
    assert [tuple(r) for r in duplicate_keys(df, "id", "t").collect()] == [("t", "1", 2)]
    assert [tuple(r) for r in null_counts(df, "t", ["id", "v"]).collect()] == [("t", "v", 2)]


def test_orphans_in_one_pass(spark):
    fact = spark.createDataFrame([(1, 10, None), (2, 11, 5), (3, 11, 6)], "id bigint, p bigint, c bigint")
    products = spark.createDataFrame([(10,)], "product_id bigint")
    customers = spark.createDataFrame([(5,)], "customer_id bigint")
    got = orphan_keys_by_column(fact, "f", {"p": ("dim_product", products, "product_id"),
                                            "c": ("dim_customer", customers, "customer_id")})
    assert sorted(tuple(r) for r in got.collect()) == [("f", "c", 6, 1), ("f", "p", 11, 2)]


def test_too_long_counts_characters(spark):
    df = spark.createDataFrame([(1, "é" * 3, "ok"), (2, "abcd", None)], "id bigint, a string, b string")
    got = sorted(tuple(r) for r in too_long(df, "t", "id", {"a": 3, "b": 1}).collect())
    assert got == [("t", "a", 2, "too_long"), ("t", "b", 1, "too_long")]


def test_dense_ids_stay_unique_when_written_concurrently(spark, work_dir):
    from vitrine.sources.sinks import write_all
    rows = [(i % 17, f"T-{i:05d}") for i in range(20000)]
    df = spark.createDataFrame(rows, "day int, code string").repartition(9)
    outputs = {f"{work_dir}/ids{i}": dense_sequence_ids(df, ["day", "code"], "rid")
               for i in range(3)}
    other = {f"{work_dir}/other{i}": df.groupBy("day").count() for i in range(3)}
    write_all({**outputs, **other})
    expected = sorted(rows)
    for path in outputs:
        got = spark.read.parquet(path).orderBy("rid").collect()
        assert [r.rid for r in got] == list(range(1, 20001))
        assert [(r.day, r.code) for r in got] == expected
