"""Stored forms of the sales fact: buyer summaries, copies, and a layout for several reads."""

import random

import pytest

from vitrine.plans import buyers, copies, layout
from vitrine.sources.sinks import read_published

SALES = "sale_line_id long, store_id long, product_id long, customer_id long, sale_date_key int, note string"


@pytest.fixture(scope="module")
def sales():
    rng = random.Random(8)
    return [(i, rng.choice([1, 1, 1, 2, 3]), rng.choice([1, 1, *range(2, 60)]), rng.choice([1, None, *range(2, 900)]),
             20260100 + 100 * rng.randrange(12) + rng.randrange(1, 29), rng.choice(["a", "A", None])) for i in range(6000)]


def test_returning_buyers_of_any_two_periods(spark, work_dir, sales):
    table = buyers.summary_table(work_dir)
    new, old = [[r for r in sales if (r[4] >= 20260600) == later] for later in (True, False)]
    for part in (old, new):     # new days only add summaries
        table.merge(buyers.summaries(spark.createDataFrame(part, SALES)))
    periods = (20260103, 20260715), (20260710, 20261231)
    got = {r.store_id: tuple(r)[1:] for r in buyers.returning_buyers(table.read(spark), *periods).collect()}
    assert set(got) == {1, 2, 3, None}
    for store, figures in got.items():
        first, second = ({c for _, s, _, c, day, _ in sales if c not in (1, None) and store in (s, None) and a <= day <= b} for a, b in periods)
        assert figures == (len(first), len(second), len(first & second))
    assert buyers.returning_buyers(table.read(spark), (20200101, 20200102), (20200101, 20200102)).count() == 0


def test_copies_that_differ(spark, sales, monkeypatch):
    monkeypatch.setattr(copies, "FAN_OUT", 8)
    second = {r[0]: list(r) for r in sales[::-1]}
    first = spark.createDataFrame(sales, SALES)
    assert copies.differences(first, spark.createDataFrame(list(map(tuple, second.values())), SALES), "sale_line_id").count() == 0
    for i, column, value in ((5, 5, "a "), (6, 3, -1), (6, 4, 20200101)):
        second[i][column] = value
    del second[7]
    second[9000] = [9000, 1, 1, None, 20260101, None]
    got = copies.differences(first, spark.createDataFrame(list(map(tuple, second.values())), SALES), "sale_line_id").collect()
    assert {tuple(r) for r in got} == {(5, "changed", "note"), (6, "changed", "customer_id"), (6, "changed", "sale_date_key"),
                                       (7, "only_first", None), (9000, "only_second", None)}


def test_each_read_skips_most_files(spark, work_dir, sales):
    columns = ["sale_date_key", "store_id", "product_id"]
    for _ in range(2):          # the second run replaces the first
        report = layout.publish_for_all_reads(spark.createDataFrame(sales, SALES), work_dir, "sales", columns).collect()
    stored = read_published(spark, work_dir, "sales")
    assert sorted(map(str, map(tuple, stored.collect()))) == sorted(map(str, sales))
    files = {}
    for row in stored.selectExpr("input_file_name() AS file", *columns).collect():
        files.setdefault(row.file, []).append(row)
    assert len(files) >= 64
    for r in report:
        held = [[x[r.read_column] for x in rows] for rows in files.values()]
        values = {v for some in held for v in some}
        read = sum(min(some) <= v <= max(some) for v in values for some in held)
        assert r.distinct_values == len(values) and r.row_count == 6000
        assert r.files_read_pct == pytest.approx(100 * read / len(values) / len(files)) and r.files_read_pct < 50
    empty = layout.publish_for_all_reads(spark.createDataFrame([], SALES), work_dir, "sales", columns).collect()
    assert [tuple(r)[1:] for r in empty] == [(0, 0, None)] * 3
