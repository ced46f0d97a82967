import random

import pytest

from vitrine.plans import customer_groups

MEASURES = "customer_id long, recency_days int, active_days long, net_spend decimal(22,2)"
KINDS = [(10, 40, 90000), (20, 12, 5000), (300, 3, 400), (900, 1, 20)]


def table(spark, rows):
    from decimal import Decimal
    return spark.createDataFrame([(i, r, a, Decimal(s)) for i, r, a, s in rows], MEASURES)


def grouped(spark, rows, n, work_dir):
    df = table(spark, rows)
    customer_groups.find_groups(df, n).write.mode("overwrite").parquet(work_dir + "/means")
    found = customer_groups.assign_groups(df, spark.read.parquet(work_dir + "/means"))
    return {r.customer_id: r.customer_group for r in found.collect()}


def test_planted_groups_are_found_in_any_order(spark, work_dir):
    rng = random.Random(3)
    rows = [(k, *[max(1, int(x * rng.uniform(0.85, 1.15))) for x in KINDS[k % 4]]) for k in range(400)]
    found = grouped(spark, rows, 4, work_dir)
    assert found == {k: k % 4 + 1 for k in range(400)}
    rng.shuffle(rows)
    assert grouped(spark, rows, 4, work_dir) == found


@pytest.mark.parametrize("rows, groups", [
    ([], set()),
    ([(1, 5, 1, 10)], {1}),
    ([(k, 5, 1, 10) for k in range(9)], {1}),                               # all alike
    ([(1, 5, 1, 10), (2, 5, 1, 10), (3, 5, 1, 20), (4, 5, 1, -3)], {1, 2, 3}),
    ([(k, 5, 1, 10 ** k) for k in range(5)], {1, 2, 3, 4, 5}),
])
def test_few_different_customers(spark, work_dir, rows, groups):
    found = grouped(spark, rows, 5, work_dir)
    assert set(found.values()) == groups and len(found) == len(rows)
