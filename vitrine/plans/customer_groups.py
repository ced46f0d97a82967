"""Groups of similar customers, found in the data without thresholds.

Customers are compared by the logarithms of their recency, frequency and
spend, each divided by its spread.  Starting means come from a summary of
bounded size: customers are counted in the cells of a grid, as fine as
``CELLS`` allows, and the cells are clustered many times.  The best means are
then refined over all customers, in one aggregation each time.

Logarithms are kept as whole numbers, whose sums do not depend on the order
of the rows, so the same customers always fall into the same groups.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MEASURES = ("recency_days", "active_days", "net_spend")
UNIT = 1 << 24           # a logarithm of 1 as a whole number
CELLS = 20_000           # cells of the grid that come to the driver, about
STARTS = 20
MOST_PASSES = 50
SETTLED = 0.001          # refining ends when no greater share of customers changes groups
MEANS = "customer_group int, mean array<double>, spread array<double>"


def _logs() -> list[Column]:
    return [F.round(F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))) * UNIT).cast("long") for c in MEASURES]


def _nearest(logs: list[Column], means: np.ndarray, spread: np.ndarray) -> Column:
    """The number, from 0, of the nearest mean; the first of equally near ones."""
    def distance(mean: np.ndarray) -> Column:
        parts = [F.pow((x - F.lit(float(m))) / F.lit(float(s)), 2) for x, m, s in zip(logs, mean, spread) if s > 0]
        return sum(parts, F.lit(0.0))
    return F.array_min(F.array(*[F.struct(distance(m).alias("far"), F.lit(k).alias("k")) for k, m in enumerate(means)]))["k"]


def _cells(points: DataFrame, spread: np.ndarray) -> np.ndarray:
    """Rows of (customers, sum of each logarithm), one for each cell in use of
    the finest grid that has at most about CELLS of them."""
    widths = [np.ones(3)] + [np.maximum(spread * 2.0 ** k, 1) for k in range(-6, 9)]
    cell = lambda width: [F.floor(F.col(f"x{k}") / F.lit(float(w))) for k, w in enumerate(width)]
    used = points.agg(*[F.approx_count_distinct(F.xxhash64(*cell(w)), 0.02) for w in widths]).first()
    width = next((w for w, n in zip(widths, used) if n <= CELLS), widths[-1])
    rows = points.groupBy(*cell(width)).agg(F.count(F.lit(1)), *[F.sum(f"x{k}") for k in range(3)]).collect()
    return np.array(sorted(tuple(r)[3:] for r in rows), float)


def _cluster(points: np.ndarray, weights: np.ndarray, groups: int) -> np.ndarray:
    """The best means of several starts, each from points drawn far apart."""
    rng = np.random.default_rng(0)
    far = lambda means: ((points[:, None] - means[None]) ** 2).sum(2)
    best, least = points[:1], np.inf
    for _ in range(STARTS):
        means = points[[rng.choice(len(points), p=weights / weights.sum())]]
        while len(means) < groups:
            chance = far(means).min(1) * weights
            if not chance.sum():
                break
            means = np.vstack([means, points[rng.choice(len(points), p=chance / chance.sum())]])
        own = None
        for _ in range(200):
            distance = far(means)
            before, own = own, distance.argmin(1)
            if before is not None and (own == before).all():
                break
            for k in range(len(means)):
                mine = own == k
                # A group that lost all its points starts anew at the furthest one.
                means[k] = (np.average(points[mine], axis=0, weights=weights[mine]) if mine.any()
                            else points[(distance.min(1) * weights).argmax()])
        off = (far(means).min(1) * weights).sum()
        if off < least:
            best, least = means, off
    return best


def find_groups(customers: DataFrame, groups: int = 5) -> DataFrame:
    """The means of ``groups`` groups of ``customers`` (recency_days,
    active_days, net_spend), numbered by descending mean spend.

    There are fewer only if fewer customers differ, and none without
    customers.  ``customers`` is read for every pass, so pass a stored table.
    """
    spark = customers.sparkSession
    points = customers.select(*[x.alias(f"x{k}") for k, x in enumerate(_logs())], "net_spend")
    xs = [F.col(f"x{k}") for k in range(3)]
    square = lambda x: F.sum((x * x).cast("decimal(20,0)"))
    n, *sums = points.agg(F.count(F.lit(1)), *[F.sum(x) for x in xs], *[square(x) for x in xs]).first()
    if not n:
        return spark.createDataFrame([], MEANS)
    # In whole numbers, so that a constant measure has a spread of exactly 0.
    spread = np.array([max(n * int(s2) - int(s) ** 2, 0) ** 0.5 / n for s, s2 in zip(sums[:3], sums[3:])])
    unit = np.where(spread > 0, spread, np.inf)
    cells = _cells(points, spread)
    centres = cells[:, 1:] / cells[:, :1]
    means = _cluster(centres / unit, cells[:, 0], groups) * np.where(spread > 0, spread, 0)

    before = means
    for _ in range(MOST_PASSES):
        moves = points.groupBy(_nearest(xs, before, spread).alias("a"), _nearest(xs, means, spread).alias("b")).agg(
            F.count(F.lit(1)), *[F.sum(x) for x in xs]).collect()
        moved = sum(r[2] for r in moves if r["a"] != r["b"])
        if before is not means and moved <= SETTLED * n:
            break
        totals = np.zeros((len(means), 4))
        for r in sorted(moves):
            totals[r["b"]] += r[2:]
        before = means
        means = np.where(totals[:, :1] > 0, totals[:, 1:] / np.maximum(totals[:, :1], 1), means)

    spend = {r[0]: r[1] / r[2] for r in points.groupBy(_nearest(xs, means, spread)).agg(F.sum("net_spend"), F.count(F.lit(1))).collect()}
    order = sorted(spend, key=lambda k: (-spend[k], *means[k]))
    return spark.createDataFrame([(i + 1, means[k].tolist(), spread.tolist()) for i, k in enumerate(order)], MEANS)


def assign_groups(customers: DataFrame, means: DataFrame) -> DataFrame:
    """Each customer with the number of the nearest of the stored ``means``;
    NULL if there are none."""
    rows = means.orderBy("customer_group").collect()
    group = F.lit(None)
    if rows:
        group = F.lit(1) + _nearest(_logs(), np.array([r["mean"] for r in rows]), np.array(rows[0]["spread"]))
    return customers.select("customer_id", group.cast("int").alias("customer_group"))
