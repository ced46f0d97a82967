"""Units each store will sell of each product in a month.

Most products sell in a store only now and then, so a forecast is a blend
of what the pair sold in the last year, in the last quarter and in the same
month a year ago.  The blend is fitted by least squares for every target
month, to the twelve months before it, from sums that one aggregation builds
for all months.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TARGETS = 12             # past months forecast beside the coming one
LEARNED = 12             # months that a month's blend is fitted to
# Units of one month count as 0 to MOST_UNITS: typing errors of thousands
# would decide the blend otherwise.
MOST_UNITS = 20
INPUTS = ("one", "year", "quarter", "season")
MODEL = "month int, weights array<double>"


def monthly_units(fact_store_sales: DataFrame) -> DataFrame:
    """Units by store, product and month (months since year 0)."""
    key = F.col("sale_date_key")
    month = (F.floor(key / 10000) * 12 + F.floor(key / 100) % 100 - 1).cast("int")
    return fact_store_sales.groupBy("store_id", "product_id", month.alias("month")).agg(F.sum("quantity").alias("units"))


def examples(monthly: DataFrame) -> DataFrame:
    """A row for each month, store and product with a line in the twelve
    months before: the blend's inputs and ``actual`` units.  It covers the
    target months and those that their blends are fitted to.

    A store's product has at most one entry a month, so its history, held in
    one row, is short.
    """
    last = monthly.agg(F.max("month")).first()[0] or 0
    first = last + 1 - TARGETS - LEARNED
    pairs = (monthly.where(F.col("month") >= first - 12).groupBy("store_id", "product_id")
             .agg(F.collect_list(F.struct("month", "units")).alias("sold")))
    rows = pairs.select("*", F.explode(F.sequence(F.lit(first), F.lit(last + 1))).alias("month"))
    limited = lambda units: F.least(F.greatest(units, F.lit(0)), F.lit(MOST_UNITS))

    def total(months: Column, since: int, until: int = 1, count=limited) -> Column:
        """Units from ``since`` to ``until`` months before the row's month."""
        return F.aggregate(months, F.lit(0).cast("long"), lambda so_far, x: so_far + F.when(
            x["month"].between(F.col("month") - since, F.col("month") - until), count(x["units"])).otherwise(0))

    active = F.exists("sold", lambda x: x["month"].between(F.col("month") - 12, F.col("month") - 1))
    return rows.where(active).select(
        "month", "store_id", "product_id", total(F.col("sold"), 12, count=lambda units: units).alias("units_last_year"),
        F.lit(1).cast("long").alias("one"), total(F.col("sold"), 12).alias("year"), total(F.col("sold"), 3).alias("quarter"),
        total(F.col("sold"), 12, 12).alias("season"), total(F.col("sold"), 0, 0).alias("actual"),
        (F.col("month") > last - TARGETS).alias("is_target"))


def fit_blends(rows: DataFrame) -> DataFrame:
    """The weights of the inputs for each target month.  Sums are of whole
    numbers and thus exact; without earlier months, a forecast is a twelfth
    of last year's units."""
    n = len(INPUTS)
    products = [F.sum(F.col(a) * F.col(b)) for a in INPUTS for b in (*INPUTS, "actual")]
    # A row for each month comes to the driver.
    months = rows.groupBy("month").agg(F.max("is_target"), *products).collect()
    sums = {r[0]: np.array(r[2:], float).reshape(n, n + 1) for r in months}
    blends = []
    for month in sorted(r[0] for r in months if r[1]):
        known = sum((sums[m] for m in range(month - LEARNED, month) if m in sums), np.zeros((n, n + 1)))
        weights = np.linalg.lstsq(known[:, :n], known[:, n], rcond=None)[0] if known.any() else np.array([0, 1 / 12, 0, 0])
        blends.append((month, weights.tolist()))
    return rows.sparkSession.createDataFrame(blends, MODEL)


def forecast_units(rows: DataFrame, blends: DataFrame) -> DataFrame:
    """The forecast of each row of a target month, never below 0."""
    units = sum((F.col(c) * F.col("weights")[k] for k, c in enumerate(INPUTS)), F.lit(0.0))
    return rows.where("is_target").join(F.broadcast(blends), "month").select(
        F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1)).alias("month_start"),
        "store_id", "product_id", "units_last_year", F.greatest(units, F.lit(0.0)).alias("forecast"))
