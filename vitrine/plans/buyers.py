"""Distinct buyers of any period, from small stored summaries.

For each store and sale day a theta sketch of its customers is stored.
Sketches can be united and intersected, so the buyers of any two periods,
and those of both, come from the summaries alone.  Up to 2**SKETCH_BITS
customers are counted exactly; beyond that, figures are about 1 % off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.plans.commerce import COUNTER_CUSTOMER
from vitrine.sources.merged import MergedTable

SKETCH_BITS = 13


def summary_table(path: str) -> MergedTable:
    """One sketch per store and day; a bucket is a month, so new days leave
    the others alone."""
    return MergedTable(path, "store_id bigint, sale_date_key int, buyers binary", ["store_id", "sale_date_key"],
                       F.floor(F.col("sale_date_key") / 100))


def summaries(fact_store_sales: DataFrame) -> DataFrame:
    """The sketch of each store and day of the given sales.  The anonymous
    counter customer is nobody in particular and left out."""
    known = fact_store_sales.where(F.col("customer_id") != COUNTER_CUSTOMER)
    return known.groupBy("store_id", "sale_date_key").agg(F.theta_sketch_agg("customer_id", SKETCH_BITS).alias("buyers"))


def returning_buyers(stored: DataFrame, first: tuple[int, int], second: tuple[int, int]) -> DataFrame:
    """Buyers of two periods (first and last date key of each) and of both,
    per store and, with a NULL store_id, for all stores together."""
    day = F.col("sale_date_key")
    within = {"first": day.between(*first), "second": day.between(*second)}
    united = lambda by, columns: by.agg(*[F.theta_union_agg(c, SKETCH_BITS).alias(name) for name, c in columns.items()])
    asked = stored.where(within["first"] | within["second"])
    stores = united(asked.groupBy("store_id"), {name: F.when(in_it, F.col("buyers")) for name, in_it in within.items()})
    # All stores together come from the sketches of the stores.
    chain = united(stores.groupBy(F.lit(None).cast("bigint").alias("store_id")), {name: F.col(name) for name in within})
    count = lambda sketch: F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("bigint")
    return stores.unionByName(chain).select(
        "store_id", count(F.col("first")).alias("buyers_first"), count(F.col("second")).alias("buyers_second"),
        count(F.theta_intersection("first", "second")).alias("buyers_both"))
