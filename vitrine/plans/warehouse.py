"""The warehouse tables built lazily from one set of operational extracts.

Each table is declared once as a logical plan; jobs combine them and Spark
plans the whole query.  Nothing here reads data until an action runs.
"""

from __future__ import annotations

import datetime as _dt
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.joins import broadcast_if_bounded
from vitrine.plans import dimensions, facts
from vitrine.sources import sinks
from vitrine.sources.raw import SourceTables


class Warehouse:
    """Dimensions and facts of the star schema over ``sources``.

    The store and product dimensions come marked for broadcast when their
    source extract passes the size check of ``operators.joins``; every
    join with them then ships the dimension instead of shuffling the fact.
    """

    def __init__(self, sources: SourceTables,
                 calendar: tuple[_dt.date, _dt.date] = dimensions.DEFAULT_CALENDAR):
        self.sources = sources
        self.spark = sources.spark
        self.calendar = calendar
        self._given: dict[str, DataFrame] = {}

    @cached_property
    def dim_date(self) -> DataFrame:
        return dimensions.build_dim_date(self.spark, *self.calendar)

    @cached_property
    def dim_product(self) -> DataFrame:
        """Broadcast into joins when the product extract is small enough."""
        s = self.sources
        return broadcast_if_bounded(dimensions.build_dim_product(s.products, s.product_refs),
                                    s.products)

    @cached_property
    def dim_store(self) -> DataFrame:
        """Broadcast into joins when the store extract is small enough."""
        s = self.sources
        return broadcast_if_bounded(dimensions.build_dim_store(s.stores, s.places, s.purchase_orders),
                                    s.stores)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return dimensions.build_dim_customer(self.sources.customers, self.sources.places)

    @cached_property
    def fact_store_sales(self) -> DataFrame:
        return facts.build_fact_store_sales(self.sources.receipt_lines, self.sources.receipts)

    @cached_property
    def fact_supply(self) -> DataFrame:
        return facts.build_fact_supply(self.sources.purchase_lines, self.sources.purchase_orders)

    @cached_property
    def fact_returns(self) -> DataFrame:
        return facts.build_fact_returns(self.sources.aftersales_returns)

    @cached_property
    def returns(self) -> DataFrame:
        """The returns fact without its ids, which take a sort and a write."""
        return facts.return_tickets(self.sources.aftersales_returns).select(*facts.RETURN_COLUMNS)

    @cached_property
    def fact_online_sales(self) -> DataFrame:
        return facts.build_fact_online_sales(self.sources.web_orders)

    def replaced(self, **tables: DataFrame) -> "Warehouse":
        """A copy in which the given tables take the place of computed ones."""
        copy = Warehouse(self.sources, self.calendar)
        for name, table in {**self._given, **tables}.items():
            # A value in the instance comes before the cached property.
            copy.__dict__[name] = copy._given[name] = table
        return copy

    def staged(self, folder: str) -> "Warehouse":
        """A copy whose dimensions and facts are written to ``folder`` once, so
        that everything computed from it sees one state of the sources."""
        names = ["dim_product", "dim_store", "fact_store_sales", "fact_supply", "returns", "fact_online_sales"]
        sinks.write_all({f"{folder}/{name}": getattr(self, name) for name in names})
        stored = {name: self.spark.read.parquet(f"{folder}/{name}") for name in names}
        return self.replaced(**{name: broadcast_if_bounded(df, df) if name.startswith("dim") else df for name, df in stored.items()})

    def tables(self, numbered: bool = True) -> dict[str, DataFrame]:
        """The eight star-schema tables by name.  Checks that do not look at
        the numbers of returns take any unique ones (``numbered=False``)."""
        returns = self.fact_returns if numbered else self.returns.withColumn(
            "return_line_id", F.monotonically_increasing_id())
        return {
            "dim_date": self.dim_date, "dim_product": self.dim_product,
            "dim_store": self.dim_store, "dim_customer": self.dim_customer,
            "fact_store_sales": self.fact_store_sales, "fact_supply": self.fact_supply,
            "fact_returns": returns, "fact_online_sales": self.fact_online_sales,
        }
