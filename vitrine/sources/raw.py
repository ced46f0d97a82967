"""Operational extracts.

The nightly job reads every operational table in full.  Extracts are
columnar Parquet, one dataset per table, so Spark prunes columns and pushes
filters into the scan; a relational source is read in parallel through JDBC
with explicit partition bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The operational tables of the retail chain, by the names of their extracts.
SOURCE_TABLES = (
    "places", "product_refs", "stores", "products", "customers",
    "receipts", "receipt_lines", "purchase_orders", "purchase_lines",
    "web_orders", "aftersales_returns", "stock_levels",
)


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one operational extract, ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str,
              lower_bound: int, upper_bound: int, num_partitions: int,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Read a relational table in ``num_partitions`` parallel range scans.

    ``partition_column`` should be a numeric key such as the table id; the
    bounds only decide the stride, rows outside them are still read.
    """
    reader = (spark.read.format("jdbc")
              .option("url", url)
              .option("dbtable", table)
              .option("partitionColumn", partition_column)
              .option("lowerBound", str(lower_bound))
              .option("upperBound", str(upper_bound))
              .option("numPartitions", str(num_partitions)))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


class SourceTables:
    """Lazy access to the operational extracts held in one folder.

    Each table is read once per instance; a stand-in frame can replace an
    extract (for instance an extract that lacks an optional column).
    """

    def __init__(self, spark: SparkSession, folder: str | None = None,
                 frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.folder is None:
                raise KeyError(f"no frame or folder for table {name!r}")
            self._frames[name] = read_source(self.spark, self.folder, name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCE_TABLES:
            return self.table(name)
        raise AttributeError(name)

    def replaced(self, **frames: DataFrame) -> "SourceTables":
        """A copy where the given extracts are replaced by other frames."""
        merged = dict(self._frames)
        merged.update(frames)
        return SourceTables(self.spark, self.folder, merged)
