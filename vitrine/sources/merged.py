"""A stored table that small batches of rows are merged into.

The rows lie in buckets, one folder each.  A merge writes new folders for
the buckets that its rows fall in and then one small file, the list of all
live folders, which switches readers at once.  A run that stops before that
leaves the table as it was, and merging the same batch again mends it.

Choose buckets so that rows merged together share few of them, such as
periods, or ranges of ids that grow with time, and so that one fits a task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitrine.operators.rows import latest_by
from vitrine.sources.sinks import remove_own_output, try_read

# Merges for which a replaced folder stays, for readers that still use it.
GRACE = 20


class StreamMismatch(RuntimeError):
    """Sums of one stream would be added to those of another."""


class MergedTable:
    """Rows of ``schema`` under ``path``, one for each value of ``keys``.

    ``bucket`` gives the number of a row's bucket from its keys.  Columns in
    ``summed`` are added to the stored ones, others replace them.  One
    writer may merge at a time; readers need no care.
    """

    def __init__(self, path: str, schema: str, keys: list[str], bucket: Column, summed: tuple[str, ...] = ()):
        self.path = path.rstrip("/")
        self.schema = StructType.fromDDL(schema)
        self.keys, self.bucket, self.summed = keys, bucket, summed
        self._replaced: list[list[str]] = []     # folders this object wrote, by merge
        self._written: set[str] = set()

    def _live(self, spark: SparkSession) -> tuple[Row | None, dict[int, str]]:
        """The last merge (version, stream, batch) and the folder of each bucket."""
        lists = try_read(spark, f"{self.path}/lists")
        if lists is None:
            return None, {}
        last = lists.agg(F.max("version")).first()[0]
        rows = lists.where(F.col("version") == last).collect()
        return rows[0], {row["bucket"]: row["folder"] for row in rows if row["folder"] is not None}

    def read(self, spark: SparkSession) -> DataFrame:
        """The table as of its last merge."""
        return self._rows(spark, list(self._live(spark)[1].values()))

    def read_keys(self, keys: DataFrame) -> DataFrame:
        """The rows with the given keys, from their buckets alone."""
        spark = keys.sparkSession
        folders = self._live(spark)[1]
        touched = [row["bucket"] for row in keys.select(self.bucket.cast("long").alias("bucket")).distinct().collect()]
        return self._rows(spark, [folders[b] for b in touched if b in folders]).join(keys.select(*self.keys), self.keys, "left_semi")

    def _rows(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        if not folders:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*[f"{self.path}/{folder}" for folder in folders])

    def merge(self, rows: DataFrame, stream: str | None = None, batch: int | None = None,
              removed: DataFrame | None = None, stored: bool = False) -> bool:
        """Merge ``rows`` and take out those with the keys in ``removed``;
        returns whether there was anything to do.

        Rows that are summed come from batches numbered upwards within one
        ``stream``.  A batch that the table already holds is left out, so
        one that is repeated after a stop counts once.  Rows that share a key
        in a batch are summed too; of those that replace, the greatest stays.
        With ``stored``, the rows come from files as they are and need not be
        written once more.
        """
        spark = rows.sparkSession
        last, live = self._live(spark)
        if self.summed and last is not None and last["stream"] != stream:
            raise StreamMismatch(f"{self.path} holds the sums of stream {last['stream']}, not {stream}")
        # The batch is computed once; what follows reads it back.  One that is
        # left out is computed too, since the state of its stream moves with it.
        staged = f"{self.path}/staged/{uuid.uuid4().hex}"
        rows = rows.select(*self.schema.fieldNames()).withColumn("_gone", F.lit(False))
        if removed is not None:
            rows = rows.unionByName(removed.select(*self.keys).withColumn("_gone", F.lit(True)), allowMissingColumns=True)
        incoming = rows.withColumn("bucket", self.bucket.cast("long"))
        if not stored:
            incoming.write.parquet(staged)
            incoming = spark.read.parquet(staged)
        known = bool(self.summed and last is not None and batch is not None and last["batch"] >= batch)
        touched = set() if known else {row["bucket"] for row in incoming.select("bucket").distinct().collect()}
        if touched:
            present = self._rows(spark, [live[b] for b in touched if b in live])
            data = f"data/{uuid.uuid4().hex}"
            (self._combined(present, incoming.drop("bucket")).sortWithinPartitions("bucket", *self.keys)
             .write.partitionBy("bucket").parquet(f"{self.path}/{data}"))
            # A bucket that lost all its rows has no folder.
            left = try_read(spark, f"{self.path}/{data}")
            filled = [] if left is None else [row["bucket"] for row in left.select("bucket").distinct().collect()]
            new = {b: f"{data}/bucket={b}" for b in filled}
            version = last["version"] + 1 if last is not None else 1
            self._switch(spark, version, {b: f for b, f in live.items() if b not in touched} | new, stream, batch)
            self._clean(spark, [live[b] for b in touched if b in live], version - 1)
            self._written |= {*new.values(), f"lists/version={version}"}
        if not stored:
            remove_own_output(spark, staged)
        return bool(touched)

    def _combined(self, present: DataFrame, incoming: DataFrame) -> DataFrame:
        """The new rows of the touched buckets, each bucket in one task."""
        keys = ["bucket", *self.keys]
        values = [c for c in self.schema.fieldNames() if c not in self.keys]
        both = (present.withColumns({"_gone": F.lit(False), "_new": F.lit(0)})
                .unionByName(incoming.withColumn("_new", F.lit(1))).withColumn("bucket", self.bucket.cast("long")))
        if self.summed:
            # Summed first, so that the many rows of a busy key do not all move.
            merged = both.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in values]).repartition("bucket")
        else:
            merged = latest_by(both.repartition("bucket"), keys, ["_new"], ["_gone", *values]).where("not _gone")
        return merged.select("bucket", *[F.col(f.name).cast(f.dataType) for f in self.schema])

    def _switch(self, spark: SparkSession, version: int, folders: dict[int, str], stream: str | None, batch: int | None) -> None:
        """Make ``folders`` the live ones, in a single file.  A row without a
        folder keeps the place of an empty table."""
        rows = spark.createDataFrame([(b, f, stream, batch) for b, f in [(None, None), *folders.items()]],
                                     "bucket long, folder string, stream string, batch long")
        rows.coalesce(1).write.mode("append").parquet(f"{self.path}/lists/version={version}")

    def _clean(self, spark: SparkSession, replaced: list[str], version: int) -> None:
        """Delete what this object wrote itself and replaced GRACE merges ago."""
        self._replaced.append([f for f in [*replaced, f"lists/version={version}"] if f in self._written])
        while len(self._replaced) > GRACE:
            for folder in self._replaced.pop(0):
                remove_own_output(spark, f"{self.path}/{folder}")
                self._written.discard(folder)
