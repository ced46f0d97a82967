"""Starting streams, and an idempotent micro-batch log on Parquet.

Each micro-batch's output is written to ``<path>/batch=<id>``, replacing
whatever a failed earlier attempt of the same batch left there, so a
restarted query that replays a batch never double-counts it.  Readers merge
on read: per key, the row of the greatest batch id wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators.rows import latest_by
from vitrine.sources.sinks import try_read


class BatchLog:
    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Store one micro-batch; a replay of the same batch replaces it."""
        batch.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")

    def read_all(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        """Every stored row with its ``batch`` id; an empty frame of
        ``schema`` when nothing was written yet."""
        log = try_read(spark, self.path)
        if log is None:
            if schema is None:
                raise FileNotFoundError(self.path)
            return spark.createDataFrame([], schema + ", batch bigint")
        return log

    def read_latest(self, spark: SparkSession, keys: list[str], values: list[str],
                    schema: str | None = None) -> DataFrame:
        """Current state: per key, the values written by the latest batch."""
        log = self.read_all(spark, schema)
        return latest_by(log, keys, ["batch"], values).select(*keys, *values)


def started(stream: DataFrame, mode: str, store, checkpoint: str, available_now: bool = True,
            processing_time: str | None = None):
    """Start ``stream``, handing each micro-batch and its number to ``store``.
    With ``available_now`` it processes what has landed and stops."""
    writer = (stream.writeStream.outputMode(mode).foreachBatch(lambda batch, number: store(batch, number))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
