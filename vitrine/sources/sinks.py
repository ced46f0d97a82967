"""Writing warehouse tables.

Parquet datasets have no transactions, so publishing follows a
write-new-version-then-switch protocol: every run writes its tables into a
fresh version folder, and readers resolve the live version from a small
publication log.  Appending one row to that log is the single step that
switches every reader at once; a run that fails before it leaves the
previous version live, and a version being read is never overwritten.
"""

from __future__ import annotations

import datetime as _dt
import inspect
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.session import new_work_dir


def replace_table(df: DataFrame, path: str) -> None:
    """Write ``df`` to ``path``, replacing what was there."""
    df.write.mode("overwrite").parquet(path)


def append_table(df: DataFrame, path: str) -> None:
    """Append ``df`` to ``path`` by column name, creating it if missing."""
    df.write.mode("append").parquet(path)


def try_read(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a Parquet dataset, or None when nothing was written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def insert_missing(spark: SparkSession, incoming: DataFrame, path: str,
                   keys: list[str]) -> DataFrame:
    """Append the incoming rows whose key the stored table does not hold.

    Stored rows win.  A rerun with the same batch adds nothing: the
    anti-join sees the rows the first run committed.  Only stored keys
    within the incoming batch's range of the first key are compared; that
    range is pushed into the Parquet scan, so row groups of older keys are
    skipped.  The batch is computed once: it is written to a work folder
    for the comparison.  Returns the stored table after the load, read back.
    """
    new_rows = incoming.dropDuplicates(keys)
    existing = try_read(spark, path)
    if existing is not None:
        staged = new_work_dir(spark, "incoming_batch")
        replace_table(new_rows, staged)
        batch = spark.read.schema(new_rows.schema).parquet(staged)
        first = keys[0]
        low, high = batch.agg(F.min(first), F.max(first)).first()
        if low is None:
            return existing
        candidates = existing.select(*keys).where(F.col(first).between(low, high))
        new_rows = batch.join(candidates, keys, "left_anti")
    append_table(new_rows, path)
    return spark.read.parquet(path)


def write_by_month(df: DataFrame, path: str, date_key: str,
                   sort_cols: list[str], month_col: str = "sale_month",
                   partitions: int | None = None) -> None:
    """Write ``df`` with one folder per month of ``date_key`` (yyyyMMdd).

    Rows are range-partitioned on (month, sort columns) so a busy month is
    spread over several tasks instead of one, and each file is sorted by
    the sort columns, which keeps Parquet min/max statistics tight for reads
    by day or store.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid = (df.withColumn(month_col, (F.col(date_key) / 100).cast("int"))
            .repartitionByRange(n, month_col, *sort_cols)
            .sortWithinPartitions(month_col, *sort_cols))
    laid.write.mode("overwrite").partitionBy(month_col).parquet(path)


def run_concurrently(*actions):
    """Run independent Spark actions as concurrent jobs and return their
    results in order; the first failure is raised after all of them end."""
    with ThreadPoolExecutor(max_workers=max(1, min(len(actions), 8))) as pool:
        futures = [pool.submit(action) for action in actions]
    return [future.result() for future in futures]


def write_all(outputs: dict[str, DataFrame], mode: str = "errorifexists") -> None:
    """Write several DataFrames as concurrent Spark jobs, so small tables
    do not wait for each other and the cluster stays busy."""
    run_concurrently(*[lambda p=p, d=d: d.write.mode(mode).parquet(p)
                       for p, d in outputs.items()])


_LOG = "_publication_log"


def begin_version(root: str) -> tuple[str, str]:
    """A new version id and its folder under ``root``; nothing is visible
    to readers until ``commit_version``."""
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    version = now.strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
    return version, f"{root.rstrip('/')}/versions/{version}"


def commit_version(spark: SparkSession, root: str, version: str, names) -> None:
    """Make ``version`` live for tables ``names``: one row appended to the
    publication log, the single step readers switch on."""
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    entry = spark.createDataFrame(
        [(now, version, ",".join(sorted(names)))],
        "published_at timestamp_ntz, version string, tables string")
    entry.coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/{_LOG}")


def publish_tables(spark: SparkSession, root: str, tables: dict[str, DataFrame],
                   validate=None) -> str:
    """Publish several tables together as one new version under ``root``.

    Each table is written to ``root/versions/<version>/<name>``.  Then
    ``validate(version_frames)`` runs (it raises to refuse the version) and
    only then is the version appended to the publication log, which is the
    one step that makes it live.  ``validate`` may also take the version
    folder as a second argument, to write reports beside the tables.
    Returns the version id.
    """
    version, base = begin_version(root)
    write_all({f"{base}/{name}": df for name, df in tables.items()})
    written = {name: spark.read.parquet(f"{base}/{name}") for name in tables}
    if validate is not None:
        if len(inspect.signature(validate).parameters) >= 2:
            validate(written, base)
        else:
            validate(written)
    commit_version(spark, root, version, tables)
    return version


def remove_own_output(spark: SparkSession, path: str) -> bool:
    """Delete a folder this job wrote earlier in the same run (a staging
    dataset whose dependents are already written).  Returns False, leaving
    the folder, when the session gives no access to the file system API."""
    try:
        jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    except Exception:
        return False
    return bool(fs.delete(jvm_path, True))


def live_version(spark: SparkSession, root: str, name: str | None = None) -> str | None:
    """The newest published version (holding ``name`` if given), or None."""
    log = try_read(spark, f"{root.rstrip('/')}/{_LOG}")
    if log is None:
        return None
    if name is not None:
        log = log.where(F.array_contains(F.split("tables", ","), name))
    row = log.orderBy(F.desc("published_at"), F.desc("version")).select("version").first()
    return None if row is None else row["version"]


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the live version of table ``name`` published under ``root``."""
    version = live_version(spark, root, name)
    if version is None:
        raise FileNotFoundError(f"no published version of {name!r} under {root}")
    return spark.read.parquet(f"{root.rstrip('/')}/versions/{version}/{name}")


def read_query(spark: SparkSession, root: str, sql: str) -> DataFrame:
    """The result of ``sql`` over the live tables published under ``root``,
    by their names.  The tables are views of a session of their own, so they
    hide none of the caller's."""
    log = try_read(spark, f"{root.rstrip('/')}/{_LOG}")
    names = [] if log is None else [r[0] for r in log.select(F.explode(F.split("tables", ","))).distinct().collect()]
    own = spark.newSession()
    for name in names:
        read_published(own, root, name).createOrReplaceTempView(name)
    return own.sql(sql)
