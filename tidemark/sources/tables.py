"""Stored tables by path, and the writes the jobs need on plain Parquet.

Parquet has no transactions, so two rules keep the tables consistent:
a table is never overwritten by a plan that reads it (the result is first
written to a staging folder, then published from there), and append-only
logs (raw rows, cursors, metrics) are only ever appended to.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemark.session import scratch_dir

#: Folders staged inside the current :func:`settled` call; None outside of one.
_staged: ContextVar[list[str] | None] = ContextVar("staged", default=None)
#: Spark's setting to delete the shuffle files of a query when it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` stored as Parquet under ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Current contents of a Parquet table."""
    return spark.read.parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: StructType | str, infer: bool = True) -> DataFrame:
    """The table at ``path``; an empty frame of ``schema`` when it was never written or holds no data file.

    ``schema`` should name the table's partition columns too, so an empty
    partitioned table reads back with the same columns as a full one. With
    ``infer=False`` the table is read with ``schema`` directly (no footer
    reads to infer it), for tables this library writes itself, such as the
    append-only logs of many small files. Other read errors surface.
    """
    try:
        if not infer:
            return spark.read.schema(schema).parquet(path)
        return spark.read.parquet(path)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error):
            return spark.createDataFrame([], schema)
        if "UNABLE_TO_INFER_SCHEMA" in str(error):
            return spark.read.schema(schema).parquet(path)
        raise


def append(df: DataFrame, path: str) -> None:
    """Append rows to a table (creating it on first write)."""
    df.write.mode("append").parquet(path)


def overwrite_partitions(
    spark: SparkSession, df: DataFrame, path: str, partition_by: list[str], staged: bool = False
) -> DataFrame:
    """Replace only the partitions of ``path`` that ``df`` has rows for, via a staged copy.

    Other partitions are left as they are (dynamic partition overwrite), so an
    update that touches a few partitions rewrites only those. ``staged=True``
    says ``df`` already reads a staged copy (never ``path``), so it is written
    directly.
    """
    if not staged:
        staging = scratch_dir(spark, "staged")
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(staging)
        df = spark.read.schema(df.schema).parquet(staging)
    staged_df = df
    (
        staged_df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )
    return staged_df


@contextmanager
def shuffles_deleted(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each query inside when it ends.

    Otherwise they stay until the driver happens to collect its garbage, so
    that a job of many steps holds the files of all of them at once.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def stage(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to a fresh folder under the shared checkpoint root and read it back.

    Later steps then read the staged copy instead of recomputing ``df``, and a
    lost executor costs a re-read rather than a replay of the whole lineage.
    What the write shuffled is deleted with its end.
    """
    staging = scratch_dir(spark, purpose)
    if (staged := _staged.get()) is not None:
        staged.append(staging)
    with shuffles_deleted(spark):
        df.write.mode("overwrite").parquet(staging)
    return spark.read.schema(df.schema).parquet(staging)


def settled(spark: SparkSession, compute: Callable[[], DataFrame], purpose: str) -> DataFrame:
    """Store the result of ``compute``, then delete every copy that it staged on the way.

    For steps with many staged copies and a small result. Nothing outside may
    read those copies, so ``compute`` returns all that is still wanted.
    """
    outer, copies = _staged.get(), []
    _staged.set(copies)
    try:
        result = compute()
        _staged.set(outer)
        return stage(spark, result, purpose)
    finally:
        _staged.set(outer)
        for path in copies:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
