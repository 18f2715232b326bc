"""Session settings and shared scratch space for jobs."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Every time in the event model is UTC: zone-less event text is read as UTC
#: and reporting days are UTC dates.
UTC = "UTC"


def use_utc(spark: SparkSession) -> SparkSession:
    """Configure ``spark`` for the event model: UTC clock, microsecond Parquet timestamps."""
    spark.conf.set("spark.sql.session.timeZone", UTC)
    # INT96 timestamps carry no usable min/max statistics; micros keep cursor filters pushable.
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and staged tables.

    It is read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory). Only a local-mode session without one (as in a
    test) gets a fresh local folder; on a cluster a missing setting is an
    error, since a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors before running tidemark jobs")
    local = tempfile.mkdtemp(prefix="tidemark-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run's staged data."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def utc_now() -> dt.datetime:
    """The current UTC time as a naive timestamp, the form every run time takes."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
