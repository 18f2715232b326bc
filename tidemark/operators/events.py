"""Typing raw deliveries and keeping the latest version of each event.

The raw layer holds text exactly as delivered; the curated layer holds one
typed row per ``event_id``. These operators are the shared core of the
curation job and of every report over curated events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.parsing import parse_event_ts, parse_id

#: Raw (bronze) columns, all text except the lineage stamps.
RAW_COLUMNS = ("event_id", "user_id", "event_type", "event_ts", "ingestion_ts", "source_file")
#: Curated (silver) columns.
CURATED_COLUMNS = ("event_id", "user_id", "event_type", "event_ts", "ingestion_ts")
#: What the curated table keeps of a version: the file is needed to tell which of two versions is newer.
STORED_COLUMNS = CURATED_COLUMNS + ("source_file",)
#: The order that decides which delivery of an event wins: the latest ingest
#: run, then the later file of that run, then the greatest values, NULL lowest.
LATEST_ORDER = ("ingestion_ts", "source_file", "event_ts", "user_id", "event_type")


def typed_deliveries(raw: DataFrame) -> DataFrame:
    """Type raw rows in place: ids to BIGINT, event time to UTC TIMESTAMP; type and lineage unchanged.

    Copies and NULL ids are kept; ``source_file`` stays for tie-breaking.
    """
    return raw.select(
        parse_id("event_id").alias("event_id"),
        parse_id("user_id").alias("user_id"),
        F.col("event_type"),
        parse_event_ts("event_ts").alias("event_ts"),
        F.col("ingestion_ts"),
        F.col("source_file"),
    )


def conform(raw: DataFrame) -> DataFrame:
    """Raw rows in the curated shape; rows whose id does not parse are dropped, copies kept."""
    return typed_deliveries(raw).where(F.col("event_id").isNotNull()).select(*CURATED_COLUMNS)


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str] = ("event_id",),
    order: Sequence[str] = LATEST_ORDER,
    columns: Sequence[str] = CURATED_COLUMNS,
) -> DataFrame:
    """One row per key: the row greatest in ``order`` (NULL lowest at each step).

    Implemented as ``max(struct(order..., rest...))`` per key rather than a
    ranking window: the aggregate is combined map-side before the shuffle, so
    a key that holds a large share of all rows never lands whole in one task,
    and rows still tied after ``order`` are identical in ``columns``.
    """
    keys = list(keys)
    rest = [c for c in columns if c not in keys and c not in order]
    ranked = [c for c in order if c not in keys]
    best = F.max(F.struct(*[F.col(c) for c in ranked + rest])).alias("_best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*[F.col(c) if c in keys else F.col(f"_best.{c}").alias(c) for c in columns])


def latest_events(raw: DataFrame, columns: Sequence[str] = CURATED_COLUMNS) -> DataFrame:
    """Typed, keyed, deduplicated events: the curated view of a raw batch."""
    typed = typed_deliveries(raw).where(F.col("event_id").isNotNull())
    return latest_per_key(typed, columns=columns)


def cleaned_batches(raw: DataFrame, columns: Sequence[str] = CURATED_COLUMNS) -> DataFrame:
    """Per ingest run, the cleaned batch: typed, NULL ids dropped, latest row per id within the run."""
    typed = typed_deliveries(raw).where(F.col("event_id").isNotNull())
    return latest_per_key(typed, keys=("ingestion_ts", "event_id"), columns=columns)


def keyed_upsert(
    target: DataFrame, source: DataFrame, keys: Sequence[str] = ("event_id",), deal_by: str | None = None
) -> DataFrame:
    """Merge ``source`` into ``target``: a matching key takes the source row whole, new keys are inserted.

    The source must hold each key once. Target rows whose key is not in the
    source pass through unchanged; applying the same source twice gives the
    same table. Spark picks the join strategy from the sizes it measures
    (adaptive execution may broadcast a small key set); nothing is forced.
    With ``deal_by``, one of ``keys``, both sides are shuffled once by that
    column and merged there, so the result can be written by it as it lies.
    """
    keys = list(keys)
    if deal_by is None:
        kept = target.join(source.select(*keys), on=keys, how="left_anti")
        return kept.unionByName(source.select(*target.columns))
    both = target.withColumn("_new", F.lit(0)).unionByName(source.select(*target.columns, F.lit(1).alias("_new")))
    newest = F.max("_new").over(Window.partitionBy(*keys))
    return both.repartition(deal_by).withColumn("_newest", newest).where("_new = _newest").select(*target.columns)


def incremental_slice(raw: DataFrame, cursor=None) -> DataFrame:
    """Raw rows ingested strictly after ``cursor`` (a timestamp or its text), or every row when there is none.

    A cursor text that is not a time is treated as no cursor, so the slice
    errs towards replaying rows, which the keyed upsert absorbs.
    """
    if cursor is None:
        return raw
    mark = F.lit(cursor).try_cast("timestamp")
    return raw.where(mark.isNull() | (F.col("ingestion_ts") > mark))
