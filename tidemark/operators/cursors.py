"""Progress cursors kept in an append-only log.

A cursor is the high-water mark of one (layer, dataset): the greatest file
name ingested (raw layer) or the greatest ingestion time curated (curated
layer). Updates are appended with their ``run_ts``; the current value is the
latest row, so advancing a cursor never rewrites the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.parsing import decoded_base_name

CURSOR_COLUMNS = ("layer", "dataset", "last_processed", "run_ts")


def latest_cursor(cursors: DataFrame) -> DataFrame:
    """Current cursor per (layer, dataset): the row with the greatest ``run_ts`` (ties: greater value)."""
    best = F.max(F.struct("run_ts", "last_processed")).alias("_c")
    return cursors.groupBy("layer", "dataset").agg(best).select(
        "layer", "dataset", F.col("_c.last_processed").alias("last_processed"), F.col("_c.run_ts").alias("run_ts")
    )


def cursor_value(cursors: DataFrame, layer: str, dataset: str = "events") -> str | None:
    """The current cursor text of one (layer, dataset), or None when there is none (one row reaches the driver)."""
    rows = (
        latest_cursor(cursors.where((F.col("layer") == layer) & (F.col("dataset") == dataset)))
        .select("last_processed")
        .collect()
    )
    return rows[0][0] if rows else None


def timestamp_text(c) -> F.Column:
    """A cursor timestamp as text: ``yyyy-MM-dd HH:mm:ss`` plus ``.ffffff`` only when microseconds are non-zero."""
    col = F.col(c) if isinstance(c, str) else c
    whole = F.date_format(col, "yyyy-MM-dd HH:mm:ss")
    micros = F.unix_micros(col) % 1_000_000
    return F.when(micros == 0, whole).otherwise(F.concat(whole, F.lit("."), F.lpad(micros.cast("string"), 6, "0")))


def new_cursor_rows(raw: DataFrame, run_ts, dataset: str = "events") -> DataFrame:
    """Cursor rows after processing ``raw``: raw layer = greatest decoded file name, curated = greatest ingest time."""
    values = raw.agg(
        F.max(decoded_base_name("source_file")).alias("bronze"),
        timestamp_text(F.max("ingestion_ts")).alias("silver"),
    )
    long = values.unpivot([], ["bronze", "silver"], "layer", "last_processed").where(F.col("last_processed").isNotNull())
    return long.select(
        "layer", F.lit(dataset).alias("dataset"), "last_processed", F.lit(run_ts).cast("timestamp").alias("run_ts")
    )


def upsert_cursors(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Current cursors with ``updates`` applied per (layer, dataset), even when a value moves backwards."""
    kept = current.join(updates.select("layer", "dataset"), on=["layer", "dataset"], how="left_anti")
    return kept.select(*CURSOR_COLUMNS).unionByName(updates.select(*CURSOR_COLUMNS))


def cursor_regressions(cursors: DataFrame) -> DataFrame:
    """Cursor updates that moved backwards or repeated the previous value of their (layer, dataset)."""
    w = Window.partitionBy("layer", "dataset").orderBy("run_ts", "last_processed")
    prev = cursors.withColumn("previous_value", F.lag("last_processed").over(w))
    kind = F.when(F.col("last_processed") < F.col("previous_value"), "backwards").when(
        F.col("last_processed") == F.col("previous_value"), "repeated"
    )
    return prev.select("layer", "dataset", "run_ts", "last_processed", "previous_value", kind.alias("kind")).where(
        F.col("kind").isNotNull()
    )


def unprocessed_raw_rows(raw: DataFrame, cursor: str | None) -> DataFrame:
    """Curation backlog after a curated cursor: pending rows, pending runs and the oldest pending run.

    A cursor that is not a readable time counts as no cursor: everything is pending.
    """
    from tidemark.operators.events import incremental_slice

    pending = incremental_slice(raw, cursor)
    return pending.agg(
        F.count(F.lit(1)).alias("pending_rows"),
        F.count_distinct("ingestion_ts").alias("pending_runs"),
        F.min("ingestion_ts").alias("oldest_pending"),
    )


def cursor_backlog(cursors: DataFrame, listing: DataFrame, raw: DataFrame, dataset: str = "events") -> DataFrame:
    """How far each layer's cursor trails its input, to alert on a stalled pipeline.

    One row per layer: its current cursor (value and ``run_ts``), the pending
    items (raw layer: landed CSV files not in the raw table and named after
    the raw cursor; curated layer: ingest runs after the curated cursor), the
    oldest pending item's time (landing or ingest time) and ``lag_seconds``,
    whole seconds from that oldest pending item to the newest input the layer
    knows (latest landing, latest ingest run); 0 when nothing is pending.
    """
    from tidemark.operators.events import incremental_slice
    from tidemark.operators.files import pending_files

    current = latest_cursor(cursors.where(F.col("dataset") == F.lit(dataset)))
    raw_cursor = current.where(F.col("layer") == "bronze").select("last_processed").collect()
    curated_cursor = current.where(F.col("layer") == "silver").select("last_processed").collect()
    files = pending_files(listing, raw, raw_cursor[0][0] if raw_cursor else None).where(F.col("status") == "next_run")
    runs = incremental_slice(raw, curated_cursor[0][0] if curated_cursor else None).select("ingestion_ts").distinct()
    newest_landing = listing.agg(F.max("landed_ts").alias("newest"))
    newest_run = raw.agg(F.max("ingestion_ts").alias("newest"))
    waiting = files.agg(F.count(F.lit(1)).alias("pending_items"), F.min("landed_ts").alias("oldest_pending")).withColumn(
        "layer", F.lit("bronze")
    ).join(newest_landing.withColumn("layer", F.lit("bronze")), on="layer")
    behind = runs.agg(F.count(F.lit(1)).alias("pending_items"), F.min("ingestion_ts").alias("oldest_pending")).withColumn(
        "layer", F.lit("silver")
    ).join(newest_run.withColumn("layer", F.lit("silver")), on="layer")
    lag = F.coalesce(
        F.floor((F.unix_micros("newest") - F.unix_micros("oldest_pending")) / F.lit(1_000_000)).cast("long"), F.lit(0).cast("long")
    )
    layers = waiting.unionByName(behind).select("layer", "pending_items", "oldest_pending", lag.alias("lag_seconds"))
    return layers.join(current.select("layer", "last_processed", F.col("run_ts").alias("cursor_run_ts")), on="layer", how="left").select(
        "layer", "last_processed", "cursor_run_ts", "pending_items", "oldest_pending", "lag_seconds"
    )
