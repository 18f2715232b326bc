"""Keep the curated table current while the raw table streams in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.events import STORED_COLUMNS, latest_events
from tidemark.plans.jobs import update_daily_counts, upsert_curated
from tidemark.plans.lake import Lake
from tidemark.streaming.sources import raw_stream, run_to_end


def stream_curate(
    spark: SparkSession, lake: Lake, table: str, checkpoint: str, max_files: int | None = None
) -> None:
    """Upsert each micro-batch's latest version per event into the lake's curated table.

    A micro-batch is typed, loses NULL ids and keeps per id its latest
    delivery, which replaces the stored row only if it is the newer version.
    So the table doesn't depend on the order of the files, on how they are
    split into micro-batches, or on a micro-batch being replayed after a stop.
    """

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        upsert_curated(spark, lake, latest_events(batch, STORED_COLUMNS), newest_wins=True)

    stream = raw_stream(spark, table, max_files)
    query = stream.writeStream.foreachBatch(upsert_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    run_to_end(query)


def stream_daily_counts(
    spark: SparkSession, lake: Lake, table: str, checkpoint: str, max_files: int | None = None
) -> None:
    """Maintain the lake's curated table and daily counts per type as raw deliveries stream in.

    Each micro-batch is upserted as in ``stream_curate``, and the days whose
    counts it changes are published in the same commit. A correction moves its
    event between days, an emptied day disappears, and a micro-batch that is
    replayed after a stop counts nothing twice.
    """

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        update_daily_counts(spark, lake, latest_events(batch, STORED_COLUMNS), newest_wins=True)

    stream = raw_stream(spark, table, max_files)
    query = stream.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    run_to_end(query)
