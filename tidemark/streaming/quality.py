"""Quality outputs maintained while the raw table streams in: quarantine and per-run raw metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.counting import count_distinct_with_null
from tidemark.operators.quality import quarantine_bad_rows
from tidemark.sources import tables
from tidemark.sources.tables import overwrite_partitions
from tidemark.streaming.sources import raw_stream, run_to_end


def stream_quarantine(
    spark: SparkSession, table: str, target: str, checkpoint: str, max_files: int | None = None
) -> None:
    """Append the bad raw rows of each micro-batch, with their reason, to the quarantine table.

    A stateless filter into Spark's file sink: the sink's commit log makes
    each micro-batch land exactly once, even across restarts.
    """
    bad = quarantine_bad_rows(raw_stream(spark, table, max_files))
    query = (
        bad.writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)


def _run_key(c: str = "ingestion_ts"):
    # a letter first keeps the partition value a string when the folder is read back
    return F.concat(F.lit("r"), F.date_format(F.col(c), "yyyyMMddHHmmssSSSSSS"))


def stream_raw_batch_metrics(
    spark: SparkSession,
    table: str,
    state: str,
    target: str,
    checkpoint: str,
    max_files: int | None = None,
) -> None:
    """Keep the six raw metrics of every ingest run current as its rows stream in.

    A run's rows may arrive over several micro-batches, and distinct counts do
    not add up across batches, so each micro-batch keeps a pre-aggregated
    state: rows and NULL times per (run, raw id), and the distinct (run, type)
    pairs, written to a folder of its own (rewritten whole if the batch is
    replayed) and partitioned by run. The metrics of the runs a micro-batch
    touched are then recomputed from the state of those runs only and replace
    their rows in the metrics table (partitioned by run).
    """
    ids_root, types_root = f"{state.rstrip('/')}/ids", f"{state.rstrip('/')}/types"

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        keyed = batch.withColumn("run_key", _run_key())
        ids = keyed.groupBy("run_key", "ingestion_ts", "event_id").agg(
            F.count(F.lit(1)).alias("n"), F.count_if(F.col("event_ts").isNull()).alias("n_null_ts")
        )
        types = keyed.select("run_key", "event_type").distinct()
        types = tables.stage(spark, types, f"raw-metrics-types-{batch_id}")
        # runs in one micro-batch are few; naming them prunes the state scans to their partitions
        touched = [r[0] for r in types.select("run_key").distinct().collect()]
        if not touched:
            return
        ids.write.mode("overwrite").partitionBy("run_key").parquet(f"{ids_root}/batch_id={batch_id}")
        types.write.mode("overwrite").partitionBy("run_key").parquet(f"{types_root}/batch_id={batch_id}")
        run_ids = spark.read.parquet(ids_root).where(F.col("run_key").isin(touched))
        run_types = spark.read.parquet(types_root).where(F.col("run_key").isin(touched))
        per_id = run_ids.groupBy("run_key", "ingestion_ts", "event_id").agg(
            F.sum("n").alias("n"), F.sum("n_null_ts").alias("n_null_ts")
        )
        id_metrics = per_id.groupBy("run_key", "ingestion_ts").agg(
            F.sum("n").cast("long").alias("n_rows"),
            F.count(F.lit(1)).alias("distinct_event_id"),
            F.coalesce(F.sum(F.when(F.col("event_id").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_event_id"),
            F.sum("n_null_ts").cast("long").alias("null_event_ts"),
        )
        type_metrics = run_types.groupBy("run_key").agg(count_distinct_with_null("event_type").alias("distinct_event_type"))
        out = id_metrics.join(type_metrics, on="run_key").select(
            "ingestion_ts",
            "n_rows",
            "distinct_event_id",
            (F.col("n_rows") - F.col("distinct_event_id")).alias("duplicate_event_id"),
            "null_event_id",
            "null_event_ts",
            "distinct_event_type",
            "run_key",
        )
        overwrite_partitions(spark, out, target, ["run_key"])

    stream = raw_stream(spark, table, max_files)
    query = stream.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    run_to_end(query)
