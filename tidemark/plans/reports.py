"""Reports over an event lake: each takes a session and the folder holding the tables.

The folder holds the five event tables as Parquet (``<name>.parquet``):
``event_deliveries`` (raw layer), ``curated_events`` (curated layer),
``delivery_files`` (landing listing), ``ingest_cursors`` and ``quality_log``.
Every report reads whole tables and is one Spark plan; nothing is collected
except where noted (a cursor value).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import (
    contracts,
    cursors,
    events,
    files,
    forecast,
    history,
    metric_log,
    metrics,
    profile,
    quality,
    rollups,
    sketches,
    thresholds,
    usage,
)
from tidemark.operators.contracts import ContractViolation
from tidemark.plans.jobs import RefreshRun
from tidemark.plans.lake import Lake
from tidemark.session import scratch_dir, use_utc, utc_now
from tidemark.sources import tables
from tidemark.sources.tables import read_table, table_path
from tidemark.streaming import curate as streams
from tidemark.streaming import quality as stream_quality

#: As-of time of the curated quality metrics ("events in the future" are after it).
DEFAULT_AS_OF = dt.datetime(2025, 1, 1, 0, 0, 0)
#: Curated cursor used by the incremental-slice report.
DEFAULT_SLICE_CURSOR = dt.datetime(2024, 2, 15, 0, 0, 0)


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, table_path(base, name))


def raw(spark, base):
    return _table(spark, base, "event_deliveries")


def curated(spark, base):
    return _table(spark, base, "curated_events")


def listing(spark, base):
    return _table(spark, base, "delivery_files")


def cursor_log(spark, base):
    return _table(spark, base, "ingest_cursors")


def quality_log(spark, base):
    return _table(spark, base, "quality_log")


def upserted_curated(spark: SparkSession, base: str) -> DataFrame:
    """The curated table after upserting the latest version of every delivered event."""
    return events.keyed_upsert(curated(spark, base), events.latest_events(raw(spark, base)))


# -- curated counts from raw deliveries ------------------------------------------------------


def daily_event_counts(spark: SparkSession, base: str) -> DataFrame:
    """Events per UTC day and type, each redelivered event counted once in its latest version."""
    return rollups.daily_counts(events.latest_events(raw(spark, base)))


def events_per_day(spark: SparkSession, base: str) -> DataFrame:
    """Latest-version events per UTC day, all types together."""
    return rollups.events_per_day(events.latest_events(raw(spark, base)))


def events_by_type(spark: SparkSession, base: str) -> DataFrame:
    """Latest-version events per stored type text."""
    return rollups.events_by_type(events.latest_events(raw(spark, base)))


def conformed_events(spark: SparkSession, base: str) -> DataFrame:
    """Raw rows typed into the curated shape, rows with an unparseable id dropped, copies kept."""
    return events.conform(raw(spark, base))


def latest_per_key(spark: SparkSession, base: str) -> DataFrame:
    """One typed row per event id: its latest delivery."""
    return events.latest_events(raw(spark, base))


def incremental_slice(spark: SparkSession, base: str, cursor=DEFAULT_SLICE_CURSOR) -> DataFrame:
    """Raw rows ingested strictly after the curated cursor."""
    return events.incremental_slice(raw(spark, base), cursor)


def future_events(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Latest-version events stamped after ``as_of``."""
    return rollups.future_events(events.latest_events(raw(spark, base)), as_of)


def corrections_moving_days(spark: SparkSession, base: str) -> DataFrame:
    """Events whose latest delivery moved them to another UTC day than their first."""
    return quality.corrections_moving_days(raw(spark, base))


def correction_audit(spark: SparkSession, base: str) -> DataFrame:
    """Curated events that the new deliveries change, with stored and new versions side by side."""
    old = curated(spark, base).alias("o")
    new = events.latest_events(raw(spark, base)).alias("n")
    changed = ~(
        F.col("o.user_id").eqNullSafe(F.col("n.user_id"))
        & F.col("o.event_type").eqNullSafe(F.col("n.event_type"))
        & F.col("o.event_ts").eqNullSafe(F.col("n.event_ts"))
    )
    return old.join(new, on="event_id").where(changed).select(
        "event_id",
        F.col("o.user_id").alias("old_user_id"),
        F.col("n.user_id").alias("new_user_id"),
        F.col("o.event_type").alias("old_event_type"),
        F.col("n.event_type").alias("new_event_type"),
        F.col("o.event_ts").alias("old_event_ts"),
        F.col("n.event_ts").alias("new_event_ts"),
    )


def upsert_change_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per ingest run applied in order: distinct keys, keys it inserts and keys it updates.

    A key is inserted by the first run that carries it unless the curated
    table already holds it; this is one grouping by key (first run per key)
    and one by run, not a replay of the runs.
    """
    typed = events.typed_deliveries(raw(spark, base)).where(F.col("event_id").isNotNull())
    run_keys = typed.select("ingestion_ts", "event_id").distinct()
    first_run = run_keys.groupBy("event_id").agg(F.min("ingestion_ts").alias("first_run"))
    known = curated(spark, base).select("event_id")
    new_keys = first_run.join(known, on="event_id", how="left_anti")
    inserted = new_keys.groupBy(F.col("first_run").alias("ingestion_ts")).agg(F.count(F.lit(1)).alias("inserted"))
    per_run = run_keys.groupBy("ingestion_ts").agg(F.count(F.lit(1)).alias("batch_keys"))
    all_runs = raw(spark, base).select("ingestion_ts").distinct()
    out = all_runs.join(per_run, on="ingestion_ts", how="left").join(inserted, on="ingestion_ts", how="left")
    zero = F.lit(0).cast("long")
    return out.select(
        "ingestion_ts",
        F.coalesce("batch_keys", zero).alias("batch_keys"),
        F.coalesce("inserted", zero).alias("inserted"),
        (F.coalesce("batch_keys", zero) - F.coalesce("inserted", zero)).alias("updated"),
    )


def dedup_ratio_per_day(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC event day, deliveries against the distinct typed events they collapse to."""
    typed = events.typed_deliveries(raw(spark, base)).where(F.col("event_id").isNotNull() & F.col("event_ts").isNotNull())
    out = typed.groupBy(F.to_date("event_ts").alias("event_date")).agg(
        F.count(F.lit(1)).alias("deliveries"), F.count_distinct("event_id").alias("distinct_events")
    )
    return out.withColumn("surplus", F.col("deliveries") - F.col("distinct_events"))


def id_user_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Typed event ids delivered with two or more distinct typed accounts."""
    typed = events.typed_deliveries(raw(spark, base)).where(F.col("event_id").isNotNull() & F.col("user_id").isNotNull())
    pairs = typed.select("event_id", "user_id").distinct()
    out = pairs.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("distinct_users"), F.min("user_id").alias("min_user_id"), F.max("user_id").alias("max_user_id")
    )
    return out.where(F.col("distinct_users") >= 2)


# -- reports over the curated table ------------------------------------------------------------


def daily_active_users(spark, base):
    """Distinct active accounts and events per UTC day of the curated table."""
    return rollups.daily_active_users(curated(spark, base))


def events_per_user_day(spark, base):
    """Events and distinct types per account and UTC day of the curated table."""
    return rollups.events_per_user_day(curated(spark, base))


def top_users_by_events(spark, base):
    """The ten accounts with most curated events."""
    return rollups.top_users(curated(spark, base), 10)


def hourly_type_counts(spark, base):
    """Curated events per aligned UTC hour and type."""
    return rollups.hourly_type_counts(curated(spark, base))


def daily_type_share(spark, base):
    """Each type's share of its day's curated events."""
    return rollups.daily_type_share(curated(spark, base))


def daily_counts_rollup(spark, base):
    """Curated counts per day and type with day subtotals and a grand total."""
    return rollups.daily_counts_rollup(curated(spark, base))


def user_first_last_seen(spark, base):
    """Each account's first and last curated event time and event count."""
    return rollups.user_first_last_seen(curated(spark, base))


def row_preview(spark, base, n: int = 20):
    """The ``n`` curated rows with the smallest event ids."""
    return profile.row_preview(curated(spark, base), ["event_id"], n)


def aggregate_metrics(spark, base):
    """Technical metrics of the daily aggregate of the curated table."""
    return metrics.aggregate_metrics(rollups.daily_counts(curated(spark, base)))


def reconciliation(spark, base):
    """Whether the daily aggregate adds up to the curated row count."""
    cur = curated(spark, base)
    return metrics.reconciliation(rollups.daily_counts(cur), cur)


def aggregate_contract_report(spark, base):
    """The aggregate contract's rules over the daily counts of the curated table, without raising."""
    return contracts.aggregate_contract_report(rollups.daily_counts(curated(spark, base)))


def volume_forecast(spark, base, horizon_days: int = 7, history_days: int = 28):
    """Next days' counts per type, forecast from the daily history of the up-to-date curated table."""
    cur = upserted_curated(spark, base)
    return forecast.volume_forecast(rollups.daily_counts(cur), horizon_days, history_days)


# -- reports over the raw table ----------------------------------------------------------------


def raw_batch_metrics(spark, base):
    """The six raw metrics of every ingest run."""
    return metrics.raw_batch_metrics(raw(spark, base))


def clean_batch_metrics(spark, base, as_of=DEFAULT_AS_OF):
    """The eight curated metrics of every run's cleaned batch."""
    return metrics.curated_batch_metrics(events.cleaned_batches(raw(spark, base)), as_of)


def uncleaned_batch_metrics(spark, base, as_of=DEFAULT_AS_OF):
    """The curated metrics of every run's typed rows before the key filter and deduplication."""
    return metrics.curated_batch_metrics(events.typed_deliveries(raw(spark, base)), as_of)


def key_contract_report(spark, base):
    """The curated key contract over all typed raw rows, without raising."""
    return contracts.key_contract_report(events.typed_deliveries(raw(spark, base)))


def file_quality_scorecard(spark, base):
    """Raw quality metrics per delivered file."""
    return files.file_quality_scorecard(raw(spark, base))


def invalid_type_breakdown(spark, base):
    """Type texts outside the allowed set with their rows and files."""
    return quality.invalid_type_breakdown(raw(spark, base))


def type_variants(spark, base):
    """Each raw type text with the allowed type it spells after trimming and case folding."""
    return quality.type_variants(raw(spark, base))


def hot_key_share(spark, base):
    """Most frequent value and its share of rows for each raw text column."""
    return quality.hot_key_share(raw(spark, base))


def quarantine_bad_rows(spark, base):
    """Raw rows that curation drops or that would block publishing, with the first reason.

    The rows are written to a quarantine table of their own (under the
    session's checkpoint root) and returned as stored.
    """
    target = scratch_dir(spark, "quarantine")
    quality.quarantine_bad_rows(raw(spark, base)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def quarantine_summary(spark, base):
    """Bad raw rows per file and quarantine reason."""
    return quality.quarantine_summary(raw(spark, base))


def curated_profile(spark, base):
    """Row count, column types and NULL counts of the curated table."""
    return profile.profile_table(curated(spark, base))


def unparseable_values(spark, base):
    """Per file and column, non-NULL values that do not parse to the curated type."""
    return quality.unparseable_values(raw(spark, base))


def conflicting_copies(spark, base):
    """Ids delivered more than once in one file with differing content."""
    return quality.conflicting_copies(raw(spark, base))


def late_arrivals(spark, base):
    """Deliveries by days from event day to ingest day."""
    return quality.late_arrivals(raw(spark, base))


def run_volume_by_file_day(spark, base):
    """Lines and files per ingest run and file arrival day."""
    return files.run_volume_by_file_day(raw(spark, base))


def profile_table(spark, base, name: str = "event_deliveries"):
    """Row count, column types and NULL counts of one table."""
    return profile.profile_table(_table(spark, base, name))


def approx_daily_active_users(spark, base):
    """Distinct accounts per event day from raw deliveries (exact, so within any stated error)."""
    return sketches.approx_daily_active_users(raw(spark, base))


def approx_distinct_ids_per_file(spark, base):
    """Estimated distinct event ids per delivered file (1% standard error)."""
    return sketches.approx_distinct_ids_per_file(raw(spark, base))


def approx_lateness_quantiles(spark, base):
    """Approximate ingest-delay quantiles per event type (rank error 0.01%)."""
    return sketches.approx_lateness_quantiles(raw(spark, base))


def approx_top_users(spark, base):
    """Accounts with at least 1% of the non-NULL account rows."""
    return sketches.heavy_hitters(raw(spark, base), "user_id", 0.01)


# -- landing files, cursors and the metric log -------------------------------------------------


def ingested_files(spark, base):
    """Decoded base names of the files in the raw table."""
    return files.ingested_files(raw(spark, base))


def raw_high_water_mark(spark, base):
    """Per ingest run, the raw cursor value it records."""
    return files.raw_high_water_mark(raw(spark, base))


def new_files(spark, base):
    """Listed entries to ingest next: not in the raw table and named after the raw cursor."""
    cursor = cursors.cursor_value(cursor_log(spark, base), "bronze")
    return files.new_files(listing(spark, base), raw(spark, base), cursor).select("file_name", "file_path")


def pending_files(spark, base):
    """Landed CSV files not yet ingested, taken by the next run or needing a backfill."""
    cursor = cursors.cursor_value(cursor_log(spark, base), "bronze")
    return files.pending_files(listing(spark, base), raw(spark, base), cursor)


def modified_after_ingest(spark, base):
    """Ingested files changed in place after their first ingest."""
    return files.modified_after_ingest(listing(spark, base), raw(spark, base))


def file_delivery_stats(spark, base):
    """Lines, size, landing time and wait per ingested file."""
    return files.file_delivery_stats(listing(spark, base), raw(spark, base))


def duplicate_file_deliveries(spark, base):
    """Pairs of files delivered with the same multiset of lines."""
    return files.duplicate_file_deliveries(raw(spark, base))


def mismatched_headers(spark, base):
    """Landing CSV files whose header would bind columns wrongly."""
    return files.mismatched_headers(listing(spark, base))


def latest_cursor(spark, base):
    """Current cursor of each layer and dataset."""
    return cursors.latest_cursor(cursor_log(spark, base))


def cursor_regressions(spark, base):
    """Cursor updates that moved backwards or repeated."""
    return cursors.cursor_regressions(cursor_log(spark, base))


def cursor_backlog(spark, base):
    """Per layer, the pending input behind its cursor and how long the oldest item has waited."""
    return cursors.cursor_backlog(cursor_log(spark, base), listing(spark, base), raw(spark, base))


def unprocessed_raw_rows(spark, base):
    """Raw rows and runs not yet taken by the current curated cursor."""
    cursor = cursors.cursor_value(cursor_log(spark, base), "silver")
    return cursors.unprocessed_raw_rows(raw(spark, base), cursor)


def advance_cursor(spark, base, run_ts=dt.datetime(2024, 4, 2, 0, 0, 0)):
    """Cursors after raw and curated runs over the current deliveries, upserted per layer and dataset."""
    current = cursors.latest_cursor(cursor_log(spark, base))
    return cursors.upsert_cursors(current, cursors.new_cursor_rows(raw(spark, base), run_ts))


def metric_history(spark, base, layer: str = "silver"):
    """Logged metric rows of one layer, as stored."""
    return metric_log.metric_history(quality_log(spark, base), layer)


def latest_metrics_per_layer(spark, base):
    """Latest logged value of every metric of every layer."""
    return metric_log.latest_metrics_per_layer(quality_log(spark, base))


def metric_wide_by_run(spark, base):
    """Raw-layer metric log pivoted to one row per run."""
    return metric_log.metric_wide_by_run(quality_log(spark, base))


def metric_day_over_day(spark, base):
    """Each metric's value per logging day next to the previous day's."""
    return metric_log.metric_day_over_day(quality_log(spark, base))


def failed_reconciliations(spark, base):
    """Aggregate runs whose logged metrics show gold disagreeing with silver."""
    return metric_log.failed_reconciliations(quality_log(spark, base))


def metric_anomaly_detection(spark, base):
    """Logged metric values outside the range learned from each metric's earlier runs."""
    return metric_log.metric_anomalies(quality_log(spark, base))


def metric_thresholds(spark, base):
    """Each logged metric against its bounds, and whether its run must be stopped."""
    return thresholds.with_bounds(quality_log(spark, base), thresholds.default_bounds(spark))


# -- history and usage ------------------------------------------------------------------------


def curated_history(spark, base):
    """Every version of each curated event with the period in which it was current."""
    versions = events.cleaned_batches(raw(spark, base))
    return history.extend_periods(history.first_periods(curated(spark, base)), versions)


def daily_count_revisions(spark, base):
    """What each ingest run changes in the daily counts per type."""
    return history.daily_count_revisions(curated_history(spark, base))


def user_sessions(spark, base):
    """Visits per account, parted by half an hour without events."""
    return usage.user_sessions(curated(spark, base))


def weekly_retention(spark, base):
    """Accounts first seen in a week that are active again in each later week."""
    return usage.weekly_retention(usage.active_weeks(curated(spark, base)))


def purchase_funnel(spark, base):
    """Per day, accounts whose view led to a click and on to a purchase within a week."""
    return usage.purchase_funnel(curated(spark, base))


# -- jobs over a scratch lake that reads the given tables ---------------------------------------


def _scratch_lake(spark: SparkSession, base: str):
    return Lake(
        root=scratch_dir(spark, "lake"),
        raw_location=table_path(base, "event_deliveries"),
        curated_location=table_path(base, "curated_events"),
    )


def refresh_daily_counts(spark, base, run_ts=None):
    """Recompute the daily counts from the whole curated table and try to publish them.

    Metrics are logged first; if the aggregate breaks its contract (a NULL
    day or type group), publishing fails and the previous aggregate stays.
    Returns the recomputed counts, published or not.
    """
    run = RefreshRun(spark, _scratch_lake(spark, base), run_ts)
    try:
        return run.run()
    except ContractViolation:
        return run.daily


def publish_clean_daily_counts(spark, base, run_ts=None):
    """Publish daily counts that meet the dimension contract, setting aside rows with no day or type."""

    lake = _scratch_lake(spark, base)
    RefreshRun(spark, lake, run_ts, set_aside_incomplete=True).run()
    return lake.read_daily(spark)


def metric_log_rows(spark, base, as_of=DEFAULT_AS_OF, run_ts=None):
    """The 21 metric log rows of one full pass over all layers, appended to a metric log and read back.

    Raw batch: all deliveries; cleaned batch: their latest version per id;
    aggregate: daily counts of the curated table upserted with that batch.
    """
    lake = _scratch_lake(spark, base)
    run_ts = run_ts or utc_now()
    deliveries = raw(spark, base)
    cleaned = events.latest_events(deliveries)
    merged = events.keyed_upsert(curated(spark, base), cleaned)
    rows = (
        metrics.raw_metric_rows(deliveries, run_ts)
        .unionByName(metrics.curated_metric_rows(cleaned, as_of, run_ts))
        .unionByName(metrics.aggregate_metric_rows(merged, run_ts))
    )
    tables.append(rows, lake.metrics)
    return spark.read.parquet(lake.metrics)


# -- streams over the raw table ----------------------------------------------------------------



def stream_daily_counts(spark, base, max_files=None):
    """Daily counts per type maintained while the raw table streams in; equal to the batch counts."""

    lake = Lake(root=scratch_dir(spark, "lake"))
    streams.stream_daily_counts(
        spark, lake, table_path(base, "event_deliveries"), checkpoint=scratch_dir(spark, "daily-stream"), max_files=max_files
    )
    return lake.read_daily(spark)


def stream_raw_batch_metrics(spark, base, max_files=None):
    """The six raw metrics per ingest run, kept current while the raw table streams in."""

    target = scratch_dir(spark, "raw-metrics")
    stream_quality.stream_raw_batch_metrics(
        spark,
        table_path(base, "event_deliveries"),
        state=scratch_dir(spark, "raw-metrics-state"),
        target=target,
        checkpoint=scratch_dir(spark, "raw-metrics-stream"),
        max_files=max_files,
    )
    schema = (
        "ingestion_ts timestamp, n_rows bigint, distinct_event_id bigint, duplicate_event_id bigint, "
        "null_event_id bigint, null_event_ts bigint, distinct_event_type bigint, run_key string"
    )
    # a stream over an empty table writes no micro-batch, hence no metrics table
    return tables.read_or_empty(spark, target, schema).drop("run_key")


def stream_quarantine(spark, base, max_files=None):
    """Bad raw rows routed to a quarantine table while the raw table streams in."""

    target = scratch_dir(spark, "quarantine")
    stream_quality.stream_quarantine(
        spark, table_path(base, "event_deliveries"), target=target, checkpoint=scratch_dir(spark, "quarantine-stream"),
        max_files=max_files,
    )
    return spark.read.parquet(target)
