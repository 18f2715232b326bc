"""Data-quality metrics of the three layers.

Each metric set is computed in one aggregation pass (plus one pre-grouping
where a metric needs per-key counts) and returned as a DataFrame; nothing is
collected. ``metric_log_rows`` turns one-row metric frames into the long
format of the metric log.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.counting import count_distinct_with_null, count_nulls
from tidemark.operators.rollups import daily_counts

#: Event types the curated layer considers valid (exact, case-sensitive).
ALLOWED_EVENT_TYPES = ("click", "view")

RAW_METRICS = ("rows", "distinct_event_id", "duplicate_event_id", "null_event_id", "null_event_ts", "distinct_event_type")
CURATED_METRICS = (
    "row_count",
    "distinct_event_id",
    "null_event_id",
    "null_event_ts",
    "duplicate_event_id",
    "invalid_event_type",
    "max_events_per_user",
    "future_event_ts",
)
AGGREGATE_TECHNICAL_METRICS = ("gold_rows", "null_event_date", "null_event_type", "non_positive_event_count")
AGGREGATE_BUSINESS_METRICS = ("gold_event_sum", "gold_silver_diff", "gold_equals_silver")


def _join_on(left: DataFrame, right: DataFrame, by: list[str]) -> DataFrame:
    """Join two per-group metric frames on their group columns (a one-row join when ungrouped)."""
    if by:
        return left.join(right, on=by, how="left")
    one = F.lit(1)
    return left.withColumn("_g", one).join(right.withColumn("_g", one), on="_g", how="left").drop("_g")


def raw_batch_metrics(raw: DataFrame, by: Sequence[str] = ("ingestion_ts",)) -> DataFrame:
    """Six raw-layer metrics per group (per ingest run by default; ``by=()`` for one batch).

    Distinct counts treat NULL as one value; ``duplicate_event_id`` is the
    surplus of rows over distinct ids; junk text is not NULL.
    """
    by = list(by)
    out = raw.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        count_distinct_with_null("event_id").alias("distinct_event_id"),
        count_nulls("event_id").alias("null_event_id"),
        count_nulls("event_ts").alias("null_event_ts"),
        count_distinct_with_null("event_type").alias("distinct_event_type"),
    )
    return out.select(
        *by,
        "n_rows",
        "distinct_event_id",
        (F.col("n_rows") - F.col("distinct_event_id")).alias("duplicate_event_id"),
        "null_event_id",
        "null_event_ts",
        "distinct_event_type",
    )


def curated_batch_metrics(
    typed: DataFrame,
    as_of,
    by: Sequence[str] = ("ingestion_ts",),
    allowed_types: Sequence[str] = ALLOWED_EVENT_TYPES,
) -> DataFrame:
    """Eight curated-layer metrics per group of typed rows.

    ``duplicate_event_id`` counts non-NULL ids on more than one row;
    ``invalid_event_type`` counts non-NULL types outside ``allowed_types``;
    ``max_events_per_user`` is the largest group by account (NULL accounts
    one group, 0 when empty); ``future_event_ts`` counts times after ``as_of``.

    One grouping-sets aggregation counts rows per (group, id) and per
    (group, account) in a single scan and shuffle, combined map-side so a hot
    id or account costs one row per partition; a second, small aggregation
    turns those counts into the metrics (the NULL id is one of the id groups,
    so distinct ids count NULL as a value).
    """
    by = list(by)
    bad_type = F.col("event_type").isNotNull() & ~F.col("event_type").isin(*allowed_types)
    future = F.col("event_ts") > F.lit(as_of).cast("timestamp")
    counts = typed.groupingSets([[*by, "event_id"], [*by, "user_id"]], *by, "event_id", "user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("event_ts").isNull()).alias("n_null_ts"),
        F.count_if(bad_type).alias("n_bad_type"),
        F.count_if(future).alias("n_future"),
        F.grouping("user_id").alias("per_id"),
    )
    per_id = F.col("per_id") == 1

    def over_ids(c) -> F.Column:
        return F.coalesce(F.sum(F.when(per_id, c)), F.lit(0)).cast("long")

    out = counts.groupBy(*by).agg(
        over_ids(F.col("n")).alias("row_count"),
        F.count_if(per_id).cast("long").alias("distinct_event_id"),
        over_ids(F.when(F.col("event_id").isNull(), F.col("n"))).alias("null_event_id"),
        over_ids(F.col("n_null_ts")).alias("null_event_ts"),
        F.count_if(per_id & F.col("event_id").isNotNull() & (F.col("n") > 1)).cast("long").alias("duplicate_event_id"),
        over_ids(F.col("n_bad_type")).alias("invalid_event_type"),
        F.coalesce(F.max(F.when(~per_id, F.col("n"))), F.lit(0)).cast("long").alias("max_events_per_user"),
        over_ids(F.col("n_future")).alias("future_event_ts"),
    )
    return out


def aggregate_metrics(daily: DataFrame) -> DataFrame:
    """Four technical metrics of a daily aggregate; groups, not events, are counted."""
    return daily.agg(
        F.count(F.lit(1)).alias("gold_rows"),
        count_nulls("event_date").alias("null_event_date"),
        count_nulls("event_type").alias("null_event_type"),
        F.count_if(F.col("event_count") <= 0).cast("long").alias("non_positive_event_count"),
    )


def reconciliation(daily: DataFrame, curated: DataFrame) -> DataFrame:
    """Whether the aggregate's counts add up to the curated row count (silver minus gold)."""
    gold = daily.agg(F.coalesce(F.sum("event_count"), F.lit(0)).cast("long").alias("gold_event_sum"))
    silver = curated.agg(F.count(F.lit(1)).alias("silver_rows"))
    both = _join_on(silver, gold, [])
    diff = F.col("silver_rows") - F.col("gold_event_sum")
    return both.select(
        "silver_rows",
        "gold_event_sum",
        diff.alias("gold_silver_diff"),
        (diff == 0).cast("long").alias("gold_equals_silver"),
    )


def aggregate_and_reconciliation(curated: DataFrame, daily: DataFrame | None = None) -> DataFrame:
    """All seven aggregate-layer metrics of the daily counts (built from ``curated`` unless given), as one row."""
    daily = daily_counts(curated) if daily is None else daily
    return _join_on(aggregate_metrics(daily), reconciliation(daily, curated), [])


def to_metric_rows(
    metrics: DataFrame,
    layer: str,
    dataset: str,
    run_ts,
    run_id: str | None = None,
    business: Sequence[str] = (),
    renames: dict[str, str] | None = None,
) -> DataFrame:
    """Long-format metric log rows from a one-row metric frame.

    Every column becomes one row, cast to BIGINT (booleans as 0/1), stamped
    with ``run_id`` (one per call unless given), layer, dataset and ``run_ts``.
    Metrics named in ``business`` are typed 'business', the rest 'technical'.
    """
    renames = renames or {}
    run_id = run_id or str(uuid.uuid4())
    values = [F.col(c).cast("long").alias(renames.get(c, c)) for c in metrics.columns]
    wide = metrics.select(*values)
    long = wide.unpivot([], wide.columns, "metric_name", "metric_value")
    kind = F.when(F.col("metric_name").isin(*business), "business").otherwise("technical") if business else F.lit("technical")
    return long.select(
        F.lit(run_id).alias("run_id"),
        F.lit(layer).alias("layer"),
        F.lit(dataset).alias("dataset"),
        kind.alias("metric_type"),
        "metric_name",
        "metric_value",
        F.lit(run_ts).cast("timestamp").alias("run_ts"),
    )


def raw_metric_rows(raw_batch: DataFrame, run_ts, run_id: str | None = None) -> DataFrame:
    """Metric log rows of a raw batch (layer bronze)."""
    metrics = raw_batch_metrics(raw_batch, by=()).withColumnRenamed("n_rows", "rows")
    return to_metric_rows(metrics, "bronze", "bronze_events", run_ts, run_id)


def curated_metric_rows(cleaned: DataFrame, as_of, run_ts, run_id: str | None = None) -> DataFrame:
    """Metric log rows of a cleaned batch (layer silver)."""
    metrics = curated_batch_metrics(cleaned, as_of, by=())
    return to_metric_rows(metrics, "silver", "silver_events", run_ts, run_id)


def aggregate_metric_rows(curated: DataFrame, run_ts, run_id: str | None = None, daily: DataFrame | None = None) -> DataFrame:
    """Metric log rows of the daily aggregate (layer gold), technical and business; ``silver_rows`` is not logged."""
    metrics = aggregate_and_reconciliation(curated, daily).drop("silver_rows")
    return to_metric_rows(metrics, "gold", "gold_events_daily", run_ts, run_id, business=AGGREGATE_BUSINESS_METRICS)
