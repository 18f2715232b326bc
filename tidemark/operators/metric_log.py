"""Reports over the append-only metric log (one row per metric per job run)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.metrics import RAW_METRICS


def metric_history(log: DataFrame, layer: str) -> DataFrame:
    """The logged rows of one layer, as stored (runs logged twice appear twice)."""
    return log.where(F.col("layer") == F.lit(layer))


def latest_metrics_per_layer(log: DataFrame) -> DataFrame:
    """The most recent value of each (layer, metric): greatest ``run_ts``, then greater ``run_id``."""
    best = F.max(F.struct("run_ts", "run_id", "metric_value")).alias("_m")
    return log.groupBy("layer", "metric_name").agg(best).select(
        "layer",
        "metric_name",
        F.col("_m.metric_value").alias("metric_value"),
        F.col("_m.run_id").alias("run_id"),
        F.col("_m.run_ts").alias("run_ts"),
    )


def metric_wide_by_run(log: DataFrame, layer: str = "bronze", metrics=RAW_METRICS) -> DataFrame:
    """One row per run of ``layer`` with one column per metric (NULL when the run did not log it).

    The pivot values are given, so Spark needs no extra pass to discover them.
    """
    rows = log.where(F.col("layer") == F.lit(layer))
    run_ts = rows.groupBy("run_id").agg(F.max("run_ts").alias("run_ts"))
    wide = rows.groupBy("run_id").pivot("metric_name", list(metrics)).agg(F.first("metric_value"))
    out = run_ts.join(wide, on="run_id")
    return out.select("run_id", "run_ts", *[F.col(m).alias("n_rows" if m == "rows" else m) for m in metrics])


def metric_day_over_day(log: DataFrame) -> DataFrame:
    """Each metric's last value per UTC logging day next to its value on the previous logging day."""
    daily = log.groupBy("layer", "metric_name", F.to_date("run_ts").alias("log_date")).agg(
        F.max(F.struct("run_ts", "run_id", "metric_value")).alias("_m")
    )
    w = Window.partitionBy("layer", "metric_name").orderBy("log_date")
    value = F.col("_m.metric_value")
    with_prev = daily.select("layer", "metric_name", "log_date", value.alias("metric_value")).withColumn(
        "previous_value", F.lag("metric_value").over(w)
    )
    return with_prev.withColumn("change", F.col("metric_value") - F.col("previous_value"))


def failed_reconciliations(log: DataFrame) -> DataFrame:
    """Aggregate runs whose logged business metrics show gold disagreeing with silver."""
    gold = log.where(F.col("layer") == "gold")
    per_run = gold.groupBy("run_id").agg(
        F.max("run_ts").alias("run_ts"),
        F.max(F.when(F.col("metric_name") == "gold_silver_diff", F.col("metric_value"))).alias("gold_silver_diff"),
        F.max(F.when(F.col("metric_name") == "gold_event_sum", F.col("metric_value"))).alias("gold_event_sum"),
        F.max(
            (F.col("metric_name") == "gold_equals_silver") & (F.col("metric_value") == 0)
            | (F.col("metric_name") == "gold_silver_diff") & (F.col("metric_value") != 0)
        ).alias("_failed"),
    )
    return per_run.where(F.col("_failed")).select("run_id", "run_ts", "gold_silver_diff", "gold_event_sum")


def metric_anomalies(log: DataFrame, min_history: int = 5, tolerance: float = 3.0) -> DataFrame:
    """Flag logged values outside the range learned from the same metric's earlier runs.

    Per (layer, metric), runs are ordered by time (one value per run; a run
    logged twice counts once). The expected value is the mean of all earlier
    values and the range is ``tolerance`` standard deviations around it, but
    at least half a unit, so a metric that never moved (a 0/1 flag, a diff
    that was always 0) flags any change; with fewer than ``min_history``
    earlier values nothing is flagged.
    Only earlier values are used, so each flag is what a monitor would have
    raised when the value was logged.
    """
    runs = log.groupBy("layer", "dataset", "metric_name", "run_id").agg(
        F.max("run_ts").alias("run_ts"), F.max("metric_value").alias("metric_value")
    )
    earlier = Window.partitionBy("layer", "metric_name").orderBy("run_ts", "run_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    stats = (
        runs.withColumn("history", F.count("metric_value").over(earlier))
        .withColumn("expected_value", F.avg("metric_value").over(earlier))
        .withColumn("spread", F.coalesce(F.stddev_samp("metric_value").over(earlier), F.lit(0.0)))
    )
    half_width = F.greatest(F.lit(tolerance) * F.col("spread"), F.lit(0.5))
    lower = F.col("expected_value") - half_width
    upper = F.col("expected_value") + half_width
    flagged = (F.col("history") >= min_history) & ((F.col("metric_value") < lower) | (F.col("metric_value") > upper))
    return stats.select(
        "layer",
        "dataset",
        "metric_name",
        "run_id",
        "run_ts",
        "metric_value",
        "expected_value",
        lower.alias("lower_bound"),
        upper.alias("upper_bound"),
        F.coalesce(flagged, F.lit(False)).alias("is_anomaly"),
    )
