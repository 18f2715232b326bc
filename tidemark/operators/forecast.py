"""Short-horizon volume forecast per event type from the daily counts history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def volume_forecast(
    daily: DataFrame, horizon_days: int = 7, history_days: int = 28, min_day_share: float = 0.1
) -> DataFrame:
    """Forecast the next ``horizon_days`` daily counts of each type from its last ``history_days`` days.

    The history ends on the latest day whose volume (all types) is at least
    ``min_day_share`` of the median day's, so a few events stamped far in the
    future (bad clocks) do not move the window into empty days. Per type,
    days without events inside the window count as 0.

    The base is a least-squares line over the day index when its slope is
    significant (at least two standard errors), else the window mean. A
    weekday factor (the mean ratio of actual counts to the base on that
    weekday, shrunk toward 1 when the weeks disagree) carries the weekly
    pattern. The band is the forecast plus or minus twice the residual
    standard deviation around the base, floored at 0. Everything is grouped
    by type over a calendar grid of ``history_days`` rows per type.
    """
    clean = daily.where(F.col("event_date").isNotNull() & F.col("event_type").isNotNull())
    per_day = clean.groupBy("event_date").agg(F.sum("event_count").alias("total"))
    typical = per_day.agg(F.percentile_approx("total", 0.5).alias("median_total"))
    last_day = (
        per_day.withColumn("_g", F.lit(1))
        .join(typical.withColumn("_g", F.lit(1)), on="_g")
        .where(F.col("total") >= F.lit(min_day_share) * F.col("median_total"))
        .agg(F.max("event_date").alias("last_day"))
    )
    types = clean.select("event_type").distinct()
    grid = (
        types.withColumn("_g", F.lit(1))
        .join(last_day.withColumn("_g", F.lit(1)), on="_g")
        .select(
            "event_type",
            "last_day",
            F.explode(F.sequence(F.date_sub("last_day", history_days - 1), F.col("last_day"))).alias("event_date"),
        )
    )
    history = grid.join(clean, on=["event_type", "event_date"], how="left").select(
        "event_type",
        "last_day",
        F.coalesce(F.col("event_count"), F.lit(0)).cast("double").alias("y"),
        F.datediff("event_date", "last_day").cast("double").alias("x"),
        F.dayofweek("event_date").alias("dow"),
    )
    line = history.groupBy("event_type", "last_day").agg(
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.regr_sxx("y", "x").alias("sxx"),
        F.avg("y").alias("mean_y"),
    )
    residual = (
        history.join(line, on=["event_type", "last_day"])
        .groupBy("event_type")
        .agg(F.coalesce(F.stddev_samp(F.col("y") - (F.col("intercept") + F.col("slope") * F.col("x"))), F.lit(0.0)).alias("line_sigma"))
    )
    fit = line.join(residual, on="event_type").withColumn(
        "trended",
        F.coalesce(
            F.abs(F.col("slope")) >= F.lit(2.0) * F.col("line_sigma") / F.sqrt(F.greatest(F.col("sxx"), F.lit(1e-9))),
            F.lit(False),
        ),
    )

    def base_at(x):
        return F.when(F.col("trended"), F.col("intercept") + F.col("slope") * x).otherwise(F.col("mean_y"))

    based = history.join(fit, on=["event_type", "last_day"]).withColumn("base", base_at(F.col("x")))
    ratio = F.when(F.col("base") > 0, F.col("y") / F.col("base"))
    weekday = based.groupBy("event_type", "dow").agg(
        F.avg(ratio).alias("raw_factor"), F.stddev_samp(ratio).alias("factor_sd"), F.count(ratio).alias("weeks")
    )
    # the share of the weekday deviation that the weeks agree on: noise-to-signal shrinks it toward 1
    noise = F.coalesce(F.col("factor_sd"), F.lit(0.0)) / F.greatest(F.abs(F.col("raw_factor") - 1), F.lit(1e-9))
    agree = F.col("weeks") / (F.col("weeks") + noise * noise)
    weekday = weekday.select("event_type", "dow", (F.lit(1.0) + (F.col("raw_factor") - 1) * agree).alias("dow_factor"))
    spread = based.groupBy("event_type").agg(F.coalesce(F.stddev_samp(F.col("y") - F.col("base")), F.lit(0.0)).alias("sigma"))
    ahead = fit.select(
        "event_type", "trended", "slope", "intercept", "mean_y", "last_day",
        F.explode(F.sequence(F.lit(1), F.lit(horizon_days))).alias("step"),
    ).withColumn("forecast_date", F.date_add("last_day", F.col("step")))
    ahead = ahead.withColumn("dow", F.dayofweek("forecast_date"))
    joined = ahead.join(weekday, on=["event_type", "dow"], how="left").join(spread, on="event_type", how="left")
    point = F.greatest(F.lit(0.0), base_at(F.col("step").cast("double")) * F.coalesce(F.col("dow_factor"), F.lit(1.0)))
    return joined.select(
        "event_type",
        "forecast_date",
        point.alias("forecast_count"),
        F.greatest(F.lit(0.0), point - F.lit(2.0) * F.col("sigma")).alias("lower_count"),
        (point + F.lit(2.0) * F.col("sigma")).alias("upper_count"),
    )
