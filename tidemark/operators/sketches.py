"""One-pass estimates with stated error bounds, for reports over the raw table.

All use Spark's mergeable sketches, which are combined before the shuffle: what
moves is one sketch per task and group, whatever the number of distinct values.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.parsing import parse_event_ts

#: Relative standard deviation of the distinct-count sketches: 1%, so a 5% bound is five deviations.
DISTINCT_RSD = 0.01
#: Registers (as a power of 2) of the sketch that also counts small groups well: standard error 0.65%, almost none below 1,000.
REGISTERS_LOG2 = 14
#: Values that a heavy-hitter sketch tracks per wanted one: counts are off by less than a tenth of the threshold.
TRACKED_PER_HITTER = 100
#: ``percentile_approx`` accuracy: rank error at most 1/accuracy of the rows.
QUANTILE_ACCURACY = 10_000
PLAIN_TIMESTAMP = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def approx_daily_active_users(raw: DataFrame) -> DataFrame:
    """Estimated distinct account texts per event day, from rows with plain ``yyyy-MM-dd HH:mm:ss`` times.

    The sketch lists its first values before it starts to estimate, so days with few accounts come out exact.
    """
    rows = raw.where(F.col("event_ts").rlike(PLAIN_TIMESTAMP) & F.col("user_id").isNotNull())
    day = F.try_to_date(F.substring("event_ts", 1, 10), "yyyy-MM-dd")
    return (
        rows.select(day.alias("event_date"), "user_id")
        .where(F.col("event_date").isNotNull())
        .groupBy("event_date")
        # Hashed first, because the sketch passes over empty texts.
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("user_id"), REGISTERS_LOG2)).alias("approx_users"))
    )


def approx_distinct_ids_per_file(raw: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-NULL event id texts per delivered file."""
    return raw.groupBy("source_file").agg(F.approx_count_distinct("event_id", rsd).alias("approx_distinct_ids"))


def approx_lateness_quantiles(raw: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per event type, approximate quantiles of hours from event time to ingest (plain-format times only)."""
    rows = raw.where(F.col("event_ts").rlike(PLAIN_TIMESTAMP) & F.col("event_type").isNotNull())
    event_ts = parse_event_ts("event_ts")
    delay = (F.unix_micros("ingestion_ts") - F.unix_micros(event_ts)) / F.lit(3_600_000_000.0)
    qs = list(quantiles)
    per_type = (
        rows.select("event_type", delay.alias("delay_hours"))
        .where(F.col("delay_hours").isNotNull())
        .groupBy("event_type")
        .agg(F.percentile_approx("delay_hours", qs, accuracy).alias("values"))
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("values").alias("delay_hours"))
    return per_type.select("event_type", F.explode(pairs).alias("p")).select(
        "event_type", F.col("p.q").alias("q"), F.col("p.delay_hours").alias("delay_hours")
    )


def heavy_hitters(raw: DataFrame, column: str = "user_id", support: float = 0.01) -> DataFrame:
    """Values of ``column`` holding at least ``support`` of its non-NULL rows, with their estimated row counts.

    Counts are off by less than a tenth of the threshold. None above it is
    missed; one that lies below it by less than that error may be returned.
    """
    hitters = math.ceil(1 / support)
    top = F.expr(f"approx_top_k(`{column}`, {2 * hitters}, {TRACKED_PER_HITTER * hitters})")
    sketch = raw.where(F.col(column).isNotNull()).agg(top.alias("top"), F.count(F.lit(1)).alias("total"))
    return (
        sketch.select(F.explode("top").alias("hit"), "total")
        .where(F.col("hit.count") >= F.lit(0.9 * support) * F.col("total"))
        .select(F.col("hit.item").alias(column), F.col("hit.count").alias("approx_rows"))
    )
