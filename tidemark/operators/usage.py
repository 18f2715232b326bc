"""How accounts use the product: visits, weekly retention and the way from a view to a purchase.

All of these read curated events with a known account and time. A busy account
may hold a large share of all events, so its events are combined per time slot
before anything is put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def _known(curated: DataFrame) -> DataFrame:
    return curated.where("user_id IS NOT NULL AND event_ts IS NOT NULL")


def user_sessions(curated: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Visits per account: an event at most ``gap_seconds`` after the one before belongs to the same visit.

    Events are first combined per slot of ``gap_seconds``: those within a slot
    always belong together. Slots are then stitched where the first event of
    one follows the last event of the slot before closely enough. That leaves
    one row per account and slot to sort, however many events they hold.
    """
    gap = gap_seconds * MICROS_PER_SECOND
    at = F.unix_micros("event_ts")
    slots = _known(curated).groupBy("user_id", F.floor(at / F.lit(gap)).alias("slot")).agg(
        F.min("event_ts").alias("first"), F.max("event_ts").alias("last"), F.count(F.lit(1)).alias("n")
    )
    in_order = Window.partitionBy("user_id").orderBy("first")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    marked = slots.withColumn("starts", F.when(pause <= gap, 0).otherwise(1))
    visits = marked.withColumn("visit", F.sum("starts").over(in_order))
    return visits.groupBy("user_id", "visit").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("n").cast("long").alias("events")
    ).drop("visit")


def active_weeks(curated: DataFrame) -> DataFrame:
    """Per account, the set of weeks (their Mondays, UTC) with an event; sets of different tables merge by union."""
    week = F.to_date(F.date_trunc("week", "event_ts"))
    return _known(curated).groupBy("user_id").agg(F.collect_set(week).alias("weeks"))


def weekly_retention(weeks: DataFrame) -> DataFrame:
    """For each week in which accounts were first seen, how many of them are active in each later week (``active_weeks``)."""
    pairs = weeks.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("active_week"))
    active = pairs.groupBy("cohort_week", "active_week").agg(F.count(F.lit(1)).alias("active_accounts"))
    # every account is active in its first week
    sizes = active.where("cohort_week = active_week").select("cohort_week", F.col("active_accounts").alias("cohort_size"))
    return active.join(sizes, "cohort_week").select(
        "cohort_week", "active_week", "cohort_size", "active_accounts",
        (F.col("active_accounts") / F.col("cohort_size")).alias("retention"),
    )


def purchase_funnel(curated: DataFrame, days: int = 7) -> DataFrame:
    """Per UTC day: accounts with a view, those whose view led to a click, and those it led on to a purchase.

    Each step comes strictly later than the one before and at most ``days``
    after the view. An account's events are dealt by slices of ``days``, with
    clicks and purchases also given to the slice before, so that a busy account
    is split over its slices.
    """
    span = days * 86400 * MICROS_PER_SECOND
    steps = _known(curated).where(F.col("event_type").isin("view", "click", "purchase"))
    steps = steps.select("user_id", "event_type", F.unix_micros("event_ts").alias("at")).distinct()
    own = F.floor(F.col("at") / F.lit(span))
    slices = F.when(F.col("event_type") == "view", F.array(own)).otherwise(F.array(own, own - 1))
    steps = steps.withColumn("slice", F.explode(slices))
    later = Window.partitionBy("user_id", "slice").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, -1)
    steps = steps.withColumn("bought", F.min(F.when(F.col("event_type") == "purchase", F.col("at"))).over(later))
    is_click = F.col("event_type") == "click"
    views = (
        steps.withColumn("clicked", F.min(F.when(is_click, F.col("at"))).over(later))
        .withColumn("bought", F.min(F.when(is_click, F.col("bought"))).over(later))
        .where("event_type = 'view'")
    )
    per_account = views.groupBy(F.to_date(F.timestamp_micros("at")).alias("view_date"), "user_id").agg(
        F.max(F.coalesce(F.col("clicked") <= F.col("at") + span, F.lit(False))).alias("clicked"),
        F.max(F.coalesce(F.col("bought") <= F.col("at") + span, F.lit(False))).alias("bought"),
    )
    return per_account.groupBy("view_date").agg(
        F.count(F.lit(1)).alias("viewers"), F.count_if("clicked").alias("clickers"), F.count_if("bought").alias("buyers")
    )
