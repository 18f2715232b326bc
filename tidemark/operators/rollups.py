"""Aggregates over curated events: the published daily counts and the reports built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.parsing import utc_date


def daily_counts(curated: DataFrame) -> DataFrame:
    """Events per (UTC day, type); NULL days and types form their own groups; case-sensitive types."""
    return curated.groupBy(utc_date("event_ts").alias("event_date"), F.col("event_type")).agg(
        F.count(F.lit(1)).alias("event_count")
    )


def events_per_day(curated: DataFrame) -> DataFrame:
    """Events per UTC day, all types together (NULL day is a group)."""
    return curated.groupBy(utc_date("event_ts").alias("event_date")).agg(F.count(F.lit(1)).alias("event_count"))


def events_by_type(curated: DataFrame) -> DataFrame:
    """Events per stored type text over the whole period (NULL type is a group)."""
    return curated.groupBy("event_type").agg(F.count(F.lit(1)).alias("event_count"))


def totals_by(daily: DataFrame, dimension: str) -> DataFrame:
    """Roll the published daily counts up to one dimension (``event_date`` or ``event_type``)."""
    return daily.groupBy(dimension).agg(F.sum("event_count").cast("long").alias("event_count"))


def daily_active_users(curated: DataFrame) -> DataFrame:
    """Distinct non-NULL accounts and events per UTC day; rows with no day are left out."""
    return (
        curated.withColumn("event_date", utc_date("event_ts"))
        .where(F.col("event_date").isNotNull())
        .groupBy("event_date")
        .agg(
            F.count_distinct("user_id").alias("active_users"),
            F.count(F.lit(1)).alias("events"),
        )
    )


def events_per_user_day(curated: DataFrame) -> DataFrame:
    """Events and distinct non-NULL types per (account, UTC day); NULL account and day are groups."""
    return curated.groupBy(F.col("user_id"), utc_date("event_ts").alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("event_type").alias("distinct_types"),
    )


def top_users(curated: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` accounts with most events, ties to the smaller id, ranked 1..n.

    The global order is a top-k (``TakeOrderedAndProject``): each partition
    keeps its best ``n`` before the merge, so no task sees all accounts.
    """
    per_user = curated.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("events"))
    best = per_user.orderBy(F.col("events").desc(), F.col("user_id").asc()).limit(n)
    ranking = Window.orderBy(F.col("events").desc(), F.col("user_id").asc())
    return best.select(F.row_number().over(ranking).alias("rank"), "user_id", "events")


def hourly_type_counts(curated: DataFrame) -> DataFrame:
    """Events per aligned UTC hour and type; rows with no time are left out."""
    return (
        curated.where(F.col("event_ts").isNotNull())
        .groupBy(F.date_trunc("hour", "event_ts").alias("window_start"), F.col("event_type"))
        .agg(F.count(F.lit(1)).alias("event_count"))
    )


def daily_type_share(curated: DataFrame) -> DataFrame:
    """Each type's share of its day's events (rows with no time left out); shares of a day sum to 1."""
    counts = daily_counts(curated.where(F.col("event_ts").isNotNull()))
    day = Window.partitionBy("event_date")
    return counts.withColumn("share", F.col("event_count") / F.sum("event_count").over(day))


def daily_counts_rollup(curated: DataFrame) -> DataFrame:
    """Counts per (day, type), subtotals per day and a grand total, with ``level`` telling them apart.

    An empty table has the total row alone, with a count of 0.
    """
    rolled = curated.rollup(utc_date("event_ts").alias("event_date"), F.col("event_type")).agg(
        F.count(F.lit(1)).alias("event_count"), F.grouping_id().alias("_gid")
    )
    level = F.when(F.col("_gid") == 0, "type").when(F.col("_gid") == 1, "day").otherwise("total")
    rows = rolled.where("_gid < 3").select(level.alias("level"), "event_date", "event_type", "event_count")
    # A rollup of no rows has no groups at all, a plain count always has its row.
    total = curated.agg(F.count(F.lit(1)).alias("event_count")).select(
        F.lit("total").alias("level"), F.lit(None).cast("date").alias("event_date"), F.lit(None).cast("string").alias("event_type"), "event_count"
    )
    return rows.unionByName(total)


def user_first_last_seen(curated: DataFrame) -> DataFrame:
    """Per account: first and last event time (NULL times ignored) and event count."""
    return (
        curated.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.min("event_ts").alias("first_seen"),
            F.max("event_ts").alias("last_seen"),
            F.count(F.lit(1)).alias("events"),
        )
    )


def future_events(curated: DataFrame, as_of) -> DataFrame:
    """Events stamped strictly after ``as_of``."""
    return curated.where(F.col("event_ts") > F.lit(as_of).cast("timestamp"))
