"""What the curated table held at any time: versions of events with their periods, and the counts that changed.

A period is a row (``event_id``, ``user_id``, ``event_type``, ``event_ts``,
``valid_from``, ``valid_to``). ``valid_from`` is the ingestion time of the run
that brought the version, NULL for a row that was there before the first run;
``valid_to`` that of the run that replaced it, NULL while it is current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.parsing import utc_date

VALUES = ("user_id", "event_type", "event_ts")
PERIOD_COLUMNS = ("event_id", *VALUES, "valid_from", "valid_to")


def first_periods(curated: DataFrame) -> DataFrame:
    """The periods of a table that no run has touched yet."""
    never = F.lit(None).cast("timestamp")
    return curated.select("event_id", *VALUES, never.alias("valid_from"), never.alias("valid_to"))


def extend_periods(periods: DataFrame, versions: DataFrame) -> DataFrame:
    """``periods`` after further runs, given each run's version of each event it delivered (``events.cleaned_batches``).

    A version equal to the current one in all values opens no new period.
    Runs up to the start of an event's open period are in it already and
    change nothing, so runs may be applied again. An event has one row per run
    at most here, so no account and no busy run gathers in one task.
    """
    closed = periods.where("valid_to IS NOT NULL").select(*PERIOD_COLUMNS)
    rows = periods.where("valid_to IS NULL").select("event_id", *VALUES, "valid_from", F.lit(True).alias("is_open"))
    rows = rows.unionByName(versions.select("event_id", *VALUES, F.col("ingestion_ts").alias("valid_from"), F.lit(False).alias("is_open")))
    event = Window.partitionBy("event_id")
    in_order = event.orderBy(F.col("valid_from").asc_nulls_first(), F.col("is_open").desc())
    opened = F.max(F.when(F.col("is_open"), F.col("valid_from"))).over(event)
    rows = rows.withColumn("opened", opened).where("is_open OR opened IS NULL OR valid_from > opened")
    values = F.struct(*VALUES)
    changed = rows.withColumn("same", values.eqNullSafe(F.lag(values).over(in_order))).where("NOT same")
    following = changed.withColumn("valid_to", F.lead("valid_from").over(in_order))
    return closed.unionByName(following.select(*PERIOD_COLUMNS))


def daily_count_revisions(periods: DataFrame) -> DataFrame:
    """What each run changed in the counts per (UTC day, type): one row per changed group with its old and new count.

    A period adds one event to its group when it starts and takes it out when
    it ends. The sums per run and group are formed before anything is put in
    order, so a group has one row per run however many events it holds.
    """
    group = [utc_date("event_ts").alias("event_date"), F.col("event_type")]
    starts = periods.select(F.col("valid_from").alias("ingestion_ts"), *group, F.lit(1).alias("n"))
    ends = periods.where("valid_to IS NOT NULL").select(F.col("valid_to").alias("ingestion_ts"), *group, F.lit(-1).alias("n"))
    per_run = starts.unionByName(ends).groupBy("ingestion_ts", "event_date", "event_type").agg(F.sum("n").alias("n")).where("n <> 0")
    up_to_run = Window.partitionBy("event_date", "event_type").orderBy(F.col("ingestion_ts").asc_nulls_first())
    counted = per_run.withColumn("new_count", F.sum("n").over(up_to_run.rowsBetween(Window.unboundedPreceding, 0)))
    return counted.where("ingestion_ts IS NOT NULL").select(
        "ingestion_ts", "event_date", "event_type", (F.col("new_count") - F.col("n")).alias("old_count"), "new_count"
    )
