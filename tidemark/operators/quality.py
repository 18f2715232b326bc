"""Row-level quality reports over raw deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.parsing import parse_event_ts, parse_id, utc_date
from tidemark.operators.events import RAW_COLUMNS, typed_deliveries
from tidemark.operators.metrics import ALLOWED_EVENT_TYPES


def _bad_id(c: str) -> F.Column:
    return F.col(c).isNotNull() & parse_id(c).isNull()


def _bad_ts(c: str) -> F.Column:
    return F.col(c).isNotNull() & parse_event_ts(c).isNull()


def quarantine_reason(raw: DataFrame) -> DataFrame:
    """Raw rows with the first reason that keeps them from curation or publishing (NULL when clean)."""
    reason = (
        F.when(F.col("event_id").isNull(), "null_event_id")
        .when(_bad_id("event_id"), "bad_event_id")
        .when(F.col("event_ts").isNull(), "null_event_ts")
        .when(_bad_ts("event_ts"), "bad_event_ts")
        .when(F.col("event_type").isNull(), "null_event_type")
    )
    return raw.select(*RAW_COLUMNS, reason.alias("reason"))


def quarantine_bad_rows(raw: DataFrame) -> DataFrame:
    """Only the raw rows that have a quarantine reason, with that reason."""
    return quarantine_reason(raw).where(F.col("reason").isNotNull())


def quarantine_summary(raw: DataFrame) -> DataFrame:
    """Bad raw rows per delivered file and quarantine reason, with the distinct raw ids among them."""
    return (
        quarantine_bad_rows(raw)
        .groupBy("source_file", "reason")
        .agg(F.count(F.lit(1)).alias("bad_rows"), F.count_distinct("event_id").alias("distinct_event_ids"))
    )


def unparseable_values(raw: DataFrame) -> DataFrame:
    """Per file and column, the non-NULL values that do not parse to the curated type (copies count)."""
    counts = raw.groupBy("source_file").agg(
        F.count_if(_bad_id("event_id")).cast("long").alias("event_id"),
        F.count_if(_bad_id("user_id")).cast("long").alias("user_id"),
        F.count_if(_bad_ts("event_ts")).cast("long").alias("event_ts"),
    )
    long = counts.unpivot(["source_file"], ["event_id", "user_id", "event_ts"], "column_name", "bad_values")
    return long.where(F.col("bad_values") > 0)


def conflicting_copies(raw: DataFrame) -> DataFrame:
    """Ids delivered more than once in one file with differing (user, type, time) text."""
    triple = F.to_json(F.array(*[F.coalesce(F.concat(F.lit("v"), F.col(c)), F.lit("n")) for c in ("user_id", "event_type", "event_ts")]))
    keyed = raw.select("source_file", parse_id("event_id").alias("event_id"), triple.alias("triple")).where(
        F.col("event_id").isNotNull()
    )
    per_variant = keyed.groupBy("source_file", "event_id", "triple").agg(F.count(F.lit(1)).alias("n"))
    out = per_variant.groupBy("source_file", "event_id").agg(
        F.sum("n").cast("long").alias("copies"), F.count(F.lit(1)).alias("variants")
    )
    return out.where(F.col("variants") >= 2)


def corrections_moving_days(raw: DataFrame) -> DataFrame:
    """Events whose latest delivery falls on another UTC day than their first (NULL a distinct day)."""
    typed = typed_deliveries(raw).where(F.col("event_id").isNotNull())
    order = ["ingestion_ts", "source_file", "event_ts", "user_id", "event_type"]
    row = F.struct(*[F.col(c) for c in order])
    ends = typed.groupBy("event_id").agg(F.min(row).alias("first"), F.max(row).alias("last"))
    out = ends.select(
        "event_id", utc_date("first.event_ts").alias("first_date"), utc_date("last.event_ts").alias("last_date")
    )
    return out.where(~F.col("first_date").eqNullSafe(F.col("last_date")))


def late_arrivals(raw: DataFrame) -> DataFrame:
    """Deliveries by days between the event's UTC day and the ingest's UTC day."""
    ts = parse_event_ts("event_ts")
    lag = F.datediff(utc_date("ingestion_ts"), utc_date(ts)).cast("int")
    return (
        raw.where(ts.isNotNull())
        .groupBy(lag.alias("lag_days"))
        .agg(F.count(F.lit(1)).alias("deliveries"), F.count_distinct("event_id").alias("distinct_event_ids"))
    )


def invalid_type_breakdown(raw: DataFrame, allowed=ALLOWED_EVENT_TYPES) -> DataFrame:
    """Non-NULL type texts outside the allowed set, with rows and distinct files carrying each."""
    return (
        raw.where(F.col("event_type").isNotNull() & ~F.col("event_type").isin(*allowed))
        .groupBy("event_type")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("source_file").alias("files"))
    )


def type_variants(raw: DataFrame, allowed=ALLOWED_EVENT_TYPES) -> DataFrame:
    """Each distinct type text with the allowed type it spells after trimming and lower-casing, if any."""
    counts = raw.where(F.col("event_type").isNotNull()).groupBy("event_type").agg(F.count(F.lit(1)).alias("rows"))
    folded = F.lower(F.regexp_replace(F.col("event_type"), r"^\s+|\s+$", ""))
    canonical = F.when(folded.isin(*allowed), folded)
    return counts.select("event_type", canonical.alias("canonical_type"), "rows")


def hot_key_share(raw: DataFrame, columns=("event_id", "user_id", "event_type", "source_file")) -> DataFrame:
    """Per raw column, its most frequent non-NULL value (ties: smallest text) and that value's share of all rows.

    Values are counted with one group-by over (column, value), combined
    map-side, so a value holding a third of all rows costs no more than any
    other; the per-column pick is a second, tiny aggregation.
    """
    melted = raw.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])).alias("kv")
    ).select("kv.column_name", "kv.value")
    counts = melted.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    # least (-count, value) among non-NULL values = greatest count, then smallest text
    best = F.min(F.when(F.col("value").isNotNull(), F.struct((-F.col("n")).alias("neg_n"), F.col("value").alias("value"))))
    picked = counts.groupBy("column_name").agg(best.alias("best"), F.sum("n").alias("total_rows"))
    return picked.select(
        "column_name",
        F.col("best.value").alias("top_value"),
        (-F.col("best.neg_n")).alias("top_rows"),
        (-F.col("best.neg_n") / F.col("total_rows")).alias("share"),
    )
