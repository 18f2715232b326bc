"""Table contracts: rules a table must meet before it is written.

Each report is one aggregation pass turned into one row per rule with its
violation count; ``enforce`` raises on the first broken rule, so a job can
log its metrics, then check, then write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.counting import count_distinct_with_null


class ContractViolation(ValueError):
    """A table broke one of its contract rules; nothing was written."""


def _rules(counts: DataFrame) -> DataFrame:
    long = counts.unpivot([], counts.columns, "rule", "violations")
    return long.select("rule", F.col("violations").cast("long").alias("violations"), (F.col("violations") == 0).alias("passed"))


def key_contract_report(rows: DataFrame, key: str = "event_id") -> DataFrame:
    """Rules ``<key>_not_null`` and ``<key>_unique`` (rows minus distinct keys, NULL one value)."""
    counts = rows.agg(
        F.count_if(F.col(key).isNull()).cast("long").alias(f"{key}_not_null"),
        (F.count(F.lit(1)) - count_distinct_with_null(key)).alias(f"{key}_unique"),
    )
    return _rules(counts)


def key_contract_from_metrics(spark, row_count: int, distinct_event_id: int, null_event_id: int, key: str = "event_id") -> DataFrame:
    """The key contract report from a batch's already-computed curated metrics (no second pass).

    NULL keys are ``null_event_id``; repeated keys are the rows beyond the
    distinct keys (NULL counted as one value), ``row_count - distinct_event_id``.
    """
    counts = spark.createDataFrame(
        [(int(null_event_id), int(row_count) - int(distinct_event_id))], f"{key}_not_null long, {key}_unique long"
    )
    return _rules(counts)


def aggregate_contract_report(daily: DataFrame) -> DataFrame:
    """Rules ``event_count_positive`` (a NULL count passes) and ``dimensions_not_null``."""
    counts = daily.agg(
        F.count_if(F.col("event_count") <= 0).cast("long").alias("event_count_positive"),
        F.count_if(F.col("event_date").isNull() | F.col("event_type").isNull()).cast("long").alias("dimensions_not_null"),
    )
    return _rules(counts)


def enforce(report: DataFrame, table: str) -> None:
    """Raise ``ContractViolation`` for the first failing rule of a (small, per-rule) report."""
    for row in report.collect():
        if not row["passed"]:
            raise ContractViolation(f"{table}: rule {row['rule']} broken by {row['violations']} rows")
