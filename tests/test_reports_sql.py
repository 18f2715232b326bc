"""Every report against its independent DuckDB statement, on the smallest scale and on the odd tables."""

import os

import pytest

from tests.compare import difference, duckdb_over
from tidemark.plans import reports
from tidemark.plans.reports_sql import BY_REPORT

REPORTS = sorted(n for n in BY_REPORT if hasattr(reports, n) and not n.startswith("stream_"))
STREAMS = sorted(n for n in BY_REPORT if n.startswith("stream_") and hasattr(reports, n))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.mark.parametrize("name", REPORTS + STREAMS)
def test_report_matches_sql(spark, folder, name):
    con = duckdb_over(folder)
    spark_only, sql_only = difference(getattr(reports, name)(spark, folder), con, BY_REPORT[name])
    assert not spark_only and not sql_only, (list(spark_only.items())[:3], list(sql_only.items())[:3])


@pytest.mark.parametrize(
    "name",
    ["daily_event_counts", "conformed_events", "clean_batch_metrics", "quarantine_bad_rows", "unprocessed_raw_rows",
     "run_volume_by_file_day", "reconciliation", "approx_daily_active_users"],
)
def test_reports_agree_with_ansi_mode_off(spark, data_dir, name):
    folder = os.path.join(data_dir, "odd")
    expected = getattr(reports, name)(spark, folder).collect()
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        got = getattr(reports, name)(spark, folder).collect()
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert sorted(map(repr, got)) == sorted(map(repr, expected))
