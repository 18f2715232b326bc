"""The one-pass estimates against exact answers computed directly from the tables."""

import os

import pytest

from tests.compare import duckdb_over
from tidemark.plans import reports

PLAIN = r"'^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$'"


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "sf0.1", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_daily_active_users_within_five_percent(spark, folder):
    exact = dict(duckdb_over(folder).sql(
        f"""SELECT TRY_CAST(substr(event_ts, 1, 10) AS DATE), count(DISTINCT user_id) FROM event_deliveries
            WHERE regexp_matches(event_ts, {PLAIN}) AND user_id IS NOT NULL
              AND TRY_CAST(substr(event_ts, 1, 10) AS DATE) IS NOT NULL GROUP BY 1"""
    ).fetchall())
    got = {r.event_date: r.approx_users for r in reports.approx_daily_active_users(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - n) <= 0.05 * n for d, n in exact.items())


def test_distinct_ids_per_file_within_bound(spark, folder):
    exact = dict(duckdb_over(folder).sql("SELECT source_file, count(DISTINCT event_id) FROM event_deliveries GROUP BY ALL").fetchall())
    got = {r.source_file: r.approx_distinct_ids for r in reports.approx_distinct_ids_per_file(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[f] - n) <= (2 if n < 40 else 0.05 * n) for f, n in exact.items())


def test_lateness_quantiles_within_rank_error(spark, folder):
    con = duckdb_over(folder)
    delays = {}
    for event_type, hours in con.sql(
        f"""SELECT event_type, (epoch_us(ingestion_ts) - epoch_us(CAST(event_ts AS TIMESTAMPTZ))) / 3600000000.0
            FROM event_deliveries WHERE regexp_matches(event_ts, {PLAIN}) AND event_type IS NOT NULL
              AND TRY_CAST(event_ts AS TIMESTAMPTZ) IS NOT NULL"""
    ).fetchall():
        delays.setdefault(event_type, []).append(hours)
    got = reports.approx_lateness_quantiles(spark, folder).collect()
    assert {(r.event_type, r.q) for r in got} == {(t, q) for t in delays for q in (0.5, 0.9, 0.99)}
    for r in got:
        values = delays[r.event_type]
        n = len(values)
        below = sum(v < r.delay_hours - 1e-9 for v in values)
        at_most = sum(v <= r.delay_hours + 1e-9 for v in values)
        target = r.q * n
        assert below - 0.01 * n <= target <= at_most + 0.01 * n, (r, n)


def test_heavy_hitters_within_bounds(spark, folder):
    rows = duckdb_over(folder).sql("SELECT user_id, count(*) FROM event_deliveries WHERE user_id IS NOT NULL GROUP BY ALL").fetchall()
    total = sum(n for _, n in rows)
    exact = dict(rows)
    got = {r.user_id: r.approx_rows for r in reports.approx_top_users(spark, folder).collect()}
    assert {u for u, n in exact.items() if n >= 0.01 * total} <= set(got)
    assert all(exact[u] >= 0.005 * total for u in got)
    assert all(abs(got[u] - exact[u]) <= 0.001 * total for u in got)


def test_metric_log_rows_carry_the_metric_values(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    con = duckdb_over(folder)
    logged = {(r.layer, r.metric_name): (r.metric_value, r.metric_type, r.dataset) for r in reports.metric_log_rows(spark, folder).collect()}
    assert len(logged) == 21
    n_rows, distinct_ids = con.sql(
        "SELECT count(*), count(DISTINCT event_id) + max(CASE WHEN event_id IS NULL THEN 1 ELSE 0 END) FROM event_deliveries"
    ).fetchall()[0]
    assert logged[("bronze", "rows")][0] == n_rows
    assert logged[("bronze", "duplicate_event_id")][0] == n_rows - distinct_ids
    silver = reports.latest_per_key(spark, folder).count()
    assert logged[("silver", "row_count")][0] == logged[("silver", "distinct_event_id")][0] == silver
    assert logged[("gold", "gold_equals_silver")] == (1, "business", "gold_events_daily")
    assert logged[("gold", "gold_rows")][1] == "technical"
    assert len({r.run_id for r in reports.metric_log_rows(spark, folder).collect()}) == 3
