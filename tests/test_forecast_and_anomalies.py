"""The forecast and the metric anomaly flags, checked against direct computations on made-up histories."""

import datetime as dt
import statistics

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.operators.events import keyed_upsert, latest_events
from tidemark.operators.forecast import volume_forecast
from tidemark.operators.metric_log import metric_anomalies
from tidemark.operators.rollups import daily_counts
from tidemark.plans.jobs import update_daily_counts
from tidemark.plans.lake import Lake

DAILY = "event_date date, event_type string, event_count bigint"
LOG = "run_id string, layer string, dataset string, metric_type string, metric_name string, metric_value bigint, run_ts timestamp"
D0 = dt.date(2024, 1, 1)


def test_forecast_continues_a_straight_line(spark):
    rows = [(D0 + dt.timedelta(days=i), "view", 100 + 5 * i) for i in range(28)]
    rows += [(D0 + dt.timedelta(days=i), "click", 40) for i in range(28)]
    out = volume_forecast(spark.createDataFrame(rows, DAILY), horizon_days=3, history_days=28)
    got = {(r.event_type, r.forecast_date): r.forecast_count for r in out.collect()}
    last = D0 + dt.timedelta(days=27)
    for step in (1, 2, 3):
        day = last + dt.timedelta(days=step)
        assert got[("view", day)] == pytest.approx((100 + 5 * 27 + 5 * step) * 1.0, rel=0.05)
        assert got[("click", day)] == pytest.approx(40.0)
    assert len(got) == 6


def test_forecast_counts_missing_days_as_zero_and_never_negative(spark):
    rows = [(D0 + dt.timedelta(days=i), "error", 50 - 4 * i) for i in range(12)]
    out = volume_forecast(spark.createDataFrame(rows, DAILY), horizon_days=7, history_days=14)
    assert all(r.forecast_count >= 0 and r.lower_count >= 0 and r.upper_count >= r.forecast_count for r in out.collect())


def brute_force_flags(values, min_history, tolerance):
    flags = []
    for i, v in enumerate(values):
        earlier = values[:i]
        if len(earlier) < min_history:
            flags.append(False)
            continue
        mean = statistics.fmean(earlier)
        spread = statistics.stdev(earlier) if len(earlier) > 1 else 0.0
        flags.append(abs(v - mean) > max(tolerance * spread, 0.5))
    return flags


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(min_value=0, max_value=50), min_size=1, max_size=15))
def test_anomaly_flags_match_brute_force(spark, values):
    runs = [(f"r{i:03d}", "silver", "silver_events", "technical", "row_count", v, dt.datetime(2024, 1, 1) + dt.timedelta(days=i))
            for i, v in enumerate(values)]
    runs.append(("r000", "silver", "silver_events", "technical", "row_count", values[0], dt.datetime(2024, 1, 1)))  # logged twice
    out = metric_anomalies(spark.createDataFrame(runs, LOG), min_history=3, tolerance=2.0).orderBy("run_ts").collect()
    assert [r.is_anomaly for r in out] == brute_force_flags(values, 3, 2.0)


RAW = "event_id string, user_id string, event_type string, event_ts string, ingestion_ts timestamp, source_file string"
_delivery = st.tuples(
    st.sampled_from(["1", "2", "3", "4", "x"]),
    st.just("7"),
    st.one_of(st.none(), st.sampled_from(["view", "click"])),
    st.one_of(st.none(), st.sampled_from(["2024-01-01 10:00:00", "2024-01-02 10:00:00", "2024-01-03", "junk"])),
    st.just(dt.datetime(2026, 1, 1)),
    st.sampled_from(["a.csv", "b.csv"]),
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(_delivery, max_size=8), st.lists(_delivery, max_size=8))
def test_incremental_update_equals_full_recount(spark, tmp_path_factory, first, second):
    lake = Lake(root=str(tmp_path_factory.mktemp("lake")))
    initial = latest_events(spark.createDataFrame(first, RAW))
    lake.create_curated(initial)
    lake.create_daily(daily_counts(initial))
    batch = latest_events(spark.createDataFrame(second, RAW))
    got = {tuple(r) for r in update_daily_counts(spark, lake, batch).collect()}
    want = {tuple(r) for r in daily_counts(keyed_upsert(initial, batch)).select("event_date", "event_type", "event_count").collect()}
    assert got == want


def test_forecast_reproduces_a_clear_weekly_pattern(spark):
    rows = [(D0 + dt.timedelta(days=i), "view", 40 if (D0 + dt.timedelta(days=i)).weekday() >= 5 else 100) for i in range(28)]
    out = volume_forecast(spark.createDataFrame(rows, DAILY), horizon_days=7, history_days=28)
    for r in out.collect():
        expected = 40 if r.forecast_date.weekday() >= 5 else 100
        assert r.forecast_count == pytest.approx(expected, rel=0.02)


def test_forecast_holds_up_on_held_out_weeks(spark, data_dir):
    import os

    from pyspark.sql import functions as F

    from tidemark.plans import reports

    base = os.path.join(data_dir, "sf0.1")
    daily = daily_counts(reports.upserted_curated(spark, base)).where("event_date IS NOT NULL AND event_type IS NOT NULL")
    for cut in (dt.date(2024, 3, 17), dt.date(2024, 3, 10)):  # a week held out after each cut, before late data thins the end
        train = daily.where(F.col("event_date") <= F.lit(cut))
        held = daily.where((F.col("event_date") > F.lit(cut)) & (F.col("event_date") <= F.lit(cut + dt.timedelta(days=7))))
        truth = {(r.event_type, r.event_date): r.event_count for r in held.collect()}
        forecast = {(r.event_type, r.forecast_date): r.forecast_count for r in volume_forecast(train, 7, 28).collect()}
        recent = train.where(F.col("event_date") > F.lit(cut - dt.timedelta(days=28)))
        naive = {r.event_type: r.m for r in recent.groupBy("event_type").agg((F.sum("event_count") / 28).alias("m")).collect()}
        total = sum(truth.values())
        ours = sum(abs(forecast.get(k, 0.0) - v) for k, v in truth.items()) / total
        mean = sum(abs(naive.get(k[0], 0.0) - v) for k, v in truth.items()) / total
        assert ours <= 1.2 * mean + 0.005, (cut, ours, mean)
        assert ours < 0.1, (cut, ours)


def test_a_flag_that_never_moved_is_flagged_when_it_flips(spark):
    runs = [(f"r{i}", "gold", "gold_events_daily", "business", "gold_equals_silver", 1, dt.datetime(2024, 1, 1) + dt.timedelta(days=i))
            for i in range(8)]
    runs.append(("r8", "gold", "gold_events_daily", "business", "gold_equals_silver", 0, dt.datetime(2024, 1, 9)))
    out = metric_anomalies(spark.createDataFrame(runs, LOG)).orderBy("run_ts").collect()
    assert [r.is_anomaly for r in out] == [False] * 8 + [True]
