"""Quality metrics and contracts on small inputs worked out by hand."""

import datetime as dt

import pytest

from tidemark.operators import contracts, metrics
from tidemark.operators.events import typed_deliveries

RAW = "event_id string, user_id string, event_type string, event_ts string, ingestion_ts timestamp, source_file string"
TYPED = "event_id bigint, user_id bigint, event_type string, event_ts timestamp"
T = dt.datetime(2026, 1, 1)
AS_OF = dt.datetime(2025, 1, 1)


def raw_rows(spark, ids=None, types=None):
    n = len(ids or types)
    ids = ids or [str(i) for i in range(n)]
    types = types or ["click"] * n
    return spark.createDataFrame([(i, "1", t, "2024-01-01", T, "f.csv") for i, t in zip(ids, types)], RAW)


def test_raw_metrics_count_null_as_a_value(spark):
    m = metrics.raw_batch_metrics(raw_rows(spark, ids=["1", "1", "1", "2", None, None]), by=()).first()
    assert (m.n_rows, m.distinct_event_id, m.duplicate_event_id, m.null_event_id) == (6, 3, 3, 2)


def test_raw_metrics_types(spark):
    m = metrics.raw_batch_metrics(raw_rows(spark, types=["click", "Click", "purchase", None]), by=()).first()
    assert m.distinct_event_type == 4


def test_curated_metrics(spark):
    rows = [(1, 7, "click", AS_OF), (1, 7, "Click", AS_OF + dt.timedelta(microseconds=1)), (2, None, "purchase", None),
            (None, None, None, None), (None, None, "view", AS_OF)]
    m = metrics.curated_batch_metrics(spark.createDataFrame(rows, TYPED), AS_OF, by=()).first()
    assert m.row_count == 5
    assert m.distinct_event_id == 3
    assert m.null_event_id == 2
    assert m.null_event_ts == 2
    assert m.duplicate_event_id == 1
    assert m.invalid_event_type == 2
    assert m.max_events_per_user == 3
    assert m.future_event_ts == 1


def test_empty_batch_gives_zeros(spark):
    empty = spark.createDataFrame([], TYPED)
    m = metrics.curated_batch_metrics(empty, AS_OF, by=()).first()
    assert all(v == 0 for v in m.asDict().values())
    daily = spark.createDataFrame([], "event_date date, event_type string, event_count bigint")
    r = metrics.reconciliation(daily, empty).first()
    assert (r.silver_rows, r.gold_event_sum, r.gold_silver_diff, r.gold_equals_silver) == (0, 0, 0, 1)


def test_aggregate_metrics_and_reconciliation(spark):
    daily = spark.createDataFrame(
        [(dt.date(2024, 1, 1), "click", 3), (dt.date(2024, 1, 2), "view", 0), (None, None, -1)],
        "event_date date, event_type string, event_count bigint",
    )
    curated = spark.createDataFrame([(i, None, None, None) for i in range(5)], TYPED)
    a = metrics.aggregate_metrics(daily).first()
    assert (a.gold_rows, a.null_event_date, a.null_event_type, a.non_positive_event_count) == (3, 1, 1, 2)
    r = metrics.reconciliation(daily, curated).first()
    assert (r.gold_event_sum, r.gold_silver_diff, r.gold_equals_silver) == (2, 3, 0)
    report = {x.rule: (x.violations, x.passed) for x in contracts.aggregate_contract_report(daily).collect()}
    assert report == {"event_count_positive": (2, False), "dimensions_not_null": (1, False)}
    with pytest.raises(contracts.ContractViolation, match="event_count_positive"):
        contracts.enforce(contracts.aggregate_contract_report(daily), "daily")


def test_key_contract(spark):
    nulls = typed_deliveries(raw_rows(spark, ids=["1", "1", "1", "2", None, None]))
    report = {x.rule: (x.violations, x.passed) for x in contracts.key_contract_report(nulls).collect()}
    assert report == {"event_id_not_null": (2, False), "event_id_unique": (3, False)}
    dupes = typed_deliveries(raw_rows(spark, ids=["1", "01"]))
    with pytest.raises(contracts.ContractViolation, match="event_id_unique"):
        contracts.enforce(contracts.key_contract_report(dupes), "batch")
    contracts.enforce(contracts.key_contract_report(typed_deliveries(raw_rows(spark, ids=["1", "2"]))), "batch")


def test_metric_log_rows(spark):
    rows = metrics.raw_metric_rows(raw_rows(spark, ids=["1", "2"]), T, "run-1")
    got = {r.metric_name: (r.metric_value, r.metric_type, r.layer, r.dataset) for r in rows.collect()}
    assert got["rows"] == (2, "technical", "bronze", "bronze_events")
    assert set(got) == set(metrics.RAW_METRICS)
    curated = spark.createDataFrame([(1, 1, "click", T)], TYPED)
    gold = {r.metric_name: r.metric_type for r in metrics.aggregate_metric_rows(curated, T).collect()}
    assert gold == {**{m: "technical" for m in metrics.AGGREGATE_TECHNICAL_METRICS},
                    **{m: "business" for m in metrics.AGGREGATE_BUSINESS_METRICS}}


def test_key_contract_from_metrics_equals_the_direct_report(spark):
    for ids in (["1", "1", "1", "2", None, None], ["1", "01"], ["1", "2"], []):
        typed = typed_deliveries(raw_rows(spark, ids=ids)) if ids else spark.createDataFrame([], TYPED)
        m = metrics.curated_batch_metrics(typed, AS_OF, by=()).first()
        derived = contracts.key_contract_from_metrics(spark, m.row_count, m.distinct_event_id, m.null_event_id)
        assert sorted(map(tuple, derived.collect())) == sorted(map(tuple, contracts.key_contract_report(typed).collect()))
