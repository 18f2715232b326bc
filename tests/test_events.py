"""Latest-version selection, conforming and the keyed upsert."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.operators.events import conform, keyed_upsert, latest_events, latest_per_key
from tidemark.operators.rollups import daily_counts

RAW = "event_id string, user_id string, event_type string, event_ts string, ingestion_ts timestamp, source_file string"
T1 = dt.datetime(2026, 1, 1, 10)
T2 = dt.datetime(2026, 1, 2, 10)


def test_latest_delivery_wins(spark):
    rows = [
        ("1", "101", "click", "2024-01-01 10:01:00", T1, "f1.csv"),
        ("1", "101", "click", "2024-01-01 10:01:00", T2, "f2.csv"),
    ]
    out = latest_events(spark.createDataFrame(rows, RAW)).collect()
    assert len(out) == 1 and out[0]["ingestion_ts"] == T2


def test_tie_break_within_one_run(spark):
    rows = [
        ("9", "1", "view", "2024-01-01 10:00:00", T1, "a.csv"),
        ("9", "2", "click", "2024-01-01 09:00:00", T1, "b.csv"),  # later file of the same run wins
        ("007", "5", "view", None, T1, "a.csv"),
        ("7", "4", "view", "2024-01-01 00:00:00", T1, "a.csv"),  # '007' and '7' are one key; NULL time is lowest
        (None, "1", "view", "2024-01-01", T1, "a.csv"),
        ("x1", "1", "view", "2024-01-01", T1, "a.csv"),
    ]
    out = {r["event_id"]: r for r in latest_events(spark.createDataFrame(rows, RAW)).collect()}
    assert set(out) == {9, 7}
    assert out[9]["user_id"] == 2
    assert out[7]["user_id"] == 4


def test_conform_keeps_copies_and_drops_bad_keys(spark):
    rows = [("1", "2", "view", "junk", T1, "a.csv")] * 2 + [("1.0", "2", "view", "2024-01-01", T1, "a.csv")]
    out = conform(spark.createDataFrame(rows, RAW))
    assert out.columns == ["event_id", "user_id", "event_type", "event_ts", "ingestion_ts"]
    assert out.count() == 2 and out.where("event_ts IS NULL").count() == 2


def test_counts_are_conserved(spark):
    rows = [
        ("1", None, "click", "2024-01-01 10:01:00", T1, "a.csv"),
        ("2", None, "view", "2024-01-01 10:02:00", T1, "a.csv"),
        ("3", None, "click", "2024-01-01 10:03:00", T1, "a.csv"),
        ("4", None, None, "junk", T1, "a.csv"),
    ]
    curated = latest_events(spark.createDataFrame(rows, RAW))
    daily = daily_counts(curated)
    assert daily.agg({"event_count": "sum"}).first()[0] == 4
    assert daily.where("event_date IS NULL AND event_type IS NULL").first()["event_count"] == 1


def test_upsert_replaces_whole_rows_and_is_idempotent(spark):
    schema = "event_id bigint, user_id bigint, event_type string, event_ts timestamp, ingestion_ts timestamp"
    target = spark.createDataFrame([(1, 10, "click", T1, T1), (2, 20, "view", T1, T1)], schema)
    source = spark.createDataFrame([(2, None, "view", None, T1), (3, 30, "view", T2, T2)], schema)
    once = keyed_upsert(target, source)
    twice = keyed_upsert(once, source)
    expected = {(1, 10, "click", T1, T1), (2, None, "view", None, T1), (3, 30, "view", T2, T2)}
    assert {tuple(r) for r in once.collect()} == expected
    assert {tuple(r) for r in twice.collect()} == expected


_text = st.one_of(st.none(), st.sampled_from(["a", "b", "B", "a "]))
_row = st.tuples(
    st.sampled_from(["1", "01", "2", " 3", None, "x"]),
    st.one_of(st.none(), st.sampled_from(["5", "6"])),
    _text,
    st.one_of(st.none(), st.sampled_from(["2024-01-01 00:00:00", "2024-01-02", "junk"])),
    st.sampled_from([T1, T2]),
    st.sampled_from(["f1.csv", "f2.csv"]),
)


def _brute_force_latest(rows):
    """Sort each key's typed rows by the winning order, NULL lowest, and take the last."""

    def as_id(s):
        s = None if s is None else s.strip()
        return int(s) if s and s.lstrip("+-").isdigit() else None

    def ts(s):
        if s is None or s == "junk":
            return None
        return dt.datetime.fromisoformat(s if " " in s else s + " 00:00:00")

    def key(v):
        return (v is not None, v if v is not None else 0)

    typed = [(as_id(i), as_id(u), t, ts(e), g, f) for i, u, t, e, g, f in rows]
    best = {}
    for r in typed:
        if r[0] is None:
            continue
        rank = (key(r[4]), key(r[5]), key(r[3]), key(r[1]), (r[2] is not None, r[2] or ""))
        if r[0] not in best or rank > best[r[0]][0]:
            best[r[0]] = (rank, r)
    return {(r[0], r[1], r[2], r[3], r[4]) for _, r in best.values()}


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(_row, min_size=0, max_size=12))
def test_latest_matches_brute_force(spark, rows):
    got = {tuple(r) for r in latest_events(spark.createDataFrame(rows, RAW)).collect()}
    assert got == _brute_force_latest(rows)


def test_latest_per_key_generic_keys(spark):
    df = spark.createDataFrame([(1, "a", 3), (1, "a", 5), (1, "b", 4)], "g int, k string, v int")
    out = {tuple(r) for r in latest_per_key(df, keys=("g", "k"), order=("v",), columns=("g", "k", "v")).collect()}
    assert out == {(1, "a", 5), (1, "b", 4)}


def test_totals_roll_up_the_published_counts(spark):
    rows = [("1", None, "click", "2024-01-01 10:00:00", T1, "a.csv"), ("2", None, "view", "2024-01-01 11:00:00", T1, "a.csv"),
            ("3", None, "view", "2024-01-02", T1, "a.csv"), ("4", None, None, None, T1, "a.csv")]
    from tidemark.operators.rollups import events_by_type, events_per_day, totals_by

    curated = latest_events(spark.createDataFrame(rows, RAW))
    daily = daily_counts(curated)
    assert {tuple(r) for r in totals_by(daily, "event_date").collect()} == {tuple(r) for r in events_per_day(curated).collect()}
    assert {tuple(r) for r in totals_by(daily, "event_type").collect()} == {tuple(r) for r in events_by_type(curated).collect()}


def test_row_order_and_partitioning_do_not_matter(spark, data_dir):
    import os

    from pyspark.sql import functions as F

    raw = spark.read.parquet(os.path.join(data_dir, "odd", "event_deliveries.parquet"))
    base = {tuple(r) for r in latest_events(raw).collect()}
    for shuffled in (raw.repartition(17), raw.orderBy(F.rand(7)).coalesce(3), raw.repartition(5, "event_type")):
        assert {tuple(r) for r in latest_events(shuffled).collect()} == base
    counts = {tuple(r) for r in daily_counts(latest_events(raw.repartition(11))).collect()}
    assert counts == {tuple(r) for r in daily_counts(latest_events(raw)).collect()}
