"""The ingest, curate and publish jobs on small landing folders written by the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tidemark.operators.contracts import ContractViolation
from tidemark.plans.jobs import CurateRun, HeaderMismatch, IngestRun, RefreshRun, run_pipeline, update_daily_counts
from tidemark.plans.lake import Lake
from tidemark.operators.events import latest_events
from tidemark.operators.rollups import daily_counts

HEADER = "event_id,user_id,event_type,event_ts"
DAY1 = ["1,101,click,2024-01-01 10:01:00", "2,102,view,2024-01-01 10:02:00", "3,101,click,2024-01-01 10:03:00"]
DAY2 = ["4,103,click,2024-01-02 10:01:00", "5,103,view,2024-01-02 10:02:00", "6,103,click,2024-01-02 10:03:00"]
R1 = dt.datetime(2026, 1, 1)
AS_OF = dt.datetime(2025, 1, 1)


def write_csv(folder, name, lines, header=HEADER):
    with open(os.path.join(folder, name), "w") as out:
        out.write("\n".join([header, *lines]))


@pytest.fixture()
def landed(workdir):
    landing = os.path.join(workdir, "landing")
    os.makedirs(landing)
    write_csv(landing, "events_2024-01-01.csv", DAY1)
    write_csv(landing, "events_2024-01-02.csv", DAY2)
    return landing, Lake(root=os.path.join(workdir, "lake"))


def gold(spark, lake):
    return {(str(r.event_date), r.event_type): r.event_count for r in lake.read_daily(spark).collect()}


def cursor(spark, lake, layer):
    rows = lake.read_cursors(spark).where(F.col("layer") == layer).orderBy(F.col("run_ts").desc()).limit(1).collect()
    return rows[0].last_processed if rows else None


def run_all(spark, lake, landing, ts):
    IngestRun(spark, lake, landing, ts).run()
    CurateRun(spark, lake, as_of=AS_OF, run_ts=ts).run()
    RefreshRun(spark, lake, ts).run()


def test_first_run_end_to_end(spark, landed):
    landing, lake = landed
    run_all(spark, lake, landing, R1)
    assert gold(spark, lake) == {("2024-01-01", "click"): 2, ("2024-01-01", "view"): 1,
                                 ("2024-01-02", "click"): 2, ("2024-01-02", "view"): 1}
    assert cursor(spark, lake, "bronze") == "events_2024-01-02.csv"
    assert cursor(spark, lake, "silver") == "2026-01-01 00:00:00"
    logged = {(r.layer, r.metric_name): r.metric_value for r in lake.read_metrics(spark).collect()}
    assert len(logged) == 21
    assert logged[("bronze", "rows")] == 6 and logged[("silver", "max_events_per_user")] == 3
    assert logged[("gold", "gold_rows")] == 4 and logged[("gold", "gold_equals_silver")] == 1


def test_rerun_changes_nothing(spark, landed):
    landing, lake = landed
    run_all(spark, lake, landing, R1)
    before = (lake.read_raw(spark).count(), sorted(map(tuple, lake.read_curated(spark).collect())), gold(spark, lake))
    run_all(spark, lake, landing, R1 + dt.timedelta(days=1))
    after = (lake.read_raw(spark).count(), sorted(map(tuple, lake.read_curated(spark).collect())), gold(spark, lake))
    assert before == after
    # only the aggregate job logs again on a run with nothing new
    assert lake.read_metrics(spark).count() == 21 + 7


def test_correction_moves_event_to_another_day(spark, landed):
    landing, lake = landed
    run_all(spark, lake, landing, R1)
    write_csv(landing, "events_2024-01-03.csv", ["1,101,view,2024-01-02 09:00:00", "2,102,view,2024-01-02 11:00:00"])
    run_all(spark, lake, landing, R1 + dt.timedelta(days=1))
    assert lake.read_raw(spark).count() == 8 and lake.read_curated(spark).count() == 6
    g = gold(spark, lake)
    assert g[("2024-01-01", "click")] == 1 and g[("2024-01-02", "view")] == 3
    assert ("2024-01-01", "view") not in g


def test_late_named_file_is_skipped_then_backfilled(spark, landed):
    landing, lake = landed
    IngestRun(spark, lake, landing, R1).run()
    write_csv(landing, "events_2023-12-31.csv", ["7,104,view,2023-12-31 10:00:00"])
    assert IngestRun(spark, lake, landing, R1 + dt.timedelta(days=1)).run() == 0
    assert IngestRun(spark, lake, landing, R1 + dt.timedelta(days=2), backfill=True).run() == 1
    assert IngestRun(spark, lake, landing, R1 + dt.timedelta(days=3), backfill=True).run() == 0
    assert lake.read_raw(spark).count() == 7
    assert cursor(spark, lake, "bronze") == "events_2024-01-02.csv"


def test_reordered_header_fails_before_writing(spark, landed):
    landing, lake = landed
    IngestRun(spark, lake, landing, R1).run()
    write_csv(landing, "events_2024-01-03.csv", ["201,8,view,2024-01-03 10:00:00"], header="user_id,event_id,event_type,event_ts")
    with pytest.raises(HeaderMismatch):
        IngestRun(spark, lake, landing, R1 + dt.timedelta(days=1)).run()
    assert lake.read_raw(spark).count() == 6


def test_space_in_name_is_ingested_once(spark, landed):
    landing, lake = landed
    write_csv(landing, "events_2024-01-02 (1).csv", DAY2)
    assert IngestRun(spark, lake, landing, R1).run() == 3
    assert IngestRun(spark, lake, landing, R1 + dt.timedelta(days=1)).run() == 0
    names = {r.source_file.rsplit("/", 1)[-1] for r in lake.read_raw(spark).select("source_file").distinct().collect()}
    assert "events_2024-01-02%20(1).csv" in names


def test_stop_between_write_and_cursor_is_replayed_without_duplicates(spark, landed):
    landing, lake = landed
    stopped = IngestRun(spark, lake, landing, R1)
    stopped.plan()
    stopped.read()
    stopped.write()
    IngestRun(spark, lake, landing, R1 + dt.timedelta(hours=1)).run()
    assert lake.read_raw(spark).count() == 6
    curate = CurateRun(spark, lake, as_of=AS_OF)
    assert curate.plan()
    curate.write()
    CurateRun(spark, lake, as_of=AS_OF).run()
    assert lake.read_curated(spark).count() == 6
    assert lake.read_curated(spark).groupBy("event_id").count().where("count > 1").count() == 0


@pytest.mark.parametrize("earlier_run", [False, True])
def test_next_ingest_moves_the_cursor_of_a_stopped_run(spark, landed, earlier_run):
    landing, lake = landed
    if earlier_run:
        IngestRun(spark, lake, landing, R1).run()
        write_csv(landing, "events_2024-01-05.csv", ["7,104,view,2024-01-05 10:00:00"])
    stopped = IngestRun(spark, lake, landing, R1 + dt.timedelta(hours=1))
    stopped.plan()
    stopped.read()
    stopped.write()  # and no cursor
    write_csv(landing, "events_2023-12-31.csv", ["8,104,view,2023-12-31 10:00:00"])
    rows = lake.read_raw(spark).count()
    assert IngestRun(spark, lake, landing, R1 + dt.timedelta(days=1)).run() == 0
    assert cursor(spark, lake, "bronze") == ("events_2024-01-05.csv" if earlier_run else "events_2024-01-02.csv")
    assert lake.read_raw(spark).count() == rows
    assert IngestRun(spark, lake, landing, R1 + dt.timedelta(days=2), backfill=True).run() == 1
    logged = lake.read_cursors(spark).count()
    assert IngestRun(spark, lake, landing, R1 + dt.timedelta(days=3)).run() == 0
    assert lake.read_cursors(spark).count() == logged


def test_junk_ids_advance_the_cursor_without_writes(spark, landed):
    landing, lake = landed
    run_all(spark, lake, landing, R1)
    write_csv(landing, "events_2024-01-03.csv", ["x1,101,view,2024-01-03 10:00:00", ",101,view,2024-01-03 10:00:00"])
    R2 = R1 + dt.timedelta(days=1)
    IngestRun(spark, lake, landing, R2).run()
    CurateRun(spark, lake, as_of=AS_OF, run_ts=R2).run()
    assert lake.read_curated(spark).count() == 6
    assert cursor(spark, lake, "silver") == "2026-01-02 00:00:00"


def test_publish_keeps_previous_aggregate_when_contract_fails(spark, landed):
    landing, lake = landed
    run_all(spark, lake, landing, R1)
    write_csv(landing, "events_2024-01-03.csv", ["8,101,view,junk"])
    R2 = R1 + dt.timedelta(days=1)
    IngestRun(spark, lake, landing, R2).run()
    CurateRun(spark, lake, as_of=AS_OF, run_ts=R2).run()
    with pytest.raises(ContractViolation, match="dimensions_not_null"):
        RefreshRun(spark, lake, R2).run()
    assert sum(gold(spark, lake).values()) == 6
    published = run_pipeline(spark, lake, landing, R2 + dt.timedelta(days=1), as_of=AS_OF)
    assert published.agg(F.sum("event_count")).first()[0] == 6
    assert spark.read.parquet(lake.set_aside).first()["reason"] == "null_event_ts"


def test_incremental_daily_update_equals_full_recount(spark, landed):
    landing, lake = landed
    run_all(spark, lake, landing, R1)
    batch_rows = [("1", "101", "view", "2024-01-02 09:00:00", R1, "b.csv"), ("2", "102", "click", "junk", R1, "b.csv"),
                  ("3", "101", "click", "2024-01-05 10:00:00", R1, "b.csv"), ("9", None, None, "2024-01-09", R1, "b.csv")]
    schema = "event_id string, user_id string, event_type string, event_ts string, ingestion_ts timestamp, source_file string"
    batch = latest_events(spark.createDataFrame(batch_rows, schema))
    updated = {(r.event_date, r.event_type, r.event_count) for r in update_daily_counts(spark, lake, batch).collect()}
    full = {(r.event_date, r.event_type, r.event_count) for r in daily_counts(lake.read_curated(spark)).collect()}
    assert updated == full
    assert (dt.date(2024, 1, 1), "view", 1) not in updated


def test_refresh_replaces_every_day_even_in_dynamic_overwrite_mode(spark, landed):
    landing, lake = landed
    run_all(spark, lake, landing, R1)
    moved = ["1,101,click,2024-01-02 09:00:00", "2,102,view,2024-01-02 09:01:00", "3,101,click,2024-01-02 09:02:00"]
    write_csv(landing, "events_2024-01-03.csv", moved)  # every event of 2024-01-01 moves to 2024-01-02
    R2 = R1 + dt.timedelta(days=1)
    IngestRun(spark, lake, landing, R2).run()
    CurateRun(spark, lake, as_of=AS_OF, run_ts=R2).run()
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        RefreshRun(spark, lake, R2).run()
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert not [key for key in gold(spark, lake) if key[0] == "2024-01-01"]
    assert sum(gold(spark, lake).values()) == 6


def test_unreadable_curated_cursor_replays_everything(spark, landed):
    landing, lake = landed
    IngestRun(spark, lake, landing, R1).run()
    from tidemark.plans.jobs import _append_cursor

    _append_cursor(spark, lake, "silver", "events_2024-01-02.csv", R1)  # made up: a file name stored as the curated cursor
    assert CurateRun(spark, lake, as_of=AS_OF).run()
    assert lake.read_curated(spark).count() == 6


def test_cursor_text_is_the_same_from_python_and_spark(spark):
    from tidemark.operators.cursors import timestamp_text
    from tidemark.plans.jobs import timestamp_text_of

    times = [dt.datetime(2024, 1, 2, 2, 20, 23, 451550), dt.datetime(2024, 1, 2, 0, 0), dt.datetime(2024, 1, 2, 0, 0, 0, 7)]
    df = spark.createDataFrame([(t,) for t in times], "t timestamp")
    assert [r[0] for r in df.select(timestamp_text("t")).collect()] == [timestamp_text_of(t) for t in times]
    assert timestamp_text_of(times[2]) == "2024-01-02 00:00:00.000007"


def test_replay_applies_runs_in_order_and_moves_the_cursor(spark, landed):
    from tidemark.plans.jobs import replay_runs

    landing, lake = landed
    IngestRun(spark, lake, landing, R1).run()
    write_csv(landing, "events_2024-01-03.csv", ["1,101,view,2024-01-02 09:00:00"])
    IngestRun(spark, lake, landing, R1 + dt.timedelta(hours=5, microseconds=3)).run()
    replay_runs(spark, lake, as_of=AS_OF)
    assert lake.read_curated(spark).where("event_id = 1").first()["event_type"] == "view"
    assert cursor(spark, lake, "silver") == "2026-01-01 05:00:00.000003"
    assert lake.read_cursors(spark).where("layer = 'silver'").count() == 2


def test_replayed_runs_are_visible_one_by_one_without_writing_the_table_again(spark, landed, monkeypatch):
    from tidemark.plans import jobs

    landing, lake = landed
    IngestRun(spark, lake, landing, R1).run()
    for day in (3, 4):
        write_csv(landing, f"events_2024-01-0{day}.csv", [f"1,101,view{day},2024-01-02 09:00:00", "x,1,view,2024-01-02 09:00:00"])
        IngestRun(spark, lake, landing, R1 + dt.timedelta(hours=day)).run()
    seen, written = [], []
    advance, write = jobs._append_cursor, jobs.merged_parts
    monkeypatch.setattr(jobs, "merged_parts", lambda *a, **k: written.append(1) or write(*a, **k))

    def advanced(*args):
        advance(*args)
        seen.append(lake.read_curated(spark).where("event_id = 1").first()["event_type"])

    monkeypatch.setattr(jobs, "_append_cursor", advanced)
    jobs.replay_runs(spark, lake, as_of=AS_OF)
    assert seen[1:] == ["view3", "view4"] and not written
    assert lake.curated.current_parts(spark).where("generation LIKE '%+%'").isEmpty()
    assert lake.read_curated(spark).where("event_id = 1").count() == 1
