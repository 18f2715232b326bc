"""Stopped writes, odd file names, bounds, history and corrections, on small lakes built here."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from tidemark.operators import history
from tidemark.operators.events import STORED_COLUMNS, cleaned_batches, latest_events
from tidemark.operators.rollups import daily_counts
from tidemark.plans.corrections import erase_account, reingest_edited_files, repair_reordered_files
from tidemark.plans.jobs import CurateRun, HistoryRun, IngestRun, upsert_curated
from tidemark.plans.lake import Lake

HEADER = "event_id,user_id,event_type,event_ts"
RAW = "event_id string, user_id string, event_type string, event_ts string, ingestion_ts timestamp, source_file string"
CURATED = "event_id bigint, user_id bigint, event_type string, event_ts timestamp, ingestion_ts timestamp"
R = [dt.datetime(2026, 1, d) for d in range(1, 6)]
LOADED = [(1, 7, "view", dt.datetime(2023, 12, 30), dt.datetime(2023, 12, 31)), (2, 8, "view", dt.datetime(2023, 12, 30), dt.datetime(2023, 12, 31))]
DELIVERED = [
    ("1", "7", "click", "2024-01-01 10:00:00", R[0], "file:/in/a.csv"), ("3", "9", "view", "2024-01-01 11:00:00", R[0], "file:/in/a.csv"),
    ("1", "7", "view", "2024-01-02 10:00:00", R[1], "file:/in/b.csv"), ("3", "9", "view", "2024-01-01 11:00:00", R[1], "file:/in/b.csv"),
    ("x", "9", "view", "2024-01-02", R[1], "file:/in/b.csv"), ("4", "9", None, "2024-01-03", R[2], "file:/in/c.csv"),
]


def write_csv(folder, name, lines, header=HEADER):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as out:
        out.write("\n".join([header, *lines]))


def rows(df):
    return sorted(map(repr, df.collect()))


def kept(lake, spark):
    return {r.event_id: (r.user_id, r.event_type) for r in lake.read_curated(spark).collect()}


def counts_hold(lake, spark):
    return rows(lake.read_daily(spark)) == rows(daily_counts(lake.read_curated(spark)))


@pytest.fixture()
def lake(spark, workdir):
    made = Lake(root=os.path.join(workdir, "lake"))
    made.create_curated(spark.createDataFrame(LOADED, CURATED))
    made.create_daily(daily_counts(made.read_curated(spark)))
    made.create_raw(spark.createDataFrame(DELIVERED, RAW))
    return made


def test_part_of_an_append_is_never_read_and_its_files_are_taken_again(spark, workdir):
    landing, lake = os.path.join(workdir, "in"), Lake(root=os.path.join(workdir, "lake"))
    write_csv(landing, "events_2024-01-01 [1].csv", ["1,7,view,2024-01-01", "1,7,view,2024-01-01"])
    write_csv(landing, "_events_2024-01-02.csv", ["9,7,view,2024-01-02"])  # hidden to Spark
    stopped = IngestRun(spark, lake, landing, R[0])
    stopped.plan()
    stopped.batch = stopped.read().limit(1)
    stopped.write_parts()
    assert lake.read_raw(spark).count() == 0 and not CurateRun(spark, lake, as_of=R[0]).run()
    assert IngestRun(spark, lake, landing, R[1]).run() == 1
    assert IngestRun(spark, lake, landing, R[2]).run() == 0
    assert [(r.event_id, r.ingestion_ts) for r in lake.read_raw(spark).collect()] == [("1", R[1])] * 2


def test_every_stop_of_an_update_ends_in_a_full_recount(spark, lake):
    before = rows(lake.read_curated(spark)), rows(lake.read_daily(spark))
    stopped = CurateRun(spark, lake, as_of=R[4], daily_counts=True)
    stopped.plan()
    stopped.write_curated_parts()
    stopped.write_count_parts()
    assert (rows(lake.read_curated(spark)), rows(lake.read_daily(spark))) == before
    stopped.publish()  # and no cursor: the next run applies the batch again
    assert counts_hold(lake, spark)
    assert CurateRun(spark, lake, as_of=R[4], daily_counts=True).run()
    assert counts_hold(lake, spark) and kept(lake, spark) == {1: (7, "view"), 2: (8, "view"), 3: (9, "view"), 4: (9, None)}
    changed = lake.revisions.read(spark).groupBy("event_date", "event_type").agg(F.sum(F.col("new_count") - F.col("old_count")).alias("n"))
    assert changed.where("event_date = '2023-12-30'").first().n == -1


def test_an_older_version_never_replaces_a_newer_one(spark, lake):
    for run in (2, 0, 1, 0):
        batch = spark.createDataFrame([r for r in DELIVERED if r[4] == R[run]], RAW)
        upsert_curated(spark, lake, latest_events(batch, STORED_COLUMNS), newest_wins=True)
    assert kept(lake, spark) == {1: (7, "view"), 2: (8, "view"), 3: (9, "view"), 4: (9, None)}


def test_history_run_by_run_equals_one_pass(spark, workdir):
    lake = Lake(root=os.path.join(workdir, "lake"))
    lake.create_curated(spark.createDataFrame(LOADED, CURATED))
    landing = os.path.join(workdir, "in")
    for day, lines in enumerate((["1,7,click,2024-01-01", "3,9,view,2024-01-01"], ["1,7,view,2024-01-02", "3,9,view,2024-01-01"], ["1,7,click,2024-01-01"])):
        write_csv(landing, f"events_2024-01-0{day + 1}.csv", lines)
        IngestRun(spark, lake, landing, R[day]).run()
        if day != 1:
            assert HistoryRun(spark, lake, R[day]).run()
    assert not HistoryRun(spark, lake, R[3]).run()
    versions = cleaned_batches(lake.read_raw(spark))
    whole = history.extend_periods(history.first_periods(spark.createDataFrame(LOADED, CURATED)), versions)
    stored = lake.history.read(spark).select(*history.PERIOD_COLUMNS)
    assert rows(stored) == rows(whole) and stored.count() == 6
    assert rows(history.extend_periods(stored, versions)) == rows(whole)


def test_reordered_file_is_put_right_once(spark, workdir):
    lake = Lake(root=os.path.join(workdir, "lake"))
    lake.create_curated(spark.createDataFrame(LOADED, CURATED))
    misread = [("7", "1", "click", "2024-01-01", R[0], "file:/in/a%20b.csv"), ("2", "2", "click", "2024-01-01", R[0], "file:/in/c.csv")]
    lake.create_raw(spark.createDataFrame(misread, RAW))
    lake.create_daily(daily_counts(lake.read_curated(spark)))
    CurateRun(spark, lake, as_of=R[4], daily_counts=True).run()
    assert 7 in kept(lake, spark)
    listing = spark.createDataFrame([("a b.csv", "user_id,event_id,event_type,event_ts"), ("c.csv", HEADER)], "file_name string, header_line string")
    assert repair_reordered_files(spark, lake, listing, R[1]) == 1
    assert kept(lake, spark) == {1: (7, "click"), 2: (2, "click")} and counts_hold(lake, spark)
    assert repair_reordered_files(spark, lake, listing, R[2]) == 0


def test_erased_account_stays_away(spark, lake):
    CurateRun(spark, lake, as_of=R[4], daily_counts=True).run()
    assert erase_account(spark, lake, 9, R[4]) == 2
    assert kept(lake, spark) == {1: (7, "view"), 2: (8, "view")} and counts_hold(lake, spark)
    assert {r.event_id for r in lake.read_raw(spark).collect()} == {"1"}
    assert lake.read_files(spark).count() == 3  # c.csv has no rows left, but is known
    assert erase_account(spark, lake, 9, R[4]) == 0
    assert lake.curated.unused_folders(spark).count() > 0


def test_edited_file_replaces_its_lines(spark, workdir):
    landing, lake = os.path.join(workdir, "in"), Lake(root=os.path.join(workdir, "lake"))
    lake.create_curated(spark.createDataFrame(LOADED, CURATED))
    lake.create_daily(daily_counts(lake.read_curated(spark)))
    write_csv(landing, "a.csv", ["1,7,click,2024-01-01", "3,9,view,2024-01-01", "5,9,view,2024-01-01"])
    IngestRun(spark, lake, landing, R[0]).run()
    write_csv(landing, "b.csv", ["5,9,click,2024-01-05"])
    IngestRun(spark, lake, landing, R[1]).run()
    CurateRun(spark, lake, as_of=R[4], daily_counts=True).run()
    assert reingest_edited_files(spark, lake, landing) == 0
    time.sleep(0.05)
    write_csv(landing, "a.csv", ["5,9,error,2024-01-01", "6,9,view,2024-01-01"])
    assert reingest_edited_files(spark, lake, landing) == 1
    assert kept(lake, spark) == {1: (7, "view"), 2: (8, "view"), 5: (9, "click"), 6: (9, "view")} and counts_hold(lake, spark)
    assert lake.read_raw(spark).count() == 3 and reingest_edited_files(spark, lake, landing) == 0
