"""Streams over the raw table and the landing folder: equal to the batch jobs, restartable without repeats."""

import datetime as dt
import os
import time

from tidemark.operators.events import keyed_upsert, latest_events
from tidemark.operators.metrics import raw_batch_metrics
from tidemark.operators.quality import quarantine_bad_rows
from tidemark.operators.rollups import daily_counts
from tidemark.plans.lake import Lake
from tidemark.streaming.curate import stream_curate, stream_daily_counts
from tidemark.streaming.quality import stream_quarantine, stream_raw_batch_metrics

RAW = "event_id string, user_id string, event_type string, event_ts string, ingestion_ts timestamp, source_file string"
R = [dt.datetime(2026, 1, d) for d in (1, 2, 3)]
RUNS = [
    [("1", "7", "click", "2024-01-01 10:00:00", R[0], "a.csv"), ("2", "7", "view", "2024-01-01 11:00:00", R[0], "a.csv"),
     ("2", "8", "view", "junk", R[0], "a.csv"), (None, "7", "view", "2024-01-01", R[0], "a.csv")],
    [("1", "7", "view", "2023-12-31 10:00:00", R[1], "b.csv"), ("3", None, None, "2024-01-02", R[1], "b.csv"),
     ("x4", "9", "view", "2024-01-02", R[1], "b.csv")],
    [("2", None, "click", "2024-01-03 00:00:00", R[2], "c.csv"), ("5", "5", "view", "2024-01-03", R[2], "c.csv")],
]


def write_runs(spark, folder, runs):
    """Each run as its own Parquet folder, written in run order (older files first)."""
    for i, rows in enumerate(runs):
        spark.createDataFrame(rows, RAW).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"run{i:03d}"))
        time.sleep(0.05)


def as_set(df):
    return {tuple(r) for r in df.collect()}


def test_stream_curate_equals_batch_and_restarts_cleanly(spark, workdir):
    raw_dir = os.path.join(workdir, "raw")
    write_runs(spark, raw_dir, RUNS[:2])
    lake = Lake(root=os.path.join(workdir, "lake"))
    ckpt = os.path.join(workdir, "ckpt")
    stream_curate(spark, lake, raw_dir, ckpt, max_files=1)
    stream_curate(spark, lake, raw_dir, ckpt, max_files=1)  # restart: nothing new
    write_runs(spark, raw_dir, [[]] * 2 + RUNS[2:])
    stream_curate(spark, lake, raw_dir, ckpt, max_files=1)
    everything = spark.createDataFrame([r for run in RUNS for r in run], RAW)
    assert as_set(lake.read_curated(spark)) == as_set(latest_events(everything))


def test_stream_daily_counts_follow_corrections(spark, workdir):
    raw_dir = os.path.join(workdir, "raw")
    write_runs(spark, raw_dir, RUNS)
    lake = Lake(root=os.path.join(workdir, "lake"))
    stream_daily_counts(spark, lake, raw_dir, os.path.join(workdir, "ckpt"), max_files=1)
    everything = spark.createDataFrame([r for run in RUNS for r in run], RAW)
    assert as_set(lake.read_daily(spark)) == as_set(daily_counts(latest_events(everything)))


def test_stream_quarantine_has_no_duplicates_after_restart(spark, workdir):
    raw_dir = os.path.join(workdir, "raw")
    write_runs(spark, raw_dir, RUNS)
    target, ckpt = os.path.join(workdir, "q"), os.path.join(workdir, "ckpt")
    stream_quarantine(spark, raw_dir, target, ckpt, max_files=1)
    stream_quarantine(spark, raw_dir, target, ckpt, max_files=1)
    everything = spark.createDataFrame([r for run in RUNS for r in run], RAW)
    got = spark.read.parquet(target)
    assert got.count() == quarantine_bad_rows(everything).count() == 4
    assert as_set(got) == as_set(quarantine_bad_rows(everything))


def test_stream_raw_metrics_cover_runs_split_over_batches(spark, workdir):
    raw_dir = os.path.join(workdir, "raw")
    first, second = RUNS[0][:2], RUNS[0][2:]
    write_runs(spark, raw_dir, [first, RUNS[1], second])
    target = os.path.join(workdir, "m")
    stream_raw_batch_metrics(spark, raw_dir, os.path.join(workdir, "state"), target,
                             os.path.join(workdir, "ckpt"), max_files=1)
    everything = spark.createDataFrame([r for run in RUNS[:2] for r in run], RAW)
    assert as_set(spark.read.parquet(target).drop("run_key")) == as_set(raw_batch_metrics(everything))


def test_stream_upsert_agrees_with_batch_upsert_over_a_target(spark, workdir):
    schema = "event_id bigint, user_id bigint, event_type string, event_ts timestamp, ingestion_ts timestamp"
    target = spark.createDataFrame([(1, 1, "view", None, R[0]), (99, 1, "view", None, R[0])], schema)
    lake = Lake(root=os.path.join(workdir, "lake"))
    lake.create_curated(target)
    raw_dir = os.path.join(workdir, "raw")
    write_runs(spark, raw_dir, RUNS)
    stream_curate(spark, lake, raw_dir, os.path.join(workdir, "ckpt"))
    everything = spark.createDataFrame([r for run in RUNS for r in run], RAW)
    assert as_set(lake.read_curated(spark)) == as_set(keyed_upsert(target, latest_events(everything)))
