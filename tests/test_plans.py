"""Plan shape: filters and projections reach the Parquet scan; no Python in the report plans."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from tidemark.operators.events import incremental_slice
from tidemark.plans import jobs, reports
from tidemark.plans.lake import Lake
from tidemark.sources.parts import PartTable
from tidemark.sources.tables import stage


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cursor_filter_and_projection_reach_the_scan(spark, data_dir, workdir):
    raw = spark.read.parquet(os.path.join(data_dir, "sf0.001", "event_deliveries.parquet"))
    sliced = incremental_slice(raw, dt.datetime(2024, 2, 15)).select("event_id", "ingestion_ts")
    text = plan_text(sliced)
    assert "PushedFilters: [IsNotNull(ingestion_ts), GreaterThan(ingestion_ts" in text
    assert "ReadSchema: struct<event_id:string,ingestion_ts:timestamp>" in text


@pytest.mark.parametrize(
    "name",
    ["daily_event_counts", "latest_per_key", "raw_batch_metrics", "clean_batch_metrics", "hot_key_share",
     "quarantine_bad_rows", "duplicate_file_deliveries", "upsert_change_counts", "daily_counts_rollup"],
)
def test_reports_run_without_python(spark, data_dir, name):
    df = getattr(reports, name)(spark, os.path.join(data_dir, "sf0.001"))
    text = plan_text(df)
    assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_latest_version_combines_before_the_shuffle(spark, data_dir):
    text = plan_text(reports.latest_per_key(spark, os.path.join(data_dir, "sf0.001")))
    assert "partial_max" in text


@pytest.mark.parametrize("newest_wins", [False, True])
def test_merge_into_the_curated_table_shuffles_rows_once(spark, workdir, monkeypatch, newest_wins):
    columns = "event_id long, user_id long, event_type string, event_ts timestamp, ingestion_ts timestamp"
    early, late = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    lake = Lake(root=os.path.join(workdir, "lake"), key_range=10)
    lake.create_curated(spark.createDataFrame([(1, 7, "view", early, early), (2, 7, "view", early, early), (15, 7, None, None, early)], columns))
    batch = lake.stored_curated(spark.createDataFrame([(2, 8, "click", late, late), (30, 8, None, late, late)], columns))
    written = []
    write = PartTable.write
    monkeypatch.setattr(PartTable, "write", lambda self, rows, *a, **k: written.append((rows, k)) or write(self, rows, *a, **k))
    jobs.upsert_curated(spark, lake, batch, newest_wins=newest_wins)
    (rows, options), = written
    assert plan_text(rows).count("Exchange ") == 1 and options["rebalance"] is False
    found = {(r.event_id, r.user_id, r.event_type, r.event_ts) for r in lake.read_curated(spark).collect()}
    assert found == {(1, 7, "view", early), (2, 8, "click", late), (15, 7, None, None), (30, 8, None, late)}


def test_a_staged_copy_leaves_no_shuffle_files(spark):
    def shuffle_files():
        manager = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        names = manager.getAllFiles().mkString("\n").split("\n")
        return {name for name in names if "/shuffle_" in name}

    before = shuffle_files()
    staged = stage(spark, spark.range(5000).groupBy((F.col("id") % 1000).alias("k")).count(), "counts")
    left = shuffle_files() - before
    for _ in range(50):  # files go in the background
        left = {name for name in left if os.path.exists(name)}
        if not left:
            break
        time.sleep(0.1)
    assert not left and staged.count() == 1000
