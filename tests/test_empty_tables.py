"""Every report over empty tables (the same schemas, no rows): no failures, and the empty-batch rules hold."""

import inspect
import os

import pytest

from tidemark.plans import reports

TABLES = ("event_deliveries", "delivery_files", "curated_events", "ingest_cursors", "quality_log")
SKIP = {"raw", "curated", "listing", "cursor_log", "quality_log", "upserted_curated"}
REPORTS = sorted(
    name
    for name, fn in vars(reports).items()
    if inspect.isfunction(fn) and fn.__module__ == reports.__name__ and not name.startswith("_") and name not in SKIP
)


@pytest.fixture(scope="module")
def empty_folder(spark, data_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in TABLES:
        source = spark.read.parquet(os.path.join(data_dir, "sf0.001", f"{name}.parquet"))
        source.limit(0).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("name", REPORTS)
def test_report_runs_on_empty_tables(spark, empty_folder, name):
    rows = getattr(reports, name)(spark, empty_folder).collect()
    if name == "reconciliation":
        assert [tuple(r) for r in rows] == [(0, 0, 0, 1)]
    elif name == "aggregate_metrics":
        assert [tuple(r) for r in rows] == [(0, 0, 0, 0)]
    elif name in ("key_contract_report", "aggregate_contract_report"):
        assert all(r.violations == 0 and r.passed for r in rows) and len(rows) == 2
    elif name == "metric_log_rows":
        got = {(r.layer, r.metric_name): r.metric_value for r in rows}
        assert len(got) == 21 and got[("gold", "gold_equals_silver")] == 1
        assert all(v == 0 for k, v in got.items() if k != ("gold", "gold_equals_silver"))
    elif name == "unprocessed_raw_rows":
        assert [tuple(r) for r in rows] == [(0, 0, None)]
