"""Landing-file bookkeeping on small made-up deliveries."""

import datetime as dt

from tests.compare import difference
from tidemark.operators import files
from tidemark.plans.reports_sql import DUPLICATE_FILE_DELIVERIES

RAW = "event_id string, user_id string, event_type string, event_ts string, ingestion_ts timestamp, source_file string"
T = dt.datetime(2026, 1, 1)


def deliveries(spark):
    lines = [("1", "7", "view", "2024-01-01"), ("2", None, "click", None), ("2", None, "click", None)]
    rows = []
    for name in ("a.csv", "a%20(1).csv", "c.csv"):  # three deliveries of the same lines
        rows += [(*line, T, name) for line in lines]
    rows += [(*line, T, "d.csv") for line in lines[:2]] + [(*lines[0], T, "d.csv")]  # same lines, other counts
    rows += [("1", "7", "view", "2024-01-01", T, "e.csv"), (None, "2", "click", None, T, "e.csv")]  # NULL in another column
    rows += [("1", "7", "view", "2024-01-01", T, "f.csv"), ("2", None, "click", None, T, "f.csv")]
    return spark.createDataFrame(rows, RAW)


def test_duplicate_files_are_found_exactly(spark):
    out = {(r.first_file, r.copy_file, r.line_count) for r in files.duplicate_file_deliveries(deliveries(spark)).collect()}
    assert out == {("a%20(1).csv", "a.csv", 3), ("a%20(1).csv", "c.csv", 3), ("a.csv", "c.csv", 3)}


def test_duplicate_files_match_sql(spark):
    import duckdb

    con = duckdb.connect()
    con.register("event_deliveries", deliveries(spark).toPandas())
    spark_only, sql_only = difference(files.duplicate_file_deliveries(deliveries(spark)), con, DUPLICATE_FILE_DELIVERIES)
    assert not spark_only and not sql_only


def test_new_files_after_cursor_by_decoded_name(spark):
    listing = spark.createDataFrame(
        [("a b.csv", "file:/l/a%20b.csv"), ("b.csv", "file:/l/b.csv"), ("c.csv", "file:/l/c.csv"), ("0.csv", "file:/l/0.csv")],
        "file_name string, file_path string",
    )
    raw = spark.createDataFrame([("1", None, None, None, T, "file:/old/a%20b.csv")], RAW)
    assert {r.file_name for r in files.new_files(listing, raw, "b.csv").collect()} == {"c.csv"}
    assert {r.file_name for r in files.new_files(listing, raw, None).collect()} == {"b.csv", "c.csv", "0.csv"}


def test_mismatched_headers(spark):
    listing = spark.createDataFrame(
        [("a.csv", "event_id,user_id,event_type,event_ts"), ("b.csv", "user_id,event_id,event_type,event_ts"),
         ("c.csv", None), ("d.csv", "event_id,user_id,event_type"), ("e.csv.tmp", None), ("f.csv", "Event_id,user_id,event_type,event_ts")],
        "file_name string, header_line string",
    )
    out = {r.file_name: r.reason for r in files.mismatched_headers(listing).collect()}
    assert out == {"b.csv": "reordered", "c.csv": "missing_header", "d.csv": "different", "f.csv": "different"}
