"""Typing rules for raw text: ids and ISO-8601 event times."""

import datetime as dt

import pytest

from tidemark.functions.parsing import decoded_base_name, parse_event_ts, parse_id

ID_CASES = [
    ("7", 7),
    ("007", 7),
    (" 7 ", 7),
    ("+5", 5),
    ("-1", -1),
    ("1.9", None),
    ("1.0", None),
    ("1.", None),
    ("1e3", None),
    ("abc", None),
    ("", None),
    ("x12", None),
    ("9223372036854775807", 9223372036854775807),
    ("9223372036854775808", None),
    (None, None),
]

TS_CASES = [
    ("2024-01-01 10:01:00", dt.datetime(2024, 1, 1, 10, 1)),
    ("2024-01-01T10:01:00Z", dt.datetime(2024, 1, 1, 10, 1)),
    ("2024-01-01T23:30:00-02:00", dt.datetime(2024, 1, 2, 1, 30)),
    ("2024-01-01 10:00:00.123456", dt.datetime(2024, 1, 1, 10, 0, 0, 123456)),
    ("2024-01-01", dt.datetime(2024, 1, 1)),
    ("2024", dt.datetime(2024, 1, 1)),
    ("2024-02-30 00:00:00", None),
    ("2023-02-29", None),
    ("01/02/2024 10:00", None),
    ("1704067200", None),
    ("junk", None),
    ("N/A", None),
    ("10:00:00", None),
    ("T10:00:00", None),
    ("2024-1-1", None),
    ("2024-01-01 10:00:00 UTC", None),
    (None, None),
]


@pytest.mark.parametrize("text,expected", ID_CASES)
def test_parse_id(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse_id("s")).first()[0] == expected


def test_parse_event_ts(spark):
    df = spark.createDataFrame([(t,) for t, _ in TS_CASES], "s string")
    got = {r[0]: r[1] for r in df.select("s", parse_event_ts("s")).collect()}
    for text, expected in TS_CASES:
        assert got[text] == expected, text


def test_parsing_ignores_ansi_mode(spark):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        df = spark.createDataFrame([("1.9", "2024-02-30")], "i string, t string")
        assert df.select(parse_id("i"), parse_event_ts("t")).first() == (None, None)
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_decoded_base_name(spark):
    df = spark.createDataFrame(
        [("file:/srv/landing/events_2024-02-12_004%20(1).csv",), ("file:/x/a+b.csv",), ("plain.csv",)], "p string"
    )
    assert [r[0] for r in df.select(decoded_base_name("p")).collect()] == ["events_2024-02-12_004 (1).csv", "a+b.csv", "plain.csv"]
