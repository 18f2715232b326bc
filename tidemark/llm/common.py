"""What the training-data operators share: table access, words, and files every executor needs."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table, table_path

#: A word: a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of Parquet tables."""
    return read_table(spark, table_path(folder, name))


def spaced(text: Column) -> Column:
    """``text`` with every white-space character of :data:`WORD` turned into a space; "" for null."""
    text = F.coalesce(text, F.lit(""))
    for blank in "\n\t\r\x0b\x0c":
        text = F.replace(text, F.lit(blank), F.lit(" "))
    return text


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null. Plain splitting is several times faster than a pattern."""
    return F.size(F.array_remove(F.split(spaced(text), " "), "")).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where ``body`` uses it for every element of an array."""
    return F.transform(F.array(value), body)[0]


def salt(buckets: int, *columns: Column) -> Column:
    """A repeatable bucket number that spreads one hot group over several tasks."""
    return F.pmod(F.xxhash64(*columns), F.lit(buckets)).cast("int")


def ship_file(spark: SparkSession, path: str) -> str:
    """Send a driver-side file to every executor; returns the name to give to :func:`shipped_file`."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def shipped_file(name: str) -> str:
    """Path of a shipped file on the machine that asks."""
    return SparkFiles.get(name)
