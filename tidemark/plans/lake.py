"""Where the pipeline keeps its tables, and how they are laid out.

A lake is one root folder. Its main tables are made of parts that change only
when a commit names them (see ``tidemark.sources.parts``):

* ``raw_events``       raw rows as delivered, one part per ingest run;
* ``ingested_files``   the files each run took, kept even when their rows are erased;
* ``curated_events``   one row per ``event_id``, in parts by a range of the key;
* ``first_load``       the rows that the curated table started with, before any delivery;
* ``daily_counts``     the published aggregate, one part per day;
* ``count_revisions``  what each curated batch changed in the daily counts;
* ``event_history``    every version of each event with the period in which it was current.

Beside them stand append-only logs (``ingest_cursors``, ``quality_metrics``)
and rows kept out of curation or publishing, with a reason (``quarantine``,
``set_aside``).

The curated table is dealt by ``event_id div key_range`` rather than by event
day: a correction can move an event to another day but never to another key,
and ids grow roughly with time, so an upsert touches few ranges.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.events import CURATED_COLUMNS, RAW_COLUMNS
from tidemark.sources.parts import PartTable, commit
from tidemark.sources.tables import read_or_empty

#: Width of one curated partition in key space.
DEFAULT_KEY_RANGE = 1 << 20

CURATED_SCHEMA = "event_id bigint, user_id bigint, event_type string, event_ts timestamp, ingestion_ts timestamp"
#: What the curated table stores: the file of each version takes part in deciding which version is newer.
CURATED_TABLE_SCHEMA = CURATED_SCHEMA + ", source_file string, id_range bigint"
RAW_TABLE_SCHEMA = (
    "event_id string, user_id string, event_type string, event_ts string, ingestion_ts timestamp, source_file string"
)
CURSOR_SCHEMA = "layer string, dataset string, last_processed string, run_ts timestamp"
METRIC_SCHEMA = (
    "run_id string, layer string, dataset string, metric_type string, metric_name string, metric_value bigint, run_ts timestamp"
)
DAILY_SCHEMA = "event_date date, event_type string, event_count bigint"
#: ``read_as`` is the header by which a file's lines were put right after they had been read by position.
FILE_SCHEMA = "source_file string, ingestion_ts timestamp, modified_ts timestamp, read_as string, ingest_run string"
REVISION_SCHEMA = (
    "ingestion_ts timestamp, event_date date, event_type string, old_count bigint, new_count bigint, ingest_run string"
)
HISTORY_SCHEMA = (
    "event_id bigint, user_id bigint, event_type string, event_ts timestamp, valid_from timestamp, valid_to timestamp, id_range bigint"
)


def run_name(ts: Column) -> Column:
    """Start of the part name of an ingest run: its time, so that names sort as the runs do."""
    return F.date_format(ts, "yyyyMMdd'T'HHmmssSSSSSS")


@dataclass(frozen=True)
class Lake:
    """Table locations of one pipeline; ``raw`` and ``curated`` may point at existing tables to read from."""

    root: str
    raw_location: str | None = None
    curated_location: str | None = None
    key_range: int = DEFAULT_KEY_RANGE

    def _p(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def _table(self, name: str, columns: str, part: str, folder: str | None = None, small_parts: bool = False, key: str | None = None) -> PartTable:
        return PartTable(name, self._p(folder or name), self._p("commits"), columns, part, small_parts, key)

    @property
    def raw(self) -> PartTable:
        return self._table("raw_events", RAW_TABLE_SCHEMA + ", ingest_run string", "ingest_run")

    @property
    def files(self) -> PartTable:
        return self._table("ingested_files", FILE_SCHEMA, "ingest_run", small_parts=True)

    @property
    def curated(self) -> PartTable:
        return self._table("curated_events", CURATED_TABLE_SCHEMA, "id_range", key="event_id")

    @property
    def first_load(self) -> PartTable:
        return self._table("first_load", CURATED_TABLE_SCHEMA, "id_range", folder="curated_events")

    @property
    def daily(self) -> PartTable:
        return self._table("daily_counts", DAILY_SCHEMA, "event_date", small_parts=True)

    @property
    def revisions(self) -> PartTable:
        return self._table("count_revisions", REVISION_SCHEMA, "ingest_run")

    @property
    def history(self) -> PartTable:
        return self._table("event_history", HISTORY_SCHEMA, "id_range")

    @property
    def cursors(self) -> str:
        return self._p("ingest_cursors")

    @property
    def metrics(self) -> str:
        return self._p("quality_metrics")

    @property
    def quarantine(self) -> str:
        return self._p("quarantine")

    @property
    def set_aside(self) -> str:
        return self._p("set_aside")

    def key_range_of(self, key: str = "event_id") -> Column:
        """Partition value of a key: its range in key space."""
        return F.floor(F.col(key) / F.lit(self.key_range)).cast("long").alias("id_range")

    # -- reads -------------------------------------------------------------------------------

    def read_raw(self, spark: SparkSession, since: str | None = None) -> DataFrame:
        """Raw rows of complete appends; with ``since`` (a cursor text) only runs that may hold later rows are read."""
        if self.raw_location:
            return read_or_empty(spark, self.raw_location, RAW_TABLE_SCHEMA).select(*RAW_COLUMNS)
        mark = run_name(F.lit(since).try_cast("timestamp"))
        later = None if since is None else mark.isNull() | (F.col("part") >= mark)
        return self.raw.read(spark, where=later).select(*RAW_COLUMNS)

    def read_run(self, spark: SparkSession, ingestion_ts) -> DataFrame:
        """The raw rows of one ingest run."""
        if self.raw_location:
            rows = self.read_raw(spark)
        else:
            at = F.lit(ingestion_ts)
            end_of_day = F.concat(F.date_format(at, "yyyyMMdd"), F.lit("T~"))
            rows = self.raw.read(spark, where=F.col("part").between(run_name(at), end_of_day)).select(*RAW_COLUMNS)
        return rows.where(F.col("ingestion_ts") == F.lit(ingestion_ts))

    def read_files(self, spark: SparkSession) -> DataFrame:
        """The files taken so far, one row per file and run (``FILE_SCHEMA``)."""
        if self.raw_location:
            seen = self.read_raw(spark).groupBy("source_file").agg(F.min("ingestion_ts").alias("ingestion_ts"))
            return seen.withColumn("modified_ts", F.col("ingestion_ts"))
        return self.files.read(spark)

    def read_curated(self, spark: SparkSession) -> DataFrame:
        if self.curated_location:
            return read_or_empty(spark, self.curated_location, CURATED_SCHEMA).select(*CURATED_COLUMNS)
        return self.curated.read(spark).select(*CURATED_COLUMNS)

    def read_daily(self, spark: SparkSession) -> DataFrame:
        return self.daily.read(spark).select("event_date", "event_type", "event_count")

    def read_cursors(self, spark: SparkSession) -> DataFrame:
        return read_or_empty(spark, self.cursors, CURSOR_SCHEMA, infer=False)

    def read_metrics(self, spark: SparkSession) -> DataFrame:
        return read_or_empty(spark, self.metrics, METRIC_SCHEMA, infer=False)

    # -- creation of a lake from existing tables ------------------------------------------------

    def stored_curated(self, rows: DataFrame) -> DataFrame:
        """Curated rows as stored: with the file of their version (NULL where unknown) and their key range."""
        source = F.col("source_file") if "source_file" in rows.columns else F.lit(None).cast("string").alias("source_file")
        return rows.select(*CURATED_COLUMNS, source, self.key_range_of())

    def create_curated(self, curated: DataFrame) -> None:
        """Start this lake's curated table with ``curated``, which later repairs fall back on."""
        spark = curated.sparkSession
        first = self.first_load.replace(spark, self.stored_curated(curated))
        commit(spark, [first, replace(first, table=self.curated)])

    def create_daily(self, daily: DataFrame) -> None:
        """Start this lake's daily counts with ``daily``."""
        commit(daily.sparkSession, [self.daily.replace(daily.sparkSession, daily.select("event_date", "event_type", "event_count"))])

    def create_raw(self, raw: DataFrame) -> None:
        """Start this lake's raw table with existing raw rows, one part per ingest day, and record their files."""
        spark = raw.sparkSession
        # named for the end of the day, so that no cursor within the day passes over the part
        day = F.concat(F.date_format("ingestion_ts", "yyyyMMdd"), F.lit("T235959999999")).alias("ingest_run")
        draft = self.raw.replace(spark, raw.select(*RAW_COLUMNS, day))
        seen = draft.read(spark).groupBy("source_file", "ingest_run").agg(F.min("ingestion_ts").alias("ingestion_ts"))
        seen = seen.withColumn("modified_ts", F.col("ingestion_ts")).withColumn("read_as", F.lit(None).cast("string"))
        commit(spark, [draft, self.files.replace(spark, seen)])
