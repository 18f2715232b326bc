"""Corrections of what is stored: misread files, files edited after their ingest, and deletion requests.

Each correction rewrites the raw rows it concerns, builds the touched events
again from all their raw rows (or from the row that the curated table was
first loaded with), and counts the touched days again. All tables change in
one commit, so readers never see half a correction, and a correction that
stopped can be run again. Running one twice changes nothing.

Replaced parts stay on disk until a storage clean-up deletes them. A deletion
request is only complete then: ``PartTable.unused_folders`` names the folders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.parsing import decoded_base_name, parse_id
from tidemark.operators import events
from tidemark.operators.files import DECLARED_HEADER
from tidemark.plans.jobs import count_parts
from tidemark.plans.lake import Lake
from tidemark.session import use_utc, utc_now
from tidemark.sources import tables
from tidemark.sources.landing import list_landing, read_deliveries
from tidemark.sources.parts import Draft, commit

FIELDS = DECLARED_HEADER.split(",")


def _event_keys(lake: Lake, *raw: DataFrame) -> DataFrame:
    """The events that raw rows belong to, with their key range."""
    keys = None
    for rows in raw:
        ids = rows.select(parse_id("event_id").alias("event_id"))
        keys = ids if keys is None else keys.unionByName(ids)
    return keys.where("event_id IS NOT NULL").distinct().withColumn("id_range", lake.key_range_of())


def rebuilt_parts(spark: SparkSession, lake: Lake, raw: DataFrame, keys: DataFrame) -> Draft:
    """Curated parts in which the events of ``keys`` (event_id, id_range) are built again from ``raw``.

    An event without raw rows returns to the row it was first loaded with, or goes.
    """
    raw_id = parse_id("event_id")
    mine = raw.withColumn("_id", raw_id).join(keys.select(F.col("event_id").alias("_id")), "_id", "left_semi").drop("_id")
    latest = tables.stage(spark, lake.stored_curated(events.latest_events(mine, events.STORED_COLUMNS)), "rebuilt-events")
    loaded = lake.first_load.read(spark, only=keys).join(keys.select("event_id"), "event_id", "left_semi")
    loaded = loaded.join(latest.select("event_id"), "event_id", "left_anti")
    others = lake.curated.read(spark, only=keys).join(keys.select("event_id"), "event_id", "left_anti")
    return lake.curated.write(others.unionByName(latest).unionByName(loaded), touched=keys)


def _publish(spark: SparkSession, lake: Lake, curated: Draft, others: list[Draft], run_ts) -> None:
    commit(spark, [*others, curated, *count_parts(spark, lake, curated, run_ts or utc_now())])


def _under_header(header: Column, name: str) -> Column:
    """The field that ``header`` calls ``name``, of a row whose fields were stored by position."""
    return F.get(F.array(*FIELDS), (F.array_position(F.split(header, ","), name) - 1).cast("int"))


def repair_reordered_files(spark: SparkSession, lake: Lake, listing: DataFrame, run_ts=None) -> int:
    """Put the fields of files with reordered columns under the names that their headers give; returns their number.

    ``listing`` has each landing file's ``file_name`` and ``header_line``. A
    file is reordered if its header has exactly the declared names in another
    order. The record of ingested files keeps which files were put right.
    """
    use_utc(spark)
    names = F.array_sort(F.split("header_line", ","))
    wrong = listing.where((names == F.array_sort(F.split(F.lit(DECLARED_HEADER), ","))) & (F.col("header_line") != DECLARED_HEADER))
    wrong = wrong.select("file_name", "header_line").distinct()
    record = lake.files.read(spark).withColumn("file_name", decoded_base_name("source_file"))
    found = tables.stage(spark, record.where("read_as IS NULL").join(wrong, "file_name"), "reordered-files")
    count = found.select("source_file").distinct().count()
    if count == 0:
        return 0
    stored = lake.raw.read(spark, only=found)
    headers = found.select("source_file", "ingest_run", "header_line")
    tagged = stored.join(headers, ["source_file", "ingest_run"], "left")
    fixed = tagged.select(
        *[F.when(F.col("header_line").isNull(), F.col(c)).otherwise(_under_header(F.col("header_line"), c)).alias(c) for c in FIELDS],
        "ingestion_ts", "source_file", "ingest_run",
    )
    raw = lake.raw.write(fixed, touched=found)
    moved = found.select("source_file", "ingest_run")
    keys = _event_keys(
        lake, stored.join(moved, ["source_file", "ingest_run"], "left_semi"), raw.read(spark).join(moved, ["source_file", "ingest_run"], "left_semi")
    )
    keys = tables.stage(spark, keys, "repaired-keys")
    curated = rebuilt_parts(spark, lake, lake.raw.read(spark, draft=raw), keys)
    record = lake.files.read(spark, only=found).drop("read_as").join(
        headers.withColumnRenamed("header_line", "read_as"), ["source_file", "ingest_run"], "left"
    )
    _publish(spark, lake, curated, [raw, lake.files.write(record, touched=found)], run_ts)
    return count


def erase_account(spark: SparkSession, lake: Lake, account: int, run_ts=None) -> int:
    """Erase an account's events from every table of the lake; returns how many events went.

    An event is the account's if any delivery or stored version of it names
    the account. All its rows go, and so do the account's raw rows without a
    readable event id. The files stay on record as ingested, so no later run
    brings the rows back.
    """
    use_utc(spark)
    raw, curated, first = lake.raw.read(spark), lake.curated.read(spark), lake.first_load.read(spark)
    past = lake.history.read(spark)
    typed = raw.select("ingest_run", parse_id("event_id").alias("event_id"), parse_id("user_id").alias("user_id"))
    mine = typed.select("event_id", "user_id")
    for rows in (curated, first, past):
        mine = mine.unionByName(rows.select("event_id", "user_id"))
    keys = mine.where((F.col("user_id") == account) & F.col("event_id").isNotNull()).select("event_id").distinct()
    keys = tables.stage(spark, keys.withColumn("id_range", lake.key_range_of()), "erased-keys")
    ids = keys.select("event_id")
    lost = typed.where((F.col("user_id") == account) & F.col("event_id").isNull()).select("ingest_run")
    lost = lost.unionByName(typed.join(ids, "event_id", "left_semi").select("ingest_run"))
    runs = tables.stage(spark, lost.distinct(), "erased-runs")
    kept = lake.raw.read(spark, only=runs).withColumn("_id", parse_id("event_id"))
    kept = kept.join(ids.withColumnRenamed("event_id", "_id"), "_id", "left_anti")
    kept = kept.where(F.col("_id").isNotNull() | ~parse_id("user_id").eqNullSafe(F.lit(account))).drop("_id")
    drafts = [lake.raw.write(kept, touched=runs)]
    for table in (lake.first_load, lake.history):
        drafts.append(table.write(table.read(spark, only=keys).join(ids, "event_id", "left_anti"), touched=keys))
    left = lake.curated.write(lake.curated.read(spark, only=keys).join(ids, "event_id", "left_anti"), touched=keys)
    _publish(spark, lake, left, drafts, run_ts)
    return keys.count()


def reingest_edited_files(spark: SparkSession, lake: Lake, landing_dir: str, run_ts=None) -> int:
    """Take in landing files that changed after their ingest, in place of their old lines; returns their number.

    The new lines count as ingested when the file first was, so corrections
    that later files made still win.
    """
    use_utc(spark)
    listing = list_landing(spark, landing_dir, hidden=False).select("file_name", "file_path", F.col("modified_ts").alias("edited_ts"))
    record = lake.files.read(spark).withColumn("file_name", decoded_base_name("source_file"))
    edited = tables.stage(spark, record.join(listing, "file_name").where("edited_ts > modified_ts"), "edited-files")
    # each file once, in the part of its first ingest
    first = edited.groupBy("file_path").agg(F.min_by(F.struct("source_file", "ingestion_ts", "ingest_run"), "ingestion_ts").alias("first"))
    first = tables.stage(spark, first.select("file_path", "first.*"), "edited-first")
    paths = [r.file_path for r in first.select("file_path").collect()]
    if not paths:
        return 0
    stored = lake.raw.read(spark, only=edited)
    old = edited.select("source_file", "ingest_run")
    lines = read_deliveries(spark, paths, run_ts).select(*FIELDS, F.col("source_file").alias("file_path"))
    lines = tables.stage(spark, lines.join(first, "file_path").drop("file_path"), "edited-lines")
    rest = stored.join(old, ["source_file", "ingest_run"], "left_anti")
    raw = lake.raw.write(rest.unionByName(lines.select(*rest.columns)), touched=edited)
    keys = tables.stage(spark, _event_keys(lake, stored.join(old, ["source_file", "ingest_run"], "left_semi"), lines), "edited-keys")
    curated = rebuilt_parts(spark, lake, lake.raw.read(spark, draft=raw), keys)
    times = edited.select("source_file", "ingest_run", "edited_ts")
    record = lake.files.read(spark, only=edited).join(times, ["source_file", "ingest_run"], "left")
    record = record.withColumn("modified_ts", F.coalesce("edited_ts", "modified_ts")).drop("edited_ts")
    _publish(spark, lake, curated, [raw, lake.files.write(record, touched=edited)], run_ts)
    return len(paths)
