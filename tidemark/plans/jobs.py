"""The pipeline jobs: ingest landing files, curate new raw rows, publish daily counts.

Each job keeps the same order of steps, so a stop at any point is safe to
rerun: **log metrics, check the contract, write the data, then move the
cursor**. A write puts new parts beside the table and then makes all of them
visible with one commit (``tidemark.sources.parts``), so a stop in the middle
of a write changes nothing for readers. A job stopped after its commit and
before its cursor update is replayed whole by the next run, which changes
nothing: the ingest skips files it has taken, the upsert replaces a key with
the same row again, and the daily counts change by the difference between the
curated table before and after.

Jobs are classes whose steps can also be called one by one (``plan``,
``log_metrics``, ``check``, ``write``, ``advance_cursor``); ``run`` calls them
in order. What reaches the driver is small by construction: new file paths,
cursor values, one row of batch metrics, contract violation counts, and the
names of the parts or ingest runs to read.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.parsing import decoded_base_name, utc_date
from tidemark.operators import contracts, cursors, events, files, history, metrics, rollups, thresholds
from tidemark.plans.lake import METRIC_SCHEMA, Lake, run_name
from tidemark.session import use_utc, utc_now
from tidemark.sources import tables
from tidemark.sources.landing import accepted_csv_files, list_landing, read_deliveries
from tidemark.sources.parts import LAYER, LAYERS, Draft, commit

DATASET = "events"


class HeaderMismatch(ValueError):
    """A new landing file has a header other than the declared one; nothing was written."""


def timestamp_text_of(ts) -> str:
    """A run time as cursor text, as ``cursors.timestamp_text`` writes it (fraction only when non-zero)."""
    text = ts.strftime("%Y-%m-%d %H:%M:%S")
    return f"{text}.{ts.microsecond:06d}" if ts.microsecond else text


def _append_cursor(spark: SparkSession, lake: Lake, layer: str, value: str, run_ts) -> None:
    fields = {"layer": layer, "dataset": DATASET, "last_processed": value, "run_ts": run_ts}
    # one row in one task, without a Python worker
    tables.append(spark.range(0, 1, 1, 1).select(*(F.lit(v).alias(name) for name, v in fields.items())), lake.cursors)


# -- raw layer ---------------------------------------------------------------------------------


def raw_parts(spark: SparkSession, lake: Lake, rows: DataFrame, taken: DataFrame, run_ts, run_id: str) -> list[Draft]:
    """One ingest run's raw rows and the record of the files it took (``taken``: file_path, modified_ts), not yet visible."""
    part = F.lit(f"{run_ts:%Y%m%dT%H%M%S%f}_{run_id}").alias("ingest_run")
    record = taken.select(
        F.col("file_path").alias("source_file"),
        F.lit(run_ts).cast("timestamp").alias("ingestion_ts"),
        "modified_ts",
        F.lit(None).cast("string").alias("read_as"),
        part,
    )
    appended = lake.raw.write(rows.select(*events.RAW_COLUMNS, part), rebalance=False)
    return [appended, lake.files.write(record.coalesce(1), rebalance=False)]


class IngestRun:
    """Append the rows of every new landing file to the raw table, then advance the file cursor.

    A file is new when no complete run has taken it and its name sorts after
    the raw cursor (``backfill=True`` takes instead the CSV files at or before
    the cursor, and leaves the cursor where it is). New files are read with the
    declared header; any new CSV file with another header fails the run
    before anything is written. No new file means no new rows. If the run
    before stopped between its append and its cursor, that cursor comes first.
    If it stopped during its append, its lines are not visible and its files
    are taken again. Files named ``.…`` or ``_…`` are never read by Spark, so
    they are not taken; ``list_landing`` reports them. With ``bounds`` a batch
    metric out of its bounds stops the run after the metrics are logged.
    """

    def __init__(
        self, spark: SparkSession, lake: Lake, landing_dir: str, run_ts=None, backfill: bool = False, bounds: DataFrame | None = None
    ):
        self.spark = use_utc(spark)
        self.lake = lake
        self.landing_dir = landing_dir
        self.run_ts = run_ts or utc_now()
        self.backfill = backfill
        self.bounds = bounds
        self.run_id = str(uuid.uuid4())
        self.paths: list[str] = []
        self.taken: DataFrame | None = None
        self.batch: DataFrame | None = None
        self.drafts: list[Draft] = []

    def finish_stopped_run(self) -> None:
        """Move the cursor for an earlier run that stopped after its append, so that late names still wait for a backfill."""
        seen = self.lake.read_files(self.spark)
        log = self.lake.read_cursors(self.spark).where((F.col("layer") == "bronze") & (F.col("dataset") == DATASET))
        last = cursors.latest_cursor(log).first()
        if last is not None:
            seen = seen.where(F.col("ingestion_ts") > F.lit(last["run_ts"]))
        # a backfill takes names up to the cursor, so only a stopped run leaves greater ones
        name, run_ts = seen.agg(F.max(decoded_base_name("source_file")), F.max("ingestion_ts")).first()
        if name is not None and (last is None or name > (last["last_processed"] or "")):
            _append_cursor(self.spark, self.lake, "bronze", name, run_ts)

    def plan(self) -> list[str]:
        """The new files' URIs (the only per-file data that reaches the driver)."""
        listing = list_landing(self.spark, self.landing_dir, hidden=False)
        seen = self.lake.read_files(self.spark)
        cursor = cursors.cursor_value(self.lake.read_cursors(self.spark), "bronze")
        if self.backfill:
            chosen = files.new_files(listing, seen, None)
            if cursor is not None:
                chosen = chosen.where(F.col("file_name") <= F.lit(cursor))
        else:
            chosen = files.new_files(listing, seen, cursor)
        # only CSV entries are read; other new entries (partial uploads, sidecars) wait or are ignored
        self.taken = tables.stage(self.spark, chosen.where(F.col("file_name").endswith(".csv")), "new-files")
        good, bad = accepted_csv_files(self.spark, self.taken)
        rejected = bad.select("file_path", "header_line").collect()
        if rejected:
            first = rejected[0]
            raise HeaderMismatch(f"{len(rejected)} new file(s) with another header, e.g. {first[0]}: {first[1]!r}")
        self.paths = sorted(r[0] for r in good.collect())
        return self.paths

    def read(self) -> DataFrame:
        """Parse the new files once into a staged copy that the metrics and the append both read."""
        self.batch = tables.stage(self.spark, read_deliveries(self.spark, self.paths, self.run_ts), "ingest-batch")
        return self.batch

    def log_metrics(self) -> None:
        rows = metrics.raw_metric_rows(self.batch, self.run_ts, self.run_id)
        tables.append(rows, self.lake.metrics)

    def check(self) -> None:
        if self.bounds is not None:
            thresholds.enforce_bounds(metrics.raw_metric_rows(self.batch, self.run_ts, self.run_id), self.bounds)

    def write_parts(self) -> None:
        """Write the append's files; no reader sees them yet."""
        self.drafts = raw_parts(self.spark, self.lake, self.batch, self.taken, self.run_ts, self.run_id)

    def publish(self) -> None:
        """Count the append: its lines and its files become visible together."""
        commit(self.spark, self.drafts)

    def write(self) -> None:
        self.write_parts()
        self.publish()

    def advance_cursor(self) -> None:
        if self.backfill:
            return
        # the greatest decoded base name; code-point order of str is the binary order of UTF-8
        value = max(unquote(p.rsplit("/", 1)[-1]) for p in self.paths)
        _append_cursor(self.spark, self.lake, "bronze", value, self.run_ts)

    def run(self) -> int:
        """Run all steps; returns the number of new files ingested (0: no rows written)."""
        self.finish_stopped_run()
        if not self.plan():
            return 0
        self.read()
        self.log_metrics()
        self.check()
        self.write()
        self.advance_cursor()
        return len(self.paths)


# -- curated layer -----------------------------------------------------------------------------


def merged_parts(spark: SparkSession, lake: Lake, batch: DataFrame, newest_wins: bool = False) -> Draft:
    """The curated parts that ``batch`` (as stored, each key once) touches, merged with it; not yet visible.

    A batch row replaces the stored row of its key. With ``newest_wins`` it
    does so only if it is the newer version by ``events.LATEST_ORDER``, so
    batches may come in any order and more than once. Only the parts of the
    batch's key ranges are read and written, whatever the size of the batch.
    """
    current = lake.curated.read(spark, only=batch)
    source = batch.select(*current.columns)
    # The merge by key range deals the rows as the parts need them, so one shuffle serves both.
    key = ("id_range", "event_id")
    if newest_wins:
        merged = events.latest_per_key(current.unionByName(source).repartition("id_range"), key, columns=current.columns)
    else:
        merged = events.keyed_upsert(current, source, key, deal_by="id_range")
    return lake.curated.write(merged, touched=batch, rebalance=False)


def count_parts(spark: SparkSession, lake: Lake, curated: Draft, at=None) -> list[Draft]:
    """The days that a curated draft changes, counted again, and the changes themselves; not yet visible.

    The difference between the draft's counts and those of the parts it
    replaces is added to the published counts. It depends on the two states
    of the table alone, so applying a batch twice adds nothing. Days without
    a change are neither read nor written; a group left without events goes.
    ``at`` is the ingestion time that the recorded changes are filed under.
    """
    def counted(rows: DataFrame, sign: int) -> DataFrame:
        return rows.select(utc_date("event_ts").alias("event_date"), "event_type", F.lit(sign).alias("n"))

    both = counted(lake.curated.replaced_by(spark, curated), -1).unionByName(counted(curated.read(spark), 1))
    change = both.groupBy("event_date", "event_type").agg(F.sum("n").alias("n"))
    change = tables.stage(spark, change.where("n <> 0"), "count-changes")
    published = lake.daily.read(spark, only=change).select("event_date", "event_type", F.col("event_count").alias("old"), F.lit(0).alias("n"))
    both = published.unionByName(change.select("event_date", "event_type", F.lit(0).alias("old"), "n"))
    counts = both.groupBy("event_date", "event_type").agg(
        F.sum("old").cast("long").alias("old_count"), F.sum(F.col("old") + F.col("n")).cast("long").alias("new_count")
    )
    counts = tables.stage(spark, counts, "new-counts")
    daily = counts.where("new_count > 0").select("event_date", "event_type", F.col("new_count").alias("event_count"))
    drafts = [lake.daily.write(daily, touched=counts)]
    if at is not None:
        part = F.lit(f"{at:%Y%m%dT%H%M%S%f}_{uuid.uuid4().hex}").alias("ingest_run")
        revised = counts.where("old_count <> new_count").select(
            F.lit(at).cast("timestamp").alias("ingestion_ts"), "event_date", "event_type", "old_count", "new_count", part
        )
        drafts.append(lake.revisions.write(revised.coalesce(1), rebalance=False))
    return drafts


def upsert_curated(spark: SparkSession, lake: Lake, batch: DataFrame, staged: bool = False, newest_wins: bool = False) -> None:
    """Upsert a batch with unique, non-NULL keys into the curated table, all or nothing (see ``merged_parts``).

    The batch is staged once, unless ``staged`` says that it reads stored rows already.
    """
    source = lake.stored_curated(batch)
    if not staged:
        source = tables.stage(spark, source, "upsert-batch")
    commit(spark, [merged_parts(spark, lake, source, newest_wins)])


class CurateRun:
    """Type the raw rows after the curated cursor, keep the latest per event and upsert them.

    The batch is every raw row ingested strictly after the cursor (all rows
    with no cursor). It is typed, rows with a NULL id are dropped, and the
    latest delivery per id is kept. Its eight metrics are logged, the key
    contract is checked, the batch is upserted, and the cursor moves to the
    greatest ingestion time of the raw slice (so a batch of only bad ids
    still advances it). An empty slice is a no-op. With ``daily_counts`` the
    published counts of the touched days change in the same commit, and what
    changed is added to the count revisions. With ``bounds`` a metric out of
    its bounds stops the run after the metrics are logged.
    """

    def __init__(
        self, spark: SparkSession, lake: Lake, as_of=None, run_ts=None, ingest_run=None, daily_counts: bool = False, bounds: DataFrame | None = None
    ):
        self.spark = use_utc(spark)
        self.lake = lake
        self.run_ts = run_ts or utc_now()
        self.as_of = as_of or self.run_ts
        self.ingest_run = ingest_run
        self.daily_counts = daily_counts
        self.bounds = bounds
        self.run_id = str(uuid.uuid4())
        self.cleaned: DataFrame | None = None
        self.high_water: str | None = None
        self.batch_metrics = None
        self.drafts: list[Draft] = []

    def plan(self) -> bool:
        """Stage the cleaned batch; False when there is nothing new.

        With ``ingest_run`` (an ingestion time known to follow the cursor, as
        in a replay), the batch is that run's rows and the cursor is not read.
        """
        if self.ingest_run is not None:
            rows = self.lake.read_run(self.spark, self.ingest_run)
            self.high_water = timestamp_text_of(self.ingest_run)
        else:
            cursor = cursors.cursor_value(self.lake.read_cursors(self.spark), "silver")
            rows = events.incremental_slice(self.lake.read_raw(self.spark, since=cursor), cursor)
            self.high_water = rows.agg(cursors.timestamp_text(F.max("ingestion_ts")).alias("m")).first()["m"]
            if self.high_water is None:
                return False
        cleaned = self.lake.stored_curated(events.latest_events(rows, events.STORED_COLUMNS))
        self.cleaned = tables.stage(self.spark, cleaned, "cleaned-batch")
        return True

    def _metric_rows(self) -> DataFrame:
        one_row = self.spark.createDataFrame([self.batch_metrics])
        return metrics.to_metric_rows(one_row, "silver", "silver_events", self.run_ts, self.run_id)

    def log_metrics(self) -> None:
        """Compute the eight metrics in one pass (one row reaches the driver) and append them to the log."""
        self.batch_metrics = metrics.curated_batch_metrics(self.cleaned, self.as_of, by=()).first()
        tables.append(self._metric_rows(), self.lake.metrics)

    def check(self) -> None:
        """The key contract from the logged metrics (no NULL key, no repeated key), then the bounds."""
        if self.batch_metrics is None:
            self.batch_metrics = metrics.curated_batch_metrics(self.cleaned, self.as_of, by=()).first()
        m = self.batch_metrics
        report = contracts.key_contract_from_metrics(self.spark, m["row_count"], m["distinct_event_id"], m["null_event_id"])
        contracts.enforce(report, "curated batch")
        if self.bounds is not None:
            thresholds.enforce_bounds(self._metric_rows(), self.bounds)

    def write_curated_parts(self) -> None:
        """Write the merged parts of the curated table; no reader sees them yet."""
        self.drafts = [merged_parts(self.spark, self.lake, self.cleaned)]

    def write_count_parts(self) -> None:
        """Write the daily counts that the merged parts change; no reader sees them yet."""
        if self.daily_counts:
            at = self.cleaned.agg(F.max("ingestion_ts")).first()[0] or self.run_ts
            self.drafts += count_parts(self.spark, self.lake, self.drafts[0], at)

    def publish(self) -> None:
        """Make the upsert, and the counts that follow from it, visible together."""
        commit(self.spark, self.drafts)

    def write(self) -> None:
        self.write_curated_parts()
        self.write_count_parts()
        self.publish()

    def advance_cursor(self) -> None:
        _append_cursor(self.spark, self.lake, "silver", self.high_water, self.run_ts)

    def run(self) -> bool:
        """Run all steps; False when the batch was empty and nothing was written."""
        if not self.plan():
            return False
        self.log_metrics()
        self.check()
        self.write()
        self.advance_cursor()
        return True


class HistoryRun:
    """Extend the event history by the ingest runs after its cursor.

    The history holds every version of each event with the period in which it
    was current; it starts from the rows that the curated table was loaded
    with. Taking the runs one by one, several at once or twice gives the same
    periods. Only the key ranges of the new rows are read and written.
    """

    def __init__(self, spark: SparkSession, lake: Lake, run_ts=None):
        self.spark = use_utc(spark)
        self.lake = lake
        self.run_ts = run_ts or utc_now()

    def run(self) -> bool:
        """Returns False when no run was new."""
        spark, lake = self.spark, self.lake
        cursor = cursors.cursor_value(lake.read_cursors(spark), "history")
        if cursor is None:
            started = history.first_periods(lake.first_load.read(spark)).withColumn("id_range", lake.key_range_of())
            commit(spark, [lake.history.replace(spark, started)])
        rows = events.incremental_slice(lake.read_raw(spark, since=cursor), cursor)
        mark = rows.agg(cursors.timestamp_text(F.max("ingestion_ts"))).first()[0]
        if mark is None:
            return False
        versions = tables.stage(spark, events.cleaned_batches(rows).withColumn("id_range", lake.key_range_of()), "versions")
        stored = lake.history.read(spark, only=versions)
        extended = history.extend_periods(stored.drop("id_range"), versions).withColumn("id_range", lake.key_range_of())
        commit(spark, [lake.history.write(extended, touched=versions)])
        _append_cursor(spark, lake, "history", mark, self.run_ts)
        return True


# -- aggregate layer ---------------------------------------------------------------------------


class RefreshRun:
    """Recompute the daily counts per type from the whole curated table and replace the published aggregate.

    The aggregate and reconciliation metrics are logged first; then the
    aggregate contract (positive counts, no NULL dimension) is checked and a
    failure keeps the previous aggregate. With ``set_aside_incomplete`` the
    curated rows with no day or no type are first written to the set-aside
    table with their reason, and the counts are built from the other rows.
    With ``bounds`` a metric out of its bounds also keeps the previous one.
    """

    def __init__(
        self, spark: SparkSession, lake: Lake, run_ts=None, set_aside_incomplete: bool = False, bounds: DataFrame | None = None
    ):
        self.spark = use_utc(spark)
        self.lake = lake
        self.run_ts = run_ts or utc_now()
        self.set_aside_incomplete = set_aside_incomplete
        self.bounds = bounds
        self.run_id = str(uuid.uuid4())
        self.curated: DataFrame | None = None
        self.daily: DataFrame | None = None

    def plan(self) -> DataFrame:
        curated = self.lake.read_curated(self.spark)
        if self.set_aside_incomplete:
            reason = F.when(F.col("event_ts").isNull(), "null_event_ts").when(F.col("event_type").isNull(), "null_event_type")
            tagged = curated.withColumn("reason", reason)
            aside = tagged.where(F.col("reason").isNotNull())
            aside.write.mode("overwrite").parquet(self.lake.set_aside)
            curated = tagged.where(F.col("reason").isNull()).drop("reason")
        self.curated = curated
        self.daily = tables.stage(self.spark, rollups.daily_counts(curated), "daily-counts")
        return self.daily

    def log_metrics(self) -> None:
        rows = metrics.aggregate_metric_rows(self.curated, self.run_ts, self.run_id, daily=self.daily)
        tables.append(rows, self.lake.metrics)

    def check(self) -> None:
        contracts.enforce(contracts.aggregate_contract_report(self.daily), "daily counts")
        if self.bounds is not None:
            rows = metrics.aggregate_metric_rows(self.curated, self.run_ts, self.run_id, daily=self.daily)
            thresholds.enforce_bounds(rows, self.bounds)

    def write(self) -> None:
        commit(self.spark, [self.lake.daily.replace(self.spark, self.daily)])

    def run(self) -> DataFrame:
        """Run all steps; returns the computed counts (raises if the contract fails, before writing)."""
        self.plan()
        self.log_metrics()
        self.check()
        self.write()
        return self.daily


def update_daily_counts(spark: SparkSession, lake: Lake, batch: DataFrame, newest_wins: bool = False) -> DataFrame:
    """Upsert ``batch`` into the curated table and update the published counts of the days it changes, in one commit.

    Stopped anywhere and run again, or run twice, it ends with the counts of a
    full recount. The work follows the batch and the key ranges it touches.
    """
    use_utc(spark)
    batch = tables.stage(spark, lake.stored_curated(batch), "batch")
    at = batch.agg(F.max("ingestion_ts")).first()[0]
    merged = merged_parts(spark, lake, batch, newest_wins)
    commit(spark, [merged, *count_parts(spark, lake, merged, at)])
    return lake.read_daily(spark)


# -- composed runs ---------------------------------------------------------------------------


def run_pipeline(spark: SparkSession, lake: Lake, landing_dir: str, run_ts=None, as_of=None) -> DataFrame:
    """Ingest the landing folder, curate the new raw rows and publish the daily counts, in that order.

    The publish step sets aside curated rows with no day or no type (with
    their reason) so the published counts meet the dimension contract.
    Returns the published table as stored.
    """
    IngestRun(spark, lake, landing_dir, run_ts).run()
    CurateRun(spark, lake, as_of=as_of, run_ts=run_ts).run()
    RefreshRun(spark, lake, run_ts, set_aside_incomplete=True).run()
    return lake.read_daily(spark)


def replay_runs(spark: SparkSession, lake: Lake, as_of=None) -> DataFrame:
    """Curate the raw table one ingest run at a time, in run order, advancing the cursor after each.

    The batches of all ingest runs after the curated cursor are typed,
    written and measured in one pass, their metrics logged and their key
    contract checked. Then each run is applied in its turn: upsert, cursor.
    Its upsert makes the batch visible
    as a layer over the parts it touches, so no run writes the table again;
    the layers are merged at the end. A stopped replay resumes from the stored
    cursor. The final curated table equals one pass over all runs. Returns it
    as stored.
    """
    use_utc(spark)
    as_of = as_of or utc_now()
    cursor = cursors.cursor_value(lake.read_cursors(spark), "silver")
    rows = events.incremental_slice(lake.read_raw(spark, since=cursor), cursor)
    pending = [r[0] for r in rows.select("ingestion_ts").distinct().orderBy("ingestion_ts").collect()]  # one row per ingest run
    if not pending:
        return lake.read_curated(spark)
    batches = tables.stage(spark, lake.stored_curated(events.cleaned_batches(rows, events.STORED_COLUMNS)), "replayed-batches")
    measured = {m["ingestion_ts"]: m for m in map(Row.asDict, metrics.curated_batch_metrics(batches, as_of).collect())}
    nothing = metrics.curated_batch_metrics(batches.limit(0), as_of, by=()).first().asDict()
    logged, started = [], utc_now()
    for run in pending:
        values, run_id = measured.get(run, nothing), str(uuid.uuid4())
        logged += [(run_id, "silver", "silver_events", "technical", name, int(values[name]), started) for name in nothing]
    tables.append(spark.createDataFrame(logged, METRIC_SCHEMA).coalesce(1), lake.metrics)
    # no count is negative, so the sums are 0 only if each batch keeps the contract
    keys = [sum(m[name] for m in measured.values()) for name in ("row_count", "distinct_event_id", "null_event_id")]
    contracts.enforce(contracts.key_contract_from_metrics(spark, *keys), "curated batch")
    replay = uuid.uuid4().hex
    name = F.concat(F.lit(LAYER), F.coalesce(run_name(F.col("ingestion_ts")), F.lit("-")), F.lit(f"_{replay}"))
    touched = lake.curated.write_layers(batches, name)
    current = {r.part: r.generation for r in lake.curated.current_parts(spark).collect()}
    version = None
    for run in pending:
        layer = f"{LAYER}{f'{run:%Y%m%dT%H%M%S%f}' if run else '-'}_{replay}"
        parts = [(part, LAYERS.join(filter(None, (current.get(part), layer)))) for part in touched.get(layer, [])]
        current.update(parts)
        if parts:
            entries = F.array(*(F.struct(F.lit(part).alias("part"), F.lit(layers).alias("generation")) for part, layers in parts))
            version = commit(spark, [Draft(lake.curated, layer, spark.range(0, 1, 1, 1).select(F.inline(entries)))], version)
        if run is not None:
            _append_cursor(spark, lake, "silver", timestamp_text_of(run), utc_now())
    commit(spark, [lake.curated.write(lake.curated.read(spark, only=batches), touched=batches)])
    return lake.read_curated(spark)
