"""Landing-file bookkeeping: what was delivered, what was ingested, what is pending."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.counting import count_distinct_with_null, count_nulls
from tidemark.functions.parsing import decoded_base_name

#: The declared header of a delivery file, in column order.
DECLARED_HEADER = "event_id,user_id,event_type,event_ts"


def ingested_files(raw: DataFrame) -> DataFrame:
    """Distinct decoded base names of the files present in the raw table."""
    return raw.select(decoded_base_name("source_file").alias("file_name")).distinct()


def new_files(listing: DataFrame, raw: DataFrame, cursor: str | None) -> DataFrame:
    """Listed entries not in the raw table and, when a cursor is given, named strictly after it.

    Both sides are base names decoded the same way, so a name with a space
    matches its ``%20`` lineage. Every entry counts, whatever its extension.
    """
    fresh = listing.join(ingested_files(raw), on="file_name", how="left_anti")
    if cursor is not None:
        fresh = fresh.where(F.col("file_name") > F.lit(cursor))
    return fresh


def raw_high_water_mark(raw: DataFrame) -> DataFrame:
    """Per ingest run, the cursor value it records: the greatest decoded base name it ingested."""
    return raw.groupBy("ingestion_ts").agg(F.max(decoded_base_name("source_file")).alias("last_processed"))


def _first_ingest(raw: DataFrame) -> DataFrame:
    return raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("line_count"), F.min("ingestion_ts").alias("first_ingestion_ts")
    )


def modified_after_ingest(listing: DataFrame, raw: DataFrame) -> DataFrame:
    """Ingested files changed in place after their first ingest (which the ingest job ignores)."""
    first = _first_ingest(raw)
    joined = listing.join(first, listing["file_path"] == first["source_file"], "inner")
    return joined.where(F.col("modified_ts") > F.col("first_ingestion_ts")).select(
        "file_name", "modified_ts", "first_ingestion_ts"
    )


def pending_files(listing: DataFrame, raw: DataFrame, cursor: str | None) -> DataFrame:
    """Landed CSV files not in the raw table: ``next_run`` when named after the cursor, else ``needs_backfill``."""
    ingested = raw.select(F.col("source_file").alias("file_path")).distinct()
    waiting = listing.where(F.col("file_name").endswith(".csv")).join(ingested, on="file_path", how="left_anti")
    takes = F.lit(True) if cursor is None else F.col("file_name") > F.lit(cursor)
    status = F.when(takes, "next_run").otherwise("needs_backfill")
    return waiting.select("file_name", "landed_ts", status.alias("status"))


def file_delivery_stats(listing: DataFrame, raw: DataFrame) -> DataFrame:
    """Per ingested file: lines, size and landing time, first ingest and whole seconds waited."""
    first = _first_ingest(raw)
    files = listing.select(F.col("file_path").alias("source_file"), "byte_size", "landed_ts")
    joined = first.join(files, on="source_file", how="left")
    # whole seconds, truncated toward zero; NULL when the file was never listed
    waited = (F.unix_micros("first_ingestion_ts") - F.unix_micros("landed_ts")) / F.lit(1_000_000)
    return joined.select(
        decoded_base_name("source_file").alias("file_name"),
        "line_count",
        "byte_size",
        "landed_ts",
        "first_ingestion_ts",
        F.when(waited >= 0, F.floor(waited)).otherwise(F.ceil(waited)).cast("long").alias("wait_seconds"),
    )


def mismatched_headers(listing: DataFrame, declared: str = DECLARED_HEADER) -> DataFrame:
    """CSV entries whose header would bind columns wrongly: missing, reordered or different."""
    names = F.split(F.col("header_line"), ",", -1)
    wanted = F.array(*[F.lit(n) for n in declared.split(",")])
    same_names = (F.size(names) == F.size(wanted)) & (F.array_sort(names) == F.array_sort(wanted))
    reason = (
        F.when(F.col("header_line").isNull(), "missing_header")
        .when(same_names, "reordered")
        .otherwise("different")
    )
    bad = F.col("header_line").isNull() | (F.col("header_line") != F.lit(declared))
    return listing.where(F.col("file_name").endswith(".csv") & bad).select("file_name", "header_line", reason.alias("reason"))


def _line_key() -> F.Column:
    """Exact text of one delivered line, NULL distinct from any text (NULL equal to NULL)."""
    parts = [F.coalesce(F.concat(F.lit("v"), F.col(c)), F.lit("n")) for c in ("event_id", "user_id", "event_type", "event_ts")]
    return F.to_json(F.array(*parts))


def duplicate_file_deliveries(raw: DataFrame) -> DataFrame:
    """Pairs of files whose lines form the same multiset (a file delivered again under another name).

    Each file gets an order-independent fingerprint from one aggregation by
    file, combined map-side, so the lines themselves are never shuffled: the
    sums over its lines of four 31-bit slices of two 64-bit line hashes (sums
    count repeated lines, and cannot overflow below 2^32 lines per file),
    plus its line count. Only files sharing a fingerprint with another file,
    which are few, have their (line, copies) sets compared, each member against
    the group's first file only (linear in the group, never all pairs); the
    pairs among confirmed members are the result, so a fingerprint collision
    cannot produce a false pair.
    """
    line = _line_key()
    h1 = F.xxhash64(line)
    h2 = F.xxhash64(F.concat(F.lit("#"), line))
    mask = F.lit(0x7FFFFFFF)
    parts = [h1.bitwiseAND(mask), F.shiftright(h1, 33).bitwiseAND(mask), h2.bitwiseAND(mask), F.shiftright(h2, 33).bitwiseAND(mask)]
    summary = ["s0", "s1", "s2", "s3", "line_count"]
    prints = raw.groupBy("source_file").agg(
        *[F.sum(p).alias(f"s{i}") for i, p in enumerate(parts)], F.count(F.lit(1)).alias("line_count")
    )
    groups = prints.groupBy(*summary).agg(F.min("source_file").alias("first"), F.count(F.lit(1)).alias("files"))
    members = prints.join(groups.where(F.col("files") > 1), on=summary).select("source_file", "first", "line_count")
    candidates = raw.join(members.select("source_file"), on="source_file", how="left_semi")
    per_line = candidates.groupBy("source_file", line.alias("line")).agg(F.count(F.lit(1)).alias("copies"))
    sizes = per_line.groupBy("source_file").agg(F.count(F.lit(1)).alias("distinct_lines"))
    others = members.where(F.col("source_file") != F.col("first")).join(sizes, on="source_file")
    member_lines = per_line.join(others.select("source_file", "first"), on="source_file")
    first_lines = per_line.select(F.col("source_file").alias("first"), "line", "copies")
    first_sizes = sizes.select(F.col("source_file").alias("first"), F.col("distinct_lines").alias("first_lines"))
    confirmed = (
        member_lines.join(first_lines, on=["first", "line", "copies"])
        .groupBy("source_file", "first")
        .agg(F.count(F.lit(1)).alias("matched"))
        .join(others, on=["source_file", "first"])
        .join(first_sizes, on="first")
        .where((F.col("matched") == F.col("distinct_lines")) & (F.col("matched") == F.col("first_lines")))
        .select("source_file", "first", "line_count")
    )
    firsts = members.where(F.col("source_file") == F.col("first")).select("source_file", "first", "line_count")
    same = confirmed.unionByName(firsts)
    a = same.alias("a")
    b = same.alias("b")
    return a.join(b, (F.col("a.first") == F.col("b.first")) & (F.col("a.source_file") < F.col("b.source_file"))).select(
        F.col("a.source_file").alias("first_file"), F.col("b.source_file").alias("copy_file"), F.col("a.line_count").alias("line_count")
    )


def file_quality_scorecard(raw: DataFrame) -> DataFrame:
    """Raw quality metrics per delivered file over all its rows."""
    out = raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        count_distinct_with_null("event_id").alias("distinct_event_id"),
        count_nulls("event_id").alias("null_event_id"),
        count_nulls("event_ts").alias("null_event_ts"),
        count_nulls("user_id").alias("null_user_id"),
        count_nulls("event_type").alias("null_event_type"),
    )
    return out.select(
        "source_file",
        "n_rows",
        "distinct_event_id",
        (F.col("n_rows") - F.col("distinct_event_id")).alias("duplicate_event_id"),
        "null_event_id",
        "null_event_ts",
        "null_user_id",
        "null_event_type",
    )


def run_volume_by_file_day(raw: DataFrame) -> DataFrame:
    """Per ingest run and arrival day of the file (from ``events_<yyyy-MM-dd>`` in its name): files and lines."""
    name = decoded_base_name("source_file")
    pos = F.instr(name, "events_")
    day_text = F.when(pos > 0, F.substring(name, pos + 7, 10))
    valid = day_text.rlike(r"^\d{4}-\d{2}-\d{2}$")
    file_day = F.when(valid, F.try_to_date(day_text, "yyyy-MM-dd"))
    return raw.groupBy("ingestion_ts", file_day.alias("file_day")).agg(
        F.count_distinct("source_file").alias("files"), F.count(F.lit(1)).alias("lines")
    )
