"""Mix sources to target weights by systematic sampling, with DataFrame operations only.

Every document of a source is expected ``target / source size`` times in the
mix. Laid end to end, these expectations form one line per source; a point
falls on it at every whole number plus one offset, and a document is taken once
for each point on its stretch. The offset comes from a few evenly spaced ones
with a random start. Documents lie in order of size, so
each range of sizes is taken in proportion and a source's words come within
about one document of its target.

The running sums need no task that sees a whole source: documents are counted
by (source, size class, salt), those counts are summed along the source, and
only the order inside one cell comes from a window over rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import salt, table, word_count
from tidemark.sources.tables import settled, stage

#: Relative weights of the sources, in order of name and repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: A source may be repeated this many times at most.
MAX_REPEATS = 3
#: Offsets tried per source; the one that brings its words closest to the target is used.
OFFSETS = 32
#: Cells that one size class of a source is spread over.
SALTS = 64


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """(source, source_size, target) from (source, source_size), one row per source.

    The targets share the sum of all sizes by weight. A source never gets more
    than ``max_repeats`` times its size; what it can't take goes to the others
    by weight, until none is above. With every source at ``min(limit, level *
    weight)``, the level is the largest of those found when 0, 1, 2 ... of the
    sources with the lowest limit per weight are held at their limits.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    filling = Window.orderBy("_full_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    weight = F.element_at(
        F.array(*(F.lit(float(w)) for w in weights)), (F.pmod(F.row_number().over(in_order) - 1, len(weights)) + 1).cast("int")
    )
    held, held_weight = (F.coalesce(F.sum(c).over(filling), F.lit(0.0)) for c in ("_limit", "_weight"))
    level = (F.sum("source_size").over(everything) - held) / (F.sum("_weight").over(everything) - held_weight)
    return (
        sizes.withColumn("_weight", weight)
        .withColumn("_limit", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("_full_at", F.col("_limit") / F.col("_weight"))
        .withColumn("_level", level)
        .withColumn("_level", F.max("_level").over(everything))
        .select("source", "source_size", F.least("_limit", F.col("_level") * F.col("_weight")).alias("target"))
    )


def mix_sources(
    sized: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """How often the mix takes each row of ``sized`` (document: struct with doc_id and source; size: words).

    Adds ``source_size``, ``target`` and ``copies`` (0 to ``max_repeats``). A
    null source is a source of its own, in last place; documents of size 0 are
    carried along in proportion; repeated rows count separately. Equal input
    gives equal output.
    """
    rows = sized.select("document", "document.source", F.col("document.doc_id").alias("_id"), "size")
    rows = rows.withColumn("_class", F.floor(F.log2(F.col("size") + 1) * 8).cast("int")).withColumn(
        "_salt", salt(SALTS, F.col("_id"), F.col("size"))
    )
    cells = stage(
        sized.sparkSession,
        rows.groupBy("source", "_class", "_salt").agg(F.count("*").alias("_rows"), F.sum("size").alias("_words")),
        "mix-cells",
    )
    targets = source_targets(cells.groupBy("source").agg(F.sum("_words").alias("source_size")), weights, max_repeats)
    before = Window.partitionBy("source").orderBy("_class", "_salt").rowsBetween(Window.unboundedPreceding, -1)
    places = (
        cells.withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
        .alias("c")
        .join(targets.alias("t"), F.expr("c.source <=> t.source"))
        .select("c.source", "_class", "_salt", "_before", "source_size", "target")
    )
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    place = F.col("_before") + F.row_number().over(Window.partitionBy("source", "_class", "_salt").orderBy("size", "_id"))

    def copies(offset: Column) -> Column:
        points = F.floor(F.col("_rate") * F.col("_place") + offset) - F.floor(F.col("_rate") * (F.col("_place") - 1) + offset)
        return F.least(points, F.lit(max_repeats)).cast("long")

    placed = (
        rows.alias("r")
        .join(places.alias("p"), F.expr("r.source <=> p.source AND r._class = p._class AND r._salt = p._salt"))
        .select("document", "r.source", "r._class", "r._salt", "_id", "size", "_before", "source_size", "target")
        .withColumn("_place", place)
        .withColumn("_rate", rate)
    )
    start = (salt(1 << 20, F.lit(seed)) + 0.5) / (1 << 20) / OFFSETS
    offsets = [start + F.lit(i / OFFSETS) for i in range(OFFSETS)]
    words = placed.groupBy("source", "target").agg(*(F.sum(copies(x) * F.col("size")).alias(f"_{i}") for i, x in enumerate(offsets)))
    misses = F.array(*(F.struct(F.abs(F.col(f"_{i}") - F.col("target")), x.alias("offset")) for i, x in enumerate(offsets)))
    chosen = words.select("source", F.array_min(misses)["offset"].alias("_offset"))
    return (
        placed.alias("d")
        .join(chosen.alias("o"), F.expr("d.source <=> o.source"))
        .select("document", "size", "source_size", "target", copies(F.col("_offset")).alias("copies"))
    )


def with_size(docs: DataFrame, *columns: str) -> DataFrame:
    """Each row of ``docs`` as a struct of ``columns``, with the words of its text; a null text has none."""
    return docs.select(F.struct(*columns).alias("document"), word_count(docs["text"]).alias("size"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as :func:`mix_sources` takes it.

    The copies are decided on keys and sizes, and the documents join them
    once. Rows with equal doc_id, source and text are taken together.
    """
    key = F.struct("doc_id", "source", F.xxhash64("text").alias("text_hash"))
    sizes = docs.select(key.alias("document"), word_count(F.col("text")).alias("size"))
    sizes = stage(docs.sparkSession, sizes.groupBy("document").agg(F.sum("size").alias("size")), "mix-sizes")
    taken = mix_sources(sizes, **options).where("copies > 0").select(F.col("document").alias("_taken"), "copies")
    rows = docs.select(F.struct(*(f"`{c}`" for c in docs.columns)).alias("document"))
    same = "document.doc_id <=> _taken.doc_id AND document.source <=> _taken.source AND xxhash64(document.text) = _taken.text_hash"
    joined = rows.join(settled(docs.sparkSession, lambda: taken, "mix-copies"), F.expr(same))
    return joined.select("document", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("document.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of each document, with its source's size and target."""
    sizes = stage(spark, with_size(table(spark, folder, "documents"), "doc_id", "source"), "mix-sizes")
    return mix_sources(sizes).select(
        "document.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )
