"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function orders all shingles. The ``k`` least hashes of a document
are its sketch; two similar documents hold nearly the same ones, so runs of
neighbouring values in the sketches are shared and serve as keys of inverted
lists. Sketches of a pair give an estimate of its similarity, and full
shingle sets confirm every link.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, DoubleType, LongType, StructType

from tidemark.llm.common import table
from tidemark.llm.inverted_lists import in_long_lists, linked_components, shared_lists, short_list_pairs
from tidemark.sources.tables import stage

SHINGLE_WORDS = 5
SIMILARITY = 0.85
SKETCH = 64
#: Values of the sketch that take part in keys, and neighbouring values per key.
KEYED, RUN = 24, 3
#: How far below the wanted similarity an estimate from two sketches may lie: four standard errors.
ESTIMATE_MARGIN = 4 * (SIMILARITY * (1 - SIMILARITY) / SKETCH) ** 0.5
#: Words whose hashes a task keeps between batches.
CACHED_WORDS = 400_000


class WordHashes(dict):
    """64-bit hash of each word, computed at its first lookup."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of a common hash function)."""
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        values = (values ^ (values >> np.uint64(33))) * np.uint64(factor)
    return values ^ (values >> np.uint64(33))


def shingle_set(text: str | None, hashes: WordHashes, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``width`` words; a shorter text is one run; no words, no run."""
    words = (text or "").encode().lower().split()  # both work on ASCII alone
    at = np.fromiter(map(hashes.__getitem__, words), dtype=np.uint64, count=len(words))
    width = min(width, len(at))
    if not width:
        return at
    runs = np.full(len(at) - width + 1, width, dtype=np.uint64)
    for i in range(width):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + at[i : len(at) - width + 1 + i]
    return np.unique(mixed(runs))


def overlap(a: np.ndarray, b: np.ndarray) -> float:
    """Shared part of the union of two sorted sets."""
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both)


def estimated(a: np.ndarray, b: np.ndarray) -> float:
    """Similarity of two sets from their sketches: the shared part of the least values of the union."""
    union = np.union1d(a, b)[: max(len(a), len(b))]
    return np.isin(union, np.intersect1d(a, b, assume_unique=True), assume_unique=True).mean()


def unpacked(values: bytes) -> np.ndarray:
    return np.frombuffer(values, dtype="<u8")


SKETCHED = (
    StructType()
    .add("n_shingles", LongType()).add("class", LongType()).add("sketch", BinaryType()).add("keys", ArrayType(LongType()))
)


@F.pandas_udf(SKETCHED)
def sketched(texts: pd.Series) -> pd.DataFrame:
    """Size, identity, sketch and list keys of each text's shingle set. No identity: an empty set."""
    hashes, rows = WordHashes(), []
    for text in texts:
        if len(hashes) > CACHED_WORDS:
            hashes.clear()
        shingles = shingle_set(text, hashes)
        sketch = shingles[:SKETCH]
        keyed = sketch[:KEYED]
        keys = mixed(mixed(mixed(keyed[:-2]) + keyed[1:-1]) + keyed[2:]) if len(keyed) >= RUN else keyed[:0]
        identity = xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63) if len(shingles) else None
        rows.append((len(shingles), identity, sketch.tobytes(), keys.view(np.int64)))
    sizes, identities, sketches, keys = zip(*rows, strict=True) if rows else ((),) * 4
    # An array of its own: a plain column with both numbers and nulls would pass through floats.
    return pd.DataFrame(
        {"n_shingles": sizes, "class": pd.array(identities, dtype="Int64"), "sketch": sketches, "keys": pd.Series(keys, dtype=object)}
    )


@F.pandas_udf(ArrayType(LongType()))
def numbers(sets: pd.Series) -> pd.Series:
    return pd.Series([unpacked(x).view(np.int64) for x in sets], dtype=object)


@F.pandas_udf(BinaryType())
def shingles_of(texts: pd.Series) -> pd.Series:
    hashes = WordHashes()
    return pd.Series([shingle_set(text, hashes).tobytes() for text in texts], dtype=object)


@F.pandas_udf(BooleanType())
def maybe_similar(a: pd.Series, b: pd.Series) -> pd.Series:
    least = SIMILARITY - ESTIMATE_MARGIN
    return pd.Series([estimated(unpacked(x), unpacked(y)) >= least for x, y in zip(a, b, strict=True)], dtype=bool)


@F.pandas_udf(DoubleType())
def set_similarity(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([overlap(unpacked(x), unpacked(y)) for x, y in zip(a, b, strict=True)], dtype=float)


def with_both(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with the ``value`` that ``values`` (id, value) has for either side."""
    first = values.select(F.col("id").alias("a"), F.col("value").alias("value_a"))
    second = values.select(F.col("id").alias("b"), F.col("value").alias("value_b"))
    return pairs.join(first, "a").join(second, "b")


def near_copy_groups(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of each row of ``docs`` (doc_id, text).

    Rows are linked when their shingle sets have a similarity of at least
    :data:`SIMILARITY`; component_id is the least doc_id reachable by links.
    Rows with equal sets form one class, which takes part once however many
    copies there are. Null, empty and blank texts are linked with nothing.
    """
    spark = docs.sparkSession
    sketches = stage(spark, docs.select("doc_id", sketched("text").alias("s")).select("doc_id", "s.*"), "near-sketches")
    rows = sketches.select("doc_id", "n_shingles", "class")
    firsts = rows.where("class IS NOT NULL").groupBy(F.col("class").alias("id")).agg(F.min("doc_id").alias("first"))
    classes = stage(
        spark,
        sketches.join(firsts, F.expr("class = id AND doc_id <=> first"))
        .select("id", "doc_id", "sketch", "keys").dropDuplicates(["id"]),
        "near-classes",
    )
    lists = shared_lists(classes.select(F.explode("keys").alias("key"), "id"))
    crowded = stage(spark, in_long_lists(lists), "near-crowded")
    likely = stage(
        spark,
        with_both(short_list_pairs(lists), classes.select("id", F.col("sketch").alias("value")))
        .where(maybe_similar("value_a", "value_b")).select("a", "b"),
        "near-pairs",
    )
    wanted = likely.select(F.col("a").alias("id")).union(likely.select("b")).union(crowded).distinct()
    texts = classes.join(wanted, "id").select("id", "doc_id").join(docs.select("doc_id", "text"), "doc_id")
    # A doc_id may stand on several rows: the set must be the one of the class.
    sets = texts.select("id", shingles_of("text").alias("value")).where(class_of("value") == F.col("id"))
    sets = stage(spark, sets.dropDuplicates(["id"]), "near-sets")

    def compared(pairs: DataFrame) -> DataFrame:
        return with_both(pairs, sets).withColumn("similarity", set_similarity("value_a", "value_b"))

    links = compared(likely).where(F.col("similarity") >= SIMILARITY).select("a", "b")
    linked = linked_components(
        lists, links, compared, lambda ids: sets.join(ids, "id").select("id", numbers("value").alias("value")), SIMILARITY
    )
    grouped = firsts.join(linked, "id", "left").withColumn("component", F.coalesce("component", "id"))
    least = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = grouped.join(least, "component").select("id", "component_id")
    return rows.join(named, F.expr("class = id"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


@F.pandas_udf(LongType())
def class_of(sets: pd.Series) -> pd.Series:
    return pd.Series([xxhash.xxh3_64_intdigest(x) - (1 << 63) for x in sets], dtype="int64")


def without_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with the first document of each group of near copies; rows with one doc_id stay or go together."""
    kept = near_copy_groups(docs).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi")


def near_copy_report(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near copies of every document, and whether it is the one to keep."""
    return near_copy_groups(table(spark, folder, "documents")).withColumn("kept", F.expr("doc_id <=> component_id"))
