"""Remove passages that repeat across documents: runs of consecutive words met before.

Hashed are runs of three sentences, runs of as many sentences as hold 25 words,
and windows of 25 words wherever they begin. Of neighbouring windows only the one
with the least hash is kept. Equal texts keep equal ones, so any 50 words that
repeat share a window, whatever their sentences. All words of a run that stands
earlier in the corpus are cut out; the first place keeps the passage.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tidemark.llm.common import table
from tidemark.llm.near_copies import CACHED_WORDS, WordHashes, mixed
from tidemark.sources.tables import stage

#: Sentences per run, and the words it must have: shorter runs repeat by chance.
RUN, MIN_WORDS = 3, 12
#: Words of a window, and neighbouring windows of which one is kept: together they span 50 words.
WINDOW, NEIGHBOURS = 25, 26
#: A sentence with the white space behind it: it ends after a full stop or the like, or with the line.
#: A run of stops is tried from its start alone, so a text of nothing else takes no longer than others.
SENTENCE = re.compile(r"[^\n]*?(?:(?<![.!?])[.!?]+[\"'”’)]*(?=\s|$)\s*|[。！？｡।॥۔؟።။។]+[\"'”’」』）)]*\s*|\n\s*|$)")
#: Scripts without spaces between words: Thai to Burmese, Khmer, Chinese and Japanese. Each character counts as a word.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3000-\u30ff\u3400-\u9fff\uf900-\ufaff\uff00-\uff9f\U00020000-\U0003ffff"
WORD = re.compile(rf"(?!\s)[{UNSPACED}]|[^\s{UNSPACED}]+")
#: An odd number and its inverse modulo 2**64: runs of words are hashed as polynomials.
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)
FOUND = StructType().add("start", IntegerType()).add("end", IntegerType()).add("run", LongType())


def sentences(text: str | None) -> list[str]:
    """The sentences of a text; joined, they give the text again."""
    return [x for x in SENTENCE.findall(text or "") if x]


def words_of(sentence: str) -> list[str]:
    return sentence.split() if sentence.isascii() else WORD.findall(sentence)


def powers(base: int, count: int) -> np.ndarray:
    """``base`` to the power of 0, 1, 2 ... modulo 2**64."""
    factors = np.full(count + 1, base, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


def runs(text: str | None, hashes: WordHashes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, word behind the end, and hash of each run of a text."""
    parts = [words_of(x) for x in sentences((text or "").encode(errors="replace").decode())]
    edges = np.array([0, *accumulate(map(len, parts))])
    total = int(edges[-1])
    values = np.fromiter((hashes[w] for part in parts for w in part), dtype=np.uint64, count=total)
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(values * powers(FACTOR, total)[:-1], dtype=np.uint64)])
    back = powers(INVERSE, total)

    def hashed(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))

    # A text of fewer sentences is one run.
    few = min(RUN, len(parts))
    fixed = np.stack([edges[: len(edges) - few], edges[few:]])
    grown_to = np.searchsorted(edges, edges + WINDOW)
    grown = np.stack([edges, edges[np.minimum(grown_to, len(parts))]])[:, grown_to <= len(parts)]
    begins = np.arange(max(total - WINDOW + 1, 0))
    if begins.size:
        windows = hashed(begins, begins + WINDOW)
        near = sliding_window_view(windows, min(NEIGHBOURS, len(windows)))
        begins = np.arange(len(near)) + near.argmin(axis=1)
    starts, ends = np.concatenate([fixed, grown, np.stack([begins, begins + WINDOW])], axis=1)
    starts, ends = np.divmod(np.unique((starts * (total + 1) + ends)[ends - starts >= MIN_WORDS]), total + 1)
    return starts, ends, hashed(starts, ends).view(np.int64)


def found_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs of each text of (of, text_hash, text)."""
    hashes = WordHashes()
    for batch in batches:
        if not batch.num_rows:
            continue
        if len(hashes) > CACHED_WORDS:
            hashes.clear()
        found = [runs(text, hashes) for text in batch["text"].to_pylist()]
        rows = pa.array(np.repeat(np.arange(len(found)), [len(x[0]) for x in found]))
        starts, ends, values = (np.concatenate(x) for x in zip(*found, strict=True))
        columns = [batch["of"].take(rows), batch["text_hash"].take(rows), starts.astype(np.int32), ends.astype(np.int32), values]
        yield pa.RecordBatch.from_arrays([pa.array(x) if isinstance(x, np.ndarray) else x for x in columns], ["of", "text_hash", *FOUND.names])


def without_words(text: str, ranges: list[tuple[int, int]]) -> str:
    """``text`` without the words from the first to before the second number of each range, and the white space behind them."""
    places, at = [], 0
    for sentence in sentences(text):
        places += (at + x.start() for x in WORD.finditer(sentence))
        at += len(sentence)
    places.append(len(text))
    kept, at = [], 0
    for start, end in sorted(ranges):
        kept.append(text[at : places[start]])
        at = max(at, places[end])
    return "".join(kept) + text[at:]


@F.pandas_udf(StringType())
def without_runs(texts: pd.Series, ranges: pd.Series) -> pd.Series:
    """Texts without the words in ``ranges``."""
    return pd.Series(
        [x if y is None else without_words(x, [(r["start"], r["end"]) for r in y]) for x, y in zip(texts, ranges, strict=True)], dtype=object
    )


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) with repeated passages cut from ``text``, and ``n_runs``, the runs found elsewhere first.

    The first place is the one with the least doc_id, then the earliest
    word. Null and empty texts stay as they are; rows with equal doc_id and
    text count as one document. Where a passage begins or ends inside a
    sentence, fewer than 26 of its words may stay there.
    """
    key = [F.col("doc_id").alias("of"), F.xxhash64("text").alias("text_hash")]
    schema = StructType([StructField("of", docs.schema["doc_id"].dataType), StructField("text_hash", LongType()), *FOUND])
    spark = docs.sparkSession
    found = stage(spark, docs.select(*key, "text").mapInArrow(found_runs, schema), "passage-runs")
    # Most runs stand once: only their hashes are shuffled. Stored, so that Spark knows how few are left.
    repeated = stage(spark, found.groupBy("run").agg(F.count("*").alias("times")).where("times > 1").select("run"), "repeated-runs")
    found = stage(spark, found.join(repeated, "run", "left_semi"), "repeated-places")
    place = F.struct("of", "text_hash", "start", "end")
    firsts = found.groupBy("run").agg(F.min(place).alias("first"))
    # Where a run overlaps its own first place, as in one word said a hundred times, the first place stays whole.
    own = F.expr("of <=> first.of AND text_hash = first.text_hash")
    start = F.when(own, F.greatest("start", "first.end")).otherwise(F.col("start"))
    later = (
        found.join(firsts, "run").where(place != F.col("first")).select("of", "text_hash", start.alias("start"), "end").where("start < end")
        .groupBy("of", "text_hash").agg(F.collect_set(F.struct("start", "end")).alias("ranges"))
    )
    rows = docs.select("doc_id", "text").join(later, F.expr("doc_id <=> of AND xxhash64(text) = text_hash"), "left")
    return rows.select(
        "doc_id", without_runs("text", "ranges").alias("text"), F.coalesce(F.size("ranges"), F.lit(0)).alias("n_runs")
    )


def passage_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that stand in an earlier one."""
    return without_repeated_passages(table(spark, folder, "documents"))
