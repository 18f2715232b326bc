"""Quality rules on whole texts, and an isolation forest over what the rules count.

Fixed rules reject fragments and texts that mostly repeat themselves. What
they leave is judged by how unusual its statistics are: random splits separate
an odd text from the rest after few steps, so a short average path marks an
anomaly. How short is too short is read from labelled documents.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidemark.llm.common import salt, table
from tidemark.sources.tables import stage

MIN_WORDS = 50
#: Highest share of words in repeated three-word windows.
MAX_REPEATED = 0.5
SYMBOLS = "#*$%&|<>"
#: Share of lines or words that clean texts repeat too: headings, quotes, closing lines.
USUAL_REPEATS = 0.3
#: Words of the usual kind that every text is averaged with.
PRIOR_WORDS = 100
#: Documents that the forest is grown on, about: those with the smallest hashes, so a repeatable random sample.
FOREST_ROWS = 20_000
TREES, ROWS_PER_TREE = 128, 256
#: Score above which a text is rejected when there are no labelled documents to learn it from.
DEFAULT_THRESHOLD = 0.6
#: Steps of the score at which a threshold can lie.
SCORE_STEPS = 1000
#: Of the labelled good documents that pass the fixed rules, the forest may reject this share at most.
GOOD_LOSS = 0.01

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")
BASE_COUNTS = COUNTS[:5]


BLANK, SYMBOL, CAPITAL = range(1, 4)
#: What each code point up to the end of the Cyrillic block counts as; the last entry stands for all beyond.
KINDS = np.array(
    [
        BLANK if c in " \t\n\r\x0b\x0c" else SYMBOL if c in SYMBOLS else CAPITAL if c.isupper() else 0
        for c in map(chr, range(0x500))
    ]
    + [0]
)


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a three-word window that occurs twice or more."""
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = defaultdict(count().__next__)
    at = np.fromiter(map(numbers.__getitem__, words), dtype=np.int64, count=len(words))
    pairs = at[:-1] * len(numbers) + at[1:]
    if len(numbers) >= 1 << 21:  # three numbers no longer fit 63 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
        windows = pairs[:-1] * len(numbers) + at[2:]
    else:
        windows = pairs[:-1] * len(numbers) + at[2:]
    order = np.argsort(windows)
    same = np.diff(windows[order]) == 0
    twice = np.zeros(len(windows), dtype=bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    inside = np.zeros(len(words), dtype=bool)
    for shift in range(3):
        inside[shift : shift + len(windows)] |= twice
    return int(inside.sum())


def text_counts(text: str | None) -> tuple[int, ...]:
    """The values of :data:`COUNTS` for one text; all 0 for null."""
    text = text or ""
    words = text.encode().split()  # bytes split at ASCII white space only
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    seen = np.bincount(np.minimum(points, len(KINDS) - 1), minlength=len(KINDS))
    blanks, symbols, capitals = (int(seen[KINDS == kind].sum()) for kind in (BLANK, SYMBOL, CAPITAL))
    return (
        len(words),
        len(text) - blanks,
        symbols,
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        capitals,
    )


@F.pandas_udf(StructType([StructField(name, LongType()) for name in COUNTS]))
def rule_counts(texts: pd.Series) -> pd.DataFrame:
    """Struct of :data:`COUNTS` for a column of texts."""
    return pd.DataFrame([text_counts(x) for x in texts], columns=list(COUNTS), dtype="int64")


def base_failed(counts: Column) -> Column:
    """Whether the fixed rules reject a text."""
    return (counts["n_words"] < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > int(100 * MAX_REPEATED) * counts["n_words"]
    )


def shares(counts: pd.DataFrame, usual: np.ndarray | None = None) -> np.ndarray:
    """Word length and the shares of symbols, capitals, repeated lines and repeated words.

    With ``usual`` values, each is averaged with them as if the text had
    :data:`PRIOR_WORDS` more words of the usual kind, so a short text doesn't
    stand out by chance.
    """
    words = counts["n_words"].to_numpy(float)
    per_word = counts[["word_chars", "n_symbols", "n_capitals"]].to_numpy(float)
    if usual is None:
        return per_word.sum(axis=0) / max(words.sum(), 1)
    repeats = np.column_stack(
        [counts["n_dup_lines"] / np.maximum(counts["n_lines"], 1), counts["n_repeat_words"] / np.maximum(words, 1)]
    )
    smooth = (per_word + PRIOR_WORDS * usual) / (words + PRIOR_WORDS)[:, None]
    return np.hstack([smooth, np.maximum(repeats - USUAL_REPEATS, 0)])


def usual_depth(rows: np.ndarray | float) -> np.ndarray:
    """Average depth at which a random tree over so many rows isolates one."""
    n = np.maximum(np.asarray(rows, dtype=float), 2)
    return np.where(np.asarray(rows) < 2, 0.0, 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n)


@dataclass
class IsolationForest:
    """Complete binary trees in arrays: node ``i`` has the children ``2i + 1`` and ``2i + 2``."""

    feature: np.ndarray  # (trees, inner nodes); -1 where a path ends
    cut: np.ndarray
    depth: np.ndarray  # (trees, nodes): path length of what ends there
    usual: float

    @classmethod
    def grow(cls, rows: np.ndarray, trees: int = TREES, rows_per_tree: int = ROWS_PER_TREE, seed: int = 0) -> IsolationForest:
        random = np.random.default_rng(seed)
        size = min(rows_per_tree, len(rows))
        levels = max(1, int(np.ceil(np.log2(max(size, 2)))))
        inner, nodes = 2**levels - 1, 2 ** (levels + 1) - 1
        forest = cls(np.full((trees, inner), -1), np.zeros((trees, inner)), np.zeros((trees, nodes)), float(usual_depth(size)) or 1.0)
        for tree in range(trees):
            members = {0: rows[random.choice(len(rows), size, replace=False)]}
            for node in range(nodes):
                if node not in members:
                    continue
                here, level = members.pop(node), int(np.log2(node + 1))
                low, high = (here.min(axis=0), here.max(axis=0)) if len(here) else (np.zeros(1), np.zeros(1))
                splits = np.flatnonzero(high > low)
                if node >= inner or splits.size == 0:
                    forest.depth[tree, node] = level + usual_depth(len(here))
                    continue
                which = random.choice(splits)
                cut = random.uniform(low[which], high[which])
                forest.feature[tree, node], forest.cut[tree, node] = which, cut
                left = here[:, which] <= cut
                members[2 * node + 1], members[2 * node + 2] = here[left], here[~left]
        return forest

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Between 0 and 1; the higher, the sooner random splits isolate the row."""
        total = np.zeros(len(rows))
        everyone = np.arange(len(rows))
        for feature, cut, depth in zip(self.feature, self.cut, self.depth, strict=True):
            node = np.zeros(len(rows), dtype=np.int64)
            for _ in range(int(np.log2(len(feature) + 1))):
                inside = node < len(feature)
                at = np.where(inside, node, 0)
                goes_on = inside & (feature[at] >= 0)
                node = np.where(goes_on, 2 * node + 1 + (rows[everyone, feature[at]] > cut[at]), node)
            total += depth[node]
        return 2.0 ** (-total / len(self.feature) / self.usual)


def best_threshold(bad: np.ndarray, good: np.ndarray, good_loss: float = GOOD_LOSS) -> int:
    """The score step above which to reject, from labelled documents per step.

    It gains most when shares of bad documents caught and good ones lost are
    set against each other, among the steps that lose few enough good ones.
    """
    caught = 1 - np.cumsum(bad) / max(bad.sum(), 1)
    lost = 1 - np.cumsum(good) / max(good.sum(), 1)
    return int(np.argmax(np.where(lost <= good_loss, caught - lost, -1)))


def judged(counted: DataFrame, labels: DataFrame | None) -> DataFrame:
    """Add ``score``, ``base_failed`` and ``kept`` to rows that hold doc_id and the struct ``counts``.

    ``labels`` has doc_id and quality (1 good, 0 bad); rows with another
    quality are left out. ``counted`` is read several times, so it should be a
    stored table.
    """
    spark = counted.sparkSession
    passed = counted.where(~base_failed(F.col("counts")))
    share = min(1.0, FOREST_ROWS / max(passed.count(), 1))
    picked = salt(1 << 30, F.col("doc_id"), F.col("counts")) < int(share * (1 << 30))
    sample = passed.where(picked).select("counts.*").toPandas().sort_values(list(COUNTS), ignore_index=True)
    if sample.empty:
        return counted.select("*", F.lit(0.0).alias("score"), F.lit(True).alias("base_failed"), F.lit(False).alias("kept"))
    usual = shares(sample)
    forest = spark.sparkContext.broadcast(IsolationForest.grow(shares(sample, usual)))

    @F.pandas_udf("double")
    def score(counts: pd.DataFrame) -> pd.Series:
        return pd.Series(forest.value.scores(shares(counts, usual)))

    threshold = DEFAULT_THRESHOLD
    if labels is not None:
        known = labels.where("quality IN (0, 1)").select("doc_id", "quality")
        steps = (
            passed.select("doc_id", "counts").join(known, "doc_id")
            .select("quality", F.floor(score("counts") * SCORE_STEPS).cast("int").alias("step"))
            .groupBy("quality", "step").count().toPandas()
        )
        seen = {
            q: np.bincount(part["step"], part["count"], SCORE_STEPS + 1) for q, part in steps.groupby("quality")
        }
        if len(seen) == 2:
            threshold = (best_threshold(seen[0], seen[1]) + 1) / SCORE_STEPS
    failed = base_failed(F.col("counts"))
    return (
        counted.withColumn("score", score("counts"))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (F.col("score") < threshold))
    )


def good_documents(docs: DataFrame, labels: DataFrame | None) -> DataFrame:
    """The rows of ``docs`` that the rules and the forest keep, with their columns unchanged.

    Null and empty texts fail the fixed rules. Repeated rows get equal verdicts.
    """
    counted = docs.select(
        "doc_id", F.struct(*(f"`{c}`" for c in docs.columns)).alias("document"), rule_counts("text").alias("counts")
    )
    return judged(stage(docs.sparkSession, counted, "quality"), labels).where("kept").select("document.*")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts and verdict of every document."""
    counted = table(spark, folder, "documents").select("doc_id", rule_counts("text").alias("counts"))
    return judged(stage(spark, counted, "quality"), table(spark, folder, "labels")).select(
        "doc_id", *(f"counts.{name}" for name in BASE_COUNTS), "base_failed", "kept", "score"
    )
