"""Language identification by error-correcting output codes.

Every language has a codeword of several bits. For each bit, a linear
classifier over hashed n-grams tells on which side a text falls. A text gets
the language whose codeword the answers fit best, where a bit counts the more
the better its classifier did on texts it had not seen, so single wrong
answers are outvoted. Where a second codeword fits nearly as well, the text is
flagged as ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tidemark.llm.common import table

#: Classes that the n-grams of one to four bytes are hashed into.
FEATURES = 1 << 13
#: Most labelled texts of a language that the classifiers learn from; the choice is by hash.
TEXTS_PER_LANGUAGE = 600
#: Bytes read at a time, so that a text of any length takes bounded memory.
CHUNK = 1 << 20
#: Below this lead over the second language a text is ambiguous.
CLEAR_LEAD = 0.2
UNKNOWN = "und"


def features(text: str) -> np.ndarray:
    """Square roots of the n-gram counts of a whole text in lower case, at length one."""
    data = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8)
    counts = np.zeros(FEATURES, np.int64)
    for start in range(0, len(data), CHUNK):
        part = data[start : start + CHUNK + 3].astype(np.uint32)
        gram = np.zeros(len(part), np.uint32)
        for n in range(1, 5):
            gram = gram[: len(part) - n + 1] * np.uint32(0x01000193) + part[n - 1 :] + np.uint32(n)
            # the last chunk ends the text; others leave grams that start in the next chunk to it
            mine = gram[:CHUNK]
            counts += np.bincount((mine * np.uint32(2654435761)) >> np.uint32(32 - 13), minlength=FEATURES)
    roots = np.sqrt(counts).astype(np.float32)
    return roots / np.linalg.norm(roots)


def codewords(languages: int) -> np.ndarray:
    """One row of +1 and -1 per language, any two of them far apart.

    Up to seven languages take every way to split them in two; more take
    random splits, whose distance grows with their number.
    """
    if languages <= 7:
        splits = range(1, max(2 ** (languages - 1), 2))
        return np.array([[1 if language == 0 or not (s >> (language - 1)) & 1 else -1 for s in splits] for language in range(languages)])
    bits = 10 * int(np.ceil(np.log2(languages)))
    rng = np.random.default_rng(7)
    tried = [rng.choice([-1, 1], (languages, bits)) for _ in range(50)]
    return max(tried, key=lambda c: bits - (c @ c.T - 2 * bits * np.eye(languages)).max())


@dataclass(frozen=True)
class LanguageModel:
    """Languages, their codewords, one weight vector per bit (the last entry is its offset), and each bit's say."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    say: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """(language, score from 0 to 1, ambiguous); ``und`` for a text that is null or has no letter."""
        if text is None or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, True
        answers = features(text) @ self.weights[:-1] + self.weights[-1]
        loss = (np.logaddexp(0, -self.codes * answers) * self.say).sum(axis=1)
        fit = np.exp(loss.min() - loss)
        fit /= fit.sum()
        order = np.argsort(-fit, kind="stable")
        second = fit[order[1]] if len(order) > 1 else 0.0
        return self.languages[order[0]], float(fit[order[0]]), bool(fit[order[0]] - second < CLEAR_LEAD)


def _learn_bits(x: np.ndarray, sides: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Logistic regressions of every column of ``sides`` (+1, -1) on ``x``, by accelerated gradient steps."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    weights = np.zeros((x.shape[1], sides.shape[1]), np.float32)
    ahead, rate = weights, np.float32(2.0)
    for i in range(rounds):
        pull = sides / (1 + np.exp(np.clip(sides * (x @ ahead), -30, 30)))
        moved = ahead + rate * (x.T @ pull / len(x) - 1e-5 * ahead)
        ahead = moved + np.float32(i / (i + 3)) * (moved - weights)
        weights = moved
    return weights


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id") -> LanguageModel:
    """Learn from rows with a text and a language, at most ``TEXTS_PER_LANGUAGE`` of each language.

    The driver gets the features of these texts, never the texts. Rows without
    letters teach nothing; without any row every text is ``und``.
    """
    known = labelled.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}")).select(
        F.col(lang).alias("lang"), F.col(text).alias("text"), F.xxhash64(key, text).alias("draw")
    )
    drawn = known.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("draw")))
    least = drawn.select("lang", "draw", "place").where(F.col("place") <= TEXTS_PER_LANGUAGE)

    @pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: features(t).astype(np.float16).tobytes())

    chosen = known.join(least.select("lang", "draw").distinct(), ["lang", "draw"], "left_semi")
    rows = chosen.select("lang", "draw", packed("text").alias("x")).orderBy("lang", "draw").collect()
    languages = sorted({r.lang for r in rows})
    codes = codewords(len(languages)) if languages else np.zeros((0, 1))
    if len(languages) < 2:
        return LanguageModel(languages, codes, np.zeros((FEATURES + 1, codes.shape[1]), np.float32), np.ones(codes.shape[1]))
    x = np.array([np.frombuffer(r.x, np.float16) for r in rows]).astype(np.float32)
    sides = codes[[languages.index(r.lang) for r in rows]].astype(np.float32)
    held = np.arange(len(rows)) % 5 == 0
    trial = _learn_bits(x[~held], sides[~held])
    right = ((x[held] @ trial[:-1] + trial[-1]) * sides[held] > 0).mean(axis=0).clip(0.51, 0.999)
    return LanguageModel(languages, codes, _learn_bits(x, sides), np.log(right / (1 - right)) / np.log(999))


def language_of(text: Column, model: LanguageModel) -> Column:
    """(lang_pred, score, ambiguous) of a text column."""

    @pandas_udf("lang_pred string, score double, ambiguous boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score", "ambiguous"])

    return predict(text)


def with_language(rows: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``rows`` with a column ``language`` (lang_pred, score, ambiguous) for their whole texts; one of that name is replaced."""
    return rows.withColumn("language", language_of(F.col(text), model))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document of ``folder``, learnt from three quarters of those that state one."""
    documents = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_languages(documents.where(~held_out))
    return with_language(documents, model).select("doc_id", held_out.alias("held_out"), "language.*")
