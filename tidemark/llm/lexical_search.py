"""Ranked lexical search: for each query text, the documents whose terms match it best.

One pass over the documents keeps the occurrences of the queries' terms. The
documents are then searched in shards of bounded size. Each shard has one list
per term, in order of the term's impact on a document's score. The Best
Position Algorithm reads a query's lists from the top, looks each new document
up in all of them, and notes every position it has seen. What an unseen
document can still score is bounded by the impacts at the end of the unbroken
run of seen positions in each list. Once the bound lies below the score of the
last wanted document, the rest needs no reading.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import table
from tidemark.sources.tables import stage

#: Documents searched at once.
SHARD_DOCUMENTS = 65_536
#: Queries whose terms are looked for in one pass over the documents.
QUERY_BLOCK = 5_000
#: ASCII letters in lower case; all other ASCII characters but digits part terms. Bytes of other characters stay.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))
HIT_SCHEMA = "item long, doc_id long, score long"


def terms(text: str | bytes | None) -> list[bytes]:
    """The terms of a whole text, in order, with repeats; none for null."""
    if text is None:
        return []
    return (text.encode() if isinstance(text, str) else text).translate(FOLD).split()


def _occurrences(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(doc_id, n, terms, counts) of each document with terms: their number, and the vocabulary terms among them."""
    schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("terms", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32()))])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, found, counts, offsets = [], [], [], [], [0]
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary())):
                words = terms(text.as_py())
                if not words:
                    continue
                seen = Counter(map(vocabulary.get, words))
                seen.pop(None, None)
                ids.append(doc)
                sizes.append(len(words))
                found.extend(seen.keys())
                counts.extend(seen.values())
                offsets.append(len(found))
            ends = pa.array(offsets, pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(v, pa.int32())) for v in (found, counts)]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), *lists], schema=schema)

    return documents.select("doc_id", "text").mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<int>")


class ImpactLists:
    """The documents of one shard by term: from the highest impact down, and for direct access by document."""

    def __init__(self, term: np.ndarray, doc: np.ndarray, impact: np.ndarray, documents: int, vocabulary: int):
        self.documents = documents
        by_impact = np.lexsort((doc, -impact, term))
        self.doc, self.impact = doc[by_impact], impact[by_impact]
        self.start = np.searchsorted(term[by_impact], np.arange(vocabulary + 1))
        key = term[by_impact].astype(np.int64) * documents + self.doc
        self.place = np.argsort(key, kind="stable")
        self.key = key[self.place]

    def look_up(self, term: int, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``docs`` the term's list holds, and their positions in it."""
        wanted = docs + term * self.documents
        at = np.minimum(np.searchsorted(self.key, wanted), len(self.key) - 1)
        held = self.key[at] == wanted
        return held, self.place[at[held]] - self.start[term]


def best_positions(lists: ImpactLists, query: list[tuple[int, int]], top: int, floor: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The ``top`` documents of a shard for a query of (term, repeats), as (documents, scores), ties included.

    Documents that score less than ``floor``, the last wanted score so far, may be missing.
    """
    query = [(t, n) for t, n in query if lists.start[t + 1] > lists.start[t]]
    size = [lists.start[t + 1] - lists.start[t] for t, _ in query]
    seen = [np.zeros(s + 1, bool) for s in size]  # the last position stays unseen and ends every run
    best = [0] * len(query)
    known = np.zeros(lists.documents, bool)
    docs, scores = np.empty(0, np.int64), np.empty(0, np.int64)
    step = 32
    while query:
        fresh = []
        for i, (t, _) in enumerate(query):
            upto = min(best[i] + step, size[i])
            fresh.append(lists.doc[lists.start[t] + best[i] : lists.start[t] + upto])
            seen[i][best[i] : upto] = True
        new = np.unique(np.concatenate(fresh))
        new = new[~known[new]]
        known[new] = True
        total = np.zeros(len(new), np.int64)
        bound = 0
        for i, (t, n) in enumerate(query):
            held, at = lists.look_up(t, new)
            total[held] += n * lists.impact[lists.start[t] + at]
            seen[i][at] = True
            best[i] += int(np.argmin(seen[i][best[i] :]))
            if best[i] < size[i]:
                bound += n * int(lists.impact[lists.start[t] + best[i]])
        docs, scores = np.concatenate([docs, new]), np.concatenate([scores, total])
        if len(scores) > top:
            kept = scores >= np.partition(scores, -top)[-top]
            docs, scores = docs[kept], scores[kept]
        last = max(floor, int(scores.min()) if len(scores) >= top else 0)
        if bound < last or bound == 0:
            break
        step *= 2
    return docs, scores


def _search(found: DataFrame, queries: list[list[tuple[int, int]]], weight: np.ndarray, n: int, total: int, top: int) -> DataFrame:
    """The best documents of each task for each query (by its place in ``queries``)."""
    schema = pa.schema([("item", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in queries]

        def search_shard(shard: list[pa.RecordBatch]) -> None:
            rows = pa.Table.from_batches(shard).combine_chunks()
            ids, size = rows.column("doc_id").to_numpy(), rows.column("n").to_numpy()
            per_doc = np.array(rows.column("terms").combine_chunks().value_lengths())
            term = rows.column("terms").combine_chunks().flatten().to_numpy().astype(np.int64)
            tf = rows.column("counts").combine_chunks().flatten().to_numpy().astype(np.int64)
            if not len(term):
                return
            doc = np.repeat(np.arange(len(ids)), per_doc)
            length = 25 + (75 * size * n) // total
            impact = weight[term] * ((1_000_000_000 * tf) // (1000 * tf + 8 * length[doc]))
            lists = ImpactLists(term, doc, impact, len(ids), len(weight))
            for q, query in enumerate(queries):
                floor = -best[q][-1][0] if len(best[q]) == top else 0
                docs, scores = best_positions(lists, query, top, floor)
                rows_of_query = best[q] + [(-int(s), int(ids[d])) for d, s in zip(docs, scores) if s > 0]
                best[q] = sorted(rows_of_query)[:top]

        shard, documents = [], 0
        for batch in batches:
            shard.append(batch)
            documents += batch.num_rows
            if documents >= SHARD_DOCUMENTS:
                search_shard(shard)
                shard, documents = [], 0
        if documents:
            search_shard(shard)
        hits = [(q, doc, -score) for q, hits_of in enumerate(best) for score, doc in hits_of]
        yield pa.RecordBatch.from_arrays([pa.array([h[i] for h in hits], pa.int64()) for i in range(3)], schema=schema)

    return found.mapInArrow(search, HIT_SCHEMA)


def _blocks(items: DataFrame) -> Iterator[list]:
    block = []
    for row in items.toLocalIterator():
        block.append(row)
        if len(block) == QUERY_BLOCK:
            yield block
            block = []
    if block:
        yield block


def ranked_search(documents: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` documents (doc_id, text) for each item (item_id, text): item_id, rank, doc_id, score.

    Terms are runs of ASCII letters (in lower case), digits and non-ASCII
    characters. A term weighs more the fewer documents hold it, and counts more
    the oftener it occurs in a document and the shorter that is. Equal scores
    are ranked by doc_id; documents without a common term are left out.

    Rows with the same item_id are one item with all their different texts. A
    null text has no terms. Repeated rows of one doc_id are ranked each on
    their own. Other columns are ignored; empty tables give no rows. Items are
    taken in blocks of ``QUERY_BLOCK``, so what is sent to the tasks is bounded.
    """
    spark = documents.sparkSession
    whole = items.groupBy("item_id").agg(F.array_join(F.array_sort(F.collect_set("text")), "\n").alias("text"))
    results = spark.createDataFrame([], items.select("item_id").schema.add("doc_id", "long").add("score", "long"))
    for block in _blocks(whole):
        vocabulary: dict[bytes, int] = {}
        queries = [[(vocabulary.setdefault(t, len(vocabulary)), n) for t, n in Counter(terms(row.text)).items()] for row in block]
        found = stage(spark, _occurrences(documents, vocabulary), "term-occurrences")
        n, total = found.agg(F.count("*"), F.sum("n")).first()
        if not n:
            break
        holding = np.zeros(len(vocabulary), np.int64)
        for term, df in found.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row per query term
            holding[term] = df
        weight = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * int(df) + 1))) for df in holding], np.int64)
        hits = _search(found, queries, weight, n, total, top)
        names = spark.createDataFrame([(i, row.item_id) for i, row in enumerate(block)], "item long, item_id " + whole.schema["item_id"].dataType.simpleString())
        results = results.unionByName(stage(spark, hits.join(names, "item").select("item_id", "doc_id", "score"), "search-hits"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return results.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents of ``folder`` nearest to each benchmark item."""
    return ranked_search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
