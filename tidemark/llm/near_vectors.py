"""Near-duplicate embeddings by range search on robustly pruned neighbour graphs.

Vectors of one label are dealt to the shards of their nearest centre and of all
that are nearly as close, and large shards are cut into blocks. Each block gets a flat graph in which a
vector keeps the neighbours that no closer neighbour stands in for; the lists
that a vector has in its shards are united. A search starts at the block's
medoid, goes greedily towards the query, and then widens along the graph as
long as it meets vectors within range. Every link is a cosine in double precision.

The share of links that this finds is measured against a plain comparison of
some vectors with all others (:func:`audited_recall`).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType

from tidemark.llm.common import salt, table
from tidemark.llm.components import connected_components
from tidemark.sources.tables import stage

COSINE = 0.93
#: Vectors per shard aimed at, centres kept at most, and vectors per block.
SHARD, MAX_CENTRES, BLOCK = 1000, 4096, 1000
#: Distance of two vectors that are just similar enough.
REACH = (2 - 2 * COSINE) ** 0.5
#: Vectors that the audit compares with all others, about.
AUDITED = 256
#: Vectors whose distances to all centres are held at once.
DEALT_AT_ONCE = 1024
#: Neighbours kept per vector, and how much closer to one of them another must be to be left out.
DEGREE, ALPHA = 24, 1.2
#: Vectors that a greedy search keeps in view.
BEAM = 8


@F.pandas_udf(BinaryType())
def unit_vector(vectors: pd.Series) -> pd.Series:
    """Vectors of length 1 in double precision; null for null, zero and not finite ones."""
    result = []
    for vector in vectors:
        values = np.array([np.nan] if vector is None else [np.nan if x is None else x for x in vector], dtype=float)
        largest = np.abs(values).max(initial=0)
        usable = np.isfinite(values).all() and largest > 0
        scaled = values / largest if usable else values
        result.append((scaled / np.linalg.norm(scaled)).tobytes() if usable else None)
    return pd.Series(result, dtype=object)


def stacked(vectors: pd.Series) -> np.ndarray:
    """One row per vector; shorter ones of a mixed table are filled up with zeros."""
    rows = [np.frombuffer(x) for x in vectors]
    matrix = np.zeros((len(rows), max(map(len, rows), default=1)))
    for i, row in enumerate(rows):
        matrix[i, : len(row)] = row
    return matrix


def near_centres(points: np.ndarray, centres: np.ndarray) -> list[np.ndarray]:
    """Places of the centres to whose shards each point belongs.

    Between two centres lies a border. A similar vector may lie beyond it if
    the point is no further from it than such vectors are apart in that one
    direction, which is :data:`REACH` over the root of the number of dimensions.
    """
    reach = REACH / max(points.shape[1], 1) ** 0.5
    width = min(points.shape[1], centres.shape[1])
    centres, result = centres[:, :width], []
    for first in range(0, len(points), DEALT_AT_ONCE):
        close = points[first : first + DEALT_AT_ONCE, :width] @ centres.T
        home = close.argmax(axis=1)
        apart = np.sqrt(np.maximum(2 - 2 * centres[home] @ centres.T, 0))
        behind = close[np.arange(len(close)), home][:, None] - close
        result += [np.flatnonzero(x) for x in behind <= reach * apart]
    return result


def pruned_graph(vectors: np.ndarray) -> list[np.ndarray]:
    """Neighbours of each vector after robust pruning, in both directions."""
    distance = np.sqrt(np.maximum(2 - 2 * vectors @ vectors.T, 0))
    neighbours: list[set[int]] = [set() for _ in vectors]
    for i, to in enumerate(distance):
        left = np.argsort(to)
        left = left[left != i]
        for _ in range(DEGREE):
            if not left.size:
                break
            nearest = int(left[0])
            neighbours[i].add(nearest)
            neighbours[nearest].add(i)
            left = left[1:]
            left = left[ALPHA * distance[nearest, left] > to[left]]
    return [np.array(sorted(x), dtype=np.int64) for x in neighbours]


def within_range(query: np.ndarray, vectors: np.ndarray, graph: list[np.ndarray], start: int, least: float) -> np.ndarray:
    """Places of the vectors that the search finds with a cosine of at least ``least``."""
    view = np.array([start])
    while True:
        seen = np.unique(np.concatenate([view, *(graph[i] for i in view)]))
        best = seen[np.argsort(-(vectors[seen] @ query), kind="stable")[:BEAM]]
        if np.array_equal(np.sort(best), np.sort(view)):
            break
        view = best
    found = edge = view[vectors[view] @ query >= least]
    while edge.size:
        around = np.setdiff1d(np.concatenate([graph[i] for i in edge]), found)
        edge = around[vectors[around] @ query >= least]
        found = np.union1d(found, edge)
    return found


def build(block: pd.DataFrame) -> pd.DataFrame:
    """Neighbour lists (id, near) of one block."""
    ids = block["id"].to_numpy()
    graph = pruned_graph(stacked(block["unit"]))
    return pd.DataFrame({"id": ids, "near": [ids[x] for x in graph]})


def search(key: tuple, nodes: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
    """(id, links, root) of each query with links in a block of a shard; ``root`` ties together what is connected here.

    ``links`` counts every copy of the vectors found. A pair that meets in several shards counts in the first alone.
    """
    columns = ["id", "links", "root"]
    if nodes.empty or queries.empty:
        return pd.DataFrame(columns=columns)
    nodes = nodes.sort_values("id", ignore_index=True)
    ids, vectors = nodes["id"].to_numpy(), stacked(nodes["unit"])
    place = pd.Series(np.arange(len(ids)), index=ids)
    graph = [place.reindex(x).dropna().to_numpy(np.int64) for x in nodes["near"]]
    copies, shard = nodes["copies"].to_numpy(), key[1]
    before = {x: number for number, x in enumerate(sorted({x for of in nodes["shards"] for x in of if x < shard}))}
    counted = np.zeros((len(ids), len(before)), dtype=bool)
    for i, of in enumerate(nodes["shards"]):
        counted[i, [before[x] for x in of if x < shard]] = True
    medoid = int(np.argmax(vectors @ vectors.mean(axis=0)))
    above: dict[int, int] = {}

    def top(x: int) -> int:
        while above.get(x, x) != x:
            x = above[x] = above.get(above[x], above[x])
        return x

    rows = []
    for query, of, vector in zip(queries["id"], queries["shards"], stacked(queries["unit"]), strict=True):
        found = within_range(vector, vectors, graph, medoid, COSINE)
        found = found[ids[found] != query]
        if found.size:
            met = counted[np.ix_(found, [before[x] for x in of if x in before])].any(axis=1)
            rows.append((query, int(copies[found[~met]].sum())))
            for other in ids[found]:
                a, b = top(query), top(int(other))
                above[max(a, b)] = min(a, b)
    return pd.DataFrame([(*x, top(x[0])) for x in rows], columns=columns)


def linked_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, n_links and component_id of each row of ``vectors`` (vec_id, embedding, label).

    Vectors are compared when their labels are equal and not null. Equal
    vectors count as links of each other but take part once. Null, zero and
    not finite vectors have no links. Vectors of another length than most are
    compared as if filled up with zeros.
    """
    spark = vectors.sparkSession
    units = vectors.select("vec_id", "label", unit_vector("embedding").alias("unit"))
    units = stage(spark, units.withColumn("id", F.when(F.expr("label IS NOT NULL AND unit IS NOT NULL"), F.xxhash64("label", "unit"))), "units")
    classes = units.where("id IS NOT NULL").groupBy("id").agg(
        F.min("vec_id").alias("first"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("unit").alias("unit")
    )
    classes = stage(spark, classes, "vector-classes")
    share = min(1.0, min(MAX_CENTRES, classes.count() / SHARD + 1) * 1.0 / max(classes.count(), 1))
    sample = classes.where(salt(1 << 30, F.col("id")) < int(share * (1 << 30))).select("label", "unit").toPandas()
    centres = spark.sparkContext.broadcast(
        {label: (part.index.to_numpy(), stacked(part["unit"])) for label, part in sample.sort_values("unit", ignore_index=True).groupby("label")}
    )

    @F.pandas_udf(ArrayType(IntegerType()))
    def nearest(labels: pd.Series, points: pd.Series) -> pd.Series:
        result = pd.Series([[0]] * len(labels), index=labels.index, dtype=object)
        for label, part in points.groupby(labels):
            if label in centres.value:
                numbers, known = centres.value[label]
                closest = near_centres(stacked(part), known)
                result[part.index] = pd.Series([numbers[x].tolist() for x in closest], index=part.index, dtype=object)
        return result

    dealt = classes.select("id", "label", "unit", "copies", nearest("label", "unit").alias("shards"))
    dealt = stage(spark, dealt.withColumn("shard", F.explode("shards")), "shards")
    blocks = dealt.groupBy("label", "shard").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    nodes = dealt.join(blocks, ["label", "shard"]).withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    lists = nodes.groupBy("label", "shard", "block").applyInPandas(build, "id long, near array<long>")
    united = lists.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))
    nodes = stage(spark, nodes.join(united, "id"), "vector-graph")
    # Each block of queries meets each block of its shard, so no task sees more than two blocks.
    sides = ["label", "shard", "block", "other"]
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    held = nodes.select("label", "shard", "block", every.alias("other"), "id", "unit", "near", "copies", "shards")
    asked = nodes.select("label", "shard", every.alias("block"), F.col("block").alias("other"), "id", "unit", "shards")
    found = stage(
        spark, held.groupBy(*sides).cogroup(asked.groupBy(*sides)).applyInPandas(search, "id long, links long, root long"), "vector-links"
    )
    linked = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    grouped = classes.join(linked, "id", "left").withColumn("component", F.coalesce("component", "id"))
    least = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = grouped.join(least, "component").join(counts, "id", "left").select(
        "id", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    return units.join(named, "id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )


def audited_recall(vectors: DataFrame, linked: DataFrame, queries: int = AUDITED) -> float | None:
    """Share of its true links that ``linked`` (vec_id, n_links) gives a vector, on average; None if none has links.

    About ``queries`` vectors, picked by a hash of vec_id, are compared with
    all of ``vectors`` (vec_id, embedding, label).
    """
    units = vectors.select("vec_id", "label", unit_vector("embedding").alias("unit")).where("label IS NOT NULL AND unit IS NOT NULL")
    share = min(1.0, queries / max(units.count(), 1))
    asked = units.where(salt(1 << 30, F.col("vec_id")) < int(share * (1 << 30))).toPandas().drop_duplicates("vec_id")
    if asked.empty:
        return None

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        by_label = {label: (part["vec_id"].to_numpy(), stacked(part["unit"])) for label, part in asked.groupby("label")}
        for batch in batches:
            for label, part in batch.groupby("label"):
                if label in by_label:
                    ids, wanted = by_label[label]
                    held = stacked(part["unit"])
                    width = min(held.shape[1], wanted.shape[1])
                    links = (wanted[:, :width] @ held[:, :width].T >= COSINE).sum(axis=1)
                    yield pd.DataFrame({"vec_id": ids, "links": links})

    kind = vectors.schema["vec_id"].dataType.simpleString()
    true = units.mapInPandas(compare, f"vec_id {kind}, links long").groupBy("vec_id").agg((F.sum("links") - 1).alias("links"))
    found = linked.groupBy("vec_id").agg(F.max("n_links").alias("n_links"))
    return found.join(true.where("links > 0"), "vec_id").agg(F.avg(F.least(F.lit(1.0), F.col("n_links") / F.col("links")))).first()[0]


def vector_report(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every embedding, whether it is the one to keep, and the audited share of links found."""
    vectors = table(spark, folder, "embeddings")
    linked = stage(spark, linked_vectors(vectors), "linked-vectors")
    recall = F.lit(audited_recall(vectors, linked)).cast("double")
    return linked.withColumn("kept", F.expr("vec_id <=> component_id")).withColumn("recall", recall)
