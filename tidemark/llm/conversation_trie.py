"""What conversations share: a tree of their common beginnings.

Every distinct beginning of a conversation (its first d turns) is a node. The
conversations are put in the order of their turns' digests, which puts those
with a common beginning side by side, and cut into shards of bounded size.
Each shard writes its part of the tree as balanced parentheses. The matching
close of a node delimits its subtree, so leaves are counted by rank and
savings read off cumulative sums. Only the nodes on a path between two
neighbouring shards stand in more than one; their sums are added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.sources.tables import stage

#: Bytes that stand for one turn in a conversation's path.
DIGEST = 16
#: Distinct conversations in one shard.
SHARD_PATHS = 50_000
#: Parentheses in one block of the search for a matching close.
BLOCK = 64
NODE_SCHEMA = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_chars long, "
    "ends_sha256 string, node binary, parent binary"
)
PATH_SCHEMA = "path binary, chars array<int>, conv_id long, copies long, ends_sha256 string"
NOTHING = hashlib.sha256(b"").hexdigest()


def conversation_paths(turns: DataFrame, members: DataFrame) -> DataFrame:
    """(conv_id, path, chars): the digests and lengths of each conversation's turns, in order.

    Turns are ordered by ``turn``, null first, then role and text. The texts
    themselves are not kept: a conversation takes 20 bytes a turn from here on.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    parts = turns.where("conv_id IS NOT NULL").select(
        "conv_id", F.struct("turn", F.md5(role).alias("r"), digest.alias("digest"), F.length(text).alias("chars")).alias("t")
    )
    paths = parts.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t"))
    joined = F.unhex(F.array_join(F.transform("t.digest", lambda d: F.hex(d)), ""))
    paths = paths.select("conv_id", joined.alias("path"), F.col("t.chars").alias("chars"))
    silent = members.select("conv_id").where("conv_id IS NOT NULL").distinct().join(paths, "conv_id", "left_anti")
    return paths.unionByName(silent.select("conv_id", F.lit(b"").alias("path"), F.array().cast("array<int>").alias("chars")))


def _merge_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per path from rows sorted by path and conv_id; a group of any size passes through as a stream."""
    current, chars, least, copies, ends = None, None, None, 0, None
    schema = pa.schema([("path", pa.binary()), ("chars", pa.list_(pa.int32())), ("conv_id", pa.int64()), ("copies", pa.int64()), ("ends_sha256", pa.string())])
    for batch in batches:
        done = []
        paths, lengths, ids = (batch.column(c) for c in ("path", "chars", "conv_id"))
        for i, (path, conv) in enumerate(zip(paths.to_pylist(), ids.to_pylist())):
            if path != current:
                if current is not None:
                    done.append((current, chars, least, copies, ends.hexdigest()))
                current, chars, least, copies, ends = path, lengths[i].as_py(), conv, 0, hashlib.sha256()
            ends.update((b"," if copies else b"") + str(conv).encode())
            copies += 1
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), schema)], schema=schema)
    if current is not None:
        last = (current, chars, least, copies, ends.hexdigest())
        yield pa.RecordBatch.from_arrays([pa.array([c], f.type) for c, f in zip(last, schema)], schema=schema)


def _common(a: bytes | None, b: bytes | None) -> int:
    """Turns that two paths have in common; -1 if there is no such path."""
    if a is None or b is None:
        return -1
    d, least = 0, min(len(a), len(b))
    while d < least and a[d : d + DIGEST] == b[d : d + DIGEST]:
        d += DIGEST
    return d // DIGEST


def find_close(excess: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """Position of the parenthesis that closes each one in ``opens``: the first later one with a smaller excess.

    The least excess of each block tells whether the close can lie in it, so
    whole blocks are passed over; only the first and the last block are read.
    """
    blocks = -(-len(excess) // BLOCK)
    padded = np.full((blocks + 1) * BLOCK, np.iinfo(np.int64).min)
    padded[: len(excess)] = excess
    least = padded.reshape(-1, BLOCK).min(axis=1)
    close, target = np.full(len(opens), -1), excess[opens] - 1

    def read(active: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Look for the close from ``at`` to the end of that block; returns those without one."""
        end = (at // BLOCK + 1) * BLOCK
        while len(active):
            inside = at < end
            active, at, end = active[inside], at[inside], end[inside]
            found = padded[at] <= target[active]
            close[active[found]] = at[found]
            active, at, end = active[~found], at[~found] + 1, end[~found]
        return np.flatnonzero(close < 0)

    left = read(np.arange(len(opens)), opens + 1)
    block = opens[left] // BLOCK + 1
    while True:
        passing = least[block] > target[left]
        if not passing.any():
            break
        block[passing] += 1
    read(left, block * BLOCK)
    return close


def shard_nodes(paths: pa.Table, before: bytes | None, after: bytes | None) -> pa.Table:
    """The tree nodes of one shard; ``before`` and ``after`` are the neighbouring shards' nearest paths."""
    rows = sorted(zip(*(paths.column(c).to_pylist() for c in ("path", "chars", "conv_id", "copies", "ends_sha256"))), key=lambda r: r[0])
    signs, stack = [], []
    at, depth, chars, new, parent, least, copies, ends, keys, parent_keys = ([] for _ in range(10))
    previous, until_after = before, _common(rows[-1][0], after)
    for i, (path, lengths, conv, n, sha) in enumerate(rows):
        known = _common(previous, path)
        while len(stack) > (known + 1 if i else 0):
            stack.pop()
            signs.append(-1)
        for d in range(len(stack), len(path) // DIGEST + 1):
            parent.append(stack[-1] if stack else -1)
            stack.append(len(at))
            at.append(len(signs))
            signs.append(1)
            depth.append(d)
            chars.append(lengths[d - 1] if d else 0)
            new.append(d > known)
            # a node that a neighbouring shard has too
            shared = (i == 0 and d <= known) or (d <= until_after and path[: d * DIGEST] == rows[-1][0][: d * DIGEST])
            keys.append(hashlib.md5(path[: d * DIGEST]).digest() if shared else None)
            parent_keys.append(keys[parent[-1]] if d else None)
            least.append(np.iinfo(np.int64).max)
            copies.append(0)
            ends.append(NOTHING)
        here = stack[-1]
        least[here], copies[here], ends[here] = conv, n, sha
        previous = path
    last_end = at[stack[-1]]
    signs.extend([-1] * len(stack))

    signs, at, parent = np.array(signs), np.array(at), np.array(parent)
    chars, new, weight = np.array(chars, np.int64), np.array(new), np.zeros(len(signs), np.int64)
    close = find_close(np.cumsum(signs), at)

    def below(values: np.ndarray) -> np.ndarray:
        """Sum of ``values`` (one per position) from each node's open to its close."""
        total = np.concatenate([[0], np.cumsum(values)])
        return total[close] - total[at]

    leaf = np.append((signs[:-1] == 1) & (signs[1:] == -1), False)
    if after is not None and until_after == len(rows[-1][0]) // DIGEST:
        leaf[last_end] = False  # the next shard goes on from here
    weight[at] = copies
    members = below(weight)
    weight[at] = (members - new) * chars
    for v in range(len(at) - 1, 0, -1):
        least[parent[v]] = min(least[parent[v]], least[v])
    children = np.bincount(parent[(parent >= 0) & new], minlength=len(at))
    least = np.array(least)
    parents = pa.array(np.where(parent < 0, 0, least[parent]), mask=parent < 0)
    columns = [least, np.array(depth), parents, members, children, below(leaf.astype(np.int64)), below(weight)]
    out = [pa.array(c, pa.int64()) if isinstance(c, np.ndarray) else c for c in columns]
    out += [pa.array(ends, pa.string()), pa.array(keys, pa.binary()), pa.array(parent_keys, pa.binary())]
    return pa.table(out, names=[c.split()[0] for c in NODE_SCHEMA.split(", ")])


def _nodes_of_group(paths: pa.Table, edges: pa.Table) -> pa.Table:
    return shard_nodes(paths, edges.column("before")[0].as_py(), edges.column("after")[0].as_py())


def prefix_trie(turns: DataFrame, members: DataFrame | None = None, shard_paths: int = SHARD_PATHS) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    ``conv_id`` is the least conversation that starts so and ``depth`` the
    number of turns, so its turn ``depth`` holds the node's text. ``n_convs``
    counts the conversations that start so, ``n_children`` the ways they go on
    and ``n_leaves`` the different ends below. ``saved_chars`` is what storing
    each turn of the subtree once saves. ``ends_sha256`` is the digest of the
    comma-joined ids of the conversations that end here.

    Null roles and texts are empty; rows without a conv_id are left out.
    Repeated rows are turns of their own. ``members`` (conv_id) may name
    conversations without turns; they end at the root. Without any
    conversation there is no node. Other columns are ignored.
    """
    spark = turns.sparkSession
    paths = conversation_paths(turns, turns if members is None else members)
    merged = paths.repartition("path").sortWithinPartitions("path", "conv_id").mapInArrow(_merge_copies, PATH_SCHEMA)
    merged = stage(spark, merged, "conversation-paths")
    shards = merged.count() // shard_paths + 1
    cut = stage(spark, merged.repartitionByRange(shards, "path").withColumn("shard", F.spark_partition_id()), "conversation-shards")
    in_order = Window.orderBy("shard")  # one row per shard
    edges = cut.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last")).select(
        "shard", F.lag("last").over(in_order).alias("before"), F.lead("first").over(in_order).alias("after")
    )
    nodes = stage(spark, cut.groupBy("shard").cogroup(edges.groupBy("shard")).applyInArrow(_nodes_of_group, NODE_SCHEMA), "trie-nodes")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_chars")]
    ends = F.coalesce(F.max(F.when(F.col("ends_sha256") != NOTHING, F.col("ends_sha256"))), F.lit(NOTHING)).alias("ends_sha256")
    spines = nodes.where("node IS NOT NULL").groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.min("parent_conv_id").alias("parent_conv_id"), *sums, ends,
        F.first("parent").alias("parent"),
    )
    spines = stage(spark, spines, "trie-spines")
    inner = nodes.where("node IS NULL")
    rows = inner.where("parent IS NOT NULL").unionByName(spines.where("parent IS NOT NULL"))
    upper = spines.select(F.col("node").alias("parent"), F.col("conv_id").alias("_least"))
    rows = rows.join(upper, "parent").withColumn("parent_conv_id", F.col("_least")).drop("_least")
    alone = inner.where("parent IS NULL").unionByName(spines.where("parent IS NULL"))
    return rows.select(*alone.columns).unionByName(alone).drop("node", "parent")
