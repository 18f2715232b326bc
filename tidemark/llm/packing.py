"""Pack tokenized documents into as few fixed-length sequences as possible, by bin completion.

Only the lengths decide how pieces share sequences, and there are at most
``capacity`` different ones, however many documents there are. So the search
runs on the count of pieces per length: around the largest length left, find a
filling with the least waste, use it as often as the counts allow, go on. A
search over other fillings follows while the bounds leave room for a better
packing. Spark then deals the sequences out: the pieces of each length are
numbered, and a piece's number gives its sequence and its place there.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import salt, ship_file, shipped_file, table
from tidemark.llm.tokens import word_encoder
from tidemark.sources.tables import stage

CAPACITY = 4096
#: Id that ends each document.
END_OF_DOCUMENT = 1
#: Cells that the pieces of one length are spread over while they are numbered.
SALTS = 32
#: Fillings that the search may try after its first packing.
EFFORT = 20_000
#: Texts encoded at once in a task.
TEXTS_AT_ONCE = 256

Filling = dict[int, int]


def least_bins(counts: np.ndarray) -> int:
    """A lower bound on the sequences that pieces with ``counts[length]`` need.

    Pieces over half the capacity need one each; for every cut-off k, pieces
    longer than ``capacity - k`` can't take in any piece of k or more.
    """
    capacity = len(counts) - 1
    lengths = np.arange(capacity + 1)
    n, words = np.append(np.cumsum(counts), 0), np.append(np.cumsum(counts * lengths), 0)
    k = np.arange(0, capacity // 2 + 1)
    alone = n[capacity] - n[capacity - k]
    halves, half_words = n[capacity - k] - n[capacity // 2], words[capacity - k] - words[capacity // 2]
    small = words[capacity // 2] - np.where(k > 0, words[k - 1], 0)
    return int((alone + halves + np.maximum(0, -((halves * capacity - half_words - small) // capacity))).max())


def complete(counts: np.ndarray, room: int) -> list[int]:
    """Lengths that fill ``room``: one or two exact pieces as soon as there are such, else the largest that fits."""
    counts, filling = counts[: room + 1].copy(), []
    while room > 0:
        if counts[room]:
            return [*filling, room]
        large = np.arange(room - 1, (room - 1) // 2, -1)
        pairs = large[(counts[large] > 0) & (counts[room - large] > (large == room - large))]
        if pairs.size:
            return [*filling, int(pairs[0]), int(room - pairs[0])]
        fits = np.flatnonzero(counts[:room])
        if not fits.size:
            break
        length = int(fits[-1])
        times = max(1, min(int(counts[length]), room // length) - 1)
        filling += [length] * times
        counts[length] -= times
        room -= length * times
    return filling


def fillings(counts: np.ndarray, width: int = 4) -> Iterator[Filling]:
    """Ways to fill a sequence around the largest piece left, least waste first.

    A piece that fits the room exactly beats every other filling, so it stands
    alone. Otherwise each of the largest pieces that fit is completed in turn;
    a filling with room for a further piece never appears, since the one with
    that piece added is better.
    """
    capacity, largest = len(counts) - 1, int(np.flatnonzero(counts)[-1])
    counts[largest] -= 1
    room = capacity - largest
    fits = [room] if counts[room] and room else np.flatnonzero(counts[: room + 1])[::-1][:width].tolist()
    found = []
    for length in fits:
        counts[length] -= 1
        found.append([largest, length, *complete(counts, room - length)])
        counts[length] += 1
    counts[largest] += 1
    for filling in sorted(found, key=lambda x: (-sum(x), len(x))) or [[largest]]:
        yield {length: filling.count(length) for length in dict.fromkeys(filling)}


def pack_lengths(histogram: dict[int, int], capacity: int = CAPACITY, effort: int = EFFORT) -> list[tuple[Filling, int]]:
    """Fillings (pieces by length) with how often each is used, covering ``histogram`` exactly.

    The first descent takes the best fit throughout and gives the first
    solution. Then the search goes back to other fillings, leaving a branch as
    soon as its waste rules out saving a sequence, until the lower bound is
    met or ``effort`` more fillings have been tried.
    """
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in histogram.items():
        counts[length] = count
    if not counts.any():
        return []
    total, least = int((counts * np.arange(capacity + 1)).sum()), least_bins(counts)
    best: list[tuple[Filling, int]] = []
    best_bins, waste, bins, steps = 0, 0, 0, 0
    branches, taken = [fillings(counts)], []
    while branches and steps < effort:
        if len(taken) == len(branches):  # back at a branch whose last filling is done with
            filling, times, wasted = taken.pop()
            for length, k in filling.items():
                counts[length] += k * times
            waste, bins = waste - wasted, bins - times
        steps += bool(best)
        filling = next(branches[-1], None)
        if filling is None:
            branches.pop()
            continue
        times = min(int(counts[length]) // k for length, k in filling.items())
        wasted = times * (capacity - sum(length * k for length, k in filling.items()))
        if best and total + waste + wasted > (best_bins - 1) * capacity:
            continue
        for length, k in filling.items():
            counts[length] -= k * times
        taken.append((filling, times, wasted))
        waste, bins = waste + wasted, bins + times
        if counts.any():
            branches.append(fillings(counts))
            continue
        best, best_bins = [(f, n) for f, n, _ in taken], bins
        if bins <= least:
            break
    return best


def tokenized(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of at most ``capacity`` tokens: doc_id, piece, start, length, token_ids.

    ``token_ids`` holds little-endian unsigned 32-bit integers. A document is
    its text's ids and then ``END_OF_DOCUMENT``; a null or empty text has that
    one alone.
    """
    name = ship_file(docs.sparkSession, tokenizer)
    ids_of = docs.select("doc_id", "text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(shipped_file(name))
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                rows = []
                for doc_id, ids in zip(part.column(0).to_pylist(), encoder.encode(part.column(1).to_pylist()), strict=True):
                    ids = np.append(ids, END_OF_DOCUMENT).astype("<u4")
                    for start in range(0, len(ids), capacity):
                        cut = ids[start : start + capacity]
                        rows.append((doc_id, start // capacity, start, len(cut), cut.tobytes()))
                columns = zip(*rows, strict=True)
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                    ["doc_id", "piece", "start", "length", "token_ids"],
                )

    return ids_of.mapInArrow(encode, "doc_id long, piece int, start long, length long, token_ids binary")


class Places:
    """Where the n-th piece of each length goes, for a packing of lengths."""

    def __init__(self, packing: list[tuple[Filling, int]]):
        runs, first, sequence = [], {}, 0
        for filling, times in packing:
            offset = 0
            for length, k in filling.items():
                runs.append((length, first.get(length, 0), k, sequence, offset))
                first[length] = first.get(length, 0) + k * times
                offset += length * k
            sequence += times
        table = np.array(sorted(runs), dtype=np.int64).reshape(-1, 5)
        self.length, self.first, self.together, self.sequence, self.offset = table.T.copy()

    def find(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(sequence, offset) of pieces by length and number within it."""
        run, sequence, offset = np.zeros((3, len(length)), dtype=np.int64)
        for value in np.unique(length):
            low, high = np.searchsorted(self.length, [value, value + 1])
            here = length == value
            run[here] = low + np.searchsorted(self.first[low:high], number[here], side="right") - 1
        within, together = number - self.first[run], self.together[run]
        sequence = self.sequence[run] + within // together
        offset = self.offset[run] + within % together * length
        return sequence, offset


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences of at most ``capacity`` tokens.

    Returns one row per piece: doc_id, piece, start, length, token_ids,
    sequence_id and offset (the piece's place in its sequence, without gaps).
    Only documents over ``capacity`` are cut. Repeated rows are packed as
    documents of their own; an empty table gives no rows.
    """
    spark = docs.sparkSession
    everything = stage(spark, tokenized(docs, tokenizer, capacity), "pack-pieces")
    # A full piece is a sequence of its own and needs no number among its like. The copy is stored, so its row ids are firm.
    alone = everything.where(F.col("length") == capacity).select(
        "*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    pieces = everything.where(F.col("length") < capacity).withColumn("_salt", salt(SALTS, F.col("doc_id"), F.col("piece")))
    # At most capacity * SALTS rows, whatever the number of documents.
    cells = pieces.groupBy("length", "_salt").count().toPandas()
    packing = pack_lengths(cells.groupby("length")["count"].sum().to_dict(), capacity)
    before = np.zeros((capacity + 1, SALTS), dtype=np.int64)
    before[cells["length"].to_numpy(int), cells["_salt"].to_numpy(int)] = cells["count"]
    before = np.cumsum(before, axis=1) - before
    known = spark.sparkContext.broadcast((Places(packing), before))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, cell: pd.Series, number: pd.Series) -> pd.DataFrame:
        places, earlier = known.value
        lengths = length.to_numpy(np.int64)
        sequence, offset = places.find(lengths, earlier[lengths, cell.to_numpy()] + number.to_numpy(np.int64))
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    number = F.row_number().over(Window.partitionBy("length", "_salt").orderBy("doc_id", "piece")) - 1
    return (
        pieces.withColumn("_number", number)
        .withColumn("_place", place("length", "_salt", "_number"))
        .select("doc_id", "piece", "start", "length", "token_ids", "_place.sequence_id", "_place.offset")
        .union(alone)
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place and checksum of every piece of ``documents`` in sequences of 4096 tokens."""
    packed = pack_documents(table(spark, folder, "documents"), default_tokenizer())
    return packed.select(
        "doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def default_tokenizer() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
