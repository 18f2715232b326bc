"""Pairs of similar items from inverted lists, without writing out all pairs of a long list."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from tidemark.llm.components import connected_components
from tidemark.sources.tables import stage

#: Lists up to this length give all their pairs.
SHORT_LIST = 50
#: Members nearest to a hub that are hubs in the next round.
NEXT_HUBS = 8
#: Members of a long list that one task compares others with.
BLOCK = 2000
#: Bits of a set's signature. Two sets agree on a bit with probability (1 + similarity) / 2.
BITS = 128
#: Standard errors by which two signatures may differ more than expected: about one similar pair in a million does.
ERRORS = 6
#: Odd factors, each of which puts the members of all sets in another order; the first member of a set gives a bit.
FACTORS = np.random.default_rng(6).integers(1 << 31, size=BITS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
#: Numbers signed at once, which keeps the work inside the processor's cache.
NUMBERS_AT_ONCE = 1 << 17
#: Allowance for rounded products, so that no pair at the limit is lost.
ROUNDING = 1e-6


def shared_lists(keyed: DataFrame) -> DataFrame:
    """(key, id, length) of the rows of ``keyed`` (key, id) whose key stands on more than one, stored."""
    # Stored, so that Spark knows its size and spares the other side a shuffle where few keys are shared.
    lengths = keyed.groupBy("key").agg(F.count("*").alias("length")).where("length > 1")
    lengths = stage(keyed.sparkSession, lengths, "list-lengths")
    return stage(keyed.sparkSession, keyed.join(lengths, "key").select("key", "id", "length"), "lists")


def short_list_pairs(
    lists: DataFrame, short_list: int = SHORT_LIST, alike: Callable[[Column, Column], Column] | None = None
) -> DataFrame:
    """Distinct (a, b), a < b, of ids that share a list of at most ``short_list`` members and may be ``alike``."""

    def later(ids: Column) -> Column:
        def others(a: Column, i: Column) -> Column:
            rest = F.slice(ids, i + 2, F.size(ids))
            return F.filter(rest, lambda b: alike(a, b)) if alike else rest

        return F.transform(ids, lambda a, i: F.transform(others(a, i), lambda b: F.struct(a.alias("a"), b.alias("b"))))

    return (
        lists.where(F.col("length") <= short_list)
        .groupBy("key").agg(F.array_sort(F.collect_set("id")).alias("ids"))
        .select(F.explode(F.flatten(later(F.col("ids")))).alias("pair"))
        .select("pair.a", "pair.b").distinct()
    )


def in_long_lists(lists: DataFrame, short_list: int = SHORT_LIST) -> DataFrame:
    """Distinct ids that stand in a list of more than ``short_list`` members."""
    return lists.where(F.col("length") > short_list).select("id").distinct()


def may_be_similar(a: Column, b: Column, least: float) -> Column:
    """Whether two sets (size, place) can have similarity ``least`` if the first member they share has these places.

    All they share stands at or behind it.
    """
    shared = F.least(a["size"] - a["place"], b["size"] - b["place"])
    return shared * (1 + least) >= least * (a["size"] + b["size"]) - ROUNDING


def hub_links(
    lists: DataFrame, similarity: Callable[[DataFrame], DataFrame], least: float, short_list: int = SHORT_LIST
) -> DataFrame:
    """Links (a, b) that hold most similar members of long lists together, for a few comparisons a member.

    Each member is compared with a hub of its list, first the member that
    stands in most of the long lists. ``similarity`` adds that column to pairs
    (a, b) and keeps them all. The members most like the hub are the next hubs: among copies of one
    text this leads to the copies with the fewest changes, which are similar to
    most that are similar to any. Members without a link yet are compared with
    them, until no more links are found. Where ``lists`` tell each member's ``size`` and ``place``
    (see :func:`rarest_members`), pairs that these rule out aren't compared.
    """
    spark = lists.sparkSession
    at = F.struct("size", "place") if "place" in lists.columns else F.lit(None).cast("struct<size: int, place: int>")
    may_be = F.coalesce(may_be_similar(F.col("at"), F.col("hub_at"), least), F.lit(True))
    members = lists.where(F.col("length") > short_list).select("key", "id", "length", at.alias("at"))
    standing = members.groupBy("id").agg(F.count("*").alias("lists"))
    first = F.min(F.struct(-F.col("lists"), "id", "at")).alias("first")
    hubs = members.join(standing, "id").groupBy("key").agg(first).select("key", F.col("first.id").alias("hub"), F.col("first.at").alias("hub_at"))
    links = None
    while True:
        around = stage(spark, members.join(hubs, "key").where((F.col("id") != F.col("hub")) & may_be).drop("hub_at"), "around-hubs")
        pairs = around.select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct()
        compared = stage(spark, similarity(pairs).select("a", "b", "similarity"), "hub-pairs")
        found = compared.where(F.col("similarity") >= least).select("a", "b")
        links = found if links is None else links.union(found)
        if found.isEmpty():
            return links
        linked = found.select(F.col("a").alias("id")).distinct()
        known = around.join(compared.select(F.col("a").alias("id"), F.col("b").alias("hub"), "similarity"), ["id", "hub"])
        nearest = Window.partitionBy("key").orderBy(F.desc("similarity"), "id")
        hubs = (
            known.where(F.col("similarity") >= least).withColumn("rank", F.row_number().over(nearest))
            .where(F.col("rank") <= NEXT_HUBS).select("key", F.col("id").alias("hub"), F.col("at").alias("hub_at"))
        )
        # The lists of one group of copies have the same hubs, so from here on one of each member will do: the one
        # whose hub is most like it, since a long list may hold several groups.
        members = (
            known.join(linked, "id", "left_anti")
            .groupBy("id").agg(F.max(F.struct("similarity", "length", "key", "at")).alias("nearest"))
            .select("id", "nearest.length", "nearest.key", "nearest.at")
        )


def with_components(members: DataFrame, components: DataFrame) -> DataFrame:
    """``members`` (id, …) with the ``component`` of each; an id without links is one of its own."""
    return members.join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))


def of_several_components(members: DataFrame) -> DataFrame:
    """The rows of ``members`` (key, component, …) whose key stands in more than one component."""
    ends = members.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return members.join(ends.where("low <> high").select("key"), "key", "left_semi")


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of :data:`BITS` bits, as 64-bit integers, for each set of numbers; no set may be empty."""
    numbers = np.concatenate(sets).astype(np.int64).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    numbers = (numbers >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *(len(s) for s in sets[:-1])])
    bits = np.empty((len(sets), BITS), dtype=np.uint8)
    for i, factor in enumerate(FACTORS):
        bits[:, i] = (np.minimum.reduceat(numbers * factor, starts) * np.uint32(0x9E3779B1)) >> np.uint32(31)
    return np.packbits(bits, axis=1).view(np.int64)


@F.pandas_udf(ArrayType(LongType()))
def signature(sets: pd.Series) -> pd.Series:
    """The :func:`signatures` of arrays of distinct numbers."""
    part = sets.str.len().cumsum() // NUMBERS_AT_ONCE
    signed = [row for rows in part.groupby(part).groups.values() for row in signatures(sets[rows].tolist())]
    return pd.Series(signed, index=sets.index, dtype=object)


def signatures_agree(a: Column, b: Column, least: float) -> Column:
    """Whether two signatures differ in no more bits than those of sets of similarity ``least`` do."""
    apart = sum((F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(BITS // 64)), F.lit(0))
    share = (1 - least) / 2
    return apart <= BITS * share + ERRORS * (BITS * share * (1 - share)) ** 0.5


def rarest_members(sets: DataFrame, least: float) -> DataFrame:
    """The rarest members of each set that similar sets can't all miss: (key, id, size, place, length).

    ``sets`` is (id, value) with arrays of distinct numbers. All of them are put in one order, the
    rarest first; ``place`` counts from 0. Two sets of similarity ``least`` have a member in common
    that stands this far in front in both. ``length`` is the number of sets that hold it.
    """
    held = sets.select("id", F.size("value").alias("size"), F.explode("value").alias("key"))
    lengths = held.groupBy("key").agg(F.count("*").alias("length"))
    order = Window.partitionBy("id").orderBy("length", "key")
    placed = held.join(lengths, "key").withColumn("place", F.row_number().over(order) - 1)
    return placed.where((F.col("length") > 1) & (F.col("size") - F.col("place") >= least * F.col("size") - ROUNDING))


def pairs_between_components(members: DataFrame, signatures: DataFrame, least: float) -> DataFrame:
    """Distinct (a, b) of different components that may be similar, by their rarest members (with ``component``).

    In each list the members outside its largest component meet all others. Long texts of one
    language share some rare members by chance; ``signatures`` (id, signature) tell them apart.
    """
    counted = members.groupBy("key", "component").agg(F.count("*").alias("n"))
    largest = counted.groupBy("key").agg(
        F.max(F.struct("n", "component"))["component"].alias("largest"),
        F.ceil(F.sum("n") / BLOCK).cast("int").alias("blocks"),
        F.count("*").alias("components"),
    )
    # Stored before the signatures come in, so that the wider rows are shuffled once.
    listed = stage(members.sparkSession, members.join(largest.where("components > 1").drop("components"), "key"), "open-members")
    listed = listed.join(signatures, "id")
    fields = F.struct("id", "size", "place", "component", "signature")
    # Long lists are dealt over several tasks.
    outside = listed.where("component <> largest").select(
        "key", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), fields.alias("a")
    )
    others = listed.select(
        "key", F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("block"), fields.alias("b")
    )
    met = outside.join(others, ["key", "block"]).where("a.component <> b.component")
    met = met.where(may_be_similar(F.col("a"), F.col("b"), least))
    met = met.where(signatures_agree(F.col("a.signature"), F.col("b.signature"), least))
    return met.select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b")).distinct()


def linked_components(
    lists: DataFrame,
    links: DataFrame,
    similarity: Callable[[DataFrame], DataFrame],
    sets_of: Callable[[DataFrame], DataFrame],
    least: float,
) -> DataFrame:
    """(id, component) by ``links`` (a, b) and by every link between members of one long list.

    Hubs hold most similar members of a long list together. Where a list still has several
    components, the sets of its members (``sets_of`` adds them as ``value`` to rows with an id)
    are listed by their rarest members, which tells texts on one template apart. Hubs of these
    lists come next, and at last all pairs of different components that may be similar are
    compared. So no link between components is passed over, however long the lists are, and
    pairs within a component need no comparison.
    """
    spark = lists.sparkSession
    links = stage(spark, links.union(hub_links(lists, similarity, least)), "links")
    components = stage(spark, connected_components(links), "list-components")
    open_lists = of_several_components(with_components(lists.where(F.col("length") > SHORT_LIST), components))
    unsettled = stage(spark, open_lists.select("id").distinct(), "unsettled")
    if unsettled.isEmpty():
        return components
    sets = stage(spark, sets_of(unsettled).withColumn("signature", signature("value")), "unsettled-sets")
    rarest = stage(spark, rarest_members(sets, least), "rarest-members")
    open_lists = of_several_components(with_components(rarest, components))
    links = stage(spark, links.union(hub_links(open_lists, similarity, least)), "links")
    components = stage(spark, connected_components(links), "list-components")
    between = pairs_between_components(with_components(rarest, components), sets.select("id", "signature"), least)
    found = similarity(stage(spark, between, "pairs-between")).where(F.col("similarity") >= least).select("a", "b")
    return connected_components(links.union(found))
