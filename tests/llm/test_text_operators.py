"""Text operators against brute-force versions, on small rows with nulls, repeats and odd texts made up here."""

from __future__ import annotations

import itertools
import os
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidemark.llm import inverted_lists, licenses, mixing, near_copies, packing, quality, repeated_passages
from tidemark.llm.tokens import WordEncoder

WORDS = "alpha beta gamma delta river stone cloud winter summer garden window letter paper silver golden market".split()


def prose(seed: int, words: int) -> str:
    picked = random.Random(seed).choices(WORDS, k=words)
    return " ".join(w + ("." if i % 9 == 8 else "") + str(seed * 31 + i) * (i % 5 == 0) for i, w in enumerate(picked))


@pytest.fixture(scope="module")
def docs(spark):
    base = prose(1, 200)
    near = base.replace("river", "lake", 1)
    rows = [
        (1, base, "a", 1), (2, near, "a", 2), (3, base, None, 3), (3, base, None, 3), (4, None, "b", 4), (5, "", "b", 5),
        (6, " \n\t ", "b", 6), (7, "one two", "c", 7), (8, "One  two", "c", 8), (None, prose(2, 120), "c", 9),
        (9, prose(3, 9000), "a", 10), (10, prose(4, 80) + "\n" + prose(5, 60), "b", 11), (11, prose(6, 90) + "\n" + prose(5, 60), "b", 12),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size long")


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string, source string, size long")


def test_near_copies_equal_pairwise_comparison(docs, empty):
    rows, hashes = docs.collect(), near_copies.WordHashes()
    sets = [set(near_copies.shingle_set(r.text, hashes).tolist()) for r in rows]
    group = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            group = [group[a] if g == group[b] else g for g in group]
    least = {g: min((r.doc_id for r, h in zip(rows, group) if h == g and r.doc_id is not None), default=None) for g in group}
    expected = sorted(((r.doc_id, len(s), least[g]) for r, s, g in zip(rows, sets, group)), key=str)
    assert sorted((tuple(r) for r in near_copies.near_copy_groups(docs).collect()), key=str) == expected
    assert near_copies.near_copy_groups(empty).count() == 0


def test_near_copies_among_many_texts_on_one_template(spark):
    template, rng, texts = prose(1, 300), random.Random(3), []
    for i in range(150):  # pairs with a text of their own
        own = prose(100 + i, 40)
        texts += [f"{template} {own}", f"{template} {own.rsplit(' ', rng.randrange(1, 6))[0]} end"]
    for i in range(3):  # large groups, each with a text of its own and small changes anywhere
        own = f"{template} {prose(500 + i, 80)}".split()
        for _ in range(70):
            changed = own.copy()
            for at in rng.sample(range(len(own)), rng.randrange(4)):
                changed[at] = f"w{rng.randrange(10**9)}"
            texts.append(" ".join(changed))
    hashes = near_copies.WordHashes()
    sets = [set(near_copies.shingle_set(t, hashes).tolist()) for t in texts]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    assert 100 < len(set(group)) < 200
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_copies.near_copy_groups(rows).collect()} == dict(enumerate(group))


def test_near_copies_in_one_large_group_of_changed_copies(spark):
    # Copies made up for the test; many are similar to a few others only, none of them near the middle of the group.
    rng, texts = random.Random(2), []
    for _ in range(400):
        copy = [f"w{i}" for i in range(300)]
        for at in rng.sample(range(300), rng.randrange(3, 7)):
            copy[at] = f"x{rng.randrange(10**9)}"
        texts.append(" ".join(copy))
    hashes = near_copies.WordHashes()
    sets = [set(near_copies.shingle_set(t, hashes).tolist()) for t in texts]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_copies.near_copy_groups(rows).collect()} == dict(enumerate(group))


def test_packing_is_an_exact_round_trip(docs, empty):
    tokenizer = packing.default_tokenizer()
    encode = WordEncoder(tokenizer).exact.encode
    pieces = packing.pack_documents(docs, tokenizer, 512).toPandas().sort_values(["sequence_id", "offset"])
    ends = pieces.groupby("sequence_id")["length"].cumsum()
    assert (pieces["offset"] == ends - pieces["length"]).all() and ends.max() <= 512
    got = sorted(
        np.frombuffer(b"".join(part.sort_values("piece")["token_ids"]), "<u4").tolist()
        for _, part in pieces[~pieces["doc_id"].isin([3])].groupby("doc_id", dropna=False)
    )
    want = sorted(encode(r.text or "", add_special_tokens=False).ids + [1] for r in docs.collect() if r.doc_id != 3)
    assert got == want
    assert packing.pack_documents(empty, tokenizer).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_packed_lengths_cover_the_histogram(seed):
    values, counts = np.unique(np.random.default_rng(seed).integers(1, 60, 80), return_counts=True)
    histogram = dict(zip(values.tolist(), counts.tolist()))
    used: dict[int, int] = {}
    for filling, times in (packing_of := packing.pack_lengths(histogram, 64)):
        assert sum(length * k for length, k in filling.items()) <= 64
        for length, k in filling.items():
            used[length] = used.get(length, 0) + k * times
    counts = np.zeros(65, dtype=int)
    counts[list(histogram)] = list(histogram.values())
    assert used == histogram and sum(n for _, n in packing_of) <= packing.least_bins(counts) + 2


def test_word_encoder_agrees_with_the_defining_library():
    encoder = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = ["It's DON'T 3.14", "l'été ÀÉ x\u0301 e\u0301a ½", "", None, "日本 Σας ΑΣ", "a\x00b <|endoftext|> c", "a\xa0b\u2009c", "%%% a.b,c"]
    rng = random.Random(7)
    texts += ["".join(rng.choices([" ", "a", *map(chr, range(0xC0, 0x250))], k=12)) for _ in range(2000)]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert ids.tolist() == encoder.exact.encode(text or "", add_special_tokens=False).ids


def test_mix_meets_targets_and_limits(docs, empty):
    mixed = mixing.mix_sources(mixing.with_size(docs, "doc_id", "source")).toPandas()
    assert len(mixed) == docs.count() and mixed["copies"].between(0, 3).all()
    targets = mixed.drop_duplicates(["source_size", "target"])
    assert (targets["target"] <= 3 * targets["source_size"] + 1e-6).all()
    assert targets["target"].sum() == pytest.approx(mixed["size"].sum())
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.mixed_documents(empty).count() == 0


def test_rule_counts_equal_slow_ones():
    text = "a b c a b c\nx $ y\nx $ y\n\n \n" + "Q" * 5
    words = text.split()
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    assert quality.text_counts(text)[:5] == (len(words), len("".join(words)), 2, 1, len(inside))
    assert quality.text_counts(None) == (0,) * len(quality.COUNTS)


def test_quality_keeps_columns_and_drops_fragments(docs, empty, spark):
    labels = spark.createDataFrame([(1, 1), (4, 0), (7, None)], "doc_id long, quality int")
    kept = quality.good_documents(docs, labels)
    assert kept.columns == docs.columns and not {4, 5, 6, 7, 8} & {r.doc_id for r in kept.collect()}
    assert quality.good_documents(empty, labels).count() == 0


def jaccard(a: str, b: str) -> float:
    x, y = ({t[i : i + 5] for i in range(max(1, len(t) - 4))} for t in (a, b))
    return len(x & y) / len(x | y)


def test_unlike_members_of_a_long_list_are_not_compared(spark):
    # Made up for the test: sets that share a few of their rare members by chance, and some similar pairs.
    rng = random.Random(8)
    sets = {i: set(rng.sample(range(3000), 200)) for i in range(300)}
    for i in range(0, 40, 2):
        sets[i + 1] = set(sorted(sets[i])[:-8]) | {5000 + i}
    stored = spark.createDataFrame([(i, sorted(s)) for i, s in sets.items()], "id long, value array<long>").cache()
    compared = []

    def similarity(pairs):
        compared.append(pairs.count())
        a, b = (stored.select(F.col("id").alias(x), F.col("value").alias(f"value_{x}")) for x in "ab")
        both = F.size(F.array_intersect("value_a", "value_b"))
        return pairs.join(a, "a").join(b, "b").withColumn("similarity", both / (F.size("value_a") + F.size("value_b") - both))

    lists = stored.select(F.lit(1).alias("key"), "id", F.lit(300).alias("length"))
    links = spark.createDataFrame([], "a long, b long")
    groups = inverted_lists.linked_components(lists, links, similarity, lambda ids: stored.join(ids, "id"), 0.8)
    assert {(r.id, r.component) for r in groups.collect()} == {(i, i // 2 * 2) for i in range(40)}
    assert sum(compared) < 2000


def test_mix_takes_whole_rows(spark):
    rows = [(i, f"w {i} " * (i % 9), "ab"[i % 3 == 0], i) for i in range(300)] + [(None, "x y", None, 7), (5, None, "a", 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies long")
    mixed = mixing.mixed_documents(docs).collect()
    words = {s: sum(len((r.text or "").split()) for r in mixed if r.source == s) for s in ("a", "b")}
    sized = mixing.mix_sources(mixing.with_size(docs, "doc_id", "source")).toPandas()
    targets = sized.assign(source=[d["source"] for d in sized["document"]]).groupby("source")["target"].first()
    assert {tuple(r) for r in mixed} <= set(rows) and max(mixed.count(r) for r in set(mixed)) <= 3
    assert all(abs(words[s] - targets[s]) <= 20 for s in words)


def test_repeated_passages_go_once(docs, empty):
    cut = {r.doc_id: r.text for r in repeated_passages.without_repeated_passages(docs).collect()}
    assert cut[1] == prose(1, 200) and len(cut[3]) < 40 and prose(5, 60) in cut[10]
    assert len(cut[11]) < len(prose(6, 90)) + 60 and cut[4] is None
    assert repeated_passages.without_repeated_passages(empty).count() == 0
    for text in (prose(1, 50), "a. b!\n\nc", " x", "...", "é\n", "." * 300_000 + "x"):
        assert "".join(repeated_passages.sentences(text)) == text


def test_passages_repeat_whatever_their_sentences(spark):
    # Texts made up for the test; no word stands twice in a passage.
    def words(name: str, count: int) -> str:
        return " ".join(f"{name}{i}" for i in range(count))

    two_long, inside, short = f"{words('a', 30)}. {words('b', 30)}.", words("c", 50), f"{words('d', 14)}."
    chinese = "".join(chr(0x4E00 + 7 * i) + "。" * (i % 20 == 19) for i in range(60))
    texts = [
        f"{words('e', 20)}. {two_long} {words('f', 20)}.", f"{words('g', 20)}. {two_long} {words('h', 20)}.",
        f"{words('i', 9)} {inside} {words('j', 9)}.", f"{words('k', 9)} {inside} {words('l', 9)}.",
        short, short, "始。" + chinese, "终。" + chinese, "so " * 100,
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    cut = {r.doc_id: r.text for r in repeated_passages.without_repeated_passages(rows).collect()}
    assert [cut[i] for i in (0, 2, 4, 6)] == [texts[i] for i in (0, 2, 4, 6)]
    assert cut[1] == f"{words('g', 20)}. {words('h', 20)}."
    left = cut[3].split()
    assert len(left) <= 18 + 25 and {f"k{i}" for i in range(9)} < set(left) and left[-1] == "l8."
    assert cut[5] == "" and cut[7] == "终。" and len(cut[8].split()) >= 25


def test_license_notices_and_their_differences():
    text = "Plain words.\nLicensed under CC BY-NC 4.0.\nA driver's license is needed."
    assert [(x[0], text[x[1] :].split("\n")[0], x[4]) for x in licenses.notices(text)] == [("CC-BY-NC", "Licensed under CC BY-NC 4.0.", ["* -> 4.0"])]
    assert licenses.notices(None) == []


def test_license_notices_across_lines_and_side_by_side():
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal"""
    bsd = """# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions are met:"""
    gpl = """ * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation."""
    for name, text in {"MIT-grant": mit, "BSD": bsd, "GPL-grant": gpl}.items():
        found = licenses.notices(f"Some words before.\n\n{text}\nSome words after.")
        assert [(x[0], x[1], x[2], x[4]) for x in found] == [(name, 20, "\n".join(text.split("\n")[:2]), [])]
    line = "Code: released under the MIT License. Texts: licensed under CC BY-SA 4.0."
    assert [(x[0], x[4]) for x in licenses.notices(line)] == [("MIT", []), ("CC-BY-SA", ["* -> 4.0"])]
    assert [x[0] for x in licenses.notices("Licensed, as we said at length on another page of ours, under CC BY 4.0.")] == ["CC-BY"]
