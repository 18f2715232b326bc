"""Lexical search and the conversation tree against brute force, languages on held-out texts; odd rows in each."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tidemark.llm import conversation_trie, language_id, lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_search(documents, items, top):
    """Scores of all documents for all items, term by term."""
    words = lambda text: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in TERM.findall(text or "")]
    counts = {d: Counter(words(t)) for d, t in documents}
    counts = {d: c for d, c in counts.items() if c}
    n, total = len(counts), sum(sum(c.values()) for c in counts.values())
    found = []
    for item, text in items:
        scores = []
        for doc, c in counts.items():
            m, score = 25 + (75 * sum(c.values()) * n) // total, 0
            for w in words(text):
                df = sum(w in other for other in counts.values())
                score += math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) * ((10**9 * c[w]) // (1000 * c[w] + 8 * m))
            scores += [(-score, doc)] if score else []
        found += [(item, i + 1, doc, -s) for i, (s, doc) in enumerate(sorted(scores)[:top])]
    return sorted(found)


@pytest.mark.parametrize("shard", [7, 1000])
def test_search_equals_scoring_everything(spark, monkeypatch, shard):
    monkeypatch.setattr(lexical_search, "SHARD_DOCUMENTS", shard)
    rng = random.Random(3)
    words = [f"w{int(rng.paretovariate(0.6)) % 60}" for _ in range(4000)] + ["Été", "naïve x", "日本"]
    documents = [(i, rng.choice(" .,\t").join(rng.choices(words, k=rng.randint(1, 40)))) for i in range(150)]
    documents += [(200, None), (201, ""), (202, "!?"), (203, documents[0][1]), (204, "W1 " * 5000)]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(1, 12)))) for i in range(12)] + [(50, None), (51, "unheard")]
    table = spark.createDataFrame([(*d, "x", 1) for d in documents], "doc_id long, text string, rank string, score int").repartition(3)
    got = lexical_search.ranked_search(table, spark.createDataFrame(items, "item_id long, text string"), top=5)
    assert sorted(map(tuple, got.collect())) == plain_search(documents, items, 5)


def test_search_over_empty_tables(spark):
    none, one = (spark.createDataFrame(rows, "doc_id long, text string") for rows in ([], [(1, "a")]))
    for documents, items in ((none, one), (one, none)):
        assert lexical_search.ranked_search(documents, items.withColumnRenamed("doc_id", "item_id")).collect() == []


def invented(rng, letters, size):
    """Made-up words over a language's own letters."""
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(size))


def test_languages_of_texts_not_learnt_from(spark):
    rng = random.Random(5)
    alphabets = {"aa": "etaoinshr", "bb": "eationlüß", "cc": "абвгдежз", "dd": "eaosrnidç"}
    rows = [(i, invented(rng, alphabets[lang], rng.randint(3, 60)), lang) for i, lang in enumerate(list(alphabets) * 60)]
    model = language_id.fit_languages(spark.createDataFrame(rows[:160] + [(900, None, "aa"), (901, "a", None)], "doc_id long, text string, lang string"))
    assert model.languages == sorted(alphabets)
    tested = spark.createDataFrame([*rows[160:], (902, None, "und"), (903, "12 !?", "und")], "doc_id long, text string, language string")
    found = {r.doc_id: r.language for r in language_id.with_language(tested, model).collect()}
    right = [found[i].lang_pred == lang for i, _, lang in rows[160:]]
    assert sum(right) / len(right) > 0.95 and all(0 <= f.score <= 1 for f in found.values())
    assert found[902].lang_pred == found[903].lang_pred == "und"
    assert model.predict("etaoinshr абвгдежз")[1] < model.predict("абвгдежз где")[1]


def test_long_texts_count_as_if_read_at_once(monkeypatch):
    text = invented(random.Random(1), "abcdeé", 3000)
    whole = language_id.features(text)
    monkeypatch.setattr(language_id, "CHUNK", 1000)
    assert np.allclose(whole, language_id.features(text))


@pytest.mark.parametrize("languages", [2, 4, 7, 30])
def test_codewords_lie_apart(languages):
    codes = language_id.codewords(languages)
    apart = [(a != b).sum() for i, a in enumerate(codes) for b in codes[:i]]
    assert min(apart) >= (codes.shape[1] + 1) // 2 - (codes.shape[1] // 4 if languages > 7 else 0)


def test_no_labelled_text_means_no_language(spark):
    model = language_id.fit_languages(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert model.predict("some text")[0] == "und"


def plain_tree(conversations):
    """Every beginning of every conversation, with its numbers."""
    nodes = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(conv)
    parents = {path[:-1] for path in nodes if path}
    rows = []
    for path, members in nodes.items():
        under = [p for p in nodes if p[: len(path)] == path]
        saved = sum((len(nodes[p]) - 1) * len(p[-1][1]) for p in under if p)
        ends = ",".join(str(c) for c in sorted(members) if len(conversations[c]) == len(path))
        parent = min(nodes[path[:-1]]) if path else None
        children = sum(len(p) == len(path) + 1 for p in under)
        leaves = sum(p not in parents for p in under)
        rows.append((min(members), len(path), parent, len(members), children, leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("shard", [3, 1000])
def test_conversation_tree_equals_brute_force(spark, shard):
    rng = random.Random(2)
    # made-up turns with many common beginnings, copies, and one long conversation
    made = {c: [(rng.choice(["user", ""]), rng.choice(["hi", "é", ""])) for _ in range(rng.randint(0, 4))] for c in range(60)}
    made |= {c: [("user", "same")] * 3 for c in range(100, 130)} | {200: [("user", "same")] * 300}
    turns = [(c, i or None, role or None, text or None, 0) for c, ts in made.items() for i, (role, text) in enumerate(ts)] + [(None, 1, "user", "x", 0)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, depth int").repartition(4)
    members = spark.createDataFrame([(c,) for c in made], "conv_id long")
    got = conversation_trie.prefix_trie(table, members, shard_paths=shard)
    assert sorted(map(tuple, got.collect()), key=repr) == plain_tree(made)


def test_no_conversation_has_no_node(spark):
    assert conversation_trie.prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []


def test_matching_closes():
    rng = random.Random(4)
    signs, depth = [1], 1
    while depth:
        step = 1 if rng.random() < 0.5 and len(signs) < 3000 else -1
        signs.append(step)
        depth += step
    opens, stack, want = np.flatnonzero(np.array(signs) == 1), [], {}
    for i, sign in enumerate(signs):
        if sign == 1:
            stack.append(i)
        else:
            want[stack.pop()] = i
    assert [want[i] for i in opens] == list(conversation_trie.find_close(np.cumsum(signs), opens))
