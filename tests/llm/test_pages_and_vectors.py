"""Pages, URLs and vectors on small made-up rows."""

from __future__ import annotations

import numpy as np

from tidemark.llm import near_vectors, page_text, url_filter


def test_longest_rule_wins(spark):
    urls = ["http://A.Example.org/es/x?y", "https://b.org", "x://example.org/en/12", "http://m.com/de/", None, "no-scheme.org/", "http://net/"]
    rows = url_filter.judged_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"))
    assert [(r.host, r.path, r.rule, r.verdict) for r in rows.orderBy("page_id").collect()] == [
        ("a.example.org", "/es/x", "example.org/es/", "block"),
        ("b.org", "", None, "allow"),
        ("example.org", "/en/12", "example.org/en/1", "block"),
        ("m.com", "/de/", "com/de/", "block"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("net", "/", None, "allow"),
    ]


def test_urls_without_rules_or_rows(spark):
    rows = spark.createDataFrame([(1, "http://a.org/x", "own")], "page_id long, url string, host string")
    assert [tuple(r) for r in url_filter.judged_urls(rows, []).collect()] == [(1, "http://a.org/x", "a.org", "/x", None, "allow")]
    assert url_filter.judged_urls(rows.limit(0)).count() == 0


def test_article_text_without_the_rest(spark):
    page = (
        '<html><head><title>t</title><script>var a="</p>"</script></head><body><nav>Menu</nav><div class="cookie-notice">ok</div>'
        "<article><h1>Tea &amp; cake</h1><p>One <b>bo</b>ld\n word<br>next<p>Two<aside>no</aside><form>f</form></p>"
        '<div class="comments"><p>First!</p></div></article><footer>f</footer></body></html>'
    )
    plain = '<body><div class="menu">M</div><div class="text"><p>Some longer text {}</p></div><!-- x --></body>'
    rows = [(0, "http://a.org/1", page), (1, "http://b.org/1", plain.format(1)), (2, "http://b.org/2", plain.format(2)), (3, None, None), (4, "x", "")]
    texts = page_text.with_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()
    assert [r.text for r in texts] == ["Tea & cake One bold word next Two", "Some longer text 1", "Some longer text 2", "", ""]
    assert [r.n_chars for r in texts] == [len(r.text) for r in texts]


def test_only_equal_texts_belong_to_the_template(spark):
    page = '<div class="text"><h2>Chapter {0}</h2><h3>All chapters</h3><p>Some longer text of page {0}</p></div>'
    rows = [(i, f"http://a.org/{i}", page.format(i)) for i in range(1, 5)]
    texts = page_text.with_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in texts} == {i: f"Chapter {i} Some longer text of page {i}" for i in range(1, 5)}


def test_vector_links_equal_pairwise_cosines(spark):
    random = np.random.default_rng(0)
    centres = random.normal(size=(20, 16))
    vectors = [centres[i % 20] + random.normal(size=16) * 0.12 for i in range(400)]
    rows = [(i, x.tolist(), i % 2) for i, x in enumerate(vectors)]
    rows += [(400, vectors[0].tolist(), 0), (401, None, 0), (402, [0.0] * 16, 0), (403, [float("nan")] * 16, 1), (404, vectors[0].tolist(), None)]
    found = near_vectors.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    counts = {r.vec_id: r.n_links for r in found.collect()}
    units = np.array([r[1] for r in rows[:401]])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows[:401]])
    links = (units @ units.T >= near_vectors.COSINE) & (labels[:, None] == labels)
    expected = links.sum(axis=1) - 1
    assert sum(min(counts[i], n) for i, n in enumerate(expected)) >= 0.9 * expected.sum()
    assert all(counts[i] <= n for i, n in enumerate(expected)) and not any(counts[i] for i in range(401, 405))


def test_links_across_many_shards_are_found_and_audited(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "SHARD", 20)  # 2,000 vectors then have about 100 centres
    random = np.random.default_rng(1)

    def unit(x):
        return x / np.linalg.norm(x, axis=1, keepdims=True)

    first = unit(random.normal(size=(1000, 64)))
    aside = random.normal(size=first.shape)
    aside = unit(aside - (aside * first).sum(axis=1, keepdims=True) * first)
    vectors = np.concatenate([first, 0.94 * first + (1 - 0.94**2) ** 0.5 * aside])
    rows = spark.createDataFrame([(i, x.tolist(), 0) for i, x in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    linked = near_vectors.linked_vectors(rows).toPandas()
    assert (linked["n_links"] <= 1).all() and linked["n_links"].mean() >= 0.95
    linked = spark.createDataFrame(linked)
    assert near_vectors.audited_recall(rows, linked, 2000) == linked.agg({"n_links": "avg"}).first()[0]
    assert near_vectors.audited_recall(rows.limit(0), linked) is None
