"""Main text of web pages by wrappers inferred from the pages of each host.

The pages of a host come from a few templates. Laid over each other, their
element trees give one regular expression without alternatives: an element
found on some pages only is optional, one found several times in its place is
repeated, and text that differs between pages is a slot. Since every part of it
is named by its path, a wrapper is a table of (host, path), and adding a page
to it is a sum that Spark combines before any shuffle.

The wrapper tells where a host keeps its articles, and which texts in there are
the same on all its pages. Elements that say what they are (menus, footers,
adverts, comments ...) are left out everywhere.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidemark.llm.common import table
from tidemark.llm.url_filter import host_and_path

#: Elements whose content is never markup; comments and declarations; tags; and tags with a stray quote.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|textarea|noscript|iframe|template|svg|title)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<[!?][^>]*>|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<more>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+|[^>]*)>",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a line: text goes on across them without a space.
INLINE = frozenset(
    "a abbr b bdi bdo cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
#: A new element of this kind ends an open one.
NO_NESTING = frozenset("p li dt dd tr td th option".split())
OTHER_TAGS = frozenset("head nav footer aside form button select menu dialog".split())
#: Words in class, id or role that mark what isn't the article.
OTHER_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice notices popup promo "
    "related replies reply share sharing sidebar social sponsor sponsored subscribe".split()
)
#: Pages of a host from which on equal text in one place counts as part of the template.
SURE_PAGES = 3


def texts_by_path(page: str | None) -> Iterator[tuple[str, str, bool]]:
    """(path, text, whether a new block begins) for each text of a page outside menus, adverts and the like.

    A path names the open elements, each by tag and class words without digits.
    """
    page, place, block, skipping = page or "", 0, True, 0
    open_tags: list[tuple[str, str, bool]] = []  # tag, path, whether it is left out
    for token in TOKEN.finditer(page + "<!>"):
        if token.start() > place and not skipping:
            yield (open_tags[-1][1] if open_tags else ""), html.unescape(page[place : token.start()]), block
            block = False
        place = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            block = True
        if tag in EMPTY:
            continue
        if token["end"]:
            if any(x[0] == tag for x in open_tags):
                while True:
                    name, _, other = open_tags.pop()
                    skipping -= other
                    if name == tag:
                        break
            continue
        if tag in NO_NESTING and open_tags and open_tags[-1][0] == tag:
            skipping -= open_tags.pop()[2]
        names = [w for m in NAMES.finditer(token["more"] or "") for w in re.split(r"[^a-z]+", "".join(filter(None, m.groups())).lower()) if w]
        above = open_tags[-1][1] if open_tags else ""
        outer_header = tag == "header" and not re.search(r"/(?:article|main)\b", above)
        other = tag in OTHER_TAGS or outer_header or (tag not in ("html", "body") and not OTHER_NAMES.isdisjoint(names))
        open_tags.append((tag, f"{above}/{'.'.join([tag, *names])}", other))
        skipping += other


def wrapper_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows of the wrapper from pages (host, html), summed within each batch."""
    for batch in batches:
        parts: dict[tuple[str, str], list] = defaultdict(lambda: [0, 0, 1 << 63, -(1 << 63)])
        for host, page in zip(batch["host"], batch["html"], strict=True):
            texts: dict[str, list[str]] = defaultdict(list)
            for path, text, _ in texts_by_path(page):
                texts[path].append(text)
            for path, pieces in texts.items():
                text = " ".join(" ".join(pieces).split())
                if text:
                    part, mark = parts[host, path], xxhash.xxh3_64_intdigest(text.encode(errors="replace")) - (1 << 63)
                    part[:] = part[0] + 1, part[1] + len(text), min(part[2], mark), max(part[3], mark)
        yield pd.DataFrame([(*k, *v) for k, v in parts.items()], columns=["host", "path", "pages", "chars", "low", "high"])


def wrappers(pages: DataFrame) -> DataFrame:
    """(host, root, fixed) from pages (host, html).

    ``root`` is the path that holds the articles: an article or main element
    if the host has one, else the parent of the path with the most text.
    ``fixed`` lists paths below it with the same text on all pages; within an
    article element nothing counts as fixed.
    """
    parts = (
        pages.mapInPandas(wrapper_parts, "host string, path string, pages long, chars long, low long, high long")
        .groupBy("host", "path")
        .agg(F.sum("pages").alias("pages"), F.sum("chars").alias("chars"), (F.min("low") == F.max("high")).alias("same"))
    )
    article = F.regexp_extract("path", r"^(.*?/(?:article|main)\b[^/]*)", 1)
    root = F.when(article != "", article).otherwise(F.regexp_extract("path", r"^(.*)/[^/]*$", 1))
    roots = (
        parts.groupBy("host", root.alias("root"), (article != "").alias("named")).agg(F.sum("chars").alias("chars"))
        .groupBy("host").agg(F.max(F.struct("named", "chars", "root")).alias("best"))
        .select("host", "best.root", "best.named")
    )
    fixed = (
        parts.join(roots, "host").where(f"NOT named AND same AND pages >= {SURE_PAGES} AND startswith(path, root)")
        .groupBy("host").agg(F.collect_set("path").alias("fixed"))
    )
    return roots.join(fixed, "host", "left").select("host", "root", "fixed")


def main_text(page: str | None, root: str | None, fixed: list[str] | None) -> str:
    """Text of a page under ``root`` without the ``fixed`` paths.

    A page without that element is read by its own article element, or else whole.
    """
    texts = list(texts_by_path(page))
    own = [x for x in texts if root and (x[0] == root or x[0].startswith(root + "/")) and x[0] not in (fixed or ())]
    own = own or [x for x in texts if re.search(r"/(?:article|main)\b", x[0])] or texts
    return " ".join("".join(" " * block + text for _, text, block in own).split())


@F.pandas_udf(StringType())
def extracted(pages: pd.Series, roots: pd.Series, fixed: pd.Series) -> pd.Series:
    return pd.Series([main_text(*x) for x in zip(pages, roots, fixed, strict=True)], dtype=object)


def with_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of each row of ``pages`` (page_id, url, html).

    Null and empty pages have the text "". Pages without a host share a wrapper.
    """
    hosted = pages.select("page_id", "url", "html", host_and_path(F.col("url"))[0].alias("host"))
    joined = hosted.join(wrappers(hosted.select("host", "html")), "host", "left")
    return joined.select("page_id", "url", extracted("html", "root", "fixed").alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return with_main_text(table(spark, folder, "pages"))
