"""Judge URLs by host and path rules kept as a sorted array of 64-bit digests.

The digests lie in one binary file that every task maps into memory, so a
list of many millions of rules costs each executor one copy, read page by page
as needed. Each host suffix and path prefix of a URL that could be a rule is
hashed, looked up by binary search, and compared with the rule's full text.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tidemark.llm.common import ship_file, shipped_file, table

#: (host and path, verdict): a rule holds for its host, all subdomains, and every path that starts with its own.
RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)
#: Verdict on a URL that no rule fits: a list blocks what it names and nothing else.
UNLISTED = "allow"


class DigestArray:
    """Sorted digests of rules, with the place of each rule's text and its verdict, in two mapped files."""

    FIELDS = np.dtype([("digest", "<u8"), ("start", "<u8"), ("length", "<u4"), ("path", "<u4"), ("verdict", "u1")])
    VERDICTS = ("allow", "block")

    def __init__(self, index: str, texts: str):
        # An empty file can't be mapped.
        self.index, self.texts = (
            np.memmap(path, dtype=kind, mode="r") if os.path.getsize(path) else np.empty(0, dtype=kind)
            for path, kind in ((index, self.FIELDS), (texts, "u1"))
        )
        self.digests = self.index["digest"]
        #: Lengths that rule paths have: only such prefixes of a URL's path can be rules.
        self.path_lengths = np.unique(self.index["path"]).tolist()

    @classmethod
    def write(cls, rules: Iterable[tuple[str, str]], folder: str) -> tuple[str, str]:
        """Write both files into ``folder``; for a rule given twice, the last verdict holds."""
        texts = [(rule.encode(), verdict) for rule, verdict in dict(rules).items()]
        entries = np.zeros(len(texts), dtype=cls.FIELDS)
        start = 0
        for number, (text, verdict) in enumerate(texts):
            path = len(text) - text.index(b"/")
            entries[number] = (xxhash.xxh3_64_intdigest(text), start, len(text), path, cls.VERDICTS.index(verdict))
            start += len(text)
        name = f"rules-{uuid.uuid4().hex}"  # a session ships each file name once
        paths = os.path.join(folder, f"{name}.index"), os.path.join(folder, f"{name}.texts")
        np.sort(entries, order="digest").tofile(paths[0])
        with open(paths[1], "wb") as file:
            file.writelines(text for text, _ in texts)
        return paths

    def find(self, texts: list[bytes]) -> np.ndarray:
        """Position of each text's rule, or -1. Equal digests stand together and are told apart by their texts."""
        wanted = np.fromiter((xxhash.xxh3_64_intdigest(x) for x in texts), dtype=np.uint64, count=len(texts))
        at = np.searchsorted(self.digests, wanted)
        found = np.full(len(texts), -1)
        for i in np.flatnonzero(self.digests[np.minimum(at, len(self.digests) - 1)] == wanted):
            place = at[i]
            while place < len(self.index) and self.digests[place] == wanted[i]:
                start, length = int(self.index["start"][place]), int(self.index["length"][place])
                if self.texts[start : start + length].tobytes() == texts[i]:
                    found[i] = place
                    break
                place += 1
        return found

    def longest(self, hosts: Iterable[str], paths: Iterable[str]) -> list[tuple[str | None, str | None]]:
        """(rule, verdict) of the longest rule that fits each host and path; (None, None) without one."""
        texts, owners, result = [], [], []
        for number, (host, path) in enumerate(zip(hosts, paths, strict=True)):
            result.append((None, None))
            labels, path = host.encode(errors="replace").split(b"."), path.encode(errors="replace")
            for first in range(len(labels)):
                suffix = b".".join(labels[first:])
                for length in self.path_lengths:
                    if suffix and length <= len(path):
                        texts.append(suffix + path[:length])
                        owners.append(number)
        for place, text, owner in zip(self.find(texts) if texts else (), texts, owners, strict=True):
            if place >= 0 and len(text) > len((result[owner][0] or "").encode()):
                result[owner] = (text.decode(), self.VERDICTS[self.index["verdict"][place]])
        return result


@lru_cache(maxsize=4)
def opened(index: str, texts: str) -> DigestArray:
    """The rules in two shipped files, opened once per worker."""
    return DigestArray(shipped_file(index), shipped_file(texts))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with ASCII letters in lower case, and path without query or fragment; "" without ``://`` or for null."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)


def judged_urls(pages: DataFrame, rules: Iterable[tuple[str, str]] = RULES, unlisted: str = UNLISTED) -> DataFrame:
    """``pages`` with host, path, the longest rule that fits ``url`` (or null) and the verdict.

    Null urls are unlisted, and so are all without any rules. Columns of
    ``pages`` that have one of these four names are replaced.
    """
    names = [ship_file(pages.sparkSession, x) for x in DigestArray.write(rules, tempfile.mkdtemp(prefix="url-rules-"))]

    @F.pandas_udf(StructType().add("rule", StringType()).add("verdict", StringType()))
    def judge(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(opened(*names).longest(hosts, paths), columns=["rule", "verdict"], dtype=object)

    host, path = host_and_path(F.col("url"))
    return (
        pages.withColumn("host", host).withColumn("path", path).withColumn("_found", judge("host", "path"))
        .withColumn("rule", F.col("_found.rule")).withColumn("verdict", F.coalesce("_found.verdict", F.lit(unlisted))).drop("_found")
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule and verdict for the URL of every page."""
    return judged_urls(table(spark, folder, "pages").select("page_id", "url")).select("page_id", "host", "path", "rule", "verdict")
