"""Find license notices by how much a known wording helps to compress a passage.

A passage compressed with the right template as its dictionary shrinks to
almost nothing. Passages are as long as the template, wherever lines break, and
are compared with it word by word: only version numbers, years and names may
differ. Where notices overlap, the template that saves most counts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, IntegerType, StringType, StructType

from tidemark.llm.common import table

#: Usual wordings of license notices. "*" stands for a version, year or name.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "MIT": "Released under the MIT License.",
    "MIT-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "GPL": "This work is licensed under the GNU General Public License, version *.",
    "GPL-grant": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "CC-BY": "Licensed under CC BY *.",
    "CC-BY-SA": "Licensed under CC BY-SA *.",
    "CC-BY-NC": "Licensed under CC BY-NC *.",
    "CC-BY-NC-ND": "Licensed under CC BY-NC-ND *.",
}
#: Only passages with such a word can hold a notice.
HINT = re.compile(r"licen[sc]e|permission|redistribut|copyright", re.IGNORECASE)
#: Words of a template that may be missing or different in a notice, as a share.
TOLERANCE = 0.1
WORD = re.compile(r"[A-Za-z0-9*+-]+(?:\.\d+)*")
FOUND = (
    StructType().add("license", StringType()).add("start", IntegerType()).add("notice", StringType())
    .add("saved", FloatType()).add("differences", ArrayType(StringType()))
)


@lru_cache
def compressors() -> dict[str | None, zstandard.ZstdCompressor]:
    """One per template, and one without a dictionary under None."""
    raw = {k: zstandard.ZstdCompressionDict(v.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT) for k, v in NOTICES.items()}
    return {None: zstandard.ZstdCompressor(level=3)} | {k: zstandard.ZstdCompressor(level=3, dict_data=d) for k, d in raw.items()}


def differences(notice: str, template: str) -> tuple[list[str], int]:
    """Wording changes from ``template``, and how many of its fixed words they touch."""
    ours, theirs = (WORD.findall(x.lower()) for x in (notice, template))
    changes, touched = [], 0
    for kind, a, b, c, d in SequenceMatcher(None, theirs, ours, autojunk=False).get_opcodes():
        if kind != "equal" and a < b:
            changes.append(f"{' '.join(theirs[a:b])} -> {' '.join(ours[c:d])}")
            touched += sum(x != "*" for x in theirs[a:b])
    return changes, touched


@lru_cache(maxsize=50)
def saved(passage: str, name: str) -> float:
    """Share of the size of a compressed passage that the template saves."""
    block = passage.encode(errors="replace")
    return 1 - len(compressors()[name].compress(block)) / len(compressors()[None].compress(block))


def wordings(words: list[str]) -> Iterator[tuple[str, int, int, int, list[str]]]:
    """Template, first word, word behind the end, fixed words touched, and wording changes of each likeness to a template."""
    hints = [i for i, word in enumerate(words) if HINT.search(word)]
    for name, template in NOTICES.items():
        wanted = WORD.findall(template.lower())
        fixed, spare, longest = [x for x in wanted if x != "*"], int(TOLERANCE * len(wanted)), len(wanted) * 3 // 2 + 2
        # One of the first fixed words is there, since no more than the spare ones are missing.
        starts = {j for i in hints for j in range(max(i - longest + 1, 0), i + spare + 1) if j < len(words) and words[j] in fixed[: spare + 1]}
        for start in sorted(starts):
            if len(set(fixed).difference(words[start : start + longest])) > spare:
                continue
            # The length of the template first: a version or name at its end is one word.
            sizes = [*range(len(wanted), longest + 1), *range(len(wanted) - 1, len(wanted) - spare - 2, -1)]
            compared = [(*differences(" ".join(words[start : start + size]), template), size) for size in sizes]
            changes, touched, size = min(compared, key=lambda x: x[1])
            if touched <= spare:
                yield name, start, min(start + size, len(words)), touched, changes


def notices(text: str | None) -> list[tuple]:
    """License, place, passage, share of its size saved, and wording changes, for each notice of a text.

    The passage is the lines on which the notice stands.
    """
    text = text or ""
    if not HINT.search(text):
        return []
    # Stars and dashes by themselves draw comments and lists.
    words = [x for x in WORD.finditer(text) if x[0].strip("*+-")]
    likely = []
    for name, first, end, touched, changes in wordings([x[0].lower() for x in words]):
        start, stop = text.rfind("\n", 0, words[first].start()) + 1, text.find("\n", words[end - 1].end())
        passage = text[start : stop if stop >= 0 else len(text)]
        likely.append((-saved(passage, name), touched, end - first, first, end, (name, start, passage, saved(passage, name), changes)))
    found, taken = [], set()
    for *_, first, end, notice in sorted(likely, key=lambda x: x[:4]):
        if taken.isdisjoint(range(first, end)):
            taken.update(range(first, end))
            found.append((first, notice))
    found = [x for _, x in sorted(found, key=lambda x: x[0])]
    known = [(x[1], x[1] + len(x[2])) for x in found]
    # A notice with many words put in between is known by its line.
    start = 0
    for line in text.split("\n"):
        if HINT.search(line) and not any(a <= start <= b for a, b in known):
            for name in sorted(NOTICES, key=lambda x: -saved(line, x)):
                changes, touched = differences(line, NOTICES[name])
                if touched <= TOLERANCE * len(WORD.findall(NOTICES[name])):
                    found.append((name, start, line, saved(line, name), changes))
                    break
        start += len(line) + 1
    return sorted(found, key=lambda x: x[1])


@F.pandas_udf(ArrayType(FOUND))
def license_notices(texts: pd.Series) -> pd.Series:
    names = FOUND.fieldNames()
    return pd.Series([[dict(zip(names, x, strict=True)) for x in notices(text)] for text in texts], dtype=object)


def licensed_documents(docs: DataFrame) -> DataFrame:
    """One row per license notice of ``docs`` (doc_id, text), with its place in the text; none for null or empty texts."""
    return docs.select("doc_id", F.explode(license_notices("text")).alias("found")).select("doc_id", "found.*")


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """License notices of all documents."""
    return licensed_documents(table(spark, folder, "documents"))
