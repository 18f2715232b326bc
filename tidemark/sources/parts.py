"""Tables made of parts, where readers see a write only when it is complete.

Plain Parquet has no transactions: a write that stops half way leaves some of
its files behind. Here a write never touches what readers see. It puts whole
new parts into a folder of its own (a *generation*), and one row per part in
the commit log then says which generation of each part counts. The log rows of
one commit stand in one file, so parts of several tables change together or
not at all. A stopped write leaves files that nobody reads; running it again
writes new ones.

A part of a keyed table may also consist of *layers*: generations joined by
``+``, where a row hides those of its key in earlier ones. So a small batch
can become visible without writing the rest of its parts again.

Old generations stay on disk, because readers may still be using them;
``PartTable.unused_folders`` lists those that a storage clean-up may delete.
One writer at a time is assumed. The names of the parts to read reach the
driver, as the names of a table's files always do in Spark.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.sources.tables import read_or_empty

COMMIT_SCHEMA = "version bigint, table_name string, part string, generation string"
#: Folder name that Spark gives to the part of a NULL value.
NULL_PART = "__HIVE_DEFAULT_PARTITION__"
#: Between the layers of a part, and at the start of the name of each but the first, so that it sorts after it.
LAYERS, LAYER = "+", "run"
#: Parts are written again with each batch they get, so they are packed tighter than Spark does by default.
COMPRESSION = "zstd"


@dataclass(frozen=True)
class Draft:
    """New parts that are written but not yet visible; ``parts`` is (part, generation), NULL for a part left empty."""

    table: "PartTable"
    generation: str
    parts: DataFrame

    def read(self, spark: SparkSession) -> DataFrame:
        """The new parts' rows."""
        return read_or_empty(spark, self.table.folder_of(self.generation), self.table.columns, infer=False)


@dataclass(frozen=True)
class PartTable:
    """A table under ``folder`` whose rows belong to the part named by their column ``part``.

    ``small_parts`` says that each part holds a handful of rows, so that a
    write costs its number of files rather than its size. ``key`` is the
    column by which layers of a part replace each other's rows.
    """

    name: str
    folder: str
    log: str
    columns: str
    part: str
    small_parts: bool = False
    key: str | None = None

    def folder_of(self, generation: str) -> str:
        return f"{self.folder}/generation={generation}"

    def part_name(self) -> Column:
        return F.coalesce(F.col(self.part).cast("string"), F.lit(NULL_PART)).alias("part")

    def current_parts(self, spark: SparkSession, draft: Draft | None = None) -> DataFrame:
        """(part, generation) of every part that holds rows, as readers see it or as it will be with ``draft``."""
        log = read_or_empty(spark, self.log, COMMIT_SCHEMA, infer=False).where(F.col("table_name") == self.name)
        parts = log.groupBy("part").agg(F.max_by("generation", "version").alias("generation"))
        if draft is not None:
            parts = parts.join(draft.parts, "part", "left_anti").unionByName(draft.parts)
        return parts.where("generation IS NOT NULL")

    def read(
        self, spark: SparkSession, only: DataFrame | None = None, where: Column | None = None, draft: Draft | None = None
    ) -> DataFrame:
        """The table's rows: all, those of the parts that the rows of ``only`` belong to, or of parts ``where`` holds."""
        parts = self.current_parts(spark, draft)
        if where is not None:
            parts = parts.where(where)
        if only is not None:
            parts = parts.join(only.select(self.part_name()).distinct(), "part", "left_semi")
        return self._rows_of(spark, parts)

    def replaced_by(self, spark: SparkSession, draft: Draft) -> DataFrame:
        """The visible rows of the parts that ``draft`` will replace."""
        return self._rows_of(spark, self.current_parts(spark).join(draft.parts, "part", "left_semi"))

    def _rows_of(self, spark: SparkSession, parts: DataFrame) -> DataFrame:
        layers = [(r.part, r.generation.split(LAYERS)) for r in parts.collect()]
        paths = [f"{self.folder_of(generation)}/{self.part}={part}" for part, generations in layers for generation in generations]
        if not paths:
            return spark.createDataFrame([], self.columns)
        rows = spark.read.schema(self.columns).option("basePath", self.folder).parquet(*paths)
        if len(paths) > len(layers):
            newest = F.max("generation").over(Window.partitionBy(self.key))
            rows = rows.withColumn("_newest", newest).where("generation = _newest").drop("_newest")
        return rows.drop("generation")

    def write(self, rows: DataFrame, touched: DataFrame | None = None, rebalance: bool = True) -> Draft:
        """Write whole new parts; ``touched`` (rows with the part column) also names parts that may have become empty.

        Rows are dealt by part, so that each part gets as many files as its
        size asks for (small parts: one file each, written by all cores);
        ``rebalance=False`` leaves them where they are, for rows that all
        belong to one part or are dealt by part already.
        """
        spark = rows.sparkSession
        generation = uuid.uuid4().hex
        if rebalance and self.small_parts:
            rows = rows.repartition(spark.sparkContext.defaultParallelism, self.part)
        elif rebalance:
            rows = rows.hint("rebalance", self.part)
        rows.write.partitionBy(self.part).parquet(self.folder_of(generation), compression=COMPRESSION)
        stored = read_or_empty(spark, self.folder_of(generation), self.columns, infer=False)
        parts = stored.select(self.part_name()).distinct().withColumn("generation", F.lit(generation))
        if touched is not None:
            parts = touched.select(self.part_name()).distinct().join(parts, "part", "full")
        # found once; later steps and the commit use the list
        return Draft(self, generation, spark.createDataFrame(parts.select("part", "generation").collect(), "part string, generation string"))

    def write_layers(self, batches: DataFrame, name: Column) -> dict[str, list[str]]:
        """Write several batches at once, each as a layer called ``name``, not yet visible; returns the parts of each layer.

        The names start with :data:`LAYER` and sort in the order in which the layers will be committed.
        """
        rows = batches.withColumn("generation", name)
        rows.hint("rebalance", "generation", self.part).write.mode("append").partitionBy("generation", self.part).parquet(self.folder)
        parts: dict[str, list[str]] = {}
        for row in rows.select("generation", self.part_name()).distinct().collect():
            parts.setdefault(row.generation, []).append(row.part)
        return parts

    def replace(self, spark: SparkSession, rows: DataFrame) -> Draft:
        """New parts for the whole table: parts without rows in ``rows`` become empty."""
        draft = self.write(rows)
        others = self.current_parts(spark).join(draft.parts, "part", "left_anti")
        return Draft(self, draft.generation, draft.parts.unionByName(others.withColumn("generation", F.lit(None).cast("string"))))

    def unused_folders(self, spark: SparkSession) -> DataFrame:
        """Folders of committed parts that a later commit has replaced."""
        log = read_or_empty(spark, self.log, COMMIT_SCHEMA, infer=False)
        mine = log.where((F.col("table_name") == self.name) & F.col("generation").isNotNull())
        # another table may share the folder, as the first load of a keyed table does
        used = log.groupBy("table_name", "part").agg(F.max_by("generation", "version").alias("generation"))
        each = F.explode(F.split("generation", f"[{LAYERS}]")).alias("generation")
        mine, used = mine.select("part", each), used.select("part", each)
        old = mine.select("part", "generation").distinct().join(used, ["part", "generation"], "left_anti")
        return old.select(F.concat(F.lit(f"{self.folder}/generation="), "generation", F.lit(f"/{self.part}="), "part").alias("folder"))


def commit(spark: SparkSession, drafts: Sequence[Draft], last: int | None = None) -> int:
    """Make the parts of all ``drafts`` visible at once; returns the version. ``last`` is the one before, if known."""
    log = drafts[0].table.log
    if last is None:
        last = read_or_empty(spark, log, COMMIT_SCHEMA, infer=False).agg(F.max("version")).first()[0] or 0
    rows = None
    for draft in drafts:
        entries = draft.parts.select(
            F.lit(last + 1).cast("long").alias("version"), F.lit(draft.table.name).alias("table_name"), "part", "generation"
        )
        rows = entries if rows is None else rows.unionByName(entries)
    # one file, so the commit appears whole
    rows.coalesce(1).write.mode("append").parquet(log)
    return last + 1
