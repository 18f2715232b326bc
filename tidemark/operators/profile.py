"""Table profiling: row count, column types and NULL counts, and an ordered preview."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile_table(df: DataFrame) -> DataFrame:
    """One row per column: name, simple SQL type name, NULL count and the table's row count.

    All counts come from a single aggregation pass over the table.
    """
    types = dict(df.dtypes)
    names = list(df.columns)
    aliases = [f"c{i}" for i in range(len(names))]
    counts = df.agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.count_if(F.col(f"`{n}`").isNull()).cast("long").alias(a) for n, a in zip(names, aliases)],
    )
    long = counts.unpivot(["row_count"], aliases, "_alias", "null_count")
    name_of = F.create_map(*[x for n, a in zip(names, aliases) for x in (F.lit(a), F.lit(n))])
    type_of = F.create_map(*[x for n in names for x in (F.lit(n), F.lit(types[n]))])
    return long.select(
        name_of[F.col("_alias")].alias("column_name"),
        type_of[name_of[F.col("_alias")]].alias("data_type"),
        "null_count",
        "row_count",
    )


def row_preview(df: DataFrame, order_by: Sequence[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order (a top-k: no full sort of the table)."""
    return df.orderBy(*order_by).limit(n)
