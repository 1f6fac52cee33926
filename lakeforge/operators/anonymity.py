"""Publishing counts of people so coarsely that nobody stands in a small group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def published_groups(people: DataFrame, passes: Sequence[Sequence[str]], at_least: int) -> DataFrame:
    """Groups of at least ``at_least`` rows of ``people``: ``(level, <columns of the first pass>, people)``.

    Each pass groups by fewer columns than the one before, and only those whom
    no earlier pass published; columns it doesn't group by are null. Who is
    left after the last pass isn't published. After the first pass only counts
    travel, never single people.
    """
    types = dict(people.dtypes)
    left = people.withColumn("people", F.lit(1).cast("bigint"))
    published = []
    for level, by in enumerate(passes, 1):
        groups = left.groupBy(*by).agg(F.sum("people").alias("people"))
        shown = [F.col(c) if c in by else F.lit(None).cast(types[c]).alias(c) for c in passes[0]]
        published.append(groups.where(F.col("people") >= at_least).select(F.lit(level).alias("level"), *shown, "people"))
        left = groups.where(F.col("people") < at_least)
    result = published[0]
    for groups in published[1:]:
        result = result.unionByName(groups)
    return result
