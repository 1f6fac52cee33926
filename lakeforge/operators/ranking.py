"""Ranking and ordered-aggregation operators that tolerate skewed groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    salt_cols: Sequence[str],
    salt_buckets: int = 16,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of every group by ``order``, numbered 1..k.

    Two phases so that one huge group never lands in a single task: first
    each group is cut into ``salt_buckets`` slices by a hash of ``salt_cols``
    and every slice keeps its own top ``k``; then at most
    ``k * salt_buckets`` candidates per group are ranked together.
    ``order`` must be a total order (end it with a unique column) so ties
    resolve the same way in both phases.
    """
    group_cols = list(group_cols)
    salt = (F.xxhash64(*[F.col(c) for c in salt_cols]) % salt_buckets).alias("_slice")
    sliced = df.withColumn("_slice", salt)
    w1 = Window.partitionBy(*group_cols, "_slice").orderBy(*order)
    candidates = (
        sliced.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k).drop("_r", "_slice")
    )
    w2 = Window.partitionBy(*group_cols).orderBy(*order)
    return candidates.withColumn(rank_col, F.row_number().over(w2)).where(F.col(rank_col) <= k)


def global_top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows overall, numbered 1..k.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: each task keeps its
    own top ``k`` and only those reach the final merge, so the numbering
    window below sees at most ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def running_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    coarse_col: str,
    fine_order: Sequence[Column],
    value_col: str,
    out_col: str,
) -> DataFrame:
    """Cumulative sum of ``value_col`` within each group, row by row.

    Rows are ordered by ``coarse_col`` then ``fine_order``.  Instead of
    sorting a whole group in one task, the sum is built in two levels:
    a running sum inside each (group, coarse value) slice, plus the total of
    all earlier slices of the group, taken from a small per-slice summary.
    A very active group is thus spread over as many tasks as it has slices.

    Each slice is keyed by one struct of its group and coarse values (struct
    equality treats null fields as equal), so the join back to the summary
    reuses the window's partitioning instead of shuffling the rows again, and
    the summary is derived from the windowed rows rather than recomputing
    ``df``.
    """
    group_cols = list(group_cols)
    key = F.struct(*[F.col(c) for c in group_cols + [coarse_col]])
    keyed = df.withColumn("_slice_key", key)
    within = Window.partitionBy("_slice_key").orderBy(*fine_order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = keyed.withColumn("_local", F.sum(value_col).over(within))
    slices = local.groupBy("_slice_key").agg(F.sum(value_col).alias("_slice_total"))
    fields = [F.col(f"_slice_key.{c}") for c in group_cols]
    before = Window.partitionBy(*fields).orderBy(F.col(f"_slice_key.{coarse_col}")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = slices.select("_slice_key", F.sum("_slice_total").over(before).alias("_offset"))
    joined = local.join(offsets, "_slice_key", "left")
    total = F.col("_local") + F.coalesce(F.col("_offset"), F.lit(0))
    return joined.select(*[F.col(c) for c in df.columns], total.alias(out_col))


def prior_max(
    df: DataFrame,
    group_cols: Sequence[str],
    slice_col: Column,
    order_col: str,
    value_col: str,
    out_col: str,
) -> DataFrame:
    """Largest ``value_col`` among the rows before each row of its group (null for the first).

    Rows are ordered by ``order_col``; ``slice_col`` must be non-decreasing in
    that order (for example ``order_col`` divided into fixed ranges).  The max
    runs inside each (group, slice) and is combined with the max of all
    earlier slices from a per-slice summary, so one huge group is spread over
    many tasks.
    """
    return _prior(df, group_cols, slice_col, order_col, value_col, out_col, F.max, F.greatest)


def prior_min(
    df: DataFrame,
    group_cols: Sequence[str],
    slice_col: Column,
    order_col: str,
    value_col: str,
    out_col: str,
) -> DataFrame:
    """Smallest ``value_col`` among the rows before each row of its group; otherwise as ``prior_max``."""
    return _prior(df, group_cols, slice_col, order_col, value_col, out_col, F.min, F.least)


def _prior(df, group_cols, slice_col, order_col, value_col, out_col, pick, better) -> DataFrame:
    group_cols = list(group_cols)
    sliced = df.withColumn("_slice", slice_col)
    before_in_slice = (
        Window.partitionBy(*group_cols, "_slice").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    )
    local = sliced.withColumn("_in_slice", pick(value_col).over(before_in_slice))
    slices = sliced.groupBy(*group_cols, "_slice").agg(pick(value_col).alias("_slice_best"))
    earlier = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.withColumn("_earlier", pick("_slice_best").over(earlier)).drop("_slice_best")
    joined = local.join(offsets, group_cols + ["_slice"], "left")
    return joined.withColumn(out_col, better("_in_slice", "_earlier")).drop("_slice", "_in_slice", "_earlier")
