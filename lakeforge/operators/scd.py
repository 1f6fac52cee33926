"""Slowly changing dimension transforms (type 1 and version-numbered type 2).

Two forms of each merge are provided:

* the incremental form applies one staging load to a target, as a nightly job
  does (``scd1_merge``, ``scd1_merge_distinct``, ``scd2_append``);
* the replay form computes the target after a whole ordered series of loads
  in one pass, without iterating (``scd1_replay``, ``scd1_replay_distinct``,
  ``scd1_replay_not_in``, ``scd2_replay``).  It is what a backfill or an audit of the loads runs.

Tests check that both forms agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeforge.operators.joins import anti_join
from lakeforge.operators.ranking import prior_min, running_sum


def scd1_merge(history: DataFrame, delta: DataFrame, keys: Sequence[str]) -> DataFrame:
    """History rows whose key is null or absent from the delta, plus every delta row.

    Repeated rows and repeated keys are kept and nothing is deleted.  An
    empty history yields the delta; an empty delta leaves the history.
    """
    return anti_join(history, delta, keys).unionByName(delta.select(*history.columns))


def scd1_merge_distinct(target: DataFrame, staging: DataFrame, key: str) -> DataFrame:
    """Type-1 merge with set semantics; staging rows with a null key are ignored.

    The result is the distinct rows of the target rows whose key matches no
    staging key, together with the staging rows.  The same statement serves
    the first load (empty target) and later ones.
    """
    clean = staging.where(F.col(key).isNotNull()).select(*target.columns)
    return anti_join(target, clean, [key]).unionByName(clean).distinct()


def _latest_load_of_key(feed: DataFrame, key: str, load_col: str) -> DataFrame:
    return feed.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(load_col).alias("_last_load"))


def scd1_replay(feed: DataFrame, key: str, load_col: str) -> DataFrame:
    """Result of applying loads in ``load_col`` order with ``scd1_merge``.

    A row of load L survives every later delta exactly when no later load
    carries its key, i.e. when L is the last load that mentions the key.
    Rows with a null key always survive.  One aggregation and one join.
    """
    last = _latest_load_of_key(feed, key, load_col)
    joined = feed.join(last, key, "left")
    keep = F.col(key).isNull() | (F.col(load_col) == F.col("_last_load"))
    return joined.where(keep).select(*[c for c in feed.columns if c != load_col])


def scd1_replay_distinct(feed: DataFrame, key: str, load_col: str) -> DataFrame:
    """Result of applying loads in order with ``scd1_merge_distinct``."""
    clean = feed.where(F.col(key).isNotNull())
    last = _latest_load_of_key(clean, key, load_col)
    joined = clean.join(last, key, "inner")
    cols = [c for c in feed.columns if c != load_col]
    return joined.where(F.col(load_col) == F.col("_last_load")).select(*cols).distinct()


def scd1_replay_not_in(feed: DataFrame, key: str, load_col: str) -> DataFrame:
    """Result of applying loads in order, each keeping target rows by ``key NOT IN`` the load.

    By SQL's null rules a load with a null key removes every earlier row, and
    a null key never survives a later load. What stays of load L therefore
    follows from three facts: the last load of each key, the last load that
    holds a null key, and the last load of all. One join, however many loads.
    """
    last_load = feed.select(F.max(load_col)).scalar()
    last_null = feed.select(F.max(F.when(F.col(key).isNull(), F.col(load_col)))).scalar()
    joined = feed.join(_latest_load_of_key(feed, key, load_col), key, "left")
    keep = (F.col(load_col) == F.coalesce("_last_load", last_load)) & (F.col(load_col) >= F.coalesce(last_null, F.col(load_col)))
    return joined.where(keep).select(*[c for c in feed.columns if c != load_col]).distinct()


def changed_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Distinct rows that only one side holds: ``change`` is 'insert' for ``new``, 'delete' for ``old``.

    Both sides hold distinct rows of the same columns; nulls are equal.
    """
    sides = new.withColumn("_side", F.lit(1)).unionByName(old.withColumn("_side", F.lit(-1)))
    moved = sides.groupBy(*new.columns).agg(F.sum("_side").alias("_side")).where(F.col("_side") != 0)
    return moved.select(F.when(F.col("_side") > 0, "insert").otherwise("delete").alias("change"), *new.columns)


def scd1_replay_changes(feed: DataFrame, key: str, load_col: str) -> DataFrame:
    """What each load changes when loads are applied in order with ``scd1_merge_distinct``.

    A key's rows come with the load that stages them and go with the next load
    that mentions the key; a row that goes and comes in one load is unchanged.
    One pass, however many loads: only a key's load numbers are sorted, never
    its rows.
    """
    columns = [c for c in feed.columns if c != load_col]
    rows = feed.where(F.col(key).isNotNull()).distinct()
    following = F.lead(load_col).over(Window.partitionBy(key).orderBy(load_col)).alias("_next")
    loads = rows.select(key, load_col).distinct().select(key, load_col, following)
    moves = F.array(F.struct(F.col(load_col).alias("l"), F.lit(1).alias("m")), F.struct(F.col("_next").alias("l"), F.lit(-1).alias("m")))
    moved = (
        rows.join(loads, [key, load_col])
        .select(*columns, F.explode(moves).alias("_move"))
        .where("_move.l is not null")
        .groupBy(F.col("_move.l").alias(load_col), *columns)
        .agg(F.sum("_move.m").alias("_sum"))
        .where(F.col("_sum") != 0)
    )
    return moved.select(load_col, F.when(F.col("_sum") > 0, "insert").otherwise("delete").alias("change"), *columns)


def max_version(target: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """Highest version per key."""
    return target.groupBy(*keys).agg(F.max(version_col).alias("_max_version"))


def _order_columns(order_by: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in order_by]


def scd2_append(
    target: DataFrame,
    staging: DataFrame,
    key: str,
    version_col: str,
    order_by: Sequence[str],
    slice_col: Column | None = None,
) -> DataFrame:
    """Append one staging load to a version-numbered type-2 dimension.

    Staged rows are numbered 1, 2, ... within their key by ``order_by``
    (nulls first); the version is that number plus the key's highest
    version in the target, or plus 0 for a new key.  A null key never
    matches, so its numbering restarts with each load.  The result is the
    distinct rows of target and numbered staging rows.

    With ``slice_col`` (a value non-decreasing in ``order_by`` order, such as
    the day of the first order column) the numbering is a two-level running
    count, so a key with a very large load is spread over many tasks.
    """
    if slice_col is None:
        seq = F.row_number().over(Window.partitionBy(key).orderBy(*_order_columns(order_by)))
        numbered = staging.withColumn("_seq", seq)
    else:
        sliced = staging.withColumn("_slice", slice_col).withColumn("_one", F.lit(1))
        numbered = running_sum(sliced, [key], "_slice", _order_columns(order_by), "_one", "_seq").drop(
            "_slice", "_one"
        )
    versions = max_version(target.where(F.col(key).isNotNull()), [key], version_col)
    added = numbered.join(versions, key, "left").withColumn(
        version_col, (F.col("_seq") + F.coalesce(F.col("_max_version"), F.lit(0))).cast("int")
    )
    return target.unionByName(added.select(*target.columns)).distinct()


def scd2_replay(
    feed: DataFrame,
    key: str,
    version_col: str,
    order_by: Sequence[str],
    load_col: str,
    slice_col: Column | None = None,
) -> DataFrame:
    """Target after applying every load in ``load_col`` order with ``scd2_append``.

    For a non-null key the version of a row is its position among all the
    key's staged rows ordered by load and then ``order_by``, because each
    load adds one distinct version per staged row.  The position is a
    running count built per (key, load, slice) and offset by earlier slices
    (``running_sum``), so a key that dominates the loads is spread over many
    tasks; ``slice_col`` (default: the load number) cuts a key's rows further,
    for example by day of the change time.  Null keys restart at 1 in every
    load (numbered the same two-level way within the load).  The final
    distinct drops replays of identical null-key rows.
    """
    out_cols = [key, version_col] + [c for c in feed.columns if c not in (key, load_col)]
    keyed = feed.where(F.col(key).isNotNull())
    coarse = F.struct(F.col(load_col), slice_col if slice_col is not None else F.lit(0))
    keyed = keyed.withColumn("_slice", coarse).withColumn("_one", F.lit(1))
    numbered = running_sum(keyed, [key], "_slice", _order_columns(order_by), "_one", version_col)
    numbered = numbered.withColumn(version_col, F.col(version_col).cast("int"))
    nulls = feed.where(F.col(key).isNull()).withColumn("_slice", coarse).withColumn("_one", F.lit(1))
    nulls = running_sum(nulls, [load_col], "_slice", _order_columns(order_by), "_one", version_col)
    nulls = nulls.withColumn(version_col, F.col(version_col).cast("int"))
    return numbered.select(*out_cols).unionByName(nulls.select(*out_cols)).distinct()


def current_rows(target: DataFrame, key: str, version_col: str) -> DataFrame:
    """Highest version of every non-null key (one row per key).

    A max over a struct that leads with the version is a partial aggregate,
    so no key's history is ever sorted in one task.
    """
    others = [c for c in target.columns if c not in (key, version_col)]
    best = F.max(F.struct(version_col, *others)).alias("_best")
    grouped = target.where(F.col(key).isNotNull()).groupBy(key).agg(best)
    return grouped.select(key, *[F.col(f"_best.{c}").alias(c) for c in [version_col] + others])


def validity_ranges(target: DataFrame, key: str, version_col: str, changed_col: str) -> DataFrame:
    """Type-2 rows of non-null keys with ``valid_from``, ``valid_to`` and ``is_current``.

    A version is valid from its own change time until the earliest change time
    of the key's later versions, so ``valid_from <= t < valid_to`` (open-ended
    where ``valid_to`` is null) finds at most one row of a key for any moment.
    A later version may carry an earlier change time; the versions that it
    overtakes get an empty range.  A version without a change time is valid at
    no moment.  ``is_current`` marks the highest version.
    """
    rows = target.where(F.col(key).isNotNull()).withColumn("_newest_first", -F.col(version_col))
    # Slices of 10,000 versions spread the history of a very active key over tasks.
    dated = prior_min(rows, [key], F.floor(F.col("_newest_first") / 10_000), "_newest_first", changed_col, "_next")
    highest = rows.groupBy(key).agg(F.max(version_col).alias("_highest"))
    return dated.join(highest, key).select(
        *target.columns,
        F.col(changed_col).alias("valid_from"),
        F.when(F.col("_next").isNotNull(), F.greatest(changed_col, "_next")).alias("valid_to"),
        (F.col(version_col) == F.col("_highest")).alias("is_current"),
    )


def load_summary(feed: DataFrame, table: str, key: str, load_col: str) -> DataFrame:
    """Per load: rows, null keys, distinct keys and repeated (duplicate) rows."""
    counts = feed.groupBy(load_col).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(key).isNull()).alias("null_keys"),
        F.count_distinct(key).alias("distinct_keys"),
    )
    distinct_rows = feed.distinct().groupBy(load_col).agg(F.count(F.lit(1)).alias("_distinct_rows"))
    return counts.join(distinct_rows, load_col, "inner").select(
        F.lit(table).alias("source_table"),
        F.col(load_col).cast("int").alias("load_no"),
        "rows",
        "null_keys",
        "distinct_keys",
        (F.col("rows") - F.col("_distinct_rows")).alias("repeated_rows"),
    )
