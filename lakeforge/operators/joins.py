"""Join operators: anti joins with both null rules and size-checked lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def anti_join(history: DataFrame, delta: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``history`` whose key matches no key of ``delta``.

    A null key never matches, so history rows with a null key survive.  Only
    the distinct keys of ``delta`` are shuffled (or broadcast when AQE
    measures them small), not its payload.
    """
    keys = list(keys)
    present = F.col(keys[0]).isNotNull()
    for k in keys[1:]:
        present = present & F.col(k).isNotNull()
    delta_keys = delta.select(*keys).where(present).distinct()
    return history.join(delta_keys, keys, "left_anti")


def not_in(target: DataFrame, staging: DataFrame, key: str) -> DataFrame:
    """SQL ``target WHERE key NOT IN (SELECT key FROM staging)``.

    Three-valued logic: one null staging key removes every target row, and a
    null target key is removed whenever staging has rows.  Expressed as an
    anti join plus two scalar subqueries over staging, instead of the
    null-aware broadcast anti join that SQL ``NOT IN`` compiles to.
    """
    staging_rows = staging.select(F.count(F.lit(1))).scalar()
    staging_nulls = staging.select(F.count_if(F.col(key).isNull())).scalar()
    survivors = anti_join(target, staging, [key])
    return survivors.where(
        (staging_rows == 0) | ((staging_nulls == 0) & F.col(key).isNotNull())
    )


def broadcast_if_small(lookup: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast only after checking the lookup holds at most ``max_rows``.

    Counting stops at ``max_rows + 1`` rows.  Past the bound the lookup is
    returned unhinted and joins by shuffle.  Use it for cached lookups whose
    source has no size estimate (JDBC, freshly decoded files).
    """
    if lookup.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(lookup)
    return lookup


def salted_fanout_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    salt_buckets: int = 32,
    max_hot_keys: int = 1000,
) -> DataFrame:
    """Inner equi-join on ``key`` that splits the output of hot keys over tasks.

    A key is hot when its share of the join's output (left rows x right rows)
    exceeds ``1 / max_hot_keys``, so at most ``max_hot_keys`` keys are hot and
    the hot-key list that is broadcast has a proven size bound.  Rows of hot
    keys on the right get a salt from a hash of the row; their rows on the
    left are repeated once per salt.  Each (key, salt) pair then joins in
    its own task, and the result is exactly the plain join.

    The pairs of a right row come out one after the other, so put the wider
    rows on the right: their repeated values then compress well when written,
    and only the narrow left rows of a key are held in memory.
    """
    lc = left.groupBy(key).agg(F.count(F.lit(1)).alias("_l"))
    rc = right.groupBy(key).agg(F.count(F.lit(1)).alias("_r"))
    fan = lc.join(rc, key).select(key, (F.col("_l").cast("double") * F.col("_r")).alias("_out"))
    total = fan.select(F.sum("_out")).scalar()
    hot = fan.where(F.col("_out") * F.lit(max_hot_keys) > total).select(key, F.lit(True).alias("_hot"))
    hot = F.broadcast(hot)
    salts = F.sequence(F.lit(0), F.lit(salt_buckets - 1))
    left_salted = left.join(hot, key, "left").withColumn(
        "_salt", F.explode(F.when(F.col("_hot"), salts).otherwise(F.array(F.lit(0))))
    ).drop("_hot")
    row_hash = F.xxhash64(*[F.col(c) for c in right.columns])
    right_salted = right.join(hot, key, "left").withColumn(
        "_salt", F.when(F.col("_hot"), F.pmod(row_hash, F.lit(salt_buckets))).otherwise(F.lit(0))
    ).drop("_hot")
    paired = right_salted.join(left_salted, [key, "_salt"], "inner")
    return paired.select(*left.columns, *[c for c in right.columns if c != key])
