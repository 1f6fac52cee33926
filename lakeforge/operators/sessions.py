"""Sessionisation by inactivity gap that spreads one very active key over many tasks.

A plain ``lag`` over ``Window.partitionBy(user)`` sorts each user's whole
timeline in one task.  Here the timeline is cut into (user, bucket) slices
(by default one per day):

1. inside each slice, a row starts a local session when it is the slice's
   first row or follows its predecessor by more than the gap;
2. a per-slice summary (first time, last time, local session count) tells
   whether a slice's first session continues the previous slice's last one;
   a running sum over the summary gives each slice its offset in the global
   session numbering;
3. every row's global session number is its local number plus that offset,
   and sessions are aggregated by (user, global number).

Only the summary, one row per active (user, bucket), is ordered per user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessionize(
    events: DataFrame,
    user_col: str,
    time_col: str,
    gap_seconds: int,
    weight_col: str | None = None,
    bucket: str = "day",
) -> DataFrame:
    """Sessions per user: ``(user, session_start, session_end, hits)``.

    A new session starts at a user's first event and after every gap longer
    than ``gap_seconds``.  ``weight_col`` counts pre-aggregated events (for
    example several lines in the same second); without it each row is one hit.
    """
    seconds = F.unix_micros(F.col(time_col).cast("timestamp")) / F.lit(1_000_000)
    rows = events.select(
        F.col(user_col).alias("_u"),
        F.col(time_col).alias("_t"),
        seconds.alias("_s"),
        (F.col(weight_col) if weight_col else F.lit(1)).cast("bigint").alias("_w"),
        F.date_trunc(bucket, F.col(time_col).cast("timestamp")).alias("_b"),
    )
    in_slice = Window.partitionBy("_u", "_b").orderBy("_t")
    gap = F.col("_s") - F.lag("_s").over(in_slice)
    flagged = rows.withColumn("_start", F.when(gap.isNull() | (gap > gap_seconds), 1).otherwise(0))
    local = flagged.withColumn(
        "_local", F.sum("_start").over(in_slice.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    per_slice = local.groupBy("_u", "_b").agg(
        F.min("_s").alias("_first"), F.max("_s").alias("_last"), F.max("_local").alias("_m")
    )
    by_user = Window.partitionBy("_u").orderBy("_b")
    cont = F.coalesce((F.col("_first") - F.lag("_last").over(by_user)) <= gap_seconds, F.lit(False))
    summary = per_slice.withColumn("_cont", cont.cast("int")).withColumn("_starts", F.col("_m") - F.col("_cont"))
    summary = summary.withColumn(
        "_offset",
        F.coalesce(F.sum("_starts").over(by_user.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_u", "_b", "_cont", "_offset")
    numbered = local.join(summary, ["_u", "_b"]).withColumn(
        "_sid", F.col("_offset") + F.col("_local") - F.col("_cont")
    )
    return numbered.groupBy("_u", "_sid").agg(
        F.min("_t").alias("session_start"), F.max("_t").alias("session_end"), F.sum("_w").alias("hits")
    ).select(F.col("_u").alias(user_col), "session_start", "session_end", "hits")


def session_steps(events: DataFrame, user_col: str, time_col: str, page_col: str, gap_seconds: int, bucket: str = "hour") -> DataFrame:
    """Every step of every session as ``(from_page, to_page)``; null stands before its first and after its last page.

    A user's events are ordered by time, then page. Steps inside a slice of
    time come from that slice alone; the steps between slices need only each
    slice's first and last event.
    """
    at = F.col(time_col).cast("timestamp")
    rows = events.select(
        F.col(user_col).alias("_u"),
        F.date_trunc(bucket, at).alias("_b"),
        F.struct(F.unix_seconds(at).alias("s"), F.col(page_col).alias("page")).alias("_e"),
    )

    def step(start, end):
        return F.struct(start.alias("from_page"), end.alias("to_page"))

    def between(before, after):
        """One step within a session, or the end of one session and the start of the next."""
        same = after["s"] - before["s"] <= gap_seconds
        nowhere = F.lit(None).cast("string")
        return F.when(same, F.array(step(before["page"], after["page"]))).otherwise(
            F.array(step(before["page"], nowhere), step(nowhere, after["page"]))
        )

    before = F.lag("_e").over(Window.partitionBy("_u", "_b").orderBy("_e"))
    inside = rows.withColumn("_before", before).where(F.col("_before").isNotNull()).select(between(F.col("_before"), F.col("_e")).alias("_steps"))
    by_user = Window.partitionBy("_u").orderBy("_b")
    slices = rows.groupBy("_u", "_b").agg(F.min("_e").alias("_first"), F.max("_e").alias("_last"))
    edges = slices.select("_first", "_last", F.lag("_last").over(by_user).alias("_before"), F.lead("_b").over(by_user).isNull().alias("_ends"))
    nowhere = F.lit(None).cast("string")
    entered = F.when(F.col("_before").isNull(), F.array(step(nowhere, F.col("_first.page")))).otherwise(between(F.col("_before"), F.col("_first")))
    left = F.when(F.col("_ends"), F.array(step(F.col("_last.page"), nowhere))).otherwise(F.array())
    outside = edges.select(F.concat(entered, left).alias("_steps"))
    return inside.unionByName(outside).select(F.inline("_steps"))
