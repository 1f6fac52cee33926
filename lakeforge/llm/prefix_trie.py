"""Shared openings of conversations as a trie, by SQL ROLLUP over columns of turn identifiers.

A conversation becomes rows of eight turns each: one column per place in the
row. ROLLUP over these columns groups conversations by every length of opening
at once. The rows of later turns are grouped by the node that the earlier
turns lead to as well, so conversations of any length take the same few
passes.

Sums over a node's subtree need each node once. A node belongs to its smallest
conversation; from the first node on that a conversation owns, it owns the
rest of its path. So the subtree's nodes are counted by adding up what its
conversations own, in a second ROLLUP.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.common import shared_table, shuffle_partitions
from lakeforge.operators.joins import salted_fanout_join
from lakeforge.operators.ranking import running_sum

#: Turns per row, each with a column of its own.
WIDTH = 8
#: Turns, rows of turns or conversation numbers that are ordered or joined to a text together.
SLICE = 10_000

WIDE = "decimal(38,0)"
#: More turns than any conversation has.
COUNTED = 1 << 40


def _total_so_far(turns: DataFrame, value: Column, out: str) -> DataFrame:
    """``turns`` with the total of ``value`` over a conversation's turns up to each one.

    Rows are ordered by ``turn``, null first, then role and text. One very
    long conversation is ordered in slices, by many tasks.
    """
    sliced = turns.withColumn("_value", value).withColumn("_slice", F.floor(F.col("turn") / SLICE))
    order = [F.col(c).asc_nulls_first() for c in ("turn", "role", "text")]
    return running_sum(sliced, ["conv_id"], "_slice", order, "_value", out).drop("_value", "_slice")


def number_turns(turns: DataFrame) -> DataFrame:
    """``turns`` (``conv_id``, ``turn``, ``role``, ``text``) with ``pos``, their place in the conversation from 1."""
    return _total_so_far(turns, F.lit(1), "pos")


def _turn_id() -> Column:
    """120 bits that stand for a turn's role and text."""
    digest = F.sha2(F.concat(F.char_length("role").cast("string"), F.lit(":"), "role", "text"), 256)
    high, low = (F.conv(F.substring(digest, start, 15), 16, 10).cast(WIDE) for start in (1, 16))
    return (high * F.lit(1 << 60) + low).cast(WIDE)


def _mark(place: Column, turn_id: Column) -> Column:
    """What a turn adds to the sum that stands for an opening: about 93 bits of a hash of place and turn."""
    high = F.xxhash64(F.lit(1), place, turn_id).cast(WIDE)
    low = F.xxhash64(F.lit(2), place, turn_id).bitwiseAND(F.lit((1 << 29) - 1))
    return (high * F.lit(1 << 29) + low).cast(WIDE)


def _rows_of_turns(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation and ``WIDTH`` turns: ``t0``, ``t1``, ... and their lengths ``l0``, ``l1``, ...

    ``before`` and ``chars_before`` stand for all turns before the row.
    """
    known = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    narrow = known.select("conv_id", "turn", "role", "text", _turn_id().alias("id"), F.char_length("text").cast("long").alias("chars"))
    # One running total counts turns and, in steps of COUNTED, characters.
    counted = _total_so_far(narrow, (F.col("chars").cast(WIDE) * F.lit(COUNTED) + 1).cast(WIDE), "total")
    placed = shared_table(
        counted.select("conv_id", (F.col("total") % COUNTED).cast("long").alias("pos"), "id", "chars", F.floor(F.col("total") / COUNTED).cast("long").alias("through")),
        "placed-turns",
    )
    placed = placed.select("conv_id", "pos", "id", "chars", _mark(F.col("pos"), F.col("id")).alias("mark"), (F.col("through") - F.col("chars")).alias("chars_before"))
    if conversations is not None:
        ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        placed = placed.unionByName(ids.withColumns({"pos": F.lit(None).cast("long"), "id": F.lit(None).cast(WIDE), "chars": F.lit(0).cast("long"), "mark": F.lit(0).cast(WIDE), "chars_before": F.lit(0).cast("long")}))
    place = F.coalesce(F.col("pos") - 1, F.lit(0))
    slots = [F.max(F.when(F.pmod("pos", F.lit(WIDTH)) == (i + 1) % WIDTH, F.col(c))).alias(f"{name}{i}") for i in range(WIDTH) for c, name in (("id", "t"), ("chars", "l"))]
    rows = placed.groupBy("conv_id", F.floor(place / WIDTH).alias("block")).agg(
        F.count("pos").alias("turns"), F.sum("mark").cast(WIDE).alias("marks"), F.sum("chars").alias("chars"), F.min("chars_before").alias("chars_before"), *slots
    )
    sliced = rows.withColumn("_slice", F.floor(F.col("block") / SLICE))
    through = running_sum(sliced, ["conv_id"], "_slice", [F.col("block")], "marks", "before").drop("_slice")
    return through.withColumn("before", (F.col("before") - F.col("marks")).cast(WIDE))


def _rollup(rows: DataFrame, measures: str) -> DataFrame:
    """Every opening of ``rows`` with ``measures`` over its conversations.

    ``node`` identifies an opening by its length and marks, ``parent`` the one
    without the last turn. ``owner`` is the smallest conversation with what
    its row carries, ``chars_above`` the characters of all turns but the last.
    """
    slots = ", ".join(f"t{i}" for i in range(WIDTH))
    carried = ", ".join(["conv_id", "chars_before", *[f"l{i}" for i in range(WIDTH)], *[c for c in ("total", "own", "since") if c in rows.columns]])
    grouped = rows.sparkSession.sql(
        f"""SELECT block, before, {slots}, {WIDTH} - bit_count(grouping_id()) AS level, count(*) AS n_convs, min(struct({carried})) AS owner{measures}
            FROM {{rows}} GROUP BY block, before, ROLLUP ({slots})""",
        rows=rows,
    )
    ids, lengths = F.array(*[F.col(f"t{i}") for i in range(WIDTH)]), F.array(*[F.col(f"owner.l{i}") for i in range(WIDTH)])
    # An opening ends in a turn; the first row's empty opening is the root.
    real = F.when(F.col("level") == 0, F.col("block") == 0).otherwise(F.get(ids, F.col("level") - 1).isNotNull())
    first = F.col("block") * WIDTH
    marks = F.transform(F.slice(ids, F.lit(1), F.col("level")), lambda t, i: _mark(first + i + 1, t))

    def key(levels: Column) -> Column:
        total = F.aggregate(F.slice(marks, F.lit(1), levels), F.lit(0).cast(WIDE), lambda a, b: (a + b).cast(WIDE))
        return F.struct((first + levels).alias("depth"), (F.col("before") + total).cast(WIDE).alias("marks"))

    above = F.aggregate(F.slice(lengths, F.lit(1), F.greatest(F.col("level") - 1, F.lit(0))), F.lit(0).cast("long"), lambda a, b: a + b)
    return grouped.where(real).select(
        key(F.col("level")).alias("node"),
        F.when(F.col("level") > 0, key(F.col("level") - 1)).alias("parent"),
        "owner",
        "n_convs",
        (F.col("owner.chars_before") + above).alias("chars_above"),
        *[c for c in grouped.columns if c not in rows.columns and c not in ("level", "n_convs", "owner")],
    )


def _ends(finished: DataFrame) -> DataFrame:
    """Per node at which conversations end: their number and the digest of their sorted ids.

    Ids become text in slices; a node's slices pass through one task in order,
    which holds one of them at a time.
    """
    joined = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    parts = finished.groupBy(F.col("node.depth").alias("depth"), F.col("node.marks").cast("string").alias("marks"), F.floor(F.col("conv_id") / SLICE).alias("slice")).agg(
        F.count("*").alias("n"), joined.alias("ids")
    )

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, sha, count = None, None, 0
        for batch in batches:
            done = []
            for depth, marks, n, ids in zip(batch["depth"], batch["marks"], batch["n"], batch["ids"], strict=True):
                if (depth, marks) == held:
                    sha.update(b",")
                else:
                    if held:
                        done.append((*held, count, sha.hexdigest()))
                    held, sha, count = (depth, marks), hashlib.sha256(), 0
                sha.update(ids.encode())
                count += n
            yield pd.DataFrame(done, columns=["depth", "marks", "n_ends", "ends_sha256"])
        if held:
            yield pd.DataFrame([(*held, count, sha.hexdigest())], columns=["depth", "marks", "n_ends", "ends_sha256"])

    ordered = parts.repartition(shuffle_partitions(finished.sparkSession), "depth", "marks").sortWithinPartitions("depth", "marks", "slice")
    found = ordered.mapInPandas(digest, "depth long, marks string, n_ends long, ends_sha256 string")
    return found.select(F.struct("depth", F.col("marks").cast(WIDE).alias("marks")).alias("node"), "n_ends", "ends_sha256")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of all openings that conversations share, one row per node.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored. Turns are equal when role and text are; null counts as empty.
    They are ordered by ``turn``, null first, and equal places by role and
    text. Rows without ``conv_id`` are left out. ``conversations`` may name
    further ``conv_id`` values, which have no turns; they belong to the root.

    A node is named by ``conv_id``, the smallest conversation that starts with
    it, and ``depth``, its number of turns. ``parent_conv_id`` names the node
    one turn shorter (null for the root). ``n_convs`` counts its
    conversations, ``n_children`` the nodes one turn longer and ``n_leaves``
    those of its subtree without longer ones, itself included.
    ``saved_tokens`` are the characters that need not be processed again when
    each shared turn of the subtree is processed once. ``ends_sha256`` is the
    digest of the conversations that end here: their numbers, rising, joined
    by commas. Without conversations the result is empty.
    """
    rows = shared_table(_rows_of_turns(turns, conversations), "turn-rows")
    totals = rows.groupBy("conv_id").agg(F.sum("turns").alias("depth"), F.sum("marks").cast(WIDE).alias("marks"), F.sum("chars").alias("total"))
    ends = shared_table(_ends(totals.select("conv_id", F.struct("depth", "marks").alias("node"))), "trie-ends")

    # What each conversation owns: the path from its first own node on, and the leaf at its end.
    nodes = _rollup(rows, "").join(ends.select("node", "n_ends"), "node", "left")
    owned = nodes.groupBy(F.col("owner.conv_id").alias("conv_id")).agg(
        F.min(F.struct(F.col("node.depth").alias("since"), "chars_above")).alias("first"),
        F.max((F.col("n_ends") == F.col("n_convs")).cast("long")).alias("leaf"),
    )
    shares = totals.join(owned, "conv_id", "left").select(
        "conv_id", "total", F.coalesce(F.col("total") - F.col("first.chars_above"), F.lit(0)).alias("own"), F.coalesce("leaf", F.lit(0)).alias("leaf"), F.col("first.since").alias("since")
    )
    trie = _rollup(rows.join(shares, "conv_id"), ", sum(total) AS all_chars, sum(own) AS own_chars, sum(leaf) AS n_leaves")
    above = F.col("chars_above")
    own_chars = F.col("own_chars") - F.col("owner.own") + F.col("owner.total") - above
    trie = shared_table(
        trie.select(
            "node", "parent", F.col("owner.conv_id").alias("conv_id"), F.col("owner.since").alias("since"), "n_convs", "n_leaves",
            (F.col("all_chars") - F.col("n_convs") * above - own_chars).alias("saved_tokens"),
        ),
        "trie-nodes",
    )

    # A node's parent has the same owner, but for the first node that a conversation owns.
    branches = trie.where((F.col("node.depth") == F.col("since")) & F.col("parent").isNotNull()).select(F.col("parent").alias("at"), "node")
    parents = salted_fanout_join(trie.select(F.col("node").alias("at"), F.col("conv_id").alias("parent_conv_id")), branches, "at").drop("at")
    children = trie.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    parent = F.when(F.col("parent").isNotNull(), F.coalesce("parent_conv_id", "conv_id"))
    return (
        trie.join(parents, "node", "left").join(children, "node", "left").join(ends, "node", "left")
        .select(
            "conv_id", F.col("node.depth").alias("depth"), parent.alias("parent_conv_id"), "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
            "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
        )
    )
