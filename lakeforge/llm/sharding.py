"""Byte-balanced shards by histogram sort.

Every row gets a pseudo-random sort key. The exact bytes below a set of
candidate key boundaries are counted over all partitions; boundaries near a
wanted cut are refined, round by round, until every splitter is within
tolerance. Then the rows are exchanged once, straight to their place.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeforge.llm.common import shared_table, splitters_below

KEY_DIGITS = 32
FIRST_DIGITS, MORE_DIGITS = 3, 2


def _after(prefix: str) -> str:
    """The first hexadecimal boundary behind all keys that start with ``prefix``."""
    follower = f"{int(prefix, 16) + 1:0{len(prefix)}X}"
    return "G" if len(follower) > len(prefix) else follower


def find_splitters(keyed: DataFrame, parts: int | None, shards: int, part_bytes: int, tolerance: float) -> tuple[list[str], list[int]]:
    """Splitters of ``keyed`` (columns ``key``, ``size``) and the exact rows below each.

    Cuts the keys into ``parts`` ranges of near-equal bytes (default: a
    multiple of ``shards`` with about ``part_bytes`` each). A cut is settled
    when it is off by at most ``tolerance`` of a range, or when only one row
    lies between the nearest boundaries.
    """
    digits = FIRST_DIGITS
    # Cells still to be refined, with the exact bytes and rows below each.
    open_cells: dict[str, tuple[int, int]] = {"": (0, 0)}
    wanted: dict[int, str] = {}
    settled: dict[int, tuple[str, int]] = {}
    total = 0
    while open_cells:
        width = len(next(iter(open_cells)))
        cells = keyed.where(F.substring("key", 1, width).isin(list(open_cells))) if width else keyed
        counts = cells.groupBy(F.substring("key", 1, digits).alias("cell")).agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
        by_parent: dict[str, list[tuple[str, int, int]]] = {p: [] for p in open_cells}
        for cell in sorted((r.cell, r.bytes, r.rows) for r in counts.collect()):
            by_parent[cell[0][:width]].append(cell)
        if not width:
            total = sum(size for _, size, _ in by_parent[""])
            parts = parts or shards * max(1, math.ceil(total / (shards * part_bytes)))
            wanted = dict.fromkeys(range(1, parts), "")
        refined: dict[str, tuple[int, int]] = {}
        for cut, parent in list(wanted.items()):
            target = total * cut / parts
            below_bytes, below_rows = open_cells[parent]
            choice = (abs(below_bytes - target), parent.ljust(1, "0"), below_rows)
            for cell, size, rows in by_parent[parent]:
                inside = below_bytes < target < below_bytes + size
                if inside and rows > 1 and digits < KEY_DIGITS and min(target - below_bytes, below_bytes + size - target) > tolerance * total / parts:
                    refined[cell] = (below_bytes, below_rows)
                    wanted[cut] = cell
                    break
                below_bytes, below_rows = below_bytes + size, below_rows + rows
                choice = min(choice, (abs(below_bytes - target), _after(cell), below_rows))
            else:
                settled[cut] = choice[1:]
                del wanted[cut]
        open_cells, digits = refined, min(KEY_DIGITS, digits + MORE_DIGITS)
    cuts = [settled[c] for c in sorted(settled)]
    return [s for s, _ in cuts], [r for _, r in cuts]


def balanced_shards(
    rows: DataFrame,
    shards: int,
    size_col: str = "size",
    key_cols: tuple[str, ...] = ("doc_id",),
    tolerance: float = 0.001,
    part_bytes: int = 256 << 20,
) -> DataFrame:
    """``rows`` with ``shard`` (0 to shards-1, near-equal sums of ``size_col``) and ``slot``.

    ``slot`` numbers the rows of a shard from 0 without gaps, in the order of
    the sort key, a hash of ``key_cols``: a reproducible shuffle. Rows that
    agree in ``key_cols`` are told apart by their place in the input, so even
    a key with a third of all rows splits. A null size counts as 0. An empty
    table gives an empty result. Input columns named ``shard`` or ``slot`` are
    replaced. Give ``rows`` only the columns that shall travel.
    """
    carried = [c for c in rows.columns if c not in ("shard", "slot")]
    digits = [F.lpad(F.hex(x), 16, "0") for x in (F.xxhash64(*key_cols), F.monotonically_increasing_id())]
    keyed = shared_table(
        rows.select(
            F.struct(*[F.col(f"`{c}`") for c in carried]).alias("row"),
            F.coalesce(F.col(size_col), F.lit(0)).cast("long").alias("size"),
            F.concat(*digits).alias("key"),
        ),
        "histogram-sort",
    )
    splitters, below = find_splitters(keyed, None, shards, part_bytes, tolerance)
    parts = len(splitters) + 1
    starts = [0, *below]
    per_shard = parts // shards
    offsets = [starts[p] - starts[p - p % per_shard] for p in range(parts)]
    array = F.array(*[F.lit(s) for s in splitters])
    part = splitters_below(F.col("key"), array, len(splitters), inclusive=True) if splitters else F.lit(0)
    order = Window.partitionBy("part").orderBy("key")
    return (
        keyed.withColumn("part", part.cast("int"))
        .repartitionById(parts, F.col("part"))
        .withColumn("place", F.row_number().over(order).cast("long") - 1)
        .select(
            *[F.col("row").getField(c).alias(c) for c in carried],
            F.floor(F.col("part") / per_shard).cast("int").alias("shard"),
            (F.col("place") + F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col("part") + 1)).alias("slot"),
        )
    )
