"""Near-duplicate embeddings by random-hyperplane sign hashing.

A vector's signs against a few random hyperplanes are its bucket in a table;
several tables make it all but certain that close vectors meet somewhere.
Vectors of a bucket are compared exactly, and every pair is counted only in
the first table where it meets. Tasks return link counts and a spanning
forest of the links, never the pairs; the forests are joined by distributed
connected components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.common import Forest, shared_table, shuffle_partitions, whole_groups
from lakeforge.operators.graph import component_labels

#: Vectors of a bucket that one task compares with as many others at once.
TILE = 2048


def table_plan(rows: int, cosine: float, missed: float) -> tuple[int, int]:
    """(hyperplanes per table, tables): small buckets, and at most ``missed`` of the links at the limit lost."""
    same_side = 1 - math.acos(cosine) / math.pi
    bits = min(30, max(6, math.ceil(math.log2(max(rows, 1) / 16))))
    return bits, max(1, math.ceil(math.log(missed) / math.log1p(-(same_side**bits))))


def link_embeddings(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    cosine: float = 0.95,
    missed: float = 0.0005,
    seed: int = 17,
) -> DataFrame:
    """Per vector: ``id_col``, ``n_links``, ``component_id`` and ``kept``.

    Two vectors link when their cosine in double precision is at least
    ``cosine``. ``n_links`` counts a vector's direct links, ``component_id`` is
    the smallest identifier reachable by links and ``kept`` marks its bearer.
    ``missed`` bounds the chance that a pair right at the limit is not found;
    closer pairs are missed far more rarely. Vectors that are null, zero, of
    another length than most or hold null or non-finite components link with
    nothing. Rows that repeat an identifier count as vectors of their own but
    share a component; null identifiers are returned without links. An empty
    table gives an empty result.
    """
    spark = vectors.sparkSession
    single = vectors.schema[vector_col].dataType.simpleString() == "array<float>"
    kind = "<f4" if single else "<f8"
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    sound = F.col("id").isNotNull() & ~F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists("v", lambda x: x != 0)
    rows = rows.select("id", F.when(sound, F.col("v")).alias("v"))
    shape = rows.where("v is not null").groupBy(F.size("v").alias("width")).count().orderBy(F.desc("count"), "width").first()
    width, count = (shape["width"], shape["count"]) if shape else (1, 0)
    bits, tables = table_plan(count, cosine, missed)
    planes = np.random.default_rng(seed).standard_normal((width, tables * bits))

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights = 1 << np.arange(bits)
        for batch in batches:
            if len(batch):
                v = np.stack(batch["v"].to_numpy())
                signs = ((unit(v) @ planes > 0).reshape(len(v), tables, bits) @ weights).astype("<i4")
                yield pd.DataFrame({"id": batch["id"], "u": [x.tobytes() for x in v.astype(kind)], "s": [x.tobytes() for x in signs], "buckets": list(signs)})

    usable = rows.where(F.size("v") == width).mapInPandas(sign, "id long, u binary, s binary, buckets array<int>")
    others = rows.where(F.coalesce(F.size("v"), F.lit(-1)) != width).select("id", F.lit(None).cast("binary").alias("u"), F.lit(None).cast("binary").alias("s"), F.array().cast("array<int>").alias("buckets"))
    signed = shared_table(usable.unionByName(others).withColumn("row", F.monotonically_increasing_id()), "signed-vectors")
    entries = signed.select("row", F.posexplode("buckets").alias("table", "bucket"))
    # A bucket beyond one tile is compared tile by tile, each pair of tiles a task's group of its own.
    large = entries.groupBy("table", "bucket").count().where(F.col("count") > TILE).select("table", "bucket", F.ceil(F.col("count") / TILE).cast("int").alias("tiles"))
    tile = F.pmod(F.xxhash64("row"), F.col("tiles")).cast("int")
    mates = F.transform(F.sequence(F.lit(0), F.col("tiles") - 1), lambda t: F.struct(F.least(t, "tile").alias("a"), F.greatest(t, "tile").alias("b"), (F.col("tile") <= t).alias("left"), (F.col("tile") >= t).alias("right")))
    placed = (
        signed.select("row", "id", "u", "s", F.posexplode("buckets").alias("table", "bucket"))
        .join(large, ["table", "bucket"], "left")
        .withColumn("tiles", F.coalesce("tiles", F.lit(1)))
        .withColumn("tile", tile)
        .withColumn("pair", F.explode(mates))
        .select("table", F.xxhash64("table", "bucket", "pair.a", "pair.b").alias("group"), "row", "id", "u", "s", "pair.left", "pair.right")
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, starts in whole_groups(batches, "group"):
            out = [linked_in_bucket(frame.iloc[a:b], cosine, kind) for a, b in zip(starts[:-1], starts[1:], strict=True) if b - a > 1]
            if out := [x for x in out if len(x)]:
                yield pd.concat(out, ignore_index=True)

    found = (
        placed.repartition(shuffle_partitions(spark), "group").sortWithinPartitions("group").mapInPandas(compare, "row long, id long, links long, other long")
    )
    found = shared_table(found, "vector-links")
    counts = found.where("links > 0").groupBy("row").agg(F.sum("links").alias("n_links"))
    labels = component_labels(found.where("other is not null").select(F.col("id").alias("a"), F.col("other").alias("b")))
    return (
        signed.select("row", "id")
        .join(counts, "row", "left")
        .join(labels.withColumnRenamed("node", "id"), "id", "left")
        .select(
            F.col("id").alias(id_col),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
            F.coalesce(F.coalesce("component", "id") == F.col("id"), F.lit(True)).alias("kept"),
        )
    )


def unit(v: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; scaling by the largest component first keeps squares finite."""
    v = v / np.abs(v).max(axis=1, keepdims=True)
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def linked_in_bucket(members: pd.DataFrame, cosine: float, kind: str = "<f8") -> pd.DataFrame:
    """Link counts per row and a spanning forest of the links of one group.

    Only pairs of a ``left`` and a ``right`` member count, and only in the
    first table whose bucket they share.
    """
    u = unit(np.frombuffer(b"".join(members["u"]), dtype=kind).astype(np.float64).reshape(len(members), -1))
    signs = np.frombuffer(b"".join(members["s"]), dtype="<i4").reshape(len(members), -1)
    table, rows, ids = int(members["table"].iloc[0]), members["row"].to_numpy(), members["id"].to_numpy()
    left, right = np.flatnonzero(members["left"]), np.flatnonzero(members["right"])
    same_tile = len(left) == len(members) == len(right)
    links, forest, edges = np.zeros(len(members), np.int64), Forest(len(members)), []
    for low in range(0, len(left), 256):
        block = left[low : low + 256]
        a, b = np.nonzero(u[block] @ u[right].T >= cosine)
        a, b = block[a], right[b]
        ahead = a < b if same_tile else a != b
        a, b = a[ahead], b[ahead]
        if table and len(a):
            new = ~(signs[a, :table] == signs[b, :table]).any(axis=1)
            a, b = a[new], b[new]
        np.add.at(links, a, 1)
        np.add.at(links, b, 1)
        edges += [(ids[x], ids[y]) for x, y in zip(a.tolist(), b.tolist(), strict=True) if forest.join(x, y)]
    linked = np.flatnonzero(links)
    counted = pd.DataFrame({"row": rows[linked], "id": ids[linked], "links": links[linked], "other": None})
    joined = pd.DataFrame({"row": None, "id": [a for a, _ in edges], "links": 0, "other": [b for _, b in edges]})
    return pd.concat([counted, joined], ignore_index=True).astype({"row": "Int64", "id": "int64", "links": "int64", "other": "Int64"})
