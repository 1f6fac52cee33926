"""Near-duplicate documents by an n-gram Jaccard join over count-vector trees.

Every distinct shingle set is counted into groups and becomes a point. One
tree over a whole corpus would neither fit a task nor prune, so the points are
dealt to many small trees first: two sets meet in a tree when they share a
pair of minimum hashes, and with 25 such pairs sets at the limit miss each
other in one case of a billion. A tree's search bounds the overlap by summed
coordinate minima, and the surviving pairs are verified on the full sets.

Only components are wanted, so links that can't change them are not computed:
first every set is compared with the sets that lead most of its trees, which
joins nearly all copies of a kind; the trees are searched only for pairs whose
components still differ. Tasks return spanning forests, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeforge.llm.common import Forest, shared_table, shuffle_partitions, slices, whole_groups, word_hashes
from lakeforge.llm.count_tree import candidate_pairs, count_vector
from lakeforge.operators.graph import component_labels

TREE_KEYS, HASHES_PER_KEY = 25, 2
#: Leaders that each set is compared with before the trees are searched.
LEADERS = 3
#: Sets of a tree that one task searches against as many others.
TILE = 4096

_MIX = np.uint64(0x9E3779B97F4A7C15)
_FACTORS = np.random.default_rng(5).integers(1, 2**63, TREE_KEYS * HASHES_PER_KEY).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(words: np.ndarray, length: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``length`` words; a shorter text is one run."""
    if not len(words):
        return words
    length = min(length, len(words))
    runs = np.zeros(len(words) - length + 1, np.uint64)
    for i in range(length):
        runs = (runs * _MIX) ^ words[i : len(words) - length + 1 + i]
        runs ^= runs >> np.uint64(29)
    return np.unique(runs * _MIX)


def tree_keys(tokens: np.ndarray) -> np.ndarray:
    """One key per tree that the set belongs to, made of its minimum hashes."""
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max)
    for low in range(0, len(tokens), 4096):
        mixed = tokens[low : low + 4096, None] * _FACTORS
        mixed ^= mixed >> np.uint64(32)
        least = np.minimum(least, (mixed * _MIX).min(axis=0))
    least = least.reshape(TREE_KEYS, HASHES_PER_KEY)
    key = np.arange(TREE_KEYS, dtype=np.uint64)
    for i in range(HASHES_PER_KEY):
        key = (key * _MIX) ^ least[:, i]
        key ^= key >> np.uint64(31)
    return key.view(np.int64)


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def _signatures(docs: DataFrame, length: int, with_set: bool) -> DataFrame:
    """Per row of ``id``, ``t``: the set's size, digest and tree keys; ``with_set`` also its count vector and tokens."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches):
            hashes, counts = word_hashes(batch["t"].tolist())
            sets = [shingle_set(w, length) for w in np.split(hashes, np.cumsum(counts)[:-1])]
            frame = pd.DataFrame(
                {
                    "id": batch["id"].astype("Int64").to_numpy(),
                    "n": [len(s) for s in sets],
                    "digest": [np.array([s.sum(dtype=np.uint64), np.bitwise_xor.reduce(s * _MIX ^ (s >> np.uint64(17)))]).tobytes() if len(s) else None for s in sets],
                    "keys": [tree_keys(s) if len(s) else [] for s in sets],
                }
            )
            if with_set:
                frame["vector"] = [count_vector(s).tobytes() for s in sets]
                frame["tokens"] = [s.tobytes() for s in sets]
            yield frame

    return docs.mapInPandas(sign, "id long, n long, digest binary, keys array<long>" + ", vector binary, tokens binary" * with_set)


def near_duplicates(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", words: int = 5, percent: int = 75) -> DataFrame:
    """Per document: ``id_col``, ``n_shingles`` and ``component_id``.

    Two documents link when the Jaccard similarity of their sets of
    ``words``-word shingles is at least ``percent`` per cent; ``component_id``
    is the smallest identifier reachable by links. A text of fewer words is one
    shingle; null, empty and blank texts have none and link with nothing. Rows
    that repeat an identifier are one node. Null identifiers are returned
    without a component. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("t"))
    signed = shared_table(_signatures(rows, words, with_set=False), "shingle-keys")
    named = signed.where("digest is not null and id is not null")
    # Equal sets are one point; the smallest identifier stands for them.
    members = named.select("id", "digest", "n")
    standing = members.groupBy("digest", "n").agg(F.min("id").alias("point"))
    copies = members.join(standing, ["digest", "n"]).where("id <> point").select(F.col("id").alias("a"), F.col("point").alias("b"))
    keyed = named.join(standing.select("digest", "n", F.col("point").alias("id")), ["digest", "n", "id"], "left_semi")
    keyed = keyed.select("id", F.posexplode("keys").alias("tree", "key"))
    shared = keyed.groupBy("key").agg(F.min("id").alias("leader"), F.count("*").alias("held")).where("held > 1")
    placed = shared_table(keyed.join(shared, "key"), "tree-members")
    # Full sets are made only for points that share a tree with another.
    met = rows.join(placed.select("id").distinct(), "id", "left_semi")
    points = shared_table(_signatures(met, words, with_set=True).dropDuplicates(["id", "digest"]), "shingle-sets")

    votes = placed.where("id <> leader").groupBy("id", "leader").count()
    order = Window.partitionBy("id").orderBy(F.desc("count"), "leader")
    led = votes.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= LEADERS).select("id", "leader")
    links = shared_table(_verified(led, points, percent), "leader-links")

    labels = shared_table(component_labels(links.select(F.col("id").alias("a"), F.col("leader").alias("b"))), "leader-components")
    placed = placed.join(labels.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("key")
    open_trees = placed.join(mixed, "key").select("key", "tree", "held", "id", "component")
    open_trees = shared_table(_tiled(open_trees), "open-trees")

    parts = shuffle_partitions(spark)
    vectors = open_trees.join(points.select("id", "n", "keys", "vector"), "id")
    active = vectors.repartition(parts, "group").sortWithinPartitions("group").mapInPandas(_searcher(percent, verify=False), "group long, a long, b long")
    active = shared_table(active.select("group", F.col("a").alias("id")), "active-members")
    verified = (
        open_trees.join(active, ["group", "id"])
        .join(points.select("id", "n", "keys", "vector", "tokens"), "id")
        .repartition(parts, "group")
        .sortWithinPartitions("group")
        .mapInPandas(_searcher(percent, verify=True), "group long, a long, b long")
    )
    edges = copies.unionByName(links.select(F.col("id").alias("a"), F.col("leader").alias("b"))).unionByName(verified.select("a", "b"))
    final = component_labels(edges).withColumnRenamed("node", "id")
    return (
        signed.select("id", "n")
        .join(final, "id", "left")
        .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))
    )


def _verified(pairs: DataFrame, points: DataFrame, percent: int) -> DataFrame:
    """The pairs (``id``, ``leader``) whose full sets are similar enough."""

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            alike = [_similar(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), percent) for a, b in zip(batch["x"], batch["y"], strict=True)]
            yield batch.loc[alike, ["id", "leader"]]

    fits = (F.least("n", "m") * 100 >= F.greatest("n", "m") * percent)
    sized = (
        pairs.join(points.select("id", "n"), "id")
        .join(points.select(F.col("id").alias("leader"), F.col("n").alias("m")), "leader")
        .where(fits)
        .select("id", "leader")
    )
    return (
        sized.join(points.select("id", F.col("tokens").alias("x")), "id")
        .join(points.select(F.col("id").alias("leader"), F.col("tokens").alias("y")), "leader")
        .select("id", "leader", "x", "y")
        .mapInPandas(verify, "id long, leader long")
    )


def _tiled(members: DataFrame) -> DataFrame:
    """Members with the ``group`` that a task searches; trees beyond one tile become a group per pair of tiles."""
    tiles = F.ceil(F.col("held") / TILE).cast("int")
    tile = F.pmod(F.xxhash64("id"), tiles).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), tiles - 1), lambda t: F.struct(F.least(t, tile).alias("a"), F.greatest(t, tile).alias("b")))
    return members.withColumn("pair", F.explode(pairs)).select("tree", "id", "component", F.xxhash64("key", "pair.a", "pair.b").alias("group"))


def _searcher(percent: int, verify: bool):
    """A task over whole groups: the members with a candidate, or with ``verify`` a forest of true links."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, starts in whole_groups(batches, "group"):
            ids, sizes, component = (frame[c].to_numpy() for c in ("id", "n", "component"))
            keys = np.stack(frame["keys"].to_numpy())
            vectors = [np.frombuffer(v, "<u2") for v in frame["vector"]]
            tokens = [np.frombuffer(v, np.uint64) for v in frame["tokens"]] if verify else []
            rows: list[tuple[int, int, int]] = []
            for low, high in zip(starts[:-1], starts[1:], strict=True):
                if high - low < 2:
                    continue
                own, tree = component[low:high], int(frame["tree"].iloc[low])
                _, numbers = np.unique(own, return_inverse=True)
                forest, found = Forest(len(numbers)), set()
                for i, others in candidate_pairs(vectors[low:high], sizes[low:high], percent):
                    others = others[own[others] != own[i]]
                    if tree and len(others):  # a pair belongs to the first tree that it shares
                        others = others[~(keys[low + others, :tree] == keys[low + i, :tree]).any(axis=1)]
                    if not verify:
                        if len(others):
                            found.update([i, *others.tolist()])
                        continue
                    for j in others.tolist():
                        a, b = int(numbers[i]), int(numbers[j])
                        if forest.root(a) != forest.root(b) and _similar(tokens[low + i], tokens[low + j], percent):
                            forest.join(a, b)
                            rows.append((int(frame["group"].iloc[low]), int(ids[low + i]), int(ids[low + j])))
                rows += [(int(frame["group"].iloc[low]), int(ids[low + i]), int(ids[low + i])) for i in sorted(found)]
            if rows:
                yield pd.DataFrame(rows, columns=["group", "a", "b"])

    return search


def drop_near_duplicates(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", words: int = 5, percent: int = 75) -> DataFrame:
    """One row of each group of near-duplicates, with its own columns; see ``near_duplicates``.

    Rows are told apart by whole-number identifiers where no identifier is null
    or repeated, else by a hash of identifier and text together, so that none
    of these costs a text. Of fully repeated rows one stays. Texts without
    words are no duplicates of each other.
    """
    row = "identifier and text"
    numbered = isinstance(docs.schema[id_col].dataType, T.IntegralType)
    if numbered and docs.groupBy(id_col).count().where((F.col("count") > 1) | F.col(id_col).isNull()).isEmpty():
        keyed = docs.withColumn(row, F.col(id_col).cast("long"))
    else:
        keyed = docs.withColumn(row, F.xxhash64(id_col, text_col))
    found = shared_table(near_duplicates(keyed, text_col, row, words, percent), "near-duplicates")
    kept = keyed.join(found.where(F.col(row) == F.col("component_id")).select(row).distinct(), row, "left_semi")
    repeated = found.groupBy(row).count().where("count > 1").select(row)
    if not repeated.isEmpty():
        kept = kept.join(repeated, row, "left_anti").unionByName(kept.join(repeated, row, "left_semi").dropDuplicates([row, id_col, text_col]))
    return kept.select(*[f"`{c}`" for c in docs.columns])
