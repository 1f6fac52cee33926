"""Connected components of large graphs.

Components are found by contracting the graph to stars: in each round every
node's larger neighbours are linked to its smallest one, then its smaller
neighbours are. Edges only ever move towards smaller nodes, so the rounds end
by themselves, after about the logarithm of the longest chain, and no round
holds more edges than the first. Each round is checkpointed, which cuts the
lineage and lets a lost executor's work be re-read.

Entities (for example profile ids) can be linked through shared attribute
values (a phone number, an e-mail address). Each value is then a hub node:
one edge per occurrence instead of one per pair of entities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.session import checkpoint_root


def component_labels(edges: DataFrame) -> DataFrame:
    """Every node of ``edges`` (columns ``a`` and ``b``) with its component's smallest node.

    Returns ``(node, component)``. Loops, repeated edges and edges with a null
    end are allowed; a node with only a loop is its own component.
    """
    checkpoint_root(edges.sparkSession)
    given = edges.where("a is not null and b is not null").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    stars, last = given.where("u <> v"), None
    while True:
        smallest = (
            stars.select(F.explode(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))).alias("e"))
            .groupBy(F.col("e.u").alias("v"))
            .agg(F.min("e.v").alias("m"))
            .select("v", F.least("v", "m").alias("m"))
        )
        larger = stars.join(smallest, "v").select("u", F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        stars = (
            larger.join(least, "u")
            .select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v"))
            .distinct()
            .checkpoint()
        )
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == last:
            break
        last = state
    loops = given.select(F.col("v").alias("node")).union(given.select("u")).distinct()
    return loops.join(stars.withColumnRenamed("u", "node"), "node", "left").select("node", F.coalesce("v", "node").alias("component"))


def connected_components(links: DataFrame, entity_col: str = "entity", value_col: str = "value") -> DataFrame:
    """Component of every entity in ``links`` (entity, value) pairs.

    Returns ``(entity, component)`` where ``component`` is the smallest
    entity of its component (string order).  Entities with no value are not
    in ``links``; the caller adds them as singletons.  Value nodes are
    prefixed so they never collide with entity ids, and sort after them.
    """
    labels = component_labels(
        links.select(F.concat(F.lit("e"), F.col(entity_col)).alias("a"), F.concat(F.lit("v"), F.col(value_col)).alias("b"))
    )
    return labels.where(F.col("node").startswith("e")).select(
        F.substring("node", 2, 2147483647).alias(entity_col),
        F.substring("component", 2, 2147483647).alias("component"),
    )
