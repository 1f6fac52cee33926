"""Exact duplicates by content sort.

Sampled splitters range-partition the normalised texts, one exchange moves
each row to its range, every range is sorted by full text, and neighbouring
rows are compared in full. Ranges are cut on the text's first characters and
its hash, so splitters stay small however long the texts are.

A text so frequent that several sampled splitters fall on it is spread over
the ranges between them. Its partial groups (one per range) are then summed;
there are never more such texts than splitters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeforge.llm.common import shared_table, shuffle_partitions, splitters_below

SAMPLES_PER_RANGE = 40
PREFIX_CHARS = 32


def _range_key(text: Column) -> Column:
    return F.struct(F.substring(text, 1, PREFIX_CHARS).alias("p"), F.xxhash64(text).alias("h"))


def _splitters(texts: DataFrame, ranges: int) -> list[tuple[str, int]]:
    """Keys that cut a sample of ``texts`` (column ``t``) into ranges of about equal bytes."""
    rows = texts.count()
    share = min(1.0, SAMPLES_PER_RANGE * ranges / max(rows, 1))
    sample = texts.sample(fraction=share, seed=7) if share < 1 else texts
    keys = sorted((r.k.p, r.k.h, r.b) for r in sample.select(_range_key(F.col("t")).alias("k"), F.octet_length("t").alias("b")).collect())
    total, below, cuts = sum(b + 100 for *_, b in keys), 0, []
    for prefix, digest, size in keys:
        below += size + 100
        while len(cuts) < ranges - 1 and below * ranges >= total * (len(cuts) + 1):
            cuts.append((prefix, digest))
    return cuts


def mark_duplicates(
    rows: DataFrame,
    text_col: str = "text",
    id_col: str = "doc_id",
    keep: str = "smallest",
    normalise: Column | None = None,
    carry: list[str] | None = None,
) -> DataFrame:
    """Every row with its group of equal texts.

    Returns the columns ``carry`` (default: all of ``rows``) plus ``keep_id``
    (identifier of the row that stays: the ``smallest`` or ``largest`` of its
    group), ``group_size``, ``kept`` and ``text_sha256`` (of the normalised
    text in UTF-8). ``normalise`` is the compared expression, by default the
    text itself. A null text equals the empty text. A null identifier loses to
    any other; of rows that repeat the winning identifier exactly one is kept.
    An empty table gives an empty result. Input columns that carry one of the
    four result names are replaced.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    results = {"keep_id", "group_size", "kept", "text_sha256"}
    carried = [c for c in (rows.columns if carry is None else carry) if c not in results]
    text = F.coalesce(F.col(text_col) if normalise is None else normalise, F.lit(""))
    ranges = shuffle_partitions(rows.sparkSession)
    cuts = _splitters(rows.select(text.alias("t")), ranges)

    keyed = rows.select(
        F.struct(*[F.col(f"`{c}`") for c in carried]).alias("row"),
        F.col(id_col).alias("id"),
        text.alias("t"),
    )
    if cuts:
        array = F.array(*[F.struct(F.lit(p).alias("p"), F.lit(h).alias("h")) for p, h in cuts])
        keyed = keyed.withColumn("k", _range_key(F.col("t")))
        upto = splitters_below(F.col("k"), array, len(cuts), inclusive=True)
        below = splitters_below(F.col("k"), array, len(cuts), inclusive=False)
        keyed = keyed.withColumns({"upto": upto, "equal": upto - below}).withColumn(
            "range",
            F.when(F.col("equal") > 1, F.col("upto") - F.pmod(F.xxhash64("id"), F.col("equal")).cast("int")).otherwise(F.col("upto")),
        )
    else:
        keyed = keyed.withColumns({"range": F.lit(0), "equal": F.lit(0)})
    keyed = keyed.select("row", "id", "t", F.col("range").cast("int").alias("range"), (F.col("equal") > 1).alias("spread"))

    first = F.col("id").asc_nulls_last() if keep == "smallest" else F.col("id").desc_nulls_last()
    ordered = Window.partitionBy("range").orderBy("t", first)
    runs = (
        keyed.repartitionById(ranges, F.col("range"))
        .withColumn("starts", ~F.lag("t").over(ordered).eqNullSafe(F.col("t")))
        .withColumn("run", F.sum(F.col("starts").cast("long")).over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
        .select("row", "id", "range", "spread", "starts", "run", F.sha2("t", 256).alias("sha"))
    )
    run = Window.partitionBy("range", "run")
    best = F.min("id") if keep == "smallest" else F.max("id")
    grouped = runs.withColumns({"best": best.over(run), "size": F.count("*").over(run)}).drop("run")
    repeated = len(cuts) != len(set(cuts))
    if repeated:
        grouped = shared_table(grouped, "content-sort")
        rank = F.struct(F.col("best").isNull(), "best", "range") if keep == "smallest" else F.struct(F.col("best").isNull(), -F.col("best"), "range")
        totals = (
            grouped.where("spread and starts")
            .groupBy("sha")
            .agg(F.min(F.struct(rank.alias("r"), F.col("best").alias("id"), F.col("range").alias("at"))).alias("w"), F.sum("size").alias("all"))
            .select("sha", F.lit(True).alias("summed"), F.col("w.id").alias("w_id"), F.col("w.at").alias("w_at"), "all")
        )
        grouped = grouped.join(F.broadcast(totals), "sha", "left").withColumns(
            {
                "starts": F.col("starts") & (F.col("summed").isNull() | (F.col("range") == F.col("w_at"))),
                "best": F.when(F.col("summed"), F.col("w_id")).otherwise(F.col("best")),
                "size": F.coalesce("all", "size"),
            }
        )
    return grouped.select(
        *[F.col("row").getField(c).alias(c) for c in carried],
        F.col("best").alias("keep_id"),
        F.col("size").alias("group_size"),
        F.col("starts").alias("kept"),
        F.col("sha").alias("text_sha256"),
    )


def drop_duplicates_by_content(rows: DataFrame, text_col: str = "text", id_col: str = "doc_id", keep: str = "smallest") -> DataFrame:
    """The rows that stay, one of each group of equal texts, with their own columns, whatever their names."""
    own = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("own"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    marked = mark_duplicates(own, "text", "id", keep, carry=["own"]).where("kept")
    return marked.select(*[F.col("own").getField(c).alias(c) for c in rows.columns])
