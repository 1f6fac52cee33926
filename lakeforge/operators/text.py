"""Word statistics over text columns: counts, term frequencies, vocabularies.

Tokenising is a projection with built-in array functions; counting explodes
tokens and aggregates with a map-side partial count, so the shuffle carries
one row per distinct word per task rather than one per occurrence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.functions.strings import space_tokens, terms


def word_count(df: DataFrame, column: str = "value") -> DataFrame:
    """Occurrences of every space-separated token (case and punctuation kept)."""
    words = df.select(F.explode(space_tokens(column)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def term_frequencies(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Occurrences of each lower-cased term within each document identified by ``by``."""
    exploded = df.where(F.col(column).isNotNull()).select(*by, F.explode(terms(column)).alias("term"))
    return exploded.groupBy(*by, "term").agg(F.count(F.lit(1)).alias("count"))


def corpus_frequencies(per_document: DataFrame) -> DataFrame:
    """Total occurrences and number of documents of each term."""
    return per_document.groupBy("term").agg(
        F.sum("count").cast("bigint").alias("count"),
        F.count(F.lit(1)).alias("records"),
    )


def vocabulary(df: DataFrame, column: str, fold_case: bool) -> DataFrame:
    """Distinct terms, lower-cased or case-sensitive."""
    return (
        df.where(F.col(column).isNotNull())
        .select(F.explode(terms(column, fold_case=fold_case)).alias("term"))
        .distinct()
    )


def longest_word(df: DataFrame, column: str = "value") -> DataFrame:
    """Adds the longest space-separated token, its zero-based position and length.

    Length counts Unicode code points and the first longest token wins a tie.
    No tokens (or a null value) gives nulls; an empty value gives ('', 0, 0).
    """
    tokens = space_tokens(column)
    lengths = F.transform(tokens, lambda t: F.length(t))
    top = F.array_max(lengths)
    pos = F.array_position(lengths, top)
    return df.select(
        "*",
        F.when(pos > 0, F.element_at(tokens, pos.cast("int"))).alias("longest"),
        F.when(pos > 0, pos - 1).cast("int").alias("position"),
        top.cast("int").alias("length"),
    )
