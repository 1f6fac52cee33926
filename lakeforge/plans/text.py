"""Word statistics over the free-text topic of the broker extract.

Two tokenisers are used: ``space_tokens`` (split on single spaces, case and
punctuation kept, as the streaming word count does) and ``terms`` (runs of
characters other than space, ',', '!' and '.', lower-cased or not).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.functions.strings import terms
from lakeforge.operators import text as ops
from lakeforge.operators.broker import text_records
from lakeforge.operators.ranking import global_top_k
from lakeforge.sources.tables import read_table


def _texts(spark, root) -> DataFrame:
    return text_records(read_table(spark, root, "broker_records"))


def stream_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every space-separated word over all text records."""
    return ops.word_count(_texts(spark, root))


def approx_top_words(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words.

    Counts are exact: a partial-then-final aggregation costs about what a
    frequency sketch does on Spark and has no error; the top ``k`` is taken
    per task before the final merge.
    """
    counts = ops.word_count(_texts(spark, root))
    top = global_top_k(counts, [F.col("count").desc(), F.col("word").asc()], k)
    return top.select("word", F.col("count").alias("est_count"))


def approx_distinct_words(spark: SparkSession, root: str, rsd: float = 0.015) -> DataFrame:
    """Estimated size of the case-folded vocabulary (HyperLogLog++, 2^13 registers)."""
    texts = _texts(spark, root).where(F.col("value").isNotNull())
    words = texts.select(F.explode(terms("value")).alias("term"))
    return words.agg(F.approx_count_distinct("term", rsd).alias("approx_terms"))


def term_frequencies_per_message(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each lower-cased term in each text record."""
    return ops.term_frequencies(_texts(spark, root), "value", ["partition", "offset"])


def corpus_term_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences and number of records of each term over all text records."""
    return ops.corpus_frequencies(term_frequencies_per_message(spark, root))


def vocabulary_folded(spark: SparkSession, root: str) -> DataFrame:
    """Distinct lower-cased terms."""
    return ops.vocabulary(_texts(spark, root), "value", fold_case=True)


def vocabulary_case_sensitive(spark: SparkSession, root: str) -> DataFrame:
    """Distinct terms with case kept."""
    return ops.vocabulary(_texts(spark, root), "value", fold_case=False)


def longest_word_per_message(spark: SparkSession, root: str) -> DataFrame:
    """Longest word of each text record, its position and its length."""
    return ops.longest_word(_texts(spark, root)).select("partition", "offset", "longest", "position", "length")


# Reference SQL for DuckDB over the same tables.

_TEXTS_SQL = "SELECT \"partition\", \"offset\", value FROM broker_records WHERE topic = 'text_lines'"

_SPACE_TOKENS = (
    "CASE WHEN value IS NULL THEN NULL WHEN value = '' THEN [''] "
    "WHEN rtrim(value, ' ') = '' THEN CAST([] AS VARCHAR[]) "
    "ELSE string_split(rtrim(value, ' '), ' ') END"
)

STREAM_WORD_COUNT_SQL = f"""
SELECT w AS word, count(*) AS count
FROM (SELECT {_SPACE_TOKENS} AS toks FROM ({_TEXTS_SQL})), unnest(toks) AS u(w)
GROUP BY 1
"""

_TERMS_SQL = f"""
SELECT "partition", "offset", t FROM ({_TEXTS_SQL}), unnest(regexp_split_to_array(value, '[ ,!.]+')) AS u(t)
WHERE value IS NOT NULL AND t <> ''
"""

TERM_FREQUENCIES_PER_MESSAGE_SQL = f"""
SELECT "partition", "offset", lower(t) AS term, count(*) AS count FROM ({_TERMS_SQL}) GROUP BY 1, 2, 3
"""

CORPUS_TERM_FREQUENCIES_SQL = f"""
SELECT term, sum(count) AS count, count(*) AS records FROM ({TERM_FREQUENCIES_PER_MESSAGE_SQL}) GROUP BY term
"""

VOCABULARY_FOLDED_SQL = f"SELECT DISTINCT lower(t) AS term FROM ({_TERMS_SQL})"

VOCABULARY_CASE_SENSITIVE_SQL = f"SELECT DISTINCT t AS term FROM ({_TERMS_SQL})"

LONGEST_WORD_PER_MESSAGE_SQL = f"""
WITH k AS (SELECT "partition", "offset", {_SPACE_TOKENS} AS toks FROM ({_TEXTS_SQL})),
l AS (SELECT *, list_transform(toks, lambda x: length(x)) AS lens FROM k),
p AS (SELECT *, list_position(lens, list_max(lens)) AS pos FROM l)
SELECT "partition", "offset", toks[pos] AS longest, CAST(pos - 1 AS INTEGER) AS position,
       CAST(list_max(lens) AS INTEGER) AS length
FROM p
"""
