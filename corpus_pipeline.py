"""Training-corpus pipeline: from raw documents to packed token sequences.

Toxic documents go, one of each group of equal and of near-equal texts stays,
secrets are masked, and what remains is packed. Each stage is a function
``(spark, docs, root) -> DataFrame``; its result is written to the shared
checkpoint folder and read back as the next stage's documents, so a failed run
repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm.common import shared_table
from lakeforge.llm.exact_dedup import drop_duplicates_by_content
from lakeforge.llm.ngram_join import drop_near_duplicates
from lakeforge.llm.packing import pack_documents
from lakeforge.llm.queries import learning_labels
from lakeforge.llm.secret_scan import mask_secrets
from lakeforge.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the classifier, taught by the ``labels`` table, does not reject."""
    return drop_toxic(docs, learning_labels(spark, root))


def without_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each exact text."""
    return drop_duplicates_by_content(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group whose five-word shingles agree by three quarters or more."""
    return drop_near_duplicates(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, their secrets masked and ``n_chars`` counted anew."""
    masked = mask_secrets(docs)
    return masked.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else masked


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents' pieces in sequences of 2048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact dedup", without_copies),
    ("n-gram Jaccard join", without_near_copies),
    ("secret scans", without_secrets),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``root``."""
    docs = spark.read.parquet(os.path.join(root, "documents.parquet"))
    for name, stage in STAGES:
        docs = shared_table(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
