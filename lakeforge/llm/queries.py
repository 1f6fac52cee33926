"""Table-level queries of the corpus operators: ``(spark, root) -> DataFrame`` with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm.decontamination import find_benchmark_text
from lakeforge.llm.embedding_dedup import link_embeddings
from lakeforge.llm.exact_dedup import mark_duplicates
from lakeforge.llm.language_model import score_documents
from lakeforge.llm.ngram_join import near_duplicates
from lakeforge.llm.packing import pack_documents
from lakeforge.llm.piece_lattice import decode_documents, encode_documents, piece_table
from lakeforge.llm.secret_scan import PATTERN_KINDS, scan_secrets
from lakeforge.llm.sharding import balanced_shards
from lakeforge.llm.toxicity import learn_toxicity, score_toxicity
from lakeforge.llm.warc import archive_pages
from lakeforge.llm.whitening import whiten_embeddings


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page, written to web archives with shared payloads stored once, and read back record by record."""
    pages = archive_pages(_table(spark, root, "pages"), with_payload=False)
    return pages.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Per document: secrets of each pattern, a digest of their places and all spans found."""
    found = scan_secrets(_table(spark, root, "documents").select("doc_id", "text"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    named = F.filter("secrets", lambda s: s["kind"].isin(*PATTERN_KINDS))
    return found.select(
        "doc_id",
        *[count(kind) for kind in PATTERN_KINDS],
        F.sha2(joined(named), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
    )


def document_shards(spark: SparkSession, root: str, shards: int = 8) -> DataFrame:
    """Every document's place in shards of near-equal bytes."""
    text = F.coalesce("text", F.lit(""))
    sizes = _table(spark, root, "documents").select("doc_id", (F.octet_length(text).cast("long") + 1).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return balanced_shards(sizes, shards, key_cols=("doc_id", "text_crc32")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the latest of the documents that share its exact text."""
    documents = _table(spark, root, "documents")
    return mark_duplicates(documents, keep="largest", carry=["doc_id"]).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def linked_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's near-duplicate links and component at a cosine of 0.95."""
    return link_embeddings(_table(spark, root, "embeddings"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every piece of every document, packed into sequences of 2048 tokens."""
    return pack_documents(_table(spark, root, "documents"))


def _bucket(count: int) -> Column:
    """A document's fixed fold: the CRC-32 of its identifier as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(0)) % count


def learning_labels(spark: SparkSession, root: str) -> DataFrame:
    """The labels to learn from: all but one fold in five."""
    return _table(spark, root, "labels").where(_bucket(5) != 0)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity; one fold in five is held out from learning."""
    documents = _table(spark, root, "documents").select("doc_id", "text")
    held_out = _bucket(5) == 0
    model = learn_toxicity(documents, learning_labels(spark, root))
    return score_toxicity(documents, model, out_col="score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Every document's likelihood under the language models; one fold in ten is held out from learning."""
    scored = score_documents(_table(spark, root, "documents"), trains=_bucket(10) != 0)
    return scored.select("doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its component of texts that share three quarters of their five-word shingles."""
    return near_duplicates(_table(spark, root, "documents"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's whole text as ids of a 32,000-piece vocabulary, with the digest of the text decoded from them."""
    pieces = piece_table(spark)
    decoded = decode_documents(encode_documents(_table(spark, root, "documents"), pieces), pieces)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids", F.sha2("text", 256).alias("text_sha256"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every usable embedding on each of the four leading components, scaled to unit variance."""
    found = whiten_embeddings(_table(spark, root, "embeddings"))
    return found.select("vec_id", "n", "deviation", "identity_error", "explained", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).cast("int").alias("component"), "n", "deviation", "whitened", F.get("explained", F.col("at")).alias("explained"), "identity_error"
    )


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the words and items of the benchmark that it repeats."""
    found = find_benchmark_text(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    items = F.sha2(F.array_join("items", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), items.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
