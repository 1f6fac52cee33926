"""Document log-likelihood under a gated recurrent language model and a smoothed unigram model.

Word counts cover every training document. The recurrent model has a symbol
for each of the most frequent words. All others share symbols by their last
two letters, so their language and inflection are predicted from what stands
before; within such a group, a word's chance follows from its count. The
weights learn from every training document once, in rounds of parallel
trainers whose models are averaged. Documents are scored whole, the state
carried from their first word to their end.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.common import shared_table
from lakeforge.llm.recurrent import CLOSE, GatedModel, Parameters, new_parameters
from lakeforge.llm.words import folding, split_texts, text_frames

#: Stands for the end of a text among the word hashes.
END = np.int64(1)
SMOOTHING = 0.1
#: Every task holds the counts of words that make up more than one in so many tokens; the counts of rarer ones are joined.
COMMON_WORDS = 2_000_000
#: Groups of words without a symbol of their own.
GROUPS = 128
#: Symbols that a trainer reads at a time, and the fewest worth a trainer of its own.
BLOCK = 1_000_000
#: Models that the driver averages at most.
MERGERS = 16
#: Bytes of text scored together: texts run side by side, so a long one costs less among many.
SCORED_BYTES = 16 << 20

FOLD = folding([0x20, *range(0x09, 0x0E)])
FOLD[0] = 0xFF  # A null character is part of a word; no UTF-8 text holds this byte.


def read_words(texts: pa.Array, size: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, end row, word hashes, groups, lengths) of stretches of texts; END closes each text and counts in its length."""
    for low, high, data, bounds in text_frames(texts, size):
        words = split_texts(data, bounds, FOLD)
        last = words.end - 1
        tail = words.data[last].astype(np.int64) * 256 + words.data[np.maximum(last - 1, words.start)]
        stops = words.first[1:]
        groups = (tail * 2654435761 >> 7) % GROUPS
        yield low, high, np.insert(words.hash.view(np.int64), stops, END), np.insert(groups, stops, 0), np.diff(words.first) + 1


def count_words(texts: DataFrame) -> DataFrame:
    """(word, group, n): how often each word hash occurs in column ``t``, ends included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, hashes, groups, _ in read_words(batch.column("t"), SCORED_BYTES):
                words, first, n = np.unique(hashes, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(groups[first]), pa.array(n)], names=["word", "group", "n"])

    counted = texts.select("t").mapInArrow(count, "word long, group long, n long")
    return counted.groupBy("word").agg(F.max("group").alias("group"), F.sum("n").alias("n"))


class Lexicon:
    """Counts of common words, and the symbols in which the recurrent model reads any text.

    ``words`` and their ``counts`` and ``groups`` come by falling count; the
    first ``modelled`` have a symbol each. ``totals`` and ``kinds`` are the
    tokens and distinct words of each group over the whole corpus.
    """

    def __init__(self, words: np.ndarray, counts: np.ndarray, groups: np.ndarray, totals: np.ndarray, kinds: np.ndarray, modelled: int) -> None:
        own = np.flatnonzero(words[: modelled + 1] != END)[:modelled]
        totals = totals - np.bincount(groups[own], counts[own], GROUPS)
        kinds = kinds - np.bincount(groups[own], minlength=GROUPS)
        closed = int(counts[words == END].sum())
        if closed:  # the end of a text counts in group 0, but has a symbol
            totals[0], kinds[0] = totals[0] - closed, kinds[0] - 1
        self.symbol_counts = np.concatenate([[closed], counts[own], totals])
        self.first_group = 1 + len(own)
        #: The logarithm of what a word's smoothed count is divided by within its group.
        self.shares = np.log10(totals + SMOOTHING * (kinds + 1))
        symbols = np.full(len(words), -1)
        symbols[own] = 1 + np.arange(len(own))
        order = np.argsort(words)
        self.words, self.counts, self.symbols = words[order], counts[order], symbols[order]

    def look_up(self, words: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(count, symbol) per word hash; the count of words that are not common is -1."""
        counts, symbols = np.full(len(words), -1), np.full(len(words), -1)
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
            there = self.words[at] == words
            counts[there], symbols[there] = self.counts[at[there]], self.symbols[at[there]]
        symbols = np.where(symbols < 0, self.first_group + groups, symbols)
        symbols[words == END] = CLOSE
        return counts, symbols


def _pack(parameters: Parameters, tokens: int) -> pa.RecordBatch:
    data = io.BytesIO()
    np.savez(data, **parameters)
    return pa.RecordBatch.from_arrays([pa.array([data.getvalue()], pa.binary()), pa.array([tokens])], names=["model", "tokens"])


def average(models: Iterable[tuple[bytes, int]]) -> tuple[Parameters | None, int]:
    """The mean of models weighted by their tokens, and all tokens; holds two models at a time. None without any."""
    mean, total = None, 0
    for data, tokens in models:
        model = dict(np.load(io.BytesIO(data)))
        total += tokens
        if mean is None:
            mean = model
        else:
            for k, v in model.items():
                if k != "order":
                    mean[k] += (v - mean[k]) * np.float32(tokens / total)
    return mean, total


def blocks(parts: Iterable[np.ndarray], size: int = BLOCK) -> Iterator[np.ndarray]:
    """The parts joined to arrays that are closed once they hold ``size`` symbols."""
    held, count = [], 0
    for part in parts:
        held.append(part)
        count += len(part)
        if count >= size:
            yield np.concatenate(held)
            held, count = [], 0
    if held:
        yield np.concatenate(held)


def train_model(texts: DataFrame, lexicon: Lexicon, tokens: int, hidden: int, rounds: int) -> Parameters:
    """Weights that have learned from column ``t`` of every row of ``texts`` (about ``tokens`` words) once.

    A round takes the rows whose ``id`` falls to it. Its trainers, at most one
    per core, read whole file splits, so no text is shuffled.
    """
    spark = texts.sparkSession
    trainers = max(1, min(spark.sparkContext.defaultParallelism, tokens // rounds // BLOCK))
    weights = new_parameters(lexicon.symbol_counts, hidden)
    for number in range(rounds):
        shared = spark.sparkContext.broadcast((lexicon, weights))

        def train(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            lexicon, start = shared.value
            model, seen = GatedModel({k: v.copy() for k, v in start.items()}), 0
            parts = (part for batch in batches for part in read_words(batch.column("t"), SCORED_BYTES))
            for block in blocks(lexicon.look_up(hashes, groups)[1] for _, _, hashes, groups, _ in parts):
                model.train(block)
                seen += len(block)
            if seen:
                yield _pack(model.p, seen)

        def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            mean, total = average((m.as_py(), n.as_py()) for b in batches for m, n in zip(b.column("model"), b.column("tokens"), strict=True))
            if mean:
                yield _pack(mean, total)

        own = texts.where(F.pmod(F.xxhash64("id"), F.lit(rounds)) == number).select("t")
        trained = own.coalesce(trainers).mapInArrow(train, "model binary, tokens long")
        if trainers > MERGERS:
            trained = trained.repartition(MERGERS).mapInArrow(merge, "model binary, tokens long")
        weights = average((bytes(r.model), r.tokens) for r in trained.collect())[0] or weights
    return weights


def score_documents(
    docs: DataFrame,
    trains: Column,
    text_col: str = "text",
    id_col: str = "doc_id",
    modelled_words: int = 2000,
    hidden: int = 16,
    rounds: int = 4,
) -> DataFrame:
    """Log10 likelihood of every whole text: id, n_tokens, n_known, train_tokens, base_score, score, trained.

    ``trains`` marks the rows to learn from: both models see all of them.
    ``base_score`` is the unigram model with 0.1 added
    to every count, ``score`` the recurrent one; the end of a text is a token
    of both. Null texts are empty: one token. Repeated rows are scored alike,
    each for itself; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("t"), F.coalesce(trains, F.lit(False)).alias("trained"))
    counts = shared_table(count_words(rows.where("trained")), "word-counts")
    by_group = counts.groupBy("group").agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).collect()
    totals, kinds = np.zeros(GROUPS), np.zeros(GROUPS)
    for r in by_group:
        totals[r.group], kinds[r.group] = r.n, r.kinds
    total, distinct = int(totals.sum()), int(kinds.sum())
    common = counts.where(F.col("n") * COMMON_WORDS > total).toPandas().sort_values(["n", "word"], ascending=[False, True])
    lexicon = Lexicon(*(common[c].to_numpy(np.int64) for c in ("word", "n", "group")), totals, kinds, modelled_words)
    weights = train_model(rows.where("trained").select("id", "t"), lexicon, total, hidden, rounds)
    weights = {k: v for k, v in weights.items() if not k.startswith("squares_")}
    shared = spark.sparkContext.broadcast((lexicon, weights))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, weights = shared.value
        model = GatedModel(weights)
        for batch in batches:
            for low, high, hashes, groups, lengths in read_words(batch.column("t"), SCORED_BYTES):
                n, symbols = lexicon.look_up(hashes, groups)
                text = np.repeat(np.arange(high - low), lengths)
                counted = np.where(n >= 0, np.log10(np.maximum(n, 0) + SMOOTHING), 0.0)
                chances = model.log_chances(symbols, lengths) / math.log(10)
                grouped = symbols >= lexicon.first_group
                chances[grouped] += counted[grouped] - lexicon.shares[groups[grouped]]
                rare = n < 0
                bounds = np.r_[0, np.cumsum(np.bincount(text[rare], minlength=high - low))]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").slice(low, high - low),
                        batch.column("trained").slice(low, high - low),
                        pa.array(lengths),
                        pa.array(np.bincount(text, weights=n > 0, minlength=high - low).astype(np.int64)),
                        pa.array(np.bincount(text, weights=counted, minlength=high - low)),
                        pa.array(np.bincount(text, weights=chances, minlength=high - low)),
                        pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(hashes[rare])),
                    ],
                    names=["id", "trained", "n_tokens", "n_common", "common", "modelled", "rare"],
                )

    schema = f"id {dict(rows.dtypes)['id']}, trained boolean, n_tokens long, n_common long, common double, modelled double, rare array<long>"
    scored = shared_table(rows.mapInArrow(score, schema).withColumn("row", F.monotonically_increasing_id()), "text-scores")
    # The counts of rare words belong to both scores; within its group, a word's chance follows from its count.
    rare = (
        scored.select("row", F.explode("rare").alias("word"))
        .join(counts.select("word", "n"), "word", "left")
        .groupBy("row")
        .agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("rare_sum"), F.count("n").alias("n_rare"))
    )
    rare_sum = F.coalesce("rare_sum", F.lit(0.0))
    return (
        scored.drop("rare")
        .join(rare, "row", "left")
        .select(
            F.col("id").alias(id_col),
            "trained",
            "n_tokens",
            (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
            F.lit(total).cast("long").alias("train_tokens"),
            (F.col("common") + rare_sum - F.col("n_tokens") * math.log10(total + SMOOTHING * (distinct + 1))).alias("base_score"),
            (F.col("modelled") + rare_sum).alias("score"),
        )
    )
