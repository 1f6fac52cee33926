"""Packing of tokenised documents into fixed-length sequences by exact complements.

Only the histogram of piece lengths decides the packing, and it has no more
entries than a sequence has tokens, however many documents there are. Single
lengths and sums of two and three lengths are indexed; combinations that fill
a gap exactly are consumed in bulk, as often as the counts allow, and what
remains is packed best-fit. Pieces then look up their place by their rank
among the pieces of their length.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.common import shared_table, shuffle_partitions
from lakeforge.llm.words import folding, split_texts, text_frames, word_hashes
from lakeforge.operators.ranking import running_sum

DEFAULT_VOCABULARY = "word_bpe_49k.json"

#: Bytes of text encoded together; a word is looked up once in them. The arrays made meanwhile are many times as large.
FRAME_BYTES = 1 << 20

#: New words that the tokenizer gets in one call, as it holds far more than their ids.
LEARNT_TOGETHER = 8192


def _take(counts: np.ndarray, lengths: tuple[int, ...]) -> int:
    """Use ``lengths`` together as often as the counts allow; how often that was."""
    used, times = np.unique(lengths, return_counts=True)
    often = int((counts[used] // times).min())
    counts[used] -= often * times
    return often


def plan_packing(histogram: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Recipes (lengths, how many sequences) that use every piece of ``histogram`` once."""
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in histogram.items():
        counts[length] += count
    recipes: list[tuple[tuple[int, ...], int]] = []

    def use(*lengths: int) -> int:
        often = _take(counts, lengths)
        if often:
            recipes.append((tuple(sorted(lengths, reverse=True)), often))
        return often

    use(capacity)
    for size in range(capacity - 1, 0, -1):  # one piece fills the gap
        if counts[size] and counts[capacity - size]:
            use(size, capacity - size)
    for size in range(capacity - 1, 0, -1):  # two pieces fill it
        while counts[size]:
            gap = capacity - size
            a = np.arange(1, gap // 2 + 1)
            fits = np.flatnonzero((counts[a] > 0) & (counts[gap - a] > 0))
            if not sum(use(size, int(a[i]), int(gap - a[i])) for i in fits[::-1]):
                break
    for size in range(capacity - 1, 0, -1):  # three pieces fill it
        progress = bool(counts[size])
        while progress and counts[size]:
            progress = False
            there = np.flatnonzero(counts)
            for first in there[::-1]:
                gap = capacity - size - int(first)
                if gap < 2 or not counts[first]:
                    continue
                a = np.arange(1, gap // 2 + 1)
                fits = np.flatnonzero((counts[a] > 0) & (counts[gap - a] > 0))
                progress |= any([use(size, int(first), int(a[i]), int(gap - a[i])) for i in fits[-8:]])
                if not counts[size]:
                    break
    while counts.any():  # best fit: the longest piece that still goes in
        left, chosen, free = counts.copy(), [], capacity
        while True:
            there = np.flatnonzero(left[: free + 1])
            if not len(there):
                break
            chosen.append(int(there[-1]))
            left[there[-1]] -= 1
            free -= int(there[-1])
        use(*chosen)
    return recipes


def places(recipes: list[tuple[tuple[int, ...], int]]) -> dict[int, np.ndarray]:
    """Per length: rows (first rank, sequence of that rank, offset), by rank."""
    used: dict[int, int] = {}
    table: dict[int, list[tuple[int, int, int]]] = {}
    sequence = 0
    for lengths, often in recipes:
        offset = 0
        for length in lengths:
            rank = used.get(length, 0)
            table.setdefault(length, []).append((rank, sequence, offset))
            used[length] = rank + often
            offset += length
        sequence += often
    return {length: np.array(rows, dtype=np.int64) for length, rows in table.items()}


class WordEncoder:
    """Token ids of many texts; a distinct word is encoded once and remembered.

    For vocabularies that never merge across white space. Words are told apart
    by a 64-bit hash of their bytes. At most about ``remembered`` words are
    held, in arrays ordered by hash; then the memory starts afresh. Texts that
    may hold a special token, or a control character that other software takes
    for a blank, are encoded whole.
    """

    BLANKS = folding([0x20, *range(0x09, 0x0E)])
    CONTROL = np.isin(np.arange(256), [0, *range(0x1C, 0x20)])
    # Kinds of bytes: 0 blanks, 1 letters, 2 digits, 3 signs, 4 the apostrophe, 5 beyond ASCII. A token never holds
    # two of the first kinds or two digits, but an apostrophe may begin one with letters. Words are parted there,
    # which changes no ids and leaves far fewer distinct ones.
    KIND = np.array([5 if b > 127 else 4 if b == 39 else 2 if chr(b).isdigit() else 1 if chr(b).isalpha() else 3 if b > 32 else 0 for b in range(256)], np.uint8)
    PARTED = np.zeros((6, 6), dtype=bool)
    PARTED[[1, 1, 1, 2, 2, 2, 2, 3, 3, 4], [2, 3, 4, 1, 2, 3, 4, 1, 2, 2]] = True

    def __init__(self, vocabulary: str, remembered: int = 1_000_000) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.remembered = remembered
        pieces = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(pieces.values()) + 1, dtype=bool)
        self.ends[[i for piece, i in pieces.items() if piece.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.begins = np.zeros(0, np.int64)
        self.sizes = np.zeros(0, np.int64)
        self.flat = np.zeros(0, np.uint32)

    def _encode(self, words: list[str]) -> tuple[list[int], np.ndarray, np.ndarray]:
        """The order in which ``words`` were encoded, how many ids each has, and the ids.

        Letters-only words go in one call: each ends with its only closing token.
        """
        plain = [i for i, w in enumerate(words) if w.isalpha()]
        joined = self.tokenizer.encode_batch_fast([" ".join(words[i] for i in plain)], add_special_tokens=False)[0].ids
        flat = np.array(joined, dtype=np.uint32)
        stops = np.flatnonzero(self.ends[flat]) + 1
        if len(stops) != len(plain):
            plain, flat, stops = [], flat[:0], stops[:0]
        taken = set(plain)
        rest = [i for i in range(len(words)) if i not in taken]
        ids = [e.ids for e in self.tokenizer.encode_batch_fast([words[i] for i in rest], add_special_tokens=False)]
        sizes = np.concatenate([np.diff(stops, prepend=0), np.fromiter(map(len, ids), np.int64, len(ids))])
        return [*plain, *rest], sizes, np.concatenate([flat, *(np.array(x, dtype=np.uint32) for x in ids)])

    def _learn(self, hashes: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> None:
        """Remember the words at ``start`` to ``end`` of ``data``, none of which is known."""
        text = data.tobytes()
        learnt, counts, flat = [], [], [self.flat]
        for low in range(0, len(hashes), LEARNT_TOGETHER):
            some = slice(low, low + LEARNT_TOGETHER)
            words = [text[a:b].decode("utf-8", "replace") for a, b in zip(start[some].tolist(), end[some].tolist(), strict=True)]
            order, sizes, ids = self._encode(words)
            learnt.append(hashes[some][order])
            counts.append(sizes)
            flat.append(ids)
        hashes, sizes = np.concatenate(learnt), np.concatenate(counts)
        begins = len(self.flat) + np.cumsum(sizes) - sizes
        self.flat = np.concatenate(flat)
        order = np.argsort(hashes)
        at = np.searchsorted(self.known, hashes[order])
        self.known, self.begins, self.sizes = (
            np.insert(old, at, new[order]) for old, new in ((self.known, hashes), (self.begins, begins), (self.sizes, sizes))
        )

    def _words(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Folded bytes, start and end of each part of a word, and each text's first part."""
        words = split_texts(data, bounds, self.BLANKS, hashed=False)
        kind = self.KIND[words.data]
        parted = self.PARTED[kind[:-1], kind[1:]]
        parted[bounds[(bounds > 0) & (bounds < len(data))] - 1] = False
        cuts = np.flatnonzero(parted) + 1
        start, end = (np.sort(np.concatenate([edges, cuts]), kind="stable") for edges in (words.start, words.end))
        return words.data, start, end, np.searchsorted(start, bounds)

    def __call__(self, data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
        """The ids of each text that lies between neighbouring ``bounds`` of the UTF-8 bytes ``data``."""
        folded, start, end, first = self._words(data, bounds)
        codes, distinct = pd.factorize(word_hashes(folded, start, end))
        if len(self.known) > self.remembered:
            self._forget()
        new = np.flatnonzero(np.searchsorted(self.known, distinct) == np.searchsorted(self.known, distinct, "right"))
        if len(new):
            places = np.zeros(len(distinct), np.int64)
            places[codes[::-1]] = np.arange(len(codes))[::-1]
            self._learn(distinct[new], folded, start[places[new]], end[places[new]])
        codes = np.searchsorted(self.known, distinct)[codes]
        sizes = self.sizes[codes]
        ahead = np.r_[0, np.cumsum(sizes)]
        ids = self.flat[np.repeat(self.begins[codes] - ahead[:-1], sizes) + np.arange(ahead[-1])]
        found = np.split(ids, ahead[first[1:-1]])

        special = np.flatnonzero(self.CONTROL[data] | ((data == ord("<")) & (np.append(data[1:], 0) == ord("|"))))
        for i in np.unique(np.searchsorted(bounds, special, "right") - 1):
            whole = data[bounds[i] : bounds[i + 1]].tobytes().decode("utf-8", "replace")
            found[i] = np.array(self.tokenizer.encode(whole, add_special_tokens=False).ids, dtype=np.uint32)
        return found


@functools.lru_cache(maxsize=1)
def word_encoder(vocabulary: str) -> WordEncoder:
    """The encoder that a Python worker keeps, with the words it knows, from task to task."""
    return WordEncoder(vocabulary)


def tokenised_pieces(docs: DataFrame, capacity: int, vocabulary_file: str, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Pieces of at most ``capacity`` tokens: doc_id, piece, start, length, ids_crc32.

    A document's tokens are those of its text and a closing 0; null texts are
    empty. Only longer documents are cut.
    """
    with open(vocabulary_file, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encode = word_encoder(vocabulary.value)
        for batch in batches:
            for low, high, data, bounds in text_frames(batch.column("t"), FRAME_BYTES):
                rows = []
                for doc, ids in zip(batch.column("id").slice(low, high - low).to_pylist(), encode(data, bounds), strict=True):
                    closed = np.append(ids, 0).astype("<u4")
                    for number, start in enumerate(range(0, len(closed), capacity)):
                        own = closed[start : start + capacity]
                        rows.append((doc, number, start, len(own), zlib.crc32(own)))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int32(), *[pa.int64()] * 3), strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "piece", "start", "length", "ids_crc32"])

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("t")).mapInArrow(pieces, schema)


def pack_documents(
    docs: DataFrame,
    capacity: int = 2048,
    vocabulary_file: str | None = None,
    text_col: str = "text",
    id_col: str = "doc_id",
) -> DataFrame:
    """Every piece of every document with its ``sequence_id`` and ``offset`` there.

    Sequences hold at most ``capacity`` tokens and their pieces follow each
    other without gaps. ``vocabulary_file`` is a tokenizer file, by default
    word_bpe_49k.json in the folder that TOKENIZER_DIR names. Repeated rows
    and null identifiers are packed like any other; an empty table gives an
    empty result.
    """
    file = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    pieces = shared_table(tokenised_pieces(docs, capacity, file, text_col, id_col), "packing-pieces")
    histogram = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    table = docs.sparkSession.sparkContext.broadcast(places(plan_packing(histogram, capacity)))

    def locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        by_length = table.value
        for batch in batches:
            sequence, offset = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            ranks = batch["place"].to_numpy() - 1
            for length, rows in batch.groupby("length").indices.items():
                runs = by_length[length]
                rank = ranks[rows]
                run = np.searchsorted(runs[:, 0], rank, side="right") - 1
                sequence[rows] = runs[run, 1] + rank - runs[run, 0]
                offset[rows] = runs[run, 2]
            yield batch.drop(columns="place").assign(sequence_id=sequence, offset=offset)

    # A frequent length is numbered in slices, so no task holds all its pieces.
    slices = shuffle_partitions(docs.sparkSession)
    sliced = pieces.withColumn("slice", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(slices)).cast("int")).withColumn("one", F.lit(1))
    ranked = running_sum(sliced, ["length"], "slice", [F.col(c) for c in ("doc_id", "piece", "ids_crc32")], "one", "place").drop("slice", "one")
    return ranked.mapInPandas(locate, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
