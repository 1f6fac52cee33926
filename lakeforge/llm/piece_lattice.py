"""Subword encoding and decoding with a table of pieces.

The pieces found in a word are the edges of its lattice. One walk over the
positions keeps the best score and the last piece of the best path to each,
so the cost grows with the text's length even where it has no blanks. A
character without a piece of its own becomes its UTF-8 bytes. The path of the
highest summed score is taken, as unigram models define it.

Texts are cut into words, and words turned into pieces, many at a time in
their bytes; a lattice is only walked for words that a task hasn't met yet.
Both directions work in steps of bounded size, however long a text is, so that
several tasks fit side by side in an executor.
"""

from __future__ import annotations

import math
import os
from array import array
from collections.abc import Iterator
from functools import cached_property
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm.words import text_frames, word_hashes

if TYPE_CHECKING:  # each Python worker that encodes or decodes would hold it in memory
    import pandas as pd

DEFAULT_MODEL = "piece_bpe_32k.model"
#: How model files write a blank.
MARK = "▁"
BLANK = ord(" ")
#: Words whose pieces a task remembers, and the most bytes of one.
REMEMBERED, LONGEST_REMEMBERED = 300_000, 64
#: Words encoded and pieces decoded at a time. The arrays made meanwhile are many times as large as the text.
ENCODED, DECODED = 1 << 17, 1 << 18


def piece_table(spark: SparkSession, model_file: str | None = None) -> DataFrame:
    """Pieces of a SentencePiece model: id, piece (the text it stands for), score and ``byte`` (two hexadecimal digits, or null).

    Scores are log probabilities. A merge model holds the negative rank of
    each piece instead; as words do by Zipf's law, a piece is then taken to
    occur about as often as one divided by its rank.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    rows = [
        (i, model.id_to_piece(i).replace(MARK, " "), float(model.get_score(i)), model.id_to_piece(i)[3:5] if model.is_byte(i) else None)
        for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
    ]
    if all(score == int(score) for _, _, score, _ in rows):
        rows = [(i, piece, -3.0 - math.log(11.0 - score), byte) for i, piece, score, byte in rows]
    return spark.createDataFrame(rows, "id int, piece string, score double, byte string")


class Encoder:
    """Best paths through the lattices of words.

    The pieces of words already met are held in arrays ordered by the words'
    hashes. Once there are more than ``REMEMBERED``, the memory starts afresh.
    """

    def __init__(self, pieces: DataFrame) -> None:
        rows = pieces.collect()
        self.ids = {r.piece: r.id for r in rows if r.byte is None}
        self.first_byte = next(r.id for r in rows if r.byte == "00")
        self.scores = {r.piece: r.score for r in rows if r.byte is None}
        self.unknown = min(self.scores.values()) - 10.0
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.begins = np.zeros(0, np.int64)
        self.sizes = np.zeros(0, np.int64)
        self.flat = np.zeros(0, np.int32)

    @cached_property
    def letters(self) -> dict[str, list]:
        """Per first character of the pieces: the score of the piece that ends there, and the same for the characters that may follow."""
        first: dict[str, list] = {}
        for piece, score in self.scores.items():
            # Beginnings of pieces lead on to longer ones, but are no edges themselves.
            nexts = first
            for letter in piece:
                step = nexts.setdefault(letter, [self.unknown if nexts is first else float("-inf"), {}])
                nexts = step[1]
            if piece:
                step[0] = score
        return first

    def best_path(self, word: str) -> list[int]:
        """The pieces of the highest summed score; of equal paths the one whose last pieces are shorter."""
        n, letters, single = len(word), self.letters, [self.unknown, {}]
        best, sizes = [float("-inf")] * (n + 1), [0] * (n + 1)
        if n > LONGEST_REMEMBERED:  # slower, but a quarter of the memory
            best, sizes = array("d", best), array("i", sizes)
        best[0] = 0.0
        for start in range(n):
            here, end = best[start], start + 1
            score, nexts = letters.get(word[start], single)
            score += here
            if score >= best[end]:
                best[end], sizes[end] = score, 1
            while end < n:
                step = nexts.get(word[end])
                if step is None:
                    break
                score, nexts = step
                score += here
                end += 1
                if score >= best[end]:
                    best[end], sizes[end] = score, end - start
        path: list[int] = []
        while n:
            piece = word[n - sizes[n] : n]
            own = self.ids.get(piece)
            path += [self.first_byte + b for b in reversed(piece.encode())] if own is None else [own]
            n -= len(piece)
        path.reverse()
        return path

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pieces of the texts between neighbouring ``bounds`` of UTF-8 ``data``, and where each text's pieces begin.

        No piece crosses from a word to the blanks after it.
        """
        filled = data != BLANK
        cut = np.zeros(len(data) + 1, dtype=bool)
        cut[1:-1] = filled[:-1] & ~filled[1:]
        cut[bounds] = True
        at = np.flatnonzero(cut)
        ids, sizes = [self.flat[:0]], [self.sizes[:0]]
        for low in range(0, len(at) - 1, ENCODED):
            for part, found in zip((ids, sizes), self._encode_words(data, at[low : low + ENCODED + 1]), strict=True):
                part.append(found)
        begins = np.r_[0, np.cumsum(np.concatenate(sizes))]
        return np.concatenate(ids), begins[np.searchsorted(at, bounds)]

    def _encode_words(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pieces of the words between neighbouring places ``at`` of ``data``, and how many each word has."""
        data, at = data[at[0] : at[-1]], at - at[0]
        start, end = at[:-1], at[1:]
        # No byte of UTF-8 is 255, so none becomes 0 here, which the hashes couldn't tell from nothing.
        hashes, first, word = np.unique(word_hashes(data + np.uint8(1), start, end), return_index=True, return_inverse=True)
        start, end = start[first], end[first]
        if len(self.known) > REMEMBERED:
            self._forget()
        place = np.searchsorted(self.known, hashes)
        met = place < np.searchsorted(self.known, hashes, "right")
        brief = end - start <= LONGEST_REMEMBERED
        new, passing = np.flatnonzero(~met & brief), np.flatnonzero(~met & ~brief)

        begins, sizes = np.empty((2, len(hashes)), np.int64)
        begins[met], sizes[met] = self.begins[place[met]], self.sizes[place[met]]
        self.flat, begins[new], sizes[new] = self._walk(self.flat, data, start[new], end[new])
        flat, begins[passing], sizes[passing] = self._walk(self.flat, data, start[passing], end[passing])
        self.known, self.begins, self.sizes = (
            np.insert(old, place[new], some[new]) for old, some in ((self.known, hashes), (self.begins, begins), (self.sizes, sizes))
        )
        return stretches(flat, begins[word], sizes[word]), sizes[word]

    def _walk(self, flat: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``flat`` with the pieces of some words of ``data`` put after it, where each word's pieces begin there, and how many they are."""
        ids, sizes = array("i"), np.zeros(len(start), np.int64)
        for i, (a, b) in enumerate(zip(start.tolist(), end.tolist(), strict=True)):
            path = self.best_path(data[a:b].tobytes().decode())
            sizes[i] = len(path)
            ids.extend(path)
        return np.concatenate([flat, np.frombuffer(ids, np.int32)]), len(flat) + np.cumsum(sizes) - sizes, sizes


def stretches(values: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The stretches of ``values`` with the given starts and sizes, one after the other."""
    at = np.repeat(start - (np.cumsum(size) - size), size)
    at += np.arange(len(at))
    return values[at]


def spell(lists: pa.Array, letters: np.ndarray, size: np.ndarray) -> Iterator[pa.Array]:
    """The bytes that each list of pieces stands for, without the blank put before the text, a bounded number of pieces at a time.

    ``letters`` holds the bytes of all pieces in the order of their ids, and ``size`` how many each has.
    """
    start = np.cumsum(size) - size
    bounds = np.r_[0, np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))]
    ids = lists.flatten().to_numpy(zero_copy_only=False)
    low = 0
    while low < len(lists):
        high = max(low + 1, int(np.searchsorted(bounds, bounds[low] + DECODED, "right")) - 1)
        some = ids[bounds[low] : bounds[high]]
        steps = (some[i : i + DECODED] for i in range(0, len(some), DECODED))
        data = b"".join(stretches(letters, start[step], size[step]).tobytes() for step in steps)
        ends = np.r_[0, np.cumsum(size[some])][bounds[low : high + 1] - bounds[low]].tolist()
        yield pa.array([data[a + 1 : b] for a, b in zip(ends, ends[1:])], pa.binary())
        low = high


def encode_words(words: DataFrame, pieces: DataFrame) -> DataFrame:
    """``ids`` for every distinct value of column ``word``; empty and null words are left out."""
    shared = words.sparkSession.sparkContext.broadcast(Encoder(pieces))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(ids=[shared.value.best_path(w) for w in batch["word"]])

    return words.where("word <> ''").select("word").distinct().mapInPandas(encode, "word string, ids array<int>")


def encode_documents(docs: DataFrame, pieces: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Per document: ``id_col`` and ``ids``, the pieces of its whole text in order.

    A blank is put before the text, so that its first word has the pieces that
    it has elsewhere; ``decode_documents`` gives back exactly the text. Null
    and empty texts have no pieces. Repeated rows and null identifiers are
    encoded like any other; an empty table gives an empty result. No row
    leaves its partition.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Encoder(pieces))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, bounds in text_frames(batch.column("t")):
                ids, begins = shared.value.encode(data, bounds)
                lists = pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_arrays([batch.column("id")[low:high], lists], [id_col, "ids"])

    text = F.when(F.col(text_col) != "", F.concat(F.lit(" "), F.col(text_col))).otherwise("")
    rows = docs.select(F.col(id_col).alias("id"), text.alias("t"))
    return rows.mapInArrow(encode, f"`{id_col}` {dict(rows.dtypes)['id']}, ids array<int>")


def decode_documents(encoded: DataFrame, pieces: DataFrame, out_col: str = "text") -> DataFrame:
    """``encoded`` with ``out_col``: the text that the pieces in ``ids`` spell; without pieces the empty text.

    Bytes that are no valid UTF-8 become U+FFFD. A column already named
    ``out_col`` is replaced. No row leaves its partition.
    """
    spelled = {r.id: bytes.fromhex(r.byte) if r.byte else r.piece.encode() for r in pieces.collect()}
    parts = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
    shared = encoded.sparkSession.sparkContext.broadcast((np.frombuffer(b"".join(parts), np.uint8), np.array([len(p) for p in parts])))

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            yield from spell(lists, *shared.value)

    return encoded.withColumn(out_col, F.make_valid_utf8(decode("ids").cast("string")))
