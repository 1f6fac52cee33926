"""Benchmark passages in training documents, by Wu-Manber multi-pattern search over words.

Test strings are runs of ``window`` consecutive words of a benchmark item, or
the whole item where it is shorter. A search looks at the last two words of a
possible occurrence only: a shift table says how far the next occurrence can
be at the soonest, so most positions are never looked at. Where the shift is
zero, the bucket of that suffix gives the test strings to compare, word by
word and byte by byte.

Benchmark items are searched for in blocks of bounded size; each block is
broadcast and meets every document once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.words import Words, folding, mixed, split_texts, text_frames

#: Words of benchmark text that one broadcast block holds at most, on average.
BLOCK_WORDS = 500_000
#: Words of one item that stay together; longer items are cut, with windows overlapping the cuts.
PIECE_WORDS = 10_000
#: Positions that one cursor of the search walks through.
STRETCH = 256

# ASCII characters other than digits and letters part words.
FOLD = folding([b for b in range(128) if not chr(b).isalnum()])


def _run_hash(hashes: np.ndarray, last: np.ndarray, length: int) -> np.ndarray:
    """One hash for the ``length`` words that end with each word of ``last``."""
    out = np.zeros(len(last), dtype=np.uint64)
    for back in range(length):
        out = mixed(out + hashes[last - back])
    return out


def _same_runs(a: Words, a_last: np.ndarray, b: Words, b_last: np.ndarray, length: int) -> np.ndarray:
    """Whether the runs of ``length`` words ending at ``a_last`` and ``b_last`` are equal, compared byte by byte."""
    same = np.ones(len(a_last), dtype=bool)
    for back in range(length):
        live = np.flatnonzero(same)
        x, y = a_last[live] - back, b_last[live] - back
        size = a.end[x] - a.start[x]
        fits = size == b.end[y] - b.start[y]
        same[live[~fits]] = False
        live, x, y, size = live[fits], x[fits], y[fits], size[fits]
        for low in range(0, len(live), 1 << 16):
            part = slice(low, low + (1 << 16))
            first = np.cumsum(size[part]) - size[part]
            within = np.arange(int(size[part].sum())) - np.repeat(first, size[part])
            equal = a.data[np.repeat(a.start[x[part]], size[part]) + within] == b.data[np.repeat(b.start[y[part]], size[part]) + within]
            same[live[part]] = np.logical_and.reduceat(equal, first)
    return same


class TestStrings:
    """All different test strings of one length, with their shift table and suffix buckets."""

    __test__ = False

    def __init__(self, words: Words, last: np.ndarray, item: np.ndarray, length: int) -> None:
        self.words, self.length, self.block = words, length, min(2, length)
        runs = _run_hash(words.hash, last, length)
        order = np.lexsort((item, runs))
        last, item, runs = last[order], item[order], runs[order]
        new = np.ones(len(last), dtype=bool)
        new[1:] = (runs[1:] != runs[:-1]) | ~_same_runs(words, last[1:], words, last[:-1], length)
        firsts = np.flatnonzero(new)

        # How far a window's last word can move before its suffix could end a test string, per suffix hash.
        self.bits = np.uint64(64 - min(24, max(12, int(len(firsts) * length * 8).bit_length())))
        self.shift = np.full(1 << (64 - int(self.bits)), length - self.block + 1, dtype=np.uint8)
        for back in range(length - self.block, -1, -1):
            self.shift[self._slot(words.hash, last[firsts] - back)] = back

        # Test strings by suffix bucket, and by hash within it; `items` from `begin` on hold them.
        key = self._key(self._slot(words.hash, last[firsts]), runs[firsts])
        by_key = np.argsort(key, kind="stable")
        self.key, self.last = key[by_key], last[firsts][by_key]
        self.begin, self.stop = firsts[by_key], np.r_[firsts[1:], len(last)][by_key]
        self.items = item

    def _slot(self, hashes: np.ndarray, last: np.ndarray) -> np.ndarray:
        return _run_hash(hashes, last, self.block) >> self.bits

    def _key(self, slot: np.ndarray, run: np.ndarray) -> np.ndarray:
        return (slot << self.bits) | (run >> (np.uint64(64) - self.bits))

    def find(self, text: Words) -> tuple[np.ndarray, np.ndarray]:
        """(last word, test string) of every occurrence in the texts."""
        low, high = text.first[:-1] + self.length - 1, text.first[1:]
        cursors = np.maximum(0, -(-(high - low) // STRETCH))
        nth = np.arange(int(cursors.sum())) - np.repeat(np.cumsum(cursors) - cursors, cursors)
        at = np.repeat(low, cursors) + nth * STRETCH
        until = np.minimum(at + STRETCH, np.repeat(high, cursors))
        found = []
        while len(at):
            shift = self.shift[self._slot(text.hash, at)]
            found.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            live = at < until
            at, until = at[live], until[live]
        last = np.concatenate(found) if found else np.empty(0, dtype=np.int64)
        key = self._key(self._slot(text.hash, last), _run_hash(text.hash, last, self.length))
        left, right = np.searchsorted(self.key, key, "left"), np.searchsorted(self.key, key, "right")
        count = right - left
        last, string = np.repeat(last, count), np.repeat(left - np.cumsum(count) + count, count) + np.arange(int(count.sum()))
        same = _same_runs(text, last, self.words, self.last[string], self.length)
        return last[same], string[same]


class Benchmark:
    """One block of benchmark items, ready to be searched for."""

    def __init__(self, items: list[str], texts: list[str], window: int) -> None:
        self.names, item = np.unique(np.array(items, dtype=object), return_inverse=True)
        encoded = [t.encode("utf-8", "surrogatepass") for t in texts]
        bounds = np.r_[0, np.cumsum([len(t) for t in encoded], dtype=np.int64)].astype(np.int64)
        words = split_texts(np.frombuffer(b"".join(encoded), dtype=np.uint8), bounds, FOLD)
        size = np.diff(words.first)
        length = np.minimum(size, window)
        self.strings = []
        for n in sorted(set(length[length > 0].tolist())):
            of = np.flatnonzero(length == n)
            count = size[of] - n + 1
            nth = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count)
            self.strings.append(TestStrings(words, np.repeat(words.first[of] + n - 1, count) + nth, np.repeat(item[of], count), n))

    def search(self, text: Words) -> tuple[np.ndarray, list[tuple[int, np.ndarray]]]:
        """Which words of the texts lie in an occurrence, and (text, items found in it) where there are any."""
        depth = np.zeros(len(text.start) + 1, dtype=np.int64)
        pairs = []
        for strings in self.strings:
            last, string = strings.find(text)
            np.add.at(depth, last - strings.length + 1, 1)
            np.add.at(depth, last + 1, -1)
            owner = np.searchsorted(text.first, last, "right") - 1
            seen = np.unique(np.stack([owner, string]), axis=1)
            pairs += [(int(o), strings.items[strings.begin[s] : strings.stop[s]]) for o, s in seen.T]
        pairs.sort(key=lambda p: p[0])
        found: list[tuple[int, np.ndarray]] = []
        low = 0
        while low < len(pairs):
            high = low
            while high < len(pairs) and pairs[high][0] == pairs[low][0]:
                high += 1
            found.append((pairs[low][0], self.names[np.unique(np.concatenate([p for _, p in pairs[low:high]]))]))
            low = high
        return np.cumsum(depth[:-1]) > 0, found


FOUND = pa.struct([("start", pa.int64()), ("end", pa.int64())])


def _search_batch(block: Benchmark, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for low, high, data, bounds in text_frames(batch.column("text")):
        text = split_texts(data, bounds, FOLD)
        hit, found = block.search(text)
        # Stretches of hit words, cut where a text begins.
        edge = np.r_[False, hit, False]
        cut = np.zeros(len(hit) + 1, dtype=bool)
        cut[text.first] = True
        start = np.flatnonzero(edge[1:] & (~edge[:-1] | cut))
        end = np.flatnonzero(edge[:-1] & (~edge[1:] | cut))
        owner = np.searchsorted(text.first, start, "right") - 1
        spans = pa.StructArray.from_arrays([pa.array(start - text.first[owner]), pa.array(end - text.first[owner])], fields=list(FOUND))
        sizes = np.zeros(high - low + 1, dtype=np.int64)
        for row, names in found:
            sizes[row + 1] = len(names)
        names = [name for _, names in found for name in names]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("id").slice(low, high - low),
                batch.column("copy").slice(low, high - low),
                pa.array(np.diff(text.first)),
                pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(high - low + 1)), pa.int32()), spans),
                pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), pa.array(names, pa.string())),
            ],
            names=["id", "copy", "n_words", "spans", "items"],
        )


def benchmark_blocks(items: DataFrame, item_col: str, text_col: str, window: int) -> Iterator[Benchmark]:
    """The items' words in blocks of about ``BLOCK_WORDS``, compiled one after the other."""
    words = F.regexp_extract_all(F.col(text_col), F.lit(r"([^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+)"), F.lit(1))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (window - 1), F.lit(1)), F.lit(PIECE_WORDS))
    pieces = (
        items.select(F.col(item_col).cast("string").alias("item"), words.alias("words"))
        .where("item is not null and size(words) > 0")
        .select("item", "words", F.explode(starts).alias("at"))
        .select("item", "at", F.slice("words", F.col("at"), F.lit(PIECE_WORDS + window - 1)).alias("words"))
    )
    total = pieces.agg(F.sum(F.size("words"))).first()[0] or 0
    blocks = -(-total // BLOCK_WORDS)
    for n in range(blocks):
        rows = pieces.where(F.pmod(F.xxhash64("item", "at"), F.lit(blocks)) == n).select("item", F.array_join("words", " ")).collect()
        yield Benchmark([r[0] for r in rows], [r[1] for r in rows], window)


def _hit_words(spans: Column) -> Column:
    """Words covered by spans that may overlap."""
    start = F.struct(F.lit(0).cast("long").alias("until"), F.lit(0).cast("long").alias("words"))

    def add(state: Column, span: Column) -> Column:
        fresh = F.greatest(F.lit(0).cast("long"), span["end"] - F.greatest(span["start"], state["until"]))
        return F.struct(F.greatest(state["until"], span["end"]).alias("until"), (state["words"] + fresh).alias("words"))

    return F.aggregate(F.array_sort(spans), start, add)["words"]


def find_benchmark_text(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 10,
) -> DataFrame:
    """Per document: ``id_col``, ``n_words``, ``n_hit``, ``spans`` and ``items``.

    Words are runs of digits, letters and all characters beyond ASCII; A-Z
    count as a-z. ``items`` holds the identifiers, as text and sorted, of the
    benchmark items of which ``window`` consecutive words (or all, if there
    are fewer) occur in the document. ``spans`` are the places of the words
    in such occurrences, from 0, ends excluded, and ``n_hit`` their number.

    Every row of ``docs`` gives one row, also when identifiers repeat or are
    null; null and empty texts have no words. Items without words or without
    an identifier are found nowhere, and rows that share an identifier are one
    item. Without items no document has hits; without documents the result is
    empty.
    """
    context = docs.sparkSession.sparkContext
    schema = "id {}, copy string, n_words long, spans array<struct<start: long, end: long>>, items array<string>".format(docs.schema[id_col].dataType.simpleString())
    blocks = [context.broadcast(block) for block in benchmark_blocks(items, item_col, item_text_col, window)]
    blocks = blocks or [context.broadcast(Benchmark([], [], window))]
    # Rows meet again after several blocks by identifier and text.
    copy = F.sha2(text_col, 256) if len(blocks) > 1 else F.lit(None).cast("string")
    rows = docs.select(F.col(id_col).alias("id"), copy.alias("copy"), F.col(text_col).alias("text"))

    def searched(block) -> DataFrame:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _search_batch(block.value, batch)

        return rows.mapInArrow(search, schema)

    found = searched(blocks[0])
    if len(blocks) > 1:
        for block in blocks[1:]:
            found = found.unionByName(searched(block))
        merged = [F.flatten(F.collect_list(c)).alias(c) for c in ("spans", "items")]
        found = found.groupBy("id", "copy").agg(F.first("n_words").alias("n_words"), *merged, F.count("*").alias("rows"))
        found = found.withColumn("_", F.explode(F.sequence(F.lit(1), (F.col("rows") / len(blocks)).cast("int"))))
    return found.select(
        F.col("id").alias(id_col), "n_words", _hit_words(F.col("spans")).alias("n_hit"), "spans", F.array_sort(F.array_distinct("items")).alias("items")
    )
