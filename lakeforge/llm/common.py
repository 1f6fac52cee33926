"""Helpers shared by the corpus operators: shared tables, sorted-splitter lookup, grouped batches."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.session import scratch_path


def shared_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and return it as read back.

    Later passes read columns from the files instead of recomputing them, and
    a lost executor costs only a re-read.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def splitters_below(key: Column, splitters: Column, count: int, inclusive: bool) -> Column:
    """How many of ``count`` sorted ``splitters`` (an array column) lie below ``key``.

    ``inclusive`` also counts those equal to it. A binary descent: the number
    of comparisons is the logarithm of ``count``.
    """
    steps = [1 << b for b in reversed(range(count.bit_length()))]

    def descend(found: Column, step: Column) -> Column:
        probe = F.element_at(splitters, F.least(found + step, F.lit(count)))
        below = (probe <= key) if inclusive else (probe < key)
        return F.when((found + step <= count) & below, found + step).otherwise(found)

    if not steps:
        return F.lit(0)
    return F.aggregate(F.array(*[F.lit(s) for s in steps]), F.lit(0), descend)


def slices(batches: Iterator[pd.DataFrame], rows: int = 1000) -> Iterator[pd.DataFrame]:
    """The batches in frames of at most ``rows`` rows, so that a frame's words fit beside the executor's heap."""
    for batch in batches:
        for low in range(0, len(batch), rows):
            yield batch.iloc[low : low + rows]


def split_words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """All words of ``texts`` in order, as UTF-8, and each text's number of words.

    Words are what white space (blank, tab, line breaks) parts, with A-Z in
    lower case. Null texts have none.
    """
    words = [(t or "").encode("utf-8", "surrogatepass").lower().split() for t in texts]
    counts = np.fromiter(map(len, words), np.int64, len(words))
    flat = np.empty(int(counts.sum()), dtype=object)
    flat[:] = list(chain.from_iterable(words))
    return flat, counts


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words that ``split_words`` finds, and each text's number of words."""
    words, counts = split_words(texts)
    return pd.util.hash_array(words, categorize=False), counts


def whole_groups(batches: Iterator[pd.DataFrame], key: str) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Re-cut batches sorted by ``key`` so that no group is split between two frames.

    Yields frames and the row numbers at which their groups start, closed by
    the frame's length. Holds one batch and one group at most.
    """
    held: list[pd.DataFrame] = []

    def cut(frame: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray]:
        keys = frame[key].to_numpy()
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        return frame, np.r_[starts, len(frame)]

    for batch in batches:
        if not len(batch):
            continue
        keys = batch[key].to_numpy()
        last = int(np.searchsorted(keys, keys[-1], side="left"))
        if last == 0 and (not held or held[-1][key].iloc[-1] == keys[0]):
            held.append(batch)
            continue
        yield cut(pd.concat([*held, batch.iloc[:last]], ignore_index=True))
        held = [batch.iloc[last:]]
    if held:
        yield cut(pd.concat(held, ignore_index=True))


class Forest:
    """Union-find over 0..n-1 whose roots are the smallest members."""

    def __init__(self, n: int) -> None:
        self.parent = list(range(n))

    def root(self, x: int) -> int:
        parent = self.parent
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def join(self, a: int, b: int) -> bool:
        """Link two members; false when they were linked already."""
        a, b = self.root(a), self.root(b)
        if a != b:
            self.parent[max(a, b)] = min(a, b)
        return a != b
