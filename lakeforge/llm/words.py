"""Words of many texts at once, found and hashed in their UTF-8 bytes without a string per word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at a time (one longer text is handled alone).
FRAME_BYTES = 4 << 20


def folding(parting: Iterable[int]) -> np.ndarray:
    """Per byte of UTF-8 text what is read: A-Z in lower case, and 0 for the ASCII characters that part words."""
    fold = np.arange(256, dtype=np.uint8)
    fold[ord("A") : ord("Z") + 1] += 32
    fold[list(parting)] = 0
    return fold


_BASE = 0x9E3779B97F4A7C15 | 1
_MIX = np.uint64(0xD6E8FEB86659FD93)


@dataclass
class Words:
    """The words of several texts: folded bytes, each word's place in them and hash, each text's first word."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray


def split_texts(data: np.ndarray, bounds: np.ndarray, fold: np.ndarray, hashed: bool = True) -> Words:
    """Words of the texts that lie between neighbouring ``bounds`` of the UTF-8 bytes ``data``; ``hashed`` may be left out."""
    data = fold[data]
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = data != 0
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[bounds] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    return Words(data, start, end, word_hashes(data, start, end) if hashed else start[:0], np.searchsorted(start, bounds))


def word_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, step: int = 1 << 18) -> np.ndarray:
    """A 64-bit hash of every word, from running sums of bytes times powers of an odd number."""
    out = np.empty(len(start), dtype=np.uint64)
    low = 0
    while low < len(start):
        high = max(low + 1, int(np.searchsorted(end, start[low] + step)))
        origin, stop = start[low], end[high - 1]
        power, inverse = _powers(stop - origin)
        sums = np.zeros(stop - origin + 1, dtype=np.uint64)
        np.cumsum(data[origin:stop] * power, out=sums[1:])
        a, b = start[low:high] - origin, end[low:high] - origin
        out[low:high] = mixed((sums[b] - sums[a]) * inverse[a])
        low = high
    return out


_POWERS: list[np.ndarray] = []


def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    if not _POWERS or len(_POWERS[0]) < count:
        steps = np.full((2, max(count, 1 << 18)), [[_BASE], [pow(_BASE, -1, 1 << 64)]], dtype=np.uint64)
        steps[:, 0] = 1
        _POWERS[:] = np.multiply.accumulate(steps, axis=1)
    return _POWERS[0][:count], _POWERS[1]


def mixed(h: np.ndarray) -> np.ndarray:
    """Hashes whose every bit depends on all bits of ``h``."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(29))


def text_frames(texts: pa.Array, size: int = FRAME_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, bounds) of stretches of texts of bounded size."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.empty(0, dtype=np.uint8)
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(bounds, bounds[low] + size, "right")) - 1)
        yield low, high, data[bounds[low] : bounds[high]], bounds[low : high + 1] - bounds[low]
        low = high
