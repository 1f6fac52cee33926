"""Secrets in texts: named credentials, access keys, hexadecimal runs and high-entropy strings.

Patterns find the credentials that announce themselves. Every other long run
of key characters is scanned with a sliding window: the Shannon entropy of
the window is kept up to date from character counts as it moves, one step per
character, and is held against the limit of the run's character class. An
allow-list suppresses strings that look random but are public.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
MIN_ASSIGNED = 6
PATTERN_KINDS = ("assign", "access", "hex")

SPAN = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])


@dataclass(frozen=True)
class CharClass:
    """Runs of one alphabet whose ``window`` characters hold at least ``bits`` of entropy each."""

    kind: str
    pattern: str
    window: int
    bits: float


# Random strings of 20 characters have 3.3 bits a character over 16 symbols
# and 4.1 over 64; words and their compounds stay near 3.
CHAR_CLASSES = (
    CharClass("entropy_hex", r"(?<![0-9A-Za-z])(?:[0-9A-F]{20,}|[0-9a-f]{20,})(?![0-9A-Za-z])", 20, 3.0),
    CharClass("entropy_base64", r"(?<![0-9A-Za-z+/_-])[0-9A-Za-z+/_-]{20,}={0,2}", 20, 3.8),
)

# A word has at most 15 letters, or is made of such by capitals inside it.
WORD = r"(?:[A-Z]?[a-z]{1,15}|[A-Z]{1,15})(?:[A-Z][a-z]{2,15})*"

# Public strings: UUIDs, dates and times, paths and addresses made of words
# and short numbers, alphabets, and example keys from documentation.
ALLOWED = (
    r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}[-_T0-9]*",
    rf"(?!.*[b-df-hj-np-tv-xzB-DF-HJ-NP-TV-XZ]{{6}})[/_-]*(?:(?:{WORD}|[0-9]{{1,4}})[/_-]+)*(?:{WORD})?[0-9]{{0,4}}",
    r"(?i:abcdefghijklmnopqrstuvwxyz)[0-9A-Za-z+/_-]*",
    r".*EXAMPLE.*",
)


def dense_windows(run: str, window: int, bits: float) -> list[tuple[int, int]]:
    """Merged spans of ``run`` whose sliding windows reach ``bits`` of entropy a character.

    Holds the sum of c*log2(c) over the window's character counts and changes
    it by the two characters that enter and leave.
    """
    if len(run) < window:
        return []
    weight = [c * math.log2(c) if c else 0.0 for c in range(window + 2)]
    counts = Counter(run[:window])
    held = sum(weight[c] for c in counts.values())
    limit = (math.log2(window) - bits) * window + 1e-9
    spans: list[tuple[int, int]] = []
    for start in range(len(run) - window + 1):
        if start:
            gone, new = run[start - 1], run[start + window - 1]
            held += weight[counts[gone] - 1] - weight[counts[gone]]
            counts[gone] -= 1
            held += weight[counts[new] + 1] - weight[counts[new]]
            counts[new] += 1
        if held <= limit:
            if spans and start <= spans[-1][1]:
                spans[-1] = (spans[-1][0], start + window)
            else:
                spans.append((start, start + window))
    return spans


def spans_outside(run: str, cls: CharClass, named: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """High-entropy spans of ``run`` outside the sorted spans ``named``.

    The parts between named spans are scanned on their own. What adjoins a
    named span without a separator belongs to the same key and is kept too
    where the whole run is dense, however short it is.
    """
    dense = dense_windows(run, cls.window, cls.bits)
    if not dense or not named:
        return dense
    spans: list[tuple[int, int]] = []
    starts, ends = [a for a, _ in dense], [b for _, b in dense]
    low = 0
    for start, end in [*named, (len(run), len(run))]:
        if low < start:
            part = run[low:start]
            found = [(a + low, b + low) for a, b in dense_windows(part, cls.window, cls.bits)]
            keys = [(m.start() + low, m.end() + low) for m in re.finditer(r"[^/_-]+", part)]
            touching = {k for k in keys if (k[0] == low > 0) or (k[1] == start < len(run))}
            found += [(max(a, x), min(b, y)) for a, b in touching for x, y in dense[bisect_right(ends, low) : bisect_left(starts, start)] if max(a, x) < min(b, y)]
            for a, b in sorted(found):
                if spans and a <= spans[-1][1] and spans[-1][0] >= low:
                    spans[-1] = (spans[-1][0], max(b, spans[-1][1]))
                else:
                    spans.append((a, b))
        low = max(low, end)
    return spans


def find_secrets(text: str, classes: tuple[CharClass, ...] = CHAR_CLASSES, allowed: tuple[str, ...] = ALLOWED) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret in ``text``, by start, then kind as listed.

    Pattern kinds always stay; of a high-entropy run that is not allowed, the
    parts are reported that no pattern covers.
    """
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    named = sorted((a, b) for a, _, b in found)
    # Named spans that meet a run lie between two places of these rising lists.
    starts, furthest = [a for a, _ in named], list(accumulate((b for _, b in named), max))
    for order, cls in enumerate(classes, start=len(PATTERN_KINDS)):
        for run in re.finditer(cls.pattern, text):
            if any(re.fullmatch(p, run[0]) for p in allowed):
                continue
            start, end = run.span()
            covered = [(max(a, start) - start, min(b, end) - start) for a, b in named[bisect_right(furthest, start) : bisect_left(starts, end)] if start < b]
            found += [(a + start, order, b + start) for a, b in spans_outside(run[0], cls, covered)]
    kinds = (*PATTERN_KINDS, *(c.kind for c in classes))
    return [(kinds[k], a, b) for a, k, b in sorted(found)]


def scan_secrets(
    docs: DataFrame,
    text_col: str = "text",
    out_col: str = "secrets",
    classes: tuple[CharClass, ...] = CHAR_CLASSES,
    allowed: tuple[str, ...] = ALLOWED,
) -> DataFrame:
    """``docs`` with ``out_col``: an array of (kind, start, end) over the whole text.

    Offsets count code points, the end is exclusive. Null and empty texts have
    no spans; an empty table gives an empty result. A column already named
    ``out_col`` is replaced. No row leaves its partition.
    """

    @F.pandas_udf(T.ArrayType(SPAN))
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(
                [[{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(t or "", classes, allowed)] for t in texts],
                dtype=object,
            )

    return docs.withColumn(out_col, spans(F.col(text_col)))


def mask_secrets(docs: DataFrame, text_col: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text_col`` replaced by ``mask``; other text is unchanged.

    Overlapping spans become one mask. Null texts stay null.
    """

    @F.pandas_udf(T.StringType())
    def masked(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([None if t is None else mask_spans(t, find_secrets(t), mask) for t in texts], dtype=object)

    return docs.withColumn(text_col, masked(F.col(text_col)))


def mask_spans(text: str, spans: list[tuple[str, int, int]], mask: str) -> str:
    parts, done = [], 0
    for _, start, end in spans:
        if start >= done:
            parts += [text[done:start], mask]
        done = max(done, end)
    return "".join([*parts, text[done:]]) if parts else text
