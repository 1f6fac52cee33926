"""Benchmark search against a plain loop over all windows."""

import random
import re

import pytest

from lakeforge.llm import decontamination
from lakeforge.llm.decontamination import find_benchmark_text


def words_of(text):
    lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def brute_force(docs, items, window=10):
    windows = {}
    for item, text in items:
        words = words_of(text)
        n = min(window, len(words))
        for i in range(len(words) - n + 1 if n and item is not None else 0):
            windows.setdefault(tuple(words[i : i + n]), set()).add(str(item))
    lengths = {len(w) for w in windows}
    out = []
    for doc, text in docs:
        words, hit, found = words_of(text), set(), set()
        for n in lengths:
            for i in range(len(words) - n + 1):
                if items_of := windows.get(tuple(words[i : i + n])):
                    hit |= set(range(i, i + n))
                    found |= items_of
        out.append((doc, len(words), len(hit), sorted(found)))
    return sorted(out, key=repr)


def made_up_tables():
    """Texts over few words, so that near misses and repeated windows abound."""
    rng = random.Random(3)
    vocabulary = ["the", "of", "Über", "naïve", "X1", "42", "river", "stone", "中文", "a"]

    def text(n):
        return rng.choice([" ", ", ", "--"]).join(rng.choice(vocabulary) for _ in range(n))

    items = [(i, text(rng.choice([4, 9, 10, 11, 14, 30]))) for i in range(40)]
    items += [(40, None), (41, "..."), (None, "the of"), (3, text(12)), (42, "rare"), (43, items[0][1]), (44, items[5][1].upper())]
    docs = [(i, text(rng.choice([0, 1, 9, 50, 700]))) for i in range(60)]
    docs += [(100 + i, f"{text(20)} {items[rng.randrange(40)][1]}; {text(5)}") for i in range(60)]
    docs += [(200, None), (201, ""), (None, "a rare find"), (202, "a RARE find"), (202, "a RARE find"), (203, "rarely"), (204, "x" * 400_000 + " rare")]
    return docs, items


@pytest.mark.parametrize("block_words,piece_words", [(500_000, 10_000), (60, 7)])
def test_finds_what_a_plain_search_finds(spark, monkeypatch, block_words, piece_words):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", block_words)
    monkeypatch.setattr(decontamination, "PIECE_WORDS", piece_words)
    docs, items = made_up_tables()
    found = find_benchmark_text(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(3), spark.createDataFrame(items, "item_id long, text string")
    ).collect()
    got = sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found), key=repr)
    assert got == brute_force(docs, items)
    assert any(r.n_hit for r in found) and not all(r.n_hit for r in found)
    if block_words > 60:
        assert {r.doc_id: r.spans for r in found}[202] == [(1, 2)]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert find_benchmark_text(none, items).count() == 0
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    assert tuple(find_benchmark_text(docs, items.limit(0)).first()) == (1, 2, 0, [], [])
