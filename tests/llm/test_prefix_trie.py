"""The trie of openings against one built turn by turn in plain Python."""

import hashlib
import random

from lakeforge.llm import prefix_trie as module
from lakeforge.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string"


def brute_force(turns, conversations=()):
    paths = {c: [] for c in conversations}
    for c, turn, role, text in turns:
        if c is not None:
            paths.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    members = {}
    for c, path in paths.items():
        path = tuple((role, text) for _, _, role, text in sorted(path))
        paths[c] = path
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append(c)
    rows = []
    for node, convs in members.items():
        subtree = [p for p in members if p[: len(node)] == node]
        leaves = [p for p in subtree if not any(q[:-1] == p and q for q in members)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in subtree if p)
        ends = ",".join(str(c) for c in sorted(convs) if paths[c] == node)
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), sum(1 for q in members if q and q[:-1] == node),
                     len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


def check(spark, turns, conversations=None):
    ids = None if conversations is None else spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = prefix_trie(spark.createDataFrame(turns, SCHEMA), ids)
    got = sorted((tuple(r) for r in found.collect()), key=repr)
    assert got == brute_force(turns, conversations or [])
    return got


def test_matches_a_trie_built_in_python(spark, monkeypatch):
    # Made-up conversations over few turns, so that openings are shared; some go over many rows of turns.
    monkeypatch.setattr(module, "SLICE", 3)
    rng = random.Random(5)
    turns = []
    common = [(i, "user" if i % 2 else "assistant", rng.choice(["é", "hello", "x" * 9])) for i in range(40)]
    for c in range(60):
        path = common[: rng.choice([0, 1, 3, 8, 9, 16, 30, 40])]
        path += [(50 + i, "user", rng.choice("ab")) for i in range(rng.choice([0, 1, 2, 9]))]
        turns += [(c, *t) for t in path]
    odd = [(70, None, None, None), (70, 1, "", ""), (71, 0, "", None), (71, 0, None, ""), (72, 5, "a", "1:b"), (73, 5, "a1:", "b"), (None, 1, "user", "x"), (74, 1, "user", "a"), (74, 1, "user", "a")]
    rng.shuffle(turns)
    assert max(r[1] for r in check(spark, turns + odd, range(80))) > 40


def test_small_tables(spark):
    assert check(spark, []) == []
    assert len(check(spark, [], [7, 3])) == 1
    check(spark, [(1, 1, "user", "hi")])
    # Every conversation the same.
    assert len(check(spark, [(c, t, "user", "hi") for c in range(30) for t in range(9)])) == 10
