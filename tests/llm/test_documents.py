"""Document operators against brute force, on small rows with nulls, ties, repeats and clashing columns."""

import hashlib
import itertools
import math
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lakeforge.llm import language_model
from lakeforge.llm.exact_dedup import drop_duplicates_by_content, mark_duplicates
from lakeforge.llm.language_model import score_documents
from lakeforge.llm.ngram_join import drop_near_duplicates, near_duplicates
from lakeforge.llm.packing import FRAME_BYTES, WordEncoder, pack_documents, plan_packing
from lakeforge.llm.recurrent import GatedModel, new_parameters
from lakeforge.llm.secret_scan import dense_windows, find_secrets, mask_secrets, mask_spans, scan_secrets
from lakeforge.llm.sharding import balanced_shards
from lakeforge.llm.toxicity import count_cues, cues, distinct_words, learn_toxicity, score_toxicity
from lakeforge.llm.words import text_frames
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, kept string, shard string"


def varied_texts(seed=1, groups=12):
    """Random word texts with exact and near copies, and the odd ones."""
    rng = random.Random(seed)
    texts = [None, "", "  \t", "one two", "one two", "x" * 5000]
    for _ in range(groups):
        words = [rng.choice("abcdefghijklmnop") * rng.randint(1, 3) for _ in range(rng.randint(6, 90))]
        for changes in (0, 0, 1, 2, 6):
            copy = list(words)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = "new%d" % rng.randrange(99)
            texts.append(" ".join(copy))
    return texts


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "k", "s") for i, t in enumerate(texts)], SCHEMA)


def test_exact_duplicates(spark):
    texts = varied_texts() + ["hot"] * 300
    docs = documents(spark, texts)
    for keep, choose in (("smallest", min), ("largest", max)):
        groups = {}
        for i, t in enumerate(texts):
            groups.setdefault(t or "", []).append(i)
        rows = mark_duplicates(docs, keep=keep).collect()
        assert len(rows) == len(texts)
        for r in rows:
            own = groups[texts[r.doc_id] or ""]
            assert (r.keep_id, r.group_size, r.kept) == (choose(own), len(own), r.doc_id == choose(own))
            assert r.text_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()
    assert drop_duplicates_by_content(docs).columns == docs.columns
    assert mark_duplicates(docs.where("false")).count() == 0
    repeated = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b")], "doc_id long, text string")
    assert sorted(r.text for r in drop_duplicates_by_content(repeated).collect()) == ["a", "b"]


def test_near_duplicates(spark):
    texts = varied_texts(2)
    sets = []
    for t in texts:
        words = (t or "").lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    label = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((label[a], label[b]))
            label = [low if x == high else x for x in label]
    docs = documents(spark, texts)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert found == {i: (len(sets[i]), label[i]) for i in range(len(texts))}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(label))
    assert near_duplicates(docs.where("false")).count() == 0


def test_shards_are_even_and_gapless(spark):
    rows = spark.createDataFrame([(i % 50, None if i == 7 else 100 + i % 13, "x") for i in range(4000)], "doc_id long, size long, slot string")
    found = balanced_shards(rows, 8).groupBy("shard").agg(F.sum("size").alias("b"), F.count("*").alias("n"), F.max("slot").alias("top"), F.countDistinct("slot").alias("d")).collect()
    assert len(found) == 8 and sum(r.n for r in found) == 4000
    assert max(r.b for r in found) - min(r.b for r in found) <= 250
    assert all(r.top == r.n - 1 and r.d == r.n for r in found)
    assert balanced_shards(rows.where("false"), 8).count() == 0


def test_secrets(spark):
    # All credentials here are made up for the test.
    text = "é token = abc123 AKIA" + "A1" * 9 + " " + "0a" * 13 + " key qL7vX2mN9pR4sT8wY3zB6cD1fG5hJ0k 123e4567-e89b-12d3-a456-426614174000"
    found = find_secrets(text)
    assert [k for k, _, _ in found] == ["assign", "access", "hex", "entropy_base64"]
    assert find_secrets("secret=token:abcdefgh") == []
    run = "".join(random.Random(3).choice("abcdefgh0123") for _ in range(80))
    dense = {i for a, b in dense_windows(run, 20, 3.1) for i in range(a, b)}
    expected = set()
    for i in range(len(run) - 19):
        shares = np.unique(list(run[i : i + 20]), return_counts=True)[1] / 20
        if -(shares * np.log2(shares)).sum() >= 3.1 - 1e-9:
            expected.update(range(i, i + 20))
    assert dense == expected
    docs = documents(spark, [text, None, "", "plain words"])
    masked = {r.doc_id: r.text for r in mask_secrets(docs).collect()}
    assert masked[0].count("[secret]") == 4 and (masked[1], masked[2], masked[3]) == (None, "", "plain words")
    assert {r.doc_id: len(r.secrets) for r in scan_secrets(docs).collect()} == {0: 4, 1: 0, 2: 0, 3: 0}


def test_keys_joined_to_named_secrets_are_found():
    # All credentials here are made up for the test.
    key, access, digits = "qL7vX2mN9pR4sT8wY3zB6cD1fG5hJ0k", "AKIA" + "Q7ZK2M9XW4RT8BVN", "0a9f3c7e" * 4
    for named in (access, digits):
        for text in (f"{named}/{key}", f"{key}_{named}", f"{key}-{named}/{key}"):
            assert mask_spans(text, find_secrets(text), "").strip("/_-") == ""
    assert mask_spans(digits + key[:16], find_secrets(digits + key[:16]), "") == ""
    path = f"/projects/archive/{digits}"
    assert mask_spans(path, find_secrets(path), "") == "/projects/archive/"


def test_random_keys_of_any_shape_are_found():
    # All credentials here are made up for the test.
    late = "x" * 250 + "qL7vX2mN9pR4sT8wY3zB6cD1fG5hJ0k"
    for key in (late, "qLkvXwmNzpRcsTgwYfzBhJ", "QwKzRmXtPvLbNsJdHf42", "3f9a17c0e4b83f9a17c0"):
        assert find_secrets(key), key
    for public in ("/usr/share/documentation/getting-started/quick_brown_fox_jumps_over", "wiki/PublicHealthDepartment/guide-to-lazy-dogs-2024"):
        assert find_secrets(public) == []


def test_packing(spark):
    assert sum(n for _, n in plan_packing({6: 2, 4: 1, 3: 1, 1: 1}, 10)) == 2
    texts = varied_texts(4) + ["word " * 500]
    rows = pack_documents(documents(spark, texts), capacity=64).collect()
    sequences, pieces = {}, {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        pieces.setdefault(r.doc_id, []).append((r.piece, r.start, r.length))
    for own in sequences.values():
        ends = list(itertools.accumulate(n for _, n in sorted(own)))
        assert ends[-1] <= 64 and [o for o, _ in sorted(own)] == [0, *ends[:-1]]
    assert set(pieces) == set(range(len(texts)))
    assert pack_documents(documents(spark, texts).where("false")).count() == 0


def test_toxicity_on_held_out_texts(spark):
    # Invented insults stand for toxic words.
    rng = random.Random(5)
    texts = [" ".join(rng.choice("sun moon river stone cloud leaf".split()) for _ in range(30)) + (" you grubnik" if i % 4 == 0 else "") for i in range(400)]
    docs = documents(spark, texts + [None])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(3, None)], "doc_id long, toxic int")
    scores = {r.doc_id: r.toxicity for r in score_toxicity(docs, learn_toxicity(docs, labels)).collect()}
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(200, 400)) and scores[400] < 0.5
    assert score_toxicity(docs, learn_toxicity(docs, labels.where("toxic = 0"))).where("toxicity >= 0.5").count() == 0


def test_repeated_words_are_dropped_without_changing_the_cues(spark):
    # Made-up texts with repeated words, marks and several kinds of white space.
    texts = ["", "  ", "one one  One, one\tone\r\ntwo-three two-three", "\u039f\u0394\u039f\u03a3 \u03a3 \u0130x\u00a0\u0130x\u2003y", "spam " * 500]
    found = documents(spark, texts).select("text", distinct_words("text").alias("short")).collect()
    assert len(found) == len(texts) and all(cues(r.short) == cues(r.text) for r in found)
    assert {r.text: r.short for r in found}["spam " * 500].strip() == "spam"


def test_a_toxic_word_outside_the_fitted_sample_becomes_a_cue(spark):
    # Invented insults stand for toxic words; the second is too rare for a sample of 20 texts.
    texts = ["sun moon river" if i % 2 == 0 else "sun moon zwolkar" if i % 50 == 1 else "sun moon grubnik" for i in range(400)]
    rows = spark.createDataFrame([(t, i % 2) for i, t in enumerate(texts)], "t string, y int")
    found = {r.cue: (r.toxic, r.clean) for r in count_cues(rows, held=5).collect()}
    assert found["sun"] == (200, 200) and found["grubnik"] == (192, 0) and found["zwol-"] == (8, 0) and found["river"] == (0, 200)
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, toxic int")
    model = learn_toxicity(documents(spark, texts), labels, sample_rows=20)
    # Eight texts are little evidence, but they count.
    assert model.score("moon zwolkar") > 5 * model.score("moon") and model.score("moon grubnik") > 0.5


def test_likelihood_beats_word_counts_on_held_out_texts(spark):
    rng = random.Random(6)
    texts = [" ".join(f"a{k} b{k}" for k in (rng.randrange(9) for _ in range(20))) for _ in range(300)] + [None, "unseen"]
    docs = documents(spark, texts)
    rows = score_documents(docs, trains=F.col("doc_id") < 250).collect()
    held = [r for r in rows if 250 <= r.doc_id < 300]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    by_id = {r.doc_id: r for r in rows}
    assert (by_id[300].n_tokens, by_id[301].n_tokens, by_id[301].n_known) == (1, 2, 1)
    assert score_documents(docs.where("false"), trains=F.lit(True)).count() == 0


def test_the_recurrent_model_learns_from_every_training_text(spark, monkeypatch):
    class Seen(Exception):
        pass

    def seen(texts, *_):
        raise Seen(texts.count())

    monkeypatch.setattr(language_model, "train_model", seen)
    docs = spark.range(400).selectExpr("id as doc_id", "repeat(concat('w', id, ' '), 5000) as text")
    with pytest.raises(Seen) as found:
        score_documents(docs, trains=F.lit(True))
    assert found.value.args == (400,)


def test_training_reads_blocks_of_bounded_size():
    sizes = [len(b) for b in language_model.blocks((np.zeros(30) for _ in range(101)), size=300)]
    assert sizes == [300] * 10 + [30]


def test_likelihood_by_many_trainers(spark, monkeypatch):
    """More trainers than merging tasks, some without texts; word counts as in plain Python."""
    monkeypatch.setattr(language_model, "BLOCK", 40)
    monkeypatch.setattr(language_model, "MERGERS", 2)
    monkeypatch.setattr(language_model, "COMMON_WORDS", 12)
    rng = random.Random(9)
    texts = [" ".join(rng.choice("abcdefgh") + rng.choice(["ing", "ED"]) for _ in range(rng.randrange(40))) for _ in range(200)] + [None, "new\x00 a\x0bING"]
    docs = documents(spark, texts).repartition(40)
    rows = {r.doc_id: r for r in score_documents(docs, trains=F.col("doc_id") % 4 != 0, modelled_words=3).collect()}
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) + [""] for t in texts]
    counts = Counter(w for i, ws in enumerate(tokens) if i % 4 for w in ws)
    total, distinct = sum(counts.values()), len(counts)
    for i, ws in enumerate(tokens):
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in ws)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(ws), sum(counts[w] > 0 for w in ws), total)
        assert abs(rows[i].base_score - base) < 1e-6 and rows[i].score < 0


def test_chances_of_all_next_words_add_up_to_one():
    model = GatedModel(new_parameters(np.array([5.0, 9, 1, 1, 0, 3, 2]), hidden=4))
    model.train(np.random.default_rng(0).integers(0, 7, 3000))
    start = np.array([3, 1, 5])
    total = sum(np.exp(model.log_chances(np.append(start, s), np.array([4]))[-1]) for s in range(7))
    assert abs(total - 1) < 1e-5
    # Scoring texts together or apart gives the same.
    apart = np.concatenate([model.log_chances(t, np.array([len(t)])) for t in (start, start[1:], np.array([0]))])
    assert np.allclose(model.log_chances(np.r_[start, start[1:], 0], np.array([3, 2, 1])), apart, atol=1e-5)


def test_packed_pieces_hold_the_ids_of_the_tokenizer(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    # Made-up texts with special tokens in both cases, control characters, odd blanks and combined letters.
    texts = ["Hello, world. It's fine!", "a<|endoftext|>b", "A <|STARTOFTEXT|> <|startoftext|>", "one\x1ctwo \x1f three\x00", "x\u00a0y\u2003z\x85w\u200bv",
             "e\u0301 \u0301e İstanbul ΣΑΣ", "don't... stop?! 12,5 a_b. c.d", "中文 字。 ok", None, "", "word " * 3000, "!!! ,a ,", "<| not special |>"]
    rows = pack_documents(documents(spark, texts)).collect()
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        pieces = sorted((r.piece, r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == i)
        assert pieces == [(n, low, len(ids[low : low + 2048]), zlib.crc32(ids[low : low + 2048].tobytes())) for n, low in enumerate(range(0, len(ids), 2048))], text
    places = sorted((r.sequence_id, r.offset, r.length) for r in rows)
    for (s, offset, length), (t, following, _) in itertools.pairwise(places):
        assert following == (offset + length if s == t else 0)
    assert places[0][1] == 0 and all(offset + length <= 2048 for _, offset, length in places)


def test_encoding_many_new_words_takes_little_memory():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        encode = WordEncoder(f.read(), remembered=60_000)
    # Made-up words of letters, and some with signs and digits.
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghijklmnoprstuvw", k=6)) + rng.choice(["", "", "", "-7x", "!"]) for _ in range(100_000)]
    texts = [" ".join(rng.choices(words, k=1000)) for _ in range(800)]
    tracemalloc.start()
    try:
        for low, high, data, bounds in text_frames(pa.array(texts), FRAME_BYTES):
            found = encode(data, bounds)
            assert len(found) == high - low
            for i in (low, high - 1):
                assert found[i - low].tolist() == encode.tokenizer.encode(texts[i], add_special_tokens=False).ids
        assert tracemalloc.get_traced_memory()[1] < 100e6
    finally:
        tracemalloc.stop()


def test_surviving_rows_keep_their_own_values(spark):
    schema = "doc_id long, text string, kept string, keep_id string, group_size string, text_sha256 string, id int, `a.b` int"
    docs = spark.createDataFrame([(i, "same", "k", "i", "g", "s", i, i) for i in range(3)], schema)
    assert [tuple(r) for r in drop_duplicates_by_content(docs).collect()] == [(0, "same", "k", "i", "g", "s", 0, 0)]


def test_links_stay_readable_and_long_key_lists_are_scanned():
    # Made-up links and keys.
    for text in ("see //example.com/articles/2024/05/12/some-long-title-about-rivers-and-stones", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"):
        assert find_secrets(text) == []
    rng = random.Random(4)
    keys = ["".join(rng.choice("0123456789abcdef") for _ in range(40)) for _ in range(20_000)]
    found = find_secrets("\n".join(keys))
    assert [(a, b) for kind, a, b in found if kind == "hex"] == [(41 * i, 41 * i + 40) for i in range(20_000)]
    assert len(found) == 20_000


def test_rare_words_are_predicted_from_their_context(spark):
    rng = random.Random(8)
    docs = documents(spark, [" ".join(f"a{k} b{k}" for k in (rng.randrange(9) for _ in range(20))) for _ in range(300)])
    held = score_documents(docs, trains=F.col("doc_id") < 250, modelled_words=1).where("not trained").agg(F.sum("score"), F.sum("base_score")).first()
    assert held[0] > 0.9 * held[1]
