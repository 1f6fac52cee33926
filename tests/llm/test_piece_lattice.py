import hashlib
import os
import tracemalloc

import numpy as np
from sentencepiece import SentencePieceProcessor

from compare import data_dir
from lakeforge.llm import piece_lattice
from lakeforge.llm.piece_lattice import DEFAULT_MODEL, Encoder, decode_documents, encode_documents, encode_words, piece_table
from lakeforge.llm.queries import encoded_documents

TEXTS = {1: "The cat sat.  Twice ", 2: "", 3: None, 4: " \n\tÜber ß 漢字 \U0001f600!", 5: "a" * 300, 6: "The cat sat.  Twice ", 7: "   ", 8: "▁a \0b\0 ▁"}


def best_path(word, scores, unknown):
    """Brute force: the highest summed score over all ways to cut the word."""
    best = [0.0] + [float("-inf")] * len(word)
    for end in range(1, len(word) + 1):
        for start in range(end):
            score = scores.get(word[start:end], unknown if end == start + 1 else None)
            if score is not None:
                best[end] = max(best[end], best[start] + score)
    return best[-1]


def test_round_trip_of_odd_texts(spark):
    pieces = piece_table(spark)
    docs = spark.createDataFrame([(k, v, "x") for k, v in TEXTS.items()], "doc_id long, text string, ids string")
    encoded = encode_documents(docs, pieces)
    back = {r.doc_id: r.text for r in decode_documents(encoded, pieces).collect()}
    assert back == {k: v or "" for k, v in TEXTS.items()}
    assert encode_documents(docs.where("false"), pieces).count() == 0


def test_encoded_table_carries_the_digest_of_the_decoded_text(spark, scratch):
    spark.createDataFrame(list(TEXTS.items()), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: r.text_sha256 for r in encoded_documents(spark, scratch).collect()}
    assert found == {k: hashlib.sha256((v or "").encode()).hexdigest() for k, v in TEXTS.items()}


def test_paths_have_the_highest_score(spark):
    pieces = piece_table(spark)
    scores = {r.piece: r.score for r in pieces.collect() if r.byte is None}
    by_id = {r.id: r.score for r in pieces.collect()}
    words = [" " + w for w in ("unbelievable", "internationalisation", "xqzj", "the", "Donaudampfschiff")]
    found = encode_words(spark.createDataFrame([(w,) for w in words], "word string"), pieces).collect()
    assert len(found) == len(words)
    for row in found:
        assert abs(sum(by_id[i] for i in row.ids) - best_path(row.word, scores, -1e9)) < 1e-6


def test_about_as_many_pieces_as_the_models_own_encoder(spark):
    documents = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").where("text is not null").select("doc_id", "text")
    ours = sum(len(r.ids) for r in encode_documents(documents, piece_table(spark)).collect())
    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    own = sum(len(model.encode(r.text)) for r in documents.collect())
    assert abs(ours - own) <= 0.02 * own


def test_a_long_text_without_blanks_is_encoded_in_linear_time(spark):
    text = "漢字かな交じり文abc" * 30_000
    pieces = piece_table(spark)
    encoded = encode_documents(spark.createDataFrame([(1, text)], "doc_id long, text string"), pieces)
    assert decode_documents(encoded, pieces).first().text == text


def test_model_file_comes_from_the_environment():
    assert os.path.isdir(os.environ["TOKENIZER_DIR"])


def test_a_walk_reads_letters_and_copies_only_the_pieces_it_takes(spark):
    class Watched(str):
        copied = 0

        def __getitem__(self, at):
            Watched.copied += isinstance(at, slice)
            return str.__getitem__(self, at)

    path = Encoder(piece_table(spark)).best_path(Watched(" internationalisation"))
    assert Watched.copied == len(path) > 1


def encode_texts(encoder, texts):
    """The pieces of each text."""
    texts = [t.encode() for t in texts]
    ids, begins = encoder.encode(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]))
    return [ids[a:b].tolist() for a, b in zip(begins[:-1], begins[1:], strict=True)]


def test_a_long_text_is_encoded_in_little_memory(spark):
    encoder = Encoder(piece_table(spark))
    text = "".join(f" word{i % 1000}" for i in range(500_000))
    encode_texts(encoder, [text[:10_000]])
    tracemalloc.start()
    try:
        encoder.encode(np.frombuffer(text.encode(), np.uint8), np.array([0, len(text)]))
        assert tracemalloc.get_traced_memory()[1] < 13 * len(text)
    finally:
        tracemalloc.stop()


def test_remembered_words_take_little_memory(spark):
    encoder = Encoder(piece_table(spark))
    encode_texts(encoder, [" first"])
    text = "".join(f" {i:x}" for i in range(20_000))
    tracemalloc.start()
    try:
        encode_texts(encoder, [text])
        assert tracemalloc.get_traced_memory()[0] < 100 * 20_000
    finally:
        tracemalloc.stop()


def test_steps_and_forgotten_words_change_no_pieces(spark, monkeypatch):
    pieces = piece_table(spark)
    texts = [f" {t}" if t else "" for t in [*TEXTS.values(), "one two three " * 5, "b" * 100 + " two", "", "one"]]
    whole = encode_texts(Encoder(pieces), texts)
    assert whole == [encode_texts(Encoder(pieces), [t])[0] for t in texts]
    monkeypatch.setattr(piece_lattice, "ENCODED", 2)
    monkeypatch.setattr(piece_lattice, "REMEMBERED", 3)
    encoder = Encoder(pieces)
    assert encode_texts(encoder, texts) == whole == encode_texts(encoder, texts)
