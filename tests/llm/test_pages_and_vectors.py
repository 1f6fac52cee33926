"""Web archives as an exact round trip, and embedding links against brute force."""

import hashlib

import numpy as np

from lakeforge.llm.embedding_dedup import link_embeddings
from lakeforge.llm.warc import archive_pages


def test_archives_give_back_every_page(spark):
    # Made-up pages; the third holds what looks like the end of a record.
    long = "<p>é</p>" * 300
    pages = [(1, long), (2, long), (3, "a\r\n\r\nWARC/1.1\r\n\r\n" * 70), (4, None), (5, "short"), (6, "short"), (None, "x")]
    rows = archive_pages(spark.createDataFrame([(i, "http://h/a b", h, 0) for i, h in pages], "page_id long, url string, html string, offset int")).collect()
    assert len(rows) == len(pages)
    found = {r.page_id: r for r in rows}
    for i, html in pages:
        data = (html or "").encode()
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert found[i].payload == (None if i == 1 else html or "")
    assert {r.page_id: r.refers_to for r in rows if r.record_type == "revisit"} == {1: 2}


def test_embedding_links(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((20, 16))
    vectors = [c + rng.standard_normal(16) * 0.12 for c in centres for _ in range(10)]
    unit = np.stack(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    odd = [None, [0.0] * 16, [None] * 16, [float("nan")] * 16, [1.0]]
    rows = [(i, v if v is None else [None if x is None else float(x) for x in v]) for i, v in enumerate([*vectors, *odd])]
    found = {r.vec_id: r for r in link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert len(found) == 205
    counts = np.array([found[i].n_links for i in range(200)])
    assert (counts <= linked.sum(axis=1)).all() and counts.sum() >= 0.99 * linked.sum()
    assert all(found[i].n_links == 0 and found[i].kept for i in range(200, 205))
    assert link_embeddings(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
