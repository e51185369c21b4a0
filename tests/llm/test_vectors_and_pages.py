"""Vector search and web archives against direct computations. All rows are made up for the tests."""

import hashlib
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from rivulet.llm import topk, warc


def test_top_vectors_match_a_full_search(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK", 60)
    draws = np.random.default_rng(1)
    rows = [(i, [float(x) for x in v], 1) for i, v in enumerate(draws.normal(size=(300, 8)) * draws.choice([0.1, 1, 9], (300, 8)))]
    rows += [(300 + i, rows[i][1], 1) for i in range(30)]
    odd = [(1000, None, 1), (1020, [1.0, None], 1), (1040, [float("nan")], 1), (1060, [float("inf")] * 8, 1), (1080, [], 1)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, rank int")
    found = {}
    for r in topk.top_k(vectors, F.col("vec_id") % 20 == 0, k=5).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    whole = np.floor(64 * np.array([r[1] for r in rows])).astype(int)
    for query in range(0, 330, 20):
        scores = whole @ whole[query]
        best = [i for i in np.lexsort((np.arange(330), -scores)) if i != query][:5]
        assert found.pop(query) == [(i, scores[i]) for i in best]
    assert not found and topk.top_k(vectors.where("vec_id < 0"), F.lit(True)).count() == 0


def test_pages_come_back_from_archives(spark):
    long = "<p>é</p>" * 300
    pages = [(1, "u", long), (2, None, long), (3, "a b\r\nX: y", "short"), (4, "u", "short"), (5, "u", None), (6, "u", long), (7, "u", "z" * 200_000), (8, "u", "\r\n\r\nWARC/1.1")]
    found = {r.page_id: r for r in warc.archived(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert len(found) == len(pages)
    for page, _, html in pages:
        data = (html or "").encode()
        assert (found[page].payload_bytes, found[page].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (found[page].record_type, found[page].refers_to) == (("revisit", 6) if page in (1, 2) else ("response", None))
    assert warc.archived(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_damaged_archives_are_noticed():
    good = warc.record(1, "u", b"payload", hashlib.sha1(b"payload").hexdigest(), 7, None, "2020-01-01T00:00:00Z")
    assert [r[1] for r in warc.read_records(iter([good[:30], good[30:], good]))] == [7, 7]
    with pytest.raises(ValueError):
        list(warc.read_records(iter([good[:-12]])))
    wrong = zlib.decompress(good, 31).replace(b"Content-Length: 7", b"Content-Length: 9")
    packer = zlib.compressobj(wbits=31)
    with pytest.raises(ValueError):
        list(warc.read_records(iter([packer.compress(wrong) + packer.flush()])))
