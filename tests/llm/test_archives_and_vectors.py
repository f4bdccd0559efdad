"""Archive round trips and exact vector search on small, made-up rows."""

from __future__ import annotations

import gzip
import hashlib

import numpy as np

from chainkeep.llm import vector_search, warc


def test_archive_round_trip(spark, tmp_path):
    pages = [(1, "http://a/ü\r\n", "x" * 300), (2, None, "x" * 300), (3, "u", None), (4, "u", "short"), (5, "u", "short"), (None, "u", "é\r\n\r\n" * 50), (1, "http://a/ü\r\n", "x" * 300)]
    records = warc.captures(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()
    (tmp_path / "in").mkdir()
    (tmp_path / "out").mkdir()
    with gzip.open(tmp_path / "in/a.warc.gz", "wb") as f:
        for r in records:
            f.write(warc.encode_record(r.record_id, r.url, r.record_type, r.refers_to, r.payload_digest, bytes(r.payload)))
    paths = spark.createDataFrame([(f"file://{tmp_path}/in/a.warc.gz",)], "path string")
    assert warc.normalise_archives(paths, f"file://{tmp_path}/out").count() == len(pages)
    back = warc.read_archives(spark, f"file://{tmp_path}/out").collect()
    want = sorted((str(i) if i else None, len((h or "").encode()), hashlib.sha256((h or "").encode()).hexdigest()) for i, _, h in pages if i)
    assert sorted((r.record_id, r.payload_bytes, r.payload_digest) for r in back if r.record_id) == want
    assert sum(r.record_type == "response" for r in back) == 5
    assert {r.refers_to for r in back if r.record_type == "revisit"} == {"1"}


def test_no_archives(spark, tmp_path):
    assert warc.read_archives(spark, f"file://{tmp_path}").count() == 0


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    v = np.vstack([rng.integers(-20, 20, (700, 6)), np.tile(rng.integers(-20, 20, 6), (300, 1))])
    rows = [(i, [float(x) for x in row]) for i, row in enumerate(v)] + [(2000, None), (None, [1.0] * 6)]
    rows += 6 * rows[:700:3]
    vectors = spark.createDataFrame(rows, "vec_id bigint, v array<double>")
    got = vector_search.top_matches(vectors, vectors.filter("vec_id % 20 = 0"), 5, pivots=8, shard=100)
    want = []
    for q in range(0, 1000, 20):
        score = v @ v[q]
        order = [i for i in np.lexsort((np.arange(1000), -score)) if i != q][:5]
        want += [(q, rank + 1, int(i), int(score[i])) for rank, i in enumerate(order)]
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert vector_search.top_matches(vectors.limit(0), vectors.limit(0)).count() == 0
