"""The dataset manifest, shared lines and whitening against plain versions, on made-up rows."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from chainkeep.llm import line_dedup, merkle, whitening

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, tree string, at string, row string"
COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents with nulls, repeated rows, a long text and columns named like the operators' own."""
    rng = random.Random(8)
    lines = ["Home | About", " home | about\t", "HOME | ABOUT", "", "  ", "É Notice", "é notice"] + [f"line {i}" for i in range(30)]
    rows = [(i, "\n".join(rng.choice(lines) for _ in range(rng.randint(1, 12))), rng.choice(["en", "de", None, "", "é"]), "s", i, "x", "y", "z")
            for i in range(60)]
    rows += [(70, None, "en", None, None, "x", "y", "z"), (71, "", "one", "s", 0, None, None, None), (None, "Home | About", "en", "s", 1, "x", "y", "z"),
             (72, "\n".join(f"line {i % 40}" for i in range(5000)), "en", "s", 3, "x", "y", "z")] + 5 * [rows[3]]
    return spark.createDataFrame(rows, SCHEMA)


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row) -> str:
    return digest(*("-" if row[c] is None else f"{len(str(row[c]).encode())}:{row[c]}" for c in COLUMNS))


def plain_root(level: list[str]) -> str:
    while len(level) > 1:
        level = [digest(*level[i:i + 2]) for i in range(0, len(level), 2)]
    return level[0]


def test_manifest_equals_a_plain_tree(docs):
    groups: dict = {}
    for row in docs.collect():
        groups.setdefault(row.lang, []).append(((row.doc_id is not None, row.doc_id or 0), plain_leaf(row)))
    subroots = {lang: plain_root([leaf for _, leaf in sorted(rows)]) for lang, rows in groups.items()}
    root = plain_root([subroots[k] for k in sorted(subroots, key=lambda k: (k is not None, (k or "").encode()))])
    found = (merkle.manifest(docs, COLUMNS, "lang", "doc_id", {"doc_id": F.col("doc_id"), "lang": F.col("lang")}, step=3)
             .withColumn("again", merkle.folded("leaf", "proof")).withColumn("other", merkle.folded(F.sha2("leaf", 256), "proof")).collect())
    assert sorted(r.leaf for r in found) == sorted(leaf for rows in groups.values() for _, leaf in rows)
    assert all(r.subroot == subroots[r.lang] and r.root == r.again == root != r.other for r in found)


def test_manifest_of_one_row_and_of_none(docs):
    one = merkle.manifest(docs.filter("doc_id = 71"), COLUMNS, "lang", "doc_id", {"doc_id": F.col("doc_id")}).first()
    assert one.leaf == one.subroot == one.root and one.proof == []
    assert merkle.manifest(docs.limit(0), COLUMNS, "lang", "doc_id", {"doc_id": F.col("doc_id")}).count() == 0


@pytest.mark.parametrize("range_lines", [7, 1 << 20])
def test_shared_lines_equal_a_plain_count(docs, range_lines):
    def key(line: str) -> str:
        return "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\v\f\r"))
    rows = [(r.doc_id, (r.text or "").split("\n")) for r in docs.collect()]
    documents: dict[str, int] = {}
    for _, lines in rows:
        for k in set(map(key, lines)):
            documents[k] = documents.get(k, 0) + 1
    want = []
    for i, lines in rows:
        kept = [line for line in lines if key(line) == "" or documents[key(line)] < 10]
        want.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    found = line_dedup.keep_bitmaps(docs, ["doc_id", "text", "row"], range_lines=range_lines)
    got = found.select("doc_id", "n_lines", "n_dropped", line_dedup.kept_text()).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    assert found.filter("keep_lines IS NULL AND n_dropped > 0").count() == 0


def test_shared_lines_of_an_empty_table(docs):
    assert line_dedup.keep_bitmaps(docs.limit(0), ["doc_id"]).count() == 0


@pytest.mark.parametrize("values", [[5, 3, 2, 1, .5, .1], [5, 5, 5, 1, 1 + 1e-9, 1 + 2e-9, .3], [1, 1 - 1e-12, 1 - 2e-12, .5], [1, 1, 1], [3, 0, 0], [0, 0]])
def test_eigenvectors_to_double_precision(values):
    """Single, clustered, equal and missing eigenvalues."""
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(len(values),) * 2))[0]
    matrix = (turn * values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.principal_components(matrix)
    assert np.abs(found - np.sort(values)[::-1]).max() < 1e-14 * 10
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-14
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-14


def test_whitening_equals_the_whole_matrix(spark):
    rng = np.random.default_rng(2)
    x = np.floor(rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) * 50) + 100_000
    x = np.vstack([x, x[:20]])
    rows = [(i, [float(c) for c in v]) for i, v in enumerate(x)] + [(900, None), (901, []), (902, [7.0, 7.0]), (None, [7.0, 7.0])]
    vectors = spark.createDataFrame(rows, "vec_id bigint, v array<double>")
    found = {r.vec_id: r for r in whitening.whiten(vectors, 4).filter("vec_id < 900").collect()}
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    want = centred @ axes[:, :1:-1] / np.sqrt(values[:1:-1])
    got = np.array([found[i].whitened for i in range(len(x))])
    assert np.abs(np.abs(got) - np.abs(want)).max() < 1e-9 and np.abs(got.T @ got / len(x) - np.eye(4)).max() < 1e-9
    assert np.allclose(found[0].explained, values[:1:-1] / values.sum()) and found[0].identity_error < 1e-9
    exact = ((len(x) * x - x.sum(axis=0)).astype(np.int64) ** 2).sum(axis=1)
    assert all(found[i].deviation == exact[i] and found[i].n == len(x) for i in range(len(x)))


def test_vectors_without_variance(spark):
    vectors = spark.createDataFrame([(1, [7.0, 7.0]), (2, [7.0, 7.0])], "vec_id bigint, v array<double>")
    assert [(r.n, r.deviation, r.whitened) for r in whitening.whiten(vectors).collect()] == [(2, 0, [])] * 2
    assert whitening.whiten(vectors.limit(0)).count() == 0
