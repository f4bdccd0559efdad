"""Whitening of vectors: principal components scaled to unit variance.

Sums and products of the vectors are added up per task, so that only matrices of
the vectors' length reach the driver.  The covariance's eigenvectors are found
in 32-bit floats and corrected by the iteration of Ogita and Aishima, which needs
matrix products only, in the longest floats the machine has.  It converges
quadratically while eigenvalues are apart.  Where some are too close to tell,
their common space is right but the vectors within it are not: a small problem,
shifted by the cluster's mean so that the differences count, sets them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainkeep.session import materialize

COMPONENTS = 8
#: Components with less than this part of the largest variance have none to scale.
FLAT = 1e-12
PASSES = 20


def refined_eigenvectors(matrix: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (falling) and eigenvectors of a symmetric matrix, from approximate eigenvectors."""
    a, x = matrix.astype(np.longdouble), found.astype(np.longdouble)
    size, one = np.sqrt((a * a).sum()), np.eye(len(a))
    rounding = np.finfo(np.longdouble).eps * size * len(a) ** 1.5
    for _ in range(PASSES):
        r = one - x.T @ x
        s = x.T @ a @ x
        values = np.diag(s) / (1 - np.diag(r))
        order = np.argsort(-values, kind="stable")
        x, r, s, values = x[:, order], r[np.ix_(order, order)], s[np.ix_(order, order)], values[order]
        wrong = np.sqrt(((s - np.diag(values)) ** 2).sum()) + size * np.sqrt((r * r).sum())
        if wrong <= 4 * rounding:
            break
        gap = values[None, :] - values[:, None]
        apart = np.abs(gap) > 2 * wrong
        x = x + x @ np.where(apart, (s + values[None, :] * r) / np.where(apart, gap, 1), r / 2)
        for near in np.split(np.arange(len(a)), np.flatnonzero(values[:-1] - values[1:] > 2 * wrong) + 1):
            if len(near) > 1:
                own = x[:, near]
                rest = own.T @ (a @ own - own * values[near].mean())
                x[:, near] = own @ np.linalg.eigh(rest.astype(np.float64))[1][:, ::-1]
        x = x + x @ (one - x.T @ x) / 2  # the small problems are solved in 64 bits
    return values.astype(np.float64), x.astype(np.float64)


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors to double precision, largest first."""
    scale = np.abs(covariance).max() or 1.0
    values, vectors = refined_eigenvectors(covariance / scale, np.linalg.eigh((covariance / scale).astype(np.float32))[1])
    return values * scale, vectors


def _totals(vectors: DataFrame, measure) -> dict[int, np.ndarray]:
    """For each length of vector, the sum of ``measure`` (rows of vectors to an array) over all of them."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for n, same in batch["v"].groupby(batch["v"].map(len)):
                sums[n] = sums.get(n, 0) + measure(np.stack(list(same)))
        for n, total in sums.items():
            yield pd.DataFrame({"n": n, "at": range(total.size), "total": total.ravel()})
    parts = vectors.select("v").mapInPandas(run, "n int, at int, total double").groupBy("n", "at").agg(F.sum("total").alias("total"))
    found = parts.toPandas().sort_values("at")
    return {int(n): rows["total"].to_numpy() for n, rows in found.groupby("n")}


def moments(vectors: DataFrame) -> dict[int, tuple[int, np.ndarray, np.ndarray]]:
    """For each length of the vectors ``v``: how many, their sum, and their covariance (divisor: how many).

    Sums of whole numbers are exact up to 2^53; vectors without entries don't count.
    """
    vectors = vectors.filter(F.size("v") > 0)
    sums = _totals(vectors, lambda x: np.r_[len(x), x.sum(axis=0)])
    means = {n: s[1:] / s[0] for n, s in sums.items()}

    def products(x: np.ndarray) -> np.ndarray:
        centred = x - means[x.shape[1]]
        return centred.T @ centred
    squares = _totals(vectors, products)
    return {n: (int(s[0]), s[1:], squares[n].reshape(n, n) / s[0]) for n, s in sums.items()}


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Vectors (vec_id, v) to their first whitened components: vec_id, n, deviation, whitened, explained, identity_error.

    ``v`` is an array of whole numbers stored as doubles.  ``whitened`` and
    ``explained`` (share of the total variance) list the components, largest
    first; those without variance are left out, so the lists are empty where
    all vectors are equal.  ``n`` counts the vectors, ``deviation`` is the
    squared distance from their mean times n^2 (null beyond 2^63), and
    ``identity_error`` tells how far the result's covariance is from the
    identity.  Vectors are whitened with those of equal length.  Null and empty
    vectors are left out; repeated rows count one by one.
    """
    vectors = vectors.filter(F.size("v") > 0).select("vec_id", "v")
    models = {}
    for length, (n, total, covariance) in moments(vectors).items():
        values, axes = principal_components(covariance)
        some = (values > FLAT * max(values[0], 1e-300)) & (np.arange(length) < components)
        models[length] = n, total, axes[:, some] / np.sqrt(values[some]), values[some] / np.trace(covariance) if some.any() else values[some]

    @F.pandas_udf("n bigint, deviation bigint, whitened array<double>, explained array<double>")
    def projected(v: pd.Series) -> pd.DataFrame:
        out = []
        for x in v:
            n, total, axes, explained = models[len(x)]
            far = n * x.astype(np.int64) - total.astype(np.int64)
            exact = int((far * far).sum()) if np.square(far, dtype=float).sum() < 2.0 ** 62 else sum(int(f) ** 2 for f in far)
            out.append((n, exact if exact < 1 << 63 else None, (x - total / n) @ axes, explained))
        found = pd.DataFrame(out, columns=["n", "deviation", "whitened", "explained"])
        return found.astype({"n": "int64", "deviation": "Int64"})

    rows = materialize(vectors.select("vec_id", F.size("v").alias("length"), projected("v").alias("p")), "whitened")
    errors = {}
    for length, (_, _, axes, _) in models.items():
        own = moments(rows.filter(F.col("length") == length).select(F.col("p.whitened").alias("v")))
        errors[length] = max((float(np.abs(c - np.eye(len(c))).max()) for _, _, c in own.values()), default=0.0)
    error = F.create_map(*[F.lit(x) for pair in errors.items() for x in pair])[F.col("length")] if errors else F.lit(0.0)
    return rows.select("vec_id", "p.*", error.alias("identity_error"))


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first eight whitened components of every embedding, one a row, entries in steps of 1/1024."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024).cast("double") + 100_000)
    found = whiten(rows.filter(finite).select("vec_id", steps.alias("v")))
    each = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "c")
    return (found.select("vec_id", "n", "deviation", "identity_error", each)
            .select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "c.whitened", "c.explained", "identity_error"))
