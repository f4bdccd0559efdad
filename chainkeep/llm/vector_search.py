"""Exact top-k inner product search with cover trees over queries and data.

The top of the tree is a fixed number of pivot vectors.  Every vector belongs
to its nearest pivot; with the cell's covering radius, Cauchy-Schwarz bounds the
score that a query can reach there.  Each query is searched in the cell with the
highest bound first; its kth score then rules out all cells whose bound is
lower.  Inside a cell, queries and data each form a cover tree, and pairs of
nodes are left out when their covering radii cannot beat the query group's worst
kth score.  Bounds only skip what cannot win, so results are exact.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainkeep.session import materialize

TOP = 5
#: Top-level cells, vectors of one cell that a task searches at once, queries likewise, and the size of a leaf.
PIVOTS = 64
SHARD = 8192
QUERY_BATCH = 1024
LEAF = 256
RESULT = "query_id bigint, vec_id bigint, score bigint"


class CoverTree:
    """Nodes hold a centre, the radius that covers their points, and either children or point numbers."""

    def __init__(self, points: np.ndarray, at: np.ndarray | None = None):
        self.at = np.arange(len(points)) if at is None else at
        own = points[self.at]
        self.centre = own[0]
        far = np.sqrt(((own - self.centre) ** 2).sum(axis=1))
        self.radius, self.norm = far.max(), np.sqrt((self.centre ** 2).sum())
        self.children: list[CoverTree] = []
        if len(own) <= LEAF or self.radius == 0:
            return
        # Centres more than half a radius apart cover the points at the next level.
        nearest, owner, centres = far.copy(), np.zeros(len(own), int), 1
        while nearest.max() > self.radius / 2 and centres < len(own) // (LEAF // 8):
            d = np.sqrt(((own - own[nearest.argmax()]) ** 2).sum(axis=1))
            closer = d < nearest
            nearest[closer], owner[closer] = d[closer], centres
            centres += 1
        parts = [self.at[owner == c] for c in range(centres)]
        if max(map(len, parts)) < len(own):
            self.children = [CoverTree(points, p) for p in parts if len(p)]

    def bound(self, other: "CoverTree") -> float:
        """No inner product between the two nodes' points is higher."""
        return (self.centre @ other.centre + self.norm * other.radius + other.norm * self.radius + self.radius * other.radius)


def search(queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of the k best data vectors of each query, itself excepted; ties go to smaller ids."""
    order = np.argsort(ids, kind="stable")
    data, ids = data[order], ids[order]
    scores = np.full((len(queries), k), -np.inf)
    best = np.full((len(queries), k), np.iinfo(np.int64).max)
    stack = [(CoverTree(queries), CoverTree(data))]
    while stack:
        q, d = stack.pop()
        if q.bound(d) + 1e-6 < scores[q.at, -1].min():
            continue
        if q.children and (not d.children or q.radius > d.radius):
            stack += [(c, d) for c in q.children]
        elif d.children:
            stack += sorted(((q, c) for c in d.children), key=lambda pair: pair[0].bound(pair[1]))
        else:
            found = queries[q.at] @ data[d.at].T
            found[query_ids[q.at][:, None] == ids[d.at][None, :]] = -np.inf
            if found.shape[1] > 4 * k:  # what is under a row's kth score cannot enter
                floor = -np.partition(-found, k - 1, axis=1)[:, k - 1].max()
                keep = (found >= floor).any(axis=0)
                found, at = found[:, keep], d.at[keep]
            else:
                at = d.at
            both = np.hstack([scores[q.at], found])
            names = np.hstack([best[q.at], np.broadcast_to(ids[at], found.shape)])
            rank = np.lexsort((names, -both), axis=1)[:, :k]
            scores[q.at] = np.take_along_axis(both, rank, axis=1)
            best[q.at] = np.take_along_axis(names, rank, axis=1)
    return scores, best


def _best(found: DataFrame, k: int) -> DataFrame:
    """The k best rows of each query, kept as a short list while they are gathered."""
    rows = found.groupBy("query_id").agg(F.collect_list(F.struct((-F.col("score")).alias("low"), "vec_id")).alias("all"))
    top = rows.select("query_id", F.posexplode(F.slice(F.array_sort(F.array_distinct("all")), 1, k)).alias("rank", "hit"))
    return top.select("query_id", (F.col("rank") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.low")).alias("score"))


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = TOP, pivots: int = PIVOTS, shard: int = SHARD) -> DataFrame:
    """For each query the k vectors with the highest inner product: query_id, rank (from 1), vec_id, score.

    Both tables have vec_id and v, an array of whole numbers stored as doubles.
    A query never finds a vector with its own id; of rows repeated exactly, one
    counts.  Vectors are compared with vectors of equal length.  Rows with a
    null id or vector take no part; an empty side gives an empty result.
    """
    key = F.xxhash64("vec_id", "v")
    usable = F.col("vec_id").isNotNull() & F.col("v").isNotNull()
    vectors, queries = vectors.filter(usable).select("vec_id", "v"), queries.filter(usable).select("vec_id", "v")
    # One vector for each slot of a hash: a sample of fixed size.
    chosen = (vectors.groupBy(F.size("v").alias("n"), F.pmod(key, F.lit(pivots)).alias("slot")).agg(F.min_by("v", key).alias("v")).collect())
    tops = {}
    for n in {r["n"] for r in chosen}:
        tops[n] = np.unique(np.array([r["v"] for r in chosen if r["n"] == n], np.float64).reshape(-1, n), axis=0)

    @F.pandas_udf("cell int, far double")
    def nearest(v: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(v), 2))
        sizes = v.map(len).to_numpy()
        for n in np.unique(sizes):
            mine = np.flatnonzero(sizes == n)
            x = np.array(list(v.iloc[mine]), np.float64).reshape(-1, n)
            square = (x ** 2).sum(axis=1)[:, None] - 2 * x @ tops[n].T + (tops[n] ** 2).sum(axis=1)[None, :]
            out[mine, 0], out[mine, 1] = square.argmin(axis=1), np.sqrt(np.maximum(square.min(axis=1), 0))
        return pd.DataFrame({"cell": out[:, 0].astype("int32"), "far": out[:, 1]})

    # Copies of a row would take places among the k best of their shard.
    placed = materialize(vectors.distinct().select("vec_id", "v", F.size("v").alias("n"), nearest("v").alias("at"))
                         .select("vec_id", "v", "n", "at.*"), "cells")
    cells = {(r["n"], r["cell"]): (r["far"], r["rows"]) for r in
             placed.groupBy("n", "cell").agg(F.max("far").alias("far"), F.count("*").alias("rows")).collect()}
    shards = F.create_map(*[x for (n, c), (_, rows) in cells.items() for x in (F.lit(f"{n}:{c}"), F.lit(-(-rows // shard)))]) if cells else None
    if shards is None:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    name = F.concat_ws(":", "n", "cell")
    data = placed.select("n", "cell", F.pmod(F.xxhash64("vec_id"), shards[name]).cast("int").alias("shard"), "vec_id", "v")

    @F.pandas_udf("array<struct<cell int, bound double>>")
    def reach(v: pd.Series) -> pd.Series:
        out = []
        for x in v:
            mine = [(c, far) for (n, c), (far, _) in cells.items() if n == len(x)]
            x = np.asarray(x, np.float64)
            at = tops[len(x)][[c for c, _ in mine]] @ x + np.sqrt(x @ x) * np.array([far for _, far in mine]) if mine else []
            out.append(sorted(({"cell": c, "bound": float(b) + 1e-6} for (c, _), b in zip(mine, at)), key=lambda r: -r["bound"]))
        return pd.Series(out)

    def searched(sent: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if sent.empty or held.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        stack = lambda rows: np.array(list(rows["v"]), np.float64).reshape(len(rows), -1)
        names = sent["vec_id"].to_numpy()
        scores, best = search(stack(sent), names, stack(held), held["vec_id"].to_numpy(), k)
        ok = np.isfinite(scores)
        return pd.DataFrame({"query_id": np.repeat(names, ok.sum(axis=1)), "vec_id": best[ok], "score": scores[ok].astype("int64")})

    def visit(wanted: DataFrame) -> DataFrame:
        """Search each query (n, cell, vec_id, v) in all shards of its cell."""
        spread = wanted.withColumn("shard", F.explode(F.sequence(F.lit(0), (shards[name] - 1).cast("int"))))
        batch = F.pmod(F.xxhash64("vec_id"), F.lit(batches)).cast("int").alias("batch")
        held = data.withColumn("batch", F.explode(F.sequence(F.lit(0), F.lit(batches - 1))))
        keys = ["n", "cell", "shard", "batch"]
        return (spread.select("n", "cell", "shard", batch, "vec_id", "v").groupBy(*keys)
                .cogroup(held.groupBy(*keys)).applyInPandas(searched, RESULT))

    asked = materialize(queries.distinct().select("vec_id", "v", F.size("v").alias("n"), reach("v").alias("cells")), "queries")
    batches = max(1, -(-asked.count() // (QUERY_BATCH * 16)))
    first = materialize(visit(asked.select("n", F.col("cells")[0]["cell"].alias("cell"), "vec_id", "v").filter("cell is not null")), "first")
    worst = first.groupBy("query_id").agg(F.array_sort(F.collect_list(-F.col("score"))).alias("low")).select(
        "query_id", F.when(F.size("low") >= k, -F.try_element_at("low", F.lit(k))).alias("worst"))
    rest = (asked.join(worst, asked.vec_id == worst.query_id, "left")
            .select("n", "vec_id", "v", "worst", F.posexplode("cells").alias("place", "c"))
            .filter((F.col("place") > 0) & (F.col("worst").isNull() | (F.col("c.bound") >= F.col("worst"))))
            .select("n", "c.cell", "vec_id", "v"))
    return _best(first.unionByName(visit(rest)), k)


def embedding_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others, components in steps of 1/256."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = rows.filter(finite).select("vec_id", F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * 256).cast("double")).alias("v"))
    return top_matches(whole, whole.filter("vec_id % 50 = 0"))
