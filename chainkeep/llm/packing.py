"""Batches of texts of similar length, with as little padding as a few buckets allow.

A global histogram of lengths goes to the driver; its number of cells has a
fixed bound.  Dynamic programming over it finds the bucket boundaries with the
least padding.  Inside a bucket, documents are dealt into shards, and each shard
is cut into batches whose padded size stays within the token budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chainkeep.llm import token_counts
from chainkeep.session import materialize

BUCKETS = 16
TOKEN_BUDGET = 1 << 16
#: Lengths up to this have a histogram cell each; beyond, a cell spans 1/1024 of its length at most.
EXACT = 1 << 10
#: Documents of one shard, on average.
SHARD = 20_000


def estimated_tokens(text: str = "text") -> Column:
    """A quarter of the UTF-8 bytes, rounded up: the usual estimate where exact counts are not at hand."""
    return F.ceil(F.octet_length(F.coalesce(F.col(text), F.lit(""))) / 4)


def _cell(length: Column) -> Column:
    """The upper end of a length's histogram cell."""
    size = F.greatest(F.lit(1), F.pow(2.0, F.floor(F.log2(F.greatest(length, F.lit(1)) / EXACT)))).cast("bigint")
    return (F.ceil(length / size) * size).cast("bigint")


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper ends of at most ``buckets`` buckets that minimise total padding; ``lengths`` ascend."""
    n, below = len(lengths), np.r_[0, np.cumsum(counts)].astype(float)
    cost = np.r_[0.0, np.full(n, np.inf)]
    cuts = []
    for _ in range(min(buckets, n)):
        new, cut = np.full(n + 1, np.inf), np.zeros(n + 1, int)
        new[0] = 0.0
        for j in range(1, n + 1):  # the last bucket holds cells i to j - 1, padded to the longest
            padded = cost[:j] + lengths[j - 1] * (below[j] - below[:j])
            cut[j] = padded.argmin()
            new[j] = padded[cut[j]]
        cost = new
        cuts.append(cut)
    ends, j = [], n
    for cut in reversed(cuts):
        if j == 0:
            break
        ends.append(int(lengths[j - 1]))
        j = cut[j]
    return ends[::-1]


def pack(rows: DataFrame, length: str = "n_tokens", order: Column | None = None, buckets: int = BUCKETS, budget: int = TOKEN_BUDGET) -> DataFrame:
    """``rows`` with bucket_tokens (the padded length), bucket, shard, batch and slot (place in the batch).

    A batch is named by bucket, shard and batch number.  Rows longer than the
    budget get a batch each.  Null lengths count as 0; columns of these names are
    replaced; an empty table stays empty.
    """
    size = F.coalesce(F.col(length), F.lit(0)).cast("bigint")
    seen = sorted((r["cell"], r["n"]) for r in rows.groupBy(_cell(size).alias("cell")).agg(F.count("*").alias("n")).collect())
    lengths, counts = np.array([c for c, _ in seen], np.int64), np.array([n for _, n in seen], np.int64)
    ends = best_boundaries(lengths, counts, buckets) or [0]
    held = np.bincount(np.searchsorted(ends, lengths), counts, len(ends))
    shards = F.array(*[F.lit(int(n) // SHARD + 1) for n in held])
    bucket = F.size(F.filter(F.array(*map(F.lit, ends)), lambda e: e < _cell(size)))
    dealt = rows.withColumn("bucket", bucket)
    dealt = dealt.withColumn("bucket_tokens", F.array(*map(F.lit, ends))[F.col("bucket")].cast("bigint"))
    dealt = dealt.withColumn("shard", F.floor(F.rand(7) * shards[F.col("bucket")]).cast("int"))
    place = F.row_number().over(Window.partitionBy("bucket", "shard").orderBy(size if order is None else order)) - 1
    room = F.greatest(F.lit(1), F.floor(F.lit(budget) / F.greatest("bucket_tokens", F.lit(1)))).cast("int")
    return dealt.withColumn("slot", place).withColumn("batch", F.floor(F.col("slot") / room).cast("int")).withColumn("slot", F.col("slot") % room)


def document_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket and batch of every document by its length in tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack(materialize(docs.select("doc_id", token_counts.token_count()("text").alias("n_tokens")), "lengths"))
