"""Near-duplicate groups by SimHash fingerprints.

A fingerprint has a bit for each of 64 votes over the text's word shingles, so
texts that share most shingles differ in few bits.  To find all pairs within
``max_bits``, a fingerprint is cut into ``max_bits + 3`` blocks: a close pair
agrees in three of them at least, so it meets under one of the 20 choices of
three blocks.  Fingerprints that meet are compared by their Hamming distance.
Equal fingerprints are compared once, and what a large meeting returns is the
links that hold its groups together, not its pairs.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from xxhash import xxh64_digest

from chainkeep.llm.components import components
from chainkeep.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 3
SHARED_BLOCKS = 3
#: Fingerprints of a meeting that are compared in one piece.
SHARD = 4096


def simhash(text: bytes | None, words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one UTF-8 text as a signed 64-bit number; 0 without words."""
    found = (text or b"").lower().split()
    if not found:
        return 0
    grams = map(b" ".join, zip(*(found[i:] for i in range(words)))) if len(found) > words else [b" ".join(found)]
    hashes = np.frombuffer(b"".join(map(xxh64_digest, grams, repeat(42))), np.uint8).reshape(-1, 8)
    votes = sum(np.unpackbits(hashes[i:i + 65536], axis=1).sum(axis=0, dtype=np.int64) for i in range(0, len(hashes), 65536))
    return int(np.packbits(2 * votes > len(hashes)).view(">i8")[0])


def fingerprint(words: int = SHINGLE_WORDS):
    """A column function over UTF-8 texts."""
    @F.pandas_udf("bigint")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, words) for t in texts], dtype="int64")
    return hashed


def spanning_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links within ``max_bits`` that connect all fingerprints which such links connect."""
    rest, links = np.unique(prints), []
    while len(rest) > 1:
        queue, rest = [rest[-1]], rest[:-1]
        while queue and len(rest):
            at = queue.pop()
            near = np.bitwise_count((rest ^ at).view(np.uint64)) <= max_bits
            if near.any():
                links += [(int(at), int(x)) for x in rest[near]]
                queue.extend(rest[near])
                rest = rest[~near]
    return links


def close_links(prints: DataFrame, max_bits: int = MAX_BITS, shard: int = SHARD) -> DataFrame:
    """Distinct fingerprints (column fingerprint) to links (a, b) that connect all close ones."""
    edges = np.linspace(0, 64, max_bits + SHARED_BLOCKS + 1).round().astype(int)
    blocks = [((1 << int(hi)) - 1) ^ ((1 << int(lo)) - 1) for lo, hi in zip(edges, edges[1:])]
    masks = [int(np.uint64(sum(c)).astype(np.int64)) for c in combinations(blocks, SHARED_BLOCKS)]
    keys = F.array(*[F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
                     for i, m in enumerate(masks)])
    met = prints.select("fingerprint", F.explode(keys).alias("key")).select("fingerprint", "key.*")
    sizes = met.groupBy("choice", "bits").agg(F.count("*").alias("n")).filter("n > 1")
    # A large meeting is dealt into shards, and every two shards are compared.
    shards = F.ceil(F.col("n") / shard).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), shards).cast("int")
    dealt = (met.join(sizes, ["choice", "bits"])
             .select("choice", "bits", "fingerprint", own.alias("own"), F.explode(F.sequence(F.lit(0), shards - 1)).alias("other")))
    groups = (dealt.groupBy("choice", "bits", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"))
              .agg(F.collect_list("fingerprint").alias("prints")))

    @F.pandas_udf("array<struct<a bigint, b bigint>>")
    def linked(groups: pd.Series) -> pd.Series:
        return pd.Series([[{"a": a, "b": b} for a, b in spanning_links(np.asarray(g), max_bits)] for g in groups])

    return groups.select(F.explode(linked("prints")).alias("link")).select("link.*").distinct()


def near_duplicate_groups(docs: DataFrame, keep: dict[str, F.Column], words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                          doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each row of ``docs``: the columns ``keep`` names, fingerprint, component_id.

    component_id is the smallest ``doc_id`` that links reach, the row's own
    included, and null if all of them are null.  Null and empty texts have the
    fingerprint 0 and are linked like others; repeated rows share a group.
    """
    rows = materialize(docs.select(F.col(doc_id).alias("id"), F.struct(*[c.alias(n) for n, c in keep.items()]).alias("kept"),
                                   fingerprint(words)(F.col(text).cast("binary")).alias("fingerprint")), "fingerprints")
    classes = rows.groupBy("fingerprint").agg(F.min("id").alias("id"))
    roots = components(close_links(classes.select("fingerprint"), max_bits))
    rooted = (classes.join(roots, classes.fingerprint == roots.node, "left")
              .select("fingerprint", "id", F.coalesce("root", "fingerprint").alias("root")))
    lowest = rooted.groupBy("root").agg(F.min("id").alias("component_id"))
    named = rooted.join(lowest, "root").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select("kept.*", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Keep one document of each group: the smallest doc_id, one row of it.

    Rows are told apart by a 64-bit hash of doc_id and text.
    """
    key = F.xxhash64("doc_id", "text")
    groups = near_duplicate_groups(docs, {"doc_id": F.col("doc_id"), "row_key": key}, words, max_bits)
    best = groups.groupBy("component_id", F.when(F.col("component_id").isNull(), F.col("fingerprint")).alias("null_group")).agg(
        F.min_by("row_key", F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("row_key")).select("row_key").distinct()
    once = Window.partitionBy("row_key").orderBy("row_key")
    return (docs.select(F.struct("*").alias("row"), key.alias("row_key")).join(best, "row_key")
            .withColumn("nth", F.row_number().over(once)).filter("nth = 1").select("row.*"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (hex) and near-duplicate group of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    groups = near_duplicate_groups(docs, {"doc_id": F.col("doc_id")})
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
