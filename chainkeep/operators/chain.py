"""Chain-shape checks: linkage, reorg detection, common ancestor, audits.

Everything is an equi-join on height (``number`` against ``number - 1``);
there is no graph traversal and no global window over blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainkeep.operators.lookups import latest_processed_block
from chainkeep.schemas import ANCESTOR_SEARCH_DEPTH
from chainkeep.sources.feeds import block_logs


class AncestorNotFound(RuntimeError):
    """No common ancestor within the search window, or a height is missing above it."""


def canonical_hashes_by_height(blocks: DataFrame) -> DataFrame:
    """``number, hashes``: the set of lowercased canonical hashes at each stored height."""
    return (blocks.filter(F.col("is_canonical"))
            .groupBy("number").agg(F.collect_set(F.lower("hash")).alias("hashes")))


def detect_reorg(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Batch blocks whose parent does not match the block one height below.

    ``prev`` is the batch block at ``n - 1`` when there is one, else the stored
    canonical rows at ``n - 1``; without either the check is skipped (gaps pass).
    Output: ``number, parent_hash, prev_from_batch``.  Only equi-joins on
    height and fixed-width flags: no per-height lists are built.
    """
    b = batch.select("number", F.lower("parent_hash").alias("parent_hash"))
    prev_batch = batch.select((F.col("number") + 1).alias("number"), F.lower("hash").alias("_bprev"))
    canon = stored.filter(F.col("is_canonical")).select((F.col("number") + 1).alias("number"),
                                                        F.lower("hash").alias("_shash"))
    stored_heights = canon.select("number").distinct().withColumn("_sprev", F.lit(True))
    stored_links = (canon.select("number", F.col("_shash").alias("parent_hash")).distinct()
                    .withColumn("_slink", F.lit(True)))
    j = (b.join(prev_batch, "number", "left")
         .join(stored_heights, "number", "left")
         .join(stored_links, ["number", "parent_hash"], "left"))
    from_batch = F.col("_bprev").isNotNull()
    flagged = (F.when(from_batch, F.col("parent_hash") != F.col("_bprev"))
               .when(F.col("_sprev").isNotNull(), F.col("_slink").isNull())
               .otherwise(F.lit(False)))
    return (j.filter(F.coalesce(flagged, F.lit(False)))
            .select("number", "parent_hash", from_batch.alias("prev_from_batch")))


def replaced_blocks(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Stored canonical blocks whose height has another hash in ``batch``."""
    node = batch.select("number", F.lower("hash").alias("_node_hash"))
    return (stored.filter("is_canonical").join(node, "number")
            .filter(F.lower("hash") != F.col("_node_hash")).drop("_node_hash"))


def ancestor_search(spark: SparkSession, view: DataFrame, stored: DataFrame, n: int,
                    max_depth: int = ANCESTOR_SEARCH_DEPTH) -> DataFrame:
    """One row describing the common-ancestor search below height ``n``.

    Columns ``n, ancestor, top_missing``: the highest height in
    ``[n - max_depth - 1, n - 1]`` where a stored canonical hash equals the
    node-view hash, and the highest height of that window missing on either
    side.  The window has a fixed size, so both sides are small.
    """
    lo, hi = max(n - max_depth - 1, 0), n - 1
    heights = spark.range(lo, hi + 1).select(F.col("id").alias("number"))
    s = canonical_hashes_by_height(stored.filter(F.col("number").between(lo, hi)))
    v = view.filter(F.col("number").between(lo, hi)).select("number", F.col("hash").alias("node_hash"))
    j = heights.join(F.broadcast(s), "number", "left").join(F.broadcast(v), "number", "left")
    match = F.coalesce(F.array_contains("hashes", F.lower("node_hash")), F.lit(False))
    missing = F.col("hashes").isNull() | F.col("node_hash").isNull()
    return j.agg(F.lit(n).cast("bigint").alias("n"),
                 F.max(F.when(match, F.col("number"))).alias("ancestor"),
                 F.max(F.when(missing, F.col("number"))).alias("top_missing"))


def find_common_ancestor(spark: SparkSession, view: DataFrame, stored: DataFrame, n: int,
                         max_depth: int = ANCESTOR_SEARCH_DEPTH) -> int:
    """The common ancestor below ``n``; raises ``AncestorNotFound`` when there is none."""
    row = ancestor_search(spark, view, stored, n, max_depth).first()
    ancestor, top_missing = row["ancestor"], row["top_missing"]
    if ancestor is None:
        raise AncestorNotFound(f"no common ancestor within {max_depth + 1} heights below {n}")
    if top_missing is not None and top_missing > ancestor:
        raise AncestorNotFound(f"height {top_missing} between ancestor {ancestor} and {n} is missing")
    return int(ancestor)


def stored_node_mismatch(blocks: DataFrame, view: DataFrame) -> DataFrame:
    """Heights where no stored canonical hash equals the node-view hash.

    Output ``number, node_hash, stored_canonical`` (distinct canonical rows there).
    """
    v = view.select("number", F.lower("hash").alias("node_hash"))
    canon = (blocks.filter(F.col("is_canonical")).dropDuplicates(["id"])
             .select("number", F.lower("hash").alias("_h")))
    flagged = canon.join(v, "number").withColumn("_match", (F.col("_h") == F.col("node_hash")).cast("int"))
    per_height = (flagged.groupBy("number", "node_hash")
                  .agg(F.count("*").alias("stored_canonical"), F.max("_match").alias("_any")))
    return (per_height.filter(F.col("_any") == 0)
            .select("number", "node_hash", F.col("stored_canonical").cast("bigint")))


def chain_linkage_audit(blocks: DataFrame) -> DataFrame:
    """Broken parent links, gaps and doubled heights among stored canonical blocks.

    Output ``number, hash, issue`` with issue ``parent_mismatch``, ``gap_before``
    or ``two_canonical``; no rows for a linked chain.  Equi-joins on height
    and per-height counts only.
    """
    c = (blocks.filter(F.col("is_canonical")).dropDuplicates(["id"])
         .select("number", F.lower("hash").alias("hash"), F.lower("parent_hash").alias("parent_hash")))
    rows_here = c.groupBy("number").agg(F.count("*").alias("rows_here"))
    prev_heights = c.select((F.col("number") + 1).alias("number")).distinct().withColumn("_prev", F.lit(True))
    links = (c.select((F.col("number") + 1).alias("number"), F.col("hash").alias("parent_hash")).distinct()
             .withColumn("_link", F.lit(True)))
    lowest = c.agg(F.min("number")).scalar()
    j = (c.join(rows_here, "number", "left").join(prev_heights, "number", "left")
         .join(links, ["number", "parent_hash"], "left"))
    issue = F.array_compact(F.array(
        F.when(F.col("_prev").isNotNull() & F.col("_link").isNull(), F.lit("parent_mismatch")),
        F.when(F.col("_prev").isNull() & (F.col("number") != lowest), F.lit("gap_before")),
        F.when(F.col("rows_here") >= 2, F.lit("two_canonical")),
    ))
    return j.select("number", "hash", F.explode(issue).alias("issue")).distinct()


def stale_height_transfers(transfers: DataFrame, view: DataFrame, logs: DataFrame) -> DataFrame:
    """Canonical transfers stored at another height than where the node now has the log.

    Output ``tx_hash, log_index, stored_block_number, node_block_number``
    (the lowest node-view height carrying the key).
    """
    node = (block_logs(view, logs)
            .groupBy(F.lower("tx_hash").alias("tx_hash"), "log_index")
            .agg(F.min("block_number").alias("node_block_number")))
    t = (transfers.filter(F.col("is_canonical")).dropDuplicates(["tx_hash", "log_index"])
         .select(F.lower("tx_hash").alias("tx_hash"), "log_index",
                 F.col("block_number").alias("stored_block_number")))
    return (t.join(node, ["tx_hash", "log_index"])
            .filter(F.col("stored_block_number") != F.col("node_block_number"))
            .select("tx_hash", "log_index", "stored_block_number", "node_block_number"))


def resume_range(blocks: DataFrame, tip: DataFrame, start_block: int, depth: int) -> DataFrame:
    """One row ``start_height, end_height`` for a restart; no row without a tip.

    ``start_height`` is checkpoint + 1 (a checkpoint of 0 counts as none), else
    ``start_block``; ``end_height`` is ``tip - depth``.
    """
    checkpoint = F.nullif(latest_processed_block(blocks).agg(F.max("number")).scalar(), F.lit(0))
    return tip.select(F.coalesce(checkpoint + 1, F.lit(start_block)).cast("bigint").alias("start_height"),
                      (F.col("tip") - F.lit(depth)).cast("bigint").alias("end_height"))


def tip_column(tip: DataFrame) -> Column:
    """A one-row ``tip`` DataFrame as a scalar subquery column."""
    return tip.select("tip").scalar()
