"""Scans of the landed header and log feeds, the chain tip and the node view.

Header rows are observations: a height can be observed several times, forks
carry two hashes, and rows may land late.  ``observed_seq`` orders them, so
the node's current view of a height is its observation with the highest
``observed_seq``.  Every function is a lazy DataFrame transformation; the tip
enters other plans as a scalar subquery, not as a driver-side value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainkeep.schemas import TRANSFER_TOPIC

NODE_VIEW_COLUMNS = ["number", "hash", "parent_hash", "epoch_s", "observed_seq"]


def _between(col: Column, a: int | None, b: int | None) -> Column:
    cond = F.lit(True)
    if a is not None:
        cond = cond & (col >= F.lit(a))
    if b is not None:
        cond = cond & (col <= F.lit(b))
    return cond


def scan_blocks(headers: DataFrame, a: int | None = None, b: int | None = None) -> DataFrame:
    """Header observations with ``a <= number <= b``; hashes lowercased, repeats kept."""
    return (headers.filter(_between(F.col("number"), a, b))
            .select("number", F.lower("hash").alias("hash"), F.lower("parent_hash").alias("parent_hash"),
                    "epoch_s", "observed_seq", "tip"))


def scan_logs_range(logs: DataFrame, a: int | None = None, b: int | None = None) -> DataFrame:
    """All landed logs with ``a <= block_number <= b``; hex lowercased, repeats kept."""
    return (logs.filter(_between(F.col("block_number"), a, b))
            .select("block_number", F.lower("block_hash").alias("block_hash"),
                    F.lower("tx_hash").alias("tx_hash"), "log_index", F.lower("address").alias("address"),
                    F.transform("topics", lambda t: F.lower(t)).alias("topics"),
                    F.lower("data").alias("data"), "removed", "observed_seq"))


def is_transfer_topic(topics: Column) -> Column:
    """First topic equals the Transfer signature (any case); False without topics."""
    return F.coalesce(F.lower(F.get(topics, 0)) == F.lit(TRANSFER_TOPIC), F.lit(False))


def scan_transfer_logs(logs: DataFrame, a: int | None = None, b: int | None = None) -> DataFrame:
    """Logs of the range whose first topic is Transfer, any topic count (ERC-721 too)."""
    return scan_logs_range(logs, a, b).filter(is_transfer_topic(F.col("topics")))


def chain_tip(headers: DataFrame) -> DataFrame:
    """One row ``tip``: the tip of the latest observation that carries one.

    The last value seen, not the maximum; no row when no observation has a tip.
    """
    return (headers.filter(F.col("tip").isNotNull())
            .agg(F.max_by("tip", "observed_seq").alias("tip"))
            .filter(F.col("tip").isNotNull()))


def latest_observations(headers: DataFrame) -> DataFrame:
    """The highest-``observed_seq`` observation of every height, hashes lowercased.

    Partial aggregation runs before the shuffle, so a height observed many times
    costs one row per map task.
    """
    best = (headers.groupBy("number")
            .agg(F.max_by(F.struct(F.lower("hash").alias("hash"),
                                   F.lower("parent_hash").alias("parent_hash"),
                                   "epoch_s", "observed_seq"), "observed_seq").alias("v")))
    return best.select("number", "v.hash", "v.parent_hash", "v.epoch_s", "v.observed_seq")


def node_view(headers: DataFrame, tip: Column | None = None) -> DataFrame:
    """The node's current block per height, for heights at or below the chain tip.

    ``tip`` may be given as a column (a literal or a scalar subquery); by default
    it is ``chain_tip(headers)`` as a scalar subquery.  Empty when there is no tip.
    """
    if tip is None:
        tip = chain_tip(headers).scalar()
    return latest_observations(headers).filter(F.col("number") <= tip)


def confirmed_range(view: DataFrame, tip: Column, start: int | Column | None,
                    depth: int) -> DataFrame:
    """Node-view rows with ``start <= number <= tip - depth``; gaps stay gaps."""
    cond = F.col("number") <= tip - F.lit(depth)
    if start is not None:
        start_col = start if isinstance(start, Column) else F.lit(start)
        cond = cond & (F.col("number") >= start_col)
    return view.filter(cond)


def block_logs(view: DataFrame, logs: DataFrame) -> DataFrame:
    """Logs that belong to node-view blocks: same number and hash, not removed.

    A NULL ``block_hash`` never matches.  Repeats are kept; callers deduplicate
    on the key they need.
    """
    blocks = view.select(F.col("number").alias("block_number"), F.col("hash").alias("_view_hash"))
    live = logs.filter(F.col("removed").isNull() | ~F.col("removed"))
    return (live.join(blocks, (live.block_number == blocks.block_number)
                      & (F.lower(live.block_hash) == blocks._view_hash), "left_semi"))
