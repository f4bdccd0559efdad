"""Point lookups, pages and counts over the stored tables.

Lookups take a DataFrame of keys, so one job answers any number of them with
a semi-join (broadcast by AQE when the key set is small, shuffled otherwise).
Stored exact repeats count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainkeep.schemas import BLOCK_READ_COLUMNS, TRANSFER_READ_COLUMNS


def distinct_blocks(blocks: DataFrame) -> DataFrame:
    """Stored blocks with exact repeats collapsed (rows equal in id are copies)."""
    return blocks.dropDuplicates(["id"])


def distinct_transfers(transfers: DataFrame) -> DataFrame:
    """Stored transfers, one per (tx_hash, log_index) (rows equal in key are copies)."""
    return transfers.dropDuplicates(["tx_hash", "log_index"])


def get_blocks_by_id(blocks: DataFrame, ids: DataFrame) -> DataFrame:
    keys = ids.select("id").distinct()
    return distinct_blocks(blocks.join(keys, "id", "left_semi")).select(*BLOCK_READ_COLUMNS)


def get_blocks_by_hash(blocks: DataFrame, hashes: DataFrame) -> DataFrame:
    keys = hashes.select(F.lower("hash").alias("_k")).distinct()
    hit = blocks.join(keys, F.lower(blocks.hash) == keys._k, "left_semi")
    return distinct_blocks(hit).select(*BLOCK_READ_COLUMNS)


def get_blocks_by_number(blocks: DataFrame, numbers: DataFrame) -> DataFrame:
    """The canonical rows at each requested height (both, where a crash left two)."""
    keys = numbers.select("number").distinct()
    hit = blocks.filter(F.col("is_canonical")).join(keys, "number", "left_semi")
    return distinct_blocks(hit).select(*BLOCK_READ_COLUMNS)


def _canonical(rows: DataFrame, canonical_only: bool) -> DataFrame:
    return rows.filter("is_canonical") if canonical_only else rows


def get_transfers(transfers: DataFrame, keys: DataFrame, canonical_only: bool = False) -> DataFrame:
    """Stored transfers by (tx_hash any case, log_index), orphans included unless ``canonical_only``."""
    transfers = _canonical(transfers, canonical_only)
    k = keys.select(F.lower("tx_hash").alias("_tx"), F.col("log_index").alias("_li")).distinct()
    hit = transfers.join(k, (F.lower(transfers.tx_hash) == k._tx) & (transfers.log_index == k._li),
                         "left_semi")
    return distinct_transfers(hit).select(*TRANSFER_READ_COLUMNS)


def list_blocks(blocks: DataFrame, limit: int, offset: int = 0) -> DataFrame:
    """Canonical blocks newest first (ties by hash), positions offset+1..offset+limit.

    ``orderBy().offset().limit()`` plans as a top-k, not a full sort.
    """
    if limit <= 0:
        return blocks.sparkSession.createDataFrame(
            [], "id bigint, hash string, number bigint, parent_hash string, "
                "timestamp timestamp_ntz, position bigint")
    canon = distinct_blocks(blocks.filter(F.col("is_canonical"))).select(*BLOCK_READ_COLUMNS)
    page = canon.orderBy(F.desc("number"), F.asc("hash")).offset(offset).limit(limit)
    w = Window.orderBy(F.desc("number"), F.asc("hash"))
    return page.withColumn("position", (F.row_number().over(w) + F.lit(offset)).cast("bigint"))


def list_transfers_by_tx(transfers: DataFrame, tx_hashes: DataFrame, limit: int,
                         offset: int = 0, canonical_only: bool = False) -> DataFrame:
    """Per requested transaction, its transfers by log_index at positions offset+1..offset+limit."""
    transfers = _canonical(transfers, canonical_only)
    keys = tx_hashes.select(F.lower("tx_hash").alias("_tx")).distinct()
    hit = distinct_transfers(transfers.join(keys, F.lower(transfers.tx_hash) == keys._tx, "left_semi"))
    w = Window.partitionBy(F.lower("tx_hash")).orderBy("log_index")
    ranked = hit.select(*TRANSFER_READ_COLUMNS, F.row_number().over(w).cast("bigint").alias("position"))
    return ranked.filter((F.col("position") > offset) & (F.col("position") <= offset + limit))


def count_blocks(blocks: DataFrame) -> DataFrame:
    return blocks.agg(F.count_distinct("id").cast("bigint").alias("blocks"))


def count_transfers(transfers: DataFrame) -> DataFrame:
    return transfers.agg(F.count_distinct("tx_hash", "log_index").cast("bigint").alias("transfers"))


def latest_block_number(blocks: DataFrame) -> DataFrame:
    """Highest canonical height; no row (not a NULL row) when there is none."""
    return (blocks.filter(F.col("is_canonical")).agg(F.max("number").alias("number"))
            .filter(F.col("number").isNotNull()))


def latest_processed_block(blocks: DataFrame) -> DataFrame:
    """The checkpoint: highest canonical height whose processing finished."""
    return latest_block_number(blocks.filter(F.col("processed_at").isNotNull()))


def transfers_per_block(blocks: DataFrame, transfers: DataFrame) -> DataFrame:
    """Canonical transfers per canonical block, zero included.

    Two partial aggregations: copies collapse per (height, key) before the
    first shuffle, and each map task sends one count per height to the
    second, so a height holding most transfers never lands whole on one task.
    """
    t = (transfers.filter(F.col("is_canonical"))
         .select(F.col("block_number").alias("number"), "tx_hash", "log_index").distinct()
         .groupBy("number").agg(F.count("*").alias("transfers")))
    b = blocks.filter(F.col("is_canonical")).select("hash", "number").distinct()
    return (b.join(t, "number", "left")
            .select("hash", "number", F.coalesce("transfers", F.lit(0)).cast("bigint").alias("transfers")))
