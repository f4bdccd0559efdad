"""Turning landed headers and logs into block rows and decoded transfers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainkeep.functions.amounts import hex_to_decimal
from chainkeep.sources.feeds import is_transfer_topic

_UNIX_EPOCH = dt.datetime(1970, 1, 1)


def epoch_to_utc(epoch_s: Column) -> Column:
    """Unix seconds as a zone-less UTC wall-clock time, whatever the session zone."""
    return F.timestamp_add("SECOND", epoch_s, F.lit(_UNIX_EPOCH).cast("timestamp_ntz"))


def project_block_headers(headers: DataFrame) -> DataFrame:
    """One block row ``(hash, number, parent_hash, timestamp)`` per distinct (hash, number)."""
    rows = headers.select(F.lower("hash").alias("hash"), "number",
                          F.lower("parent_hash").alias("parent_hash"),
                          epoch_to_utc(F.col("epoch_s")).alias("timestamp"))
    return rows.dropDuplicates(["hash", "number"])


def topic_address(topics: Column, i: int) -> Column:
    """The address in topic ``i``: its last 40 hex digits; high bytes are ignored."""
    return F.concat(F.lit("0x"), F.right(F.lower(F.get(topics, i)), F.lit(40)))


def decode_erc20_transfers(logs: DataFrame) -> DataFrame:
    """Transfer-signature logs with exactly three topics, decoded.

    Two- and four-topic logs (the latter ERC-721) are dropped without error.
    Exact repeats are kept; deduplication is the caller's choice of key.
    """
    topics = F.col("topics")
    return (logs.filter(is_transfer_topic(topics) & (F.size(topics) == 3))
            .select("block_number", F.lower("block_hash").alias("block_hash"),
                    F.lower("tx_hash").alias("tx_hash"), "log_index",
                    topic_address(topics, 1).alias("from_address"),
                    topic_address(topics, 2).alias("to_address"),
                    hex_to_decimal(F.col("data")).alias("value"),
                    F.lower("address").alias("token_address"),
                    "removed", "observed_seq"))


def decode_amounts(logs: DataFrame) -> DataFrame:
    """Every log with the exact unsigned value of its data as base-10 text.

    One row per (observed_seq, tx_hash, log_index); rows equal in that key are
    copies, so one is kept.
    """
    return (logs.dropDuplicates(["observed_seq", "tx_hash", "log_index"])
            .select("observed_seq", F.lower("tx_hash").alias("tx_hash"), "log_index",
                    hex_to_decimal(F.col("data")).alias("value")))
