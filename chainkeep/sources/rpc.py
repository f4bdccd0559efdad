"""Parsing of raw JSON-RPC response lines landed one per row.

Each line is checked in the JVM: an empty body, a body that is not one JSON
object, an ``error`` member and a NULL ``result`` are told apart with
``json_object_keys`` and ``from_json`` against explicit schemas.  Good lines
become typed header or log rows; the others go to a quarantine with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainkeep.functions.amounts import hex_quantity_to_long

ENVELOPE = T.StructType([
    T.StructField("result", T.StringType()),
    T.StructField("error", T.StringType()),
])

BLOCK_RESULT = T.StructType([
    T.StructField("number", T.StringType()),
    T.StructField("hash", T.StringType()),
    T.StructField("parentHash", T.StringType()),
    T.StructField("timestamp", T.StringType()),
])

LOG_RESULT = T.ArrayType(T.StructType([
    T.StructField("blockNumber", T.StringType()),
    T.StructField("blockHash", T.StringType()),
    T.StructField("transactionHash", T.StringType()),
    T.StructField("logIndex", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("topics", T.ArrayType(T.StringType())),
    T.StructField("data", T.StringType()),
    T.StructField("removed", T.BooleanType()),
]))

QUARANTINE_COLUMNS = ["line_id", "method", "reason"]


def _envelope(lines: DataFrame) -> DataFrame:
    keys = F.json_object_keys("body")
    return lines.select("*", keys.alias("_keys"), F.from_json("body", ENVELOPE).alias("_env"))


def _one_value(body: Column) -> Column:
    """Whether nothing follows the JSON value that ``body`` starts with."""
    return F.coalesce(F.size(F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<string>")) == 1, F.lit(False))


def _base_reason(method_has_null_result: bool) -> Column:
    empty = F.col("body").isNull() | (F.trim(F.col("body")) == "")
    reason = (F.when(empty, "empty")
              .when(F.col("_keys").isNull() | ~_one_value(F.col("body")), "unparsable")
              .when(F.col("_env.error").isNotNull(), "error"))
    if method_has_null_result:
        reason = reason.when(F.col("_env.result").isNull(), "null_result")
    return reason


def parse_block_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``eth_getBlockByNumber`` lines -> (headers, quarantine).

    Headers: ``line_id, number, hash, parent_hash, epoch_s, landed_at``.
    """
    env = _envelope(lines.filter(F.col("method") == "eth_getBlockByNumber"))
    block = F.from_json(F.col("_env.result"), BLOCK_RESULT)
    parsed = env.select("*", block.alias("_b"))
    number = hex_quantity_to_long(F.col("_b.number"))
    epoch = hex_quantity_to_long(F.col("_b.timestamp"))
    complete = (number.isNotNull() & epoch.isNotNull()
                & F.col("_b.hash").isNotNull() & F.col("_b.parentHash").isNotNull())
    reason = _base_reason(True).when(~F.coalesce(complete, F.lit(False)), "unparsable")
    labelled = parsed.withColumn("_reason", reason)
    good = labelled.filter(F.col("_reason").isNull()).select(
        "line_id", number.alias("number"), F.lower("_b.hash").alias("hash"),
        F.lower("_b.parentHash").alias("parent_hash"), epoch.alias("epoch_s"), "landed_at")
    bad = labelled.filter(F.col("_reason").isNotNull()).select(
        "line_id", "method", F.col("_reason").alias("reason"))
    return good, bad


def parse_log_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``eth_getLogs`` lines -> (one row per log, quarantine).

    Logs: ``line_id, block_number, block_hash, tx_hash, log_index, address,
    topics, data, removed``; an empty result array yields no rows.
    """
    env = _envelope(lines.filter(F.col("method") == "eth_getLogs"))
    parsed = env.select("*", F.from_json(F.col("_env.result"), LOG_RESULT).alias("_logs"))
    is_array = F.ltrim(F.col("_env.result")).startswith("[")
    reason = _base_reason(False).when(F.col("_logs").isNull() | ~is_array, "unparsable")
    labelled = parsed.withColumn("_reason", reason)
    good = (labelled.filter(F.col("_reason").isNull())
            .select("line_id", F.explode("_logs").alias("l"))
            .select("line_id",
                    hex_quantity_to_long(F.col("l.blockNumber")).alias("block_number"),
                    F.lower("l.blockHash").alias("block_hash"),
                    F.lower("l.transactionHash").alias("tx_hash"),
                    hex_quantity_to_long(F.col("l.logIndex")).try_cast("int").alias("log_index"),
                    F.lower("l.address").alias("address"),
                    F.transform("l.topics", lambda t: F.lower(t)).alias("topics"),
                    F.lower("l.data").alias("data"),
                    F.coalesce(F.col("l.removed"), F.lit(False)).alias("removed")))
    bad = labelled.filter(F.col("_reason").isNotNull()).select(
        "line_id", "method", F.col("_reason").alias("reason"))
    return good, bad


def parse_tip_lines(lines: DataFrame) -> DataFrame:
    """``eth_blockNumber`` lines that parse -> ``line_id, tip``."""
    env = _envelope(lines.filter(F.col("method") == "eth_blockNumber"))
    tip = hex_quantity_to_long(F.col("_env.result"))
    return (env.filter(F.col("_keys").isNotNull() & F.col("_env.error").isNull())
            .select("line_id", tip.alias("tip")).filter(F.col("tip").isNotNull()))


def rpc_chain_tip(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """One row ``tip``: the latest parsed ``eth_blockNumber``, else the highest header.

    ``headers`` are the parsed header rows of the same lines.
    """
    from_tips = parse_tip_lines(lines).agg(F.max_by("tip", "line_id").alias("tip"))
    from_headers = headers.agg(F.max("number").alias("tip"))
    return (from_tips.select(F.coalesce(F.col("tip"), from_headers.scalar()).alias("tip"))
            .filter(F.col("tip").isNotNull()))


def as_header_feed(headers: DataFrame) -> DataFrame:
    """Parsed headers in the header-feed shape; ``line_id`` orders observations."""
    return headers.select("number", "hash", "parent_hash", "epoch_s",
                          F.col("line_id").alias("observed_seq"),
                          F.lit(None).cast("bigint").alias("tip"))


def as_log_feed(logs: DataFrame) -> DataFrame:
    """Parsed logs in the log-feed shape; ``line_id`` orders deliveries."""
    return logs.select("block_number", "block_hash", "tx_hash", "log_index", "address", "topics",
                       "data", "removed", F.col("line_id").alias("observed_seq"))
