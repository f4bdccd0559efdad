"""Schemas, constants and defaults shared by every job.

All tables use explicit schemas; nothing is inferred.  Timestamps are
zone-less UTC wall-clock times (``TimestampNTZType``).
"""

from __future__ import annotations

from pyspark.sql import types as T

# Topic 0 of the ERC-20 / ERC-721 event Transfer(address,address,uint256), i.e.
# keccak256 of that signature.
TRANSFER_TOPIC = "0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef"
# Topic 0 of Approval(address,address,uint256).
APPROVAL_TOPIC = "0x8c5be1e5ebec7d5bd14f71427d1e84f3dd0314c0f7b2291e5b200ac8c7c3b925"

# Blocks newer than tip - INGESTION_DEPTH are not ingested yet.
DEFAULT_INGESTION_DEPTH = 12
# Blocks at or below tip - SAFE_DEPTH are final.
DEFAULT_SAFE_DEPTH = 12
# The common-ancestor search looks at depths 0..1000 below the reorg height.
ANCESTOR_SEARCH_DEPTH = 1000
# A reorg whose depth (orphaned blocks plus one) exceeds this raises an alert.
DEEP_REORG_DEPTH = 3
# Heights per stored partition (``height_bucket = number div BUCKET_SIZE``).
DEFAULT_BUCKET_SIZE = 1000

STATUS_PENDING = "PENDING"
STATUS_FINALIZED = "FINALIZED"

BUCKET_COL = "height_bucket"

HEADER_FEED = T.StructType([
    T.StructField("number", T.LongType()),
    T.StructField("hash", T.StringType()),
    T.StructField("parent_hash", T.StringType()),
    T.StructField("epoch_s", T.LongType()),
    T.StructField("observed_seq", T.LongType()),
    T.StructField("tip", T.LongType()),
])

LOG_FEED = T.StructType([
    T.StructField("block_number", T.LongType()),
    T.StructField("block_hash", T.StringType()),
    T.StructField("tx_hash", T.StringType()),
    T.StructField("log_index", T.IntegerType()),
    T.StructField("address", T.StringType()),
    T.StructField("topics", T.ArrayType(T.StringType())),
    T.StructField("data", T.StringType()),
    T.StructField("removed", T.BooleanType()),
    T.StructField("observed_seq", T.LongType()),
])

RPC_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("method", T.StringType()),
    T.StructField("params", T.StringType()),
    T.StructField("body", T.StringType()),
])

BLOCKS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("hash", T.StringType()),
    T.StructField("number", T.LongType()),
    T.StructField("parent_hash", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("processed_at", T.TimestampNTZType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("is_canonical", T.BooleanType()),
    T.StructField("reorg_detected_at", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
])

TRANSFERS = T.StructType([
    T.StructField("tx_hash", T.StringType()),
    T.StructField("log_index", T.IntegerType()),
    T.StructField("block_number", T.LongType()),
    T.StructField("from_address", T.StringType()),
    T.StructField("to_address", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("is_canonical", T.BooleanType()),
    T.StructField("reorg_detected_at", T.TimestampNTZType()),
    T.StructField("token_address", T.StringType()),
])

LEGACY_BLOCKS = T.StructType([f for f in BLOCKS.fields if f.name != "status"])
LEGACY_TRANSFERS = T.StructType([f for f in TRANSFERS.fields if f.name != "token_address"])

BLOCK_CORRECTIONS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("hash", T.StringType()),
    T.StructField("number", T.LongType()),
    T.StructField("parent_hash", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("requested_seq", T.LongType()),
])

BLOCK_EVENTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("number", T.LongType()),
    T.StructField("tip", T.LongType()),
    T.StructField("duration_s", T.DoubleType()),
])

REORG_EVENTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("detected_at_height", T.LongType()),
    T.StructField("ancestor", T.LongType()),
])

FINALITY_TICKS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("tip", T.LongType()),
    T.StructField("checkpoint", T.LongType()),
])

ERROR_EVENTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("origin", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("sqlstate", T.StringType()),
])

# Landed tables by name, as they sit in a data folder.
TABLE_SCHEMAS = {
    "header_feed": HEADER_FEED,
    "log_feed": LOG_FEED,
    "rpc_lines": RPC_LINES,
    "blocks": BLOCKS,
    "erc20_transfers": TRANSFERS,
    "legacy_blocks": LEGACY_BLOCKS,
    "legacy_transfers": LEGACY_TRANSFERS,
    "block_corrections": BLOCK_CORRECTIONS,
    "block_events": BLOCK_EVENTS,
    "reorg_events": REORG_EVENTS,
    "finality_ticks": FINALITY_TICKS,
    "error_events": ERROR_EVENTS,
}

BLOCK_COLUMNS = [f.name for f in BLOCKS.fields]
TRANSFER_COLUMNS = [f.name for f in TRANSFERS.fields]
BLOCK_READ_COLUMNS = ["id", "hash", "number", "parent_hash", "timestamp"]
TRANSFER_READ_COLUMNS = [
    "tx_hash", "log_index", "from_address", "to_address", "value", "block_number", "token_address",
]
