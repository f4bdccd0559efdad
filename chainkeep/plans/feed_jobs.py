"""Jobs over the landed feeds: scans, tip, node view, decoding, parsing, validation.

Each job takes ``(spark, data_dir)``, reads the landed tables of that folder
and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainkeep.operators import checks, decode
from chainkeep.operators.mutations import first_payload_per_key
from chainkeep.schemas import DEFAULT_INGESTION_DEPTH
from chainkeep.session import apply_job_settings, work_dir
from chainkeep.sources import feeds, rpc
from chainkeep.sources.landed import read_table


def _headers(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_job_settings(spark)
    return read_table(spark, data_dir, "header_feed")


def _logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_feed")


def scan_blocks(spark: SparkSession, data_dir: str, a: int | None = None,
                b: int | None = None) -> DataFrame:
    """Landed header observations of ``[a, b]`` (whole feed by default)."""
    return feeds.scan_blocks(_headers(spark, data_dir), a, b)


def scan_logs_range(spark: SparkSession, data_dir: str, a: int | None = None,
                    b: int | None = None) -> DataFrame:
    """Every landed log of ``[a, b]``, any contract and event."""
    _headers(spark, data_dir)
    return feeds.scan_logs_range(_logs(spark, data_dir), a, b)


def scan_transfer_logs(spark: SparkSession, data_dir: str, a: int | None = None,
                       b: int | None = None) -> DataFrame:
    """Landed Transfer-signature logs of ``[a, b]``, ERC-721 included."""
    _headers(spark, data_dir)
    return feeds.scan_transfer_logs(_logs(spark, data_dir), a, b)


def chain_tip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The node's newest height, as last observed."""
    return feeds.chain_tip(_headers(spark, data_dir))


def node_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The node's current block at every height up to the tip."""
    return feeds.node_view(_headers(spark, data_dir))


def confirmed_range(spark: SparkSession, data_dir: str, start: int | None = None,
                    depth: int = DEFAULT_INGESTION_DEPTH) -> DataFrame:
    """Node-view blocks from ``start`` (lowest by default) up to ``tip - depth``."""
    headers = _headers(spark, data_dir)
    tip = feeds.chain_tip(headers).scalar()
    return feeds.confirmed_range(feeds.node_view(headers, tip), tip, start, depth)


def confirmed_transfer_rows(headers: DataFrame, logs: DataFrame, start: int | None = None,
                            depth: int = DEFAULT_INGESTION_DEPTH) -> DataFrame:
    """Decoded transfers of the node's confirmed blocks, one per key (lowest height wins).

    Blocks: the node view from ``start`` (lowest height by default) up to
    ``tip - depth``; a block's logs match its number and hash and are not
    removed, so orphan-block logs and removal notices never appear.
    """
    tip = feeds.chain_tip(headers).scalar()
    blocks = feeds.confirmed_range(feeds.node_view(headers, tip), tip, start, depth)
    decoded = decode.decode_erc20_transfers(feeds.block_logs(blocks, logs))
    return first_payload_per_key(decoded).select(
        "tx_hash", "log_index", "block_number", "from_address", "to_address", "value", "token_address")


def confirmed_transfers(spark: SparkSession, data_dir: str, start: int | None = None,
                        depth: int = DEFAULT_INGESTION_DEPTH) -> DataFrame:
    """Which ERC-20 transfers happened in confirmed blocks."""
    return confirmed_transfer_rows(_headers(spark, data_dir), _logs(spark, data_dir), start, depth)


def project_block_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One block row per distinct landed (hash, number), block time in UTC."""
    return decode.project_block_headers(_headers(spark, data_dir))


def decode_erc20_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed three-topic Transfer log decoded, repeats kept."""
    _headers(spark, data_dir)
    return decode.decode_erc20_transfers(_logs(spark, data_dir))


def decode_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact unsigned value of every landed log's data."""
    _headers(spark, data_dir)
    return decode.decode_amounts(_logs(spark, data_dir))


def _rpc_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_job_settings(spark)
    return read_table(spark, data_dir, "rpc_lines")


def parse_rpc_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed headers from landed block responses; bad lines are written to a quarantine."""
    good, bad = rpc.parse_block_lines(_rpc_lines(spark, data_dir))
    bad.write.mode("overwrite").parquet(work_dir(spark, "rpc-header-quarantine"))
    return good


def parse_rpc_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per log from landed log responses; bad lines to a quarantine."""
    good, bad = rpc.parse_log_lines(_rpc_lines(spark, data_dir))
    bad.write.mode("overwrite").parquet(work_dir(spark, "rpc-log-quarantine"))
    return good


def validate_landed_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts of the landed feeds.

    Format breakers are written to a quarantine, all other rows unchanged to
    ``header_feed`` and ``log_feed`` tables beside it.
    """
    counts, clean_headers, clean_logs, quarantine = checks.validate_landed_feeds(
        _headers(spark, data_dir), _logs(spark, data_dir))
    root = work_dir(spark, "validated-feeds")
    quarantine.write.parquet(f"{root}/quarantine")
    clean_headers.write.parquet(f"{root}/header_feed.parquet")
    clean_logs.write.parquet(f"{root}/log_feed.parquet")
    return counts
