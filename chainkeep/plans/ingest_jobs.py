"""Jobs that ingest landed feeds into a working copy of the stored tables."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainkeep.operators import chain
from chainkeep.operators.retention import WINDOW, needed_headers, needed_logs
from chainkeep.plans import ingest
from chainkeep.plans.defaults import DEFAULT_NOW, DEFAULT_START_BLOCK
from chainkeep.plans.run_log import EVENT_TABLES, RunLog
from chainkeep.plans.table_jobs import working_store
from chainkeep.schemas import BLOCK_COLUMNS, DEFAULT_INGESTION_DEPTH, DEFAULT_SAFE_DEPTH, TRANSFER_COLUMNS
from chainkeep.session import apply_job_settings, materialize, work_dir
from chainkeep.sources import feeds, rpc
from chainkeep.sources.landed import read_table


def landed_feeds(spark: SparkSession, data_dir: str) -> ingest.Feeds:
    """The header and log feeds of a data folder, read with explicit schemas."""
    apply_job_settings(spark)
    return ingest.Feeds(read_table(spark, data_dir, "header_feed"), read_table(spark, data_dir, "log_feed"))


def ingest_landed_range(spark: SparkSession, data_dir: str, start: int | None = None,
                        end: int | None = None, now=DEFAULT_NOW) -> DataFrame:
    """Ingest ``[start, end]`` (the whole landed view by default); next transfers."""
    f = landed_feeds(spark, data_dir)
    store = working_store(spark, data_dir, "ingest-range")
    if start is None:
        start = feeds.node_view(f.headers).agg(F.min("number")).first()[0]
    if start is not None:
        ingest.ingest_range(store, f, int(start), end, now)
    return store.transfers().select(*TRANSFER_COLUMNS)


def restart_ingest(spark: SparkSession, data_dir: str, start_block: int = DEFAULT_START_BLOCK,
                   now=DEFAULT_NOW) -> DataFrame:
    """Resume from the stored checkpoint up to the confirmed height; next blocks."""
    f = landed_feeds(spark, data_dir)
    store = working_store(spark, data_dir, "restart")
    ingest.restart_ingest(store, f, start_block, now)
    return store.blocks().select(*BLOCK_COLUMNS)


def record_run_events(spark: SparkSession, data_dir: str, start_block: int = DEFAULT_START_BLOCK,
                      now=DEFAULT_NOW) -> DataFrame:
    """Resume ingestion and add its events to the stored ones; the new block events."""
    f = landed_feeds(spark, data_dir)
    store = working_store(spark, data_dir, "run-events")
    for name in EVENT_TABLES:
        read_table(spark, data_dir, name).write.parquet(f"{store.root}/events/{name}")
    log = RunLog(spark, f"{store.root}/events")
    before = log.seq
    start = time.monotonic()
    outcome = ingest.restart_ingest(store, f, start_block, now)
    log.add_run(outcome, time.monotonic() - start)
    return log.read("block_events").filter(F.col("seq") > before)


def compact_landed_feeds(spark: SparkSession, data_dir: str, start_block: int = DEFAULT_START_BLOCK,
                         window: int = WINDOW) -> DataFrame:
    """Write both feeds anew, in few files, without rows that no restart or reorg needs; next log feed.

    The feeds given stay as they are, so a stop midway loses nothing.
    """
    f = landed_feeds(spark, data_dir)
    bounds = chain.resume_range(read_table(spark, data_dir, "blocks"), f.tip_frame(), start_block, DEFAULT_INGESTION_DEPTH).first()
    floor = None if bounds is None else bounds["start_height"] - window
    root = work_dir(spark, "compacted-feeds")
    needed_headers(f.headers, floor).hint("rebalance").write.parquet(f"{root}/header_feed.parquet")
    needed_logs(f.logs, floor).hint("rebalance").write.parquet(f"{root}/log_feed.parquet")
    return read_table(spark, root, "log_feed")


def recover_reorg(spark: SparkSession, data_dir: str, start_block: int = DEFAULT_START_BLOCK,
                  now=DEFAULT_NOW) -> DataFrame:
    """Recover a reorg at the resume height, then ingest again from the ancestor; one summary row.

    Without a reorg nothing is written and no row is returned.
    """
    f = landed_feeds(spark, data_dir)
    store = working_store(spark, data_dir, "recover")
    bounds = ingest.resume_bounds(store, f, start_block)
    r = None if bounds is None else ingest.recover_boundary(store, f, bounds[0], now)
    if r is not None:
        ingest.ingest_range(store, f, r.ancestor + 1, bounds[1], now)
    schema = ("detected_at_height bigint, ancestor bigint, depth bigint, deep boolean, "
              "orphaned_blocks bigint, orphaned_transfers bigint")
    rows = [] if r is None else [(r.detected_at_height, r.ancestor, r.depth, r.deep,
                                  r.orphaned_blocks, r.orphaned_transfers)]
    return spark.createDataFrame(rows, schema)


def repair_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add missed and refresh changed transfers of blocks that store and node agree on; next transfers."""
    store = working_store(spark, data_dir, "repair")
    ingest.repair_transfers(store, landed_feeds(spark, data_dir), f"{store.root}/repaired_transfers")
    return store.transfers().select(*TRANSFER_COLUMNS)


def resume_range(spark: SparkSession, data_dir: str, start_block: int = DEFAULT_START_BLOCK,
                 depth: int = DEFAULT_INGESTION_DEPTH) -> DataFrame:
    """Start and end heights of a restart."""
    apply_job_settings(spark)
    headers = read_table(spark, data_dir, "header_feed")
    return chain.resume_range(read_table(spark, data_dir, "blocks"), feeds.chain_tip(headers),
                              start_block, depth)


def detect_reorg(spark: SparkSession, data_dir: str, a: int | None = None,
                 b: int | None = None) -> DataFrame:
    """Node-view blocks of ``[a, b]`` (all by default) that do not link to the block below."""
    apply_job_settings(spark)
    view = feeds.node_view(read_table(spark, data_dir, "header_feed"))
    if a is not None:
        view = view.filter(F.col("number") >= a)
    if b is not None:
        view = view.filter(F.col("number") <= b)
    return chain.detect_reorg(view, read_table(spark, data_dir, "blocks"))


def find_common_ancestor(spark: SparkSession, data_dir: str, n: int | None = None) -> DataFrame:
    """Common ancestor below ``n`` (the resume height by default); raises when none."""
    apply_job_settings(spark)
    headers = read_table(spark, data_dir, "header_feed")
    blocks = read_table(spark, data_dir, "blocks")
    if n is None:
        row = chain.resume_range(blocks, feeds.chain_tip(headers), DEFAULT_START_BLOCK,
                                 DEFAULT_INGESTION_DEPTH).first()
        n = int(row["start_height"])
    ancestor = chain.find_common_ancestor(spark, feeds.node_view(headers), blocks, n)
    return spark.createDataFrame([(n, ancestor, n - ancestor)], "n bigint, ancestor bigint, depth bigint")


def advance_finality(spark: SparkSession, data_dir: str,
                     safe_depth: int = DEFAULT_SAFE_DEPTH) -> DataFrame:
    """FINALIZE stored canonical blocks at or below ``tip - safe_depth``; next blocks."""
    f = landed_feeds(spark, data_dir)
    store = working_store(spark, data_dir, "finality", transfers=False)
    ingest.advance_finality(store, f.tip_value(), safe_depth)
    return store.blocks().select(*BLOCK_COLUMNS)


def raw_rpc_feeds(spark: SparkSession, data_dir: str) -> tuple[ingest.Feeds, DataFrame]:
    """Feeds parsed from raw JSON-RPC lines, and the quarantine of bad lines.

    Headers and tip are asked for several times, so they are parsed once and kept.
    """
    apply_job_settings(spark)
    lines = read_table(spark, data_dir, "rpc_lines")
    headers, bad_headers = rpc.parse_block_lines(lines)
    logs, bad_logs = rpc.parse_log_lines(lines)
    headers = materialize(headers, "rpc-headers")
    tip = materialize(rpc.rpc_chain_tip(lines, headers), "rpc-tip")
    return (ingest.Feeds(rpc.as_header_feed(headers), rpc.as_log_feed(logs), tip),
            bad_headers.unionByName(bad_logs))


def ingest_raw_rpc(spark: SparkSession, data_dir: str, start_block: int = DEFAULT_START_BLOCK,
                   now=DEFAULT_NOW) -> DataFrame:
    """Restart ingestion straight from raw JSON-RPC lines; next transfers."""
    f, quarantine = raw_rpc_feeds(spark, data_dir)
    store = working_store(spark, data_dir, "raw-rpc")
    quarantine.write.mode("overwrite").parquet(f"{store.root}/quarantine")
    ingest.restart_ingest(store, f, start_block, now)
    return store.transfers().select(*TRANSFER_COLUMNS)


def replay_idempotent_run(spark: SparkSession, data_dir: str, once: ingest.Feeds,
                          repeated: ingest.Feeds, start_block: int = DEFAULT_START_BLOCK,
                          now=DEFAULT_NOW) -> tuple[DataFrame, dict]:
    """Final blocks after ingesting ``repeated`` twice, with the comparison report."""
    apply_job_settings(spark)
    return ingest.replay_comparison(spark, read_table(spark, data_dir, "blocks"),
                                    read_table(spark, data_dir, "erc20_transfers"), once, repeated,
                                    start_block, now, work_dir(spark, "replay"))
