"""Streaming jobs run to completion over a data folder (``availableNow`` trigger)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainkeep.plans.defaults import DEFAULT_NOW, DEFAULT_START_BLOCK
from chainkeep.plans.table_jobs import working_store
from chainkeep.schemas import BLOCK_COLUMNS, DEFAULT_SAFE_DEPTH
from chainkeep.session import apply_job_settings, work_dir
from chainkeep.streaming import ingest_stream, lag_stream, node_view_stream
from chainkeep.streaming.sources import stream_table


def stream_node_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed header observations into the node-view table; return the view."""
    apply_job_settings(spark)
    root = work_dir(spark, "stream-node-view")
    stream = stream_table(spark, data_dir, "header_feed")
    q = node_view_stream.start_node_view_stream(spark, stream, f"{root}/state", f"{root}/checkpoint")
    q.awaitTermination()
    return node_view_stream.view_from_state(node_view_stream.read_state(spark, f"{root}/state"))


def stream_lag_alerts(spark: SparkSession, data_dir: str, safe_depth: int = DEFAULT_SAFE_DEPTH) -> DataFrame:
    """Stream the landed finalizer ticks; return the alerts emitted."""
    apply_job_settings(spark)
    root = work_dir(spark, "stream-lag")
    stream = stream_table(spark, data_dir, "finality_ticks")
    q = lag_stream.start_lag_alert_stream(spark, stream, f"{root}/alerts", f"{root}/state",
                                          f"{root}/checkpoint", safe_depth)
    q.awaitTermination()
    return lag_stream.read_alerts(spark, f"{root}/alerts")


def stream_ingest(spark: SparkSession, data_dir: str, start_block: int = DEFAULT_START_BLOCK,
                  now=DEFAULT_NOW) -> DataFrame:
    """Stream both landed feeds into a working copy of the stored tables; next blocks."""
    store = working_store(spark, data_dir, "stream-ingest")
    root = work_dir(spark, "stream-ingest-run")
    ingestor = ingest_stream.StreamIngestor(store, f"{root}/landing", start_block, now)
    headers = stream_table(spark, data_dir, "header_feed")
    logs = stream_table(spark, data_dir, "log_feed")
    q = ingest_stream.start_ingest_stream(headers, logs, ingestor, f"{root}/checkpoint")
    q.awaitTermination()
    return store.blocks().select(*BLOCK_COLUMNS)
