"""Jobs over the indexer's run-event tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainkeep.operators import health
from chainkeep.schemas import DEFAULT_SAFE_DEPTH
from chainkeep.session import apply_job_settings
from chainkeep.sources.landed import read_table


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    apply_job_settings(spark)
    return read_table(spark, data_dir, name)


def ingest_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    return health.ingest_progress(_read(spark, data_dir, "block_events"))


def rpc_errors_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return health.rpc_errors_by_type(_read(spark, data_dir, "error_events"))


def classify_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return health.classify_errors(_read(spark, data_dir, "error_events"))


def reorg_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return health.reorg_report(_read(spark, data_dir, "reorg_events"))


def lag_alerts(spark: SparkSession, data_dir: str, safe_depth: int = DEFAULT_SAFE_DEPTH) -> DataFrame:
    return health.lag_alerts(_read(spark, data_dir, "finality_ticks"), safe_depth)


def processing_time_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return health.processing_time_histogram(_read(spark, data_dir, "block_events"))


def reorg_depth_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return health.reorg_depth_distribution(_read(spark, data_dir, "reorg_events"))


def ingest_lag_timeline(spark: SparkSession, data_dir: str, safe_depth: int = DEFAULT_SAFE_DEPTH) -> DataFrame:
    return health.ingest_lag_timeline(_read(spark, data_dir, "finality_ticks"), safe_depth)


def reorg_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return health.reorg_impact(_read(spark, data_dir, "reorg_events"), _read(spark, data_dir, "blocks"),
                               _read(spark, data_dir, "erc20_transfers"))


def rpc_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    return health.rpc_outages(_read(spark, data_dir, "error_events"), _read(spark, data_dir, "block_events"))


def hourly_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    return health.hourly_throughput(_read(spark, data_dir, "blocks"))
