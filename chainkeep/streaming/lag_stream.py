"""High-lag alerts raised as finalizer ticks stream in.

Per micro-batch the alerts are the batch part of the batch job, started from
each run's finality height so far.  That height is kept in a state table of two
slots with one row a run: batch ``k`` reads what batch ``k - 1`` wrote and writes
the other slot, and its alerts overwrite partition ``batch_id=k``.  A micro-batch
replayed after a failure therefore reads the same state and rewrites the same
alerts, so each alert is emitted once, and the state grows with runs only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chainkeep.operators.health import finality_heights, lag_alerts
from chainkeep.schemas import DEFAULT_SAFE_DEPTH
from chainkeep.session import materialize, path_exists

STATE_SCHEMA = "run_id string, max_h bigint, batch_id bigint, slot int"


def _state_version(spark: SparkSession, state_path: str, batch_id: int) -> DataFrame | None:
    if batch_id == 0 or not path_exists(spark, state_path):
        return None
    prior = spark.read.schema(STATE_SCHEMA).parquet(state_path)
    written = (F.col("slot") == (batch_id - 1) % 2) & (F.col("batch_id") == batch_id - 1)
    return prior.filter(written).select("run_id", "max_h")


def process_ticks(spark: SparkSession, ticks: DataFrame, batch_id: int, alerts_path: str,
                  state_path: str, safe_depth: int = DEFAULT_SAFE_DEPTH) -> None:
    """Alerts of one micro-batch of ticks, and the next run-state version."""
    ticks = materialize(ticks)
    prior = _state_version(spark, state_path, batch_id)
    alerts = lag_alerts(ticks, safe_depth, initial=prior)
    (alerts.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(alerts_path))
    state = finality_heights(ticks, safe_depth, initial=prior)
    (state.withColumns({"batch_id": F.lit(batch_id).cast("bigint"), "slot": F.lit(batch_id % 2)})
     .coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("slot").parquet(state_path))


def read_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    columns = "run_id string, seq bigint, tip bigint, checkpoint bigint, lag bigint"
    if not path_exists(spark, alerts_path):
        return spark.createDataFrame([], columns)
    return spark.read.schema(f"{columns}, batch_id bigint").parquet(alerts_path).drop("batch_id")


def start_lag_alert_stream(spark: SparkSession, ticks_stream: DataFrame, alerts_path: str,
                           state_path: str, checkpoint_location: str,
                           safe_depth: int = DEFAULT_SAFE_DEPTH, available_now: bool = True,
                           processing_time: str | None = None) -> StreamingQuery:
    writer = (ticks_stream.writeStream.option("checkpointLocation", checkpoint_location)
              .foreachBatch(lambda df, batch_id: process_ticks(spark, df, batch_id, alerts_path,
                                                               state_path, safe_depth)))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
