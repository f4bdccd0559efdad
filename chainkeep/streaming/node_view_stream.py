"""The node's current block per height, kept up to date as observations stream in.

A streaming aggregation keyed by height keeps, in Spark's checkpointed state
store, the latest observation of every height and the latest observation
that carried a tip.  Each micro-batch emits the heights it changed (update
mode) and ``foreachBatch`` replaces those heights in a Parquet table
partitioned by height bucket.  Replaying a micro-batch writes the same rows,
so a restart on the same checkpoint converges to the same table; late and
repeated rows change nothing because the aggregation orders by
``observed_seq``, not by arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from chainkeep.schemas import BUCKET_COL, DEFAULT_BUCKET_SIZE
from chainkeep.session import materialize, path_exists
from chainkeep.sources.store import bucket_of

ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

STATE_SCHEMA = T.StructType([
    T.StructField("number", T.LongType()),
    T.StructField("hash", T.StringType()),
    T.StructField("parent_hash", T.StringType()),
    T.StructField("epoch_s", T.LongType()),
    T.StructField("observed_seq", T.LongType()),
    T.StructField("tip_seq", T.LongType()),
    T.StructField("tip", T.LongType()),
    T.StructField(BUCKET_COL, T.IntegerType()),
])


def latest_per_height(headers: DataFrame) -> DataFrame:
    """Per height: latest observation and latest observation carrying a tip."""
    best = F.max_by(F.struct(F.lower("hash").alias("hash"), F.lower("parent_hash").alias("parent_hash"),
                             "epoch_s", "observed_seq"), "observed_seq")
    tip_obs = F.max(F.when(F.col("tip").isNotNull(), F.struct("observed_seq", "tip")))
    return (headers.groupBy("number").agg(best.alias("v"), tip_obs.alias("t"))
            .select("number", "v.hash", "v.parent_hash", "v.epoch_s", "v.observed_seq",
                    F.col("t.observed_seq").alias("tip_seq"), F.col("t.tip").alias("tip")))


def read_state(spark: SparkSession, state_path: str) -> DataFrame:
    if not path_exists(spark, state_path):
        return spark.createDataFrame([], STATE_SCHEMA)
    return spark.read.schema(STATE_SCHEMA).parquet(state_path)


def view_from_state(state: DataFrame) -> DataFrame:
    """The node view held by a state table: heights up to the last observed tip."""
    tip = state.agg(F.max(F.when(F.col("tip").isNotNull(), F.struct("tip_seq", "tip")))["tip"]).scalar()
    return (state.filter(F.col("number") <= tip)
            .select("number", "hash", "parent_hash", "epoch_s", "observed_seq"))


def merge_updates(spark: SparkSession, updates: DataFrame, state_path: str,
                  bucket_size: int = DEFAULT_BUCKET_SIZE) -> None:
    """Replace the updated heights in the state table (idempotent per batch)."""
    updates = materialize(updates.withColumn(BUCKET_COL, bucket_of(F.col("number"), bucket_size)))
    buckets = [r[0] for r in updates.select(BUCKET_COL).distinct().collect()]
    if not buckets:
        return
    current = read_state(spark, state_path).filter(F.col(BUCKET_COL).isin(buckets))
    kept = current.join(updates.select("number"), "number", "left_anti")
    nxt = materialize(kept.unionByName(updates.select(*STATE_SCHEMA.fieldNames())))
    (nxt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BUCKET_COL).parquet(state_path))


def start_node_view_stream(spark: SparkSession, headers_stream: DataFrame, state_path: str,
                           checkpoint_location: str, bucket_size: int = DEFAULT_BUCKET_SIZE,
                           available_now: bool = True,
                           processing_time: str | None = None) -> StreamingQuery:
    """Start the streaming node view; the table at ``state_path`` holds its result.

    The per-height state lives in RocksDB, so it can outgrow executor memory.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
    writer = (latest_per_height(headers_stream).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_location)
              .foreachBatch(lambda df, _batch_id: merge_updates(spark, df, state_path, bucket_size)))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
