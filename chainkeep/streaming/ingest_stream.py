"""Continuous ingestion: both feeds read as streams, tables updated per micro-batch.

The header and log streams are unioned into one envelope so that one
micro-batch sees whatever landed of both.  ``foreachBatch`` then

1. lands the batch's rows in landing tables partitioned by height bucket and
   micro-batch id (a replayed batch overwrites its own partitions only);
2. keeps the last observed tip, and the time given to the micro-batch, in a
   one-row state table of two slots (batch ``k`` reads the slot of ``k - 1``), so
   no batch rescans all landed headers and a replayed batch uses its first time;
3. runs ``restart_ingest`` against the landing tables, so blocks held back by
   the ingestion depth and replacement blocks below the checkpoint stay
   available to later batches, and a reorg is recovered when it shows up; it
   reads only the height buckets from the ancestor window up;
4. advances finality with the tip seen so far;
5. leaves run events for the health queries, if it is given a ``RunLog``.

Every ``compact_every`` micro-batches the landing tables are written anew, in one
file a bucket and without what no restart or reorg can need, and a note then names
the new folder.  The former one is no longer read; the storage's expiry rule
removes it.

Where to resume, the next free id and the blocks not yet final come from the
store's summary of its buckets, so a micro-batch does not search the tables.

The state of the job lives in the stored tables and the landing tables; no
watermark or streaming deduplication is used, since either would drop the
re-delivery that revives an orphaned row.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from chainkeep.operators.retention import WINDOW, needed_headers, needed_logs
from chainkeep.plans import ingest
from chainkeep.plans.run_log import RunLog
from chainkeep.schemas import BUCKET_COL, DEFAULT_INGESTION_DEPTH, DEFAULT_SAFE_DEPTH, HEADER_FEED, LOG_FEED
from chainkeep.session import path_exists
from chainkeep.sources.files import read_text, replace_text
from chainkeep.sources.store import ChainStore, bucket_of


# Micro-batches between two compactions of the landing tables: about half a day of blocks.
COMPACT_EVERY = 3600


def envelope(headers: DataFrame, logs: DataFrame) -> DataFrame:
    """One stream of both feeds: ``kind`` plus a header and a log struct."""
    h = headers.select(F.lit("header").alias("kind"), F.struct(*headers.columns).alias("header"),
                       F.lit(None).cast(LOG_FEED).alias("log"))
    lg = logs.select(F.lit("log").alias("kind"), F.lit(None).cast(HEADER_FEED).alias("header"),
                     F.struct(*logs.columns).alias("log"))
    return h.unionByName(lg)


TIP_STATE = T.StructType([T.StructField("observed_seq", T.LongType()), T.StructField("tip", T.LongType()),
                          T.StructField("now", T.TimestampNTZType()), T.StructField("batch_id", T.LongType()),
                          T.StructField("slot", T.IntegerType())])


class StreamIngestor:
    """The ``foreachBatch`` body of continuous ingestion.

    Rows are stamped with ``now`` when it is given, else with the UTC time at
    which their micro-batch first ran.
    """

    def __init__(self, store: ChainStore, landing_root: str, start_block: int, now: dt.datetime | None = None,
                 depth: int = DEFAULT_INGESTION_DEPTH, safe_depth: int = DEFAULT_SAFE_DEPTH,
                 run_log: RunLog | None = None, compact_every: int = COMPACT_EVERY):
        self.store = store
        self.spark = store.spark
        self.root = landing_root.rstrip("/")
        self.tip_path = f"{self.root}/tip_state"
        self.run_log, self.compact_every = run_log, compact_every
        self._use(read_text(self.spark, f"{self.root}/landing.txt") or "landed")
        self.start_block, self.now = start_block, now
        self.depth, self.safe_depth = depth, safe_depth
        self.outcomes: list[ingest.IngestOutcome] = []

    def _use(self, folder: str) -> None:
        self.headers_path, self.logs_path = f"{self.root}/{folder}/header_feed", f"{self.root}/{folder}/log_feed"

    def compact(self, batch_id: int) -> None:
        """Write the landing tables anew, without rows below what an ancestor search can reach."""
        checkpoint, feeds = self.store.checkpoint(), self.landed()
        floor = None if not checkpoint else checkpoint + 1 - WINDOW
        folder = f"landed-{batch_id}-{uuid.uuid4().hex[:8]}"
        self._use(folder)
        self._land(needed_headers(feeds.headers, floor), "number", self.headers_path, batch_id)
        self._land(needed_logs(feeds.logs, floor), "block_number", self.logs_path, batch_id)
        replace_text(self.spark, f"{self.root}/landing.txt", folder)

    def _land(self, rows: DataFrame, height_col: str, path: str, batch_id: int) -> None:
        (rows.withColumn(BUCKET_COL, bucket_of(F.col(height_col), self.store.bucket_size))
         .withColumn("batch_id", F.lit(batch_id).cast("bigint")).hint("rebalance", BUCKET_COL)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BUCKET_COL, "batch_id").parquet(path))

    def _read(self, path: str, schema: T.StructType) -> DataFrame:
        full = T.StructType(schema.fields + [T.StructField(BUCKET_COL, T.IntegerType()),
                                             T.StructField("batch_id", T.LongType())])
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], full)
        return self.spark.read.schema(full).parquet(path)

    def landed(self, tip: DataFrame | None = None) -> ingest.Feeds:
        return ingest.Feeds(self._read(self.headers_path, HEADER_FEED), self._read(self.logs_path, LOG_FEED),
                            tip, self.store.bucket_size)

    def _state(self, batch_id: int) -> DataFrame:
        return (self.spark.read.schema(TIP_STATE).parquet(self.tip_path)
                .filter((F.col("slot") == batch_id % 2) & (F.col("batch_id") == batch_id)))

    def _advance_tip(self, headers: DataFrame, batch_id: int) -> tuple[DataFrame, dt.datetime]:
        """Write the state of ``batch_id``; returns its tip as a frame, and its time."""
        seen = headers.filter(F.col("tip").isNotNull()).select("observed_seq", "tip")
        now = self.now
        if path_exists(self.spark, self.tip_path):
            replayed = self._state(batch_id).first()
            if replayed is not None:
                now = replayed["now"]
            seen = seen.unionByName(self._state(batch_id - 1).select("observed_seq", "tip"))
        if now is None:
            now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        state = (seen.agg(F.max("observed_seq").alias("observed_seq"),
                          F.max_by("tip", "observed_seq").alias("tip"))
                 .filter(F.col("tip").isNotNull()))
        (state.select("observed_seq", "tip", F.lit(now).cast("timestamp_ntz").alias("now"),
                      F.lit(batch_id).cast("bigint").alias("batch_id"), F.lit(batch_id % 2).alias("slot"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("slot").parquet(self.tip_path))
        return self._state(batch_id).select("tip"), now

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        headers = batch.filter(F.col("kind") == "header").select("header.*")
        logs = batch.filter(F.col("kind") == "log").select("log.*")
        self._land(headers, "number", self.headers_path, batch_id)
        self._land(logs, "block_number", self.logs_path, batch_id)
        tip, now = self._advance_tip(headers, batch_id)
        ingest.add_late_logs(self.store, logs)  # before a reorg in this batch can orphan their blocks
        feeds = self.landed(tip)
        started = time.monotonic()
        outcome = ingest.restart_ingest(self.store, feeds, self.start_block, now, self.depth)
        seconds = time.monotonic() - started
        ingest.advance_finality(self.store, outcome.tip, self.safe_depth)
        if self.run_log is not None:
            self.run_log.add_run(outcome, seconds)
            if outcome.tip is not None:
                self.run_log.add_tick(self.root, outcome.tip, self.store.checkpoint())
        if (batch_id + 1) % self.compact_every == 0:
            self.compact(batch_id)
        self.outcomes.append(outcome)


def start_ingest_stream(headers_stream: DataFrame, logs_stream: DataFrame, ingestor: StreamIngestor,
                        checkpoint_location: str, available_now: bool = True,
                        processing_time: str | None = None) -> StreamingQuery:
    """Start continuous ingestion; ``processing_time`` of 12 s follows the block interval."""
    writer = (envelope(headers_stream, logs_stream).writeStream
              .option("checkpointLocation", checkpoint_location).foreachBatch(ingestor))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
