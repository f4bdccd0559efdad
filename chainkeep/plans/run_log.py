"""Run events: what an ingestion did, in the tables that the health queries read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainkeep.plans.ingest import IngestOutcome
from chainkeep.schemas import BUCKET_COL, TABLE_SCHEMAS
from chainkeep.session import path_exists

EVENT_TABLES = ["block_events", "reorg_events", "finality_ticks", "error_events"]


def last_seq(*tables: DataFrame) -> int:
    """The highest ``seq`` of event tables, which share one counter; 0 without any."""
    return max((t.agg(F.max("seq")).first()[0] or 0 for t in tables), default=0)


def block_events(outcome: IngestOutcome, after: int, seconds: float) -> DataFrame:
    """One event for each height ingested; the run's time is divided evenly over them."""
    seq = F.lit(after + 2 - outcome.first) + F.col("number")
    return outcome.heights.select(seq.alias("seq"), "number", F.lit(outcome.tip).cast("bigint").alias("tip"),
                                  F.lit(seconds / max(outcome.blocks_ingested, 1)).alias("duration_s"))


class RunLog:
    """Event tables in a folder, appended to after each run by one writer.

    ``seq`` rises by a run's height range, so it needs no numbering of rows; a
    recovered reorg comes before the blocks of its run.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.seq = last_seq(*[self.read(name) for name in EVENT_TABLES])

    def read(self, name: str) -> DataFrame:
        path = f"{self.root}/{name}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], TABLE_SCHEMAS[name])
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)

    def append(self, name: str, rows: DataFrame) -> None:
        rows.select(*TABLE_SCHEMAS[name].names).write.mode("append").parquet(f"{self.root}/{name}")

    def add_run(self, outcome: IngestOutcome, seconds: float) -> None:
        """Events of one ingestion; a run that did nothing leaves none."""
        if outcome.recovery is not None:
            r = outcome.recovery
            self.append("reorg_events", self.spark.createDataFrame(
                [(self.seq + 1, r.detected_at_height, r.ancestor)], TABLE_SCHEMAS["reorg_events"]))
            self.seq += 1
        if outcome.heights is not None:
            self.append("block_events", block_events(outcome, self.seq, seconds))
            self.seq += 2 + outcome.last - outcome.first

    def add_tick(self, run_id: str, tip: int, checkpoint: int | None) -> None:
        """A look at how far the checkpoint is behind the chain tip."""
        self.seq += 1
        self.append("finality_ticks", self.spark.createDataFrame(
            [(run_id, self.seq, tip, checkpoint)], "run_id string, seq bigint, tip bigint, checkpoint bigint"))
