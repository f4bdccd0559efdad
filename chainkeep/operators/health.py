"""Pipeline-health aggregates over the indexer's run-event tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainkeep.functions.errors import error_label
from chainkeep.schemas import DEEP_REORG_DEPTH, DEFAULT_SAFE_DEPTH, STATUS_FINALIZED

# Upper bounds (seconds) of the per-block processing-time histogram, as text.
HISTOGRAM_BOUNDS = ["0.005", "0.01", "0.025", "0.05", "0.1", "0.25", "0.5", "1", "2.5", "5", "10", "+Inf"]

# Ticks of one run are split into chunks of this many seq values, so that a run
# holding most ticks still spreads over many tasks.
DEFAULT_SEQ_CHUNK = 1 << 16


def classify_errors(errors: DataFrame) -> DataFrame:
    """``seq, origin, label`` for every recorded error."""
    return errors.select("seq", "origin",
                         error_label(F.col("origin"), F.col("message"), F.col("sqlstate")).alias("label"))


def rpc_errors_by_type(errors: DataFrame) -> DataFrame:
    """Two rows, retryable and fatal, counting node errors (zeros included)."""
    labelled = classify_errors(errors.filter(F.col("origin") == "rpc"))
    counts = labelled.agg(F.count_if(F.col("label") == "retryable").alias("retryable"),
                          F.count_if(F.col("label") == "fatal").alias("fatal"))
    return (counts.unpivot([], ["retryable", "fatal"], "type", "errors")
            .select("type", F.col("errors").cast("bigint")))


def ingest_progress(block_events: DataFrame) -> DataFrame:
    """Blocks processed (replays count again), last height and last tip by seq."""
    return (block_events.agg(F.count("*").alias("blocks_processed"),
                             F.max_by("number", "seq").alias("current_block_height"),
                             F.max_by("tip", "seq").alias("chain_tip_height"))
            .filter(F.col("blocks_processed") > 0))


def reorg_report(reorg_events: DataFrame, deep_depth: int = DEEP_REORG_DEPTH) -> DataFrame:
    """Reorg count, deep ones (depth > deep_depth) and the largest depth."""
    depth = F.col("detected_at_height") - F.col("ancestor")
    return reorg_events.agg(F.count("*").cast("bigint").alias("reorgs"),
                            F.count_if(depth > deep_depth).cast("bigint").alias("deep_reorgs"),
                            F.max(depth).cast("bigint").alias("max_depth"))


def reorg_depth_distribution(reorg_events: DataFrame, deep_depth: int = DEEP_REORG_DEPTH) -> DataFrame:
    """Reorgs counted per depth, and whether the depth raises the deep-reorg alert."""
    depth = (F.col("detected_at_height") - F.col("ancestor")).alias("depth")
    return reorg_events.groupBy(depth).agg(F.count("*").alias("reorgs")).withColumn("deep", F.col("depth") > deep_depth)


def processing_time_histogram(block_events: DataFrame) -> DataFrame:
    """Cumulative bucket counts per bound, with sum and count of all durations."""
    d = F.col("duration_s")
    cols = [(F.count_if(d <= F.lit(float(b))) if b != "+Inf" else F.count("*")).alias(f"c{i}")
            for i, b in enumerate(HISTOGRAM_BOUNDS)]
    agg = block_events.agg(*cols, F.coalesce(F.sum(d), F.lit(0.0)).alias("sum_s"),
                           F.count("*").alias("count"))
    buckets = F.array(*[F.struct(F.lit(b).alias("le"), F.col(f"c{i}").cast("bigint").alias("cumulative"))
                        for i, b in enumerate(HISTOGRAM_BOUNDS)])
    return (agg.select(F.inline(buckets), "sum_s", F.col("count").cast("bigint").alias("count")))


def _with_prior_max(ticks: DataFrame, h, initial: DataFrame | None, seq_chunk: int) -> DataFrame:
    """Add ``prior_max``: max(0, initial, h of earlier ticks of the run).

    A running max is associative, so it is computed per (run, seq chunk) and
    combined with the maxima of earlier chunks; no task sees a whole run.
    """
    t = ticks.withColumn("_h", h).withColumn("_chunk", F.floor(F.col("seq") / seq_chunk))
    within = Window.partitionBy("run_id", "_chunk").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    t = t.withColumn("_in_chunk", F.max("_h").over(within))
    chunks = t.groupBy("run_id", "_chunk").agg(F.max("_h").alias("_chunk_max"))
    earlier = Window.partitionBy("run_id").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("_before_chunk", F.max("_chunk_max").over(earlier)).drop("_chunk_max")
    t = t.join(chunks, ["run_id", "_chunk"], "left")
    parts = [F.lit(0).cast("bigint"), F.col("_in_chunk"), F.col("_before_chunk")]
    if initial is not None:
        t = t.join(initial.select("run_id", F.col("max_h").alias("_initial")), "run_id", "left")
        parts.append(F.col("_initial"))
    return t.withColumn("prior_max", F.greatest(*parts)).drop("_in_chunk", "_before_chunk", "_chunk",
                                                                   *(["_initial"] if initial is not None else []))


def lag_alerts(ticks: DataFrame, safe_depth: int = DEFAULT_SAFE_DEPTH,
               initial: DataFrame | None = None, seq_chunk: int = DEFAULT_SEQ_CHUNK) -> DataFrame:
    """High-lag alerts on ticks that advance finality.

    A tick advances when ``h = tip - safe_depth`` is positive and above every
    earlier advancing tick's h in its run.  Because a tick that does not
    advance never raises the maximum, that is the same as h above the running
    maximum of all earlier h (and 0), which is an ordinary window.  ``initial``
    (``run_id, max_h``) carries each run's finality height from earlier input.
    Output ``run_id, seq, tip, checkpoint, lag``.
    """
    h = F.col("tip") - F.lit(safe_depth)
    t = _with_prior_max(ticks.dropDuplicates(["run_id", "seq"]), h, initial, seq_chunk)
    lag = F.col("tip") - F.col("checkpoint")
    return (t.filter((F.col("_h") > 0) & (F.col("_h") > F.col("prior_max"))
                     & F.col("checkpoint").isNotNull() & (lag > 2 * safe_depth))
            .select("run_id", "seq", "tip", "checkpoint", lag.cast("bigint").alias("lag")))


def ingest_lag_timeline(ticks: DataFrame, safe_depth: int = DEFAULT_SAFE_DEPTH,
                        seq_chunk: int = DEFAULT_SEQ_CHUNK) -> DataFrame:
    """Every tick with its lag behind the tip and whether it advanced finality."""
    t = _with_prior_max(ticks, F.col("tip") - F.lit(safe_depth), None, seq_chunk)
    advanced = F.coalesce((F.col("_h") > 0) & (F.col("_h") > F.col("prior_max")), F.lit(False))
    return t.select("run_id", "seq", "tip", "checkpoint", (F.col("tip") - F.col("checkpoint")).alias("lag"),
                    advanced.alias("advanced"))


def finality_heights(ticks: DataFrame, safe_depth: int = DEFAULT_SAFE_DEPTH,
                     initial: DataFrame | None = None) -> DataFrame:
    """``run_id, max_h``: each run's finality height after these ticks."""
    runs = ticks.groupBy("run_id").agg(F.max(F.col("tip") - F.lit(safe_depth)).alias("max_h"))
    if initial is not None:
        runs = (runs.unionByName(initial.select("run_id", "max_h"))
                .groupBy("run_id").agg(F.max("max_h").alias("max_h")))
    return runs


def reorg_impact(reorg_events: DataFrame, blocks: DataFrame, transfers: DataFrame) -> DataFrame:
    """Per detected reorg: orphaned blocks, those that were final, and transfers lost for good.

    A reorg's heights lie above its ancestor and below where it was detected.
    Orphans are counted per height first, so each reorg joins one row a height.
    """
    orphans = (blocks.filter("NOT is_canonical").dropDuplicates(["id"]).groupBy("number")
               .agg(F.count("*").alias("orphaned_blocks"),
                    F.count_if(F.col("status") == STATUS_FINALIZED).alias("finalized_orphans")))
    lost = (transfers.filter("NOT is_canonical").dropDuplicates(["tx_hash", "log_index"])
            .groupBy(F.col("block_number").alias("number")).agg(F.count("*").alias("lost_transfers")))
    lo, hi = F.col("ancestor") + 1, F.col("detected_at_height") - 1
    heights = F.when(lo <= hi, F.sequence(lo, hi))
    reorg = ["seq", "detected_at_height", "ancestor"]
    counts = ["orphaned_blocks", "finalized_orphans", "lost_transfers"]
    return (reorg_events.select(*reorg, F.explode_outer(heights).alias("number"))
            .join(orphans, "number", "left").join(lost, "number", "left")
            .groupBy(*reorg).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])
            .select(*reorg, (F.col("detected_at_height") - F.col("ancestor")).alias("depth"), *counts))


def rpc_outages(errors: DataFrame, block_events: DataFrame, seq_chunk: int = 1 << 20) -> DataFrame:
    """Stretches of fatal node errors without a processed block in between.

    Errors of one stretch share the block event before them.  It is found per
    chunk of the common ``seq`` counter and, for a chunk that starts with
    errors, taken from the chunks before, so no task reads a whole table.
    """
    fatal = classify_errors(errors.filter("origin = 'rpc'")).filter("label = 'fatal'")
    block = F.struct("seq", "number")
    both = (fatal.select("seq", F.lit(True).alias("_error"), F.lit(None).cast("struct<seq:bigint,number:bigint>").alias("_block"))
            .unionByName(block_events.select("seq", F.lit(False).alias("_error"), block.alias("_block")))
            .withColumn("_chunk", F.floor(F.col("seq") / seq_chunk)))
    earlier = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = (both.groupBy("_chunk").agg(F.max("_block").alias("_last"))
              .select("_chunk", F.max("_last").over(earlier).alias("_before")))
    so_far = Window.partitionBy("_chunk").orderBy("seq", "_error").rowsBetween(Window.unboundedPreceding, 0)
    placed = both.withColumn("_here", F.max("_block").over(so_far)).filter("_error").join(before, "_chunk")
    return (placed.groupBy(F.coalesce("_here", "_before").alias("_last_block"))
            .agg(F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"), F.count("*").alias("errors"))
            .select("first_seq", "last_seq", "errors", F.col("_last_block.number").alias("last_height")))


def hourly_throughput(blocks: DataFrame) -> DataFrame:
    """Per UTC hour: blocks processed, their rate, and how far they lag behind block time."""
    done = blocks.filter("processed_at IS NOT NULL").dropDuplicates(["id"])
    hour = F.date_trunc("hour", "processed_at").cast("timestamp_ntz")
    delay = F.timestamp_diff("MICROSECOND", F.col("timestamp"), F.col("processed_at"))
    return (done.groupBy(hour.alias("hour"))
            .agg(F.count("*").alias("blocks"), (F.count("*") / 3600).alias("blocks_per_s"),
                 (F.avg(delay) / 1e6).alias("avg_delay_s"), (F.max(delay) / 1e6).alias("max_delay_s")))
