"""Reorg-aware, idempotent ingestion of landed feeds into the stored tables.

One call ingests a whole height range in a few set-based passes instead of
one block at a time:

1. the node view (latest observation per height, capped at the tip) of the
   confirmed range ``[start, min(end, tip - depth)]`` and of the bounded
   ancestor window below it is materialized;
2. a single join checks every block's parent link against the block one
   height below (in the batch, else stored canonical);
3. if the first block does not link to the stored chain, the common
   ancestor ``h`` is searched in a bounded window, everything stored above
   ``h`` is orphaned and the range restarts at ``h + 1``; stored blocks further
   up that the node has replaced are orphaned with everything above them; a later
   broken link ends the range before it;
4. the logs of the ingested blocks are decoded and upserted, the blocks are
   upserted and stamped as processed;
5. both next states are staged, checked against the per-row table rules and
   written as one change.

Only a handful of scalars (tip, first height, lowest broken link, ancestor,
touched buckets) reach the Spark driver.  Re-running with the same ``now``
writes the same tables, which makes a repeated delivery harmless.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainkeep.operators import mutations
from chainkeep.operators.chain import detect_reorg, find_common_ancestor, replaced_blocks
from chainkeep.operators.decode import decode_erc20_transfers, project_block_headers
from chainkeep.schemas import (ANCESTOR_SEARCH_DEPTH, BUCKET_COL, DEEP_REORG_DEPTH,
                               DEFAULT_INGESTION_DEPTH, DEFAULT_SAFE_DEPTH)
from chainkeep.session import materialize
from chainkeep.sources.feeds import block_logs, chain_tip, node_view, scan_logs_range
from chainkeep.sources.store import ChainStore, bucket_of


@dataclass
class Feeds:
    """Landed node data in the header-feed and log-feed shapes.

    When the feeds are partitioned by height bucket (``height_bucket``
    column, ``bucket_size`` heights per bucket), height filters also prune
    partitions.
    """

    headers: DataFrame
    logs: DataFrame
    tip: DataFrame | None = None   # one row ``tip``; by default the headers' last tip
    bucket_size: int | None = None

    def tip_frame(self) -> DataFrame:
        return self.tip if self.tip is not None else chain_tip(self.headers)

    def _from(self, df: DataFrame, col: str, lo: int, hi: int | None = None) -> DataFrame:
        cond = F.col(col) >= lo
        if hi is not None:
            cond = cond & (F.col(col) <= hi)
        if self.bucket_size and BUCKET_COL in df.columns:
            cond = cond & (F.col(BUCKET_COL) >= lo // self.bucket_size)
            if hi is not None:
                cond = cond & (F.col(BUCKET_COL) <= hi // self.bucket_size)
        return df.filter(cond)

    def headers_from(self, lo: int) -> DataFrame:
        return self._from(self.headers, "number", lo)

    def logs_between(self, lo: int, hi: int) -> DataFrame:
        return self._from(self.logs, "block_number", lo, hi)

    def tip_value(self) -> int | None:
        row = self.tip_frame().first()
        return None if row is None else int(row["tip"])


@dataclass
class Recovery:
    detected_at_height: int
    ancestor: int
    depth: int
    deep: bool
    orphaned_blocks: int
    orphaned_transfers: int


@dataclass
class IngestOutcome:
    tip: int | None = None
    first: int | None = None
    last: int | None = None
    blocks_ingested: int = 0
    heights: DataFrame | None = None   # those ingested (``number``)
    recovery: Recovery | None = None
    block_buckets: list[int] = field(default_factory=list)
    transfer_buckets: list[int] = field(default_factory=list)

    @property
    def wrote(self) -> bool:
        return bool(self.block_buckets or self.transfer_buckets)


def _scalar(df: DataFrame):
    row = df.first()
    return None if row is None else row[0]


def ingest_range(store: ChainStore, feeds: Feeds, start: int, end: int | None,
                 now: dt.datetime, depth: int = DEFAULT_INGESTION_DEPTH,
                 recover: bool = True) -> IngestOutcome:
    """Ingest node-view heights of ``[start, min(end, tip - depth)]`` into ``store``."""
    spark = store.spark
    tip = feeds.tip_value()
    outcome = IngestOutcome(tip=tip)
    if tip is None:
        return outcome
    hi = tip - depth if end is None else min(end, tip - depth)
    if start > hi:
        return outcome
    # The batch and the ancestor window below it are all the node view needed:
    # staged once, it serves the batch, both link checks and the ancestor search.
    window_lo = start - ANCESTOR_SEARCH_DEPTH - 2
    view = materialize(node_view(feeds.headers_from(window_lo), F.lit(tip))
                       .filter(F.col("number").between(window_lo, hi)), "ingest-view")
    batch = view.filter(F.col("number").between(start, hi))
    first, top = batch.agg(F.min("number"), F.max("number")).first()
    if first is None:
        return outcome

    flagged = _scalar(detect_reorg(batch, store.blocks(first - 1, hi)).agg(F.min("number")))
    ancestor, detected, further_up = None, first, False
    if flagged == first and recover:
        ancestor = find_common_ancestor(spark, view, store.blocks(first - 1002, first - 1), first)
        batch = view.filter(F.col("number").between(ancestor + 1, hi))
        first, top = batch.agg(F.min("number"), F.max("number")).first()
    elif recover:
        # The first block links, but the node has replaced stored blocks further up.
        replaced = _scalar(replaced_blocks(batch, store.blocks(first, hi)).agg(F.min("number")))
        if replaced is not None:
            ancestor, detected, further_up = replaced - 1, replaced + 1, True
    if ancestor is not None and first is not None:
        stored_after = mutations.orphan_blocks(store.blocks(min(ancestor, first - 1), hi), ancestor, now)
        flagged = _scalar(detect_reorg(batch, stored_after).agg(F.min("number")))
    if first is None:
        last = None
    elif flagged is not None:
        last = flagged - 1
    else:
        last = top
    if further_up and last <= ancestor:
        ancestor = None   # the range ends below the replaced blocks
    if ancestor is not None:
        above_b = store.blocks(a=ancestor + 1).agg(F.count("*"), F.max("number")).first()
        above_t = store.transfers(a=ancestor + 1).agg(F.count("*"), F.max("block_number")).first()
        outcome.recovery = Recovery(
            detected_at_height=detected, ancestor=ancestor, depth=detected - ancestor,
            deep=detected - ancestor > DEEP_REORG_DEPTH,
            orphaned_blocks=above_b[0], orphaned_transfers=above_t[0])
        outcome.block_buckets = store.buckets_between(ancestor + 1, above_b[1]) if above_b[1] else []
        outcome.transfer_buckets = store.buckets_between(ancestor + 1, above_t[1]) if above_t[1] else []
    ingest = batch.filter(F.col("number") <= last) if last is not None and last >= first else None

    decoded = None
    if ingest is not None:
        outcome.first, outcome.last, outcome.heights = first, last, ingest.select("number")
        outcome.blocks_ingested = ingest.count()
        # Decoded logs are narrower than landed ones, so they are matched with their blocks after decoding.
        logs = decode_erc20_transfers(feeds.logs_between(first, last))
        decoded = materialize(block_logs(ingest, logs), "ingest-decoded")
        outcome.block_buckets = sorted(set(outcome.block_buckets) | set(store.buckets_between(first, last)))
        outcome.transfer_buckets = sorted(set(outcome.transfer_buckets) | set(store.buckets_between(first, last))
                                          | set(store.transfer_buckets(decoded)))
    if not outcome.wrote:
        return outcome

    blocks_next = store.blocks(buckets=outcome.block_buckets)
    transfers_next = store.transfers(buckets=outcome.transfer_buckets)
    if ancestor is not None:
        blocks_next = mutations.orphan_blocks(blocks_next, ancestor, now)
        transfers_next = mutations.orphan_transfers(transfers_next, ancestor, now)
    if ingest is not None:
        blocks_next = mutations.upsert_blocks(blocks_next, project_block_headers(ingest), now,
                                              F.lit(store.highest_id()), first, store.bucket_size)
        blocks_next = mutations.mark_processed(blocks_next, first, last, now,
                                               heights=ingest.select("number"))
        transfers_next = mutations.upsert_transfers(transfers_next, decoded, store.bucket_size)
    # Upserts, stamps and orphaning never remove rows, so no bucket empties.
    store.write_both(blocks_next, transfers_next, outcome.block_buckets, outcome.transfer_buckets, may_empty=False)
    return outcome


def add_late_logs(store: ChainStore, logs: DataFrame) -> int:
    """Store transfers of logs that landed after their block was processed; returns how many.

    Only logs of stored canonical blocks count, matched by height and hash.
    Repeated deliveries change nothing.
    """
    logs = scan_logs_range(logs)
    heights = logs.select(bucket_of(F.col("block_number"), store.bucket_size).alias("b")).filter("b IS NOT NULL").distinct()
    landed = [r[0] for r in heights.collect()]
    if not landed:
        return 0
    known = store.blocks(buckets=landed).filter("is_canonical AND processed_at IS NOT NULL").select("number", "hash").distinct()
    late = materialize(decode_erc20_transfers(block_logs(known, logs)), "late-transfers")
    found = late.count()
    if found:
        buckets = sorted(set(landed) | set(store.transfer_buckets(late)))
        merged = mutations.upsert_transfers(store.transfers(buckets=buckets), late, store.bucket_size)
        store.write_transfers(merged, buckets, may_empty=False)
    return found


def resume_bounds(store: ChainStore, feeds: Feeds, start_block: int,
                  depth: int = DEFAULT_INGESTION_DEPTH) -> tuple[int, int] | None:
    """Heights of a restart, as ``resume_range`` gives them, from the store's summary; None without a tip."""
    tip, checkpoint = feeds.tip_value(), store.checkpoint()
    return None if tip is None else (checkpoint + 1 if checkpoint else start_block, tip - depth)


def restart_ingest(store: ChainStore, feeds: Feeds, start_block: int, now: dt.datetime,
                   depth: int = DEFAULT_INGESTION_DEPTH) -> IngestOutcome:
    """Resume after the stored checkpoint (or at ``start_block``) up to ``tip - depth``.

    Half-written heights sit above the checkpoint and are ingested again; a
    reorg at the boundary is recovered before anything is written.
    """
    bounds = resume_bounds(store, feeds, start_block, depth)
    if bounds is None:
        return IngestOutcome()
    return ingest_range(store, feeds, bounds[0], bounds[1], now, depth)


def recover_boundary(store: ChainStore, feeds: Feeds, n: int, now: dt.datetime) -> Recovery | None:
    """Orphan what a reorg at height ``n`` replaced; None when ``n`` links to the stored chain.

    Only the node's block at ``n`` itself is tested, however close to the tip.
    Raises ``AncestorNotFound`` before anything is written.
    """
    tip = feeds.tip_value()
    if tip is None or tip < n:
        return None
    lo = n - ANCESTOR_SEARCH_DEPTH - 2
    view = materialize(node_view(feeds.headers_from(lo).filter(F.col("number") <= n), F.lit(tip)), "boundary-view")
    if detect_reorg(view.filter(F.col("number") == n), store.blocks(n - 1, n - 1)).isEmpty():
        return None
    h = find_common_ancestor(store.spark, view, store.blocks(max(lo, 0), n - 1), n)
    top_b, count_b = store.blocks(a=h + 1).agg(F.max("number"), F.count("*")).first()
    top_t, count_t = store.transfers(a=h + 1).agg(F.max("block_number"), F.count("*")).first()
    b_buckets = store.buckets_between(h + 1, top_b) if count_b else []
    t_buckets = store.buckets_between(h + 1, top_t) if count_t else []
    store.write_both(mutations.orphan_blocks(store.blocks(buckets=b_buckets), h, now),
                     mutations.orphan_transfers(store.transfers(buckets=t_buckets), h, now),
                     b_buckets, t_buckets, may_empty=False)
    return Recovery(n, h, n - h, n - h > DEEP_REORG_DEPTH, count_b, count_t)


def repair_transfers(store: ChainStore, feeds: Feeds, report_path: str) -> None:
    """Bring stored transfers of blocks that store and node agree on up to the node's logs.

    Transfers that a partial delivery missed are added; those that a reorg
    moved or changed take the node's height and payload.  Nothing is removed or
    orphaned, and heights where both sides disagree are left to recovery.  The
    keys added or changed are written to ``report_path``.
    """
    canon = store.blocks().filter("is_canonical").select("number", F.lower("hash").alias("hash")).distinct()
    agreed = node_view(feeds.headers, F.lit(feeds.tip_value())).join(canon, ["number", "hash"], "left_semi")
    decoded = decode_erc20_transfers(block_logs(agreed, feeds.logs))
    found = materialize(mutations.first_payload_per_key(decoded), "repair-found")
    heights = found.select(bucket_of(F.col("block_number"), store.bucket_size)).distinct().collect()
    buckets = sorted({r[0] for r in heights} | set(store.transfer_buckets(found)))
    stored = store.transfers(buckets=buckets)
    payload = ["block_number", "from_address", "to_address", "value", "token_address"]
    same = F.col("s.is_canonical") & F.col("s.reorg_detected_at").isNull()
    for c in payload:
        same = same & (F.col(f"s.{c}") == F.col(f"f.{c}"))
    pairs = found.alias("f").join(stored.alias("s"), ["tx_hash", "log_index"], "left")
    change = F.when(F.col("s.block_number").isNull(), "added").when(~same, "changed")
    (pairs.select("tx_hash", "log_index", change.alias("change")).filter("change IS NOT NULL")
     .write.mode("errorifexists").parquet(report_path))
    store.write_transfers(mutations.upsert_transfers(stored, found, store.bucket_size, refresh_payload=True), buckets)


def advance_finality(store: ChainStore, tip: int | None,
                     safe_depth: int = DEFAULT_SAFE_DEPTH) -> tuple[int | None, list[int]]:
    """FINALIZE canonical blocks at or below ``tip - safe_depth``.

    Returns ``(h, rewritten buckets)``.  Nothing is written when ``h <= 0`` or
    when no stored row would change; the store's summary tells, without a search.
    """
    if tip is None:
        return None, []
    h = tip - safe_depth
    buckets = store.buckets_not_final(h) if h > 0 else []
    if buckets:
        store.write_blocks(mutations.mark_finalized(store.blocks(buckets=buckets), h), buckets, may_empty=False)
    return h, buckets


def table_difference(left: DataFrame, right: DataFrame) -> int:
    """Rows in either table but not the other (0 when equal as multisets).

    A signed count per distinct row: one shuffle, NULLs compare equal.  Rows are
    shuffled as SHA-256 digests of their values, each with its length before it.
    """
    texts = [F.col(c).cast("string") for c in left.columns if c != BUCKET_COL]
    row = F.unhex(F.sha2(F.concat(*[F.coalesce(F.concat(F.length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)).alias("_row")
    signed = left.select(row, F.lit(1).alias("_side")).unionAll(right.select(row, F.lit(-1).alias("_side")))
    diff = signed.groupBy("_row").agg(F.sum("_side").alias("_n")).filter(F.col("_n") != 0)
    return int(diff.agg(F.coalesce(F.sum(F.abs("_n")), F.lit(0))).first()[0])


def replay_comparison(spark, blocks: DataFrame, transfers: DataFrame, once: Feeds, repeated: Feeds,
                      start_block: int, now: dt.datetime, root: str,
                      depth: int = DEFAULT_INGESTION_DEPTH) -> tuple[DataFrame, dict]:
    """Ingest a repeated delivery twice and a single delivery once; compare.

    Returns the final blocks of the repeated delivery and a report of the
    differences (all zero when replays are harmless).
    """
    replayed = ChainStore(spark, f"{root}/replayed").import_tables(blocks, transfers)
    restart_ingest(replayed, repeated, start_block, now, depth)
    first_blocks = materialize(replayed.blocks())
    first_transfers = materialize(replayed.transfers())
    second = restart_ingest(replayed, repeated, start_block, now, depth)
    single = ChainStore(spark, f"{root}/single").import_tables(blocks, transfers)
    restart_ingest(single, once, start_block, now, depth)
    report = {
        "second_run_wrote": second.wrote,
        "second_run_block_changes": table_difference(first_blocks, replayed.blocks()),
        "second_run_transfer_changes": table_difference(first_transfers, replayed.transfers()),
        "block_differences": table_difference(replayed.blocks(), single.blocks()),
        "transfer_differences": table_difference(replayed.transfers(), single.transfers()),
    }
    return replayed.blocks().drop(BUCKET_COL), report
