"""Jobs over the stored block and transfer tables.

Lookups take their keys from other landed tables (operator corrections,
header observations, delivered logs), so a job answers every key at once.
Jobs that change the tables import the exported tables into a working
``ChainStore`` under the shared checkpoint folder, apply the change there and
return the table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainkeep.operators import accounts, audits, chain, checks, lookups, mutations
from chainkeep.operators.decode import decode_erc20_transfers, project_block_headers
from chainkeep.plans.defaults import (DEFAULT_NOW, LIST_BLOCKS_LIMIT, LIST_BLOCKS_OFFSET,
                                      LIST_TRANSFERS_LIMIT, LIST_TRANSFERS_OFFSET, midpoint_height)
from chainkeep.schemas import BLOCK_COLUMNS, BUCKET_COL, DEFAULT_SAFE_DEPTH, TRANSFER_COLUMNS
from chainkeep.session import apply_job_settings, work_dir
from chainkeep.sources import feeds
from chainkeep.sources.landed import read_table
from chainkeep.sources.store import ChainStore, bucket_of


def _blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_job_settings(spark)
    return read_table(spark, data_dir, "blocks")


def _transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_job_settings(spark)
    return read_table(spark, data_dir, "erc20_transfers")


def working_store(spark: SparkSession, data_dir: str, name: str, blocks: bool = True,
                  transfers: bool = True) -> ChainStore:
    """A fresh store holding the exported tables of ``data_dir`` that a job needs."""
    store = ChainStore(spark, work_dir(spark, name))
    return store.import_tables(_blocks(spark, data_dir) if blocks else None,
                               _transfers(spark, data_dir) if transfers else None)


# -- lookups -----------------------------------------------------------------------------------
def get_block_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored blocks under the ids named by operator correction requests."""
    ids = read_table(spark, data_dir, "block_corrections").select("id")
    return lookups.get_blocks_by_id(_blocks(spark, data_dir), ids)


def get_block_by_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored blocks under every hash the node was observed with."""
    hashes = read_table(spark, data_dir, "header_feed").select("hash")
    return lookups.get_blocks_by_hash(_blocks(spark, data_dir), hashes)


def get_block_by_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical stored blocks at every height the node view covers."""
    numbers = feeds.node_view(read_table(spark, data_dir, "header_feed")).select("number")
    return lookups.get_blocks_by_number(_blocks(spark, data_dir), numbers)


def get_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored transfers under every (tx_hash, log_index) the node delivered."""
    keys = read_table(spark, data_dir, "log_feed").select("tx_hash", "log_index")
    return lookups.get_transfers(_transfers(spark, data_dir), keys)


def list_blocks(spark: SparkSession, data_dir: str, limit: int = LIST_BLOCKS_LIMIT,
                offset: int = LIST_BLOCKS_OFFSET) -> DataFrame:
    """A page of canonical blocks, newest first."""
    return lookups.list_blocks(_blocks(spark, data_dir), limit, offset)


def list_transfers_by_tx(spark: SparkSession, data_dir: str, limit: int = LIST_TRANSFERS_LIMIT,
                         offset: int = LIST_TRANSFERS_OFFSET) -> DataFrame:
    """A page of each delivered transaction's stored transfers, in log order."""
    txs = read_table(spark, data_dir, "log_feed").select("tx_hash")
    return lookups.list_transfers_by_tx(_transfers(spark, data_dir), txs, limit, offset)


def count_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.count_blocks(_blocks(spark, data_dir))


def count_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.count_transfers(_transfers(spark, data_dir))


def latest_block_number(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.latest_block_number(_blocks(spark, data_dir))


def latest_processed_block(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.latest_processed_block(_blocks(spark, data_dir))


def transfers_per_block(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.transfers_per_block(_blocks(spark, data_dir), _transfers(spark, data_dir))


# -- next states without a write -----------------------------------------------------------------
def _node_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    headers = read_table(spark, data_dir, "header_feed")
    return project_block_headers(feeds.node_view(headers))


def upsert_blocks(spark: SparkSession, data_dir: str, a: int | None = None, b: int | None = None,
                  now=DEFAULT_NOW) -> DataFrame:
    """Next blocks after upserting the node view of ``[a, b]`` (whole view by default)."""
    stored = lookups.distinct_blocks(_blocks(spark, data_dir))
    batch = _node_batch(spark, data_dir)
    if a is not None:
        batch = batch.filter(F.col("number") >= a)
    if b is not None:
        batch = batch.filter(F.col("number") <= b)
    base_id = stored.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    start = batch.agg(F.min("number")).scalar()
    return mutations.upsert_blocks(stored, batch, now, base_id, start).select(*BLOCK_COLUMNS)


def upsert_transfers(spark: SparkSession, data_dir: str, a: int | None = None,
                     b: int | None = None) -> DataFrame:
    """Next transfers after upserting the decoded logs of node-view blocks in ``[a, b]``."""
    headers = read_table(spark, data_dir, "header_feed")
    view = feeds.node_view(headers)
    if a is not None:
        view = view.filter(F.col("number") >= a)
    if b is not None:
        view = view.filter(F.col("number") <= b)
    decoded = decode_erc20_transfers(feeds.block_logs(view, read_table(spark, data_dir, "log_feed")))
    stored = lookups.distinct_transfers(_transfers(spark, data_dir))
    return mutations.upsert_transfers(stored, decoded).select(*TRANSFER_COLUMNS)


def mark_processed(spark: SparkSession, data_dir: str, a: int | None = None, b: int | None = None,
                   now=DEFAULT_NOW) -> DataFrame:
    """Next blocks with unstamped rows of ``[a, b]`` stamped (all heights by default)."""
    stored = lookups.distinct_blocks(_blocks(spark, data_dir))
    return mutations.mark_processed(stored, a, b, now).select(*BLOCK_COLUMNS)


def mark_finalized(spark: SparkSession, data_dir: str, h: int | None = None) -> DataFrame:
    """Next blocks with canonical rows at or below ``h`` FINALIZED.

    ``h`` defaults to the highest canonical stored height minus the safe depth.
    """
    stored = lookups.distinct_blocks(_blocks(spark, data_dir))
    bound = (lookups.latest_block_number(stored).agg(F.max("number")).scalar() - F.lit(DEFAULT_SAFE_DEPTH)
             if h is None else F.lit(h))
    return mutations.mark_finalized(stored, bound).select(*BLOCK_COLUMNS)


def orphan_blocks(spark: SparkSession, data_dir: str, h: int | None = None,
                  now=DEFAULT_NOW) -> DataFrame:
    """Next blocks with every row above ``h`` orphaned (midpoint height by default)."""
    stored = lookups.distinct_blocks(_blocks(spark, data_dir))
    cut = midpoint_height(stored, "number") if h is None else h
    return mutations.orphan_blocks(stored, cut, now).select(*BLOCK_COLUMNS)


def orphan_transfers(spark: SparkSession, data_dir: str, h: int | None = None,
                     now=DEFAULT_NOW) -> DataFrame:
    """Next transfers with every row above ``h`` orphaned (midpoint height by default)."""
    stored = lookups.distinct_transfers(_transfers(spark, data_dir))
    cut = midpoint_height(stored, "block_number") if h is None else h
    return mutations.orphan_transfers(stored, cut, now).select(*TRANSFER_COLUMNS)


# -- changes written to a working store ------------------------------------------------------------
def _cut(store: ChainStore, h: int | None) -> int:
    return midpoint_height(store.blocks(), "number") if h is None else h


def delete_blocks_above(spark: SparkSession, data_dir: str, h: int | None = None) -> DataFrame:
    """Blocks left after deleting every row above ``h``; emptied buckets are cleared."""
    store = working_store(spark, data_dir, "delete-blocks-above", transfers=False)
    cut = _cut(store, h)
    top = store.blocks().agg(F.max("number")).first()[0]
    buckets = store.buckets_between(cut, top) if top is not None else []
    store.write_blocks(mutations.delete_blocks_above(store.blocks(buckets=buckets), cut), buckets)
    return store.blocks().select(*BLOCK_COLUMNS)


def delete_transfers_above(spark: SparkSession, data_dir: str, h: int | None = None) -> DataFrame:
    """Transfers left after deleting every row above ``h``."""
    store = working_store(spark, data_dir, "delete-transfers-above", blocks=False)
    cut = midpoint_height(store.transfers(), "block_number") if h is None else h
    top = store.transfers().agg(F.max("block_number")).first()[0]
    buckets = store.buckets_between(cut, top) if top is not None else []
    store.write_transfers(mutations.delete_transfers_above(store.transfers(buckets=buckets), cut),
                          buckets)
    return store.transfers().select(*TRANSFER_COLUMNS)


def rollback_report(spark: SparkSession, data_dir: str, h: int | None, hard: bool,
                    now=DEFAULT_NOW) -> DataFrame:
    store = working_store(spark, data_dir, "hard-rollback" if hard else "soft-rollback")
    cut = _cut(store, h)
    blocks_before, transfers_before = store.blocks(), store.transfers()
    flagged_b = blocks_before.filter(F.col("number") > cut).count()
    flagged_t = transfers_before.filter(F.col("block_number") > cut).count()
    top_b = blocks_before.agg(F.max("number")).first()[0]
    top_t = transfers_before.agg(F.max("block_number")).first()[0]
    b_buckets = store.buckets_between(cut, top_b) if top_b is not None else []
    t_buckets = store.buckets_between(cut, top_t) if top_t is not None else []
    if hard:
        t_next = mutations.delete_transfers_above(store.transfers(buckets=t_buckets), cut)
        b_next = mutations.delete_blocks_above(store.blocks(buckets=b_buckets), cut)
    else:
        t_next = mutations.orphan_transfers(store.transfers(buckets=t_buckets), cut, now)
        b_next = mutations.orphan_blocks(store.blocks(buckets=b_buckets), cut, now)
    store.write_both(b_next, t_next, b_buckets, t_buckets)
    if hard:
        rows = [("erc20_transfers", flagged_t, store.transfers().count()),
                ("blocks", flagged_b, store.blocks().count())]
        return spark.createDataFrame(rows, "table_name string, deleted bigint, remaining bigint")
    rows = [("blocks", flagged_b, store.blocks().filter(F.col("is_canonical")).count()),
            ("erc20_transfers", flagged_t, store.transfers().filter(F.col("is_canonical")).count())]
    return spark.createDataFrame(rows, "table_name string, flagged bigint, remaining_canonical bigint")


def hard_rollback(spark: SparkSession, data_dir: str, h: int | None = None) -> DataFrame:
    """Delete transfers then blocks above ``h``; report deleted and remaining rows."""
    return rollback_report(spark, data_dir, h, hard=True)


def soft_rollback(spark: SparkSession, data_dir: str, h: int | None = None, now=DEFAULT_NOW) -> DataFrame:
    """Orphan transfers then blocks above ``h`` with one ``now``; report flagged rows."""
    return rollback_report(spark, data_dir, h, hard=False, now=now)


def update_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the operator correction requests; rejected requests are written aside."""
    store = working_store(spark, data_dir, "update-block", transfers=False)
    corrections = read_table(spark, data_dir, "block_corrections")
    stored = store.blocks()
    nxt, rejected = mutations.apply_block_corrections(stored, corrections, store.bucket_size)
    rejected.write.mode("overwrite").parquet(f"{store.root}/rejected_corrections")
    touched = (corrections.join(stored.select("id", BUCKET_COL), "id")
               .select(F.explode(F.array(BUCKET_COL, bucket_of(F.col("number"), store.bucket_size))).alias("b")))
    buckets = [r[0] for r in touched.filter("b IS NOT NULL").distinct().collect()]
    store.write_blocks(nxt, buckets)
    return store.blocks().select(*BLOCK_COLUMNS)


def delete_block_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocks left after deleting the ids named by correction requests."""
    store = working_store(spark, data_dir, "delete-by-id", transfers=False)
    ids = read_table(spark, data_dir, "block_corrections").select("id")
    hit = store.blocks().join(ids.distinct(), "id", "left_semi").select(BUCKET_COL).distinct()
    buckets = [r[0] for r in hit.collect()]
    store.write_blocks(mutations.delete_blocks_by_id(store.blocks(buckets=buckets), ids), buckets)
    return store.blocks().select(*BLOCK_COLUMNS)


def delete_block_by_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocks left after purging orphans by hash (hashes given in upper case)."""
    store = working_store(spark, data_dir, "delete-by-hash", transfers=False)
    orphans = store.blocks().filter(~F.col("is_canonical"))
    hashes = orphans.select(F.upper("hash").alias("hash"))
    buckets = [r[0] for r in orphans.select(BUCKET_COL).distinct().collect()]
    store.write_blocks(mutations.delete_blocks_by_hash(store.blocks(buckets=buckets), hashes), buckets)
    return store.blocks().select(*BLOCK_COLUMNS)


def write_tables(spark: SparkSession, data_dir: str, a: int | None = None,
                 b: int | None = None) -> DataFrame:
    """Persist both tables, then read blocks of ``[a, b]`` back (whole range by default)."""
    store = working_store(spark, data_dir, "write-tables")
    return store.blocks(a, b).select(*BLOCK_COLUMNS)


# -- schema changes ---------------------------------------------------------------------------------
def evolve_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Older-shape transfers upgraded with ``token_address = ''``."""
    apply_job_settings(spark)
    return mutations.evolve_transfers(read_table(spark, data_dir, "legacy_transfers"))


def evolve_schema_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Older-shape blocks upgraded with ``status = 'PENDING'``."""
    apply_job_settings(spark)
    return mutations.evolve_blocks(read_table(spark, data_dir, "legacy_blocks"))


def downgrade_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both tables in the older shape; blocks are written, transfers returned."""
    target = work_dir(spark, "downgrade")
    mutations.downgrade_blocks(_blocks(spark, data_dir)).write.mode("overwrite").parquet(f"{target}/blocks")
    return mutations.downgrade_transfers(_transfers(spark, data_dir))


# -- audits -------------------------------------------------------------------------------------------
def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows breaking the table rules (a non-empty result stops a load)."""
    return checks.constraint_violations(_blocks(spark, data_dir), _transfers(spark, data_dir))


def chain_linkage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return chain.chain_linkage_audit(_blocks(spark, data_dir))


def stored_node_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    view = feeds.node_view(read_table(spark, data_dir, "header_feed"))
    return chain.stored_node_mismatch(_blocks(spark, data_dir), view)


def stale_height_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    view = feeds.node_view(read_table(spark, data_dir, "header_feed"))
    return chain.stale_height_transfers(_transfers(spark, data_dir), view,
                                        read_table(spark, data_dir, "log_feed"))


def canonical_value_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.canonical_value_total(_transfers(spark, data_dir))


def token_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact daily transfer count and amount per token over canonical data."""
    return audits.token_daily_volume(_transfers(spark, data_dir), _blocks(spark, data_dir))


def finalized_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.finalized_transfers(_transfers(spark, data_dir), _blocks(spark, data_dir))


def finalized_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each account holds of each token by finalized transfers alone."""
    return accounts.finalized_balances(_transfers(spark, data_dir), _blocks(spark, data_dir))


def account_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account's canonical transfers per token with a running balance."""
    return accounts.account_statement(_transfers(spark, data_dir), _blocks(spark, data_dir))


def dropped_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of every transfer that a reorganisation dropped."""
    return audits.dropped_transfers(_transfers(spark, data_dir), _blocks(spark, data_dir))


def checksum_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.checksum_addresses(_transfers(spark, data_dir))
