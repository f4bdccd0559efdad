"""Ingestion, recovery, rollback and finality on small hand-made chains."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from chainkeep.operators import lookups, mutations
from chainkeep.operators.chain import AncestorNotFound, find_common_ancestor
from chainkeep.plans import ingest
from chainkeep.plans.ingest import Feeds, table_difference
from chainkeep.schemas import BLOCKS, BUCKET_COL, STATUS_FINALIZED

from chainkeep.schemas import TRANSFER_TOPIC

from .chain_builder import (LATER, NOW, addr, amount_data, chain_headers, empty_store, headers_df, hx,
                            logs_df, topic_of, transfer_logs)


def feeds_of(spark, headers, logs):
    return Feeds(headers_df(spark, headers), logs_df(spark, logs))


def chain_a(spark, lo=100, hi=120, seq_start=0):
    h = chain_headers("A", lo, hi, seq_start=seq_start, tip=hi + 12)
    return h, transfer_logs(h)


def test_first_pass_replay_and_doubled_delivery(spark, tmp_root):
    h, lg = chain_a(spark)
    store = empty_store(spark, f"{tmp_root}/a")
    out = ingest.ingest_range(store, feeds_of(spark, h, lg), 100, None, NOW)
    assert (out.first, out.last, out.blocks_ingested) == (100, 120, 21)
    blocks, transfers = store.blocks(), store.transfers()
    assert blocks.count() == 21 and transfers.count() == 42
    assert blocks.filter(F.col("processed_at") != F.lit(NOW)).count() == 0
    assert blocks.select("id").distinct().count() == 21
    before_b = blocks.collect()
    before_t = transfers.collect()
    ingest.ingest_range(store, feeds_of(spark, h + h, lg + lg), 100, None, LATER)
    assert sorted(store.blocks().collect()) == sorted(before_b)
    assert sorted(store.transfers().collect()) == sorted(before_t)


def test_key_twice_in_batch_keeps_first_payload(spark, tmp_root):
    h, lg = chain_a(spark)
    first_key = lg[2]                      # block 101, log 0
    moved = (110, h[10][1], first_key[2], first_key[3], first_key[4], first_key[5], amount_data(7), False, 999)
    store = empty_store(spark, f"{tmp_root}/a")
    ingest.ingest_range(store, feeds_of(spark, h, lg + [moved]), 100, None, NOW)
    row = store.transfers().filter(F.col("tx_hash") == first_key[2]).collect()
    assert len(row) == 1 and row[0].block_number == 101 and row[0].value == str(1000 * 101)


def test_block_without_transfers_is_still_processed(spark, tmp_root):
    h, _ = chain_a(spark, 100, 105)
    store = empty_store(spark, f"{tmp_root}/a")
    ingest.ingest_range(store, feeds_of(spark, h, []), 100, None, NOW)
    assert store.transfers().count() == 0
    assert store.blocks().filter(F.col("processed_at").isNull()).count() == 0
    assert lookups.count_transfers(store.transfers()).first().transfers == 0


def test_empty_tables_have_no_checkpoint(spark, tmp_root):
    store = empty_store(spark, f"{tmp_root}/a")
    assert lookups.latest_block_number(store.blocks()).count() == 0
    assert lookups.latest_processed_block(store.blocks()).count() == 0
    assert lookups.count_blocks(store.blocks()).first().blocks == 0


def test_resume_redoes_half_written_block(spark, tmp_root):
    h, lg = chain_a(spark, 100, 130)
    store = empty_store(spark, f"{tmp_root}/a")
    f = feeds_of(spark, h, lg)
    ingest.ingest_range(store, f, 100, 110, NOW)
    half = store.blocks().withColumn("processed_at", F.when(F.col("number") == 110, None)
                                     .otherwise(F.col("processed_at")))
    store.write_blocks(half, [store.bucket(110)])
    assert ingest.resume_bounds(store, f, 0)[0] == 110
    out = ingest.restart_ingest(store, f, 0, LATER)
    assert (out.first, out.last) == (110, 130)
    stamped = store.blocks().filter(F.col("number") == 110).first()
    assert stamped.processed_at == LATER


@pytest.mark.parametrize("orphans,deep", [(2, False), (3, True)])
def test_fork_depth_and_deep_alert(spark, tmp_root, orphans, deep):
    h, lg = chain_a(spark, 100, 120)
    store = empty_store(spark, f"{tmp_root}/a")
    ingest.ingest_range(store, feeds_of(spark, h, lg), 100, None, NOW)
    fork_at = 121 - orphans
    hb = chain_headers("B", 100, 125, fork_from="A", fork_at=fork_at, seq_start=1000, tip=137)
    lb = transfer_logs(hb, tx_prefix="txb")
    out = ingest.restart_ingest(store, feeds_of(spark, hb, lb), 0, LATER)
    r = out.recovery
    assert (r.detected_at_height, r.ancestor, r.depth, r.deep) == (121, fork_at - 1, orphans + 1, deep)
    assert r.orphaned_blocks == orphans
    blocks = store.blocks()
    orphaned = blocks.filter(~F.col("is_canonical")).collect()
    assert sorted(b.number for b in orphaned) == list(range(fork_at, 121))
    assert all(b.reorg_detected_at == LATER for b in orphaned)
    per_height = blocks.filter(F.col("is_canonical")).groupBy("number").count()
    assert per_height.filter(F.col("count") > 1).count() == 0
    canon = {b.number: b for b in blocks.filter(F.col("is_canonical")).collect()}
    assert all(canon[n].parent_hash == canon[n - 1].hash for n in canon if n - 1 in canon)


def test_flip_back_revives_rows_with_their_ids(spark, tmp_root):
    h, lg = chain_a(spark, 100, 120)
    store = empty_store(spark, f"{tmp_root}/a")
    ingest.ingest_range(store, feeds_of(spark, h, lg), 100, None, NOW)
    ids_a = {r.hash: r.id for r in store.blocks().collect()}
    hb = chain_headers("B", 100, 124, fork_from="A", fork_at=118, seq_start=1000, tip=136)
    ingest.restart_ingest(store, feeds_of(spark, hb, transfer_logs(hb, tx_prefix="txb")), 0, NOW)
    ha = chain_headers("A", 100, 130, seq_start=5000, tip=142)
    out = ingest.restart_ingest(store, feeds_of(spark, ha, transfer_logs(ha)), 0, LATER)
    assert out.recovery is not None and out.recovery.ancestor == 117
    rows = store.blocks().collect()
    for r in rows:
        if r.hash in ids_a:
            assert r.id == ids_a[r.hash] and r.is_canonical
    b_rows = [r for r in rows if r.hash in {x[1] for x in hb if x[0] >= 118}]
    assert b_rows and not any(r.is_canonical for r in b_rows)
    t = store.transfers()
    b_txs = [hx(f"txb{n}-{i}") for n in range(118, 125) for i in range(2)]
    assert t.filter(F.col("tx_hash").isin(b_txs)).count() > 0
    assert t.filter(F.col("tx_hash").isin(b_txs) & F.col("is_canonical")).count() == 0
    revived_a = t.filter(F.col("block_number").between(118, 120) & ~F.col("tx_hash").isin(b_txs))
    assert revived_a.count() == 6 and revived_a.filter(~F.col("is_canonical")).count() == 0


def test_ancestor_search_window(spark):
    def frames(agree_upto, stored_from=0, top=1100):
        stored = spark.range(stored_from, top + 1).select(
            F.col("id").alias("number"), F.concat(F.lit("0xa"), F.col("id").cast("string")).alias("hash"),
            F.lit(True).alias("is_canonical"))
        view = spark.range(0, top + 1).select(
            F.col("id").alias("number"),
            F.when(F.col("id") <= agree_upto, F.concat(F.lit("0xa"), F.col("id").cast("string")))
             .otherwise(F.concat(F.lit("0xb"), F.col("id").cast("string"))).alias("hash"))
        return view, stored
    view, stored = frames(agree_upto=100)
    assert find_common_ancestor(spark, view, stored, 1101) == 100
    view, stored = frames(agree_upto=99)
    with pytest.raises(AncestorNotFound):
        find_common_ancestor(spark, view, stored, 1101)
    view, stored = frames(agree_upto=-1, stored_from=1000)
    with pytest.raises(AncestorNotFound):
        find_common_ancestor(spark, view, stored, 1101)


def test_failed_ancestor_search_writes_nothing(spark, tmp_root):
    h, lg = chain_a(spark, 100, 120)
    store = empty_store(spark, f"{tmp_root}/a")
    ingest.ingest_range(store, feeds_of(spark, h, lg), 100, None, NOW)
    before = store.blocks().collect()
    hb = chain_headers("B", 100, 130, seq_start=1000, tip=142)      # shares no block with A
    with pytest.raises(AncestorNotFound):
        ingest.restart_ingest(store, feeds_of(spark, hb, []), 0, LATER)
    assert sorted(store.blocks().collect()) == sorted(before)


def test_hard_rollback_keeps_boundary_and_clears_buckets(spark, tmp_root):
    h, lg = chain_a(spark, 100, 139)
    store = empty_store(spark, f"{tmp_root}/a")
    ingest.ingest_range(store, feeds_of(spark, h, lg), 100, None, NOW)
    buckets = store.buckets_between(115, 139)
    store.write_both(mutations.delete_blocks_above(store.blocks(buckets=buckets), 115),
                     mutations.delete_transfers_above(store.transfers(buckets=buckets), 115),
                     buckets, buckets)
    assert store.blocks().agg(F.max("number")).first()[0] == 115
    assert store.blocks(a=116).count() == 0 and store.transfers(a=116).count() == 0
    assert store.blocks().filter(F.col(BUCKET_COL) == 13).count() == 0
    assert store.transfers().agg(F.max("block_number")).first()[0] == 115


def test_soft_rollback_boundary_and_final_orphan(spark, tmp_root):
    h, lg = chain_a(spark, 100, 130)
    store = empty_store(spark, f"{tmp_root}/a")
    ingest.ingest_range(store, feeds_of(spark, h, lg), 100, None, NOW)
    hb, written = ingest.advance_finality(store, 130, 12)
    assert hb == 118 and written
    nxt = mutations.orphan_blocks(store.blocks(), 115, LATER).collect()
    at = {r.number: r for r in nxt}
    assert at[115].is_canonical and not at[116].is_canonical
    assert at[116].status == STATUS_FINALIZED          # an orphan can stay FINALIZED
    assert at[116].reorg_detected_at == LATER


def test_finality_rules(spark, tmp_root):
    h, lg = chain_a(spark, 100, 130)
    store = empty_store(spark, f"{tmp_root}/a")
    ingest.ingest_range(store, feeds_of(spark, h, lg), 100, None, NOW)
    assert ingest.advance_finality(store, 12, 12) == (0, [])          # tip <= safe depth
    orphaned = mutations.orphan_blocks(store.blocks(), 104, LATER)
    orphaned = orphaned.withColumn("is_canonical", F.col("number") != 103)
    store.write_blocks(orphaned, store.buckets_between(100, 130))
    ingest.advance_finality(store, 120, 12)
    rows = {r.number: r for r in store.blocks().collect()}
    assert rows[103].status == "PENDING"                                # orphan below the bound
    assert rows[102].status == STATUS_FINALIZED and rows[109].status == "PENDING"
    assert ingest.advance_finality(store, 120, 12)[1] == []           # h has not grown: no write
    assert ingest.advance_finality(store, 119, 12)[1] == []           # a lower tip changes nothing


def test_decoder_topic_counts_and_high_bytes(spark):
    from chainkeep.operators.decode import decode_erc20_transfers
    frm, to, token = addr("f"), addr("t"), addr("token")
    dirty_from = "0x" + "ff" * 12 + frm[2:]
    base = (1, hx("b"), hx("tx"), 0, token.upper().replace("0X", "0x"))
    rows = [base[:3] + (i,) + base[4:] + (topics, amount_data(5), False, 1) for i, topics in enumerate([
        [], [TRANSFER_TOPIC], [TRANSFER_TOPIC, topic_of(frm)],
        [TRANSFER_TOPIC.upper().replace("0X", "0x"), dirty_from, topic_of(to)],
        [TRANSFER_TOPIC, topic_of(frm), topic_of(to), "0x" + "00" * 31 + "07"],
        [hx("other"), topic_of(frm), topic_of(to)]])]
    out = decode_erc20_transfers(logs_df(spark, rows)).collect()
    assert len(out) == 1
    assert (out[0].from_address, out[0].to_address, out[0].value, out[0].token_address) == (frm, to, "5", token)


def test_paging_edges(spark, tmp_root):
    h, lg = chain_a(spark, 100, 110)
    store = empty_store(spark, f"{tmp_root}/a")
    ingest.ingest_range(store, feeds_of(spark, h, lg), 100, None, NOW)
    assert lookups.list_blocks(store.blocks(), 5, 100).count() == 0
    assert lookups.list_blocks(store.blocks(), 0, 0).count() == 0
    page = lookups.list_blocks(store.blocks(), 3, 2).collect()
    assert [(r.number, r.position) for r in page] == [(108, 3), (107, 4), (106, 5)]
    txs = store.transfers().select("tx_hash")
    assert lookups.list_transfers_by_tx(store.transfers(), txs, 0, 0).count() == 0


def test_batch_boundaries_do_not_matter(spark, tmp_root):
    h, lg = chain_a(spark, 100, 140)
    whole = empty_store(spark, f"{tmp_root}/whole")
    ingest.ingest_range(whole, feeds_of(spark, h, lg), 100, None, NOW)
    pieces = empty_store(spark, f"{tmp_root}/pieces")
    f = feeds_of(spark, h, lg)
    for lo, hi in [(100, 104), (105, 127), (128, 140)]:
        ingest.ingest_range(pieces, f, lo, hi, NOW)
    assert table_difference(whole.blocks(), pieces.blocks()) == 0
    assert table_difference(whole.transfers(), pieces.transfers()) == 0
    assert whole.blocks().schema[:len(BLOCKS)] == pieces.blocks().schema[:len(BLOCKS)]


def test_reorg_near_the_tip_is_recovered(spark, tmp_root):
    h, lg = chain_a(spark, 100, 120)
    store = empty_store(spark, f"{tmp_root}/a")
    ingest.ingest_range(store, feeds_of(spark, h, lg), 100, None, NOW)
    hb = chain_headers("B", 100, 125, fork_from="A", fork_at=119, seq_start=1000, tip=125)
    feeds = feeds_of(spark, hb, transfer_logs(hb, tx_prefix="txb"))
    assert ingest.restart_ingest(store, feeds, 0, LATER).recovery is None      # 121 is not confirmed yet
    assert ingest.recover_boundary(store, feeds_of(spark, h, lg), 121, LATER) is None
    r = ingest.recover_boundary(store, feeds, 121, LATER)
    assert (r.ancestor, r.depth, r.orphaned_blocks, r.orphaned_transfers) == (118, 3, 2, 4)
    assert sorted(b.number for b in store.blocks().filter("NOT is_canonical").collect()) == [119, 120]


def test_strict_import_stops_on_two_canonical_blocks(spark, tmp_root):
    from chainkeep.operators.checks import ConstraintViolation
    from chainkeep.sources.store import ChainStore
    rows = [(i, hx(f"x{i}"), 7, hx("p"), NOW, NOW, NOW, True, None, "PENDING") for i in (1, 2)]
    blocks = spark.createDataFrame(rows, BLOCKS)
    assert ChainStore(spark, f"{tmp_root}/loose").import_tables(blocks).blocks().count() == 2
    with pytest.raises(ConstraintViolation):
        ChainStore(spark, f"{tmp_root}/strict").import_tables(blocks, strict=True)


def test_log_scans_keep_range_ends_repeats_and_topic_counts(spark):
    from chainkeep.sources.feeds import scan_logs_range, scan_transfer_logs
    t = [TRANSFER_TOPIC, topic_of(addr("f")), topic_of(addr("t")), topic_of(addr("id"))]
    rows = [(n, hx("b"), hx("tx"), n, addr("token"), topics, "0x", None, n)
            for n, topics in [(1, t[:3]), (2, t[:3]), (2, t[:3]), (3, []), (4, t), (5, [hx("other")]), (6, t[:3])]]
    logs = logs_df(spark, rows)
    assert sorted(r.block_number for r in scan_logs_range(logs, 2, 5).collect()) == [2, 2, 3, 4, 5]
    assert sorted(r.block_number for r in scan_transfer_logs(logs, 2, 5).collect()) == [2, 2, 4]
    assert scan_logs_range(logs, 5, 2).count() == scan_transfer_logs(logs, 5, 2).count() == 0
