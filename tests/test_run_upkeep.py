"""Run events, compacted feeds and reorgs that show further up in a range."""

from __future__ import annotations

from pyspark.sql import functions as F

from chainkeep.operators.retention import needed_headers, needed_logs
from chainkeep.plans import ingest
from chainkeep.plans.ingest import Feeds, table_difference
from chainkeep.plans.run_log import RunLog

from .chain_builder import LATER, NOW, chain_headers, empty_store, headers_df, hx, logs_df, transfer_logs


def feeds_of(spark, headers, tx_prefix="tx"):
    return Feeds(headers_df(spark, headers), logs_df(spark, transfer_logs(headers, tx_prefix=tx_prefix)))


def test_blocks_replaced_further_up_are_orphaned(spark, tmp_root):
    store = empty_store(spark, f"{tmp_root}/a")
    ingest.ingest_range(store, feeds_of(spark, chain_headers("A", 100, 130, tip=142)), 100, None, NOW)
    hb = feeds_of(spark, chain_headers("B", 100, 125, fork_from="A", fork_at=120, seq_start=1000, tip=137), "txb")
    out = ingest.ingest_range(store, hb, 110, None, LATER)        # 110 still links to the stored chain
    assert (out.first, out.last, out.recovery.ancestor, out.recovery.detected_at_height) == (110, 125, 119, 121)
    rows = store.blocks().collect()
    canonical = {r.number: r.hash for r in rows if r.is_canonical}
    assert sorted(canonical) == list(range(100, 126)) and canonical[120] == hx("B120") and canonical[119] == hx("A119")
    assert sum(r.is_canonical for r in rows) == len(canonical)
    orphans = {r.number for r in rows if not r.is_canonical}
    assert orphans == set(range(120, 131)) and store.transfers(a=126).filter("is_canonical").count() == 0
    again = ingest.ingest_range(store, hb, 110, None, LATER)
    assert again.recovery is None and sorted(store.blocks().collect()) == sorted(rows)


def test_events_of_runs(spark, tmp_root):
    store, log = empty_store(spark, f"{tmp_root}/a"), RunLog(spark, f"{tmp_root}/events")
    for feeds in [feeds_of(spark, chain_headers("A", 100, 120, tip=132)),
                  feeds_of(spark, chain_headers("B", 100, 125, fork_from="A", fork_at=119, seq_start=1000, tip=137), "txb")] * 2:
        out = ingest.restart_ingest(store, feeds, 100, NOW)
        log.add_run(out, 3.5)
        if out.last == 125:
            break
    blocks, reorgs = log.read("block_events").orderBy("seq").collect(), log.read("reorg_events").collect()
    assert [r.number for r in blocks] == [*range(100, 121), *range(119, 126)] and {r.tip for r in blocks} == {132, 137}
    assert [(r.detected_at_height, r.ancestor) for r in reorgs] == [(121, 118)] and blocks[20].seq < reorgs[0].seq < blocks[21].seq
    assert abs(sum(r.duration_s for r in blocks) - 7) < 1e-9 and len({r.seq for r in blocks}) == 28
    before = log.seq
    log.add_run(ingest.restart_ingest(store, feeds, 100, NOW), 1.0)
    assert log.seq == before == RunLog(spark, log.root).seq


def test_restart_from_kept_rows_gives_the_same_tables(spark, tmp_root):
    first = feeds_of(spark, chain_headers("A", 100, 130, tip=142))
    hb = chain_headers("B", 100, 140, fork_from="A", fork_at=128, seq_start=1000, tip=140)
    hb = [r[:5] + (152 if r[0] == 101 else None,) for r in hb]              # an old height tells the tip
    second = feeds_of(spark, hb + hb[:3], "txb")
    kept = Feeds(needed_headers(second.headers, 120), needed_logs(second.logs, 120))
    assert kept.headers.count() == 22 and kept.tip_value() == 152 and kept.logs.count() == 42
    assert needed_headers(second.headers, None).count() == 41 and table_difference(needed_logs(kept.logs, 120), kept.logs) == 0
    stores = []
    for name, feeds in (("all", second), ("kept", kept)):
        stores.append(empty_store(spark, f"{tmp_root}/{name}"))
        ingest.ingest_range(stores[-1], first, 100, None, NOW)
        ingest.restart_ingest(stores[-1], feeds, 100, LATER)
    assert table_difference(stores[0].blocks(), stores[1].blocks()) == 0
    assert table_difference(stores[0].transfers(), stores[1].transfers()) == 0
    assert stores[0].blocks().filter(F.col("is_canonical")).count() == 41
