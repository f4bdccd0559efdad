"""A write that stops midway is finished when the store is opened again."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from chainkeep.operators import mutations
from chainkeep.plans import ingest
from chainkeep.plans.ingest import Feeds, table_difference
from chainkeep.schemas import BLOCKS, BUCKET_COL, TRANSFERS
from chainkeep.sources.store import ChainStore

from .chain_builder import LATER, NOW, chain_headers, headers_df, logs_df, transfer_logs

STOPS = ["before erc20_transfers", "inside erc20_transfers", "before blocks", "inside blocks", "before heights"]


class StoppingStore(ChainStore):
    """Stops once at the given place of its next write, as a lost writer would."""

    stop_at: str | None = None

    def _stop(self, place: str) -> None:
        if self.stop_at == place:
            self.stop_at = None
            raise RuntimeError("simulated stop")

    def _overwrite(self, name, rows, dynamic):
        self._stop(f"before {name}")
        if self.stop_at == f"inside {name}":
            super()._overwrite(name, rows.filter(F.col(BUCKET_COL) % 2 == 0), dynamic)
            self._stop(f"inside {name}")
        super()._overwrite(name, rows, dynamic)

    def _note(self, name, notes):
        self._stop(f"before {name}")
        super()._note(name, notes)


def prepared(spark, root, cls=ChainStore):
    store = cls(spark, root, bucket_size=10, index_span=2)
    store.import_tables(spark.createDataFrame([], BLOCKS), spark.createDataFrame([], TRANSFERS))
    h = chain_headers("A", 100, 130, tip=142)
    ingest.ingest_range(store, Feeds(headers_df(spark, h), logs_df(spark, transfer_logs(h))), 100, None, NOW)
    store.summary()
    return store


def fork_feeds(spark):
    hb = chain_headers("B", 100, 140, fork_from="A", fork_at=117, seq_start=1000, tip=152)
    return Feeds(headers_df(spark, hb), logs_df(spark, transfer_logs(hb, tx_prefix="txb")))


def assert_same_tables(a: ChainStore, b: ChainStore):
    assert table_difference(a.blocks(), b.blocks()) == 0
    assert table_difference(a.transfers(), b.transfers()) == 0
    assert a.summary() == b.summary()


@pytest.fixture(scope="module")
def recovered(spark, tmp_path_factory):
    store = prepared(spark, str(tmp_path_factory.mktemp("clean")))
    ingest.restart_ingest(store, fork_feeds(spark), 0, LATER)
    return store


@pytest.mark.parametrize("stop_at", STOPS)
def test_interrupted_recovery_is_finished_on_opening(spark, tmp_root, recovered, stop_at):
    store = prepared(spark, tmp_root, StoppingStore)
    store.stop_at = stop_at
    with pytest.raises(RuntimeError, match="simulated stop"):
        ingest.restart_ingest(store, fork_feeds(spark), 0, LATER)
    assert_same_tables(ChainStore(spark, tmp_root, bucket_size=10), recovered)


def test_the_same_store_finishes_before_it_reads(spark, tmp_root, recovered):
    store = prepared(spark, tmp_root, StoppingStore)
    store.stop_at = "before blocks"
    with pytest.raises(RuntimeError, match="simulated stop"):
        ingest.restart_ingest(store, fork_feeds(spark), 0, LATER)
    assert ingest.restart_ingest(store, fork_feeds(spark), 0, LATER).recovery is None
    assert_same_tables(store, recovered)


@pytest.mark.parametrize("hard", [True, False])
@pytest.mark.parametrize("stop_at", ["inside erc20_transfers", "before blocks"])
def test_rollback_happens_whole(spark, tmp_root, hard, stop_at):
    def rollback(store):
        buckets = store.buckets_between(115, 130)
        if hard:
            t = mutations.delete_transfers_above(store.transfers(buckets=buckets), 115)
            b = mutations.delete_blocks_above(store.blocks(buckets=buckets), 115)
        else:
            t = mutations.orphan_transfers(store.transfers(buckets=buckets), 115, LATER)
            b = mutations.orphan_blocks(store.blocks(buckets=buckets), 115, LATER)
        store.write_both(b, t, buckets, buckets)

    clean = prepared(spark, f"{tmp_root}/clean")
    rollback(clean)
    stopped = prepared(spark, f"{tmp_root}/stopped", StoppingStore)
    stopped.stop_at = stop_at
    with pytest.raises(RuntimeError, match="simulated stop"):
        rollback(stopped)
    assert_same_tables(ChainStore(spark, f"{tmp_root}/stopped", bucket_size=10), clean)
