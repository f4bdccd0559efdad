"""Set-based ingestion equals a block-at-a-time model on random fork scenarios."""

from __future__ import annotations

from hypothesis import given, settings, strategies as st

from chainkeep.plans import ingest
from chainkeep.plans.ingest import Feeds

from .chain_builder import (LATER, NOW, addr, amount_data, chain_headers, empty_store, headers_df, hx, logs_df,
                            topic_of)
from chainkeep.schemas import TRANSFER_TOPIC

DEPTH = 12


def logs_for(headers, keys_by_height):
    rows = []
    for (n, h, _p, _e, seq, _t) in headers:
        for tx, li, amount in keys_by_height.get(n, []):
            rows.append((n, h, hx(tx), li, addr("token"),
                         [TRANSFER_TOPIC, topic_of(addr("f")), topic_of(addr(f"t{n}"))],
                         amount_data(amount), False, seq))
    return rows


class SequentialIndexer:
    """One block at a time, as a single-process indexer would run."""

    def __init__(self):
        self.blocks = {}      # (hash, number) -> dict
        self.transfers = {}   # (tx, li) -> dict

    def canonical_at(self, n):
        return {h for (h, m), b in self.blocks.items() if m == n and b["canonical"]}

    def checkpoint(self):
        done = [m for (h, m), b in self.blocks.items() if b["canonical"] and b["processed"] is not None]
        return max(done) if done else None

    def run(self, view, logs, start, end, now, recover=True):
        n, first = start, True
        heights = sorted(k for k in view if start <= k <= end)
        while heights and n <= end:
            if n not in view:
                n += 1
                continue
            number, h, parent = n, view[n][0], view[n][1]
            prev = self.canonical_at(n - 1)
            if prev and parent not in prev:
                if not (first and recover):
                    return
                anc = max(m for m in range(max(n - 1001, 0), n)
                          if view.get(m) and view[m][0] in self.canonical_at(m))
                for b in self.blocks.values():
                    if b["number"] > anc:
                        b["canonical"], b["reorg"] = False, now
                for t in self.transfers.values():
                    if t["block_number"] > anc:
                        t["canonical"], t["reorg"] = False, now
                n, first, recover = anc + 1, True, False
                continue
            first = False
            key = (h, number)
            if key in self.blocks:
                self.blocks[key].update(canonical=True, reorg=None)
            else:
                self.blocks[key] = dict(number=number, canonical=True, reorg=None, processed=None)
            for tx, li, amount in sorted(logs.get(number, [])):
                k = (hx(tx), li)
                if k in self.transfers:
                    self.transfers[k].update(canonical=True, reorg=None)
                else:
                    self.transfers[k] = dict(block_number=number, value=str(amount), canonical=True, reorg=None)
            for (hh, m), b in self.blocks.items():
                if m == number and b["processed"] is None:
                    b["processed"] = now
            n += 1

    def restart(self, view, logs, tip, now):
        cp = self.checkpoint()
        start = cp + 1 if cp else 100
        self.run(view, logs, start, tip - DEPTH, now)


def view_of(headers):
    return {n: (h, p) for (n, h, p, _e, _s, _t) in headers}


@settings(max_examples=4, deadline=None)
@given(length=st.integers(6, 14), fork_back=st.integers(1, 5), extend=st.integers(1, 6),
       moved=st.booleans(), seed=st.integers(0, 1000))
def test_fork_scenarios_match_sequential_model(spark, tmp_path_factory, length, fork_back, extend, moved, seed):
    top_a = 100 + length
    fork_at = top_a - fork_back + 1
    top_b = top_a + extend
    ha = chain_headers("A", 100, top_a, tip=top_a + DEPTH)
    hb = chain_headers(f"B{seed}", 100, top_b, fork_from="A", fork_at=fork_at, seq_start=10_000, tip=top_b + DEPTH)
    keys_a = {n: [(f"tx{n}", 0, n), (f"tx{n}", 1, n + seed)] for n in range(100, top_a + 1)}
    keys_b = {n: list(v) for n, v in keys_a.items() if n < fork_at}
    for n in range(fork_at, top_b + 1):
        keys_b[n] = [(f"txb{seed}-{n}", 0, 7 * n)]
        if n in keys_a:
            target = n + 1 if moved else n                      # revived, possibly at another height
            keys_b.setdefault(target, []).append(keys_a[n][0])
    model = SequentialIndexer()
    model.run(view_of(ha), keys_a, 100, top_a, NOW)
    model.restart(view_of(hb), keys_b, top_b + DEPTH, LATER)

    store = empty_store(spark, str(tmp_path_factory.mktemp("model")))
    ingest.ingest_range(store, Feeds(headers_df(spark, ha), logs_df(spark, logs_for(ha, keys_a))), 100, top_a, NOW)
    ingest.restart_ingest(store, Feeds(headers_df(spark, hb), logs_df(spark, logs_for(hb, keys_b))), 100, LATER)

    got_blocks = {(r.hash, r.number): (r.is_canonical, r.reorg_detected_at, r.processed_at)
                  for r in store.blocks().collect()}
    want_blocks = {k: (b["canonical"], b["reorg"], b["processed"]) for k, b in model.blocks.items()}
    assert got_blocks == want_blocks
    got_t = {(r.tx_hash, r.log_index): (r.block_number, r.value, r.is_canonical, r.reorg_detected_at)
             for r in store.transfers().collect()}
    want_t = {k: (t["block_number"], t["value"], t["canonical"], t["reorg"]) for k, t in model.transfers.items()}
    assert got_t == want_t
