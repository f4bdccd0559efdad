"""Queries without reference SQL, checked on the given tables by brute force and laws."""

from __future__ import annotations

import datetime as dt
import sys

import pytest
from pyspark.sql import functions as F

from chainkeep.functions.checksum import to_checksum_addresses
from chainkeep.operators import audits, mutations
from chainkeep.plans import feed_jobs, ingest, ingest_jobs, table_jobs
from chainkeep.plans.defaults import DEFAULT_NOW
from chainkeep.schemas import BLOCKS
from chainkeep.sources.landed import read_table

from .conftest import DATA_ROOT, data_folder

FOLDERS = [f for f in ("sf0.001", "sf0.01", "odd") if (DATA_ROOT / f).is_dir()]
sys.set_int_max_str_digits(0)


@pytest.mark.parametrize("folder", FOLDERS)
def test_canonical_value_total_equals_python_sums(spark, folder):
    transfers = read_table(spark, data_folder(folder), "erc20_transfers")
    seen, want = set(), {}
    for r in transfers.collect():
        if r.is_canonical and (r.tx_hash, r.log_index) not in seen:
            seen.add((r.tx_hash, r.log_index))
            n, s = want.get(r.token_address, (0, 0))
            want[r.token_address] = (n + 1, s + int(r.value))
    got = {r.token_address: (r.transfers, r.total_value) for r in audits.canonical_value_total(transfers).collect()}
    assert got == {k: (n, str(s)) for k, (n, s) in want.items()}


def test_checksum_addresses_round_trip(spark):
    d = data_folder("sf0.01")
    stored = read_table(spark, d, "erc20_transfers").dropDuplicates(["tx_hash", "log_index"])
    out = table_jobs.checksum_addresses(spark, d)
    joined = out.alias("o").join(stored.alias("s"), ["tx_hash", "log_index"])
    for c in ("from_address", "to_address", "token_address"):
        assert joined.filter(F.lower(F.col(f"o.{c}")) != F.col(f"s.{c}")).count() == 0
    sample = [r.from_address for r in out.select("from_address").limit(200).collect()]
    assert to_checksum_addresses(__import__("pandas").Series([a.lower() for a in sample])).tolist() == sample
    assert out.filter(F.col("token_address") == "").count() == stored.filter(F.col("token_address") == "").count()


def test_decode_amounts_equal_python_ints(spark):
    d = data_folder("sf0.01")
    got = {(r.observed_seq, r.tx_hash, r.log_index): r.value for r in feed_jobs.decode_amounts(spark, d).collect()}
    for r in read_table(spark, d, "log_feed").collect():
        digits = r.data[2:]
        assert got[(r.observed_seq, r.tx_hash.lower(), r.log_index)] == (str(int(digits, 16)) if digits else "0")


def test_update_block_corrections(spark):
    # Blocks and correction requests made up for the test.
    made_up = "0x" + "ab" * 32
    stored = spark.createDataFrame([
        (1, "0x" + "01" * 32, 10, "0x" + "00" * 32, dt.datetime(2024, 1, 1), None, dt.datetime(2024, 1, 1), True, None, "PENDING"),
        (2, "0x" + "02" * 32, 11, "0x" + "01" * 32, dt.datetime(2024, 1, 1), None, dt.datetime(2024, 1, 1), True, None, "FINALIZED"),
    ], "id bigint, hash string, number bigint, parent_hash string, timestamp timestamp_ntz, processed_at timestamp_ntz, "
       "created_at timestamp_ntz, is_canonical boolean, reorg_detected_at timestamp_ntz, status string")
    requests = spark.createDataFrame([
        (1, made_up.upper().replace("0X", "0x"), 20, "0x" + "00" * 32, dt.datetime(2024, 1, 2), 5),
        (1, "0x" + "cd" * 32, 21, "0x" + "00" * 32, dt.datetime(2024, 1, 3), 3),     # older request loses
        (9, made_up, 20, "0x" + "00" * 32, dt.datetime(2024, 1, 2), 6),              # unknown id
        (2, made_up, 20, "0x" + "00" * 32, dt.datetime(2024, 1, 2), 7),              # key that id 1 now has
        (2, "0x12", 12, None, dt.datetime(2024, 1, 2), 8),                            # bad hash, NULL parent
    ], "id bigint, hash string, number bigint, parent_hash string, timestamp timestamp_ntz, requested_seq bigint")
    nxt, rejected = mutations.apply_block_corrections(stored, requests, bucket_size=10)
    rows = {r.id: r for r in nxt.collect()}
    assert (rows[1].hash, rows[1].number, rows[1].height_bucket, rows[1].status) == (made_up, 20, 2, "PENDING")
    assert rows[2].hash == "0x" + "02" * 32 and rows[2].status == "FINALIZED"
    assert sorted((r.requested_seq, r.reason) for r in rejected.collect()) == [
        (6, "unknown_id"), (7, "key_conflict"), (8, "null_value")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_restart_laws_on_given_tables(spark, folder):
    d = data_folder(folder)
    feeds = ingest_jobs.landed_feeds(spark, d)
    store = table_jobs.working_store(spark, d, "laws")
    before = store.blocks().count()
    out = ingest.restart_ingest(store, feeds, 0, DEFAULT_NOW)
    blocks = store.blocks()
    assert out.recovery is None or out.recovery.depth >= 1
    if out.first is not None:
        ingested = blocks.filter(F.col("number").between(out.first, out.last))
        assert ingested.filter(F.col("processed_at").isNull()).count() == 0
        canon = ingested.filter(F.col("is_canonical"))
        assert canon.groupBy("number").count().filter(F.col("count") > 1).count() == 0
        pairs = canon.alias("c").join(canon.alias("p"), F.col("c.number") == F.col("p.number") + 1)
        assert pairs.filter(F.col("c.parent_hash") != F.col("p.hash")).count() == 0
    assert blocks.count() >= before
    again = ingest.restart_ingest(store, feeds, 0, DEFAULT_NOW)
    assert not again.wrote


@pytest.mark.parametrize("folder", FOLDERS)
def test_token_daily_volume_equals_python_sums(spark, folder):
    d = data_folder(folder)
    blocks = read_table(spark, d, "blocks").collect()
    day_of = {}
    for b in blocks:
        if b.is_canonical:
            day_of[b.number] = min(day_of.get(b.number, b.timestamp), b.timestamp)
    seen, want = set(), {}
    for r in read_table(spark, d, "erc20_transfers").collect():
        if r.is_canonical and (r.tx_hash, r.log_index) not in seen and r.block_number in day_of:
            seen.add((r.tx_hash, r.log_index))
            k = (r.token_address, day_of[r.block_number].date())
            n, s = want.get(k, (0, 0))
            want[k] = (n + 1, s + int(r.value))
    got = {(r.token_address, r.day): (r.transfers, r.total_value) for r in table_jobs.token_daily_volume(spark, d).collect()}
    assert got == {k: (n, str(s)) for k, (n, s) in want.items()}


def sequential_corrections(blocks, requests):
    """Apply correction requests one at a time in requested_seq order."""
    import re
    rows = {b.id: b.asDict() for b in blocks}
    owner = {}
    for r in rows.values():
        owner.setdefault((r["hash"].lower(), r["number"]), set()).add(r["id"])
    pattern = re.compile(r"0x[0-9a-f]{64}")
    for q in sorted({r.requested_seq: r for r in requests}.values(), key=lambda r: r.requested_seq):
        h = q.hash.lower() if q.hash else None
        p = q.parent_hash.lower() if q.parent_hash else None
        if q.id not in rows or None in (h, q.number, p, q.timestamp):
            continue
        if not (pattern.fullmatch(h) and pattern.fullmatch(p)):
            continue
        if owner.get((h, q.number), set()) - {q.id}:
            continue
        row = rows[q.id]
        owner[(row["hash"].lower(), row["number"])].discard(q.id)
        row.update(hash=h, number=q.number, parent_hash=p, timestamp=q.timestamp)
        owner.setdefault((h, q.number), set()).add(q.id)
    return {i: tuple(r.values()) for i, r in rows.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_update_block_equals_sequential_requests(spark, folder):
    d = data_folder(folder)
    blocks = read_table(spark, d, "blocks").dropDuplicates(["id"])
    requests = read_table(spark, d, "block_corrections")
    nxt, _rejected = mutations.apply_block_corrections(blocks, requests)
    got = {r.id: tuple(r) for r in nxt.drop("height_bucket").collect()}
    assert got == sequential_corrections(blocks.collect(), requests.collect())


def test_competing_corrections_apply_in_order(spark):
    # Blocks and requests made up for the test: competing for a key, reusing a freed one, and a chain of refusals.
    def h(i):
        return "0x" + f"{i:02x}" * 32
    t = dt.datetime(2024, 1, 1)
    stored = spark.createDataFrame([(i, h(i), 10 + i, h(0), t, None, t, True, None, "PENDING") for i in range(1, 7)], BLOCKS)
    moves = [(1, h(9), 50), (2, h(9), 50), (3, h(1), 11), (1, h(1), 11), (2, h(3), 13), (4, h(2), 12), (5, h(4), 14),
             (6, h(5), 15), (6, h(4), 14), (4, h(4), 14), (1, h(1), 11), (3, h(9), 50)]
    requests = spark.createDataFrame([(i, hash_, n, h(0), t, seq) for seq, (i, hash_, n) in enumerate(moves)],
                                     "id bigint, hash string, number bigint, parent_hash string, timestamp timestamp_ntz, requested_seq bigint")
    nxt, _rejected = mutations.apply_block_corrections(stored, requests)
    got = {r.id: tuple(r) for r in nxt.drop("height_bucket").collect()}
    assert got == sequential_corrections(stored.collect(), requests.collect())


@pytest.mark.parametrize("folder", FOLDERS)
def test_repair_adds_and_refreshes_and_then_rests(spark, folder):
    d = data_folder(folder)
    feeds, store = ingest_jobs.landed_feeds(spark, d), table_jobs.working_store(spark, d, "repair-test")
    before = {(r.tx_hash, r.log_index): r for r in store.transfers().drop("height_bucket").collect()}
    canon = {(b.number, b.hash.lower()) for b in store.blocks().collect() if b.is_canonical}
    agreed = {(v.number, v.hash) for v in feed_jobs.node_view(spark, d).collect()} & canon
    logs = sorted((r for r in feed_jobs.decode_erc20_transfers(spark, d).collect()
                   if (r.block_number, r.block_hash) in agreed and not r.removed), key=lambda r: (r.block_number, r.observed_seq))
    want = dict(before)
    for r in reversed(logs):
        want[r.tx_hash, r.log_index] = (r.tx_hash, r.log_index, r.block_number, r.from_address, r.to_address, r.value,
                                        True, None, r.token_address)
    ingest.repair_transfers(store, feeds, f"{store.root}/first")
    assert {(r.tx_hash, r.log_index): r for r in store.transfers().drop("height_bucket").collect()} == want
    report = {(r.tx_hash, r.log_index): r.change for r in spark.read.parquet(f"{store.root}/first").collect()}
    assert report == {k: "changed" if k in before else "added" for k in want if want[k] != before.get(k)}
    ingest.repair_transfers(store, feeds, f"{store.root}/second")
    assert spark.read.parquet(f"{store.root}/second").count() == 0
