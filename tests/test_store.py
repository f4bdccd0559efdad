"""The bucketed store replaces exactly the heights a write touches."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from chainkeep.operators import checks
from chainkeep.plans.ingest import table_difference
from chainkeep.schemas import BLOCKS, BUCKET_COL, TRANSFERS
from chainkeep.sources.landed import read_table
from chainkeep.sources.store import ChainStore

from .chain_builder import NOW, addr, hx
from .conftest import data_folder


def files_of(path: str) -> dict[str, float]:
    out = {}
    for root, _dirs, names in os.walk(path):
        for n in names:
            if n.endswith(".parquet"):
                p = os.path.join(root, n)
                out[p] = os.path.getmtime(p)
    return out


def small_tables(spark, heights):
    """A block and a transfer at each height."""
    blocks = [(n + 1, hx(f"b{n}"), n, hx(f"b{n - 1}"), NOW, NOW, NOW, True, None, "PENDING") for n in heights]
    transfers = [(hx(f"t{n}"), 0, n, addr("a"), addr("b"), "7", True, None, addr("t")) for n in heights]
    return spark.createDataFrame(blocks, BLOCKS), spark.createDataFrame(transfers, TRANSFERS)


def test_replace_only_touched_buckets(spark, tmp_root):
    d = data_folder("sf0.01")
    blocks, transfers = read_table(spark, d, "blocks"), read_table(spark, d, "erc20_transfers")
    store = ChainStore(spark, f"{tmp_root}/s", bucket_size=100).import_tables(blocks, transfers)
    assert table_difference(store.blocks(), blocks.dropDuplicates(["id"])) == 0
    lo, hi = store.blocks().agg(F.min("number"), F.max("number")).first()
    target = store.bucket(lo) + 2
    untouched = {p: t for p, t in files_of(store.blocks_path).items() if f"{BUCKET_COL}={target}" not in p}
    before_other = store.blocks().filter(F.col(BUCKET_COL) != target).collect()

    changed = store.blocks(buckets=[target]).withColumn("status", F.lit("FINALIZED"))
    store.write_blocks(changed, [target])
    assert store.blocks(buckets=[target]).filter(F.col("status") != "FINALIZED").count() == 0
    assert sorted(store.blocks().filter(F.col(BUCKET_COL) != target).collect()) == sorted(before_other)
    assert {p: t for p, t in files_of(store.blocks_path).items() if p in untouched} == untouched

    store.write_blocks(store.blocks(buckets=[target]).filter(F.lit(False)), [target])
    span = (target * 100, target * 100 + 99)
    assert store.blocks(*span).count() == 0
    assert store.blocks().count() == len(before_other)
    round_trip = store.blocks(lo, hi).drop(BUCKET_COL)
    assert round_trip.schema["timestamp"].dataType.typeName() == "timestamp_ntz"


def test_pushed_down_key_probe_equals_full_scan(spark, tmp_root, monkeypatch):
    from chainkeep.operators.decode import decode_erc20_transfers
    from chainkeep.sources import store as stores
    d = data_folder("sf0.01")
    store = ChainStore(spark, f"{tmp_root}/s", bucket_size=100).import_tables(
        read_table(spark, d, "blocks"), read_table(spark, d, "erc20_transfers"))
    decoded = decode_erc20_transfers(read_table(spark, d, "log_feed")).limit(400)
    pushed = sorted(store.transfer_buckets(decoded))
    monkeypatch.setattr(stores, "PROBE_PUSHDOWN_KEYS", 0)
    assert sorted(store.transfer_buckets(decoded)) == pushed and pushed


def test_store_refuses_rows_breaking_table_rules(spark, tmp_root):
    import pytest
    from chainkeep.operators.checks import ConstraintViolation
    d = data_folder("sf0.001")
    store = ChainStore(spark, f"{tmp_root}/s").import_tables(
        read_table(spark, d, "blocks"), read_table(spark, d, "erc20_transfers"))
    bad = store.transfers().limit(3).withColumn("tx_hash", F.upper("tx_hash"))
    with pytest.raises(ConstraintViolation):
        store.write_transfers(bad, [r[0] for r in bad.select(BUCKET_COL).distinct().collect()])


def test_summary_follows_writes_and_is_rebuilt_when_lost(spark, tmp_root):
    from chainkeep.operators import lookups
    from chainkeep.operators.mutations import delete_blocks_above, mark_finalized
    from chainkeep.sources.store import summarize_buckets
    d = data_folder("sf0.01")
    store = ChainStore(spark, f"{tmp_root}/s", bucket_size=100).import_tables(read_table(spark, d, "blocks"))
    top = store.blocks().agg(F.max("number")).first()[0]
    checkpoint = lookups.latest_processed_block(store.blocks()).first()[0]
    assert store.checkpoint() == checkpoint and store.highest_id() == store.blocks().agg(F.max("id")).first()[0]
    buckets = store.buckets_between(top - 250, top)
    store.write_blocks(mark_finalized(delete_blocks_above(store.blocks(buckets=buckets), top - 150), top), buckets)
    assert store.summary() == summarize_buckets(store.blocks())
    assert store.checkpoint() == top - 150 < checkpoint
    os.remove(f"{store.root}/heights.json")
    assert store.summary() == summarize_buckets(store.blocks())


def test_deep_pages_open_only_their_buckets(spark, tmp_root):
    from chainkeep.operators import lookups
    from chainkeep.plans.pages import stored_blocks_page
    d = data_folder("sf0.01")
    store = ChainStore(spark, f"{tmp_root}/s", bucket_size=100).import_tables(read_table(spark, d, "blocks"))
    total = store.blocks().filter("is_canonical").count()
    for limit, offset in [(10, 0), (30, 95), (250, 333), (10, total - 5), (10, total), (0, 5)]:
        want = lookups.list_blocks(store.blocks(), limit, offset)
        assert sorted(stored_blocks_page(store, limit, offset).collect()) == sorted(want.collect()), (limit, offset)
    assert len(store.canonical_page(10, 333)[0]) <= 2


def test_transfer_index_finds_what_a_full_search_finds(spark, tmp_root, monkeypatch):
    from chainkeep.sources import store as stores
    monkeypatch.setattr(stores, "PROBE_PUSHDOWN_KEYS", 0)
    d = data_folder("sf0.01")
    transfers = read_table(spark, d, "erc20_transfers")
    plain = ChainStore(spark, f"{tmp_root}/plain", bucket_size=20).import_tables(None, transfers)
    store = ChainStore(spark, f"{tmp_root}/indexed", bucket_size=20, index_span=5).import_tables(None, transfers)
    old, new = (f(r[0] for r in store.transfers().select(BUCKET_COL).distinct().collect()) for f in (min, max))
    store.write_transfers(store.transfers(buckets=[new]), [new])
    covered = store._notes("index")
    assert covered["covered"] == new
    # A transfer written into a covered bucket afterwards is found as well.
    moved = transfers.filter(f"block_number >= {new * 20}").limit(1).withColumn("block_number", F.lit(old * 20).cast("bigint"))
    added = moved.withColumns({"tx_hash": F.concat(F.lit("0x"), F.sha2("tx_hash", 256)), BUCKET_COL: F.lit(old)})
    for s in (plain, store):
        s.write_transfers(s.transfers(buckets=[old]).unionByName(added), [old])
    keys = added.select(F.upper("tx_hash").alias("tx_hash"), "log_index").withColumn("tx_hash", F.regexp_replace("tx_hash", "^0X", "0x"))
    assert store.transfer_buckets(keys) == plain.transfer_buckets(keys) == [old]
    keys = transfers.filter("block_number % 7 = 0").select("tx_hash", "log_index")
    assert sorted(store.transfer_buckets(keys)) == sorted(plain.transfer_buckets(keys))


def test_a_probe_reads_only_matching_index_partitions(spark, tmp_root, monkeypatch):
    from chainkeep.sources import store as stores
    monkeypatch.setattr(stores, "PROBE_PUSHDOWN_KEYS", 0)
    transfers = read_table(spark, data_folder("sf0.01"), "erc20_transfers")
    store = ChainStore(spark, tmp_root, bucket_size=20, index_span=5).import_tables(None, transfers)
    newest = store.transfers().agg(F.max(BUCKET_COL)).first()[0]
    store.write_transfers(store.transfers(buckets=[newest]), [newest])
    old = store.transfers().filter(F.col("tx_hash").startswith("0x5"))
    keys = old.select("tx_hash", "log_index")
    want = sorted(r[0] for r in old.select(BUCKET_COL).distinct().collect())
    for folder in os.listdir(store._notes("index")["path"]):
        if folder.startswith("prefix=") and not folder.startswith("prefix=5"):
            os.rename(f"{store._notes('index')['path']}/{folder}", f"{tmp_root}/{folder}-away")
    assert sorted(store.transfer_buckets(keys)) == want


def test_small_and_emptied_buckets_take_little_space(spark, tmp_root):
    blocks, transfers = small_tables(spark, heights=range(6))
    store = ChainStore(spark, f"{tmp_root}/s", bucket_size=2).import_tables(blocks, transfers)
    store.write_both(store.blocks(b=1), store.transfers(b=1), [0, 1, 2], [0, 1, 2])
    assert store.blocks().count() == 2 and store.transfers().count() == 2
    assert max(os.path.getsize(p) for p in files_of(store.root)) < 250_000


def test_import_keeps_one_row_per_key_within_and_across_buckets(spark, tmp_root):
    blocks, transfers = small_tables(spark, heights=range(6))
    copies = transfers.unionByName(transfers)
    moved = transfers.filter("block_number = 0").withColumn("block_number", F.lit(5).cast("bigint"))
    for i, given in enumerate((copies, copies.unionByName(moved))):
        store = ChainStore(spark, f"{tmp_root}/{i}", bucket_size=2).import_tables(blocks.unionByName(blocks), given)
        assert store.blocks().count() == 6
        assert store.transfers().count() == store.transfers().select("tx_hash", "log_index").distinct().count() == 6


def test_sound_rows_are_checked_in_one_job(spark):
    rows = small_tables(spark, heights=range(40))[0].repartition(40)
    rows = rows.localCheckpoint()
    spark.sparkContext.setJobGroup("check", "")
    checks.raise_on_violations(checks.row_rule_breakers(rows, "blocks", checks.block_row_rules(), checks.block_key_text()))
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("check")) == 1
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_table_difference_sees_microseconds_nulls_and_moved_text(spark):
    at = "timestamp_ntz'2024-01-01 00:00:00.00000"
    a = spark.sql(f"SELECT * FROM VALUES (1, 'a', 'bc', {at}1'), (2, NULL, '-', {at}1'), (3, 'x', 'y', {at}1') AS t(n, s, u, at)")
    b = spark.sql(f"SELECT * FROM VALUES (1, 'ab', 'c', {at}1'), (2, '-', NULL, {at}1'), (3, 'x', 'y', {at}2') AS t(n, s, u, at)")
    assert table_difference(a, b) == 6 and table_difference(a, a) == 0
    assert table_difference(a.unionByName(a), a) == 3


def test_joins_with_a_store_without_tables_are_left_out(spark, tmp_root):
    store = ChainStore(spark, f"{tmp_root}/no-tables-yet")
    keys = spark.range(3).select(F.lit("0x" + "ab" * 32).alias("tx_hash"), F.col("id").cast("int").alias("log_index"))
    joined = keys.join(store.transfers(), ["tx_hash", "log_index"], "full_outer")
    assert "Join" not in joined._jdf.queryExecution().optimizedPlan().toString()
    assert joined.count() == 3 and store.blocks().isEmpty() and store.transfer_buckets(keys) == []
    assert store.blocks().dtypes == [(f.name, f.dataType.simpleString()) for f in BLOCKS] + [("height_bucket", "int")]
