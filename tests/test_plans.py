"""Physical plans: height reads prune partitions, scans push filters, lookups stay in the JVM."""

from __future__ import annotations

from chainkeep.operators import lookups
from chainkeep.plans import feed_jobs, table_jobs
from chainkeep.sources.store import ChainStore

from .conftest import data_folder


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_height_range_read_prunes_buckets(spark, tmp_root):
    store = ChainStore(spark, f"{tmp_root}/s", bucket_size=100)
    blocks = spark.read.parquet(f"{data_folder('sf0.01')}/blocks.parquet").limit(300)
    transfers = spark.read.parquet(f"{data_folder('sf0.01')}/erc20_transfers.parquet").limit(300)
    store.import_tables(blocks, transfers)
    lo = blocks.agg({"number": "min"}).first()[0]
    plan = plan_of(store.blocks(lo, lo + 50))
    assert "PartitionFilters: [isnotnull(height_bucket" in plan and "height_bucket#" in plan
    assert "PushedFilters: [IsNotNull(number), GreaterThanOrEqual(number," in plan


def test_scans_push_height_filters_and_prune_columns(spark):
    plan = plan_of(feed_jobs.scan_blocks(spark, data_folder("sf0.01"), 10, 20))
    assert "GreaterThanOrEqual(number,10)" in plan and "LessThanOrEqual(number,20)" in plan
    plan = plan_of(table_jobs.latest_processed_block(spark, data_folder("sf0.01")))
    assert "ReadSchema: struct<number:bigint,processed_at:timestamp_ntz,is_canonical:boolean>" in plan


def test_lookups_and_counts_have_no_python(spark):
    d = data_folder("sf0.01")
    for job in (table_jobs.get_block_by_id, table_jobs.get_block_by_hash, table_jobs.get_transfer,
                table_jobs.list_blocks, table_jobs.count_transfers, table_jobs.transfers_per_block,
                table_jobs.finalized_transfers, feed_jobs.node_view, feed_jobs.confirmed_transfers,
                feed_jobs.decode_amounts):
        plan = plan_of(job(spark, d))
        assert "EvalPython" not in plan, job.__name__


def test_list_blocks_is_a_top_k(spark):
    blocks = spark.read.parquet(f"{data_folder('sf0.01')}/blocks.parquet")
    plan = plan_of(lookups.list_blocks(blocks, 10, 5))
    assert "TakeOrderedAndProject" in plan


def test_touched_bucket_reads_prune_partitions(spark, tmp_root):
    store = ChainStore(spark, f"{tmp_root}/t", bucket_size=100)
    d = data_folder("sf0.001")
    store.import_tables(spark.read.parquet(f"{d}/blocks.parquet"), spark.read.parquet(f"{d}/erc20_transfers.parquet"))
    plan = plan_of(store.transfers(buckets=[210000, 210001]))
    partition_filters = plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert "height_bucket" in partition_filters
    assert "210000" in partition_filters and "210001" in partition_filters
