"""Every query with reference SQL returns exactly what that SQL states."""

from __future__ import annotations

import pytest

from chainkeep.plans import (feed_jobs, health_jobs, ingest_jobs, reference_sql, reference_sql_names,
                             table_jobs)

from .compare import assert_same, duck
from .conftest import DATA_ROOT, data_folder

JOBS = {
    "count_blocks": table_jobs.count_blocks,
    "count_transfers": table_jobs.count_transfers,
    "latest_block_number": table_jobs.latest_block_number,
    "latest_processed_block": table_jobs.latest_processed_block,
    "get_block_by_id": table_jobs.get_block_by_id,
    "get_block_by_hash": table_jobs.get_block_by_hash,
    "get_block_by_number": table_jobs.get_block_by_number,
    "get_transfer": table_jobs.get_transfer,
    "list_blocks": table_jobs.list_blocks,
    "list_transfers_by_tx": table_jobs.list_transfers_by_tx,
    "transfers_per_block": table_jobs.transfers_per_block,
    "mark_processed": table_jobs.mark_processed,
    "mark_finalized": table_jobs.mark_finalized,
    "orphan_blocks": table_jobs.orphan_blocks,
    "orphan_transfers": table_jobs.orphan_transfers,
    "delete_blocks_above": table_jobs.delete_blocks_above,
    "delete_transfers_above": table_jobs.delete_transfers_above,
    "hard_rollback": table_jobs.hard_rollback,
    "soft_rollback": table_jobs.soft_rollback,
    "delete_block_by_id": table_jobs.delete_block_by_id,
    "delete_block_by_hash": table_jobs.delete_block_by_hash,
    "evolve_schema": table_jobs.evolve_schema,
    "evolve_schema_blocks": table_jobs.evolve_schema_blocks,
    "downgrade_schema": table_jobs.downgrade_schema,
    "write_tables": table_jobs.write_tables,
    "classify_errors": health_jobs.classify_errors,
    "rpc_errors_by_type": health_jobs.rpc_errors_by_type,
    "ingest_progress": health_jobs.ingest_progress,
    "reorg_report": health_jobs.reorg_report,
    "reorg_depth_distribution": health_jobs.reorg_depth_distribution,
    "reorg_impact": health_jobs.reorg_impact,
    "hourly_throughput": health_jobs.hourly_throughput,
    "ingest_lag_timeline": health_jobs.ingest_lag_timeline,
    "lag_alerts": health_jobs.lag_alerts,
    "chain_tip": feed_jobs.chain_tip,
    "node_view": feed_jobs.node_view,
    "confirmed_range": feed_jobs.confirmed_range,
    "scan_blocks": feed_jobs.scan_blocks,
    "project_block_headers": feed_jobs.project_block_headers,
    "resume_range": ingest_jobs.resume_range,
    "detect_reorg": ingest_jobs.detect_reorg,
    "find_common_ancestor": ingest_jobs.find_common_ancestor,
    "stored_node_mismatch": table_jobs.stored_node_mismatch,
    "chain_linkage_audit": table_jobs.chain_linkage_audit,
    "stale_height_transfers": table_jobs.stale_height_transfers,
    "finalized_transfers": table_jobs.finalized_transfers,
    "dropped_transfers": table_jobs.dropped_transfers,
    "upsert_blocks": table_jobs.upsert_blocks,
    "constraint_violations": table_jobs.constraint_violations,
    "validate_landed_feeds": feed_jobs.validate_landed_feeds,
    "parse_rpc_headers": feed_jobs.parse_rpc_headers,
}

FOLDERS = [f for f in ("sf0.001", "sf0.01", "odd") if (DATA_ROOT / f).is_dir()]


def test_every_sql_file_has_a_job():
    assert set(reference_sql_names()) <= set(JOBS)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(JOBS))
def test_query_matches_reference_sql(spark, name, folder):
    if name not in reference_sql_names():
        pytest.skip("no reference SQL")
    data_dir = data_folder(folder)
    assert_same(JOBS[name](spark, data_dir), duck(data_dir), reference_sql(name))
