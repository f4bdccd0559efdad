"""Schema upgrades and downgrades of the stored tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from chainkeep.operators import mutations
from chainkeep.plans.ingest import table_difference
from chainkeep.schemas import BLOCK_COLUMNS, TRANSFER_COLUMNS
from chainkeep.sources.landed import read_table

from .conftest import data_folder


def test_downgrade_then_upgrade(spark):
    d = data_folder("sf0.01")
    transfers, blocks = read_table(spark, d, "erc20_transfers"), read_table(spark, d, "blocks")
    back = mutations.evolve_transfers(mutations.downgrade_transfers(transfers))
    assert back.columns == TRANSFER_COLUMNS and back.count() == transfers.count()
    assert back.filter(F.col("token_address") != "").count() == 0
    assert table_difference(back.drop("token_address"), transfers.drop("token_address")) == 0
    up = mutations.evolve_blocks(mutations.downgrade_blocks(blocks))
    assert up.columns == BLOCK_COLUMNS and up.filter(F.col("status") != "PENDING").count() == 0


def test_new_shape_rows_keep_their_values_when_unioned(spark):
    d = data_folder("sf0.01")
    legacy, current = read_table(spark, d, "legacy_transfers"), read_table(spark, d, "erc20_transfers")
    both = mutations.union_evolved(legacy, current, mutations.evolve_transfers)
    assert both.count() == legacy.count() + current.count()
    kept = both.filter(F.col("token_address") != "").count()
    assert kept == current.filter(F.col("token_address") != "").count()
    lb, cb = read_table(spark, d, "legacy_blocks"), read_table(spark, d, "blocks")
    blocks = mutations.union_evolved(lb, cb, mutations.evolve_blocks)
    assert blocks.filter(F.col("status") == "FINALIZED").count() == cb.filter(F.col("status") == "FINALIZED").count()
