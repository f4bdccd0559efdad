"""Consumer views and audits over the stored transfer table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainkeep.functions.amounts import sum_decimal_strings
from chainkeep.functions.checksum import checksum_address
from chainkeep.schemas import STATUS_FINALIZED, TRANSFER_COLUMNS


def canonical_value_total(transfers: DataFrame) -> DataFrame:
    """Per token: canonical transfer count and exact total value (base-10 text).

    Rows stored before the token column existed form the ``''`` group.
    """
    canon = (transfers.filter(F.col("is_canonical"))
             .dropDuplicates(["tx_hash", "log_index"])
             .select("token_address", "value"))
    totals = sum_decimal_strings(canon, ["token_address"], "value", "total_value", count_col="transfers")
    return totals.select("token_address", "transfers", "total_value")


def final_heights(blocks: DataFrame) -> DataFrame:
    """``block_number`` of every canonical FINALIZED block."""
    return (blocks.filter(F.col("is_canonical") & (F.col("status") == STATUS_FINALIZED))
            .select(F.col("number").alias("block_number")).distinct())


def finalized_transfers(transfers: DataFrame, blocks: DataFrame) -> DataFrame:
    """Canonical transfers whose stored height holds a canonical FINALIZED block."""
    return (transfers.filter(F.col("is_canonical"))
            .join(final_heights(blocks), "block_number", "left_semi")
            .dropDuplicates(["tx_hash", "log_index"])
            .select("tx_hash", "log_index", "block_number", "from_address", "to_address", "value",
                    "token_address"))


def dropped_transfers(transfers: DataFrame, blocks: DataFrame) -> DataFrame:
    """Every orphaned transfer, and whether the chain has it again elsewhere.

    A transaction mined again can have another height and other log positions,
    so its transfers are found by transaction, accounts, amount and token; rows
    stored without a token match any.  ``was_final`` marks those that consumers
    may have relied on: their block was orphaned after it was FINALIZED.
    """
    hexes = ["tx_hash", "from_address", "to_address"]
    same = [F.lower(c).alias(f"_{c}") for c in hexes] + [F.col("value").alias("_value")]
    token = F.lower("token_address").alias("_token")
    again = (transfers.filter("is_canonical").groupBy(*same, token.alias("_token_again"))
             .agg(F.min("block_number").alias("_again")))
    dropped = transfers.filter("NOT is_canonical").dropDuplicates(["tx_hash", "log_index"]).select("*", *same, token)
    any_token = (F.col("_token") == F.col("_token_again")) | (F.col("_token") == "") | (F.col("_token_again") == "")
    found = (dropped.join(again, [f"_{c}" for c in [*hexes, "value"]]).filter(any_token)
             .groupBy("tx_hash", "log_index").agg(F.min("_again").alias("remined_at")))
    final = (blocks.filter(~F.col("is_canonical") & (F.col("status") == STATUS_FINALIZED))
             .select(F.col("number").alias("block_number")).distinct().withColumn("_final", F.lit(True)))
    return (dropped.join(found, ["tx_hash", "log_index"], "left").join(final, "block_number", "left")
            .select("tx_hash", "log_index", "block_number", "from_address", "to_address", "value", "token_address",
                    F.col("remined_at").isNotNull().alias("remined"), "remined_at",
                    F.coalesce("_final", F.lit(False)).alias("was_final")))


def checksum_addresses(transfers: DataFrame) -> DataFrame:
    """Transfers with from, to and token addresses in EIP-55 mixed case.

    A map-side Arrow UDF over the three columns: no shuffle beyond the
    per-key deduplication.
    """
    t = transfers.dropDuplicates(["tx_hash", "log_index"])
    return t.select(*[checksum_address(F.col(c)).alias(c)
                      if c in ("from_address", "to_address", "token_address") else F.col(c)
                      for c in TRANSFER_COLUMNS])


def token_daily_volume(transfers: DataFrame, blocks: DataFrame) -> DataFrame:
    """Per token and UTC day: canonical transfer count and exact total amount.

    A transfer is dated by the canonical block at its stored height (the
    earliest block time when a crash left two canonical blocks there);
    transfers whose height has no canonical block are not counted.  The
    block side has one row per height, and the exact sum pre-aggregates per
    (token, day) before it shuffles, so a hot token costs one partial row per
    map task.
    """
    days = (blocks.filter(F.col("is_canonical"))
            .groupBy(F.col("number").alias("block_number"))
            .agg(F.min("timestamp").alias("_ts"))
            .select("block_number", F.to_date("_ts").alias("day")))
    canon = (transfers.filter(F.col("is_canonical"))
             .dropDuplicates(["tx_hash", "log_index"])
             .select("block_number", "token_address", "value")
             .join(days, "block_number"))
    return (sum_decimal_strings(canon, ["token_address", "day"], "value", "total_value", count_col="transfers")
            .select("token_address", "day", "transfers", "total_value"))
