"""What accounts hold and how they came to hold it, from stored transfers.

Amounts are exact at any size: they are summed as 18-digit limbs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainkeep.functions.amounts import SUM_LIMB_DIGITS, decimal_limbs, limb_sums_to_decimal, sum_decimal_columns
from chainkeep.operators.audits import final_heights, finalized_transfers

# Heights per piece of a running balance: a busy account's rows spread over as many tasks as pieces.
STATEMENT_HEIGHTS = 1000
# Limbs of 18 digits that a statement sums in columns; a uint256 has five, two of them in a row nine.
COLUMN_LIMBS = 9


def _sides(transfers: DataFrame, *columns: str | Column) -> DataFrame:
    """Two rows per transfer: ``out`` for the sender and ``in`` for the receiver."""
    sides = F.array(
        F.struct(F.lower("from_address").alias("address"), F.lit("out").alias("direction"),
                 F.lower("to_address").alias("counterparty")),
        F.struct(F.lower("to_address").alias("address"), F.lit("in").alias("direction"),
                 F.lower("from_address").alias("counterparty")))
    return transfers.select(F.lower("token_address").alias("token_address"), "value", *columns, F.inline(sides))


def finalized_balances(transfers: DataFrame, blocks: DataFrame) -> DataFrame:
    """``token_address, address, received, sent, balance`` over finalized transfers.

    Accounts whose balance is zero stay; a balance can be negative, since the
    tables do not reach back to the first block.
    """
    rows = _sides(finalized_transfers(transfers, blocks))
    sums = sum_decimal_columns(rows, ["token_address", "address"], {
        "received": F.when(F.col("direction") == "in", F.col("value")),
        "sent": F.when(F.col("direction") == "out", F.col("value"))})
    balance = F.zip_with("received", "sent", lambda r, s: (r - s).cast("decimal(38,0)"))
    return sums.select("token_address", "address", limb_sums_to_decimal(F.col("received")).alias("received"),
                       limb_sums_to_decimal(F.col("sent")).alias("sent"),
                       limb_sums_to_decimal(balance).alias("balance"))


def _running_totals(rows: DataFrame, account: list[str], names: list[str]) -> DataFrame:
    """Replace the columns ``names`` by their totals up to each row, per account in chain order.

    A running sum is taken within pieces of the chain, so no task sees an
    account's whole history.  Each piece opens with a row of its own that holds the
    total of the earlier pieces, so wide rows are sorted once and never joined.
    Rows without an account or height are left out.
    """
    rows = rows.dropna(subset=[*account, "_piece"])
    earlier = Window.partitionBy(*account).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    opening = (rows.groupBy(*account, "_piece").agg(*[F.sum(n).alias(n) for n in names])
               .select(*account, "_piece", F.array(*[F.coalesce(F.sum(n).over(earlier), F.lit(0)).cast("decimal(38,0)")
                                                     for n in names]).alias("_opening")))
    so_far = (Window.partitionBy(*account, "_piece")
              .orderBy(F.col("_opening").isNull(), "block_number", "log_index", "tx_hash", F.desc("direction"))
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = (rows.unionByName(opening, allowMissingColumns=True)
               .withColumns({"_before": F.first("_opening").over(so_far)} | {n: F.sum(n).over(so_far) for n in names})
               .filter(F.col("_opening").isNull()))
    return (running.withColumns({n: (F.coalesce(n, F.lit(0)) + F.col("_before")[i]).cast("decimal(38,0)") for i, n in enumerate(names)})
            .drop("_opening", "_before"))


def account_statement(transfers: DataFrame, blocks: DataFrame, heights: int = STATEMENT_HEIGHTS) -> DataFrame:
    """Canonical transfers of every account and token in chain order, with a running balance.

    Each limb of the amounts is summed in a column of its own.  Any contract can
    emit an amount of any length, so tokens with amounts of more than
    ``COLUMN_LIMBS`` limbs have a row for each limb instead.  These few tokens are
    broadcast: a shuffle by token would bring all rows of a busy one into one task.
    """
    final = final_heights(blocks).withColumn("final", F.lit(True))
    canon = transfers.filter("is_canonical").dropDuplicates(["tx_hash", "log_index"]).join(final, "block_number", "left")
    account, key = ["address", "token_address"], ["tx_hash", "log_index", "direction"]
    sign = F.when(F.col("direction") == "out", -1).otherwise(1)
    rows = (_sides(canon, "tx_hash", "log_index", "block_number", F.coalesce("final", F.lit(False)).alias("final"))
            .withColumns({"_limbs": F.transform(decimal_limbs(F.col("value")), lambda x: (x * sign).cast("decimal(18,0)")),
                          "_piece": F.floor(F.col("block_number") / heights)}))
    limbs = F.ceil(F.length("value") / SUM_LIMB_DIGITS).cast("int")
    wide = (transfers.filter("is_canonical").groupBy(F.lower("token_address").alias("token_address"))
            .agg(F.max(limbs).alias("_width")).filter(F.col("_width") > COLUMN_LIMBS))
    wide = F.broadcast(wide)

    names = [f"_limb{i}" for i in range(COLUMN_LIMBS)]
    by_column = rows.join(wide, "token_address", "left_anti").withColumns(
        {n: F.coalesce(F.get("_limbs", F.lit(i)), F.lit(0)).cast("decimal(18,0)") for i, n in enumerate(names)})
    by_column = _running_totals(by_column, account, names).withColumn("_balance", F.array(*names))

    padded = F.transform(F.sequence(F.lit(0), F.col("_width") - 1), lambda i: F.coalesce(F.get("_limbs", i), F.lit(0)).cast("decimal(18,0)"))
    by_row = rows.join(wide, "token_address")
    spread = by_row.select(*account, *key, "block_number", "_piece", F.posexplode(padded).alias("_at", "_limb"))
    totals = (_running_totals(spread, [*account, "_at"], ["_limb"]).groupBy(*key)
              .agg(F.array_sort(F.collect_list(F.struct("_at", "_limb"))).alias("_totals")))
    by_row = by_row.join(totals, key).withColumn("_balance", F.col("_totals._limb"))

    shown = [*account, "block_number", *key, "counterparty", "value", "final", "_balance"]
    amount = F.when((F.col("direction") == "out") & (F.col("value") != "0"), F.concat(F.lit("-"), "value"))
    return (by_column.select(*shown).unionByName(by_row.select(*shown))
            .select("address", "token_address", "block_number", "tx_hash", "log_index", "direction", "counterparty",
                    F.coalesce(amount, "value").alias("amount"), limb_sums_to_decimal(F.col("_balance")).alias("balance"), "final"))
