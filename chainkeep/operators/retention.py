"""Which landed rows an endless ingestion still needs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainkeep.schemas import ANCESTOR_SEARCH_DEPTH

# Heights below a restart that the search for a common ancestor can reach.
WINDOW = ANCESTOR_SEARCH_DEPTH + 1


def needed_headers(headers: DataFrame, floor: int | None) -> DataFrame:
    """Observations at or above ``floor`` and the one that tells the chain tip, each once.

    Without a floor all stay.
    """
    once = headers.dropDuplicates(["observed_seq"])
    if floor is None:
        return once
    tip_seq = headers.filter("tip IS NOT NULL").agg(F.max("observed_seq")).scalar()
    return once.filter((F.col("number") >= floor) | F.coalesce(F.col("observed_seq") == tip_seq, F.lit(False)))


def needed_logs(logs: DataFrame, floor: int | None) -> DataFrame:
    """Logs at or above ``floor``, each delivery once; without a floor all stay."""
    kept = logs if floor is None else logs.filter(F.col("block_number") >= floor)
    return kept.dropDuplicates(["observed_seq", "tx_hash", "log_index"])
