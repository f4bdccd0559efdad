"""Default parameters of the packaged jobs.

``now`` is a parameter of every job that stamps rows, so that a run is
reproducible and a rerun writes the same tables.
"""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_NOW = dt.datetime(2024, 1, 1, 0, 0, 0)
# Page shapes of the paging jobs.
LIST_BLOCKS_LIMIT = 100
LIST_BLOCKS_OFFSET = 20
LIST_TRANSFERS_LIMIT = 3
LIST_TRANSFERS_OFFSET = 1
# Start block of a restart when the stored tables hold no checkpoint.
DEFAULT_START_BLOCK = 0


def midpoint_height(df: DataFrame, col: str) -> int:
    """Middle of a table's stored height range (the default cut of rollbacks)."""
    row = df.agg(F.min(col), F.max(col)).first()
    if row[0] is None:
        return 0
    return (int(row[0]) + int(row[1])) // 2
