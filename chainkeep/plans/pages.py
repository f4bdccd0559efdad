"""Pages of a store's tables, read from the buckets that hold them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainkeep.operators.lookups import list_blocks
from chainkeep.sources.store import ChainStore


def stored_blocks_page(store: ChainStore, limit: int, offset: int = 0) -> DataFrame:
    """Canonical blocks ``offset + 1`` to ``offset + limit``, newest first.

    The store's summary tells which buckets hold them, so a page far down costs
    no more than the first one.
    """
    buckets, within = store.canonical_page(limit, offset)
    page = list_blocks(store.blocks(buckets=buckets), limit, within)
    return page.withColumn("position", F.col("position") + F.lit(offset - within))
