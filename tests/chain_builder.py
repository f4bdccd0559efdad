"""Small hand-made chains for scenario tests (all hashes and addresses are made up)."""

from __future__ import annotations

import datetime as dt
import hashlib

from chainkeep.schemas import BLOCKS, HEADER_FEED, LOG_FEED, TRANSFER_TOPIC, TRANSFERS
from chainkeep.sources.store import ChainStore

NOW = dt.datetime(2024, 1, 1)
LATER = dt.datetime(2024, 1, 2)


def hx(label: str) -> str:
    """A made-up 32-byte hash."""
    return "0x" + hashlib.sha256(label.encode()).hexdigest()


def addr(label: str) -> str:
    """A made-up 20-byte address."""
    return "0x" + hashlib.sha256(("a" + label).encode()).hexdigest()[:40]


def topic_of(address: str) -> str:
    return "0x" + "0" * 24 + address[2:]


def amount_data(value: int, nbytes: int = 32) -> str:
    return "0x" + format(value, "x").rjust(nbytes * 2, "0")


def chain_headers(branch: str, lo: int, hi: int, fork_from: str | None = None, fork_at: int | None = None,
                  seq_start: int = 0, tip: int | None = None) -> list[tuple]:
    """Header rows of heights lo..hi on ``branch``; below ``fork_at`` they follow ``fork_from``."""
    def label(n):
        return f"{fork_from}{n}" if fork_at is not None and n < fork_at else f"{branch}{n}"
    rows = []
    for i, n in enumerate(range(lo, hi + 1)):
        rows.append((n, hx(label(n)), hx(label(n - 1)), 1_700_000_000 + 12 * n, seq_start + i,
                     tip if tip is not None else hi))
    return rows


def transfer_logs(headers: list[tuple], per_block: int = 2, seq_from_header: bool = True,
                  tx_prefix: str = "tx") -> list[tuple]:
    rows = []
    for (n, h, _p, _e, seq, _t) in headers:
        for i in range(per_block):
            rows.append((n, h, hx(f"{tx_prefix}{n}-{i}"), i, addr("token"),
                         [TRANSFER_TOPIC, topic_of(addr(f"from{i}")), topic_of(addr(f"to{n}"))],
                         amount_data(1000 * n + i), False, seq))
    return rows


def headers_df(spark, rows):
    return spark.createDataFrame(rows, HEADER_FEED)


def logs_df(spark, rows):
    return spark.createDataFrame(rows, LOG_FEED)


def empty_store(spark, root: str, bucket_size: int = 10) -> ChainStore:
    store = ChainStore(spark, root, bucket_size=bucket_size)
    return store.import_tables(spark.createDataFrame([], BLOCKS), spark.createDataFrame([], TRANSFERS))
