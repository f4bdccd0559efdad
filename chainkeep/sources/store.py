"""The persisted ``blocks`` and ``erc20_transfers`` tables.

Both tables are Parquet, partitioned by ``height_bucket = height div
bucket_size`` (``number`` for blocks, ``block_number`` for transfers), sorted
by height within a bucket, with Bloom filters on the lookup keys.  A job
computes the next state of the buckets it touches and the store replaces
exactly those buckets:

* the next state is first staged in the shared checkpoint folder, because it
  is computed from the files about to be replaced, and checked against the
  per-row table rules (a violation stops the write);
* a redo note then names what was staged; a write that stops midway, be it
  inside one table or between both, is finished from it when the store is
  opened again, so a change of both tables happens whole or not at all;
* buckets that still hold rows are replaced with a dynamic partition
  overwrite;
* a job that may empty buckets adds one marker row (height NULL) to each bucket
  it touches, so that the same overwrite also replaces the emptied ones; reads
  through the store leave markers out.

Tables imported into an empty store replace nothing, so they are checked and
written directly, without staging; an import that stops midway is run again.

Two small things spare ingestion from searching whole tables:

* ``heights.json`` holds a summary of each bucket of blocks: the checkpoint, the
  highest id and the rows not yet final are read from it.  Every write brings it
  up to date; if it is lost, the next reader builds it from the table.
* ``transfer_index`` tells in which buckets a transaction has transfers,
  partitioned by the first digits of its hash.  It covers the older buckets; the
  newest ``index_span`` are searched directly, so no small write adds files to it.

A store has one writer at a time.  Open it with ``read_only`` to query it while
another job writes.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainkeep.schemas import (BLOCK_COLUMNS, BLOCKS, BUCKET_COL, DEFAULT_BUCKET_SIZE, STATUS_FINALIZED,
                               TRANSFER_COLUMNS, TRANSFERS)
from chainkeep.operators import checks
from chainkeep.session import materialize, path_exists, work_dir
from chainkeep.sources.files import partition_values, read_text, replace_text

_BLOOM_KEYS = {"blocks": ["hash"], "erc20_transfers": ["tx_hash", "token_address"]}
_TABLES = {"blocks": (BLOCKS, BLOCK_COLUMNS, "number"), "erc20_transfers": (TRANSFERS, TRANSFER_COLUMNS, "block_number")}

# Newest buckets of transfers that are searched directly instead of through the index.
INDEX_SPAN = 100
_INDEX_SCHEMA = "tx_hash string, height_bucket int, prefix string"
# Up to this many distinct transaction hashes, a key probe is pushed into the
# Parquet scan as an IN filter (row-group statistics and Bloom filters skip
# almost everything); larger batches are joined.
PROBE_PUSHDOWN_KEYS = 1000


def bucket_of(height: Column, bucket_size: int) -> Column:
    return F.floor(height / F.lit(bucket_size)).cast("int")


def with_bucket(df: DataFrame, height_col: str, bucket_size: int) -> DataFrame:
    """Add (or recompute) the partition column from the height column."""
    return df.withColumn(BUCKET_COL, bucket_of(F.col(height_col), bucket_size))


def no_rows(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty table that the optimizer knows to be empty, so that joins with it cost nothing."""
    return spark.range(1).filter(F.lit(False)).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema])


def one_of_each(rows: DataFrame, key: list[str]) -> DataFrame:
    """One row for each ``key``, with the rows of each bucket together.

    Copies have the same height, so one shuffle by bucket both brings them
    together and prepares the write.  Rows that share a key at heights of
    different buckets are found by a hash of their keys; they cost a second shuffle.
    """
    buckets = rows.groupBy(F.xxhash64(*key)).agg(F.min(BUCKET_COL).alias("lowest"), F.max(BUCKET_COL).alias("highest"))
    if buckets.filter("lowest != highest").agg(F.count("*")).first()[0]:
        return rows.dropDuplicates(key).hint("rebalance", BUCKET_COL)
    return rows.repartition(BUCKET_COL).dropDuplicates([BUCKET_COL, *key])


class BucketSummary(NamedTuple):
    """What one bucket of blocks holds; heights are None where no row has them."""

    blocks: int
    canonical: int
    top_canonical: int | None
    top_processed: int | None      # canonical and processed
    highest_id: int
    lowest_not_final: int | None   # canonical and not FINALIZED


def summarize_buckets(blocks: DataFrame) -> dict[int, BucketSummary]:
    """One summary for each height bucket of ``blocks``."""
    canonical, number = F.col("is_canonical"), F.col("number")
    found = blocks.groupBy(BUCKET_COL).agg(
        F.count("*"), F.count_if(canonical), F.max(F.when(canonical, number)),
        F.max(F.when(canonical & F.col("processed_at").isNotNull(), number)), F.max("id"),
        F.min(F.when(canonical & (F.col("status") != STATUS_FINALIZED), number)))
    return {row[0]: BucketSummary(*row[1:]) for row in found.collect()}


class ChainStore:
    """Location and layout of one pair of block / transfer tables."""

    def __init__(self, spark: SparkSession, root: str, bucket_size: int = DEFAULT_BUCKET_SIZE,
                 index_span: int = INDEX_SPAN, read_only: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.bucket_size, self.index_span = bucket_size, index_span
        self.blocks_path = f"{self.root}/blocks"
        self.transfers_path = f"{self.root}/erc20_transfers"
        self.read_only = read_only
        self._paths = {"blocks": self.blocks_path, "erc20_transfers": self.transfers_path}
        self._interrupted = False
        if not read_only:
            self.finish_interrupted_write()

    # -- layout -------------------------------------------------------------------------
    def bucket(self, height: int) -> int:
        return height // self.bucket_size

    def buckets_between(self, lo: int, hi: int) -> list[int]:
        return list(range(self.bucket(lo), self.bucket(hi) + 1)) if lo <= hi else []

    # -- reads --------------------------------------------------------------------------
    def _read(self, path: str, schema: T.StructType, height_col: str,
              a: int | None, b: int | None, buckets: Iterable[int] | None) -> DataFrame:
        if self._interrupted:
            self.finish_interrupted_write()
        full = T.StructType(schema.fields + [T.StructField(BUCKET_COL, T.IntegerType())])
        if not path_exists(self.spark, path):
            return no_rows(self.spark, full)
        df = self.spark.read.schema(full).parquet(path).filter(F.col(height_col).isNotNull())
        if buckets is not None:
            df = df.filter(F.col(BUCKET_COL).isin(list(buckets)))
        if a is not None:
            df = df.filter((F.col(BUCKET_COL) >= self.bucket(a)) & (F.col(height_col) >= a))
        if b is not None:
            df = df.filter((F.col(BUCKET_COL) <= self.bucket(b)) & (F.col(height_col) <= b))
        return df

    def blocks(self, a: int | None = None, b: int | None = None,
               buckets: Iterable[int] | None = None) -> DataFrame:
        """Stored blocks (with ``height_bucket``); a height range prunes partitions."""
        return self._read(self.blocks_path, BLOCKS, "number", a, b, buckets)

    def transfers(self, a: int | None = None, b: int | None = None,
                  buckets: Iterable[int] | None = None) -> DataFrame:
        """Stored transfers (with ``height_bucket``) by stored ``block_number``."""
        return self._read(self.transfers_path, TRANSFERS, "block_number", a, b, buckets)

    # -- summary of the blocks -------------------------------------------------------------
    def _notes(self, name: str) -> dict:
        return json.loads(read_text(self.spark, f"{self.root}/{name}.json") or "{}")

    def _note(self, name: str, notes: dict) -> None:
        replace_text(self.spark, f"{self.root}/{name}.json", json.dumps(notes))

    def summary(self) -> dict[int, BucketSummary]:
        """A summary for each bucket of blocks, built from the table when it is missing."""
        if self._interrupted:
            self.finish_interrupted_write()
        kept = self._notes("heights").get("buckets")
        if kept is None:
            found = summarize_buckets(self.blocks())
            if not self.read_only:
                self._note("heights", {"buckets": found})
            return found
        return {int(b): BucketSummary(*s) for b, s in kept.items()}

    def checkpoint(self) -> int | None:
        """The highest canonical height whose processing finished."""
        return max((s.top_processed for s in self.summary().values() if s.top_processed is not None), default=None)

    def highest_id(self) -> int:
        return max((s.highest_id for s in self.summary().values()), default=0)

    def buckets_not_final(self, h: int) -> list[int]:
        """Buckets with canonical blocks at or below ``h`` that are not FINALIZED."""
        return sorted(b for b, s in self.summary().items() if s.lowest_not_final is not None and s.lowest_not_final <= h)

    def canonical_page(self, limit: int, offset: int) -> tuple[list[int], int]:
        """Buckets that hold canonical blocks ``offset + 1`` to ``offset + limit``, newest first, and the offset within them."""
        held, found = [], 0
        for b, s in sorted(self.summary().items(), reverse=True):
            if not held and s.canonical <= offset:
                offset -= s.canonical
                continue
            held.append(b)
            found += s.canonical
            if found >= offset + limit:
                break
        return held, offset

    # -- index of the transfers --------------------------------------------------------------
    def _add_to_index(self, transfers: DataFrame, path: str) -> None:
        pairs = transfers.select("tx_hash", BUCKET_COL).distinct().withColumn("prefix", F.substring("tx_hash", 3, 2))
        (pairs.hint("rebalance", "prefix").sortWithinPartitions("prefix", "tx_hash")
         .write.mode("append").partitionBy("prefix").parquet(path))

    def _extend_index(self) -> None:
        """Cover all buckets but the newest once ``index_span`` of them are not covered."""
        stored = sorted(int(b) for b in partition_values(self.spark, self.transfers_path, BUCKET_COL) if b.isdigit())
        index = self._notes("index") or {"covered": 0, "path": f"{self.root}/transfer_index-{uuid.uuid4().hex[:12]}"}
        todo = [b for b in stored[:-1] if b >= index["covered"]]
        if len(todo) >= self.index_span:
            self._add_to_index(self.transfers(buckets=todo), index["path"])
            self._note("index", index | {"covered": todo[-1] + 1})

    def transfer_buckets(self, keys: DataFrame) -> list[int]:
        """Buckets that hold stored transfers under ``keys`` (tx_hash in any case, log_index).

        A revived transfer keeps its old height, so a key can be stored in any
        bucket.  Stored hashes are lowercase (the store checks every row it
        writes), so equality on the raw column is exact.
        """
        if not self._interrupted and not path_exists(self.spark, self.transfers_path):
            return []
        keys = keys.select(F.lower("tx_hash").alias("tx_hash"), "log_index").distinct()
        txs = keys.select("tx_hash").distinct()
        some = txs.limit(PROBE_PUSHDOWN_KEYS + 1).collect()
        few = F.col("tx_hash").isin([r[0] for r in some]) if len(some) <= PROBE_PUSHDOWN_KEYS else None
        stored, index = self.transfers(), self._notes("index")
        if index:
            prefixes = [r[0] for r in txs.select(F.substring("tx_hash", 3, 2)).distinct().collect()]
            pairs = self.spark.read.schema(_INDEX_SCHEMA).parquet(index["path"]).filter(F.col("prefix").isin(prefixes))
            hits = (pairs if few is None else pairs.filter(few)).join(txs, "tx_hash", "left_semi").select(BUCKET_COL).distinct()
            stored = stored.filter((F.col(BUCKET_COL) >= index["covered"]) | F.col(BUCKET_COL).isin([r[0] for r in hits.collect()]))
        stored = stored.select("tx_hash", "log_index", BUCKET_COL)
        hit = (stored if few is None else stored.filter(few)).join(keys, ["tx_hash", "log_index"], "left_semi")
        return [r[0] for r in hit.select(BUCKET_COL).distinct().collect()]

    # -- writes -------------------------------------------------------------------------
    def _overwrite(self, name: str, rows: DataFrame, dynamic: bool) -> None:
        """Write rows of which each bucket lies in one or a few partitions.

        Bloom filters are as large as the bucket needs; at their fixed size each
        would take a megabyte, more than most buckets of blocks.
        """
        writer = (rows.sortWithinPartitions(BUCKET_COL, _TABLES[name][2])
                  .write.mode("overwrite")
                  .option("partitionOverwriteMode", "dynamic" if dynamic else "static")
                  .option("parquet.bloom.filter.adaptive.enabled", "true"))
        for key in _BLOOM_KEYS[name]:
            writer = writer.option(f"parquet.bloom.filter.enabled#{key}", "true")
        writer.partitionBy(BUCKET_COL).parquet(self._paths[name])

    def _stage(self, name: str, rows: DataFrame, buckets: Iterable[int], may_empty: bool) -> dict:
        """Write the next state of the touched buckets aside and check it.

        Every row written passes the per-row table rules (one map-only pass
        over the staged rows); a violation stops the write.  So stored hashes
        and addresses are always lowercase, which lets key probes push plain
        equality filters into the Parquet scan.
        """
        _schema, columns, height_col = _TABLES[name]
        touched = sorted(set(int(x) for x in buckets))
        rows = rows.select(*columns, bucket_of(F.col(height_col), self.bucket_size).alias(BUCKET_COL))
        write = {"table": name, "staged": work_dir(self.spark, f"next-{name}"), "buckets": touched, "may_empty": may_empty}
        rows.filter(F.col(BUCKET_COL).isin(touched)).write.mode("errorifexists").parquet(write["staged"])
        checks.raise_on_violations(self._row_breakers(self._staged(write), height_col))
        return write

    def _staged(self, write: dict) -> DataFrame:
        full = T.StructType(_TABLES[write["table"]][0].fields + [T.StructField(BUCKET_COL, T.IntegerType())])
        return self.spark.read.schema(full).parquet(write["staged"])

    @staticmethod
    def _row_breakers(rows: DataFrame, height_col: str) -> DataFrame:
        if height_col == "number":
            return checks.row_rule_breakers(rows, "blocks", checks.block_row_rules(), checks.block_key_text())
        return checks.row_rule_breakers(rows, "erc20_transfers", checks.transfer_row_rules(),
                                        checks.transfer_key_text())

    def _replace(self, name: str, write: dict) -> None:
        """Bring one table, and what is kept beside it, to its staged next state."""
        rows, touched = self._staged(write), write["buckets"]
        if name == "erc20_transfers":
            index = self._notes("index")
            old = [b for b in touched if index and b < index["covered"]]
            if old:
                known = self.transfers(buckets=old).select("tx_hash", BUCKET_COL)
                new = rows.filter(F.col(BUCKET_COL).isin(old)).select("tx_hash", BUCKET_COL)
                self._add_to_index(new.join(known, ["tx_hash", BUCKET_COL], "left_anti"), index["path"])
        written = rows
        if write["may_empty"]:
            markers = self.spark.createDataFrame([(b,) for b in touched], f"{BUCKET_COL} int")
            written = rows.unionByName(markers, allowMissingColumns=True)
        self._overwrite(name, written.hint("rebalance", BUCKET_COL), dynamic=True)
        if name == "blocks":
            kept = self._notes("heights").get("buckets")
            if kept is not None:
                kept = {b: s for b, s in kept.items() if int(b) not in set(touched)}
                self._note("heights", {"buckets": kept | summarize_buckets(rows)})

    def finish_interrupted_write(self) -> None:
        """Finish the write that the redo note names, if one stopped midway."""
        self._interrupted = False
        writes = self._notes("redo").get("writes")
        if not writes:
            return
        try:
            for write in writes:
                self._replace(write["table"], write)
            self._note("redo", {"writes": []})
        except BaseException:
            self._interrupted = True
            raise
        if any(write["table"] == "erc20_transfers" for write in writes):
            self._extend_index()

    def _write(self, changes: list[tuple[str, DataFrame, Iterable[int], bool]]) -> None:
        writes = [self._stage(name, rows, buckets, may_empty) for name, rows, buckets, may_empty in changes if buckets]
        if writes:
            self._note("redo", {"writes": writes})
            self.finish_interrupted_write()

    def write_blocks(self, rows: DataFrame, buckets: Iterable[int], may_empty: bool = True) -> None:
        """Replace the given buckets of ``blocks``.

        ``may_empty=False`` promises that every touched bucket keeps rows (true
        of upserts and flag changes), so no marker rows are written.
        """
        self._write([("blocks", rows, list(buckets), may_empty)])

    def write_transfers(self, rows: DataFrame, buckets: Iterable[int], may_empty: bool = True) -> None:
        """Replace the given buckets of ``erc20_transfers``."""
        self._write([("erc20_transfers", rows, list(buckets), may_empty)])

    def write_both(self, blocks: DataFrame, transfers: DataFrame, block_buckets: Iterable[int],
                   transfer_buckets: Iterable[int], may_empty: bool = True) -> None:
        """Replace buckets of both tables as one change, transfers first."""
        self._write([("erc20_transfers", transfers, list(transfer_buckets), may_empty),
                     ("blocks", blocks, list(block_buckets), may_empty)])

    def import_tables(self, blocks: DataFrame | None = None, transfers: DataFrame | None = None,
                      strict: bool = False) -> "ChainStore":
        """Load exported tables (either or both) into this store, collapsing exact repeats.

        Stored rows equal in ``id`` (blocks) or in ``(tx_hash, log_index)``
        (transfers) are copies of one another, so one of each is kept.  Rows
        breaking a per-row table rule stop the load before anything is written.
        ``strict`` also stops it when, copies aside, two rows share a key or a
        height has two canonical blocks; exports taken after a crash can have
        such heights, which the next ingestion repairs.
        """
        loads = []
        if transfers is not None:
            loads.append(("erc20_transfers", transfers, ["tx_hash", "log_index"]))
        if blocks is not None:
            loads.append(("blocks", blocks, ["id"]))
        for name, given, key in loads:
            broken = self._row_breakers(given, _TABLES[name][2])
            if strict:
                kept = given.dropDuplicates(key)
                broken = checks.block_violations(kept) if name == "blocks" else checks.transfer_violations(kept)
            checks.raise_on_violations(broken)
        for name, given, key in loads:
            _schema, columns, height_col = _TABLES[name]
            rows = given.select(*columns, bucket_of(F.col(height_col), self.bucket_size).alias(BUCKET_COL))
            rows = one_of_each(rows, key)
            if path_exists(self.spark, self._paths[name]):   # the given table may be read from the files it replaces
                rows = materialize(rows)
            self._note("heights" if name == "blocks" else "index", {})
            self._overwrite(name, rows, dynamic=False)
        return self
