"""Next states of the stored tables: upserts, stamps, orphaning and deletes.

Each function takes stored rows (usually only the buckets a job touches) and
returns their next state; ``ChainStore`` writes it.  Stored rows carry the
``height_bucket`` column; functions that change heights recompute it.
Inputs are assumed free of exact repeats, which ``ChainStore.import_tables``
guarantees for anything it stores.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainkeep.schemas import (BLOCK_COLUMNS, BUCKET_COL, DEFAULT_BUCKET_SIZE, STATUS_FINALIZED,
                               STATUS_PENDING, TRANSFER_COLUMNS)
from chainkeep.session import materialize
from chainkeep.sources.store import bucket_of

HASH_PATTERN = r"^0x[0-9a-f]{64}\z"


def _ts(now: dt.datetime | Column) -> Column:
    return now if isinstance(now, Column) else F.lit(now).cast("timestamp_ntz")


def _keep_bucket(df: DataFrame, height_col: str, bucket_size: int) -> list[Column]:
    if BUCKET_COL in df.columns:
        return [F.col(BUCKET_COL)]
    return [bucket_of(F.col(height_col), bucket_size).alias(BUCKET_COL)]


def upsert_blocks(stored: DataFrame, batch: DataFrame, now: dt.datetime | Column,
                  base_id: Column, start_height: Column | int,
                  bucket_size: int = DEFAULT_BUCKET_SIZE) -> DataFrame:
    """Insert batch blocks with defaults; a stored (hash, number) is only revived.

    ``batch`` has ``hash, number, parent_hash, timestamp`` with one block per
    height (a node view).  New rows get ``id = base_id + number - start + 1``,
    which is unique and above every stored id without a global window.
    """
    start = start_height if isinstance(start_height, Column) else F.lit(start_height)
    b = batch.select(F.lower("hash").alias("n_hash"), F.col("number").alias("n_number"),
                     F.col("parent_hash").alias("n_parent_hash"),
                     F.col("timestamp").alias("n_timestamp")).dropDuplicates(["n_hash", "n_number"])
    s = stored.withColumn("_stored", F.lit(True)).withColumn("_key_hash", F.lower("hash"))
    j = s.join(b, (s._key_hash == b.n_hash) & (s.number == b.n_number), "full_outer")
    is_stored = F.coalesce(F.col("_stored"), F.lit(False))
    in_batch = F.col("n_number").isNotNull()
    now_ts = _ts(now)
    out = j.select(
        F.when(is_stored, F.col("id"))
         .otherwise(base_id + F.col("n_number") - start + F.lit(1)).cast("bigint").alias("id"),
        F.when(is_stored, F.col("hash")).otherwise(F.col("n_hash")).alias("hash"),
        F.when(is_stored, F.col("number")).otherwise(F.col("n_number")).alias("number"),
        F.when(is_stored, F.col("parent_hash")).otherwise(F.col("n_parent_hash")).alias("parent_hash"),
        F.when(is_stored, F.col("timestamp")).otherwise(F.col("n_timestamp")).alias("timestamp"),
        F.when(is_stored, F.col("processed_at")).alias("processed_at"),
        F.when(is_stored, F.col("created_at")).otherwise(now_ts).alias("created_at"),
        F.when(in_batch, F.lit(True)).otherwise(F.col("is_canonical")).alias("is_canonical"),
        F.when(in_batch, F.lit(None).cast("timestamp_ntz"))
         .otherwise(F.col("reorg_detected_at")).alias("reorg_detected_at"),
        F.when(is_stored, F.col("status")).otherwise(F.lit(STATUS_PENDING)).alias("status"),
    )
    return out.withColumn(BUCKET_COL, bucket_of(F.col("number"), bucket_size))


def first_payload_per_key(transfers: DataFrame) -> DataFrame:
    """One decoded transfer per (tx_hash, log_index): the first by block_number, observed_seq."""
    payload = F.struct("block_number", "from_address", "to_address", "value", "token_address")
    order = F.struct("block_number", F.coalesce("observed_seq", F.lit(0)).alias("s"),
                     "from_address", "to_address", "value", "token_address")
    firsts = (transfers.groupBy(F.lower("tx_hash").alias("tx_hash"), "log_index")
              .agg(F.min_by(payload, order).alias("p")))
    return firsts.select("tx_hash", "log_index", "p.*")


def upsert_transfers(stored: DataFrame, batch: DataFrame, bucket_size: int = DEFAULT_BUCKET_SIZE,
                     refresh_payload: bool = False) -> DataFrame:
    """Insert decoded transfers; a stored key is revived and keeps payload and height.

    ``batch`` holds decoded transfers (``observed_seq`` optional); a key
    repeated in it keeps its first payload by ``block_number``, then
    ``observed_seq``.  An empty batch returns ``stored`` unchanged.  With
    ``refresh_payload`` a stored key takes the batch's payload and height.
    """
    if "observed_seq" not in batch.columns:
        batch = batch.withColumn("observed_seq", F.lit(None).cast("bigint"))
    b = first_payload_per_key(batch).select(*[F.col(c).alias("n_" + c) for c in
                                               ["tx_hash", "log_index", "block_number", "from_address",
                                                "to_address", "value", "token_address"]])
    s = stored.withColumn("_stored", F.lit(True)).withColumn("_key_tx", F.lower("tx_hash"))
    j = s.join(b, (s._key_tx == b.n_tx_hash) & (s.log_index == b.n_log_index), "full_outer")
    is_stored = F.coalesce(F.col("_stored"), F.lit(False))
    in_batch = F.col("n_log_index").isNotNull()

    def pick(c: str) -> Column:
        keep = ~in_batch if refresh_payload else is_stored
        return F.when(keep, F.col(c)).otherwise(F.col("n_" + c)).alias(c)

    out = j.select(
        pick("tx_hash"), pick("log_index"), pick("block_number"), pick("from_address"),
        pick("to_address"), pick("value"),
        F.when(in_batch, F.lit(True)).otherwise(F.col("is_canonical")).alias("is_canonical"),
        F.when(in_batch, F.lit(None).cast("timestamp_ntz"))
         .otherwise(F.col("reorg_detected_at")).alias("reorg_detected_at"),
        pick("token_address"),
    )
    return out.withColumn(BUCKET_COL, bucket_of(F.col("block_number"), bucket_size))


def mark_processed(stored: DataFrame, a: int | None, b: int | None, now: dt.datetime | Column,
                   heights: DataFrame | None = None) -> DataFrame:
    """Stamp ``processed_at = now`` on unstamped rows in [a, b] (or at ``heights``)."""
    cond = F.col("processed_at").isNull()
    if a is not None:
        cond = cond & (F.col("number") >= a)
    if b is not None:
        cond = cond & (F.col("number") <= b)
    df = stored
    if heights is not None:
        marks = heights.select(F.col("number").alias("_h")).distinct().withColumn("_hit", F.lit(True))
        df = stored.join(marks, stored.number == marks._h, "left").drop("_h")
        cond = cond & F.coalesce(F.col("_hit"), F.lit(False))
    out = df.withColumn("processed_at", F.when(cond, _ts(now)).otherwise(F.col("processed_at")))
    return out.drop("_hit") if heights is not None else out


def mark_finalized(stored: DataFrame, h: int | Column) -> DataFrame:
    """Canonical rows with ``number <= h`` and another status become FINALIZED."""
    hc = h if isinstance(h, Column) else F.lit(h)
    cond = (F.col("number") <= hc) & F.col("is_canonical") & (F.col("status") != STATUS_FINALIZED)
    return stored.withColumn("status", F.when(F.coalesce(cond, F.lit(False)), STATUS_FINALIZED)
                             .otherwise(F.col("status")))


def finalizable(stored: DataFrame, h: int | Column) -> Column:
    """Predicate of rows that ``mark_finalized(h)`` would change."""
    hc = h if isinstance(h, Column) else F.lit(h)
    return F.coalesce((F.col("number") <= hc) & F.col("is_canonical")
                      & (F.col("status") != STATUS_FINALIZED), F.lit(False))


def orphan_blocks(stored: DataFrame, h: int | Column, now: dt.datetime | Column) -> DataFrame:
    """Rows with ``number > h``: not canonical, ``reorg_detected_at = now`` (orphans too)."""
    hc = h if isinstance(h, Column) else F.lit(h)
    above = F.col("number") > hc
    return stored.withColumns({
        "is_canonical": F.when(above, F.lit(False)).otherwise(F.col("is_canonical")),
        "reorg_detected_at": F.when(above, _ts(now)).otherwise(F.col("reorg_detected_at")),
    })


def orphan_transfers(stored: DataFrame, h: int | Column, now: dt.datetime | Column) -> DataFrame:
    """Rows with stored ``block_number > h``: not canonical, ``reorg_detected_at = now``."""
    hc = h if isinstance(h, Column) else F.lit(h)
    above = F.col("block_number") > hc
    return stored.withColumns({
        "is_canonical": F.when(above, F.lit(False)).otherwise(F.col("is_canonical")),
        "reorg_detected_at": F.when(above, _ts(now)).otherwise(F.col("reorg_detected_at")),
    })


def delete_blocks_above(stored: DataFrame, h: int) -> DataFrame:
    """Blocks with ``number <= h``; height h survives."""
    return stored.filter(F.col("number") <= h)


def delete_transfers_above(stored: DataFrame, h: int) -> DataFrame:
    """Transfers with ``block_number <= h``; rows at h survive."""
    return stored.filter(F.col("block_number") <= h)


def delete_blocks_by_id(stored: DataFrame, ids: DataFrame) -> DataFrame:
    """Blocks whose id is not in ``ids`` (column ``id``); transfers are not touched."""
    keys = ids.select("id").distinct()
    return stored.join(keys, "id", "left_anti").select(*stored.columns)


def delete_blocks_by_hash(stored: DataFrame, hashes: DataFrame) -> DataFrame:
    """Blocks whose hash (any case) is not in ``hashes`` (column ``hash``)."""
    keys = hashes.select(F.lower("hash").alias("_k")).distinct()
    return stored.join(keys, F.lower(stored.hash) == keys._k, "left_anti")


def _key_conflicts(stored: DataFrame, sound: DataFrame) -> DataFrame:
    """``requested_seq, id`` of sound requests whose key another id holds when their turn comes.

    An id holds its stored key until its first accepted request, and each
    accepted key until its next one.  Whether a request is accepted depends on
    earlier requests only, so judging all of them against the last guess, until
    nothing changes, gives the result of applying them one at a time; the
    passes needed are the longest chain of requests that decide each other,
    plus one.
    """
    wanted = sound.select("hash", "number").distinct()
    turns = Window.partitionBy("id").orderBy(F.col("requested_seq").asc_nulls_first())
    first_keys = (stored.select("id", F.lower("hash").alias("hash"), "number", F.lit(None).cast("bigint").alias("requested_seq"))
                  .join(wanted, ["hash", "number"], "left_semi"))
    first_keys = materialize(first_keys, "stored-keys")
    refused = sound.select("requested_seq", "id").limit(0)
    while True:
        accepted = sound.join(refused, ["requested_seq", "id"], "left_anti")
        held = (first_keys.unionByName(accepted.select(*first_keys.columns))
                .withColumn("_until", F.lead("requested_seq").over(turns))
                .select("hash", "number", F.col("id").alias("_holder"), F.col("requested_seq").alias("_since"), "_until"))
        other = ((F.col("id") != F.col("_holder"))
                 & (F.col("_since").isNull() | (F.col("_since") < F.col("requested_seq")))
                 & (F.col("_until").isNull() | (F.col("_until") > F.col("requested_seq"))))
        clash = sound.join(held, ["hash", "number"]).filter(other)
        judged = materialize(clash.select("requested_seq", "id").distinct(), "key-conflicts")
        changed = (judged.withColumn("_n", F.lit(1)).unionByName(refused.withColumn("_n", F.lit(-1)))
                   .groupBy("requested_seq").agg(F.sum("_n").alias("_n")).filter("_n != 0"))
        if changed.isEmpty():
            return judged
        refused = judged


def apply_block_corrections(stored: DataFrame, corrections: DataFrame,
                            bucket_size: int = DEFAULT_BUCKET_SIZE) -> tuple[DataFrame, DataFrame]:
    """Overwrite hash, number, parent_hash and timestamp by id -> (next, rejected).

    Requests are taken in ``requested_seq`` order, hashes lowercased.  A request
    is rejected when its id is not stored, a value is NULL, a hash is not 0x +
    64 hex digits, or its (hash, number) belongs to another id at that point of
    the order.  The last accepted request of an id decides; flags, status and
    times stay.  ``rejected`` has ``requested_seq, id, reason``.
    """
    req = corrections.select("id", F.lower("hash").alias("hash"), "number",
                             F.lower("parent_hash").alias("parent_hash"), "timestamp",
                             "requested_seq").dropDuplicates(["requested_seq"])
    ids = stored.select(F.col("id").alias("_sid")).distinct()
    r = req.join(ids, req.id == ids._sid, "left")
    any_null = (F.col("hash").isNull() | F.col("number").isNull() | F.col("parent_hash").isNull()
                | F.col("timestamp").isNull())
    bad_hash = ~F.coalesce(F.col("hash").rlike(HASH_PATTERN)
                           & F.col("parent_hash").rlike(HASH_PATTERN), F.lit(False))
    reason = (F.when(F.col("_sid").isNull(), "unknown_id")
              .when(any_null, "null_value")
              .when(bad_hash, "hash_format"))
    judged = materialize(r.withColumn("reason", reason), "corrections")
    sound = judged.filter(F.col("reason").isNull())
    conflicts = _key_conflicts(stored, sound)
    rejected = (judged.filter(F.col("reason").isNotNull()).select("requested_seq", "id", "reason")
                .unionByName(conflicts.withColumn("reason", F.lit("key_conflict"))))
    winners = (sound.join(conflicts, ["requested_seq", "id"], "left_anti")
               .groupBy(F.col("id").alias("_wid"))
               .agg(F.max_by(F.struct("hash", "number", "parent_hash", "timestamp"),
                             "requested_seq").alias("w")))
    j = stored.join(winners, stored.id == winners._wid, "left")
    hit = F.col("_wid").isNotNull()
    nxt = j.select(*[F.when(hit, F.col("w." + c)).otherwise(F.col(c)).alias(c)
                     if c in ("hash", "number", "parent_hash", "timestamp") else F.col(c)
                     for c in BLOCK_COLUMNS])
    return nxt.withColumn(BUCKET_COL, bucket_of(F.col("number"), bucket_size)), rejected


def evolve_transfers(df: DataFrame) -> DataFrame:
    """Older-shape transfers in the current shape: ``token_address = ''`` where missing."""
    if "token_address" not in df.columns:
        df = df.withColumn("token_address", F.lit(""))
    return df.select(*TRANSFER_COLUMNS,
                     *([BUCKET_COL] if BUCKET_COL in df.columns else []))


def evolve_blocks(df: DataFrame) -> DataFrame:
    """Older-shape blocks in the current shape: ``status = 'PENDING'`` where missing."""
    if "status" not in df.columns:
        df = df.withColumn("status", F.lit(STATUS_PENDING))
    return df.select(*BLOCK_COLUMNS, *([BUCKET_COL] if BUCKET_COL in df.columns else []))


def union_evolved(old_shape: DataFrame, new_shape: DataFrame, evolve) -> DataFrame:
    """Old rows upgraded, unioned by name with rows already in the new shape."""
    return evolve(old_shape).unionByName(evolve(new_shape), allowMissingColumns=True)


def downgrade_transfers(df: DataFrame) -> DataFrame:
    """Current-shape transfers without ``token_address``."""
    return df.drop("token_address")


def downgrade_blocks(df: DataFrame) -> DataFrame:
    """Current-shape blocks without ``status``."""
    return df.drop("status")
