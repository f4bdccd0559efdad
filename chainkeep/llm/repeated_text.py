"""Removal of text that already stands in an earlier document, by prefix-free parsing.

Every byte string of ``span`` bytes is judged: where it also starts in a
document with a smaller id, its bytes go.

* Parse: a rolling hash over 20 bytes triggers at the smallest value of each
  ``span``-byte window (the rightmost, if equal), so equal windows have equal
  triggers.  A phrase is the text of the windows that share a trigger.
* Triggers that only one document has are left out at once: of each trigger only
  32 bits travel, and one bit returns.
* Dictionary: the phrases of the other triggers, each distinct one once.  Its
  suffixes of ``span`` bytes are sorted, and with the smallest document of each
  phrase this gives the corpus order to that depth: equal neighbours are the
  same string, and the smallest document among them is its first home.

Documents lie in blocks of a fixed number of bytes.  Phrases that many documents
share leave each block once, whatever their number.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPAN = 50
GRAM = 20
#: Bytes of text in a block, and triggers in a bucket, on average.
BLOCK_BYTES = 2 << 20
BUCKET_TRIGGERS = 1 << 19
SLICE = 1 << 20
#: Stands for a null id.
LAST_ID = int(np.iinfo(np.int64).max)

_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_FACTOR = 0x9E3779B97F4A7C15


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """Polynomial hash of the 20 bytes from each position on."""
    h, size, factor, four = _VALUES[data], 1, _FACTOR, None
    while size < 16:
        h = h[:-size] * np.uint64(factor) + h[size:]
        size, factor = 2 * size, factor * factor % (1 << 64)
        if size == 4:
            four, four_factor = h, factor
    return h[:-4] * np.uint64(four_factor) + four[16:]


def phrases(data: np.ndarray, ends: np.ndarray, span: int = SPAN) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last window start of each phrase, and its trigger's hash; texts end at ``ends``."""
    found = []
    starts = np.r_[0, ends[:-1]]
    for lo in range(0, len(data), SLICE):
        part = data[lo:lo + SLICE + span - 1]
        if len(part) < span:
            break
        h = gram_hashes(part)
        at = np.arange(len(h), dtype=np.uint64)
        low = (h >> np.uint64(22) << np.uint64(22)) | (np.uint64((1 << 22) - 1) - at)
        width, need = 1, span - GRAM + 1
        while 2 * width <= need:
            low = np.minimum(low[:-width], low[width:])
            width *= 2
        if need > width:
            low = np.minimum(low[:width - need], low[need - width:])
        trigger = (1 << 22) - 1 - (low & np.uint64((1 << 22) - 1)).astype(np.int64)
        inside = np.zeros(len(low) + 1, np.int32)  # windows that lie within one text
        first, last = np.searchsorted(ends, lo, "right"), np.searchsorted(starts, lo + len(low), "left")
        a, b = np.maximum(starts[first:last] - lo, 0), np.minimum(ends[first:last] - lo - span + 1, len(low))
        ok = b > a
        np.add.at(inside, a[ok], 1)
        np.add.at(inside, b[ok], -1)
        windows = np.flatnonzero(np.cumsum(inside[:-1]))
        if len(windows):
            t = trigger[windows]
            new = np.flatnonzero(np.r_[True, (t[1:] != t[:-1]) | (windows[1:] != windows[:-1] + 1)])
            found.append((windows[new] + lo, windows[np.r_[new[1:], len(windows)] - 1] + lo, h[t[new]]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return tuple(np.concatenate(x) for x in zip(*found))


def _deal(hashes: np.ndarray, buckets: int) -> list[tuple[int, np.ndarray]]:
    """Indices of ``hashes`` by bucket."""
    mixed = hashes ^ (hashes >> np.uint64(29))
    bucket = ((mixed >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order])) + 1
    return [(int(bucket[x[0]]), x) for x in np.split(order, cuts) if len(x)]


class _Block:
    """The texts of one block in a fixed order, and their phrases."""

    def __init__(self, rows: pd.DataFrame, span: int):
        rows = rows.sort_values(["id", "row_key"], kind="stable")
        self.rows, self.ids = rows, rows["id"].to_numpy()
        texts = [t or b"" for t in rows["body"]]
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        self.ends = np.cumsum([len(t) for t in texts])
        self.first, self.last, self.hashes = phrases(self.data, self.ends, span)
        self.doc = self.ids[np.searchsorted(self.ends, self.first, "right")]
        self.triggers, self.of = np.unique(self.hashes, return_inverse=True)

    def shared(self, replies: pd.DataFrame, buckets: int) -> np.ndarray:
        """Phrases whose trigger stands in two documents, here or elsewhere."""
        low = np.full(len(self.triggers), LAST_ID)
        high = np.full(len(self.triggers), -LAST_ID)
        np.minimum.at(low, self.of, self.doc)
        np.maximum.at(high, self.of, self.doc)
        flags, bits = low < high, dict(zip(replies["bucket"], replies["bits"]))
        for bucket, at in _deal(self.triggers, buckets):
            flags[at] |= np.unpackbits(np.frombuffer(bits[bucket], np.uint8), count=len(at)).astype(bool)
        return np.flatnonzero(flags[self.of])

    def dictionary(self, used: np.ndarray, span: int) -> tuple[dict[bytes, int], np.ndarray]:
        """Distinct phrases in order of their first document, and the entry of each used phrase."""
        raw, entries = self.data.tobytes(), {}
        entry = [entries.setdefault(raw[a:b], len(entries)) for a, b in
                 zip(self.first[used].tolist(), (self.last[used] + span).tolist())]
        return entries, np.asarray(entry, np.int64)


def first_homes(texts: list[bytes], docs: np.ndarray, span: int = SPAN) -> list[np.ndarray]:
    """For each distinct phrase, the smallest document of each of its ``span``-byte strings."""
    lengths = np.array([len(t) for t in texts])
    data = np.frombuffer(b"".join(texts) + bytes(8), np.uint8)
    begins = np.cumsum(lengths) - lengths
    counts = lengths - span + 1
    owner = np.repeat(np.arange(len(texts)), counts)
    at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + begins[owner]
    eight, size = data.astype(np.uint64), 1  # the 8 bytes from each position on, as a number
    while size < 8:
        eight = (eight[:-size] << np.uint64(8 * size)) | eight[size:]
        size *= 2
    words = [eight[at + i] for i in (*range(0, span - 8, 8), span - 8)]
    mixed = words[0]
    for w in words[1:]:
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(_FACTOR) + w
    # A string whose hash stands alone has its own document as its home; the others are put in order.
    home = docs[owner]
    by_hash = np.argsort(mixed)
    same = mixed[by_hash[1:]] == mixed[by_hash[:-1]]
    several = by_hash[np.r_[False, same] | np.r_[same, False]]
    if len(several):
        order = several[np.lexsort([w[several] for w in words[::-1]])]  # the suffixes by their first ``span`` bytes
        new = np.zeros(len(order), bool)
        new[0] = True
        for w in words:
            new[1:] |= w[order[1:]] != w[order[:-1]]
        heads = np.flatnonzero(new)
        home[order] = np.repeat(np.minimum.reduceat(home[order], heads), np.diff(np.r_[heads, len(order)]))
    return np.split(home, np.cumsum(counts)[:-1])


def mark_repeats(docs: DataFrame, span: int = SPAN, doc_id: str = "doc_id", text: str = "text",
                 block_bytes: int = BLOCK_BYTES, bucket_triggers: int = BUCKET_TRIGGERS) -> DataFrame:
    """One row for each row of ``docs``: id, n_bytes, spans (start and end of removed runs), kept (bytes).

    Strings are judged on the input, not on what is left, and never cross
    documents.  Null and empty texts and texts under ``span`` bytes stay as they
    are.  A null id counts as larger than any other; rows of one id don't remove
    each other's text.  An empty table gives an empty result.
    """
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = size // block_bytes + 1
    buckets = size // (16 * bucket_triggers) + 1
    key = F.xxhash64(doc_id, text)
    # One exchange of the texts serves all three readings.
    rows = docs.select(F.pmod(key, F.lit(blocks)).alias("block"), F.coalesce(F.col(doc_id).cast("bigint"), F.lit(LAST_ID)).alias("id"),
                       key.alias("row_key"), F.col(text).cast("binary").alias("body"))

    def triggers(rows: pd.DataFrame) -> pd.DataFrame:
        b = _Block(rows, span)
        return pd.DataFrame([(k, rows["block"].iloc[0], b.triggers[at].astype(np.uint32).tobytes())
                             for k, at in _deal(b.triggers, buckets)], columns=["bucket", "block", "low"])

    def meet(sent: pd.DataFrame) -> pd.DataFrame:
        parts = [np.frombuffer(x, np.uint32) for x in sent["low"]]
        values = np.sort(np.concatenate(parts))
        twice = np.unique(values[1:][values[1:] == values[:-1]])
        last = max(0, len(twice) - 1)
        bits = [np.packbits(twice[np.minimum(np.searchsorted(twice, p), last)] == p if len(twice) else np.zeros(len(p), bool)).tobytes() for p in parts]
        return pd.DataFrame({"block": sent["block"], "bucket": sent["bucket"], "bits": bits})

    def entries(rows: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        if rows.empty:
            return pd.DataFrame(columns=["bucket", "block", "docs", "lengths", "text"])
        b = _Block(rows, span)
        used = b.shared(replies, buckets)
        words, entry = b.dictionary(used, span)
        words = list(words)
        _, at = np.unique(entry, return_index=True)
        hashes, homes = b.hashes[used][at], b.doc[used][at]
        return pd.DataFrame([(k, rows["block"].iloc[0], homes[x].tobytes(), np.array([len(words[i]) for i in x], np.int32).tobytes(),
                              b"".join(words[i] for i in x)) for k, x in _deal(hashes, buckets)],
                            columns=["bucket", "block", "docs", "lengths", "text"])

    def ordered(sent: pd.DataFrame) -> pd.DataFrame:
        known: dict[bytes, int] = {}
        homes: list[int] = []
        parts = []
        for docs_, lengths, body in zip(sent["docs"], sent["lengths"], sent["text"]):
            own, at, end = np.frombuffer(docs_, np.int64), [], 0
            for d, n in zip(own.tolist(), np.frombuffer(lengths, np.int32).tolist()):
                i = known.setdefault(body[end:end + n], len(known))
                end += n
                if i == len(homes):
                    homes.append(d)
                elif d < homes[i]:
                    homes[i] = d
                at.append(i)
            parts.append((own, at))
        found = first_homes(list(known), np.array(homes, np.int64), span)
        bits = [np.packbits(np.concatenate([found[i] < d for d, i in zip(own, at)])).tobytes() for own, at in parts]
        return pd.DataFrame({"block": sent["block"], "bucket": sent["bucket"], "bits": bits})

    def cut(rows: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        if rows.empty:
            return pd.DataFrame(columns=["id", "n_bytes", "spans", "kept"])
        b = _Block(rows, span)
        used = b.shared(replies[replies["step"] == 1], buckets)
        words, entry = b.dictionary(used, span)
        counts = np.array([len(w) - span + 1 for w in words], np.int64)
        begins = np.cumsum(counts) - counts
        _, at = np.unique(entry, return_index=True)
        hashes, homes = b.hashes[used][at], b.doc[used][at]
        gone = np.zeros(counts.sum(), bool)
        late = replies[replies["step"] == 2]
        bits = dict(zip(late["bucket"], late["bits"]))
        for bucket, x in _deal(hashes, buckets):
            where = np.repeat(begins[x] - (np.cumsum(counts[x]) - counts[x]), counts[x]) + np.arange(counts[x].sum())
            gone[where] = np.unpackbits(np.frombuffer(bits[bucket], np.uint8), count=len(where)).astype(bool)
        edge = np.zeros(len(b.data) + 1, np.int32)
        n = counts[entry]
        step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        removed = gone[np.repeat(begins[entry], n) + step] | np.repeat(b.doc[used] > homes[entry], n)
        windows = (np.repeat(b.first[used], n) + step)[removed]
        np.add.at(edge, windows, 1)
        np.add.at(edge, windows + span, -1)
        covered = np.cumsum(edge[:-1]) > 0
        out = []
        for id_, lo, hi in zip(b.rows["id"], np.r_[0, b.ends[:-1]], b.ends):
            mine = covered[lo:hi]
            turns = np.flatnonzero(np.diff(np.r_[False, mine, False].astype(np.int8)))
            out.append((id_, hi - lo, [{"start": int(s), "end": int(e)} for s, e in turns.reshape(-1, 2)], b.data[lo:hi][~mine].tobytes()))
        return pd.DataFrame(out, columns=["id", "n_bytes", "spans", "kept"])

    reply = "block bigint, bucket bigint, bits binary"
    by_block = rows.groupBy("block")
    common = (by_block.applyInPandas(triggers, "bucket bigint, block bigint, low binary")
              .groupBy("bucket").applyInPandas(meet, reply))
    homes = (by_block.cogroup(common.groupBy("block"))
             .applyInPandas(entries, "bucket bigint, block bigint, docs binary, lengths binary, text binary")
             .groupBy("bucket").applyInPandas(ordered, reply))
    replies = common.withColumn("step", F.lit(1)).unionByName(homes.withColumn("step", F.lit(2)))
    marked = by_block.cogroup(replies.groupBy("block")).applyInPandas(
        cut, "id bigint, n_bytes bigint, spans array<struct<start bigint, end bigint>>, kept binary")
    return marked.withColumn("id", F.nullif("id", F.lit(LAST_ID)))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document keeps once text of 50 bytes and more that earlier documents have is cut."""
    marked = mark_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    length = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return marked.select(F.col("id").alias("doc_id"), "n_bytes", length.alias("n_removed"),
                         F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
