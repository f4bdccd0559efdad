"""Removal of lines that many documents share: navigation, notices, signatures.

Of each line only a 128-bit hash travels.  The hashes are partitioned by range
of (hash, document) and sorted by document and position, so every task streams
through its lines and counts a line's first occurrence in each document.  A very
common line spans several ranges; each range reports its count of the two lines
at its ends, and these are added up.

The result is a compressed bitmap for each document with a bit for each line, 1
for those to keep.  ``kept_text`` applies it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_128_digest

from chainkeep.session import materialize

MIN_DOCUMENTS = 10
MIN_CHARS = 1
#: Lines that a range holds, on average.
RANGE_LINES = 1 << 20
BLANKS = b" \t\n\v\f\r"
LINE = "a bigint, b bigint, row bigint, line int"


def _hashed_lines(min_chars: int):
    """(row, text) batches to the hash of each line, without blanks at its ends and with A-Z in lower case."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hashes, at, held = [], [], []
            for text in batch["text"]:
                keys = [line.strip(BLANKS).lower() for line in text.split(b"\n")]
                # A character has four bytes at most.
                some = [i for i, key in enumerate(keys) if len(key) >= 4 * min_chars or len(key.decode()) >= min_chars]
                hashes += [xxh3_128_digest(keys[i]) for i in some]
                at += some
                held.append(len(some))
            halves = np.frombuffer(b"".join(hashes), np.int64).reshape(-1, 2)
            yield pd.DataFrame({"a": halves[:, 0], "b": halves[:, 1], "row": np.repeat(batch["row"].to_numpy(), held), "line": np.array(at, np.int32)})
    return run


def _runs(lines: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Where each hash begins in sorted lines, and its number of documents."""
    a, b, row = (lines[c].to_numpy() for c in ("a", "b", "row"))
    other = np.r_[True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])]
    first = other | np.r_[True, row[1:] != row[:-1]]
    starts = np.flatnonzero(other)
    return starts, np.add.reduceat(first.astype(np.int64), starts)


def _shared_lines(min_documents: int):
    """Stream sorted lines to those in at least ``min_documents`` documents.

    Lines at an end of the range come with their hash, and with a row that has
    the number of documents here.
    """
    def at_end(run: pd.DataFrame) -> pd.DataFrame:
        total = run[["a", "b"]].head(1).assign(documents=_runs(run)[1])
        return pd.concat([run.assign(documents=None), total])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, inside = None, False
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch])
            starts, documents = _runs(held)
            if len(starts) == 1:
                continue
            if not inside:
                yield at_end(held[:starts[1]])
            sizes, shared = np.diff(starts), documents[:-1] >= min_documents
            shared[0] &= inside
            done = held[:starts[-1]][np.repeat(shared, sizes)]
            yield done[["row", "line"]].assign(a=None, b=None, documents=None)
            held, inside = held[starts[-1]:], True
        if held is not None and len(held):
            yield at_end(held)

    def typed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        full = (b for b in batches if len(b))
        for found in run(full):
            yield found.reindex(columns=["a", "b", "row", "line", "documents"]).astype("Int64")
    return typed


@F.pandas_udf(T.BinaryType())
def _bitmap(n_lines: pd.Series, dropped: pd.Series) -> pd.Series:
    def bits(n: int, lines: np.ndarray) -> bytes:
        keep = np.ones(n, bool)
        keep[lines] = False
        return zlib.compress(np.packbits(keep).tobytes())
    return pd.Series([None if d is None else bits(n, d) for n, d in zip(n_lines, dropped)])


@F.pandas_udf(T.StringType())
def _without_dropped(texts: pd.Series, bitmaps: pd.Series) -> pd.Series:
    def kept(text: str, bitmap: bytes) -> str:
        keep = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))
        return "\n".join(line for line, k in zip(text.split("\n"), keep) if k)
    return pd.Series([None if b is None else kept(t, b) for t, b in zip(texts, bitmaps)])


def kept_text(text: str = "text", keep_lines: str = "keep_lines") -> Column:
    """The lines of a text that its bitmap keeps: all of them where the bitmap is null, "" for a null text."""
    whole = F.coalesce(F.col(text), F.lit(""))
    return F.coalesce(_without_dropped(F.when(F.col(keep_lines).isNotNull(), whole), F.col(keep_lines)), whole)


def keep_bitmaps(docs: DataFrame, keep: list[str], text: str = "text", min_documents: int = MIN_DOCUMENTS,
                 min_chars: int = MIN_CHARS, range_lines: int = RANGE_LINES) -> DataFrame:
    """One row for each row of ``docs``: the columns ``keep``, n_lines, n_dropped and keep_lines.

    Lines that, blanks at their ends and the case of A-Z aside, stand in
    ``min_documents`` rows or more are dropped from all of them, if they have
    ``min_chars`` characters.  ``keep_lines`` is null where every line stays.
    Null and empty texts have one empty line; repeated rows count one by one; an
    empty table gives an empty result.
    """
    rows = materialize(docs.select(F.monotonically_increasing_id().alias("row"),
                                   F.struct(*dict.fromkeys([*keep, text])).alias("doc")), "line-texts")
    body = F.coalesce(F.col("doc")[text], F.lit(""))
    lines = materialize(rows.select("row", body.cast("binary").alias("text")).mapInPandas(_hashed_lines(min_chars), LINE), "lines")
    ranges = lines.count() // range_lines + 1
    found = materialize(lines.repartitionByRange(ranges, "a", "b", "row").sortWithinPartitions("a", "b", "row", "line")
                        .mapInPandas(_shared_lines(min_documents), f"{LINE}, documents bigint"), "shared-lines")
    # Two lines a range at most.
    spread = found.filter("row is null").groupBy("a", "b").agg(F.sum("documents").alias("n")).filter(F.col("n") >= min_documents)
    shared = found.filter("row is not null and a is null").select("row", "line").unionByName(
        found.filter("row is not null").join(F.broadcast(spread), ["a", "b"], "left_semi").select("row", "line"))
    dropped = shared.groupBy("row").agg(F.collect_list("line").alias("dropped"))
    # One plan for every size: the other side grows with the documents.
    counted = (rows.join(dropped.hint("merge"), "row", "left")
               .select("doc", (F.regexp_count(body, F.lit("\n")) + 1).cast("bigint").alias("n_lines"), "dropped"))
    return counted.select(*[F.col("doc")[c].alias(c) for c in keep], "n_lines",
                          F.coalesce(F.size("dropped"), F.lit(0)).cast("bigint").alias("n_dropped"),
                          _bitmap("n_lines", "dropped").alias("keep_lines"))


def document_kept_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document, how many of them many documents share, and the digest of the others."""
    found = keep_bitmaps(spark.read.parquet(f"{data_dir}/documents.parquet"), ["doc_id", "text"])
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2(kept_text("text"), 256).alias("kept_sha256"))
