"""Token counts of whole texts, long texts being counted in chunks.

A chunk maps the tokenizer state before it to the state after it and a number
of tokens.  At some places every state leads to the same one: where white space
follows another character, or where a word or number ends.  The map of a chunk
is therefore constant between its first and its last such place.  It is kept as
the text before the first (``head``), the tokens between them, and the text
after the last (``tail``).  Maps compose associatively, so the chunks of one text
are counted by several tasks, and neighbouring maps are composed in rounds until
one is left, the last value of the prefix scan.
"""

from __future__ import annotations

import functools
import os
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainkeep.llm.bpe_transducer import SPACES, TokenTransducer
from chainkeep.session import materialize

#: Characters of a text that are counted in one piece.
CHUNK_CHARS = 1 << 16
#: Chunks that one task counts, on average, and neighbouring maps that one round composes.
TASK_CHUNKS = 64
FAN_IN = 16
TOKEN_LIMIT = 512
#: The last character before a place where all states meet.
BOUNDARY = re.compile(r"[^{0}](?=[{0}])|[^\W_](?=[\W_])|[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])".format(re.escape("".join(sorted(SPACES)))))
MAP_TYPE = "struct<head string, tokens bigint, tail string>"


@functools.lru_cache(maxsize=2)
def transducer(path: str) -> TokenTransducer:
    """One transducer for each Python worker and file."""
    return TokenTransducer(path)


def chunk_map(counter: TokenTransducer, text: str) -> tuple[str, int | None, str]:
    """(head, tokens, tail); without a boundary the whole text is the head and tokens is None.

    Places that look like the inside of a special string are no boundaries.
    """
    inside = {s[i:i + 2] for s in counter.special for i in range(len(s) - 1)}
    cuts = [m.end() for m in BOUNDARY.finditer(text) if text[m.end() - 1:m.end() + 1] not in inside]
    if not cuts:
        return text, None, ""
    return text[:cuts[0]], counter.count(text[cuts[0]:cuts[-1]]), text[cuts[-1]:]


def compose(count, a: tuple, b: tuple) -> tuple[str, int | None, str]:
    """The map of two neighbouring chunks."""
    if a[1] is None and b[1] is None:
        return a[0] + b[0], None, ""
    if a[1] is None:
        return a[0] + b[0], b[1], b[2]
    if b[1] is None:
        return a[0], a[1], a[2] + b[0]
    return a[0], a[1] + count(a[2] + b[0]) + b[1], b[2]


def total(count, m: tuple) -> int:
    """Tokens of a text whose map this is."""
    return count(m[0]) + (m[1] or 0) + count(m[2])


def default_file() -> str:
    """The vocabulary that counts are made with unless another is named."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_count(path: str | None = None):
    """A column function: tokens of a text (null: 0), read in one piece."""
    path = path or default_file()

    @F.pandas_udf("bigint")
    def counted(texts: pd.Series) -> pd.Series:
        count = transducer(path).count
        return pd.Series([count(t) if t else 0 for t in texts], dtype="int64")
    return counted


def _long_text_counts(rows: DataFrame, path: str, chunk_chars: int) -> DataFrame:
    """Tokens of texts longer than a chunk: (kept, n_bytes, body) to (kept, n_bytes, n_tokens)."""
    @F.pandas_udf("array<string>")
    def cut(texts: pd.Series) -> pd.Series:
        return pd.Series([[t[i:i + chunk_chars] for i in range(0, len(t), chunk_chars)] for t in texts])

    @F.pandas_udf(MAP_TYPE)
    def mapped(texts: pd.Series) -> pd.DataFrame:
        return _map_frame([chunk_map(transducer(path), t) for t in texts])

    @F.pandas_udf(MAP_TYPE)
    def composed(parts: pd.Series) -> pd.DataFrame:
        join = functools.partial(compose, transducer(path).count)
        return _map_frame([functools.reduce(join, [_as_map(r["m"]) for r in maps]) for maps in parts])

    @F.pandas_udf("bigint")
    def finished(maps: pd.DataFrame) -> pd.Series:
        return pd.Series([total(transducer(path).count, _as_map(m)) for m in maps.to_dict("records")], dtype="int64")

    numbered = rows.withColumn("row", F.monotonically_increasing_id())
    chunks = materialize(numbered.select("row", "kept", "n_bytes", F.posexplode(cut("body")).alias("k", "piece")), "long-texts")
    n, last = chunks.agg(F.count("*"), F.max("k")).first()
    maps = (chunks.repartition(n // TASK_CHUNKS + 1, "row", "k")
            .select("row", "k", F.when(F.col("k") == 0, F.struct("kept", "n_bytes")).alias("doc"), mapped("piece").alias("m")))
    while last:
        last //= FAN_IN
        maps = (maps.groupBy("row", F.floor(F.col("k") / FAN_IN).alias("next"))
                .agg(F.first("doc", ignorenulls=True).alias("doc"), F.sort_array(F.collect_list(F.struct("k", "m"))).alias("parts"))
                .select("row", F.col("next").alias("k"), "doc", composed("parts").alias("m")))
    return maps.select("doc.*", finished("m").alias("n_tokens"))


def _as_map(m: dict) -> tuple[str, int | None, str]:
    return m["head"], None if pd.isna(m["tokens"]) else int(m["tokens"]), m["tail"]


def _map_frame(maps: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(maps, columns=["head", "tokens", "tail"]).astype({"tokens": "Int64"})


def count_tokens(docs: DataFrame, path: str | None = None, keep: tuple[str, ...] = ("doc_id",), text: str = "text",
                 limit: int = TOKEN_LIMIT, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """One row for each row of ``docs``: the columns ``keep``, n_bytes, n_tokens, over_limit.

    ``path`` is a byte-level BPE file (default: byte_bpe_50k.json in
    TOKENIZER_DIR).  Null and empty texts have no bytes and no tokens; repeated
    rows are counted one by one; an empty table gives an empty result.  A single
    word or number longer than a chunk is counted by one task.
    """
    path = path or default_file()
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.struct(*[F.col(c) for c in keep]).alias("kept"), F.octet_length(body).cast("bigint").alias("n_bytes"), body.alias("body"))
    is_long = F.length("body") > chunk_chars
    counted = rows.filter(~is_long).select("kept", "n_bytes", token_count(path)("body").alias("n_tokens"))
    every = counted.unionByName(_long_text_counts(rows.filter(is_long), path, chunk_chars))
    return every.select("kept.*", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def document_token_counts(spark, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over the context limit."""
    return count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"))
