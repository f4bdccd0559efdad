"""Web archives (WARC) whose records can be read one by one.

Many archives come as one gzip stream over all records, so nothing in them can
be reached without inflating what stands before it.  ``normalise_archives``
inflates such a file once, rewrites every record as a gzip member of its own, and
puts an offset index beside it.  ``read_archives`` then fetches records by range.

Files are written under a name of the attempt and moved into place when they
are complete; a repeated task writes the same bytes.
"""

from __future__ import annotations

import gzip
import hashlib
import os
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payloads under this many bytes are stored again rather than referred to.
REVISIT_BYTES = 100
PIECE = 1 << 20
LEVEL = 1
INDEX = "archive string, offset bigint, length bigint, record_id string"
RECORDS = ("record_id string, url string, record_type string, refers_to string, payload_digest string, "
           "payload_bytes bigint, payload binary")


def captures(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """One record for each page: record_id, url, record_type, refers_to, payload_digest, payload (UTF-8).

    Of equal payloads of at least ``REVISIT_BYTES`` bytes, the one with the
    smallest page id is the response; the others revisit it.  Of a row that is
    repeated exactly, one is the response.  A null page counts as empty; a null id
    never is the smallest unless all are null.
    """
    body = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = pages.select(F.col(page_id).alias("record_id"), F.col(url).alias("url"), body.alias("payload"), F.sha2(body, 256).alias("payload_digest"),
                        F.struct(F.col(page_id).isNull(), page_id, F.monotonically_increasing_id().alias("row")).alias("at"))
    # Payloads that occur once need no partner; the rest are counted before they are exchanged.
    first = (rows.filter(F.octet_length("payload") >= REVISIT_BYTES).groupBy("payload_digest")
             .agg(F.min("at").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    again = F.coalesce(F.col("first") != F.col("at"), F.lit(False))
    return rows.join(first, "payload_digest", "left").select(
        F.col("record_id").cast("string"), "url", F.when(again, "revisit").otherwise("response").alias("record_type"),
        F.when(again, F.col(f"first.{page_id}").cast("string")).alias("refers_to"), "payload_digest", "payload")


def encode_record(record_id: str | None, url: str | None, kind: str, refers_to: str | None, digest: str, payload: bytes) -> bytes:
    """One WARC record around an HTTP response; a revisit keeps the response's header and leaves out its body."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if kind == "revisit" else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{record_id or ''}>",
             f"WARC-Target-URI: {quote(url or '', safe=':/?#[]@!$&()*+,;=%~')}", f"WARC-Payload-Digest: sha256:{digest}"]
    if kind == "revisit":
        lines += [f"WARC-Refers-To: <urn:page:{refers_to or ''}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    """Header lines by lower-case name."""
    pairs = (line.split(":", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ":" in line)
    return {k.strip().lower(): v.strip() for k, v in pairs}


def _page(urn: str | None) -> str | None:
    return (urn or "").removeprefix("<urn:page:").removesuffix(">") or None


def _head(stream) -> bytes:
    """Read up to the blank line after a header; nothing at the end of the file."""
    lines = []
    while line := stream.readline():
        if line in (b"\r\n", b"\n"):
            if lines:
                return b"".join(lines)
            continue  # blank lines between records
        lines.append(line)
    if lines:
        raise EOFError("the archive ends within a header")
    return b""


def rewrite(source, target) -> Iterator[tuple[int, int, str | None]]:
    """Copy records from an inflated stream to members of ``target``: offset, length and id of each.

    Records are copied in pieces, so their size does not matter.
    """
    offset = 0
    while head := _head(source):
        fields, member, begin = _fields(head), zlib.compressobj(LEVEL, zlib.DEFLATED, 31), offset
        parts, left = [member.compress(head + b"\r\n")], int(fields["content-length"])
        while left:
            piece = source.read(min(left, PIECE))
            if not piece:
                raise EOFError("the archive ends within a record")
            left -= len(piece)
            parts.append(member.compress(piece))
            offset += target.write(b"".join(parts))
            parts = []
        offset += target.write(b"".join(parts) + member.compress(b"\r\n\r\n") + member.flush())
        yield begin, offset - begin, _page(fields.get("warc-record-id"))


class NewFile:
    """A file that appears under its name once it is complete."""

    def __init__(self, path: str):
        self.files, self.path = fs.FileSystem.from_uri(path)
        self.own = f"{os.path.dirname(self.path)}/.{uuid.uuid4().hex}"

    def __enter__(self):
        self.stream = self.files.open_output_stream(self.own, compression=None)
        return self.stream

    def __exit__(self, error, *_):
        self.stream.close()
        if error is None:
            self.files.move(self.own, self.path)
        else:
            self.files.delete_file(self.own)


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite each archive of column ``path`` into ``folder``; returns the index of all records.

    Beside each archive lies its index, a text file: offset, length
    and id of a record on each line, separated by tabs.
    """
    def rewritten(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for batch in batches for p in batch["path"]):
            files, inner = fs.FileSystem.from_uri(path)
            target = f"{folder}/{os.path.basename(inner)}"
            with files.open_input_stream(inner, compression=None) as raw, NewFile(target) as out:
                rows = list(rewrite(gzip.GzipFile(fileobj=raw), out))
            with NewFile(f"{target}.idx") as out:
                for row in rows:
                    out.write("\t".join("" if x is None else str(x) for x in row).encode() + b"\n")
            yield pd.DataFrame([(target, *row) for row in rows], columns=["archive", "offset", "length", "record_id"])
    return archives.select("path").mapInPandas(rewritten, INDEX)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the normalised archives in ``folder``, found by their indexes.

    Size and digest of a response are taken from the payload as read, those of a
    revisit from its header, which speak of the full payload.
    """
    lines = spark.read.schema("offset bigint, length bigint, record_id string").csv(folder, sep="\t", quote="", pathGlobFilter="*.idx")
    index = lines.select(F.regexp_replace(F.input_file_name(), "[.]idx$", "").alias("archive"), "offset", "length")

    def fetched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive, rows in batch.groupby("archive"):
                files, inner = fs.FileSystem.from_uri(archive)
                with files.open_input_file(inner) as source:
                    found = [_record(gzip.decompress(source.read_at(n, at))) for at, n in zip(rows["offset"], rows["length"])]
                yield pd.DataFrame(found, columns=[c.split()[0] for c in RECORDS.split(", ")])
    return index.mapInPandas(fetched, RECORDS)


def _record(data: bytes) -> tuple:
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[:int(fields["content-length"])].partition(b"\r\n\r\n")
    size, digest = len(payload), hashlib.sha256(payload).hexdigest()
    if fields["warc-type"] == "revisit":
        size, digest, payload = int(_fields(http)["content-length"]), fields["warc-payload-digest"].removeprefix("sha256:"), None
    return (_page(fields["warc-record-id"]), fields["warc-target-uri"], fields["warc-type"], _page(fields.get("warc-refers-to")), digest, size, payload)
