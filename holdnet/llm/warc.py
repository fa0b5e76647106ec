"""Web pages in WARC files: one gzip member per record, read one after another.

Pages whose payload was seen before are written as ``revisit`` records that
refer to the page that holds it. The reader decompresses member by member,
takes each record's length from its header, and verifies payload digests.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdnet.llm.scratch import in_parts, new_folder, save

CHUNK = 1 << 20
END = b"\r\n\r\n"
PAGE_URI = re.compile(r"<urn:page:(-?\d+)>")
SHA1 = re.compile(r"[A-Z2-7]{32}")
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = {
    "page_id": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "record_type": pa.string(),
    "refers_to": pa.int64(), "target_uri": pa.string(), "record_id": pa.string(), "payload": pa.binary(),
}


class WarcError(ValueError):
    """A WARC file is cut off, or a record breaks its own header."""


def digest_of(payload: bytes) -> str:
    return b32encode(hashlib.sha1(payload).digest()).decode()


def _page_uri(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(uri: str | None) -> int | None:
    """The page in a record id that this module wrote; other ids have none."""
    own = PAGE_URI.fullmatch(uri or "")
    return int(own[1]) if own else None


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member. A revisit keeps the HTTP header and leaves out the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode() + END
    block = http if refers_to is not None else http + payload
    header = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _page_uri(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "", safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": f"sha1:{digest_of(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        header |= {"WARC-Refers-To": _page_uri(refers_to), "WARC-Profile": SAME_PAYLOAD}
    lines = "\r\n".join(["WARC/1.1", *(f"{k}: {v}" for k, v in header.items())])
    return gzip.compress(lines.encode() + END + block + END, compresslevel=6, mtime=0)


def members(source: pa.NativeFile) -> Iterator[bytes]:
    """The content of each gzip member of a file, decompressed as it is read."""
    data = source.read(CHUNK)
    while data:
        member, parts = zlib.decompressobj(wbits=31), []
        while not member.eof:
            if not data and not (data := source.read(CHUNK)):
                raise WarcError("the file ends within a record")
            parts.append(member.decompress(data))
            data = member.unused_data
        yield b"".join(parts)
        data = data or source.read(CHUNK)


def _fields(lines: bytes) -> dict[str, str]:
    """Header fields by lower-case name; lines that aren't fields are left out."""
    fields = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, colon, value in fields if colon}


def parse_record(content: bytes) -> tuple:
    """A record's values in the order of ``RECORDS``; raises ``WarcError`` if length or digest don't hold.

    Any record id and type will do. The payload is what follows the HTTP header, or in
    records without one the whole content. Without a digest in the record, that of the
    payload is taken; a digest of another kind than SHA-1 in base 32 is kept unchecked.
    """
    head, _, rest = content.partition(END)
    header = _fields(head)
    record_id, kind = header.get("warc-record-id"), header.get("warc-type", "")
    length = header.get("content-length", "")
    if not length.isdecimal() or len(rest) != int(length) + len(END) or not rest.endswith(END):
        raise WarcError(f"{record_id} isn't as long as it says")
    http, payload = {}, rest[: -len(END)]
    if header.get("content-type", "").lower().startswith("application/http"):
        top, _, payload = payload.partition(END)
        http = _fields(top)
    size, digest = len(payload), header.get("warc-payload-digest", "").removeprefix("sha1:")
    if kind == "revisit":
        size, payload = int(http["content-length"]) if http.get("content-length", "").isdecimal() else None, None
    elif not digest:
        digest = digest_of(payload)
    elif SHA1.fullmatch(digest) and "transfer-encoding" not in http and digest_of(payload) != digest:
        raise WarcError(f"{record_id} doesn't match its digest")
    return _page_id(record_id), size, digest or None, kind, _page_id(header.get("warc-refers-to")), header.get("warc-target-uri"), record_id, payload


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write ``(page_id, url, html)`` to WARC files in ``folder``, one for each task.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with
    the smallest id is a response and the others revisit it; a page without an id
    is always a response, and so are rows that repeat the smallest id. Null html
    is an empty payload. Returns the files that count, ``path, n_records``; what
    a lost or repeated task leaves in the folder is not among them. ``folder`` is
    any address that pyarrow opens on all executors.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), payload.alias("payload"))
    pages = pages.withColumn("digest", F.sha1("payload"))
    # Only ids and digests are grouped; a payload that thousands of pages share is never gathered.
    keys = pages.where(F.octet_length("payload") >= min_revisit_bytes).select("page_id", "digest")
    first = keys.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = keys.join(first, "digest").where("page_id <> refers_to").select("page_id", "digest", "refers_to").distinct()
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        path, n = f"{base}/{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(path, compression=None) as out:
            for batch in in_parts(batches, "payload"):
                for row in zip(*(c.to_pylist() for c in batch.columns)):
                    out.write(record(*row, date))
                    n += 1
        yield pa.RecordBatch.from_pydict({"path": [path], "n_records": pa.array([n], pa.int64())})

    known = pages.join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "payload", "refers_to")
    files, _ = save(known.mapInArrow(run, "path string, n_records bigint"), "warc-files")
    return files


def read_archives(files: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """Every record of the WARC files ``(path)``, with the columns of ``RECORDS``.

    ``payload_bytes`` and ``payload_digest`` are those of the full payload, also
    for revisits, whose ``payload`` is null. ``payloads=False`` leaves the payloads
    out once they are verified. ``folder`` names the store that the files are in.
    """

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), RECORDS.values())], list(RECORDS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = FileSystem.from_uri(folder)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows, held = [], 0
                with store.open_input_stream(path, compression=None) as source:
                    for content in members(source):
                        row = parse_record(content)
                        rows.append(row if payloads else (*row[:-1], None))
                        held += len(content) if payloads else 0
                        if held > 4 * CHUNK or len(rows) == 5000:
                            yield batch_of(rows)
                            rows, held = [], 0
                if rows:
                    yield batch_of(rows)

    schema = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, target_uri string, record_id string, payload binary"
    # Paths are small, so without a number they would all end up in one task.
    return files.select("path").repartition(max(1, files.count()), "path").mapInArrow(run, schema)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Archive pages in a new shared folder and return the index of the records read back from it."""
    folder = new_folder(pages.sparkSession, "warc")
    return read_archives(write_archives(pages, folder), folder, payloads=False).drop("payload")
