"""Writing web pages as WARC archives and reading archives back, record by record.

Archives hold one gzip member per record.  Pages with equal payloads are stored once: the
page with the smallest id gets a ``response`` record, the others get ``revisit`` records
that name it and keep the HTTP header of the full payload, but not the payload itself.

The reader is sequential and holds one record at a time.  It decompresses incrementally,
takes as many bytes as ``Content-Length`` states, and checks the digest of every payload.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.tables import new_file_folder, open_filesystem, read, stored

CHUNK = 1 << 16
GZIP = 31  # zlib's window bits for gzip members
END_OF_HEADER = b"\r\n\r\n"
RECORD_ID = "<urn:page:{}>"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RESULT = {
    "page_id": pa.int64(),
    "payload_bytes": pa.int64(),
    "payload_digest": pa.string(),
    "record_type": pa.string(),
    "refers_to": pa.int64(),
}


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def header(first: str, fields: dict[str, object]) -> bytes:
    """A header block: its first line and all fields that have a value."""
    lines = [first, *(f"{name}: {value}" for name, value in fields.items() if value is not None)]
    return "\r\n".join(lines).encode() + END_OF_HEADER


def parse_header(block: bytes) -> dict[str, str]:
    """Fields of a header block by lower-case name."""
    lines = block.decode().split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One page as a gzip member; ``refers_to`` makes it a revisit of that page."""
    http = header("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    revisit = refers_to is not None
    content = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": RECORD_ID.format(page_id),
        "WARC-Date": date,
        # a URL may hold spaces and line ends, which a header field cannot
        "WARC-Target-URI": quote(url, safe="%/:=&?~#+!$,;'@()*[]") if url else None,
        "WARC-Payload-Digest": "sha1:" + payload_digest(payload),
        "WARC-Profile": SAME_PAYLOAD if revisit else None,
        "WARC-Refers-To": RECORD_ID.format(refers_to) if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(content),
    }
    packer = zlib.compressobj(wbits=GZIP)
    whole = header("WARC/1.1", fields) + content + END_OF_HEADER
    return packer.compress(whole) + packer.flush()


def read_members(source) -> Iterator[Iterator[bytes]]:
    """The decompressed bytes of each gzip member, in pieces, read as they are asked for."""
    left = source.read(CHUNK)
    while left:
        unpacker = zlib.decompressobj(wbits=GZIP)

        def pieces():
            nonlocal left
            data = left
            while not unpacker.eof:
                if not data and not unpacker.unconsumed_tail:
                    data = source.read(CHUNK)
                    if not data:
                        raise ValueError("the archive ends within a record")
                yield unpacker.decompress(unpacker.unconsumed_tail or data, CHUNK)
                data = b""
            left = unpacker.unused_data or source.read(CHUNK)

        member = pieces()
        yield member
        for _ in member:  # whatever the caller left unread
            pass


def read_records(source) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """WARC fields, HTTP fields and payload of every record, in order.

    Raises ``ValueError`` if a record is cut short or a stored payload does not match its
    digest.
    """
    for member in read_members(source):
        data = bytearray()
        for piece in member:
            data += piece
            if END_OF_HEADER in data:
                break
        head, _, rest = bytes(data).partition(END_OF_HEADER)
        fields = parse_header(head)
        length = int(fields["content-length"])
        content = bytearray(rest)
        while len(content) < length + len(END_OF_HEADER):
            piece = next(member, None)
            if piece is None:
                raise ValueError("a record is shorter than its Content-Length")
            content += piece
        http, _, payload = bytes(content[:length]).partition(END_OF_HEADER)
        stated = fields["warc-payload-digest"].removeprefix("sha1:")
        if fields["warc-type"] == "response" and payload_digest(payload) != stated:
            raise ValueError(f"the payload of {fields['warc-record-id']} does not match its digest")
        yield fields, parse_header(http), payload


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write ``page_id, url, html`` as archives in ``folder``; returns their ``path``.

    Payloads of fewer than ``least_bytes`` bytes are always stored in full.  Null html is an
    empty payload, a null url leaves the field out.  Rows that repeat the smallest page_id
    of their payload are all stored in full.  Files of failed tasks are never listed.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("sha1"))
    first = pages.groupBy("sha1").agg(F.min("page_id").alias("first_id"))
    revisits = (F.col("first_id") != F.col("page_id")) & (F.octet_length("html") >= least_bytes)
    records = pages.join(first, "sha1").select("page_id", "url", "html", F.when(revisits, F.col("first_id")).alias("refers_to"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches):
        sink, path = None, f"{folder}/{uuid.uuid4().hex}.warc.gz"
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("page_id", "url", "html", "refers_to")]
            for page_id, url, text, refers_to in zip(*columns):
                if sink is None:
                    system, name = open_filesystem(path)
                    system.create_dir(name.rpartition("/")[0])
                    sink = system.open_output_stream(name, compression=None)
                sink.write(record(page_id, url, text.encode(), refers_to, date))
        if sink:
            sink.close()
            yield pa.RecordBatch.from_pydict({"path": [path]})

    return stored(records.mapInArrow(write, "path string"), "archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """Read archives (``path``): one row per record, as its headers and payload state it.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to``; size and
    digest are those of the full payload for revisits too.
    """

    def scan(batches):
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows = []
                system, name = open_filesystem(path)
                with system.open_input_stream(name, compression=None) as source:
                    for fields, http, _ in read_records(source):
                        page_id, refers_to = (
                            int(fields[key].strip("<>").rpartition(":")[2]) if key in fields else None
                            for key in ("warc-record-id", "warc-refers-to")
                        )
                        digest = fields["warc-payload-digest"].removeprefix("sha1:")
                        rows.append((page_id, int(http["content-length"]), digest, fields["warc-type"], refers_to))
                arrays = [pa.array(c, kind) for c, kind in zip(zip(*rows), RESULT.values())]
                yield pa.RecordBatch.from_arrays(arrays, list(RESULT))

    spread = archives.select("path").repartition(max(1, archives.count()), "path")
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    return spread.mapInArrow(scan, schema)


def run_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as archives and return what the archives hold."""
    return read_archives(write_archives(read(spark, folder, "pages"), new_file_folder(spark, "archives")))
