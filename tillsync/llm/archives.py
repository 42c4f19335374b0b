"""WARC archives: writing captured pages, reading records, putting segments together.

Archives are folders of gzip-compressed WARC 1.1 files.  A page's HTTP
response is framed in chunks; a long one is spread over a first record and
continuation records, which may lie in different files.  A page whose payload
another one has already is a revisit record without a body.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsync.llm.staging import own_columns, staged

BREAK = b"\r\n\r\n"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
FIELDS = ("type", "record_id", "page_id", "url", "digest", "origin_id", "segment", "total_length")
HEADERS = ("WARC-Type", "WARC-Record-ID", "WARC-Page-ID", "WARC-Target-URI", "WARC-Payload-Digest",
           "WARC-Segment-Origin-ID", "WARC-Segment-Number", "WARC-Segment-Total-Length")
# What other readers need besides, by type of record.
CONTENT_TYPE = "Content-Type: application/http; msgtype=response"
PROFILE = "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("type string, record_id string, page_id long, url string, digest string, origin_id string, segment int, "
          "total_length long, block binary")


def payload_digest(payload: bytes) -> str:
    return b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Chunked transfer framing of a payload."""
    parts = [payload[at:at + chunk_bytes] for at in range(0, len(payload), chunk_bytes)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0" + BREAK


def unchunked(framed: bytes) -> bytes:
    """The payload of a chunked body; trailing header lines are ignored."""
    parts, at = [], 0
    while True:
        end = framed.index(b"\r\n", at)
        size = int(framed[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(framed[end + 2:end + 2 + size])
        if len(parts[-1]) < size:
            raise ValueError("a chunk is cut short")
        at = end + 4 + size


def record(block: bytes, *lines: str, **fields) -> bytes:
    """One record without the line breaks that end it; ``lines`` are further header lines."""
    named = [f"{h}: {fields[f]}" for f, h in zip(FIELDS, HEADERS) if fields.get(f) is not None]
    return "\r\n".join(["WARC/1.1", *named, *lines, f"Content-Length: {len(block)}"]).encode() + BREAK + block


def page_records(page_id: int | None, url: str, payload: bytes, revisit: bool, full_url: str | None, captured: str,
                 segment_bytes: int, chunk_bytes: int) -> Iterator[bytes]:
    """The records of one page: a revisit of the page at ``full_url``, or a response and its continuations."""
    address, date = lambda url: " ".join((url or "").split()) or None, f"WARC-Date: {captured}"
    head = {"record_id": f"<urn:uuid:{uuid.uuid4()}>", "page_id": page_id, "url": address(url),
            "digest": f"sha1:{payload_digest(payload)}"}
    if revisit:
        of = [f"WARC-Refers-To-Target-URI: {address(full_url)}"] if address(full_url) else []
        yield record(HTTP_HEAD, date, CONTENT_TYPE, PROFILE, *of, f"WARC-Refers-To-Date: {captured}", type="revisit", **head)
        return
    block = HTTP_HEAD + chunked(payload, chunk_bytes)
    if len(block) <= segment_bytes:
        yield record(block, date, CONTENT_TYPE, type="response", **head)
        return
    yield record(block[:segment_bytes], date, CONTENT_TYPE, type="response", segment=1, **head)
    for number, at in enumerate(range(segment_bytes, len(block), segment_bytes), 2):
        last = at + segment_bytes >= len(block)
        yield record(block[at:at + segment_bytes], date, type="continuation", record_id=f"<urn:uuid:{uuid.uuid4()}>",
                     origin_id=head["record_id"], segment=number, total_length=len(block) if last else None)


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0, segment_bytes: int = 1 << 16,
                   chunk_bytes: int = 1 << 13) -> None:
    """Write ``pages`` (``page_id``, ``url``, binary ``payload``) as WARC files below ``path``.

    Of pages with equal payloads of at least ``min_revisit_bytes``, that with
    the largest ``page_id`` is written in full, and the others as revisits of it.
    A null payload is empty, a null or empty URL is left out.  Rows that repeat the
    largest ``page_id`` are written in full as well.  All records are dated to now.
    """
    captured = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = own_columns(pages, ["page_id", "url", "payload"]).withColumn("sha", F.sha1("payload"))
    again = staged(pages.filter(F.coalesce(F.octet_length("payload"), F.lit(0)) >= min_revisit_bytes)
                   .groupBy(F.coalesce("sha", F.sha1(F.lit("").cast("binary"))).alias("same"))
                   .agg(F.max("page_id").alias("full_id"), F.max_by("url", "page_id").alias("full_url"), F.count(F.lit(1)).alias("n"))
                   .filter("n > 1").select("same", "full_id", "full_url"), "payloads")
    same = F.coalesce("sha", F.sha1(F.lit("").cast("binary")))
    marked = pages.join(again, same == F.col("same"), "left").select(
        "page_id", "url", "payload",
        (F.col("full_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("full_id"))).alias("revisit"), "full_url")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                made = page_records(row[0], row[1], row[2] or b"", *row[3:], captured, segment_bytes, chunk_bytes)
                yield pa.RecordBatch.from_arrays([pa.array(list(made), pa.binary())], names=["value"])

    (marked.mapInArrow(write, "value binary").select(F.col("value").cast("string"))
     .write.options(lineSep=BREAK.decode(), compression="gzip", maxRecordsPerFile=5000).text(path))


def records(compressed: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of a compressed file, unpacked piece by piece."""
    unpack, buffer, at = zlib.decompressobj(31), bytearray(), 0

    def more() -> bool:
        nonlocal unpack, at
        if unpack.eof and unpack.unused_data:  # files may hold a gzip member for each record
            rest, unpack = unpack.unused_data, zlib.decompressobj(31)
            buffer.extend(unpack.decompress(rest, 1 << 20))
            return True
        if unpack.eof or at >= len(compressed) and not unpack.unconsumed_tail:
            return False
        step = unpack.unconsumed_tail or compressed[at:at + (1 << 18)]
        at += 0 if unpack.unconsumed_tail else len(step)
        buffer.extend(unpack.decompress(step, 1 << 20))
        return True

    while True:
        while (end := buffer.find(BREAK)) < 0:
            if not more():
                if buffer.strip():
                    raise ValueError("an archive ends inside a record")
                return
        lines = buffer[:end].decode("utf-8").split("\r\n")
        head = dict(line.split(": ", 1) for line in lines[1:])
        stop = end + 4 + int(head["Content-Length"])
        while len(buffer) < stop + 4 and more():
            pass
        if len(buffer) < stop:
            raise ValueError("an archive ends inside a record")
        yield head, bytes(buffer[end + 4:stop])
        del buffer[:stop + 4]


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records below ``path`` as they are: header fields and ``block``."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows, size = [], 0
                for head, block in records(content.as_py()):
                    rows.append(dict(zip(FIELDS, map(head.get, HEADERS))) | {"block": block})
                    size += len(block)
                    if size > 1 << 24:
                        yield as_batch(rows)
                        rows, size = [], 0
                yield as_batch(rows)

    def as_batch(rows: list[dict]) -> pa.RecordBatch:
        kinds = {"page_id": pa.int64(), "segment": pa.int32(), "total_length": pa.int64(), "block": pa.binary()}
        number = {"page_id", "segment", "total_length"}
        return pa.RecordBatch.from_arrays(
            [pa.array([int(r[f]) if f in number and r[f] is not None else r[f] for r in rows],
                      kinds.get(f, pa.string())) for f in (*FIELDS, "block")], names=[*FIELDS, "block"])

    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
            .select("content").mapInArrow(read, RECORD))


def reassembled(archive: DataFrame) -> DataFrame:
    """One row per response or revisit, with the payload of all its segments.

    Continuation records are grouped by the record they belong to and joined
    in the order of their segment numbers.  ``intact`` says that no segment is
    missing or doubled, that the length is as announced, and that the decoded
    payload has the announced digest; if not, ``payload`` is null.  A revisit
    has no payload of its own.  Continuations without a first record are one
    row of type ``continuation`` that is not intact.
    """

    def join(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads, intact, sizes = [], [], []
            for parts in batch.column("parts").to_pylist():
                block, first, last = b"".join(p["block"] for p in parts), parts[0], parts[-1]
                whole = (first["type"] != "continuation"
                         and [p["segment"] or 1 for p in parts] == list(range(1, len(parts) + 1))
                         and (first["segment"] is None or last["total_length"] == len(block)))
                payload = None
                if whole and first["type"] == "response":
                    head, body = block.split(BREAK, 1)
                    try:
                        payload = unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body
                    except ValueError:
                        whole = False
                    else:
                        whole = f"sha1:{payload_digest(payload)}" == (first["digest"] or f"sha1:{payload_digest(payload)}")
                payloads.append(payload if whole else None)
                intact.append(whole)
                sizes.append(len(payload) if whole and payload is not None else None)
            kept = [n for n in batch.schema.names if n != "parts"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in kept), pa.array(payloads, pa.binary()), pa.array(sizes, pa.int64()),
                 pa.array(intact)], names=[*kept, "payload", "payload_bytes", "intact"])

    part = F.struct("segment", "type", "total_length", "digest", "block")
    about = ["record_id", "type", "page_id", "url", "digest"]
    alone = F.col("segment").isNull()
    whole = archive.filter(alone).select(*about, F.array(part).alias("parts"))
    spread = (archive.filter(~alone).groupBy(F.coalesce("origin_id", "record_id").alias("record_id"))
              .agg(*[F.min_by(n, "segment").alias(n) for n in about[1:]], F.sort_array(F.collect_list(part)).alias("parts")))
    return whole.unionByName(spread).mapInArrow(
        join, "record_id string, type string, page_id long, url string, digest string, payload binary, "
              "payload_bytes long, intact boolean")


def with_revisited(pages: DataFrame) -> DataFrame:
    """Give revisits the ``payload_bytes`` of the response with their digest, and its page as ``refers_to``."""
    full = (pages.filter("type = 'response'").groupBy("digest")
            .agg(F.max("page_id").alias("full_id"), F.max("payload_bytes").alias("full_bytes")))
    revisits = pages.filter("type = 'revisit'").join(full, "digest", "left")
    return pages.filter("type <> 'revisit'").withColumn("refers_to", F.lit(None).cast("long")).unionByName(
        revisits.withColumns({"payload_bytes": F.col("full_bytes"), "refers_to": F.col("full_id")})
        .drop("full_id", "full_bytes"))
