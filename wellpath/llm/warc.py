"""Web archives: writing pages as WARC records, and reading them back whole.

A long record is stored in segments: the first one, then continuation records
that name it as their origin. Reading groups the segments by origin, orders them
by number and checks their total length before the HTTP body is decoded.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellpath.llm.components import stored

SEGMENT_BYTES = 16_384
ARCHIVE_BYTES = 2_000_000
# Archives that a task holds at once when it reads them back from a table.
ARCHIVES_READ = 8
CHUNK_BYTES = 4_096
CAPTURED = "2026-02-15T00:00:00Z"

END = b"\r\n"
HTTP_HEAD = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
             b"Transfer-Encoding: chunked\r\n\r\n")
SEGMENT_SCHEMA = ("record string, type string, uri string, refers_to string, digest string, "
                  "number int, total bigint, block binary")


def digest_of(payload: bytes) -> str:
    """SHA-1 in base 32, as archives state payload digests."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(body: bytes) -> bytes:
    """A body in chunked transfer framing."""
    parts = []
    for start in range(0, len(body), CHUNK_BYTES):
        part = body[start:start + CHUNK_BYTES]
        parts += [b"%x\r\n" % len(part), part, END]
    return b"".join([*parts, b"0\r\n\r\n"])


def unchunked(body: bytes) -> bytes:
    """The body without its chunked transfer framing; chunk extensions are skipped."""
    parts, at = [], 0
    while True:
        end = body.index(END, at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        if end + 2 + size > len(body):
            raise ValueError("the last chunk is cut short")
        parts.append(body[end + 2:end + 2 + size])
        at = end + 4 + size


def http_payload(block: bytes) -> bytes:
    """The payload of a stored HTTP response."""
    head, _, body = block.partition(END + END)
    framed = any(line.lower().replace(b" ", b"") == b"transfer-encoding:chunked"
                 for line in head.split(END))
    return unchunked(body) if framed else body


def _record(fields: dict[str, str | int | None], block: bytes) -> bytes:
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"Content-Length: %d\r\n\r\n" % len(block) + block \
        + END + END


def _records(record: str, uri: str | None, page: str | None, refers_to: int | None,
             digest: str) -> Iterator[bytes]:
    """The records of one page: a revisit, a response, or a response in segments."""
    fields = {"WARC-Record-ID": f"<{record}>", "WARC-Date": CAPTURED,
              "WARC-Target-URI": None if uri is None else quote(uri, safe=":/?#[]@!$&'()*+,;=%"),
              "WARC-Payload-Digest": f"sha1:{digest}",
              "Content-Type": "application/http;msgtype=response"}
    if page is None:
        yield _record({"WARC-Type": "revisit", **fields, "WARC-Refers-To": f"<urn:page:{refers_to}>"},
                      HTTP_HEAD)
        return
    block = HTTP_HEAD + chunked(page.encode())
    parts = [block[k:k + SEGMENT_BYTES] for k in range(0, len(block), SEGMENT_BYTES)]
    yield _record({"WARC-Type": "response", **fields,
                   "WARC-Segment-Number": 1 if len(parts) > 1 else None}, parts[0])
    for number, part in enumerate(parts[1:], 2):
        yield _record({"WARC-Type": "continuation", "WARC-Record-ID": f"<{record}/{number}>",
                       "WARC-Date": CAPTURED, "WARC-Segment-Origin-ID": f"<{record}>",
                       "WARC-Segment-Number": number,
                       "WARC-Segment-Total-Length": len(block) if number == len(parts) else None},
                      part)


def write_archives(pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html",
                   least_bytes: int = 0) -> DataFrame:
    """Pages as WARC files: (archive, content).

    Of pages with equal payloads of ``least_bytes`` or more, the one with the
    largest key is stored as a response; the others become revisits of it. A NULL
    page is an empty payload. A record may continue in the next archive.
    """
    body = F.coalesce(page, F.lit(""))
    named = pages.select(F.col(key).alias("id"), F.col(url).alias("uri"), body.alias("page"),
                         F.sha1(body).alias("sha"), F.octet_length(body).alias("size"))
    again = (named.where(F.col("size") >= least_bytes).groupBy("sha")
             .agg(F.max("id").alias("first"), F.count("*").alias("pages"))
             .where("pages > 1").select("sha", "first"))
    # Written before the join, so that Spark can split a payload with very many copies.
    again = stored(again, "repeated-payloads")
    named = named.join(again, "sha", "left").select(
        "id", "uri", F.when(F.coalesce(F.col("first") == F.col("id"), F.lit(True)), F.col("page"))
        .alias("page"), "first", "sha")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        number, row, held, size = 0, 0, [], 0

        def archive() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([f"pages-{task:06d}-{number:06d}.warc"]),
                 pa.array([b"".join(held)], pa.binary())], names=["archive", "content"])

        for batch in batches:
            for id_, uri, text, first, sha in zip(*(c.to_pylist() for c in batch.columns)):
                digest = base64.b32encode(bytes.fromhex(sha)).decode()
                row += 1
                for record in _records(f"urn:page:{id_}:{task}-{row}", uri, text, first, digest):
                    held.append(record)
                    size += len(record)
                    if size >= ARCHIVE_BYTES:
                        yield archive()
                        number, held, size = number + 1, [], 0
        if held:
            yield archive()

    return named.mapInArrow(write, "archive string, content binary")


def parse_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of every record of an archive."""
    at = 0
    while at < len(content):
        end = content.index(END + END, at)
        lines = content[at:end].decode().split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no record at byte {at}")
        fields = {name.lower(): value.strip() for name, _, value in
                  (line.partition(":") for line in lines[1:])}
        start = end + 4
        at = start + int(fields["content-length"])
        if at > len(content):
            raise ValueError("the last record is cut short")
        yield fields, content[start:at]
        at += 4


def _segments(archives: DataFrame, whole: bool) -> DataFrame:
    """Records stored in one piece, or else the segments of the others."""
    schema = pa.schema([("record", pa.string()), ("type", pa.string()), ("uri", pa.string()),
                        ("refers_to", pa.string()), ("digest", pa.string()), ("number", pa.int32()),
                        ("total", pa.int64()), ("block", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for fields, block in parse_records(content.as_py()):
                    number = fields.get("warc-segment-number")
                    if (number is None) is not whole:
                        continue
                    origin = fields.get("warc-segment-origin-id", fields["warc-record-id"])
                    total = fields.get("warc-segment-total-length")
                    rows.append((origin.strip("<>"), fields["warc-type"],
                                 fields.get("warc-target-uri"),
                                 fields.get("warc-refers-to", "").strip("<>") or None,
                                 fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
                                 int(number or 1), len(block) if whole else total and int(total),
                                 block))
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return archives.select("content").mapInArrow(read, SEGMENT_SCHEMA)


def read_archives(archives: DataFrame) -> DataFrame:
    """All response and revisit records of WARC files, segments put together.

    ``archives`` has the files' ``content``. One row per record: ``record``,
    ``type``, ``uri``, ``refers_to``, ``digest`` (as stated), ``payload`` and
    ``complete``. A record is complete if it has every segment, the stated total
    length and the stated digest; otherwise its payload is NULL. Revisits have no
    payload.
    """
    pieces = _segments(archives, whole=False).groupBy("record").agg(
        *[F.max_by(c, -F.col("number")).alias(c) for c in ("type", "uri", "refers_to", "digest")],
        F.max("number").alias("number"), F.max("total").alias("total"),
        F.sort_array(F.collect_list(F.struct("number", "block"))).alias("parts"))
    joined = pieces.select(
        "record", "type", "uri", "refers_to", "digest",
        F.when(F.size("parts") == F.col("number"), F.col("total")).alias("total"),
        F.aggregate("parts", F.lit(b""), lambda all_, part: F.concat(all_, part["block"]))
        .alias("block"))
    records = _segments(archives, whole=True).drop("number").unionByName(joined)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads, complete = [], []
            for kind, digest, total, block in zip(*(batch[c].to_pylist() for c in (
                    "type", "digest", "total", "block"))):
                payload = http_payload(block) if kind == "response" and total == len(block) else None
                if payload is not None and digest not in (None, digest_of(payload)):
                    payload = None
                payloads.append(payload)
                complete.append(total == len(block) and (payload is not None or kind != "response"))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(payloads, pa.binary()), pa.array(complete, pa.bool_())],
                names=[*batch.schema.names[:5], "payload", "complete"])

    return records.mapInArrow(decode, "record string, type string, uri string, refers_to string, "
                                      "digest string, payload binary, complete boolean")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and account for every page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    records = read_archives(stored(write_archives(pages), "archives", ARCHIVES_READ))
    page = r"^urn:page:(-?\d+)"
    found = stored(records.select(
        F.regexp_extract("record", page, 1).try_cast("bigint").alias("page_id"),
        F.regexp_extract("refers_to", page, 1).try_cast("bigint").alias("refers_to"),
        F.col("type").alias("record_type"), F.octet_length("payload").cast("bigint").alias("bytes"),
        F.col("digest").alias("payload_digest"), "complete"), "records")
    if not found.where("not complete").isEmpty():
        raise ValueError("a record came back incomplete")
    sizes = stored(found.where("record_type = 'response'").groupBy("page_id").agg(
        F.max("bytes").alias("full")), "payload-sizes")
    return (found.join(sizes.withColumnRenamed("page_id", "refers_to"),
                                      "refers_to", "left")
            .select("page_id", F.coalesce("bytes", "full").alias("payload_bytes"), "payload_digest",
                    "record_type", "refers_to"))
