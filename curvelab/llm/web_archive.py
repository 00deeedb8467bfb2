"""Write pages as WARC archives and read such archives back.

A long record is written as several: the first keeps its type, the others are
continuations that name it.  Reading puts the segments of a record together in
their order, checks the total length and removes the chunk framing of the HTTP
response.
"""

from __future__ import annotations

import gzip
import io
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from curvelab.llm.blocks import small_batches

#: Shorter payloads are stored again each time.
REVISIT_BYTES = 100
SEGMENT_BYTES = 32 << 10
CHUNK_BYTES = 8 << 10
_END = "\r\n\r\n"
_FIELDS = "record_id string, record_type string, page_id bigint, url string, refers_to bigint, payload_digest string"
_PARTS = f"{_FIELDS}, segment int, total bigint, content binary"


def with_record_types(pages: DataFrame, revisit_bytes: int = REVISIT_BYTES) -> DataFrame:
    """``page_id``, ``url``, ``payload``, ``payload_digest``, ``record_type``
    and ``refers_to``.

    Of pages with one payload of at least ``revisit_bytes`` bytes, that with
    the smallest id is a ``response`` and the others are a ``revisit`` that
    refers to it.  NULL html is an empty payload.  Repeated rows of the smallest
    id are all responses.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), payload.alias("payload"))
    rows = rows.withColumn("payload_digest", F.sha2("payload", 256))
    first = (
        rows.where(F.octet_length("payload") >= revisit_bytes).groupBy("payload_digest")
        .agg(F.min("page_id").alias("_first"), F.count("*").alias("_n")).where("_n > 1").drop("_n")
    )
    again = F.col("_first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("_first"))
    return rows.join(first, "payload_digest", "left").select(
        "page_id", "url", "payload", "payload_digest",
        F.when(again, "revisit").otherwise("response").alias("record_type"),
        F.when(again, F.col("_first")).alias("refers_to"),
    )


def _head(fields: dict[str, object]) -> bytes:
    clean = lambda v: re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", str(v))
    return "\r\n".join(["WARC/1.1", *[f"{k}: {clean(v)}" for k, v in fields.items() if v is not None], "", ""]).encode()


def page_records(page: dict, record_id: str, date: str, segment_bytes: int = SEGMENT_BYTES) -> Iterator[bytes]:
    """The WARC records of one page, without the line ends that close them."""
    payload = page["payload"]
    if page["record_type"] == "revisit":
        block = f"HTTP/1.1 200 OK\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    else:
        chunks = [payload[a : a + CHUNK_BYTES] for a in range(0, len(payload), CHUNK_BYTES)]
        block = b"".join([
            b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n",
            *[b"%x\r\n%b\r\n" % (len(c), c) for c in chunks], b"0\r\n\r\n",
        ])
    parts = [block[a : a + segment_bytes] for a in range(0, len(block), segment_bytes)]
    for number, part in enumerate(parts, 1):
        fields = {"WARC-Type": page["record_type"] if number == 1 else "continuation", "WARC-Date": date}
        fields["WARC-Record-ID"] = f"<urn:uuid:{record_id if number == 1 else uuid.uuid5(uuid.UUID(record_id), str(number))}>"
        if number == 1:
            fields |= {
                "WARC-Target-URI": page["url"], "WARC-Payload-Digest": f"sha256:{page['payload_digest']}",
                "Page-ID": page["page_id"], "Refers-To-Page-ID": page["refers_to"],
                "Content-Type": "application/http;msgtype=response",
            }
        else:
            fields["WARC-Segment-Origin-ID"] = f"<urn:uuid:{record_id}>"
        if len(parts) > 1:
            fields["WARC-Segment-Number"] = number
            fields["WARC-Segment-Total-Length"] = len(block) if number == len(parts) else None
        yield _head(fields | {"Content-Length": len(part)}) + part


def write_archive(pages: DataFrame, path: str, date: str = "2000-01-01T00:00:00Z", segment_bytes: int = SEGMENT_BYTES, records_per_file: int = 5000) -> None:
    """Write ``page_id``, ``url`` and ``html`` as compressed archives in the
    new folder ``path``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, row = TaskContext.get().partitionId(), 0
        for batch in small_batches(batches, "payload", 1 << 22):
            records = []
            for page in batch.to_pylist():
                row += 1
                name = uuid.uuid5(uuid.NAMESPACE_URL, f"{task}/{row}/{page['page_id']}/{page['payload_digest']}")
                records.extend(page_records(page, str(name), date, segment_bytes))
            yield pa.record_batch([pa.array(records, pa.binary())], names=["record"])

    records = with_record_types(pages).mapInArrow(run, "record binary").select(F.col("record").cast("string"))
    records.write.option("lineSep", _END).option("compression", "gzip").option("maxRecordsPerFile", records_per_file).text(path)


def archive_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(fields in lower case, block) of each record of an archive file, which
    may be compressed as a whole or record by record."""
    file = io.BytesIO(content)
    file = gzip.GzipFile(fileobj=file) if content[:2] == b"\x1f\x8b" else file
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        yield fields, file.read(int(fields.get("content-length", 0)))


def http_payload(block: bytes) -> tuple[bytes, int, bool]:
    """Payload of an HTTP response, the length it states and whether its
    chunks end as they should."""
    head, _, body = block.partition(b"\r\n\r\n")
    length = re.search(rb"(?im)^content-length:\s*(\d+)", head)
    if not re.search(rb"(?im)^transfer-encoding:.*chunked", head):
        return body, int(length[1]) if length else len(body), True
    parts, at = [], 0
    while size := re.compile(rb"([0-9a-fA-F]+)[^\r\n]*\r\n").match(body, at):
        at, n = size.end(), int(size[1], 16)
        if not n:
            return (whole := b"".join(parts)), len(whole), True
        parts.append(body[at : at + n])
        at += n + 2
    return (whole := b"".join(parts)), len(whole), False


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of the archives in ``path``, segments put together.

    Returns ``record_type``, ``page_id``, ``url``, ``refers_to``,
    ``payload_digest`` (as the archive states it), ``payload``,
    ``payload_bytes`` (of a revisit, the stated length of what it refers to)
    and ``complete``: false if a segment is missing, the total length differs
    or the chunks break off.  An archive file is read by one task.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    number = lambda x: int(x) if x else None

    def parts(segmented: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            names = [f.split()[0] for f in _PARTS.split(", ")]
            kinds = [pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.binary()]
            for batch in batches:
                rows, size = [], 0
                for content in batch["content"]:
                    for f, block in archive_records(content.as_py()):
                        if ("warc-segment-number" in f) != segmented or f.get("warc-type") not in ("response", "revisit", "continuation"):
                            continue
                        rows.append((
                            f.get("warc-segment-origin-id", f.get("warc-record-id")), f["warc-type"], number(f.get("page-id")), f.get("warc-target-uri"),
                            number(f.get("refers-to-page-id")), f.get("warc-payload-digest", "").rpartition(":")[2] or None,
                            number(f.get("warc-segment-number")), number(f.get("warc-segment-total-length")), block,
                        ))
                        size += len(block)
                        if size > 1 << 23:
                            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)
                            rows, size = [], 0
                if rows:
                    yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

        return files.mapInArrow(run, _PARTS)

    first = lambda c: F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c)
    ordered = F.array_sort(F.collect_list(F.struct("segment", "content")))
    joined = parts(True).groupBy("record_id").agg(
        *[first(c.split()[0]) for c in _FIELDS.split(", ")[1:]], F.max("total").alias("total"), ordered.alias("parts")
    )
    content = F.aggregate("parts", F.lit(b""), lambda a, x: F.concat(a, x["content"]))
    joined = joined.withColumn("content", content).withColumn(
        "complete", F.coalesce((F.octet_length("content") == F.col("total")) & (F.element_at("parts", -1)["segment"] == F.size("parts")), F.lit(False))
    )
    names = [f.split()[0] for f in _FIELDS.split(", ")][1:]
    records = parts(False).select(*names, "content", F.lit(True).alias("complete")).union(joined.select(*names, "content", "complete"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "content", 1 << 22):
            found = [http_payload(x.as_py()) for x in batch["content"]]
            complete = [a and b[2] for a, b in zip(batch["complete"].to_pylist(), found)]
            yield pa.record_batch(
                [*[batch[c] for c in names], pa.array([x[0] for x in found], pa.binary()), pa.array([x[1] for x in found], pa.int64()), pa.array(complete, pa.bool_())],
                names=[*names, "payload", "payload_bytes", "complete"],
            )

    fields = ", ".join(_FIELDS.split(", ")[1:])
    return records.mapInArrow(decode, f"{fields}, payload binary, payload_bytes bigint, complete boolean")
