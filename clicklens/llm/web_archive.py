"""WARC archives of web pages, written and read as bounded chunks.

Every page becomes a record; pages with the payload of an earlier one become
revisit records without it. A payload longer than a segment is written as a
record and its continuation records, so neither side ever builds one whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm.shared import bound_batches, store

# Ends both the header and the content of a record.
BLANK = "\r\n\r\n"
# Characters of payload in one record.
SEGMENT = 1024 * 1024
# Payloads shorter than this, in bytes, are always written out.
REVISIT_BYTES = 100
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_RECORDS = {"response", "continuation", "revisit"}
CHUNK_SCHEMA = (
    "page_id long, record_type string, refers_to long, chunk int, data binary, "
    "payload_bytes long, payload_digest string, last boolean"
)


def record_id(page_id: Column, digest: Column) -> Column:
    """A record identifier that follows from the page and its payload."""
    text = F.md5(F.concat_ws("|", page_id.cast("string"), digest))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(text, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def first_pages(pages: DataFrame) -> DataFrame:
    """(page_id, refers_to) of every page whose payload has an earlier page."""
    digests = store(
        pages.where(F.octet_length("payload") >= REVISIT_BYTES).select(
            "page_id", F.unhex(F.sha2("payload", 256)).alias("digest")
        ),
        "page-digests",
    )
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
    # Stored, so that the join below can split the rows of a very common payload.
    first = store(first.where("n > 1").drop("n"), "first-pages")
    return digests.join(first, "digest").where("page_id > refers_to").select("page_id", "refers_to").distinct()


def write_archive(pages: DataFrame, path: str, date: str) -> None:
    """Write ``pages`` (page_id, url, html) as gzipped WARC files under ``path``.

    ``date`` is the capture time in ISO form. Null html is an empty payload;
    a null url leaves the target out. A repeated row is written again, as a
    record of the same identifier. Other columns are ignored.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload"))
    rows = pages.join(first_pages(pages), "page_id", "left")
    rows = rows.withColumns({"digest": F.sha2("payload", 256), "bytes": F.octet_length("payload")})
    revisit = F.col("refers_to").isNotNull()
    body = F.when(revisit, "").otherwise(F.col("payload"))
    rows = rows.withColumn("segments", F.greatest(F.lit(1), F.ceil(F.length(body) / SEGMENT)))
    rows = rows.withColumn("segment", F.explode(F.sequence(F.lit(1).cast("long"), "segments")))
    part = F.when(F.col("segments") == 1, body).otherwise(
        F.substring("payload", ((F.col("segment") - 1) * SEGMENT + 1).cast("int"), F.lit(SEGMENT))
    )
    rows = rows.withColumn("part", part)
    identifier = record_id(F.col("page_id"), F.col("digest"))
    url = F.col("url")
    for character in " \t\r\n":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    continued = F.col("segment") > 1

    def line(name: str, value: Column, when: Column | None = None) -> Column:
        text = F.concat(F.lit(f"\r\n{name}: "), value.cast("string"))
        return F.coalesce(text if when is None else F.when(when, text), F.lit(""))

    header = F.concat(
        F.lit("WARC/1.1"),
        line("WARC-Type", F.when(revisit, "revisit").when(continued, "continuation").otherwise("response")),
        line("WARC-Record-ID", F.when(continued, record_id(F.col("segment"), F.col("digest"))).otherwise(identifier)),
        line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", url),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest"), ~continued),
        line("WARC-Profile", F.lit(PROFILE), revisit),
        line("WARC-Refers-To", record_id(F.col("refers_to"), F.col("digest")), revisit),
        line("WARC-Segment-Number", F.col("segment"), F.col("segments") > 1),
        line("WARC-Segment-Origin-ID", identifier, continued),
        line("WARC-Segment-Total-Length", F.col("bytes"), continued & (F.col("segment") == F.col("segments"))),
        line("Page-ID", F.col("page_id"), ~continued),
        line("Refers-To-Page-ID", F.col("refers_to")),
        line("Payload-Length", F.col("bytes"), revisit),
        line("Content-Type", F.lit("text/html; charset=utf-8"), ~revisit),
        line("Content-Length", F.octet_length("part")),
    )
    writer = rows.select(F.concat(header, F.lit(BLANK), "part").alias("value")).write
    writer.option("lineSep", BLANK).option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED").text(path)


def records(pieces: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes, bool]]:
    """(header, content bytes, ended) for every piece of every record's content.

    ``pieces`` are the bytes of WARC files cut anywhere; only a header and
    the piece at hand are held.
    """
    header: dict[str, str] = {}
    buffer, left, gap = b"", -1, 0
    for piece in pieces:
        buffer += piece
        while buffer:
            if gap:
                skipped = min(gap, len(buffer))
                buffer, gap = buffer[skipped:], gap - skipped
            elif left < 0:
                end = buffer.find(BLANK.encode())
                if end < 0:
                    break
                lines = buffer[:end].decode("utf-8", "replace").split("\r\n")[1:]
                header = {name.lower(): value.strip() for name, _, value in (text.partition(":") for text in lines)}
                buffer, left = buffer[end + len(BLANK) :], int(header["content-length"])
                if not left:
                    yield header, b"", True
                    left, gap = -1, len(BLANK)
            else:
                content, buffer = buffer[:left], buffer[left:]
                left -= len(content)
                yield header, content, not left
                if not left:
                    left, gap = -1, len(BLANK)


def number_in(header: dict[str, str], name: str) -> int | None:
    return int(header[name]) if name in header else None


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The chunks of every page record under ``path``, in order within each record.

    ``payload_bytes`` and ``payload_digest`` (SHA-256) cover the payload up
    to and including the chunk; on the row marked ``last`` they are those of
    the whole payload. A revisit has one row, without data, and the figures
    of the payload it stands for. Archives written by others may hold further
    kinds of records, which are passed over; their pages have no page_id, and
    their payloads begin with the HTTP header.
    """

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (piece.as_py() + BLANK.encode() for batch in batches for piece in batch["value"])
        page, page_id, number, length, digest = None, None, 0, 0, hashlib.sha256()
        rows: list[tuple] = []
        held = 0
        for header, content, ended in records(pieces):
            if header["warc-type"] not in PAGE_RECORDS:
                continue
            if header["warc-type"] == "revisit":
                if ended:
                    known = header.get("warc-payload-digest", "").removeprefix("sha256:")
                    numbers = [number_in(header, name) for name in ("page-id", "refers-to-page-id", "payload-length")]
                    rows.append((numbers[0], "revisit", numbers[1], 0, None, numbers[2], known, True))
                continue
            if header["warc-type"] == "response" and page != header["warc-record-id"]:
                page, number, length, digest = header["warc-record-id"], 0, 0, hashlib.sha256()
                page_id = number_in(header, "page-id")
            digest.update(content)
            length += len(content)
            last = ended and ("warc-segment-number" not in header or "warc-segment-total-length" in header)
            rows.append((page_id, "response", None, number, content, length, digest.hexdigest(), last))
            number, held = number + 1, held + len(content)
            if last:
                page = None
            if held >= SEGMENT or len(rows) >= 1000:
                yield as_batch(rows)
                rows, held = [], 0
        if rows:
            yield as_batch(rows)

    # A gzipped file is read by one task from start to end, so chunks stay in order.
    text = spark.read.option("lineSep", BLANK).text(f"{path}/*.gz")
    return bound_batches(text.select(F.col("value").cast("binary"))).mapInArrow(chunks, CHUNK_SCHEMA)


def as_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.string(), pa.int64(), pa.int32(), pa.binary(), pa.int64(), pa.string(), pa.bool_()]
    names = ["page_id", "record_type", "refers_to", "chunk", "data", "payload_bytes", "payload_digest", "last"]
    columns = [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), types, strict=True)]
    return pa.RecordBatch.from_arrays(columns, names)
