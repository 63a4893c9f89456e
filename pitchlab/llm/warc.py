"""Web pages as WARC archives in which a payload is stored once.

Payloads are compared by digest: only headers (id, address, digest, length) are shuffled. Of the
pages with equal payloads one is written as a response, and the others as revisit records that
refer to it. The archives are written by Spark's text writer, whole records at a time with fresh
headers, as gzip-compressed WARC 1.1 files, so that a lost task leaves nothing half-written.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlab.llm.frames import rows_with_id, stored

MIN_REVISIT_BYTES = 1000
BATCH_BYTES = 32 << 20
FILE_BYTES = 256 << 20
HEADER_BYTES = 700  # about what a record takes beside its payload
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "id long, url string, record_type string, record_id string, refers_to string, payload_digest string"


def _record_id(page: Column, digest: Column) -> Column:
    """A record id that follows from page and payload, in the form of a UUID."""
    name = F.md5(F.concat_ws(" ", page.cast("string"), digest))
    groups = [F.substring(name, start, length) for start, length in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *groups), F.lit(">"))


def _address(url: Column, page: Column) -> Column:
    """A URL fit for a header line; a page without one is named by its id."""
    clean = F.regexp_replace(url, r"[\x00-\x20\x7F]", "")
    return F.when(F.length(clean) > 0, clean).otherwise(F.concat(F.lit("urn:page:"), page.cast("string")))


def find_revisits(headers: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """From ``headers`` (id, url, digest, length), the pages whose payload another page keeps, as
    their headers with ``original`` (its id) and ``original_url``.

    Of equal payloads of at least ``min_bytes`` bytes, the page with the largest id keeps it.
    """
    kept = F.max(F.struct("id", "url"))
    originals = headers.where(F.col("length") >= min_bytes).groupBy("digest", "length").agg(
        kept.alias("kept"), F.count(F.lit(1)).alias("pages")).where("pages > 1")
    originals = stored(originals.select("digest", "length", F.col("kept.id").alias("original"),
                                        F.col("kept.url").alias("original_url")), "originals")
    return headers.join(originals, ["digest", "length"]).where("id <> original")


def write_archive(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                  html_col: str = "html", min_revisit_bytes: int = MIN_REVISIT_BYTES,
                  written_at: datetime | None = None, file_bytes: int = FILE_BYTES) -> None:
    """Writes one WARC record per page with an id to gzip-compressed files in ``path``.

    A null payload is written as an empty one, and a null address as ``urn:page:<id>``. Files hold
    as many records as make ``file_bytes`` bytes, before compression, of pages of mean length, as each
    is later read as one value. Rows that repeat a page's id each get a record.
    ``written_at`` is the date in the headers, now by default.
    """
    html = F.coalesce(pages[html_col].cast("string"), F.lit(""))
    rows = rows_with_id(pages, id_col, url=_address(pages[url_col].cast("string"), pages[id_col]), html=html)
    rows = rows.select("id", "url", F.sha1("html").alias("digest"), F.octet_length("html").cast("long").alias("length"),
                       "html")
    headers = stored(rows.drop("html"), "headers")
    mean = headers.agg(F.avg("length")).first()[0] or 0
    revisits = stored(find_revisits(headers, min_revisit_bytes), "revisits")
    gone = revisits.select(F.col("id").alias("gone"), F.col("digest").alias("gone_digest")).distinct()
    responses = rows.join(gone, (F.col("id") == F.col("gone")) & (F.col("digest") == F.col("gone_digest")), "left_anti")
    date = (written_at or datetime.now(timezone.utc)).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def record(kind: str, body: Column, *fields: Column) -> Column:
        http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                        F.col("length").cast("string"), F.lit("\r\n\r\n"), body)
        head = F.concat_ws(
            "\r\n", F.lit("WARC/1.1"), F.lit(f"WARC-Type: {kind}"), F.lit(f"WARC-Date: {date}"),
            F.concat(F.lit("WARC-Record-ID: "), _record_id(F.col("id"), F.col("digest"))),
            F.concat(F.lit("WARC-Target-URI: "), F.col("url")),
            F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")), *fields,
            F.concat(F.lit("Page-ID: "), F.col("id").cast("string")),
            F.lit("Content-Type: application/http; msgtype=response"),
            F.concat(F.lit("Content-Length: "), F.octet_length(http).cast("string")))
        # The text writer adds the last line feed of the two empty lines that end a record.
        return F.concat(head, F.lit("\r\n\r\n"), http, F.lit("\r\n\r")).alias("value")

    reference = [
        F.lit(f"WARC-Profile: {PROFILE}"),
        F.concat(F.lit("WARC-Refers-To: "), _record_id(F.col("original"), F.col("digest"))),
        F.concat(F.lit("WARC-Refers-To-Target-URI: "), F.col("original_url")),
    ]
    records = responses.select(record("response", F.col("html"))).union(
        revisits.select(record("revisit", F.lit(""), *reference)))
    records.write.option("maxRecordsPerFile", max(1, int(file_bytes / (mean + HEADER_BYTES)))).option("lineSep", "\n").text(path, compression="gzip")


def records(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields (names in lower case) and the block of each record of an archive."""
    while line := file.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {line[:60]!r}")
        fields = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode("utf-8").partition(":")
            fields[name.strip().lower()] = value.strip()
        block = file.read(int(fields["content-length"]))
        if len(block) < int(fields["content-length"]):
            raise ValueError("the archive ends within a record")
        yield fields, block


def read_archive(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The response and revisit records of the archives in ``path``: ``id`` (page), ``url``,
    ``record_type``, ``record_id``, ``refers_to`` (record id), ``payload_digest``,
    ``payload_bytes`` and, with ``payloads``, ``payload``.

    Length and payload are those stored: null for revisits, see :func:`resolve_revisits`. The
    digest of each stored payload is computed anew and must match its header.
    """
    shape = pa.schema([("id", pa.int64()), *[(c, pa.string()) for c in (
        "url", "record_type", "record_id", "refers_to", "payload_digest")], ("payload_bytes", pa.int64()),
        *([("payload", pa.binary())] if payloads else [])])

    def batches(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (c for batch in files for c in batch["content"]):
            found, held = [], 0
            data = io.BytesIO(content.as_py())
            for fields, block in records(gzip.GzipFile(fileobj=data) if data.getvalue()[:2] == b"\x1f\x8b" else data):
                kind, digest = fields["warc-type"], fields.get("warc-payload-digest", "").removeprefix("sha1:")
                if kind not in ("response", "revisit"):
                    continue
                payload = block.partition(b"\r\n\r\n")[2] if kind == "response" else None
                if payload is not None and hashlib.sha1(payload).hexdigest() != digest:
                    raise ValueError(f"damaged payload in record {fields['warc-record-id']}")
                found.append({
                    "id": int(fields["page-id"]), "url": fields.get("warc-target-uri"), "record_type": kind,
                    "record_id": fields["warc-record-id"], "refers_to": fields.get("warc-refers-to"),
                    "payload_digest": digest, "payload_bytes": None if payload is None else len(payload),
                    "payload": payload})
                held += len(block) if payloads else 200
                if held > BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(found, shape)
                    found, held = [], 0
            yield pa.RecordBatch.from_pylist(found, shape)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(batches, RECORDS + ", payload_bytes long" + ", payload binary" * payloads)


def resolve_revisits(found: DataFrame) -> DataFrame:
    """``found`` (from :func:`read_archive`) with what each revisit record leaves to its original:
    the payload's length and, if read, the payload. ``refers_to`` becomes the original's page id;
    it and the length are null if the original is missing."""
    taken = ["payload_bytes"] + [c for c in found.columns if c == "payload"]
    originals = found.where("record_type = 'response'").dropDuplicates(["record_id"]).select(
        F.col("record_id").alias("refers_to"), F.col("id").alias("original"),
        *[F.col(c).alias(f"original_{c}") for c in taken])
    whole = found.where("record_type = 'response'").withColumn("refers_to", F.lit(None).cast("long"))
    revisits = found.where("record_type = 'revisit'").join(originals, "refers_to", "left")
    resolved = {c: F.col(f"original_{c}") for c in taken} | {"refers_to": F.col("original")}
    return whole.unionByName(revisits.withColumns(resolved).select(*whole.columns))
