"""Writes web captures as WARC archives and puts archived transactions together.

A capture is up to three records: the request, the response and metadata. The
others name the response in WARC-Concurrent-To. A payload that an earlier page
has already is not stored again; its record is a revisit that names that page
and keeps the HTTP header, whose Content-Length is the payload's.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.llm.components import keep_lineage_short, remove_own, shared_folder

#: Smaller payloads are always stored.
LEAST_BYTES = 100
#: Most records in one archive file, which one task reads.
FILE_RECORDS = 5000
#: Compressed bytes that are unpacked at a time, and payload bytes handed on at once.
UNPACK_BYTES = 1 << 14
BATCH_BYTES = 16 << 20

RECORD = (
    "record_id string, concurrent_to string, type string, target_uri string, refers_to string, "
    "payload_bytes long, payload_digest string, damaged boolean, payload binary"
)
_PAGE = re.compile(r"urn:page:(-?\d+)")


def _record(kind: str, record_id: Column, fields: list[Column], block: Column) -> Column:
    """A record without its closing empty lines, which the writer adds."""
    length = F.octet_length(block).cast("string")
    date = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    head = [F.lit(f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Date: "), date, F.lit("\r\nWARC-Record-ID: <"), record_id, F.lit(">\r\n"), *fields, F.lit("Content-Length: "), length, F.lit("\r\n\r\n")]
    return F.concat(*head, block)


def write_archives(pages: DataFrame, folder: str) -> None:
    """Writes `pages` (page_id, url, html) to gzipped archives in a new `folder`.

    Of equal payloads of LEAST_BYTES and more, the one with the smallest page_id
    is a response and the others revisit it; rows that repeat that page_id are
    responses too. A null html is an empty payload, a null url an empty one. A
    null page_id comes last and gets no number. Line breaks in a url are dropped.
    Records are dated by the time of writing. The pages are first stored beside
    `folder` with a record id each, which revisits name; that table goes at the end.
    """
    spark, stored = pages.sparkSession, f"{folder.rstrip('/')}-{uuid.uuid4().hex}"
    pages.select(
        "page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"\s", "").alias("url"), F.coalesce("html", F.lit("")).alias("html"),
    ).select("*", F.octet_length("html").alias("bytes"), F.sha2("html", 256).alias("digest"), F.uuid().alias("unique")).write.option("compression", "zstd").parquet(stored)
    known = spark.read.parquet(stored)
    # Grouped by the length as well, so that the join shuffles this side anew and a very frequent payload can be split.
    firsts = known.filter(F.col("bytes") >= LEAST_BYTES).groupBy("digest", "bytes").agg(
        F.min(F.when(F.col("page_id").isNotNull(), F.struct("page_id", "unique"))).alias("first"), F.count("*").alias("n"))
    known = known.join(firsts.filter("n > 1").select("digest", "first"), "digest", "left")

    def named(page_id: str, unique: str) -> Column:
        return F.concat(F.lit("urn:page:"), F.coalesce(F.col(page_id).cast("string"), F.lit("")), F.lit(":"), F.col(unique))

    name = named("page_id", "unique")
    target = F.concat(F.lit("WARC-Target-URI: "), F.col("url"), F.lit("\r\n"))
    digest = F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest"), F.lit("\r\n"))
    origin = F.concat(F.lit("WARC-Refers-To: <"), named("first.page_id", "first.unique"), F.lit(">\r\n"))
    profile = F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes").cast("string"), F.lit("\r\n\r\n"))
    concurrent = F.concat(F.lit("WARC-Concurrent-To: <"), name, F.lit(">\r\n"))
    again = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first.page_id"))
    records = F.array(
        _record("request", F.concat(name, F.lit(":request")), [target, concurrent], F.concat(F.lit("GET "), F.col("url"), F.lit(" HTTP/1.1\r\n\r\n"))),
        F.when(again, _record("revisit", name, [target, digest, profile, origin], http)).otherwise(_record("response", name, [target, digest], F.concat(http, F.col("html")))),
        _record("metadata", F.concat(name, F.lit(":metadata")), [target, concurrent], F.concat(F.lit("payload-bytes: "), F.col("bytes").cast("string"), F.lit("\r\n"))),
    )
    known.select(F.explode(records).alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", FILE_RECORDS).text(folder)
    remove_own(spark, stored)


def _unpacked(archive: bytes) -> Iterator[bytes]:
    """The archive's plain bytes piece by piece, up to the first that can't be unpacked."""
    packed, at, unpack = memoryview(archive), 0, zlib.decompressobj(31)
    while at < len(packed):
        piece = packed[at : at + UNPACK_BYTES]
        try:
            yield unpack.decompress(piece)
        except zlib.error:
            return
        at += len(piece)
        if unpack.eof:
            at -= len(unpack.unused_data)
            unpack = zlib.decompressobj(31)


def _fields(head: bytes) -> dict:
    return {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode("utf-8", "replace").split("\r\n")[1:])}


def parse_records(archive: bytes) -> Iterator[dict]:
    """The records of an archive, gzipped whole or record by record.

    Each has its header fields, in lower case, its block, and whether it is
    damaged: cut off, or without a valid length. Only one record is unpacked at
    a time. What follows bytes that can't be unpacked is lost.
    """
    pieces, held = _unpacked(archive), bytearray()

    def holds(size: int) -> bool:
        while len(held) < size:
            piece = next(pieces, None)
            if piece is None:
                return False
            held.extend(piece)
        return True

    while True:
        while (start := held.find(b"WARC/")) < 0:
            del held[:-4]
            if not holds(len(held) + 1):
                return
        del held[:start]
        seen = 0
        while (stop := held.find(b"\r\n\r\n", seen)) < 0:
            seen = max(0, len(held) - 3)
            if not holds(len(held) + 1):
                yield _fields(bytes(held)) | {"block": b"", "damaged": True}
                return
        fields, first = _fields(bytes(held[:stop])), stop + 4
        length = fields.get("content-length", "")
        known = length.isascii() and length.isdigit()
        last = first + int(length) if known else first
        whole = holds(last)
        yield fields | {"block": bytes(held[first:last]), "damaged": not (known and whole)}
        del held[:last]


def _described(fields: dict) -> dict:
    """A record as a row of RECORD."""
    kind, payload = fields.get("warc-type"), None
    size, digest = None, fields.get("warc-payload-digest", "").rpartition(":")[2] or None
    if kind in ("response", "revisit"):
        head, _, payload = fields["block"].partition(b"\r\n\r\n")
        if kind == "revisit":
            found = re.search(rb"(?i)\r\ncontent-length: *(\d+)", head)
            payload, size = None, int(found[1]) if found else None
        else:
            size, digest = len(payload), hashlib.sha256(payload).hexdigest()
        if fields["damaged"]:
            size = digest = None
    bare = {k: fields[k].strip("<>") if k in fields else None for k in ("warc-record-id", "warc-concurrent-to", "warc-refers-to")}
    return {
        "record_id": bare["warc-record-id"], "concurrent_to": bare["warc-concurrent-to"], "type": kind, "target_uri": fields.get("warc-target-uri"),
        "refers_to": bare["warc-refers-to"], "payload_bytes": size, "payload_digest": digest, "damaged": fields["damaged"], "payload": payload,
    }


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """One row of RECORD for each record in the archives of `folder`; on request without payloads.

    A damaged record has what could be read of it; its payload_bytes and
    payload_digest are null. Repeated records are repeated rows.
    """
    names = [x.split()[0] for x in RECORD.split(", ")]
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary(), "boolean": pa.bool_()}
    schema = pa.schema([(n, kinds[x.split()[1]]) for n, x in zip(names, RECORD.split(", "), strict=True)])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch["content"]:
                rows, size = [], 0
                for fields in parse_records(archive.as_py()):
                    rows.append(_described(fields) | ({} if payloads else {"payload": None}))
                    size += len(rows[-1]["payload"] or b"")
                    if len(rows) == 500 or size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("content").mapInArrow(read, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row for each capture, with its request, response and metadata as structs.

    Records belong together when they name the same record in WARC-Concurrent-To,
    or are that record. What a capture lacks is null. response also holds revisits. Of repeated records any one is taken.
    """
    whole = F.struct(*records.columns)
    of = {"request": F.col("type") == "request", "response": F.col("type").isin("response", "revisit"), "metadata": F.col("type") == "metadata"}
    return records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id")).agg(
        *[F.first(F.when(is_of, whole), ignorenulls=True).alias(name) for name, is_of in of.items()])


def _page(name: Column) -> Column:
    return F.regexp_extract(name, _PAGE.pattern, 1).try_cast("long")


def run_warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Archives all pages and reports what the archives hold of each.

    The archives are written to a new folder in the cluster's shared storage,
    which goes as soon as the report is stored.
    """
    path = f"{shared_folder(spark)}/archives-{uuid.uuid4().hex}"
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), path)
    captures = assemble_captures(read_archives(spark, path, payloads=False).drop("payload"))
    report = keep_lineage_short(captures.select(
        _page(F.col("capture_id")).alias("page_id"), "response.payload_bytes", "response.payload_digest",
        F.col("response.type").alias("record_type"), _page(F.col("response.refers_to")).alias("refers_to")))
    remove_own(spark, path)
    return report
