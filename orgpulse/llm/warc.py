"""WARC archives of web captures: writing, reading and assembling transactions.

A capture is written as three records: the request, the response and metadata
about it.  Request and metadata name the response in WARC-Concurrent-To, which
is how a reader puts the transaction together again, in whatever files and
order the records come.  A page whose payload is archived elsewhere already is
written as a revisit record that refers to that response.

Archives are gzip streams of a whole file each.  They are read record by
record, so a task holds one record at a time, whatever the size of the file.
"""

import base64
import gzip
import hashlib
from collections.abc import Iterator
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from orgpulse.llm.files import deal_out, open_stream
from orgpulse.llm.skew import join_shared

_END = "\r\n"
_RECORD_END = _END * 2
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_CHARACTERS = ":/?#[]@!$&'()*+,;=%~"
_BATCH_BYTES = 8 << 20
_PAGES_AT_ONCE = 200

RECORD_SCHEMA = T.StructType([
    T.StructField("record_id", T.StringType()), T.StructField("record_type", T.StringType()),
    T.StructField("concurrent_to", T.StringType()), T.StructField("refers_to", T.StringType()),
    T.StructField("target_uri", T.StringType()), T.StructField("date", T.StringType()),
    T.StructField("http_head", T.StringType()),
    T.StructField("payload_bytes", T.LongType()), T.StructField("payload_digest", T.StringType()),
    T.StructField("payload", T.BinaryType())])


def record_id(kind: str, key: int) -> str:
    return f"<urn:x-capture:{kind}:{key}>"


def find_revisits(pages: DataFrame, key: str, payload: str, smallest_revisit: int) -> DataFrame:
    """``pages`` with ``_original``: the key of the page that archives the same payload, or NULL.

    Of equal payloads of at least ``smallest_revisit`` bytes, the page with the
    largest key archives it.
    """
    content = F.encode(F.coalesce(F.col(payload), F.lit("")), "UTF-8")
    shared = (pages.select(F.col(key).alias("_original"), F.sha1(content).alias("_digest"),
                           F.length(content).alias("_size"))
              .filter(F.col("_size") >= smallest_revisit)
              .groupBy("_digest").agg(F.max("_original").alias("_original"), F.count(F.lit(1)).alias("_pages"))
              .filter("_pages > 1").select("_digest", "_original"))
    return (join_shared(pages.withColumn("_digest", F.sha1(content)), shared, "_digest", key).drop("_digest")
            .withColumn("_original", F.when(F.col("_original") != F.col(key), F.col("_original"))))


def write_archives(pages: DataFrame, key: str, url: str, payload: str, path: str,
                   date: str = "2024-01-01T00:00:00Z", smallest_revisit: int = 1000) -> None:
    """Archives every page in ``path``, one file per partition.

    Keys are integers, unique and not NULL.  The payload is the text in UTF-8,
    empty for NULL; a page without a URL is archived under its record's name.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for start in range(0, len(b), _PAGES_AT_ONCE):
                rows = zip(*(c.to_pylist() for c in b.slice(start, _PAGES_AT_ONCE).columns))
                records = [r for k, address, text, original in rows
                           for r in capture_records(k, address, text or "", original, date)]
                yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])

    source = find_revisits(pages.select(F.col(key).cast("long").alias("key"), F.col(url).alias("url"),
                                        F.col(payload).cast("string").alias("payload")),
                           "key", "payload", smallest_revisit)
    # Spark's text writer puts the raw bytes of each record in the file, then the record's end.
    (source.select("key", "url", "payload", "_original").mapInArrow(write, "record binary")
     .select(F.col("record").cast("string"))
     .write.option("lineSep", _RECORD_END).option("compression", "gzip").text(path))


def capture_records(key: int, url: str, text: str, original: int, date: str) -> list[bytes]:
    """The request, response (or revisit) and metadata records of one page, without record ends."""
    payload = text.encode()
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    address = quote(url, safe=_URL_CHARACTERS) if url else f"urn:x-capture:page:{key}"
    response = record_id("response", key)
    try:
        parts = urlsplit(address)
    except ValueError:
        parts = urlsplit("")
    target = (parts.path or "/") + (f"?{parts.query}" if parts.query else "")
    ask = _END.join([f"GET {target} HTTP/1.1", f"Host: {parts.netloc}", "", ""]).encode()
    answer = _END.join(["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8",
                        f"Content-Length: {len(payload)}", "", ""]).encode()
    common = {"WARC-Target-URI": address, "WARC-Date": date}
    if original is None:
        main = _record("response", response, "application/http;msgtype=response", answer + payload,
                       {**common, "WARC-Payload-Digest": digest})
    else:
        main = _record("revisit", response, "application/http;msgtype=response", answer,
                       {**common, "WARC-Payload-Digest": digest, "WARC-Profile": _REVISIT_PROFILE,
                        "WARC-Refers-To": record_id("response", original)})
    return [_record("request", record_id("request", key), "application/http;msgtype=request", ask,
                    {**common, "WARC-Concurrent-To": response}),
            main,
            _record("metadata", record_id("metadata", key), "application/warc-fields",
                    f"charset: utf-8{_END}".encode(), {**common, "WARC-Concurrent-To": response})]


def _record(kind: str, name: str, content_type: str, block: bytes, fields: dict) -> bytes:
    head = {"WARC-Type": kind, "WARC-Record-ID": name, **fields, "Content-Type": content_type,
            "Content-Length": len(block)}
    return (_END.join(["WARC/1.1", *(f"{k}: {v}" for k, v in head.items())]) + _RECORD_END).encode() + block


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record of the archives in ``path``, with the columns of RECORD_SCHEMA.

    ``http_head`` has the request or status line and the headers of HTTP records.  Size
    and digest (lower-case hex SHA-1) are those of the full payload, also for
    revisits, whose own payload is NULL; a revisit record that doesn't tell the size or
    the digest has NULL there.  ``payloads=False`` leaves all payloads NULL but those of
    metadata records.  A damaged archive fails the job.
    """
    schema = to_arrow_schema(RECORD_SCHEMA)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for b in batches:
            for uri in b["path"].to_pylist():
                with open_stream(uri) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    for fields, block in parse_archive(stream):
                        rows.append(_row(fields, block, payloads))
                        size += len(rows[-1]["payload"] or b"") + 500
                        if size >= _BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").load(path).select("path", "length").filter(F.col("length") > 0)
    return deal_out(files.select("path"), "path").mapInArrow(parse, RECORD_SCHEMA)


def parse_archive(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """(fields with lower-case names, block) of every record of an uncompressed archive stream."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {line[:40]!r}")
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            fields[name.strip().lower()] = value.strip()
        length = int(fields["content-length"])
        block = stream.read(length)
        if len(block) != length:
            raise ValueError("the archive ends within a record")
        yield fields, block


def _row(fields: dict[str, str], block: bytes, payloads: bool) -> dict:
    payload, head, kind = block, b"", fields["warc-type"]
    if fields.get("content-type", "").startswith("application/http"):
        head, _, payload = block.partition(b"\r\n\r\n")
    size, digest = len(payload), None
    if kind == "revisit":
        lengths = [int(line.partition(b":")[2]) for line in head.split(b"\r\n")
                   if line.lower().startswith(b"content-length:")]
        size, payload = (lengths or [None])[0], None
        if "warc-payload-digest" in fields:
            digest = base64.b32decode(fields["warc-payload-digest"].partition(":")[2]).hex()
    else:
        digest = hashlib.sha1(payload).hexdigest()
    return {"record_id": fields["warc-record-id"], "record_type": kind,
            "concurrent_to": fields.get("warc-concurrent-to"), "refers_to": fields.get("warc-refers-to"),
            "target_uri": fields.get("warc-target-uri"), "date": fields.get("warc-date"),
            "http_head": head.decode("latin-1") or None, "payload_bytes": size, "payload_digest": digest,
            "payload": payload if payloads or kind == "metadata" else None}


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture: ``capture_id`` and the nested records that belong together.

    ``response`` is the response or revisit record, ``request`` the first request
    by record id, ``metadata`` all metadata records.  Records that name a
    response which isn't there form a capture whose ``response`` is NULL.
    """
    record = F.struct(*[F.col(c) for c in RECORD_SCHEMA.names])
    kind = F.col("record_type")
    return (records.filter(kind.isin("request", "response", "revisit", "metadata"))
            .withColumn("capture_id", F.when(kind.isin("response", "revisit"), F.col("record_id"))
                        .otherwise(F.coalesce("concurrent_to", "record_id")))
            .groupBy("capture_id")
            .agg(F.min(F.when(kind == "request", record)).alias("request"),
                 F.min(F.when(kind.isin("response", "revisit"), record)).alias("response"),
                 F.sort_array(F.collect_list(F.when(kind == "metadata", record))).alias("metadata")))
