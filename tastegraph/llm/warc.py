"""Web archives (WARC) without repeated payloads, written and read by Spark's text files.

A payload that several records share is kept once: the headers of all records are shuffled by
payload digest, every other record becomes a revisit that refers to the kept response, and the
archives are written anew with fresh headers. Reading resolves revisits the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

END = "\r\n"
#: Start of every record, up to the minor version; archives are cut there when read.
VERSION = "WARC/1."
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "record_id string, record_type string, uri string, date string, refers_to string, payload_digest string, payload binary"


def page_records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``record_id, uri, payload`` of web pages: the HTML in UTF-8, empty where it is null."""
    return pages.select(F.col(id_col).cast("long").alias("record_id"), F.col(url_col).cast("string").alias("uri"),
                        F.coalesce(F.col(html_col).cast("binary"), F.lit(b"")).alias("payload"))


def mark_revisits(records: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """Add ``payload_digest`` and, for every record whose payload is kept in another, ``original``.

    Of records with equal payloads of at least ``least_bytes`` the one with the largest
    ``record_id`` keeps it; ``original`` holds its id and uri. Shorter payloads stay in every record,
    as do those of records without an id and of rows that repeat the largest id. Only digests
    that occur twice or more are joined back to the records.
    """
    own = records.withColumn("payload_digest", F.sha1("payload"))
    kept = (own.where(F.octet_length("payload") >= least_bytes).groupBy("payload_digest")
            .agg(F.max(F.struct("record_id", "uri")).alias("original"), F.count("*").alias("n")).where("n > 1").drop("n"))
    return own.join(kept, "payload_digest", "left").withColumn("original", F.when(F.col("record_id") < F.col("original.record_id"), F.col("original")))


def _field(name: str, value: Column) -> Column:
    """One header line, or nothing for a null value."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(END)), F.lit(""))


def _uri(value: Column) -> Column:
    """A uri fit for a header line: white space and control characters become %20."""
    return F.regexp_replace(value, r"[\x00-\x20\x7F]", "%20")


def _record_uri(value: Column) -> Column:
    return F.concat(F.lit("<urn:record:"), F.coalesce(value.cast("string"), F.lit("")), F.lit(">"))


def write_archives(records: DataFrame, folder: str) -> None:
    """Write records marked by ``mark_revisits`` as gzip WARC files, one for each partition.

    A response holds an HTTP header and its payload. A revisit holds the HTTP header only and
    refers to its original. Records end in two line ends, which the text writer adds, so a task
    streams its records and a lost task's file is replaced whole.
    """
    revisit = F.col("original").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "),
                    F.octet_length("payload").cast("string"), F.lit(END + END))
    body = F.when(revisit, F.lit(b"")).otherwise(F.col("payload"))
    date = F.lit(datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"))
    header = F.concat(
        F.lit(f"{VERSION}1{END}"), _field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _field("WARC-Record-ID", _record_uri(F.col("record_id"))), _field("WARC-Date", date), _field("WARC-Target-URI", _uri(F.col("uri"))),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        _field("WARC-Profile", F.when(revisit, PROFILE)),
        _field("WARC-Refers-To", F.when(revisit, _record_uri(F.col("original.record_id")))),
        _field("WARC-Refers-To-Target-URI", F.when(revisit, _uri(F.col("original.uri")))),
        _field("Content-Type", F.lit("application/http; msgtype=response")),
        _field("Content-Length", (F.octet_length(http) + F.octet_length(body)).cast("string")), F.lit(END))
    whole = F.concat(header.cast("binary"), http.cast("binary"), body).cast("string")
    records.select(whole.alias("value")).write.option("lineSep", END + END).option("compression", "gzip").text(folder)


def _parsed(record: bytes) -> tuple[dict, int]:
    """Header fields of a record that lacks its version prefix, and where its block begins."""
    head, _, _ = record.partition(b"\r\n\r\n")
    fields = {}
    for line in head.split(b"\r\n")[1:]:
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields, len(head) + 4


def _row(fields: dict, block: bytes) -> dict:
    if fields.get("content-type", "").startswith("application/http"):
        block = block.partition(b"\r\n\r\n")[2]
    digest = fields.get("warc-payload-digest", "")
    return {"record_id": fields.get("warc-record-id"), "record_type": fields.get("warc-type"), "uri": fields.get("warc-target-uri"), "date": fields.get("warc-date"),
            "refers_to": fields.get("warc-refers-to"), "payload_digest": digest.partition(":")[2] or None, "payload": block}


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records of gzip WARC files: ids, type, uri, date, reference, digest and payload.

    The text reader streams each file, cut wherever a record may start. A payload can hold such a
    start too, so pieces are put together until a record has the length that its header states.
    A damaged record raises an error.
    """
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, have, need, fields, start, of = [], 0, 0, {}, 0, None
        schema = None
        for batch in batches:
            out = []
            for piece, file in zip(batch.column("piece"), batch.column("file")):
                piece, file = piece.as_py(), file.as_py()
                if parts and file != of:
                    raise ValueError(f"{of} ends within a record")
                if not parts:
                    if not piece:
                        continue  # before the first record of a file
                    fields, start = _parsed(piece)
                    need, of = start + int(fields["content-length"]), file
                else:
                    parts.append(VERSION.encode())
                    have += len(VERSION)
                parts.append(piece)
                have += len(piece)
                if have >= need:
                    out.append(_row(fields, b"".join(parts)[start:need]))
                    parts, have = [], 0
            if out:
                schema = schema or pa.schema([(c.split()[0], pa.binary() if c.endswith("binary") else pa.string()) for c in RECORDS.split(", ")])
                yield pa.RecordBatch.from_pylist(out, schema)
        if parts:
            raise ValueError(f"{of} ends within a record")

    pieces = spark.read.option("lineSep", VERSION).text(folder)
    return pieces.select(F.col("value").cast("binary").alias("piece"), F.col("_metadata.file_path").alias("file")).mapInArrow(records, RECORDS)


def resolve_revisits(records: DataFrame, columns: list[str]) -> DataFrame:
    """Fill ``columns`` of revisit records from the responses that they refer to.

    Each record is joined by id to the response that holds its payload, which for a response is
    itself, so that no key is shared by all. A revisit whose response is missing gets nulls.
    """
    held = records.where("record_type = 'response'").select(F.col("record_id").alias("__holder"), *[F.col(c).alias(f"__{c}") for c in columns])
    revisit = F.col("record_type") == "revisit"
    joined = (records.withColumn("__holder", F.when(revisit, F.col("refers_to")).otherwise(F.col("record_id")))
              .join(held.dropDuplicates(["__holder"]), "__holder", "left"))
    return joined.select(*[F.when(revisit, F.col(f"__{c}")).otherwise(F.col(c)).alias(c) if c in columns else F.col(c) for c in records.columns])
