"""Convert legacy ARC web archives to WARC, and read both."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.llm.rows import stored

BATCH_BYTES = 8 << 20
RECORD_END = "\r\n\r\n"
RECORD = pa.schema([(name, pa.string()) for name in ("record_id", "warc_type", "target_uri", "date", "content_type")]
                   + [("refers_to", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                      ("http_header", pa.string()), ("block", pa.binary())])
RECORD_COLUMNS = ("record_id string, warc_type string, target_uri string, date string, content_type string, "
                  "refers_to string, payload_digest string, payload_bytes long, http_header string, block binary")


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Header and payload of an HTTP response; anything else is all payload."""
    if block.startswith(b"HTTP/"):
        end = block.find(b"\r\n\r\n")
        if end >= 0:
            return block[:end + 4], block[end + 4:]
    return b"", block


def arc_records(source: BinaryIO, name: str) -> Iterator[dict]:
    """The records of an ARC file as WARC records.

    The file's version block names the fields of each header line: version 1 has
    five, version 2 adds result code, checksum, location, offset and file name.
    URLs may hold blanks, so fields are taken from the right.  The declared
    length bounds each block.  Record ids are derived from file, position and
    header, so converting again gives the same ones.  A file that breaks off
    raises ValueError.
    """
    fields: list[str] = []
    number = 0
    while line := source.readline():
        if not line.strip():
            continue
        values = line.decode("utf-8", "replace").strip().rsplit(" ", (len(fields) or 5) - 1)
        head = dict(zip(fields or ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"], values))
        length = int(head["Archive-length"])
        block = source.read(length)
        if len(block) < length:
            raise ValueError(f"{name}: record {number} ends after {len(block)} of {length} bytes")
        stamp = head["Archive-date"].ljust(14, "0")
        made = {"date": f"{stamp[:4]}-{stamp[4:6]}-{stamp[6:8]}T{stamp[8:10]}:{stamp[10:12]}:{stamp[12:14]}Z",
                "record_id": f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name} {number} {line!r}')}"}
        if not fields:
            fields = block.split(b"\n")[1].decode().split(" ")
            made |= {"warc_type": "warcinfo", "content_type": "text/plain", "target_uri": None}
            header, payload = b"", block
        else:
            header, payload = split_http(block)
            made |= {"warc_type": "response" if header else "resource", "target_uri": head["URL"],
                     "content_type": "application/http;msgtype=response" if header else head["Content-type"]}
        yield made | {"refers_to": None, "payload_digest": sha1_base32(payload), "payload_bytes": len(payload),
                      "http_header": header.decode("utf-8", "replace"), "block": block}
        number += 1


def warc_records(source: BinaryIO, name: str) -> Iterator[dict]:
    """The records of a WARC file.  Revisits have no payload of their own: its length is NULL."""
    while line := source.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"{name}: no WARC record where one should begin")
        head = {}
        while (line := source.readline()).strip():
            key, _, value = line.decode().partition(":")
            head[key.strip().lower()] = value.strip()
        block = source.read(int(head["content-length"]))
        header, payload = split_http(block)
        revisit = head["warc-type"] == "revisit"
        yield {"record_id": head["warc-record-id"].strip("<>"), "warc_type": head["warc-type"],
               "target_uri": head.get("warc-target-uri"), "date": head["warc-date"],
               "content_type": head.get("content-type"), "refers_to": head.get("warc-refers-to", "").strip("<>") or None,
               "payload_digest": head.get("warc-payload-digest", "").removeprefix("sha1:") or None,
               "payload_bytes": None if revisit else len(payload), "http_header": header.decode("utf-8", "replace"),
               "block": block}


def _read(spark: SparkSession, path: str, parse: Callable[[BinaryIO, str], Iterator[dict]]) -> DataFrame:
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(*batch.columns):
                data = content.as_buffer()
                source: BinaryIO = io.BytesIO(data)
                if source.read(2) == b"\x1f\x8b":
                    source = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(data)), 1 << 20)
                else:
                    source.seek(0)
                rows, size = [], 0
                for row in parse(source, file.as_py().rsplit("/", 1)[-1]):
                    rows.append(row)
                    size += len(row["block"])
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, RECORD)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, RECORD)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(records, RECORD_COLUMNS)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Records of all ARC files below ``path``, plain or gzip, described as WARC records.

    One task holds a file's stored bytes and one record at a time of its content.
    """
    return _read(spark, path, arc_records)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of all WARC files below ``path``, plain or gzip."""
    return _read(spark, path, warc_records)


def mark_revisits(records: DataFrame, prefer: Column, least_bytes: int = 0) -> DataFrame:
    """Make responses whose payload another one holds into revisits of it.

    Among equal payloads of at least ``least_bytes`` bytes the record with the
    largest ``prefer`` stays a response (ties: the largest record id).  Only
    digests are compared, so copies are found without moving their payloads.
    """
    asked = records.where((F.col("warc_type") == "response") & (F.col("payload_bytes") >= least_bytes))
    heads = stored(asked.select("payload_digest", "payload_bytes", F.struct(prefer.alias("prefer"), "record_id").alias("head")),
                   "payloads")
    kept = heads.groupBy("payload_digest", "payload_bytes").agg(F.max("head").alias("kept"), F.count("*").alias("n"))
    copies = heads.join(kept.where("n > 1"), ["payload_digest", "payload_bytes"]).where("head.record_id != kept.record_id")
    copies = copies.select(F.col("head.record_id").alias("record_id"), F.col("kept.record_id").alias("original"))
    marked = records.join(copies, "record_id", "left")
    copy = F.col("original").isNotNull()
    return marked.withColumns({
        "warc_type": F.when(copy, "revisit").otherwise(F.col("warc_type")), "refers_to": F.coalesce("original", "refers_to"),
        "block": F.when(copy, F.col("http_header").cast("binary")).otherwise(F.col("block"))}).drop("original")


def write_warc(records: DataFrame, path: str) -> None:
    """Write records as gzip WARC 1.1 files, one for each partition, to the new folder ``path``."""
    def field(name: str, value: Column) -> Column:
        return F.concat(F.lit(name + ": "), value)

    head = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), field("WARC-Type", F.col("warc_type")),
        field("WARC-Record-ID", F.format_string("<%s>", "record_id")), field("WARC-Date", F.col("date")),
        field("WARC-Target-URI", F.col("target_uri")), field("Content-Type", F.col("content_type")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        F.when(F.col("refers_to").isNotNull(), F.concat(
            field("WARC-Refers-To", F.format_string("<%s>", "refers_to")),
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        field("Content-Length", F.octet_length("block").cast("string")))
    lines = records.select(F.concat(head, F.lit("\r\n\r\n"), F.col("block").cast("string")).alias("value"))
    lines.write.option("lineSep", RECORD_END).option("compression", "gzip").text(path)
