"""Write pages to WARC archives as chunked records, and stream them back.

A payload of any length becomes rows of one record identifier and chunk number,
each with the digest of the payload so far.  The first chunk is the record
itself, later ones are WARC continuation segments, so neither the writer nor the
reader ever holds more than a chunk besides the row that came from the table.
Archives are gzip files, one per Spark partition, on any file system Spark writes.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import stored

CHUNK_BYTES = 1 << 20
BEGIN = b"WARC/1.0\r\n"
_BASE32 = ("0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")
READ_BACK = "key string, record_type string, payload_bytes long, payload_digest string, refers_to string"


def base32_sha1(data: Column) -> Column:
    """SHA-1 in upper-case base 32, as archives name payloads."""
    digest = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digest, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.upper(F.concat(*parts)), *_BASE32)


def plan_records(pages: DataFrame, key: str, url: str, payload: str, least: int = 0) -> DataFrame:
    """Choose which pages store their payload and which refer to an equal one.

    Of equal payloads of at least ``least`` bytes the largest key keeps the
    payload; rows that repeat this key keep it too.  Null payloads are empty.
    A null key is smaller than any other; if all keys are null, all rows keep theirs.
    """
    rows = pages.select(
        F.col(key).alias("key"),
        F.col(url).cast("string").alias("url"),
        F.coalesce(F.col(payload).cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("digest", base32_sha1(F.col("payload")))
    # Written down first, so that the join can split a payload that many pages share.
    kept = stored(
        rows.where(F.octet_length("payload") >= least)
        .groupBy("digest")
        .agg(F.count("*").alias("copies"), F.max("key").alias("keeper"))
        .where("copies > 1 and keeper is not null")
        .drop("copies"),
        "payloads",
    )
    return rows.join(kept, "digest", "left").withColumn(
        "refers_to", F.when(~F.col("key").eqNullSafe(F.coalesce("keeper", "key")), F.col("keeper"))
    )


def cut_points(payload: bytes, chunk_bytes: int) -> list[int]:
    """Ends of chunks: between characters, and inside anything that looks like a record's start."""
    ends, at = [], 0
    while at < len(payload):
        end = min(at + chunk_bytes, len(payload))
        while end < len(payload) and end > at + 1 and payload[end] & 0xC0 == 0x80:
            end -= 1
        marker = payload.find(BEGIN, at, end + len(BEGIN) - 1)
        if marker >= 0:
            end = marker + 4
        ends.append(end)
        at = end
    return ends or [0]


def write_archives(records: DataFrame, path: str, chunk_bytes: int = CHUNK_BYTES) -> None:
    """Write planned records below ``path``, which must not exist yet; all carry the time of this call."""
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def chunks(row: dict) -> Iterator[bytes]:
        name, payload = row["key"], row["payload"]
        revisit = row["refers_to"] is not None
        target = (row["url"] or "").replace("\r", "%0D").replace("\n", "%0A")
        http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
        running, start, ends = hashlib.sha1(), 0, [0] if revisit else cut_points(payload, chunk_bytes)
        for number, end in enumerate(ends, 1):
            body = payload[start:end]
            running.update(body)
            block = http.encode() + body if number == 1 else body
            kind = "continuation" if number > 1 else "revisit" if revisit else "response"
            head = [
                f"WARC-Type: {kind}",
                f"WARC-Record-ID: <urn:record:{name}:{number}>",
                f"WARC-Date: {date}",
                f"WARC-Segment-Number: {number}",
                f"WARC-Target-URI: {target}",
                f"WARC-Payload-Digest: sha1:{row['digest']}",
                f"Digest-So-Far: sha1:{base64.b32encode(running.digest()).decode()}",
                f"Content-Length: {len(block)}",
            ]
            if number == 1:
                head.append("Content-Type: application/http; msgtype=response")
            else:
                head.append(f"WARC-Segment-Origin-ID: <urn:record:{name}:1>")
            if 1 < number == len(ends):
                head.append(f"WARC-Segment-Total-Length: {len(http) + len(payload)}")
            if revisit:
                head.append(f"WARC-Refers-To: <urn:record:{row['refers_to']}:1>")
                head.append("WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")
            yield BEGIN + "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n"
            start = end

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ready, size = [], 0
            for at in range(len(batch)):
                for chunk in chunks(batch.slice(at, 1).to_pylist()[0]):
                    ready.append(chunk)
                    size += len(chunk)
                    if size > 16 * chunk_bytes:
                        yield pa.RecordBatch.from_arrays([pa.array(ready, pa.binary())], ["value"])
                        ready, size = [], 0
            if ready:
                yield pa.RecordBatch.from_arrays([pa.array(ready, pa.binary())], ["value"])

    rows = records.select("key", "url", "payload", "digest", "refers_to").mapInArrow(write, "value binary")
    # The line end after each row completes the blank lines that close a record.
    rows.select(F.col("value").cast("string")).write.option("lineSep", "\r\n").option("compression", "gzip").text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record below ``path``, with length and digest of the payload it read.

    Chunks of a record follow each other in a file, which one task reads from
    start to end.  A digest or length that doesn't match its header is an error.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row, running, size = None, None, 0

        def close() -> list[dict]:
            if row is None:
                return []
            if row["record_type"] == "response":
                digest = base64.b32encode(running.digest()).decode()
                if (size, digest) != (row["payload_bytes"], row["payload_digest"]):
                    raise ValueError(f"record {row['key']} is damaged")
            return [row]

        for batch in batches:
            done = []
            for value in batch["value"]:
                raw = value.as_py()
                if not raw:  # before the first record of a file
                    continue
                head, _, rest = raw.partition(b"\r\n\r\n")
                fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n"))
                block = rest[: int(fields["Content-Length"])]
                if fields["WARC-Type"] != "continuation":
                    done += close()
                    http, _, block = block.partition(b"\r\n\r\n")
                    name = lambda field: fields[field][len("<urn:record:") : -len(":1>")]
                    row = {
                        "key": None if name("WARC-Record-ID") == "None" else name("WARC-Record-ID"),
                        "record_type": fields["WARC-Type"],
                        "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]),
                        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                        "refers_to": name("WARC-Refers-To") if "WARC-Refers-To" in fields else None,
                    }
                    running, size = hashlib.sha1(), 0
                running.update(block)
                size += len(block)
                if base64.b32encode(running.digest()).decode() != fields["Digest-So-Far"].removeprefix("sha1:"):
                    raise ValueError(f"a chunk of record {row['key']} is damaged")
            yield pa.RecordBatch.from_pylist(done, schema)
        yield pa.RecordBatch.from_pylist(close(), schema)

    text, number = pa.string(), pa.int64()
    schema = pa.schema(
        [("key", text), ("record_type", text), ("payload_bytes", number), ("payload_digest", text), ("refers_to", text)]
    )
    lines = spark.read.option("lineSep", BEGIN.decode()).text(path)
    return lines.select(F.col("value").cast("binary")).mapInArrow(read, READ_BACK)
