"""Write web pages as WARC archives and read archives as a table of chunks.

Large payloads are never held as one record. They are written as WARC segments, one row for each
record identifier and chunk number, and read back in the same form. The digest of a payload in
several chunks is carried from chunk to chunk.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siterisk.operators.broadcast import broadcast_if_small

VERSION = "WARC/1.0\r\n"
#: Characters of a payload in one segment.
SEGMENT = 1 << 18
HEX32, BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base32: each five hexadecimal digits are four of base 32."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), HEX32, BASE32)


def chunks(payload: Column, size: int) -> Column:
    """A text in parts of at most `size` characters, at least one. None holds the version that begins a record."""
    parts = F.split(payload, r"(?<=WARC/1)(?=\.0)", -1)
    cut = lambda x: F.transform(
        F.sequence(F.lit(0), F.floor(F.greatest(F.length(x) - 1, F.lit(0)) / size).cast("int")),
        lambda i: F.substr(x, i * size + 1, F.lit(size)),
    )
    return F.flatten(F.transform(parts, cut))


def with_originals(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Adds `refers_to`: among equal payloads of at least `least_bytes`, the largest id, for all rows but that one."""
    copies = pages.filter(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest", "payload_bytes")
    copies = copies.agg(F.max("id").alias("_first"), F.count("*").alias("_n")).filter("_n > 1").drop("_n")
    joined = pages.join(broadcast_if_small(copies), ["payload_digest", "payload_bytes"], "left")
    return joined.withColumn("refers_to", F.when(F.col("_first") != F.col("id"), F.col("_first"))).drop("_first")


def write_archives(pages: DataFrame, path: str, key: str, url: str, payload: str, least_bytes: int = 0, segment: int = SEGMENT) -> None:
    """Write one record for each row of `pages` to new WARC files below `path`.

    A payload is text, written as UTF-8; null is empty. A page whose payload equals that of a larger
    key becomes a revisit of it. Payloads of more than `segment` characters continue in further
    segments of their record. Keys are whole numbers and name the records.
    """
    rows = pages.select(F.col(key).cast("long").alias("id"), F.coalesce(url, F.lit("")).alias("url"), F.coalesce(payload, F.lit("")).alias("payload"))
    rows = rows.withColumns({"payload_digest": base32_sha1(F.col("payload")), "payload_bytes": F.octet_length("payload").cast("long")})
    rows = with_originals(rows, least_bytes)
    parts = F.when(F.col("refers_to").isNull(), chunks(F.col("payload"), segment)).otherwise(F.array(F.lit("")))
    rows = rows.withColumn("parts", parts).withColumn("n", F.size("parts"))
    rows = rows.select("id", "url", "payload_digest", "payload_bytes", "refers_to", "n", F.posexplode("parts").alias("chunk", "data"))
    name = lambda id: F.concat(F.lit("<urn:page:"), id, F.lit(">"))
    first = F.col("chunk") == 0
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "payload_bytes", F.lit("\r\n\r\n"))
    block = F.concat(F.when(first, http).otherwise(""), "data")
    kind = F.when(~first, "continuation").when(F.col("refers_to").isNull(), "response").otherwise("revisit")
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": F.when(first, name(F.col("id"))).otherwise(F.concat(F.lit("<urn:page:"), "id", F.lit(":"), F.col("chunk") + 1, F.lit(">"))),
        "WARC-Date": F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        "WARC-Target-URI": F.replace(F.regexp_replace("url", r"\s", "%20"), F.lit("WARC/1.0"), F.lit("WARC/1%2E0")),
        "WARC-Payload-Digest": F.when(first, F.concat(F.lit("sha1:"), "payload_digest")),
        "WARC-Refers-To": F.when(first, name(F.col("refers_to"))),
        "WARC-Segment-Number": F.when(F.col("n") > 1, F.col("chunk") + 1),
        "WARC-Segment-Origin-ID": F.when(~first, name(F.col("id"))),
        "WARC-Segment-Total-Length": F.when(~first & (F.col("chunk") + 1 == F.col("n")), F.octet_length(http) + F.col("payload_bytes")),
        "Content-Type": F.lit("application/http;msgtype=response"),
        "Content-Length": F.octet_length(block),
    }
    header = F.concat(*[F.coalesce(F.concat(F.lit(f"{k}: "), v.cast("string"), F.lit("\r\n")), F.lit("")) for k, v in fields.items()])
    record = F.concat(F.lit(VERSION), header, F.lit("\r\n"), block, F.lit("\r\n"))
    rows.select(record.alias("value")).write.option("lineSep", "\r\n").text(path)


def read_chunks(spark: SparkSession, path: str) -> DataFrame:
    """Archives of `write_archives` as chunks: id, chunk (from 0), more (whether others follow), url, type, digest, bytes, refers_to, data.

    Files are split between tasks at record borders, and a row holds one segment at most.
    """
    records = spark.read.option("lineSep", VERSION).text(path).filter("value != ''")
    rows = records.withColumn("header", F.substring_index("value", "\r\n\r\n", 1))
    field = lambda name: F.nullif(F.regexp_extract("header", rf"(?m)^{name}: ([^\r\n]*)", 1), F.lit(""))
    number = lambda text: F.regexp_extract(text, r"^<urn:page:(-?\d+)", 1)
    block = F.substr("value", F.length("header") + 5, F.length("value") - F.length("header") - 8)
    rows = rows.select(
        number(F.coalesce(field("WARC-Segment-Origin-ID"), field("WARC-Record-ID"))).cast("long").alias("id"),
        (F.coalesce(field("WARC-Segment-Number").cast("int"), F.lit(1)) - 1).alias("chunk"),
        field("WARC-Segment-Number").isNotNull().alias("more"),
        field("WARC-Target-URI").alias("url"),
        field("WARC-Type").alias("type"),
        F.regexp_replace(field("WARC-Payload-Digest"), "^sha1:", "").alias("digest"),
        number(field("WARC-Refers-To")).alias("refers_to"),
        block.alias("block"),
    )
    first = F.col("chunk") == 0
    head = F.substring_index("block", "\r\n\r\n", 1)
    return rows.select(
        "id",
        "chunk",
        "more",
        "url",
        "type",
        "digest",
        F.when(first, F.regexp_extract(head, r"Content-Length: (\d+)", 1).cast("long")).alias("bytes"),
        F.expr("try_cast(refers_to as long)").alias("refers_to"),
        F.when(first, F.substr("block", F.length(head) + 5)).otherwise(F.col("block")).alias("data"),
    )


def _carried_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bytes and digest of each record from its chunks in order. A chunk that repeats belongs to a repeated page."""
    schema = pa.schema([("id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])
    id, last, copies, size, digest = None, -1, 0, 0, hashlib.sha1()
    result = lambda: pa.record_batch([[id] * copies, [size] * copies, [base64.b32encode(digest.digest()).decode()] * copies], schema=schema)
    for batch in batches:
        for i, chunk, data in zip(batch["id"].to_pylist(), batch["chunk"].to_pylist(), batch["data"]):
            if i != id or not copies:
                if copies:
                    yield result()
                id, last, copies, size, digest = i, -1, 0, 0, hashlib.sha1()
            copies += chunk == 0
            if chunk != last:
                part = data.as_buffer()
                digest.update(part)
                last, size = chunk, size + part.size
    if copies:
        yield result()


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row for each page in the archives: id, payload_bytes, payload_digest, record_type, refers_to.

    Size and digest are computed anew from the payload; a revisit has those of the payload it stands for.
    Only payloads in several chunks are shuffled, and a task holds one chunk of them at a time.
    """
    parts = read_chunks(spark, path)
    none = F.lit(None).cast("long")
    whole = parts.filter("not more").select(
        "id",
        F.when(F.col("type") == "revisit", F.col("bytes")).otherwise(F.octet_length("data")).cast("long").alias("payload_bytes"),
        F.when(F.col("type") == "revisit", F.col("digest")).otherwise(base32_sha1(F.col("data"))).alias("payload_digest"),
        F.col("type").alias("record_type"),
        "refers_to",
    )
    split = parts.filter("more").select("id", "chunk", F.encode("data", "UTF-8").alias("data"))
    split = split.repartition("id").sortWithinPartitions("id", "chunk")
    split = split.mapInArrow(_carried_digests, "id long, payload_bytes long, payload_digest string")
    return whole.union(split.select("*", F.lit("response"), none))
