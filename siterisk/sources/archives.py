"""Unpack uploaded ZIP archives of workbooks on the executors and keep raw copies of what they hold."""

from __future__ import annotations

import hashlib
import io
import posixpath
import zipfile
import zlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siterisk.operators.broadcast import broadcast_if_small
from siterisk.sources.expand import expand_files

MEMBER_COLUMNS = "member string, study_folder string, file_name string, size_bytes long, sha256 string, status string, content binary"
#: Status of an archive without workbooks, which only the raw zone keeps a row for.
EMPTY = "empty"
#: What `zipfile` raises for damaged, cut-off, encrypted or unsupported data.
DAMAGED = (zipfile.BadZipFile, zlib.error, EOFError, RuntimeError, NotImplementedError, ValueError, OSError)


def _members(content: bytes) -> Iterator[list[tuple]]:
    try:
        z = zipfile.ZipFile(io.BytesIO(content))
    except DAMAGED as exc:
        yield [(None, None, None, None, None, f"corrupt: {exc}", None)]
        return
    found = False
    for info in z.infolist():
        name = posixpath.basename(info.filename)
        if info.is_dir() or not name.lower().endswith(".xlsx") or name.startswith("~$"):
            continue
        found = True
        parent = posixpath.basename(posixpath.dirname(info.filename))
        try:
            data = z.read(info)
        except DAMAGED as exc:
            yield [(info.filename, parent, name, info.file_size, None, f"corrupt: {exc}", None)]
            continue
        yield [(info.filename, parent, name, len(data), hashlib.sha256(data).hexdigest(), "ok", data)]
    if not found:
        yield [(None, None, None, None, None, EMPTY, None)]


def archive_files(spark: SparkSession, root: str) -> DataFrame:
    """Every ZIP file below `root`: archive (its path) and content."""
    zips = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").option("recursiveFileLookup", "true").load(root)
    return zips.select(F.col("path").alias("archive"), "content")


def extract_members(archives: DataFrame) -> DataFrame:
    """One row per workbook in each archive, with its bytes, beside the archive's own columns.

    An archive or member that cannot be read gives one row that says so in `status`.
    """
    return expand_files(archives, _members, MEMBER_COLUMNS).where(F.col("status") != EMPTY)


def keep_raw_copies(archives: DataFrame, raw_root: str) -> DataFrame:
    """Write the members of these archives to the raw zone and read them back, in the shape of `extract_members`.

    Each archive has its own folder there, named by a hash of `archive`. Sending an archive again
    replaces its copies, also if it holds no workbook any more, and leaves those of all others. Only
    the folders of these archives are read.
    """
    spark = archives.sparkSession
    copies = expand_files(archives, _members, MEMBER_COLUMNS).withColumn("upload", F.sha1("archive"))
    (
        copies.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("upload")
        .parquet(raw_root)
    )
    zone = spark.read.schema(copies.schema).parquet(raw_root).where(F.col("status") != EMPTY)
    # Spark prunes the zone's folders at run time by the names of a side that is filtered and broadcast.
    sent = archives.select(F.sha1("archive").alias("upload")).distinct()
    return zone.join(broadcast_if_small(sent).where(F.col("upload") > ""), "upload", "left_semi").drop("upload")
