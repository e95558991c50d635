"""Session-level settings the jobs read: where to cut lineage and where to write."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.siterisk.outputDir"
_owned: ContextVar[list[DataFrame] | None] = ContextVar("owned", default=None)


@contextmanager
def released() -> Iterator[None]:
    """Release, at the end of the block, every table that the library persisted within it.

    For jobs that write their results: what they return must be read from there, not from a persisted table.
    """
    outer = _owned.set([])
    try:
        yield
    finally:
        for df in _owned.get():
            df.unpersist()
        _owned.reset(outer)


def persisted(df: DataFrame) -> DataFrame:
    """`df` kept in memory and on disk until the end of the job that `released` encloses, if any."""
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    if _owned.get() is not None:
        _owned.get().append(df)
    return df


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names in `spark.checkpoint.dir`, registered on the context."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once for several consumers.

    With a checkpoint folder this is a reliable checkpoint, which cuts the
    lineage and survives executor loss. Without one, the rows are persisted to
    memory and disk; a lost block is then recomputed from its lineage.
    """
    if checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    return persisted(df)


def share(df: DataFrame) -> DataFrame:
    """Persist a small derived table that several branches or actions read.

    Lazy: nothing runs until the first action, which computes each partition
    once for every consumer; a lost block is recomputed from its lineage. Use
    `materialize` instead where a job must cut the lineage.
    """
    return persisted(df)


def source_tag(path: str) -> str:
    """Short stable name for an input folder, so outputs of different inputs never mix."""
    return hashlib.sha1(path.rstrip("/").encode()).hexdigest()[:12]


def output_root(spark: SparkSession) -> str:
    """Folder for exported artifacts: `spark.siterisk.outputDir`, else `siterisk` under the warehouse folder."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/siterisk"


def scale_settings(input_bytes: int, total_cores: int, partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Settings for a run over `input_bytes` of Parquet on `total_cores` executor cores.

    Shuffle partitions start at one per `partition_bytes` of input (at least
    two per core) so that no reducer spills on a large run; adaptive execution
    then coalesces small partitions and splits skewed ones at run time.
    """
    partitions = max(2 * total_cores, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 << 20),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(64 << 20),
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }
