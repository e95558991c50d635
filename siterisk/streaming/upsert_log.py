"""An exactly-once upsert sink for streaming aggregates on plain Parquet, which stays small by itself.

Each micro-batch's changed rows (update output mode) go to one of a fixed ring of folders, replacing
what an older batch left there. Every COMPACT_EVERY batches, the newest row of each key is written to
one of two bases in turn. A reader takes, per key, the row of the highest batch, and has at most
2 * COMPACT_EVERY + 2 folders to scan however long the stream has run.

A batch repeated after a stop writes the same rows to the same folders. While a base is written, the
other one and the ring still hold every current row: a folder of the ring is only used again when
two bases have been written since.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "_batch"
COMPACT_EVERY = 16


def newest_rows(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, the row of the latest batch that changed it."""
    values = [c for c in log.columns if c not in keys]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH_COLUMN).alias("_v"))
    return latest.select(*[F.col(c) if c in keys else F.col(f"_v.{c}").alias(c) for c in log.columns])


def batch_writer(path: str, keys: Sequence[str]) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
        rows.write.mode("overwrite").parquet(f"{path}/ring-{batch_id % (2 * COMPACT_EVERY)}")
        turn, place = divmod(batch_id + 1, COMPACT_EVERY)
        if not place:
            parts = [f"{path}/ring-*"] + ([f"{path}/base-{(turn - 1) % 2}"] if turn > 1 else [])
            log = batch.sparkSession.read.schema(rows.schema).parquet(*parts).where(F.col(BATCH_COLUMN) <= batch_id)
            newest_rows(log, keys).write.mode("overwrite").parquet(f"{path}/base-{turn % 2}")

    return write


def read_latest(spark: SparkSession, path: str, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Current table: per key, the values written by the latest batch that changed it."""
    return newest_rows(spark.read.parquet(f"{path}/*"), keys).select(*columns)
