"""Intermediate tables and files in the cluster's shared folder, which survive the loss of executors."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from siterisk.session import checkpoint_dir


def new_folder(spark: SparkSession) -> str:
    """A path that does not exist yet, below `spark.checkpoint.dir` or else the warehouse folder."""
    root = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{root.rstrip('/')}/tables/{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """`df` computed once and read again from Parquet.

    Later steps neither repeat its work nor depend on any executor. The table stays until the shared
    folder is cleaned.
    """
    path = new_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
