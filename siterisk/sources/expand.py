"""Turn files that Spark holds as binary cells into rows, on the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


def expand_files(files: DataFrame, read: Callable[[bytes], Iterator[list[tuple]]], columns: str) -> DataFrame:
    """The rows that `read` yields, list by list, for each file's `content`, beside the file's other columns.

    `columns` declares what the tuples hold. A null content is an empty file.
    """
    keys = [f for f in files.schema.fields if f.name != "content"]
    added = T.StructType.fromDDL(columns)
    types = to_arrow_schema(added)
    names = [f.name for f in keys] + added.names

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                known = [batch.column(f.name)[i] for f in keys]
                for rows in read(batch.column("content")[i].as_py() or b""):
                    found = [pa.array(values, t.type) for values, t in zip(zip(*rows), types)]
                    yield pa.RecordBatch.from_arrays([pa.repeat(k, len(rows)) for k in known] + found, names)

    return files.mapInArrow(expand, T.StructType(keys + added.fields))
