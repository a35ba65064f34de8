"""Helpers shared by the text operators."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hospark.session import materialize

# Rows of one Arrow batch that Python holds as objects at a time.
SLICE_ROWS = 256


def read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """One table of the source folder."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{table}.parquet")


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is.

    Plain ASCII texts take Spark's faster ``lower``, which does the same there.
    """
    return (F.when(F.octet_length(text) == F.length(text), F.lower(text))
            .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase)))


def slices(batches: Iterator[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """The batches in pieces of at most ``rows`` rows, so that long texts do not pile up in memory."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def byte_slices(batches: Iterator[pa.RecordBatch], column: str, size: int) -> Iterator[pa.RecordBatch]:
    """The batches in pieces whose ``column`` holds about ``size`` bytes; a longer value is a piece of its own."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        total = np.cumsum(lengths.to_numpy(zero_copy_only=False).astype("i8"))
        start = 0
        while start < batch.num_rows:
            before = int(total[start - 1]) if start else 0
            end = max(start + 1, int(np.searchsorted(total, before + size, "right")))
            yield batch.slice(start, end - start)
            start = end


def stored_row() -> Column:
    """What tells apart the rows of a table that is read from its stored files: the file and the place in it."""
    return F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place"))


def with_row(docs: DataFrame, row: Column | None = None) -> DataFrame:
    """``docs`` with a column ``_row`` that differs between all rows, also equal ones: ``row``, or a saved number."""
    if row is None:
        return materialize(docs.withColumn("_row", F.monotonically_increasing_id()))
    return docs.withColumn("_row", row)


def partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
