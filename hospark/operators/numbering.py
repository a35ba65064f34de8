"""Numbering rows of any number in order, without sending them through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hospark.session import materialize


def number_rows(rows: DataFrame, order: Sequence[str | Column], name: str = "row_no") -> DataFrame:
    """Adds ``name``: 1, 2, 3 ... over all rows in ``order``, as one window over all of them would.

    Rows are split into ranges of ``order`` and counted within each; only the ranges'
    sizes, one row each, are then added up in sequence.
    """
    placed = materialize(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                         .withColumn("_range", F.spark_partition_id())
                         .withColumn("_place", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (placed.join(F.broadcast(offsets), "_range")
            .withColumn(name, F.col("_offset") + F.col("_place") + 1).drop("_range", "_place", "_offset"))
