"""Sinks: named results, split outputs and the notification outbox.

Every writer keeps existing output unless told to overwrite, so a rerun never
silently replaces a delivered report.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _mode(overwrite: bool) -> str:
    return "overwrite" if overwrite else "errorifexists"


def write_report(tables: Mapping[str, DataFrame], path: str, overwrite: bool = False,
                 fmt: str = "parquet", parallel: int = 4) -> dict[str, str]:
    """Saves each named result as its own dataset under ``path``; returns the paths.

    The results are independent, so up to ``parallel`` of them are written at
    once as concurrent Spark jobs that share the cluster.
    """
    def save(item):
        name, df = item
        target = f"{path.rstrip('/')}/{name}"
        df.write.mode(_mode(overwrite)).format(fmt).save(target)
        return name, target

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        return dict(pool.map(save, tables.items()))


def write_split(df: DataFrame, by: Sequence[str], path: str, overwrite: bool = False,
                order: Sequence[str] = ()) -> str:
    """One output folder per value of ``by`` (month, supplier key, sender key ...).

    Rows are clustered by the split keys so each task writes few files, and
    sorted within the partition when ``order`` is given. Adaptive execution splits
    the partitions by their measured size: a month or supplier holding a large
    share of the rows is written by many tasks, as several files in its folder.
    """
    out = df.hint("rebalance", *by)
    out = out.sortWithinPartitions(*by, *order) if order else out
    out.write.mode(_mode(overwrite)).partitionBy(*by).parquet(path)
    return path


def replace_months(df: DataFrame, months: Sequence[dt.date], path: str) -> None:
    """Replaces the stored rows of ``months`` under ``path`` by those of ``df``; other months stay.

    ``df`` has a ``month`` column with no other months. A month without rows is
    replaced by an empty output, so that no older rows of it are left.
    """
    (df.hint("rebalance", "month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("month").parquet(path))
    filled = {r.month for r in df.select("month").distinct().collect()}
    for month in sorted(set(months) - filled):
        df.drop("month").limit(0).write.mode("overwrite").parquet(f"{path.rstrip('/')}/month={month}")


def append_outbox(messages: DataFrame, path: str, write_id: str) -> None:
    """Appends messages (subject, body and the columns that tell them apart) to an outbox.

    All messages of one write lie together under its ``write_id`` (such as the day or
    the micro-batch), so a backlog of many messages makes few files. The same
    write made again replaces its messages.
    """
    (messages.withColumn("write_id", F.lit(write_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("write_id").parquet(path))
