"""Supervised monitor of raw change-log tables, whose columns are known only when they are read.

Each source is a folder of files with a stream and a checkpoint of its own. At
every trigger its columns are found anew and all that has landed since the last
one is delivered. So a table that is missing or fails is tried again at the next
trigger, a column that appeared is carried into the payload, and no source waits
for another.
"""

from __future__ import annotations

import logging
import threading
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hospark import config
from hospark.functions import as_timestamp
from hospark.streaming.audit_monitor import deliver
from hospark.streaming.common import trigger_options

log = logging.getLogger(__name__)

RAW_SCHEMA = "source_table string, row_id bigint, log_ts timestamp_ntz, fields array<string>, payload string"


def raw_envelope(rows: DataFrame, name: str, time_column: str = "log_ts", id_column: str = "row_id") -> DataFrame:
    """Rows of one raw table in a common form, batch or streaming.

    ``fields`` names the row's non-null columns other than its time and id, sorted;
    ``payload`` is a JSON object of all of them. Without an id column, the payload's
    hash is the row's id: equal for a row stored twice, and stable when a task runs again.
    """
    names = sorted(set(rows.columns) - {time_column, id_column})
    column = lambda n: F.col(f"`{n}`")
    payload: Column = (F.to_json(F.struct(*[column(n).alias(n) for n in names]), {"ignoreNullFields": "false"})
                       if names else F.lit("{}"))
    present = F.array_compact(F.array(*[F.when(column(n).isNotNull(), F.lit(n)) for n in names]).cast("array<string>"))
    return rows.select(F.lit(name).alias("source_table"),
                       (column(id_column).cast("long") if id_column in rows.columns else F.xxhash64(payload)).alias("row_id"),
                       column(time_column).cast("timestamp_ntz").alias("log_ts"),
                       present.alias("fields"), payload.alias("payload"))


def catch_up_raw_log(spark: SparkSession, name: str, path: str, sink_path: str, outbox_path: str, checkpoint_path: str,
                     floor=config.AUDIT_FLOOR, time_column: str = "log_ts", id_column: str = "row_id") -> None:
    """Delivers what landed in one source since its last trigger, under the columns it has now."""
    schema = spark.read.option("mergeSchema", "true").parquet(path).schema
    rows = raw_envelope(spark.readStream.schema(schema).parquet(path), name, time_column, id_column)
    sink = f"{sink_path}/source_table={name}"
    (rows.where(F.col("log_ts") > as_timestamp(floor)).writeStream
     .foreachBatch(lambda batch, batch_id: deliver(batch, batch_id, sink, outbox_path, f"{name}-{batch_id}"))
     .option("checkpointLocation", f"{checkpoint_path}/{name}")
     .trigger(**trigger_options(None, available_now=True)).start().awaitTermination())


def _attempt(spark: SparkSession, name: str, path: str, *args, **options) -> Exception | None:
    try:
        catch_up_raw_log(spark, name, path, *args, **options)
    except Exception as failure:  # whatever is wrong with one source must not stop the others
        log.warning("audit source %s is tried again at the next trigger: %s", name, failure)
        return failure
    return None


def catch_up_raw_logs(spark: SparkSession, sources: Mapping[str, str], sink_path: str, outbox_path: str,
                      checkpoint_path: str, **options) -> dict[str, Exception]:
    """One trigger over all ``sources`` (name to folder), side by side; returns those that failed and why."""
    with ThreadPoolExecutor(max(1, len(sources))) as pool:
        tries = {name: pool.submit(_attempt, spark, name, path, sink_path, outbox_path, checkpoint_path, **options)
                 for name, path in sources.items()}
    return {name: attempt.result() for name, attempt in tries.items() if attempt.result() is not None}


def watch_raw_logs(spark: SparkSession, sources: Mapping[str, str], sink_path: str, outbox_path: str,
                   checkpoint_path: str, stop: threading.Event, every_seconds: float = config.AUDIT_POLL_SECONDS,
                   **options) -> None:
    """Triggers each source every ``every_seconds`` until ``stop`` is set."""
    def follow(source: tuple[str, str]) -> None:
        while not stop.is_set():
            _attempt(spark, *source, sink_path, outbox_path, checkpoint_path, **options)
            stop.wait(every_seconds)

    with ThreadPoolExecutor(max(1, len(sources))) as pool:
        list(pool.map(follow, sources.items()))


def delivered_raw_rows(spark: SparkSession, sink_path: str) -> DataFrame:
    """The rows delivered so far from all sources."""
    names = [field.split()[0] for field in RAW_SCHEMA.split(", ")]
    return spark.read.schema(RAW_SCHEMA).parquet(sink_path).select(*names)
