"""Continuous audit monitor on Structured Streaming.

Reads the change-log envelope as a stream of landed files, keeps the rows
after the floor and, per micro-batch, appends the delivered rows and one
message per source table present in the batch. Progress lives in the checkpoint, so rows
that land late behind newer ones, and rows tied in time, are still delivered
exactly once; a replayed batch overwrites its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hospark import config
from hospark.functions import as_timestamp
from hospark.session import run_dir
from hospark.sinks import append_outbox
from hospark.sources.tables import stream_table
from hospark.streaming.common import read_batches, trigger_options, write_batch

DELIVERED_COLUMNS = ["source_table", "log_ts", "row_id", "landed_ts", "payload"]
DELIVERED_SCHEMA = ("source_table string, log_ts timestamp_ntz, row_id bigint, landed_ts timestamp_ntz, "
                    "payload string")


def start_audit_monitor(spark: SparkSession, source_dir: str, sink_path: str, outbox_path: str,
                        checkpoint_path: str, floor=config.AUDIT_FLOOR,
                        every_seconds: int = config.AUDIT_POLL_SECONDS, available_now: bool = False,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Starts the monitor; ``delivered_rows(sink_path)`` reads what it has delivered."""
    rows = (stream_table(spark, source_dir, "audit_log", max_files_per_trigger)
            .filter(F.col("log_ts") > as_timestamp(floor)).select(*DELIVERED_COLUMNS))

    return (rows.writeStream
            .foreachBatch(lambda batch, batch_id: deliver(batch, batch_id, sink_path, outbox_path, f"batch-{batch_id}"))
            .option("checkpointLocation", checkpoint_path)
            .trigger(**trigger_options(every_seconds, available_now)).start())


def deliver(batch: DataFrame, batch_id: int, sink_path: str, outbox_path: str, write_id: str) -> None:
    """Stores the rows of a micro-batch and one message per source table; a repeated batch replaces both."""
    batch = batch.persist()
    try:
        write_batch(batch, batch_id, sink_path)
        append_outbox(batch_messages(batch, batch_id, sink_path), outbox_path, write_id)
    finally:
        batch.unpersist()


def batch_messages(batch: DataFrame, batch_id: int, sink_path: str) -> DataFrame:
    """One outbox message per source table in a micro-batch.

    A backlog batch can hold millions of rows of one table, so the payloads are
    not gathered into one value: the message carries the count and time span,
    and its body is the batch's delivered rows of that table, already stored
    under ``<sink>/batch_id=<id>`` in change-time order of ``log_ts, row_id``.
    """
    return (batch.groupBy("source_table")
            .agg(F.count(F.lit(1)).alias("rows"), F.min("log_ts").alias("first_log_ts"),
                 F.max("log_ts").alias("last_log_ts"))
            .select("source_table", "rows", "first_log_ts", "last_log_ts",
                    F.format_string("%d new change-log rows in %s", F.col("rows"), F.col("source_table"))
                    .alias("subject"),
                    F.lit(f"{sink_path}/batch_id={batch_id}").alias("body_rows_path"),
                    F.lit(batch_id).cast("long").alias("batch_id")))


def delivered_rows(spark: SparkSession, sink_path: str) -> DataFrame:
    """The rows delivered so far."""
    return read_batches(spark, sink_path, DELIVERED_SCHEMA)


def run_audit_change_monitor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catches up on everything landed so far, then returns the delivered rows."""
    base = run_dir(spark, "audit_change_monitor")
    q = start_audit_monitor(spark, source_dir, f"{base}/delivered", f"{base}/outbox", f"{base}/checkpoint",
                            available_now=True)
    q.awaitTermination()
    return delivered_rows(spark, f"{base}/delivered")


AUDIT_CHANGE_MONITOR_SQL = f"""
SELECT source_table, log_ts, row_id, landed_ts, payload FROM audit_log
WHERE log_ts > TIMESTAMP '{config.AUDIT_FLOOR:%Y-%m-%d %H:%M:%S}'
"""
