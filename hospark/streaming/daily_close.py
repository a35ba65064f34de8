"""Streaming day-end figures of the change logs.

A day closes some time after its end. Rows that landed before count as its
changes, later ones are counted apart, so a published figure stays as it is.
Whether a row is late depends only on the row, and a day is closed once any row
has landed after its closing time. The counts of micro-batches can therefore be
added in any order, and neither batch sizes nor restarts alter the result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hospark.session import materialize, run_dir
from hospark.sources.tables import stream_table
from hospark.state import StateLog
from hospark.streaming.common import trigger_options

GRACE = dt.timedelta(days=1)
KEY = ["day", "source_table"]
COUNTS_SCHEMA = "day date, source_table string, changes bigint, late bigint, landed_ts timestamp_ntz"
PUBLISHED_SCHEMA = "day date, source_table string, changes bigint"


def _closing_time(day: Column, grace: dt.timedelta) -> Column:
    return day.cast("timestamp_ntz") + F.lit(dt.timedelta(days=1) + grace)


def _counts(spark: SparkSession, path: str) -> StateLog:
    """Changes and late rows per day and source table, and when the newest of them landed."""
    return StateLog(spark, f"{path}/counts", COUNTS_SCHEMA, lambda rows: rows.groupBy(*KEY).agg(
        F.sum("changes").alias("changes"), F.sum("late").alias("late"), F.max("landed_ts").alias("landed_ts")))


def published_figures(spark: SparkSession, path: str) -> StateLog:
    """The changes of each closed day as they were published when it closed."""
    return StateLog(spark, f"{path}/published", PUBLISHED_SCHEMA,
                    lambda rows: rows.groupBy(*KEY).agg(F.min_by("changes", "v").alias("changes")))


def closed_days(spark: SparkSession, path: str, grace: dt.timedelta = GRACE) -> DataFrame:
    """``changes`` and ``late`` rows of each closed day and source table, as counted by now."""
    counts = _counts(spark, path).read()
    newest = counts.agg(F.max("landed_ts").alias("newest"))
    return (counts.join(F.broadcast(newest), _closing_time(F.col("day"), grace) <= F.col("newest"))
            .select(*KEY, "changes", "late"))


def start_daily_close(spark: SparkSession, source_dir: str, path: str, checkpoint_path: str,
                      grace: dt.timedelta = GRACE, every_seconds: int = 60, available_now: bool = False,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Counts ``audit_log`` as it lands and publishes each day's figures once, when the day closes.

    Rows without a change time belong to no day, but show how far the log has landed.
    """
    def count(batch: DataFrame, batch_id: int) -> None:
        day = F.to_date("log_ts")
        late = F.col("landed_ts") >= _closing_time(day, grace)
        part = batch.groupBy(day.alias("day"), "source_table").agg(
            F.count_if(~F.coalesce(late, F.lit(False))).alias("changes"), F.count_if(late).alias("late"),
            F.max("landed_ts").alias("landed_ts"))
        _counts(spark, path).add(part, batch_id + 1)
        published = published_figures(spark, path)
        new = materialize(closed_days(spark, path, grace).join(published.read(), KEY, "left_anti"))
        if not new.isEmpty():
            published.add(new, batch_id + 1)

    return (stream_table(spark, source_dir, "audit_log", max_files_per_trigger).select("source_table", "log_ts", "landed_ts")
            .writeStream.foreachBatch(count).option("checkpointLocation", checkpoint_path)
            .trigger(**trigger_options(every_seconds, available_now)).start())


def run_audit_daily_close(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts everything landed so far, then returns the closed days."""
    base = run_dir(spark, "audit_daily_close")
    start_daily_close(spark, source_dir, base, f"{base}/checkpoint", available_now=True).awaitTermination()
    return closed_days(spark, base)


AUDIT_DAILY_CLOSE_SQL = """
WITH days AS (
  SELECT CAST(log_ts AS DATE) AS day, source_table, landed_ts, CAST(log_ts AS DATE) + INTERVAL 2 DAY AS closes
  FROM audit_log WHERE log_ts IS NOT NULL)
SELECT day, source_table, COUNT(*) FILTER (landed_ts < closes) AS changes, COUNT(*) FILTER (landed_ts >= closes) AS late
FROM days WHERE closes <= (SELECT MAX(landed_ts) FROM audit_log) GROUP BY day, source_table
"""
