"""Streaming count and catalogue value of deleted services per day and user.

Each micro-batch is priced with stream-static joins to the user directory and
the service catalogue, reduced to one partial row per (day, user) and added to
a compacted log under its batch number. The running result is the sum of the
partials; a replayed batch finds its partials there and adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hospark.plans.deletions import priced_deletions
from hospark.session import run_dir
from hospark.sources.tables import read_table, stream_table
from hospark.state import StateLog
from hospark.streaming.common import trigger_options

PARTIALS_SCHEMA = "day date, user_name string, deletions bigint, amount decimal(28,2)"


def start_daily_deletions(spark: SparkSession, source_dir: str, partials_path: str, checkpoint_path: str,
                          every_seconds: int = 60, available_now: bool = False) -> StreamingQuery:
    users = read_table(spark, source_dir, "app_users")
    catalog = read_table(spark, source_dir, "service_catalog")
    priced = priced_deletions(stream_table(spark, source_dir, "deleted_services"), users, catalog)

    def fold(batch: DataFrame, batch_id: int) -> None:
        part = (batch.groupBy(F.to_date("log_ts").alias("day"), "user_name")
                .agg(F.count(F.lit(1)).alias("deletions"), F.sum("price").alias("amount")))
        _totals(spark, partials_path).add(part, batch_id + 1)

    return (priced.writeStream.foreachBatch(fold).option("checkpointLocation", checkpoint_path)
            .trigger(**trigger_options(every_seconds, available_now)).start())


def _totals(spark: SparkSession, partials_path: str) -> StateLog:
    return StateLog(spark, partials_path, PARTIALS_SCHEMA,
                    lambda rows: rows.groupBy("day", "user_name").agg(
                        F.sum("deletions").alias("deletions"), F.sum("amount").cast("decimal(28,2)").alias("amount")))


def daily_deletions(spark: SparkSession, partials_path: str) -> DataFrame:
    """The current result: partial counts and amounts summed per day and user."""
    return _totals(spark, partials_path).read().withColumn(
        "amount", F.coalesce("amount", F.lit(0)).cast("decimal(38,2)"))


def run_daily_deletions_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    base = run_dir(spark, "daily_deletions_stream")
    q = start_daily_deletions(spark, source_dir, f"{base}/partials", f"{base}/checkpoint", available_now=True)
    q.awaitTermination()
    return daily_deletions(spark, f"{base}/partials")


DAILY_DELETIONS_STREAM_SQL = """
SELECT CAST(d.log_ts AS DATE) AS day, u.user_name, CAST(COUNT(*) AS BIGINT) AS deletions,
       CAST(COALESCE(SUM(COALESCE(c.list_price, 0)), 0) AS DECIMAL(38,2)) AS amount
FROM deleted_services d
LEFT JOIN app_users u ON u.user_id = d.user_id
LEFT JOIN service_catalog c ON c.service_id = d.service_id
GROUP BY 1, 2
"""
