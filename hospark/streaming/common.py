"""Shared helpers for the streaming jobs."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def trigger_options(every_seconds: int | None, available_now: bool) -> dict:
    """``availableNow`` processes what has landed and stops (tests, catch-up runs);
    otherwise a processing-time trigger fires every ``every_seconds``."""
    if available_now:
        return {"availableNow": True}
    return {"processingTime": f"{every_seconds or 60} seconds"}


def write_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Writes one micro-batch under ``batch_id=<id>``, replacing an earlier attempt of
    the same batch, so a replay after a failure leaves one copy."""
    (batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What ``write_batch`` has written so far; no rows if no batch had any."""
    try:
        return spark.read.schema(schema).parquet(path).drop("batch_id")
    except AnalysisException:
        return spark.createDataFrame([], schema)
