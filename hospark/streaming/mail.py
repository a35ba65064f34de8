"""Continuous mail ingestion: newly stored mail files to the parsed-mail table.

The archive folder is read as a stream of landed files, parsed in Arrow
batches and appended with Spark's file sink, whose commit log makes every
file land exactly once across stops and restarts. Unparsable files become
error rows and never stop the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hospark.session import run_dir
from hospark.sources.mail import MAIL_COLUMNS, ingest_mail_archive
from hospark.sources.tables import stream_table
from hospark.streaming.common import trigger_options


def start_mail_ingest(spark: SparkSession, source_dir: str, sink_path: str, checkpoint_path: str,
                      every_seconds: int = 60, available_now: bool = False,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    parsed = ingest_mail_archive(stream_table(spark, source_dir, "mail_archive", max_files_per_trigger))
    return (parsed.writeStream.format("parquet").option("path", sink_path)
            .option("checkpointLocation", checkpoint_path)
            .trigger(**trigger_options(every_seconds, available_now)).start())


def parsed_mail(spark: SparkSession, sink_path: str) -> DataFrame:
    return spark.read.parquet(sink_path).select(*MAIL_COLUMNS)


def run_mail_ingest_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    base = run_dir(spark, "mail_ingest_stream")
    q = start_mail_ingest(spark, source_dir, f"{base}/parsed", f"{base}/checkpoint", available_now=True)
    q.awaitTermination()
    return parsed_mail(spark, f"{base}/parsed")
