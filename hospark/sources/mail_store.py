"""An append-only store of the mailbox: parsed messages, attachments, and each payload once.

A store is a folder of tables that new mail only adds to:

- ``messages``: one parsed row per stored mail file.
- ``payloads``: the bytes of each distinct attachment, under the SHA-256 of its content.
- ``attachments``: one row per attachment, with its ``content_id`` and a unique ``saved_name``.
- ``scanned``: the mail files whose attachments are stored.

Every run first leaves out what the store already has, so running again over the
same files adds nothing, and a run that was cut off is completed by the next.
One job at a time may write to a store.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hospark.session import materialize
from hospark.sources.mail import ingest_mail_archive, parse_mail, saved_names

# Keys of up to so many bytes are sent to every task instead of sorting mail files by key.
SMALL_KEYS = 64 << 20

ATTACHMENT_COLUMNS = ["path", "part_no", "filename", "content_type", "size", "payload", "saved_name"]


def read_stored(spark: SparkSession, store: str, table: str) -> DataFrame | None:
    """One table of the store, or None before its first row was written."""
    try:
        return spark.read.parquet(f"{store}/{table}")
    except AnalysisException:
        return None


def _without(rows: DataFrame, known: DataFrame | None, key: list[str]) -> DataFrame:
    return rows if known is None else rows.join(known.select(*key), key, "left_anti")


def _having(rows: DataFrame, keys: DataFrame, key: list[str]) -> DataFrame:
    """The ``rows`` (with large columns) that ``keys`` name; small ``keys`` come to the rows, not the rows to them."""
    size = keys.agg(F.sum(F.octet_length("path") + 64)).first()[0] or 0
    return rows.join(F.broadcast(keys) if size <= SMALL_KEYS else keys, key, "left_semi")


def new_files(mail_archive: DataFrame, store: str, table: str) -> DataFrame:
    """The mail files that ``table`` has no row of."""
    known = read_stored(mail_archive.sparkSession, store, table)
    if known is None:
        return mail_archive
    return _having(mail_archive, materialize(_without(mail_archive.select("path"), known, ["path"])), ["path"])


def add_messages(mail_archive: DataFrame, store: str) -> DataFrame:
    """Parses the mail files that the store does not have, and returns all stored messages.

    A file that is not a message is stored with its ``error``.
    """
    ingest_mail_archive(new_files(mail_archive, store, "messages")).write.mode("append").parquet(f"{store}/messages")
    return read_stored(mail_archive.sparkSession, store, "messages")


def add_attachments(mail_archive: DataFrame, store: str) -> None:
    """Stores the attachments of the mail files that were not scanned yet, each new payload once.

    Payloads are written before the attachments that refer to them, and files are
    marked as scanned last. Unparsable files have no attachments.
    """
    spark = mail_archive.sparkSession
    files = new_files(mail_archive, store, "scanned")
    parts = materialize(
        parse_mail(files, with_parts=True)
        .select("path", "sender_address", "sent_local", "received_ts",
                F.explode_outer(F.when(F.col("error").isNull(), F.col("parts"))).alias("part"))
        .select("path", "sender_address", "sent_local", "received_ts", "part.*")
        .withColumn("content_id", F.sha2("payload", 256)))
    known = read_stored(spark, store, "attachments")
    found = materialize(_without(parts.where("part_no is not null").drop("payload"), known, ["path", "part_no"]))

    # One attachment stands for each content, so that no payload is moved or stored twice.
    sample = found.groupBy("content_id").agg(F.min(F.struct("path", "part_no")).alias("of"))
    new = materialize(_without(sample, read_stored(spark, store, "payloads"), ["content_id"]).select("of.*"))
    (_having(parts, new, ["path", "part_no"]).select("content_id", "size", "payload")
     .write.mode("append").parquet(f"{store}/payloads"))

    (found.join(saved_names(found, known), ["path", "part_no"]).drop("sender_address", "sent_local")
     .write.mode("append").parquet(f"{store}/attachments"))
    parts.select("path").distinct().write.mode("append").parquet(f"{store}/scanned")


def stored_attachments(spark: SparkSession, store: str) -> DataFrame:
    """One row per stored attachment with its payload and ``saved_name``."""
    payloads = read_stored(spark, store, "payloads").select("content_id", "payload")
    return read_stored(spark, store, "attachments").join(payloads, "content_id").select(*ATTACHMENT_COLUMNS)


def distinct_attachments(spark: SparkSession, store: str) -> DataFrame:
    """One row per stored payload: how often, in how many messages, under which names and since when it was sent.

    Counted per message first, so that a logo in a third of all mail is not
    gathered in one task.
    """
    by_message = (read_stored(spark, store, "attachments").groupBy("content_id", "path")
                  .agg(F.first("size").alias("size"), F.count(F.lit(1)).alias("copies"),
                       F.array_sort(F.collect_set("filename")).alias("names"), F.min("received_ts").alias("received")))
    return by_message.groupBy("content_id").agg(
        F.first("size").alias("size"), F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("messages"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("names")))).alias("filenames"),
        F.min("received").alias("first_received"))
