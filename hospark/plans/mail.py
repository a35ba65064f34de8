"""Mailbox reports: the daily digest, keyword mail and daily task reports.

All of them start from the parsed-mail table (``hospark.sources.mail``).
Dates are the sender's wall clock (``sent_local``) except in the digest,
which converts each message's instant to a report time zone. Undated mail
stays in lists and sender counts, and is left out of per-day and per-month
totals.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hospark import config
from hospark.functions import as_timestamp, month_start, safe_key, sender_label
from hospark.session import materialize, run_dir
from hospark.sinks import write_report, write_split
from hospark.sources import mail_store
from hospark.sources.mail import (
    attachment_parts, mail_attachments, parse_mail, read_sheets, write_attachments,
)
from hospark.sources.mail_index import contains_word, find_mail, index_mail
from hospark.sources.tables import read_table


def _messages(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("error").isNull())


# ---------------------------------------------------------------- digest

def mail_daily_digest(parsed: DataFrame, zone: str = config.DIGEST_ZONE, only_day=None,
                      cap: int = config.DIGEST_CAP) -> DataFrame:
    """Messages per day in ``zone`` and the day's first ``cap`` subjects in mailbox (path) order.

    The day comes from the Date header's instant (a missing offset means UTC);
    undated mail forms a null day of its own. The count is not capped.
    """
    instant = F.col("sent_local") - F.make_dt_interval(mins=F.coalesce(F.col("utc_offset_min"), F.lit(0)))
    msgs = _messages(parsed).select(
        "path", "subject", F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(zone), instant)).alias("day"))
    if only_day is not None:
        msgs = msgs.filter(F.col("day") == F.lit(only_day).cast("date"))
    counts = msgs.groupBy("day").agg(F.count(F.lit(1)).alias("messages"))
    ranked = msgs.withColumn("position", F.row_number().over(Window.partitionBy("day").orderBy("path")))
    firsts = ranked.filter(F.col("position") <= cap)
    out = firsts.join(counts, firsts["day"].eqNullSafe(counts["day"])).select(
        firsts["day"], "messages", F.col("position").cast("int"),
        F.coalesce("subject", F.lit(config.NO_SUBJECT)).alias("subject"))
    return out.orderBy(F.asc_nulls_first("day"), "position")


# ---------------------------------------------------------------- parse quality

def mail_parse_quality(parsed: DataFrame) -> DataFrame:
    """Per month of arrival: stored files, files that are not messages, and
    messages without a usable Date or without a Subject. Files that are not
    messages have no arrival time and form a null month of their own."""
    ok = F.col("error").isNull()
    return (parsed.groupBy(month_start("received_ts").alias("month"))
            .agg(F.count(F.lit(1)).alias("files"),
                 F.count(F.when(~ok, 1)).alias("unparsable"),
                 F.count(F.when(ok & F.col("sent_local").isNull(), 1)).alias("undated"),
                 F.count(F.when(ok & F.col("subject").isNull(), 1)).alias("no_subject")))


# ---------------------------------------------------------------- keyword mail

def keyword_mail(parsed: DataFrame, word: str = config.MAIL_KEYWORD, senders: Sequence[str] | None = None
                 ) -> DataFrame:
    """Mail whose decoded headers or body contain ``word`` (plain lower-casing of both)
    from allowed sender addresses (case-insensitive; None allows every sender), newest first."""
    msgs = _messages(parsed).filter(contains_word(word))
    if senders is not None:
        msgs = msgs.filter(F.lower("sender_address").isin([s.lower() for s in senders]))
    return msgs.select("path", F.col("sent_local").alias("sent_at"), month_start("sent_local").alias("month"),
                       sender_label().alias("sender"), "subject").orderBy(F.desc_nulls_last("sent_at"), "path")


def mail_sender_counts(selected: DataFrame) -> DataFrame:
    """Selected messages per exact sender label, undated included, most first."""
    return (selected.groupBy("sender").agg(F.count(F.lit(1)).alias("messages"))
            .orderBy(F.desc("messages"), F.asc_nulls_last("sender")))


def mail_month_counts(selected: DataFrame) -> DataFrame:
    """Dated selected messages per month of the sender's wall clock, busiest first."""
    return (selected.filter(F.col("sent_at").isNotNull()).groupBy(month_start("sent_at").alias("month"))
            .agg(F.count(F.lit(1)).alias("messages")).orderBy(F.desc("messages"), "month"))


def mail_month_sender_counts(selected: DataFrame) -> DataFrame:
    """Dated selected messages per month and exact sender label."""
    return (selected.filter(F.col("sent_at").isNotNull())
            .groupBy(month_start("sent_at").alias("month"), "sender")
            .agg(F.count(F.lit(1)).alias("messages")).orderBy("month", F.desc("messages"), "sender"))


def select_mail(mail_archive: DataFrame, source: str = "keyword", **params) -> DataFrame:
    """The messages the count reports summarise: ``'keyword'`` (keyword mail from
    allowed senders) or ``'task'`` (daily task-report mail); ``params`` go to the
    chosen selection. Both give ``sent_at`` and ``sender`` columns."""
    if source == "keyword":
        return keyword_mail(parse_mail(mail_archive), **params)
    if source == "task":
        return task_mail(mail_archive, **params)
    raise ValueError("source must be 'keyword' or 'task'")


def keyword_mail_export(mail_archive: DataFrame, path: str, word: str = config.MAIL_KEYWORD,
                        senders: Sequence[str] | None = None, overwrite: bool = False) -> DataFrame:
    """The keyword-mail job: parse, select, and write the list with its three summaries.

    The selection is materialised once, so the list and the summaries come
    from the same rows and reconcile.
    """
    selected = materialize(keyword_mail(parse_mail(mail_archive), word, senders))
    write_report({"keyword_mail": selected, "sender_counts": mail_sender_counts(selected),
                  "month_counts": mail_month_counts(selected),
                  "month_sender_counts": mail_month_sender_counts(selected)}, path, overwrite=overwrite)
    return selected


# ---------------------------------------------------------------- task reports

def task_messages(parsed_with_parts: DataFrame, phrase: str = config.TASK_SUBJECT,
                  since=config.TASK_SINCE) -> DataFrame:
    """Task-report mail: arrived on or after ``since`` with ``phrase`` in the subject (case-sensitive)."""
    return _messages(parsed_with_parts).filter(
        (F.col("received_ts") >= as_timestamp(since)) & F.col("subject").contains(phrase))


def accepted_sheet_rows(sheets: DataFrame, marker: str = config.TASK_MARKER) -> DataFrame:
    """Rows of accepted sheets: a sheet is accepted when a cell of its first data row
    contains ``marker`` after plain lower-casing. One pass: the flag is spread over
    each sheet with a window."""
    first_hit = F.when(F.col("row_no") == 0, F.exists(F.map_values("cells"),
                                                       lambda v: F.lower(v).contains(F.lower(F.lit(marker)))))
    flagged = sheets.withColumn("_ok", F.max(F.coalesce(first_hit, F.lit(False)))
                                .over(Window.partitionBy("path", "part_no")))
    return flagged.filter("_ok").drop("_ok")


def task_mail_from(messages: DataFrame, attachments: DataFrame, accepted_rows: DataFrame) -> DataFrame:
    """One row per task message with attachment count, names in part order, and task rows."""
    atts = attachments.groupBy("path").agg(
        F.count(F.lit(1)).cast("int").alias("attachments"),
        F.transform(F.array_sort(F.collect_list(F.struct("part_no", "filename"))), lambda p: p["filename"])
        .alias("attachment_names"))
    tasks = accepted_rows.groupBy("path").agg(F.count(F.lit(1)).alias("tasks"))
    out = messages.join(atts, "path", "left").join(tasks, "path", "left")
    return out.select(
        "path", F.col("sent_local").alias("sent_at"), F.to_date("sent_local").alias("day"),
        month_start("sent_local").alias("month"), sender_label().alias("sender"), "subject",
        F.coalesce("attachments", F.lit(0)).cast("int").alias("attachments"),
        F.coalesce("tasks", F.lit(0)).cast("long").alias("tasks"),
        F.coalesce("attachment_names", F.array().cast("array<string>")).alias("attachment_names"))


class TaskMailTest:
    """The task-mail selection as a test on parsed header fields, so the parser
    decodes attachments only of messages that can be task reports."""

    def __init__(self, phrase: str, since):
        self.phrase = phrase
        self.since = dt.datetime.combine(since, dt.time()) if not isinstance(since, dt.datetime) else since

    def __call__(self, row: dict) -> bool:
        received = row.get("received_ts")
        return (self.phrase in (row.get("subject") or "")
                and received is not None and received >= self.since)


def _task_inputs(mail_archive: DataFrame, phrase, since, marker):
    since = dt.date.fromisoformat(since) if isinstance(since, str) else since
    parsed = parse_mail(mail_archive, with_parts=True, parts_if=TaskMailTest(phrase, since))
    messages = materialize(task_messages(parsed, phrase, since))
    attachments = attachment_parts(messages)
    accepted = materialize(accepted_sheet_rows(read_sheets(attachments), marker))
    return messages, attachments, accepted


def task_mail(mail_archive: DataFrame, phrase: str = config.TASK_SUBJECT, since=config.TASK_SINCE,
              marker: str = config.TASK_MARKER) -> DataFrame:
    """One row per daily task-report mail with its attachments and accepted task rows.

    A re-sent sheet counts again; the marker row itself is a task row.
    """
    messages, attachments, accepted = _task_inputs(mail_archive, phrase, since, marker)
    return task_mail_from(messages, attachments, accepted)


def task_rows_by_sender_from(tasks: DataFrame, accepted_rows: DataFrame) -> DataFrame:
    return (accepted_rows.join(tasks.select("path", "sender", "sent_at"), "path")
            .select("sender", "sent_at", "path", F.col("part_no").cast("int"), "row_no", "cells")
            .orderBy(F.asc_nulls_last("sender"), F.asc_nulls_last("sent_at"), "path", "part_no", "row_no"))


def task_rows_by_sender(mail_archive: DataFrame, phrase: str = config.TASK_SUBJECT, since=config.TASK_SINCE,
                        marker: str = config.TASK_MARKER) -> DataFrame:
    """Every row of every accepted task sheet, stamped with its mail's sender and date."""
    messages, attachments, accepted = _task_inputs(mail_archive, phrase, since, marker)
    return task_rows_by_sender_from(task_mail_from(messages, attachments, accepted), accepted)


def task_daily_totals(tasks: DataFrame) -> DataFrame:
    """Reported tasks per day of dated task mail, newest first."""
    return (tasks.filter(F.col("day").isNotNull()).groupBy("day")
            .agg(F.sum("tasks").cast("long").alias("tasks")).orderBy(F.desc("day")))


def task_monthly_totals(tasks: DataFrame) -> DataFrame:
    """Task mails and tasks per month of dated task mail, most tasks first."""
    return (tasks.filter(F.col("month").isNotNull()).groupBy("month")
            .agg(F.count(F.lit(1)).alias("messages"), F.sum("tasks").cast("long").alias("tasks"))
            .orderBy(F.desc("tasks"), "month"))


def task_month_sender_totals(tasks: DataFrame) -> DataFrame:
    """Task mails and tasks per month and sender, with a subtotal row per month (no grand total)."""
    dated = tasks.filter(F.col("month").isNotNull())
    detail = (dated.groupBy("month", "sender")
              .agg(F.count(F.lit(1)).alias("messages"), F.sum("tasks").cast("long").alias("tasks"))
              .withColumn("is_total", F.lit(False)))
    totals = (detail.groupBy("month").agg(F.sum("messages").cast("long").alias("messages"),
                                          F.sum("tasks").cast("long").alias("tasks"))
              .select("month", F.lit(None).cast("string").alias("sender"), F.lit(True).alias("is_total"),
                      "messages", "tasks"))
    return (detail.select("month", "sender", "is_total", "messages", "tasks").unionByName(totals)
            .orderBy("month", "is_total", F.desc("tasks"), F.asc_nulls_last("sender")))


def task_mail_workbook(mail_archive: DataFrame, path: str, phrase: str = config.TASK_SUBJECT,
                       since=config.TASK_SINCE, marker: str = config.TASK_MARKER,
                       overwrite: bool = False) -> DataFrame:
    """The whole task-mail job: parse, keep task reports, save attachments, read sheets,
    and write the task list, sheet rows split per sender key, and the totals.

    Every output derives from the same materialised selection, so the task
    counts in the list equal the number of written sheet rows.
    """
    messages, attachments, accepted = _task_inputs(mail_archive, phrase, since, marker)
    tasks = materialize(task_mail_from(messages, attachments, accepted))
    write_attachments(mail_attachments(messages), f"{path}/attachments", overwrite=overwrite)
    rows = task_rows_by_sender_from(tasks, accepted).withColumn("sender_key", safe_key(F.coalesce(
        "sender", F.lit("unknown"))))
    write_split(rows, ["sender_key"], f"{path}/rows_by_sender", overwrite=overwrite,
                order=["sent_at", "path", "part_no", "row_no"])
    write_report({"task_mail": tasks, "daily_totals": task_daily_totals(tasks),
                  "monthly_totals": task_monthly_totals(tasks),
                  "month_sender_totals": task_month_sender_totals(tasks)}, path, overwrite=overwrite)
    return tasks


# ---------------------------------------------------------------- whole-table runs
# Keyword mail runs with no sender restriction, so every sender is allowed.

def _archive(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "mail_archive")


def run_ingest_mail_archive(spark, source_dir):
    return mail_store.add_messages(_archive(spark, source_dir), run_dir(spark, "mail_store"))


def run_extract_mail_attachments(spark, source_dir):
    store = run_dir(spark, "mail_store")
    mail_store.add_attachments(_archive(spark, source_dir), store)
    return mail_store.stored_attachments(spark, store)


def run_attachment_store(spark, source_dir):
    store = run_dir(spark, "mail_store")
    mail_store.add_attachments(_archive(spark, source_dir), store)
    return mail_store.distinct_attachments(spark, store)


def run_read_task_sheets(spark, source_dir):
    return read_sheets(attachment_parts(parse_mail(_archive(spark, source_dir), with_parts=True)))


def run_mail_parse_quality(spark, source_dir):
    return mail_parse_quality(parse_mail(_archive(spark, source_dir), headers_only=True))


def run_mail_daily_digest(spark, source_dir):
    return mail_daily_digest(parse_mail(_archive(spark, source_dir), headers_only=True))


def run_keyword_mail(spark, source_dir):
    return keyword_mail(parse_mail(_archive(spark, source_dir)))


def run_keyword_mail_by_index(spark, source_dir):
    """The keyword mail, found by an index of the archive instead of in all texts."""
    index = run_dir(spark, "mail_index")
    index_mail(_archive(spark, source_dir), index)
    return keyword_mail(find_mail(spark, index, config.MAIL_KEYWORD))


def run_mail_sender_counts(spark, source_dir):
    return mail_sender_counts(keyword_mail(parse_mail(_archive(spark, source_dir))))


def run_mail_month_counts(spark, source_dir):
    return mail_month_counts(keyword_mail(parse_mail(_archive(spark, source_dir))))


def run_mail_month_sender_counts(spark, source_dir):
    return mail_month_sender_counts(keyword_mail(parse_mail(_archive(spark, source_dir))))


def run_keyword_mail_export(spark, source_dir):
    return keyword_mail_export(_archive(spark, source_dir), run_dir(spark, "keyword_mail_export"))


def run_task_mail(spark, source_dir):
    return task_mail(_archive(spark, source_dir))


def run_task_rows_by_sender(spark, source_dir):
    return task_rows_by_sender(_archive(spark, source_dir))


def run_task_daily_totals(spark, source_dir):
    return task_daily_totals(task_mail(_archive(spark, source_dir)))


def run_task_monthly_totals(spark, source_dir):
    return task_monthly_totals(task_mail(_archive(spark, source_dir)))


def run_task_month_sender_totals(spark, source_dir):
    return task_month_sender_totals(task_mail(_archive(spark, source_dir)))


def run_task_mail_workbook(spark, source_dir):
    return task_mail_workbook(_archive(spark, source_dir), run_dir(spark, "task_mail_workbook"))
