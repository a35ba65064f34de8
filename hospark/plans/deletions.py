"""Deleted services: the daily per-user report and its e-mail outbox job."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hospark.functions import as_timestamp, in_closed_range
from hospark.session import materialize, shared_dir
from hospark.sinks import append_outbox
from hospark.sources.tables import read_table

OUTBOX_COLUMNS = ["day", "users", "deletions", "amount", "subject", "body"]


def priced_deletions(deleted: DataFrame, users: DataFrame, catalog: DataFrame) -> DataFrame:
    """Deletions with the deleting user's name and the service's catalogue price.

    Both lookups are left joins to fixed-size dimensions, so Spark can
    broadcast them when their measured size allows; unknown users, null users
    and null names share one null name, and unknown services cost 0.
    """
    return (deleted.join(users.select("user_id", "user_name"), "user_id", "left")
            .join(catalog.select("service_id", "list_price"), "service_id", "left")
            .withColumn("price", F.coalesce(F.col("list_price"), F.lit(0)).cast("decimal(18,2)")))


def deleted_services_by_user(deleted: DataFrame, visits: DataFrame, users: DataFrame, catalog: DataFrame,
                             as_of, time_col: str = "service_ts") -> DataFrame:
    """Deletions of the previous day per user: how many, and their catalogue price.

    The day runs from ``as_of`` minus one day 00:00 to ``as_of`` 00:00, both
    included, on ``time_col`` (the service time by default, as the hospital's
    report filters). Deletions whose registration is gone are not counted.
    """
    day = as_of.date() if isinstance(as_of, dt.datetime) else as_of
    # Registration ids are unique, so an inner join keeps each deletion once; unlike
    # a semi-join it lets Spark broadcast the one day of deletions and filter the
    # registrations scan at run time.
    rows = (deleted.filter(in_closed_range(time_col, day - dt.timedelta(days=1), day))
            .join(visits.select("visit_id"), "visit_id", "inner"))
    return (priced_deletions(rows, users, catalog).groupBy("user_name")
            .agg(F.count(F.lit(1)).alias("deletions"),
                 F.coalesce(F.sum("price"), F.lit(0)).cast("decimal(38,2)").alias("amount")))


def deleted_services_by_log_day(deleted: DataFrame, visits: DataFrame, users: DataFrame, catalog: DataFrame,
                                as_of: dt.date) -> DataFrame:
    """What was deleted on the day before ``as_of``, per user, by the time of deletion.

    The day runs from 00:00 up to, not including, the next 00:00, so each
    deletion is in one day's report. Otherwise like ``deleted_services_by_user``.
    """
    start = as_of - dt.timedelta(days=1)
    day = deleted.where((F.col("log_ts") >= as_timestamp(start)) & (F.col("log_ts") < as_timestamp(as_of)))
    rows = day.join(visits.select("visit_id"), "visit_id", "inner")
    return (priced_deletions(rows, users, catalog).groupBy("user_name")
            .agg(F.count(F.lit(1)).alias("deletions"), F.sum("price").cast("decimal(38,2)").alias("amount")))


def _escape_html(c):
    out = F.coalesce(c, F.lit(""))
    for a, b in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        out = F.replace(out, F.lit(a), F.lit(b))
    return out


def deletion_alert(by_user: DataFrame, day) -> DataFrame:
    """One message summarising a day's deletions as an HTML table; none when empty.

    The per-user lines are gathered into one text; their number is bounded by
    the user directory, not by the deletions.
    """
    line = F.format_string("<tr><td>%s</td><td>%d</td><td>%s</td></tr>", _escape_html(F.col("user_name")),
                           F.col("deletions"), F.coalesce(F.col("amount"), F.lit(0)).cast("string"))
    rows = by_user.select(F.struct(F.col("user_name"), line.alias("html")).alias("r"), "deletions", "amount")
    agg = rows.agg(F.count(F.lit(1)).alias("users"), F.sum("deletions").cast("long").alias("deletions"),
                   F.sum("amount").cast("decimal(38,2)").alias("amount"),
                   F.array_sort(F.collect_list("r")).alias("lines"))
    header = "<table><tr><th>User</th><th>Deleted services</th><th>Amount</th></tr>"
    return agg.filter(F.col("users") > 0).select(
        F.lit(day).cast("date").alias("day"), "users", "deletions", "amount",
        F.format_string("Deleted services on %s", F.lit(str(day))).alias("subject"),
        F.concat(F.lit(header), F.array_join(F.transform("lines", lambda r: r["html"]), ""), F.lit("</table>"))
        .alias("body"))


def deletion_alert_outbox(deleted: DataFrame, visits: DataFrame, users: DataFrame, catalog: DataFrame, as_of,
                          outbox_path: str) -> DataFrame:
    """The daily job: appends the previous day's deletion alert to the outbox, once per day.

    Each day's message is a write of its own and a rerun replaces it,
    so the same day is never mailed twice.
    """
    day = (as_of.date() if isinstance(as_of, dt.datetime) else as_of) - dt.timedelta(days=1)
    message = deletion_alert(deleted_services_by_user(deleted, visits, users, catalog, as_of), day)
    message = materialize(message)
    if not message.isEmpty():
        append_outbox(message, outbox_path, str(day))
    return message.select(*OUTBOX_COLUMNS)


# ---------------------------------------------------------------- whole-table runs
# Reports are made as of the day of the last logged deletion, so they cover the day before it.

def last_deletion_day(deleted: DataFrame) -> dt.date:
    return deleted.agg(F.max("log_ts")).first()[0].date()


def run_deleted_services_by_user(spark: SparkSession, source_dir: str) -> DataFrame:
    deleted, visits, users, catalog = [read_table(spark, source_dir, n) for n in
                                       ("deleted_services", "visits", "app_users", "service_catalog")]
    return deleted_services_by_user(deleted, visits, users, catalog, last_deletion_day(deleted))


def run_deleted_services_by_log_day(spark: SparkSession, source_dir: str) -> DataFrame:
    deleted, visits, users, catalog = [read_table(spark, source_dir, n) for n in
                                       ("deleted_services", "visits", "app_users", "service_catalog")]
    return deleted_services_by_log_day(deleted, visits, users, catalog, last_deletion_day(deleted))


def run_deletion_alert_outbox(spark: SparkSession, source_dir: str) -> DataFrame:
    deleted, visits, users, catalog = [read_table(spark, source_dir, n) for n in
                                       ("deleted_services", "visits", "app_users", "service_catalog")]
    return deletion_alert_outbox(deleted, visits, users, catalog, last_deletion_day(deleted),
                                 f"{shared_dir(spark)}/hospark/outbox/deletions")


# ---------------------------------------------------------------- expected-result SQL

_LAST_DAY = "(SELECT CAST(MAX(log_ts) AS DATE) FROM deleted_services)"

DELETED_SERVICES_BY_USER_SQL = f"""
SELECT u.user_name, CAST(COUNT(*) AS BIGINT) AS deletions,
       CAST(COALESCE(SUM(COALESCE(c.list_price, 0)), 0) AS DECIMAL(38,2)) AS amount
FROM visits v
JOIN deleted_services d ON d.visit_id = v.visit_id
LEFT JOIN app_users u ON u.user_id = d.user_id
LEFT JOIN service_catalog c ON c.service_id = d.service_id
WHERE d.service_ts >= CAST({_LAST_DAY} - 1 AS TIMESTAMP) AND d.service_ts <= CAST({_LAST_DAY} AS TIMESTAMP)
GROUP BY u.user_name
"""

DELETED_SERVICES_BY_LOG_DAY_SQL = f"""
SELECT u.user_name, COUNT(*) AS deletions, CAST(SUM(COALESCE(c.list_price, 0)) AS DECIMAL(38,2)) AS amount
FROM deleted_services d JOIN visits v ON v.visit_id = d.visit_id
LEFT JOIN app_users u ON u.user_id = d.user_id LEFT JOIN service_catalog c ON c.service_id = d.service_id
WHERE CAST(d.log_ts AS DATE) = {_LAST_DAY} - 1
GROUP BY u.user_name
"""
