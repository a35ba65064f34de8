"""Audit trail: batch polling of the change-log envelope.

Change-log rows of many source tables arrive in one envelope
(``source_table, log_ts, row_id, landed_ts, payload``). A saved cursor per
source table marks what was already delivered. A sweep pages the oldest new
rows of every table after its cursor (ties at the page edge are kept, so no
row is lost), emits one digest per table, and moves the cursors.

The cursor set is one row per source table, so it is tiny and Spark
broadcasts it; the page limit is a per-table window limit that Spark applies
before the shuffle, so a table holding a third of all rows does not pile up
in one task.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator, Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hospark import config
from hospark.functions import as_timestamp
from hospark.session import materialize, run_dir
from hospark.sinks import append_outbox
from hospark.sources.tables import read_table
from hospark.state import StateLog

log = logging.getLogger(__name__)

CURSOR_SCHEMA = "source_table string, cursor_ts timestamp_ntz"
ENVELOPE = ["source_table", "log_ts", "row_id", "payload"]


def cursor_frame(spark: SparkSession, cursors) -> DataFrame:
    """Saved cursors as a DataFrame: accepts a DataFrame, a list of (table, ts) pairs, or None."""
    if isinstance(cursors, DataFrame):
        return cursors.select("source_table", F.col("cursor_ts").cast("timestamp_ntz"))
    return spark.createDataFrame(list(cursors or []), CURSOR_SCHEMA)


def effective_cursor(cursor_ts, floor) -> F.Column:
    """The later of a saved cursor and the floor; a missing cursor is the floor."""
    f = as_timestamp(floor)
    return F.greatest(F.coalesce(cursor_ts, f), f)


def audit_new_rows(audit_log: DataFrame, cursors=None, floor=config.AUDIT_FLOOR) -> DataFrame:
    """Rows strictly after their table's effective cursor; a null ``log_ts`` never qualifies."""
    cur = cursor_frame(audit_log.sparkSession, cursors)
    joined = audit_log.select(*ENVELOPE).join(cur, "source_table", "left")
    return joined.filter(F.col("log_ts") > effective_cursor(F.col("cursor_ts"), floor)).select(*ENVELOPE)


def audit_next_page(audit_log: DataFrame, cursors=None, floor=config.AUDIT_FLOOR,
                    n: int = config.AUDIT_PAGE_SIZE) -> DataFrame:
    """The oldest ``n`` new rows per table by rank, so rows tied with the n-th are all kept."""
    new = audit_new_rows(audit_log, cursors, floor)
    ranked = new.withColumn("page_rank", F.rank().over(Window.partitionBy("source_table").orderBy("log_ts")))
    return ranked.filter(F.col("page_rank") <= n).withColumn("page_rank", F.col("page_rank").cast("int"))


def audit_cursor_advance(audit_log: DataFrame, cursors=None, floor=config.AUDIT_FLOOR,
                         n: int = config.AUDIT_PAGE_SIZE) -> DataFrame:
    """New cursor state after delivering one page: the newest delivered time per table;
    idle tables keep their effective cursor. Cursors never move backwards."""
    cur = cursor_frame(audit_log.sparkSession, cursors)
    tables = audit_log.select("source_table").distinct().unionByName(cur.select("source_table")).distinct()
    return _advanced(tables, audit_next_page(audit_log, cursors, floor, n), cur, floor)


def _advanced(tables: DataFrame, delivered: DataFrame, cur: DataFrame, floor) -> DataFrame:
    """The cursor of each of ``tables`` after the ``delivered`` rows."""
    page = delivered.groupBy("source_table").agg(F.max("log_ts").alias("page_ts"), F.count(F.lit(1)).alias("delivered"))
    out = tables.join(cur, "source_table", "left").join(page, "source_table", "left")
    return out.select("source_table",
                      F.coalesce(F.col("page_ts"), effective_cursor(F.col("cursor_ts"), floor)).alias("cursor_ts"),
                      F.coalesce(F.col("delivered"), F.lit(0)).cast("long").alias("delivered"))


def audit_change_digest(audit_log: DataFrame, cursors=None, floor=config.AUDIT_FLOOR,
                        n: int = config.AUDIT_PAGE_SIZE) -> DataFrame:
    """One digest per table with new rows: their count and payloads, oldest first."""
    return digest(audit_next_page(audit_log, cursors, floor, n))


def digest(page: DataFrame, *also: str) -> DataFrame:
    """Count and payloads (by ``log_ts`` then ``row_id``) per source table, and columns ``also``, of delivered rows."""
    ordered = F.array_sort(F.collect_list(F.struct("log_ts", "row_id", "payload")))
    return (page.groupBy(*also, "source_table")
            .agg(F.count(F.lit(1)).alias("rows"), ordered.alias("_p"))
            .select(*also, "source_table", "rows", F.transform("_p", lambda p: p["payload"]).alias("payloads")))


def digest_messages(digests: DataFrame, *also: str) -> DataFrame:
    """Outbox messages (subject, body) for digests; the body keeps every payload as stored."""
    return digests.select(
        *also, "source_table",
        F.format_string("%d new change-log rows in %s", F.col("rows"), F.col("source_table")).alias("subject"),
        F.array_join("payloads", "\n").alias("body"))


def audit_backlog(audit_log: DataFrame, cursors=None, floor=config.AUDIT_FLOOR) -> DataFrame:
    """Rows still waiting per source table after the saved cursors: how many,
    and the oldest and newest pending change times. Shows how many sweeps a
    table needs to catch up (pending rows divided by the page size)."""
    return (audit_new_rows(audit_log, cursors, floor).groupBy("source_table")
            .agg(F.count(F.lit(1)).alias("pending"), F.min("log_ts").alias("oldest_pending"),
                 F.max("log_ts").alias("newest_pending")))


def audit_changes_by_user(audit_log: DataFrame, users: DataFrame) -> DataFrame:
    """Logged changes per day, source table, user and kind of change, with the machines they came from.

    Rows delivered twice count once. A payload that cannot be read, or lacks a
    field, gives null there and still counts. Each payload is parsed once.
    """
    fields = F.json_tuple("payload", "LOG_USERID", "LOG_TYPE", "LOG_MACHINE").alias("user", "change_type", "machine")
    user = F.when(F.col("user").rlike(r"^-?\d+$"), F.col("user").try_cast("bigint"))
    changes = (audit_log.distinct().select(F.to_date("log_ts").alias("day"), "source_table", fields)
               .groupBy("day", "source_table", user.alias("user_id"), "change_type")
               .agg(F.count(F.lit(1)).alias("changes"), F.count_distinct("machine").alias("machines")))
    return (changes.join(users.select("user_id", "user_name"), "user_id", "left")
            .select("day", "source_table", "user_id", "change_type", "user_name", "changes", "machines"))


# ---------------------------------------------------------------- state and sweeps

def cursor_state(spark: SparkSession, state_path: str) -> StateLog:
    """The saved cursors: the newest version of each source table's cursor."""
    return StateLog(spark, state_path, CURSOR_SCHEMA,
                    lambda rows: rows.groupBy("source_table").agg(F.max_by("cursor_ts", "v").alias("cursor_ts")))


def read_cursor_state(spark: SparkSession, state_path: str) -> DataFrame:
    """The saved cursor of each source table, or no rows on the first run."""
    return cursor_state(spark, state_path).read()


def upsert_cursor_state(spark: SparkSession, state_path: str, advanced: DataFrame, sweeps: int = 1) -> None:
    """Saves the cursors of the ``advanced`` tables; others stay. Versions count the ``sweeps`` made so far."""
    state = cursor_state(spark, state_path)
    state.add(advanced, state.version() + sweeps)


def audit_poll_sweep(audit_log, state_path: str, outbox_path: str, floor=config.AUDIT_FLOOR,
                     n: int = config.AUDIT_PAGE_SIZE, spark: SparkSession | None = None) -> DataFrame:
    """One sweep of the batch poller: page every table after its saved cursor, append one
    outbox message per table with rows, and save the advanced cursors.

    ``audit_log`` is the envelope DataFrame, or a mapping of source table name
    to a zero-argument callable returning that table's envelope rows; a table
    whose read fails is skipped for this sweep and keeps its cursor.
    """
    if isinstance(audit_log, Mapping):
        if spark is None:
            raise ValueError("pass spark when reading sources one by one")
        sources = audit_log
    else:
        spark = audit_log.sparkSession
        sources = {"change log": lambda: audit_log}
    version = cursor_state(spark, state_path).version()
    state = materialize(read_cursor_state(spark, state_path))
    pages, advanced = [], []
    for name, read in sources.items():
        try:
            rows = read().select(*ENVELOPE)
            page = materialize(audit_next_page(rows, state, floor, n))
            pages.append(page)
            advanced.append(materialize(_advanced(rows.select("source_table").distinct(), page, state, floor)))
        except Exception as exc:
            if not isinstance(audit_log, Mapping):
                raise
            log.warning("skipping audit source %s: %s", name, exc)
            del pages[len(advanced):]
    if not pages:
        return spark.createDataFrame([], "source_table string, rows bigint, payloads array<string>")
    digests = materialize(digest(reduce(DataFrame.unionByName, pages)))
    # A sweep repeated after a crash reads the same state and replaces its own messages.
    append_outbox(digest_messages(digests).withColumn("sweep_id", F.lit(f"sweep-{version + 1}")), outbox_path,
                  f"sweep-{version + 1}")
    upsert_cursor_state(spark, state_path, reduce(DataFrame.unionByName, advanced))
    return digests


def _number_sweeps(n: int):
    """Numbers sorted change times (source_table, log_ts, rows): a sweep takes a table's times until it has ``n`` rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, sweep, filled = None, 0, 0
        for batch in batches:
            sweeps = []
            for name, rows in zip(batch.column("source_table").to_pylist(), batch.column("rows").to_pylist()):
                if name != table:
                    table, sweep, filled = name, 1, 0
                elif filled >= n:
                    sweep, filled = sweep + 1, 0
                filled += rows
                sweeps.append(sweep)
            yield pa.RecordBatch.from_arrays([batch.column("source_table"), batch.column("log_ts"),
                                              pa.array(sweeps, pa.int32())], ["source_table", "log_ts", "sweep"])
    return run


def audit_sweeps_until_empty(audit_log: DataFrame, state_path: str, outbox_path: str, floor=config.AUDIT_FLOOR,
                             n: int = config.AUDIT_PAGE_SIZE) -> DataFrame:
    """Catches up with a backlog: what repeated sweeps deliver until nothing is left, in one pass.

    Returns every new row with the number of its ``sweep``, from 1. Cursors and
    outbox end as if ``audit_poll_sweep`` had run once for each sweep. Where a page
    ends depends on the page before, so one task numbers all pages of a source
    table; it streams over the table's distinct change times and their row
    counts only, while the rows themselves stay spread.
    """
    spark = audit_log.sparkSession
    version = cursor_state(spark, state_path).version()
    state = materialize(read_cursor_state(spark, state_path))
    new = audit_new_rows(audit_log, state, floor)
    sweeps = (new.groupBy("source_table", "log_ts").agg(F.count(F.lit(1)).alias("rows"))
              .repartition("source_table").sortWithinPartitions("source_table", "log_ts")
              .mapInArrow(_number_sweeps(n), "source_table string, log_ts timestamp_ntz, sweep int"))
    delivered = materialize(new.join(sweeps, ["source_table", "log_ts"]).select("sweep", *ENVELOPE))
    messages = digest_messages(digest(delivered, "sweep"), "sweep").withColumn(
        "sweep_id", F.concat(F.lit("sweep-"), F.col("sweep") + version)).drop("sweep")
    append_outbox(messages, outbox_path, f"sweep-{version + 1}")
    last = delivered.agg(F.max("sweep")).first()[0] or 0
    # The sweep that finds nothing counts too.
    upsert_cursor_state(spark, state_path, _advanced(audit_log.select("source_table").distinct(), delivered, state, floor),
                        sweeps=last + 1)
    return delivered


def advance_cursor_state(audit_log: DataFrame, state_path: str, floor=config.AUDIT_FLOOR,
                         n: int = config.AUDIT_PAGE_SIZE) -> DataFrame:
    """Delivers one page after the saved cursors and upserts the cursor table.

    Returns the advanced state rows (``audit_cursor_advance``) and saves all of
    them, idle tables included, so rerunning with the new state never returns
    the same rows again.
    """
    spark = audit_log.sparkSession
    state = materialize(read_cursor_state(spark, state_path))
    advanced = materialize(audit_cursor_advance(audit_log, state, floor, n))
    upsert_cursor_state(spark, state_path, advanced)
    return advanced


def emit_change_digest(audit_log: DataFrame, outbox_path: str, cursors=None, floor=config.AUDIT_FLOOR,
                       n: int = config.AUDIT_PAGE_SIZE, key: str | None = None) -> DataFrame:
    """Computes the digests and appends one outbox message per table with rows.

    Messages are keyed by ``key`` (a run id; a new one by default) and table,
    so writing the same run again replaces its messages instead of adding more.
    """
    digests = materialize(audit_change_digest(audit_log, cursors, floor, n))
    key = key or uuid.uuid4().hex
    append_outbox(digest_messages(digests).withColumn("sweep_id", F.lit(key)), outbox_path, key)
    return digests


# ---------------------------------------------------------------- envelope from raw log tables

def read_logs(spark: SparkSession, paths: Mapping[str, str], time_column: str = "LOG_DATE",
              id_column: str | None = None) -> dict[str, callable]:
    """Readers that put raw log tables (columns known only at run time) into the envelope.

    Each reader loads one table, keeps its ``time_column`` as ``log_ts`` and
    the whole row, nulls and non-ASCII text included, as a JSON ``payload``.
    """
    def reader(name: str, path: str):
        def read() -> DataFrame:
            df = spark.read.parquet(path)
            payload = F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]), {"ignoreNullFields": "false"})
            # Without an id column the row's content is its id: stable when a task is
            # recomputed, and equal for the two copies of a row stored twice.
            rid = F.col(id_column).cast("long") if id_column else F.xxhash64(payload)
            return df.select(F.lit(name).alias("source_table"),
                             F.col(time_column).cast("timestamp_ntz").alias("log_ts"), rid.alias("row_id"),
                             payload.alias("payload"))
        return read
    return {name: reader(name, path) for name, path in paths.items()}


# ---------------------------------------------------------------- whole-table runs
# A first sweep: no saved cursors, so every table starts at the floor.

def run_audit_changes_by_user(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit_changes_by_user(read_table(spark, source_dir, "audit_log"), read_table(spark, source_dir, "app_users"))


def run_audit_new_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit_new_rows(read_table(spark, source_dir, "audit_log"))


def run_audit_next_page(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit_next_page(read_table(spark, source_dir, "audit_log"))


def run_audit_cursor_advance(spark: SparkSession, source_dir: str) -> DataFrame:
    return advance_cursor_state(read_table(spark, source_dir, "audit_log"),
                                f"{run_dir(spark, 'audit_cursor_advance')}/cursors")


def run_audit_change_digest(spark: SparkSession, source_dir: str) -> DataFrame:
    return emit_change_digest(read_table(spark, source_dir, "audit_log"),
                              f"{run_dir(spark, 'audit_change_digest')}/outbox")


def run_audit_poll_sweep(spark: SparkSession, source_dir: str) -> DataFrame:
    base = run_dir(spark, "audit_poll_sweep")
    return audit_poll_sweep(read_table(spark, source_dir, "audit_log"), f"{base}/cursors", f"{base}/outbox")


def run_audit_sweeps_until_empty(spark: SparkSession, source_dir: str) -> DataFrame:
    base = run_dir(spark, "audit_sweeps_until_empty")
    return audit_sweeps_until_empty(read_table(spark, source_dir, "audit_log"), f"{base}/cursors", f"{base}/outbox")


# ---------------------------------------------------------------- expected-result SQL

_FLOOR = f"TIMESTAMP '{config.AUDIT_FLOOR:%Y-%m-%d %H:%M:%S}'"

AUDIT_NEW_ROWS_SQL = f"""
SELECT source_table, log_ts, row_id, payload FROM audit_log WHERE log_ts > {_FLOOR}
"""

AUDIT_NEXT_PAGE_SQL = f"""
SELECT source_table, log_ts, row_id, payload, CAST(page_rank AS INTEGER) AS page_rank FROM (
  SELECT *, RANK() OVER (PARTITION BY source_table ORDER BY log_ts) AS page_rank
  FROM ({AUDIT_NEW_ROWS_SQL})) WHERE page_rank <= {config.AUDIT_PAGE_SIZE}
"""

AUDIT_CURSOR_ADVANCE_SQL = f"""
WITH page AS ({AUDIT_NEXT_PAGE_SQL})
SELECT t.source_table, COALESCE(MAX(p.log_ts), {_FLOOR}) AS cursor_ts, CAST(COUNT(p.source_table) AS BIGINT) AS delivered
FROM (SELECT DISTINCT source_table FROM audit_log) t LEFT JOIN page p ON p.source_table = t.source_table
GROUP BY t.source_table
"""

AUDIT_CHANGE_DIGEST_SQL = f"""
SELECT source_table, CAST(COUNT(*) AS BIGINT) AS rows, list(payload ORDER BY log_ts, row_id) AS payloads
FROM ({AUDIT_NEXT_PAGE_SQL}) GROUP BY source_table
"""

AUDIT_POLL_SWEEP_SQL = AUDIT_CHANGE_DIGEST_SQL

AUDIT_BACKLOG_SQL = f"""
SELECT source_table, CAST(COUNT(*) AS BIGINT) AS pending, MIN(log_ts) AS oldest_pending, MAX(log_ts) AS newest_pending
FROM ({AUDIT_NEW_ROWS_SQL}) GROUP BY source_table
"""


# ---------------------------------------------------------------- late arrivals

def audit_late_arrivals(audit_log: DataFrame, bucket: str = "hour") -> DataFrame:
    """Per source table: rows, rows that landed behind a newer row, and the largest lag.

    A row is late when an earlier-landed row of the same table has a later
    change time; a cursor that only moves forward never sees such a row. Its
    lag is that newest earlier change time minus its own. Rows with a null
    change time are counted but never late.

    The running "newest change time landed so far" is computed in two levels
    so a table holding a third of all rows is spread over many tasks: the
    newest change per (table, landing ``bucket``) is carried forward over the
    buckets (one row per bucket), and rows are compared within their bucket.
    """
    rows = audit_log.select("source_table", "log_ts", "row_id", "landed_ts").withColumn(
        "_b", F.date_trunc(bucket, "landed_ts"))
    per_bucket = rows.groupBy("source_table", "_b").agg(F.max("log_ts").alias("_bmax"))
    before = Window.partitionBy("source_table").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select("source_table", "_b", F.max("_bmax").over(before).alias("_prior"))
    # Rows that landed at the same microsecond are not behind each other.
    inside = (Window.partitionBy("source_table", "_b").orderBy(F.unix_micros(F.col("landed_ts").cast("timestamp")))
              .rangeBetween(Window.unboundedPreceding, -1))
    seen = rows.withColumn("_in", F.max("log_ts").over(inside)).join(carried, ["source_table", "_b"])
    newest = F.greatest("_prior", "_in")
    lag = F.when(F.col("log_ts") < newest,
                 F.unix_micros(newest.cast("timestamp")) - F.unix_micros(F.col("log_ts").cast("timestamp")))
    return (seen.withColumn("_lag", lag).groupBy("source_table")
            .agg(F.count(F.lit(1)).alias("rows"), F.count("_lag").alias("late_rows"),
                 (F.max("_lag") / 1_000_000).cast("double").alias("max_lag_seconds")))


def run_audit_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit_backlog(read_table(spark, source_dir, "audit_log"))


def run_audit_late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit_late_arrivals(read_table(spark, source_dir, "audit_log"))

AUDIT_CHANGES_BY_USER_SQL = """
WITH rows AS (SELECT DISTINCT * FROM audit_log), fields AS (
  SELECT CAST(log_ts AS DATE) AS day, source_table, TRY_CAST(payload ->> '$.LOG_USERID' AS BIGINT) AS user_id,
         payload ->> '$.LOG_TYPE' AS change_type, payload ->> '$.LOG_MACHINE' AS machine
  FROM rows)
SELECT day, source_table, f.user_id, change_type, ANY_VALUE(user_name) AS user_name, COUNT(*) AS changes,
       COUNT(DISTINCT machine) AS machines
FROM fields f LEFT JOIN app_users u ON u.user_id = f.user_id GROUP BY 1, 2, 3, 4
"""
