import datetime as dt
from decimal import Decimal

import pytest

from hospark.plans import audit as A
from hospark.plans import deletions as X
from hospark.sources.tables import read_table
from hospark.streaming import audit_monitor as M
from hospark.streaming import deletions as XS
from hospark.streaming.raw_logs import catch_up_raw_logs
from tests.compare import assert_same

CASES = [
    ("audit_new_rows", A.run_audit_new_rows, A.AUDIT_NEW_ROWS_SQL),
    ("audit_next_page", A.run_audit_next_page, A.AUDIT_NEXT_PAGE_SQL),
    ("audit_cursor_advance", A.run_audit_cursor_advance, A.AUDIT_CURSOR_ADVANCE_SQL),
    ("audit_change_digest", A.run_audit_change_digest, A.AUDIT_CHANGE_DIGEST_SQL),
    ("audit_poll_sweep", A.run_audit_poll_sweep, A.AUDIT_POLL_SWEEP_SQL),
    ("audit_backlog", A.run_audit_backlog, A.AUDIT_BACKLOG_SQL),
    ("audit_change_monitor", M.run_audit_change_monitor, M.AUDIT_CHANGE_MONITOR_SQL),
    ("deleted_services_by_user", X.run_deleted_services_by_user, X.DELETED_SERVICES_BY_USER_SQL),
    ("daily_deletions_stream", XS.run_daily_deletions_stream, XS.DAILY_DELETIONS_STREAM_SQL),
]


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, duck001, name, run, sql):
    assert_same(run(spark, sf001), duck001, sql)


ODD = [c for c in CASES if c[0] in {"audit_new_rows", "audit_next_page", "audit_cursor_advance",
                                     "audit_change_digest", "audit_backlog", "deleted_services_by_user"}]


@pytest.mark.parametrize("name,run,sql", ODD, ids=[c[0] for c in ODD])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, name, run, sql):
    assert_same(run(spark, odd_dir), duck_odd, sql)


def test_sweeps_deliver_every_row_once(spark, sf001, tmp_path):
    log = read_table(spark, sf001, "audit_log")
    state, outbox = str(tmp_path / "cursors"), str(tmp_path / "outbox")
    delivered = 0
    for _ in range(200):
        d = A.audit_poll_sweep(log, state, outbox).toPandas()
        if d.empty:
            break
        delivered += int(d.rows.sum())
    assert delivered == A.audit_new_rows(log).count()
    assert spark.read.parquet(outbox).count() > 0


def test_failing_source_is_skipped(spark, sf001, tmp_path):
    log = read_table(spark, sf001, "audit_log")
    one = log.filter("source_table = 'clinic.log_visit_line_del'")

    def broken():
        return spark.read.parquet(str(tmp_path / "missing"))

    sources = {"ok": lambda: one, "broken": broken}
    out = A.audit_poll_sweep(sources, str(tmp_path / "s"), str(tmp_path / "o"), spark=spark).toPandas()
    assert set(out.source_table) <= {"clinic.log_visit_line_del"}


def test_monitor_resumes_without_loss_or_repeats(spark, sf001, tmp_path):
    src = tmp_path / "src" / "audit_log.parquet"
    src.mkdir(parents=True)
    full = read_table(spark, sf001, "audit_log")
    first, second = full.randomSplit([0.5, 0.5], seed=7)
    first.write.mode("append").parquet(str(src))
    base = str(tmp_path)
    q = M.start_audit_monitor(spark, str(tmp_path / "src"), f"{base}/out", f"{base}/box", f"{base}/ck",
                              available_now=True)
    q.awaitTermination()
    second.write.mode("append").parquet(str(src))
    q = M.start_audit_monitor(spark, str(tmp_path / "src"), f"{base}/out", f"{base}/box", f"{base}/ck",
                              available_now=True)
    q.awaitTermination()
    got = M.delivered_rows(spark, f"{base}/out")
    want = full.filter(full.log_ts > dt.datetime(2025, 11, 3)).select(*M.DELIVERED_COLUMNS)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    box = spark.read.parquet(f"{base}/box")
    assert box.agg({"rows": "sum"}).first()[0] == want.count()
    assert box.select("batch_id", "source_table").distinct().count() == box.count()


def test_deletion_outbox_once_per_day(spark, sf001, tmp_path):
    t = {n: read_table(spark, sf001, n) for n in ("deleted_services", "visits", "app_users", "service_catalog")}
    as_of = X.last_deletion_day(t["deleted_services"])
    path = str(tmp_path / "outbox")
    args = (t["deleted_services"], t["visits"], t["app_users"], t["service_catalog"], as_of, path)
    m1 = X.deletion_alert_outbox(*args).toPandas()
    X.deletion_alert_outbox(*args)
    assert len(m1) == 1 and spark.read.parquet(path).count() == 1
    assert m1.body[0].startswith("<table>")
    by_user = X.deleted_services_by_user(*args[:5]).toPandas()
    assert m1.deletions[0] == by_user.deletions.sum()


def test_deletion_outbox_empty_day_sends_nothing(spark, sf001, tmp_path):
    t = {n: read_table(spark, sf001, n) for n in ("deleted_services", "visits", "app_users", "service_catalog")}
    path = str(tmp_path / "outbox")
    out = X.deletion_alert_outbox(t["deleted_services"], t["visits"], t["app_users"], t["service_catalog"],
                                  dt.date(1990, 1, 1), path)
    assert out.count() == 0


def test_html_is_escaped(spark):
    # Made-up user name with markup, for the escaping test.
    by_user = spark.createDataFrame([("<b>A&B</b>", 2, Decimal("10"))], "user_name string, deletions long, amount decimal(38,2)")
    body = X.deletion_alert(by_user, dt.date(2025, 1, 1)).first().body
    assert "&lt;b&gt;A&amp;B&lt;/b&gt;" in body and "<b>" not in body


def test_late_arrivals_match_brute_force(spark, sf001):
    log = read_table(spark, sf001, "audit_log")
    got = {r.source_table: r for r in A.audit_late_arrivals(log).collect()}
    pdf = log.toPandas().sort_values(["source_table", "landed_ts", "row_id"], kind="stable")
    for table, g in pdf.groupby("source_table"):
        newest, late, lag = None, 0, 0.0
        for ts in g.log_ts:
            if ts is not None and ts == ts and newest is not None and ts < newest:
                late += 1
                lag = max(lag, (newest - ts).total_seconds())
            if ts is not None and ts == ts:
                newest = ts if newest is None or ts > newest else newest
        r = got[table]
        assert (r.rows, r.late_rows) == (len(g), late)
        assert (r.max_lag_seconds or 0.0) == pytest.approx(lag)


def test_cursor_state_advances_and_never_repeats(spark, sf001, tmp_path):
    log = read_table(spark, sf001, "audit_log")
    state = str(tmp_path / "state")
    first = {r.source_table: r for r in A.advance_cursor_state(log, state).collect()}
    second = {r.source_table: r for r in A.advance_cursor_state(log, state).collect()}
    for table, r in second.items():
        assert r.cursor_ts >= first[table].cursor_ts >= dt.datetime(2025, 11, 3)
    saved = {r.source_table: r.cursor_ts for r in A.read_cursor_state(spark, state).collect()}
    assert all(saved[t] == r.cursor_ts for t, r in second.items() if r.delivered)
    page1 = A.audit_next_page(log, [(t, None) for t in first]).select("row_id").collect()
    page2 = A.audit_next_page(log, list(first_state(first))).select("row_id").collect()
    assert not {r.row_id for r in page1} & {r.row_id for r in page2}


def first_state(rows):
    return [(t, r.cursor_ts) for t, r in rows.items()]


def test_digest_is_appended_once_per_run(spark, sf001, tmp_path):
    log = read_table(spark, sf001, "audit_log")
    box = str(tmp_path / "box")
    d = A.emit_change_digest(log, box, key="run-1").count()
    A.emit_change_digest(log, box, key="run-1")
    assert spark.read.parquet(box).count() == d


def test_empty_ledger_selection_writes_nothing(spark, sf001, tmp_path):
    from hospark.plans import stock as S
    out = tmp_path / "ledger"
    rows = S.supplier_ledger_workbook(read_table(spark, sf001, "stock_receipts"), str(out), warehouse=-99)
    assert rows.count() == 0 and not out.exists()


def test_raw_logs_are_read_one_by_one(spark, tmp_path):
    # Made-up change-log folders; the third source does not exist.
    a = spark.createDataFrame([("2025-11-04 10:00:00", 7, "ins"), ("2025-11-02 10:00:00", 7, "old")],
                              "LOG_DATE string, LOG_USERID int, NOTE string")
    b = spark.createDataFrame([("2025-11-05 09:00:00", "Şəki", None)], "LOG_DATE string, CITY string, V double")
    a.write.parquet(str(tmp_path / "a")), b.write.parquet(str(tmp_path / "b"))
    base = str(tmp_path)
    failed = catch_up_raw_logs(spark, {"t.a": f"{base}/a", "t.b": f"{base}/b", "t.c": f"{base}/c"},
                               f"{base}/out", f"{base}/box", f"{base}/ck", time_column="LOG_DATE")
    assert set(failed) == {"t.c"}
    out = {r.source_table: r for r in spark.read.parquet(f"{base}/out").collect()}
    assert set(out) == {"t.a", "t.b"} and '"V":null' in out["t.b"].payload
    assert spark.read.parquet(f"{base}/box").count() == 2


def _changes(spark, rows):
    """A made-up change log: (source table, change time, row id)."""
    return spark.createDataFrame([(t, dt.datetime.fromisoformat(ts), n, "{}") for t, ts, n in rows],
                                 "source_table string, log_ts timestamp_ntz, row_id long, payload string")


def test_sweep_saves_idle_tables_and_skips_a_corrupt_one(spark, tmp_path):
    (tmp_path / "bad.parquet").write_bytes(b"not a parquet file")
    schema = "source_table string, log_ts timestamp_ntz, row_id long, payload string"
    sources = {
        "busy": lambda: _changes(spark, [("busy", "2030-01-01", 1)]),
        "bad": lambda: spark.read.schema(schema).parquet(str(tmp_path / "bad.parquet")),
        "idle": lambda: _changes(spark, [("idle", "1999-01-01", 2)]),
    }
    state, outbox = str(tmp_path / "state"), str(tmp_path / "outbox")
    got = A.audit_poll_sweep(sources, state, outbox, spark=spark).collect()
    assert [r.source_table for r in got] == ["busy"]
    assert {r.source_table for r in A.read_cursor_state(spark, state).collect()} == {"busy", "idle"}


def test_a_sweep_repeated_after_a_crash_replaces_its_messages(spark, tmp_path, monkeypatch):
    changes = _changes(spark, [("t", "2030-01-01", 1)])
    state, outbox = str(tmp_path / "state"), str(tmp_path / "outbox")

    def crash(*_):
        raise OSError("made-up crash before the state is saved")

    with monkeypatch.context() as m:
        m.setattr(A, "upsert_cursor_state", crash)
        with pytest.raises(OSError):
            A.audit_poll_sweep(changes, state, outbox)
    A.audit_poll_sweep(changes, state, outbox)
    assert spark.read.parquet(outbox).count() == 1
    assert A.audit_poll_sweep(changes, state, outbox).count() == 0


def test_streams_without_rows_return_none(spark, tmp_path):
    assert M.delivered_rows(spark, str(tmp_path / "absent")).columns == M.DELIVERED_COLUMNS
    assert XS.daily_deletions(spark, str(tmp_path / "absent")).count() == 0
