"""Edge cases, laws and plan checks across the reports."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hospark import config
from hospark.functions import care_setting, class_label, safe_key, sender_label
from hospark.plans import audit as A
from hospark.plans import doctors as D
from hospark.plans import revenue as R
from hospark.sources.tables import read_table
from hospark.streaming import deletions as XS
from hospark.streaming import mail as MS


def test_care_setting_and_class_label(spark):
    rows = [(" a ",), ("A-Ayaktan",), ("AYAKTAN",), ("Y-yatan",), ("y",), ("G-Günübirlik",), ("",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(care_setting("t")).collect()]
    assert got == ["outpatient", "outpatient", "outpatient", "inpatient", "inpatient", "other", "other", "other"]
    labels = spark.createDataFrame([(1,), (7,), (None,)], "c int").select(class_label("c")).collect()
    assert [r[0] for r in labels] == [config.CLASS_LABELS[1], config.OTHER_CLASS_LABEL, config.OTHER_CLASS_LABEL]


def test_safe_key_and_sender_label(spark):
    df = spark.createDataFrame([("A/B\\C..d Şirkət MMC, ltd." + "x" * 40, "Ad", "a@x"), ("q", "", "b@x")],
                               "k string, n string, a string")
    r = df.select(safe_key("k").alias("k"), sender_label("n", "a").alias("s")).collect()
    assert r[0].k.startswith("A_B_C..d Şirkət MMC_ ltd.") and len(r[0].k) == 31
    assert r[0].s == "Ad <a@x>" and r[1].s == "b@x"


def test_search_staff_is_literal_and_case_blind(spark):
    # Made-up staff rows for the search test.
    staff = spark.createDataFrame(
        [(1, "D00001", "Əli", "Həsənzadə"), (2, "d00002", "Ayşə", None), (3, None, "100%", "Test_x"),
         (4, "D00004", None, None)],
        "staff_id long, staff_code string, first_name string, last_name string")

    def ids(text):
        return sorted(r.staff_id for r in D.search_staff(staff, text).collect())

    assert ids("  zadə ") == [1]
    assert ids("D00002") == [2]
    assert ids("%") == [3] and ids("_") == [3]
    assert ids("   ") == []
    assert D.search_staff(staff, "ayşə").first().doctor_name == "Ayşə "


def test_bot_window_falls_back_to_180_days():
    assert D.window_bounds(dt.datetime(2025, 6, 30, 15, 0), 90) == (dt.date(2025, 4, 1), dt.date(2025, 6, 30))
    assert D.window_bounds(dt.date(2025, 6, 30), 7) == (dt.date(2025, 1, 1), dt.date(2025, 6, 30))


def test_all_leaderboards_equal_one_at_a_time(spark, sf001):
    lines, staff = read_table(spark, sf001, "service_lines"), read_table(spark, sf001, "staff")
    as_of = D.last_service_day(lines)
    spec = D.busiest_specialty(staff)
    every = D.leaderboards_all_specialties(lines, staff, as_of, ids=[spec]).toPandas()
    for name, *_ in config.LEADERBOARD_CATEGORIES:
        for w in config.LEADERBOARD_WINDOWS:
            one = D.leaderboard(lines, staff, name, spec, as_of - dt.timedelta(days=w), as_of).toPandas()
            mine = every[(every.category == name) & (every.window_days == w)].sort_values("rank")
            assert list(mine["rank"]) == list(one["rank"])
            assert list(mine.staff_code) == list(one.staff_code)
            assert list(mine.patients) == list(one.total)


def test_leaderboard_keeps_rank_gaps_after_blank_codes(spark):
    # Made-up staff and lines: the blank code ranks first and is removed afterwards.
    staff = spark.createDataFrame([(1, " ", "A", "B", 5), (2, "D2", "C", "D", 5)],
                                  "staff_id long, staff_code string, first_name string, last_name string, "
                                  "specialty_id int")
    lines = spark.createDataFrame(
        [(dt.datetime(2025, 1, 1), "p1", "A-Ayaktan", 1), (dt.datetime(2025, 1, 1), "p2", "A-Ayaktan", 1),
         (dt.datetime(2025, 1, 1), "p3", "A-Ayaktan", 2)],
        "service_ts timestamp_ntz, patient_code string, patient_type string, performer_id long")
    rows = D.leaderboard(lines, staff, "performer_outpatient", 5).collect()
    assert [(r["rank"], r.staff_code, r.outpatients) for r in rows] == [(2, "D2", 1)]


def test_null_payer_money_is_in_no_bucket(spark):
    # Made-up service lines: one line with a null payer, one with the mandatory payer.
    lines = spark.createDataFrame(
        [(dt.datetime(2025, 1, 5), 1, None, 10, "X", 1.0, 100.0, 50.0),
         (dt.datetime(2025, 1, 6), 2, 812, 10, "X", 1.0, 30.0, 20.0)],
        "service_ts timestamp_ntz, visit_id long, payer_id int, department_id int, department_name string, "
        "quantity double, patient_amount double, payer_amount double")
    lines = lines.select(*[F.col(c).cast("decimal(18,2)") if c.endswith("amount") else
                           (F.col(c).cast("decimal(18,3)") if c == "quantity" else F.col(c)) for c in lines.columns])
    r = R.department_revenue(lines).filter("not is_total").first()
    assert r.visits == 2 and float(r.quantity) == 2.0
    assert float(r.self_pay) == 0 and float(r.insured) == 0 and float(r.mandatory) == 50.0


def test_raw_log_tables_feed_the_sweep(spark, tmp_path):
    # Made-up change-log tables whose columns are only known when read.
    a = spark.createDataFrame([("2025-11-04 10:00:00", 7, "ins"), ("2025-11-02 10:00:00", 7, "old"),
                               (None, 8, "no time")], "LOG_DATE string, LOG_USERID int, NOTE string")
    b = spark.createDataFrame([("2025-11-05 09:00:00", "Şəki", 1.5)], "LOG_DATE string, CITY string, V double")
    a.write.parquet(str(tmp_path / "a")), b.write.parquet(str(tmp_path / "b"))
    readers = A.read_logs(spark, {"t.a": str(tmp_path / "a"), "t.b": str(tmp_path / "b"),
                                  "t.missing": str(tmp_path / "nope")})
    out = {r.source_table: r for r in
           A.audit_poll_sweep(readers, str(tmp_path / "s"), str(tmp_path / "o"), spark=spark).collect()}
    assert set(out) == {"t.a", "t.b"} and out["t.a"].rows == 1
    assert '"CITY":"Şəki"' in out["t.b"].payloads[0]
    again = A.audit_poll_sweep(readers, str(tmp_path / "s"), str(tmp_path / "o"), spark=spark).collect()
    assert again == []


def _split_table(spark, sf001, name, tmp_path):
    src = tmp_path / "src" / f"{name}.parquet"
    src.mkdir(parents=True)
    full = read_table(spark, sf001, name)
    first, second = full.randomSplit([0.5, 0.5], seed=3)
    return str(tmp_path / "src"), str(src), full, first, second


def test_daily_deletions_stream_resumes(spark, sf001, tmp_path):
    src_dir, src, full, first, second = _split_table(spark, sf001, "deleted_services", tmp_path)
    for n in ("app_users", "service_catalog"):
        read_table(spark, sf001, n).write.parquet(f"{src_dir}/{n}.parquet")
    first.write.mode("append").parquet(src)
    base = str(tmp_path)
    XS.start_daily_deletions(spark, src_dir, f"{base}/p", f"{base}/ck", available_now=True).awaitTermination()
    second.write.mode("append").parquet(src)
    XS.start_daily_deletions(spark, src_dir, f"{base}/p", f"{base}/ck", available_now=True).awaitTermination()
    XS.start_daily_deletions(spark, src_dir, f"{base}/p", f"{base}/ck", available_now=True).awaitTermination()
    got = XS.daily_deletions(spark, f"{base}/p")
    want = XS.run_daily_deletions_stream(spark, sf001)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_mail_ingest_stream_resumes(spark, sf001, tmp_path):
    src_dir, src, full, first, second = _split_table(spark, sf001, "mail_archive", tmp_path)
    first.write.mode("append").parquet(src)
    base = str(tmp_path)
    MS.start_mail_ingest(spark, src_dir, f"{base}/m", f"{base}/ck", available_now=True).awaitTermination()
    second.write.mode("append").parquet(src)
    MS.start_mail_ingest(spark, src_dir, f"{base}/m", f"{base}/ck", available_now=True).awaitTermination()
    got = MS.parsed_mail(spark, f"{base}/m")
    assert got.count() == full.count() and got.select("path").distinct().count() == full.count()


def test_date_filters_reach_the_scan(spark, sf001):
    lines = read_table(spark, sf001, "service_lines")
    plan = R.department_revenue(lines, "2024-01-01", "2024-02-01")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(service_ts), GreaterThanOrEqual(service_ts" in plan
    assert "ReadSchema: struct<service_ts:timestamp_ntz,visit_id:bigint,payer_id:int" in plan


@pytest.mark.parametrize("run", [R.run_department_revenue, D.run_doctor_activity_export,
                                 D.run_leaderboards_all_specialties, A.run_audit_next_page])
def test_reports_stay_in_the_jvm(spark, sf001, run):
    plan = run(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_bot_range_counts_the_end_day_only_at_midnight(spark):
    # Made-up staff and lines around the end of a window.
    staff = spark.createDataFrame([(1, "D1", "A", "B", 5)],
                                  "staff_id long, staff_code string, first_name string, last_name string, "
                                  "specialty_id int")
    lines = spark.createDataFrame(
        [(dt.datetime(2025, 3, 1, 0, 0), "p1", "A-Ayaktan", 1, None, "Muayene"),
         (dt.datetime(2025, 3, 1, 0, 1), "p2", "A-Ayaktan", 1, None, "Muayene"),
         (dt.datetime(2025, 2, 1, 0, 0), "p3", "Y-Yatan", 1, None, "Muayene"),
         (dt.datetime(2025, 1, 31, 23, 59), "p4", "Y-Yatan", 1, None, "Muayene")],
        "service_ts timestamp_ntz, patient_code string, patient_type string, performer_id long, "
        "referrer_id long, service_group string")
    rows = D.doctor_monthly_patients(lines, staff, ["D1"], "performer", "2025-02-01", "2025-03-01").collect()
    got = {(r.month, r.outpatients, r.inpatients) for r in rows}
    assert got == {(dt.date(2025, 2, 1), 0, 1), (dt.date(2025, 3, 1), 1, 0)}


def test_repartitioning_changes_nothing(spark, sf001):
    lines = read_table(spark, sf001, "service_lines")
    staff = read_table(spark, sf001, "staff")
    from tests.compare import rows_of, same_rows
    for build in (lambda l: R.department_revenue(l), lambda l: D.doctor_activity_export(l, staff)):
        a, b = build(lines), build(lines.repartition(7, "visit_id"))
        # Sums of doubles may differ in the last bits when added in another order.
        assert same_rows(rows_of(a)[1], rows_of(b)[1])


def _jvm_only_runners():
    from hospark.plans import deletions as X
    from hospark.plans import stock as S
    found = []
    for module in (R, S, D, X, A):
        for name in dir(module):
            writes = ("workbook" in name or "export" in name
                      or name in ("run_audit_poll_sweep", "run_audit_cursor_advance",
                                  "run_audit_change_digest", "run_deletion_alert_outbox"))
            fn = getattr(module, name)
            if name.startswith("run_") and not writes and getattr(fn, "__module__", "") == module.__name__:
                found.append(fn)
    return found


@pytest.mark.parametrize("run", _jvm_only_runners(), ids=lambda f: f.__name__)
def test_every_table_report_plans_without_python(spark, sf001, run):
    plan = run(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan and "MapInArrow" not in plan


def test_azerbaijani_month_labels(spark):
    from hospark.functions import month_label
    df = spark.createDataFrame([(dt.date(2024, m, 1),) for m in (1, 6, 7, 12)], "m date")
    assert [r[0] for r in df.select(month_label("m")).collect()] == [
        "Yanvar 2024", "İyun 2024", "İyul 2024", "Dekabr 2024"]
