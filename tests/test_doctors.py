import datetime as dt
import re

import pytest

from hospark.plans import doctors as D
from hospark.session import materialize
from hospark.sources.tables import SCHEMAS, read_table
from tests.compare import assert_same

CASES = [
    ("doctor_monthly_patients", D.run_doctor_monthly_patients, D.DOCTOR_MONTHLY_PATIENTS_SQL),
    ("doctor_monthly_lab_referrals", D.run_doctor_monthly_lab_referrals, D.DOCTOR_MONTHLY_LAB_REFERRALS_SQL),
    ("doctor_activity_export", D.run_doctor_activity_export, D.DOCTOR_ACTIVITY_EXPORT_SQL),
    ("doctor_monthly_activity_all", D.run_doctor_monthly_activity_all, D.DOCTOR_MONTHLY_ACTIVITY_ALL_SQL),
    ("doctor_comparison", D.run_doctor_comparison, D.DOCTOR_COMPARISON_SQL),
    ("specialty_activity", D.run_specialty_activity, D.SPECIALTY_ACTIVITY_SQL),
    ("specialty_series", D.run_specialty_series, D.SPECIALTY_SERIES_SQL),
    ("top_performers_outpatient", D.run_top_performers_outpatient, D.TOP_PERFORMERS_OUTPATIENT_SQL),
    ("top_performers_inpatient", D.run_top_performers_inpatient, D.TOP_PERFORMERS_INPATIENT_SQL),
    ("top_referrers_outpatient", D.run_top_referrers_outpatient, D.TOP_REFERRERS_OUTPATIENT_SQL),
    ("top_referrers_inpatient", D.run_top_referrers_inpatient, D.TOP_REFERRERS_INPATIENT_SQL),
    ("top_lab_referrers_outpatient", D.run_top_lab_referrers_outpatient, D.TOP_LAB_REFERRERS_OUTPATIENT_SQL),
    ("top_lab_referrers_inpatient", D.run_top_lab_referrers_inpatient, D.TOP_LAB_REFERRERS_INPATIENT_SQL),
    ("bot_leaderboard_request", D.run_bot_leaderboard_request, D.BOT_LEADERBOARD_REQUEST_SQL),
    ("leaderboards_all_specialties", D.run_leaderboards_all_specialties, D.LEADERBOARDS_ALL_SPECIALTIES_SQL),
    ("top_doctor_trend", D.run_top_doctor_trend, D.TOP_DOCTOR_TREND_SQL),
    ("doctor_activity_by_class", D.run_doctor_activity_by_class, D.DOCTOR_ACTIVITY_BY_CLASS_SQL),
    ("doctor_activity_matrix", D.run_doctor_activity_matrix, D.DOCTOR_ACTIVITY_MATRIX_SQL),
    ("doctor_activity_workbook", D.run_doctor_activity_workbook, D.DOCTOR_ACTIVITY_WORKBOOK_SQL),
    ("search_staff", D.run_search_staff, D.SEARCH_STAFF_SQL),
    ("list_specialties", D.run_list_specialties, D.LIST_SPECIALTIES_SQL),
]


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, duck001, name, run, sql):
    assert_same(run(spark, sf001), duck001, sql)


@pytest.mark.parametrize("name,run,sql", CASES[:8] + CASES[16:19], ids=[c[0] for c in CASES[:8] + CASES[16:19]])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, name, run, sql):
    assert_same(run(spark, odd_dir), duck_odd, sql)


def table(spark, name, *rows):
    """A source table of the given rows, each a dict of its known columns."""
    return spark.createDataFrame([tuple(r.get(c) for c in SCHEMAS[name].names) for r in rows], SCHEMAS[name])


def test_activity_of_shared_and_repeated_staff(spark):
    # Made-up staff: 1 and 2 are alike in every text, 3 is on file under two names, 4 has no code and its specialty no name.
    names = [(1, "D1", "Ada", 7), (2, "D1", "Ada", 7), (3, "D3", "Eli", 7), (3, "D3", "Ela", 7), (3, "D3", "Ela", 7), (4, None, None, 8)]
    staff = table(spark, "staff", *[{"staff_id": i, "staff_code": c, "first_name": n, "specialty_id": s} for i, c, n, s in names])
    specialties = table(spark, "specialties", {"specialty_id": 7, "specialty_name": "Eye"}, {"specialty_id": 8})
    lines = [(1, "p1"), (2, "p1"), (2, "p2"), (3, "p1"), (3, None), (4, "p1"), (4, "p1"), (5, "p1"), (None, "p1")]
    lines = table(spark, "service_lines", *[{"service_ts": dt.datetime(2024, 1, 5), "performer_id": i, "patient_code": p} for i, p in lines])
    found = D.doctor_activity_by_class(lines, staff, specialties).collect()
    assert sorted((str(r.staff_code), str(r.specialty_name), r.doctor_name, r.patients) for r in found) == [
        ("D1", "Eye", "Ada ", 2), ("D3", "Eye", "Ela ", 1), ("D3", "Eye", "Eli ", 1), ("None", "None", " ", 1)]


def test_activity_shuffles_lines_without_texts_of_doctors(spark, sf001):
    tables = [read_table(spark, sf001, n) for n in ("service_lines", "staff", "specialties")]
    plan = D.doctor_activity_by_class(*tables)._jdf.queryExecution().executedPlan().toString()
    shuffles = re.findall(r"Exchange hashpartitioning\((.*)", plan)
    assert sum("patient_code" in s for s in shuffles) == 1
    assert not any("doctor_name" in s for s in shuffles if "month" in s)
    assert not any(s.startswith("staff_id") for s in shuffles)


def test_numbers_of_doctors_reach_the_activity_without_a_shuffle(spark, sf001):
    tables = [read_table(spark, sf001, n) for n in ("service_lines", "staff", "specialties")]
    numbered = D.number_doctors(materialize(D.doctor_activity_by_class(*tables, "2024-01-01", "2024-02-01")))
    plan = numbered._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_numbering_of_missing_and_repeated_texts(spark):
    # Made-up doctors: setting, code, specialty and name.
    doctors = [("in", "D2", None, "Ada"), ("in", "D2", "Eye", "Ada"), ("in", "D1", "Eye", "Eli"), ("in", "D1", "Eye", "Eli"),
               ("in", None, "Eye", "Ela"), ("out", "D2", None, "Ada")]
    rows = spark.createDataFrame(doctors, "setting string, staff_code string, specialty_name string, doctor_name string")
    found = [(*r[:4], r.row_no) for r in D.number_doctors(rows).collect()]
    assert sorted(found, key=str) == sorted([(*d, n) for d, n in zip(doctors, [3, 2, 1, 1, None, 1])], key=str)
