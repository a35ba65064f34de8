"""Jobs that write outputs: what they write and that their parts reconcile."""

import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException

from hospark.plans import doctors as D
from hospark.plans import mail as P
from hospark.sources.tables import read_table


def test_keyword_export_counts_reconcile(spark, sf001, tmp_path):
    out = str(tmp_path / "kw")
    rows = P.keyword_mail_export(read_table(spark, sf001, "mail_archive"), out).toPandas()
    senders = spark.read.parquet(f"{out}/sender_counts").toPandas()
    months = spark.read.parquet(f"{out}/month_counts").toPandas()
    month_senders = spark.read.parquet(f"{out}/month_sender_counts").toPandas()
    assert senders.messages.sum() == len(rows)
    assert months.messages.sum() == rows.sent_at.notna().sum() == month_senders.messages.sum()


def test_activity_workbook_writes_a_matrix_per_setting(spark, sf001, tmp_path):
    t = [read_table(spark, sf001, n) for n in ("service_lines", "staff", "specialties")]
    out = str(tmp_path / "wb")
    rows = D.doctor_activity_workbook(*t, out, "2024-01-01", "2024-04-01").toPandas()
    settings = sorted(d.split("=", 1)[1] for d in os.listdir(out) if d.startswith("setting="))
    assert settings == sorted(rows[rows.row_no.notna()].setting.unique())
    matrix = spark.read.parquet(out).toPandas()
    assert len(matrix) == len(rows[rows.row_no.notna()][["setting", "row_no", "month"]].drop_duplicates())
    cells = [c for c in matrix.columns if c.startswith("patients|")]
    assert matrix[cells].to_numpy().sum() == rows[rows.row_no.notna()].patients.sum()
    with pytest.raises(AnalysisException):
        D.doctor_activity_workbook(*t, out, "2024-01-01", "2024-04-01")


def test_leaderboard_export_writes_its_results(spark, sf001, tmp_path):
    lines, staff = read_table(spark, sf001, "service_lines"), read_table(spark, sf001, "staff")
    index = {r.result: r.path for r in D.doctor_leaderboard_export(
        lines, staff, "performer_outpatient", D.busiest_specialty(staff), str(tmp_path / "exp")).collect()}
    assert set(index) == {"leaderboard", "monthly_counts", "crosstab"}
    board = spark.read.parquet(index["leaderboard"])
    counts = spark.read.parquet(index["monthly_counts"])
    codes = {r.staff_code for r in board.collect()}
    staff_codes = {r.staff_id: r.staff_code for r in staff.collect()}
    assert {staff_codes[r.staff_id] for r in counts.select("staff_id").distinct().collect()} <= codes


@pytest.mark.parametrize("run", [P.run_task_mail, P.run_mail_daily_digest, P.run_keyword_mail,
                                 P.run_read_task_sheets, P.run_ingest_mail_archive])
def test_mail_reports_run_on_odd_tables(spark, odd_dir, run):
    assert run(spark, odd_dir).count() > 0


@pytest.mark.parametrize("build", [D.doctor_month_crosstab, D.doctor_month_crosstab_exclusive])
def test_crosstab_margins_add_up(spark, sf001, build):
    lines, staff = read_table(spark, sf001, "service_lines"), read_table(spark, sf001, "staff")
    wide = build(lines, staff, D.coded_staff(staff), "2024-01-01", "2024-06-30").toPandas()
    months = [c for c in wide.columns if c[:2] == "20"]
    assert months == sorted(months) and len(months) == 6
    assert (wide[months].sum(axis=1) == wide.total).all()
    for (_, _), g in wide.groupby(["role", "setting"]):
        detail, total = g[~g.is_total], g[g.is_total]
        assert len(total) == 1
        assert (detail[months + ["total"]].sum() == total[months + ["total"]].iloc[0]).all()


def test_crosstab_cells(spark):
    day = dt.datetime(2024, 1, 5)
    # Doctor 7 sees two outpatients and one inpatient in January, and one inpatient and an outpatient later.
    seen = [(day, "p1", "Ayaktan"), (day, "p1", "Ayaktan"), (day, "p2", "Ayaktan"), (day, "p3", "Yatan"),
            (day.replace(month=2), "p3", "Yatan"), (day.replace(month=3), "p4", "Ayaktan")]
    lines = (spark.createDataFrame(seen, "service_ts timestamp_ntz, patient_code string, patient_type string")
             .selectExpr("*", "'x' AS service_group", "7L AS performer_id", "CAST(NULL AS LONG) AS referrer_id"))
    staff = spark.createDataFrame([(7, "C7", 1, "Ada", "Li")],
                                  "staff_id long, staff_code string, specialty_id int, first_name string, last_name string")

    def cells(build):
        rows = build(lines, staff).collect()
        assert len(rows) == 4 and {r.doctor_name for r in rows if r.is_total} == {None}
        return {r.series: (r["2024-01"], r["2024-02"], r["2024-03"], r.total) for r in rows}

    assert cells(D.doctor_month_crosstab) == {"performer - OUTPATIENT": (2, 0, 1, 3), "performer - INPATIENT": (1, 1, 0, 2)}
    # A month with outpatients does not count its inpatients.
    assert cells(D.doctor_month_crosstab_exclusive) == {
        "performer - OUTPATIENT": (2, 0, 1, 3), "performer - INPATIENT": (0, 1, 0, 1)}


def test_one_category_series_is_a_slice_of_all(spark, sf001):
    t = [read_table(spark, sf001, n) for n in ("service_lines", "staff", "specialties")]
    spec = D.busiest_specialty(t[1])
    every = D.specialty_series(*t, spec, "all").filter("category = 'referrer_inpatient'").toPandas()
    one = D.specialty_series(*t, spec, "referrer_inpatient").toPandas()
    key = ["month", "doctor_name"]
    a = every.sort_values(key).reset_index(drop=True)
    b = one.sort_values(key).reset_index(drop=True)
    assert a.equals(b)
