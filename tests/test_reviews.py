"""Stock costs, debts, readmissions, doctors' contributions and deletion reviews."""

import datetime as dt

import pytest

from hospark.plans import deletion_review, patients, staffing, stock_cost
from tests.compare import assert_same

REPORTS = [
    (stock_cost.run_fifo_issue_cost, stock_cost.FIFO_ISSUE_COST_SQL),
    (patients.run_patient_debts, patients.PATIENT_DEBTS_SQL),
    (patients.run_inpatient_readmissions, patients.INPATIENT_READMISSIONS_SQL),
    (staffing.run_doctor_contribution, staffing.DOCTOR_CONTRIBUTION_SQL),
    (staffing.run_doctor_last_activity, staffing.DOCTOR_LAST_ACTIVITY_SQL),
    (deletion_review.run_deletions_reentered, deletion_review.DELETIONS_REENTERED_SQL),
    (deletion_review.run_unusual_deletions, deletion_review.UNUSUAL_DELETIONS_SQL),
]


@pytest.mark.parametrize("run, sql", REPORTS)
def test_matches_sql(spark, sf001, duck001, run, sql):
    assert_same(run(spark, sf001), duck001, sql)


@pytest.mark.parametrize("run, sql", REPORTS)
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, run, sql):
    assert_same(run(spark, odd_dir), duck_odd, sql)


def test_first_units_received_are_issued_first(spark):
    at = lambda month, day: dt.datetime(2024, month, day)
    receipts = spark.createDataFrame(
        [("gauze", "a", at(1, 1), 2.0, 10.0, 1.0, 1, 2), ("gauze", "b", at(1, 1), 3.0, 10.0, 1.0, 1, 2),
         ("gauze", "c", at(5, 1), 8.0, 5.0, 2.0, 1, 2)],
        "item_name string, voucher_code string, receipt_ts timestamp_ntz, unit_price double, quantity double, "
        "unit_factor double, form_type int, warehouse_id int")
    issues = spark.createDataFrame(
        [("gauze", at(2, 1), 2, 15.0, 1.0), ("gauze", at(3, 1), 2, 8.0, None), ("gauze", at(4, 1), 3, 9.0, 2.0),
         ("swab", at(4, 1), 2, 1.0, None)],
        "item_name string, issue_ts timestamp_ntz, form_type int, quantity double, cost_amount double")
    for name in ("unit_price", "quantity", "unit_factor"):
        receipts = receipts.withColumn(name, receipts[name].cast("decimal(18,3)"))
    issues = issues.withColumn("quantity", issues.quantity.cast("decimal(18,3)"))
    got = {(r.item_name, r.month.month): (float(r.uncovered), r.fifo_cost)
           for r in stock_cost.fifo_issue_cost(receipts, issues).collect()}
    # 10 units at 2, 10 at 3, then 10 at 4.
    assert got == {("gauze", 2): (0.0, 35.0), ("gauze", 3): (0.0, 27.0), ("gauze", 4): (2.0, 28.0), ("swab", 4): (1.0, 0.0)}
