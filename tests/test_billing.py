import datetime as dt

import pytest

from hospark.plans import audit, billing, deletions
from hospark.sources.tables import read_table
from tests.compare import assert_same

REPORTS = [
    (billing.run_visit_bills, billing.VISIT_BILLS_SQL),
    (billing.run_referral_flows, billing.REFERRAL_FLOWS_SQL),
    (deletions.run_deleted_services_by_log_day, deletions.DELETED_SERVICES_BY_LOG_DAY_SQL),
    (audit.run_audit_changes_by_user, audit.AUDIT_CHANGES_BY_USER_SQL),
]


@pytest.mark.parametrize("run, sql", REPORTS)
def test_matches_sql(spark, sf001, duck001, run, sql):
    assert_same(run(spark, sf001), duck001, sql)


@pytest.mark.parametrize("run, sql", REPORTS)
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, run, sql):
    assert_same(run(spark, odd_dir), duck_odd, sql)


def test_flows_count_missing_shared_and_repeated_ids(spark):
    # Made-up lines: referrer, performer, patient, visit and patient amount.
    rows = [(1, 2, "a", 10, 5), (1, 2, "a", 10, 5), (1, 2, "b", 10, 1), (1, 2, "a", 11, None), (1, 2, None, 12, 1), (1, 2, "c", None, 1),
            (2, 2, None, None, 3), (1, 3, "a", 10, 1), (3, 3, "a", 10, 1), (9, 1, "a", 10, 1), (None, 1, "a", 10, 1)]
    lines = spark.createDataFrame([(dt.datetime(2024, 1, 5), *r) for r in rows],
                                  "service_ts timestamp_ntz, referrer_id long, performer_id long, patient_code string, visit_id long, amount int")
    lines = lines.selectExpr("*", "cast(amount as decimal(18,2)) as patient_amount", "cast(null as decimal(18,2)) as payer_amount")
    # Staff row 3 is stored twice, so its flows appear once per stored row and role.
    staff = spark.createDataFrame([(i, "Ada", None) for i in (1, 2, 3, 3)], "staff_id long, first_name string, last_name string")
    found = billing.referral_flows(lines, staff).collect()
    assert sorted((r.referrer_id, r.performer_id, r.patients, r.visits, int(r.amount)) for r in found) == [
        (1, 2, 3, 3, 13), *[(1, 3, 1, 1, 1)] * 2, (2, 2, 0, 0, 3), *[(3, 3, 1, 1, 1)] * 4]


def test_flows_shuffle_lines_once_and_counts_once(spark, sf001):
    flows = billing.referral_flows(read_table(spark, sf001, "service_lines"), read_table(spark, sf001, "staff"))
    plan = flows._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(") == 2 and "Expand" not in plan
