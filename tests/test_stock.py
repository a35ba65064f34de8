import os

import pytest
from pyspark.errors import AnalysisException

from hospark.plans import stock as S
from hospark.sources.tables import read_table
from tests.compare import assert_same

CASES = [
    ("department_paid_services", S.run_department_paid_services, S.DEPARTMENT_PAID_SERVICES_SQL),
    ("warehouse_paid_issues", S.run_warehouse_paid_issues, S.WAREHOUSE_PAID_ISSUES_SQL),
    ("doctor_earnings", S.run_doctor_earnings, S.DOCTOR_EARNINGS_SQL),
    ("supplier_receipt_ledger", S.run_supplier_receipt_ledger, S.SUPPLIER_RECEIPT_LEDGER_SQL),
    ("stock_item_movements", S.run_stock_item_movements, S.STOCK_ITEM_MOVEMENTS_SQL),
    ("paid_services_workbook", S.run_paid_services_workbook, S.PAID_SERVICES_WORKBOOK_SQL),
    ("stock_issue_workbook", S.run_stock_issue_workbook, S.STOCK_ISSUE_WORKBOOK_SQL),
    ("earnings_workbook", S.run_earnings_workbook, S.EARNINGS_WORKBOOK_SQL),
    ("supplier_ledger_workbook", S.run_supplier_ledger_workbook, S.SUPPLIER_LEDGER_WORKBOOK_SQL),
]


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, duck001, name, run, sql):
    assert_same(run(spark, sf001), duck001, sql)


@pytest.mark.parametrize("name,run,sql", CASES[:5], ids=[c[0] for c in CASES[:5]])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, name, run, sql):
    assert_same(run(spark, odd_dir), duck_odd, sql)


def test_one_pass_equals_month_by_month(spark, sf001):
    lines = read_table(spark, sf001, "service_lines")
    whole = S.department_paid_services(lines, "2024-01-01", "2024-04-01")
    parts = None
    for a, b in [("2024-01-01", "2024-02-01"), ("2024-02-01", "2024-03-01"), ("2024-03-01", "2024-04-01")]:
        p = S.department_paid_services(lines, a, b)
        parts = p if parts is None else parts.unionByName(p)
    assert whole.exceptAll(parts).count() == 0 and parts.exceptAll(whole).count() == 0


def test_subtotals_equal_their_lines(spark, sf001):
    ledger = S.run_supplier_receipt_ledger(spark, sf001).toPandas()
    for supplier, g in ledger.groupby("supplier_name"):
        detail = g[~g.is_total]
        total = g[g.is_total]
        assert len(total) == 1
        assert list(detail.line_no.sort_values()) == list(range(1, len(detail) + 1))
        assert total.quantity.iloc[0] == detail.quantity.sum()


def test_workbook_writes_one_output_per_month_and_keeps_existing(spark, sf001, tmp_path):
    lines = read_table(spark, sf001, "service_lines")
    path = str(tmp_path / "paid")
    result = S.paid_services_workbook(lines, path, "2024-01-01", "2024-03-01")
    months = sorted(d for d in os.listdir(path) if d.startswith("month="))
    assert months == ["month=2024-01-01", "month=2024-02-01"]
    assert spark.read.parquet(path).count() == result.count()
    with pytest.raises(AnalysisException):
        S.paid_services_workbook(lines, path, "2024-01-01", "2024-03-01")
    S.paid_services_workbook(lines, path, "2024-01-01", "2024-02-01", overwrite=True)


def test_ledger_workbook_keys_are_path_safe(spark, sf001, tmp_path):
    path = str(tmp_path / "ledger")
    out = S.supplier_ledger_workbook(read_table(spark, sf001, "stock_receipts"), path).toPandas()
    assert out.output_key.str.len().max() <= 31
    assert not out.output_key.str.contains("/").any()
    assert not out.output_key.str.contains(r"\.\.", regex=True).any()
    for d in os.listdir(path):
        assert os.path.realpath(os.path.join(path, d)).startswith(os.path.realpath(path))
