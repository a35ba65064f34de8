"""The month-end refresh: stored months are replaced, others stay."""

import datetime as dt
import os

from hospark.plans import refresh, stock
from hospark.sources.tables import read_table

TABLES = ("service_lines", "visits", "staff", "specialties", "earning_lines", "stock_issues", "stock_receipts")


def stored(spark, path):
    """All rows of all stored reports, as text."""
    return {name: sorted(map(str, spark.read.parquet(f"{path}/{name}").collect())) for name in os.listdir(path)}


def test_month_by_month_equals_one_run(spark, sf001, tmp_path):
    tables = [read_table(spark, sf001, n) for n in TABLES]
    whole, parts = str(tmp_path / "whole"), str(tmp_path / "parts")
    summary = refresh.monthly_reports_refresh(*tables, whole, "2024-01-01", "2024-03-01").collect()
    for start, end in [("2024-02-01", "2024-03-01"), ("2024-01-01", "2024-02-01"), ("2024-02-01", "2024-03-01")]:
        refresh.monthly_reports_refresh(*tables, parts, start, end)
    assert stored(spark, whole) == stored(spark, parts)
    assert {(r.month, r.report): r.rows for r in summary} == {
        (m, name): spark.read.parquet(f"{whole}/{name}/month={m}").count()
        for m in (dt.date(2024, 1, 1), dt.date(2024, 2, 1)) for name in refresh.AMOUNTS}
    ledger = stock.supplier_receipt_ledger(tables[-1], "2024-02-01", "2024-03-01")
    february = spark.read.parquet(f"{whole}/supplier_receipt_ledger/month=2024-02-01")
    assert sorted(map(str, ledger.collect())) == sorted(map(str, february.select(ledger.columns).collect()))


def test_a_month_without_data_is_emptied(spark, sf001, tmp_path):
    tables = [read_table(spark, sf001, n) for n in TABLES]
    refresh.monthly_reports_refresh(*tables, str(tmp_path), "2024-01-01", "2024-03-01")
    before = stored(spark, tmp_path)
    empty = [t.limit(0) for t in tables]
    rows = refresh.monthly_reports_refresh(*empty, str(tmp_path), "2024-02-01", "2024-03-01").collect()
    assert len(rows) == 7 and {r.rows for r in rows} == {0}
    assert {r.report for r in rows if r.amount is None} == {"doctor_activity_by_class"}
    after = stored(spark, tmp_path)
    assert {n: [r for r in rows if "date(2024, 1, 1)" in r] for n, rows in before.items()} == after
