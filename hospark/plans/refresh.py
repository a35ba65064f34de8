"""The month-end job: recomputes every table report for chosen months and stores it split by month."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hospark.plans import doctors, revenue, stock
from hospark.session import materialize, run_dir
from hospark.sinks import replace_months
from hospark.sources.tables import read_table

# The columns whose sum is a report's amount.
AMOUNTS = {
    "warehouse_drug_revenue": ["gross"],
    "department_revenue": ["self_pay", "insured", "mandatory"],
    "department_paid_services": ["amount"],
    "warehouse_paid_issues": ["amount"],
    "doctor_earnings": ["amount"],
    "supplier_receipt_ledger": ["amount"],
    "doctor_activity_by_class": [],
}


def _amounts(report: DataFrame, name: str) -> DataFrame:
    """Rows and amount of one report per month; total rows count as rows only."""
    amount = F.lit(None)
    if AMOUNTS[name]:
        parts = reduce(lambda a, b: a + b, [F.coalesce(F.col(c), F.lit(0)) for c in AMOUNTS[name]])
        amount = F.coalesce(F.sum(F.when(~F.col("is_total"), parts)), F.lit(0))
    return report.groupBy("month").agg(F.count(F.lit(1)).alias("rows"), amount.cast("decimal(38,2)").alias("amount")).select(
        "month", F.lit(name).alias("report"), "rows", "amount")


def monthly_reports_refresh(service_lines: DataFrame, visits: DataFrame, staff: DataFrame, specialties: DataFrame,
                            earning_lines: DataFrame, stock_issues: DataFrame, stock_receipts: DataFrame, path: str,
                            start=None, end=None) -> DataFrame:
    """Recomputes seven reports for the months from ``start`` up to, not including, ``end``
    (first days of months) and replaces just these months under ``path``.

    Each fact table is read once per report, whatever the number of months. An
    open side ends at the first or last month with data. Running the job again,
    or month by month in any order, leaves the same stored reports. Returns the number of
    rows and the amount per month and report; a month without data has 0 rows.
    """
    reports = {
        "warehouse_drug_revenue": revenue.warehouse_drug_revenue(stock_issues, visits, start, end),
        "department_revenue": revenue.department_revenue(service_lines, start, end),
        "department_paid_services": stock.department_paid_services(service_lines, start, end),
        "warehouse_paid_issues": stock.warehouse_paid_issues(stock_issues, start, end),
        "doctor_earnings": stock.doctor_earnings(earning_lines, start, end),
        "supplier_receipt_ledger": stock.supplier_receipt_ledger(stock_receipts, start, end, monthly=True),
        "doctor_activity_by_class": doctors.doctor_activity_by_class(service_lines, staff, specialties, start, end),
    }
    with ThreadPoolExecutor(max_workers=4) as pool:
        reports = dict(zip(reports, pool.map(materialize, reports.values())))
        found = materialize(reduce(DataFrame.unionByName, [_amounts(df, name) for name, df in reports.items()]))
        first, last = found.agg(F.min("month"), F.max("month")).first()
        start = start or first
        end = end or (last and last + dt.timedelta(days=1))
        months = revenue.month_starts(start, end) if start and end else []
        list(pool.map(lambda item: replace_months(item[1], months, f"{path.rstrip('/')}/{item[0]}"), reports.items()))
    grid = service_lines.sparkSession.createDataFrame(
        [(m, name, None if not AMOUNTS[name] else 0) for m in months for name in reports],
        "month date, report string, nothing int")
    return (grid.join(found, ["month", "report"], "left")
            .select("month", "report", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                    F.coalesce("amount", "nothing").cast("decimal(38,2)").alias("amount")))


def run_monthly_reports_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    names = ("service_lines", "visits", "staff", "specialties", "earning_lines", "stock_issues", "stock_receipts")
    return monthly_reports_refresh(*[read_table(spark, source_dir, n) for n in names],
                                   run_dir(spark, "monthly_reports_refresh"))
