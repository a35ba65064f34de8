"""Paid services, paid stock issues, doctor earnings and the supplier receipt ledger,
plus the monthly jobs that write them split by month or supplier.

All ranges are half-open; ``None`` leaves a side open. One pass over the
fact table serves any number of months: the month is a grouping key, and the
per-month outputs are partitions of one write.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hospark import config
from hospark.functions import in_period, month_start, safe_key, sum_if, sum_or_zero
from hospark.operators import with_totals
from hospark.session import materialize, run_dir
from hospark.sinks import write_split
from hospark.sources.tables import read_table

PAID_SERVICES_COLUMNS = ["month", "department_id", "department_name", "is_total", "visits", "quantity", "amount"]
PAID_ISSUES_COLUMNS = ["month", "warehouse_name", "is_total", "visits", "amount", "cost", "package_amount"]
EARNINGS_COLUMNS = ["month", "doctor_name", "department_name", "is_total", "visits", "amount", "self_pay",
                    "insured", "earning"]
LEDGER_COLUMNS = ["supplier_name", "is_total", "line_no", "voucher_code", "item_name", "lot_no", "unit_name",
                  "receipt_ts", "unit_price", "quantity", "issued", "amount", "remaining"]


def department_paid_services(service_lines: DataFrame, start=None, end=None,
                             status: str = config.PAID_STATUS) -> DataFrame:
    """Paid lines per month and department; ``amount`` is the patient's share only.

    The status must match exactly: a trailing blank or another case is unpaid.
    """
    lines = service_lines.filter(in_period("service_ts", start, end) & (F.col("payment_status") == status))
    detail = (lines.groupBy(month_start("service_ts").alias("month"), "department_id", "department_name")
              .agg(F.count_distinct("visit_id").alias("visits"),
                   sum_or_zero("quantity", "decimal(38,3)").alias("quantity"),
                   sum_or_zero("patient_amount").alias("amount")))
    return with_totals(detail, ["month"], ["visits", "quantity", "amount"]).select(*PAID_SERVICES_COLUMNS)


def warehouse_paid_issues(stock_issues: DataFrame, start=None, end=None, status: str = config.PAID_STATUS,
                          form_types=config.ISSUE_FORM_TYPES) -> DataFrame:
    """Paid stock issues per month and warehouse: visits, sales, cost and package amount."""
    issues = stock_issues.filter(in_period("issue_ts", start, end) & (F.col("payment_status") == status)
                                 & F.col("form_type").isin(list(form_types)))
    detail = (issues.groupBy(month_start("issue_ts").alias("month"), "warehouse_name")
              .agg(F.count_distinct("visit_id").alias("visits"),
                   sum_or_zero("sale_amount").alias("amount"),
                   sum_or_zero("cost_amount").alias("cost"),
                   sum_or_zero("package_amount").alias("package_amount")))
    return with_totals(detail, ["month"], ["visits", "amount", "cost", "package_amount"]).select(*PAID_ISSUES_COLUMNS)


def doctor_earnings(earning_lines: DataFrame, start=None, end=None) -> DataFrame:
    """Earnings per month, doctor name and department.

    ``amount`` covers every class, while ``self_pay`` and ``insured`` take the
    class codes '1' and '2' exactly, so ``amount`` can exceed their sum.
    """
    lines = earning_lines.filter(in_period("service_ts", start, end))
    code = F.col("class_code")
    detail = (lines.groupBy(month_start("service_ts").alias("month"), "doctor_name", "department_name")
              .agg(F.count_distinct("visit_id").alias("visits"),
                   sum_or_zero("amount").alias("amount"),
                   sum_if(code == config.SELF_PAY_CLASS, "amount").alias("self_pay"),
                   sum_if(code == config.INSURED_CLASS, "amount").alias("insured"),
                   sum_or_zero("earning").alias("earning")))
    return with_totals(detail, ["month"], ["visits", "amount", "self_pay", "insured", "earning"]).select(
        *EARNINGS_COLUMNS)


LEDGER_KEYS = ["voucher_code", "item_name", "lot_no", "unit_name", "receipt_ts", "unit_price"]


def supplier_receipt_ledger(stock_receipts: DataFrame, start=None, end=None,
                            warehouse: int = config.RECEIPT_WAREHOUSE,
                            form_types=config.RECEIPT_FORM_TYPES, monthly: bool = False) -> DataFrame:
    """Receipt lines summed per supplier and voucher line, numbered, with a subtotal per supplier.

    ``monthly`` gives one such ledger for each month of the period, with a ``month`` column.

    A missing supplier name forms one named "unknown" group. Sums of only
    nulls stay null. ``remaining`` sums ``quantity * unit_factor - issued`` over
    lines where all three are known.
    """
    receipts = stock_receipts.filter(in_period("receipt_ts", start, end)
                                     & (F.col("warehouse_id") == warehouse)
                                     & F.col("form_type").isin(list(form_types)))
    receipts = receipts.withColumn("supplier_name", F.coalesce("supplier_name", F.lit(config.UNKNOWN_SUPPLIER)))
    group = ["month", "supplier_name"] if monthly else ["supplier_name"]
    left = F.col("quantity") * F.col("unit_factor") - F.col("issued_quantity")
    detail = (receipts.withColumn("month", month_start("receipt_ts")).groupBy(*group, *LEDGER_KEYS)
              .agg(F.sum("quantity").cast("decimal(38,3)").alias("quantity"),
                   F.sum("issued_quantity").cast("decimal(38,3)").alias("issued"),
                   F.sum("amount").cast("decimal(38,2)").alias("amount"),
                   F.sum(left).cast("decimal(38,6)").alias("remaining")))
    numbered = number_ledger_lines(materialize(detail), group)
    return with_totals(numbered, group, ["quantity", "issued", "amount", "remaining"]).select(
        *group[:-1], *LEDGER_COLUMNS)


def number_ledger_lines(detail: DataFrame, group: Sequence[str] = ("supplier_name",)) -> DataFrame:
    """``line_no`` from 1 per ``group`` (the supplier, by default) by receipt time, voucher, item, lot, unit and price.

    Lines are numbered within (supplier, receipt day) buckets and shifted by
    the number of the supplier's lines on earlier days, so a supplier holding
    a large share of all lines (such as the unknown one) is numbered by many
    tasks, never one. The receipt time is the first sort key, so the buckets
    keep the order. ``detail`` is read twice and should be materialised.
    """
    order = [F.asc_nulls_last(c) for c in ["receipt_ts", "voucher_code", "item_name", "lot_no", "unit_name",
                                           "unit_price"]]
    day = F.to_date("receipt_ts")
    per_day = detail.groupBy(*group, day.alias("_day")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_day.select(*group, "_day",
                             F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = F.row_number().over(Window.partitionBy(*group, "_day").orderBy(*order))
    bucketed = detail.withColumn("_day", day).withColumn("_within", within)
    # Supplier names are filled and receipt times are always present, so both keys are non-null.
    return (bucketed.join(offsets, [*group, "_day"])
            .withColumn("line_no", (F.col("_offset") + F.col("_within")).cast("int"))
            .drop("_day", "_within", "_offset"))


def stock_item_movements(stock_receipts: DataFrame, stock_issues: DataFrame, warehouse: int = config.RECEIPT_WAREHOUSE,
                         receipt_forms=config.RECEIPT_FORM_TYPES, issue_forms=config.MOVEMENT_FORM_TYPES) -> DataFrame:
    """Monthly statement per item: opening balance, units received, units issued, closing balance.

    Receipts of one warehouse count in units (quantity times unit factor, where
    that is known), issues of all warehouses as they are. Months without a
    receipt or issue of the item have no row. The first opening balance is 0, since
    older stock is unknown, so a balance may be negative.
    """
    none = F.lit(None).cast("decimal(28,6)")
    received = stock_receipts.where((F.col("warehouse_id") == warehouse) & F.col("form_type").isin(list(receipt_forms)))
    issued = stock_issues.where(F.col("form_type").isin(list(issue_forms)))
    months = (received.select("item_name", month_start("receipt_ts").alias("month"),
                              (F.col("quantity") * F.col("unit_factor")).cast("decimal(28,6)").alias("received"),
                              none.alias("issued"))
              .unionByName(issued.select("item_name", month_start("issue_ts").alias("month"), none.alias("received"),
                                         F.col("quantity").cast("decimal(28,6)").alias("issued")))
              .groupBy("item_name", "month")
              .agg(sum_or_zero("received", "decimal(38,6)").alias("received"),
                   sum_or_zero("issued", "decimal(38,6)").alias("issued")))
    change = F.col("received") - F.col("issued")
    closing = F.sum(change).over(Window.partitionBy("item_name").orderBy("month"))
    return months.select("item_name", "month", (closing - change).cast("decimal(38,6)").alias("opening"), "received",
                         F.col("issued").cast("decimal(38,3)").alias("issued"),
                         closing.cast("decimal(38,6)").alias("closing"))


def paid_services_workbook(service_lines: DataFrame, path: str, start=None, end=None,
                           status: str = config.PAID_STATUS, overwrite: bool = False) -> DataFrame:
    """Paid services per department for every month in one pass, written one output per month."""
    result = materialize(department_paid_services(service_lines, start, end, status))
    write_split(result, ["month"], path, overwrite=overwrite, order=["is_total", "department_id"])
    return result


def stock_issue_workbook(stock_issues: DataFrame, path: str, start=None, end=None,
                         status: str = config.PAID_STATUS, form_types=config.ISSUE_FORM_TYPES,
                         overwrite: bool = False) -> DataFrame:
    """Paid stock issues per warehouse for every month in one pass, written one output per month."""
    result = materialize(warehouse_paid_issues(stock_issues, start, end, status, form_types))
    write_split(result, ["month"], path, overwrite=overwrite, order=["is_total", "warehouse_name"])
    return result


def earnings_workbook(earning_lines: DataFrame, path: str, start=None, end=None,
                      overwrite: bool = False) -> DataFrame:
    """Doctor earnings for every month in one pass, one output per month ordered by
    department then doctor, each with its total row."""
    result = materialize(doctor_earnings(earning_lines, start, end))
    write_split(result, ["month"], path, overwrite=overwrite,
                order=["is_total", "department_name", "doctor_name"])
    return result


def supplier_ledger_workbook(stock_receipts: DataFrame, path: str, start=None, end=None,
                             warehouse: int = config.RECEIPT_WAREHOUSE, form_types=config.RECEIPT_FORM_TYPES,
                             overwrite: bool = False) -> DataFrame:
    """The receipt ledger written as one output per path-safe supplier key.

    Keys keep letters, digits, blank, '-', '_' and '.', and are cut to 31
    characters; suppliers whose keys collide share one output. The writer
    refuses to replace existing output unless ``overwrite`` is set, and an
    empty selection writes nothing.
    """
    ledger = supplier_receipt_ledger(stock_receipts, start, end, warehouse, form_types)
    result = materialize(ledger.select(safe_key("supplier_name").alias("output_key"), *LEDGER_COLUMNS))
    if not result.isEmpty():
        write_split(result, ["output_key"], path, overwrite=overwrite,
                    order=["supplier_name", "is_total", "line_no"])
    return result


# ---------------------------------------------------------------- whole-table runs

def run_department_paid_services(spark: SparkSession, source_dir: str) -> DataFrame:
    return department_paid_services(read_table(spark, source_dir, "service_lines"))


def run_warehouse_paid_issues(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse_paid_issues(read_table(spark, source_dir, "stock_issues"))


def run_doctor_earnings(spark: SparkSession, source_dir: str) -> DataFrame:
    return doctor_earnings(read_table(spark, source_dir, "earning_lines"))


def run_supplier_receipt_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    return supplier_receipt_ledger(read_table(spark, source_dir, "stock_receipts"))


def run_stock_item_movements(spark: SparkSession, source_dir: str) -> DataFrame:
    return stock_item_movements(read_table(spark, source_dir, "stock_receipts"),
                                read_table(spark, source_dir, "stock_issues"))


def run_paid_services_workbook(spark: SparkSession, source_dir: str) -> DataFrame:
    return paid_services_workbook(read_table(spark, source_dir, "service_lines"),
                                  run_dir(spark, "paid_services_workbook"))


def run_stock_issue_workbook(spark: SparkSession, source_dir: str) -> DataFrame:
    return stock_issue_workbook(read_table(spark, source_dir, "stock_issues"), run_dir(spark, "stock_issue_workbook"))


def run_earnings_workbook(spark: SparkSession, source_dir: str) -> DataFrame:
    return earnings_workbook(read_table(spark, source_dir, "earning_lines"), run_dir(spark, "earnings_workbook"))


def run_supplier_ledger_workbook(spark: SparkSession, source_dir: str) -> DataFrame:
    return supplier_ledger_workbook(read_table(spark, source_dir, "stock_receipts"),
                                    run_dir(spark, "supplier_ledger_workbook"))


# ---------------------------------------------------------------- expected-result SQL
# DuckDB SQL over the stored tables stating what the whole-table runs return.

DEPARTMENT_PAID_SERVICES_SQL = """
WITH detail AS (
  SELECT CAST(date_trunc('month', service_ts) AS DATE) AS month, department_id, department_name,
         CAST(COUNT(DISTINCT visit_id) AS BIGINT) AS visits,
         CAST(COALESCE(SUM(quantity), 0) AS DECIMAL(38,3)) AS quantity,
         CAST(COALESCE(SUM(patient_amount), 0) AS DECIMAL(38,2)) AS amount
  FROM service_lines WHERE payment_status = '*Ödenmis' GROUP BY 1, 2, 3)
SELECT month, department_id, department_name, FALSE AS is_total, visits, quantity, amount FROM detail
UNION ALL
SELECT month, NULL, NULL, TRUE, CAST(SUM(visits) AS BIGINT), CAST(SUM(quantity) AS DECIMAL(38,3)),
       CAST(SUM(amount) AS DECIMAL(38,2))
FROM detail GROUP BY month
"""

WAREHOUSE_PAID_ISSUES_SQL = """
WITH detail AS (
  SELECT CAST(date_trunc('month', issue_ts) AS DATE) AS month, warehouse_name,
         CAST(COUNT(DISTINCT visit_id) AS BIGINT) AS visits,
         CAST(COALESCE(SUM(sale_amount), 0) AS DECIMAL(38,2)) AS amount,
         CAST(COALESCE(SUM(cost_amount), 0) AS DECIMAL(38,2)) AS cost,
         CAST(COALESCE(SUM(package_amount), 0) AS DECIMAL(38,2)) AS package_amount
  FROM stock_issues WHERE payment_status = '*Ödenmis' AND form_type IN (2) GROUP BY 1, 2)
SELECT month, warehouse_name, FALSE AS is_total, visits, amount, cost, package_amount FROM detail
UNION ALL
SELECT month, NULL, TRUE, CAST(SUM(visits) AS BIGINT), CAST(SUM(amount) AS DECIMAL(38,2)),
       CAST(SUM(cost) AS DECIMAL(38,2)), CAST(SUM(package_amount) AS DECIMAL(38,2))
FROM detail GROUP BY month
"""

DOCTOR_EARNINGS_SQL = """
WITH detail AS (
  SELECT CAST(date_trunc('month', service_ts) AS DATE) AS month, doctor_name, department_name,
         CAST(COUNT(DISTINCT visit_id) AS BIGINT) AS visits,
         CAST(COALESCE(SUM(amount), 0) AS DECIMAL(38,2)) AS amount,
         CAST(COALESCE(SUM(CASE WHEN class_code = '1' THEN amount END), 0) AS DECIMAL(38,2)) AS self_pay,
         CAST(COALESCE(SUM(CASE WHEN class_code = '2' THEN amount END), 0) AS DECIMAL(38,2)) AS insured,
         CAST(COALESCE(SUM(earning), 0) AS DECIMAL(38,2)) AS earning
  FROM earning_lines GROUP BY 1, 2, 3)
SELECT month, doctor_name, department_name, FALSE AS is_total, visits, amount, self_pay, insured, earning FROM detail
UNION ALL
SELECT month, NULL, NULL, TRUE, CAST(SUM(visits) AS BIGINT), CAST(SUM(amount) AS DECIMAL(38,2)),
       CAST(SUM(self_pay) AS DECIMAL(38,2)), CAST(SUM(insured) AS DECIMAL(38,2)), CAST(SUM(earning) AS DECIMAL(38,2))
FROM detail GROUP BY month
"""

STOCK_ITEM_MOVEMENTS_SQL = """
WITH moves AS (
  SELECT item_name, CAST(date_trunc('month', receipt_ts) AS DATE) AS month,
         COALESCE(quantity * unit_factor, 0) AS received, 0 AS issued
  FROM stock_receipts WHERE warehouse_id = 2 AND form_type IN (1, 6)
  UNION ALL
  SELECT item_name, CAST(date_trunc('month', issue_ts) AS DATE), 0, quantity
  FROM stock_issues WHERE form_type IN (2, 3, 10)),
months AS (SELECT item_name, month, SUM(received) AS received, SUM(issued) AS issued FROM moves GROUP BY 1, 2)
SELECT item_name, month,
       COALESCE(SUM(received - issued) OVER (PARTITION BY item_name ORDER BY month
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS opening,
       received, issued, SUM(received - issued) OVER (PARTITION BY item_name ORDER BY month) AS closing
FROM months
"""

SUPPLIER_RECEIPT_LEDGER_SQL = """
WITH lines AS (
  SELECT COALESCE(supplier_name, 'Bilinmeyen Firma') AS supplier_name, voucher_code, item_name, lot_no, unit_name,
         receipt_ts, unit_price, quantity, issued_quantity, amount, unit_factor
  FROM stock_receipts WHERE warehouse_id = 2 AND form_type IN (1, 6)),
detail AS (
  SELECT supplier_name, voucher_code, item_name, lot_no, unit_name, receipt_ts, unit_price,
         CAST(SUM(quantity) AS DECIMAL(38,3)) AS quantity, CAST(SUM(issued_quantity) AS DECIMAL(38,3)) AS issued,
         CAST(SUM(amount) AS DECIMAL(38,2)) AS amount,
         CAST(SUM(quantity * unit_factor - issued_quantity) AS DECIMAL(38,6)) AS remaining
  FROM lines GROUP BY 1, 2, 3, 4, 5, 6, 7)
SELECT supplier_name, FALSE AS is_total,
       CAST(ROW_NUMBER() OVER (PARTITION BY supplier_name ORDER BY receipt_ts NULLS LAST, voucher_code NULLS LAST,
            item_name NULLS LAST, lot_no NULLS LAST, unit_name NULLS LAST, unit_price NULLS LAST) AS INTEGER) AS line_no,
       voucher_code, item_name, lot_no, unit_name, receipt_ts, unit_price, quantity, issued, amount, remaining
FROM detail
UNION ALL
SELECT supplier_name, TRUE, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
       CAST(SUM(quantity) AS DECIMAL(38,3)), CAST(SUM(issued) AS DECIMAL(38,3)), CAST(SUM(amount) AS DECIMAL(38,2)),
       CAST(SUM(remaining) AS DECIMAL(38,6))
FROM detail GROUP BY supplier_name
"""

PAID_SERVICES_WORKBOOK_SQL = DEPARTMENT_PAID_SERVICES_SQL
STOCK_ISSUE_WORKBOOK_SQL = WAREHOUSE_PAID_ISSUES_SQL
EARNINGS_WORKBOOK_SQL = DOCTOR_EARNINGS_SQL

SUPPLIER_LEDGER_WORKBOOK_SQL = f"""
SELECT substr(regexp_replace(supplier_name, '[^\\p{{L}}\\p{{N}} ._\\-]', '_', 'g'), 1, 31) AS output_key, *
FROM ({SUPPLIER_RECEIPT_LEDGER_SQL})
"""
