"""Revenue reports: drug sales per warehouse and service revenue per department.

All ranges are half-open (``start <= ts < end``); ``None`` leaves a side open,
so the ``run_*`` functions cover the whole tables. Each report scans each fact
table once, grouped by month, whatever the number of months requested.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hospark import config
from hospark.functions import in_period, month_start, net_of_vat, sum_if, sum_or_zero
from hospark.operators import month_trend, trend_layout, with_totals
from hospark.session import materialize, run_dir
from hospark.sinks import write_report, write_split
from hospark.sources.tables import read_table

DEPARTMENT_REVENUE_COLUMNS = [
    "month", "department_id", "department_name", "is_total", "visits", "quantity", "self_pay",
    "self_pay_net", "insured", "insured_net", "mandatory",
]
WAREHOUSE_REVENUE_COLUMNS = ["month", "warehouse_name", "is_total", "visits", "gross", "net", "mandatory", "cost"]
SUMMARY_COLUMNS = [
    "month", "is_total", "drug_gross", "drug_net", "drug_mandatory", "self_pay_net", "insured_net",
    "service_mandatory",
]


def department_revenue_detail(service_lines: DataFrame, start=None, end=None) -> DataFrame:
    """Per month and department: visits, quantity and the three payer buckets.

    A null payer matches neither ``= 812`` nor ``<> 812``, so its money lands in
    no bucket while its visits and quantity still count.
    """
    lines = service_lines.filter(in_period("service_ts", start, end))
    mandatory = F.col("payer_id") == config.MANDATORY_PAYER
    other = F.col("payer_id") != config.MANDATORY_PAYER
    both = F.coalesce(F.col("patient_amount"), F.lit(0)) + F.coalesce(F.col("payer_amount"), F.lit(0))
    return (lines.groupBy(month_start("service_ts").alias("month"), "department_id", "department_name")
            .agg(F.count_distinct("visit_id").alias("visits"),
                 sum_or_zero("quantity", "decimal(38,3)").alias("quantity"),
                 sum_if(other, "patient_amount").alias("self_pay"),
                 sum_if(other, "payer_amount").alias("insured"),
                 sum_if(mandatory, both).alias("mandatory"))
            .withColumn("self_pay_net", net_of_vat("self_pay"))
            .withColumn("insured_net", net_of_vat("insured"))
            .withColumn("is_total", F.lit(False)))


def department_revenue(service_lines: DataFrame, start=None, end=None) -> DataFrame:
    """Monthly service revenue per department with one total row per month.

    VAT is removed from the self-pay and insured sums after summing; the
    mandatory-insurance bucket keeps VAT.
    """
    return _department_revenue(department_revenue_detail(service_lines, start, end))


def _department_revenue(detail: DataFrame) -> DataFrame:
    out = with_totals(detail.drop("is_total"), ["month"], ["visits", "quantity", "self_pay", "self_pay_net",
                                                            "insured", "insured_net", "mandatory"])
    return out.select(*DEPARTMENT_REVENUE_COLUMNS)


def warehouse_drug_revenue_detail(stock_issues: DataFrame, visits: DataFrame, start=None, end=None,
                                  form_types=config.ISSUE_FORM_TYPES) -> DataFrame:
    """Per month and warehouse: visits, gross, net, mandatory share and cost.

    Issue lines are first summed per month, warehouse and visit, so the join
    with the (large) registrations table sees one row per visit instead of one
    per line, and lines without a visit collapse into one row per group rather
    than piling up on a single join key.
    """
    issues = stock_issues.filter(in_period("issue_ts", start, end) & F.col("form_type").isin(list(form_types)))
    per_visit = (issues.groupBy(month_start("issue_ts").alias("month"), "warehouse_name", "visit_id")
                 .agg(F.sum("sale_amount").alias("sale"), F.sum("cost_amount").alias("cost")))
    mandatory_visits = (visits.filter(F.col("payer_id") == config.MANDATORY_PAYER)
                        .select("visit_id", F.lit(True).alias("is_mandatory")))
    joined = per_visit.join(mandatory_visits, "visit_id", "left")
    return (joined.groupBy("month", "warehouse_name")
            .agg(F.count("visit_id").alias("visits"),
                 sum_or_zero("sale").alias("gross"),
                 sum_if(F.col("is_mandatory"), "sale").alias("mandatory"),
                 sum_or_zero("cost").alias("cost"))
            .withColumn("net", net_of_vat("gross"))
            .withColumn("is_total", F.lit(False)))


def warehouse_drug_revenue(stock_issues: DataFrame, visits: DataFrame, start=None, end=None,
                           form_types=config.ISSUE_FORM_TYPES) -> DataFrame:
    """Monthly drug sales per warehouse with one total row per month.

    Issues are counted paid or not; ``mandatory`` sums sales whose registration
    has the mandatory-insurance payer (a missing registration has no payer).
    """
    return _warehouse_drug_revenue(warehouse_drug_revenue_detail(stock_issues, visits, start, end, form_types))


def _warehouse_drug_revenue(detail: DataFrame) -> DataFrame:
    out = with_totals(detail.drop("is_total"), ["month"], ["visits", "gross", "net", "mandatory", "cost"])
    return out.select(*WAREHOUSE_REVENUE_COLUMNS)


def _as_day(value) -> dt.date:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return value.date() if isinstance(value, dt.datetime) else value


def month_starts(start, end) -> list[dt.date]:
    """First days of months m with ``start <= m < end`` (dates, datetimes or ISO text)."""
    start, end = _as_day(start), _as_day(end)
    m = dt.date(start.year, start.month, 1)
    if m < start:
        m = dt.date(m.year + (m.month == 12), m.month % 12 + 1, 1)
    out = []
    while m < end:
        out.append(m)
        m = dt.date(m.year + (m.month == 12), m.month % 12 + 1, 1)
    return out


def _every_month(observed: DataFrame, start, end) -> DataFrame:
    """``observed`` (one row per month present) completed to every month of the period.

    With both bounds the months are a literal calendar. With an open bound the
    period runs from the first to the last month observed: each observed month
    is followed by the empty months before the next one (a window over the few
    month rows, so the facts behind ``observed`` are computed once).
    """
    spark = observed.sparkSession
    if start is not None and end is not None:
        months = spark.createDataFrame([(m,) for m in month_starts(start, end)], "month date")
        return months.join(observed, "month", "left")
    edges = []
    if start is not None:
        edges += month_starts(start, dt.date(9999, 1, 1))[:1]
    if end is not None:
        last = _as_day(end) - dt.timedelta(days=1)
        edges.append(dt.date(last.year, last.month, 1))
    if edges:
        observed = spark.createDataFrame([(m,) for m in edges], "month date").join(observed, "month", "full")
    nxt = F.lead("month").over(Window.orderBy("month"))
    span = F.sequence(F.col("month"), F.coalesce(F.add_months(nxt, -1), F.col("month")), F.expr("INTERVAL 1 MONTH"))
    measures = [c for c in observed.columns if c != "month"]
    return (observed.withColumn("_span", span).select("*", F.posexplode("_span").alias("_pos", "_month"))
            .select(F.col("_month").alias("month"),
                    *[F.when(F.col("_pos") == 0, F.col(c)).alias(c) for c in measures]))


def monthly_revenue_summary(stock_issues: DataFrame, visits: DataFrame, service_lines: DataFrame,
                            start=None, end=None, insured_from_mandatory: bool = False) -> DataFrame:
    """One line per month of the period, zeros for empty months, and a grand total.

    ``insured_from_mandatory`` selects the older formula in which insured net is
    the mandatory service total divided by 1.18.
    """
    return _summary(warehouse_drug_revenue_detail(stock_issues, visits, start, end),
                    department_revenue_detail(service_lines, start, end), start, end, insured_from_mandatory)


def _summary(drug_detail: DataFrame, service_detail: DataFrame, start, end,
             insured_from_mandatory: bool = False) -> DataFrame:
    drug = (drug_detail
            .groupBy("month").agg(F.sum("gross").cast("decimal(38,2)").alias("drug_gross"),
                                  F.sum("net").alias("drug_net"),
                                  F.sum("mandatory").cast("decimal(38,2)").alias("drug_mandatory")))
    svc = (service_detail
           .groupBy("month").agg(F.sum("self_pay_net").alias("self_pay_net"),
                                 F.sum("insured_net").alias("insured_net"),
                                 F.sum("mandatory").cast("decimal(38,2)").alias("service_mandatory")))
    out = _every_month(drug.join(svc, "month", "full"), start, end)
    zero = {"drug_gross": "decimal(38,2)", "drug_net": "double", "drug_mandatory": "decimal(38,2)",
            "self_pay_net": "double", "insured_net": "double", "service_mandatory": "decimal(38,2)"}
    for c, t in zero.items():
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast(t))
    if insured_from_mandatory:
        out = out.withColumn("insured_net", net_of_vat("service_mandatory"))
        totals = with_totals(out, [], [c for c in zero if c != "insured_net"])
        totals = totals.withColumn(
            "insured_net", F.when(F.col("is_total"), net_of_vat("service_mandatory")).otherwise(F.col("insured_net")))
    else:
        totals = with_totals(out, [], list(zero))
    return totals.select(*SUMMARY_COLUMNS)


def monthly_revenue_summary_alt(stock_issues: DataFrame, visits: DataFrame, service_lines: DataFrame,
                                start=None, end=None) -> DataFrame:
    """The older summary: insured net = mandatory service total / 1.18."""
    return monthly_revenue_summary(stock_issues, visits, service_lines, start, end, insured_from_mandatory=True)


def department_month_summary(service_lines: DataFrame, start=None, end=None) -> DataFrame:
    """Service revenue per month and department name (same-named ids merge), with a grand total."""
    return _department_month_summary(department_revenue_detail(service_lines, start, end))


def _department_month_summary(service_detail: DataFrame) -> DataFrame:
    detail = (service_detail
              .groupBy("month", "department_name")
              .agg(F.sum("self_pay_net").alias("self_pay_net"), F.sum("insured_net").alias("insured_net"),
                   F.sum("mandatory").cast("decimal(38,2)").alias("mandatory")))
    return with_totals(detail, [], ["self_pay_net", "insured_net", "mandatory"]).select(
        "month", "department_name", "is_total", "self_pay_net", "insured_net", "mandatory")


def warehouse_month_summary(stock_issues: DataFrame, visits: DataFrame, start=None, end=None) -> DataFrame:
    """Drug net and mandatory sales per month and warehouse, with a grand total."""
    return _warehouse_month_summary(warehouse_drug_revenue_detail(stock_issues, visits, start, end))


def _warehouse_month_summary(drug_detail: DataFrame) -> DataFrame:
    detail = drug_detail.select("month", "warehouse_name", "net", "mandatory")
    return with_totals(detail, [], ["net", "mandatory"]).select(
        "month", "warehouse_name", "is_total", "net", "mandatory")


def department_trend(service_lines: DataFrame, start=None, end=None) -> DataFrame:
    """Monthly self-pay net + insured net + mandatory per department name, with deltas."""
    return _department_trend(department_revenue_detail(service_lines, start, end))


def _department_trend(service_detail: DataFrame) -> DataFrame:
    values = (_department_month_summary(service_detail).filter(~F.col("is_total"))
              .select("month", "department_name",
                      (F.col("self_pay_net") + F.col("insured_net") + F.col("mandatory").cast("double")).alias("value")))
    return month_trend(values, "department_name")


def warehouse_trend(stock_issues: DataFrame, visits: DataFrame, start=None, end=None) -> DataFrame:
    """Monthly drug net + mandatory per warehouse, with deltas.

    Mandatory sales are already part of net, so they count twice here; the
    figure is kept as the hospital reports it.
    """
    return _warehouse_trend(warehouse_drug_revenue_detail(stock_issues, visits, start, end))


def _warehouse_trend(drug_detail: DataFrame) -> DataFrame:
    values = (_warehouse_month_summary(drug_detail).filter(~F.col("is_total"))
              .select("month", "warehouse_name",
                      (F.col("net") + F.col("mandatory").cast("double")).alias("value")))
    return month_trend(values, "warehouse_name")


def revenue_notes(summary: DataFrame) -> DataFrame:
    """What a reader of the revenue sheets needs to know: ``position``, ``topic`` and ``note``."""
    notes = [
        ("purpose", "Revenue per month of departments (services) and warehouses (drugs), with changes between months."),
        ("VAT", f"Self-pay, insured and drug net amounts are without VAT (divided by {config.VAT_DIVISOR}). "
                "Mandatory insurance is shown as charged."),
        ("insured", "Mandatory insurance has its own column and is not part of the insured amounts."),
        ("payment", "Paid and unpaid services count alike."),
        ("warehouse trend", "Mandatory drug sales are part of net sales and are added once more in the warehouse trend."),
    ]
    fixed = summary.sparkSession.createDataFrame([(i, *n) for i, n in enumerate(notes, 2)], "position int, topic string, note string")
    day = lambda d: F.coalesce(F.date_format(d, "dd.MM.yyyy"), F.lit("-"))
    period = summary.agg(F.lit(1).alias("position"), F.lit("period").alias("topic"),
                         F.concat(day(F.min("month")), F.lit(" to "), day(F.last_day(F.max("month")))).alias("note"))
    return period.unionByName(fixed)


def revenue_workbook(stock_issues: DataFrame, visits: DataFrame, service_lines: DataFrame, path: str,
                     start=None, end=None, overwrite: bool = False) -> DataFrame:
    """The monthly revenue job: every sheet as a named result under ``path``.

    The two monthly aggregates are computed once (one scan of each fact
    table) and every sheet is derived from them. The two detailed sheets are
    split by month. Returns one row per written result with its path.
    """
    drug = materialize(warehouse_drug_revenue_detail(stock_issues, visits, start, end))
    service = materialize(department_revenue_detail(service_lines, start, end))
    department_trend_rows = materialize(_department_trend(service))
    warehouse_trend_rows = materialize(_warehouse_trend(drug))
    summary = materialize(_summary(drug, service, start, end))
    by_month = {"drug_by_month": (_warehouse_drug_revenue(drug), "warehouse_name"),
                "department_by_month": (_department_revenue(service), "department_id")}
    results = {
        "summary": summary,
        "notes": revenue_notes(summary),
        "department_summary": _department_month_summary(service),
        "warehouse_summary": _warehouse_month_summary(drug),
        "department_trend": department_trend_rows,
        "warehouse_trend": warehouse_trend_rows,
        "department_trend_sheet": trend_layout(department_trend_rows, "department_name", materialized=True),
        "warehouse_trend_sheet": trend_layout(warehouse_trend_rows, "warehouse_name", materialized=True),
    }
    written = write_report(results, path, overwrite=overwrite)
    for name, (sheet, order) in by_month.items():
        written[name] = write_split(sheet, ["month"], f"{path.rstrip('/')}/{name}", overwrite=overwrite,
                                    order=["is_total", order])
    spark = stock_issues.sparkSession
    return spark.createDataFrame(sorted(written.items()), "result string, path string")


# ---------------------------------------------------------------- whole-table runs

def run_department_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return department_revenue(read_table(spark, source_dir, "service_lines"))


def run_warehouse_drug_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse_drug_revenue(read_table(spark, source_dir, "stock_issues"), read_table(spark, source_dir, "visits"))


def run_monthly_revenue_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_revenue_summary(read_table(spark, source_dir, "stock_issues"), read_table(spark, source_dir, "visits"),
                                   read_table(spark, source_dir, "service_lines"))


def run_monthly_revenue_summary_alt(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_revenue_summary_alt(read_table(spark, source_dir, "stock_issues"),
                                       read_table(spark, source_dir, "visits"),
                                       read_table(spark, source_dir, "service_lines"))


def run_department_month_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return department_month_summary(read_table(spark, source_dir, "service_lines"))


def run_warehouse_month_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse_month_summary(read_table(spark, source_dir, "stock_issues"), read_table(spark, source_dir, "visits"))


def run_department_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return department_trend(read_table(spark, source_dir, "service_lines"))


def run_warehouse_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse_trend(read_table(spark, source_dir, "stock_issues"), read_table(spark, source_dir, "visits"))


def run_revenue_workbook(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue_workbook(read_table(spark, source_dir, "stock_issues"), read_table(spark, source_dir, "visits"),
                            read_table(spark, source_dir, "service_lines"), run_dir(spark, "revenue_workbook"))


# ---------------------------------------------------------------- expected-result SQL
# DuckDB SQL over the stored tables (registered as views under their names)
# that states what the whole-table runs return, written branch by branch so it
# checks the single-pass Spark plans independently.

DEPARTMENT_REVENUE_DETAIL_SQL = """
SELECT CAST(date_trunc('month', service_ts) AS DATE) AS month, department_id, department_name,
       CAST(COUNT(DISTINCT visit_id) AS BIGINT) AS visits,
       CAST(COALESCE(SUM(quantity), 0) AS DECIMAL(38,3)) AS quantity,
       CAST(COALESCE(SUM(CASE WHEN payer_id <> 812 THEN COALESCE(patient_amount, 0) END), 0) AS DECIMAL(38,2)) AS self_pay,
       CAST(COALESCE(SUM(CASE WHEN payer_id <> 812 THEN COALESCE(payer_amount, 0) END), 0) AS DECIMAL(38,2)) AS insured,
       CAST(COALESCE(SUM(CASE WHEN payer_id = 812
                         THEN COALESCE(patient_amount, 0) + COALESCE(payer_amount, 0) END), 0) AS DECIMAL(38,2)) AS mandatory
FROM service_lines GROUP BY 1, 2, 3
"""

DEPARTMENT_REVENUE_SQL = f"""
WITH detail AS ({DEPARTMENT_REVENUE_DETAIL_SQL})
SELECT month, department_id, department_name, FALSE AS is_total, visits, quantity, self_pay,
       CAST(self_pay AS DOUBLE) / 1.18 AS self_pay_net, insured, CAST(insured AS DOUBLE) / 1.18 AS insured_net, mandatory
FROM detail
UNION ALL
SELECT month, NULL, NULL, TRUE, CAST(SUM(visits) AS BIGINT), CAST(SUM(quantity) AS DECIMAL(38,3)),
       CAST(SUM(self_pay) AS DECIMAL(38,2)), SUM(CAST(self_pay AS DOUBLE) / 1.18),
       CAST(SUM(insured) AS DECIMAL(38,2)), SUM(CAST(insured AS DOUBLE) / 1.18), CAST(SUM(mandatory) AS DECIMAL(38,2))
FROM detail GROUP BY month
"""

WAREHOUSE_DRUG_REVENUE_DETAIL_SQL = """
SELECT CAST(date_trunc('month', i.issue_ts) AS DATE) AS month, i.warehouse_name,
       CAST(COUNT(DISTINCT i.visit_id) AS BIGINT) AS visits,
       CAST(COALESCE(SUM(i.sale_amount), 0) AS DECIMAL(38,2)) AS gross,
       CAST(COALESCE(SUM(CASE WHEN v.payer_id = 812 THEN i.sale_amount END), 0) AS DECIMAL(38,2)) AS mandatory,
       CAST(COALESCE(SUM(i.cost_amount), 0) AS DECIMAL(38,2)) AS cost
FROM stock_issues i LEFT JOIN visits v ON v.visit_id = i.visit_id
WHERE i.form_type = 2
GROUP BY 1, 2
"""

WAREHOUSE_DRUG_REVENUE_SQL = f"""
WITH detail AS ({WAREHOUSE_DRUG_REVENUE_DETAIL_SQL})
SELECT month, warehouse_name, FALSE AS is_total, visits, gross, CAST(gross AS DOUBLE) / 1.18 AS net, mandatory, cost
FROM detail
UNION ALL
SELECT month, NULL, TRUE, CAST(SUM(visits) AS BIGINT), CAST(SUM(gross) AS DECIMAL(38,2)),
       SUM(CAST(gross AS DOUBLE) / 1.18), CAST(SUM(mandatory) AS DECIMAL(38,2)), CAST(SUM(cost) AS DECIMAL(38,2))
FROM detail GROUP BY month
"""

_SUMMARY_BODY = f"""
WITH drug AS (
  SELECT month, SUM(gross) AS drug_gross, SUM(CAST(gross AS DOUBLE) / 1.18) AS drug_net,
         SUM(mandatory) AS drug_mandatory
  FROM ({WAREHOUSE_DRUG_REVENUE_DETAIL_SQL}) GROUP BY month),
svc AS (
  SELECT month, SUM(CAST(self_pay AS DOUBLE) / 1.18) AS self_pay_net, SUM(CAST(insured AS DOUBLE) / 1.18) AS insured_net,
         SUM(mandatory) AS service_mandatory
  FROM ({DEPARTMENT_REVENUE_DETAIL_SQL}) GROUP BY month),
span AS (
  SELECT MIN(month) AS lo, MAX(month) AS hi FROM (SELECT month FROM drug UNION ALL SELECT month FROM svc)),
months AS (
  SELECT CAST(m AS DATE) AS month FROM span, generate_series(span.lo, span.hi, INTERVAL 1 MONTH) g(m)),
detail AS (
  SELECT m.month,
         CAST(COALESCE(d.drug_gross, 0) AS DECIMAL(38,2)) AS drug_gross, COALESCE(d.drug_net, 0) AS drug_net,
         CAST(COALESCE(d.drug_mandatory, 0) AS DECIMAL(38,2)) AS drug_mandatory,
         COALESCE(s.self_pay_net, 0) AS self_pay_net, COALESCE(s.insured_net, 0) AS insured_net,
         CAST(COALESCE(s.service_mandatory, 0) AS DECIMAL(38,2)) AS service_mandatory
  FROM months m LEFT JOIN drug d ON d.month = m.month LEFT JOIN svc s ON s.month = m.month)
"""

MONTHLY_REVENUE_SUMMARY_SQL = _SUMMARY_BODY + """
SELECT month, FALSE AS is_total, drug_gross, drug_net, drug_mandatory, self_pay_net, insured_net, service_mandatory
FROM detail
UNION ALL
SELECT NULL, TRUE, CAST(SUM(drug_gross) AS DECIMAL(38,2)), SUM(drug_net), CAST(SUM(drug_mandatory) AS DECIMAL(38,2)),
       SUM(self_pay_net), SUM(insured_net), CAST(SUM(service_mandatory) AS DECIMAL(38,2))
FROM detail
"""

MONTHLY_REVENUE_SUMMARY_ALT_SQL = _SUMMARY_BODY + """
SELECT month, FALSE AS is_total, drug_gross, drug_net, drug_mandatory, self_pay_net,
       CAST(service_mandatory AS DOUBLE) / 1.18 AS insured_net, service_mandatory
FROM detail
UNION ALL
SELECT NULL, TRUE, CAST(SUM(drug_gross) AS DECIMAL(38,2)), SUM(drug_net), CAST(SUM(drug_mandatory) AS DECIMAL(38,2)),
       SUM(self_pay_net), CAST(SUM(service_mandatory) AS DOUBLE) / 1.18, CAST(SUM(service_mandatory) AS DECIMAL(38,2))
FROM detail
"""

_DEPARTMENT_MONTH_BODY = f"""
WITH detail AS (
  SELECT month, department_name, SUM(CAST(self_pay AS DOUBLE) / 1.18) AS self_pay_net,
         SUM(CAST(insured AS DOUBLE) / 1.18) AS insured_net, CAST(SUM(mandatory) AS DECIMAL(38,2)) AS mandatory
  FROM ({DEPARTMENT_REVENUE_DETAIL_SQL}) GROUP BY month, department_name)
"""

DEPARTMENT_MONTH_SUMMARY_SQL = _DEPARTMENT_MONTH_BODY + """
SELECT month, department_name, FALSE AS is_total, self_pay_net, insured_net, mandatory FROM detail
UNION ALL
SELECT NULL, NULL, TRUE, SUM(self_pay_net), SUM(insured_net), CAST(SUM(mandatory) AS DECIMAL(38,2)) FROM detail
"""

WAREHOUSE_MONTH_SUMMARY_SQL = f"""
WITH detail AS ({WAREHOUSE_DRUG_REVENUE_DETAIL_SQL})
SELECT month, warehouse_name, FALSE AS is_total, CAST(gross AS DOUBLE) / 1.18 AS net, mandatory FROM detail
UNION ALL
SELECT NULL, NULL, TRUE, SUM(CAST(gross AS DOUBLE) / 1.18), CAST(SUM(mandatory) AS DECIMAL(38,2)) FROM detail
"""

_TREND_TAIL = """
, months AS (SELECT DISTINCT month FROM vals),
names AS (SELECT entity, SUM(value) AS total FROM vals GROUP BY entity),
grid AS (
  SELECT n.entity, m.month, COALESCE(v.value, 0) AS value, n.total
  FROM names n CROSS JOIN months m
  LEFT JOIN vals v ON v.entity IS NOT DISTINCT FROM n.entity AND v.month = m.month)
SELECT entity AS {name}, FALSE AS is_total, month, value,
       value - LAG(value) OVER (PARTITION BY entity ORDER BY month) AS delta, total
FROM grid
UNION ALL
SELECT NULL, TRUE, month, SUM(value), NULL, (SELECT SUM(value) FROM vals) FROM vals GROUP BY month
"""

DEPARTMENT_TREND_SQL = _DEPARTMENT_MONTH_BODY + """
, vals AS (SELECT month, department_name AS entity,
                  self_pay_net + insured_net + CAST(mandatory AS DOUBLE) AS value FROM detail)
""" + _TREND_TAIL.replace("{name}", "department_name")

WAREHOUSE_TREND_SQL = f"""
WITH detail AS ({WAREHOUSE_DRUG_REVENUE_DETAIL_SQL}),
vals AS (SELECT month, warehouse_name AS entity,
                CAST(gross AS DOUBLE) / 1.18 + CAST(mandatory AS DOUBLE) AS value FROM detail)
""" + _TREND_TAIL.replace("{name}", "warehouse_name")
