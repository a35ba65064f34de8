"""Bills per registration and the flow of patients between doctors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hospark import config
from hospark.functions import in_period, month_start
from hospark.sources.tables import read_table

MONEY = "decimal(38,2)"


def _money(column) -> F.Column:
    return F.coalesce(F.sum(column), F.lit(0)).cast(MONEY)


def visit_bills(service_lines: DataFrame, stock_issues: DataFrame, visits: DataFrame) -> DataFrame:
    """One bill per registration with services or drug sales: both shares, drugs, and what is unpaid.

    Charges of both kinds are summed per registration in one aggregation, then
    joined to the registrations. A registration missing from ``visits`` keeps its
    bill, without patient and payer.
    """
    none = F.lit(0).cast("decimal(18,2)")
    open_ = ~F.col("payment_status").eqNullSafe(config.PAID_STATUS)
    services = service_lines.select("visit_id", "patient_amount", "payer_amount", none.alias("drug_amount"),
                            F.when(open_, F.col("patient_amount")).alias("unpaid"))
    drugs = stock_issues.where("form_type = 2").select(
        "visit_id", none.alias("patient_amount"), none.alias("payer_amount"), F.col("sale_amount").alias("drug_amount"),
        F.when(open_, F.col("sale_amount")).alias("unpaid"))
    amounts = ["patient_amount", "payer_amount", "drug_amount", "unpaid"]
    bills = (services.unionByName(drugs).where("visit_id is not null").groupBy("visit_id")
             .agg(*[_money(c).alias(c) for c in amounts]))
    return (bills.join(visits.select("visit_id", "patient_code", "registered_ts", "payer_id"), "visit_id", "left")
            .select("visit_id", "patient_code", "registered_ts", "payer_id", *amounts))


def referral_flows(service_lines: DataFrame, staff: DataFrame, start=None, end=None) -> DataFrame:
    """Patients, registrations and money per month, referring and performing doctor.

    Counts lines from ``start`` up to, not including, ``end`` (all by default)
    whose two doctors are both known; a doctor may refer to themself.
    """
    name = F.concat(F.coalesce("first_name", F.lit("")), F.lit(" "), F.coalesce("last_name", F.lit("")))
    people = lambda role: staff.select(F.col("staff_id").alias(f"{role}_id"), name.alias(f"{role}_name"))
    charged = F.coalesce("patient_amount", F.lit(0)) + F.coalesce("payer_amount", F.lit(0))
    doctors = ["month", "referrer_id", "performer_id"]
    # Each line counts once for its patient and once, with its money, for its registration. Grouped by these ids,
    # every patient and every registration is one row, so both are counted exactly from the same two shuffles.
    for_visit = F.col("for_visit")
    ids = (service_lines.where(in_period("service_ts", start, end)).where("referrer_id is not null and performer_id is not null")
           .withColumn("month", month_start("service_ts"))
           .withColumn("for_visit", F.explode(F.array(F.lit(True), F.lit(False))))
           .groupBy(*doctors, F.when(~for_visit, F.col("patient_code")).alias("patient_code"),
                    F.when(for_visit, F.col("visit_id")).alias("visit_id"))
           .agg(F.sum(F.when(for_visit, charged)).alias("amount")))
    flows = ids.groupBy(*doctors).agg(F.count("patient_code").alias("patients"), F.count("visit_id").alias("visits"),
                                      F.sum("amount").cast(MONEY).alias("amount"))
    return (flows.join(people("referrer"), "referrer_id").join(people("performer"), "performer_id")
            .select("month", "referrer_id", "performer_id", "referrer_name", "performer_name", "patients", "visits",
                    "amount"))


def run_visit_bills(spark: SparkSession, source_dir: str) -> DataFrame:
    return visit_bills(*[read_table(spark, source_dir, n) for n in ("service_lines", "stock_issues", "visits")])


def run_referral_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    return referral_flows(read_table(spark, source_dir, "service_lines"), read_table(spark, source_dir, "staff"))


# ---------------------------------------------------------------- expected-result SQL

VISIT_BILLS_SQL = f"""
WITH charges AS (
  SELECT visit_id, patient_amount AS p, payer_amount AS y, 0 AS d, patient_amount AS own, payment_status
  FROM service_lines
  UNION ALL
  SELECT visit_id, 0, 0, sale_amount, sale_amount, payment_status FROM stock_issues WHERE form_type = 2)
SELECT c.visit_id, ANY_VALUE(v.patient_code) AS patient_code, ANY_VALUE(v.registered_ts) AS registered_ts,
       ANY_VALUE(v.payer_id) AS payer_id, CAST(COALESCE(SUM(p), 0) AS DECIMAL(38,2)) AS patient_amount,
       CAST(COALESCE(SUM(y), 0) AS DECIMAL(38,2)) AS payer_amount, CAST(COALESCE(SUM(d), 0) AS DECIMAL(38,2)) AS drug_amount,
       CAST(COALESCE(SUM(own) FILTER (payment_status IS DISTINCT FROM '{config.PAID_STATUS}'), 0) AS DECIMAL(38,2)) AS unpaid
FROM charges c LEFT JOIN visits v USING (visit_id)
WHERE c.visit_id IS NOT NULL GROUP BY c.visit_id
"""

REFERRAL_FLOWS_SQL = """
SELECT CAST(date_trunc('month', l.service_ts) AS DATE) AS month, l.referrer_id, l.performer_id,
       COALESCE(ANY_VALUE(r.first_name), '') || ' ' || COALESCE(ANY_VALUE(r.last_name), '') AS referrer_name,
       COALESCE(ANY_VALUE(p.first_name), '') || ' ' || COALESCE(ANY_VALUE(p.last_name), '') AS performer_name,
       COUNT(DISTINCT l.patient_code) AS patients, COUNT(DISTINCT l.visit_id) AS visits,
       CAST(SUM(COALESCE(l.patient_amount, 0) + COALESCE(l.payer_amount, 0)) AS DECIMAL(38,2)) AS amount
FROM service_lines l JOIN staff r ON r.staff_id = l.referrer_id JOIN staff p ON p.staff_id = l.performer_id
GROUP BY 1, 2, 3
"""
