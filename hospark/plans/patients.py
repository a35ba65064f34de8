"""What patients owe, and which of them come back after a stay."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hospark import config
from hospark.functions import as_date, care_setting, in_period, month_start, sum_if, sum_or_zero
from hospark.sources.tables import read_table

AS_OF = dt.date(2026, 1, 1)
READMISSION_DAYS = 30
# Last day of each span of a debt's age.
AGES = {"due_30": (1, 30), "due_60": (31, 60), "due_90": (61, 90), "older": (91, None)}


def patient_debts(service_lines: DataFrame, stock_issues: DataFrame, visits: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """What each patient still owes for services and drugs before ``as_of``, by the age of the debt.

    Everything not marked as paid counts in full, and refunds reduce the debt.
    Debts without a known patient form one row. Only patients who owe something
    in total are returned.
    """
    def by_age(key: str, items: DataFrame, ts: str, amount: str) -> DataFrame:
        age = F.date_diff(as_date(as_of), F.to_date(ts))
        spans = {name: (age >= first) & (F.lit(True) if last is None else age <= last) for name, (first, last) in AGES.items()}
        return (items.where(~F.col("payment_status").eqNullSafe(config.PAID_STATUS) & in_period(ts, end=as_of))
                .groupBy(key).agg(*[sum_if(span, amount).alias(name) for name, span in spans.items()],
                                  F.min(F.when(F.col(amount) != 0, F.to_date(ts))).alias("oldest")))

    services = by_age("patient_code", service_lines, "service_ts", "patient_amount")
    # Sums per registration first: sales without one are many and must not meet in the join.
    drugs = (by_age("visit_id", stock_issues.where("form_type = 2"), "issue_ts", "sale_amount")
             .join(visits.select("visit_id", "patient_code"), "visit_id", "left").drop("visit_id"))
    total = sum(F.col(c) for c in AGES).cast("decimal(38,2)")
    return (services.unionByName(drugs).groupBy("patient_code")
            .agg(*[sum_or_zero(c).alias(c) for c in AGES], F.min("oldest").alias("oldest"))
            .select("patient_code", *AGES, total.alias("total"), "oldest").where("total > 0"))


def inpatient_readmissions(visits: DataFrame, service_lines: DataFrame, days: int = READMISSION_DAYS) -> DataFrame:
    """Every inpatient stay, when it ended, and whether the patient was admitted again within ``days`` days.

    A stay ends with its last service. Stays that begin before or at that time
    are transfers and do not count as a return.
    """
    last_service = service_lines.groupBy("visit_id").agg(F.max("service_ts").alias("last_ts"))
    stays = (visits.where(care_setting() == "inpatient").join(last_service, "visit_id", "left")
             .select("visit_id", "patient_code", F.col("registered_ts").alias("start_ts"),
                     F.greatest("registered_ts", "last_ts").alias("end_ts")))
    # Starts and ends on one time line: each end takes the first start after it in its month, else
    # that of the patient's later months. A code shared by many patients thus never is one task.
    ends = stays.withColumns({"ts": F.col("end_ts"), "admitted": F.lit(None).cast("timestamp_ntz")})
    starts = stays.select("patient_code", F.col("start_ts").alias("ts"), F.col("start_ts").alias("admitted"))
    events = ends.unionByName(starts, allowMissingColumns=True).withColumn("month", month_start("ts"))
    line = (Window.partitionBy("patient_code", "month").orderBy("ts", F.col("admitted").isNull())
            .rowsBetween(1, Window.unboundedFollowing))
    later = Window.partitionBy("patient_code").orderBy("month").rowsBetween(1, Window.unboundedFollowing)
    months = (events.groupBy("patient_code", "month").agg(F.min("admitted").alias("first"))
              .select("patient_code", "month", F.min("first").over(later).alias("in_later_month")))
    next_start = F.coalesce("in_month", "in_later_month")
    soon = next_start <= F.col("end_ts") + F.make_dt_interval(F.lit(days))
    return (events.withColumn("in_month", F.min("admitted").over(line)).where("visit_id is not null")
            .join(months, ["patient_code", "month"])
            .select("visit_id", "patient_code", "start_ts", "end_ts", next_start.alias("next_start"),
                    F.coalesce(soon, F.lit(False)).alias("readmitted")))


def run_patient_debts(spark: SparkSession, source_dir: str) -> DataFrame:
    return patient_debts(*[read_table(spark, source_dir, n) for n in ("service_lines", "stock_issues", "visits")])


def run_inpatient_readmissions(spark: SparkSession, source_dir: str) -> DataFrame:
    return inpatient_readmissions(read_table(spark, source_dir, "visits"), read_table(spark, source_dir, "service_lines"))


# ---------------------------------------------------------------- expected-result SQL

PATIENT_DEBTS_SQL = f"""
WITH items AS (
  SELECT patient_code, CAST(service_ts AS DATE) AS day, COALESCE(patient_amount, 0) AS amount
  FROM service_lines
  WHERE payment_status IS DISTINCT FROM '{config.PAID_STATUS}' AND service_ts < TIMESTAMP '2026-01-01'
  UNION ALL
  SELECT v.patient_code, CAST(s.issue_ts AS DATE), COALESCE(s.sale_amount, 0)
  FROM stock_issues s LEFT JOIN visits v USING (visit_id)
  WHERE s.form_type = 2 AND s.payment_status IS DISTINCT FROM '{config.PAID_STATUS}' AND s.issue_ts < TIMESTAMP '2026-01-01')
SELECT patient_code,
       COALESCE(SUM(amount) FILTER (DATE '2026-01-01' - day <= 30), 0) AS due_30,
       COALESCE(SUM(amount) FILTER (DATE '2026-01-01' - day BETWEEN 31 AND 60), 0) AS due_60,
       COALESCE(SUM(amount) FILTER (DATE '2026-01-01' - day BETWEEN 61 AND 90), 0) AS due_90,
       COALESCE(SUM(amount) FILTER (DATE '2026-01-01' - day > 90), 0) AS older,
       SUM(amount) AS total, MIN(day) FILTER (amount <> 0) AS oldest
FROM items GROUP BY 1 HAVING SUM(amount) > 0
"""

INPATIENT_READMISSIONS_SQL = """
WITH last_service AS (SELECT visit_id, MAX(service_ts) AS ts FROM service_lines GROUP BY 1),
stays AS (
  SELECT v.visit_id, v.patient_code, v.registered_ts AS start_ts, GREATEST(v.registered_ts, l.ts) AS end_ts
  FROM visits v LEFT JOIN last_service l USING (visit_id)
  WHERE regexp_matches(UPPER(TRIM(v.patient_type)), '^Y-?YATAN') OR UPPER(TRIM(v.patient_type)) IN ('YATAN', 'Y'))
SELECT s.visit_id, s.patient_code, s.start_ts, s.end_ts, MIN(n.start_ts) AS next_start,
       COALESCE(MIN(n.start_ts) <= s.end_ts + INTERVAL 720 HOURS, FALSE) AS readmitted
FROM stays s LEFT JOIN stays n ON n.patient_code = s.patient_code AND n.start_ts > s.end_ts
GROUP BY 1, 2, 3, 4
"""
