"""What doctors bring in and are paid, and which of them no longer work or refer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hospark.functions import as_timestamp, full_name, in_closed_range, month_start, sum_if, sum_or_zero
from hospark.sources.tables import read_table

AS_OF = dt.date(2026, 1, 1)
PASSIVE_DAYS = 180


def _roles() -> Column:
    """One row per role of a line: who it is, and whether they performed the service or referred it."""
    return F.inline(F.array(F.struct(F.col("performer_id").alias("staff_id"), F.lit(True).alias("performs")),
                            F.struct(F.col("referrer_id").alias("staff_id"), F.lit(False).alias("performs"))))


def doctor_contribution(service_lines: DataFrame, staff: DataFrame, earning_lines: DataFrame) -> DataFrame:
    """Money of services performed and referred per month and doctor, set against the doctor's earnings.

    Earnings know doctors only by name, so namesakes are one doctor here. A
    service counts for the one who performed it and for the one who referred it.
    """
    charged = F.coalesce("patient_amount", F.lit(0)) + F.coalesce("payer_amount", F.lit(0))
    # Summed per pair of doctors before each line is counted for both of them.
    money = (service_lines.groupBy(month_start("service_ts").alias("month"), "performer_id", "referrer_id")
             .agg(F.sum(charged).alias("amount")).select("month", "amount", _roles())
             .groupBy("month", "staff_id")
             .agg(sum_if(F.col("performs"), "amount").alias("performed"), sum_if(~F.col("performs"), "amount").alias("referred"))
             .join(staff.select("staff_id", full_name().alias("doctor_name")), "staff_id").drop("staff_id"))
    paid = (earning_lines.groupBy(month_start("service_ts").alias("month"), "doctor_name")
            .agg(sum_or_zero("earning").alias("earning")))
    amounts = ["performed", "referred", "earning"]
    return (money.unionByName(paid, allowMissingColumns=True).groupBy("month", "doctor_name")
            .agg(*[sum_or_zero(c).alias(c) for c in amounts])
            .withColumn("earning_share", F.when(F.col("performed") != 0,
                                                F.col("earning").cast("double") / F.col("performed").cast("double"))))


def doctor_last_activity(service_lines: DataFrame, staff: DataFrame, specialties: DataFrame, as_of: dt.date = AS_OF,
                         days: int = PASSIVE_DAYS) -> DataFrame:
    """Each doctor's last service performed and referred up to ``as_of``, and whether the last ``days`` days are empty."""
    last = (service_lines.where(in_closed_range("service_ts", end=as_of)).groupBy("performer_id", "referrer_id")
            .agg(F.max("service_ts").alias("ts")).select("ts", _roles()).groupBy("staff_id")
            .agg(F.max(F.when(F.col("performs"), F.col("ts"))).alias("last_performed"),
                 F.max(F.when(~F.col("performs"), F.col("ts"))).alias("last_referred")))
    active = F.greatest("last_performed", "last_referred") >= as_timestamp(as_of - dt.timedelta(days=days))
    return (staff.join(last, "staff_id", "left")
            .join(specialties.select("specialty_id", "specialty_name"), "specialty_id", "left")
            .select("staff_id", "staff_code", full_name().alias("doctor_name"), "specialty_name", "last_performed",
                    "last_referred", (~F.coalesce(active, F.lit(False))).alias("passive")))


def run_doctor_contribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return doctor_contribution(*[read_table(spark, source_dir, n) for n in ("service_lines", "staff", "earning_lines")])


def run_doctor_last_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    return doctor_last_activity(*[read_table(spark, source_dir, n) for n in ("service_lines", "staff", "specialties")])


# ---------------------------------------------------------------- expected-result SQL

DOCTOR_CONTRIBUTION_SQL = """
WITH names AS (SELECT staff_id, COALESCE(first_name, '') || ' ' || COALESCE(last_name, '') AS doctor_name FROM staff),
lines AS (SELECT *, COALESCE(patient_amount, 0) + COALESCE(payer_amount, 0) AS charged FROM service_lines),
money AS (
  SELECT service_ts, doctor_name, charged AS performed, 0 AS referred, 0 AS earning
  FROM lines JOIN names ON staff_id = performer_id
  UNION ALL SELECT service_ts, doctor_name, 0, charged, 0 FROM lines JOIN names ON staff_id = referrer_id
  UNION ALL SELECT service_ts, doctor_name, 0, 0, COALESCE(earning, 0) FROM earning_lines)
SELECT CAST(date_trunc('month', service_ts) AS DATE) AS month, doctor_name, SUM(performed) AS performed,
       SUM(referred) AS referred, SUM(earning) AS earning,
       CAST(SUM(earning) AS DOUBLE) / NULLIF(CAST(SUM(performed) AS DOUBLE), 0) AS earning_share
FROM money GROUP BY 1, 2
"""

DOCTOR_LAST_ACTIVITY_SQL = """
WITH lines AS (SELECT * FROM service_lines WHERE service_ts <= TIMESTAMP '2026-01-01'),
performed AS (SELECT performer_id AS staff_id, MAX(service_ts) AS ts FROM lines GROUP BY 1),
referred AS (SELECT referrer_id AS staff_id, MAX(service_ts) AS ts FROM lines GROUP BY 1)
SELECT s.staff_id, s.staff_code, COALESCE(s.first_name, '') || ' ' || COALESCE(s.last_name, '') AS doctor_name,
       c.specialty_name, p.ts AS last_performed, r.ts AS last_referred,
       COALESCE(p.ts < TIMESTAMP '2026-01-01' - INTERVAL 180 DAYS, TRUE)
       AND COALESCE(r.ts < TIMESTAMP '2026-01-01' - INTERVAL 180 DAYS, TRUE) AS passive
FROM staff s LEFT JOIN specialties c USING (specialty_id) LEFT JOIN performed p USING (staff_id)
LEFT JOIN referred r USING (staff_id)
"""
