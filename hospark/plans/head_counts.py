"""True head counts: distinct patients of any period, kept as bitmaps and extended month by month.

Distinct counts of months cannot be added up to those of a quarter, so each month
is stored as a set: one bit per patient, department and month, in blocks of 32,768
patients. The sets of a longer period are merged and counted without reading a
service line again. A run over new months reads only their lines.

The store holds ``patients`` (the number of each patient code), ``bits`` (split by
month) and ``months`` (those that are complete).
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hospark.functions import month_start
from hospark.operators import number_rows
from hospark.session import materialize, run_dir
from hospark.sources.tables import read_table

PERIODS = ("month", "quarter", "year")
KEY = ["department_name", "is_total"]


def _stored(spark: SparkSession, store: str, table: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(f"{store}/{table}")
    except AnalysisException:
        return spark.createDataFrame([], schema)


def add_months(service_lines: DataFrame, store: str) -> None:
    """Adds the months after the last stored one, up to the newest line; run it when a month is over.

    A run that was cut off leaves its months unmarked, and the next run writes them anew.
    """
    spark = service_lines.sparkSession
    last: dt.date | None = _stored(spark, store, "months", "month date").agg(F.max("month")).first()[0]
    lines = service_lines
    if last is not None:
        following = dt.datetime(last.year + last.month // 12, last.month % 12 + 1, 1)
        lines = lines.where(F.col("service_ts") >= F.lit(following).cast("timestamp_ntz"))
    seen = materialize(lines.where("patient_code is not null").select(
        month_start("service_ts").alias("month"), "department_name", "patient_code").distinct())

    known = _stored(spark, store, "patients", "patient_code string, number bigint")
    highest = known.agg(F.coalesce(F.max("number"), F.lit(0))).first()[0]
    new = seen.select("patient_code").distinct().join(known, "patient_code", "left_anti")
    (number_rows(new, ["patient_code"], "number").withColumn("number", F.col("number") + highest)
     .write.mode("append").parquet(f"{store}/patients"))

    patients = _stored(spark, store, "patients", "patient_code string, number bigint")
    bits = (seen.join(patients, "patient_code")
            .groupBy("month", "department_name", F.bitmap_bucket_number("number").alias("block"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bits")))
    (bits.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(f"{store}/bits"))
    seen.select("month").distinct().coalesce(1).write.mode("append").parquet(f"{store}/months")


def head_counts(spark: SparkSession, store: str) -> DataFrame:
    """Distinct and new patients per month, quarter and year, for each department and the whole hospital.

    New patients had no line before the period, in that department or, in total
    rows, anywhere: they are what a month adds to the set of all before it.
    """
    complete = _stored(spark, store, "months", "month date")
    bits = (_stored(spark, store, "bits", "department_name string, block bigint, bits binary, month date")
            .join(F.broadcast(complete), "month", "left_semi"))
    whole = bits.groupBy("month", "block").agg(F.bitmap_or_agg("bits").alias("bits"))
    sets = materialize(bits.withColumn("is_total", F.lit(False)).unionByName(
        whole.withColumn("department_name", F.lit(None).cast("string")).withColumn("is_total", F.lit(True))))

    period = F.explode(F.array(*[F.struct(F.lit(p).alias("period_type"), F.to_date(F.date_trunc(p, "month")).alias("period_start"))
                                 for p in PERIODS])).alias("p")
    merged = (sets.select(period, *KEY, "block", "bits").groupBy("p", *KEY, "block")
              .agg(F.bitmap_count(F.bitmap_or_agg("bits")).alias("patients")).withColumn("new", F.lit(0).cast("long")))
    in_order = Window.partitionBy(*KEY, "block").orderBy("month")
    so_far = F.bitmap_count(F.bitmap_or_agg("bits").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    added = (sets.select("month", *KEY, "block", so_far.alias("so_far"))
             .withColumn("new", F.col("so_far") - F.coalesce(F.lag("so_far").over(in_order), F.lit(0)))
             .select(period, *KEY, "block", F.lit(0).cast("long").alias("patients"), "new"))
    return (merged.unionByName(added).groupBy("p", *KEY)
            .agg(F.sum("patients").alias("patients"), F.sum("new").alias("new_patients"))
            .select("p.*", *KEY, "patients", "new_patients"))


def run_patient_head_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    store = run_dir(spark, "head_counts")
    add_months(read_table(spark, source_dir, "service_lines"), store)
    return head_counts(spark, store)


PATIENT_HEAD_COUNTS_SQL = """
WITH periods AS (SELECT UNNEST(['month', 'quarter', 'year']) AS period_type), seen AS (
  SELECT service_ts, patient_code, department_name, FALSE AS is_total FROM service_lines
  UNION ALL SELECT service_ts, patient_code, NULL, TRUE FROM service_lines), first AS (
  SELECT department_name, is_total, patient_code, MIN(service_ts) AS first_ts FROM seen GROUP BY ALL)
SELECT period_type, CAST(DATE_TRUNC(period_type, s.service_ts) AS DATE) AS period_start, s.department_name, s.is_total,
       COUNT(DISTINCT s.patient_code) AS patients,
       COUNT(DISTINCT s.patient_code) FILTER (first_ts >= DATE_TRUNC(period_type, s.service_ts)) AS new_patients
FROM periods, seen s JOIN first f ON f.patient_code = s.patient_code AND f.is_total = s.is_total
  AND f.department_name IS NOT DISTINCT FROM s.department_name
GROUP BY 1, 2, 3, 4
"""
