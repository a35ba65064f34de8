"""Deletions worth a second look: services lost for good, and users who delete far more than usual."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hospark.functions import month_start, sum_if
from hospark.plans.deletions import priced_deletions
from hospark.sources.tables import read_table

# A day is unusual from this many standard deviations of a Poisson count above the usual one.
DEVIATIONS = 4.0


def deletions_reentered(deleted: DataFrame, catalog: DataFrame, service_lines: DataFrame, users: DataFrame) -> DataFrame:
    """Deletions per month and user, how many still stand on the registration, and the value of the rest.

    A deletion counts as re-entered if the registration has a line of the same
    service with a quantity above 0, on whatever date.
    """
    same = ["visit_id", "service_name"]
    rows = (deleted.groupBy(month_start("log_ts").alias("month"), "user_id", "visit_id", "service_id")
            .agg(F.count(F.lit(1)).alias("deletions"))
            .join(catalog.select("service_id", "service_name", "list_price"), "service_id", "left"))
    # Few lines belong to a deletion, so they are picked before they are reduced to distinct ones.
    standing = (service_lines.where("quantity > 0").select(*same).join(rows.select(*same), same, "left_semi").distinct()
                .withColumn("stands", F.lit(True)))
    lost = F.col("stands").isNull()
    return (rows.join(standing, same, "left").groupBy("month", "user_id")
            .agg(F.sum("deletions").alias("deletions"),
                 F.coalesce(F.sum(F.when(~lost, F.col("deletions"))), F.lit(0)).alias("reentered"),
                 sum_if(lost, F.col("list_price") * F.col("deletions")).alias("lost_amount"))
            .join(users.select("user_id", "user_name"), "user_id", "left")
            .select("month", "user_id", "user_name", "deletions", "reentered", "lost_amount"))


def unusual_deletions(deleted: DataFrame, users: DataFrame, catalog: DataFrame, deviations: float = DEVIATIONS) -> DataFrame:
    """Days on which a user deleted far more services than is usual for them or for their colleagues.

    What is usual is the median of the days on which the user, or any user in
    that month, deleted something. Counts of rare events vary by about the
    square root of their mean, so a day is reported if it lies ``deviations``
    such steps above either median. Returns ``day``, ``user_id``, ``user_name``,
    ``deletions``, ``amount`` (catalogue prices), ``usual_own``, ``usual_all``, and ``above_own``
    and ``above_all``: the steps above each. Deletions without a user are one user's.
    """
    days = (priced_deletions(deleted, users, catalog).groupBy(F.to_date("log_ts").alias("day"), "user_id")
            .agg(F.first("user_name").alias("user_name"), F.count(F.lit(1)).alias("deletions"),
                 F.sum("price").cast("decimal(38,2)").alias("amount"))
            .withColumn("month", month_start("day")))
    own = days.groupBy(F.col("user_id").alias("owner")).agg(F.median("deletions").alias("usual_own"))
    everyone = days.groupBy("month").agg(F.median("deletions").alias("usual_all"))
    above = lambda usual: (F.col("deletions") - F.col(usual)) / F.sqrt(F.greatest(F.col(usual), F.lit(1.0)))
    return (days.join(own, F.col("user_id").eqNullSafe(F.col("owner"))).join(everyone, "month")
            .select("day", "user_id", "user_name", "deletions", "amount", "usual_own", "usual_all",
                    above("usual_own").alias("above_own"), above("usual_all").alias("above_all"))
            .where(F.greatest("above_own", "above_all") >= deviations))


def run_deletions_reentered(spark: SparkSession, source_dir: str) -> DataFrame:
    return deletions_reentered(*[read_table(spark, source_dir, n) for n in
                                 ("deleted_services", "service_catalog", "service_lines", "app_users")])


def run_unusual_deletions(spark: SparkSession, source_dir: str) -> DataFrame:
    return unusual_deletions(*[read_table(spark, source_dir, n) for n in ("deleted_services", "app_users", "service_catalog")])


# ---------------------------------------------------------------- expected-result SQL

DELETIONS_REENTERED_SQL = """
WITH checked AS (
  SELECT CAST(date_trunc('month', d.log_ts) AS DATE) AS month, d.user_id, c.list_price,
         EXISTS (SELECT 1 FROM service_lines l WHERE l.visit_id = d.visit_id AND l.quantity > 0
                 AND l.service_name = c.service_name) AS stands
  FROM deleted_services d LEFT JOIN service_catalog c USING (service_id))
SELECT month, user_id, ANY_VALUE(u.user_name) AS user_name, COUNT(*) AS deletions, COUNT(*) FILTER (stands) AS reentered,
       CAST(COALESCE(SUM(list_price) FILTER (NOT stands), 0) AS DECIMAL(38,2)) AS lost_amount
FROM checked LEFT JOIN app_users u USING (user_id) GROUP BY 1, 2
"""

UNUSUAL_DELETIONS_SQL = """
WITH days AS (
  SELECT CAST(d.log_ts AS DATE) AS day, d.user_id, ANY_VALUE(u.user_name) AS user_name, COUNT(*) AS deletions,
         SUM(COALESCE(c.list_price, 0)) AS amount
  FROM deleted_services d LEFT JOIN app_users u USING (user_id) LEFT JOIN service_catalog c USING (service_id)
  GROUP BY 1, 2),
usual AS (
  SELECT *, MEDIAN(deletions) OVER (PARTITION BY user_id) AS usual_own,
         MEDIAN(deletions) OVER (PARTITION BY date_trunc('month', day)) AS usual_all
  FROM days),
steps AS (
  SELECT *, (deletions - usual_own) / SQRT(GREATEST(usual_own, 1)) AS above_own,
         (deletions - usual_all) / SQRT(GREATEST(usual_all, 1)) AS above_all
  FROM usual)
SELECT * FROM steps WHERE GREATEST(above_own, above_all) >= 4
"""
