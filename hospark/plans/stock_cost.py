"""What issued stock cost, by the prices of the receipts that it uses up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hospark import config
from hospark.functions import month_start, sum_or_zero
from hospark.sources.tables import read_table

UNITS = "decimal(38,6)"


def fifo_issue_cost(stock_receipts: DataFrame, stock_issues: DataFrame, warehouse: int = config.RECEIPT_WAREHOUSE,
                    receipt_forms=config.RECEIPT_FORM_TYPES, issue_forms=config.MOVEMENT_FORM_TYPES) -> DataFrame:
    """Units issued per item and month, costed first in, first out.

    The n-th unit issued of an item is the n-th unit received, whatever the dates.
    Units issued beyond all that was ever received are ``uncovered`` and cost nothing;
    ``recorded_cost`` is what the issues themselves say.

    A month's cost is the value of all units issued up to its end less the value up to
    its start, so issues are summed per month, and receipts per day, before anything is
    put in order. Only the days in which a month's units end are looked at line by line,
    and a busy item never meets in one task as a whole.
    """
    day = F.to_date("receipt_ts").alias("day")
    # Receipts with the same place in the order have the same price, so they can be one.
    lines = (stock_receipts
             .where((F.col("warehouse_id") == warehouse) & F.col("form_type").isin(list(receipt_forms)))
             .where("quantity > 0 and unit_factor > 0")
             .groupBy("item_name", day, "receipt_ts", "voucher_code", "unit_price", "unit_factor")
             .agg(F.sum(F.col("quantity") * F.col("unit_factor")).cast(UNITS).alias("units"),
                  F.sum(F.col("quantity") * F.col("unit_price")).cast(UNITS).alias("value")))
    by_day = Window.partitionBy("item_name").orderBy("day")
    days = (lines.groupBy("item_name", "day").agg(F.sum("units").alias("units"), F.sum("value").alias("value"))
            .select("item_name", "day", "units", "value",
                    (F.sum("units").over(by_day) - F.col("units")).cast(UNITS).alias("units_before"),
                    (F.sum("value").over(by_day) - F.col("value")).cast(UNITS).alias("value_before")))

    by_month = Window.partitionBy("item_name").orderBy("month")
    months = (stock_issues.where(F.col("form_type").isin(list(issue_forms))).where("quantity > 0")
              .groupBy("item_name", month_start("issue_ts").alias("month"))
              .agg(F.sum("quantity").cast("decimal(38,3)").alias("issued"),
                   sum_or_zero("cost_amount").alias("recorded_cost"))
              .withColumn("issued_through", F.sum("issued").over(by_month).cast(UNITS)))

    # The receipt day in which each month's last unit came in: the latest that starts below it.
    latest = Window.partitionBy("item_name").orderBy("place", F.col("month").isNotNull())
    points = (months.select("*", F.col("issued_through").alias("place"))
              .unionByName(days.select("item_name", F.col("units_before").alias("place"),
                                       F.struct("day", "units", "value", "units_before", "value_before").alias("receipts")),
                           allowMissingColumns=True)
              .withColumn("receipts", F.last("receipts", ignorenulls=True).over(latest))
              .where("month is not null").drop("place").select("*", "receipts.*").drop("receipts")
              .fillna(0, ["units", "value", "units_before", "value_before"])
              .withColumn("into_day", F.col("issued_through") - F.col("units_before")))

    within = Window.partitionBy("item_name", "day").orderBy("receipt_ts", "voucher_code", "unit_price", "unit_factor")
    split_days = points.where("into_day < units").select("item_name", "day", "month", "into_day")
    before = F.sum("units").over(within) - F.col("units")
    used = F.greatest(F.least(F.col("into_day") - F.col("before"), F.col("units")), F.lit(0)).cast("double")
    parts = (lines.join(split_days.select("item_name", "day").distinct(), ["item_name", "day"], "left_semi")
             .withColumn("before", before)
             .join(split_days, ["item_name", "day"])
             .groupBy("item_name", "month")
             .agg(F.sum(used * F.col("unit_price").cast("double") / F.col("unit_factor").cast("double")).alias("part")))

    whole = F.when(F.col("into_day") < F.col("units"), F.col("value_before")).otherwise(F.col("value_before") + F.col("value"))
    beyond = F.greatest(F.col("into_day") - F.col("units"), F.lit(0))
    totals = (points.join(parts, ["item_name", "month"], "left")
              .withColumns({"whole": whole.cast(UNITS), "part": F.coalesce("part", F.lit(0.0)), "beyond": beyond.cast(UNITS)}))
    since = lambda c: F.col(c) - F.lag(c, 1, 0).over(by_month)
    return totals.select("item_name", "month", "issued", since("beyond").cast(UNITS).alias("uncovered"),
                         (since("whole").cast("double") + since("part")).alias("fifo_cost"), "recorded_cost")


def run_fifo_issue_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    return fifo_issue_cost(read_table(spark, source_dir, "stock_receipts"), read_table(spark, source_dir, "stock_issues"))


# ---------------------------------------------------------------- expected-result SQL

FIFO_ISSUE_COST_SQL = """
WITH received AS (
  SELECT item_name, quantity * unit_factor AS units, CAST(unit_price AS DOUBLE) / unit_factor AS price,
         SUM(quantity * unit_factor) OVER (PARTITION BY item_name ORDER BY receipt_ts, voucher_code, unit_price, unit_factor
                                           ROWS UNBOUNDED PRECEDING) AS through
  FROM stock_receipts WHERE warehouse_id = 2 AND form_type IN (1, 6) AND quantity > 0 AND unit_factor > 0),
issues AS (
  SELECT item_name, CAST(date_trunc('month', issue_ts) AS DATE) AS month, quantity, cost_amount,
         SUM(quantity) OVER (PARTITION BY item_name ORDER BY issue_ts ROWS UNBOUNDED PRECEDING) AS through
  FROM stock_issues WHERE form_type IN (2, 3, 10) AND quantity > 0),
months AS (
  SELECT item_name, month, SUM(quantity) AS issued, MIN(through - quantity) AS first, MAX(through) AS last,
         CAST(COALESCE(SUM(cost_amount), 0) AS DECIMAL(38,2)) AS recorded_cost
  FROM issues GROUP BY 1, 2),
covered AS (
  SELECT m.item_name, m.month, SUM(LEAST(r.through, m.last) - GREATEST(r.through - r.units, m.first)) AS units,
         SUM((LEAST(r.through, m.last) - GREATEST(r.through - r.units, m.first)) * r.price) AS cost
  FROM months m JOIN received r ON r.item_name = m.item_name AND r.through > m.first AND r.through - r.units < m.last
  GROUP BY 1, 2)
SELECT m.item_name, m.month, m.issued, CAST(m.issued - COALESCE(c.units, 0) AS DECIMAL(38,6)) AS uncovered,
       COALESCE(c.cost, 0) AS fifo_cost, m.recorded_cost
FROM months m LEFT JOIN covered c USING (item_name, month)
"""
