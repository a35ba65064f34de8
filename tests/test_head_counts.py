"""Head counts from stored bitmaps, and numbering rows over many tasks."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from hospark.operators import number_rows
from hospark.plans import head_counts as H
from hospark.sources.tables import read_table
from tests.compare import assert_same


@pytest.mark.parametrize("folder,con", [("sf001", "duck001"), ("odd_dir", "duck_odd")])
def test_counts_match_sql(spark, request, folder, con):
    assert_same(H.run_patient_head_counts(spark, request.getfixturevalue(folder)), request.getfixturevalue(con),
                H.PATIENT_HEAD_COUNTS_SQL)


def test_later_months_extend_the_store(spark, sf001, duck001, tmp_path, monkeypatch):
    lines, store = read_table(spark, sf001, "service_lines"), str(tmp_path)
    H.add_months(lines.where(lines.service_ts < dt.datetime(2023, 12, 1)), store)
    with monkeypatch.context() as m:  # a run that is cut off before it marks its months
        m.setattr(F, "bitmap_construct_agg", lambda _: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            H.add_months(lines.where(lines.service_ts < dt.datetime(2024, 3, 1)), store)
    before = H.head_counts(spark, store).where("is_total and period_type = 'month'").count()
    H.add_months(lines, store)
    H.add_months(lines, store)
    assert before == 11
    assert_same(H.head_counts(spark, store), duck001, H.PATIENT_HEAD_COUNTS_SQL)


def test_numbers_equal_one_window(spark):
    rows = spark.range(5000).select(F.pmod(F.xxhash64("id"), F.lit(40)).alias("hot"), "id")
    want = rows.withColumn("row_no", F.row_number().over(Window.orderBy("hot", "id")))
    got = number_rows(rows, ["hot", "id"])
    assert got.count() == 5000 and got.exceptAll(want.withColumn("row_no", F.col("row_no").cast("long"))).isEmpty()
    assert number_rows(rows.limit(0), ["id"]).count() == 0
