"""Property tests of the reshaping operators on small generated inputs."""

import datetime as dt
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hospark.functions import safe_key
from hospark.operators import month_trend, with_totals
from hospark.plans.doctors import distinct_counts

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
MONTHS = [dt.date(2024, m, 1) for m in range(1, 7)]

rows_strategy = st.lists(
    st.tuples(st.sampled_from(MONTHS), st.sampled_from(["a", "b", None]), st.integers(-5, 50)),
    min_size=1, max_size=25)


@SETTINGS
@given(rows=rows_strategy)
def test_totals_sum_their_lines(spark, rows):
    detail = (spark.createDataFrame(rows, "month date, name string, v long")
              .groupBy("month", "name").agg(F.sum("v").alias("v")))
    out = with_totals(detail, ["month"], ["v"]).collect()
    want = defaultdict(int)
    for m, _, v in rows:
        want[m] += v
    totals = {r.month: r.v for r in out if r.is_total}
    assert totals == dict(want)
    assert all(r.name is None for r in out if r.is_total)
    assert sum(r.v for r in out if not r.is_total) == sum(v for _, _, v in rows)


@SETTINGS
@given(rows=rows_strategy)
def test_trend_deltas_telescope(spark, rows):
    values = (spark.createDataFrame(rows, "month date, name string, v long")
              .groupBy("month", "name").agg(F.sum("v").cast("double").alias("value")))
    out = month_trend(values, "name").collect()
    shown = sorted({m for m, _, _ in rows})
    by_name = defaultdict(list)
    for r in out:
        if not r.is_total:
            by_name[r.name].append(r)
    for name, series in by_name.items():
        series.sort(key=lambda r: r.month)
        assert [r.month for r in series] == shown
        assert series[0].delta is None
        deltas = sum(r.delta for r in series[1:])
        assert abs(deltas - (series[-1].value - series[0].value)) < 1e-9
        assert abs(sum(r.value for r in series) - series[0].total) < 1e-9
    grand = sum(v for _, _, v in rows)
    assert all(abs(r.total - grand) < 1e-9 for r in out if r.is_total)


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["x", "y"]), st.sampled_from(["p1", "p2", "p3", None]),
                               st.sampled_from(["Ayaktan", "Yatan", "other", None])), min_size=1, max_size=30))
def test_distinct_counts_match_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k string, patient string, kind string")
    got = {r.k: (r.out, r.inp) for r in distinct_counts(
        df, ["k"], "patient", {"out": F.col("kind") == "Ayaktan", "inp": F.col("kind") == "Yatan"}).collect()}
    want = {}
    for k in {r[0] for r in rows}:
        outs = {p for kk, p, t in rows if kk == k and p is not None and t == "Ayaktan"}
        ins = {p for kk, p, t in rows if kk == k and p is not None and t == "Yatan"}
        want[k] = (len(outs), len(ins))
    assert got == want


@SETTINGS
@given(text=st.text(min_size=0, max_size=60))
def test_safe_keys_never_leave_the_folder(spark, text):
    key = spark.createDataFrame([(text,)], "t string").select(safe_key("t").alias("k")).first().k
    assert "/" not in key and "\\" not in key and len(key) <= 31
    assert key not in (".", "..") or text in (".", "..")


ledger_rows = st.lists(st.tuples(
    st.sampled_from(["S1", "S2", "Bilinmeyen Firma"]),
    st.sampled_from([dt.datetime(2024, 1, d) for d in (1, 2, 5, 9)]),
    st.sampled_from(["V1", "V2", None]), st.sampled_from(["item a", "item b"]),
    st.integers(1, 3)), min_size=1, max_size=30, unique_by=lambda r: (r[0], r[1], r[2], r[3]))


@SETTINGS
@given(rows=ledger_rows)
def test_ledger_numbering_equals_one_window_per_supplier(spark, rows):
    from pyspark.sql import Window

    from hospark.plans.stock import number_ledger_lines
    detail = spark.createDataFrame(
        [(s, ts, v, i, None, None, 1.0, q) for s, ts, v, i, q in rows],
        "supplier_name string, receipt_ts timestamp_ntz, voucher_code string, item_name string, "
        "lot_no string, unit_name string, unit_price double, quantity int")
    order = [F.asc_nulls_last(c) for c in ["receipt_ts", "voucher_code", "item_name", "lot_no", "unit_name",
                                           "unit_price"]]
    want = detail.withColumn("line_no", F.row_number().over(Window.partitionBy("supplier_name").orderBy(*order)))
    got = number_ledger_lines(detail)
    key = ["supplier_name", "receipt_ts", "voucher_code", "item_name"]
    def rows_of(df):
        return sorted((tuple(r) for r in df.select(*key, "line_no").collect()), key=repr)

    assert rows_of(got) == rows_of(want)


log_rows = st.lists(st.tuples(
    st.sampled_from(["t.a", "t.b"]),
    st.one_of(st.none(), st.integers(0, 500).map(lambda m: dt.datetime(2025, 11, 4) + dt.timedelta(minutes=m))),
    st.integers(0, 300).map(lambda m: dt.datetime(2025, 11, 4) + dt.timedelta(minutes=m))),
    min_size=1, max_size=30)


@SETTINGS
@given(rows=log_rows)
def test_late_arrivals_equal_a_sequential_scan(spark, rows):
    from hospark.plans.audit import audit_late_arrivals
    data = [(t, lt, i, landed, "{}") for i, (t, lt, landed) in enumerate(rows)]
    log = spark.createDataFrame(data, "source_table string, log_ts timestamp_ntz, row_id long, "
                                      "landed_ts timestamp_ntz, payload string")
    got = {r.source_table: (r.rows, r.late_rows, r.max_lag_seconds) for r in audit_late_arrivals(log).collect()}
    want = {}
    for table in {r[0] for r in data}:
        newest, late, lag = None, 0, None
        for _, ts, _, _, _ in sorted((r for r in data if r[0] == table), key=lambda r: (r[3], r[2])):
            if ts is not None and newest is not None and ts < newest:
                late += 1
                lag = max(lag or 0.0, (newest - ts).total_seconds())
            if ts is not None and (newest is None or ts > newest):
                newest = ts
        want[table] = (sum(1 for r in data if r[0] == table), late, lag)
    assert got == want
