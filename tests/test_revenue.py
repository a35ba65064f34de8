import pytest

from hospark.plans import revenue as R
from tests.compare import assert_same

CASES = [
    ("department_revenue", R.run_department_revenue, R.DEPARTMENT_REVENUE_SQL),
    ("warehouse_drug_revenue", R.run_warehouse_drug_revenue, R.WAREHOUSE_DRUG_REVENUE_SQL),
    ("monthly_revenue_summary", R.run_monthly_revenue_summary, R.MONTHLY_REVENUE_SUMMARY_SQL),
    ("monthly_revenue_summary_alt", R.run_monthly_revenue_summary_alt, R.MONTHLY_REVENUE_SUMMARY_ALT_SQL),
    ("department_month_summary", R.run_department_month_summary, R.DEPARTMENT_MONTH_SUMMARY_SQL),
    ("warehouse_month_summary", R.run_warehouse_month_summary, R.WAREHOUSE_MONTH_SUMMARY_SQL),
    ("department_trend", R.run_department_trend, R.DEPARTMENT_TREND_SQL),
    ("warehouse_trend", R.run_warehouse_trend, R.WAREHOUSE_TREND_SQL),
]


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, duck001, name, run, sql):
    assert_same(run(spark, sf001), duck001, sql)


@pytest.mark.parametrize("name,run,sql", CASES[:2], ids=[c[0] for c in CASES[:2]])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, name, run, sql):
    assert_same(run(spark, odd_dir), duck_odd, sql)


def test_summary_has_every_month_of_a_bounded_period(spark, sf001):
    from hospark.sources.tables import read_table
    t = [read_table(spark, sf001, n) for n in ("stock_issues", "visits", "service_lines")]
    out = R.monthly_revenue_summary(*t, "2022-11-01", "2023-03-01").toPandas()
    detail = out[~out.is_total].sort_values("month")
    assert [str(m) for m in detail.month] == ["2022-11-01", "2022-12-01", "2023-01-01", "2023-02-01"]
    assert float(detail.drug_gross.iloc[0]) == 0 and float(detail.drug_gross.iloc[2]) > 0
    total = out[out.is_total]
    assert abs(float(total.drug_gross.iloc[0]) - float(detail.drug_gross.sum())) < 1e-6


def test_summary_reconciles_with_its_sources(spark, sf001):
    from hospark.sources.tables import read_table
    t = [read_table(spark, sf001, n) for n in ("stock_issues", "visits", "service_lines")]
    summary = R.monthly_revenue_summary(*t, "2024-01-01").toPandas()
    drug = R.warehouse_drug_revenue(t[0], t[1], "2024-01-01").toPandas()
    assert abs(float(summary[summary.is_total].drug_gross.iloc[0]) - float(drug[~drug.is_total].gross.sum())) < 1e-6
    assert str(summary[~summary.is_total].month.min()) == "2024-01-01"


def test_workbook_writes_every_sheet(spark, sf001, tmp_path):
    from hospark.sources.tables import read_table
    t = [read_table(spark, sf001, n) for n in ("stock_issues", "visits", "service_lines")]
    index = {r.result: r.path for r in R.revenue_workbook(*t, str(tmp_path / "wb"), "2024-01-01", "2024-03-01").collect()}
    assert len(index) == 10
    for path in index.values():
        assert spark.read.parquet(path).count() > 0
    notes = {r.topic: r.note for r in spark.read.parquet(index["notes"]).collect()}
    assert notes["period"] == "01.01.2024 to 29.02.2024" and "1.18" in notes["VAT"]
    february = spark.read.parquet(f"{index['department_by_month']}/month=2024-02-01")
    want = R.department_revenue(t[2], "2024-02-01", "2024-03-01").select(february.columns)
    assert february.count() == want.count() and february.where("is_total").first().visits == want.where("is_total").first().visits


def test_trend_sheet_deltas_add_up(spark, sf001):
    from hospark.operators import trend_layout
    from hospark.sources.tables import read_table
    lines = read_table(spark, sf001, "service_lines")
    sheet = trend_layout(R.department_trend(lines, "2024-01-01", "2024-07-01"), "department_name").toPandas()
    months = [c for c in sheet.columns if c[:2] == "20"]
    assert len(months) == 6 and sheet.is_total.iloc[-1]
    for _, row in sheet[~sheet.is_total].iterrows():
        deltas = sum(row[f"delta {m}"] for m in months[1:])
        assert abs(deltas - (row[months[-1]] - row[months[0]])) < 1e-6
        assert abs(sum(row[m] for m in months) - row.total) < 1e-6
    total = sheet[sheet.is_total].iloc[0]
    assert all(total[f"delta {m}"] != total[f"delta {m}"] for m in months[1:])
