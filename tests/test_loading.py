from hospark.plans import loading as L
from tests.compare import assert_same


def test_matches_sql(spark, sf001, duck001):
    assert_same(L.run_load_source_tables(spark, sf001), duck001, L.LOAD_SOURCE_TABLES_SQL)


def test_normalised_tables_have_no_empty_text(spark, odd_dir, tmp_path):
    out = str(tmp_path / "loaded")
    report = {r.table_name: r for r in L.load_source_tables(spark, odd_dir, out, tables=["staff"]).collect()}
    staff = spark.read.parquet(f"{out}/staff.parquet")
    assert staff.filter("staff_code = ''").count() == 0
    assert staff.count() == report["staff"].rows
    raw = spark.read.parquet(f"{odd_dir}/staff.parquet")
    empties = sum(raw.filter(f"{c} = ''").count() for c in ("staff_code", "first_name", "last_name"))
    assert report["staff"].empty_to_null == empties


def test_reports_read_the_loaded_tables(spark, sf001, tmp_path):
    from hospark.plans import revenue as R
    out = str(tmp_path / "loaded")
    L.load_source_tables(spark, sf001, out, tables=["service_lines"])
    loaded = R.run_department_revenue(spark, out).filter("is_total").orderBy("month").collect()
    raw = R.run_department_revenue(spark, sf001).filter("is_total").orderBy("month").collect()
    assert [(r.month, r.visits, r.self_pay, r.mandatory) for r in loaded] == \
        [(r.month, r.visits, r.self_pay, r.mandatory) for r in raw]
