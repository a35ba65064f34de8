import datetime as dt

import pytest

from hospark.__main__ import main


def test_list_names_every_report(capsys):
    main(["list"])
    names = capsys.readouterr().out.split()
    assert "revenue.department_revenue" in names and "audit_monitor.audit_change_monitor" in names
    assert len(names) >= 69


def test_run_saves_the_result(spark, sf001, tmp_path):
    out = str(tmp_path / "dept")
    main(["run", "stock.doctor_earnings", "--source", sf001, "--out", out])
    assert spark.read.parquet(out).count() > 0


def test_run_covers_one_month(spark, sf001, tmp_path):
    out = str(tmp_path / "january")
    main(["run", "revenue.department_revenue", "--source", sf001, "--out", out, "--start", "2025-01-01",
          "--end", "2025-02-01"])
    assert [r.month for r in spark.read.parquet(out).select("month").distinct().collect()] == [dt.date(2025, 1, 1)]


def test_period_is_refused_where_there_is_none(sf001):
    with pytest.raises(SystemExit):
        main(["run", "doctors.list_specialties", "--source", sf001, "--out", "unused", "--start", "2025-01-01"])
