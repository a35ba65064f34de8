"""Day-end figures of the change log: closed days stay as published, whatever the batches."""

import datetime as dt

import pytest

from hospark.sources.tables import read_table
from hospark.streaming import daily_close as C
from tests.compare import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_closed_days_match_sql(spark, request, folder):
    source, duck = [request.getfixturevalue(f) for f in (("sf001", "duck001") if folder == "sf0.01" else ("odd_dir", "duck_odd"))]
    assert_same(C.run_audit_daily_close(spark, source), duck, C.AUDIT_DAILY_CLOSE_SQL)


def test_batches_and_restarts_do_not_alter_closed_days(spark, sf001, tmp_path):
    log = read_table(spark, sf001, "audit_log")
    table, base = str(tmp_path / "src/audit_log.parquet"), str(tmp_path)
    borders = [dt.datetime(2000, 1, 1), dt.datetime(2025, 10, 1), dt.datetime(2025, 11, 10), dt.datetime(2100, 1, 1)]
    published = {}
    for start, end in zip(borders, borders[1:]):  # in landing order
        log.where((log.landed_ts >= start) & (log.landed_ts < end)).repartition(2).write.mode("append").parquet(table)
        C.start_daily_close(spark, f"{base}/src", base, f"{base}/ck", available_now=True).awaitTermination()
        now = {(r.day, r.source_table): r.changes for r in C.published_figures(spark, base).read().collect()}
        assert published.items() <= now.items()
        published = now
    got = {(r.day, r.source_table): (r.changes, r.late) for r in C.closed_days(spark, base).collect()}
    assert got == {(r.day, r.source_table): (r.changes, r.late) for r in C.run_audit_daily_close(spark, sf001).collect()}
    assert published == {key: changes for key, (changes, _) in got.items()}
