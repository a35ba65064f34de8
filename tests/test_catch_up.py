"""Catching up with a change log gives what single sweeps give."""

import datetime as dt

from pyspark.sql import functions as F

from hospark.plans import audit


def test_catching_up_equals_single_sweeps(spark, tmp_path):
    start = dt.datetime(2025, 12, 1)
    # Change times made up for the test: ties, a row stored twice, a null and an old one.
    minutes = [0, 1, 1, 1, 2, 3, 3, 4, 5, 5, 5, 5, 6]
    rows = [("a", start + dt.timedelta(minutes=m), i) for i, m in enumerate(minutes)] + [("a", start, 0)]
    rows += [("b", start + dt.timedelta(minutes=m), 50 + m) for m in range(4)]
    rows += [("b", None, 90), ("idle", dt.datetime(2020, 1, 1), 91)]
    log = spark.createDataFrame([(t, ts, i, f"row {i}") for t, ts, i in rows],
                                "source_table string, log_ts timestamp_ntz, row_id long, payload string")
    got = audit.audit_sweeps_until_empty(log, f"{tmp_path}/state", f"{tmp_path}/outbox", n=3).collect()

    delivered, sweep = [], 0
    while digests := audit.audit_poll_sweep(log, f"{tmp_path}/state1", f"{tmp_path}/outbox1", n=3).collect():
        sweep += 1
        delivered += [(sweep, r.source_table, p) for r in digests for p in r.payloads]
    assert sorted((r.sweep, r.source_table, r.payload) for r in got) == sorted(delivered)
    assert len(got) == len(rows) - 2

    def saved(name):
        return sorted(map(str, spark.read.parquet(f"{tmp_path}/{name}").drop("write_id").collect()))

    assert saved("outbox") == saved("outbox1")
    states = [audit.read_cursor_state(spark, f"{tmp_path}/{s}") for s in ("state", "state1")]
    assert states[0].exceptAll(states[1]).isEmpty() and states[0].count() == 3
    newest = [spark.read.parquet(f"{tmp_path}/{s}").agg(F.max("v")).first()[0] for s in ("state", "state1")]
    assert newest[0] == newest[1]
