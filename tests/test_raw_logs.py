"""Raw log tables that fail, appear late or change are read at a later trigger. All rows are made up for the tests."""

import json
import threading
import time

from hospark.streaming.raw_logs import catch_up_raw_logs, delivered_raw_rows, watch_raw_logs


def rows(spark, columns, *values):
    return spark.createDataFrame(list(values), f"row_id long, log_ts string, {columns}")


def delivered(spark, base):
    return sorted((r.source_table, r.row_id, r.fields, {k: v for k, v in json.loads(r.payload).items() if v is not None})
                  for r in delivered_raw_rows(spark, f"{base}/out").collect())


def test_failed_late_and_changed_tables_lose_nothing(spark, tmp_path):
    base = str(tmp_path)
    sources = {n: f"{base}/{n}" for n in ("good", "late", "broken")}
    trigger = lambda: set(catch_up_raw_logs(spark, sources, f"{base}/out", f"{base}/box", f"{base}/ck"))
    rows(spark, "A int", (1, "2025-12-01 10:00:00", 5), (2, "2025-01-01 10:00:00", 5), (3, None, 5)).write.parquet(sources["good"])
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken/part.parquet").write_bytes(b"not a table")
    assert trigger() == {"late", "broken"}
    assert delivered(spark, base) == [("good", 1, ["A"], {"A": 5})]

    rows(spark, "A int, `B.b` string", (4, "2025-12-02 10:00:00", None, "ə")).write.mode("append").parquet(sources["good"])
    rows(spark, "C double", (5, "2025-12-01 10:00:00", 1.5), (5, "2025-12-01 10:00:00", 1.5)).write.parquet(sources["late"])
    rows(spark, "D int", (6, "2025-12-01 10:00:00", None)).write.mode("overwrite").parquet(sources["broken"])
    assert trigger() == set() and trigger() == set()
    late = ("late", 5, ["C"], {"C": 1.5})
    assert delivered(spark, base) == [("broken", 6, [], {}), ("good", 1, ["A"], {"A": 5}), ("good", 4, ["B.b"], {"B.b": "ə"}),
                                      late, late]
    box = spark.read.parquet(f"{base}/box")
    assert sorted((r.source_table, r.rows) for r in box.collect()) == [("broken", 1), ("good", 1), ("good", 1), ("late", 2)]


def test_watching_goes_on_until_it_is_stopped(spark, tmp_path):
    base, stop = str(tmp_path), threading.Event()
    watch = threading.Thread(target=watch_raw_logs, args=(
        spark, {"t": f"{base}/t"}, f"{base}/out", f"{base}/box", f"{base}/ck", stop), kwargs={"every_seconds": 0.2})
    watch.start()
    rows(spark, "A int", (1, "2025-12-01 10:00:00", 5)).write.parquet(f"{base}/t")
    for _ in range(200):
        if (tmp_path / "box").exists() and list((tmp_path / "box").glob("write_id=*/*.parquet")):
            break
        time.sleep(0.2)
    stop.set()
    watch.join(60)
    assert not watch.is_alive() and delivered(spark, base) == [("t", 1, ["A"], {"A": 5})]
