"""The compacted state log, outboxes of many messages and split outputs with a hot key."""

from pyspark.sql import functions as F

from hospark.sinks import append_outbox, write_split
from hospark.state import StateLog


def totals(spark, path):
    return StateLog(spark, str(path), "key string, n bigint",
                    lambda rows: rows.groupBy("key").agg(F.sum("n").alias("n")), compact_after=3)


def one(spark, key, n):
    return spark.createDataFrame([(key, n)], "key string, n bigint")


def state(log):
    return {r.key: r.n for r in log.read().collect()}


def test_reads_cost_the_same_after_many_versions(spark, tmp_path):
    log = totals(spark, tmp_path / "s")
    assert state(log) == {} and log.version() == 0
    for version in range(1, 12):
        log.add(one(spark, f"k{version % 2}", version), version)
    assert state(log) == {"k1": 36, "k0": 30} and log.version() == 11
    assert len(list((tmp_path / "s").glob("epoch=*"))) > 3
    assert len(log._newest()[1].inputFiles()) <= 3


def test_a_version_counts_once(spark, tmp_path):
    log = totals(spark, tmp_path / "s")
    for version in (1, 2, 2, 1, 3, 4, 4):
        log.add(one(spark, "k", 10 ** version), version)
    assert state(log) == {"k": 11110}


def test_unfinished_writes_are_not_seen(spark, tmp_path):
    log = totals(spark, tmp_path / "s")
    for version in (1, 2, 3):
        log.add(one(spark, "k", 1), version)
    # What jobs leave behind that were cut off while writing a version or opening an epoch.
    (tmp_path / "s/epoch=0/v=4/_temporary/0").mkdir(parents=True)
    (tmp_path / "s/epoch=1/v=3/_temporary/0").mkdir(parents=True)
    assert state(log) == {"k": 3} and log.version() == 3
    log.add(one(spark, "k", 1), 4)
    assert state(log) == {"k": 4} and log.version() == 4


def test_a_backlog_of_messages_makes_few_files(spark, tmp_path):
    messages = spark.range(100_000).select(F.concat(F.lit("table "), F.col("id")).alias("source_table"), F.lit("s").alias("subject"))
    for _ in range(2):
        append_outbox(messages.repartition(4), str(tmp_path / "box"), "sweep-1")
    box = spark.read.parquet(str(tmp_path / "box"))
    assert box.count() == 100_000 and len(box.inputFiles()) <= 4


def test_a_hot_key_is_written_by_many_tasks(spark, tmp_path):
    rows = spark.range(400_000).select(F.when(F.col("id") % 10 == 0, F.col("id") % 3).otherwise(F.lit(9)).alias("key"),
                                       F.sha2(F.col("id").cast("string"), 256).alias("value"))
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "2m")
    try:
        write_split(rows.repartition(8), ["key"], str(tmp_path / "split"), order=["value"])
    finally:
        spark.conf.set(size, before)
    files = [len(list((tmp_path / f"split/key={k}").glob("*.parquet"))) for k in (0, 9)]
    assert files[0] <= 2 < files[1]
    assert spark.read.parquet(str(tmp_path / "split")).count() == 400_000
