"""Exact duplicates by sorting whole texts.

Rows are range-partitioned at sampled splitters and sorted by their normalised
text, so that equal texts lie next to each other and are found by comparing
neighbours in full. The splitters are drawn from the first characters and the
length rather than from whole texts, which keeps the sample small however long
the texts are. Only texts whose first characters and length hold more than one
range's share of all bytes are cut into slices, each sorted in a task of its
own; one text of each run of copies in a slice is then compared with those of
the other slices, again in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from hospark.llm.common import lower_ascii, partitions, read, with_row
from hospark.session import materialize

HEAD_CHARS = 48
# What a row weighs besides its text.
ROW_BYTES = 64


def hot_ranges(keyed: DataFrame, ranges: int) -> DataFrame:
    """Pairs of ``head`` and ``size`` with more than one of ``ranges`` equal shares of all bytes.

    There are fewer of them than ranges, so the result is always small. ``slices`` is
    the number of shares that a pair fills, rounded up.
    """
    seen = Observation()
    weight = F.col("size") + ROW_BYTES
    heaviest = materialize(keyed.observe(seen, F.sum(weight).alias("total")).groupBy("head", "size")
                           .agg(F.sum(weight).alias("weight")).orderBy(F.desc("weight")).limit(ranges))
    share = 1.0 if heaviest.isEmpty() else seen.get["total"] / ranges
    return (heaviest.where(F.col("weight") > share)
            .select("head", "size", F.ceil(F.col("weight") / share).alias("slices")))


def exact_groups(docs: DataFrame, *also: str) -> DataFrame:
    """The group of equal texts that each row of ``docs`` (doc_id, text) belongs to.

    Texts are equal when they are identical after lower-casing A-Z. Returns one
    row per input row: ``doc_id``, ``keep_id`` (the largest doc_id of the group),
    ``group_size``, ``kept`` (true for one row of each group) and
    ``text_sha256`` (of the normalised text in UTF-8), and the columns ``also``.

    A null text counts as empty, and empty texts form a group. If the row that
    stays occurs several times, one occurrence is kept. Rows without a doc_id
    stay only if their whole group has none. Other columns are ignored. An empty
    table gives an empty result.
    """
    body = F.coalesce(F.col("text"), F.lit(""))
    keyed = (docs.select(*also, "doc_id", body.alias("body"))
             .select(*also, "doc_id", "body", lower_ascii(F.substring("body", 1, HEAD_CHARS)).alias("head"),
                     F.octet_length("body").alias("size")))
    hot = hot_ranges(keyed.select("head", "size"), partitions(docs.sparkSession))
    slice_no = F.when(F.col("slices").isNotNull(), F.pmod(F.xxhash64("doc_id", *also), F.col("slices"))).otherwise(-1)
    ranged = (keyed.join(F.broadcast(hot), ["head", "size"], "left").withColumn("slice", slice_no).drop("slices")
              .repartitionByRange("head", "size", "slice"))

    run = Window.partitionBy("head", "size", "slice", "content")
    newest_first = run.orderBy(F.col("doc_id").desc_nulls_last())
    is_sliced = F.col("slice") >= 0
    runs = materialize(
        ranged.select(*also, "doc_id", "head", "size", "slice", lower_ascii(F.col("body")).alias("content"),
                      F.monotonically_increasing_id().alias("place"))
        .select(*also, "doc_id", "slice", "content",
                F.row_number().over(newest_first).alias("nth"),
                F.max("doc_id").over(run).alias("keep_id"),
                F.count(F.lit(1)).over(run).alias("group_size"),
                F.min("place").over(run).alias("run"))
        .select(*also, "doc_id", "slice", "nth", "keep_id", "group_size", "run",
                F.sha2("content", 256).alias("text_sha256"),
                F.when(is_sliced & (F.col("nth") == 1), F.col("content")).alias("content")))

    whole = Window.partitionBy("content")
    best_run = whole.orderBy(F.col("keep_id").desc_nulls_last(), "run")
    merged = (runs.where(is_sliced & (F.col("nth") == 1))
              .select("run", F.max("keep_id").over(whole).alias("keep_id"),
                      F.sum("group_size").over(whole).alias("group_size"),
                      (F.row_number().over(best_run) == 1).alias("has_kept")))
    sliced = runs.where(is_sliced).drop("keep_id", "group_size").join(merged, "run")
    columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256", *also]
    return (runs.where(~is_sliced).withColumn("kept", F.col("nth") == 1).select(columns)
            .unionByName(sliced.withColumn("kept", F.col("has_kept") & (F.col("nth") == 1)).select(columns)))


def drop_exact_copies(docs: DataFrame, row: Column | None = None) -> DataFrame:
    """``docs`` with one row of each group of equal texts: the one with the largest doc_id.

    All columns are returned as they are. Of repeated rows one stays, and a row
    without a doc_id stays if its whole group has none, once. ``row`` tells rows apart
    (see ``with_row``).
    """
    rows = with_row(docs, row)
    dropped = exact_groups(rows, "_row").where(~F.col("kept")).select("_row")
    return rows.join(dropped, "_row", "left_anti").select(docs.columns)


def run_exact_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact groups over the whole ``documents`` table."""
    return exact_groups(read(spark, source_dir, "documents"))
