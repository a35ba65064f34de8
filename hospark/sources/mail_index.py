"""A search index of the mailbox: finds the messages with a word without parsing or reading all of them.

An index is a folder of two tables that new mail only adds to:

- ``grams``: for each three characters in a row that a message holds, the message's number. Sorted,
  so that a search reads only the files and row groups with its own characters.
- ``texts``: the parsed messages, split into ``bucket`` folders by number, of which a search reads those
  that hold candidates.

Any part of a word can be searched for, as a candidate must hold all of its characters three by
three; the texts then decide. One job at a time may write to an index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hospark.session import materialize
from hospark.sources.mail import parse_mail
from hospark.sources.mail_store import new_files, read_stored

BUCKETS = 64


def grams(text: Column) -> Column:
    """The distinct runs of three characters in ``text``, lower-cased; none for shorter texts and nulls."""
    letters = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), ""), lambda c: c != "")
    from_place = lambda n: F.slice(letters, n, F.greatest(F.size(letters), F.lit(1)))
    join = lambda a, b: F.concat(a, b)
    # Runs that reach over the end of the text are null.
    runs = F.zip_with(F.zip_with(letters, from_place(2), join), from_place(3), join)
    return F.array_distinct(F.array_compact(runs))


def contains_word(word: str) -> Column:
    """Whether a message's decoded headers or its body contain ``word``, after plain lower-casing of both."""
    needle = F.lower(F.lit(word))
    return (F.coalesce(F.lower("headers_text").contains(needle), F.lit(False))
            | F.coalesce(F.lower("body_text").contains(needle), F.lit(False)))


def index_mail(mail_archive: DataFrame, index: str) -> None:
    """Adds the mail files that the index does not have. Files that are not messages are kept, but never found.

    Texts are written last: if a run is cut off, the next one adds its files again,
    and repeated grams change nothing.
    """
    number = F.xxhash64("path")
    parsed = materialize(parse_mail(new_files(mail_archive, index, "texts")).drop("parts")
                         .withColumn("message", number).withColumn("bucket", F.pmod(number, F.lit(BUCKETS)).cast("int")))
    (parsed.where("error is null")
     .select("message", F.explode(F.array_union(grams(F.col("headers_text")), grams(F.col("body_text")))).alias("gram"))
     .repartitionByRange("gram", "message").sortWithinPartitions("gram", "message")
     .write.mode("append").parquet(f"{index}/grams"))
    parsed.hint("rebalance", "bucket").write.mode("append").partitionBy("bucket").parquet(f"{index}/texts")


def candidates(spark: SparkSession, index: str, word: str) -> DataFrame | None:
    """``bucket`` and ``message`` of all messages that may hold ``word``, or None if it is too short to tell."""
    wanted = spark.range(1).select(grams(F.lit(word))).first()[0]
    if not wanted:
        return None
    return (read_stored(spark, index, "grams").where(F.col("gram").isin(wanted)).distinct()
            .groupBy("message").agg(F.count(F.lit(1)).alias("held")).where(F.col("held") == len(wanted))
            .select("message", F.pmod("message", F.lit(BUCKETS)).cast("int").alias("bucket")))


def find_mail(spark: SparkSession, index: str, word: str) -> DataFrame:
    """The parsed messages of the index whose headers or body contain ``word``, whatever its case.

    Words of one or two characters are looked for in all texts.
    """
    texts, near = read_stored(spark, index, "texts"), candidates(spark, index, word)
    if near is not None:
        texts = texts.join(near, ["bucket", "message"], "left_semi")
    return texts.where(F.col("error").isNull() & contains_word(word)).drop("bucket", "message")
