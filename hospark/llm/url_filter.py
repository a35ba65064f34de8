"""Allows or blocks web pages by their address.

A written list of rules decides where it applies. For other pages, Spark's
FP-growth mines combinations of address tokens that go with a verdict on the
pages that the list decides; combinations with enough support and confidence
become rules. They are matched by an inverted index from token to rule, once
for each distinct set of tokens.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hospark.llm.common import lower_ascii, read
from hospark.session import materialize

# Verdict, host and path of each written rule.
RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]
DEFAULT = "allow"
MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.8
VERDICT = "verdict "


def with_parts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``host`` and ``path`` of each page; both are empty without ``://``."""
    address = F.coalesce(F.col("url"), F.lit(""))
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return pages.select("page_id", lower_ascii(F.regexp_extract(address, pattern, 1)).alias("host"),
                        F.regexp_extract(address, pattern, 2).alias("path"))


def written_rule(rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule (struct of rule, verdict) that fits ``host`` and ``path``, else null."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, host, path in sorted(rules, key=lambda r: (len(r[1] + r[2]), r)):
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        found = F.when(fits, F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def tokens() -> Column:
    """The distinct tokens of an address: the labels of its host and the parts of its path."""
    labels = F.transform(F.split("host", r"[.]"), lambda t: F.concat(F.lit("host "), t))
    parts = F.transform(F.split("path", "/"), lambda t: F.concat(F.lit("path "), t))
    return F.array_sort(F.array_distinct(F.filter(F.concat(labels, parts), lambda t: ~t.isin("host ", "path "))))


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT,
               min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Token combinations that imply a verdict: ``tokens``, ``verdict``, ``confidence``, ``support``.

    ``labelled`` has ``tokens`` and ``verdict``. A combination is left out if a
    part of it implies the same verdict with at least its confidence.
    """
    baskets = labelled.select(F.concat("tokens", F.array(F.concat(F.lit(VERDICT), "verdict"))).alias("items"))
    if baskets.isEmpty():
        return labelled.sparkSession.createDataFrame(
            [], "tokens array<string>, verdict string, confidence double, support double")
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    mined = materialize(
        model.associationRules
        .where(F.col("consequent")[0].startswith(VERDICT))
        .where(~F.exists("antecedent", lambda t: t.startswith(VERDICT)))
        .select(F.array_sort("antecedent").alias("tokens"),
                F.substring(F.col("consequent")[0], len(VERDICT) + 1, 100).alias("verdict"), "confidence", "support"))
    shorter = mined.alias("s").join(
        mined.alias("l"), (F.col("s.verdict") == F.col("l.verdict")) & (F.size("s.tokens") < F.size("l.tokens"))
        & (F.col("s.confidence") >= F.col("l.confidence"))
        & (F.size(F.array_except("s.tokens", "l.tokens")) == 0))
    return mined.join(shorter.select("l.tokens", "l.verdict").distinct(), ["tokens", "verdict"], "left_anti")


def match_rules(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """The verdict of the most confident mined rule, of equals the most common, for each set of ``tokens`` that any rule fits."""
    index = rules.select(F.xxhash64("tokens", "verdict").alias("rule_id"), "verdict", "confidence", "support",
                         F.size("tokens").alias("needed"), F.explode("tokens").alias("token"))
    best = F.struct("confidence", "support", "verdict")
    return (baskets.select("tokens", F.explode("tokens").alias("token")).join(index, "token")
            .groupBy("tokens", "rule_id", "verdict", "confidence", "support", "needed").count()
            .where("count = needed")
            .groupBy("tokens").agg(F.max(best)["verdict"].alias("mined")))


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """The verdict on each row of ``pages`` (page_id, url).

    Returns ``page_id``, ``host``, ``path``, ``rule`` (the longest written rule
    that fits, else null) and ``verdict``: that rule's, else the most confident
    mined rule's, else ``allow``. A rule fits its host and all subdomains if the
    path starts with the rule's.

    An address that is null or has no ``://`` has an empty host and path and is
    allowed. Repeated rows are returned as often as they occur, other columns are
    ignored, and an empty table gives an empty result.
    """
    parted = with_parts(pages).withColumn("written", written_rule(rules)).withColumn("tokens", tokens())
    mined = mine_rules(parted.where("written is not null").select("tokens", F.col("written.verdict").alias("verdict")))
    # Most tokens, such as page names, are in no rule; without them few distinct sets are left to match.
    known = [r.token for r in mined.select(F.explode("tokens").alias("token")).distinct().collect()]
    used = F.array_intersect("tokens", F.array(*map(F.lit, known)).cast("array<string>"))
    parted = parted.withColumn("tokens", used)
    matched = match_rules(parted.where("written is null").select("tokens").distinct(), mined)
    return (parted.join(matched, "tokens", "left")
            .select("page_id", "host", "path", "written.rule",
                    F.coalesce("written.verdict", "mined", F.lit(DEFAULT)).alias("verdict")))


def run_judge_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdicts on the whole ``pages`` table."""
    return judge_pages(read(spark, source_dir, "pages"))
