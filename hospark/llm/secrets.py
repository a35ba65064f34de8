"""Finds passwords, tokens and keys in texts.

Values that may be secrets are picked by their form or by what stands before
them; a word such as a line of JSON or an address may hold several. Most such
values in ordinary text are something else: checksums, identifiers, paths. A random
forest trained on labelled findings tells them apart by their length, the
changes between kinds of characters, how much of them ordinary words cover,
and the text before them.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hospark.session import materialize

MIN_LENGTH = 16
DICTIONARY_WORDS = 5000
TREES = 40
DEPTH = 8
THRESHOLD = 0.5
FEATURES = ["length", "digits", "capitals", "changes", "variety", "covered", "hex", "path", "dotted", "punctuation",
            "assigned", "secret_word", "harmless_word"]
CREDENTIAL = "(?i)pass|pwd|token|secret|key|auth|cred"
ASSIGNED = r"[=:][\"'\\ ]*$"
HAS_FORM = "[0-9]|[A-Z]{16}"
# What an ordinary word lacks.
UNUSUAL = r"[0-9]|[a-z][A-Z]|[^\p{L}\p{M}'’.-]\p{L}"
# What stands before a value, and the value: it ends at quotes, separators and assignments.
_CHARACTERS = r"""[^"'`,;&=:]+(?::(?=//)[^"'`,;&=:]+)*"""
VALUE = rf"""(.*?)((?![(){{}}\[\]<>]){_CHARACTERS}(?<![.)}}\]>\\])(?:=+(?![^"'`,;&]))?)"""
# A value in quotes that holds separators itself.
QUOTED = r"""((?:(?<![^"',;&{])[^"',;&{]*["']?[=:])?["'])([^"',;&=:]++[,;&=:][^"']*+)(?=["'])"""


def dictionary(docs: DataFrame, words: int = DICTIONARY_WORDS) -> list[str]:
    """The most frequent words of four letters or more in all texts, at most ``words``."""
    word = F.explode(F.split(F.lower(F.col("text")), r"[^\p{L}]+")).alias("word")
    top = (docs.select(word).where(F.length("word").between(4, 15)).groupBy("word").count()
           .orderBy(F.desc("count"), "word").limit(words))
    return [r.word for r in top.collect()]


def values(word: Column, before: Column) -> Column:
    """The values in a word, each with its context: its own key, or else the words before it."""
    gaps, found = (F.regexp_extract_all(word, F.lit(VALUE), F.lit(n)) for n in (1, 2))
    keys, quoted = (F.regexp_extract_all(word, F.lit(QUOTED), F.lit(n)) for n in (1, 2))

    def in_context(inside: Column, value: Column) -> Column:
        own_key = inside.rlike(r"[\p{L}\p{N}]") & inside.rlike(ASSIGNED)
        context = F.when(own_key, F.regexp_extract(inside, "[^/?#]*$", 0)).otherwise(F.concat_ws(" ", before, inside))
        return F.struct(value.alias("value"), context.alias("context"))

    plain = F.transform(F.arrays_zip(gaps.alias("gap"), found.alias("value"), F.concat(F.array(F.lit("")), found).alias("last")),
                        lambda v: in_context(F.concat(v["last"], v["gap"]), v["value"]))
    whole = F.transform(F.arrays_zip(keys.alias("key"), quoted.alias("value")), lambda v: in_context(v["key"], v["value"]))
    return F.filter(F.array_distinct(F.concat(plain, whole)), lambda v: v["value"].isNotNull())


def candidates(docs: DataFrame) -> DataFrame:
    """Values in ``docs`` (doc_id, text) that may be secrets.

    Returns ``doc_id``, ``position`` (of the word, from 1), ``word``, ``before`` (the
    two words before it), ``value`` and ``context`` (the text that tells what the
    value is). Values with a digit or a run of 16 capitals are taken from words of at
    least 16 characters. Where the context names a credential, every value
    assigned to it is taken, and otherwise each that is no ordinary word.
    """
    words = F.split(F.coalesce(F.col("text"), F.lit("")), r"\s+")
    n = F.col("position")

    def may_hold_secret(n: Column) -> Column:
        word = F.element_at("words", n)
        near = F.slice("named", F.greatest(n - 2, F.lit(1)), F.least(n, F.lit(3)))
        return ((F.length(word) >= MIN_LENGTH) & word.rlike(HAS_FORM)) | F.array_contains(near, True)

    earlier = F.slice("words", F.greatest(n - 2, F.lit(1)), F.least(n - 1, F.lit(2)))
    value, context = F.col("found.value"), F.col("found.context")
    has_form = (F.length("word") >= MIN_LENGTH) & value.rlike(HAS_FORM)
    return (docs.select("doc_id", words.alias("words"))
            .select("doc_id", "words", F.transform("words", lambda w: w.rlike(CREDENTIAL)).alias("named"))
            .select("doc_id", "words",
                    F.explode(F.filter(F.sequence(F.lit(1), F.size("words")), may_hold_secret)).alias("position"))
            .select("doc_id", "position", F.element_at("words", n).alias("word"),
                    F.array_join(earlier, " ").alias("before"))
            .select("*", F.explode(values(F.col("word"), F.col("before"))).alias("found"))
            .where(has_form | (context.rlike(CREDENTIAL) & (context.rlike(ASSIGNED) | value.rlike(UNUSUAL))))
            .select("doc_id", "position", "word", "before", value.alias("value"), context.alias("context")))


def with_features(found: DataFrame, known: list[str]) -> DataFrame:
    """Adds what the forest looks at to findings (value, context)."""
    size = F.greatest(F.length("value"), F.lit(1))
    share = lambda pattern: F.regexp_count("value", F.lit(pattern)) / size
    parts = F.array_distinct(F.split(F.lower("value"), "[^a-z]+"))
    # A list of constants is looked up in one hash set; an array would be hashed again for every row.
    covered = F.aggregate(F.filter(parts, lambda w: w.isin(known)), F.lit(0), lambda n, w: n + F.length(w))
    context = F.lower("context")
    return (found
            .withColumns({
                "length": F.length("value").cast("double"),
                "digits": share("[0-9]"),
                "capitals": share("[A-Z]"),
                "changes": share("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])|[a-z](?=[A-Z])"),
                "variety": F.size(F.array_distinct(F.split("value", ""))) / size,
                "covered": covered / size,
                "hex": F.col("value").rlike("^[0-9a-f]+$").cast("double"),
                "path": F.col("value").rlike(r"://|^[~.]?/|\\").cast("double"),
                "dotted": share("[.:@]"),
                "punctuation": share(r"[^\p{L}\p{M}0-9+/_.:@=-]"),
                "assigned": context.rlike(ASSIGNED).cast("double"),
                "secret_word": context.rlike(CREDENTIAL).cast("double"),
                "harmless_word": context.rlike("commit|sha|md5|sum|uuid|hash|version|order|path|file").cast("double"),
            }))


def train(findings: DataFrame, known: list[str]) -> RandomForestClassificationModel | None:
    """A forest trained on labelled findings (word, before, is_secret), or none if they are not of both kinds.

    A word's longest value is what its label is about.
    """
    longest = F.reduce(values(F.col("word"), F.col("before")), F.lit(None).cast("struct<value:string,context:string>"),
                       lambda a, b: F.when(F.length(a["value"]) >= F.length(b["value"]), a).otherwise(b))
    labelled = (findings.where("is_secret is not null and word is not null")
                .select("is_secret", longest.alias("found")).where("found is not null").select("is_secret", "found.*"))
    # Training passes over its rows several times.
    rows = materialize(with_features(labelled, known).select(F.col("is_secret").cast("double").alias("label"), *FEATURES))
    if rows.select("label").distinct().count() < 2:
        return None
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
    return RandomForestClassifier(labelCol="label", numTrees=TREES, maxDepth=DEPTH, seed=1).fit(vectors)


def scan(docs: DataFrame, findings: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Secrets in ``docs`` (doc_id, text), judged by a forest trained on ``findings``.

    Returns one row for each value that may be a secret: ``doc_id``, ``position``
    and ``word`` that it stands in, ``value``, ``score`` (0 to 1) and ``is_secret``, true from
    ``threshold`` on. Unless ``findings`` has labelled rows of both kinds, there is nothing to
    judge by, and both are null.

    Null and empty texts have no findings. Repeated rows and rows without a
    doc_id are scanned like others, other columns are ignored, and an empty
    table gives an empty result.
    """
    known = dictionary(docs)
    model = train(findings, known)
    if model is None:
        return candidates(docs).select("doc_id", "position", "word", "value", F.lit(None).cast("double").alias("score"),
                                       F.lit(None).cast("boolean").alias("is_secret"))
    found = with_features(candidates(docs), known)
    scored = model.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(found))
    score = vector_to_array("probability")[1]
    return scored.select("doc_id", "position", "word", "value", score.alias("score"), (score >= threshold).alias("is_secret"))
