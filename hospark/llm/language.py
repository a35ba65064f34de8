"""Languages of texts, span by span.

Every word gets a score per language from its letter trigrams. The ranges of
letters that a language is written in narrow the candidates first. A Viterbi
path over the words then labels spans: it follows the best language per word,
but pays a penalty for each switch, so single foreign words don't count while
longer passages do.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hospark.llm.common import byte_slices, read

UNKNOWN = "und"
# First code points of letter ranges: Latin, Greek, Cyrillic, Armenian, Hebrew, Arabic, Indic, Thai,
# Georgian, Hangul, extended Latin and Greek, kana, Han, Hangul syllables.
SCRIPTS = np.array([0x41, 0x370, 0x400, 0x530, 0x590, 0x600, 0x900, 0xE00, 0x10A0, 0x1100, 0x1E00, 0x3040, 0x3400,
                    0xAC00])
SWITCH_PENALTY = 14.0
OTHER_SCRIPT = -12.0
# Texts that the trigrams of a language are counted on, and trigrams kept of each language, at most.
SAMPLE = 3000
TRIGRAMS = 50_000
REMEMBERED = 1_000_000
SLICE_BYTES = 4 << 20
SLICE_WORDS = 50_000


def trigrams(word: str) -> list[str]:
    """The letter trigrams of a lower-case word, with its ends marked."""
    padded = f" {word} "
    return [padded[n:n + 3] for n in range(len(padded) - 2)]


def letters(word: bytes) -> str:
    """A word in lower case without what isn't a letter at its ends; empty without letters."""
    text = word.decode("utf-8").lower()
    if text.isalpha():
        return text
    at = [n for n, c in enumerate(text) if c.isalpha()]
    return text[at[0]:at[-1] + 1] if at else ""


def codes(text: str) -> np.ndarray:
    """The code points of a text."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4").astype("i8")


def keys(points: np.ndarray) -> np.ndarray:
    """One number for each three code points in a row."""
    return points[:-2] << 42 | points[1:-1] << 21 | points[2:]


@dataclass
class LanguageModel:
    """Trigram log-probabilities per language, and a memory of word scores."""

    languages: list[str]
    grams: np.ndarray    # keys of the known trigrams, sorted
    table: np.ndarray    # their log-probabilities per language, then those of an unknown one, then zeros
    scripts: np.ndarray  # what a letter range takes from each language; NaN where none is written in it
    rows: dict[bytes, int] = field(default_factory=dict)
    scores: list[np.ndarray] = field(default_factory=list)

    @classmethod
    def fit(cls, counts: list[tuple[str, str, int]]) -> LanguageModel:
        """A model from (language, trigram, count)."""
        languages = sorted({lang for lang, _, _ in counts})
        at = {lang: n for n, lang in enumerate(languages)}
        points = codes("".join(gram for _, gram, _ in counts)).reshape(-1, 3)
        grams, rows = np.unique(points[:, 0] << 42 | points[:, 1] << 21 | points[:, 2], return_inverse=True)
        columns = np.array([at[lang] for lang, _, _ in counts], "i8")
        sizes = np.array([n for _, _, n in counts], float)
        table = np.zeros((len(grams) + 1, len(languages)))
        np.add.at(table, (rows, columns), sizes)
        total = table.sum(axis=0)
        log = np.log(table + 0.5) - np.log(total + 0.5 * (len(grams) + 1))

        written = np.zeros((len(SCRIPTS) + 1, len(languages)))
        letter = np.array([gram[1].isalpha() for _, gram, _ in counts], bool)
        np.add.at(written, (np.searchsorted(SCRIPTS, points[letter, 1], "right"), columns[letter]), sizes[letter])
        scripts = np.where(written < 0.01 * total, OTHER_SCRIPT, 0.0)
        scripts[~written.any(axis=1)] = np.nan
        return cls(languages, grams, np.concatenate((log, np.zeros((1, len(languages))))), scripts)

    def word_scores(self, words: list[bytes]) -> np.ndarray:
        """The log-probability of each word per language, less the best.

        All are zero for letters that no known language is written in, and NaN for a word without letters.
        """
        scores = np.full((len(words), len(self.languages)), np.nan)
        texts = list(map(letters, words))
        at = [n for n, text in enumerate(texts) if text]
        if not at:
            return scores
        sizes = np.array([len(texts[n]) + 2 for n in at])
        ends = sizes.cumsum()
        points = codes("".join([f" {texts[n]} " for n in at]))
        wanted = keys(points)
        rows = np.searchsorted(self.grams[:-1], wanted)
        rows = np.append(np.where(self.grams[rows] == wanted, rows, len(self.grams)), [0, 0])
        # Three characters from two words are no trigram.
        rows[ends - 1] = rows[ends - 2] = len(self.grams) + 1
        total = np.add.reduceat(self.table[rows], ends - sizes)
        total += self.scripts[np.searchsorted(SCRIPTS, points[ends - sizes + 1], "right")]
        scores[at] = np.nan_to_num(total - total.max(axis=1, keepdims=True))
        return scores

    def of_texts(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        """For each text, the scores of its words that have letters."""
        if not self.languages:
            yield from (np.empty((0, 0)) for _ in texts)
            return
        if len(self.rows) > REMEMBERED:
            self.rows, self.scores = {}, []
        words = [t.split() for t in texts]
        new = list(set().union(*words).difference(self.rows))
        self.rows.update(zip(new, range(len(self.rows), len(self.rows) + len(new))))
        if new:
            self.scores += [self.word_scores(new[n:n + SLICE_WORDS]).astype("f4") for n in range(0, len(new), SLICE_WORDS)]
            self.scores = [np.concatenate(self.scores)]
        for text in words:
            rows = np.fromiter(map(self.rows.__getitem__, text), "i8", len(text))
            found = self.scores[0][rows].astype("f8") if text else np.empty((0, len(self.languages)))
            yield found[~np.isnan(found[:, 0])]


def viterbi(scores: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The language of each word on the best path.

    If no other language gains more than half the penalty over the best single
    one on any run of words, no path with switches can win, and none is searched.
    """
    best = int(scores.sum(axis=0).argmax())
    gain = np.concatenate((np.zeros((1, scores.shape[1])), np.cumsum(scores - scores[:, [best]], axis=0)))
    if (gain - np.minimum.accumulate(gain, axis=0)).max() <= penalty / 2:
        return np.full(len(scores), best)
    rows = scores.tolist()
    states, value, came = range(len(rows[0])), rows[0], []
    for row in rows[1:]:
        top = max(value)
        lead, switched = value.index(top), top - penalty
        came.append([k if value[k] >= switched else lead for k in states])
        value = [max(v, switched) + s for v, s in zip(value, row)]
    path = [value.index(max(value))]
    for back in reversed(came):
        path.append(back[path[-1]])
    return np.array(path[::-1])


def held_out(doc_id: Column) -> Column:
    """True for the third of the documents that the model never sees."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def train_on(docs: DataFrame, per_language: int = SAMPLE, trigrams_kept: int = TRIGRAMS) -> LanguageModel:
    """A model from at most about ``per_language`` whole texts (text, lang) of each language, chosen by doc_id.

    Each language keeps its own ``trigrams_kept`` most frequent trigrams, so a rare language is not crowded out.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = dict(known.groupBy("lang").count().collect())
    draw = F.abs(F.xxhash64("doc_id") % 1_000_000) / 1_000_000
    share = F.coalesce(*[F.when(F.col("lang") == k, F.lit(min(1.0, per_language / n))) for k, n in sizes.items()],
                       F.lit(0.0))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in byte_slices(batches, "body", SLICE_BYTES):
            grams: Counter = Counter()
            words: Counter = Counter()
            for lang, text in zip(part.column("lang").to_pylist(), part.column("body").to_pylist()):
                words.update((lang, w) for w in text.split())
            for (lang, word), n in words.items():
                for gram in trigrams(letters(word)) if letters(word) else ():
                    grams[lang, gram] += n
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in grams], pa.string()), pa.array([k[1] for k in grams], pa.string()),
                 pa.array(grams.values(), pa.int64())], ["lang", "gram", "n"])

    counts = (known.where(draw < share).select("lang", F.col("text").cast("binary").alias("body"))
              .mapInArrow(count, "lang string, gram string, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
              .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")))
              .where(F.col("place") <= trigrams_kept).select("lang", "gram", "n"))
    return LanguageModel.fit([tuple(r) for r in counts.collect()])


def language_spans(docs: DataFrame, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """The languages of each row of ``docs`` (doc_id, text), from its whole text alone.

    Returns ``doc_id``, ``lang_pred`` (the language of most words), ``score`` (its
    share of the words times its probability against the others on them) and
    ``spans``, the runs of words in one language: ``lang`` and ``words``, counting
    words with letters. Texts that are null, empty or without letters are ``und``
    with score 0 and no spans, as are all texts if the model knows no language.
    Repeated rows are returned as often as they occur, other columns are ignored,
    and an empty table gives an empty result.
    """
    spans = pa.list_(pa.struct([("lang", pa.string()), ("words", pa.int64())]))

    def one(scores: np.ndarray) -> tuple[str, float, list[dict]]:
        if not scores.size:
            return UNKNOWN, 0.0, []
        path = viterbi(scores, penalty)
        words = np.bincount(path, minlength=scores.shape[1])
        best = int(words.argmax())
        totals = scores[path == best].sum(axis=0)
        chance = 1 / np.exp(np.minimum(totals - totals[best], 50)).sum()
        cuts = np.concatenate(([0], np.flatnonzero(np.diff(path)) + 1, [len(path)]))
        return (model.languages[best], float(words[best] / len(path) * chance),
                [{"lang": model.languages[path[a]], "words": int(b - a)} for a, b in zip(cuts[:-1], cuts[1:])])

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in byte_slices(batches, "body", SLICE_BYTES):
            found = [one(s) for s in model.of_texts(part.column("body").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *[pa.array(c, t) for c, t in zip(zip(*found), [pa.string(), pa.float64(), spans])]],
                ["doc_id", "lang_pred", "score", "spans"])

    body = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return (docs.select(F.col("doc_id").cast("long"), body.alias("body"))
            .mapInArrow(label, "doc_id long, lang_pred string, score double, spans array<struct<lang string, words long>>"))


def run_language_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Languages of the whole ``documents`` table, learned from two thirds of it."""
    docs = read(spark, source_dir, "documents")
    model = train_on(docs.where(~held_out(F.col("doc_id"))))
    return language_spans(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "spans")
