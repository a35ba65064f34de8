"""Finds passages of evaluation benchmarks in training documents.

A random walk over a text (Chakraborty, Goldenberg, Koucky, 2016) copies the
current byte at every step and moves on or waits by a random function of the
step and the byte. Walks over similar texts fall into step again after an
edit, so a small edit distance becomes a small Hamming distance, for which
sampling a few steps is a locality-sensitive hash. Windows start at every word
of a document and of each benchmark item, and at every character of scripts
that put no blanks between words. The walk is repeated with other
random functions until copies of the items with as many edits as allowed are
found with the wanted recall. A window leaves the walk as soon as its sampled
bytes match no item, which saves work and changes nothing.

Each window that shares a hash with an item is verified by the edit distance
between the whole item and the text around the window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hospark.llm.common import byte_slices, read

STEPS = 52
SAMPLED = 13
# Windows that match no item are dropped after so many sampled bytes.
EARLY = (4, 6, 8, 13)
# Items below this many bytes are looked up as they are.
SHORT = 40
MAX_EDITS = 0.2
RECALL = 0.95
# Edited copies of items on which the recall is measured.
COPIES = 1000
# One comparison covers windows that place an item up to this many bytes apart.
NEARBY = 16
ITEMS_PER_BLOCK = 20_000
# Thai to Tibetan, Burmese, Khmer, Chinese and Japanese with their punctuation and wide forms.
UNSPACED = [(0x0E00, 0x0FFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3000, 0x312F), (0x31A0, 0xA4CF), (0xF900, 0xFAFF),
            (0xFF00, 0xFFEF), (0x20000, 0x3FFFF)]
# Words of more bytes, such as hashes or encoded text, can hold an item, so windows start at each of their characters.
LONG_WORD = 24
# Bytes of documents walked over at a time.
CHUNK = 1 << 20


def normalize(text: bytes) -> bytes:
    """Words in lower case (A-Z), joined by single blanks."""
    return b" ".join(text.lower().split())


def _unspaced_pairs() -> np.ndarray:
    """For each pair of bytes, whether a character of ``UNSPACED`` starts with it in UTF-8."""
    pairs = np.zeros(1 << 16, bool)
    for low, high in UNSPACED:
        pairs[[int.from_bytes(chr(c).encode()[:2]) for c in range(low, high + 1, 32)]] = True
    return pairs


UNSPACED_PAIRS = _unspaced_pairs()


def word_starts(text: np.ndarray) -> np.ndarray:
    """The first position, those after a blank, those of characters in scripts without blanks, and those in long words."""
    start = np.concatenate(([True], text[:-1] == 32))
    words = np.append(np.flatnonzero(start), len(text) + 1)
    for n in np.flatnonzero(np.diff(words) > LONG_WORD + 1).tolist():
        inside = slice(words[n], words[n + 1] - 1)
        # Characters of several bytes have one start.
        start[inside] = text[inside] & 0xC0 != 0x80
    lead = np.flatnonzero(text[:-1] >= 0xE0)
    start[lead[UNSPACED_PAIRS[text[lead].astype("i8") << 8 | text[lead + 1]]]] = True
    return np.flatnonzero(start)


def find_words(item: bytes, text: bytes) -> int:
    """Where ``item`` first occurs in ``text`` as whole words, or -1.

    Next to a character of a script without blanks, a word may start or end anywhere.
    """
    def parted(left: bytes, right: bytes) -> bool:
        sides = left.decode(errors="ignore")[-1:], right.decode(errors="ignore")[:1]
        return any(c in ("", " ") or any(low <= ord(c) <= high for low, high in UNSPACED) for c in sides)

    at = text.find(item)
    while at >= 0:
        end = at + len(item)
        if parted(text[max(0, at - 4):at], item[:4]) and parted(item[-4:], text[end:end + 4]):
            return at
        at = text.find(item, at + 1)
    return -1


@dataclass
class Walk:
    """One random walk: how far each byte moves at each step, and the steps that are sampled."""

    moves: np.ndarray
    sampled: list[int]
    keys: np.ndarray = field(default_factory=lambda: np.empty(0, "u8"))
    owners: np.ndarray = field(default_factory=lambda: np.empty((0, 2), "i4"))
    early: np.ndarray = field(default_factory=lambda: np.zeros(1 << 20, bool))

    @classmethod
    def random(cls, seed: int) -> Walk:
        r = np.random.default_rng(seed)
        # One step of each stretch: steps close together would often sample the same byte.
        stretch = STEPS // SAMPLED
        return cls(r.integers(0, 2, (STEPS, 256)), (np.arange(SAMPLED) * stretch + r.integers(0, stretch, SAMPLED)).tolist())

    def hashes(self, text: np.ndarray, starts: np.ndarray, filtered: bool) -> tuple[np.ndarray, np.ndarray]:
        """The windows' starts and hashes; with ``filtered``, of those that may match an item."""
        at, key, seen = starts.copy(), np.zeros(len(starts), "u8"), 0
        for step in range(self.sampled[-1] + 1):
            byte = text.take(at, mode="clip")
            if step in self.sampled:
                key = (key ^ byte) * np.uint64(0x9E3779B97F4A7C15)
                key ^= key >> np.uint64(29)
                seen += 1
                if seen in EARLY and filtered:
                    alive = np.flatnonzero(self.early[(key & np.uint64(0xFFFFF)).astype("i8")])
                    at, key, byte, starts = at[alive], key[alive], byte[alive], starts[alive]
                elif seen in EARLY:
                    self.early[(key & np.uint64(0xFFFFF)).astype("i8")] = True
            at += self.moves[step].take(byte)
        return starts, key

    def add(self, items: list[bytes]) -> None:
        """Indexes windows of the items."""
        keys, owners = [], []
        for n, item in enumerate(items):
            text = np.frombuffer(item + bytes(STEPS), np.uint8)
            starts = word_starts(text[:len(item)])
            # A walk moves at every other step on average.
            starts = starts[starts <= max(0, len(item) - STEPS // 2)]
            found = self.hashes(text, starts, False)[1]
            keys.append(found)
            owners.append(np.column_stack((np.full(len(starts), n), starts)).astype("i4"))
        if keys:
            keys, owners = np.concatenate(keys), np.concatenate(owners)
            order = keys.argsort(kind="stable")
            self.keys, self.owners = keys[order], owners[order]

    def matches(self, text: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Rows of (item, where the item would start in ``text``) for windows that share a hash."""
        starts, keys = self.hashes(text, starts, True)
        low, high = np.searchsorted(self.keys, keys, "left"), np.searchsorted(self.keys, keys, "right")
        n = high - low
        row = np.repeat(low - np.concatenate(([0], n.cumsum()[:-1])), n) + np.arange(n.sum()) if len(n) else low
        owner = self.owners[row]
        return np.column_stack((owner[:, 0], np.repeat(starts, n) - owner[:, 1]))


@lru_cache(1000)
def _places(item: bytes) -> dict[int, int]:
    """For each byte of ``item``, a number with a bit for each of its places."""
    masks: dict[int, int] = {}
    for n, byte in enumerate(item):
        masks[byte] = masks.get(byte, 0) | 1 << n
    return masks


def edit_distance_within(item: bytes, text: bytes) -> int:
    """The least edit distance between ``item`` and any part of ``text`` (Myers, 1999)."""
    masks = _places(item)
    every, last = (1 << len(item)) - 1, 1 << max(0, len(item) - 1)
    plus, minus, score, best = every, 0, len(item), len(item)
    for byte in text:
        equal = masks.get(byte, 0)
        vertical = equal | minus
        horizontal = (((equal & plus) + plus) ^ plus) | equal
        up, down = minus | (~(horizontal | plus) & every), plus & horizontal
        score += bool(up & last) - bool(down & last)
        best = min(best, score)
        up, down = up << 1, down << 1
        plus, minus = (down | ~(vertical | up)) & every, up & vertical
    return best


def _edited(item: bytes, edits: int, r: np.random.Generator) -> bytes:
    """A copy of an item in which ``edits`` bytes are replaced, dropped or preceded by another."""
    kind = np.zeros(len(item), int)
    kind[r.choice(len(item), edits, replace=False)] = r.integers(1, 4, edits)
    other = r.choice(np.frombuffer(item, np.uint8), len(item)).tobytes()
    return b"".join((item[n:n + 1], other[n:n + 1], b"", other[n:n + 1] + item[n:n + 1])[k]
                    for n, k in enumerate(kind.tolist()))


def edited_copies(items: list[bytes], max_edits: float, seed: int = 1) -> list[tuple[int, np.ndarray]]:
    """Copies of items with the most edits allowed, each followed by other text: (item, text)."""
    r = np.random.default_rng(seed)
    chosen = np.linspace(0, len(items), COPIES, endpoint=False).astype(int).tolist()
    return [(n, np.frombuffer(_edited(items[n], int(max_edits * len(items[n])), r) + b" " + items[n - 1] + bytes(STEPS),
                              np.uint8)) for n in chosen]


def missed_copies(walk: Walk, items: list[bytes], copies: list[tuple[int, np.ndarray]],
                  max_edits: float) -> list[tuple[int, np.ndarray]]:
    """The copies that no window of ``walk`` places where they are."""
    def finds(n: int, text: np.ndarray) -> bool:
        found = walk.matches(text, word_starts(text[:-STEPS]))
        return bool((np.abs(found[found[:, 0] == n, 1]) <= max_edits * len(items[n])).any())
    return [(n, text) for n, text in copies if not finds(n, text)]


def build_walks(items: list[bytes], max_edits: float = MAX_EDITS, recall: float = RECALL) -> list[Walk]:
    """Walks over the items, as many as it takes to find the share ``recall`` of copies with ``max_edits``."""
    missed = edited_copies(items, max_edits)
    allowed, walks = (1 - recall) * len(missed), []
    while not walks or len(missed) > allowed:
        walk = Walk.random(len(walks))
        walk.add(items)
        walks.append(walk)
        missed = missed_copies(walk, items, missed, max_edits)
    return walks


class Finder:
    """Finds the items of one block of a benchmark in documents."""

    def __init__(self, items: list[tuple[int, bytes]], max_edits: float = MAX_EDITS):
        texts = [(i, normalize(t)) for i, t in items]
        self.short = [(i, t) for i, t in texts if 0 < len(t) < SHORT]
        self.ids = [i for i, t in texts if len(t) >= SHORT]
        self.items = [t for _, t in texts if len(t) >= SHORT]
        self.max_edits = max_edits
        self.walks = build_walks(self.items, max_edits) if self.items else []

    def find(self, docs: list[bytes]) -> list[tuple[int, int, int, int]]:
        """(document, item id, start in the normalised text, edits) for each item found in each document."""
        texts = [normalize(d) for d in docs]
        ends = np.cumsum([len(t) + 1 for t in texts])
        whole = np.frombuffer(b" ".join([*texts, bytes(STEPS)]), np.uint8)
        found: dict[tuple[int, int], tuple[int, int]] = {}
        starts = word_starts(whole[:-STEPS])
        hits = [walk.matches(whole, starts) for walk in self.walks]
        compared = (-1, -1, 0)
        for n, at in np.unique(np.concatenate(hits), axis=0).tolist() if hits else []:
            item = self.items[n]
            # The window's own document: the one that holds the middle of the item.
            doc = min(int(np.searchsorted(ends, at + len(item) // 2, "right")), len(texts) - 1)
            if found.get((doc, n), (1, 0))[0] == 0:
                continue
            text, at = texts[doc], at - (int(ends[doc - 1]) if doc else 0)
            slack = int(self.max_edits * len(item))
            if text[max(0, at):at + len(item)] == item:
                edits = 0
            elif compared[:2] == (doc, n) and at <= compared[2] + NEARBY:
                continue
            else:
                edits = edit_distance_within(item, text[max(0, at - slack):max(0, at + len(item) + slack + NEARBY)])
                compared = (doc, n, at)
            if edits <= slack:
                found[doc, n] = min(found.get((doc, n), (edits, at)), (edits, at))
        rows = [(doc, self.ids[n], max(0, at), edits) for (doc, n), (edits, at) in found.items()]
        for i, item in self.short:
            for doc, text in enumerate(texts):
                if (at := find_words(item, text)) >= 0:
                    rows.append((doc, i, at, 0))
        return rows


def _finders(benchmark: DataFrame, max_edits: float) -> Iterator[Finder]:
    """A finder for each block of items."""
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("binary").alias("body")).where(
        "body is not null")
    blocks = max(1, -(-items.count() // ITEMS_PER_BLOCK))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "body"), F.lit(blocks)) == block).collect()
        yield Finder(sorted(((i, bytes(b)) for i, b in rows), key=lambda r: (r[0] is None, r)), max_edits)


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, max_edits: float = MAX_EDITS) -> DataFrame:
    """Items of ``benchmark`` (item_id, text) that occur in ``docs`` (doc_id, text).

    Returns one row for each document and item found in it: ``doc_id``,
    ``item_id``, ``start`` (bytes before it in the document's words in lower case,
    joined by blanks) and ``edits``, at most the share ``max_edits`` of the item's
    bytes. Clean documents have no row.

    Null and empty documents and items match nothing. Items under 40 bytes must
    occur unchanged and as whole words; in scripts without blanks between words
    they may start and end at any character. Rows without a doc_id are searched like
    others, repeated rows are reported as often as they occur, and equal items
    are all reported. Other columns are ignored; if either table is empty, so is
    the result. A large benchmark is used in blocks of a bounded number of items.
    """
    schema = "doc_id long, item_id long, start long, edits long"
    body = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    texts = docs.select(F.col("doc_id").cast("long"), body.alias("body"))

    def search(finder: Finder) -> DataFrame:
        def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in byte_slices(batches, "body", CHUNK):
                ids = part.column("doc_id").to_pylist()
                rows = [(ids[doc], *rest) for doc, *rest in finder.find(part.column("body").to_pylist())]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in list(zip(*rows)) or [[]] * 4],
                                                 ["doc_id", "item_id", "start", "edits"])
        return texts.mapInArrow(compute, schema)

    found = None
    for finder in _finders(benchmark, max_edits):
        part = search(finder)
        found = part if found is None else found.unionByName(part)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text holds a passage of ``benchmark``, whatever their doc_id."""
    def without(finder: Finder) -> DataFrame:
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in byte_slices(batches, "text", CHUNK):
                texts = part.column("text").cast(pa.binary()).to_pylist()
                hit = {doc for doc, *_ in finder.find([t or b"" for t in texts])}
                yield part.filter(pa.array([n not in hit for n in range(part.num_rows)], pa.bool_()))
        return docs.mapInArrow(keep, docs.schema)

    for finder in _finders(benchmark, MAX_EDITS):
        docs = without(finder)
    return docs


def run_benchmark_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passages of the whole ``benchmark`` table in the whole ``documents`` table."""
    return benchmark_passages(read(spark, source_dir, "documents"), read(spark, source_dir, "benchmark"))
