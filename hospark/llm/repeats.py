"""Removes passages that occurred before, in any document.

A suffix array would order every byte position of the corpus, which is many
times the corpus to move about. This module sorts a sample of positions. As in
a difference cover, any two equal passages of ``LENGTH`` bytes hold a sampled
position at the same place; here the passage's own bytes choose it (the 32
bytes with the least hash), so one position in 35 is enough.

Each sampled position stands for a run of passages. The runs are sorted by
hashes of their bytes, so that equal ones are neighbours: all but the first are
repeats. Runs that only share their sampled bytes may be equal in part, at
the edges of a repeat; these are compared passage by passage.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hospark.llm.common import byte_slices, read

LENGTH = 100
SAMPLED = 32
SLICE_BYTES = 1 << 19
BYTES = np.random.default_rng(7).integers(1, 2**63, 256, dtype="u8")
FACTORS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


def _join(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hashes of two neighbouring pieces, put together."""
    x = a * FACTORS[0]
    x ^= x >> np.uint64(32)
    x += b
    x *= FACTORS[1]
    x ^= x >> np.uint64(29)
    return x


def hashes(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the 32 bytes, and of the 100 bytes, that start at each position."""
    h = BYTES[raw]
    for width in (1, 2, 4, 8, 16):
        h = _join(h[:-width], h[width:])
    longer = _join(h[:-32], h[32:])
    rest = LENGTH - 64
    return h, _join(longer[:-rest], longer[rest:])


def runs(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """(text, start, passages, name, content) of each run: passages that share their sampled position."""
    sizes = np.array([len(t) for t in texts])
    ends = sizes.cumsum()
    raw = np.frombuffer(b"".join(texts), np.uint8)
    if sizes.max(initial=0) < LENGTH:
        return tuple(np.empty(0, "i8") for _ in range(5))
    short, passage = hashes(raw)
    low = np.uint64(0xFFFFFFFF)
    least = (short & ~low) | np.arange(len(short), dtype="u8")
    width = 1
    while 2 * width <= LENGTH - SAMPLED + 1:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:len(passage)], least[LENGTH - SAMPLED + 1 - width:])
    at = (least & low).astype("i8")
    # The last positions of a text start no passage.
    edge = np.zeros(len(raw) + 1, "i4")
    np.add.at(edge, np.maximum(ends - LENGTH + 1, ends - sizes), 1)
    np.add.at(edge, ends, -1)
    valid = edge.cumsum()[:len(at)] == 0
    new = valid & np.concatenate(([True], ~valid[:-1] | (at[1:] != at[:-1])))
    start = np.flatnonzero(new)
    last = np.flatnonzero(valid & np.concatenate((new[1:] | ~valid[1:], [True])))
    text = np.searchsorted(ends, start, "right")
    count = last - start + 1
    content = _join(passage[start], passage[last]) + count.astype("u8")
    return text, start - (ends - sizes)[text], count, short[at[start]].view("i8"), content.view("i8")


def covered(starts: np.ndarray, passages: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` bytes lie in runs of passages."""
    edge = np.zeros(size + 1, "i4")
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + passages + LENGTH - 1, -1)
    return edge.cumsum()[:size] > 0


def _spread(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each count, one after another."""
    return np.arange(counts.sum()) - np.repeat(counts.cumsum() - counts, counts)


def _batch(names: list[str], columns: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names)


def _sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in byte_slices(batches, "body", SLICE_BYTES):
        text, start, count, name, content = runs(part.column("body").to_pylist())
        ids = part.column("doc_id").to_numpy()
        yield _batch(["name", "content", "doc_id", "start", "passages"],
                     [name, content, ids[text], start.astype("i4"), count.astype("i4")])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares sorted runs. The first and last name of a batch may go on in another one, so their
    first runs are always compared passage by passage."""
    for batch in batches:
        name, content, doc, start, count = (c.to_numpy() for c in batch.columns)
        if not len(name):
            continue
        new_name = np.concatenate(([True], name[1:] != name[:-1]))
        new = new_name | np.concatenate(([True], content[1:] != content[:-1]))
        group = new_name.cumsum() - 1
        open_name = np.bincount(group, new) > 1
        open_name[[0, -1]] = True
        first = np.flatnonzero(new)[new.cumsum() - 1]
        repeat = (doc != doc[first]) | (start != start[first])
        rows = repeat | open_name[group]
        yield _batch(["name", "doc_id", "start", "passages", "repeat"],
                     [name[rows], doc[rows], start[rows], count[rows], repeat[rows]])


def _marks(part: pa.RecordBatch) -> tuple[np.ndarray, list[np.ndarray | pa.Array]]:
    """The row of ``part`` that each of its ``marks`` belongs to, and the marks' fields."""
    marks = part.column("marks")
    row = np.repeat(np.arange(len(part)), pc.fill_null(pc.list_value_length(marks), 0).to_numpy(zero_copy_only=False))
    return row, marks.flatten().flatten()


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the hashes of their passages to undecided runs; decided ones have none."""
    for part in byte_slices(batches, "body", SLICE_BYTES):
        row, fields = _marks(part)
        if not len(row):
            continue
        name, start, count, repeat = (f.to_numpy(zero_copy_only=False) for f in fields)
        texts, ids = part.column("body").to_pylist(), part.column("doc_id").to_numpy(zero_copy_only=False)
        # Decided runs that follow each other become one. Any key that spreads them will do.
        done = np.flatnonzero(repeat)
        done = done[np.lexsort((start[done], row[done]))]
        at, end = start[done], start[done] + count[done]
        first = np.flatnonzero(np.concatenate(([True], (row[done][1:] != row[done][:-1]) | (at[1:] != end[:-1])))[:len(done)])
        last = np.append(first[1:], len(done))[:len(first)] - 1
        done, passages = done[first], end[last] - at[first]

        open_ = np.flatnonzero(~repeat)
        sizes = count[open_].astype("i8")
        found = np.empty(0, "i8")
        if len(open_):
            pieces = [texts[r][a:a + n + LENGTH - 1] for r, a, n in
                      zip(row[open_].tolist(), start[open_].tolist(), sizes.tolist())]
            from_ = np.concatenate(([0], (sizes + LENGTH - 1).cumsum()[:-1]))
            found = hashes(np.frombuffer(b"".join(pieces), np.uint8))[1][np.repeat(from_, sizes) + _spread(sizes)]
        rows = np.concatenate((open_, done))
        doc = ids[row[rows]].astype("i8")
        ends = np.concatenate(([0], sizes, np.zeros(len(done), "i8"))).cumsum().astype("i4")
        yield _batch(["name", "doc_id", "start", "passages", "repeat", "hashes"],
                     [np.where(repeat[rows], doc, name[rows]), doc, start[rows],
                      np.concatenate((count[open_], passages)).astype("i4"), repeat[rows],
                      pa.ListArray.from_arrays(pa.array(ends), pa.array(found.view("i8")))])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in byte_slices(batches, "body", SLICE_BYTES):
        row, (start, count, at) = _marks(part)
        start, count = start.to_numpy(zero_copy_only=False), count.to_numpy(zero_copy_only=False)
        each = pc.list_value_length(at).to_numpy(zero_copy_only=False).astype("i8")
        whole = each == 0  # the whole run is a repeat, else the passages listed
        starts = np.concatenate((start[whole], np.repeat(start, each) + at.flatten().to_numpy(zero_copy_only=False)))
        counts = np.concatenate((count[whole], np.ones(each.sum(), "i4")))
        rows = np.concatenate((row[whole], np.repeat(row, each)))
        order = rows.argsort(kind="stable")
        cuts = np.searchsorted(rows[order], np.arange(len(part) + 1))
        out = []
        for n, text in enumerate(part.column("body").to_pylist()):
            own = order[cuts[n]:cuts[n + 1]]
            gone = covered(starts[own], counts[own], len(text))
            spans = int(np.count_nonzero(np.diff(gone, prepend=False) & gone))
            kept = np.frombuffer(text, np.uint8)[~gone].tobytes() if spans else text
            out.append((len(text), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept))
        yield _batch(["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
                     [part.column("doc_id"), *map(list, zip(*out))])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Removes bytes of ``docs`` (doc_id, text) in passages that also start earlier.

    Every string of 100 bytes that also starts in a document with a smaller
    doc_id, or before in the same one, is removed, as far as overlapping strings
    reach. Strings are judged on the whole input and never cross documents.
    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed stretches),
    ``kept_sha256`` and ``kept``, the bytes that stay.

    Null texts count as empty, and texts under 100 bytes stay whole. ``doc_id``
    identifies a text: repeated rows do not count as earlier than each other.
    Rows without a doc_id are returned whole and not compared. Other columns are
    ignored; an empty table gives an empty result.
    """
    body = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    texts = docs.select(F.col("doc_id").cast("long"), body.alias("body"))
    order = ["name", "content", "doc_id", "start"]
    sampled = texts.where("doc_id is not null").mapInArrow(
        _sample, "name long, content long, doc_id long, start int, passages int")
    found = (sampled.repartitionByRange("name", "content", "doc_id").sortWithinPartitions(*order)
             .mapInArrow(_neighbours, "name long, doc_id long, start int, passages int, repeat boolean"))
    marked = found.groupBy("doc_id").agg(
        F.collect_list(F.struct("name", "start", "passages", "repeat")).alias("marks"))
    # Both joins are left joins of the same columns, so that Spark shuffles the texts once.
    # Equal passages share a name, so runs travel whole and are taken apart after the shuffle.
    passages = (texts.join(marked, "doc_id", "left")
                .mapInArrow(_passages, "name long, doc_id long, start int, passages int, repeat boolean, "
                                       "hashes array<long>")
                .repartition("name")
                .select("name", "doc_id", "start", "passages", "repeat", F.posexplode_outer("hashes").alias("at", "hash")))
    earliest = Window.partitionBy("name", "hash").orderBy("doc_id", F.col("start") + F.col("at"))
    repeated = (passages.withColumn("nth", F.when(~F.col("repeat"), F.rank().over(earliest)))
                .where("repeat or nth > 1")
                .groupBy("name", "doc_id", "start", "passages").agg(F.collect_list(F.col("at").cast("byte")).alias("at"))
                .groupBy("doc_id").agg(F.collect_list(F.struct("start", "passages", "at")).alias("marks")))
    return texts.join(repeated, "doc_id", "left").mapInArrow(
        _remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def run_remove_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is removed from each row of the whole ``documents`` table."""
    return remove_repeats(read(spark, source_dir, "documents")).drop("kept")
