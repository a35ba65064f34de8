"""Short codes for embedding vectors, by exact integer product quantization.

Vectors are scaled to integers and cut into parts. Each part position has a
codebook, refined by a few rounds of nearest-entry assignment and averaging.
Vectors are stored in chunks; within a chunk, the parts of one position are
sorted along a Hilbert curve and cut into flat blocks of near neighbours. A
block keeps its bounding box and its sum. The distances between boxes and
entries leave each block a shortlist of entries: if one entry is left, the
block's sum joins that entry at once, otherwise only the shortlist is compared
with the block's points. No vector leaves its chunk, so a round shuffles one
small row per part, entry and task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hospark.llm.common import read
from hospark.session import materialize

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
# Vectors stored and sorted together, and points of one block.
CHUNK = 16_384
BLOCK = 64

CHUNK_SCHEMA = "ids binary, labels binary, known binary, points binary, places binary"


def hilbert_order(points: np.ndarray) -> np.ndarray:
    """The positions of ``points`` (integer rows) sorted along a Hilbert curve (Skilling, 2004)."""
    points = points[:, :62]
    dims = points.shape[1]
    bits = max(1, min(16, 62 // dims))
    low, span = points.min(axis=0), max(1, int(np.ptp(points, axis=0).max()))
    axes = ((points - low) * ((1 << bits) - 1) // span).T.copy()
    level = 1 << (bits - 1)
    while level > 1:
        for axis in axes:
            high = (axis & level) != 0
            swap = np.where(high, 0, (axes[0] ^ axis) & (level - 1))
            axes[0] ^= np.where(high, level - 1, swap)
            axis ^= swap
        level >>= 1
    for before, axis in zip(axes[:-1], axes[1:]):
        axis ^= before
    turn = np.zeros_like(axes[0])
    for n in range(1, bits):
        turn ^= np.where(axes[-1] & (1 << n), (1 << n) - 1, 0)
    axes ^= turn
    place = np.zeros_like(axes[0])
    for bit in reversed(range(bits)):
        for axis in axes:
            place = place << 1 | (axis >> bit & 1)
    return np.argsort(place, kind="stable")


def _chunks(parts: int) -> Callable:
    """Stores vectors (vec_id, label, vector) as chunks of sorted parts."""
    def stored(ids: np.ndarray, labels: np.ndarray, known: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
        cut = vectors.reshape(len(vectors), parts, -1)
        places = np.stack([hilbert_order(cut[:, p]) for p in range(parts)])
        points = np.stack([cut[places[p], p] for p in range(parts)])
        return pa.RecordBatch.from_arrays(
            [pa.array([x.tobytes()], pa.binary()) for x in (ids, labels, known, points, places.astype("i4"))],
            ["ids", "labels", "known", "points", "places"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, labels = batch.column("vec_id"), batch.column("label")
            known = np.column_stack([c.is_valid().to_numpy(zero_copy_only=False) for c in (ids, labels)])
            vectors = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            held.append((ids.fill_null(0).to_numpy(), labels.fill_null(0).to_numpy(), known, vectors))
            rows += batch.num_rows
            if rows >= CHUNK:
                yield stored(*map(np.concatenate, zip(*held)))
                held, rows = [], 0
        if held:
            yield stored(*map(np.concatenate, zip(*held)))
    return run


def nearest(points: np.ndarray, book: np.ndarray, boxes: tuple[np.ndarray, np.ndarray] | None = None
            ) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of ``book`` to each of the sorted ``points``, and its squared distance.

    Equal distances go to the lower entry.
    """
    blocks = np.arange(0, len(points), BLOCK)
    low, high = boxes or (np.minimum.reduceat(points, blocks), np.maximum.reduceat(points, blocks))
    shortlist = _shortlists(low, high, book)
    entry, distance = np.empty(len(points), "i8"), np.empty(len(points), "i8")
    sizes = np.diff(np.append(blocks, len(points)))
    # Blocks with equally long shortlists are evaluated together.
    lengths = shortlist.sum(axis=1)
    for length in np.unique(lengths):
        for size in np.unique(sizes[lengths == length]):
            chosen = np.flatnonzero((lengths == length) & (sizes == size))
            entries = np.nonzero(shortlist[chosen])[1].reshape(len(chosen), length)
            at = blocks[chosen][:, None] + np.arange(size)
            total = np.zeros((len(chosen), size, length), "i8")
            for x, c in zip(points.T, book.T):
                total += np.square(x[at][:, :, None] - c[entries][:, None, :])
            best = total.argmin(axis=2)
            entry[at] = np.take_along_axis(entries, best, axis=1)
            distance[at] = np.take_along_axis(total, best[:, :, None], axis=2)[:, :, 0]
    return entry, distance


def _shortlists(low: np.ndarray, high: np.ndarray, book: np.ndarray) -> np.ndarray:
    """For each box and entry, whether the entry can be nearest to a point of the box."""
    below, above = low[:, None] - book, book - high[:, None]
    closest = np.square(np.maximum(np.maximum(below, above), 0)).sum(axis=2)
    farthest = np.square(np.maximum(np.abs(below), np.abs(above))).sum(axis=2)
    return closest <= farthest.min(axis=1, keepdims=True)


def _sums(parts: int, books: np.ndarray) -> Callable:
    """The sum and number of points that fall to each entry, for each part."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(books), np.zeros(books.shape[:2], "i8")
        for batch in batches:
            for raw in batch.column("points"):
                chunk = np.frombuffer(raw.as_py(), "i8").reshape(parts, -1, books.shape[2])
                for p, (points, book) in enumerate(zip(chunk, books)):
                    blocks = np.arange(0, len(points), BLOCK)
                    low, high = np.minimum.reduceat(points, blocks), np.maximum.reduceat(points, blocks)
                    shortlist = _shortlists(low, high, book)
                    whole = shortlist.sum(axis=1) == 1
                    sizes = np.diff(np.append(blocks, len(points)))
                    owner = shortlist.argmax(axis=1)[whole]
                    np.add.at(sums[p], owner, np.add.reduceat(points, blocks)[whole])
                    np.add.at(counts[p], owner, sizes[whole])
                    rest = points[np.repeat(~whole, sizes)]
                    if len(rest):
                        # Blocks left over keep their borders: only the last one can be short.
                        entry, _ = nearest(rest, book, (low[~whole], high[~whole]))
                        np.add.at(sums[p], entry, rest)
                        np.add.at(counts[p], entry, 1)
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(counts[part, entry]),
             pa.array(list(sums[part, entry]), pa.list_(pa.int64()))], ["part", "entry", "n", "total"])
    return run


def _encode(parts: int, books: np.ndarray) -> Callable:
    """The codes and errors of the stored vectors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                points = np.frombuffer(row["points"], "i8").reshape(parts, -1, books.shape[2])
                places = np.frombuffer(row["places"], "i4").reshape(parts, -1)
                codes, errors = np.empty(places.shape[::-1], "u1"), np.zeros(places.shape[1], "i8")
                for p in range(parts):
                    entry, distance = nearest(points[p], books[p])
                    codes[places[p], p] = entry
                    errors[places[p]] += distance
                digits = codes.tobytes().hex()
                known = np.frombuffer(row["known"], "?").reshape(-1, 2)
                ids, labels = np.frombuffer(row["ids"], "i8"), np.frombuffer(row["labels"], "i8")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, mask=~known[:, 0]), pa.array(labels, mask=~known[:, 1]),
                     pa.array([digits[i:i + 2 * parts] for i in range(0, len(digits), 2 * parts)], pa.string()),
                     pa.array(errors)], ["vec_id", "label", "code", "error"])
    return run


def vector_codes(embeddings: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """The code of each vector of ``embeddings`` (vec_id, embedding, label).

    A component x becomes floor(256 x), and a vector is cut into ``parts`` equal
    parts. A part's codebook starts as that part of the ``entries`` (at most 256)
    smallest vec_ids; each round replaces an entry by the floored mean of the
    parts nearest to it. Unused entries stay.

    Returns ``vec_id``, ``code`` (two hex digits for each part), ``error`` (squared
    distance to the entries), ``label_error`` (errors summed over equal labels,
    nulls together) and ``codebooks_sha256`` (of the final entries' components).

    Vectors that are null or hold null or non-finite components are dropped, and
    so are those whose length differs from the vector of the smallest vec_id.
    Repeated rows count and return as often as they occur. A null vec_id sorts
    last. Other columns are ignored; no usable vector gives an empty result. A
    length that ``parts`` does not divide is an error, and so are components so
    large that distances leave the range of a long.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = (embeddings.where(F.col("embedding").isNotNull() & usable & (F.size("embedding") > 0))
            .select(F.col("vec_id").cast("long"), F.col("label").cast("long"), whole.alias("vector")))
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(1).first()
    out = "vec_id long, code string, error long, label_error long, codebooks_sha256 string"
    if first is None:
        return embeddings.sparkSession.createDataFrame([], out)
    width = len(first.vector)
    if width % parts:
        raise ValueError(f"vectors of {width} components cannot be cut into {parts} equal parts")
    rows = rows.where(F.size("vector") == width)
    seeds = rows.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).collect()
    largest = rows.agg(F.max(F.greatest(F.array_max("vector"), -F.array_min("vector")))).first()[0]
    if (2 * largest) ** 2 * width >= 1 << 63:
        raise OverflowError("vector components are too large for exact 64-bit distances")
    books = np.array([r.vector for r in seeds], "i8").reshape(len(seeds), parts, -1).transpose(1, 0, 2).copy()

    chunks = materialize(rows.mapInArrow(_chunks(parts), CHUNK_SCHEMA))
    for _ in range(rounds):
        found = (chunks.select("points").mapInArrow(_sums(parts, books), "part int, entry int, n long, total array<long>")
                 .select("part", "entry", "n", F.posexplode("total").alias("axis", "total"))
                 .groupBy("part", "entry", "axis").agg(F.sum("total").alias("total"), F.sum("n").alias("n")))
        books = books.copy()
        for r in found.collect():  # one value for each component of the codebooks
            books[r.part, r.entry, r.axis] = r.total // r.n

    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    coded = materialize(chunks.mapInArrow(_encode(parts, books), "vec_id long, label long, code string, error long"))
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return (coded.join(by_label, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))


def run_vector_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Codes of the whole ``embeddings`` table."""
    return vector_codes(read(spark, source_dir, "embeddings"))
