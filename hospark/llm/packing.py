"""Packing tokenized documents into training sequences of fixed capacity.

The number of documents of each length is all that a packing depends on, and
it has at most one entry per length up to the capacity. So Spark tokenizes the
documents, counts their lengths and ranks the documents of each length; the
plan is made from the counts alone and says which ranks go where; and Spark
looks up each document's place in it.

The plan fits patterns of a few document lengths that fill a sequence to the
counts by non-negative least squares. Their repeat counts are rounded down, and
the last document of each pattern is left open. What remains is packed longest
first into the tightest gap.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hospark.llm.common import byte_slices, partitions, read
from hospark.llm.tokens import tokenizer_file, word_encoder
from hospark.session import materialize

CAPACITY = 4096
END_ID = 1
TOKENIZER = "word_bpe_49k.json"
# Lengths are rounded up to this many steps of the capacity in patterns.
STEPS = 64
PATTERN_DOCUMENTS = 3
# Bytes of text encoded at a time.
ENCODED_BYTES = 8 << 20


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """The token pieces of each document: doc_id, piece, start, length, ids_crc32.

    A document's ids end with ``end_id``; only documents longer than
    ``capacity`` are cut. ``ids_crc32`` is over little-endian unsigned 32-bit ids.
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    end, size = np.array([end_id], "<u4").tobytes(), 4 * capacity

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for part in byte_slices(batches, "body", ENCODED_BYTES):
            rows = []
            for doc_id, ids in zip(part.column("doc_id").to_pylist(), encoder.encode(part.column("body").to_pylist())):
                ids += end
                rows += [(doc_id, at // size, at // 4, len(cut) // 4, zlib.crc32(cut))
                         for at in range(0, len(ids), size) for cut in [ids[at:at + size]]]
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()])],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    body = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return docs.select(F.col("doc_id").cast("long"), body.alias("body")).mapInArrow(encode, schema)


def fill_patterns(steps: int = STEPS, documents: int = PATTERN_DOCUMENTS) -> list[tuple[int, ...]]:
    """Every way to fill ``steps`` with two to ``documents`` parts, largest part first."""
    def split(rest: int, most: int, parts: int) -> Iterator[tuple[int, ...]]:
        if rest == 0:
            yield ()
        elif parts:
            for part in range(min(rest, most), -(-rest // parts) - 1, -1):
                for more in split(rest - part, part, parts - 1):
                    yield (part, *more)

    return list(split(steps, steps - 1, documents))


def least_squares(a: np.ndarray, b: np.ndarray, tolerance: float = 1e-9) -> np.ndarray:
    """The x >= 0 that minimises ``|a x - b|``, by the active-set method of Lawson and Hanson."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[0]):
        gain = np.where(active, -np.inf, a.T @ (b - a @ x))
        if gain.max() <= tolerance:
            break
        active[gain.argmax()] = True
        while True:
            fit = np.zeros_like(x)
            fit[active] = np.linalg.lstsq(a[:, active], b, rcond=None)[0]
            low = active & (fit <= tolerance)
            if not low.any():
                break
            step = (x[low] / np.maximum(x[low] - fit[low], 1e-300)).min()
            x += min(step, 1.0) * (fit - x)
            active &= x > tolerance
            x[~active] = 0
        x = fit
    return x


class Plan:
    """Places for documents, in runs: the documents of one length with ranks from
    ``rank`` on go to the sequences from ``sequence`` on, one each, at ``offset``."""

    def __init__(self, counts: np.ndarray):
        """``counts[n]`` is the number of documents of length n, up to the capacity."""
        self.capacity = len(counts) - 1
        self.left = counts.astype(np.int64)
        self.rank = np.zeros_like(self.left)
        self.sequences = 0
        self.runs: list[tuple[int, int, int, int]] = []
        self.gaps: list[list[tuple[int, int]]] = [[] for _ in counts]
        self.has_gap = np.zeros(len(counts), bool)
        self._use_patterns()
        self._use_gaps()

    def _put(self, length: int, first: int, n: int, used: int) -> None:
        self.runs.append((length, int(self.rank[length]), first, used))
        self.rank[length] += n
        self.left[length] -= n

    def _leave(self, first: int, n: int, used: int) -> None:
        if n and used < self.capacity:
            self.gaps[self.capacity - used].append((first, n))
            self.has_gap[self.capacity - used] = True

    def _use_patterns(self) -> None:
        step = -(-self.capacity // STEPS)
        bins = -(-np.arange(self.capacity + 1) // step)
        have = np.bincount(bins, self.left, STEPS + 1)
        if not have.any():
            return
        patterns = fill_patterns()
        uses = np.array([np.bincount(p, minlength=STEPS + 1) for p in patterns], float).T
        repeats = least_squares(uses, have / have.sum()) * have.sum()
        for pattern, use, n in zip(patterns, uses.T.astype(int), np.floor(repeats).astype(int)):
            n = int(min(n, *(have[list(pattern)] // use[list(pattern)])))
            have -= n * use
            groups = [(self.sequences, n, 0)]
            for part in pattern[:-1]:
                groups = [g for group in groups for g in self._fill(group, part * step, step)]
            self.sequences += n
            for group in groups:
                self._leave(*group)

    def _fill(self, group: tuple[int, int, int], longest: int, step: int) -> Iterator[tuple[int, int, int]]:
        """Adds one document of a bin to each sequence of a group, as long as there are any."""
        first, n, used = group
        for length in range(min(longest, self.capacity), longest - step, -1):
            if take := min(n, int(self.left[length])):
                self._put(length, first, take, used)
                yield first, take, used + length
                first, n = first + take, n - take
        if n:
            yield first, n, used

    def _use_gaps(self) -> None:
        for length in range(self.capacity, 0, -1):
            while n := int(self.left[length]):
                gap = length + int(self.has_gap[length:].argmax())
                if self.has_gap[gap]:
                    first, size = self.gaps[gap].pop()
                    take, used = min(n, size), self.capacity - gap
                    if take < size:
                        self.gaps[gap].append((first + take, size - take))
                    self.has_gap[gap] = bool(self.gaps[gap])
                    self._put(length, first, take, used)
                    self._leave(first, take, used + length)
                else:
                    each = min(n, self.capacity // length)
                    first, take = self.sequences, n // each
                    self.sequences += take
                    for k in range(each):
                        self._put(length, first, take, k * length)
                    self._leave(first, take, each * length)


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Packs ``docs`` (doc_id, text) into as few sequences of ``capacity`` tokens as it can.

    Returns one row per piece: ``doc_id``, ``piece``, ``start`` (the document's
    ids before it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``, its
    place in the sequence. Offsets have no gaps. ``tokenizer`` is the path of a
    tokenizer file that every executor can read.

    A null or empty text is the single id ``end_id``. Repeated rows and rows
    without a doc_id are packed like others. Other columns are ignored; an
    empty table gives an empty result.
    """
    slots = partitions(docs.sparkSession)
    pieces = materialize(token_pieces(docs, tokenizer, capacity, end_id)
                         .withColumn("slot", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(slots))))
    # Documents of one length are ranked slot by slot, so that a frequent length is spread over many tasks.
    counts = pieces.groupBy("length", "slot").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "slot", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    in_slot = Window.partitionBy("length", "slot").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (pieces.withColumn("nth", F.row_number().over(in_slot)).join(before, ["length", "slot"])
              .select("doc_id", "piece", "start", "length", "ids_crc32",
                      (F.col("before") + F.col("nth") - 1).alias("rank")))

    histogram = np.zeros(capacity + 1, np.int64)
    for length, n in counts.groupBy("length").agg(F.sum("n")).collect():  # at most one row per length
        histogram[length] = n
    runs = np.array(sorted(Plan(histogram).runs), np.int64).reshape(-1, 4)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts = np.array(list(zip(runs[:, 0], runs[:, 1])), "i8,i8")
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            wanted = np.empty(len(length), starts.dtype)
            wanted["f0"], wanted["f1"] = length, rank
            run = runs[np.searchsorted(starts, wanted, side="right") - 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(run[:, 2] + rank - run[:, 1]), pa.array(run[:, 3])],
                [*batch.schema.names[:5], "sequence_id", "offset"])

    return ranked.mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, "
                                    "sequence_id long, offset long")


def run_pack(spark: SparkSession, source_dir: str) -> DataFrame:
    """Packs the whole ``documents`` table with the tokenizer file in the TOKENIZER_DIR folder."""
    return pack(read(spark, source_dir, "documents"), tokenizer_file(TOKENIZER))
