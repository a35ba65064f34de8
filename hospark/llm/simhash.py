"""Near-duplicates by SimHash fingerprints.

Fingerprints of 64 bits are split into blocks. With ``b`` blocks and at most
``k`` differing bits, two close fingerprints agree in at least ``b - k``
blocks, so joining on every choice of ``b - k`` blocks meets each close pair.
The number of blocks follows the number of fingerprints, so that the keys stay
selective; it changes the work, never the result. Every met pair is verified
by its Hamming distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hospark.llm.common import read, slices, with_row
from hospark.llm.components import connected_components
from hospark.session import materialize

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
# Fingerprints of one bucket that are compared in one task; larger buckets are cut into tiles.
TILE = 20_000


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned SimHash of the text's word shingles, repeats included; 0 without words.

    Words are runs of bytes other than ASCII white space, with A-Z lower-cased.
    A text of fewer words is one shingle. A bit is set if it is set in over
    half of the shingles' XXH64 hashes.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED)
                       for a, b in zip(starts[:len(words) - last].tolist(), ends[last:].tolist())], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    counts = bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, *also: str) -> DataFrame:
    """``doc_id``, ``bits`` (the fingerprint as a signed long) and the columns ``also`` of each row of ``docs``."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            prints = np.array([simhash(t, shingle_words) for t in part.column("body").to_pylist()], "<u8")
            kept = ["doc_id", *also]
            yield pa.RecordBatch.from_arrays([*map(part.column, kept), pa.array(prints.view("<i8"))], [*kept, "bits"])

    body = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select(F.col("doc_id").cast("long"), *also, body.alias("body"))
    return rows.mapInArrow(compute, T.StructType([*rows.drop("body").schema, T.StructField("bits", T.LongType())]))


def _spread(count: int, max_bits: int) -> int:
    """The number of blocks at which a bucket of random fingerprints holds a few rows."""
    blocks = max_bits + 2
    while blocks < 16 and count / 2 ** (64 * (blocks - max_bits) / blocks) > 8:
        blocks += 1
    return blocks


def _masks(blocks: int, max_bits: int) -> list[int]:
    """One signed 64-bit mask for each choice of ``blocks - max_bits`` blocks."""
    cuts = np.linspace(0, 64, blocks + 1).round().astype(int)
    parts = [(1 << int(b)) - (1 << int(a)) for a, b in zip(cuts[:-1], cuts[1:])]
    return [m - (1 << 64) if m >> 63 else m for m in map(sum, combinations(parts, blocks - max_bits))]


def _forest(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links (positions) that connect exactly the fingerprints within ``max_bits`` of each other.

    A breadth-first search compares each reached fingerprint with those not
    reached yet, so a dense group costs little and gives one link per member.
    """
    links, rest = [], np.arange(len(prints))
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            near = np.bitwise_count(prints[rest] ^ prints[at]) <= max_bits
            if near.any():
                found, rest = rest[near], rest[~near]
                links += [(at, x) for x in found]
                queue += found.tolist()
    return links


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS, tile: int = TILE) -> DataFrame:
    """Links (a, b) between the nodes of ``prints`` (node, bits; distinct bits).

    Two nodes are connected by links exactly if a chain of fingerprints, each
    at most ``max_bits`` bits from the next, leads from one to the other.
    """
    masks = _masks(_spread(prints.count(), max_bits), max_bits)
    keyed = prints.select(
        "node", "bits",
        F.posexplode(F.array(*[F.col("bits").bitwiseAND(F.lit(m)) for m in masks])).alias("choice", "key"))
    # A bucket of n tiles is compared tile by tile: each row goes to the n pairs its tile is in.
    big = (keyed.groupBy("choice", "key").count().where(F.col("count") > tile)
           .select("choice", "key", F.ceil(F.col("count") / tile).cast("long").alias("tiles")))
    own = F.pmod(F.xxhash64("bits"), F.col("tiles"))
    tiled = (keyed.join(big, ["choice", "key"], "left")
             .withColumn("tiles", F.coalesce("tiles", F.lit(1).cast("long")))
             .withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
             .select("node", "bits", "choice", "key",
                     F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["choice", "key", "one", "two"]
        held = None

        def linked(rows: np.ndarray) -> pa.RecordBatch:
            new = np.concatenate(([True], (rows[1:, :4] != rows[:-1, :4]).any(axis=1)))
            starts = np.flatnonzero(new)
            sizes = np.diff(np.append(starts, len(rows)))
            nodes, bits = rows[:, 4], rows[:, 5].view("u8")
            two = starts[sizes == 2]
            two = two[np.bitwise_count(bits[two] ^ bits[two + 1]) <= max_bits]
            a, b = [nodes[two]], [nodes[two + 1]]
            for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
                if links := _forest(bits[start:start + size], max_bits):
                    at = np.array(links) + start
                    a.append(nodes[at[:, 0]])
                    b.append(nodes[at[:, 1]])
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

        for batch in batches:
            rows = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False).astype("i8")
                                    for c in [*names, "node", "bits"]])
            if not len(rows):
                continue
            rows = rows if held is None else np.concatenate((held, rows))
            # The last bucket may go on in the next batch.
            last = np.flatnonzero((rows[:, :4] != rows[-1, :4]).any(axis=1))
            cut = last[-1] + 1 if len(last) else 0
            held = rows[cut:]
            if cut:
                yield linked(rows[:cut])
        if held is not None:
            yield linked(held)

    keys = ["choice", "key", "one", "two"]
    return tiled.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "a long, b long")


def near_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, *also: str) -> DataFrame:
    """The group of near-duplicates that each row of ``docs`` (doc_id, text) belongs to.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id``, the
    smallest doc_id reachable over fingerprints that differ in at most
    ``max_bits`` bits, and the columns ``also``. Null and empty texts have fingerprint
    zero and are linked like any other. Repeated rows are returned as often as they
    occur. A row without a doc_id takes part in links; ``component_id`` is null only if
    its whole group has none. Other columns are ignored; an empty table gives an
    empty result.
    """
    return _grouped(docs, shingle_words, max_bits, *also).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id", *also)


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int, *also: str) -> DataFrame:
    """The rows of ``near_groups`` with ``bits`` and the ``root`` fingerprint of their group."""
    prints = materialize(fingerprints(docs, shingle_words, *also))
    nodes = materialize(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(link_fingerprints(nodes.select(F.col("bits").alias("node"), "bits"), max_bits))
    named = (nodes.join(roots.withColumnRenamed("node", "bits"), "bits", "left")
             .select("bits", "first_id", F.coalesce("root", "bits").alias("root")))
    smallest = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(named.join(smallest, "root").select("bits", "root", "component_id"), "bits")


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                       row: Column | None = None) -> DataFrame:
    """``docs`` without near-duplicates: of each group, one row with the smallest doc_id stays.

    A row without a doc_id stays only if its whole group has none. ``row`` tells rows
    apart (see ``with_row``).
    """
    rows = with_row(docs, row)
    groups = materialize(_grouped(rows, shingle_words, max_bits, "_row").select("root", "doc_id", "_row"))
    first = groups.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("first"))
    dropped = groups.join(first.select("first._row"), "_row", "left_anti").select("_row")
    return rows.join(dropped, "_row", "left_anti").select(docs.columns)


def run_near_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups over the whole ``documents`` table."""
    return near_groups(read(spark, source_dir, "documents"))
