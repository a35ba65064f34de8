"""Near-duplicates by the overlap of their word shingles, found through MinHash signatures.

Each distinct set of shingles gets a signature: the smallest hash of the set
under each of a few dozen hash functions. Two sets agree in a coordinate with a
chance equal to their similarity, so similar sets agree in many. Sets are
posted under their (coordinate, value) pairs. Two signatures that agree in
``t`` of ``k`` coordinates share one of their ``k - t + 1`` rarest pairs, so only those
are posted; the long lists of frequent pairs, which popular passages make, are
skipped. Within a list, agreements are counted over whole signatures.

Sets that agree often enough form clusters. Their texts are read again, and the
links are confirmed on the full sets of shingles. Lists and clusters too large
for one task are cut into tiles that are compared pair by pair, and a search
that follows links returns a few links for each member instead of all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hospark.llm.common import read, slices
from hospark.llm.components import connected_components
from hospark.session import materialize

SHINGLE_WORDS = 5
PERCENT = 80
COORDINATES = 32
# The chance to overlook two sets that are just similar enough.
MISSED = 1e-6
# Signatures, and shingles of full sets, that one tile holds.
TILE = 4000
TILE_SHINGLES = 4_000_000

_random = np.random.default_rng(7)
FACTORS, SHIFTS = (_random.integers(0, 1 << 64, COORDINATES, "u8") for _ in range(2))
FACTORS |= np.uint64(1)


def shingle_set(text: bytes, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """The sorted distinct 64-bit hashes of the word shingles of a UTF-8 text.

    Words are runs of bytes other than ASCII white space, with A-Z lower-cased.
    Fewer words than ``shingle_words`` are one shingle; no words give an empty set.
    """
    words = text.lower().split()
    if not words:
        return np.empty(0, "u8")
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), "u8", len(words))
    size = min(shingle_words, len(words))
    joined = np.zeros(len(words) - size + 1, "u8")
    for n in range(size):
        # A different odd factor for each place, so that the order of words counts.
        joined = (joined + hashes[n:n + len(joined)]) * np.uint64(0x9E3779B97F4A7C15)
        joined ^= joined >> np.uint64(32)
    return np.unique(joined)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash of a non-empty set under each hash function."""
    parts = np.array_split(shingles, len(shingles) // 8192 + 1)
    return np.min([(p[:, None] * FACTORS + SHIFTS).min(axis=0) for p in parts], axis=0)


def least_agreement(percent: int, coordinates: int = COORDINATES, missed: float = MISSED) -> int:
    """The coordinates in which sets of that similarity agree at least, but for a chance of ``missed``."""
    p, below = percent / 100, 0.0
    for agree in range(coordinates + 1):
        below += math.comb(coordinates, agree) * p ** agree * (1 - p) ** (coordinates - agree)
        if below > missed:
            return max(1, agree)
    return coordinates


def _text_key(text: Column) -> Column:
    return F.unhex(F.md5(text))


def _profiles(shingle_words: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sizes, keys, signatures = [], [], []
            for text in batch.column("body").to_pylist():
                shingles = shingle_set(text, shingle_words)
                sizes.append(len(shingles))
                keys.append(xxhash.xxh128_digest(shingles.tobytes()) if len(shingles) else None)
                signatures.append(signature(shingles).view("i8") if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(sizes, pa.int64()),
                 pa.array(keys, pa.binary()), pa.array(signatures, pa.list_(pa.int64()))],
                ["doc_id", "text_key", "n_shingles", "set_key", "signature"])
    return run


def _tiled(rows: DataFrame, tiles: Column, *key: str) -> DataFrame:
    """``rows`` with the ``bucket`` they are compared in: one for each ``key`` and pair of its tiles."""
    return (rows.withColumn("tiles", tiles.cast("int"))
            .withColumn("own", F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
            .withColumn("bucket", F.xxhash64(*key, F.least("own", "other"), F.greatest("own", "other")))
            .drop("tiles", "own", "other"))


def _buckets(batches: Iterator[pa.RecordBatch], load: Callable) -> Iterator[tuple[np.ndarray, list]]:
    """The nodes and loaded values of each bucket of sorted batches; a node's repeats and single nodes are left out."""
    bucket, nodes, values = None, [], []
    for batch in slices(batches):
        for key, node, value in zip(batch.column("bucket").to_pylist(), batch.column("node").to_pylist(), load(batch)):
            if key != bucket:
                if len(nodes) > 1:
                    yield np.array(nodes), values
                bucket, nodes, values = key, [], []
            if not nodes or nodes[-1] != node:
                nodes.append(node)
                values.append(value)
    if len(nodes) > 1:
        yield np.array(nodes), values


def spanning_links(count: int, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect exactly the members which chains of near members connect.

    ``near(x, rest)`` tells which members of ``rest`` are near ``x``. Members that were
    reached are not compared again, so a dense group costs little.
    """
    links, rest = [], np.arange(count)
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            found = near(at, rest)
            if found.any():
                links += [(at, x) for x in rest[found]]
                queue += rest[found].tolist()
                rest = rest[~found]
    return links


def _batch(nodes: np.ndarray, links: list[tuple[int, int]]) -> pa.RecordBatch:
    pairs = nodes[np.array(links, "i8").reshape(-1, 2)]
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def _agreeing(least: int) -> Callable:
    """Links between signatures of one list that agree in ``least`` coordinates."""
    def load(batch: pa.RecordBatch) -> np.ndarray:
        return batch.column("signature").flatten().to_numpy().reshape(batch.num_rows, -1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for nodes, values in _buckets(batches, load):
            signatures = np.array(values)
            yield _batch(nodes, spanning_links(
                len(nodes), lambda at, rest: (signatures[rest] == signatures[at]).sum(axis=1) >= least))
    return run


def similar_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Spanning links between the sets whose intersection is ``percent`` % of their union or more."""
    sizes = np.array([len(s) for s in sets])
    _, shingles, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    # Shingles of one set alone are in no intersection.
    common = uses[shingles] > 1
    shingles, owner = shingles[common], owner[common]
    ends = np.searchsorted(owner, np.arange(len(sets) + 1))
    marked = np.zeros(len(uses), bool)
    left = {"shingles": shingles, "owner": owner, "rest": len(sets)}

    def near(at: int, rest: np.ndarray) -> np.ndarray:
        if 2 * len(rest) < left["rest"]:  # forget the sets that were reached
            keep = np.isin(left["owner"], rest)
            left.update(shingles=left["shingles"][keep], owner=left["owner"][keep], rest=len(rest))
        own = shingles[ends[at]:ends[at + 1]]
        marked[own] = True
        both = np.bincount(left["owner"][marked[left["shingles"]]], minlength=len(sets))[rest]
        marked[own] = False
        return 100 * both >= percent * (sizes[rest] + sizes[at] - both)

    return spanning_links(len(sets), near)


def _confirmed(shingle_words: int, percent: int) -> Callable:
    """Links between texts of one cluster whose full sets are similar."""
    def load(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        return (shingle_set(text.as_py(), shingle_words) for text in batch.column("body"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for nodes, sets in _buckets(batches, load):
            yield _batch(nodes, similar_sets(sets, percent))
    return run


def _candidates(sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between the ``sets`` (node, signature) whose signatures agree often enough."""
    least = least_agreement(percent)
    posted = sets.select("node", F.posexplode("signature").alias("coordinate", "value"))
    lists = posted.groupBy("coordinate", "value").agg(F.count(F.lit(1)).alias("length")).where("length > 1")
    # Pairs of one set alone come first in the order of rarity, and meet nothing.
    rarest = (posted.join(lists, ["coordinate", "value"])
              .groupBy("node").agg(F.array_sort(F.collect_list(F.struct("length", "coordinate", "value"))).alias("pairs"))
              .where(F.size("pairs") >= least)
              .select("node", F.expr(f"slice(pairs, 1, size(pairs) - {least - 1})").alias("pairs")))
    met = (rarest.join(sets.select("node", "signature"), "node")
           .select("node", "signature", F.explode("pairs").alias("pair")).select("node", "signature", "pair.*"))
    return (_tiled(met, F.ceil(F.col("length") / TILE), "coordinate", "value").select("bucket", "node", "signature")
            .repartition("bucket").sortWithinPartitions("bucket", "node")
            .mapInArrow(_agreeing(least), "a long, b long"))


def similar_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """The group of near-duplicates that each row of ``docs`` (doc_id, text) belongs to.

    Two documents are linked if the intersection of their sets of word shingles
    is at least ``percent`` % of the union. Returns ``doc_id``, ``n_shingles`` (size of the
    set), ``component_id`` (the smallest doc_id reachable over links) and ``kept``
    (whether that is the row's own).

    A null text or one without words has an empty set and is linked with nothing.
    Repeated rows are returned as often as they occur. A row without a doc_id
    takes part in links and is kept only if its whole group has none. Other
    columns are ignored; an empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text"), F.lit("")).alias("text"))
    profiles = materialize(
        texts.select("doc_id", _text_key(F.col("text")).alias("text_key"), F.col("text").cast("binary").alias("body"))
        .mapInArrow(_profiles(shingle_words),
                    "doc_id long, text_key binary, n_shingles long, set_key binary, signature array<long>"))
    sets = materialize(profiles.where("set_key is not null").groupBy("set_key")
                       .agg(F.min("doc_id").alias("first_id"), F.min(F.struct("doc_id", "text_key")).alias("sample"),
                            F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature"))
                       .withColumn("node", F.monotonically_increasing_id()))

    clusters = materialize(connected_components(_candidates(sets, percent)))
    members = clusters.select("node", F.col("root").alias("cluster")).unionByName(
        clusters.select(F.col("root").alias("node"), F.col("root").alias("cluster"))).distinct()
    members = members.join(sets.select("node", "sample", "n_shingles"), "node")
    tiles = members.groupBy("cluster").agg(
        F.ceil(F.greatest(F.count(F.lit(1)) / TILE, F.sum("n_shingles") / TILE_SHINGLES)).alias("tiles"))
    wanted = (_tiled(members.join(tiles, "cluster"), F.col("tiles"), "cluster")
              .select("bucket", "node", F.col("sample.doc_id").alias("of"), F.col("sample.text_key").alias("text_key")))
    links = (texts.withColumn("text_key", _text_key(F.col("text")))
             .join(wanted, ["text_key"]).where(F.col("doc_id").eqNullSafe(F.col("of")))
             .select("bucket", "node", F.col("text").cast("binary").alias("body"))
             .repartition("bucket").sortWithinPartitions("bucket", "node")
             .mapInArrow(_confirmed(shingle_words, percent), "a long, b long"))

    roots = connected_components(links)
    grouped = sets.select("set_key", "node", "first_id").join(roots, "node", "left").select(
        "set_key", "first_id", F.coalesce("root", "node").alias("root"))
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("smallest"))
    named = grouped.join(smallest, "root").select("set_key", "smallest")
    component = F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("smallest"))
    return (profiles.select("doc_id", "n_shingles", "set_key").join(named, "set_key", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.col("doc_id").eqNullSafe(component).alias("kept")))


def run_similar_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share most of their four-word shingles, over the whole ``documents`` table."""
    return similar_groups(read(spark, source_dir, "documents"), shingle_words=4)
