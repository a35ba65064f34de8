"""Exact ranked search of whole documents by the words they share with queries.

A document's score for a query is an inner product of two sparse vectors: how
much each of its terms weighs there, and how often the query asks for the term
times the term's rarity. Each task gathers its documents in blocks and builds a
ball tree over each block. A ball's centre and radius bound the score of every
document in it, so the subtrees are visited from the highest bound down, until
no bound reaches the lowest of the scores kept. Bounds are floating point and
rounded up; scores at the leaves are exact integers. Each task returns its best
documents for each query, and Spark ranks those.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hospark.llm.common import read, slices
from hospark.session import materialize

TOP = 20
# Bytes of query text that are searched for in one pass over the documents.
QUERY_BYTES = 1 << 20
# Documents and stored terms of one tree, and documents of one leaf.
TREE_DOCS = 4096
TREE_TERMS = 2_000_000
LEAF_DOCS = 64
# Bounds are raised by more than the rounding errors of their sums.
SAFE = 1 + 1e-9
LAST_ID = (1 << 63) - 1

# Terms consist of ASCII letters and digits and of all characters beyond ASCII.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()

VECTOR_SCHEMA = "doc_id long, size long, terms array<int>, counts array<int>"


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text in order, with A-Z lower-cased."""
    return text.translate(TERM_BYTES).split()


def _vectors(numbers: dict[bytes, int]) -> Callable:
    """Documents (doc_id, body) as their number of terms and the counts of the terms in ``numbers``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sizes, terms, counts = [], [], []
            for text in batch.column("body").to_pylist():
                words = terms_of(text)
                found = np.fromiter(filter(None, map(numbers.get, words)), "i4")
                sizes.append(len(words))
                term, count = np.unique(found, return_counts=True)
                terms.append(term)
                counts.append(count.astype("i4"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                 pa.array(counts, pa.list_(pa.int32()))], ["doc_id", "size", "terms", "counts"])
    return run


class BallTree:
    """A ball tree over sparse document vectors.

    ``terms`` and ``values`` hold the vectors one after another, ``starts`` where
    each begins (none is empty). Children of node i are 2i + 1 and 2i + 2. Balls
    are measured with each term scaled by ``scale``.
    """

    def __init__(self, ids: np.ndarray, starts: np.ndarray, terms: np.ndarray, values: np.ndarray, scale: np.ndarray):
        names, terms = np.unique(terms, return_inverse=True)
        self.names, self.scale = names, scale[names]
        self.column = np.full(len(scale), -1)
        self.column[names] = np.arange(len(names))
        lengths = np.diff(np.append(starts, len(terms)))
        depth = max(0, math.ceil(math.log2(len(ids) / LEAF_DOCS)))
        self.inner = (1 << depth) - 1
        self.centres = np.zeros((2 * self.inner + 1, len(names)))
        self.radii = np.zeros(2 * self.inner + 1)
        self.leaves: dict[int, tuple] = {}
        pending = [(0, np.arange(len(ids)))]
        while pending:
            node, docs = pending.pop()
            size = lengths[docs]
            begin = np.cumsum(size) - size
            at = np.arange(size.sum()) - np.repeat(begin - starts[docs], size)
            term, value = terms[at], values[at]
            scaled = value * self.scale[term]
            norms = np.add.reduceat(np.square(scaled), begin)

            def distances(point: np.ndarray) -> np.ndarray:
                return np.maximum(norms - 2 * np.add.reduceat(scaled * point[term], begin) + point @ point, 0)

            centre = np.bincount(term, scaled, len(names)) / len(docs)
            away = distances(centre)
            # The difference of squares loses digits relative to the squares themselves.
            self.centres[node] = centre
            self.radii[node] = math.sqrt(away.max() + 1e-9 * (norms.max() + centre @ centre))
            if node >= self.inner:
                self.leaves[node] = (ids[docs], begin, term, value)
                continue

            def vector(doc: int) -> np.ndarray:
                part = slice(begin[doc], begin[doc] + size[doc])
                return np.bincount(term[part], scaled[part], len(names))

            one = distances(vector(int(away.argmax())))
            two = distances(vector(int(one.argmax())))
            order, half = np.argsort(one - two, kind="stable"), len(docs) // 2
            pending += [(2 * node + 1, docs[order[:half]]), (2 * node + 2, docs[order[half:]])]

    def search(self, terms: np.ndarray, weights: np.ndarray, best: list[tuple[int, int]], top: int) -> None:
        """Puts the documents that score highest for a query into the heap ``best`` of (score, -doc_id)."""
        columns = self.column[terms]
        columns, weights = columns[columns >= 0], weights[columns >= 0]
        if not len(columns):
            return
        query = weights / self.scale[columns]
        centres = self.centres[:, columns]
        # Terms that no document of a ball holds add nothing, however large its radius is.
        reach = np.sqrt((centres > 0) @ np.square(query))
        bounds = (centres @ query + reach * self.radii) * SAFE
        asked = np.zeros(len(self.names), "i8")
        asked[columns] = weights
        queue = [(-bounds[0], 0)]
        while queue:
            bound, node = heapq.heappop(queue)
            if len(best) == top and -bound < best[0][0]:
                return
            if node < self.inner:
                for child in (2 * node + 1, 2 * node + 2):
                    heapq.heappush(queue, (-bounds[child], child))
                continue
            ids, begin, term, value = self.leaves[node]
            scores = np.add.reduceat(asked[term] * value, begin)
            hits = np.flatnonzero(scores >= (best[0][0] if len(best) == top else 1))
            for hit in zip(scores[hits].tolist(), (-ids[hits]).tolist()):
                if len(best) < top:
                    heapq.heappush(best, hit)
                else:
                    heapq.heappushpop(best, hit)


def _search(queries: list[tuple[np.ndarray, np.ndarray]], weight: np.ndarray, mean: tuple[int, int], top: int) -> Callable:
    """The ``top`` documents of a task for each query (terms, repeats)."""
    documents, total = mean
    asked = [(terms, repeats * weight[terms]) for terms, repeats in queries]
    asked = [(terms[w > 0], w[w > 0]) for terms, w in asked]
    scale = np.sqrt(np.maximum(weight, 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in asked]

        def search(held: list[tuple[np.ndarray, ...]]) -> None:
            ids, sizes, lengths, terms, counts = map(np.concatenate, zip(*held))
            length = 100 - 25 + 25 * sizes * documents // total
            values = 1_000_000_000 * counts // (1000 * counts + 12 * np.repeat(length, lengths))
            tree = BallTree(ids, np.cumsum(lengths) - lengths, terms, values, scale)
            for (terms, weights), found in zip(asked, best):
                tree.search(terms, weights, found, top)

        held, docs, stored = [], 0, 0
        for batch in slices(batches):
            terms, counts = batch.column("terms"), batch.column("counts")
            lengths = terms.value_lengths().to_numpy(zero_copy_only=False).astype("i8")
            held.append((batch.column("doc_id").to_numpy(), batch.column("size").to_numpy(), lengths,
                         terms.flatten().to_numpy(), counts.flatten().to_numpy().astype("i8")))
            docs, stored = docs + batch.num_rows, stored + int(lengths.sum())
            if docs >= TREE_DOCS or stored >= TREE_TERMS:
                search(held)
                held, docs, stored = [], 0, 0
        if docs:
            search(held)
        rows = [(n, -doc, score) for n, found in enumerate(best) for score, doc in found]
        number, doc_id, score = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(number, pa.int32()), pa.array(doc_id, pa.int64()),
                                          pa.array(score, pa.int64())], ["query", "doc_id", "score"])
    return run


def _blocks(queries: DataFrame) -> Iterator[list]:
    """The queries (item_id, body) in blocks of about ``QUERY_BYTES``."""
    block, size = [], 0
    for row in queries.toLocalIterator():
        block.append(row)
        size += len(row.body) + 64
        if size >= QUERY_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def search(docs: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` highest-scoring rows of ``docs`` (doc_id, text) for each of ``queries`` (item_id, text).

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``; documents that
    share no weighty term with a query are left out. Equal scores are ranked by
    doc_id. All rows of ``docs`` are searched for one block of queries after
    another, so that only one block is in memory.

    A null text has no terms. Repeated documents are ranked as often as they
    occur, and repeated queries are answered as often as they occur. A null
    doc_id ranks behind equal scores. Other columns are ignored. An empty table
    gives an empty result.
    """
    spark = docs.sparkSession
    body = F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("body")
    found = None
    for block in _blocks(queries.select("item_id", body)):
        numbers: dict[bytes, int] = {}
        asked = []
        for row in block:
            # Number 0 is free, so that unknown terms can be told apart.
            terms = [numbers.setdefault(t, len(numbers) + 1) for t in terms_of(row.body)]
            asked.append(np.unique(np.array(terms, "i4"), return_counts=True))
        vectors = materialize(docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("doc_id"), body)
                              .mapInArrow(_vectors(numbers), VECTOR_SCHEMA))
        documents, total = vectors.where("size > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
        if not documents:
            break
        holding = vectors.select(F.explode("terms").alias("term")).groupBy("term").count()
        weight = np.zeros(len(numbers) + 1, "i8")
        for term, count in holding.collect():  # at most one row for each term of the block
            weight[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * count + 1)))
        hits = (vectors.where(F.size("terms") > 0).select("doc_id", "size", "terms", "counts")
                .mapInArrow(_search(asked, weight, (documents, total), top), "query int, doc_id long, score long"))
        place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
        items = spark.createDataFrame([(n, r.item_id) for n, r in enumerate(block)],
                                      f"query int, item_id {queries.schema['item_id'].dataType.simpleString()}")
        ranked = materialize(hits.withColumn("rank", place).where(F.col("rank") <= top).join(items, "query")
                             .select("item_id", "rank", F.nullif("doc_id", F.lit(LAST_ID)).alias("doc_id"), "score"))
        found = ranked if found is None else found.unionByName(ranked)
    if found is None:
        return queries.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"),
                              F.lit(0).cast("long").alias("score")).limit(0)
    return found


def run_search_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents closest to each ``benchmark`` item, over the whole ``documents`` table."""
    return search(read(spark, source_dir, "documents"), read(spark, source_dir, "benchmark"))
