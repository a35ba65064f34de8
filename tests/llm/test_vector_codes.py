"""Vector codes against plain integer k-means, on small vectors made up for the tests."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from hospark.llm.vector_codes import BLOCK, hilbert_order, nearest, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, entry string, n int"  # the last two clash with inner names


def table(spark, rows):
    return spark.createDataFrame([(i, v, g, "x", 1) for i, v, g in rows], SCHEMA)


def brute_force(rows, parts, entries, rounds=2):
    rows = [(i, [math.floor(256 * float(np.float32(x))) for x in v], g) for i, v, g in rows
            if v and all(x is not None and math.isfinite(x) for x in v)]
    rows.sort(key=lambda r: (r[0] is None, r[0], r[1]))
    points = np.array([v for _, v, _ in rows]).reshape(len(rows), parts, -1)
    books = points[:entries].copy()
    for step in range(rounds + 1):
        distances = np.square(points[:, None] - books).sum(axis=3)  # vector, entry, part
        chosen = distances.argmin(axis=1)
        if step < rounds:
            for p in range(parts):
                for e in set(chosen[:, p].tolist()):
                    books[e, p] = points[chosen[:, p] == e, p].sum(axis=0) // (chosen[:, p] == e).sum()
    errors, by_label = distances.min(axis=1).sum(axis=1).tolist(), Counter()
    for (_, _, label), error in zip(rows, errors):
        by_label[label] += error
    digest = hashlib.sha256(",".join(map(str, books.transpose(1, 0, 2).ravel().tolist())).encode()).hexdigest()
    return sorted(((i, "".join(f"{e:02x}" for e in codes), error, by_label[label], digest)
                   for (i, _, label), codes, error in zip(rows, chosen.tolist(), errors)), key=str)


@pytest.mark.parametrize("count,parts,entries", [(900, 4, 16), (5, 2, 8)])
def test_codes_match_brute_force(spark, count, parts, entries):
    r = np.random.default_rng(count)
    rows = [(i, [float(x) for x in np.float32(r.normal(i % 5, 0.3, 8))], int(i % 3) or None) for i in range(count)]
    rows += [rows[3], (None, rows[2][1], 1)] + [(2000 + i, rows[1][1], 7) for i in range(300)]
    bad = [(3000, None, 1), (3001, [], 1), (3002, [None] * 8, 1), (3003, [float("nan")] * 8, 1),
           (3004, [float("-inf")] * 8, 1), (3005, [1.0] * 4, 1)]
    got = sorted((tuple(x) for x in vector_codes(table(spark, rows + bad), parts, entries).collect()), key=str)
    assert got == brute_force(rows, parts, entries)


def test_unusable_vectors(spark):
    assert vector_codes(table(spark, [])).count() == 0
    assert vector_codes(table(spark, [(1, None, 1), (2, [float("nan")], 1)])).count() == 0
    with pytest.raises(ValueError):
        vector_codes(table(spark, [(1, [1.0, 2.0, 3.0], 1)]), parts=2)
    with pytest.raises(OverflowError):
        vector_codes(table(spark, [(1, [1e30, 1.0], 1)]), parts=2)


def test_equal_distances_go_to_the_lower_entry():
    points = np.array([[0], [2], [4]])
    entry, distance = nearest(points, np.array([[1], [1], [3]]))
    assert entry.tolist() == [0, 0, 2] and distance.tolist() == [1, 1, 1]


def test_hilbert_neighbours_are_close():
    grid = np.stack(np.meshgrid(np.arange(16), np.arange(16)), axis=-1).reshape(-1, 2)
    walk = grid[hilbert_order(grid)]
    blocks = [np.ptp(walk[i:i + BLOCK], axis=0).max() for i in range(0, len(walk), BLOCK)]
    assert max(blocks) < 8
