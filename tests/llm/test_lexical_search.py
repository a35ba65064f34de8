"""Ranked search against a plain computation of all scores, on small texts made up for the tests."""

import math
import random
import re
import string
from collections import Counter

from hospark.llm.lexical_search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SCHEMA = "doc_id long, text string, size int, score string"  # the last two clash with inner names


def brute_force(texts, queries, top):
    terms = lambda t: Counter(TERM.findall((t or "").translate(LOWER)))
    bags = [(i, terms(t)) for i, t in texts]
    documents, total = sum(bool(b) for _, b in bags), sum(b.total() for _, b in bags)
    holding = Counter(t for _, b in bags for t in b)
    rows = []
    for item, text in queries:
        scores = []
        for i, bag in bags:
            length = 75 + 25 * bag.total() * documents // total
            score = sum(n * math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[t] + 1)))
                        * (10 ** 9 * bag[t] // (1000 * bag[t] + 12 * length)) for t, n in terms(text).items() if bag[t])
            if score:
                scores.append((-score, i))
        scores.sort(key=lambda x: (x[0], x[1] is None, x[1]))
        rows += [(item, n + 1, i, -score) for n, (score, i) in enumerate(scores[:top])]
    return sorted(rows, key=str)


def found(spark, texts, queries, top=20):
    rows = search(spark.createDataFrame([(i, t, 1, "x") for i, t in texts], SCHEMA),
                  spark.createDataFrame(queries, "item_id long, text string"), top)
    return sorted((tuple(r) for r in rows.collect()), key=str)


def test_ranks_match_brute_force(spark):
    r = random.Random(4)
    vocabulary = ["".join(r.choices("abcdeéж", k=r.randint(1, 4))) for _ in range(400)]
    text = lambda n: " ".join(r.choices(vocabulary, weights=range(1, 401), k=n)).replace("a", "A", 3)
    texts = [(i, text(r.randint(1, 80))) for i in range(700)]
    texts += [(900 + i, texts[i % 3][1]) for i in range(60)]  # ties among copies
    texts += [(5, texts[5][1]), (None, texts[5][1]), (2000, None), (2001, ""), (2002, "-- !"), (2003, text(30_000))]
    queries = [(i, text(12)) for i in range(15)] + [(1, "abc-ABC_abc"), (None, texts[0][1]), (77, None), (78, "zzz"),
                                                   (79, texts[5][1]), (79, texts[5][1])]
    assert found(spark, texts, queries) == brute_force(texts, queries, 20)
    assert found(spark, texts, queries[:4], top=3) == brute_force(texts, queries[:4], 3)


def test_empty_tables(spark):
    assert found(spark, [], [(1, "a")]) == []
    assert found(spark, [(1, "a")], []) == []
    assert found(spark, [(1, None)], [(1, "a")]) == []
