"""Near-duplicates by shingle overlap against brute force, on small texts made up for the tests."""

import random

import numpy as np

from hospark.llm.minhash import least_agreement, shingle_set, signature, similar_groups, similar_sets

SCHEMA = "doc_id long, text string, node int, signature string, bucket int"  # the last three clash with inner names


def docs(spark, texts):
    return spark.createDataFrame([(i, t, 1, "x", 2) for i, t in texts], SCHEMA)


def words(seed, n):
    r = random.Random(seed)
    return ["".join(r.choices("abcdefgh", k=r.randint(2, 7))) for _ in range(n)]


def edited(text, seed, changes):
    r, out = random.Random(seed), list(text)
    for _ in range(changes):
        out[r.randrange(len(out))] = f"new{r.random()}"
    return out


def brute_force(texts, size=5):
    sets = []
    for _, text in texts:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    links = [(a, b) for a, x in enumerate(sets) for b, y in enumerate(sets[:a])
             if x and y and 100 * len(x & y) >= 80 * len(x | y)]
    root = list(range(len(texts)))
    for _ in texts:  # as often as the longest chain may need
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    ids = [i for i, _ in texts]
    groups = {r: min((ids[n] for n, g in enumerate(root) if g == r and ids[n] is not None), default=None) for r in root}
    return sorted(((ids[n], len(sets[n]), groups[root[n]]) for n in range(len(texts))), key=str)


def test_groups_match_brute_force(spark):
    base, other = words(0, 200), words(1, 120)
    texts = [(i, " ".join(edited(base, i, i % 9))) for i in range(40)]  # below and above the border
    texts += [(50 + i, " ".join(other[i:i + 100])) for i in range(20)]  # a chain
    texts += [(80 + i, " ".join(words(i + 5, 30))) for i in range(10)]
    texts += [(100, None), (101, ""), (102, "One two"), (103, "one TWO"), (104, "two one"), (105, " \t\n")]
    texts += [(0, texts[0][1]), (None, texts[0][1]), (None, "nobody else has this"), (106, "wort eins zwei")]
    texts += [(107, " ".join(words(3, 40_000)))]
    rows = similar_groups(docs(spark, texts)).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in rows), key=str) == brute_force(texts)
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_empty_table(spark):
    assert similar_groups(docs(spark, [])).count() == 0


def test_similar_signatures_agree_often_enough():
    least = least_agreement(80)
    for seed in range(200):
        r = np.random.default_rng(seed)
        both, one, two = np.split(r.integers(0, 1 << 64, 100, "u8"), [80, 90])
        agree = signature(np.concatenate((both, one))) == signature(np.concatenate((both, two)))
        assert agree.sum() >= least


def test_similar_sets_link_what_chains_connect():
    sets = [np.arange(i, i + 20, dtype="u8") for i in range(0, 40, 2)] + [np.arange(500, 510, dtype="u8")]
    links = similar_sets(sets, 80)
    assert len(links) == 19 and 20 not in {x for link in links for x in link}
    assert len(shingle_set(b"a b c d e f a b c d e", 5)) == 6
