"""Exact copies, near copies and repeated passages against brute force on small texts made up for the tests."""

import hashlib
import random

import pytest

from pyspark.sql import functions as F

from hospark.llm.components import connected_components
from hospark.llm.exact_dedup import HEAD_CHARS, drop_exact_copies, exact_groups, hot_ranges
from hospark.llm.repeats import remove_repeats
from hospark.llm.simhash import keep_one_per_group, near_groups, simhash

SCHEMA = "doc_id long, text string, content string, slice int, bits string"  # the last three clash with inner names


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1, "y") for i, t in texts], SCHEMA)


def words(seed, n):
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefgh", k=r.randint(2, 7))) for _ in range(n))


def test_exact_groups(spark):
    got = {r.doc_id: r for r in exact_groups(docs(
        spark, [(1, "Ab É"), (2, "aB É"), (3, "ab é"), (4, None), (5, ""), (6, "x" * 100_000)])).collect()}
    assert [got[i].keep_id for i in range(1, 7)] == [2, 2, 3, 5, 5, 6]
    assert [got[i].kept for i in range(1, 7)] == [False, True, True, False, True, True]
    assert got[1].group_size == 2 and got[4].group_size == 2
    assert got[1].text_sha256 == hashlib.sha256("ab É".encode()).hexdigest()


def test_exact_groups_match_brute_force_with_a_hot_text(spark):
    r = random.Random(3)
    common = words(5, 30)
    # A third are copies of one text; others share its start and length, or have a copy or two.
    texts = [(i, common.upper() if i % 2 else common) for i in range(0, 600, 3)]
    texts += [(i, common[:-1] + r.choice("xyz")) for i in range(1, 600, 9)]
    texts += [(i, words(r.randrange(150), 30)) for i in range(2, 600, 3)]
    table = docs(spark, texts)
    groups = {}
    for i, text in texts:
        groups.setdefault(text.lower(), []).append(i)
    want = {i: (max(ids), len(ids), i == max(ids)) for ids in groups.values() for i in ids}
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_groups(table).collect()} == want

    keyed = table.select(F.lower(F.substring("text", 1, HEAD_CHARS)).alias("head"), F.length("text").alias("size"))
    hot = hot_ranges(keyed, 8).collect()
    assert [(h.head, h.size) for h in hot] == [(common[:HEAD_CHARS], len(common))] and 2 < hot[0].slices <= 8


def test_one_of_repeated_rows_is_kept(spark):
    rows = exact_groups(docs(spark, [(1, "a"), (1, "a"), (None, "b")])).collect()
    assert sum(r.kept for r in rows if r.doc_id == 1) == 1 and len(rows) == 3


def test_dropping_copies_keeps_columns(spark):
    left = drop_exact_copies(docs(spark, [(1, "a"), (2, "A"), (3, "b")]))
    assert left.columns == ["doc_id", "text", "content", "slice", "bits"]
    assert {r.doc_id for r in left.collect()} == {2, 3}


def test_near_groups_match_brute_force(spark):
    base = words(0, 300)
    texts = [(i, base.replace("a", "b", i % 5)) for i in range(30)]
    texts += [(100 + i, words(i, 40)) for i in range(40)] + [(200, None), (201, ""), (202, "one two")]
    prints = {i: simhash((t or "").encode()) for i, t in texts}
    root = dict(zip(prints, prints))
    for _ in prints:
        for a in prints:
            root[a] = min(root[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4)
    got = near_groups(docs(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in got} == root
    assert {r.doc_id: r.fingerprint for r in got} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {r.doc_id for r in keep_one_per_group(docs(spark, texts)).collect()} == set(root.values())


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r.node: r.root for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(1, 61)}, 101: 100}


def test_repeated_passages_match_brute_force(spark):
    a, b = words(1, 60), words(2, 60)
    texts = [(1, a), (2, b[:50] + a[20:260] + b[50:]), (3, a[10:109]), (4, a[10:110]), (5, "é" * 400), (6, None),
             (7, a), (8, "")]
    seen, want = set(), {}
    for i, text in texts:
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for n in range(len(raw) - 99):
            if raw[n:n + 100] in seen:
                gone[n:n + 100] = b"1" * 100
            seen.add(raw[n:n + 100])
        want[i] = bytes(c for c, g in zip(raw, gone) if not g)
    got = {r.doc_id: r for r in remove_repeats(docs(spark, texts)).collect()}
    assert {i: bytes(r.kept) for i, r in got.items()} == want
    assert all(r.n_bytes - r.n_removed == len(r.kept) for r in got.values())
    assert got[7].n_spans == 1 and got[3].n_removed == 0 and got[4].n_removed == 100


@pytest.mark.parametrize("run", [exact_groups, near_groups, remove_repeats])
def test_empty_tables(spark, run):
    assert run(docs(spark, [])).count() == 0
