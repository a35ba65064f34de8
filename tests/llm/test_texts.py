"""Packing, decontamination, quality, language, token counts and address rules on small inputs made up for the tests."""

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from hospark.llm import decontamination, language, packing, quality, secrets, token_counts, url_filter
from hospark.llm.tokens import WordEncoder, tokenizer_file

DOCS = "doc_id long, text string, length int, body string"  # the last two clash with inner names


def docs(spark, texts):
    return spark.createDataFrame([(i, t, 1, "x") for i, t in texts], DOCS)


def words(seed, n, letters="abcdefgh"):
    r = random.Random(seed)
    return " ".join("".join(r.choices(letters, k=r.randint(2, 7))) for _ in range(n))


ODD = ["It's <|endoftext|>x, y.", "Ünï İI ΑΣ Σ.", "a\x1cb\x85c  d\r\n\n e", "日本 123 'S", "", "á ́b", "...,, !?"]


def test_word_encoder_equals_the_tokenizer():
    path = tokenizer_file(packing.TOKENIZER)
    whole, encoder = Tokenizer.from_file(path), WordEncoder(path, remembered=5)
    for text in [*ODD, words(1, 300), *ODD]:
        ids = np.array(whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        assert encoder.encode([text.encode()]) == [ids]


def test_long_chunks_are_not_remembered():
    """Texts full of no-break spaces, or without any space, do not fill the memories of words."""
    texts = [(words(n, 400).replace(" ", "\u00a0") + "日" * 200 + " end").encode() for n in range(5)]
    word_encoder = WordEncoder(tokenizer_file(packing.TOKENIZER))
    spans = token_counts.SpanEncoder(tokenizer_file(token_counts.TOKENIZER))
    whole = Tokenizer.from_file(tokenizer_file(token_counts.TOKENIZER))
    for text in texts:
        first, again = word_encoder.encode([text]), word_encoder.encode([text])
        assert first == again
        starts, = spans.starts([text])
        assert len(starts) == len(whole.encode(text.decode(), add_special_tokens=False).ids)
    list(spans.starts([b"end"]))
    assert max(map(len, [*word_encoder.known, *spans.known])) <= 64


def test_packing_is_a_round_trip(spark):
    path = tokenizer_file(packing.TOKENIZER)
    texts = [(i, words(i, 5 + 7 * i)) for i in range(40)] + [(90, None), (91, ""), (92, words(5, 900))]
    rows = packing.pack(docs(spark, texts), path, capacity=512).collect()
    encode = Tokenizer.from_file(path).encode
    for i, text in texts:
        ids = np.array([*encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [(r.start, r.length) for r in own] == [(a, min(512, len(ids) - a)) for a in range(0, len(ids), 512)]
        assert [r.ids_crc32 for r in own] == [zlib.crc32(ids[r.start:r.start + r.length].tobytes()) for r in own]
    for sequence in {r.sequence_id for r in rows}:
        used = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == used
            used += r.length
        assert used <= 512
    assert len({r.sequence_id for r in rows}) <= -(-sum(r.length for r in rows) // 512) + 1


def test_benchmark_passages(spark):
    item = words(7, 40)
    edited = item.replace("a", "", 3).replace("b", "c", 2)
    texts = [(1, f"{words(1, 50)} {item.upper()} {words(2, 50)}"), (2, f"{words(3, 9)}\n{edited} {words(4, 9)}"),
             (3, words(5, 200)), (4, item[:60] + words(6, 60)), (5, None), (6, "")]
    bench = spark.createDataFrame([(10, item), (11, None), (12, ""), (13, "zz yy")], "item_id long, text string")
    got = decontamination.benchmark_passages(docs(spark, texts), bench).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(1, 10), (2, 10)}
    assert {r.edits == 0 for r in got if r.doc_id == 1} == {True}
    assert {r.doc_id for r in decontamination.drop_contaminated(docs(spark, texts), bench).collect()} == {3, 4, 5, 6}
    assert decontamination.benchmark_passages(docs(spark, texts), bench.limit(0)).count() == 0


def test_copies_with_the_most_edits_allowed_are_found():
    items = [words(n, 40).encode() for n in range(50)]
    finder = decontamination.Finder(list(enumerate(items)))
    r = random.Random(3)
    copies = []
    for item in items * 4:
        copy = bytearray(item)
        for at in r.sample(range(len(item)), len(item) // 5):
            copy[at] = r.choice(b"abcdefgh ")
        copies.append(words(len(copies), 20).encode() + b" " + copy)
    found = {(doc, item) for doc, item, _, _ in finder.find(copies)}
    assert sum((n, n % 50) in found for n in range(200)) >= 180


def test_passages_in_text_without_blanks():
    r = random.Random(4)
    script = lambda first, n: "".join(chr(first + r.randrange(40)) for _ in range(n))
    for first in (0x4E00, 0x3042, 0x0E01):
        long, short = script(first, 60), script(first, 9)
        finder = decontamination.Finder([(1, long.encode()), (2, short.encode()), (3, b"art")])
        docs = [script(first, 80) + long + script(first, 80), script(first, 30) + short + script(first, 30), "a party art"]
        assert [row[:2] for row in sorted(finder.find([d.encode() for d in docs]))] == [(0, 1), (1, 2), (2, 3)]


def test_edit_distance():
    assert decontamination.edit_distance_within(b"kitten", b"a sitting cat") == 2
    assert decontamination.edit_distance_within(b"abc", b"") == 3


def test_quality_on_held_out_texts(spark):
    good = [words(n, 60, "aeioustrnl") for n in range(120)]
    poor = [" ".join(w + "&&&" for w in words(n, 60).split()) for n in range(120)]
    network = quality.train([t.encode() for t in good[:80] + poor[:80]], np.repeat([1, 0], 80))
    texts = list(enumerate(good[80:] + poor[80:])) + [(200, None), (201, "")]
    got = {r.doc_id: r for r in quality.quality_scores(docs(spark, texts), network).collect()}
    right = sum(got[i].predicted == (i < 40) for i in range(80))
    assert right >= 76 and got[200].score == got[201].score


def test_languages_and_spans(spark):
    one, two = "abcde", "vwxyz"
    training = [(i, words(i, 80, one if i % 2 else two)) for i in range(40)]
    rows = spark.createDataFrame([(i, t, "one" if i % 2 else "two") for i, t in training],
                                 "doc_id long, text string, lang string")
    model = language.train_on(rows)
    mixed = f"{words(50, 30, one)} {words(51, 60, two)}"
    got = {r.doc_id: r for r in language.language_spans(
        docs(spark, [(1, words(60, 40, one)), (2, mixed), (3, None), (4, "12 !")]), model).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3, 4)] == ["one", "two", "und", "und"]
    assert [(s.lang, s.words) for s in got[2].spans] == [("one", 30), ("two", 60)]


def test_no_known_language(spark):
    unlabelled = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    model = language.train_on(unlabelled)
    assert [r.lang_pred for r in language.language_spans(docs(spark, [(1, "some text"), (2, "")]), model).collect()] == ["und"] * 2


def test_word_scores():
    model = language.LanguageModel.fit([("a", " xy", 3), ("a", "xy ", 1), ("b", " xy", 1), ("b", "yz ", 4)])
    xy, none, greek = model.word_scores([b'"Xy!', b"12", "\u03b1".encode()])
    # Each language has 4 or 5 trigrams in all, of 3 kinds and an unknown one.
    a, b = np.log(3.5 * 1.5 / 6 ** 2), np.log(1.5 * 0.5 / 7 ** 2)
    assert xy == pytest.approx([0, b - a]) and np.isnan(none).all() and (greek == 0).all()


def test_viterbi_shortcut_changes_nothing():
    r = np.random.default_rng(0)
    for _ in range(50):
        scores = -r.exponential(1.0, (12, 2))
        paths = np.array(np.meshgrid(*[[0, 1]] * 12)).reshape(12, -1).T
        value = lambda p: scores[np.arange(12), p].sum() - 3 * np.count_nonzero(np.diff(p))
        assert value(language.viterbi(scores, 3.0)) == pytest.approx(max(map(value, paths)))


def test_line_tokens_equal_whole_encoding(spark):
    path = tokenizer_file(token_counts.TOKENIZER)
    whole = Tokenizer.from_file(path)
    whole.encode_special_tokens = True
    texts = list(enumerate([*ODD, "a\n\n\nb c\n", " x", words(3, 200)])) + [(99, None)]
    for r in token_counts.section_tokens(docs(spark, texts), path).collect():
        text = dict(texts)[r.doc_id] or ""
        assert r.n_tokens == sum(r.line_tokens) == len(whole.encode(text, add_special_tokens=False).ids)
        assert len(r.line_tokens) == text.removesuffix("\n").count("\n") + 1


def test_written_address_rules(spark):
    urls = ["http://a.example.net/en/1", "http://EXAMPLE.NET/de/", "x://org/fr/?q", "http://xorg/fr/", "http://b.net",
            "no address", None, "https://shop.example.com/de/1#a"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r for r in url_filter.judge_pages(pages).collect()}
    assert [got[n].rule for n in range(8)] == ["example.net/en/", "net/", "org/fr/", None, None, None, None,
                                               "example.com/de/"]
    assert (got[1].host, got[1].path, got[4].path, got[6].host) == ("example.net", "/de/", "", "")
    assert url_filter.judge_pages(pages.limit(0)).count() == 0


def test_benchmark_items_without_blanks():
    # These items are made up for the test.
    r = random.Random(3)
    items = ["".join(r.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=90)).encode() for _ in range(20)]
    finder = decontamination.Finder(list(enumerate(items)))
    inside = b"see " + b"x" * 50 + items[7][:40] + b"?" + items[7][41:] + b"y" * 50
    found = finder.find([b"nothing here", inside, items[3]])
    assert sorted((doc, item, edits) for doc, item, _, edits in found) == [(1, 7, 1), (2, 3, 0)]


def test_rare_languages_keep_their_trigrams(spark):
    rows = [(n, words(n, 300), "common") for n in range(40)] + [(99, words(1, 20, "uvwxyz"), "rare")]
    model = language.train_on(spark.createDataFrame(rows, "doc_id long, text string, lang string"), trigrams_kept=600)
    assert model.languages == ["common", "rare"]
    got = language.language_spans(docs(spark, [(1, words(5, 50, "uvwxyz")), (2, words(5, 50))]), model).collect()
    assert {r.doc_id: r.lang_pred for r in got} == {1: "rare", 2: "common"}


def test_secret_candidates(spark):
    # These credentials are made up for the test.
    text = 'the key is token = "0123456789abcdef0123" and more'
    got = secrets.candidates(docs(spark, [(1, text), (2, None), (3, ""), (4, "plain words only")])).collect()
    assert [(r.doc_id, r.position, r.before) for r in got] == [(1, 6, "token =")]


def test_every_value_of_a_word_is_a_candidate(spark):
    # These credentials are made up for the test.
    texts = ['{"token":"0123456789abcdef0123456789","user":"bob"}', "https://a.example/x?token=0123456789abcdef0123&state=ok",
             "password=Xk9!vR2$mQ7#pL4w", '{"password":"Xk9,vR2;mQ7&pL4w"}']
    got = {(r.doc_id, r.value, r.context.strip("\"'{ ")) for r in secrets.candidates(docs(spark, list(enumerate(texts)))).collect()}
    assert {(0, "0123456789abcdef0123456789", 'token":'), (1, "0123456789abcdef0123", "token="),
            (2, "Xk9!vR2$mQ7#pL4w", "password="), (3, "Xk9,vR2;mQ7&pL4w", 'password":')} <= got


def test_short_and_digit_free_credentials_are_candidates(spark):
    # These credentials are made up for the test.
    texts = ["password: S3cret!x", "api_key = QwErTyUiOpAsDfGhJkLz", "pwd=hunter", "the password is Ab!cd", "a plain hunter"]
    got = {(r.doc_id, r.value) for r in secrets.candidates(docs(spark, list(enumerate(texts)))).collect()}
    assert got == {(0, "S3cret!x"), (1, "QwErTyUiOpAsDfGhJkLz"), (2, "hunter"), (3, "Ab!cd")}


def test_secrets_are_told_from_harmless_words(spark):
    # All findings here are made up for the test.
    digits = [f"{n * 7919:08x}{n * 104729:012x}" for n in range(1, 60)]
    findings = spark.createDataFrame([(f'"{d}"', "token =", True) for d in digits]
                                     + [(d, "in commit", False) for d in digits],
                                     "word string, before string, is_secret boolean")
    texts = [(1, f'set token = "{digits[3]}" now'), (2, f"see commit {digits[4]} there"), (3, None)]
    got = {r.doc_id: r.is_secret for r in secrets.scan(docs(spark, texts), findings).collect()}
    assert got == {1: True, 2: False}
    assert secrets.scan(docs(spark, []), findings).count() == 0
    # With findings of one kind there is nothing to judge by.
    unjudged = secrets.scan(docs(spark, texts), findings.where("is_secret")).collect()
    assert {(r.doc_id, r.score, r.is_secret) for r in unjudged} == {(1, None, None), (2, None, None)}


def test_ordinary_words_cover_a_value(spark):
    found = spark.createDataFrame([("river-bridge-x9", ""), ("Kq7x", ""), ("", "")], "value string, context string")
    got = [r.covered for r in secrets.with_features(found, ["river", "bridge"]).collect()]
    assert got == [11 / 15, 0, 0]
    assert [r.covered for r in secrets.with_features(found, []).collect()] == [0, 0, 0]


def test_pipeline_stages_judge_rows_not_ids(spark, tmp_path):
    """Rows delivered twice, without a doc_id, and two texts under one doc_id. All texts are made up for the test."""
    import corpus_pipeline

    word = lambda n: "".join("abcdefghij"[int(d)] for d in str(7919 * (n + 1)))
    text = lambda n, size=60: " ".join(word(1000 * n + i) for i in range(size))
    passage = text(50, 30)
    rows = [(1, text(1)), (1, text(1)), (2, text(1)), (3, text(2)), (3, text(3)), (None, text(4)), (None, text(4)),
            (None, text(5)), (None, text(1)), (4, text(6) + " " + passage), (4, text(7)), (None, passage), (9, None)]
    spark.createDataFrame([(i, t, "en") for i, t in rows], "doc_id long, text string, lang string") \
        .write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage), (None, text(90, 30))], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    table = lambda: spark.read.parquet(f"{tmp_path}/documents.parquet")
    found = lambda docs: sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)

    exact = [(2, text(1)), (3, text(2)), (3, text(3)), (None, text(4)), (None, text(5)), *rows[9:]]
    assert found(corpus_pipeline.drop_exact_copies(spark, table(), str(tmp_path))) == sorted(exact, key=str)
    near = [(1, text(1)), *exact[1:]]
    assert found(corpus_pipeline.drop_near_copies(spark, table(), str(tmp_path))) == sorted(near, key=str)
    clean = [r for r in rows if passage not in (r[1] or "")]
    assert found(corpus_pipeline.drop_benchmark_leaks(spark, table(), str(tmp_path))) == sorted(clean, key=str)
