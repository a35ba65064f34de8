"""The mail store: new mail only adds to it, whatever the order of the runs. All messages are made up for the tests."""

import datetime as dt
import hashlib
from collections import defaultdict

import pytest

from hospark.plans import mail as P
from hospark.sources import mail_store as S
from hospark.sources.mail import mail_attachments, parse_mail, saved_names
from hospark.sources.tables import read_table
from tests.mailfixtures import archive_rows, message

SCHEMA = "path string, raw binary, file_mtime timestamp_ntz"
KIND = "application/octet-stream"


def mails(spark, *attachments, first=0):
    """One made-up message per list of (name, payload)."""
    return spark.createDataFrame(
        [(f"m/{first + n}.eml", message("A <a@x.org>", "s", "Tue, 05 Mar 2024 09:30:00 +0400",
                                        attachments=[(name, KIND, data) for name, data in files]), dt.datetime(2024, 1, 1))
         for n, files in enumerate(attachments)], SCHEMA)


def contents(spark, store):
    return sorted(tuple(r) for r in S.distinct_attachments(spark, store).collect())


def expected(archive):
    """Each distinct payload with its uses, computed from all attachments at once."""
    received = {r.path: r.received_ts for r in parse_mail(archive).collect()}
    uses = defaultdict(list)
    for r in mail_attachments(parse_mail(archive, with_parts=True)).collect():
        uses[bytes(r.payload)].append(r)
    return sorted((hashlib.sha256(p).hexdigest(), len(p), len(u), len({r.path for r in u}),
                   sorted({r.filename for r in u}), min(received[r.path] for r in u)) for p, u in uses.items())


def test_parts_in_any_order_end_with_the_same_store(spark, tmp_path):
    rows = archive_rows()
    archive = spark.createDataFrame(rows, SCHEMA)
    for name, runs in (("whole", [rows]), ("parts", [rows[3:], rows[:2], rows[1:4], rows])):
        for part in runs:
            S.add_attachments(spark.createDataFrame(part, SCHEMA), f"{tmp_path}/{name}")
        assert contents(spark, f"{tmp_path}/{name}") == expected(archive)
        payloads = S.read_stored(spark, f"{tmp_path}/{name}", "payloads").collect()
        assert len({r.content_id for r in payloads}) == len(payloads)
        assert all(hashlib.sha256(r.payload).hexdigest() == r.content_id for r in payloads)


def test_a_second_run_adds_nothing(spark, tmp_path):
    archive, store = spark.createDataFrame(archive_rows(), SCHEMA), str(tmp_path)
    tables = ("messages", "payloads", "attachments", "scanned")
    counts = []
    for _ in range(2):
        S.add_messages(archive, store)
        S.add_attachments(archive, store)
        counts.append([S.read_stored(spark, store, t).count() for t in tables])
    assert counts[0] == counts[1] and counts[0][0] == len(archive_rows())


def test_a_run_that_was_cut_off_is_completed(spark, tmp_path, monkeypatch):
    archive, store = spark.createDataFrame(archive_rows(), SCHEMA), str(tmp_path)
    with monkeypatch.context() as m:
        def fail(*_):
            raise RuntimeError("cut off")
        m.setattr(S, "saved_names", fail)
        with pytest.raises(RuntimeError):
            S.add_attachments(archive, store)
    S.add_attachments(archive, store)
    assert contents(spark, store) == expected(archive)


def test_names_stay_unique_over_runs(spark, tmp_path):
    store = str(tmp_path)
    name = lambda n: f"a@x.org_20240305_{n}"
    S.add_attachments(mails(spark, [("r.xlsx", b"1"), ("r.xlsx", b"2"), ("r_1.xlsx", b"3"), ("plain", b"")]), store)
    saved = {bytes(r.payload): r.saved_name for r in S.stored_attachments(spark, store).collect()}
    assert saved == {b"1": name("r.xlsx"), b"2": name("r_2.xlsx"), b"3": name("r_1.xlsx"), b"": name("plain")}
    S.add_attachments(mails(spark, [("r.xlsx", b"4"), ("r_2.xlsx", b"5"), ("r_3.xlsx", b"1"), ("plain", b"6")], first=9), store)
    later = {(r.path, bytes(r.payload)): r.saved_name for r in S.stored_attachments(spark, store).collect()}
    assert {k[1]: v for k, v in later.items() if k[0] == "m/9.eml"} == {
        b"4": name("r_4.xlsx"), b"5": name("r_2_1.xlsx"), b"1": name("r_3.xlsx"), b"6": name("plain_1")}
    assert len(set(later.values())) == len(later) == 8


def test_many_clashes_are_numbered_around_real_names(spark):
    rows = [("p", n, "a", None, f) for n, f in enumerate(["x.csv"] * 5 + ["x_2.csv", "x_4.csv", "x_04.csv"])]
    parts = spark.createDataFrame(rows, "path string, part_no int, sender_address string, sent_local timestamp_ntz, filename string")
    got = [r.saved_name for r in saved_names(parts).orderBy("part_no").collect()]
    assert got == [f"a_nodate_x{n}.csv" for n in ("", "_1", "_3", "_5", "_6", "_2", "_4", "_04")]


def test_registered_queries_read_back_what_they_stored(spark, sf001):
    archive = read_table(spark, sf001, "mail_archive")
    assert P.run_ingest_mail_archive(spark, sf001).count() == archive.count()
    rows = P.run_extract_mail_attachments(spark, sf001)
    assert rows.columns == S.ATTACHMENT_COLUMNS
    assert rows.select("saved_name").distinct().count() == rows.count()
    stored = P.run_attachment_store(spark, sf001)
    assert sum(r.copies for r in stored.collect()) == rows.count()
    assert sorted(tuple(r) for r in stored.collect()) == expected(archive)
