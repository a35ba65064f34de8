import datetime as dt
import io
import zipfile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hospark.plans import mail as P
from hospark.sources import mail as M
from tests.mailfixtures import archive_rows, xlsx


@pytest.fixture(scope="module")
def archive(spark):
    return spark.createDataFrame(archive_rows(), "path string, raw binary, file_mtime timestamp_ntz")


@pytest.fixture(scope="module")
def parsed(archive):
    return {r.path: r for r in M.parse_mail(archive, with_parts=True).collect()}


def test_headers_are_decoded(parsed):
    a = parsed["a/1.eml"]
    assert (a.sender_name, a.sender_address, a.subject) == ("Ayla Kərimova", "ayla@example.org",
                                                            "Gündəlik görülən işlər")
    assert a.sent_local == dt.datetime(2024, 3, 5, 9, 30) and a.utc_offset_min == 240
    assert a.received_ts == dt.datetime(2024, 3, 5, 6, 0)
    b = parsed["a/2.eml"]
    assert b.sender_name == "Əli Həsənov" and b.sent_local is None and b.utc_offset_min is None
    assert b.received_ts == dt.datetime(2024, 1, 1)
    c = parsed["a/3.eml"]
    assert c.sender_name is None and c.sender_address == "bare@example.org"
    assert c.subject == "Şikayıt içra" and c.utc_offset_min == -60


def test_bad_file_is_an_error_row(parsed):
    d = parsed["a/4.eml"]
    assert d.error and d.sender_address is None and d.subject is None


def test_attachments_follow_the_part_rules(parsed, archive):
    att = M.mail_attachments(M.parse_mail(archive, with_parts=True)).collect()
    names = sorted((r.path, r.filename) for r in att)
    assert ("a/1.eml", "isler.csv") not in names
    assert ("a/1.eml", "sekil.png") in names and ("a/5.eml", "gunluk.xlsx") in names
    saved = [r.saved_name for r in att]
    assert len(saved) == len(set(saved))
    assert all("/" not in s and ".." not in s for s in saved)
    assert any(s.endswith("gunluk_1.xlsx") for s in saved)
    sizes = {(r.path, r.filename): r.size for r in att}
    assert sizes[("a/1.eml", "sekil.png")] == len(b"\x89PNG fake")


def test_sheets_round_trip(spark):
    rows = [["H1", "H2", None], ["x", None, "no header"], [None, "y", None]]
    assert list(M.sheet_rows(xlsx(rows))) == [{"H1": "x"}, {"H2": "y"}]
    assert list(M.sheet_rows(xlsx(rows, shared=False))) == [{"H1": "x"}, {"H2": "y"}]
    assert list(M.sheet_rows(xlsx([["only", "header"]]))) == []


def test_task_mail_counts_accepted_sheets(archive):
    tasks = {r.path: r for r in P.task_mail(archive, since=dt.date(2023, 1, 1)).collect()}
    assert set(tasks) == {"a/1.eml", "a/5.eml"}
    one = tasks["a/1.eml"]
    assert one.attachments == 5
    assert one.attachment_names == ["gunluk.xlsx", "bos.XLSX", "qarisiq.xlsx", "sekil.png", "pozuq.xlsx"]
    assert one.tasks == 3 and tasks["a/5.eml"].tasks == 3
    rows = P.task_rows_by_sender(archive, since=dt.date(2023, 1, 1)).collect()
    assert len(rows) == sum(t.tasks for t in tasks.values())


def test_keyword_mail_matches_brute_force(archive, parsed):
    got = {r.path for r in P.keyword_mail(M.parse_mail(archive)).collect()}
    want = {p for p, r in parsed.items() if r.error is None
            and ("icra" in (r.headers_text or "").lower() or "icra" in (r.body_text or "").lower())}
    assert got == want and "a/2.eml" in got
    only = {r.path for r in P.keyword_mail(M.parse_mail(archive), senders=["ALI@example.org"]).collect()}
    assert only == {"a/2.eml"}


def test_digest_days_in_zone(archive):
    rows = P.mail_daily_digest(M.parse_mail(archive)).collect()
    by_day = {}
    for r in rows:
        by_day.setdefault(r.day, []).append(r)
    assert by_day[None][0].messages == 1
    assert by_day[dt.date(2024, 3, 5)][0].messages == 2
    assert by_day[dt.date(2024, 3, 7)][0].subject == "Şikayıt içra"


def test_task_totals_reconcile(archive):
    tasks = P.task_mail(archive, since=dt.date(2023, 1, 1))
    total = sum(r.tasks for r in tasks.collect())
    assert sum(r.tasks for r in P.task_daily_totals(tasks).collect()) == total
    mst = P.task_month_sender_totals(tasks).collect()
    assert sum(r.tasks for r in mst if r.is_total) == total == sum(r.tasks for r in mst if not r.is_total)


def test_workbook_writes_every_output(spark, archive, tmp_path):
    out = P.task_mail_workbook(archive, str(tmp_path / "w"), since=dt.date(2023, 1, 1))
    written = spark.read.parquet(str(tmp_path / "w" / "rows_by_sender")).count()
    assert written == sum(r.tasks for r in out.collect())
    assert spark.read.parquet(str(tmp_path / "w" / "attachments")).count() == 6


def test_real_archive_parses_every_file(spark, sf001):
    from hospark.sources.tables import read_table
    arc = read_table(spark, sf001, "mail_archive")
    assert M.ingest_mail_archive(arc).count() == arc.count()


def test_saved_names_stay_unique_when_a_suffix_meets_a_real_name(spark):
    # Made-up messages: the second attachment's real name equals the first's suffixed name.
    from tests.mailfixtures import message
    m1 = message("A <a@x.org>", "s", "Tue, 05 Mar 2024 09:30:00 +0400",
                 attachments=[("r.xlsx", "application/octet-stream", b"1"),
                              ("r.xlsx", "application/octet-stream", b"2"),
                              ("r_1.xlsx", "application/octet-stream", b"3")])
    arc = spark.createDataFrame([("m/1.eml", m1, dt.datetime(2024, 1, 1))],
                                "path string, raw binary, file_mtime timestamp_ntz")
    names = [r.saved_name for r in M.mail_attachments(M.parse_mail(arc, with_parts=True)).collect()]
    assert len(names) == 3 and len(set(names)) == 3


def test_headers_only_parse_agrees_on_headers(archive, parsed):
    light = {r.path: r for r in M.parse_mail(archive, headers_only=True).collect()}
    for path, full in parsed.items():
        row = light[path]
        assert (row.sender_address, row.subject, row.sent_local, row.error) == (
            full.sender_address, full.subject, full.sent_local, full.error)
        assert row.body_text is None and not row.parts


def test_counts_over_task_mail_reconcile(archive):
    tasks = P.select_mail(archive, "task", since=dt.date(2023, 1, 1))
    n = tasks.count()
    assert sum(r.messages for r in P.mail_sender_counts(tasks).collect()) == n
    dated = tasks.filter("sent_at is not null").count()
    assert sum(r.messages for r in P.mail_month_counts(tasks).collect()) == dated
    assert sum(r.messages for r in P.mail_month_sender_counts(tasks).collect()) == dated


@settings(max_examples=200, deadline=None)
@given(text=st.text(alphabet=st.characters(blacklist_categories=("Cs", "Cc")), min_size=1, max_size=80))
def test_encoded_headers_round_trip(text):
    from email.header import Header
    encoded = Header(text, "utf-8", maxlinelen=40).encode()
    assert M.decode_header_text(encoded.replace("\n", "\r\n")) == text


@settings(max_examples=100, deadline=None)
@given(text=st.text(alphabet="abcçğıişöüÇĞİŞÖÜ xyz", min_size=1, max_size=60))
def test_turkish_charset_words_round_trip(text):
    from email.header import Header
    encoded = Header(text, "iso-8859-9", maxlinelen=30).encode()
    assert M.decode_header_text(encoded) == text


def test_character_split_between_encoded_words():
    import base64
    raw = "Gündəlik işlər".encode()
    cut = raw.index("ə".encode()) + 1
    words = [base64.b64encode(part).decode() for part in (raw[:cut], raw[cut:])]
    header = f"=?utf-8?B?{words[0]}?=\r\n =?UTF-8?B?{words[1]}?="
    assert M.decode_header_text(header) == "Gündəlik işlər"
    assert M.decode_header_text("plain " + header + " tail") == "plain Gündəlik işlər tail"


def test_parse_quality_matches_brute_force(spark, sf001):
    from hospark.sources.tables import read_table
    parsed = M.parse_mail(read_table(spark, sf001, "mail_archive"), headers_only=True)
    rows = parsed.collect()
    got = {r.month: r for r in P.mail_parse_quality(parsed).collect()}
    assert sum(r.files for r in got.values()) == len(rows)
    assert sum(r.undated for r in got.values()) == sum(1 for r in rows if r.error is None and r.sent_local is None)
    assert sum(r.no_subject for r in got.values()) == sum(1 for r in rows if r.error is None and r.subject is None)
    assert sum(r.unparsable for r in got.values()) == sum(1 for r in rows if r.error is not None)


def _mail(*parts: bytes, date: bytes = b"Mon, 6 Jan 2025 10:00:00 +0400") -> bytes:
    """A made-up multipart message."""
    return (b"From: a@example.com\r\nDate: " + date + b"\r\nSubject: x\r\nMIME-Version: 1.0\r\n"
            b"Content-Type: multipart/mixed; boundary=B\r\n\r\n"
            + b"".join(b"--B\r\n" + p + b"\r\n" for p in parts) + b"--B--\r\n")


def test_offset_is_null_only_without_a_zone():
    offset = lambda date: M.parse_message("p", _mail(date=date), None)["utc_offset_min"]
    assert offset(b"Mon, 6 Jan 2025 10:00:00") is None
    assert offset(b"Mon, 6 Jan 2025 10:00:00 -0000") == 0
    assert offset(b"Mon, 6 Jan 2025 10:00:00 +0430") == 270


def test_named_text_parts_belong_to_the_body():
    row = M.parse_message("p", _mail(b'Content-Type: text/plain; name="notes.txt"\r\n\r\nicra'), None)
    assert "icra" in row["body_text"]


def test_attached_messages_and_raw_names_are_kept():
    inner = b"Subject: inner\r\n\r\nFrom the inside"
    parts = M.parse_message("p", _mail(
        b'Content-Type: message/rfc822\r\nContent-Disposition: attachment; filename="m.eml"\r\n\r\n' + inner,
        'Content-Type: image/png\r\nContent-Disposition: attachment; filename="şəkil.png"\r\n\r\nabc'.encode()),
        None)["parts"]
    assert b"Subject: inner" in parts[0]["payload"] and b"\nFrom the inside" in parts[0]["payload"]
    assert parts[0]["size"] == len(parts[0]["payload"])
    assert parts[1]["filename"] == "şəkil.png"


def _workbook(rows_xml) -> bytes:
    """A made-up workbook whose sheet is written piece by piece."""
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z, z.open("xl/worksheets/sheet1.xml", "w", force_zip64=True) as f:
        f.write(b'<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>')
        for row in rows_xml:
            f.write(row)
        f.write(b"</sheetData></worksheet>")
    return out.getvalue()


def test_every_row_of_a_large_sheet_is_read():
    cell = b'<c t="inlineStr"><is><t>' + b"x" * 2000 + b"</t></is></c>"
    book = _workbook(b'<row r="%d">' % n + cell + b"</row>" for n in range(1, 35_002))
    assert sum(1 for _ in M.sheet_rows(book)) == 35_000  # about 70 MB of XML


def test_no_row_is_lost_when_the_first_is_absent():
    book = _workbook(b'<row r="%d"><c><v>1</v></c></row>' % n for n in (2, 3))
    assert list(M.sheet_rows(book)) == [{}, {}]
