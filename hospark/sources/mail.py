"""Mail archive ingestion: stored RFC 5322 files to tables.

The archive table holds one file per row (``path, raw, file_mtime``). Parsing
runs inside the tasks with Python's standard ``email`` package, in Arrow
batches (``mapInArrow``); everything after it (selection, attachments,
counts) is built-in Spark. A file that cannot be parsed becomes a row with an
``error`` and never stops the job.

- ``parse_mail``: one row per file with decoded sender, subject, dates, body
  and, optionally, the message's parts.
- ``mail_attachments``: one row per attachment part, with a unique path-safe
  ``saved_name``.
- ``read_sheets``: the rows of the first worksheet of every ``.xlsx``
  attachment, as header-to-cell maps.
"""

from __future__ import annotations

import base64
import binascii
import datetime as dt
import email
import email.message
import email.policy
import email.utils
import io
import itertools
import quopri
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Charsets tried, in order, when a declared charset is missing, unknown or wrong.
FALLBACK_CHARSETS = ("utf-8", "iso-8859-9", "latin-1")

# Worksheet rows per Arrow batch.
SHEET_BATCH_ROWS = 5000

PART_TYPE = T.StructType([
    T.StructField("part_no", T.IntegerType()),
    T.StructField("filename", T.StringType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("size", T.LongType()),
    T.StructField("payload", T.BinaryType()),
])

PARSED_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("sender_name", T.StringType()),
    T.StructField("sender_address", T.StringType()),
    T.StructField("subject", T.StringType()),
    T.StructField("sent_local", T.TimestampNTZType()),
    T.StructField("utc_offset_min", T.IntegerType()),
    T.StructField("received_ts", T.TimestampNTZType()),
    T.StructField("body_text", T.StringType()),
    T.StructField("headers_text", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("parts", T.ArrayType(PART_TYPE)),
])

MAIL_COLUMNS = ["path", "sender_name", "sender_address", "subject", "sent_local", "utc_offset_min",
                "received_ts", "body_text", "error"]

SHEET_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("part_no", T.IntegerType()),
    T.StructField("row_no", T.LongType()),
    T.StructField("cells", T.MapType(T.StringType(), T.StringType())),
])

_ARROW_PARSED = pa.schema([
    ("path", pa.string()), ("sender_name", pa.string()), ("sender_address", pa.string()),
    ("subject", pa.string()), ("sent_local", pa.timestamp("us")), ("utc_offset_min", pa.int32()),
    ("received_ts", pa.timestamp("us")), ("body_text", pa.string()), ("headers_text", pa.string()),
    ("error", pa.string()),
    ("parts", pa.list_(pa.struct([("part_no", pa.int32()), ("filename", pa.string()),
                                  ("content_type", pa.string()), ("size", pa.int64()),
                                  ("payload", pa.binary())]))),
])

_ARROW_SHEET = pa.schema([("path", pa.string()), ("part_no", pa.int32()), ("row_no", pa.int64()),
                          ("cells", pa.map_(pa.string(), pa.string()))])


# ---------------------------------------------------------------- header decoding

def decode_bytes(data: bytes, charset: str | None = None) -> str:
    """Text from bytes: the declared charset, then UTF-8, ISO-8859-9 and Latin-1."""
    for cs in ((charset,) if charset else ()) + FALLBACK_CHARSETS:
        try:
            return data.decode(cs)
        except (LookupError, UnicodeDecodeError):
            continue
    return data.decode("latin-1")


_ENCODED_WORD = re.compile(r"=\?([^?\s]+)\?([bBqQ])\?([^?\s]*)\?=")


def _word_bytes(enc: str, text: str) -> bytes:
    if enc.upper() == "B":
        padded = text + "=" * (-len(text) % 4)
        try:
            return base64.b64decode(padded)
        except (binascii.Error, ValueError):
            return text.encode("latin-1", "replace")
    return quopri.decodestring(text.replace("_", " ").encode("latin-1", "replace"), header=True)


def decode_header_text(raw: str | None) -> str | None:
    """Decodes a whole header value: folded lines are joined, encoded words decoded
    with their charset (adjacent words of one charset are joined as bytes first,
    so a character split between two words survives), and raw 8-bit text is
    decoded with the fallback chain. ``raw`` holds the header bytes as Latin-1."""
    if raw is None:
        return None
    text = re.sub(r"\r?\n[ \t]+", " ", raw).strip("\r\n")
    out: list[str] = []
    pending: tuple[str, bytearray] | None = None
    pos = 0
    for m in _ENCODED_WORD.finditer(text):
        gap = text[pos:m.start()]
        if gap and not (pending is not None and gap.strip() == ""):
            if pending is not None:
                out.append(decode_bytes(bytes(pending[1]), pending[0]))
                pending = None
            out.append(decode_bytes(gap.encode("latin-1", "replace")))
        cs = m.group(1).split("*")[0].lower()
        data = _word_bytes(m.group(2), m.group(3))
        if pending is not None and pending[0] == cs:
            pending[1].extend(data)
        else:
            if pending is not None:
                out.append(decode_bytes(bytes(pending[1]), pending[0]))
            pending = (cs, bytearray(data))
        pos = m.end()
    if pending is not None:
        out.append(decode_bytes(bytes(pending[1]), pending[0]))
    tail = text[pos:]
    if tail:
        out.append(decode_bytes(tail.encode("latin-1", "replace")))
    return "".join(out)


def _split_headers(raw: bytes) -> list[tuple[str, str]]:
    """Top-level headers as (lower-cased name, value as Latin-1 text), in order."""
    end = len(raw)
    for sep in (b"\r\n\r\n", b"\n\n"):
        i = raw.find(sep)
        if i != -1:
            end = min(end, i)
    block = raw[:end].decode("latin-1")
    headers: list[tuple[str, str]] = []
    for line in re.split(r"\r?\n", block):
        if line[:1] in (" ", "\t") and headers:
            name, value = headers[-1]
            headers[-1] = (name, value + "\n" + line)
        elif ":" in line:
            name, value = line.split(":", 1)
            if re.fullmatch(r"[!-9;-~]+", name):
                headers.append((name.strip().lower(), value.lstrip(" \t")))
    return headers


def _first(headers, name):
    for n, v in headers:
        if n == name:
            return v
    return None


def _parse_date(value: str | None):
    """(wall clock, offset in minutes or None), or (None, None) when absent or unreadable."""
    if not value:
        return None, None
    try:
        parts = email.utils.parsedate_tz(value)
    except (TypeError, ValueError, IndexError):
        parts = None
    if not parts:
        return None, None
    try:
        wall = dt.datetime(*parts[:6])
    except (TypeError, ValueError, OverflowError):
        return None, None
    try:
        # A written -0000 is a zone (UTC), though the parser returns no tzinfo for it.
        zoned = email.utils.parsedate_to_datetime(value).tzinfo is not None or "-0000" in value
    except (TypeError, ValueError, IndexError, OverflowError):
        zoned = False
    return wall, (int(parts[9] // 60) if zoned and parts[9] is not None else None)


def _parse_from(raw: str | None) -> tuple[str | None, str | None]:
    """Display name and address of a From header. The address is split off before
    decoding, so an encoded name cannot hide it; a header encoded as a whole
    (name and address in one encoded word) is split after decoding instead."""
    if not raw:
        return None, None
    text = re.sub(r"\r?\n[ \t]+", " ", raw)
    name, address = email.utils.parseaddr(text)
    name, address = decode_header_text(name), decode_header_text(address)
    if "@" not in (address or "") or re.search(r"[<>\s]", address):
        n2, a2 = email.utils.parseaddr(decode_header_text(text) or "")
        if "@" in a2:
            name, address = n2, a2
    return name or None, address or None


def _fix_text(value: str | None) -> str | None:
    """Text recovered from a header read by the ``email`` package (8-bit bytes kept
    as surrogates) and decoded like any header."""
    if value is None:
        return None
    try:
        raw = value.encode("ascii", "surrogateescape").decode("latin-1")
    except UnicodeEncodeError:
        return decode_header_text(value) if "=?" in value else value
    return decode_header_text(raw)


def _filename(part) -> str | None:
    """The decoded file name of a message part, also if the header holds raw 8-bit text."""
    raw = [(name, value) for name, value in part.raw_items()
           if name.lower() in ("content-disposition", "content-type")]
    if all(str(value).isascii() for _, value in raw):
        return _fix_text(part.get_filename())
    plain = email.message.Message()
    for name, value in raw:
        plain[name] = str(value).encode("utf-8", "surrogateescape").decode("latin-1")
    name = plain.get_filename()
    return None if name is None else decode_header_text(name)


def _content(part) -> bytes:
    """The decoded bytes of a part; of an attached message, the message itself."""
    if part.get_content_type() == "message/rfc822" and part.is_multipart():
        return part.get_payload(0).as_bytes(policy=part.policy.clone(mangle_from_=False))
    return part.get_payload(decode=True) or b""


# ---------------------------------------------------------------- one message

def parse_message(path: str, raw: bytes, file_mtime, with_parts: bool = True, headers_only: bool = False,
                  parts_if=None) -> dict:
    """Parses one stored file into the parsed-mail fields (see ``PARSED_SCHEMA``).

    ``headers_only`` stops after the top-level headers: no body text and no
    parts, and no MIME decoding at all. ``parts_if``, a test on the parsed
    header fields, limits part decoding to the messages that pass it.
    """
    row = {"path": path}
    try:
        headers = _split_headers(raw)
        names = {n for n, _ in headers}
        if not names & {"from", "date", "subject", "received", "message-id", "mime-version", "to"}:
            row["error"] = "not a mail message: no message headers"
            return row
        row["sender_name"], row["sender_address"] = _parse_from(_first(headers, "from"))
        row["subject"] = decode_header_text(_first(headers, "subject"))
        wall, offset = _parse_date(_first(headers, "date"))
        row["sent_local"], row["utc_offset_min"] = wall, (offset if wall is not None else None)
        received = _first(headers, "received")
        r_wall, r_off = _parse_date(received.rsplit(";", 1)[-1] if received and ";" in received else None)
        if r_wall is not None:
            row["received_ts"] = r_wall - dt.timedelta(minutes=r_off or 0)
        else:
            row["received_ts"] = file_mtime
        row["headers_text"] = "\n".join(f"{n}: {decode_header_text(v)}" for n, v in headers)
        if headers_only:
            return row
        with_parts = with_parts and (parts_if is None or parts_if(row))
        msg = email.message_from_bytes(raw, policy=email.policy.compat32)
        bodies, parts = [], []
        for no, part in enumerate(msg.walk()):
            ctype = part.get_content_type()
            filename = _filename(part)
            disposition = part.get("Content-Disposition")
            if ctype == "text/plain" and not part.is_multipart():
                data = part.get_payload(decode=True) or b""
                bodies.append(decode_bytes(data, part.get_content_charset()))
            if (with_parts and disposition is not None and filename
                    and not ctype.startswith("multipart/") and not ctype.startswith("text/")):
                data = _content(part)
                parts.append({"part_no": no, "filename": filename, "content_type": ctype,
                              "size": len(data), "payload": data})
        row["body_text"] = "\n".join(bodies)
        row["parts"] = parts
    except Exception as exc:  # any unreadable file becomes an error row
        row = {"path": path, "error": f"{type(exc).__name__}: {exc}"}
    return row


def _parse_batches(with_parts: bool, headers_only: bool = False, parts_if=None):
    def run(batches):
        for batch in batches:
            cols = batch.to_pydict()
            rows = [parse_message(p, r or b"", m, with_parts, headers_only, parts_if)
                    for p, r, m in zip(cols["path"], cols["raw"], cols["file_mtime"])]
            yield pa.RecordBatch.from_pylist(rows, schema=_ARROW_PARSED)
    return run


def parse_mail(mail_archive: DataFrame, with_parts: bool = False, headers_only: bool = False,
               parts_if=None) -> DataFrame:
    """One parsed row per stored file (``PARSED_SCHEMA``); works on batch and streaming input.

    ``with_parts`` also decodes attachment parts, for every message or, with
    ``parts_if`` (a picklable test on the parsed header fields), only for the
    messages that pass it; ``headers_only`` skips the body and parts (for
    reports that need only senders, subjects and dates).
    """
    return mail_archive.select("path", "raw", "file_mtime").mapInArrow(
        _parse_batches(with_parts, headers_only, parts_if), PARSED_SCHEMA)


def ingest_mail_archive(mail_archive: DataFrame) -> DataFrame:
    """The parsed-mail table: sender, subject, dates and body per file, errors flagged."""
    return parse_mail(mail_archive).select(*MAIL_COLUMNS)


# ---------------------------------------------------------------- attachments

_UNSAFE = r"[/\\\x00-\x1f\x7f]|\.\."
_EXTENSION = r"\.[^._]*$"
_NUMBERED = r"(?s)^(.*)_([1-9]\d{0,17})(\.[^._]*)?$"


def attachment_parts(parsed: DataFrame) -> DataFrame:
    """One row per attachment part of parsed messages, without a name to store it under."""
    return parsed.filter(F.col("error").isNull()).select(
        "path", "sender_address", "sent_local", F.explode("parts").alias("p")).select(
        "path", "sender_address", "sent_local", "p.*")


def mail_attachments(parsed: DataFrame) -> DataFrame:
    """One row per attachment part of parsed messages, with a unique path-safe ``saved_name``.

    The name is ``sender_yyyyMMdd_filename`` with '/', '\\', '..' and control
    characters replaced by '_'; clashes (such as messages stored twice) get
    '_1', '_2' before the extension, in path and part order. Names are worked
    out on a narrow frame without the payloads and joined back, so attachment
    bytes cross the network at most once.
    """
    parts = attachment_parts(parsed)
    return parts.drop("sender_address", "sent_local").join(saved_names(parts), ["path", "part_no"])


def saved_names(parts: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """(path, part_no, saved_name) for attachment parts, unique among them and those ``stored`` before.

    The first part of a name keeps it; each further one gets the next number
    whose name is not that of another part.
    """
    stamp = F.coalesce(F.date_format("sent_local", "yyyyMMdd"), F.lit("nodate"))
    base = F.regexp_replace(F.concat_ws("_", F.coalesce("sender_address", F.lit("unknown")), stamp, "filename"),
                            _UNSAFE, "_")
    named = parts.select("path", "part_no", base.alias("_base")).withColumn(
        "_n", F.row_number().over(Window.partitionBy("_base").orderBy("path", "part_no")) - 1)
    used = named.where("_n = 0").select(F.col("_base").alias("_name"))
    if stored is not None:
        used = used.unionByName(stored.select(F.col("saved_name").alias("_name")))
        old = stored.select(F.col("saved_name").alias("_base"), F.lit(1).alias("_old"))
        named = named.join(old, "_base", "left").withColumn("_n", F.col("_n") + F.coalesce("_old", F.lit(0)))
    # Names that already look like a numbered one, by the name that they would be a number of.
    numbered = [F.regexp_extract("_name", _NUMBERED, n) for n in (1, 2, 3)]
    taken = (used.where(F.col("_name").rlike(_NUMBERED))
             .select(F.concat(numbered[0], numbered[2]).alias("_base"), numbered[1].cast("long").alias("_number"))
             .groupBy("_base").agg(F.array_sort(F.collect_set("_number")).alias("_taken")))
    number = F.aggregate(F.coalesce("_taken", F.array().cast("array<bigint>")), F.col("_n").cast("long"),
                         lambda free, used: F.when(used <= free, free + 1).otherwise(free))
    ext = F.regexp_extract("_base", _EXTENSION, 0)
    stem = F.substring("_base", F.lit(1), F.length("_base") - F.length(ext))
    return named.join(taken, "_base", "left").select("path", "part_no", F.when(F.col("_n") == 0, F.col("_base")).otherwise(
        F.concat(stem, F.lit("_"), number, ext)).alias("saved_name"))


def write_attachments(attachments: DataFrame, path: str, overwrite: bool = False) -> None:
    """Stores payloads keyed by ``saved_name`` (a Parquet dataset with a binary column),
    so no file name ever becomes a path outside ``path``."""
    (attachments.select("saved_name", "path", "part_no", "filename", "content_type", "size", "payload")
     .write.mode("overwrite" if overwrite else "errorifexists").parquet(path))


# ---------------------------------------------------------------- workbooks

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}


def _column_of(ref: str | None, fallback: int) -> int:
    if not ref:
        return fallback
    n = 0
    for ch in ref:
        if ch.isalpha():
            n = n * 26 + (ord(ch.upper()) - 64)
        else:
            break
    return n - 1 if n else fallback


def _first_sheet_name(z: zipfile.ZipFile) -> str:
    names = set(z.namelist())
    try:
        wb = ElementTree.fromstring(z.read("xl/workbook.xml"))
        sheet = wb.find("m:sheets/m:sheet", _NS)
        rid = sheet.get(f"{{{_NS['r']}}}id")
        rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        for rel in rels.findall("p:Relationship", _NS):
            if rel.get("Id") == rid:
                target = rel.get("Target").lstrip("/")
                full = target if target.startswith("xl/") else f"xl/{target}"
                if full in names:
                    return full
    except (KeyError, AttributeError, ElementTree.ParseError):
        pass
    sheets = sorted(n for n in names if n.startswith("xl/worksheets/") and n.endswith(".xml"))
    if not sheets:
        raise ValueError("workbook has no worksheet")
    return sheets[0]


def _elements(z: zipfile.ZipFile, member: str, tag: str) -> Iterator[ElementTree.Element]:
    """The elements ``tag`` of a workbook member, read one at a time however large it is."""
    name, open_elements = f"{{{_NS['m']}}}{tag}", []
    with z.open(member) as stream:
        for event, element in ElementTree.iterparse(stream, ("start", "end")):
            if event == "start":
                open_elements.append(element)
                continue
            open_elements.pop()
            if element.tag == name:
                yield element
                if open_elements:
                    open_elements[-1].clear()


def _cell_text(cell: ElementTree.Element, shared: list[str]) -> str | None:
    if cell.get("t") == "inlineStr":
        return "".join(t.text or "" for t in cell.iter(f"{{{_NS['m']}}}t"))
    value = cell.find("m:v", _NS)
    text = value.text if value is not None else None
    if cell.get("t") == "s" and text is not None:
        try:
            return shared[int(text)]
        except (ValueError, IndexError):
            return None
    return text


def sheet_rows(payload: bytes) -> Iterator[dict[str, str]]:
    """Rows after the header of the first worksheet, as header-to-text maps.

    The header is row 1; if the sheet has no row 1, every row is returned,
    without cells. Empty cells and columns without a header are left out;
    values are kept as stored (shared strings, inline strings, numbers as written).
    """
    with zipfile.ZipFile(io.BytesIO(payload)) as z:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in z.namelist():
            shared = ["".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t"))
                      for si in _elements(z, "xl/sharedStrings.xml", "si")]
        header: dict[int, str] | None = None
        for row in _elements(z, _first_sheet_name(z), "row"):
            texts = ((_column_of(c.get("r"), i), _cell_text(c, shared)) for i, c in enumerate(row.findall("m:c", _NS)))
            cells = {column: text for column, text in texts if text}
            if header is None:
                is_header = not (row.get("r") or "").isdigit() or int(row.get("r")) == 1
                header = cells if is_header else {}
                if is_header:
                    continue
            yield {header[column]: text for column, text in cells.items() if column in header}


def _sheet_batches(batches):
    for batch in batches:
        cols = batch.to_pydict()
        for path, part_no, payload in zip(cols["path"], cols["part_no"], cols["payload"]):
            try:
                for _ in sheet_rows(payload or b""):  # a workbook that breaks off gives no rows at all
                    pass
            except Exception:
                continue
            rows = ({"path": path, "part_no": part_no, "row_no": i, "cells": list(cells.items())}
                    for i, cells in enumerate(sheet_rows(payload)))
            while part := list(itertools.islice(rows, SHEET_BATCH_ROWS)):
                yield pa.RecordBatch.from_pylist(part, schema=_ARROW_SHEET)


def read_sheets(attachments: DataFrame) -> DataFrame:
    """Rows of the first worksheet of every '.xlsx' attachment (any case): ``row_no``
    from 0 for the first row after the header. Other formats and broken files give no rows."""
    books = attachments.filter(F.lower(F.col("filename")).endswith(".xlsx")).select("path", "part_no", "payload")
    return books.mapInArrow(_sheet_batches, SHEET_SCHEMA)
