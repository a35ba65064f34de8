"""Builds small mail archives and workbooks for the tests.

All names, addresses and texts here are made up for the tests.
"""

from __future__ import annotations

import base64
import datetime as dt
import io
import zipfile
from email.header import Header
from email.mime.application import MIMEApplication
from email.mime.multipart import MIMEMultipart
from email.mime.text import MIMEText
from xml.sax.saxutils import escape

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"


def xlsx(rows: list[list[str | None]], shared: bool = True) -> bytes:
    """A minimal workbook whose first sheet holds ``rows`` (row 1 is the header)."""
    strings: list[str] = []
    xml_rows = []
    for r, row in enumerate(rows, start=1):
        cells = []
        for c, value in enumerate(row):
            if value is None:
                continue
            ref = f"{chr(65 + c)}{r}"
            if shared:
                strings.append(value)
                cells.append(f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>')
            else:
                cells.append(f'<c r="{ref}" t="inlineStr"><is><t>{escape(value)}</t></is></c>')
        xml_rows.append(f'<row r="{r}">{"".join(cells)}</row>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="http://schemas.openxmlformats.org/'
                   'officeDocument/2006/relationships"><sheets><sheet name="S" sheetId="1" r:id="rId1"/>'
                   '</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/'
                   'package/2006/relationships"><Relationship Id="rId1" Target="worksheets/sheet1.xml" '
                   'Type="worksheet"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml",
                   f'<worksheet xmlns="{MAIN}"><sheetData>{"".join(xml_rows)}</sheetData></worksheet>')
        if shared:
            z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">'
                       + "".join(f"<si><t>{escape(s)}</t></si>" for s in strings) + "</sst>")
    return buf.getvalue()


def message(sender: str, subject: str | None, date: str | None, body: str = "Salam",
            attachments: list[tuple[str, str, bytes]] = (), received: str | None = None) -> bytes:
    msg = MIMEMultipart()
    if received:
        msg["Received"] = received
    if date:
        msg["Date"] = date
    msg["From"] = sender
    msg["To"] = "reports@example.org"
    if subject is not None:
        msg["Subject"] = Header(subject, "utf-8")
    msg.attach(MIMEText(body, "plain", "utf-8"))
    for filename, ctype, data in attachments:
        main, sub = ctype.split("/")
        part = MIMEApplication(data, _subtype=sub)
        part.replace_header("Content-Type", ctype)
        part.add_header("Content-Disposition", "attachment", filename=filename)
        msg.attach(part)
    return msg.as_bytes()


def archive_rows() -> list[tuple[str, bytes, dt.datetime]]:
    mtime = dt.datetime(2024, 1, 1)
    sheet = xlsx([["Tarix", "İş"], ["Gündəlik hesabat", None], ["01.02", "Server"], ["02.02", "Printer"]])
    header_only = xlsx([["Tarix", "İş"]])
    marker_in_header = xlsx([["Gündəlik", "İş"], ["01.02", "Server"]], shared=False)
    rows = [
        ("a/1.eml", message("Ayla Kərimova <ayla@example.org>", "Gündəlik görülən işlər",
                            "Tue, 05 Mar 2024 09:30:00 +0400", attachments=[
                                ("gunluk.xlsx", "application/vnd.openxmlformats-officedocument.spreadsheetml.sheet",
                                 sheet),
                                ("bos.XLSX", "application/octet-stream", header_only),
                                ("qarisiq.xlsx", "application/octet-stream", marker_in_header),
                                ("isler.csv", "text/csv", b"a;b\n1;2\n"),
                                ("sekil.png", "image/png", b"\x89PNG fake"),
                                ("pozuq.xlsx", "application/octet-stream", b"PK not a zip")],
                            received="from relay by mx; Tue, 05 Mar 2024 10:00:00 +0400"), mtime),
        ("a/2.eml", message("=?utf-8?B?" + base64.b64encode("Əli Həsənov".encode()).decode() + "?= <ali@example.org>",
                            "İCRA barədə", None, body="Sənəd icra olundu"), mtime),
        ("a/3.eml", b"Date: Wed, 06 Mar 2024 23:30:00 -0100\r\nFrom: bare@example.org\r\n"
                    b"Subject: =?iso-8859-9?Q?=DEikay=FDt?=\r\n =?utf-8?B?IGnDp3Jh?=\r\n\r\nicra body\r\n", mtime),
        ("a/4.eml", b"\x00\x01garbage that is not a message", mtime),
        ("a/5.eml", message("Ayla Kərimova <ayla@example.org>", "Gündəlik görülən işlər",
                            "Tue, 05 Mar 2024 09:30:00 +0400", attachments=[
                                ("gunluk.xlsx", "application/octet-stream", sheet)]), mtime),
    ]
    return rows
