"""Business constants shared by the reports.

The values below must equal the ones the hospital's reporting rules use, so
they are stated plainly here rather than derived.
"""

from __future__ import annotations

import datetime as dt

# Divisor that removes 18% VAT from a gross amount (applied after summing).
VAT_DIVISOR = 1.18

# Payer id of the mandatory health-insurance fund.
MANDATORY_PAYER = 812

# Payment status of a fully paid line; the leading asterisk is part of the value.
PAID_STATUS = "*Ödenmis"

# Stock-issue form type of a sale to a patient.
ISSUE_FORM_TYPES = (2,)

# Stock-issue form types that take items out of stock.
MOVEMENT_FORM_TYPES = (2, 3, 10)

# Stock-receipt ledger defaults: form types and main-store warehouse id.
RECEIPT_FORM_TYPES = (1, 6)
RECEIPT_WAREHOUSE = 2

# Label that replaces a missing supplier name in the receipt ledger.
UNKNOWN_SUPPLIER = "Bilinmeyen Firma"

# Earning class codes: '1' self-pay, '2' insured.
SELF_PAY_CLASS = "1"
INSURED_CLASS = "2"

# Patient-class labels by class id, in display order; any other id (or null) is "other".
CLASS_LABELS = {
    1: "self-pay",
    2: "insured",
    5: "state bodies",
    6: "referring organisations",
    8: "own staff",
    11: "partner group",
    12: "in-house 100%",
    13: "corporate",
    14: "opening day",
    15: "social partner",
}
OTHER_CLASS_LABEL = "other"

# Azerbaijani month names, January to December.
AZ_MONTHS = (
    "Yanvar", "Fevral", "Mart", "Aprel", "May", "İyun",
    "İyul", "Avqust", "Sentyabr", "Oktyabr", "Noyabr", "Dekabr",
)

# Specialty ids the chat bot offers for leaderboards (49 ids).
SELECTABLE_SPECIALTIES = (
    90, 95, 96, 108, 114, 117, 3, 6, 7, 9, 17, 19, 22, 23, 25,
    26, 27, 28, 29, 30, 31, 32, 33, 34, 35, 36, 37, 38, 39, 40,
    41, 42, 43, 44, 45, 49, 60, 62, 63, 65, 66, 98, 118, 121, 125, 133, 127, 123, 126,
)

# Trailing leaderboard windows in days; any other request falls back to 180.
LEADERBOARD_WINDOWS = (90, 180, 365)
DEFAULT_WINDOW = 180
TOP_K = 10

# The six leaderboard categories: (name, role, lab only, patient-type marker).
LEADERBOARD_CATEGORIES = (
    ("performer_outpatient", "performer", False, "Ayaktan"),
    ("performer_inpatient", "performer", False, "Yatan"),
    ("referrer_outpatient", "referrer", False, "Ayaktan"),
    ("referrer_inpatient", "referrer", False, "Yatan"),
    ("lab_referrer_outpatient", "referrer", True, "Ayaktan"),
    ("lab_referrer_inpatient", "referrer", True, "Yatan"),
)

# Audit monitor: cursor floor, page size and poll period.
AUDIT_FLOOR = dt.datetime(2025, 11, 3, 0, 0, 0)
AUDIT_PAGE_SIZE = 50
AUDIT_POLL_SECONDS = 60

# Mail: keyword search, daily task-report subject, first day and sheet marker.
MAIL_KEYWORD = "icra"
TASK_SUBJECT = "Gündəlik görülən işlər"
TASK_SINCE = dt.date(2023, 1, 1)
TASK_MARKER = "gündəlik"
DIGEST_CAP = 1000
DIGEST_ZONE = "+04:00"
NO_SUBJECT = "No Subject"

# Longest key used to split outputs per supplier or sender.
SPLIT_KEY_LENGTH = 31
