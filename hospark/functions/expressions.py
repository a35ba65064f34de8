"""Column expressions shared by the reports.

Everything here builds a ``pyspark.sql.Column`` from built-in functions, so it
stays inside whole-stage code generation; nothing runs in Python per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from hospark import config

__all__ = [
    "full_name", "month_start", "in_period", "in_closed_range", "care_setting",
    "class_label", "is_exam", "is_valid_code", "contains_ci", "is_lab_group",
    "month_label", "series_label", "net_of_vat", "sum_or_zero", "sum_if", "safe_key",
    "sender_label", "as_timestamp", "as_date",
]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first="first_name", last="last_name") -> Column:
    """First and last name joined by one blank; a null part counts as empty."""
    return F.concat(F.coalesce(_col(first), F.lit("")), F.lit(" "), F.coalesce(_col(last), F.lit("")))


def month_start(ts) -> Column:
    """First day of the timestamp's calendar month, as a date."""
    return F.trunc(_col(ts).cast("date"), "MM")


def as_timestamp(value) -> Column:
    """A Python date or datetime as a zoneless timestamp literal."""
    if isinstance(value, dt.datetime):
        return F.lit(value).cast("timestamp_ntz")
    if isinstance(value, dt.date):
        return F.lit(dt.datetime(value.year, value.month, value.day)).cast("timestamp_ntz")
    return F.lit(value).cast("timestamp_ntz")


def as_date(value) -> Column:
    if isinstance(value, dt.datetime):
        value = value.date()
    return F.lit(value).cast("date")


def in_period(ts, start=None, end=None) -> Column:
    """Half-open range ``start <= ts < end``; a missing bound is open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (_col(ts) >= as_timestamp(start))
    if end is not None:
        cond = cond & (_col(ts) < as_timestamp(end))
    return cond


def in_closed_range(ts, start=None, end=None) -> Column:
    """Closed range from ``start`` 00:00 to ``end`` 00:00, both included.

    The end day therefore counts only at midnight, which is how the chat bot's
    windows behave. The column is compared as a timestamp, never cast to a date.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (_col(ts) >= as_timestamp(start))
    if end is not None:
        cond = cond & (_col(ts) <= as_timestamp(end))
    return cond


def care_setting(patient_type="patient_type") -> Column:
    """Outpatient, inpatient or other, from a raw patient-type text."""
    t = F.upper(F.trim(_col(patient_type)))
    return (
        F.when(t.rlike("^A-?AYAKTAN") | t.isin("AYAKTAN", "A"), F.lit("outpatient"))
        .when(t.rlike("^Y-?YATAN") | t.isin("YATAN", "Y"), F.lit("inpatient"))
        .otherwise(F.lit("other"))
    )


def class_label(class_id="patient_class_id") -> Column:
    """Fixed label per listed patient class; other ids and null share one label."""
    pairs = []
    for k, v in config.CLASS_LABELS.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), _col(class_id)), F.lit(config.OTHER_CLASS_LABEL))


def is_exam(service_code="service_code") -> Column:
    """An examination: the code starts with 'MUA' or ends with 'KONT'."""
    c = _col(service_code)
    return c.startswith("MUA") | c.endswith("KONT")


def is_valid_code(code="staff_code") -> Column:
    """A staff code that is neither null, empty nor blank."""
    return _col(code).isNotNull() & (F.trim(_col(code)) != "")


def contains_ci(text, needle: str) -> Column:
    """Case-insensitive substring test by plain lower-casing; null never matches."""
    return F.coalesce(F.lower(_col(text)).contains(needle.lower()), F.lit(False))


def is_lab_group(group="service_group") -> Column:
    """A laboratory service group: its lower-cased name contains 'lab'."""
    return contains_ci(group, "lab")


def series_label(role="role", setting="setting") -> Column:
    """The heading of a chart or sheet for one role and care setting, such as 'lab referrer - OUTPATIENT'."""
    return F.concat(F.replace(_col(role), F.lit("_"), F.lit(" ")), F.lit(" - "), F.upper(_col(setting)))


def month_label(month, language: str = "az") -> Column:
    """Month name in Azerbaijani (``az``) or English (``en``), one blank, four-digit year."""
    if language == "en":
        return F.date_format(_col(month), "MMMM yyyy")
    if language != "az":
        raise ValueError(f"no month names in {language!r}")
    names = F.array(*[F.lit(m) for m in config.AZ_MONTHS])
    m = _col(month)
    return F.concat(F.element_at(names, F.month(m)), F.lit(" "), F.date_format(m, "yyyy"))


def net_of_vat(total) -> Column:
    """Removes VAT from a summed amount, as a double, without rounding."""
    return _col(total).cast("double") / F.lit(config.VAT_DIVISOR)


def sum_or_zero(value, dtype: str = "decimal(38,2)") -> Column:
    """Sum in which null values count as 0 and an empty group gives 0."""
    return F.coalesce(F.sum(_col(value)), F.lit(0)).cast(dtype)


def sum_if(cond: Column, value, dtype: str = "decimal(38,2)") -> Column:
    """Sum of ``value`` over rows where ``cond`` is true; nulls and no rows give 0."""
    return F.coalesce(F.sum(F.when(cond, F.coalesce(_col(value), F.lit(0)))), F.lit(0)).cast(dtype)


def safe_key(text, length: int = config.SPLIT_KEY_LENGTH) -> Column:
    """Path-safe output key: characters other than letters, digits, blank,
    '-', '_' and '.' become '_', then the text is cut to ``length`` characters."""
    return F.substring(F.regexp_replace(_col(text), r"[^\p{L}\p{N} ._\-]", "_"), 1, length)


def sender_label(name="sender_name", address="sender_address") -> Column:
    """'Name <address>' when the name is non-empty, else the bare address."""
    n = _col(name)
    return F.when(n.isNotNull() & (n != ""), F.format_string("%s <%s>", n, _col(address))).otherwise(_col(address))
