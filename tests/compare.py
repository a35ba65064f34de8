"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (list, dict, str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0)
                 if not isinstance(x, (list, tuple, dict)) else (False, "seq", str(x)) for x in row)


def _close(a, b, rel=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-6)
        except (TypeError, ValueError):
            return False
    return a == b


def rows_of(spark_df):
    cols = spark_df.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]


def same_rows(got, want, rel=1e-9) -> bool:
    """Whether two row lists are equal as multisets, floats within ``rel``."""
    if len(got) != len(want):
        return False

    def rounded(row):
        return tuple(round(x, 2) if isinstance(x, float) else x for x in row)

    g = sorted(got, key=lambda r: _key(rounded(r)))
    w = sorted(want, key=lambda r: _key(rounded(r)))
    return all(all(_close(x, y, rel) for x, y in zip(a, b)) for a, b in zip(g, w))


def assert_same(spark_df, con, sql, rel=1e-6):
    cols, got = rows_of(spark_df)
    res = con.execute(sql)
    want_cols = [d[0] for d in res.description]
    want = [tuple(_norm(v) for v in r) for r in res.fetchall()]
    assert [c.lower() for c in cols] == [c.lower() for c in want_cols], (cols, want_cols)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"

    def rounded(row):
        return tuple(round(x, 2) if isinstance(x, float) else x for x in row)

    got_s = sorted(got, key=lambda r: _key(rounded(r)))
    want_s = sorted(want, key=lambda r: _key(rounded(r)))
    for g, w in zip(got_s, want_s):
        assert all(_close(a, b, rel) for a, b in zip(g, w)), f"\n got {g}\nwant {w}"
