"""A row-at-a-time model of the load rules, used by the tests as a brute-force oracle.

It reads the feeds with pandas, walks each feed in feed order and inserts rows one by
one, exactly as sequential inserts with per-key conflict skipping would.  It is meant
for small test data only.
"""

from __future__ import annotations

import datetime as dt
import re

import pandas as pd

ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
ALLOWED = {"junior", "middle", "senior", "intern"}


def parse_date(text):
    if text is None or not ISO.match(text):
        return None
    try:
        return dt.date(int(text[:4]), int(text[5:7]), int(text[8:10]))
    except ValueError:
        return None


def too_long(v, n):
    return v is not None and len(v.rstrip(" ")) > n


def cut(v, n):
    return v[:n] if v is not None and len(v) > n else v


def up(*parts):
    if any(p is None for p in parts):
        return None
    return " ".join(parts).upper()


def read(folder: str, name: str) -> list[dict]:
    df = pd.read_parquet(f"{folder}/{name}.parquet")
    df = df.drop_duplicates("feed_row_id").sort_values(["received_at", "feed_row_id"], kind="stable")
    df = df.astype(object).where(df.notna(), None)
    return df.to_dict("records")


def index(rows, keyfn, id_col):
    out = {}
    for r in rows:
        k = keyfn(r)
        out.setdefault(k, []).append(r[id_col])
    return out


def find(idx, key):
    """The single id for key, 'not_found' or 'ambiguous'."""
    if key is None or key not in idx:
        return None, "not_found"
    ids = idx[key]
    return (ids[0], None) if len(ids) == 1 else (None, "ambiguous")
