"""Small builders for hand-made feeds used by the tests."""

from __future__ import annotations

import datetime as dt
import itertools

from staffline.sources.feeds import FEED_SCHEMAS, feeds_from_frames

_ids = itertools.count(1)


def feed_rows(name: str, rows: list[dict]) -> list[tuple]:
    """Rows of a feed in the given order: delivery ids and arrival times are filled in."""
    schema = FEED_SCHEMAS[name]
    out = []
    start = dt.datetime(2024, 1, 1)
    for i, r in enumerate(rows):
        values = dict(r)
        values.setdefault("feed_row_id", next(_ids))
        values.setdefault("received_at", start + dt.timedelta(minutes=i))
        out.append(tuple(values.get(f.name) for f in schema.fields))
    return out


def make_feeds(spark, **feeds: list[dict]):
    """Feeds from lists of dicts; feeds not given are empty."""
    frames = {}
    for name, schema in FEED_SCHEMAS.items():
        frames[name] = spark.createDataFrame(feed_rows(name, feeds.get(name, [])), schema)
    return feeds_from_frames(spark, frames)


def rows(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)
