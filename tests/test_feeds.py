"""Feeds are read under their declared schemas; a missing or mistyped column fails the read."""

import datetime as dt

import pandas as pd
import pytest
from staffline.plans.loads import load_table
from staffline.sources.feeds import FeedSchemaError, read_feed


def test_declared_schema_is_enforced(spark, tmp_path):
    good = pd.DataFrame({"feed_row_id": [1], "company_name": ["Alder Soft"],  # made-up company for the test
                         "received_at": [pd.Timestamp("2024-01-01 10:00")]})
    good.to_parquet(tmp_path / "company_feed.parquet", index=False, coerce_timestamps="us")
    assert read_feed(spark, str(tmp_path), "company_feed").count() == 1

    mistyped = pd.DataFrame({"feed_row_id": [1], "service_name": ["Coaching"], "description": ["d"],
                             "price": ["twenty"], "received_at": [pd.Timestamp("2024-01-01 10:00")]})
    mistyped.to_parquet(tmp_path / "service_feed.parquet", index=False, coerce_timestamps="us")
    with pytest.raises(FeedSchemaError, match="price"):
        read_feed(spark, str(tmp_path), "service_feed")

    missing = pd.DataFrame({"feed_row_id": [1], "city": ["Kaunas"], "received_at": [pd.Timestamp("2024-01-01")]})
    missing.to_parquet(tmp_path / "place_feed.parquet", index=False, coerce_timestamps="us")
    with pytest.raises(FeedSchemaError, match="country"):
        read_feed(spark, str(tmp_path), "place_feed")
