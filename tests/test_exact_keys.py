"""Keys that look alike as joined text stay apart, and stored loads follow their files and restarts."""

import datetime as dt
import os
import shutil

import pandas as pd
from pyspark.sql import functions as F

from helpers import make_feeds
from staffline import jobs
from staffline.functions.terms import pay_range
from staffline.plans import audit, identity, loads
from staffline.plans.schema import SPECS

D = dt.date(2025, 7, 1)


def test_names_with_separators_are_not_one_person(spark):
    # Invented people whose names differ only in where a separator stands.
    people = [{"first_name": a, "last_name": b, "birth_date": "1990-01-01", "phone": str(i), "email": f"{i}@example.com"}
              for i, (a, b) in enumerate([("a|b", "c"), ("a", "b|c"), ("A", "B|C")])]
    groups = identity.candidate_identity_groups(make_feeds(spark, candidate_feed=people)).collect()
    assert len({r.group_id for r in groups}) == 2


def test_keys_with_separators_are_not_repeats(spark):
    spec = SPECS["candidates"]
    rows = [(i, a, b, D, str(i), f"{i}@example.com", 1, D) for i, (a, b) in enumerate([("a|b", "c"), ("a", "b|c"), ("x", "y"), ("x", "y")])]
    names = ["candidate_id", "first_name", "last_name", "birth_date", "phone", "email", "city_id", "record_ts"]
    found = audit._duplicate_keys(spec, spark.createDataFrame(rows, names)).collect()
    assert [r.row_key for r in found] == [f"x|y|{D}"]


def test_pay_range_has_both_ends_or_none(spark):
    df = spark.createDataFrame([("800 - 1100",), ("1-99999999999",), ("from 900",)], "c string")
    assert [tuple(r) for r in df.select(*pay_range("c")).collect()] == [(800, 1100), (None, None), (None, None)]


def test_a_grown_feed_is_loaded_anew(spark, small_dir, tmp_path):
    folder = str(tmp_path / "feeds")
    shutil.copytree(small_dir, folder, copy_function=shutil.copyfile)
    path = os.path.join(folder, "company_feed.parquet")
    whole = pd.read_parquet(path)
    os.chmod(folder, 0o755)
    whole.head(3).to_parquet(path, index=False)
    few = jobs.stored_tables(spark, folder)("companies").count()
    whole.to_parquet(path, index=False)
    counts = {r.table_name: r.rows_inserted for r in jobs.load_all_tables(spark, folder).collect()}
    assert few <= 3 < counts["companies"] == jobs.stored_tables(spark, folder)("companies").count()
