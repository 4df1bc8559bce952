"""The eleven raw feeds, read under their declared schemas.

Feeds carry names and free text, never surrogate ids.  Each row has a delivery id
``feed_row_id`` and an arrival time ``received_at``; feed order is
(``received_at``, ``feed_row_id``).  A growing feed may deliver a message twice, and the
copy repeats the whole row, so one row per ``feed_row_id`` is the feed's content.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S = T.StringType()
FEED_ORDER = ["received_at", "feed_row_id"]


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    cols = [("feed_row_id", T.LongType())] + list(fields) + [("received_at", T.TimestampNTZType())]
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


FEED_SCHEMAS: dict[str, T.StructType] = {
    "recruiter_feed": _schema(("first_name", S), ("last_name", S), ("additional_service_provider", T.BooleanType())),
    "place_feed": _schema(("city", S), ("country", S)),
    "service_feed": _schema(("service_name", S), ("description", S), ("price", T.IntegerType())),
    "company_feed": _schema(("company_name", S)),
    "code_values": _schema(("code_type", S), ("code_value", S)),
    "job_postings": _schema(
        ("company_name", S), ("recruiter_first_name", S), ("recruiter_last_name", S), ("job_category", S),
        ("job_name", S), ("seniority_level", S), ("valid_from", S), ("valid_till", S), ("city", S),
        ("description", S), ("requirements", S), ("compensation", S),
    ),
    "candidate_feed": _schema(
        ("first_name", S), ("last_name", S), ("birth_date", S), ("phone", S), ("email", S), ("city", S),
        ("education", S), ("skills", S), ("experience", S),
    ),
    "service_orders": _schema(
        ("service_name", S), ("recruiter_first_name", S), ("recruiter_last_name", S),
        ("candidate_first_name", S), ("candidate_last_name", S), ("candidate_birth_date", S),
    ),
    "application_feed": _schema(
        ("candidate_first_name", S), ("candidate_last_name", S), ("candidate_birth_date", S),
        ("company_name", S), ("job_name", S), ("seniority_level", S), ("status_name", S),
        ("application_date", T.TimestampNTZType()),
    ),
    "interview_feed": _schema(
        ("recruiter_first_name", S), ("recruiter_last_name", S), ("company_name", S), ("job_name", S),
        ("seniority_level", S), ("candidate_first_name", S), ("candidate_last_name", S),
        ("candidate_birth_date", S), ("interview_date", S), ("results", S),
    ),
    "offer_feed": _schema(
        ("recruiter_first_name", S), ("recruiter_last_name", S), ("company_name", S), ("job_name", S),
        ("seniority_level", S), ("candidate_first_name", S), ("candidate_last_name", S),
        ("candidate_birth_date", S), ("final_compensation", T.IntegerType()), ("description", S),
        ("valid_till", S),
    ),
}

FEEDS = list(FEED_SCHEMAS)

# Feeds that no load stores; reports read them beside the stored tables.
UNSTORED_FEEDS: dict[str, T.StructType] = {
    "offer_letter_feed": _schema(
        ("company_name", S), ("job_name", S), ("seniority_level", S), ("candidate_first_name", S),
        ("candidate_last_name", S), ("candidate_birth_date", S), ("offer_date", S),
    ),
}

# Feeds whose messages may be delivered twice (whole-row copies).
GROWING_FEEDS = ["job_postings", "candidate_feed", "service_orders", "application_feed", "interview_feed", "offer_feed"]


class FeedSchemaError(ValueError):
    """A feed lacks a declared column or carries it under another type."""


def feed_path(feed_dir: str, name: str) -> str:
    return f"{feed_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, feed_dir: str, name: str, check: bool = True) -> DataFrame:
    """Read one feed with its declared schema; fail on a missing or mistyped column."""
    declared = (FEED_SCHEMAS | UNSTORED_FEEDS)[name]
    path = feed_path(feed_dir, name)
    if check:
        found = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
        for field in declared.fields:
            if field.name not in found:
                raise FeedSchemaError(f"{name}: column {field.name} is missing")
            if found[field.name] != field.dataType:
                raise FeedSchemaError(
                    f"{name}: column {field.name} is {found[field.name].simpleString()}, "
                    f"expected {field.dataType.simpleString()}"
                )
    return spark.read.schema(declared).parquet(path)


def deliveries(feed: DataFrame) -> DataFrame:
    """One row per delivery id.

    A copy of a message repeats the whole row, delivery id included, so removing equal
    rows removes exactly the copies.  Grouping by the whole row plans as a hash
    aggregation (keeping the first copy per id would need a sort-based one), and it is
    keyed by the unique delivery, so it never skews.
    """
    return feed.distinct()


class Feeds:
    """Lazy access to the feeds of one folder, each read once and de-duplicated."""

    def __init__(self, spark: SparkSession, feed_dir: str, check: bool = True):
        self.spark = spark
        self.feed_dir = feed_dir
        self.check = check
        self._raw: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            self._raw[name] = read_feed(self.spark, self.feed_dir, name, self.check)
        return self._raw[name]

    def __getitem__(self, name: str) -> DataFrame:
        """The feed with repeated deliveries counted once."""
        return deliveries(self.raw(name))

    def without(self, name: str, *unused: str) -> DataFrame:
        """The same without some columns, which are then neither read nor shuffled to find repeats."""
        return deliveries(self.raw(name).drop(*unused))

    def with_copies(self) -> Feeds:
        """The feeds as delivered, repeats included, for work that settles repeats on its own, narrower rows."""
        return DeliveredFeeds(self)

    def arrived_before(self, cut: dt.datetime) -> Feeds:
        """The feeds as they stood at ``cut``: only what had been delivered before it."""
        early = Feeds(self.spark, self.feed_dir, self.check)
        early._raw = {name: self.raw(name).filter(F.col("received_at") < F.lit(cut).cast("timestamp_ntz")) for name in FEEDS}
        return early

    def code_values(self, code_type: str) -> DataFrame:
        feed = self["code_values"]
        return feed.filter(F.col("code_type") == F.lit(code_type))


class DeliveredFeeds(Feeds):
    """Feeds whose repeated deliveries are left in."""

    def __init__(self, feeds: Feeds):
        super().__init__(feeds.spark, feeds.feed_dir, feeds.check)
        self._raw = feeds._raw

    def __getitem__(self, name: str) -> DataFrame:
        return self.raw(name)

    def without(self, name: str, *unused: str) -> DataFrame:
        return self.raw(name).drop(*unused)


def feeds_from_frames(spark: SparkSession, frames: dict[str, DataFrame]) -> Feeds:
    """Feeds given as DataFrames (tests, staged inputs) instead of a folder."""
    feeds = Feeds(spark, "", check=False)
    for name, df in frames.items():
        feeds._raw[name] = df.select(*[F.col(f.name).cast(f.dataType) for f in FEED_SCHEMAS[name].fields])
    return feeds
