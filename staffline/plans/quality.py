"""Data-quality findings on the raw feeds, before any load.

Each check reads only the columns it needs, so Parquet pruning keeps scans narrow, and
reports one row per finding.  Findings are per delivery id: a message delivered twice
is one finding.  Copies repeat the whole row and so give equal findings; the checks
therefore run on the raw feed and remove repeats from the few, narrow finding rows,
instead of shuffling every feed row (long texts included) to drop copies first.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.functions.text import bad_date, over_limit, strict_date
from staffline.plans.schema import ALLOWED_SENIORITY
from staffline.sources.feeds import FEED_SCHEMAS, Feeds

NOT_CHECKED = {"feed_row_id", "received_at", "code_type"}
OPTIONAL = {("candidate_feed", "experience")}

# Stored-column limits of feed text columns, in characters.
TEXT_LIMITS = {
    "recruiter_feed": {"first_name": 20, "last_name": 20},
    "place_feed": {"city": 100, "country": 100},
    "service_feed": {"service_name": 40},
    "company_feed": {"company_name": 200},
    "job_postings": {"job_name": 200, "compensation": 20},
    "candidate_feed": {"first_name": 20, "last_name": 20, "phone": 12, "email": 60, "education": 100,
                       "skills": 200, "experience": 200},
}
CODE_VALUE_LIMITS = {"seniority_level": 20, "job_category": 100, "application_status": 50}

DATE_COLUMNS = {
    "job_postings": ["valid_from", "valid_till"],
    "candidate_feed": ["birth_date"],
    "service_orders": ["candidate_birth_date"],
    "application_feed": ["candidate_birth_date"],
    "interview_feed": ["candidate_birth_date", "interview_date"],
    "offer_feed": ["candidate_birth_date", "valid_till"],
}


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def missing_required_values(feeds: Feeds) -> DataFrame:
    """(table, delivery, column) for every NULL in a column the target tables require."""
    parts = []
    for table, schema in FEED_SCHEMAS.items():
        cols = [f.name for f in schema.fields if f.name not in NOT_CHECKED and (table, f.name) not in OPTIONAL]
        # One pass per feed: an array of the NULL column names, exploded.
        nulls = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]))
        parts.append(
            feeds.raw(table).select(F.lit(table).alias("table_name"), "feed_row_id",
                                    F.explode(nulls).alias("column_name")))
    return _union(parts).distinct()


def overlong_values(feeds: Feeds) -> DataFrame:
    """Values longer than the stored column allows once trailing spaces are dropped."""
    parts = []
    for table, limits in TEXT_LIMITS.items():
        found = F.array_compact(F.array(*[
            F.when(over_limit(c, n), F.struct(F.lit(c).alias("column_name"), F.length(c).alias("length")))
            for c, n in limits.items()
        ]))
        parts.append(feeds.raw(table).select(F.lit(table).alias("table_name"), "feed_row_id",
                                             F.explode(found).alias("_f")))
    codes = feeds.raw("code_values")
    limit = F.coalesce(*[F.when(F.col("code_type") == t, F.lit(n)) for t, n in CODE_VALUE_LIMITS.items()])
    parts.append(
        codes.filter(limit.isNotNull() & (F.length(F.rtrim("code_value")) > limit))
        .select(F.lit("code_values").alias("table_name"), "feed_row_id",
                F.struct(F.lit("code_value").alias("column_name"), F.length("code_value").alias("length")).alias("_f")))
    return _union(parts).select("table_name", "feed_row_id", "_f.column_name",
                                F.col("_f.length").cast("int").alias("length")).distinct()


def _int_findings(feeds: Feeds, checks: list[tuple[str, str, object]]) -> DataFrame:
    parts = []
    for table, column, bad in checks:
        parts.append(feeds.raw(table).filter(bad).select(
            F.lit(table).alias("table_name"), "feed_row_id", F.lit(column).alias("column_name"),
            F.col(column).cast("int").alias("value")))
    return _union(parts).distinct()


def smallint_overflow_values(feeds: Feeds) -> DataFrame:
    """Prices and offered pay outside the 16-bit integer range."""
    def out(c):
        return F.col(c).isNotNull() & ~F.col(c).between(-32768, 32767)
    return _int_findings(feeds, [("service_feed", "price", out("price")),
                                 ("offer_feed", "final_compensation", out("final_compensation"))])


def floor_violations(feeds: Feeds) -> DataFrame:
    """Prices not above 0 and offered pay not above 500."""
    return _int_findings(feeds, [("service_feed", "price", F.col("price") <= 0),
                                 ("offer_feed", "final_compensation", F.col("final_compensation") <= 500)])


def disallowed_seniority_values(feeds: Feeds) -> DataFrame:
    codes = feeds.raw("code_values").filter(F.col("code_type") == F.lit("seniority_level"))
    return codes.filter(F.col("code_value").isNotNull() & ~F.col("code_value").isin(*ALLOWED_SENIORITY)).select(
        "feed_row_id", "code_value").distinct()


def posting_period_violations(feeds: Feeds) -> DataFrame:
    """Postings with real dates that start on or before 2000-01-01 or do not end after they start."""
    posts = feeds.raw("job_postings").select(
        "feed_row_id", strict_date("valid_from").alias("valid_from"), strict_date("valid_till").alias("valid_till")
    ).filter(F.col("valid_from").isNotNull() & F.col("valid_till").isNotNull())
    rules = F.array_compact(F.array(
        F.when(F.col("valid_from") <= F.lit("2000-01-01").cast("date"), F.lit("starts_too_early")),
        F.when(F.col("valid_till") <= F.col("valid_from"), F.lit("ends_not_after_start")),
    ))
    return posts.select("feed_row_id", F.explode(rules).alias("rule"), "valid_from", "valid_till").distinct()


def unparseable_dates(feeds: Feeds) -> DataFrame:
    parts = []
    for table, cols in DATE_COLUMNS.items():
        found = F.array_compact(F.array(*[
            F.when(bad_date(c), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))) for c in cols
        ]))
        parts.append(feeds.raw(table).select(F.lit(table).alias("table_name"), "feed_row_id",
                                             F.explode(found).alias("_f")))
    return _union(parts).select("table_name", "feed_row_id", "_f.column_name", "_f.value").distinct()


def candidate_key_clashes(feeds: Feeds) -> DataFrame:
    """Phone, e-mail and name-with-birth-date values that several registrations share."""
    f = feeds.raw("candidate_feed")
    keys = F.array_compact(F.array(
        F.when(F.col("phone").isNotNull(), F.struct(F.lit("phone").alias("key_name"),
                                                   F.rtrim("phone").alias("key_value"))),
        F.when(F.col("email").isNotNull(), F.struct(F.lit("email").alias("key_name"),
                                                   F.col("email").alias("key_value"))),
        F.when(F.col("first_name").isNotNull() & F.col("last_name").isNotNull() & F.col("birth_date").isNotNull(),
               F.struct(F.lit("name_birth").alias("key_name"),
                        F.concat_ws("|", "first_name", "last_name", "birth_date").alias("key_value"))),
    ))
    exploded = f.select("feed_row_id", F.explode(keys).alias("_k")).select(
        "feed_row_id", "_k.key_name", "_k.key_value").distinct()
    return exploded.groupBy("key_name", "key_value").agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1)


def redelivered_rows(feeds: Feeds) -> DataFrame:
    """Rows, distinct delivery ids and extra copies per feed."""
    parts = [
        feeds.raw(t).agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("feed_row_id").alias("distinct_ids"))
        .select(F.lit(t).alias("table_name"), "rows", "distinct_ids")
        for t in FEED_SCHEMAS
    ]
    return _union(parts).withColumn("extra_copies", F.col("rows") - F.col("distinct_ids"))
