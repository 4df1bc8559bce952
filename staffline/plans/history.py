"""Application status over time: the latest status, an upsert of it, and a type-2 history.

The load keeps the first status event of each (candidate, job) pair and never updates
it.  These jobs read the whole event feed instead: every event that resolves its
candidate, job and status counts, and feed order decides which one is latest.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffline.plans.loads import application_lookups
from staffline.sources.feeds import Feeds

Tables = Callable[[str], DataFrame]


def resolved_status_events(feeds: Feeds, tables: Tables) -> DataFrame:
    """Application events whose candidate, job and status each resolve to one stored row; repeated deliveries stay in."""
    events = application_lookups(feeds.raw("application_feed"), tables)
    ok = F.col("candidate_status").isNull() & F.col("job_status").isNull() & F.col("status_status").isNull()
    return events.filter(ok).select(
        "feed_row_id", "received_at", "candidate_id", "job_id", F.col("status_id").alias("application_status"))


def latest_application_status(feeds: Feeds, tables: Tables) -> DataFrame:
    """Per (candidate, job): the status of the event last in feed order, and when it arrived.

    ``max_by`` is a partially aggregated aggregate, so even a pair with many events (or a
    job with many pairs) never gathers in one task.
    """
    events = resolved_status_events(feeds, tables)
    last = F.max_by(F.struct("application_status", "received_at"), F.struct("received_at", "feed_row_id"))
    return events.groupBy("candidate_id", "job_id").agg(last.alias("_last")).select(
        "candidate_id", "job_id", F.col("_last.application_status").alias("application_status"),
        F.col("_last.received_at").alias("last_received_at"))


def merged_application_status(feeds: Feeds, tables: Tables) -> DataFrame:
    """The stored applications with each status replaced by its pair's latest one."""
    latest = latest_application_status(feeds, tables).select(
        "candidate_id", "job_id", F.col("application_status").alias("_latest"))
    apps = tables("applications")
    return apps.join(latest, ["candidate_id", "job_id"], "left").select(
        "application_id", "candidate_id", "job_id", "application_date",
        F.coalesce("_latest", "application_status").cast("smallint").alias("application_status"), "record_ts")


def application_status_history(feeds: Feeds, tables: Tables) -> DataFrame:
    """Status intervals per stored application: a new interval starts when the status changes.

    Events arriving at the same instant collapse to the one last in feed order.  Windows
    are partitioned by application, and an application has a handful of events.
    """
    events = resolved_status_events(feeds, tables)
    apps = tables("applications").select("application_id", "candidate_id", "job_id")
    per_app = events.join(apps, ["candidate_id", "job_id"])
    same_instant = per_app.groupBy("application_id", "received_at").agg(
        F.max_by("application_status", "feed_row_id").alias("application_status"))
    w = Window.partitionBy("application_id").orderBy("received_at")
    starts = same_instant.withColumn("_prev", F.lag("application_status").over(w)).filter(
        F.col("_prev").isNull() | (F.col("_prev") != F.col("application_status")))
    return starts.select(
        "application_id", "application_status", F.col("received_at").alias("valid_from"),
        F.lead("received_at").over(w).alias("valid_to"))


def late_applications(feeds: Feeds, days: int = 7) -> DataFrame:
    """Events delivered more than ``days`` days after the candidate applied."""
    f = feeds["application_feed"].filter(
        F.col("application_date").isNotNull()
        & (F.col("received_at") > F.col("application_date") + F.expr(f"INTERVAL {days} DAYS")))
    return f.select("feed_row_id", "application_date", "received_at",
                    F.timestamp_diff("DAY", F.col("application_date"), F.col("received_at")).cast("int").alias("delay_days"))
