"""Runnable jobs: each takes a Spark session and the folder holding the eleven feeds.

The stored tables live in a warehouse under the session's checkpoint folder
(``spark.checkpoint.dir``), keyed by the feed folder, the files in it and the load parameters.  The full
load runs once per warehouse and is recorded table by table, so reports that read the
stored tables reuse it, and a load that stopped part-way resumes where it stopped.
Jobs that change stored tables work on their own copy, so they never disturb others.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from staffline.plans import loads
from staffline.plans.context import application_context as _application_context
from staffline.plans.context import interview_context as _interview_context
from staffline.plans.schema import LOAD_ORDER
from staffline.session import checkpoint_root, lasting_root, prepare
from staffline.sources.feeds import FEEDS, Feeds, feed_path
from staffline.sources.warehouse import Warehouse

LOAD_DATE = dt.date(2025, 7, 1)  # the load date D used when a job is not given one
LATER_LOAD_DATE = dt.date(2025, 7, 2)  # a later date for repeat runs
REPORT_DATE = dt.date(2024, 6, 30)  # the "open on" date of date-based reports
DOMAIN = loads.DEFAULT_DOMAIN


def _folder_key(feed_dir: str, label: str) -> str:
    return hashlib.sha1(f"{os.path.abspath(feed_dir)}|{label}".encode()).hexdigest()[:16]


def warehouse(spark: SparkSession, feed_dir: str, label: str, fresh: bool = False) -> Warehouse:
    """A warehouse in the shared checkpoint folder; ``fresh`` gives a new, empty one."""
    prepare(spark)
    key = _folder_key(feed_dir, label) + (f"-{uuid.uuid4().hex[:8]}" if fresh else "")
    return Warehouse(spark, f"{checkpoint_root(spark)}/staffline/{key}")


def lasting_warehouse(spark: SparkSession, feed_dir: str, label: str) -> Warehouse:
    """A warehouse that later applications on the same shared folder find again, for the present content of the feeds."""
    prepare(spark)
    key = _folder_key(feed_dir, f"{label}|{_delivered(spark, feed_dir)}")
    # The 2 stands for numbered commits; tables stored before them have another layout.
    return Warehouse(spark, f"{lasting_root(spark)}/staffline-tables/2/{key}")


def _delivered(spark: SparkSession, feed_dir: str) -> str:
    """Names the present content of a feed folder by its files' paths, sizes and times of change."""
    jvm = spark._jvm
    found = []
    for name in FEEDS:
        path = jvm.org.apache.hadoop.fs.Path(feed_path(feed_dir, name))
        fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        status = fs.getFileStatus(path)
        files = fs.listStatus(path) if status.isDirectory() else [status]
        found += sorted(f"{name}/{f.getPath().getName()} {f.getLen()} {f.getModificationTime()}" for f in files)
    return "|".join(found)


def _stored_label(spark: SparkSession, feed_dir: str, load_date: dt.date, domain: str) -> str:
    return f"stored|{load_date}|{domain}|{_delivered(spark, feed_dir)}"


def stored_warehouse(spark: SparkSession, feed_dir: str, load_date: dt.date = LOAD_DATE,
                     domain: str = DOMAIN) -> Warehouse:
    """The warehouse holding the full load of ``feed_dir``; it is loaded (or resumed) on first use."""
    wh = warehouse(spark, feed_dir, _stored_label(spark, feed_dir, load_date, domain))
    loads.load_all(wh, Feeds(spark, feed_dir), load_date, domain, run=f"load-{load_date.isoformat()}")
    return wh


def stored_tables(spark: SparkSession, feed_dir: str, load_date: dt.date = LOAD_DATE, domain: str = DOMAIN):
    """A function from table name to the stored table after the full load."""
    return loads.warehouse_tables(stored_warehouse(spark, feed_dir, load_date, domain))


def copy_of_stored(spark: SparkSession, feed_dir: str, tables: list[str]) -> Warehouse:
    """A fresh warehouse holding copies of some stored tables, for jobs that rewrite them."""
    src = stored_warehouse(spark, feed_dir)
    dst = warehouse(spark, feed_dir, "copy", fresh=True)
    for name in tables:
        dst.create(name, src.schema(name))
        dst.replace(name, src.read(name))
    return dst


# -- single-table loads ---------------------------------------------------------------------

def _load_one(spark: SparkSession, feed_dir: str, table: str, load_date: dt.date = LOAD_DATE) -> DataFrame:
    """Load one table into a fresh, empty target, its parents taken from the stored load."""
    parents = stored_tables(spark, feed_dir, load_date)
    target = warehouse(spark, feed_dir, f"one|{table}", fresh=True)
    feeds = Feeds(spark, feed_dir).with_copies()
    rows = loads.ROW_BUILDERS[table](feeds, parents, domain=DOMAIN)
    return loads.load_table(target, table, rows, load_date).kept


def load_recruiters(spark, feed_dir):
    return _load_one(spark, feed_dir, "recruiters")


def load_additional_services(spark, feed_dir):
    return _load_one(spark, feed_dir, "additional_services")


def load_countries(spark, feed_dir):
    return _load_one(spark, feed_dir, "country")


def load_cities(spark, feed_dir):
    return _load_one(spark, feed_dir, "city")


def load_candidates(spark, feed_dir):
    return _load_one(spark, feed_dir, "candidates")


def load_candidate_details(spark, feed_dir):
    return _load_one(spark, feed_dir, "candidate_details")


def load_candidate_service_recruiter(spark, feed_dir):
    return _load_one(spark, feed_dir, "candidate_service_recruiter")


def load_companies(spark, feed_dir):
    return _load_one(spark, feed_dir, "companies")


def load_seniority_levels(spark, feed_dir):
    return _load_one(spark, feed_dir, "seniority_level")


def load_job_categories(spark, feed_dir):
    return _load_one(spark, feed_dir, "job_category")


def load_application_statuses(spark, feed_dir):
    return _load_one(spark, feed_dir, "application_status")


def load_jobs(spark, feed_dir):
    return _load_one(spark, feed_dir, "jobs")


def load_job_details(spark, feed_dir):
    return _load_one(spark, feed_dir, "job_details")


def load_applications(spark, feed_dir):
    return _load_one(spark, feed_dir, "applications")


def load_interviews(spark, feed_dir):
    return _load_one(spark, feed_dir, "interviews")


def load_offers(spark, feed_dir):
    return _load_one(spark, feed_dir, "offers")


# -- whole-schema loads ---------------------------------------------------------------------

def _counts_frame(spark: SparkSession, counts: dict[str, int], column: str = "rows_inserted") -> DataFrame:
    schema = T.StructType([T.StructField("table_name", T.StringType()), T.StructField(column, T.LongType())])
    return spark.createDataFrame([(t, int(counts[t])) for t in LOAD_ORDER], schema)


def load_all_tables(spark, feed_dir, load_date: dt.date = LOAD_DATE):
    """Load all sixteen tables; one row per table with the rows its load inserted.

    The load goes to the session's stored warehouse for this feed folder, starting from
    empty tables, and is recorded table by table; the reports read the same tables, and a
    second call (or a restart after a failure) finishes or reuses that recorded run.
    """
    wh = warehouse(spark, feed_dir, _stored_label(spark, feed_dir, load_date, DOMAIN))
    counts = loads.load_all(wh, Feeds(spark, feed_dir), load_date, DOMAIN, run=f"load-{load_date.isoformat()}")
    return _counts_frame(spark, counts)


def repeat_load_adds_nothing(spark, feed_dir):
    """Load twice with a later second date; report what the second run inserted."""
    wh = warehouse(spark, feed_dir, "repeat", fresh=True)
    feeds = Feeds(spark, feed_dir)
    loads.load_all(wh, feeds, LOAD_DATE, DOMAIN)
    counts = loads.load_all(wh, feeds, LATER_LOAD_DATE, DOMAIN)
    return _counts_frame(spark, counts)


def resume_after_stop(spark, feed_dir, stop_after: str = "applications"):
    """Stop a full load after one table, restart it, and report the stored row counts."""
    wh = warehouse(spark, feed_dir, "resume", fresh=True)
    feeds = Feeds(spark, feed_dir)
    loads.load_all(wh, feeds, LOAD_DATE, DOMAIN, run="load", stop_after=stop_after)
    loads.load_all(wh, feeds, LOAD_DATE, DOMAIN, run="load")
    counts = {t: wh.read(t).count() for t in LOAD_ORDER}
    return _counts_frame(spark, counts, "rows_stored")


def load_new_deliveries(spark, feed_dir, cut: dt.datetime = dt.datetime(2024, 1, 1)):
    """Load what had arrived before ``cut`` and later the whole feeds into the same tables.

    The second run adds what is new and tries again what the first one rejected.  The tables outlive
    the application: a later one finds both runs recorded and can add further deliveries.
    """
    wh = lasting_warehouse(spark, feed_dir, f"deliveries|{cut}")
    feeds = Feeds(spark, feed_dir)
    before = loads.load_all(wh, feeds.arrived_before(cut), LOAD_DATE, DOMAIN, run="first")
    added = loads.load_all(wh, feeds, LATER_LOAD_DATE, DOMAIN, run="second")
    return spark.createDataFrame([(t, before[t], added[t], before[t] + added[t]) for t in LOAD_ORDER],
                                 "table_name string, rows_before bigint, rows_inserted bigint, rows_stored bigint")


def purge_inactive_candidates(spark, feed_dir, since: dt.date = dt.date(2024, 1, 1)):
    """Delete inactive candidates and all that belongs to them from a copy of the stored tables."""
    from staffline.plans import retention

    wh = copy_of_stored(spark, feed_dir, list(retention.OWNED))
    counts = retention.purge_inactive_candidates(wh, Feeds(spark, feed_dir), since)
    return spark.createDataFrame([(t, *n) for t, n in counts.items()], "table_name string, rows_deleted bigint, rows_kept bigint")


# -- contexts -------------------------------------------------------------------------------

def application_context(spark, feed_dir):
    return _application_context(stored_tables(spark, feed_dir))


def interview_context(spark, feed_dir):
    return _interview_context(stored_tables(spark, feed_dir))


# -- reports on the stored tables -------------------------------------------------------------

def _report(name):
    from staffline.plans import reports, skills

    fn = getattr(reports, name, None) or getattr(skills, name)

    def job(spark, feed_dir):
        return fn(stored_tables(spark, feed_dir))

    job.__name__ = name
    job.__doc__ = fn.__doc__
    return job


recruiter_funnel = _report("recruiter_funnel")
job_funnel = _report("job_funnel")
company_hiring_summary = _report("company_hiring_summary")
conversion_by_category_seniority = _report("conversion_by_category_seniority")
days_to_interview = _report("days_to_interview")
offer_vs_posted_range = _report("offer_vs_posted_range")
pay_bands = _report("pay_bands")
top_companies_by_applications = _report("top_companies_by_applications")
applications_by_country = _report("applications_by_country")
candidate_age_at_application = _report("candidate_age_at_application")
service_revenue = _report("service_revenue")
non_provider_services = _report("non_provider_services")
recruiter_weekly_interviews = _report("recruiter_weekly_interviews")
recruiter_interview_load = _report("recruiter_interview_load")
monthly_applications_by_category = _report("monthly_applications_by_category")
sample_applications_per_job = _report("sample_applications_per_job")
skill_supply = _report("skill_supply")
skill_demand = _report("skill_demand")
skill_gap = _report("skill_gap")
approx_top_skills = _report("approx_top_skills")
candidate_pipeline = _report("candidate_pipeline")
job_fill_status = _report("job_fill_status")
service_outcomes = _report("service_outcomes")


def time_to_offer_by_category(spark, feed_dir):
    from staffline.plans import reports

    return reports.time_to_offer_by_category(Feeds(spark, feed_dir), stored_tables(spark, feed_dir))


def offers_valid_on_date(spark, feed_dir, on: dt.date = REPORT_DATE):
    from staffline.plans import reports

    return reports.offers_valid_on_date(stored_tables(spark, feed_dir), on)


def active_jobs_on_date(spark, feed_dir, on: dt.date = REPORT_DATE):
    from staffline.plans import reports

    return reports.active_jobs_on_date(stored_tables(spark, feed_dir), on)


def match_candidates_to_jobs(spark, feed_dir, on: dt.date = REPORT_DATE):
    from staffline.plans import skills

    return skills.match_candidates_to_jobs(stored_tables(spark, feed_dir), on)


def assign_candidates_to_jobs(spark, feed_dir, on: dt.date = REPORT_DATE):
    from staffline.plans import assignment

    return assignment.assign_candidates_to_jobs(stored_tables(spark, feed_dir), on)


# -- status history ---------------------------------------------------------------------------

def latest_application_status(spark, feed_dir):
    from staffline.plans import history

    return history.latest_application_status(Feeds(spark, feed_dir), stored_tables(spark, feed_dir))


def merge_application_status(spark, feed_dir):
    """Rewrite a copy of the stored applications with each pair's latest status."""
    from staffline.plans import history

    stored = stored_warehouse(spark, feed_dir)
    wh = warehouse(spark, feed_dir, "copy", fresh=True)
    wh.create("applications", stored.schema("applications"))
    wh.replace("applications", history.merged_application_status(Feeds(spark, feed_dir), loads.warehouse_tables(stored)))
    return wh.read("applications")


def application_status_history(spark, feed_dir):
    from staffline.plans import history

    return history.application_status_history(Feeds(spark, feed_dir), stored_tables(spark, feed_dir))


def late_applications(spark, feed_dir):
    from staffline.plans import history

    return history.late_applications(Feeds(spark, feed_dir))


def incremental_load_applications(spark, feed_dir, cut: dt.datetime = dt.datetime(2024, 1, 1)):
    """Load applications in two batches split at ``cut`` by arrival time into one table."""
    from pyspark.sql import functions as F

    parents = stored_tables(spark, feed_dir)
    target = warehouse(spark, feed_dir, "incremental", fresh=True)
    feeds = Feeds(spark, feed_dir).with_copies()
    feed = feeds["application_feed"]
    for batch in [feed.filter(F.col("received_at") < F.lit(cut)), feed.filter(F.col("received_at") >= F.lit(cut))]:
        rows = loads.applications_rows(feeds, parents, feed=batch)
        loads.load_table(target, "applications", rows, LOAD_DATE)
    return target.read("applications")


# -- feed quality -----------------------------------------------------------------------------

def _feed_check(name):
    from staffline.plans import quality

    fn = getattr(quality, name)

    def job(spark, feed_dir):
        prepare(spark)
        return fn(Feeds(spark, feed_dir))

    job.__name__ = name
    job.__doc__ = fn.__doc__
    return job


missing_required_values = _feed_check("missing_required_values")
overlong_values = _feed_check("overlong_values")
smallint_overflow_values = _feed_check("smallint_overflow_values")
floor_violations = _feed_check("floor_violations")
disallowed_seniority_values = _feed_check("disallowed_seniority_values")
posting_period_violations = _feed_check("posting_period_violations")
unparseable_dates = _feed_check("unparseable_dates")
candidate_key_clashes = _feed_check("candidate_key_clashes")
redelivered_rows = _feed_check("redelivered_rows")


# -- audits -----------------------------------------------------------------------------------

def stored_table_audit(spark, feed_dir):
    from staffline.plans import audit

    return audit.stored_table_audit(stored_tables(spark, feed_dir))


def audit_record_ts(spark, feed_dir):
    from staffline.plans import audit

    return audit.audit_record_ts(stored_tables(spark, feed_dir))


def add_record_ts_column(spark, feed_dir):
    """Load without the audit column, add it with one date, then again with a later date."""
    from staffline.plans import audit

    wh = warehouse(spark, feed_dir, "record_ts", fresh=True)
    loads.load_all(wh, Feeds(spark, feed_dir), None, DOMAIN)
    audit.add_record_ts(wh, LOAD_DATE)
    audit.add_record_ts(wh, LATER_LOAD_DATE)
    return audit.record_ts_summary(loads.warehouse_tables(wh))


def ambiguous_lookup_names(spark, feed_dir):
    from staffline.plans import audit

    return audit.ambiguous_lookup_names(stored_tables(spark, feed_dir))


def unresolved_references(spark, feed_dir):
    from staffline.plans import audit

    return audit.unresolved_references(Feeds(spark, feed_dir), stored_tables(spark, feed_dir))


def suggest_candidate_repairs(spark, feed_dir):
    from staffline.plans import repairs

    return repairs.suggest_candidate_repairs(Feeds(spark, feed_dir), stored_tables(spark, feed_dir))


def quarantine_applications(spark, feed_dir):
    from staffline.plans import audit

    return audit.quarantine_applications(Feeds(spark, feed_dir), stored_tables(spark, feed_dir))


def rejection_summary(spark, feed_dir):
    from staffline.plans import audit

    return audit.rejection_summary(stored_warehouse(spark, feed_dir))


# -- identities -------------------------------------------------------------------------------

def candidate_identity_groups(spark, feed_dir):
    from staffline.plans import identity

    prepare(spark)
    return identity.candidate_identity_groups(Feeds(spark, feed_dir))


def recruiter_email_clashes(spark, feed_dir):
    from staffline.plans import identity

    return identity.recruiter_email_clashes(Feeds(spark, feed_dir), stored_tables(spark, feed_dir))


def reposted_jobs(spark, feed_dir):
    from staffline.plans import identity

    return identity.reposted_jobs(Feeds(spark, feed_dir), stored_tables(spark, feed_dir))


def latest_candidate_contacts(spark, feed_dir):
    """Upsert the newest contacts into a copy of the stored candidates table."""
    from staffline.plans import identity

    wh = copy_of_stored(spark, feed_dir, ["candidates"])
    return identity.upsert_candidate_contacts(wh, Feeds(spark, feed_dir))


def strict_load_code_values(spark, feed_dir):
    from staffline.plans import identity

    wh = warehouse(spark, feed_dir, "strict", fresh=True)
    rows, _ = identity.strict_load_code_values(wh, Feeds(spark, feed_dir), LOAD_DATE)
    return rows


# -- streams ----------------------------------------------------------------------------------

def stream_dedup_application_events(spark, feed_dir):
    from staffline.streaming import applications as streams

    return streams.dedup_application_events(spark, feed_dir, warehouse(spark, feed_dir, "stream", fresh=True))


def stream_daily_applications_per_job(spark, feed_dir):
    from staffline.streaming import applications as streams

    return streams.daily_applications_per_job(spark, feed_dir, warehouse(spark, feed_dir, "stream", fresh=True))


def stream_load_applications(spark, feed_dir):
    from staffline.streaming import applications as streams

    parents = stored_tables(spark, feed_dir)
    target = warehouse(spark, feed_dir, "stream", fresh=True)
    return streams.load_applications_stream(spark, feed_dir, parents, target, LOAD_DATE)


def stream_load_hiring_events(spark, feed_dir):
    from staffline.streaming import hiring

    target = lasting_warehouse(spark, feed_dir, "hiring events")
    return hiring.load_hiring_events(spark, feed_dir, stored_tables(spark, feed_dir), target, LOAD_DATE)


def stream_offer_after_interview(spark, feed_dir):
    from staffline.streaming import applications as streams

    return streams.offers_after_interviews(spark, feed_dir, warehouse(spark, feed_dir, "stream", fresh=True))


# -- estimates and learned scores -------------------------------------------------------------

def _learning(name):
    from staffline.plans import learning

    fn = getattr(learning, name)

    def job(spark, feed_dir):
        return fn(stored_tables(spark, feed_dir))

    job.__name__ = name
    job.__doc__ = fn.__doc__
    return job


approx_distinct_applicants_per_company = _learning("approx_distinct_applicants_per_company")
approx_days_to_interview_quantiles = _learning("approx_days_to_interview_quantiles")
predict_offer_after_interview = _learning("predict_offer_after_interview")
predict_final_compensation = _learning("predict_final_compensation")
cluster_job_postings = _learning("cluster_job_postings")


def learned_candidate_job_ranking(spark, feed_dir, on: dt.date = REPORT_DATE):
    from staffline.plans import learning

    return learning.learned_candidate_job_ranking(stored_tables(spark, feed_dir), on)
