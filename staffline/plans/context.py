"""Stored applications and interviews with the names used to match later feeds.

Interviews and offers arrive with names only (recruiter, company, job, seniority,
candidate).  These joins give every stored application, and every stored interview,
the stored names to match against: the job's recruiter (not an interviewer), company,
job name, seniority and the candidate's name and birth date.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffline.functions.text import person_birth_key, person_key, stored_person_birth_key

Tables = Callable[[str], DataFrame]

#: Begins the names of columns that rows were joined on last.
LIES_BY = "_lies_by"

APPLICATION_CONTEXT_COLUMNS = [
    "application_id", "recruiter_id", "recruiter_first_name", "recruiter_last_name", "job_name", "company_name",
    "seniority_level", "candidate_first_name", "candidate_last_name", "candidate_birth_date",
]


def _job_names(tables: Tables) -> DataFrame:
    """Stored jobs with the names of their recruiter, company and seniority."""
    jobs = tables("jobs").select("job_id", "company_id", "recruiter_id", "job_name", "job_seniority_id")
    recruiters = tables("recruiters").select(
        "recruiter_id", F.col("first_name").alias("recruiter_first_name"), F.col("last_name").alias("recruiter_last_name")
    )
    companies = tables("companies").select("company_id", "company_name")
    seniority = tables("seniority_level").select("job_seniority_id", "seniority_level")
    return jobs.join(recruiters, "recruiter_id").join(companies, "company_id").join(seniority, "job_seniority_id")


def application_context(tables: Tables) -> DataFrame:
    """One row per stored application whose job, recruiter, company, seniority and candidate exist."""
    apps = tables("applications").select("application_id", "candidate_id", "job_id")
    candidates = tables("candidates").select(
        "candidate_id", F.col("first_name").alias("candidate_first_name"),
        F.col("last_name").alias("candidate_last_name"), F.col("birth_date").alias("candidate_birth_date"),
    )
    # The small dimensions join to jobs first, so the application-sized joins happen twice only.
    return apps.join(_job_names(tables), "job_id").join(candidates, "candidate_id").select(*APPLICATION_CONTEXT_COLUMNS)


def interview_context(tables: Tables) -> DataFrame:
    """Each stored interview with the application context of its application."""
    interviews = tables("interviews").select("interview_id", "application_id")
    # Most applications have no interview; they are left out before the names are joined.
    interviewed = tables("applications").join(interviews, "application_id", "left_semi")
    context = application_context(lambda name: interviewed if name == "applications" else tables(name))
    return interviews.join(context, "application_id").select(
        "interview_id", *APPLICATION_CONTEXT_COLUMNS
    )


def match_key_from_feed(prefix: str = "") -> list[Column]:
    """The five upper-cased names of a feed row, in the order of :func:`match_key_from_context`."""
    return [
        person_key("recruiter_first_name", "recruiter_last_name"),
        F.upper(F.col("company_name")),
        F.upper(F.col("job_name")),
        F.upper(F.col("seniority_level")),
        person_birth_key("candidate_first_name", "candidate_last_name", "candidate_birth_date"),
    ]


def match_key_from_context() -> list[Column]:
    return [
        person_key("recruiter_first_name", "recruiter_last_name"),
        F.upper(F.col("company_name")),
        F.upper(F.col("job_name")),
        F.upper(F.col("seniority_level")),
        stored_person_birth_key("candidate_first_name", "candidate_last_name", "candidate_birth_date"),
    ]


MATCH_COLUMNS = ["_m_recruiter", "_m_company", "_m_job", "_m_seniority", "_m_candidate"]


def match_to_context(feed: DataFrame, context: DataFrame, keep: list[str]) -> DataFrame:
    """Inner-join feed rows to context rows on the five names; unmatched rows vanish.

    A feed row that matches several context rows yields one row each.  The join key
    includes the candidate, so even the most applied-to job spreads over many keys.
    """
    f = feed.select("*", *[c.alias(n) for c, n in zip(match_key_from_feed(), MATCH_COLUMNS)])
    ctx = context.select(*keep, *[c.alias(n) for c, n in zip(match_key_from_context(), MATCH_COLUMNS)])
    ctx = ctx.toDF(*[f"ctx_{c}" if c in keep else c for c in ctx.columns])
    return f.join(ctx, MATCH_COLUMNS, "inner").drop(*MATCH_COLUMNS)


def match_to_applications(feed: DataFrame, tables: Tables) -> DataFrame:
    """What :func:`match_to_context` finds in the application context, as ``ctx_application_id`` and ``ctx_recruiter_id``.

    The feed rows look up the stored candidates and jobs by name first.  Applications, by far the largest
    table, are then joined by these ids and never carry names.  The ids stay, as columns that the rows lie together by.
    """
    *job_keys, candidate_key = MATCH_COLUMNS
    f = feed.select("*", *[c.alias(n) for c, n in zip(match_key_from_feed(), MATCH_COLUMNS)])
    candidates = tables("candidates").select(
        F.col("candidate_id").alias("_candidate_id"),
        stored_person_birth_key("first_name", "last_name", "birth_date").alias(candidate_key))
    jobs = _job_names(tables).select(
        F.col("job_id").alias("_job_id"), F.col("recruiter_id").alias("ctx_recruiter_id"),
        *[c.alias(n) for c, n in zip(match_key_from_context()[:-1], job_keys)])
    applications = tables("applications").select(
        F.col("application_id").alias("ctx_application_id"), F.col("candidate_id").alias("_candidate_id"),
        F.col("job_id").alias("_job_id"))
    return (f.join(candidates, candidate_key).join(jobs, job_keys).join(applications, ["_candidate_id", "_job_id"])
            .drop(*MATCH_COLUMNS).withColumnsRenamed({"_candidate_id": f"{LIES_BY}_candidate", "_job_id": f"{LIES_BY}_job"}))
