"""Reports over the stored tables: funnels, conversion, pay, timing and geography.

Every report takes ``tables`` (a function from table name to stored DataFrame).
Applications are the largest table and one job can hold a large share of them, so each
report first aggregates applications per job (a partially aggregated hash aggregation
that never puts a whole job in one task) and only then joins job-level attributes.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffline.functions.terms import pay_range
from staffline.functions.text import strict_date
from staffline.operators.topk import top_k_per_group
from staffline.plans.loads import with_candidate, with_job
from staffline.sources.feeds import Feeds

Tables = Callable[[str], DataFrame]


def _count(df: DataFrame, by: list[str], name: str) -> DataFrame:
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias(name))


def applications_per_job(tables: Tables) -> DataFrame:
    return _count(tables("applications"), ["job_id"], "applications")


def interviews_with_job(tables: Tables) -> DataFrame:
    """Interviews with the job of their application (one row per interview)."""
    apps = tables("applications").select("application_id", "job_id", "candidate_id", "application_date")
    return tables("interviews").join(apps, "application_id")


def offers_with_job(tables: Tables) -> DataFrame:
    """Offers with their interview's recruiter, application and job (one row per offer)."""
    return tables("offers").join(
        interviews_with_job(tables).select("interview_id", "application_id", "job_id", "candidate_id",
                                           F.col("recruiter_id").alias("interview_recruiter_id"), "interview_date"),
        "interview_id",
    )


def _ratio(num: str, den: str) -> F.Column:
    return F.when(F.col(den) > 0, F.col(num).cast("double") / F.col(den))


def recruiter_funnel(tables: Tables) -> DataFrame:
    """Per recruiter: jobs owned, applications to them, interviews held and offers on those."""
    jobs = tables("jobs").select("job_id", "recruiter_id")
    owned = _count(jobs, ["recruiter_id"], "jobs")
    apps = applications_per_job(tables).join(jobs, "job_id").groupBy("recruiter_id").agg(
        F.sum("applications").alias("applications"))
    interviews = _count(tables("interviews"), ["recruiter_id"], "interviews")
    offers = _count(offers_with_job(tables).withColumnRenamed("interview_recruiter_id", "rid"), ["rid"], "offers")
    out = tables("recruiters").select("recruiter_id", F.col("recruiter_id").cast("int").alias("_rid"))
    for part, key, metric in [(owned, "recruiter_id", "jobs"), (apps, "recruiter_id", "applications"),
                              (interviews, "recruiter_id", "interviews"), (offers, "rid", "offers")]:
        out = out.join(part.select(F.col(key).cast("int").alias("_rid"), metric), "_rid", "left")
    return out.select(
        "recruiter_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                          for c in ["jobs", "applications", "interviews", "offers"]]
    )


def job_funnel(tables: Tables) -> DataFrame:
    """Per job: applications, interviews, offers and the offer rate, with company and seniority names."""
    interviews = _count(interviews_with_job(tables), ["job_id"], "interviews")
    offers = _count(offers_with_job(tables), ["job_id"], "offers")
    jobs = (
        tables("jobs").select("job_id", "company_id", "job_name", "job_seniority_id")
        .join(tables("companies").select("company_id", "company_name"), "company_id", "left")
        .join(tables("seniority_level").select("job_seniority_id", "seniority_level"), "job_seniority_id", "left")
    )
    out = (
        jobs.join(applications_per_job(tables), "job_id", "left").join(interviews, "job_id", "left")
        .join(offers, "job_id", "left").na.fill(0, ["applications", "interviews", "offers"])
    )
    return out.select(
        "job_id", "company_name", "job_name", "seniority_level",
        *[F.col(c).cast("bigint").alias(c) for c in ["applications", "interviews", "offers"]],
        _ratio("offers", "applications").alias("offer_rate"),
    )


def company_hiring_summary(tables: Tables) -> DataFrame:
    """Per company: jobs, applications, distinct applicants, offers and average offered pay."""
    jobs = tables("jobs").select("job_id", "company_id")
    owned = _count(jobs, ["company_id"], "jobs")
    apps = (
        tables("applications").select("job_id", "candidate_id").join(jobs, "job_id")
        .groupBy("company_id").agg(F.count(F.lit(1)).alias("applications"),
                                   F.countDistinct("candidate_id").alias("candidates"))
    )
    offers = (
        offers_with_job(tables).join(jobs, "job_id").groupBy("company_id")
        .agg(F.count(F.lit(1)).alias("offers"), F.avg("final_compensation").alias("avg_final_compensation"))
    )
    out = (
        tables("companies").select("company_id", "company_name").join(owned, "company_id", "left")
        .join(apps, "company_id", "left").join(offers, "company_id", "left")
        .na.fill(0, ["jobs", "applications", "candidates", "offers"])
    )
    return out.select(
        "company_id", "company_name",
        *[F.col(c).cast("bigint").alias(c) for c in ["jobs", "applications", "candidates", "offers"]],
        F.col("avg_final_compensation").cast("double").alias("avg_final_compensation"),
    )


def _job_category_seniority(tables: Tables) -> DataFrame:
    return (
        tables("jobs").select("job_id", "job_category_id", "job_seniority_id", "company_id", "city_id")
        .join(tables("job_category").select("job_category_id", "job_category_name"), "job_category_id")
        .join(tables("seniority_level").select("job_seniority_id", "seniority_level"), "job_seniority_id")
    )


def conversion_by_category_seniority(tables: Tables) -> DataFrame:
    """Interview and offer conversion per job category and seniority level."""
    interviewed = tables("interviews").select("application_id", "interview_id")
    offered = tables("offers").select("interview_id").distinct()
    per_app = (
        tables("applications").select("application_id", "job_id")
        .join(interviewed, "application_id", "left")
        .join(offered.withColumn("_offered", F.lit(1)), "interview_id", "left")
        .groupBy("job_id").agg(
            F.count(F.lit(1)).alias("applications"),
            F.count("interview_id").alias("interviewed"),
            F.count("_offered").alias("offered"),
        )
    )
    out = (
        _job_category_seniority(tables).join(per_app, "job_id", "left")
        .groupBy("job_category_name", "seniority_level")
        .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ["applications", "interviewed", "offered"]])
    )
    return out.select(
        "job_category_name", "seniority_level", "applications", "interviewed", "offered",
        _ratio("interviewed", "applications").alias("interview_rate"),
        _ratio("offered", "applications").alias("offer_rate"),
    )


def days_to_interview(tables: Tables) -> DataFrame:
    """Days from the application's calendar date to the interview date, per stored interview."""
    return interviews_with_job(tables).select(
        "interview_id", "application_id",
        F.datediff("interview_date", F.to_date("application_date")).cast("int").alias("days"),
    )


def job_pay_ranges(tables: Tables) -> DataFrame:
    low, high = pay_range("compensation")
    return tables("job_details").select("job_id", low.alias("range_low"), high.alias("range_high"))


def offer_vs_posted_range(tables: Tables) -> DataFrame:
    """Each offer's pay against its job's posted range: below, within or above (NULL if unparsed)."""
    offers = offers_with_job(tables).select("offer_id", "job_id", "final_compensation")
    out = offers.join(job_pay_ranges(tables), "job_id", "left")
    pay = F.col("final_compensation")
    position = (
        F.when(F.col("range_low").isNull() | F.col("range_high").isNull(), F.lit(None).cast("string"))
        .when(pay < F.col("range_low"), F.lit("below"))
        .when(pay > F.col("range_high"), F.lit("above"))
        .otherwise(F.lit("within"))
    )
    return out.select("offer_id", "job_id", "range_low", "range_high", "final_compensation", position.alias("position"))


def pay_bands(tables: Tables) -> DataFrame:
    """Posted pay bands per job category and seniority, from parseable ranges."""
    ranges = job_pay_ranges(tables).filter(F.col("range_low").isNotNull() & F.col("range_high").isNotNull())
    return (
        ranges.join(_job_category_seniority(tables), "job_id")
        .groupBy("job_category_name", "seniority_level")
        .agg(
            F.count(F.lit(1)).alias("jobs"), F.min("range_low").alias("min_low"), F.max("range_high").alias("max_high"),
            F.avg((F.col("range_low") + F.col("range_high")) / 2.0).alias("avg_mid"),
        )
    )


def top_companies_by_applications(tables: Tables, k: int = 10) -> DataFrame:
    """The k companies with most applications, ties by company id; a top-k is the point here."""
    per_company = (
        applications_per_job(tables).join(tables("jobs").select("job_id", "company_id"), "job_id")
        .groupBy("company_id").agg(F.sum("applications").cast("bigint").alias("applications"))
    )
    # orderBy + limit plans as a distributed top-k (each partition keeps k rows).
    top = per_company.orderBy(F.desc("applications"), F.asc("company_id")).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("applications"), F.asc("company_id"))).cast("int"))
    return ranked.join(tables("companies").select("company_id", "company_name"), "company_id").select(
        "rank", "company_id", "company_name", "applications")


def applications_by_country(tables: Tables) -> DataFrame:
    """Jobs and applications per country of the job's city."""
    jobs = tables("jobs").select("job_id", "city_id").join(tables("city").select("city_id", "country_id"), "city_id")
    per_country = (
        jobs.join(applications_per_job(tables), "job_id", "left")
        .groupBy("country_id").agg(F.count(F.lit(1)).alias("jobs"),
                                   F.coalesce(F.sum("applications"), F.lit(0)).alias("applications"))
    )
    return per_country.join(tables("country").select("country_id", "country"), "country_id").select(
        "country_id", "country", F.col("jobs").cast("bigint"), F.col("applications").cast("bigint"))


def completed_years(birth: F.Column, day: F.Column) -> F.Column:
    """Whole years from ``birth`` to ``day``; a 29 February birthday completes on 1 March."""
    before_birthday = (F.month(day) < F.month(birth)) | (
        (F.month(day) == F.month(birth)) & (F.dayofmonth(day) < F.dayofmonth(birth)))
    return (F.year(day) - F.year(birth) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def candidate_age_at_application(tables: Tables) -> DataFrame:
    apps = tables("applications").select("application_id", "candidate_id", "application_date")
    return apps.join(tables("candidates").select("candidate_id", "birth_date"), "candidate_id").select(
        "application_id", "candidate_id",
        completed_years(F.col("birth_date"), F.to_date("application_date")).alias("age_years"))


def service_revenue(tables: Tables) -> DataFrame:
    orders = _count(tables("candidate_service_recruiter"), ["service_id", "recruiter_id"], "orders")
    services = tables("additional_services").select("service_id", "service_name", "price")
    return orders.join(services, "service_id").select(
        "service_id", "recruiter_id", "service_name", F.col("orders").cast("bigint"),
        (F.col("orders") * F.col("price")).cast("bigint").alias("revenue"))


def non_provider_services(tables: Tables) -> DataFrame:
    non_providers = tables("recruiters").filter(~F.col("additional_service_provider")).select("recruiter_id")
    return tables("candidate_service_recruiter").join(non_providers, "recruiter_id", "left_semi").select(
        "service_id", "recruiter_id", "candidate_id")


def recruiter_weekly_interviews(tables: Tables) -> DataFrame:
    """Interviews per recruiter and calendar week (weeks start on Monday)."""
    week = F.to_date(F.date_trunc("week", F.col("interview_date").cast("timestamp")))
    return _count(tables("interviews").select("recruiter_id", week.alias("week_start")),
                  ["recruiter_id", "week_start"], "interviews")


def recruiter_interview_load(tables: Tables) -> DataFrame:
    """Per recruiter and week: interviews held, jobs owned, and jobs open on some day of that week.

    Weeks start on Monday.  Every recruiter has a row for each week in which anyone held an
    interview, so idle weeks show up too.
    """
    jobs = tables("jobs").select("recruiter_id", F.trunc("valid_from", "week").alias("_from"), F.trunc("valid_till", "week").alias("_till"))
    held = _count(tables("interviews").select("recruiter_id", F.trunc("interview_date", "week").alias("week_start")),
                  ["recruiter_id", "week_start"], "interviews")
    first, last = (F.lit(d).cast("date") for d in held.agg(F.min("week_start"), F.max("week_start")).first())

    def weeks(start: F.Column, end: F.Column) -> F.Column:
        return F.explode(F.when(start <= end, F.sequence(start, end, F.expr("interval 7 days")))).alias("week_start")

    opened = _count(jobs.select("recruiter_id", weeks(F.greatest("_from", first), F.least("_till", last))),
                    ["recruiter_id", "week_start"], "open_jobs")
    out = tables("recruiters").select("recruiter_id", weeks(first, last)).join(held.select("week_start").distinct(), "week_start", "left_semi")
    for part, keys in [(held, ["recruiter_id", "week_start"]), (_count(jobs, ["recruiter_id"], "jobs"), ["recruiter_id"]),
                       (opened, ["recruiter_id", "week_start"])]:
        out = out.join(part, keys, "left")
    return out.select(F.col("recruiter_id").cast("smallint").alias("recruiter_id"), "week_start",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["interviews", "jobs", "open_jobs"]])


def offers_valid_on_date(tables: Tables, on: dt.date) -> DataFrame:
    day = F.lit(on)
    return (
        offers_with_job(tables).filter((F.col("valid_till") >= day) & (F.col("interview_date") <= day))
        .select("offer_id", "interview_id", "final_compensation",
                F.datediff("valid_till", day).cast("int").alias("days_left"))
    )


def active_jobs_on_date(tables: Tables, on: dt.date) -> DataFrame:
    day = F.lit(on)
    return (
        tables("jobs").filter((F.col("valid_from") <= day) & (day <= F.col("valid_till")))
        .join(tables("companies").select("company_id", "company_name"), "company_id")
        .select("job_id", "company_name", "job_name", F.datediff("valid_till", day).cast("int").alias("days_left"))
    )


def monthly_applications_by_category(tables: Tables) -> DataFrame:
    jobs = tables("jobs").select("job_id", "job_category_id").join(
        tables("job_category").select("job_category_id", "job_category_name"), "job_category_id")
    apps = tables("applications").select("job_id", "candidate_id",
                                         F.date_format("application_date", "yyyy-MM").alias("month"))
    return (
        apps.join(jobs, "job_id").groupBy("month", "job_category_name")
        .agg(F.count(F.lit(1)).alias("applications"), F.countDistinct("candidate_id").alias("candidates"))
    )


def sample_applications_per_job(tables: Tables, k: int = 100, seed: int = 7, buckets: int = 64) -> DataFrame:
    """A uniform random sample of at most k applications per job.

    Each application gets a pseudo-random sort key from a seeded hash of its id, so the
    draw is repeatable even when tasks are retried; the k smallest keys per job are found
    without gathering a job's rows in one task.
    """
    apps = tables("applications").select("application_id", "job_id", "candidate_id", "application_status")
    keyed = apps.withColumn("_r", F.xxhash64(F.col("application_id"), F.lit(seed)))
    sample = top_k_per_group(keyed, ["job_id"], [F.asc("_r"), F.asc("application_id")], k, "application_id", buckets)
    return sample.select("application_id", "job_id", "candidate_id", "application_status")


def candidate_pipeline(tables: Tables) -> DataFrame:
    """Per stored candidate: applications, interviews and offers, and the furthest stage reached."""
    apps = _count(tables("applications"), ["candidate_id"], "applications")
    ints = _count(interviews_with_job(tables), ["candidate_id"], "interviews")
    offers = _count(offers_with_job(tables), ["candidate_id"], "offers")
    out = (
        tables("candidates").select("candidate_id").join(apps, "candidate_id", "left")
        .join(ints, "candidate_id", "left").join(offers, "candidate_id", "left")
        .na.fill(0, ["applications", "interviews", "offers"])
    )
    stage = (
        F.when(F.col("offers") > 0, F.lit("offered")).when(F.col("interviews") > 0, F.lit("interviewed"))
        .when(F.col("applications") > 0, F.lit("applied")).otherwise(F.lit("registered"))
    )
    return out.select("candidate_id", *[F.col(c).cast("bigint").alias(c) for c in ["applications", "interviews", "offers"]],
                      stage.alias("stage"))


def job_fill_status(tables: Tables) -> DataFrame:
    """Per stored job: whether an offer followed an interview held while the job was open."""
    jobs = tables("jobs").select("job_id", "valid_from", "valid_till")
    offered = (
        offers_with_job(tables).select("offer_id", "job_id", "interview_date").join(jobs, "job_id")
        .filter((F.col("interview_date") >= F.col("valid_from")) & (F.col("interview_date") <= F.col("valid_till")))
        .groupBy("job_id").agg(F.count(F.lit(1)).alias("offers_in_period"),
                               F.min("interview_date").alias("first_offer_interview"))
    )
    out = jobs.join(offered, "job_id", "left").na.fill(0, ["offers_in_period"])
    return out.select("job_id", "valid_from", "valid_till", F.col("offers_in_period").cast("bigint"),
                      "first_offer_interview", (F.col("offers_in_period") > 0).alias("filled"))


def service_outcomes(tables: Tables) -> DataFrame:
    """Per service: its clients, their applications and offers, and how often those and all others lead to offers.

    Applications are counted per candidate first, so each counts once however often its candidate took the service.
    """
    offered = tables("offers").join(tables("interviews"), "interview_id").select("application_id", F.lit(1).alias("_offer"))
    per_person = tables("applications").join(offered, "application_id", "left").groupBy("candidate_id").agg(
        F.count("*").alias("_applications"), F.count("_offer").alias("_offers"))
    clients = tables("candidate_service_recruiter").select("service_id", "candidate_id").distinct()
    per_service = clients.join(per_person, "candidate_id", "left").groupBy("service_id").agg(
        F.count("*").alias("clients"), F.sum("_applications").alias("applications"), F.sum("_offers").alias("offers"))
    everyone = per_person.agg(F.coalesce(F.sum("_applications"), F.lit(0)).alias("_all"), F.coalesce(F.sum("_offers"), F.lit(0)).alias("_all_offers"))
    counted = (tables("additional_services").select("service_id", "service_name").join(per_service, "service_id", "left")
               .na.fill(0, ["clients", "applications", "offers"]).join(everyone))
    others = F.col("_all") - F.col("applications")
    return counted.select(
        "service_id", "service_name", "clients", "applications", "offers",
        F.when(F.col("applications") > 0, F.col("offers") / F.col("applications")).alias("offer_rate"),
        F.when(others > 0, (F.col("_all_offers") - F.col("offers")) / others).alias("other_offer_rate"))


def time_to_offer_by_category(feeds: Feeds, tables: Tables) -> DataFrame:
    """Days from application to offer letter, per month of the letter and job category.

    A letter dates the stored offer to its candidate for its job; the earliest letter of an offer counts.
    Mean and median come from the number of offers per day count, which Spark adds up within tasks first.
    """
    letters = with_job(with_candidate(feeds["offer_letter_feed"], tables, "candidate_first_name", "candidate_last_name",
                                      "candidate_birth_date"), tables)
    dated = letters.select("candidate_id", "job_id", strict_date("offer_date").alias("_sent")).dropna().groupBy(
        "candidate_id", "job_id").agg(F.min("_sent").alias("_sent"))
    offers = tables("offers").select("interview_id").join(tables("interviews").select("interview_id", "application_id"), "interview_id")
    made = tables("applications").join(offers, "application_id").join(dated, ["candidate_id", "job_id"])
    categories = tables("jobs").select("job_id", "job_category_id").join(tables("job_category"), "job_category_id")
    return made.join(categories, "job_id").groupBy(F.date_format("_sent", "yyyy-MM").alias("month"), "job_category_name").agg(
        F.count("*").alias("offers"), F.avg(F.date_diff("_sent", F.to_date("application_date"))).alias("avg_days"),
        F.median(F.date_diff("_sent", F.to_date("application_date"))).alias("median_days"))
