"""Estimates and learned scores over the stored tables, with Spark's built-in sketches and Spark ML.

Training always splits by time: models learn from the earliest 80% of interviews (by
interview date) and are evaluated on the rest, as they would be used on new data.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, NGram, OneHotEncoder, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Matrices
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffline.functions.terms import term_array
from staffline.plans.reports import (
    completed_years,
    days_to_interview,
    interviews_with_job,
    job_pay_ranges,
    offers_with_job,
)
from staffline.plans.skills import best_candidates, open_jobs

Tables = Callable[[str], DataFrame]
TRAIN_SHARE = 0.8
#: Numeric features of a candidate and a job, in the order of the model's first weights.
PAIR_NUMBERS = ["overlap", "coverage", "n_skills", "experience", "age", "same_city"]
#: A lower bound that no weight reaches; finite, because it is multiplied by spreads that may be 0.
UNBOUNDED = -1e9


def approx_distinct_applicants_per_company(tables: Tables, rsd: float = 0.01) -> DataFrame:
    """Distinct applicants per company estimated with HyperLogLog++ (mergeable, fixed-size state)."""
    apps = tables("applications").select("job_id", "candidate_id").join(
        tables("jobs").select("job_id", "company_id"), "job_id")
    return apps.groupBy("company_id").agg(F.approx_count_distinct("candidate_id", rsd).cast("bigint").alias(
        "approx_candidates"))


def approx_days_to_interview_quantiles(tables: Tables, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of days to interview per job category."""
    days = days_to_interview(tables).join(tables("applications").select("application_id", "job_id"), "application_id")
    cats = tables("jobs").select("job_id", "job_category_id").join(
        tables("job_category").select("job_category_id", "job_category_name"), "job_category_id")
    q = F.percentile_approx("days", [0.5, 0.9], accuracy)
    return days.join(cats, "job_id").groupBy("job_category_name").agg(q.alias("_q")).select(
        "job_category_name", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"))


def _time_cutoff(df: DataFrame, date_col: str) -> object:
    """The interview date below which the earliest share of rows falls (a single number returned to the Spark driver)."""
    return df.select(F.percentile_approx(date_col, TRAIN_SHARE, 10_000).alias("c")).first()["c"]


def _job_attributes(tables: Tables) -> DataFrame:
    jobs = tables("jobs").select("job_id", "company_id", "city_id", "job_category_id", "job_seniority_id")
    return jobs.join(job_pay_ranges(tables), "job_id", "left")


def _categorical(cols: list[str]) -> list:
    stages = []
    for c in cols:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCol=f"{c}_ix", outputCol=f"{c}_oh", handleInvalid="keep"))
    return stages


def interview_features(tables: Tables) -> DataFrame:
    """One row per stored interview: its label (an offer followed), results text and job attributes."""
    interviews = interviews_with_job(tables).select(
        "interview_id", "job_id", "interview_date", F.coalesce("results", F.lit("")).alias("results"),
        F.datediff("interview_date", F.to_date("application_date")).alias("days_waited"))
    offered = tables("offers").select("interview_id").distinct().withColumn("label", F.lit(1.0))
    return (
        interviews.join(offered, "interview_id", "left").na.fill(0.0, ["label"])
        .join(_job_attributes(tables), "job_id", "left")
        .select("interview_id", "interview_date", "results", "label", "days_waited",
                *[F.col(c).cast("string").alias(c) for c in ["job_category_id", "job_seniority_id", "company_id"]])
    )


def predict_offer_after_interview(tables: Tables) -> DataFrame:
    """Probability that an offer follows each stored interview.

    Logistic regression on the TF-IDF weights of the words and word pairs of the
    interview's written results, which carry most of the signal ("wants to hire",
    "not a fit"); job attributes added little and made the model less stable over time.
    """
    data = interview_features(tables)
    cutoff = _time_cutoff(data, "interview_date")
    train = data.filter(F.col("interview_date") <= F.lit(cutoff))
    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol="results", outputCol="words", pattern=r"[^\p{L}']+"),
        NGram(n=2, inputCol="words", outputCol="pairs"),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=1 << 12),
        HashingTF(inputCol="pairs", outputCol="tf2", numFeatures=1 << 14),
        IDF(inputCol="tf", outputCol="tf_idf"),
        IDF(inputCol="tf2", outputCol="tf2_idf"),
        VectorAssembler(inputCols=["tf_idf", "tf2_idf"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.1),
    ])
    model = pipeline.fit(train)
    return model.transform(data).select(
        "interview_id", vector_to_array("probability")[1].alias("offer_probability"))


def offer_features(tables: Tables) -> DataFrame:
    offers = offers_with_job(tables).select("offer_id", "job_id", "interview_date", "final_compensation")
    attrs = _job_attributes(tables)
    mid = (F.col("range_low") + F.col("range_high")) / 2.0
    return offers.join(attrs, "job_id", "left").select(
        "offer_id", "interview_date", F.col("final_compensation").cast("double").alias("label"),
        F.coalesce(F.col("range_low").cast("double"), F.lit(0.0)).alias("low"),
        F.coalesce(F.col("range_high").cast("double"), F.lit(0.0)).alias("high"),
        F.coalesce(mid, F.lit(0.0)).alias("mid"),
        F.col("range_low").isNull().cast("double").alias("no_range"),
        *[F.col(c).cast("string").alias(c) for c in ["job_category_id", "job_seniority_id", "company_id", "city_id"]],
    )


def predict_final_compensation(tables: Tables) -> DataFrame:
    """Predicted offered pay per stored offer from the job's posted range and attributes."""
    data = offer_features(tables)
    cutoff = _time_cutoff(data, "interview_date")
    train = data.filter(F.col("interview_date") <= F.lit(cutoff))
    cats = ["job_category_id", "job_seniority_id", "company_id", "city_id"]
    pipeline = Pipeline(stages=[
        *_categorical(cats),
        VectorAssembler(inputCols=["low", "high", "mid", "no_range"] + [f"{c}_oh" for c in cats],
                        outputCol="features", handleInvalid="keep"),
        LinearRegression(featuresCol="features", labelCol="label", regParam=0.1, elasticNetParam=0.0),
    ])
    model = pipeline.fit(train)
    return model.transform(data).select("offer_id", F.col("prediction").alias("predicted_compensation"))


def cluster_job_postings(tables: Tables, k: int = 8, seed: int = 11) -> DataFrame:
    """Clusters of stored jobs with similar descriptions and requirements (TF-IDF and k-means)."""
    text = tables("job_details").select(
        "job_id", F.concat_ws(" ", "description", F.regexp_replace("requirements", ";", " ")).alias("text"))
    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}+#]+"),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=1 << 14),
        IDF(inputCol="tf", outputCol="features"),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed),
    ])
    model = pipeline.fit(text)
    return model.transform(text).select("job_id", F.col("cluster").cast("int").alias("cluster"))


def _pair_features(pairs: DataFrame, tables: Tables, on_col: str) -> DataFrame:
    """Features of (candidate, job) pairs: term overlap, profile facts, age and job attributes.

    Pairs carry ``candidate_id``, ``job_id`` and a date column ``on_col``.  Profiles and
    requirement lists are joined as arrays, one row per candidate and per job, so the
    overlap is a per-row array intersection rather than a term-level join.
    """
    profiles = tables("candidate_details").select(
        "candidate_id", term_array("skills").alias("skills"), F.col("experience").isNotNull().cast("double").alias(
            "has_experience"))
    people = tables("candidates").select("candidate_id", "birth_date", F.col("city_id").alias("candidate_city"))
    reqs = tables("job_details").select("job_id", term_array("requirements").alias("reqs"))
    jobs = tables("jobs").select("job_id", "city_id", F.col("job_category_id").cast("string").alias("category"),
                                 F.col("job_seniority_id").cast("string").alias("seniority"))
    out = (
        pairs.join(profiles, "candidate_id", "left").join(people, "candidate_id", "left")
        .join(reqs, "job_id", "left").join(jobs, "job_id", "left")
    )
    overlap = F.size(F.array_intersect(F.coalesce("skills", F.array()), F.coalesce("reqs", F.array())))
    return out.select(
        "*",
        overlap.cast("double").alias("overlap"),
        (overlap / F.greatest(F.size(F.coalesce("reqs", F.array())), F.lit(1))).cast("double").alias("coverage"),
        F.size(F.coalesce("skills", F.array())).cast("double").alias("n_skills"),
        F.coalesce("has_experience", F.lit(0.0)).alias("experience"),
        F.coalesce(completed_years(F.col("birth_date"), F.col(on_col)), F.lit(0)).cast("double").alias("age"),
        (F.col("candidate_city") == F.col("city_id")).cast("double").alias("same_city"),
    )


def offer_chance_model(tables: Tables, on: dt.date) -> PipelineModel:
    """A logistic regression of whether an application leads to an offer, on :func:`_pair_features`.

    It learns from applications before ``on``, labelled by whether an interview before ``on``
    led to an offer.  The weights of shared terms are kept from falling below zero: knowing
    more of what a job asks for never lowers a candidate's chance.
    """
    day = F.lit(on)
    apps = tables("applications").select("application_id", "candidate_id", "job_id",
                                         F.to_date("application_date").alias("on_date")).filter(F.col("on_date") < day)
    offered = (offers_with_job(tables).filter(F.col("interview_date") < day).select("application_id").distinct()
               .withColumn("label", F.lit(1.0)))
    history = _pair_features(apps.join(offered, "application_id", "left").na.fill(0.0, ["label"]), tables, "on_date")
    cats = ["category", "seniority"]
    features = Pipeline(stages=[
        *_categorical(cats),
        VectorAssembler(inputCols=PAIR_NUMBERS + [f"{c}_oh" for c in cats], outputCol="features", handleInvalid="keep"),
    ]).fit(history)
    train = features.transform(history).select("features", "label")
    width = len(train.first()["features"])
    least = [0.0 if c in ("overlap", "coverage") else UNBOUNDED for c in PAIR_NUMBERS]
    chance = LogisticRegression(
        featuresCol="features", labelCol="label", family="binomial", maxIter=50, regParam=0.01,
        lowerBoundsOnCoefficients=Matrices.dense(1, width, least + [UNBOUNDED] * (width - len(least))))
    return PipelineModel([features, chance.fit(train)])


def learned_candidate_job_ranking(tables: Tables, on: dt.date, k: int = 10, model: PipelineModel | None = None) -> DataFrame:
    """Rank all candidates of the city of each job open on ``on`` by a learned chance of reaching an offer.

    Within a job the model's ranking depends on the number of shared terms and on facts of the
    candidate alone, so :func:`~staffline.plans.skills.best_candidates` finds the k best of the
    whole city without forming all its pairs; only these are then scored by the model.
    """
    model = model or offer_chance_model(tables, on)
    weight = dict(zip(PAIR_NUMBERS, map(float, model.stages[-1].coefficients.toArray())))
    terms = F.coalesce(F.array_sort("terms"), F.array().cast("array<string>")).alias("terms")
    jobs = open_jobs(tables, on).join(
        tables("job_details").select("job_id", term_array("requirements").alias("terms")), "job_id", "left")
    jobs = jobs.select("job_id", "city_id", terms).withColumn(
        "term_value", F.lit(weight["overlap"]) + F.lit(weight["coverage"]) / F.greatest(F.size("terms"), F.lit(1)))
    people = tables("candidates").select("candidate_id", "city_id", "birth_date").join(
        tables("candidate_details").select("candidate_id", term_array("skills").alias("terms"), "experience"),
        "candidate_id", "left")
    value = (F.lit(weight["n_skills"]) * F.size("terms") + F.lit(weight["experience"]) * F.col("experience").isNotNull().cast("int")
             + F.lit(weight["age"]) * completed_years(F.col("birth_date"), F.lit(on)))
    people = people.select("candidate_id", "city_id", terms, "experience", "birth_date").withColumn("value", value)
    best = best_candidates(jobs, people, k).select("job_id", "candidate_id", F.lit(on).alias("on_date"))
    scored = model.transform(_pair_features(best, tables, "on_date")).select(
        "job_id", "candidate_id", vector_to_array("probability")[1].alias("offer_probability"))
    order = Window.partitionBy("job_id").orderBy(F.desc("offer_probability"), F.asc("candidate_id"))
    return scored.select("job_id", F.row_number().over(order).alias("rank"), "candidate_id", "offer_probability")
