"""Structured Streaming jobs over the application, interview and offer feeds.

Feeds arrive as Parquet files in a folder (or one file); each job reads them as a stream
with the feed's declared schema, keeps its progress in a checkpoint folder inside the
warehouse, and writes to a table there, so a stopped job resumes where it stopped and
processes every delivery once.

No job uses a watermark: events may arrive in any order and however late.  What earlier
batches delivered is kept in tables, and each batch is compared with the part of them that
arrived in the same period.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staffline.operators.materialize import materialize, stage_scope
from staffline.plans import loads
from staffline.sources.feeds import FEED_SCHEMAS, feed_path
from staffline.sources.warehouse import Warehouse

Tables = Callable[[str], DataFrame]
JOB_DAY = ["company_key", "job_key", "seniority_key", "day"]
# An offer answers an interview that names the same people and job in these columns, in any case.
MATCHED = ["recruiter_first_name", "recruiter_last_name", "company_name", "job_name", "seniority_level",
           "candidate_first_name", "candidate_last_name", "candidate_birth_date"]


def read_stream(spark: SparkSession, feed_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A feed as a stream: a folder of Parquet files, or a single file watched in its folder."""
    reader = spark.readStream.schema(FEED_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = feed_path(feed_dir, name)
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    if jpath.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(jpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(feed_dir)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def _for_each_batch(stream: DataFrame, wh: Warehouse, name: str, work: Callable[[DataFrame, int], None]) -> None:
    """Run ``work`` on all that has arrived since the last run under this name."""
    _run(stream.writeStream.foreachBatch(work).option("checkpointLocation", f"{wh.root}/{name}/_checkpoint")
         .trigger(availableNow=True).start())


def _arrived_between(stored: DataFrame, batch: DataFrame, before: str = "0 days", after: str = "0 days") -> DataFrame:
    """The stored rows that arrived in the period of ``batch``, widened; Parquet skips the files of other periods."""
    first, last = batch.agg(F.min("received_at"), F.max("received_at")).first()
    return stored.filter(F.col("received_at").isNull() | F.col("received_at").between(
        F.lit(first).cast("timestamp_ntz") - F.expr(f"INTERVAL {before}"), F.lit(last).cast("timestamp_ntz") + F.expr(f"INTERVAL {after}")))


def _new_deliveries(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """The deliveries of a batch that are not stored, once each; a copy repeats the arrival time."""
    return batch.dropDuplicates(["feed_row_id"]).join(
        _arrived_between(stored, batch).select("feed_row_id"), "feed_row_id", "left_anti")


def dedup_application_events(spark: SparkSession, feed_dir: str, wh: Warehouse) -> DataFrame:
    """Pass each delivery id on once; the result table holds one row per ``feed_row_id``.

    A batch replayed after a failure finds its deliveries stored and adds nothing.
    """
    table = "application_events"
    wh.create(table, FEED_SCHEMAS["application_feed"])

    def add(batch: DataFrame, batch_id: int) -> None:
        wh.append(table, _new_deliveries(batch, wh.read(table)))

    _for_each_batch(read_stream(spark, feed_dir, "application_feed"), wh, "stream_dedup_application_events", add)
    return wh.read(table)


def daily_applications_per_job(spark: SparkSession, feed_dir: str, wh: Warehouse) -> DataFrame:
    """Distinct 'received' events per job and day of application, updated as events arrive.

    Each batch adds what its new deliveries count to a log, under its batch id, and then
    notes the deliveries as seen.  A batch replayed after a failure between the two adds the
    same counts under the same id again, which count once.
    """
    wh.create("daily_log", T.StructType.fromDDL(
        "company_key string, job_key string, seniority_key string, day date, applications bigint, batch_id bigint"))
    wh.create("daily_seen", T.StructType.fromDDL("feed_row_id bigint, received_at timestamp_ntz"))

    def add(batch: DataFrame, batch_id: int) -> None:
        with stage_scope(spark):
            new = materialize(_new_deliveries(batch, wh.read("daily_seen")))
            wh.append("daily_log", new.filter((F.upper("status_name") == F.lit("RECEIVED")) & F.col("application_date").isNotNull())
                      .groupBy(F.upper("company_name").alias("company_key"), F.upper("job_name").alias("job_key"),
                               F.upper("seniority_level").alias("seniority_key"), F.to_date("application_date").alias("day"))
                      .agg(F.count(F.lit(1)).alias("applications")).withColumn("batch_id", F.lit(batch_id).cast("bigint")))
            wh.append("daily_seen", new)

    _for_each_batch(read_stream(spark, feed_dir, "application_feed"), wh, "stream_daily_applications_per_job", add)
    return wh.read("daily_log").distinct().groupBy(*JOB_DAY).agg(F.sum("applications").alias("applications"))


def load_applications_stream(
    spark: SparkSession, feed_dir: str, parents: Tables, wh: Warehouse, load_date: dt.date,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Load application events micro-batch by micro-batch with the batch load's rules.

    Each micro-batch is loaded against the rows already stored, with ids continuing from
    the largest one.  A finished batch is recorded under its batch id before the stream
    commits it, so a batch replayed after a crash is recognised and not loaded twice.
    """
    events = read_stream(spark, feed_dir, "application_feed", files_per_batch)
    out = f"{wh.root}/stream_load_applications"

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        step = f"batch-{batch_id:09d}"
        if wh.step_done("stream", step):
            return
        rows = loads.applications_rows(None, parents, feed=loads_feed_order(batch))
        result = loads.load_table(wh, "applications", rows, load_date)
        wh.finish_step("stream", step, str(result.rows_inserted))

    _run(events.writeStream.foreachBatch(load_batch).option("checkpointLocation", f"{out}/_checkpoint")
         .trigger(availableNow=True).start())
    wh.create("applications", loads.SPECS["applications"].schema())
    return wh.read("applications")


def loads_feed_order(batch: DataFrame) -> DataFrame:
    """A micro-batch with repeated deliveries counted once."""
    return batch.dropDuplicates(["feed_row_id"])


def offers_after_interviews(spark: SparkSession, feed_dir: str, wh: Warehouse, days: int = 60) -> DataFrame:
    """Offer and interview deliveries naming the same people and job, the offer within ``days`` of the interview.

    New interviews are joined with the stored offers of the following ``days`` and new offers
    with the stored interviews of the preceding ones, and then stored themselves, so a pair is
    found whichever side arrives first.  A replayed batch finds the same pairs, which count once.
    """
    pairs = "offer_interview_pairs"
    wh.create(pairs, T.StructType.fromDDL("offer_row_id bigint, interview_row_id bigint"))
    keyed = T.StructType.fromDDL("feed_row_id bigint, received_at timestamp_ntz, " + ", ".join(f"{c} string" for c in MATCHED))
    for feed in ("interview_feed", "offer_feed"):
        wh.create(f"keyed_{feed}", keyed)

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(F.col("feed_row_id").alias(f"{name}_row_id"), F.col("received_at").alias(f"{name}_at"), *MATCHED)

    def adding(feed: str) -> Callable[[DataFrame, int], None]:
        def add(batch: DataFrame, batch_id: int) -> None:
            new = batch.select("feed_row_id", "received_at", *(F.upper(c).alias(c) for c in MATCHED))
            if feed == "interview_feed":
                interviews, offers = new, _arrived_between(wh.read("keyed_offer_feed"), batch, after=f"{days} days")
            else:
                interviews, offers = _arrived_between(wh.read("keyed_interview_feed"), batch, before=f"{days} days"), new
            found = side(offers, "offer").join(side(interviews, "interview"), MATCHED).filter(
                F.col("offer_at").between(F.col("interview_at"), F.col("interview_at") + F.expr(f"INTERVAL {days} DAYS")))
            wh.append(pairs, found.select("offer_row_id", "interview_row_id").distinct())
            wh.append(f"keyed_{feed}", new.distinct())
        return add

    for feed in ("interview_feed", "offer_feed"):
        _for_each_batch(read_stream(spark, feed_dir, feed), wh, f"stream_offer_after_interview/{feed}", adding(feed))
    return wh.read(pairs).distinct()
