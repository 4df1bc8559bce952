"""The sixteen table loads: feed rows in, kept rows out, rejected rows quarantined.

Every load follows the same rules.  Repeated deliveries count once.  A row is rejected
when a required value is NULL, a text exceeds its limit once trailing spaces are dropped,
a text date is not a real yyyy-MM-dd date, a declared check fails, or a lookup finds no
stored row or several.  Rejected rows are never stored and block nothing.  A remaining
row is skipped when any of its keys equals (case-sensitively) that of a stored row or of
an earlier kept row, in feed order (``received_at``, ``feed_row_id``).  Kept rows get ids
continuing from the largest stored id, in feed order, and the load date as ``record_ts``.

Each ``*_rows`` function builds the candidate rows of one table: the stored columns,
the feed order and the array of broken rules.  :func:`load_table` applies the shared
steps and appends the result to the warehouse.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.functions.text import (
    generated_email,
    person_birth_key,
    person_key,
    stored_person_birth_key,
    stored_text,
    strict_date,
)
from staffline.operators.conflicts import first_rows, not_stored, settles_early, skip_conflicts
from staffline.operators.defaults import with_defaults
from staffline.operators.ids import assign_ids_counted
from staffline.operators.lookups import chain_status, lookup
from staffline.operators.materialize import materialize, stage_scope
from staffline.operators.rules import REASONS, holds, real_date, reasons, required, resolved, within_limit
from staffline.plans.context import LIES_BY, match_to_applications
from staffline.plans.schema import ALLOWED_SENIORITY, LOAD_ORDER, SPECS, TableSpec
from staffline.sources.feeds import FEED_ORDER, Feeds
from staffline.sources.warehouse import TableChanged, Warehouse

Tables = Callable[[str], DataFrame]
DEFAULT_DOMAIN = "example.com"
QUARANTINE_SUFFIX = "_quarantine"


def lies_together_by(rows: DataFrame) -> list[str]:
    """The columns that rows were joined on last, so that rows equal in them lie together; they are never stored."""
    return [c for c in rows.columns if c.startswith(LIES_BY)]


def _rows(feed: DataFrame, spec: TableSpec, values: dict[str, object], rules: list, extra_order: tuple = ()) -> DataFrame:
    """Select the stored columns (cut to their limits), the order columns and the broken rules."""
    cols = []
    for name in spec.column_names:
        if name == spec.id_col:
            continue
        value = values[name]
        value = F.col(value) if isinstance(value, str) else value
        cols.append(stored_text(value, spec.limits.get(name)).alias(name) if name in spec.limits else value.alias(name))
    order = [F.col(c) for c in FEED_ORDER + list(extra_order) + lies_together_by(feed)]
    return feed.select(*order, *cols, reasons(*rules).alias(REASONS))


# -- lookups shared by several loads -----------------------------------------------------

def with_company(feed: DataFrame, tables: Tables, name_col: str = "company_name") -> DataFrame:
    return lookup(feed, tables("companies"), [(F.upper(F.col(name_col)), F.upper(F.col("company_name")))],
                  "company_id", "company")


def with_seniority(feed: DataFrame, tables: Tables, name_col: str = "seniority_level") -> DataFrame:
    return lookup(feed, tables("seniority_level"), [(F.upper(F.col(name_col)), F.upper(F.col("seniority_level")))],
                  "job_seniority_id", "seniority")


def with_city(feed: DataFrame, tables: Tables, name_col: str = "city") -> DataFrame:
    return lookup(feed, tables("city"), [(F.upper(F.col(name_col)), F.upper(F.col("city")))], "city_id", "city")


def with_recruiter(feed: DataFrame, tables: Tables, first: str, last: str) -> DataFrame:
    return lookup(feed, tables("recruiters"), [(person_key(first, last), person_key("first_name", "last_name"))],
                  "recruiter_id", "recruiter")


def with_candidate(feed: DataFrame, tables: Tables, first: str, last: str, birth: str, key_as: str | None = None) -> DataFrame:
    """The stored candidate whose upper-cased 'first last yyyy-MM-dd' equals the feed's."""
    return lookup(
        feed, tables("candidates"),
        [(person_birth_key(first, last, birth), stored_person_birth_key("first_name", "last_name", "birth_date"))],
        "candidate_id", "candidate", key_as,
    )


def with_job(feed: DataFrame, tables: Tables) -> DataFrame:
    """Company and seniority by name, then the job with both ids and the upper-cased job name.

    A failed step makes the job lookup fail the same way (ambiguity before a miss).
    """
    step = with_seniority(with_company(feed, tables), tables)
    step = lookup(
        step, tables("jobs"),
        [(F.col("company_id"), F.col("company_id")), (F.col("seniority_id"), F.col("job_seniority_id")),
         (F.upper(F.col("job_name")), F.upper(F.col("job_name")))],
        "job_id", "job_only",
    )
    return (
        step.withColumn("job_status", chain_status("company_status", "seniority_status", "job_only_status"))
        .withColumnRenamed("job_only_id", "job_id")
        .drop("job_only_status", "company_id", "company_status", "seniority_id", "seniority_status")
    )


# -- candidate rows per table ------------------------------------------------------------

def recruiters_rows(feeds: Feeds, tables: Tables, domain: str = DEFAULT_DOMAIN) -> DataFrame:
    spec = SPECS["recruiters"]
    f = feeds["recruiter_feed"]
    email = generated_email(stored_text("first_name", 20), stored_text("last_name", 20), domain)
    return _rows(f, spec, {
        "first_name": "first_name", "last_name": "last_name", "email": email,
        "additional_service_provider": "additional_service_provider",
    }, [
        required("first_name"), within_limit("first_name", 20, "first_name"),
        required("last_name"), within_limit("last_name", 20, "last_name"),
        required("additional_service_provider"), within_limit(email, 60, "email"),
    ])


def additional_services_rows(feeds: Feeds, tables: Tables, **_) -> DataFrame:
    spec = SPECS["additional_services"]
    f = feeds["service_feed"]
    price = F.col("price")
    return _rows(f, spec, {
        "service_name": "service_name", "description": "description",
        "price": F.when(price.between(-32768, 32767), price).cast("smallint"),
    }, [
        required("service_name"), within_limit("service_name", 40, "service_name"), required("description"),
        required("price"), holds("price_not_above_0", price > 0),
        holds("price_out_of_smallint_range", price.between(-32768, 32767)),
    ])


def country_rows(feeds: Feeds, tables: Tables, **_) -> DataFrame:
    f = feeds["place_feed"]
    return _rows(f, SPECS["country"], {"country": "country"},
                 [required("country"), within_limit("country", 100, "country")])


def city_rows(feeds: Feeds, tables: Tables, **_) -> DataFrame:
    f = lookup(feeds["place_feed"], tables("country"), [(F.upper(F.col("country")), F.upper(F.col("country")))],
               "country_id", "country")
    return _rows(f, SPECS["city"], {"city": "city", "country_id": "country_id"},
                 [required("city"), within_limit("city", 100, "city"), resolved("country")])


def candidates_rows(feeds: Feeds, tables: Tables, **_) -> DataFrame:
    f = with_city(feeds.without("candidate_feed", "education", "skills", "experience"), tables)
    return _rows(f, SPECS["candidates"], {
        "first_name": "first_name", "last_name": "last_name", "birth_date": strict_date("birth_date"),
        "phone": "phone", "email": "email", "city_id": "city_id",
    }, [
        required("first_name"), within_limit("first_name", 20, "first_name"),
        required("last_name"), within_limit("last_name", 20, "last_name"),
        required("birth_date"), real_date("birth_date"),
        required("phone"), within_limit("phone", 12, "phone"),
        required("email"), within_limit("email", 60, "email"),
        resolved("city"),
    ])


def candidate_details_rows(feeds: Feeds, tables: Tables, **_) -> DataFrame:
    f = with_candidate(feeds["candidate_feed"], tables, "first_name", "last_name", "birth_date", LIES_BY)
    return _rows(f, SPECS["candidate_details"], {
        "candidate_id": "candidate_id", "education": "education", "skills": "skills", "experience": "experience",
    }, [
        resolved("candidate"), required("education"), within_limit("education", 100, "education"),
        required("skills"), within_limit("skills", 200, "skills"), within_limit("experience", 200, "experience"),
    ])


def candidate_service_recruiter_rows(feeds: Feeds, tables: Tables, **_) -> DataFrame:
    f = lookup(feeds["service_orders"], tables("additional_services"),
               [(F.upper(F.col("service_name")), F.upper(F.col("service_name")))], "service_id", "service")
    f = with_recruiter(f, tables, "recruiter_first_name", "recruiter_last_name")
    f = with_candidate(f, tables, "candidate_first_name", "candidate_last_name", "candidate_birth_date", LIES_BY)
    return _rows(f, SPECS["candidate_service_recruiter"], {
        "service_id": "service_id", "recruiter_id": "recruiter_id", "candidate_id": "candidate_id",
    }, [resolved("service"), resolved("recruiter"), resolved("candidate")])


def companies_rows(feeds: Feeds, tables: Tables, **_) -> DataFrame:
    return _rows(feeds["company_feed"], SPECS["companies"], {"company_name": "company_name"},
                 [required("company_name"), within_limit("company_name", 200, "company_name")])


def seniority_level_rows(feeds: Feeds, tables: Tables, **_) -> DataFrame:
    f = feeds.code_values("seniority_level")
    return _rows(f, SPECS["seniority_level"], {"seniority_level": "code_value"}, [
        required("code_value", "seniority_level"), within_limit("code_value", 20, "seniority_level"),
        holds("seniority_level_not_allowed", F.col("code_value").isin(*ALLOWED_SENIORITY)),
    ])


def job_category_rows(feeds: Feeds, tables: Tables, **_) -> DataFrame:
    f = feeds.code_values("job_category")
    return _rows(f, SPECS["job_category"], {"job_category_name": "code_value"}, [
        required("code_value", "job_category_name"), within_limit("code_value", 100, "job_category_name"),
    ])


def application_status_rows(feeds: Feeds, tables: Tables, **_) -> DataFrame:
    f = feeds.code_values("application_status")
    return _rows(f, SPECS["application_status"], {"status_name": "code_value"}, [
        required("code_value", "status_name"), within_limit("code_value", 50, "status_name"),
    ])


def jobs_rows(feeds: Feeds, tables: Tables, **_) -> DataFrame:
    f = with_company(feeds.without("job_postings", "description", "requirements", "compensation"), tables)
    f = with_recruiter(f, tables, "recruiter_first_name", "recruiter_last_name")
    f = lookup(f, tables("job_category"), [(F.upper(F.col("job_category")), F.upper(F.col("job_category_name")))],
               "job_category_id", "category")
    f = with_seniority(f, tables)
    f = with_city(f, tables)
    start, end = strict_date("valid_from"), strict_date("valid_till")
    return _rows(f, SPECS["jobs"], {
        "company_id": "company_id", "recruiter_id": "recruiter_id", "job_category_id": "category_id",
        "job_name": "job_name", "job_seniority_id": "seniority_id", "valid_from": start, "valid_till": end,
        "city_id": "city_id",
    }, [
        resolved("company"), resolved("recruiter"), resolved("category"), resolved("seniority"), resolved("city"),
        required("job_name"), within_limit("job_name", 200, "job_name"),
        required("valid_from"), real_date("valid_from"), required("valid_till"), real_date("valid_till"),
        holds("valid_from_not_after_2000_01_01", start > F.lit(dt.date(2000, 1, 1))),
        holds("valid_till_not_after_valid_from", end > start),
    ])


def job_details_rows(feeds: Feeds, tables: Tables, **_) -> DataFrame:
    f = with_job(feeds["job_postings"], tables)
    return _rows(f, SPECS["job_details"], {
        "job_id": "job_id", "description": "description", "requirements": "requirements",
        "compensation": "compensation",
    }, [
        resolved("job"), required("description"), required("requirements"),
        required("compensation"), within_limit("compensation", 20, "compensation"),
    ])


def application_lookups(feed: DataFrame, tables: Tables) -> DataFrame:
    """Candidate, job and status of each application event, with their lookup outcomes."""
    # Candidates come last: an application's events then lie together, and its first one is found without another shuffle.
    f = lookup(feed, tables("application_status"), [(F.upper(F.col("status_name")), F.upper(F.col("status_name")))],
               "application_status_id", "status")
    return with_candidate(with_job(f, tables), tables, "candidate_first_name", "candidate_last_name", "candidate_birth_date", LIES_BY)


def applications_rows(feeds: Feeds, tables: Tables, feed: DataFrame | None = None,
                      load_time: dt.datetime | None = None, **_) -> DataFrame:
    """Candidate application rows; a feed without ``application_date`` gets the load time."""
    feed = feeds["application_feed"] if feed is None else feed
    if load_time is not None:
        feed = with_defaults(feed, {"application_date": F.lit(load_time).cast("timestamp_ntz")})
    f = application_lookups(feed, tables)
    return _rows(f, SPECS["applications"], {
        "candidate_id": "candidate_id", "job_id": "job_id", "application_date": "application_date",
        "application_status": "status_id",
    }, [resolved("candidate"), resolved("job"), resolved("status"), required("application_date")])


def interviews_rows(feeds: Feeds, tables: Tables, **_) -> DataFrame:
    f = match_to_applications(feeds["interview_feed"], tables)
    return _rows(f, SPECS["interviews"], {
        "recruiter_id": F.col("ctx_recruiter_id").cast("int"), "application_id": "ctx_application_id",
        "interview_date": strict_date("interview_date"), "results": "results",
    }, [required("interview_date"), real_date("interview_date"), required("results")],
        extra_order=("ctx_application_id",))


def offers_rows(feeds: Feeds, tables: Tables, **_) -> DataFrame:
    interviews = tables("interviews").select(F.col("interview_id").alias("ctx_interview_id"), F.col("application_id").alias("ctx_application_id"))
    f = match_to_applications(feeds["offer_feed"], tables)
    f = f.drop(*lies_together_by(f)).join(interviews, "ctx_application_id").withColumn(LIES_BY, F.col("ctx_application_id"))
    pay = F.col("final_compensation")
    return _rows(f, SPECS["offers"], {
        "interview_id": "ctx_interview_id", "final_compensation": F.when(pay.between(-32768, 32767), pay).cast("smallint"),
        "description": "description", "valid_till": strict_date("valid_till"),
    }, [
        required("final_compensation"), holds("final_compensation_not_above_500", pay > 500),
        holds("final_compensation_out_of_smallint_range", pay.between(-32768, 32767)),
        required("description"), required("valid_till"), real_date("valid_till"),
    ], extra_order=("ctx_interview_id",))


ROW_BUILDERS: dict[str, Callable[..., DataFrame]] = {
    "recruiters": recruiters_rows,
    "additional_services": additional_services_rows,
    "country": country_rows,
    "city": city_rows,
    "candidates": candidates_rows,
    "candidate_details": candidate_details_rows,
    "candidate_service_recruiter": candidate_service_recruiter_rows,
    "companies": companies_rows,
    "seniority_level": seniority_level_rows,
    "job_category": job_category_rows,
    "application_status": application_status_rows,
    "jobs": jobs_rows,
    "job_details": job_details_rows,
    "applications": applications_rows,
    "interviews": interviews_rows,
    "offers": offers_rows,
}
assert list(ROW_BUILDERS) == LOAD_ORDER

_CONTEXT_PARENTS = ("applications", "jobs", "recruiters", "companies", "seniority_level", "candidates")

# The stored tables each load reads (its lookups and match contexts).
DEPENDS_ON: dict[str, tuple[str, ...]] = {
    "recruiters": (), "additional_services": (), "country": (), "companies": (), "seniority_level": (),
    "job_category": (), "application_status": (),
    "city": ("country",),
    "candidates": ("city",),
    "candidate_details": ("candidates",),
    "candidate_service_recruiter": ("additional_services", "recruiters", "candidates"),
    "jobs": ("companies", "recruiters", "job_category", "seniority_level", "city"),
    "job_details": ("companies", "seniority_level", "jobs"),
    "applications": ("candidates", "companies", "seniority_level", "jobs", "application_status"),
    "interviews": _CONTEXT_PARENTS,
    "offers": ("interviews",) + _CONTEXT_PARENTS,
}


# -- the shared load steps ---------------------------------------------------------------

@dataclass
class LoadResult:
    """What one load did: the rows it stored (read back from the committed batch),
    the rejected deliveries with their broken rules, and how many rows it inserted."""

    table: str
    kept: DataFrame
    rejected: DataFrame
    rows_inserted: int


def order_columns(rows: DataFrame) -> list[str]:
    """The total order of candidate rows: feed order, then (for interviews and offers, where
    one delivery can match several stored parents) the matched parent's id."""
    return [c for c in rows.columns if c in FEED_ORDER or c.startswith("ctx_")]


def accepted_and_rejected(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split candidate rows into those breaking no rule (rule column dropped) and the rest."""
    ok = rows.filter(F.size(REASONS) == 0).drop(REASONS)
    bad = rows.filter(F.size(REASONS) > 0)
    return ok, bad


def new_rows(spec: TableSpec, rows: DataFrame, stored: DataFrame | None, load_date: dt.date | None,
             after: int = 0, settled: bool = False) -> tuple[DataFrame, int]:
    """The kept rows of a candidate batch, numbered and stamped, checkpointed; and their count.

    ``settled`` rows clash with stored rows only, no longer with each other.
    """
    order = order_columns(rows)
    ok, _ = accepted_and_rejected(rows)
    kept = not_stored(ok, stored, spec.keys[0]) if settled else skip_conflicts(ok, stored, spec.keys, order)
    if spec.id_col:
        kept, count = assign_ids_counted(kept, order, spec.id_col, spec.id_type(), after)
    else:
        kept = materialize(kept)
        count = None
    if load_date is not None:
        kept = kept.withColumn("record_ts", F.lit(load_date))
    schema = spec.schema(with_record_ts=load_date is not None)
    kept = kept.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields], *order)
    count = kept.count() if count is None else count
    return kept, count


def max_id(stored: DataFrame, id_col: str) -> int:
    value = stored.agg(F.max(id_col)).first()[0]
    return int(value) if value is not None else 0


def load_table(wh: Warehouse, table: str, rows: DataFrame, load_date: dt.date | None, run: str = "") -> LoadResult:
    """Create the table if absent, append the kept rows and quarantine the rejected ones.

    ``rows`` may hold repeated deliveries; each is stored, or quarantined, once.
    The candidate rows feed both the kept rows and the quarantine, so their lookups are
    computed once into a staging folder.  Where a table has one key, only the first
    of the rows with the same key is staged, unless finding it so early would shuffle long texts.  The rejected rows (with every rule they break)
    are appended to the table's quarantine; the staging folder and the intermediate stages
    of conflict skipping are removed once the kept rows are committed.  The committed batch
    carries the name of its ``run`` and its number of rows.  If another load adds to the table
    meanwhile, keys and ids are settled anew against what it stored.
    """
    spec = SPECS[table]
    schema = spec.schema(with_record_ts=load_date is not None)
    wh.create(table, schema)
    qname = table + QUARANTINE_SUFFIX
    lies_by = lies_together_by(rows)
    order = order_columns(rows)
    settled = settles_early(rows, spec.keys, order, REASONS, lies_by)
    rows = first_rows(rows, spec.keys[0], order, REASONS, lies_by) if settled else rows.drop(*lies_by)
    wh.create(qname, rows.schema)
    with stage_scope(wh.spark):
        staged = materialize(rows)
        _, bad = accepted_and_rejected(staged)
        rejected_batch = wh.append(qname, bad if settled else bad.distinct())
        batch = None
        while batch is None:
            seen = wh.batches(table)
            stored = wh.read(table, seen) if seen else None
            after = max_id(stored, spec.id_col) if spec.id_col and seen else 0
            kept, count = new_rows(spec, staged, stored, load_date, after, settled)
            if not count:
                break
            try:
                batch = wh.append(table, kept, f"{run} {count}", seen)
            except TableChanged:
                continue
    rejected = wh.spark.read.schema(rows.schema).parquet(rejected_batch).select(
        F.lit(table).alias("table_name"), "feed_row_id", F.col(REASONS).alias("reasons")).distinct()
    kept_back = wh.spark.read.schema(schema).parquet(batch) if count else wh.spark.createDataFrame([], schema)
    return LoadResult(table, kept_back, rejected, count)


def quarantined(wh: Warehouse, table: str) -> DataFrame:
    """Rejected rows of every load of ``table`` into ``wh``: delivery id and broken rules."""
    qname = table + QUARANTINE_SUFFIX
    if not wh.exists(qname):
        return wh.spark.createDataFrame([], "table_name string, feed_row_id bigint, reasons array<string>")
    staged = wh.read(qname)
    return staged.filter(F.size(REASONS) > 0).select(
        F.lit(table).alias("table_name"), "feed_row_id", F.col(REASONS).alias("reasons")).distinct()


def warehouse_tables(wh: Warehouse) -> Tables:
    return lambda name: wh.read(name)


def load_all(
    wh: Warehouse,
    feeds: Feeds,
    load_date: dt.date | None,
    domain: str = DEFAULT_DOMAIN,
    run: str | None = None,
    stop_after: str | None = None,
    workers: int = 4,
) -> dict[str, int]:
    """Load all sixteen tables, each after the tables it reads; returns rows inserted per table.

    Tables whose parents are all written load concurrently (Spark runs jobs from several
    threads side by side); a table never starts before its parents are complete.  With
    ``run`` set, each finished table is recorded under that run name, and a restart with
    the same name skips the finished tables.  A table interrupted during its write left
    only an invisible batch, so loading it again stores exactly the rows, and ids, of an
    uninterrupted run.  ``stop_after`` loads sequentially up to that table and stops.
    """
    tables = warehouse_tables(wh)
    feeds = feeds.with_copies()
    inserted: dict[str, int] = {}

    def one(table: str) -> int:
        if run and wh.step_done(run, table):
            return int(wh.step_note(run, table) or 0)
        rows = ROW_BUILDERS[table](feeds, tables, domain=domain)
        inserted = load_table(wh, table, rows, load_date, run or "").rows_inserted
        if run:
            # Includes what this run stored before it was stopped.
            notes = [note.split(" ") for note in wh.notes(table)]
            inserted = sum(int(rows) for name, rows in notes if name == run)
            wh.finish_step(run, table, str(inserted))
        return inserted

    if stop_after is not None or workers <= 1:
        for table in LOAD_ORDER:
            inserted[table] = one(table)
            if stop_after == table:
                break
        return inserted

    from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait

    pending = list(LOAD_ORDER)
    running = {}
    with ThreadPoolExecutor(max_workers=workers) as pool:
        while pending or running:
            ready = [t for t in pending if all(p in inserted for p in DEPENDS_ON[t])]
            for t in ready:
                pending.remove(t)
                running[pool.submit(one, t)] = t
            done, _ = wait(list(running), return_when=FIRST_COMPLETED)
            for fut in done:
                inserted[running.pop(fut)] = fut.result()
    return {t: inserted[t] for t in LOAD_ORDER}
