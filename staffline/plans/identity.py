"""Who is who: registrations that belong together, clashing keys, reposts and contact updates."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.functions.text import stored_text
from staffline.operators.components import connected_groups
from staffline.operators.conflicts import ORDER, first_order_per_key, with_order
from staffline.operators.materialize import materialize
from staffline.plans import loads
from staffline.sources.feeds import FEED_ORDER, Feeds
from staffline.sources.warehouse import Warehouse

Tables = Callable[[str], DataFrame]


def candidate_identity_groups(feeds: Feeds) -> DataFrame:
    """Group registrations linked by phone (trailing spaces dropped), e-mail or name with birth date (any case)."""
    f = feeds.raw("candidate_feed")  # repeated deliveries give equal links, which count once
    keys = F.array_compact(F.array(
        F.when(F.col("phone").isNotNull(), F.concat(F.lit("p:"), F.rtrim("phone"))),
        F.when(F.col("email").isNotNull(), F.concat(F.lit("e:"), F.upper("email"))),
        F.when(
            F.col("first_name").isNotNull() & F.col("last_name").isNotNull() & F.col("birth_date").isNotNull(),
            F.concat(F.lit("n:"), F.to_json(F.array(F.upper("first_name"), F.upper("last_name"), F.upper("birth_date"))))),
    ))
    rows = f.select(F.col("feed_row_id").alias("node"), keys.alias("_keys"))
    # A row without keys links to nothing; its own id stands in as a key so it is its own group.
    edges = rows.select("node", F.explode(
        F.when(F.size("_keys") > 0, F.col("_keys")).otherwise(F.array(F.concat(F.lit("self:"), F.col("node").cast("string"))))
    ).alias("key"))
    groups = connected_groups(edges)
    return groups.select(F.col("node").alias("feed_row_id"), F.col("label").alias("group_id"))


def _skipped(rows: DataFrame, key: list[str]) -> DataFrame:
    """Rows that pass every rule but lose their single key to an earlier row."""
    ok, _ = loads.accepted_and_rejected(rows)
    ordered = with_order(ok, loads.order_columns(rows))
    return ordered.join(first_order_per_key(ordered, key).select(ORDER), ORDER, "left_anti").drop(ORDER)


def recruiter_email_clashes(feeds: Feeds, tables: Tables, domain: str = loads.DEFAULT_DOMAIN) -> DataFrame:
    """Recruiter feed rows skipped because an earlier kept recruiter has the same generated e-mail."""
    skipped = _skipped(loads.recruiters_rows(feeds, tables, domain=domain), ["email"]).select("feed_row_id", "email")
    raw = feeds["recruiter_feed"].select("feed_row_id", "first_name", "last_name")
    kept = tables("recruiters").select("email", F.col("recruiter_id").alias("kept_recruiter_id"))
    return skipped.join(raw, "feed_row_id").join(kept, "email", "left").select(
        "feed_row_id", "first_name", "last_name", "email", "kept_recruiter_id")


def reposted_jobs(feeds: Feeds, tables: Tables) -> DataFrame:
    """Postings that pass every job rule but repeat the key of a stored job."""
    key = ["company_id", "job_name", "job_seniority_id"]
    skipped = _skipped(loads.jobs_rows(feeds, tables), key).select("feed_row_id", *key, "valid_from", "valid_till")
    stored = tables("jobs").select(*key, "job_id", F.col("valid_from").alias("_from"), F.col("valid_till").alias("_till"))
    return skipped.join(stored, key).select(
        "feed_row_id", "job_id", "valid_from", "valid_till",
        ((F.col("valid_from") == F.col("_from")) & (F.col("valid_till") == F.col("_till"))).alias("same_period"))


def latest_candidate_contacts(feeds: Feeds, tables: Tables) -> DataFrame:
    """Each stored candidate's newest valid phone and e-mail from the registration feed."""
    f = loads.with_candidate(feeds["candidate_feed"], tables, "first_name", "last_name", "birth_date")
    valid = (
        f.filter(F.col("candidate_status").isNull() & F.col("phone").isNotNull() & F.col("email").isNotNull()
                 & (F.length(F.rtrim("phone")) <= 12) & (F.length(F.rtrim("email")) <= 60))
        .select("candidate_id", *FEED_ORDER, stored_text("phone", 12).alias("phone"),
                stored_text("email", 60).alias("email"))
    )
    last = valid.groupBy("candidate_id").agg(
        F.max_by(F.struct("phone", "email"), F.struct(*FEED_ORDER)).alias("_last"))
    stored = tables("candidates").select("candidate_id", F.col("phone").alias("_phone"), F.col("email").alias("_email"))
    out = stored.join(last, "candidate_id", "left").select(
        "candidate_id", F.coalesce("_last.phone", "_phone").alias("phone"),
        F.coalesce("_last.email", "_email").alias("email"), "_phone", "_email")
    return out.select("candidate_id", "phone", "email",
                      ((F.col("phone") != F.col("_phone")) | (F.col("email") != F.col("_email"))).alias("changed"))


def upsert_candidate_contacts(wh: Warehouse, feeds: Feeds) -> DataFrame:
    """Write the newest contacts into the stored candidates table; a repeat run changes nothing."""
    tables = loads.warehouse_tables(wh)
    contacts = materialize(latest_candidate_contacts(feeds, tables))
    updated = tables("candidates").drop("phone", "email").join(
        contacts.select("candidate_id", "phone", "email"), "candidate_id")
    wh.replace("candidates", materialize(updated))
    return contacts


def strict_load_code_values(wh: Warehouse, feeds: Feeds, load_date: dt.date) -> tuple[DataFrame, dict[str, int]]:
    """Load the three code tables all-or-nothing; returns the stored rows and rejections per failed table.

    The rejected rows of a failed table, with the rules they break, go to its quarantine.
    """
    tables = loads.warehouse_tables(wh)
    names = {"seniority_level": ("job_seniority_id", "seniority_level"),
             "job_category": ("job_category_id", "job_category_name"),
             "application_status": ("application_status_id", "status_name")}
    failed: dict[str, int] = {}
    parts = []
    for table, (id_col, name_col) in names.items():
        rows = loads.ROW_BUILDERS[table](feeds, tables)
        _, bad = loads.accepted_and_rejected(rows)
        rejected = bad.count()
        wh.create(table, loads.SPECS[table].schema())
        if rejected:
            failed[table] = rejected
            wh.create(table + loads.QUARANTINE_SUFFIX, rows.schema)
            wh.append(table + loads.QUARANTINE_SUFFIX, bad)
        else:
            loads.load_table(wh, table, rows, load_date)
        parts.append(wh.read(table).select(F.lit(table).alias("table_name"), F.col(id_col).cast("smallint").alias("id"),
                                           F.col(name_col).alias("name")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out, failed
