"""Deleting the personal data of candidates who have been inactive for long."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.functions.text import person_birth_key, stored_person_birth_key
from staffline.operators.materialize import materialize, stage_scope
from staffline.sources.feeds import Feeds
from staffline.sources.warehouse import Warehouse

# Everything stored about a candidate, each table with the column and the table that its rows belong to.
OWNED = {
    "candidates": None,
    "candidate_details": ("candidate_id", "candidates"),
    "candidate_service_recruiter": ("candidate_id", "candidates"),
    "applications": ("candidate_id", "candidates"),
    "interviews": ("application_id", "applications"),
    "offers": ("interview_id", "interviews"),
}


def active_candidates(wh: Warehouse, feeds: Feeds, since: dt.date) -> DataFrame:
    """(candidate_id) of those who applied, were interviewed or registered on or after ``since``.

    A registration counts for every stored candidate with its name, in any letter case, and birth date.
    """
    day = F.lit(since)
    applications = wh.read("applications")
    applied = applications.filter(F.to_date("application_date") >= day).select("candidate_id")
    interviewed = (wh.read("interviews").filter(F.col("interview_date") >= day)
                   .join(applications, "application_id").select("candidate_id"))
    registered = feeds.raw("candidate_feed").filter(F.to_date("received_at") >= day).select(
        person_birth_key("first_name", "last_name", "birth_date").alias("_person"))
    named = wh.read("candidates").withColumn("_person", stored_person_birth_key("first_name", "last_name", "birth_date")).join(
        registered, "_person", "left_semi").select("candidate_id")
    return applied.unionByName(interviewed).unionByName(named).distinct()


def purge_inactive_candidates(wh: Warehouse, feeds: Feeds, since: dt.date) -> dict[str, tuple[int, int]]:
    """Delete candidates without activity since a date, and all that belongs to them; rows deleted and kept per table.

    The six tables change in one commit, so at no point does a row refer to one that is gone.
    """
    before = {table: wh.read(table).count() for table in OWNED}
    with stage_scope(wh.spark):
        active = materialize(active_candidates(wh, feeds, since))
        kept = {"candidates": wh.read("candidates").join(active, "candidate_id", "left_semi")}
        if kept["candidates"].count() < before["candidates"]:
            for table, owner in list(OWNED.items())[1:]:
                key, parent = owner
                kept[table] = wh.read(table).join(kept[parent].select(key), key, "left_semi")
            wh.replace_together(kept)
    after = {table: wh.read(table).count() for table in OWNED}
    return {table: (before[table] - after[table], after[table]) for table in OWNED}
