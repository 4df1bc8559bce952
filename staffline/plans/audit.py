"""Audits of stored tables and of what the loads rejected.

Spark's Parquet tables enforce none of the declared rules, so these checks restate
them as table-wide queries that return one row per violation.  On tables written by
the loads every audit comes back empty.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffline.functions.text import person_key, stored_person_birth_key
from staffline.operators.materialize import materialize
from staffline.plans import loads
from staffline.plans.schema import LOAD_ORDER, SPECS, TableSpec
from staffline.sources.feeds import Feeds
from staffline.sources.warehouse import Warehouse

Tables = Callable[[str], DataFrame]
VIOLATION_COLUMNS = ["table_name", "rule", "row_key"]


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _key_text(cols) -> Column:
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in cols])


def _all_present(cols) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def _row_rules(spec: TableSpec, df: DataFrame) -> DataFrame:
    """Rules a single row can break (NULLs, lengths, checks), found in one scan of the table."""
    pk = list(spec.primary_key)
    rules = [F.when(~_all_present(pk), F.lit("primary_key_null"))]
    rules += [F.when(F.col(c).isNull(), F.lit(f"not_null_{c}"))
              for c in spec.column_names + ["record_ts"] if c not in spec.nullable and c in df.columns]
    rules += [F.when(F.length(c) > n, F.lit(f"max_length_{c}")) for c, n in spec.limits.items()]
    rules += [F.when(~F.expr(predicate), F.lit(rule)) for rule, predicate in spec.checks]
    return df.select(F.lit(spec.name).alias("table_name"), F.explode(F.array_compact(F.array(*rules))).alias("rule"),
                     _key_text(pk).alias("row_key"))


def _duplicate_keys(spec: TableSpec, df: DataFrame) -> DataFrame:
    """Values of the primary key, unique keys and one-to-one columns held by several rows.

    Counting hashes of the values finds the few that may repeat; only those are compared whole.
    """
    pk = list(spec.primary_key)
    groups = [("primary_key_unique", pk)]
    groups += [("unique_" + "_".join(k), list(k)) for k in spec.keys if list(k) != pk]
    groups += [(f"one_to_one_{c}", [c]) for c in spec.one_to_one]
    keyed = F.array_compact(F.array(*[
        F.when(_all_present(cols), F.struct(F.lit(rule).alias("rule"), _key_text(cols).alias("row_key"),
                                            F.to_json(F.array(*[F.col(c).cast("string") for c in cols])).alias("exact")))
        for rule, cols in groups
    ]))
    exploded = df.select(F.explode(keyed).alias("_k")).select("_k.*", F.xxhash64("_k.rule", "_k.exact").alias("_hash"))
    repeated = materialize(exploded.groupBy("_hash").count().filter(F.col("count") > 1).select("_hash"))
    return exploded.join(repeated, "_hash", "left_semi").groupBy("rule", "row_key", "exact").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).select(
        F.lit(spec.name).alias("table_name"), "rule", "row_key")


def _orphans(tables: Tables) -> list[DataFrame]:
    """Foreign-key values missing from their parent: one anti-join per parent table."""
    by_parent: dict[str, list[DataFrame]] = {}
    for name in LOAD_ORDER:
        spec = SPECS[name]
        for c, parent, parent_col in spec.foreign_keys:
            child = tables(name).filter(F.col(c).isNotNull()).select(
                F.lit(name).alias("table_name"), F.lit(f"foreign_key_{c}").alias("rule"),
                _key_text(spec.primary_key).alias("row_key"), F.col(c).cast("long").alias("_v"))
            by_parent.setdefault(f"{parent}.{parent_col}", []).append(child)
    out = []
    for ref, children in by_parent.items():
        parent, parent_col = ref.split(".")
        keys = tables(parent).select(F.col(parent_col).cast("long").alias("_v"))
        out.append(_union(children).join(keys, "_v", "left_anti").select(*VIOLATION_COLUMNS))
    return out


def audit_table(spec: TableSpec, tables: Tables) -> list[DataFrame]:
    """Violations of one table's own rules (foreign keys are checked across tables)."""
    df = tables(spec.name)
    return [_row_rules(spec, df), _duplicate_keys(spec, df)]


def stored_table_audit(tables: Tables) -> DataFrame:
    """Every violation of the declared rules across the sixteen tables; empty after a correct load."""
    parts = [part for name in LOAD_ORDER for part in audit_table(SPECS[name], tables)]
    return _union(parts + _orphans(tables))


def audit_record_ts(tables: Tables) -> DataFrame:
    """``record_ts`` of every row of all sixteen tables, repeats kept (16 pruned scans, no shuffle)."""
    return _union([tables(name).select("record_ts") for name in LOAD_ORDER])


def add_record_ts(wh: Warehouse, load_date: dt.date) -> dict[str, bool]:
    """Add a required ``record_ts`` filled with the load date to every table lacking it.

    The table is rewritten as a new generation, so every reader of the files sees the
    column; tables that already have it are left untouched.
    """
    changed = {}
    for name in LOAD_ORDER:
        schema = wh.schema(name)
        if "record_ts" in schema.fieldNames():
            changed[name] = False
            continue
        new_schema = SPECS[name].schema(with_record_ts=True)
        wh.replace(name, wh.read(name).withColumn("record_ts", F.lit(load_date)), new_schema)
        changed[name] = True
    return changed


def record_ts_summary(tables: Tables) -> DataFrame:
    return _union([
        tables(name).agg(F.count(F.lit(1)).alias("rows"), F.min("record_ts").alias("record_ts_min"),
                         F.max("record_ts").alias("record_ts_max")).select(F.lit(name).alias("table_name"), "*")
        for name in LOAD_ORDER
    ])


def lookup_names() -> dict[str, Column]:
    """The upper-cased name each table is looked up by."""
    return {
        "country": F.upper(F.col("country")),
        "city": F.upper(F.col("city")),
        "companies": F.upper(F.col("company_name")),
        "seniority_level": F.upper(F.col("seniority_level")),
        "job_category": F.upper(F.col("job_category_name")),
        "application_status": F.upper(F.col("status_name")),
        "recruiters": person_key("first_name", "last_name"),
        "candidates": stored_person_birth_key("first_name", "last_name", "birth_date"),
    }


def ambiguous_lookup_names(tables: Tables) -> DataFrame:
    """Stored names that several rows share once upper-cased, so lookups by them fail."""
    return _union([
        tables(t).select(F.lit(t).alias("table_name"), name.alias("name_upper"))
        .groupBy("table_name", "name_upper").agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1)
        for t, name in lookup_names().items()
    ])


def _outcomes(df: DataFrame, table: str, refs: dict[str, str]) -> DataFrame:
    found = F.array_compact(F.array(*[
        F.when(F.col(status).isNotNull(), F.struct(F.lit(ref).alias("reference"), F.col(status).alias("outcome")))
        for ref, status in refs.items()
    ]))
    return df.select(F.lit(table).alias("table_name"), "feed_row_id", F.explode(found).alias("_o")).select(
        "table_name", "feed_row_id", "_o.reference", "_o.outcome")


def unresolved_references(feeds: Feeds, tables: Tables) -> DataFrame:
    """Fact feed rows whose named parent resolves to no stored row or to several."""
    posts = loads.with_company(feeds.without("job_postings", "description", "requirements"), tables)
    posts = loads.with_recruiter(posts, tables, "recruiter_first_name", "recruiter_last_name")
    posts = loads.lookup(posts, tables("job_category"),
                         [(F.upper(F.col("job_category")), F.upper(F.col("job_category_name")))],
                         "job_category_id", "category")
    posts = loads.with_city(loads.with_seniority(posts, tables), tables)
    cands = loads.with_city(feeds.without("candidate_feed", "education", "skills", "experience"), tables)
    orders = loads.lookup(feeds["service_orders"], tables("additional_services"),
                          [(F.upper(F.col("service_name")), F.upper(F.col("service_name")))], "service_id", "service")
    orders = loads.with_recruiter(orders, tables, "recruiter_first_name", "recruiter_last_name")
    orders = loads.with_candidate(orders, tables, "candidate_first_name", "candidate_last_name", "candidate_birth_date")
    apps = loads.application_lookups(feeds["application_feed"], tables)
    return _union([
        _outcomes(posts, "job_postings", {"company": "company_status", "recruiter": "recruiter_status",
                                          "category": "category_status", "seniority": "seniority_status",
                                          "city": "city_status"}),
        _outcomes(cands, "candidate_feed", {"city": "city_status"}),
        _outcomes(orders, "service_orders", {"service": "service_status", "recruiter": "recruiter_status",
                                             "candidate": "candidate_status"}),
        _outcomes(apps, "application_feed", {"candidate": "candidate_status", "job": "job_status",
                                             "status": "status_status"}),
    ])


def quarantine_applications(feeds: Feeds, tables: Tables) -> DataFrame:
    """Application feed rows the load rejects, with every rule they break (sorted)."""
    rows = loads.applications_rows(feeds.with_copies(), tables)
    _, bad = loads.accepted_and_rejected(rows)
    return bad.select("feed_row_id", F.col(loads.REASONS).alias("reasons")).distinct()


def rejection_summary(wh: Warehouse) -> DataFrame:
    """Rejected feed rows per target table and broken rule, from the loads' quarantine."""
    rejected = _union([loads.quarantined(wh, name) for name in LOAD_ORDER])
    exploded = rejected.select("table_name", "feed_row_id", F.explode("reasons").alias("rule"))
    return exploded.groupBy("table_name", "rule").agg(F.countDistinct("feed_row_id").alias("rows"))
