"""Status history, identity groups and audits against brute-force versions on sf0.001."""

import collections
import datetime as dt

import pandas as pd

import sequential_model as sm
from helpers import make_feeds
from staffline.plans import audit, history, identity
from staffline.plans.schema import SPECS
from staffline.sources.feeds import Feeds


def test_identity_groups_match_union_find(spark, small_dir):
    rows = sm.read(small_dir, "candidate_feed")
    parent = {r["feed_row_id"]: r["feed_row_id"] for r in rows}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    owner = {}
    for r in rows:
        keys = []
        if r["phone"] is not None:
            keys.append(("p", r["phone"].rstrip(" ")))
        if r["email"] is not None:
            keys.append(("e", r["email"].upper()))
        if None not in (r["first_name"], r["last_name"], r["birth_date"]):
            keys.append(("n", r["first_name"].upper(), r["last_name"].upper(), r["birth_date"].upper()))
        for k in keys:
            if k in owner:
                a, b = root(owner[k]), root(r["feed_row_id"])
                parent[max(a, b)] = min(a, b)
            else:
                owner[k] = r["feed_row_id"]
    groups = collections.defaultdict(list)
    for rid in parent:
        groups[root(rid)].append(rid)
    expected = {(rid, min(members)) for members in groups.values() for rid in members}
    got = {(r.feed_row_id, r.group_id) for r in identity.candidate_identity_groups(Feeds(spark, small_dir)).collect()}
    assert got == expected


def test_names_without_one_match_are_reported(spark):
    # Invented rows: two companies that differ in case only, and a feed that names them and unknown parents.
    companies = spark.createDataFrame([(1, "Acme"), (2, "ACME"), (3, "Other")], "company_id int, company_name string")

    def tables(name):
        return companies if name == "companies" else spark.createDataFrame([], SPECS[name].schema())

    assert [tuple(r) for r in audit.ambiguous_lookup_names(tables).collect()] == [("companies", "ACME", 2)]
    job = {"company_name": "acme", "job_name": "clerk", "seniority_level": "junior"}
    person = {"candidate_first_name": "Ann", "candidate_last_name": "Bee", "candidate_birth_date": "1990-01-01"}
    feeds = make_feeds(
        spark, job_postings=[job | {"job_category": "office", "city": "Nowhere"}], candidate_feed=[{"city": "Nowhere"}],
        service_orders=[person | {"service_name": "coaching"}], application_feed=[person | job | {"status_name": "new"}])
    found = {(r.table_name, r.reference): r.outcome for r in audit.unresolved_references(feeds, tables).collect()}
    missing = [("job_postings", x) for x in ("recruiter", "category", "seniority", "city")] + [("candidate_feed", "city")]
    missing += [("service_orders", x) for x in ("service", "recruiter", "candidate")]
    missing += [("application_feed", x) for x in ("candidate", "status")]
    assert found == dict.fromkeys(missing, "not_found") | {
        ("job_postings", "company"): "ambiguous", ("application_feed", "job"): "ambiguous"}
