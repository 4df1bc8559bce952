"""Learned scores against held-out data, and sketches against exact answers (sf0.01)."""

import datetime as dt
import os
import uuid

import pytest

from staffline.plans import learning


def test_similar_postings_share_a_cluster(spark):
    # Invented postings of two kinds.
    kinds = ["weld steel frames in the yard", "audit ledgers and prepare tax returns"]
    details = spark.createDataFrame([(i, kinds[i % 2], "") for i in range(20)], "job_id int, description string, requirements string")
    got = {r.job_id: r.cluster for r in learning.cluster_job_postings(lambda name: details, k=2).collect()}
    assert len(got) == 20 and len(set(got.values())) == 2
    assert all(got[i] == got[i % 2] for i in got)
