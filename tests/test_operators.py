"""Generic operators against brute-force versions on random small inputs."""

import datetime as dt
import random

import pytest
from hypothesis import settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from staffline.operators import conflicts
from staffline.operators.conflicts import first_rows, skip_conflicts
from staffline.operators.ids import assign_ids
from staffline.operators.lookups import lookup
from staffline.operators.topk import top_k_per_group
from staffline.plans.context import application_context


row = st.tuples(st.integers(0, 5), st.integers(0, 5), st.integers(0, 3))


def test_long_chains_of_clashes_match_sequential_inserts(spark, monkeypatch):
    """Each row clashes with the next: on one key with the row before it, on the other with the row after."""
    chain = [(i, (i + 1) // 2, i // 2) for i in range(10_000)]
    tangled = [(20_000 + i, 20_000 + random.randint(0, 150), None if i % 50 == 0 else 20_000 + random.randint(0, 150)) for i in range(400)]
    data = chain + tangled
    df = spark.createDataFrame(data, "feed_row_id long, a int, b int")
    decided = []
    decide = conflicts._decide_groups
    monkeypatch.setattr(conflicts, "_decide_groups", lambda rows, keys: decided.append(rows.count()) or decide(rows, keys))
    got = sorted(r.feed_row_id for r in skip_conflicts(df, None, [["a"], ["b"]], ["feed_row_id"]).collect())
    used, expected = (set(), set()), []
    for row, a, b in data:
        if a not in used[0] and (b is None or b not in used[1]):
            expected.append(row)
            used[0].add(a)
            used[1].add(b)
    assert got == expected
    assert len(decided) == 1 and decided[0] > 9_000


def test_ids_follow_order_whatever_the_partitioning(spark):
    data = [(random.random(), i) for i in range(2000)]
    df = spark.createDataFrame(data, "t double, feed_row_id long").repartition(7)
    for parts in (1, 3, 16):
        out = assign_ids(df, ["t", "feed_row_id"], "id", "int", after=10, partitions=parts)
        expected = out.withColumn("_rn", F.row_number().over(Window.orderBy("t", "feed_row_id")) + 10)
        assert expected.filter(F.col("id") != F.col("_rn")).count() == 0
        assert out.count() == 2000


def test_lookup_outcomes(spark):
    feed = spark.createDataFrame([(1, "A"), (2, "b"), (3, None), (4, "z")], "feed_row_id long, name string")
    dim = spark.createDataFrame([(10, "a"), (11, "B"), (12, "b")], "id int, name string")
    out = lookup(feed, dim, [(F.upper(F.col("name")), F.upper(F.col("name")))], "id", "x")
    got = {r.feed_row_id: (r.x_id, r.x_status) for r in out.collect()}
    assert got == {1: (10, None), 2: (None, "ambiguous"), 3: (None, "not_found"), 4: (None, "not_found")}


def test_top_k_per_group_is_exact(spark):
    data = [(g, i) for g in range(3) for i in range(g * 150)]
    random.shuffle(data)
    df = spark.createDataFrame(data, "g int, i long")
    out = top_k_per_group(df, ["g"], [F.asc("i")], 100, "i", buckets=8)
    got = sorted((r.g, r.i) for r in out.collect())
    assert got == sorted((g, i) for g in range(3) for i in range(min(g * 150, 100)))


def test_connected_groups_on_long_chains(spark):
    from staffline.operators.components import connected_groups

    ids = list(range(100))
    random.shuffle(ids)
    # Two chains: node ids[i] links to ids[i+1] through a shared key; plus a lone node.
    edges = [(ids[i], f"k{i}") for i in range(59)] + [(ids[i + 1], f"k{i}") for i in range(59)]
    edges += [(ids[i], f"m{i}") for i in range(60, 98)] + [(ids[i + 1], f"m{i}") for i in range(60, 98)]
    edges += [(ids[99], "alone")]
    df = spark.createDataFrame(edges, "node long, key string")
    got = {r.node: r.label for r in connected_groups(df).collect()}
    first, second = ids[:60], ids[60:99]
    expected = {n: min(first) for n in first} | {n: min(second) for n in second} | {ids[99]: ids[99]}
    assert got == expected


def test_hot_key_of_a_lookup_is_split(spark):
    """With broadcasts off, the feed rows of one name go to several tasks and keep their result."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        feed = spark.range(0, 200_000, 1, 8).select("id", F.when(F.col("id") % 5 > 0, 0).otherwise(F.col("id") % 1000).alias("name"))
        stored = spark.range(1000).select(F.col("id").alias("stored_id"), F.col("id").alias("stored_name"))
        found = lookup(feed, stored, [(F.col("name"), F.col("stored_name"))], "stored_id", "parent")
        rows = found.collect()
        assert len(rows) == 200_000 and all(r.parent_id == r.name and r.parent_status is None for r in rows)
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


@pytest.mark.parametrize("keys", [[["a"]], [["a"], ["b"]]])
def test_copies_of_a_row_are_kept_once(spark, keys):
    rows = [(1, "x", "p"), (1, "x", "p"), (2, "x", "q"), (3, "y", "r"), (3, "y", "r"), (3, "y", "r")]
    df = spark.createDataFrame(rows, "feed_row_id bigint, a string, b string")
    assert sorted(r.feed_row_id for r in skip_conflicts(df, None, keys, ["feed_row_id"]).collect()) == [1, 3]


def test_first_rows_keep_their_values_without_being_joined_again(spark):
    start = dt.datetime(1969, 12, 31, 23, 59, 59, 999_998)  # arrival times before and after 1970
    data = [(start + dt.timedelta(microseconds=random.randint(0, 4)), i - 150, random.choice([None, *range(40)]),
             random.choice([None, i]), i % 7) for i in range(300)]
    df = spark.createDataFrame(data + data[:50], "received_at timestamp_ntz, feed_row_id bigint, k int, a bigint, b int")
    stored = spark.createDataFrame([(3,), (7,)], "k int")
    first = {}
    for row in sorted(data, key=lambda r: r[:2]):
        first.setdefault(row[2], row)
    kept = skip_conflicts(df, stored, [["k"]], ["received_at", "feed_row_id"])
    assert kept.schema == df.schema
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted((r for k, r in first.items() if k not in (3, 7)), key=repr)
    assert kept._jdf.queryExecution().optimizedPlan().toString().count("Join") == 1  # with the stored keys only


@pytest.mark.parametrize("value", ["int", "string"])
def test_first_rows_keep_one_row_a_key_and_every_rejected_row(spark, value):
    at = [dt.datetime(2024, 1, d) for d in range(1, 6)]
    data = [(at[1], 2, 7, 20, []), (at[0], 3, 7, 30, []), (at[0], 3, 7, 30, []), (at[2], 1, 8, None, []),
            (at[0], 4, 7, 40, ["bad"]), (at[0], 4, 7, 40, ["bad"]), (at[3], 5, 7, None, ["bad"]), (at[4], 6, None, 60, ["worse"])]
    df = spark.createDataFrame(data, "received_at timestamp_ntz, feed_row_id long, k int, v int, broken array<string>").withColumn(
        "v", F.col("v").cast(value))
    got = first_rows(df, ["k"], ["received_at", "feed_row_id"], "broken")
    assert got.columns == df.columns
    own = [(i, at, k, None if v is None else int(v)) for at, i, k, v, _ in got.collect()]
    assert sorted(own, key=lambda r: r[0]) == [(1, at[2], 8, None), (3, at[0], 7, 30), (4, at[0], 7, 40), (5, at[3], 7, None), (6, at[4], None, 60)]
