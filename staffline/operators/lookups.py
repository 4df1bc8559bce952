"""Resolving natural keys to surrogate ids.

A lookup must match exactly one stored row.  The dimension is first aggregated by its
lookup key (partial aggregation, so a hot key never lands whole in one task), which gives
at most one row per key together with the number of stored rows behind it.  The feed is
then left-joined to that, so a lookup never multiplies feed rows: no match yields
``not_found`` and several yield ``ambiguous``.  Spark's adaptive execution picks a
broadcast join when the aggregated dimension measures small at run time and splits
the feed rows of a hot key otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffline.operators.keys import one_row_per_key

NOT_FOUND = "not_found"
AMBIGUOUS = "ambiguous"


def lookup(
    feed: DataFrame,
    dim: DataFrame,
    pairs: Sequence[tuple[Column, Column]],
    dim_id: str,
    name: str,
    key_as: str | None = None,
) -> DataFrame:
    """Add ``<name>_id`` and ``<name>_status`` (NULL when exactly one stored row matches).

    ``pairs`` holds (feed expression, dimension expression) for each part of the key.
    A NULL key part never matches.  ``key_as`` keeps the first part of the feed's key under that name.
    """
    keys = [f"_{name}_k{i}" for i in range(len(pairs))]
    count = f"_{name}_n"
    named = dim.select(*[d.alias(k) for (_, d), k in zip(pairs, keys)], F.col(dim_id).alias(f"{name}_id"))
    agg = one_row_per_key(named, keys, F.min(f"{name}_id").alias(f"{name}_id"), F.count(F.lit(1)).alias(count))
    joined = feed.select("*", *[f.alias(k) for (f, _), k in zip(pairs, keys)]).join(agg, keys, "left")
    n = F.col(count)
    if key_as:
        joined = joined.withColumn(key_as, F.col(keys[0]))
    return (
        joined.withColumn(f"{name}_status", F.when(n.isNull(), F.lit(NOT_FOUND)).when(n > 1, F.lit(AMBIGUOUS)))
        .withColumn(f"{name}_id", F.when(n == 1, F.col(f"{name}_id")))
        .drop(*keys, count)
    )


def chain_status(*statuses: str) -> Column:
    """Status of a lookup built from several steps: any ambiguity wins, then any miss."""
    cols = [F.col(s) for s in statuses]
    return (
        F.when(F.exists(F.array(*cols), lambda s: s == F.lit(AMBIGUOUS)), F.lit(AMBIGUOUS))
        .when(F.exists(F.array(*cols), lambda s: s == F.lit(NOT_FOUND)), F.lit(NOT_FOUND))
    )
