"""Aggregations whose result is joined back to many rows on the same key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def one_row_per_key(df: DataFrame, keys: Sequence[str], *values: Column) -> DataFrame:
    """``df`` aggregated by ``keys``, ready for a join in which a few keys hold most rows of the other side.

    Adaptive execution splits a hot key only if both sides are shuffled for the join itself.
    A plain aggregation lends the join its own shuffle, which keeps a hot key in one task.
    Grouping by the keys' hash as well gives the (small) aggregate a shuffle that the join
    cannot reuse.
    """
    return df.groupBy(F.xxhash64(*keys).alias("_hash"), *keys).agg(*values).drop("_hash")
