"""Top-k rows per group without gathering a large group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    spread_col: str,
    buckets: int = 64,
) -> DataFrame:
    """The first ``k`` rows of each group in ``order`` (which must be a total order).

    Rows are first ranked within (group, bucket), the bucket being a hash of
    ``spread_col``, so a group holding a third of all rows still spreads over many tasks.
    At most ``buckets * k`` rows per group survive into the final per-group ranking.
    """
    group_cols = list(group_cols)
    bucketed = df.withColumn("_bucket", F.pmod(F.hash(F.col(spread_col)), F.lit(buckets)))
    first = bucketed.withColumn(
        "_n", F.row_number().over(Window.partitionBy(*group_cols, "_bucket").orderBy(*order))
    ).filter(F.col("_n") <= k)
    final = first.withColumn("_m", F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order)))
    return final.filter(F.col("_m") <= k).drop("_bucket", "_n", "_m")
