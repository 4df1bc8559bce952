"""Numbering the rows of each group without gathering a large group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def numbered_in_group(df: DataFrame, group_cols: Sequence[str], unique_col: str, name: str, buckets: int = 64) -> DataFrame:
    """Add ``name``: the place of each row in its group, from 1 without gaps, in no particular order.

    Rows are numbered within (group, bucket), the bucket being a hash of ``unique_col``, and moved on by the
    sizes of the buckets before theirs.
    """
    group_cols = list(group_cols)
    bucketed = df.withColumn("_bucket", F.pmod(F.hash(unique_col), F.lit(buckets)))
    before = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = bucketed.groupBy(*group_cols, "_bucket").agg(F.count("*").alias("_size")).select(
        *group_cols, "_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy(*group_cols, "_bucket").orderBy(unique_col))
    return (bucketed.withColumn(name, within).join(sizes, [*group_cols, "_bucket"])
            .withColumn(name, F.col(name) + F.col("_before")).drop("_bucket", "_before"))
