"""Gap-free surrogate ids in a total row order, without a single-partition step.

The rows are range-partitioned on their order and sorted within each partition, then
checkpointed so that the partition assignment is fixed.  Per-partition row counts (one
number per partition, a bounded list) give each partition its starting offset, and each
row adds its position inside the partition.  The only data that reaches the Spark driver is
that list of counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staffline.operators.materialize import checkpoint_partitioned

ID_LIMITS = {"smallint": 32767, "int": 2147483647, "bigint": 9223372036854775807}


class IdOverflow(ValueError):
    """New ids would not fit the id column's type."""


def assign_ids(
    df: DataFrame,
    order_cols: Sequence[str],
    id_col: str,
    id_type: str = "int",
    after: int = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Number the rows ``after + 1, after + 2, ...`` in ``order_cols`` order (which must be unique)."""
    return assign_ids_counted(df, order_cols, id_col, id_type, after, partitions)[0]


def assign_ids_counted(
    df: DataFrame,
    order_cols: Sequence[str],
    id_col: str,
    id_type: str = "int",
    after: int = 0,
    partitions: int | None = None,
) -> tuple[DataFrame, int]:
    """:func:`assign_ids`, also returning the number of rows."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = checkpoint_partitioned(
        df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols).withColumn("_part", F.spark_partition_id())
    )
    counts = dict(ranged.groupBy("_part").count().collect())
    total = sum(counts.values())
    if after + total > ID_LIMITS[id_type]:
        raise IdOverflow(f"{id_col}: {after + total} does not fit {id_type}")
    bases, running = [], after
    for part in sorted(counts):
        bases.append((part, running))
        running += counts[part]
    schema = T.StructType([T.StructField("_part", T.IntegerType()), T.StructField("_base", T.LongType())])
    offsets = spark.createDataFrame(bases, schema)
    # Position inside the partition: the checkpointed partition is read back in its sorted order,
    # and monotonically_increasing_id() is (partition << 33) + position.
    local = F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    numbered = ranged.withColumn("_pos", local)
    # The offsets table has one row per partition, so broadcasting it is bounded.
    out = (
        numbered.join(F.broadcast(offsets), "_part")
        .withColumn(id_col, (F.col("_base") + F.col("_pos") + 1).cast(id_type))
        .drop("_part", "_base", "_pos")
    )
    return out, total
