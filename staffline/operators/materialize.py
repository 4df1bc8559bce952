"""Cutting lineage with writes to the cluster's shared checkpoint folder.

Two forms are used.  :func:`materialize` writes the rows once as Parquet under the
checkpoint folder and reads them back: one job, columnar, with file statistics that
adaptive execution can use.  :func:`checkpoint_partitioned` keeps Spark's own reliable
checkpoint, which also preserves how rows are partitioned and ordered; the DataFrame is
persisted first so the checkpoint does not compute the plan a second time.  Both survive
the loss of the executors that computed them, unlike a cache.

Inside a :class:`stage_scope`, the folders that :func:`materialize` writes are removed when
the scope ends; a step that has committed its result elsewhere uses it so that staged
intermediates do not pile up in the shared folder.
"""

from __future__ import annotations

import threading
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from staffline.session import checkpoint_root

_scopes = threading.local()


class stage_scope:
    """Collects the staging folders written in this thread and deletes them on exit."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.paths: list[str] = []

    def __enter__(self) -> "stage_scope":
        stack = getattr(_scopes, "stack", None)
        if stack is None:
            stack = _scopes.stack = []
        stack.append(self)
        return self

    def __exit__(self, *exc) -> None:
        _scopes.stack.pop()
        jvm = self.spark._jvm
        conf = self.spark._jsc.hadoopConfiguration()
        for path in self.paths:
            p = jvm.org.apache.hadoop.fs.Path(path)
            p.getFileSystem(conf).delete(p, True)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and return a scan of the result."""
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/staffline-stages/{uuid.uuid4().hex}"
    df.write.parquet(path)
    stack = getattr(_scopes, "stack", None)
    if stack:
        stack[-1].paths.append(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint_partitioned(df: DataFrame) -> DataFrame:
    """A reliable checkpoint that keeps the partitioning and in-partition order of ``df``."""
    checkpoint_root(df.sparkSession)
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
