"""Near-duplicate vectors by p-stable hashing, confirmed by exact cosine.

Unit vectors are projected on random directions and the projections cut into cells; a table's
bucket is one combination of cells.  Vectors with the cosine looked for share a bucket of
some table with a probability of at least ``RECALL``.  Equal vectors are compared once.  A
pair that meets in several tables counts in the first of them, so counts need no list of pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.llm.stages import staged_result
from staffline.llm.text import mixed
from staffline.operators.materialize import materialize
from staffline.plans.identity import connected_groups

CELL = 1.6
RECALL = 0.995
BUCKET_VECTORS = 1000


def same_cell(distance: float) -> float:
    """The chance that points at this distance fall into one cell of a random projection."""
    ratio = CELL / distance
    return math.erf(ratio / math.sqrt(2)) - math.sqrt(2 / math.pi) / ratio * (1 - math.exp(-ratio * ratio / 2))


def table_plan(vectors: int, cosine: float) -> tuple[int, int]:
    """Projections per table, so that unrelated vectors rarely meet, and tables, so that close ones do."""
    projections = max(4, math.ceil(math.log(max(vectors, 1) / BUCKET_VECTORS) / -math.log(same_cell(math.sqrt(2)))))
    together = same_cell(math.sqrt(max(2 - 2 * cosine, 1e-6))) ** projections
    return projections, math.ceil(math.log(1 - RECALL) / math.log(1 - together))


def _units(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and unit vectors, for each number of dimensions."""
    lengths = np.diff(vectors.offsets.to_numpy())
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    starts = np.cumsum(lengths) - lengths
    for size in np.unique(lengths):
        rows = np.flatnonzero(lengths == size)
        found = flat[starts[rows][:, None] + np.arange(size)]
        found /= np.abs(found).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
        yield rows, found / np.linalg.norm(found, axis=1, keepdims=True)


def _buckets(projections: int, tables: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.zeros((batch.num_rows, tables), np.uint64)
            for rows, units in _units(batch.column("vector")):
                rng = np.random.default_rng(units.shape[1])
                directions = rng.standard_normal((units.shape[1], tables * projections))
                cells = np.floor((units @ directions + rng.uniform(0, CELL, tables * projections)) / CELL).astype(np.int64)
                cells = cells.view(np.uint64).reshape(len(rows), tables, projections)
                own = np.full((len(rows), tables), units.shape[1], np.uint64) + np.arange(tables, dtype=np.uint64) * np.uint64(1 << 32)
                for k in range(projections):
                    own = mixed(own * np.uint64(31) + cells[:, :, k])
                keys[rows] = own
            labels = batch.column("label").to_numpy().view(np.uint64)
            keys = mixed(keys ^ mixed(labels)[:, None]).view(np.int64)
            offsets = np.arange(0, keys.size + 1, tables, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(offsets, keys.ravel())], names=[*batch.schema.names, "keys"])
    return run


def _links(cosine: float):
    """Compares the vectors of each group: links counted here, and the least class connected with each."""
    def compared(rows: list[dict]) -> pa.RecordBatch:
        ids = np.array([r["cls"] for r in rows])
        copies = np.array([r["copies"] for r in rows])
        part = np.array([r["own"] for r in rows])
        keys = np.array([r["keys"] for r in rows])
        [(_, units)] = _units(pa.array([r["vector"] for r in rows], pa.list_(pa.float64())))
        close = units @ units.T >= cosine
        np.fill_diagonal(close, False)
        if part.min() < part.max():  # two parts of a large bucket: each part alone is another group
            close &= part[:, None] != part[None]
        a, b = np.nonzero(close)
        table = rows[0]["bucket_table"]
        new = ~(keys[a, :table] == keys[b, :table]).any(axis=1)
        links = np.bincount(a[new], copies[b[new]], minlength=len(ids)).astype(np.int64)
        least = ids.copy()
        while True:
            lower = least.copy()
            np.minimum.at(lower, a, least[b])
            if (lower == least).all():
                break
            least = lower
        linked = close.any(axis=1)
        return pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(links[linked]), pa.array(least[linked])],
                                          names=["node", "links", "key"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, rows = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if row["group"] != group:
                    if len(rows) > 1:
                        yield compared(rows)
                    group, rows = row["group"], []
                rows.append(row)
        if len(rows) > 1:
            yield compared(rows)
    return run


def vector_duplicates(vectors: DataFrame, cosine: float = 0.93, id_col: str = "vec_id",
                      vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Links between vectors of the same label with at least this cosine, in double precision.

    Returns one row per row of ``vectors``: vec_id, n_links (other vectors linked directly),
    component_id (the smallest id connected with it, itself included) and kept (whether it
    is that one).  Vectors with a null label, a null or non-finite component or no length
    link with nothing, nor do vectors of different dimensions.  A row repeated with id, label
    and vector counts as one vector.  A null id has no component of its own, is kept, and
    links like any other.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    source = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.when(F.col(label_col).isNotNull(), F.xxhash64(label_col)).alias("label"),
                            F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    source = source.withColumn("cls", F.when(usable, F.xxhash64("label", "vector")))

    def linked() -> DataFrame:
        classes = materialize(source.filter("cls is not null").distinct().groupBy("cls", "label", "vector")
                              .agg(F.count("*").alias("copies"), F.min("vec_id").alias("rep")))
        projections, tables = table_plan(classes.count(), cosine)
        keyed = materialize(classes.select("cls", "copies", "vector", "label").mapInArrow(
            _buckets(projections, tables), "cls long, copies long, vector array<double>, label long, keys array<long>"))
        placed = keyed.select("cls", F.posexplode("keys").alias("bucket_table", "bucket"))
        shared = (placed.groupBy("bucket_table", "bucket").agg(F.count("*").alias("n")).filter("n > 1")
                  .select("bucket_table", "bucket", F.ceil(F.col("n") / BUCKET_VECTORS).alias("parts")))
        own = F.pmod(F.xxhash64("cls", F.lit(3)), "parts")
        every = F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)
        groups = (placed.join(shared, ["bucket_table", "bucket"]).withColumn("own", own)
                  .select("cls", "bucket_table", "own", F.explode(F.transform(every, lambda p: F.xxhash64(
                      "bucket", F.least(p, F.col("own")), F.greatest(p, F.col("own"))))).alias("group")))
        rows = (groups.join(keyed.drop("label"), "cls").repartition("group").sortWithinPartitions("group"))
        found = materialize(rows.mapInArrow(_links(cosine), "node long, links long, key long"))
        counts = found.groupBy("node").agg(F.sum("links").alias("links"))
        labels = connected_groups(found.select("node", "key"))
        labels = labels.withColumnRenamed("label", "component")
        least = (labels.join(classes.select("cls", "rep"), F.col("node") == F.col("cls"))
                 .groupBy("component").agg(F.min("rep").alias("least")))
        members = labels.join(least, "component").select("node", "least")
        return (classes.join(counts, classes.cls == counts.node, "left").drop("node")
                .join(members, classes.cls == members.node, "left")
                .select("cls", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                        F.coalesce("least", "rep").alias("component_id")))

    found = staged_result(spark, linked)
    component = F.when(F.col("vec_id").isNotNull(), F.coalesce("component_id", "vec_id"))
    return (source.select("vec_id", "cls").join(found, "cls", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), component.alias("component_id"),
                    F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept")))
