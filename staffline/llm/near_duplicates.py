"""Near-duplicate texts by a chosen-path similarity join over minwise tokens.

Texts are sets of word shingles.  Each of several independent trees sends a text to the node
named by a few of its minwise tokens, which two texts share with a probability that rises
with their similarity.  Nodes with few texts are compared exhaustively on the full sets.
A node with many texts is compared in parts that share two pivots, which settles groups of
close copies; if it still holds texts that are not connected, it branches on further tokens
and its children are treated alike.  Only texts that meet another one in some node have
their full sets built and moved.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffline.llm.stages import staged_result
from staffline.llm.text import mixed, shingle_hashes, shingle_sets, text_slices, word_hashes
from staffline.operators.materialize import materialize
from staffline.plans.identity import connected_groups

TREES = 16
TOKENS_PER_STEP = 3
TOKENS = TREES * TOKENS_PER_STEP
CHILDREN = 2
#: A node within both bounds is compared exhaustively by one task.
NODE_TEXTS = 2000
NODE_SHINGLES = 2_000_000
#: Nodes that tokens cannot divide any more are compared part against part from this level on.
LAST_LEVEL = 12

_rng = np.random.default_rng(85)
_FLIPS = _rng.integers(0, 2**64, TOKENS, dtype=np.uint64)
_FACTORS = _rng.integers(0, 2**63, TOKENS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

SKETCH = "doc_id long, n_shingles long, set_a long, set_b long, tokens array<int>"


def _sketches(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1).to_pylist()
            for at, encoded in text_slices(texts):
                runs, first = shingle_hashes(*word_hashes(encoded), shingle_words)
                n = len(encoded)
                distinct = [np.unique(runs[a:b]) for a, b in zip(first[:-1], first[1:])]
                sizes = np.array([len(x) for x in distinct], np.int64)
                full = np.flatnonzero(sizes)
                tokens = np.zeros((n, TOKENS), np.int32)
                digests = np.zeros((2, n), np.uint64)
                if len(full):
                    flat = np.concatenate([distinct[i] for i in full])
                    starts = np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
                    for k in range(TOKENS):
                        least = np.minimum.reduceat((flat ^ _FLIPS[k]) * _FACTORS[k], starts)
                        tokens[full, k] = (least >> np.uint64(32)).astype(np.uint32).view(np.int32)
                    digests[0, full] = np.add.reduceat(flat, starts)
                    digests[1, full] = np.add.reduceat(mixed(flat), starts)
                yield pa.RecordBatch.from_arrays([
                    ids.slice(at, n), pa.array(sizes), pa.array(digests[0].view(np.int64)), pa.array(digests[1].view(np.int64)),
                    pa.ListArray.from_arrays(np.arange(0, n * TOKENS + 1, TOKENS, dtype=np.int32), tokens.ravel()),
                ], names=["doc_id", "n_shingles", "set_a", "set_b", "tokens"])
    return run


def _full_sets(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1).to_pylist()
            for at in range(0, len(texts), 256):
                sets = [s.tobytes() for s in shingle_sets(texts[at:at + 256], shingle_words)]
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(at, len(sets)), pa.array(sets, pa.binary())], names=["doc_id", "shingles"])
    return run


def linked_within(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the index of the first set it is connected to by links among these sets.

    Two sets are linked if 100 * intersection >= percent * union.  Sets that are already
    connected are not compared again.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    values, elements = np.unique(np.concatenate(sets), return_inverse=True)
    group = np.arange(len(sets))
    marked = np.zeros(len(values), bool)
    for i in range(len(sets) - 1):
        if (group == group[i]).all():
            break
        own = elements[starts[i]:starts[i] + sizes[i]]
        marked[own] = True
        shared = np.add.reduceat(marked[elements].astype(np.int64), starts)
        marked[own] = False
        close = 100 * shared >= percent * (sizes[i] + sizes - shared)
        joined = np.unique(group[close])
        if len(joined) > 1:
            group[np.isin(group, joined)] = joined[0]
    return group


def _links(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, ids, sets = None, [], []

        def links() -> pa.RecordBatch:
            order = np.argsort(np.array(ids), kind="stable")
            found = linked_within([sets[i] for i in order], percent) if len(ids) > 1 else np.zeros(1, int)
            own = np.array(ids)[order]
            linked = np.bincount(found, minlength=len(own))[found] > 1
            return pa.RecordBatch.from_arrays([pa.array(own[linked]), pa.array(own[found][linked])], names=["node", "key"])

        for batch in batches:
            for key, doc_id, shingles in zip(*(c.to_pylist() for c in batch.columns)):
                if key != part:
                    if ids:
                        yield links()
                    part, ids, sets = key, [], []
                ids.append(doc_id)
                sets.append(np.frombuffer(shingles, np.uint64))
        if ids:
            yield links()
    return run


def _first_nodes(classes: DataFrame) -> DataFrame:
    """Each text's node in every tree."""
    keys = [F.xxhash64(F.lit(t), *(F.col("tokens")[t * TOKENS_PER_STEP + k] for k in range(TOKENS_PER_STEP)))
            for t in range(TREES)]
    return classes.select("rep", "n_shingles", F.explode(F.array(*keys)).alias("part"))


def _child_nodes(members: DataFrame, classes: DataFrame) -> DataFrame:
    """The children of large nodes: each child is named by two more tokens that its node selects."""
    def token(child: int, k: int) -> Column:
        return F.get("tokens", F.pmod(F.xxhash64("part", F.lit(child), F.lit(k)), F.lit(TOKENS)).cast("int"))

    keys = [F.xxhash64("part", F.lit(c), token(c, 0), token(c, 1)) for c in range(CHILDREN)]
    return (members.join(classes.select("rep", "tokens"), "rep")
            .select("rep", "n_shingles", F.explode(F.array(*keys)).alias("part")))


def _shared_nodes(members: DataFrame) -> DataFrame:
    """The members of nodes with two texts or more; nodes with the same members count once."""
    nodes = (members.groupBy("part")
             .agg(F.ceil(F.greatest(F.count("*") / NODE_TEXTS, F.sum("n_shingles") / NODE_SHINGLES)).alias("parts"),
                  F.min("rep").alias("low"), F.max("rep").alias("high"), F.bit_xor(F.xxhash64("rep")).alias("mark"))
             .filter("low < high")
             .groupBy("parts", "low", "high", "mark").agg(F.min("part").alias("part")))
    return members.join(nodes.drop("mark"), "part")


def _comparisons(members: DataFrame, every_part: bool) -> DataFrame:
    """Rows (part, rep) of groups to compare exhaustively: whole nodes, or parts (pairs of parts) of large ones."""
    own = F.pmod(F.xxhash64("rep", F.lit(7)), "parts")
    all_parts = F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)
    if every_part:
        groups = F.transform(all_parts, lambda p: F.xxhash64("part", F.least(p, own), F.greatest(p, own)))
    else:
        pivot = F.col("rep").isin(F.col("low"), F.col("high"))
        groups = F.transform(F.when(pivot, all_parts).otherwise(F.array(own)), lambda p: F.xxhash64("part", p))
    return members.select("rep", F.explode(F.when(F.col("parts") == 1, F.array("part")).otherwise(groups)).alias("part"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of texts connected by links of similarity ``percent`` / 100 or more.

    Words are lower-cased (A-Z) runs without ASCII white space; similarity is the share of
    common shingles among all distinct shingles of two texts, confirmed on the full sets.
    Returns one row per row of ``docs``: doc_id, n_shingles, component_id (the smallest id
    connected with it, itself included) and kept (whether it is that one).

    Null or wordless texts have no shingles and link with nothing.  Texts with fewer words
    than a shingle are one shingle, so they link only with equal ones.  Rows that repeat an
    id count as one document with several texts.  A null id has a null component and is kept.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sketches = materialize(source.mapInArrow(_sketches(shingle_words), SKETCH))
    same_set = ["set_a", "set_b", "n_shingles"]

    def components() -> DataFrame:
        linkable = sketches.filter("n_shingles > 0 and doc_id is not null")
        classes = materialize(linkable.groupBy(*same_set).agg(F.min("doc_id").alias("rep"), F.first("tokens").alias("tokens")))
        repeated = sketches.groupBy("doc_id").count().filter("count > 1").select("doc_id")
        links = (linkable.select("doc_id", *same_set).join(repeated, "doc_id")
                 .join(classes.select("rep", *same_set), same_set)
                 .select(F.explode(F.array("rep", "doc_id")).alias("node"), F.col("doc_id").alias("key")))
        members, level = _first_nodes(classes), 0
        while True:
            shared = materialize(_shared_nodes(members))
            compared = _comparisons(shared, level >= LAST_LEVEL)
            # The ids that met another one grow with the data, so they are never broadcast.
            texts = source.join(shared.select(F.col("rep").alias("doc_id")).distinct().hint("merge"), "doc_id")
            sets = materialize(texts.mapInArrow(_full_sets(shingle_words), "doc_id long, shingles binary"))
            groups = (compared.join(sets, compared.rep == sets.doc_id).select("part", "rep", "shingles")
                      .repartition("part").sortWithinPartitions("part"))
            links = materialize(links.unionByName(groups.mapInArrow(_links(percent), "node long, key long")).distinct())
            labels = connected_groups(links)
            large = shared.filter("parts > 1").select("rep", "n_shingles", "part")
            if level >= LAST_LEVEL or large.isEmpty():
                break
            label = F.coalesce("label", "rep")
            mixed_nodes = (large.join(labels, large.rep == labels.node, "left").groupBy("part")
                           .agg(F.min(label).alias("a"), F.max(label).alias("b")).filter("a < b").select("part"))
            members = materialize(_child_nodes(large.join(mixed_nodes, "part"), classes))
            if members.isEmpty():
                break
            level += 1
        return (classes.join(labels, classes.rep == labels.node, "left")
                .select(*same_set, F.coalesce("label", "rep").alias("component_id")))

    found = staged_result(spark, components)
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    component = F.when(F.col("doc_id").isNotNull(), component)
    return (sketches.drop("tokens").join(found, same_set, "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")))


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` with one document of each near-duplicate group: the one with the smallest id.

    Of rows that repeat a kept id one stays; rows with a null id all stay.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, shingle_words, percent)
    kept = groups.filter("kept and doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("copies"))
    # The documents' own columns travel as one, so none of their names can clash.
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.struct("*").alias("document")).join(kept, "doc_id")
    once = rows.filter("copies = 1").unionByName(rows.filter("copies > 1").dropDuplicates(["doc_id"]))
    return once.select("document.*").unionByName(docs.filter(F.col(id_col).isNull()))
