"""The prefix trie of conversations, with totals of every subtree found by parallel tree contraction.

Conversations that begin with the same turns share the nodes of those turns, so a model that
keeps its state per node reads each shared beginning once.  The trie says how much that saves.

A node is named by its smallest conversation and its depth.  Equal beginnings are found by a
128-bit fingerprint: the exclusive or of hashes of each turn with its place, which grows turn by
turn.  It is computed over blocks of a conversation, so a very long one spreads over many tasks.

Subtree totals take rounds of joins instead of one step per level.  Each round rakes the leaves
into their parents and then compresses unary chains: every second node of a chain is taken out,
its own amounts move to the edge below it, and its child hangs from its parent.  The tree is
gone after a number of rounds that grows with the logarithm of its size.  The nodes that were taken out then get their
totals from their children, in reverse order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffline.llm.stages import staged_result
from staffline.operators.ids import assign_ids
from staffline.operators.keys import one_row_per_key
from staffline.operators.materialize import materialize

BLOCK_TURNS = 4096  # turns of one conversation that one task fingerprints together
BLOCK_IDS = 65536  # range of conversation ids written as one piece of text before it is digested
WORDS = r"[^\x20\x09-\x0D]+"
PRINT = ["print_a", "print_b"]


def with_positions(turns: DataFrame) -> DataFrame:
    """Add each turn's ``position`` in its conversation, from 0: by turn, nulls first, then by content.

    Turns are numbered over all conversations at once, so one that holds most of them is spread too.
    """
    order = ["conv_id", "turn", "_content"]
    content = F.xxhash64(F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))
    numbered = assign_ids(turns.filter(F.col("conv_id").isNotNull()).withColumn("_content", content), order, "_row", "bigint")
    first = one_row_per_key(numbered, ["conv_id"], F.min("_row").alias("_first"))
    return (numbered.join(first, "conv_id").withColumn("position", F.col("_row") - F.col("_first"))
            .drop("_row", "_first", "_content"))


def _prefixes(turns: DataFrame) -> DataFrame:
    """One row per turn: its depth, the fingerprints of all turns up to it and before it, and its words."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    placed = with_positions(turns.select(
        "conv_id", "turn", "role", "text", F.regexp_count(text, F.lit(WORDS)).cast("long").alias("words"),
        F.xxhash64(role, text).alias("_a"), F.xxhash64(text, F.lit("turn"), role).alias("_b")))
    marks = placed.select(
        "conv_id", "position", "words", F.floor(F.col("position") / BLOCK_TURNS).alias("_block"),
        F.xxhash64("position", "_a").alias("_a"), F.xxhash64("_b", "position").alias("_b"))
    blocks = marks.groupBy("conv_id", "_block").agg(F.bit_xor("_a").alias("_before_a"), F.bit_xor("_b").alias("_before_b"))
    earlier = Window.partitionBy("conv_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("conv_id", "_block", *(
        F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(c) for c in ("_before_a", "_before_b")))
    within = Window.partitionBy("conv_id", "_block").orderBy("position")
    return marks.join(blocks, ["conv_id", "_block"]).select(
        "conv_id", (F.col("position") + 1).alias("depth"), "words",
        *(F.bit_xor(f"_{x}").over(within).bitwiseXOR(F.col(f"_before_{x}")).alias(f"print_{x}") for x in "ab"), "_a", "_b",
    ).select("conv_id", "depth", "words", *PRINT, *(
        F.col(f"print_{x}").bitwiseXOR(F.col(f"_{x}")).alias(f"parent_{x}") for x in "ab"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids; its pieces of text follow each other, so only one is held at a time."""
    node, digest = None, None

    def done() -> pa.RecordBatch:
        depth, a, b = node
        return pa.RecordBatch.from_pydict({"depth": [depth], "print_a": [a], "print_b": [b], "ends_sha256": [digest.hexdigest()]})

    for batch in batches:
        for depth, a, b, text in zip(*(batch.column(c).to_pylist() for c in ("depth", *PRINT, "_ids"))):
            if (depth, a, b) == node:
                digest.update(b"," + text.encode())
                continue
            if node:
                yield done()
            node, digest = (depth, a, b), hashlib.sha256(text.encode())
    if node:
        yield done()


def _ends(last: DataFrame) -> DataFrame:
    """Per node where conversations end: the digest of their ids in ascending order, joined by commas."""
    node = ["depth", *PRINT]
    ids = F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string"))
    pieces = (last.groupBy(*node, F.floor(F.col("conv_id") / BLOCK_IDS).alias("_block"))
              .agg(F.array_join(ids, ",").alias("_ids")))
    return (pieces.repartition(*node).sortWithinPartitions(*node, "_block")
            .mapInArrow(_digests, "depth long, print_a long, print_b long, ends_sha256 string"))


def _least_odd(depth: Column, node: Column) -> Column:
    """Orders the nodes of a chain so that every second one comes before both of its neighbours."""
    return F.struct(depth.bitwiseAND(-depth), F.xxhash64(node))


def subtree_totals(tree: DataFrame, amounts: Sequence[str]) -> DataFrame:
    """The sums of ``amounts`` over every node's subtree, the node included.

    ``tree`` has the columns node, parent (null at a root), depth (one more than the parent's)
    and ``amounts``, all numbers.  Returns node and ``amounts``.
    """
    edge = [f"edge_{a}" for a in amounts]  # amounts of nodes taken out between a node and its present parent

    def summed(*columns: str) -> Column:
        return sum((F.coalesce(c, F.lit(0)) for c in columns[1:]), F.coalesce(columns[0], F.lit(0)))

    active = tree.select("node", "parent", "depth", *amounts, *(F.lit(0).cast("long").alias(e) for e in edge))
    raked, taken_out = [], []
    while not active.isEmpty():
        children = active.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("_children"))
        counted = materialize(active.join(children, "node", "left"))
        leaves = counted.filter(F.col("_children").isNull())
        raked.append(leaves.select("node", *amounts))
        given = leaves.groupBy(F.col("parent").alias("node")).agg(
            F.count("*").alias("_gone"), *(F.sum(F.col(a) + F.col(e)).alias(f"_{a}") for a, e in zip(amounts, edge)))
        staying = materialize(
            counted.filter(F.col("_children").isNotNull()).join(given, "node", "left")
            .select("node", "parent", "depth", (F.col("_children") - F.coalesce("_gone", F.lit(0)) == 1).alias("_unary"),
                    *(summed(a, f"_{a}").alias(a) for a in amounts), *edge))

        chain = staying.filter(F.col("_unary") & F.col("parent").isNotNull()).withColumn(
            "_rank", _least_odd(F.col("depth"), F.col("node")))
        above = chain.select(F.col("node").alias("parent"), F.col("_rank").alias("_rank_above"))
        below = chain.select(F.col("parent").alias("node"), F.col("_rank").alias("_rank_below"))
        first = (chain.join(above, "parent", "left").join(below, "node", "left")
                 .filter(F.coalesce(F.col("_rank") < F.col("_rank_above"), F.lit(True))
                         & F.coalesce(F.col("_rank") < F.col("_rank_below"), F.lit(True))))
        removed = first.select(F.col("node").alias("parent"), F.col("parent").alias("_up"),
                               *(F.col(c).alias(f"_{c}") for c in (*amounts, *edge)))
        # A node whose parent was taken out carries what that one held, and the edge above it.
        linked = materialize(staying.join(removed.select("parent").withColumnRenamed("parent", "node"), "node", "left_anti")
                             .join(removed, "parent", "left"))
        moved = F.col("_up").isNotNull()
        taken_out.append(linked.filter(moved).select(
            F.col("parent").alias("node"), F.col("node").alias("_child"), *(summed(f"_{a}", e).alias(f"_{a}") for a, e in zip(amounts, edge))))
        active = linked.select(
            "node", F.coalesce("_up", "parent").alias("parent"), "depth", *amounts,
            *(summed(e, f"_{a}", f"_{e}").alias(e) for a, e in zip(amounts, edge)))

    known = None
    for leaves, removed in zip(reversed(raked), reversed(taken_out)):
        if known is None:
            known = leaves
            continue
        found = removed.join(known.withColumnRenamed("node", "_child"), "_child").select(
            "node", *((F.col(a) + F.col(f"_{a}")).alias(a) for a in amounts))
        known = materialize(known.unionByName(found).unionByName(leaves))
    return known if known is not None else tree.select("node", *amounts)


def _trie(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    prefixes = materialize(_prefixes(turns))
    lengths = prefixes.select("conv_id", "depth")
    if conversations is not None:
        lengths = lengths.unionByName(conversations.select("conv_id", F.lit(0).cast("long").alias("depth")).dropna())
    lengths = lengths.groupBy("conv_id").agg(F.max("depth").alias("_length"))
    at_root = lengths.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("words"),
                             *(F.lit(0).cast("long").alias(c) for c in (*PRINT, "parent_a", "parent_b")), "_length")
    members = materialize(prefixes.join(lengths, "conv_id").unionByName(at_root))
    node = ["depth", *PRINT]
    nodes = materialize(members.groupBy(*node).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        *(F.min(c).alias(c) for c in ("words", "parent_a", "parent_b"))))
    parents = nodes.select(F.col("conv_id").alias("parent_conv_id"), (F.col("depth") + 1).alias("depth"),
                           F.col("print_a").alias("parent_a"), F.col("print_b").alias("parent_b"))
    linked = nodes.join(parents, ["depth", "parent_a", "parent_b"], "left")
    children = linked.filter(F.col("depth") > 0).groupBy(
        F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    tree = materialize(
        linked.join(children, ["conv_id", "depth"], "left")
        .join(_ends(members.filter(F.col("depth") == F.col("_length"))), node, "left")
        .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
                F.col("n_children").isNull().cast("long").alias("n_leaves"),
                ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"),
                F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
    totals = subtree_totals(tree.select(
        F.struct("conv_id", "depth").alias("node"),
        F.when(F.col("depth") > 0, F.struct(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"))).alias("parent"),
        "depth", "n_leaves", "saved_tokens"), ["n_leaves", "saved_tokens"])
    return (tree.drop("n_leaves", "saved_tokens")
            .join(totals.select("node.*", "n_leaves", "saved_tokens"), ["conv_id", "depth"])
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of all conversations: one row per distinct beginning, the empty one (depth 0) included.

    ``turns`` has the columns conv_id, turn, role and text.  Turns are ordered by ``turn``, nulls first,
    and equal ones by their content; repeated rows are turns of their own.  A null role or text is
    empty, rows without a conv_id are left out, and other columns are ignored.  ``conversations``
    (conv_id) may name conversations without any turn, which end at the root.

    Returns conv_id (the smallest conversation that begins so), depth (number of turns),
    parent_conv_id (null at the root), n_convs, n_children, n_leaves (nodes without children in the
    subtree), saved_tokens (words of last turns, once for every conversation beyond the first, summed
    over the subtree) and ends_sha256 (digest of the ids of conversations that end here, ascending and
    joined by commas).  Without conversations there are no rows.
    """
    return staged_result(turns.sparkSession, lambda: _trie(turns, conversations))
