"""Skipping rows whose key is already stored or taken by an earlier kept row.

Rows carry a total order (``order_cols``, unique per row).  With one key the rule is
"keep the first row per key unless the key is stored".  With several independent keys a
row is kept only if none of its keys equals that of a stored row or of an earlier *kept*
row, which is what sequential insertion does; skipped rows block nothing.

The multi-key case is solved in rounds (the parallel greedy maximal independent set of
Blelloch, Fineman and Shun, SPAA 2012): among undecided rows, accept those that come
first on every one of their keys, then drop the rows sharing a key with an accepted row.
Each round only needs aggregations and joins, and lineage is cut after every round.
The first undecided row in feed order is always accepted, so every round makes
progress, but a chain of clashes needs as many rounds as it is long.  What a few rounds
leave undecided is therefore grouped by the keys that link it, and each group is decided
row by row in one task.  Groups too large for a task go on in rounds.

Copies of a row share its order and are kept once.  They are removed from the kept rows, where the
rows already lie together by order, so no shuffle is needed to find them.

No step uses a window partitioned by key, so a key that holds a third of all rows never
lands in one task: the per-key minimum is a partially aggregated aggregation, and rows are
matched back on their unique order value.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staffline.operators.components import connected_groups
from staffline.operators.materialize import materialize

#: Rounds before the undecided rows are grouped.
ROUNDS = 4
#: The largest group that one task decides; only keys and order are held.
GROUP_ROWS = 200_000
#: Types whose minimum by order would take a sort instead of a hash aggregation.
VARIABLE_WIDTH = (T.StringType, T.BinaryType, T.ArrayType, T.MapType, T.StructType)


def first_on_key(rows: DataFrame, key: Sequence[str], order_cols: Sequence[str]) -> DataFrame:
    """The order tuples of the rows that come first on ``key`` (one per distinct key)."""
    return (
        rows.groupBy(*key)
        .agg(F.min(F.struct(*order_cols)).alias("_first"))
        .select(*key, *[F.col(f"_first.{c}").alias(c) for c in order_cols])
    )


ORDER = "_order"
_SHIFT = str(2**63)  # delivery ids shifted to be non-negative
_SCALE = str(10**20)  # room for any shifted 64-bit id below one microsecond step


def with_order(rows: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Add one comparable column carrying the row order.

    For the usual feed order (arrival time, then delivery id) the order is encoded as one
    ``decimal(38,0)``: microseconds since 1970 (computed without any time zone) times 10^20
    plus the delivery id shifted to be non-negative.  Its minimum is a hash aggregation;
    the minimum of a struct would need a sort-based one.  Other orders use a struct.
    """
    types = dict((f.name, f.dataType) for f in rows.schema.fields)
    if (list(order_cols) == ["received_at", "feed_row_id"]
            and isinstance(types.get("received_at"), T.TimestampNTZType)
            and isinstance(types.get("feed_row_id"), T.LongType)):
        epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
        micros = F.timestamp_diff("MICROSECOND", epoch, F.col("received_at")).cast("decimal(38,0)")
        shifted = F.col("feed_row_id").cast("decimal(38,0)") + F.lit(_SHIFT).cast("decimal(38,0)")
        code = (micros * F.lit(_SCALE).cast("decimal(38,0)") + shifted).cast("decimal(38,0)")
        return rows.withColumn(ORDER, code)
    return rows.withColumn(ORDER, F.struct(*order_cols))


def _from_order(order_cols: Sequence[str]) -> list[Column]:
    """The order columns back from the ``decimal(38,0)`` that :func:`with_order` makes of them."""
    step = F.lit(_SCALE).cast("decimal(38,0)")
    shifted = F.pmod(F.col(ORDER), step).cast("decimal(38,0)")
    micros = ((F.col(ORDER) - shifted).cast("decimal(38,0)") / step).cast("long")
    received, delivery = order_cols
    return [F.timestamp_add("MICROSECOND", micros, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")).alias(received),
            (shifted - F.lit(_SHIFT).cast("decimal(38,0)")).cast("long").alias(delivery)]


def first_order_per_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """The order value of the first row per key (rows carry the order column)."""
    return rows.groupBy(*key).agg(F.min(ORDER).alias(ORDER))


def not_stored(firsts: DataFrame, stored: DataFrame | None, key: Sequence[str]) -> DataFrame:
    """The rows whose key no stored row has."""
    if stored is None:
        return firsts
    return firsts.join(stored.select(*key), list(key), "left_anti")


def _long_values(rows: DataFrame, others: Sequence[str]) -> bool:
    return any(isinstance(rows.schema[c].dataType, VARIABLE_WIDTH) for c in others)


def settles_early(rows: DataFrame, keys: Sequence[Sequence[str]], order_cols: Sequence[str], apart: str,
                  lies_by: Sequence[str] = ()) -> bool:
    """Whether :func:`first_rows` takes rows at little cost: one key, and rows that lie together or hold short values only."""
    others = [c for c in rows.columns if c not in [*keys[0], *order_cols, *lies_by, apart]]
    short = isinstance(with_order(rows, order_cols).schema[ORDER].dataType, T.DecimalType) and not _long_values(rows, others)
    return len(keys) == 1 and (bool(lies_by) or short)


def first_rows(rows: DataFrame, key: Sequence[str], order_cols: Sequence[str], apart: str,
               lies_by: Sequence[str] = ()) -> DataFrame:
    """The first row of each key; rows whose array ``apart`` is not empty are all kept, copies once.

    Rows that were joined on ``lies_by`` already lie together by it.  If each key has one value of it, grouping by
    it as well gives the same groups without another shuffle.  These columns are dropped.
    """
    others = [c for c in rows.columns if c not in [*key, *order_cols, *lies_by, apart]]
    whole = F.when(F.size(apart) > 0, F.struct(*order_cols, *others))
    ordered = with_order(rows, order_cols)
    groups = ordered.withColumn("_whole", whole).groupBy(*lies_by, *key, apart, "_whole")
    if _long_values(rows, others):
        firsts = groups.agg(F.min(ORDER).alias(ORDER), F.min_by(F.struct(*others), ORDER).alias("_first")).filter(
            F.col(ORDER).isNotNull() | F.col("_whole").isNotNull())
        values = {c: F.col(f"_first.{c}") for c in others}
    else:
        firsts = groups.agg(F.min(ORDER).alias(ORDER), *[F.min_by(c, ORDER).alias(c) for c in others])
        values = {c: F.col(c) for c in others}
    coded = isinstance(ordered.schema[ORDER].dataType, T.DecimalType)
    values |= zip(order_cols, _from_order(order_cols) if coded else [F.col(f"{ORDER}.{c}") for c in order_cols])
    chosen = {c: F.when(F.col("_whole").isNotNull(), F.col(f"_whole.{c}")).otherwise(v).alias(c) for c, v in values.items()}
    return firsts.select(*[chosen.get(c, F.col(c)) for c in rows.columns if c not in lies_by])


def skip_conflicts(
    rows: DataFrame,
    stored: DataFrame | None,
    keys: Sequence[Sequence[str]],
    order_cols: Sequence[str],
) -> DataFrame:
    """The rows to insert: ``rows`` minus those whose key clashes with stored or earlier kept rows."""
    keys = [list(k) for k in keys]
    ordered = with_order(rows, list(order_cols))
    if len(keys) == 1:
        others = [c for c in rows.columns if c not in [*keys[0], *order_cols]]
        if isinstance(ordered.schema[ORDER].dataType, T.DecimalType) and not any(
                isinstance(rows.schema[c].dataType, VARIABLE_WIDTH) for c in others):
            # The aggregation carries the first row's other values along, so rows need not be looked up again.
            firsts = ordered.groupBy(*keys[0]).agg(F.min(ORDER).alias(ORDER), *[F.min_by(c, ORDER).alias(c) for c in others])
            return not_stored(firsts, stored, keys[0]).select(*keys[0], *others, *_from_order(order_cols)).select(*rows.columns)
        winners = not_stored(first_order_per_key(ordered, keys[0]), stored, keys[0])
        return ordered.join(winners.select(ORDER), ORDER, "left_semi").distinct().drop(ORDER)
    return _skip_conflicts_multi(ordered, stored, keys).drop(ORDER)


def _kept_in_order(keys: int):
    """A function that inserts the rows of one group in order and returns the order values of those it kept."""
    def run(group: pa.Table) -> pa.Table:
        # Orders and keys of several columns arrive as dicts.
        orders = [tuple(o.values()) if isinstance(o, dict) else o for o in group.column(ORDER).to_pylist()]
        values = [[tuple(k.values()) for k in group.column(f"_key{i}").to_pylist()] for i in range(keys)]
        taken, kept = set(), [False] * len(orders)
        for row in sorted(range(len(orders)), key=orders.__getitem__):
            own = {(i, values[i][row]) for i in range(keys) if None not in values[i][row]}
            if taken.isdisjoint(own):
                kept[row] = True
                taken |= own
        return group.select([ORDER]).filter(pa.array(kept))

    return run


def _decide_groups(undecided: DataFrame, keys: Sequence[Sequence[str]]) -> tuple[DataFrame, DataFrame]:
    """Decide the groups that fit a task; returns the accepted rows and those still undecided."""
    # Long chains run from earlier to later rows; named by their order, they are grouped in few rounds.
    linked = undecided.select(ORDER, *[F.struct(*k).alias(f"_key{i}") for i, k in enumerate(keys)])
    # Equal hashes of different keys can only join two groups, which changes no decision.
    links = [F.when(reduce(lambda a, b: a & b, [F.col(f"_key{i}")[c].isNotNull() for c in key]), F.xxhash64(F.lit(i), f"_key{i}"))
             .otherwise(F.xxhash64(ORDER)) for i, key in enumerate(keys)]
    groups = connected_groups(linked.select(ORDER, F.explode(F.array(*links)).alias("_link")), ORDER, "_link")
    sizes = groups.groupBy("label").count().filter(F.col("count") <= GROUP_ROWS)
    decided = materialize(linked.join(groups.join(sizes, "label", "left_semi"), ORDER))
    winners = decided.groupBy("label").applyInArrow(_kept_in_order(len(keys)), undecided.select(ORDER).schema)
    return (materialize(undecided.join(winners, ORDER, "left_semi").distinct()),
            materialize(undecided.join(decided.select(ORDER), ORDER, "left_anti")))


def _skip_conflicts_multi(rows, stored, keys):
    undecided = rows
    if stored is not None:
        for key in keys:
            undecided = undecided.join(stored.select(*key), key, "left_anti")
        undecided = materialize(undecided)
    accepted_parts = []
    rounds = 0
    while not undecided.isEmpty():
        rounds += 1
        if rounds == ROUNDS + 1:
            accepted, undecided = _decide_groups(undecided, keys)
            accepted_parts.append(accepted)
            continue
        first_everywhere = reduce(
            lambda acc, key: acc.join(first_order_per_key(undecided, key).select(ORDER), ORDER, "inner"),
            keys[1:],
            first_order_per_key(undecided, keys[0]).select(ORDER),
        )
        # Rows are matched once, and only those that were not accepted are compared with the accepted keys.
        marked = materialize(undecided.join(first_everywhere.withColumn("_accepted", F.lit(True)), ORDER, "left").distinct())
        accepted = marked.filter("_accepted").drop("_accepted")
        accepted_parts.append(accepted)
        remaining = marked.filter(F.col("_accepted").isNull()).drop("_accepted")
        for key in keys:
            remaining = remaining.join(accepted.select(*key), key, "left_anti")
        undecided = materialize(remaining)
    if not accepted_parts:
        return rows.filter(F.lit(False))
    return reduce(DataFrame.unionByName, accepted_parts)
