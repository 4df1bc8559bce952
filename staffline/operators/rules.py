"""Row rules as one array of broken-rule names per row, evaluated in a single projection."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from staffline.functions.text import bad_date, over_limit

REASONS = "_reasons"


def reasons(*violations: Column) -> Column:
    """Sorted names of the broken rules; each argument is NULL when its rule holds."""
    return F.array_sort(F.array_compact(F.array(*violations)))


def required(c: str, name: str | None = None) -> Column:
    return F.when(F.col(c).isNull(), F.lit(f"{name or c}_null"))


def within_limit(c: str | Column, limit: int, name: str) -> Column:
    value = F.col(c) if isinstance(c, str) else c
    return F.when(over_limit(value, limit), F.lit(f"{name}_too_long"))


def real_date(c: str, name: str | None = None) -> Column:
    return F.when(bad_date(c), F.lit(f"{name or c}_not_a_date"))


def holds(name: str, predicate: Column) -> Column:
    """A CHECK-style rule: it fails only when the predicate is false (NULL passes)."""
    return F.when(~predicate, F.lit(name))


def resolved(ref: str) -> Column:
    """The lookup rule: ``<ref>_not_found`` or ``<ref>_ambiguous`` unless exactly one row matched."""
    status = F.col(f"{ref}_status")
    return F.when(status.isNotNull(), F.concat(F.lit(f"{ref}_"), status))
