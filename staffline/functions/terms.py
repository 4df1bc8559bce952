"""Parsing of the two structured texts: ';'-separated term lists and pay ranges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A posted pay range: digits, optional spaces, '-', optional spaces, digits (after trimming).
PAY_RANGE_PATTERN = r"^([0-9]+) *- *([0-9]+)$"


def term_array(text: str | Column) -> Column:
    """Distinct terms of a ';'-separated list: trimmed of spaces, lower-cased, empty ones dropped."""
    c = F.col(text) if isinstance(text, str) else text
    parts = F.transform(F.split(c, ";"), lambda t: F.lower(F.trim(t)))
    return F.array_distinct(F.filter(parts, lambda t: t != F.lit("")))


def explode_terms(df: DataFrame, text_col: str, term_col: str = "term") -> DataFrame:
    """One row per (row, distinct term); rows without terms disappear."""
    return df.withColumn(term_col, F.explode(term_array(text_col))).drop(text_col)


def pay_range(text: str | Column) -> tuple[Column, Column]:
    """(low, high) parsed from a compensation text, both NULL when it does not parse or either does not fit an int."""
    c = F.trim(F.col(text) if isinstance(text, str) else text)
    ok = c.rlike(PAY_RANGE_PATTERN)
    low = F.when(ok, F.regexp_extract(c, PAY_RANGE_PATTERN, 1).try_cast("int"))
    high = F.when(ok, F.regexp_extract(c, PAY_RANGE_PATTERN, 2).try_cast("int"))
    both = low.isNotNull() & high.isNotNull()
    return F.when(both, low), F.when(both, high)
