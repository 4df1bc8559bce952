"""Staged results that outlive the scope cleaning up what was written on the way to them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from staffline.operators.materialize import materialize, stage_scope


def staged_result(spark: SparkSession, work: Callable[[], DataFrame]) -> DataFrame:
    """Run ``work``, write its rows once to the shared folder and delete everything it staged before."""
    with stage_scope(spark) as scope:
        result = materialize(work())
        scope.paths.pop()
    return result
