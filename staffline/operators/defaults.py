"""Column defaults: values for columns a batch does not carry at all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def with_defaults(df: DataFrame, defaults: dict[str, Column]) -> DataFrame:
    """Add each defaulted column the batch lacks; a column that is present, NULLs included, is kept as sent."""
    for name, value in defaults.items():
        if name not in df.columns:
            df = df.withColumn(name, value)
    return df
