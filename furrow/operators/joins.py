"""Membership in lists of values, applied as joins.

A list held in a table is joined whatever its length; Spark broadcasts it when it is small enough.
A list given as Python values is part of the caller's settings and becomes a literal filter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _listed(values: DataFrame, column: str | None) -> DataFrame:
    name = column or values.columns[0]
    return values.where(F.col(name).isNotNull()).select(F.col(name).alias("_listed")).distinct()


def keep_not_in(df: DataFrame, column: str, values: DataFrame | Sequence[str], values_column: str | None = None) -> DataFrame:
    """Rows whose `column` is non-NULL and not among `values` (an exact, case-sensitive match)."""
    if isinstance(values, DataFrame):
        return df.where(F.col(column).isNotNull()).join(_listed(values, values_column), F.col(column) == F.col("_listed"), "left_anti")
    return df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))


def with_membership(df: DataFrame, column: Column, values: DataFrame | Sequence[str], flag: str, values_column: str | None = None) -> DataFrame:
    """All rows of `df` with a boolean `flag`: whether `column` equals one of `values` (NULL: false)."""
    if isinstance(values, DataFrame):
        joined = df.join(_listed(values, values_column), column == F.col("_listed"), "left")
        return joined.withColumn(flag, F.col("_listed").isNotNull()).drop("_listed")
    return df.withColumn(flag, F.coalesce(column.isin(list(values)), F.lit(False)))
