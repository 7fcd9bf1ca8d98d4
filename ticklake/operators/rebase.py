"""Rebasing a series to a base value (100 by default) at its first row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ratio_to(value: Column, first: Column, base: float = 100.0) -> Column:
    """``value / first x base``; null when ``first`` is null or zero."""
    return F.try_divide(value, F.when(first != 0, first)) * F.lit(base)


def rebase(
    df: DataFrame,
    value: str,
    order_by: str,
    out_col: str,
    partition_by: Sequence[str] = (),
    base: float = 100.0,
) -> DataFrame:
    """Add ``out_col``: ``value`` rebased to ``base`` at the earliest row by ``order_by``.

    The first value is taken even when it is null, which then nulls the whole
    series.  Without ``partition_by`` the first value is a one-row aggregate
    evaluated once as a scalar subquery, so no window gathers the whole
    table into one partition.  With it, the per-group first values (one row
    per group) are joined back; adaptive execution broadcasts them when small
    and splits a hot group's join when not.
    """
    first = F.min_by(F.col(value), F.col(order_by))
    if not partition_by:
        return df.withColumn(out_col, ratio_to(F.col(value), df.select(first).scalar(), base))
    firsts = df.groupBy(*partition_by).agg(first.alias("__first"))
    joined = df.join(firsts, list(partition_by))
    return joined.withColumn(out_col, ratio_to(F.col(value), F.col("__first"), base)).drop("__first").select(
        *df.columns, out_col
    )
