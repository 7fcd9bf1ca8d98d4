"""Incremental building blocks: high-water marks, slices since a mark, gap repair."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.functions.timecols import shift_minutes
from ticklake.plans.silver import SILVER_BUCKET_SECONDS, finish_gaps
from ticklake.operators.series import BUCKET, with_bucket, with_previous_time
from ticklake.schemas import SILVER_COLUMNS

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def high_water_mark(target: DataFrame, column: str = "ingested_at", default: dt.datetime | None = EPOCH) -> DataFrame:
    """One row: the latest ``column`` of the target over all keys, or ``default`` when empty."""
    fallback = F.lit(default).cast("timestamp") if default is not None else F.lit(None).cast("timestamp")
    return target.agg(F.coalesce(F.max(column), fallback).alias("high_water_mark"))


def mark_value(target: DataFrame, column: str = "ingested_at", default: dt.datetime | None = EPOCH) -> Column:
    """The high-water mark as a scalar subquery, evaluated once per query."""
    return high_water_mark(target, column, default).scalar()


def rows_after(source: DataFrame, target: DataFrame, column: str = "ingested_at") -> DataFrame:
    """Source rows strictly newer than the target's mark: one mark across all keys.

    Rows at or before the mark are skipped even when their own key's latest
    stored row is older, which is how a single strict mark loses late rows.
    """
    return source.filter(F.col(column) > mark_value(target, column))


def rows_since(source: DataFrame, target: DataFrame, overlap_minutes: int, column: str = "ingested_at") -> DataFrame:
    """Source rows at or after the target's mark minus an overlap, boundary included."""
    return source.filter(F.col(column) >= shift_minutes(mark_value(target, column), -overlap_minutes))


def repair_gaps(stored_silver: DataFrame, bucket_seconds: int = SILVER_BUCKET_SECONDS) -> DataFrame:
    """Recompute previous_ingested_at and seconds_since_last_tick over each pair's whole history.

    Every other column is kept; rows and keys are unchanged.  Running it on
    its own output changes nothing.
    """
    base = stored_silver.drop("previous_ingested_at", "seconds_since_last_tick")
    bucketed = with_bucket(base, "ingested_at", bucket_seconds).repartition("pair", BUCKET)
    return finish_gaps(with_previous_time(bucketed, "pair", "ingested_at", "previous_ingested_at")).select(*SILVER_COLUMNS)
