"""Previous-row lookups along a keyed time series.

Spark's ``lag`` over a window partitioned by the series key sends a whole
series to one task.  Here the window is partitioned by (key, time bucket) and
only the first row of each bucket needs the previous bucket's last row, taken
from a small per-bucket table whose size depends on the time span covered,
not on the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklake.functions.timecols import bucket_of

BUCKET = "__bucket"


def with_bucket(df: DataFrame, time_col: str, bucket_seconds: int) -> DataFrame:
    return df.withColumn(BUCKET, bucket_of(F.col(time_col), bucket_seconds))


def with_previous_row(
    df: DataFrame,
    key: str,
    time_col: str,
    carry: Sequence[str],
    out_col: str,
    bucket_summary_source: DataFrame | None = None,
) -> DataFrame:
    """Add ``out_col``: a struct of ``time_col`` and ``carry`` from the previous row of the key.

    "Previous" is the row with the latest time strictly before the row's.
    ``df`` must carry the bucket column and hold unique times per key.  The
    per-bucket last rows may come from ``bucket_summary_source`` when it has
    the same last rows per bucket.  By default they come from ``df`` itself,
    so both branches sit on one shuffle, which Spark reuses instead of
    scanning the input twice.
    """
    fields = [time_col, *carry]
    row = F.struct(*[F.col(c) for c in fields])
    local = df.withColumn(
        "__prev_local", F.lag(row).over(Window.partitionBy(key, BUCKET).orderBy(time_col))
    )
    source = df if bucket_summary_source is None else bucket_summary_source
    if carry:
        last = F.max_by(F.struct(*[F.col(c) for c in fields]), F.col(time_col))
    else:
        last = F.struct(F.max(time_col).alias(time_col))
    ends = source.groupBy(key, BUCKET).agg(last.alias("__last"))
    ends = ends.select(
        key,
        BUCKET,
        F.lag("__last").over(Window.partitionBy(key).orderBy(BUCKET)).alias("__prev_bucket_last"),
    )
    joined = local.join(ends, [key, BUCKET], "left")
    return joined.withColumn(out_col, F.coalesce("__prev_local", "__prev_bucket_last")).drop(
        "__prev_local", "__prev_bucket_last"
    )


def with_previous_time(
    df: DataFrame,
    key: str,
    time_col: str,
    out_col: str,
    bucket_summary_source: DataFrame | None = None,
) -> DataFrame:
    """Add ``out_col``: the latest ``time_col`` of the same key strictly before the row's."""
    out = with_previous_row(df, key, time_col, [], "__prev_row", bucket_summary_source)
    return out.withColumn(out_col, F.col("__prev_row").getField(time_col)).drop("__prev_row")


def previous_in_series(
    df: DataFrame,
    key: str,
    time_col: str,
    carry: Sequence[str],
    out_col: str,
    bucket_seconds: int,
) -> DataFrame:
    """``with_previous_row`` for any DataFrame: buckets and shuffles it first."""
    bucketed = with_bucket(df, time_col, bucket_seconds).repartition(key, BUCKET)
    return with_previous_row(bucketed, key, time_col, carry, out_col).drop(BUCKET)


def positions_in_group(
    df: DataFrame,
    group: Sequence[str],
    time_col: str,
    sub_bucket_seconds: int = 60,
) -> DataFrame:
    """Add ``__asc`` and ``__desc``: 1-based positions of each row within its group by time.

    Times must be unique within a group.  Rows are ranked inside short
    sub-buckets of the group, and each rank is offset by the number of rows
    in earlier (or later) sub-buckets, taken from a per-sub-bucket count
    table of at most (group span / sub-bucket) rows per group.  So a group
    holding a large share of the rows is sorted in many small pieces.
    """
    keyed = df.withColumn("__sub", bucket_of(F.col(time_col), sub_bucket_seconds))
    inner = Window.partitionBy(*group, "__sub")
    ranked = keyed.withColumn("__la", F.row_number().over(inner.orderBy(F.col(time_col).asc()))).withColumn(
        "__ld", F.row_number().over(inner.orderBy(F.col(time_col).desc()))
    )
    counts = keyed.groupBy(*group, "__sub").agg(F.count(F.lit(1)).alias("__n"))
    outer = Window.partitionBy(*group).orderBy("__sub")
    counts = counts.select(
        *group,
        "__sub",
        F.coalesce(F.sum("__n").over(outer.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__before"),
        (F.sum("__n").over(Window.partitionBy(*group)) - F.sum("__n").over(outer.rowsBetween(Window.unboundedPreceding, 0))).alias(
            "__after"
        ),
    )
    out = ranked.join(counts, [*group, "__sub"])
    return out.withColumn("__asc", (F.col("__before") + F.col("__la")).cast("long")).withColumn(
        "__desc", (F.col("__after") + F.col("__ld")).cast("long")
    ).drop("__sub", "__la", "__ld", "__before", "__after")


def with_last_known(df: DataFrame, key: str, time_col: str, value_col: str, out_col: str, bucket_seconds: int = 3600) -> DataFrame:
    """Add ``out_col``: the key's latest non-null ``value_col`` at or before the row, however old.

    Values are carried within time buckets, and from bucket to bucket through
    a table of one row per key and bucket, so no task holds a whole series.
    """
    value, t = F.col(value_col), F.col(time_col)
    bucketed = with_bucket(df, time_col, bucket_seconds).repartition(key, BUCKET)
    inside = Window.partitionBy(key, BUCKET).orderBy(time_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = bucketed.groupBy(key, BUCKET).agg(F.max_by(value, F.when(value.isNotNull(), t)).alias("__end"))
    earlier = Window.partitionBy(key).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select(key, BUCKET, F.last("__end", ignorenulls=True).over(earlier).alias("__earlier"))
    local = bucketed.withColumn("__local", F.last(value, ignorenulls=True).over(inside))
    known = F.coalesce("__local", "__earlier")
    return local.join(ends, [key, BUCKET]).withColumn(out_col, known).drop("__local", "__earlier", BUCKET)
