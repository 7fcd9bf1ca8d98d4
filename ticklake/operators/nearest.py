"""Nearest earlier tick: an as-of lookup with a look-back target and limits.

For a tick at ``t`` the candidates are same-key rows with a non-null value
aged ``lookback - early`` to ``lookback + max_gap`` minutes, ends included.
The winner minimises the distance from ``lookback`` in whole (truncated)
minutes; ties go to the smaller exact distance, then to the later candidate.

Because that distance falls towards ``lookback`` and rises after it, the
winner is always one of two neighbours of the probe time ``t - lookback``:
the latest candidate at or before it and the earliest one after it.  Both
come out of one sorted pass: candidates and probes are unioned, partitioned by
(key, time bucket) and scanned with a running ``last`` and a ``lead``, both
skipping nulls.  A probe sits in the bucket of its tick, and a candidate at
``x`` serves only ticks in [x + youngest age, x + oldest age], so it is
copied into exactly the buckets of that range: each probe finds all its
candidates in its own bucket.  No pairwise comparison is ever formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklake.functions.timecols import MICROS_PER_MINUTE, bucket_of, shift_minutes, whole_minutes_between

DEFAULT_BUCKET_SECONDS = 4 * 3600


def nearest_earlier(
    ticks: DataFrame,
    key: str = "pair",
    time_col: str = "ingested_at",
    value_col: str = "price",
    lookback: int = 30,
    max_gap: int = 120,
    early: int = 2,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Every row of ``ticks`` that has a candidate, with the chosen one.

    Adds ``reference_time``, ``reference_value`` and ``minutes_apart``.  The
    rows' own columns are kept unchanged.
    """
    oldest = lookback + max_gap
    youngest = lookback - early
    own_cols = ticks.columns
    t = F.col(time_col)

    cands = (
        ticks.filter(F.col(value_col).isNotNull())
        .select(
            F.col(key).alias("__key"),
            t.alias("__t"),
            F.lit(0).alias("__kind"),
            F.struct(t.alias("time"), F.col(value_col).alias("value")).alias("__ref"),
            F.lit(None).cast(ticks.select(F.struct(*own_cols)).schema[0].dataType).alias("__cur"),
            F.explode(
                F.sequence(bucket_of(shift_minutes(t, youngest), bucket_seconds), bucket_of(shift_minutes(t, oldest), bucket_seconds))
            ).alias("__b"),
        )
    )
    ref_type = cands.schema["__ref"].dataType
    probes = ticks.select(
        F.col(key).alias("__key"),
        shift_minutes(t, -lookback).alias("__t"),
        F.lit(1).alias("__kind"),
        F.lit(None).cast(ref_type).alias("__ref"),
        F.struct(*own_cols).alias("__cur"),
        bucket_of(t, bucket_seconds).alias("__b"),
    )
    w = Window.partitionBy("__key", "__b").orderBy("__t", "__kind")
    scanned = cands.unionByName(probes).select(
        "__kind",
        "__cur",
        F.last("__ref", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("__before"),
        F.expr("lead(__ref, 1) IGNORE NULLS OVER (PARTITION BY __key, __b ORDER BY __t, __kind)").alias("__after"),
    ).filter(F.col("__kind") == 1)

    cur_t = F.col("__cur").getField(time_col)
    before_t = F.col("__before.time")
    after_t = F.col("__after.time")
    before_ok = before_t.isNotNull() & (before_t >= shift_minutes(cur_t, -oldest))
    after_ok = after_t.isNotNull() & (after_t <= shift_minutes(cur_t, -youngest))
    m_before = whole_minutes_between(before_t, cur_t)
    m_after = whole_minutes_between(after_t, cur_t)
    target = F.lit(lookback * MICROS_PER_MINUTE)
    exact_before = F.abs(F.unix_micros(cur_t) - F.unix_micros(before_t) - target)
    exact_after = F.abs(F.unix_micros(cur_t) - F.unix_micros(after_t) - target)
    d_before = F.abs(m_before - lookback)
    d_after = F.abs(m_after - lookback)
    take_after = after_ok & (
        ~before_ok | (d_after < d_before) | ((d_after == d_before) & (exact_after <= exact_before))
    )
    chosen = F.when(take_after, F.col("__after")).when(before_ok, F.col("__before"))
    picked = scanned.select("__cur", chosen.alias("__ref")).filter(F.col("__ref").isNotNull())
    return picked.select(
        *[F.col("__cur").getField(c).alias(c) for c in own_cols],
        F.col("__ref.time").alias("reference_time"),
        F.col("__ref.value").alias("reference_value"),
        whole_minutes_between(F.col("__ref.time"), F.col("__cur").getField(time_col)).alias("minutes_apart"),
    )


def lookback_candidates(
    ticks: DataFrame,
    key: str = "pair",
    time_col: str = "ingested_at",
    value_col: str = "price",
    lookback: int = 30,
    max_gap: int = 120,
    early: int = 2,
    bucket_seconds: int = 1800,
) -> DataFrame:
    """Left range self-join: each row with every same-key row aged in range.

    A row with no such partner appears once with null partner columns.  The
    output is inherently one row per (tick, candidate); the join is an
    equi-join on (key, bucket) with the age range as a residual condition,
    the partner side copied into the buckets its range reaches.  Short
    buckets keep the residual comparisons close to the output size.
    """
    oldest = lookback + max_gap
    youngest = lookback - early
    t = F.col(time_col)
    left = ticks.select(
        F.col(key).alias("__key"), t.alias("__t"), F.col(value_col).alias("__v"),
        bucket_of(t, bucket_seconds).alias("__b"),
    )
    right = ticks.select(
        F.col(key).alias("__rkey"), t.alias("past_time"), F.col(value_col).alias("past_value"),
        F.explode(
            F.sequence(bucket_of(shift_minutes(t, youngest), bucket_seconds), bucket_of(shift_minutes(t, oldest), bucket_seconds))
        ).alias("__rb"),
    )
    cond = (
        (F.col("__key") == F.col("__rkey"))
        & (F.col("__b") == F.col("__rb"))
        & (F.col("past_time") >= shift_minutes(F.col("__t"), -oldest))
        & (F.col("past_time") <= shift_minutes(F.col("__t"), -youngest))
    )
    joined = left.join(right, cond, "left")
    return joined.select(
        F.col("__key").alias(key), F.col("__t").alias(time_col), F.col("__v").alias(value_col),
        "past_value", "past_time",
        whole_minutes_between(F.col("past_time"), F.col("__t")).alias("minutes_apart"),
    )
