"""Reports over silver, staging and bronze: coverage, duplicates, gaps, spreads.

Every report is a grouped aggregate (partial aggregation before the
shuffle) or a bucketed series scan; none collects a pair's rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklake.functions.timecols import (
    MICROS_PER_SECOND,
    floor_to_seconds,
    utc_date,
    whole_seconds_between,
)
from ticklake.operators.series import previous_in_series
from ticklake.schemas import SILVER_COLUMNS, SILVER_INPUT_COLUMNS, SILVER_KEY, STAGED_COLUMNS

# Accuracy passed to percentile_approx: rank error at most 1/accuracy of n.
PERCENTILE_ACCURACY = 10_000


def latest_per_pair(silver: DataFrame) -> DataFrame:
    """The most recent tick of every pair, all columns unchanged.

    A ``max_by`` over a struct of all columns is a partial and final
    aggregate: each task keeps one row per pair before the shuffle, so a busy
    pair costs no more than a quiet one.
    """
    latest = silver.groupBy("pair").agg(F.max_by(F.struct(*SILVER_COLUMNS), F.col("ingested_at")).alias("__row"))
    return latest.select(*[F.col("__row").getField(c).alias(c) for c in SILVER_COLUMNS])


# --- alerts summaries ----------------------------------------------------------


def alert_distribution(alerts: DataFrame) -> DataFrame:
    """Alert counts per pair and type, with each type's share of the pair's alerts."""
    counts = alerts.groupBy("pair", "alert_type").agg(F.count(F.lit(1)).alias("alert_count"))
    total = F.sum("alert_count").over(Window.partitionBy("pair"))
    return counts.withColumn("share", F.col("alert_count") / total)


def alert_frequency(alerts: DataFrame) -> DataFrame:
    """Alerts per day, pair and type."""
    return alerts.groupBy("event_date", "pair", "alert_type").agg(F.count(F.lit(1)).alias("alert_count"))


# --- silver summaries ----------------------------------------------------------


def daily_pair_summary(silver: DataFrame) -> DataFrame:
    """Per pair and day: ticks, first/last/min/max price, mean spread, longest gap."""
    t = F.col("ingested_at")
    return silver.groupBy("pair", "event_date").agg(
        F.count(F.lit(1)).alias("ticks"),
        F.min_by("price", t).alias("first_price"),
        F.max_by("price", t).alias("last_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("bid_ask_spread").alias("mean_spread"),
        F.max("seconds_since_last_tick").alias("max_gap_seconds"),
    )


def crossed_book_ticks(silver: DataFrame) -> DataFrame:
    """Per pair and day, ticks whose bid is above the ask (negative spread)."""
    s = F.col("bid_ask_spread")
    out = silver.groupBy("pair", "event_date").agg(
        F.count_if(s < 0).alias("crossed_ticks"),
        F.count(F.lit(1)).alias("ticks"),
        F.min(F.when(s < 0, s)).alias("worst_spread"),
    )
    return out.filter(F.col("crossed_ticks") > 0)


def feed_gap_report(silver: DataFrame, min_gap_seconds: int = 600) -> DataFrame:
    """Consecutive ticks of a pair at least ``min_gap_seconds`` apart."""
    return silver.filter(F.col("seconds_since_last_tick") >= min_gap_seconds).select(
        "pair",
        F.col("previous_ingested_at").alias("gap_start"),
        F.col("ingested_at").alias("gap_end"),
        F.col("seconds_since_last_tick").alias("gap_seconds"),
    )


def spread_profile_hourly(silver: DataFrame) -> DataFrame:
    """Per pair and UTC hour: ticks, mean and largest spread, mean spread relative to price."""
    s, p = F.col("bid_ask_spread"), F.col("price")
    rel = F.when(s.isNotNull() & p.isNotNull() & (p != 0), F.try_divide(s, p))
    return (
        silver.withColumn("hour_start", floor_to_seconds(F.col("ingested_at"), 3600))
        .groupBy("pair", "hour_start")
        .agg(
            F.count(F.lit(1)).alias("ticks"),
            F.avg(s).alias("mean_spread"),
            F.max(s).alias("max_spread"),
            F.avg(rel).alias("mean_relative_spread"),
        )
    )


def tick_gap_percentiles(silver: DataFrame) -> DataFrame:
    """Approximate p50, p90 and p99 of seconds between consecutive ticks, per pair."""
    g = F.col("seconds_since_last_tick")
    q = F.percentile_approx(g, [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return (
        silver.filter(g.isNotNull())
        .groupBy("pair")
        .agg(F.count(F.lit(1)).alias("gaps"), q.alias("__q"))
        .select("pair", "gaps", *[F.col("__q")[i].cast("long").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])
    )


def spread_median_per_pair(silver: DataFrame) -> DataFrame:
    """Approximate median relative spread of each pair, to rank pairs by liquidity."""
    s, p = F.col("bid_ask_spread"), F.col("price")
    rel = silver.filter(s.isNotNull() & p.isNotNull() & (p != 0)).withColumn("__rel", F.try_divide(s, p))
    return rel.groupBy("pair").agg(
        F.count(F.lit(1)).alias("ticks"),
        F.percentile_approx("__rel", 0.5, PERCENTILE_ACCURACY).alias("median_spread"),
    )


# --- tracked pairs -------------------------------------------------------------


def _pair_counts(silver: DataFrame) -> DataFrame:
    return silver.filter(F.col("pair").isNotNull()).groupBy("pair").agg(F.count(F.lit(1)).alias("failures"))


def accepted_pairs_check(silver: DataFrame, tracked: DataFrame) -> DataFrame:
    """Silver pairs equal to no tracked pair (exact match), with their row counts.

    Silver is reduced to one row per pair before it meets the pair list.
    """
    listed = tracked.select("pair").distinct()
    return _pair_counts(silver).join(listed, "pair", "left_anti").select("pair", "failures")


def pair_coverage(silver: DataFrame, tracked: DataFrame) -> DataFrame:
    """Tracked pairs against pairs seen in silver, with ticks after delisting."""
    t = F.col("ingested_at")
    listed = tracked.select("pair", "delisted_at")
    seen = (
        silver.filter(F.col("pair").isNotNull())
        .select("pair", "ingested_at")
        .join(listed, "pair", "left")
        .groupBy("pair")
        .agg(
            F.count(F.lit(1)).alias("ticks"),
            F.min(t).alias("first_tick"),
            F.max(t).alias("last_tick"),
            F.count_if(F.col("delisted_at").isNotNull() & (t > F.col("delisted_at"))).alias("ticks_after_delisting"),
        )
    )
    flagged = listed.withColumn("tracked", F.lit(True))
    out = flagged.join(seen, "pair", "full")
    return out.select(
        "pair",
        F.coalesce(F.col("tracked"), F.lit(False)).alias("tracked"),
        F.coalesce(F.col("ticks"), F.lit(0)).cast("long").alias("ticks"),
        "first_tick",
        "last_tick",
        "delisted_at",
        F.coalesce(F.col("ticks_after_delisting"), F.lit(0)).cast("long").alias("ticks_after_delisting"),
    )


# --- duplicates ----------------------------------------------------------------


def _versions(staged: DataFrame) -> DataFrame:
    """Distinct staged rows per key with their copy counts, on one shuffle by key."""
    by_key = staged.repartition(*SILVER_KEY)
    return by_key.groupBy(*STAGED_COLUMNS).agg(F.count(F.lit(1)).alias("__n"))


def duplicate_tick_report(staged: DataFrame) -> DataFrame:
    """Per pair and day with a repeated key: keys, extra copies, keys whose copies differ."""
    per_key = _versions(staged).groupBy("pair", "ingested_at", "event_date").agg(
        F.sum("__n").alias("__rows"), F.count(F.lit(1)).alias("__versions")
    )
    out = per_key.groupBy("pair", "event_date").agg(
        F.count(F.lit(1)).alias("keys"),
        (F.sum("__rows") - F.count(F.lit(1))).alias("duplicate_rows"),
        F.count_if(F.col("__versions") > 1).alias("conflicting_keys"),
        F.max("__rows").alias("__max_rows"),
    )
    return out.filter(F.col("__max_rows") > 1).select(
        "pair", "event_date", "keys", F.col("duplicate_rows").cast("long"), "conflicting_keys"
    )


def conflicting_duplicates(staged: DataFrame) -> DataFrame:
    """Every key whose staged copies differ, with the kept and discarded price range."""
    values = [c for c in SILVER_INPUT_COLUMNS if c not in SILVER_KEY]
    per_key = _versions(staged).groupBy("pair", "ingested_at").agg(
        F.sum("__n").alias("copies"),
        F.count(F.lit(1)).alias("versions"),
        F.max(F.struct(*values)).getField("price").alias("kept_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    return per_key.filter(F.col("versions") > 1).select(
        "pair", "ingested_at", F.col("copies").cast("long"), "versions", "kept_price", "min_price", "max_price"
    )


def distinct_ticks_per_day_approx(staged: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Staged rows per day and an approximate count of distinct (pair, ingested_at)."""
    return staged.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("staged_rows"),
        F.approx_count_distinct(F.xxhash64("pair", "ingested_at"), rsd).alias("distinct_keys"),
    )


# --- landing -------------------------------------------------------------------


def _lag_micros() -> F.Column:
    return F.unix_micros(F.col("landed_at")) - F.unix_micros(F.col("ingestion_time"))


def landing_lag_report(bronze: DataFrame) -> DataFrame:
    """Rows and largest lag per pair, tick date and lag band (negative, <1 m, <1 h, over)."""
    lag = _lag_micros()
    band = (
        F.when(lag < 0, "negative")
        .when(lag < 60 * MICROS_PER_SECOND, "under_1m")
        .when(lag < 3600 * MICROS_PER_SECOND, "1m_to_1h")
        .otherwise("over_1h")
    )
    rows = bronze.filter(F.col("pair").isNotNull() & F.col("ingestion_time").isNotNull())
    return (
        rows.select(
            "pair",
            utc_date(F.col("ingestion_time")).alias("event_date"),
            band.alias("band"),
            whole_seconds_between(F.col("ingestion_time"), F.col("landed_at")).alias("__lag_s"),
        )
        .groupBy("pair", "event_date", "band")
        .agg(F.count(F.lit(1)).alias("row_count"), F.max("__lag_s").alias("max_lag_seconds"))
    )


def landing_lag_percentiles(bronze: DataFrame) -> DataFrame:
    """Approximate median and p99 landing lag per landing day."""
    rows = bronze.filter(F.col("ingestion_time").isNotNull()).select(
        utc_date(F.col("landed_at")).alias("landed_date"),
        whole_seconds_between(F.col("ingestion_time"), F.col("landed_at")).alias("lag_seconds"),
    )
    q = F.percentile_approx("lag_seconds", [0.5, 0.99], PERCENTILE_ACCURACY)
    return rows.groupBy("landed_date").agg(F.count(F.lit(1)).alias("row_count"), q.alias("__q")).select(
        "landed_date", "row_count", F.col("__q")[0].cast("long").alias("p50"), F.col("__q")[1].cast("long").alias("p99")
    )


# --- candles and VWAP follow-ups -----------------------------------------------


def missing_candle_buckets(candles: DataFrame, interval_minutes: int = 30) -> DataFrame:
    """Empty windows strictly between each pair's first and last candle.

    The candidate windows per pair number (time span / interval), whatever
    the tick volume; they are generated per pair and day so no list grows
    with the covered span in one row.
    """
    step = interval_minutes * 60 * MICROS_PER_SECOND
    bounds = candles.groupBy("pair").agg(
        F.unix_micros(F.min("window_start")).alias("__lo"), F.unix_micros(F.max("window_start")).alias("__hi")
    )
    day = 86_400 * MICROS_PER_SECOND
    days = bounds.select(
        "pair", "__lo", "__hi",
        F.explode(F.sequence(F.floor(F.col("__lo") / day), F.floor(F.col("__hi") / day))).alias("__day"),
    )
    first_in_day = F.greatest(F.col("__lo") + step, F.ceil(F.col("__day") * day / step) * step)
    last_in_day = F.least(F.col("__hi") - step, F.ceil((F.col("__day") + 1) * day / step) * step - step)
    slots = days.filter(first_in_day <= last_in_day).select(
        "pair",
        F.explode(F.sequence(first_in_day.cast("long"), last_in_day.cast("long"), F.lit(step).cast("long"))).alias("__w"),
    )
    slots = slots.select("pair", F.timestamp_micros("__w").alias("window_start"))
    return slots.join(candles.select("pair", "window_start"), ["pair", "window_start"], "left_anti")


def vwap_crossings(vwap: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Sided ticks whose side differs from the pair's previous sided tick."""
    sided = vwap.filter(F.col("vwap_position").isin("ABOVE_VWAP", "BELOW_VWAP")).select(
        "pair", "ingested_at", "price", "vwap_24h", "vwap_position"
    )
    prev = previous_in_series(sided, "pair", "ingested_at", ["vwap_position"], "__prev", bucket_seconds)
    from_pos = F.col("__prev").getField("vwap_position")
    return prev.filter(from_pos.isNotNull() & (from_pos != F.col("vwap_position"))).select(
        "pair", "ingested_at", "price", "vwap_24h",
        from_pos.alias("from_position"), F.col("vwap_position").alias("to_position"),
    )


def vwap_daily_share(vwap: DataFrame) -> DataFrame:
    """Share of each pair's ticks above, below and at the VWAP per day."""
    counts = vwap.groupBy("pair", "event_date", "vwap_position").agg(F.count(F.lit(1)).alias("ticks"))
    return counts.withColumn("share", F.col("ticks") / F.sum("ticks").over(Window.partitionBy("pair", "event_date")))


def candle_return_correlation(candles: DataFrame, anchor: str = "XBTUSD", min_windows: int = 3) -> DataFrame:
    """Pearson correlation of each pair's candle returns with the anchor pair's.

    Shared windows are those where both returns are present and finite.  The
    anchor has one candle per window, so joining on the window pairs each
    candle with at most one anchor candle.
    """
    finite = F.col("pct_change").isNotNull() & ~F.isnan("pct_change") & (F.abs("pct_change") != float("inf"))
    returns = candles.filter(finite).select("pair", "window_start", F.col("pct_change").alias("__r"))
    base = returns.filter(F.col("pair") == anchor).select("window_start", F.col("__r").alias("__a"))
    others = returns.filter(F.col("pair") != anchor)
    joined = others.join(base, "window_start")
    # Pearson's r as covariance over the product of standard deviations; a
    # constant series has a zero deviation and gives null instead of an error.
    stats = joined.groupBy("pair").agg(
        F.count(F.lit(1)).alias("windows"),
        F.covar_pop("__r", "__a").alias("__cov"),
        F.stddev_pop("__r").alias("__sr"),
        F.stddev_pop("__a").alias("__sa"),
    )
    r = F.try_divide(F.col("__cov"), F.col("__sr") * F.col("__sa"))
    c = F.when((F.col("__sr") > 0) & (F.col("__sa") > 0), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
    return stats.filter(F.col("windows") >= min_windows).select("pair", "windows", c.alias("correlation"))



def candle_volatility_daily(candles: DataFrame) -> DataFrame:
    """Per pair and day: candles with a finite return, their sample deviation and the largest move.

    A quick view of which pairs were restless on which days; one row per
    pair and date with at least one finite return, the deviation null when
    there is only one.
    """
    r = F.col("pct_change")
    finite = r.isNotNull() & ~F.isnan(r) & (F.abs(r) != float("inf"))
    return (
        candles.filter(finite)
        .groupBy("pair", "event_date")
        .agg(
            F.count(F.lit(1)).alias("candles"),
            F.stddev_samp(r).alias("return_stddev"),
            F.max(F.abs(r)).alias("max_abs_return"),
        )
    )
