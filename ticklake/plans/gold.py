"""The four gold analyses over silver ticks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.functions.timecols import floor_to_seconds, shift_minutes, utc_date
from ticklake.operators.band import band_join
from ticklake.operators.nearest import DEFAULT_BUCKET_SECONDS, nearest_earlier
from ticklake.operators.rebase import ratio_to, rebase
from ticklake.operators.series import positions_in_group
from ticklake.schemas import ALERT_COLUMNS, CANDLE_COLUMNS, COMPARISON_COLUMNS, VWAP_COLUMNS


def pct_change(new: Column, old: Column) -> Column:
    """(new / old - 1) x 100 rounded half away from zero to 4 places; null on a zero base."""
    return F.round((F.try_divide(new, old) - F.lit(1.0)) * F.lit(100.0), 4)


# --- candles -----------------------------------------------------------------


def time_bucket(ticks: DataFrame, interval_minutes: int = 30) -> DataFrame:
    """Epoch-aligned tumbling windows [window_start, window_end)."""
    start = floor_to_seconds(F.col("ingested_at"), interval_minutes * 60)
    return ticks.withColumn("window_start", start).withColumn(
        "window_end", shift_minutes(F.col("window_start"), interval_minutes)
    )


def ohlc_aggregate(bucketed: DataFrame) -> DataFrame:
    """Open, high, low, close, closing 24-hour volume and tick count per pair and window.

    Open and close are the first and last tick's prices even when null; high
    and low skip nulls.  ``min_by`` / ``max_by`` take them in one partial and
    final hash aggregate, with no sort.
    """
    t = F.col("ingested_at")
    return bucketed.groupBy("pair", "window_start", "window_end").agg(
        F.min_by("price", t).alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.max_by("price", t).alias("close_price"),
        F.max_by("volume_24h", t).alias("volume_at_close"),
        F.count(F.lit(1)).alias("tick_count"),
    )


def with_candle_change(candles: DataFrame) -> DataFrame:
    """Candle return in percent and an UP / DOWN / FLAT label on unrounded prices."""
    o, c = F.col("open_price"), F.col("close_price")
    return candles.withColumn("event_date", utc_date(F.col("window_start"))).withColumn(
        "pct_change", pct_change(c, o)
    ).withColumn("direction", F.when(c > o, "UP").when(c < o, "DOWN").otherwise("FLAT"))


def ohlc_candles(silver: DataFrame, interval_minutes: int = 30) -> DataFrame:
    """OHLC candles per pair; a window crossing midnight stays one row dated by its start."""
    candles = ohlc_aggregate(time_bucket(silver, interval_minutes))
    return with_candle_change(candles).select(*CANDLE_COLUMNS)


def rank_in_bucket(silver: DataFrame, interval_minutes: int = 30) -> DataFrame:
    """Position of each tick in its pair's window, from the start and from the end.

    Ranked in one-minute pieces offset by the counts of earlier and later
    pieces, so a dense window is never sorted whole in one task.
    """
    b = time_bucket(silver, interval_minutes).select("pair", "ingested_at", "price", "window_start")
    ranked = positions_in_group(b, ["pair", "window_start"], "ingested_at")
    return ranked.select(
        "pair", "ingested_at", "price", "window_start",
        F.col("__asc").alias("tick_asc"), F.col("__desc").alias("tick_desc"),
    )


# --- alerts ------------------------------------------------------------------


def price_changes(
    silver: DataFrame,
    lookback: int = 30,
    max_gap: int = 120,
    gap_slack: int = 5,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Every tick against the same pair's price nearest ``lookback`` minutes earlier.

    Rows without any candidate are absent.  A zero-priced reference gives a
    null change; the runner-up is not tried.
    """
    ticks = silver.select("pair", "ingested_at", "price", "event_date")
    matched = nearest_earlier(ticks, lookback=lookback, max_gap=max_gap, bucket_seconds=bucket_seconds)
    return matched.select(
        "pair",
        "ingested_at",
        F.col("price").alias("current_price"),
        F.col("reference_value").alias("reference_price"),
        "reference_time",
        "minutes_apart",
        pct_change(F.col("price"), F.col("reference_value")).alias("percent_change"),
        (F.col("minutes_apart") > lookback + gap_slack).alias("is_gap_comparison"),
        "event_date",
    )


def classify_alerts(changes: DataFrame, drop: float = -1.0, spike: float = 1.0) -> DataFrame:
    """Keep changes at or beyond either threshold, labelled DROP (tested first) or SPIKE."""
    p = F.col("percent_change")
    return changes.withColumn("alert_type", F.when(p <= drop, "DROP").when(p >= spike, "SPIKE")).filter(
        F.col("alert_type").isNotNull()
    )


def price_alerts(
    silver: DataFrame,
    drop: float = -1.0,
    spike: float = 1.0,
    lookback: int = 30,
    max_gap: int = 120,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Spike and drop alerts; every qualifying tick is an alert (no cool-down)."""
    changes = price_changes(silver, lookback=lookback, max_gap=max_gap, bucket_seconds=bucket_seconds)
    alerts = classify_alerts(changes, drop, spike)
    return alerts.select(
        F.col("ingested_at").alias("alert_time"),
        F.col("minutes_apart").alias("actual_lookback_minutes"),
        *[c for c in alerts.columns if c not in ("ingested_at", "minutes_apart")],
    ).select(*ALERT_COLUMNS)


# --- comparison ---------------------------------------------------------------


def select_series(ticks: DataFrame, pair: str, time_name: str, price_name: str) -> DataFrame:
    """One pair's series, matched exactly, with its time and price renamed."""
    return ticks.filter(F.col("pair") == F.lit(pair)).select(
        F.col("ingested_at").alias(time_name), F.col("price").alias(price_name)
    )


def matched_ticks(silver: DataFrame, left: str = "XBTUSD", right: str = "ETHUSD", tolerance_seconds: int = 30) -> DataFrame:
    """Ticks of two pairs matched in time: ``left_time``, ``btc_price``, ``right_time`` and ``eth_price``."""
    return band_join(
        select_series(silver, left, "left_time", "btc_price"),
        select_series(silver, right, "right_time", "eth_price"),
        "left_time",
        "right_time",
        tolerance_seconds,
    )


def earliest_matched() -> list[Column]:
    """Aggregates of matches: the earliest tick on either side with its price, even a null one."""
    return [
        F.min(F.struct("left_time", "btc_price")).alias("left_start"),
        F.min(F.struct("right_time", "eth_price")).alias("right_start"),
    ]


def rebase_matches(matched: DataFrame, left_base: Column, right_base: Column) -> DataFrame:
    """Comparison rows: both prices of each match as they are and rebased to 100; a null or zero base nulls its column."""
    return matched.select(
        F.col("left_time").alias("ingested_at"),
        "btc_price",
        "eth_price",
        ratio_to(F.col("btc_price"), left_base).alias("btc_indexed"),
        ratio_to(F.col("eth_price"), right_base).alias("eth_indexed"),
        utc_date(F.col("left_time")).alias("event_date"),
    ).select(*COMPARISON_COLUMNS)


def indexed_comparison(
    silver: DataFrame,
    left: str = "XBTUSD",
    right: str = "ETHUSD",
    tolerance_seconds: int = 30,
) -> DataFrame:
    """Two assets matched in time and each rebased to 100 at its earliest matched tick.

    Both bases come from one aggregate of the matches, a scalar subquery.
    Nothing is rounded and no correlation coefficient is computed.
    """
    matched = matched_ticks(silver, left, right, tolerance_seconds)
    starts = matched.select(F.struct(*earliest_matched())).scalar()
    return rebase_matches(
        matched, starts.getField("left_start").getField("btc_price"), starts.getField("right_start").getField("eth_price")
    )


def comparison_all_pairs(silver: DataFrame, left: str = "XBTUSD", tolerance_seconds: int = 30) -> DataFrame:
    """Every other pair compared with ``left``, bases taken per pair.

    The matches outnumber the ticks by far.  So the bases, one row a pair, are
    sent to them, and no match is shuffled.
    """
    lt = select_series(silver, left, "__lt", "btc_price")
    rt = silver.filter(F.col("pair") != F.lit(left)).select(
        "pair", F.col("ingested_at").alias("__rt"), F.col("price").alias("other_price")
    )
    matched = band_join(lt, rt, "__lt", "__rt", tolerance_seconds)
    bases = matched.groupBy("pair").agg(
        F.min_by("btc_price", "__lt").alias("__bl"), F.min_by("other_price", "__rt").alias("__br")
    )
    return matched.join(F.broadcast(bases), "pair").select(
        "pair",
        F.col("__lt").alias("ingested_at"),
        "btc_price",
        "other_price",
        ratio_to(F.col("btc_price"), F.col("__bl")).alias("btc_indexed"),
        ratio_to(F.col("other_price"), F.col("__br")).alias("other_indexed"),
        utc_date(F.col("__lt")).alias("event_date"),
    )


def rebase_all_pairs(silver: DataFrame) -> DataFrame:
    """Each pair's prices rebased to 100 at the pair's earliest tick, even a null one."""
    ticks = silver.select("pair", "ingested_at", "price")
    return rebase(ticks, "price", "ingested_at", "indexed", partition_by=("pair",))


# --- VWAP ----------------------------------------------------------------------


def with_vwap_deviation(ticks: DataFrame) -> DataFrame:
    """Distance of price from the reported 24-hour VWAP, absolute and in percent."""
    p, v = F.col("price"), F.col("vwap_24h")
    return ticks.withColumn("price_vs_vwap", F.round(p - v, 4)).withColumn("pct_from_vwap", pct_change(p, v))


def with_vwap_position(ticks: DataFrame) -> DataFrame:
    """ABOVE_VWAP / BELOW_VWAP / AT_VWAP on unrounded values; AT_VWAP when either is null."""
    p, v = F.col("price"), F.col("vwap_24h")
    return ticks.withColumn(
        "vwap_position", F.when(p > v, "ABOVE_VWAP").when(p < v, "BELOW_VWAP").otherwise("AT_VWAP")
    )


def vwap_analysis(silver: DataFrame) -> DataFrame:
    """VWAP deviation and position per tick; the VWAP is the reported one."""
    return with_vwap_position(with_vwap_deviation(silver)).select(*VWAP_COLUMNS)
