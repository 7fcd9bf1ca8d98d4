"""Series for charts and histories: candles without holes, and alerts joined into episodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklake.functions.timecols import MICROS_PER_MINUTE, utc_date
from ticklake.operators.series import previous_in_series, with_last_known
from ticklake.plans.reports import missing_candle_buckets

PRICES = ["open_price", "high_price", "low_price", "close_price"]
MINUTES_A_DAY = 1440
#: Time bucket that spreads one pair's alerts over many tasks.
ALERT_BUCKET_SECONDS = 3600


def continuous_candles(candles: DataFrame, interval_minutes: int = 30) -> DataFrame:
    """Candles from each pair's first to last window without holes, with the mean close of the last 24 hours.

    An empty window has no ticks and takes the latest known close for all four
    prices.  ``moving_average`` leaves out null closes and is null until a pair
    has 24 hours of windows.  The interval must divide a day.
    """
    real = candles.select("pair", "window_start", *PRICES, "tick_count", F.lit(False).alias("is_filled"))
    empty = missing_candle_buckets(candles, interval_minutes).withColumn("is_filled", F.lit(True))
    known = with_last_known(real.unionByName(empty, allowMissingColumns=True), "pair", "window_start", "close_price", "__close")
    filled = known.select(
        "pair",
        "window_start",
        *[F.when(F.col("is_filled"), F.col("__close")).otherwise(F.col(price)).alias(price) for price in PRICES],
        F.coalesce("tick_count", F.lit(0)).alias("tick_count"),
        "is_filled",
        utc_date(F.col("window_start")).alias("event_date"),
    )
    # The last 24 hours of a window lie on its date and the one before, so each date gets a copy of the one before.
    frame = MINUTES_A_DAY // interval_minutes
    copied = filled.withColumn("__date", F.explode(F.array("event_date", F.date_add("event_date", 1))))
    last_day = Window.partitionBy("pair", "__date").orderBy("window_start").rowsBetween(1 - frame, Window.currentRow)
    average = F.when(F.count(F.lit(1)).over(last_day) == frame, F.avg("close_price").over(last_day))
    return (
        copied.withColumn("moving_average", average)
        .filter(F.col("__date") == F.col("event_date"))
        .select("pair", "window_start", *PRICES, "tick_count", "is_filled", "moving_average", "event_date")
    )


def alert_episodes(alerts: DataFrame, most_minutes_apart: int = 30) -> DataFrame:
    """Runs of successive alerts of one pair and type, each at most so many minutes after the one before.

    An alert of the other type ends an episode, midnight doesn't.  The peak is
    the change farthest from zero, the earliest of equal ones.
    """
    t = F.col("alert_time")
    rows = previous_in_series(
        alerts.select("pair", "alert_time", "alert_type", "percent_change"),
        "pair", "alert_time", ["alert_type"], "__before", ALERT_BUCKET_SECONDS,
    )
    apart = F.unix_micros(t) - F.unix_micros(F.col("__before.alert_time"))
    goes_on = (F.col("__before.alert_type") == F.col("alert_type")) & (apart <= most_minutes_apart * MICROS_PER_MINUTE)
    started = rows.withColumn("__start", F.when(~F.coalesce(goes_on, F.lit(False)), t))
    placed = with_last_known(started, "pair", "alert_time", "__start", "episode_start", ALERT_BUCKET_SECONDS)
    peak = F.max(F.struct(F.abs("percent_change"), -F.unix_micros(t), "percent_change", "alert_time"))
    return (
        placed.groupBy("pair", "alert_type", "episode_start")
        .agg(F.max("alert_time").alias("episode_end"), F.count(F.lit(1)).alias("alerts"), peak.alias("__peak"))
        .select(
            "pair", "alert_type", "episode_start", "episode_end", "alerts",
            F.col("__peak.percent_change").alias("peak_change"),
            F.col("__peak.alert_time").alias("peak_time"),
            utc_date(F.col("episode_start")).alias("event_date"),
        )
    )
