"""Jobs for charts and alert histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticklake.jobs.core import silver_ticks
from ticklake.jobs.sql_parts import SILVER_CTE, alerts_sql, candles_sql, with_ctes
from ticklake.plans import charts, gold

CONTINUOUS_CANDLES_SQL = with_ctes(SILVER_CTE, candles_sql("silver", 30)) + """,
spans AS (SELECT pair, min(window_start) AS lo, max(window_start) AS hi FROM candles_out GROUP BY pair),
slots AS (SELECT pair, unnest(generate_series(lo, hi, INTERVAL 30 MINUTE)) AS window_start FROM spans),
grid AS (
  SELECT s.pair, s.window_start, c.open_price, c.high_price, c.low_price, c.close_price, c.tick_count, c.pair IS NULL AS is_filled,
    last_value(c.close_price IGNORE NULLS) OVER (PARTITION BY s.pair ORDER BY s.window_start ROWS UNBOUNDED PRECEDING) AS carried
  FROM slots s LEFT JOIN candles_out c ON c.pair = s.pair AND c.window_start = s.window_start
),
filled AS (
  SELECT pair, window_start, if(is_filled, carried, open_price) AS open_price, if(is_filled, carried, high_price) AS high_price,
    if(is_filled, carried, low_price) AS low_price, if(is_filled, carried, close_price) AS close_price,
    coalesce(tick_count, 0) AS tick_count, is_filled
  FROM grid
)
SELECT *,
  CASE WHEN row_number() OVER (PARTITION BY pair ORDER BY window_start) >= 48
    THEN avg(close_price) OVER (PARTITION BY pair ORDER BY window_start ROWS 47 PRECEDING) END AS moving_average,
  CAST(window_start AS DATE) AS event_date
FROM filled"""


def continuous_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Half-hour candles without holes, with a 24-hour moving average of the close."""
    return charts.continuous_candles(gold.ohlc_candles(silver_ticks(spark, folder), 30))


ALERT_EPISODES_SQL = with_ctes(SILVER_CTE, alerts_sql("silver")) + """,
marked AS (
  SELECT *, coalesce(lag(alert_type) OVER w = alert_type AND alert_time - lag(alert_time) OVER w <= INTERVAL 30 MINUTE, false) AS goes_on
  FROM alerts WINDOW w AS (PARTITION BY pair ORDER BY alert_time)
),
numbered AS (SELECT *, sum(if(goes_on, 0, 1)) OVER (PARTITION BY pair ORDER BY alert_time) AS episode FROM marked)
SELECT pair, min(alert_type) AS alert_type, min(alert_time) AS episode_start, max(alert_time) AS episode_end, count(*) AS alerts,
  first(percent_change ORDER BY abs(percent_change) DESC, alert_time) AS peak_change,
  first(alert_time ORDER BY abs(percent_change) DESC, alert_time) AS peak_time,
  CAST(min(alert_time) AS DATE) AS event_date
FROM numbered GROUP BY pair, episode"""


def alert_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Price moves: successive alerts of one pair and type with their duration and peak."""
    return charts.alert_episodes(gold.price_alerts(silver_ticks(spark, folder)))
