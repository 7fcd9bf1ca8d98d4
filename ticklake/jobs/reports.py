"""Jobs for reports, data checks and approximate summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticklake.jobs.core import as_table, bronze, silver_ticks, staged_ticks
from ticklake.jobs.sql_parts import FIRST_BAD_FIELD_SQL, SILVER_CTE, STAGED_CTE, alerts_sql, candles_sql, vwap_sql, with_ctes
from ticklake.plans import gold, quality, reports, staging
from ticklake.schemas import STAGED_COLUMNS
from ticklake.sources.tables import read_table

_ALERTS = with_ctes(SILVER_CTE, alerts_sql("silver"))
_CANDLES = with_ctes(SILVER_CTE, candles_sql("silver", 30))
_VWAP = with_ctes(SILVER_CTE, vwap_sql("silver"))


def _alerts(spark: SparkSession, folder: str) -> DataFrame:
    return gold.price_alerts(silver_ticks(spark, folder))


ALERT_DISTRIBUTION_SQL = _ALERTS + """
SELECT pair, alert_type, count(*) AS alert_count,
  count(*) / sum(count(*)) OVER (PARTITION BY pair) AS share
FROM alerts GROUP BY pair, alert_type"""


def alert_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Alert counts per pair and type with each type's share of the pair's alerts."""
    return reports.alert_distribution(_alerts(spark, folder))


ALERT_FREQUENCY_SQL = _ALERTS + """
SELECT event_date, pair, alert_type, count(*) AS alert_count FROM alerts GROUP BY event_date, pair, alert_type"""


def alert_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts per day, pair and type."""
    return reports.alert_frequency(_alerts(spark, folder))


DAILY_PAIR_SUMMARY_SQL = with_ctes(SILVER_CTE) + """
SELECT pair, event_date, count(*) AS ticks,
  arg_min_null(price, ingested_at) AS first_price, arg_max_null(price, ingested_at) AS last_price,
  min(price) AS min_price, max(price) AS max_price, avg(bid_ask_spread) AS mean_spread,
  max(seconds_since_last_tick) AS max_gap_seconds
FROM silver GROUP BY pair, event_date"""


def daily_pair_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per pair and day: tick count, first/last/min/max price, mean spread, longest gap."""
    return reports.daily_pair_summary(silver_ticks(spark, folder))


NULL_PROFILE_SQL = with_ctes(STAGED_CTE) + "\n" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS failures, count(*) AS total_rows FROM staged"
    for c in STAGED_COLUMNS
)


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Null counts for every staged column."""
    return staging.null_profile(staged_ticks(spark, folder))


ACCEPTED_PAIRS_CHECK_SQL = with_ctes(SILVER_CTE) + """
SELECT pair, count(*) AS failures FROM silver
WHERE pair IS NOT NULL AND pair NOT IN (SELECT pair FROM tracked_pairs)
GROUP BY pair"""


def accepted_pairs_check(spark: SparkSession, folder: str) -> DataFrame:
    """Silver pairs that are not in the tracked pair list, with their row counts."""
    return reports.accepted_pairs_check(silver_ticks(spark, folder), read_table(spark, folder, "tracked_pairs"))


PAIR_COVERAGE_SQL = with_ctes(SILVER_CTE) + """,
seen AS (
  SELECT s.pair, count(*) AS ticks, min(s.ingested_at) AS first_tick, max(s.ingested_at) AS last_tick,
    count(*) FILTER (WHERE t.delisted_at IS NOT NULL AND s.ingested_at > timezone('UTC', t.delisted_at)) AS after_d
  FROM silver s LEFT JOIN tracked_pairs t ON s.pair = t.pair GROUP BY s.pair
)
SELECT coalesce(t.pair, seen.pair) AS pair, t.pair IS NOT NULL AS tracked, coalesce(seen.ticks, 0) AS ticks,
  seen.first_tick, seen.last_tick, timezone('UTC', t.delisted_at) AS delisted_at,
  coalesce(seen.after_d, 0) AS ticks_after_delisting
FROM tracked_pairs t FULL OUTER JOIN seen ON t.pair = seen.pair"""


def pair_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Tracked pairs against pairs seen in silver: first/last tick, ticks after delisting."""
    return reports.pair_coverage(silver_ticks(spark, folder), read_table(spark, folder, "tracked_pairs"))


PAYLOAD_QUARANTINE_SQL = f"""
WITH complete AS (
  SELECT pair, ingestion_time, landed_at, data FROM bronze_raw
  WHERE pair IS NOT NULL AND data IS NOT NULL AND ingestion_time IS NOT NULL
),
shaped AS (
  SELECT *, CASE WHEN json_valid(data) AND json_type(data) = 'OBJECT' THEN data END AS js,
    CASE WHEN NOT json_valid(data) THEN 'invalid_json' WHEN json_type(data) <> 'OBJECT' THEN 'not_object' END AS shape
  FROM complete
),
flagged AS (SELECT *, {FIRST_BAD_FIELD_SQL} AS bad FROM shaped)
SELECT pair, timezone('UTC', ingestion_time) AS ingestion_time, timezone('UTC', landed_at) AS landed_at, data,
  coalesce(shape, 'bad_number') AS reason, CASE WHEN shape IS NULL THEN bad END AS field_name
FROM flagged WHERE shape IS NOT NULL OR bad IS NOT NULL"""


def payload_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows strict staging would reject, with the first reason and field, in a table of their own."""
    return as_table(staging.payload_quarantine(bronze(spark, folder)), "payload_quarantine")


PAYLOAD_SHAPE_PROFILE_SQL = """
WITH p AS (
  SELECT CAST(timezone('UTC', ingestion_time) AS DATE) AS event_date, CAST(data AS JSON) AS js FROM (
    SELECT ingestion_time, CASE WHEN json_valid(data) THEN data END AS data FROM bronze_raw WHERE ingestion_time IS NOT NULL
  ) WHERE data IS NOT NULL AND json_type(data) = 'OBJECT'
),
names AS (SELECT event_date, js, unnest(json_keys(js)) AS name FROM p),
members AS (SELECT event_date, name, json_extract(js, '$."' || name || '"') AS v FROM names),
places AS (SELECT event_date, name, v, unnest(range(CAST(json_array_length(v) AS BIGINT))) AS i FROM members WHERE json_type(v) = 'ARRAY'),
found AS (
  SELECT event_date, name AS path, json_type(v) AS t FROM members
  UNION ALL SELECT event_date, name || '[' || i || ']', json_type(json_extract(v, '$[' || i || ']')) FROM places
)
SELECT event_date, path,
  CASE t WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
    WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS json_type,
  count(*) AS row_count, any_value(n) AS payloads
FROM found JOIN (SELECT event_date, count(*) AS n FROM p GROUP BY event_date) USING (event_date)
GROUP BY 1, 2, 3"""


def payload_shape_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Members and value types in each day's payloads, to notice a changed response format."""
    return staging.payload_shapes(bronze(spark, folder))


DUPLICATE_TICK_REPORT_SQL = with_ctes(STAGED_CTE) + f""",
versions AS (SELECT {', '.join(STAGED_COLUMNS)}, count(*) AS n FROM staged GROUP BY ALL),
per_key AS (SELECT pair, ingested_at, event_date, sum(n) AS rows_, count(*) AS versions FROM versions GROUP BY ALL)
SELECT pair, event_date, count(*) AS keys, CAST(sum(rows_) - count(*) AS BIGINT) AS duplicate_rows,
  count(*) FILTER (WHERE versions > 1) AS conflicting_keys
FROM per_key GROUP BY pair, event_date HAVING max(rows_) > 1"""


def duplicate_tick_report(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated bronze ticks per pair and day: extra copies and conflicting keys."""
    return reports.duplicate_tick_report(staged_ticks(spark, folder))


CONFLICTING_DUPLICATES_SQL = with_ctes(SILVER_CTE) + f""",
versions AS (SELECT {', '.join(STAGED_COLUMNS)}, count(*) AS n FROM staged GROUP BY ALL),
per_key AS (SELECT pair, ingested_at, CAST(sum(n) AS BIGINT) AS copies, count(*) AS versions,
  min(price) AS min_price, max(price) AS max_price FROM versions GROUP BY pair, ingested_at)
SELECT k.pair, k.ingested_at, copies, versions, s.price AS kept_price, min_price, max_price
FROM per_key k JOIN silver s ON s.pair = k.pair AND s.ingested_at = k.ingested_at
WHERE versions > 1"""


def conflicting_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Tick keys whose bronze copies disagree, with the kept and discarded price range."""
    return reports.conflicting_duplicates(staged_ticks(spark, folder))


CROSSED_BOOK_TICKS_SQL = with_ctes(SILVER_CTE) + """
SELECT pair, event_date, count(*) FILTER (WHERE bid_ask_spread < 0) AS crossed_ticks, count(*) AS ticks,
  min(bid_ask_spread) FILTER (WHERE bid_ask_spread < 0) AS worst_spread
FROM silver GROUP BY pair, event_date HAVING count(*) FILTER (WHERE bid_ask_spread < 0) > 0"""


def crossed_book_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Per pair and day, ticks whose bid is above the ask."""
    return reports.crossed_book_ticks(silver_ticks(spark, folder))


LANDING_LAG_REPORT_SQL = """
WITH r AS (
  SELECT pair, CAST(timezone('UTC', ingestion_time) AS DATE) AS event_date,
    epoch_us(landed_at) - epoch_us(ingestion_time) AS lag_us FROM bronze_raw
  WHERE pair IS NOT NULL AND ingestion_time IS NOT NULL
)
SELECT pair, event_date,
  CASE WHEN lag_us < 0 THEN 'negative' WHEN lag_us < 60000000 THEN 'under_1m'
       WHEN lag_us < 3600000000 THEN '1m_to_1h' ELSE 'over_1h' END AS band,
  count(*) AS row_count, max(CAST(trunc(lag_us / 1000000) AS BIGINT)) AS max_lag_seconds
FROM r GROUP BY ALL"""


def landing_lag_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and largest landing lag per pair, tick date and lag band."""
    return reports.landing_lag_report(bronze(spark, folder))


FEED_GAP_REPORT_SQL = with_ctes(SILVER_CTE) + """
SELECT pair, previous_ingested_at AS gap_start, ingested_at AS gap_end, seconds_since_last_tick AS gap_seconds
FROM silver WHERE seconds_since_last_tick >= 600"""


def feed_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Consecutive ticks of a pair at least ten minutes apart."""
    return reports.feed_gap_report(silver_ticks(spark, folder))


SPREAD_PROFILE_HOURLY_SQL = with_ctes(SILVER_CTE) + """
SELECT pair, date_trunc('hour', ingested_at) AS hour_start, count(*) AS ticks,
  avg(bid_ask_spread) AS mean_spread, max(bid_ask_spread) AS max_spread,
  avg(CASE WHEN price <> 0 THEN bid_ask_spread / price END) AS mean_relative_spread
FROM silver GROUP BY ALL"""


def spread_profile_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Per pair and UTC hour: ticks, mean and largest spread, mean relative spread."""
    return reports.spread_profile_hourly(silver_ticks(spark, folder))


MISSING_CANDLE_BUCKETS_SQL = _CANDLES + """,
b AS (SELECT pair, min(window_start) AS lo, max(window_start) AS hi FROM candles_out GROUP BY pair),
slots AS (SELECT pair, unnest(generate_series(lo + INTERVAL 30 MINUTE, hi - INTERVAL 30 MINUTE, INTERVAL 30 MINUTE)) AS window_start
          FROM b WHERE hi - lo >= INTERVAL 60 MINUTE)
SELECT s.pair, s.window_start FROM slots s
WHERE NOT EXISTS (SELECT 1 FROM candles_out c WHERE c.pair = s.pair AND c.window_start = s.window_start)"""


def missing_candle_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Empty 30-minute windows between each pair's first and last candle."""
    return reports.missing_candle_buckets(gold.ohlc_candles(silver_ticks(spark, folder), 30), 30)


VWAP_CROSSINGS_SQL = _VWAP + """,
sided AS (
  SELECT *, lag(vwap_position) OVER (PARTITION BY pair ORDER BY ingested_at) AS from_position
  FROM vwap WHERE vwap_position IN ('ABOVE_VWAP', 'BELOW_VWAP')
)
SELECT pair, ingested_at, price, vwap_24h, from_position, vwap_position AS to_position
FROM sided WHERE from_position IS NOT NULL AND from_position <> vwap_position"""


def vwap_crossings(spark: SparkSession, folder: str) -> DataFrame:
    """Ticks whose price moved to the other side of the VWAP since the previous sided tick."""
    return reports.vwap_crossings(gold.vwap_analysis(silver_ticks(spark, folder)))


VWAP_DAILY_SHARE_SQL = _VWAP + """
SELECT pair, event_date, vwap_position, count(*) AS ticks,
  count(*) / sum(count(*)) OVER (PARTITION BY pair, event_date) AS share
FROM vwap GROUP BY pair, event_date, vwap_position"""


def vwap_daily_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each pair's ticks above, below and at the VWAP per day."""
    return reports.vwap_daily_share(gold.vwap_analysis(silver_ticks(spark, folder)))


CANDLE_RETURN_CORRELATION_SQL = _CANDLES + """,
r AS (SELECT pair, window_start, pct_change FROM candles_out WHERE pct_change IS NOT NULL AND isfinite(pct_change)),
j AS (SELECT o.pair, o.pct_change AS x, a.pct_change AS y FROM r o JOIN r a ON a.window_start = o.window_start
      WHERE a.pair = 'XBTUSD' AND o.pair <> 'XBTUSD')
SELECT pair, count(*) AS windows,
  CASE WHEN var_pop(x) > 0 AND var_pop(y) > 0 THEN greatest(-1.0, least(1.0, corr(x, y))) END AS correlation
FROM j GROUP BY pair HAVING count(*) >= 3"""


def candle_return_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of each pair's 30-minute candle returns with XBTUSD's."""
    return reports.candle_return_correlation(gold.ohlc_candles(silver_ticks(spark, folder), 30))


QUALITY_REPORT_SQL = _ALERTS + """
SELECT table_name, column_name, check_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM (VALUES
  ('silver_prices', 'pair', 'not_null', (SELECT count(*) FROM silver WHERE pair IS NULL)),
  ('silver_prices', 'pair', 'accepted_values',
     (SELECT count(*) FROM silver WHERE pair IS NOT NULL AND pair NOT IN (SELECT pair FROM tracked_pairs))),
  ('silver_prices', 'price', 'not_null', (SELECT count(*) FROM silver WHERE price IS NULL)),
  ('silver_prices', 'ingested_at', 'not_null', (SELECT count(*) FROM silver WHERE ingested_at IS NULL)),
  ('silver_prices', 'event_date', 'not_null', (SELECT count(*) FROM silver WHERE event_date IS NULL)),
  ('gold_alerts', 'alert_type', 'not_null', (SELECT count(*) FROM alerts WHERE alert_type IS NULL)),
  ('gold_alerts', 'alert_type', 'accepted_values',
     (SELECT count(*) FROM alerts WHERE alert_type NOT IN ('DROP', 'SPIKE')))
) AS t(table_name, column_name, check_name, failures)
"""


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The seven declared checks on silver and alerts."""
    silver = silver_ticks(spark, folder)
    return quality.quality_report(silver, gold.price_alerts(silver), read_table(spark, folder, "tracked_pairs"))


def tick_gap_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50, p90, p99 of seconds between consecutive ticks per pair."""
    return reports.tick_gap_percentiles(silver_ticks(spark, folder))


def landing_lag_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and p99 landing lag per landing day."""
    return reports.landing_lag_percentiles(bronze(spark, folder))


def spread_median_per_pair(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median relative bid-ask spread of each pair."""
    return reports.spread_median_per_pair(silver_ticks(spark, folder))


def distinct_ticks_per_day_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows per day and an approximate count of distinct tick keys."""
    return reports.distinct_ticks_per_day_approx(staged_ticks(spark, folder))


CANDLE_VOLATILITY_DAILY_SQL = _CANDLES + """
SELECT pair, event_date, count(*) AS candles,
  CASE WHEN count(*) > 1 THEN stddev_samp(pct_change) END AS return_stddev, max(abs(pct_change)) AS max_abs_return
FROM candles_out WHERE pct_change IS NOT NULL AND isfinite(pct_change) GROUP BY pair, event_date"""


def candle_volatility_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per pair and day: how much the 30-minute candle returns moved."""
    return reports.candle_volatility_daily(gold.ohlc_candles(silver_ticks(spark, folder), 30))
