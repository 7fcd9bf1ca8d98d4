"""Jobs for staging, silver and the four gold tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticklake.jobs.sql_parts import (
    SILVER_CTE,
    STAGED_CTE,
    alerts_sql,
    candles_sql,
    changes_sql,
    comparison_sql,
    vwap_sql,
    with_ctes,
)
from ticklake.operators.nearest import lookback_candidates as _lookback_candidates
from ticklake.plans import gold, refresh, staging
from ticklake.plans.silver import silver_prices as _silver_prices
from ticklake.schemas import CANDLE_COLUMNS, SILVER_COLUMNS, STAGED_COLUMNS
from ticklake.session import scratch_path, use_utc
from ticklake.sources import store
from ticklake.sources.tables import read_table


def bronze(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "bronze_raw")


def as_table(rows: DataFrame, name: str) -> DataFrame:
    """The rows written as a new table in that table's layout, and read back."""
    return store.write_and_read(rows, scratch_path(rows.sparkSession, name), refresh.LAYOUT.get(name, ()))


def staged_ticks(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stage_ticks(bronze(spark, folder))


def silver_ticks(spark: SparkSession, folder: str) -> DataFrame:
    return _silver_prices(staged_ticks(spark, folder))


# --- staging -------------------------------------------------------------------

STAGE_TICKS_SQL = with_ctes(STAGED_CTE) + f"\nSELECT {', '.join(STAGED_COLUMNS)} FROM staged"


def stage_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Typed staging rows of every complete bronze envelope."""
    return staged_ticks(spark, folder)


def stage_ticks_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Staging that fails the job on any malformed payload or number."""
    return staging.stage_ticks(bronze(spark, folder), strict=True)


# --- silver --------------------------------------------------------------------

SILVER_PRICES_SQL = with_ctes(SILVER_CTE) + f"\nSELECT {', '.join(SILVER_COLUMNS)} FROM silver"


def silver_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated ticks with the previous tick time and whole seconds since it, stored by date."""
    return as_table(silver_ticks(spark, folder), refresh.SILVER)


LATEST_TICK_PER_PAIR_SQL = with_ctes(SILVER_CTE) + f"""
SELECT {', '.join(SILVER_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY pair ORDER BY ingested_at DESC) AS r FROM silver
) WHERE r = 1"""


def latest_tick_per_pair(spark: SparkSession, folder: str) -> DataFrame:
    """The most recent silver tick of every pair."""
    from ticklake.plans.reports import latest_per_pair

    return latest_per_pair(silver_ticks(spark, folder))


# --- candles -------------------------------------------------------------------


def _candles_statement(minutes: int) -> str:
    return with_ctes(SILVER_CTE, candles_sql("silver", minutes)) + f"\nSELECT {', '.join(CANDLE_COLUMNS)} FROM candles_out"


OHLC_CANDLES_SQL = _candles_statement(30)
CANDLES_HOURLY_SQL = _candles_statement(60)
CANDLES_DAILY_SQL = _candles_statement(1440)
CANDLES_50M_SQL = _candles_statement(50)


def ohlc_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Thirty-minute OHLC candles per pair, stored by date."""
    return as_table(gold.ohlc_candles(silver_ticks(spark, folder), 30), refresh.CANDLES)


def candles_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly OHLC candles per pair."""
    return gold.ohlc_candles(silver_ticks(spark, folder), 60)


def candles_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily OHLC candles per pair."""
    return gold.ohlc_candles(silver_ticks(spark, folder), 1440)


def candles_50m(spark: SparkSession, folder: str) -> DataFrame:
    """Fifty-minute OHLC candles; windows cross midnight and stay whole."""
    return gold.ohlc_candles(silver_ticks(spark, folder), 50)


RANK_IN_BUCKET_SQL = with_ctes(SILVER_CTE) + """
SELECT pair, ingested_at, price, window_start,
  row_number() OVER (PARTITION BY pair, window_start ORDER BY ingested_at) AS tick_asc,
  row_number() OVER (PARTITION BY pair, window_start ORDER BY ingested_at DESC) AS tick_desc
FROM (SELECT *, make_timestamp((epoch_us(ingested_at) // 1800000000) * 1800000000) AS window_start FROM silver)"""


def rank_in_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Each tick's position in its 30-minute window, from the start and from the end."""
    return gold.rank_in_bucket(silver_ticks(spark, folder), 30)


# --- alerts --------------------------------------------------------------------

PRICE_CHANGES_SQL = with_ctes(SILVER_CTE, changes_sql("silver")) + "\nSELECT * FROM changes"
PRICE_ALERTS_SQL = with_ctes(SILVER_CTE, alerts_sql("silver")) + "\nSELECT * FROM alerts"
PRICE_ALERTS_60M_SQL = (
    with_ctes(SILVER_CTE, alerts_sql("silver", drop=-2.0, spike=2.0, lookback=60, max_gap=120))
    + "\nSELECT * FROM alerts"
)


def price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every tick against the same pair's price nearest 30 minutes earlier."""
    return gold.price_changes(silver_ticks(spark, folder))


def price_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Spike and drop alerts at ±1 % against the price nearest 30 minutes earlier, stored by date."""
    return as_table(gold.price_alerts(silver_ticks(spark, folder)), refresh.ALERTS)


def price_alerts_60m(spark: SparkSession, folder: str) -> DataFrame:
    """Spike and drop alerts at ±2 % against the price nearest 60 minutes earlier."""
    return gold.price_alerts(silver_ticks(spark, folder), drop=-2.0, spike=2.0, lookback=60, max_gap=120)


LOOKBACK_CANDIDATES_SQL = with_ctes(SILVER_CTE) + """
SELECT s.pair, s.ingested_at, s.price, p.price AS past_price, p.ingested_at AS past_ingested_at,
  CAST(trunc((epoch_us(s.ingested_at) - epoch_us(p.ingested_at)) / 60000000) AS BIGINT) AS minutes_apart
FROM silver s LEFT JOIN silver p
  ON p.pair = s.pair
 AND p.ingested_at >= s.ingested_at - INTERVAL 150 MINUTE
 AND p.ingested_at <= s.ingested_at - INTERVAL 28 MINUTE"""


def lookback_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Every same-pair tick aged 28 to 150 minutes for each tick; lone ticks kept once."""
    out = _lookback_candidates(silver_ticks(spark, folder).select("pair", "ingested_at", "price"))
    return out.withColumnRenamed("past_value", "past_price").withColumnRenamed("past_time", "past_ingested_at").select(
        "pair", "ingested_at", "price", "past_price", "past_ingested_at", "minutes_apart"
    )


# --- comparison ----------------------------------------------------------------

INDEXED_COMPARISON_SQL = with_ctes(SILVER_CTE, comparison_sql("silver")) + "\nSELECT * FROM comparison"


def indexed_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """XBTUSD and ETHUSD ticks within 30 whole seconds, rebased to 100, stored by date."""
    return as_table(gold.indexed_comparison(silver_ticks(spark, folder)), refresh.COMPARISON)


COMPARISON_ALL_PAIRS_SQL = with_ctes(SILVER_CTE) + """,
l AS (SELECT ingested_at AS lt, price AS btc_price FROM silver WHERE pair = 'XBTUSD'),
r AS (SELECT pair, ingested_at AS rt, price AS other_price FROM silver WHERE pair <> 'XBTUSD'),
m AS (SELECT * FROM l JOIN r ON abs(epoch_us(rt) - epoch_us(lt)) < 31000000),
b AS (SELECT pair, arg_min_null(btc_price, lt) AS bl, arg_min_null(other_price, rt) AS br FROM m GROUP BY pair)
SELECT m.pair, lt AS ingested_at, btc_price, other_price,
  btc_price / NULLIF(bl, 0) * 100 AS btc_indexed, other_price / NULLIF(br, 0) * 100 AS other_indexed,
  CAST(lt AS DATE) AS event_date
FROM m JOIN b ON m.pair = b.pair"""


def comparison_all_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair compared with XBTUSD within 30 whole seconds, rebased per pair."""
    return gold.comparison_all_pairs(silver_ticks(spark, folder))


REBASE_ALL_PAIRS_SQL = with_ctes(SILVER_CTE) + """,
b AS (SELECT pair, arg_min_null(price, ingested_at) AS base FROM silver GROUP BY pair)
SELECT s.pair, s.ingested_at, s.price, s.price / NULLIF(b.base, 0) * 100 AS indexed
FROM silver s JOIN b ON s.pair = b.pair"""


def rebase_all_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Each pair's prices rebased to 100 at its earliest tick."""
    return gold.rebase_all_pairs(silver_ticks(spark, folder))


# --- VWAP ----------------------------------------------------------------------

VWAP_ANALYSIS_SQL = with_ctes(SILVER_CTE, vwap_sql("silver")) + "\nSELECT * FROM vwap"


def vwap_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Each tick's distance from its reported 24-hour VWAP, stored by date."""
    return as_table(gold.vwap_analysis(silver_ticks(spark, folder)), refresh.VWAP)
