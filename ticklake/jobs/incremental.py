"""Jobs for marks, merges, repairs, backfills and the strict-mark replay."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ticklake.jobs.core import bronze, silver_ticks, staged_ticks
from ticklake.jobs.sql_parts import (
    SILVER_CTE,
    SILVER_FROM_SOURCE_CTE,
    STAGED_CTE,
    VALUE_ORDER_SQL,
    alerts_sql,
    candles_sql,
    comparison_sql,
    vwap_sql,
    with_ctes,
)
from ticklake.plans import gold, incremental, replay
from ticklake.schemas import SILVER_COLUMNS, STAGED_COLUMNS
from ticklake.session import scratch_path, use_utc
from ticklake.sources import store
from ticklake.sources.tables import read_table


def _prior(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "prior_silver")


_PRIOR_CTE = "prior AS (SELECT * REPLACE (timezone('UTC', ingested_at) AS ingested_at, " \
    "timezone('UTC', previous_ingested_at) AS previous_ingested_at) FROM prior_silver)"
_MARK_CTE = "mark AS (SELECT coalesce(max(ingested_at), TIMESTAMP '1970-01-01 00:00:00') AS m FROM prior)"

SILVER_HIGH_WATER_MARK_SQL = f"WITH {_PRIOR_CTE}, {_MARK_CTE} SELECT m AS high_water_mark FROM mark"


def silver_high_water_mark(spark: SparkSession, folder: str) -> DataFrame:
    """Latest ingested_at of the stored silver table, or 1970-01-01 when empty."""
    return incremental.high_water_mark(_prior(spark, folder))


ROWS_AFTER_MARK_SQL = with_ctes(STAGED_CTE, _PRIOR_CTE, _MARK_CTE) + f"""
SELECT {', '.join(STAGED_COLUMNS)} FROM staged WHERE ingested_at > (SELECT m FROM mark)"""


def rows_after_mark(spark: SparkSession, folder: str) -> DataFrame:
    """Staged ticks strictly newer than the stored silver table's single mark."""
    return incremental.rows_after(staged_ticks(spark, folder), _prior(spark, folder))


ROWS_SINCE_MARK_SQL = with_ctes(SILVER_CTE, _PRIOR_CTE, _MARK_CTE) + f"""
SELECT {', '.join(SILVER_COLUMNS)} FROM silver WHERE ingested_at >= (SELECT m FROM mark) - INTERVAL 60 MINUTE"""


def rows_since_mark(spark: SparkSession, folder: str) -> DataFrame:
    """Silver ticks from the stored mark minus two 30-minute intervals, inclusive."""
    return incremental.rows_since(silver_ticks(spark, folder), _prior(spark, folder), overlap_minutes=60)


UPSERT_SILVER_SQL = with_ctes(SILVER_CTE, _PRIOR_CTE) + f"""
SELECT {', '.join(SILVER_COLUMNS)} FROM silver
UNION ALL
SELECT {', '.join(SILVER_COLUMNS)} FROM prior p
WHERE NOT EXISTS (SELECT 1 FROM silver s WHERE s.pair = p.pair AND s.ingested_at = p.ingested_at)"""


def upsert_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Merge a fresh silver build into a stored copy of the prior silver table by key."""
    target = scratch_path(spark, "silver_prices")
    store.write_table(_prior(spark, folder).select(*SILVER_COLUMNS), target)
    store.upsert(spark, target, silver_ticks(spark, folder), ["pair", "ingested_at"])
    return spark.read.parquet(target).select(*SILVER_COLUMNS)


REPAIR_PRIOR_SILVER_GAPS_SQL = f"WITH {_PRIOR_CTE}" + f"""
SELECT {', '.join(SILVER_COLUMNS[:-2])},
  lag(ingested_at) OVER (PARTITION BY pair ORDER BY ingested_at) AS previous_ingested_at,
  CAST(trunc((epoch_us(ingested_at) - epoch_us(lag(ingested_at) OVER (PARTITION BY pair ORDER BY ingested_at))) / 1000000) AS BIGINT)
    AS seconds_since_last_tick
FROM prior"""


def repair_prior_silver_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """The stored silver table with gap columns recomputed over each pair's whole history."""
    return incremental.repair_gaps(_prior(spark, folder))


WRITE_PARTITIONED_SILVER_SQL = with_ctes(SILVER_CTE) + f"\nSELECT {', '.join(SILVER_COLUMNS)} FROM silver"


def write_partitioned_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Silver written partitioned by event_date and ordered by pair and time, read back."""
    target = scratch_path(spark, "silver_prices")
    store.write_table(silver_ticks(spark, folder), target)
    return spark.read.parquet(target).select(*SILVER_COLUMNS)


APPEND_COMPARISON_ROWS_SQL = with_ctes(SILVER_CTE, comparison_sql("silver")) + """
SELECT * FROM comparison UNION ALL SELECT * FROM comparison"""


def append_comparison_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The keyless comparison table after two refreshes that each append their result."""
    target = scratch_path(spark, "gold_correlation")
    rows = store.materialise(gold.indexed_comparison(silver_ticks(spark, folder)))
    for _ in range(2):
        store.append_rows(rows, target)
    return spark.read.parquet(target).select(*rows.columns)


_REPLAY_CTE = STAGED_CTE.replace(
    "SELECT pair, data, ingestion_time FROM bronze_raw", "SELECT pair, data, ingestion_time, landed_at FROM bronze_raw"
).replace(
    "SELECT pair, ingestion_time,\n    CASE WHEN json_valid", "SELECT pair, ingestion_time, landed_at,\n    CASE WHEN json_valid"
).replace(
    "timezone('UTC', ingestion_time) AS ingested_at\n  FROM json_rows",
    "timezone('UTC', ingestion_time) AS ingested_at, date_trunc('hour', timezone('UTC', landed_at)) AS hr\n  FROM json_rows",
).replace("ingested_at, CAST(ingested_at AS DATE) AS event_date\n  FROM typed_rows", "ingested_at, CAST(ingested_at AS DATE) AS event_date, hr\n  FROM typed_rows")

_STRICT_PARTS = f""",
per_hour AS (SELECT hr, max(ingested_at) AS hmax FROM staged GROUP BY hr),
marks AS (SELECT hr, max(hmax) OVER (ORDER BY hr ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark_before FROM per_hour),
loaded AS (
  SELECT s.* FROM staged s JOIN marks m ON s.hr = m.hr WHERE m.mark_before IS NULL OR s.ingested_at > m.mark_before
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY hr, pair, ingested_at ORDER BY
    {VALUE_ORDER_SQL}) AS rn
  FROM loaded
),
strict_silver AS (
  SELECT {', '.join(SILVER_COLUMNS[:-2])},
    lag(ingested_at) OVER (PARTITION BY hr, pair ORDER BY ingested_at) AS previous_ingested_at,
    CAST(trunc((epoch_us(ingested_at) - epoch_us(lag(ingested_at) OVER (PARTITION BY hr, pair ORDER BY ingested_at))) / 1000000) AS BIGINT)
      AS seconds_since_last_tick
  FROM ranked WHERE rn = 1
)"""

SILVER_STRICT_MARK_REFERENCE_SQL = "WITH " + _REPLAY_CTE.strip("\n") + _STRICT_PARTS + f"""
SELECT {', '.join(SILVER_COLUMNS)} FROM strict_silver"""


def silver_strict_mark_reference(spark: SparkSession, folder: str) -> DataFrame:
    """Silver as the single strict mark leaves it after a replay in landing-hour order."""
    return replay.strict_mark_silver(bronze(spark, folder))


TICKS_LOST_BY_STRICT_MARK_SQL = "WITH " + _REPLAY_CTE.strip("\n") + _STRICT_PARTS + """,
silver_source AS (SELECT """ + ", ".join(SILVER_COLUMNS[:-2]) + """ FROM staged),""" + SILVER_FROM_SOURCE_CTE + """,
first_landing AS (SELECT pair, ingested_at, min(hr) AS landed_hour FROM staged GROUP BY pair, ingested_at)
SELECT s.pair, s.ingested_at, f.landed_hour, m.mark_before AS mark_at_landing
FROM silver s JOIN first_landing f ON s.pair = f.pair AND s.ingested_at = f.ingested_at
LEFT JOIN marks m ON m.hr = f.landed_hour
WHERE NOT EXISTS (SELECT 1 FROM strict_silver t WHERE t.pair = s.pair AND t.ingested_at = s.ingested_at)"""


def ticks_lost_by_strict_mark(spark: SparkSession, folder: str) -> DataFrame:
    """Ticks the single strict mark never loads, with the hour they landed and the mark then."""
    b = bronze(spark, folder)
    return replay.ticks_lost_by_strict_mark(b, silver_ticks(spark, folder))


def alerts_reference_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts as the scheduled refresh leaves them: 35-minute re-read, merge by key, per landing hour."""
    return replay.reference_incremental_alerts(bronze(spark, folder))


_PRIOR_AS_SILVER = _PRIOR_CTE + ", psilver AS (SELECT " + ", ".join(SILVER_COLUMNS) + " FROM prior)"

BACKFILL_GOLD_DATES_SQL = with_ctes(
    _PRIOR_AS_SILVER, candles_sql("psilver", 30), alerts_sql("psilver"), comparison_sql("psilver"), vwap_sql("psilver")
) + """
SELECT * FROM (
  SELECT 'gold_ohlc_interval' AS table_name, DATE '2024-05-07' AS event_date,
    (SELECT count(*) FROM candles_out WHERE event_date = DATE '2024-05-07') AS row_count
  UNION ALL SELECT 'gold_alerts', DATE '2024-05-07', (SELECT count(*) FROM alerts WHERE event_date = DATE '2024-05-07')
  UNION ALL SELECT 'gold_correlation', DATE '2024-05-07', (SELECT count(*) FROM comparison WHERE event_date = DATE '2024-05-07')
  UNION ALL SELECT 'gold_vwap_analysis', DATE '2024-05-07', (SELECT count(*) FROM vwap WHERE event_date = DATE '2024-05-07')
)"""


def backfill_gold_dates(spark: SparkSession, folder: str, dates: tuple[dt.date, ...] = (dt.date(2024, 5, 7),)) -> DataFrame:
    """Rebuild the gold tables for chosen dates from stored silver, replacing only those partitions."""
    from ticklake.plans.refresh import backfill_gold, build_gold_tables

    root = scratch_path(spark, "gold")
    silver = _prior(spark, folder).select(*SILVER_COLUMNS)
    build_gold_tables(spark, silver, root)
    return backfill_gold(spark, silver, root, list(dates))

