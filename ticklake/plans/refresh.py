"""Building silver and the four gold tables in full, and gold again for chosen dates."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.functions.timecols import shift_minutes
from ticklake.plans import bookkeeping, gold, quality
from ticklake.plans.silver import silver_prices
from ticklake.plans.staging import stage_ticks
from ticklake.schemas import SILVER_COLUMNS
from ticklake.sources import store
from ticklake.sources.store import table_path

SILVER = "silver_prices"
CANDLES = "gold_ohlc_interval"
ALERTS = "gold_alerts"
COMPARISON = "gold_correlation"
VWAP = "gold_vwap_analysis"
QUALITY = "quality_report"
TABLES = [SILVER, CANDLES, ALERTS, COMPARISON, VWAP]

LOOKBACK, MAX_GAP = 30, 120
COMPARED_PAIRS = ("XBTUSD", "ETHUSD")

# Storage layout of each table: (partition column, cluster keys, order keys).
LAYOUT = {
    SILVER: ("event_date", ("pair",), ("ingested_at",)),
    CANDLES: ("event_date", ("pair",), ("window_start",)),
    ALERTS: ("event_date", ("pair", "alert_type"), ("alert_time",)),
    COMPARISON: ("event_date", (), ("ingested_at",)),
    VWAP: ("event_date", ("pair",), ("ingested_at",)),
}


def _write(df: DataFrame, root: str, name: str) -> None:
    part, cluster, order = LAYOUT[name]
    store.write_table(df, table_path(root, name), part, cluster, order)


def build_gold_tables(spark: SparkSession, silver: DataFrame, root: str) -> dict[str, int]:
    """Write the four gold tables in full from a silver DataFrame."""
    counts = {}
    builds = {
        CANDLES: gold.ohlc_candles(silver),
        ALERTS: gold.price_alerts(silver),
        COMPARISON: gold.indexed_comparison(silver),
        VWAP: gold.vwap_analysis(silver),
    }
    steps = [lambda name=name, df=df: _write(df, root, name) for name, df in builds.items()]
    run_concurrently([*steps, lambda: bookkeeping.write_comparison_starts(silver, root)])
    counts.update(table_counts(spark, root, list(builds)))
    return counts


def run_concurrently(steps: Sequence[Callable[[], object]]) -> list:
    """Run independent table builds as concurrent Spark jobs, one thread each.

    The gold tables read silver and write separate folders, so their jobs
    can share the cluster instead of queueing behind each other.
    """
    if len(steps) <= 1:
        return [step() for step in steps]
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]


def refresh_full(
    spark: SparkSession,
    bronze: DataFrame,
    tracked: DataFrame,
    root: str,
    mode: str = "stop",
) -> DataFrame:
    """First build: silver, the checks, then the gold tables unless a silver check fails.

    ``mode="stop"`` skips gold after a failed silver check, as the scheduled
    build does; ``"report_only"`` records the failures and goes on.
    Returns one row per table: table_name, status and row_count.
    """
    built = silver_prices(stage_ticks(bronze))
    _write(built, root, SILVER)
    silver = spark.read.schema(built.schema).parquet(table_path(root, SILVER)).select(*SILVER_COLUMNS)
    bookkeeping.write_tick_index(silver, root)
    checks = quality.silver_checks(silver, tracked).collect()
    rows = [(SILVER, "written", silver.count())]
    number, _ = bookkeeping.read_pending(spark, root)
    dates = silver.groupBy("event_date").agg(F.min("ingested_at"), F.max("ingested_at"))
    bookkeeping.note_pending(spark, root, number + 1, [bookkeeping.Span(*row) for row in dates.collect()])
    if mode == "stop" and quality.failed_checks(checks):
        rows += [(name, "skipped", None) for name in TABLES[1:]]
    else:
        counts = build_gold_tables(spark, silver, root)
        bookkeeping.note_pending(spark, root, number + 2, [])
        rows += [(name, "written", counts[name]) for name in TABLES[1:]]
    store_report(spark, root, checks)
    return spark.createDataFrame(rows, "table_name string, status string, row_count bigint")


def store_report(spark: SparkSession, root: str, silver_rows: list) -> None:
    """Keep the seven check results of a refresh beside the tables."""
    stored = store.read_like(table_path(root, ALERTS), spark.createDataFrame([], "alert_type string"))
    rows = [tuple(row) for row in silver_rows + quality.alert_check_rows(stored)]
    # An Arrow table needs no Python worker to become rows.
    columns = [pa.array(column) for column in zip(*rows)]
    report = spark.createDataFrame(pa.Table.from_arrays(columns, names=quality.QUALITY_COLUMNS), quality.silver_checks_schema())
    report.coalesce(1).write.mode("overwrite").parquet(table_path(root, QUALITY))


def table_counts(spark: SparkSession, root: str, names: Sequence[str] = TABLES) -> dict[str, int]:
    """Row counts of the stored tables, all in one query."""
    counts = {name: 0 for name in names}
    parts = []
    for name in names:
        stored = store.try_read(spark, table_path(root, name))
        if stored is not None:
            parts.append(stored.select(F.lit(name).alias("table_name")))
    if parts:
        union = parts[0]
        for part in parts[1:]:
            union = union.unionByName(part)
        counts.update({r[0]: r[1] for r in union.groupBy("table_name").count().collect()})
    return counts


def backfill_gold(spark: SparkSession, silver: DataFrame, root: str, dates: Sequence) -> DataFrame:
    """Rebuild the gold rows of ``dates`` from silver, replacing only those partitions.

    Each table reads the silver context its rows need: candles their windows,
    alerts the look-back span before the first tick, the comparison all
    matches (its bases are the earliest matched ticks).
    """
    dates = list(dates)
    for name in TABLES[1:]:
        part, cluster, order = LAYOUT[name]
        stored = store.try_read(spark, table_path(root, name))
        if stored is None:
            continue
        emptied = store.materialise(stored.filter(F.col(part).isin(dates)).limit(0))
        store.replace_partitions(spark, table_path(root, name), emptied, dates, part, cluster, order)
    span = LOOKBACK + MAX_GAP
    date_col = F.col("event_date")
    lo = F.lit(min(dates)).cast("timestamp")
    hi = F.date_add(F.lit(max(dates)), 1).cast("timestamp")
    window_ctx = silver.filter((F.col("ingested_at") >= lo) & (F.col("ingested_at") < hi))
    alert_ctx = silver.filter((F.col("ingested_at") >= shift_minutes(lo, -span)) & (F.col("ingested_at") < hi))
    rebuilt = {
        CANDLES: gold.ohlc_candles(window_ctx),
        ALERTS: gold.price_alerts(alert_ctx),
        COMPARISON: gold.indexed_comparison(silver),
        VWAP: gold.vwap_analysis(window_ctx),
    }
    rows = []
    for name, df in rebuilt.items():
        part, cluster, order = LAYOUT[name]
        chosen = store.materialise(df.filter(date_col.isin(dates)))
        store.replace_partitions(spark, table_path(root, name), chosen, dates, part, cluster, order)
        stored = store.try_read(spark, table_path(root, name))
        stored = chosen if stored is None else stored.filter(date_col.isin(dates))
        for r in stored.groupBy("event_date").count().collect():
            rows.append((name, r[0], r[1]))
        present = {r[1] for r in rows if r[0] == name}
        rows += [(name, d, 0) for d in dates if d not in present]
    return spark.createDataFrame(rows, "table_name string, event_date date, row_count bigint")
