"""Small hand-built inputs for tests.  All prices and payloads are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from ticklake.schemas import SILVER_COLUMNS

DAY = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

BRONZE_SCHEMA = "pair string, data string, ingestion_time timestamp, landed_at timestamp"


def at(hh: int, mm: int = 0, ss: int = 0, us: int = 0, day: dt.datetime = DAY) -> dt.datetime:
    return day.replace(hour=hh, minute=mm, second=ss, microsecond=us)


def payload(price="100.0", vwap="100.0", volume="10.0", ask="100.1", bid="99.9", **extra) -> str:
    """A ticker payload as text; every value is invented."""
    body = {
        "a": [ask, "1", "1.000"],
        "b": [bid, "2", "2.000"],
        "c": [price, "0.5"] if price is not None else [None, "0.5"],
        "v": ["1.0", volume],
        "p": ["99.0", vwap],
        "t": [10, 100],
        "l": ["90.0", "80.0"],
        "h": ["110.0", "120.0"],
        "o": "95.0",
    }
    body.update(extra)
    return json.dumps(body)


def bronze(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Bronze rows from (pair, data text, ingestion_time[, landed_at])."""
    full = [(r[0], r[1], r[2], r[3] if len(r) > 3 else r[2]) for r in rows]
    return spark.createDataFrame(full, BRONZE_SCHEMA)


def ticks(spark: SparkSession, rows: list[tuple], pair: str = "XBTUSD") -> DataFrame:
    """Silver-shaped rows from (time, price[, vwap_24h]); other columns are filler."""
    out = []
    for r in rows:
        t, price = r[0], r[1]
        vwap = r[2] if len(r) > 2 else 100.0
        out.append(
            (pair, price, 0.5, 1.0, 10.0, 99.0, vwap, 10, 100, 90.0, 80.0, 110.0, 120.0, 95.0, 100.1, 99.9, 0.2,
             t, t.date(), None, None)
        )
    schema = (
        "pair string, price double, last_trade_volume double, volume_today double, volume_24h double, "
        "vwap_today double, vwap_24h double, trades_today bigint, trades_24h bigint, low_today double, "
        "low_24h double, high_today double, high_24h double, open_today double, ask_price double, "
        "bid_price double, bid_ask_spread double, ingested_at timestamp, event_date date, "
        "previous_ingested_at timestamp, seconds_since_last_tick bigint"
    )
    return spark.createDataFrame(out, schema).select(*SILVER_COLUMNS)
