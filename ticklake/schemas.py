"""Schemas and column orders of every layer."""

from __future__ import annotations

from pyspark.sql import types as T

# The bronze envelope: requested pair, raw ticker payload, poll time.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("pair", T.StringType()),
        T.StructField("data", T.StringType()),
        T.StructField("ingestion_time", T.TimestampType()),
    ]
)

# Payload members by column: (column, member, index or None, kind).  The order
# is the staged column order and also the order in which bad values are
# reported.
PAYLOAD_FIELDS: list[tuple[str, str, int | None, str]] = [
    ("price", "c", 0, "double"),
    ("last_trade_volume", "c", 1, "double"),
    ("volume_today", "v", 0, "double"),
    ("volume_24h", "v", 1, "double"),
    ("vwap_today", "p", 0, "double"),
    ("vwap_24h", "p", 1, "double"),
    ("trades_today", "t", 0, "long"),
    ("trades_24h", "t", 1, "long"),
    ("low_today", "l", 0, "double"),
    ("low_24h", "l", 1, "double"),
    ("high_today", "h", 0, "double"),
    ("high_24h", "h", 1, "double"),
    ("open_today", "o", None, "double"),
    ("ask_price", "a", 0, "double"),
    ("ask_whole_lot_volume", "a", 1, "long"),
    ("bid_price", "b", 0, "double"),
    ("bid_whole_lot_volume", "b", 1, "long"),
]

# Members as read from the payload: arrays of number text, and o a single text.
PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField(member, T.StringType() if index is None else T.ArrayType(T.StringType()))
        for member, index in {member: index for _, member, index, _ in PAYLOAD_FIELDS}.items()
    ]
)

PAYLOAD_COLUMNS = [name for name, _, _, _ in PAYLOAD_FIELDS]

STAGED_COLUMNS = ["pair", *PAYLOAD_COLUMNS, "bid_ask_spread", "ingested_at", "event_date"]

LOT_VOLUME_COLUMNS = ["ask_whole_lot_volume", "bid_whole_lot_volume"]

# Silver input columns: staging without the two whole-lot volumes.
SILVER_INPUT_COLUMNS = [c for c in STAGED_COLUMNS if c not in LOT_VOLUME_COLUMNS]

SILVER_COLUMNS = [*SILVER_INPUT_COLUMNS, "previous_ingested_at", "seconds_since_last_tick"]

SILVER_KEY = ["pair", "ingested_at"]

CANDLE_COLUMNS = [
    "pair", "window_start", "window_end", "open_price", "high_price", "low_price",
    "close_price", "volume_at_close", "tick_count", "event_date", "pct_change", "direction",
]

ALERT_COLUMNS = [
    "pair", "alert_time", "current_price", "reference_price", "reference_time",
    "actual_lookback_minutes", "percent_change", "alert_type", "is_gap_comparison", "event_date",
]

COMPARISON_COLUMNS = ["ingested_at", "btc_price", "eth_price", "btc_indexed", "eth_indexed", "event_date"]

VWAP_COLUMNS = [
    "pair", "ingested_at", "price", "vwap_24h", "price_vs_vwap", "pct_from_vwap",
    "vwap_position", "event_date",
]
