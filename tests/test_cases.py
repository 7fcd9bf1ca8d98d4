"""Boundary cases with hand-derived answers."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from ticklake.plans import gold
from ticklake.plans.silver import silver_prices
from ticklake.plans.staging import payload_quarantine, payload_shapes, stage_ticks
from ticklake.sources.responses import build_envelopes, envelope_message

from tests.builders import at, bronze, payload, ticks


def _one(df):
    rows = df.collect()
    assert len(rows) == 1, rows
    return rows[0]


def test_representative_line(spark):
    data = json.dumps({
        "a": ["60000.2", "1"], "b": ["60000.1", "2"], "c": ["60000.1", "0.005"], "v": ["120.5", "980.25"],
        "p": ["59900.0", "59800.0"], "t": [1500, 21000], "l": ["59500.0", "59000.0"], "h": ["60100.0", "60500.0"],
        "o": "59700.0",
    })
    staged = stage_ticks(bronze(spark, [("XBTUSD", data, at(12, 0, 0, 123456))]))
    row = _one(staged)
    assert row.price == 60000.1 and row.bid_ask_spread == 0.1 and row.trades_24h == 21000
    vwap = _one(gold.vwap_analysis(silver_prices(staged)))
    assert vwap.price_vs_vwap == 200.1 and vwap.pct_from_vwap == 0.3346 and vwap.vwap_position == "ABOVE_VWAP"


@pytest.mark.parametrize(
    "text, price, volume",
    [
        ('{"c": ["1.5"]}', 1.5, None),
        ('{"c": ["abc", "1"]}', None, 1.0),
        ('{"c": [" 12.5 ", "2"]}', 12.5, 2.0),
        ('{"c": ["NaN", "1,234.5"]}', None, None),
        ('{"c": ["", "n/a"]}', None, None),
        ('{"c": [[1], {"x": 1}]}', None, None),
        ('{"c": [null, 7]}', None, 7.0),
        ('{"c": [60000.1, 1e2]}', 60000.1, 100.0),
        ('{"c": "60000"}', None, None),
        ('{"c": ["1.5"', None, None),
        ('[{"c": ["1.5"]}]', None, None),
        ('{"c": [NaN, "1"]}', None, None),
    ],
)
def test_payload_values(spark, text, price, volume):
    row = _one(stage_ticks(bronze(spark, [("XBTUSD", text, at(1))])))
    assert (row.price, row.last_trade_volume) == (price, volume)


def test_counts_take_only_integers(spark):
    text = json.dumps({"t": ["12.000", 7], "a": ["1", " 3 "], "b": ["1", "9223372036854775808"]})
    row = _one(stage_ticks(bronze(spark, [("XBTUSD", text, at(1))])))
    assert (row.trades_today, row.trades_24h, row.ask_whole_lot_volume, row.bid_whole_lot_volume) == (None, 7, 3, None)


def test_incomplete_envelopes_dropped(spark):
    rows = [(None, payload(), at(1)), ("XBTUSD", None, at(1)), ("XBTUSD", payload(), None), ("SOLUSD", payload(), at(2))]
    staged = stage_ticks(bronze(spark, rows))
    assert [r.pair for r in staged.collect()] == ["SOLUSD"]


def test_duplicates_keep_greatest_and_gaps(spark):
    rows = [
        ("XBTUSD", payload(price="100"), at(0, 0, 0, 900000)),
        ("XBTUSD", payload(price="101"), at(0, 0, 0, 900000)),
        ("XBTUSD", payload(price=None), at(0, 0, 0, 900000)),
        ("XBTUSD", payload(price="102"), at(0, 0, 31, 800000)),
        ("xbtusd", payload(price="103"), at(0, 0, 40)),
    ]
    out = {(r.pair, r.ingested_at): r for r in silver_prices(stage_ticks(bronze(spark, rows))).collect()}
    first = out[("XBTUSD", at(0, 0, 0, 900000).replace(tzinfo=None))]
    second = out[("XBTUSD", at(0, 0, 31, 800000).replace(tzinfo=None))]
    assert first.price == 101 and first.seconds_since_last_tick is None
    assert second.seconds_since_last_tick == 30
    assert out[("xbtusd", at(0, 0, 40).replace(tzinfo=None))].previous_ingested_at is None


def test_gaps_cross_bucket_boundaries(spark):
    # Ticks far apart land in different time buckets; the previous tick still comes through.
    rows = [(at(0, 10), 1.0), (at(5, 0), 2.0), (at(5, 0, 1), 3.0), (at(23, 59, 59), 4.0)]
    df = ticks(spark, rows).drop("previous_ingested_at", "seconds_since_last_tick")
    from ticklake.plans.incremental import repair_gaps

    got = sorted((r.ingested_at, r.seconds_since_last_tick) for r in repair_gaps(ticks(spark, rows)).collect())
    assert [g[1] for g in got] == [None, 17400, 1, 68398]
    assert df.count() == 4


def test_strict_staging_fails_on_bad_number(spark):
    rows = [("XBTUSD", payload(), at(1)), ("XBTUSD", '{"c": ["n/a"]}', at(2))]
    with pytest.raises(Exception, match="malformed ticker payload"):
        stage_ticks(bronze(spark, rows), strict=True).collect()
    clean = [("XBTUSD", payload(), at(1)), ("XBTUSD", '{"o": {"x": 1}, "c": [null]}', at(2))]
    assert stage_ticks(bronze(spark, clean), strict=True).count() == 2


def test_quarantine_reasons(spark):
    rows = [
        ("XBTUSD", '{"c": ["1"', at(1)),
        ("XBTUSD", "[1, 2]", at(2)),
        ("XBTUSD", '{"c": ["1", "2"], "v": ["x"]}', at(3)),
        ("XBTUSD", '{"t": [1, "2.5"], "c": ["1"]}', at(4)),
        ("XBTUSD", payload(), at(5)),
    ]
    got = sorted((r.reason, r.field_name) for r in payload_quarantine(bronze(spark, rows)).collect())
    assert got == [("bad_number", "t[1]"), ("bad_number", "v[0]"), ("invalid_json", None), ("not_object", None)]


CANDLE_CASES = [
    ([(at(0, 0), 100.0), (at(0, 10), 105.0), (at(0, 20), 95.0), (at(0, 29, 59, 999999), 102.0)], (100, 105, 95, 102, 4, 2.0, "UP")),
    ([(at(0, 30), 102.0)], (102, 102, 102, 102, 1, 0.0, "FLAT")),
    ([(at(1, 0), None), (at(1, 5), 50.0)], (None, 50, 50, 50, 2, None, "FLAT")),
    ([(at(1, 30), 0.0), (at(1, 35), 5.0)], (0, 5, 0, 5, 2, None, "UP")),
    ([(at(2, 0), 100.0), (at(2, 5), 98.0)], (100, 100, 98, 98, 2, -2.0, "DOWN")),
]


@pytest.mark.parametrize("rows, expected", CANDLE_CASES)
def test_candles(spark, rows, expected):
    c = _one(gold.ohlc_candles(ticks(spark, rows)))
    got = (c.open_price, c.high_price, c.low_price, c.close_price, c.tick_count, c.pct_change, c.direction)
    assert got == expected


def test_fifty_minute_window_crosses_midnight(spark):
    prev_day = dt.datetime(2023, 12, 31, tzinfo=dt.timezone.utc)
    rows = [(at(23, 50, day=prev_day), 1.0), (at(0, 10), 2.0)]
    c = _one(gold.ohlc_candles(ticks(spark, rows), 50))
    assert c.window_start == dt.datetime(2023, 12, 31, 23, 40) and c.event_date == dt.date(2023, 12, 31)


ALERT_CASES = [
    ([(at(11, 30), 100.0)], 101.0, ("SPIKE", 1.0, 30, False)),
    ([(at(11, 30), 100.0)], 99.0, ("DROP", -1.0, 30, False)),
    ([(at(11, 30), 100.0)], 100.99996, ("SPIKE", 1.0, 30, False)),
    ([(at(11, 30), 100.0)], 100.9999, None),
    ([(at(11, 32), 100.0)], 102.0, ("SPIKE", 2.0, 28, False)),
    ([(at(11, 32, 0, 1), 100.0)], 102.0, None),
    ([(at(9, 30), 100.0)], 102.0, ("SPIKE", 2.0, 150, True)),
    ([(at(9, 29, 59, 999999), 100.0)], 102.0, None),
    ([(at(11, 24, 1), 100.0)], 102.0, ("SPIKE", 2.0, 35, False)),
    ([(at(11, 24), 100.0)], 102.0, ("SPIKE", 2.0, 36, True)),
    ([(at(11, 29), 90.0), (at(11, 31), 100.0)], 102.0, ("SPIKE", 2.0, 29, False)),
    ([(at(11, 29, 10), 100.0), (at(11, 30, 5), 50.0)], 102.0, ("SPIKE", 2.0, 30, False)),
    ([(at(11, 29), 100.0), (at(11, 30), 0.0)], 110.0, None),
    ([(at(11, 29), 100.0), (at(11, 30), None)], 110.0, ("SPIKE", 10.0, 31, False)),
]


@pytest.mark.parametrize("earlier, current, expected", ALERT_CASES)
def test_alert_cases(spark, earlier, current, expected):
    rows = [*earlier, (at(12, 0), current)]
    alerts = gold.price_alerts(ticks(spark, rows)).filter("alert_time = timestamp'2024-01-01 12:00:00'").collect()
    if expected is None:
        assert alerts == []
    else:
        a = alerts[0]
        assert (a.alert_type, a.percent_change, a.actual_lookback_minutes, a.is_gap_comparison) == expected


def test_alert_bucket_edges(spark):
    # The tick compared against lies in an earlier time bucket than the alerting tick.
    rows = [(at(3, 59), 100.0), (at(4, 29), 103.0)]
    a = _one(gold.price_alerts(ticks(spark, rows), bucket_seconds=3600))
    assert (a.reference_price, a.actual_lookback_minutes) == (100.0, 30)


def test_comparison_case(spark):
    btc = ticks(spark, [(at(0, 0), 50.0), (at(0, 10), 100.0), (at(0, 20), 110.0)], "XBTUSD")
    eth = ticks(spark, [(at(0, 9, 29, 1), 10.0), (at(0, 10, 30, 500000), 11.0), (at(0, 10, 31), 12.0), (at(0, 20), 9.0)], "ETHUSD")
    got = sorted(
        (r.ingested_at.minute, r.btc_price, r.eth_price, round(r.btc_indexed, 9), round(r.eth_indexed, 9))
        for r in gold.indexed_comparison(btc.unionByName(eth)).collect()
    )
    assert got == [(10, 100.0, 10.0, 100.0, 100.0), (10, 100.0, 11.0, 100.0, 110.0), (20, 110.0, 9.0, 110.0, 90.0)]


VWAP_CASES = [
    (102.0, 100.0, 2.0, 2.0, "ABOVE_VWAP"),
    (98.0, 100.0, -2.0, -2.0, "BELOW_VWAP"),
    (100.0, 100.0, 0.0, 0.0, "AT_VWAP"),
    (100.00001, 100.0, 0.0, 0.0, "ABOVE_VWAP"),
    (100.0, None, None, None, "AT_VWAP"),
    (100.0, 0.0, 100.0, None, "ABOVE_VWAP"),
]


@pytest.mark.parametrize("price, vwap, diff, pct, position", VWAP_CASES)
def test_vwap_cases(spark, price, vwap, diff, pct, position):
    v = _one(gold.vwap_analysis(ticks(spark, [(at(1), price, vwap)])))
    assert (v.price_vs_vwap, v.pct_from_vwap, v.vwap_position) == (diff, pct, position)


def test_responses_unwrap_first_result(spark):
    # Made-up exchange responses: one good, one failed, one with an empty result.
    good = json.dumps({"error": [], "result": {"XXBTZUSD": json.loads(payload())}})
    rows = [
        ("XBTUSD", good, at(1)),
        ("XBTUSD", json.dumps({"error": ["EGeneral:Too many requests"]}), at(2)),
        ("XBTUSD", json.dumps({"error": [], "result": {}}), at(3)),
        ("XBTUSD", "<html>502</html>", at(4)),
    ]
    df = spark.createDataFrame(rows, "pair string, body string, fetched_at timestamp")
    out = _one(envelope_message(build_envelopes(df)))
    assert out.pair == "XBTUSD" and json.loads(out.data) == json.loads(payload())
    value = json.loads(out.value)
    assert value["ingestion_time"] == "2024-01-01T01:00:00.000000" and value["data"]["c"][0] == "100.0"


@pytest.mark.parametrize(
    "text, reason",
    [
        ('{"c": ["1"]} x', "invalid_json"),
        ('{"c": ["1"]}{"c": ["2"]}', "invalid_json"),
        ('{"c": ["1"], "c": ["2"]}', "invalid_json"),
        ('"a"],["b"', "invalid_json"),
        ('{"c": ["[x"]}', "bad_number"),
        ('{"c": [["1"]]}', None),
        (' {"c": ["1"]} ', None),
    ],
)
def test_payload_is_exactly_one_json_value(spark, text, reason):
    """Corrupted payloads made up for the test."""
    rows = bronze(spark, [("XBTUSD", text, at(0))])
    assert [r.reason for r in payload_quarantine(rows).collect()] == ([reason] if reason else [])
    if reason == "invalid_json":
        assert stage_ticks(rows).first().price is None


def test_payload_shapes(spark):
    payloads = ['{"c": ["1.5", 2, null], "C ": true}', '{"c": {"x": [1]}}', "{}", '{"c": "[1"}', '{"c": null}', "[1]", '{"c": 1', None]
    found = payload_shapes(bronze(spark, [("XBTUSD", data, at(12)) for data in payloads])).collect()
    assert {row.payloads for row in found} == {5}
    assert {(row.path, row.json_type, row.row_count) for row in found} == {
        ("c", "array", 1), ("c[0]", "string", 1), ("c[1]", "number", 1), ("c[2]", "null", 1), ("C ", "boolean", 1),
        ("c", "object", 1), ("c", "string", 1), ("c", "null", 1),
    }
