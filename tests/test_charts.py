"""Continuous candles and alert episodes over hand-made rows."""

from __future__ import annotations

import datetime as dt

from ticklake.plans import charts, gold

from tests.builders import DAY, at, ticks


def test_empty_windows_carry_the_last_known_close(spark):
    after = DAY + dt.timedelta(days=2)
    rows = ticks(spark, [(at(0, 5), 10.0), (at(0, 40), None), (at(0, 20, day=after), 30.0)])
    found = charts.continuous_candles(gold.ohlc_candles(rows)).orderBy("window_start").collect()
    assert len(found) == 97 and [r.is_filled for r in found] == [False, False, *[True] * 94, False]
    assert found[1].close_price is None and all(r.close_price == r.open_price == 10.0 and r.tick_count == 0 for r in found[2:96])
    assert [r.moving_average for r in found[:47]] == [None] * 47 and found[47].moving_average == 10.0
    assert abs(found[96].moving_average - (47 * 10 + 30) / 48) < 1e-9


def test_episodes_cross_midnight_and_end_with_the_other_type(spark):
    next_day = DAY + dt.timedelta(days=1)
    alerts = [
        (at(23, 20), "DROP", -1.5),
        (at(23, 50), "DROP", -3.0),
        (at(0, 10, day=next_day), "DROP", -3.0),
        (at(0, 15, day=next_day), "SPIKE", 1.0),
        (at(0, 20, day=next_day), "DROP", -1.0),
        (at(0, 50, 0, 1, day=next_day), "DROP", -1.0),
    ]
    rows = spark.createDataFrame([("A", *alert) for alert in alerts], "pair string, alert_time timestamp, alert_type string, percent_change double")
    found = charts.alert_episodes(rows).orderBy("episode_start").collect()
    assert [(r.alert_type, r.alerts, r.peak_change) for r in found] == [("DROP", 3, -3.0), ("SPIKE", 1, 1.0), ("DROP", 1, -1.0), ("DROP", 1, -1.0)]
    assert found[0].peak_time.minute == 50 and found[0].event_date == DAY.date()
