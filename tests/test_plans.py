"""Physical plans stay on Spark's own operators and spread every series over many tasks."""

from __future__ import annotations

import re

import pytest

from ticklake.jobs import core, reports
from ticklake.plans import gold, staging

from tests.builders import at, bronze, payload, ticks
from tests.compare import data_folder

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas"]


def candles(spark, folder):
    return gold.ohlc_candles(core.silver_ticks(spark, folder))


def alerts(spark, folder):
    return gold.price_alerts(core.silver_ticks(spark, folder))


def comparison(spark, folder):
    return gold.indexed_comparison(core.silver_ticks(spark, folder))


JOBS = [
    core.silver_ticks, candles, alerts, core.lookback_candidates, comparison,
    core.comparison_all_pairs, core.rank_in_bucket, reports.vwap_crossings, reports.daily_pair_summary,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_and_no_pairwise_products(spark, job):
    plan = _plan(job(spark, data_folder("sf0.001")))
    for op in FORBIDDEN:
        assert op not in plan, op


@pytest.mark.parametrize("job", [core.silver_ticks, alerts, reports.vwap_crossings], ids=lambda j: j.__name__)
def test_series_windows_are_bucketed(spark, job):
    plan = _plan(job(spark, data_folder("sf0.001")))
    specs = re.findall(r"windowspecdefinition\(([^)]*)\)", plan)
    per_tick = [s for s in specs if "ingested_at" in s or "__t" in s]
    assert per_tick and all("__bucket" in s or "__b" in s for s in per_tick), specs


def test_filters_reach_the_scan(spark):
    plan = _plan(comparison(spark, data_folder("sf0.001")))
    assert "PushedFilters: [IsNotNull(pair), IsNotNull(data), IsNotNull(ingestion_time)" in plan


def test_quarantine_reads_each_payload_once(spark):
    rows = bronze(spark, [("XBTUSD", payload(price="n/a"), at(9)), ("XBTUSD", "[1]", at(10)), ("XBTUSD", "{", at(11)), ("XBTUSD", payload(), at(12))])
    found = staging.payload_quarantine(rows)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1
    reasons = {(row.reason, row.field_name) for row in found.collect()}
    assert reasons == {("bad_number", "c[0]"), ("not_object", None), ("invalid_json", None)}


def test_comparison_shuffles_no_matches(spark):
    series = [ticks(spark, [(at(9, i), 100.0 + i) for i in range(3)], pair) for pair in ("XBTUSD", "ETHUSD", "ADAUSD")]
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        found = gold.comparison_all_pairs(series[0].unionByName(series[1]).unionByName(series[2]))
        assert "BroadcastHashJoin" in _plan(found)
        assert sorted((r.pair, r.btc_indexed, r.other_indexed) for r in found.collect()) == [
            (pair, pytest.approx(100.0 + i), pytest.approx(100.0 + i)) for pair in ("ADAUSD", "ETHUSD") for i in range(3)
        ]
    finally:
        spark.conf.set(setting, before)
