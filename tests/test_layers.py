"""The shared staging view, and responses whose first result is no object."""

from __future__ import annotations
from ticklake.plans.staging import stage_ticks
from ticklake.sources.responses import build_envelopes


def test_first_result_is_json_text_whatever_its_type(spark):
    bodies = ['{"result": {"X": "hello"}}', '{"error": [], "result": {"b": {"c": ["1"]}, "a": 2}}', '{"result": {"X": [1, null]}}', '{"result": {}}']
    rows = spark.createDataFrame([("P", body, None) for body in bodies], "pair string, body string, fetched_at timestamp")
    assert sorted(row.data for row in build_envelopes(rows).collect()) == ['"hello"', "[1,null]", '{"c":["1"]}']
