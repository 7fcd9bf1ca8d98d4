"""Jobs that maintain a table write it by date, in order, and return the stored rows."""

from __future__ import annotations

import datetime as dt

from ticklake.jobs import core
from ticklake.plans import refresh
from ticklake.plans.silver import silver_prices
from ticklake.plans.staging import stage_ticks

from tests.builders import at, bronze, payload


def test_silver_is_partitioned_by_date_and_ordered(spark):
    times = [at(11, 0), at(10, 0), at(12, 0), at(10, 0) + dt.timedelta(days=1)]
    rows = bronze(spark, [(pair, payload(price="1"), time) for time in times for pair in ("XBTUSD", "ETHUSD")])
    built = silver_prices(stage_ticks(rows))
    table = core.as_table(built, refresh.SILVER)
    assert table.columns == built.columns
    assert sorted(map(tuple, table.collect()), key=str) == sorted(map(tuple, built.collect()), key=str)
    files = table.inputFiles()
    assert len({file.split("event_date=")[1].split("/")[0] for file in files}) == 2
    for file in files:
        keys = [tuple(row) for row in spark.read.parquet(file).select("pair", "ingested_at").collect()]
        assert keys == sorted(keys)


def test_a_table_without_rows_keeps_its_columns(spark):
    built = silver_prices(stage_ticks(bronze(spark, [])))
    table = core.as_table(built, refresh.SILVER)
    assert table.count() == 0 and table.dtypes == built.dtypes
