"""Silver: one typed tick per (pair, ingested_at) with the gap to the previous tick."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.functions.timecols import whole_seconds_between
from ticklake.operators.dedupe import keep_greatest
from ticklake.operators.series import BUCKET, with_bucket, with_previous_time
from ticklake.schemas import SILVER_COLUMNS, SILVER_INPUT_COLUMNS, SILVER_KEY

# Time bucket that spreads one pair's ticks over many tasks for ranking and
# for the previous-tick lookup.
SILVER_BUCKET_SECONDS = 60

VALUE_COLUMNS = [c for c in SILVER_INPUT_COLUMNS if c not in SILVER_KEY]


def silver_columns(staged: DataFrame) -> DataFrame:
    """The 19 silver input columns: staging without the whole-lot volumes."""
    return staged.select(*SILVER_INPUT_COLUMNS)


def dedupe_ticks(ticks: DataFrame) -> DataFrame:
    """One row per (pair, ingested_at): the copy whose remaining columns are greatest.

    Pairs compare exactly, so 'xbtusd' and 'XBTUSD ' are series of their own.
    Nulls rank below every value, so prices 100 and 101 keep 101.
    """
    return keep_greatest(ticks, SILVER_KEY, VALUE_COLUMNS)


def with_tick_gaps(ticks: DataFrame, bucket_seconds: int = SILVER_BUCKET_SECONDS) -> DataFrame:
    """Previous tick time of the same pair and whole seconds since it.

    ``ticks`` must hold one row per (pair, ingested_at).  Both columns are null
    on a pair's first tick.
    """
    bucketed = with_bucket(ticks, "ingested_at", bucket_seconds).repartition("pair", BUCKET)
    gaps = with_previous_time(bucketed, "pair", "ingested_at", "previous_ingested_at")
    return finish_gaps(gaps)


def finish_gaps(df: DataFrame) -> DataFrame:
    """Silver rows from ticks with their previous tick time: adds the whole seconds between."""
    return df.withColumn(
        "seconds_since_last_tick", whole_seconds_between(F.col("previous_ingested_at"), F.col("ingested_at"))
    ).select(*SILVER_COLUMNS)


def silver_prices(staged: DataFrame, bucket_seconds: int = SILVER_BUCKET_SECONDS) -> DataFrame:
    """Deduplicated ticks with gaps, from staged rows.

    One shuffle on (pair, minute bucket) serves the duplicate ranking, the
    previous-tick window and the per-bucket last times.
    """
    ticks = with_bucket(silver_columns(staged), "ingested_at", bucket_seconds).repartition("pair", BUCKET)
    deduped = keep_greatest(ticks, ["pair", BUCKET, "ingested_at"], VALUE_COLUMNS)
    gaps = with_previous_time(deduped, "pair", "ingested_at", "previous_ingested_at")
    return finish_gaps(gaps)
