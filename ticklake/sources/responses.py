"""Stored ticker API responses: unwrapping results into envelopes and messages.

A response body is ``{"error": [...], "result": {"<key>": {payload}}}``; the
result key is the exchange's own name for the pair, so the first member is
taken whatever its key, and the envelope keeps the *requested* pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.functions.payload import is_object, one_json_value

RESPONSE_SCHEMA = "struct<error: array<string>, result: map<string, variant>>"


def response_problem(body: Column) -> Column:
    """Why a response yields no tick: null_body, unreadable, its first error, or empty_result."""
    parsed = F.from_json(body, RESPONSE_SCHEMA)
    valid = F.coalesce(is_object(one_json_value(body)), F.lit(False))
    errors = parsed.getField("error")
    result = parsed.getField("result")
    return (
        F.when(body.isNull(), F.lit("null_body"))
        .when(~valid, F.lit("unreadable"))
        .when(F.coalesce(F.size(errors), F.lit(0)) > 0, F.coalesce(F.get(errors, 0), F.lit("unnamed_error")))
        .when(result.isNull() | (F.size(result) < 1), F.lit("empty_result"))
    )


def first_result(body: Column) -> Column:
    """JSON text of the first member of ``result`` in the body's text order."""
    return F.to_json(F.get(F.map_values(F.from_json(body, RESPONSE_SCHEMA).getField("result")), 0))


def iso_utc(ts: Column) -> Column:
    """ISO text without offset, with microseconds, of a timestamp (UTC session)."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")


def build_envelopes(responses: DataFrame, time_col: str = "fetched_at") -> DataFrame:
    """Envelope rows (pair, data, ingestion_time) from successful responses, repeats kept."""
    ok = responses.filter(response_problem(F.col("body")).isNull() & F.col("body").isNotNull())
    return ok.select("pair", first_result(F.col("body")).alias("data"), F.col(time_col).alias("ingestion_time"))


def envelope_message(envelopes: DataFrame) -> DataFrame:
    """Adds ``value``: the message text with the payload nested as an object."""
    value = F.to_json(
        F.struct(
            F.col("pair").alias("pair"),
            F.parse_json(F.col("data")).alias("data"),
            iso_utc(F.col("ingestion_time")).alias("ingestion_time"),
        )
    )
    return envelopes.withColumn("value", value)


def response_error_summary(responses: DataFrame) -> DataFrame:
    """Failed responses per requested pair, fetch date and reason, with all responses."""
    from pyspark.sql import Window

    from ticklake.functions.timecols import utc_date

    grouped = responses.select(
        "pair", utc_date(F.col("fetched_at")).alias("fetch_date"), response_problem(F.col("body")).alias("reason")
    ).groupBy("pair", "fetch_date", "reason").agg(F.count(F.lit(1)).alias("failures"))
    total = F.sum("failures").over(Window.partitionBy("pair", "fetch_date"))
    return grouped.withColumn("responses", total).filter(F.col("reason").isNotNull())
