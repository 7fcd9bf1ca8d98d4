"""Bronze envelopes to typed staging rows, with strict and quarantine modes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklake.functions.payload import (
    first_bad_field,
    is_object,
    one_json_value,
    parse_payload,
    payload_values,
)
from ticklake.functions.timecols import utc_date
from ticklake.schemas import PAYLOAD_SCHEMA, STAGED_COLUMNS


def drop_incomplete(bronze: DataFrame) -> DataFrame:
    """Keep envelopes whose pair, payload and poll time are all present."""
    return bronze.filter(
        F.col("pair").isNotNull() & F.col("data").isNotNull() & F.col("ingestion_time").isNotNull()
    )


def with_spread(df: DataFrame) -> DataFrame:
    """Ask minus bid, rounded half away from zero to 4 places; may be negative."""
    return df.withColumn("bid_ask_spread", F.round(F.col("ask_price") - F.col("bid_price"), 4))


def with_event_time(df: DataFrame, time_col: str = "ingestion_time") -> DataFrame:
    """The tick's event time and its UTC date."""
    return df.withColumn("ingested_at", F.col(time_col).cast("timestamp")).withColumn(
        "event_date", utc_date(F.col("ingested_at"))
    )


def once(value: Column) -> Column:
    """A column from a generator of its own, so that it is worked out once a row; inlined, each use would repeat it."""
    return F.explode(F.array(value))


def bad_field(data: Column) -> Column:
    """Label of the payload's first value that is not a valid number, or null."""
    return first_bad_field(F.from_json(data, PAYLOAD_SCHEMA), one_json_value(data))


def payload_problem(data: Column) -> Column:
    """First reason strict staging would reject a payload, or null."""
    value = one_json_value(data)
    return (
        F.when(value.isNull(), F.lit("invalid_json"))
        .when(~is_object(value), F.lit("not_object"))
        .when(bad_field(data).isNotNull(), F.lit("bad_number"))
    )


def stage_ticks(bronze: DataFrame, strict: bool = False) -> DataFrame:
    """Typed staging rows: one per complete envelope, repeats kept.

    Payload values may be JSON strings or numbers; one that is missing, null,
    an array or object, or not a valid number reads as null.  With
    ``strict=True`` a malformed payload or value fails the job instead, the
    way a strict cast would, so nothing downstream is written.
    """
    complete = drop_incomplete(bronze)
    if strict:
        problem = payload_problem(F.col("data"))
        detail = F.concat_ws(
            " ", F.lit("malformed ticker payload:"), problem,
            F.coalesce(bad_field(F.col("data")), F.lit("")),
            F.lit("for pair"), F.col("pair"), F.lit("at"), F.col("ingestion_time").cast("string"),
        )
        complete = complete.filter(F.when(problem.isNotNull(), F.raise_error(detail)).otherwise(F.lit(True)))
    # The generator keeps the parse in a step of its own; inlined, it would run again for every field.
    parsed = complete.select("pair", "ingestion_time", F.explode(F.array(parse_payload(F.col("data")))).alias("payload"))
    staged = parsed.select("pair", *payload_values(F.col("payload")), "ingestion_time")
    staged = with_event_time(with_spread(staged))
    return staged.select(*STAGED_COLUMNS)


def payload_quarantine(bronze: DataFrame) -> DataFrame:
    """Complete envelopes that strict staging would reject, with the first reason.

    These rows can be set aside for repair while the rest load strictly.
    """
    columns = ["pair", "ingestion_time", "landed_at", "data"]
    read = F.struct(one_json_value(F.col("data")).alias("value"), F.from_json("data", PAYLOAD_SCHEMA).alias("parsed"))
    complete = drop_incomplete(bronze).select(*columns, once(read).alias("payload"))
    value = F.col("payload.value")
    whole = F.when(value.isNull(), F.lit("invalid_json")).when(~is_object(value), F.lit("not_object"))
    field = F.when(whole.isNull(), first_bad_field(F.col("payload.parsed"), value))
    found = complete.select(*columns, once(F.struct(whole.alias("whole"), field.alias("field_name"))).alias("found"))
    reason = F.coalesce("found.whole", F.when(F.col("found.field_name").isNotNull(), F.lit("bad_number")))
    return found.select(*columns, reason.alias("reason"), "found.field_name").filter(F.col("reason").isNotNull())


def json_type(value: Column) -> Column:
    """The JSON type of a variant by name."""
    kind = F.coalesce(F.schema_of_variant(value), F.lit("VOID"))
    return (
        F.when(kind == "STRING", "string")
        .when(kind == "BOOLEAN", "boolean")
        .when(kind == "VOID", "null")
        .when(kind.startswith("ARRAY"), "array")
        .when(kind.startswith("OBJECT"), "object")
        .otherwise("number")
    )


def payload_shapes(bronze: DataFrame) -> DataFrame:
    """Which members and value types each day's payloads hold, and in how many of them.

    A path is a member's name or, for each element of a member that is an
    array, the name with its position, as in ``c[0]``.  Only payloads that are
    one JSON object count; ``payloads`` is their number on that day.
    """

    def found(path: Column, value: Column) -> Column:
        return F.struct(path.alias("path"), json_type(value).alias("json_type"))

    def of_member(member: Column) -> Column:
        name, value = member["key"], member["value"]
        elements = F.coalesce(F.try_variant_get(value, "$", "array<variant>"), F.array().cast("array<variant>"))
        inside = F.transform(elements, lambda element, at: found(F.concat(name, F.lit("["), at.cast("string"), F.lit("]")), element))
        return F.concat(F.array(found(name, value)), inside)

    payloads = bronze.where("data is not null and ingestion_time is not null").select(
        utc_date(F.col("ingestion_time")).alias("event_date"), F.explode(F.array(one_json_value(F.col("data")))).alias("payload")
    )
    members = F.map_entries(F.try_variant_get("payload", "$", "map<string, variant>"))
    # One entry without a path stands for the payload itself, so that a single pass counts both.
    itself = F.array(F.struct(F.lit(None).cast("string").alias("path"), F.lit("object").alias("json_type")))
    entries = payloads.where(is_object(F.col("payload"))).select(
        "event_date", F.explode(F.concat(itself, F.flatten(F.transform(members, of_member)))).alias("entry")
    )
    counts = entries.groupBy("event_date", "entry.path", "entry.json_type").agg(F.count("*").alias("row_count"))
    of_day = F.max(F.when(F.col("path").isNull(), F.col("row_count"))).over(Window.partitionBy("event_date"))
    return counts.withColumn("payloads", of_day).where("path is not null")


def null_profile(staged: DataFrame) -> DataFrame:
    """Null count of every staged column in one pass, with the row total."""
    counts = staged.agg(
        F.count(F.lit(1)).alias("__total"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in staged.columns],
    )
    stacked = ", ".join(f"'{c}', `{c}`" for c in staged.columns)
    return counts.selectExpr(
        f"stack({len(staged.columns)}, {stacked}) as (column_name, failures)", "__total as total_rows"
    ).select("column_name", F.col("failures").cast("long"), F.col("total_rows").cast("long"))
