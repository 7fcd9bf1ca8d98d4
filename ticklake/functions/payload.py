"""Reading the ticker payload: one JSON parse per row, then typed fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticklake.functions.numbers import is_bad_number, is_container_text, to_double, to_long
from ticklake.schemas import PAYLOAD_FIELDS, PAYLOAD_SCHEMA


END_MARK = "end-of-text"


def one_json_value(text: Column) -> Column:
    """The text as a variant when it is exactly one JSON value, else null.

    The parser stops after the first value it finds.  So the text is read as
    the first element of an array that a mark closes: only a single complete
    value leaves the mark in second and last place.  An object that names a
    member twice has no single meaning and counts as malformed.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END_MARK}"]')))
    closed = F.try_variant_get(wrapped, "$[1]", "string") == END_MARK
    alone = F.try_variant_get(wrapped, "$[2]", "variant").isNull()
    return F.when(closed & alone, F.try_variant_get(wrapped, "$[0]", "variant"))


def is_object(value: Column) -> Column:
    """True when a variant is a JSON object."""
    return F.schema_of_variant(value).startswith("OBJECT")


def parse_payload(data: Column) -> Column:
    """Parse payload text into the member struct; null unless a JSON object.

    The permissive reader keeps members of the right shape even when another
    member has the wrong one, and the validity guard makes malformed text
    (cut off, bare NaN, trailing characters) read as no payload at all.
    """
    return F.when(is_object(one_json_value(data)), F.from_json(data, PAYLOAD_SCHEMA))


def field_text(parsed: Column, member: str, index: int | None) -> Column:
    """Raw text of one payload value, null when absent or JSON null."""
    if index is None:
        return parsed.getField(member)
    return F.get(parsed.getField(member), index)


def typed_field(parsed: Column, member: str, index: int | None, kind: str) -> Column:
    text = field_text(parsed, member, index)
    scalar = F.when(~is_container_text(text), text)
    return to_long(scalar) if kind == "long" else to_double(scalar)


def payload_values(parsed: Column) -> list[Column]:
    """The 17 typed payload columns, in staged order."""
    return [typed_field(parsed, m, i, k).alias(name) for name, m, i, k in PAYLOAD_FIELDS]


def field_label(member: str, index: int | None) -> str:
    return member if index is None else f"{member}[{index}]"


def is_string(value: Column, member: str, index: int | None) -> Column:
    """True when a payload value is a JSON string, whatever its text looks like."""
    path = f"$.{member}" if index is None else f"$.{member}[{index}]"
    return F.schema_of_variant(F.try_variant_get(value, path, "variant")) == "STRING"


def first_bad_field(parsed: Column, value: Column) -> Column:
    """Label of the first value that is present, scalar and not a valid number.

    ``parsed`` is the member struct and ``value`` the variant of one payload.
    """
    branches = None
    for _, member, index, kind in PAYLOAD_FIELDS:
        text = field_text(parsed, member, index)
        bad = is_bad_number(text, kind) | (is_container_text(text) & is_string(value, member, index))
        label = F.lit(field_label(member, index))
        branches = F.when(bad, label) if branches is None else branches.when(bad, label)
    return branches
