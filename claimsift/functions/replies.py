"""The JSON Schema for judge replies, and expressions that parse and validate them."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    rint,
    schema_of_variant,
    transform,
    try_variant_get,
    when,
    xxhash64,
)

from claimsift.schemas import ASSESSMENT_COLUMNS

CONFIDENCE_LEVELS = ("low", "medium", "high")

# The field descriptions are part of the prompt: they define "green" for the judge.
REPLY_SCHEMA = json.dumps(
    {
        "title": "assessment",
        "type": "object",
        "properties": {
            "llm_green_suggested": {
                "type": "integer",
                "description": "Answer 1 for green technology, such as renewable energy, clean technology or other "
                "ways to mitigate climate change. Answer 0 for anything else.",
            },
            "llm_confidence": {
                "type": "string",
                "enum": CONFIDENCE_LEVELS,
                "description": "How sure you are of that answer: low, medium or high.",
            },
            "llm_rationale": {
                "type": "string",
                "description": "Your reasons in one to three sentences, citing exact phrases of the claim in "
                "double quotes.",
            },
        },
        "required": ASSESSMENT_COLUMNS,
        "additionalProperties": False,
    }
)

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_REPLY_WITH_SENTINEL_SCHEMA = f"array<struct<{', '.join(f'{name}: variant' for name in ASSESSMENT_COLUMNS)}, seal: string>>"


def parse_reply(raw_reply: Column) -> Column:
    """Parse ``raw_reply`` into a struct of three variant fields, or null unless it is exactly one JSON object.

    Spark's JSON parser ignores anything after the first value. To detect trailing content, the reply is wrapped in an
    array with a sentinel it cannot forge (its own hash), and is accepted only if the sentinel is the next element.
    """
    sentinel = xxhash64(raw_reply).cast("string")
    wrapped_json = concat(lit("["), raw_reply, lit(',{"seal":"'), sentinel, lit('"}]'))
    parsed_once = array(
        from_json(wrapped_json, _REPLY_WITH_SENTINEL_SCHEMA, _STRICT_JSON)
    )
    return transform(
        parsed_once,
        lambda items: when(get(items, 1)["seal"] == sentinel, get(items, 0)),
    )[0]


def variant_to_string(value: Column) -> Column:
    """Return the variant's value if it is a JSON string, else null."""
    return when(
        schema_of_variant(value) == "STRING", try_variant_get(value, "$", "string")
    )


def variant_to_int(value: Column) -> Column:
    """Cast a variant to a 32-bit integer if it is an integral number, an integer string or a boolean, else null."""
    has_valid_format = coalesce(
        variant_to_string(value).rlike(r"\A-?[0-9]+\z"), lit(True)
    )
    number = try_variant_get(value, "$", "double")
    # Check the string form because a decimal's fractional part can be lost in the cast to double.
    has_fraction = try_variant_get(value, "$", "string").rlike(r"\.[0-9]*[1-9][0-9]*\z")
    return when(
        has_valid_format & ~has_fraction & (number == rint(number)),
        number.try_cast("int"),
    )
