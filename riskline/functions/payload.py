"""Parsing and serialization for the topic's wire format: one UTF-8 JSON object per payment.

Malformed input becomes null instead of raising an error, regardless of the session's ANSI mode.
"""

from __future__ import annotations

from secrets import token_hex

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    get,
    lit,
    regexp_replace,
    struct,
    to_json,
    transform,
    try_validate_utf8,
    when,
)

from riskline.functions.clock import format_iso_timestamp
from riskline.functions.fields import finite_or_null
from riskline.schemas import PAYMENT_FIELDS

# Read every field as a string first, so one malformed value doesn't null out the other fields.
PAYLOAD_SCHEMA = (
    "struct<" + ", ".join(f"{field}: string" for field in PAYMENT_FIELDS) + ">"
)

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_DATE_AND_TIME = r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d++)?"
_ZONED_TIME = _DATE_AND_TIME + r"(?:Z|[+-]\d\d(?::?\d\d)?)\z"
_UNZONED_TIME = _DATE_AND_TIME + r"\z"
_DECIMAL_NUMBER = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_BLANK = r"\A[ \t\r\n]*+\z"
# Matches numbers the parser would normalize (1.50 to 1.5) or reject as too long. Neither matters for `amount`.
_LOSSY_NUMBER = r'"(?<!"amount")\s*+:\s*+(?:-0|-?\d++[.eE]|-?\d{100})'
# Group 1 captures everything up to the next numeric value, skipping over strings; group 2 captures the number.
_NEXT_NUMBER = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^":]++|:(?!\s*+-?\d))*+:\s*+)(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)'


def parse_json_object(payload_col: str, object_schema: str = PAYLOAD_SCHEMA) -> Column:
    """Parse the payload as `object_schema`, a struct or map type, using a generator that emits one value per row.

    The value is null unless the payload is one complete UTF-8 JSON object. `from_json` ignores trailing
    content, so the payload is wrapped in an array and followed by a random sentinel that producers cannot
    guess: the sentinel is the second element only if nothing trails the object. Using a generator stops the
    optimizer from repeating the parse in every downstream filter. With `PAYLOAD_SCHEMA`, numbers keep their
    original text, except that `amount` may be normalized.
    """
    sentinel_key, sentinel = "user_id", token_hex(4)
    json_text = try_validate_utf8(col(payload_col).cast("string"))
    if object_schema == PAYLOAD_SCHEMA:
        with_quoted_numbers = regexp_replace(json_text, _NEXT_NUMBER, '$1"$2"')
        json_text = when(
            col(payload_col).cast("string").rlike(_LOSSY_NUMBER), with_quoted_numbers
        ).otherwise(json_text)
    wrapped_json = concat(
        lit("["), json_text, lit(f',{{"{sentinel_key}":"{sentinel}"}}]')
    )

    def unwrap_payload(parsed: Column) -> Column:
        return when(
            get(parsed, 1)[sentinel_key].cast("string") == sentinel, get(parsed, 0)
        )

    return explode(
        transform(
            array(from_json(wrapped_json, f"array<{object_schema}>", _STRICT_JSON)),
            unwrap_payload,
        )
    )


def is_blank(payload_col: str) -> Column:
    """Check whether the payload is null, empty, or contains only spaces, tabs and line breaks."""
    return coalesce(col(payload_col).cast("string").rlike(_BLANK), lit(True))


def parse_time(text: Column) -> Column:
    """Parse an ISO 8601 datetime as a timestamp, assuming UTC if it has no offset."""
    with_offset = when(text.rlike(_ZONED_TIME), text).when(
        text.rlike(_UNZONED_TIME), concat(text, lit("Z"))
    )
    return with_offset.try_cast("timestamp")


def parse_amount(text: Column) -> Column:
    """Parse a decimal string as a double, allowing an optional sign, exponent and surrounding spaces."""
    return when(text.rlike(_DECIMAL_NUMBER), text.try_cast("double"))


def parse_flag(text: Column) -> Column:
    """Return true for exactly 'true', null for null, and false otherwise."""
    return text == "true"


def encode_payment() -> Column:
    """Serialize a row's ten payment fields to JSON bytes. Nulls, NaN and infinities become JSON null."""
    converted_cols = {
        "event_time": format_iso_timestamp("event_time"),
        "amount": finite_or_null("amount"),
        "is_international": col("is_international").cast("string"),
    }
    fields = [
        converted_cols[field].alias(field) if field in converted_cols else field
        for field in PAYMENT_FIELDS
    ]
    return to_json(struct(*fields), {"ignoreNullFields": "false"}).cast("binary")
