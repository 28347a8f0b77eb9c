"""Column expressions for validating, cleaning and parsing raw payment and profile fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    expr,
    flatten,
    from_json,
    lit,
    regexp_like,
    sort_array,
    transform,
    try_divide,
    try_multiply,
    when,
)

from riskline.schemas import REQUIRED_FIELDS

# Possessive quantifiers prevent backtracking, keeping match time linear in the input length.
_JSON_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_JSON_STRING_ARRAY = (
    rf"\A\s*+\[\s*+{_JSON_STRING}\s*+(?:,\s*+{_JSON_STRING}\s*+)*+\]\s*+\z"
)


def is_valid() -> Column:
    """Check that all required payment fields are non-null. Empty strings count as present."""
    return expr(" AND ".join(f"{field} IS NOT NULL" for field in REQUIRED_FIELDS))


def is_failed() -> Column:
    """Check whether the status is exactly 'failed'. Never returns null."""
    return expr("payment_status <=> 'failed'")


def is_successful() -> Column:
    """Check whether the status is exactly 'success'. Never returns null."""
    return expr("payment_status <=> 'success'")


def has_device() -> Column:
    """Check whether the payment has a non-null, non-empty device ID."""
    return expr("device_id IS NOT NULL AND device_id <> ''")


def nan_to_null(column: str = "amount") -> Column:
    """Replace NaN with null, since Spark sorts NaN above all numbers and propagates it through sums."""
    return expr(f"nanvl(`{column}`, NULL)")


def finite_or_null(column: str = "amount") -> Column:
    """Replace NaN and infinite values with null."""
    return expr(f"IF(abs(`{column}`) < double('Infinity'), `{column}`, NULL)")


def reason_codes(text: Column | str = "risk_reasons") -> Column:
    """Parse a JSON string array into sorted, distinct reason codes. Any other input returns an empty array."""
    parsed = when(
        regexp_like(text, lit(_JSON_STRING_ARRAY)), from_json(text, "array<string>")
    )
    return coalesce(sort_array(array_distinct(parsed)), array())


def merge_reason_codes(json_strings: Column | str) -> Column:
    """Merge an array of JSON-encoded reason lists into sorted, distinct reason codes."""
    return sort_array(array_distinct(flatten(transform(json_strings, reason_codes))))


def parse_country_list(text: str = "countries_used") -> Column:
    """Split a profile's comma-separated country list, dropping empty entries. Null returns an empty array."""
    return expr(f"array_remove(split(coalesce(`{text}`, ''), ','), '')")


def percentage(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator` as a percentage of `denominator`, or null if the denominator is zero."""
    return try_divide(try_multiply(lit(100.0), numerator), denominator)
