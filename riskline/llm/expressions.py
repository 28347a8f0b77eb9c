"""Helpers for building complex column expressions."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, from_json, lit, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside lambdas, Spark would re-evaluate it at each reference."""
    return transform(array(value), body)[0]


def nested_literal(value: list | dict, schema: str) -> Column:
    """Convert a nested Python value to a single literal column with the given schema."""
    return from_json(lit(json.dumps(value)), schema)


def total(values: Column, data_type: str = "long") -> Column:
    """Sum the elements of an array column."""
    return aggregate(values, lit(0).cast(data_type), lambda acc, x: acc + x)
