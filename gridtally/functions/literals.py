"""Helpers that convert small Python values to column expressions."""

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col, from_json, lit, try_element_at


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(column) if isinstance(column, str) else column


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Embed a nested list or dict in the query plan as a single literal, regardless of size."""
    return from_json(lit(json.dumps(value)), data_type)


def map_lookup(
    key: Column | str, mapping: Mapping[str, object], value_type: str = "string"
) -> Column:
    """Return `mapping[key]`, or null if the key is not found."""
    return try_element_at(
        nested_literal(dict(mapping), f"map<string,{value_type}>"), as_column(key)
    )
