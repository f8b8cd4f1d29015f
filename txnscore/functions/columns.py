"""Helpers for building expressions over columns whose names and count are only known at runtime."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, from_json, get, lit


def named(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def deduplicate_column_names(names: Iterable[str]) -> list[str]:
    """Return unique column names by adding a numeric suffix to empty or duplicate ones.

    Names are compared case-insensitively, matching how Spark resolves columns.
    """
    unique_names: dict[str, str] = {}
    for base_name in names:
        name, suffix = base_name, 1 if base_name else 0
        while not name or name.casefold() in unique_names:
            suffix += 1
            name = f"{base_name}__{suffix}"
        unique_names[name.casefold()] = name
    return list(unique_names.values())


def to_double_array(columns: Sequence[str]) -> Column:
    """Combine numeric columns into a single array of doubles."""
    return array(*(named(name).cast("double") for name in columns)).cast(
        "array<double>"
    )


def nested_literal(value: Any, ddl: str) -> Column:
    """Build a nested literal that is constant-folded at planning time and adds no generated code per element."""
    return from_json(lit(json.dumps(value)), ddl)


def name_at(names: Sequence[str], index: Column) -> Column:
    """Return the name at a zero-based index."""
    return get(nested_literal(list(names), "array<string>"), index)


def evaluate_once(expression: Column) -> Column:
    """Wrap an expensive expression in a generator so it is evaluated only once per row.

    Catalyst inlines a plain alias into every downstream filter, once per reference. It does not
    inline generator output, so the generator acts as an optimization barrier.
    """
    return explode(array(expression))
