"""Array expressions for ordered aggregation and argmax."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    collect_list,
    lit,
    named_struct,
    sort_array,
)


def collect_ordered(sort_key: Column | str, value: Column | str) -> Column:
    """Aggregate a group's values into an array ordered by a unique `sort_key`."""
    pair = named_struct(lit("place"), sort_key, lit("value"), value)
    return sort_array(collect_list(pair)).getField("value")


def argmax(values: Sequence[Column]) -> Column:
    """Return the zero-based index of the largest non-null value, taking the first on ties."""
    candidates = array(*values)
    return (array_position(candidates, array_max(candidates)) - 1).cast("int")
