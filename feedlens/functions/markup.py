"""Column expressions for rendering HTML and JSON."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    length,
    lit,
    replace,
    struct,
    to_json,
    when,
)

from feedlens.functions.text import to_display_text

# "&" comes first to avoid double escaping. Line breaks are escaped to keep list items on one line.
HTML_ENTITIES = {
    "&": "&amp;",
    "<": "&lt;",
    ">": "&gt;",
    '"': "&quot;",
    "\t": "&#9;",
    "\n": "&#10;",
    "\r": "&#13;",
}


def concat_parts(*parts: Column | str) -> Column:
    """Concatenate columns and string literals."""
    return concat(*(lit(part) if isinstance(part, str) else part for part in parts))


def concat_if(condition: Column, *parts: Column | str) -> Column:
    """Concatenate `parts` if `condition` is true, otherwise return an empty string."""
    return when(condition, concat_parts(*parts)).otherwise("")


def escape_html(value: Column | str) -> Column:
    """Escape a value's display text for HTML element content and double-quoted attributes."""
    text = escaped = to_display_text(value)
    for character, entity in HTML_ENTITIES.items():
        escaped = replace(escaped, lit(character), lit(entity))
    # Most text needs no escaping, and a single regex check is cheaper than one pass per entity.
    return when(text.rlike(f"[{''.join(HTML_ENTITIES)}]"), escaped).otherwise(text)


def to_json_object(*fields: Column | str) -> Column:
    """Serialize the given fields as a single-line JSON object, including null fields."""
    return to_json(struct(*fields), {"ignoreNullFields": "false"})


def to_json_value(value: Column | str) -> Column:
    """Serialize a string or number as JSON. Nulls become the JSON literal `null`."""
    json_array = to_json(array(value))
    return json_array.substr(lit(2), length(json_array) - 2)
