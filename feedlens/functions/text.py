"""Column expressions for cleaning and normalizing free text from users and publishers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    substring,
    substring_index,
    trim,
    upper,
    when,
)

NULL_TEXT = "None"


def to_display_text(value: Column | str) -> Column:
    """Return text as displayed on the site, with nulls rendered as 'None'."""
    return coalesce(value, lit(NULL_TEXT))


def has_text(value: Column | str) -> Column:
    """Test for non-null, non-empty text, in a form that supports predicate pushdown."""
    return (col(value) if isinstance(value, str) else value) != ""


def null_if_empty(value: Column) -> Column:
    """Convert empty strings to null."""
    return nullif(value, lit(""))


def truncate_text(value: Column | str, max_length: int) -> Column:
    """Truncate text to `max_length` code points, appending '...' if it was longer."""
    suffix = when(length(value) > max_length, "...").otherwise("")
    return concat(substring(value, 1, max_length), suffix)


def normalize_category(title: Column | str) -> Column:
    """Lowercase and trim a category title so that categories can be merged across users."""
    return null_if_empty(lower(trim(title)))


def normalize_author(author: Column | str) -> Column:
    """Lowercase and trim an author name and collapse repeated spaces; null if blank."""
    trimmed = trim(author)
    collapsed = when(
        trimmed.contains("  "), regexp_replace(trimmed, " +", " ")
    ).otherwise(trimmed)
    return when(trimmed != "", lower(collapsed))


def normalize_url(url: Column | str) -> Column:
    """Lowercase a URL and strip its fragment, scheme, 'www.' and trailing slashes; null if empty."""
    without_fragment = substring_index(lower(trim(url)), "#", 1)
    without_prefix = regexp_replace(without_fragment, r"^(?:https?://)?(?:www\.)?", "")
    return null_if_empty(rtrim(without_prefix, lit("/")))


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of an HTTP or HTTPS URL; null for any other input."""
    return null_if_empty(lower(regexp_extract(url, r"(?i)^https?://([^/?#:]*)", 1)))


def words(text: Column | str) -> Column:
    """Tokenize text in any script into lowercase words. Null yields an empty array."""
    # The round trip through uppercase also case-folds pairs such as 'ß' and 'SS'.
    case_folded = lower(upper(lower(coalesce(text, lit("")))))
    return regexp_extract_all(case_folded, lit(r"[\p{L}\p{M}\p{N}]+"), 0)
