"""Code lookups, derived identifiers and display formatting."""

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    create_map,
    date_format,
    length,
    lit,
    md5,
    regexp_replace,
    struct,
    substring,
    substring_index,
    to_json,
    try_element_at,
    when,
)

SNIPPET_LENGTH = 150


def strip_share_class(symbol: Column) -> Column:
    """Strip the share class from a symbol, keeping the text before the first dot."""
    return substring_index(symbol, ".", 1)


def map_codes(
    code: Column, mapping: Mapping[str, str], default: Column | str
) -> Column:
    """Look up `code` in `mapping` by exact match, falling back to `default`."""
    lookup = create_map(*map(lit, chain.from_iterable(mapping.items())))
    return coalesce(try_element_at(lookup, code), lit(default))


def deterministic_uuid(*columns: str) -> Column:
    """Hash the columns into a version-3 style UUID, so that retried tasks write the same IDs."""
    digest = md5(to_json(struct(*columns)))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-a$4-$5"
    )


def format_iso_date(day: Column) -> Column:
    """Format a date as an ISO string, e.g. '2025-03-05'."""
    return day.cast("string")


def date_label(day: Column) -> Column:
    """Format a date for display, e.g. 'Mar 05, 2025'."""
    return date_format(day, "MMM dd, yyyy")


def snippet(text: Column, max_length: int = SNIPPET_LENGTH) -> Column:
    """Truncate text to `max_length`, appending '...' if it was longer; null for empty text."""
    truncated = concat(substring(text, 1, max_length), lit("..."))
    return when(length(text) > max_length, truncated).when(text != "", text)


def direction(change: Column) -> Column:
    """Label a change as 'up' or 'down'; null if the change is zero or null."""
    return when(change > 0, "up").when(change < 0, "down")


def change_label(change: Column) -> Column:
    """Format a percent change, e.g. '-1.25%', rounding it as a double; null if zero or null."""
    formatted = call_function("format_number", change.cast("double"), lit("0.00"))
    return when(change != 0, concat(formatted, lit("%")))
