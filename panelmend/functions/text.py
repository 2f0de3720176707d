"""Masks and parsers for string columns. Comparisons are sensitive to case, whitespace and Unicode normalization."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    lit,
    nullif,
    regexp_extract,
    translate,
    try_add,
    try_multiply,
    when,
)

MONTH_NAMES = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)

# Matches durations such as "6 Years and 2 Months".
_DURATION_PATTERN = r"(?<![0-9])([0-9]++) Years and ([0-9]++) Months"


def mask_placeholders(text: Column, placeholders: Sequence[str]) -> Column:
    """Replace text that exactly matches a placeholder with null."""
    return when(~text.isin(*placeholders), text)


def mask_unlisted(text: Column, allowed: Sequence[str]) -> Column:
    """Replace text that does not exactly match an allowed value with null."""
    return when(text.isin(*allowed), text)


def mask_pattern(text: Column, pattern: str) -> Column:
    """Replace text that does not fully match the pattern with null."""
    return when(text.rlike(rf"^(?:{pattern})\z"), text)


def duration_to_months(text: Column) -> Column:
    """Convert the first "Y Years and M Months" in the text to total months; null if absent or on bigint overflow."""
    captures = (regexp_extract(text, _DURATION_PATTERN, group) for group in (1, 2))
    years, months = (nullif(digits, lit("")).try_cast("bigint") for digits in captures)
    return try_add(try_multiply(years, lit(12)), months)


def month_number(text: Column) -> Column:
    """Convert a full English month name (ASCII case-insensitive) to 1-12; otherwise return null."""
    position = array_position(
        lit(list(MONTH_NAMES)), translate(text, ascii_uppercase, ascii_lowercase)
    )
    return nullif(position, lit(0)).cast("int")
