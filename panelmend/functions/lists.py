"""Parse natural-language lists stored in a single string, such as "A, B, and C"."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    coalesce,
    lit,
    ltrim,
    split,
    try_element_at,
)

_SEPARATOR = ", "

# Trimmed from the start of an entry as a character set, not as a literal prefix.
_CONJUNCTION_CHARACTERS = "and "


def split_list_entries(text: Column) -> Column:
    """Split the text into raw entries, including empty ones. Null input returns null."""
    return split(text, _SEPARATOR)


def list_length(entries: Column) -> Column:
    """Return the number of entries, or 0 for a null list."""
    return coalesce(array_size(entries), lit(0))


def strip_conjunction(entry: Column) -> Column:
    """Remove the leading "and " from an entry.

    Entries are expected to start with an uppercase letter. A leading a, n or d is stripped too, which is
    harmless for encoding because every occurrence of the entry is affected the same way.
    """
    return ltrim(entry, lit(_CONJUNCTION_CHARACTERS))


def entry_from_end(entries: Column, position: int) -> Column:
    """Return the stripped entry at `position` from the end (1 is the last), or null if the list is too short."""
    return strip_conjunction(try_element_at(entries, lit(-position)))
