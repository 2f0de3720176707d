"""Parse CSV lines into fields, for files whose column count and order are not known in advance."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    when,
)

from panelmend.functions.text import mask_placeholders

# Missing-value markers written by spreadsheets and DataFrame libraries.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_COMMA_AND_FIELD = rf',((?:"{_QUOTED_CONTENT}"?)?+[^,]*+)'
_QUOTED_FIELD = rf'(?s)^"({_QUOTED_CONTENT})"?(.*)'


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. An opening quote is only recognized at the start of a field."""
    return regexp_extract_all(concat(lit(","), line), lit(_COMMA_AND_FIELD), 1)


def unquote(field: Column) -> Column:
    """Remove a field's enclosing quotes and unescape the doubled quotes inside them."""
    content = replace(regexp_extract(field, _QUOTED_FIELD, 1), lit('""'), lit('"'))
    return when(
        field.startswith('"'), concat(content, regexp_extract(field, _QUOTED_FIELD, 2))
    ).otherwise(field)


def parse_field_values(line: Column) -> Column:
    """Split a line into unquoted fields, replacing missing-value markers with null."""
    return transform(
        transform(split_fields(line), unquote),
        lambda text: mask_placeholders(text, MISSING_TOKENS),
    )


def count_fields(line: Column) -> Column:
    """Count the fields that `split_fields` would return, without building the array."""
    return _count_occurrences(
        regexp_replace(concat(lit(","), line), rf',"{_QUOTED_CONTENT}', ","), ","
    )


def has_unpaired_quote(line: Column) -> Column:
    """Return whether the line contains an odd number of double quotes."""
    return _count_occurrences(line, '"') % 2 == 1


def _count_occurrences(text: Column, ascii_character: str) -> Column:
    return octet_length(text) - octet_length(replace(text, lit(ascii_character)))
