"""Column expressions for parsing and validating delimited sample text.

Lines are split on every delimiter, even inside quotes. After padding is stripped, a field is
classified as *number*, *missing* (empty or NaN) or *bad*. A plain cast is too lenient for this
because it accepts `1d`, `2.5f` and `Infinity`.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    length,
    lit,
    ltrim,
    replace,
    split,
    when,
)

from gradewood.schema import SampleSchema

CSV_SUFFIX = ".csv"
WHITESPACE = " \t\r"
QUOTE = '"'
PADDING = WHITESPACE + QUOTE

# Possessive quantifiers keep matching linear on malformed input that is many kilobytes long.
_NUMBER = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_NUMBER_CHARACTERS = "0123456789.eE+-"
_NAN = "[nN][aA][nN]"
# Eighteen digits always fit in a 64-bit integer.
_INTEGER = r"[+-]?+[0-9]{1,18}+"


def has_csv_suffix(col_name: str) -> Column:
    """True if a file name ends in exactly `.csv`. Never null."""
    return coalesce(col(col_name).endswith(CSV_SUFFIX), lit(False))


def is_blank(line: Column) -> Column:
    """True if a line is empty or contains only spaces, tabs and carriage returns."""
    # Whitespace sorts before every visible character, so most lines short-circuit before the trim.
    return (line < "!") & (ltrim(line, lit(WHITESPACE)) == "")


def field_count(line: Column, delimiter: str) -> Column:
    """Count the fields in a line as the number of delimiters plus one."""
    return length(line) - length(replace(line, lit(delimiter))) + 1


def split_fields(line: Column, delimiter: str) -> Column:
    """Split a line into fields, preserving padding and empty fields."""
    return split(line, re.escape(delimiter))


def strip(field: Column) -> Column:
    """Trim leading and trailing whitespace and quotes from a field."""
    return btrim(field, lit(PADDING))


def classify_field(stripped: Column) -> Column:
    """Classify a field as `number`, `missing` or `bad`. Values that overflow a double are `bad`."""
    is_number = stripped.rlike(rf"\A{_NUMBER}\z") & (
        F.abs(stripped.try_cast("double")) < float("inf")
    )
    is_missing = stripped.rlike(rf"\A(?:{_NAN})?\z")
    return when(is_number, "number").when(is_missing, "missing").otherwise("bad")


def is_integer_text(field: Column) -> Column:
    """True if a field is an integer literal, ignoring padding; `5.0` does not match."""
    return field.rlike(
        rf"\A{_char_class_pattern(PADDING)}{_INTEGER}{_char_class_pattern(PADDING)}\z"
    )


def has_only_numeric_chars(line: Column, delimiter: str) -> Column:
    """True if a line contains only numeric characters, whitespace and delimiters.

    On such lines a cast accepts exactly the valid numbers, and this check costs a tenth as much
    as `is_well_formed`.
    """
    return line.rlike(
        rf"\A{_char_class_pattern(_NUMBER_CHARACTERS + WHITESPACE + delimiter)}\z"
    )


def is_well_formed(line: Column, schema: SampleSchema) -> Column:
    """True if a line has one field per schema column and every field is numeric or missing."""
    padding_pattern = _char_class_pattern(PADDING.replace(schema.delimiter, ""))
    field_pattern = f"{padding_pattern}(?:{_NUMBER}|{_NAN})?+{padding_pattern}"
    n_delimiters = len(schema.columns) - 1
    return line.rlike(
        rf"\A{field_pattern}(?:{re.escape(schema.delimiter)}{field_pattern}){{{n_delimiters}}}+\z"
    )


def _char_class_pattern(characters: str) -> str:
    """Build a regex matching zero or more of `characters`, escaped to print on one line."""
    escapes = {"\t": r"\t", "\r": r"\r"}
    return (
        "[" + "".join(escapes.get(char, re.escape(char)) for char in characters) + "]*+"
    )
