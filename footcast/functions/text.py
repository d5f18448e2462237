"""Column expressions for cleaning raw text fields and encoding labels."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_position,
    btrim,
    coalesce,
    left,
    length,
    lit,
    regexp_replace,
    replace,
    when,
)

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"


def strip_token(text: Column | str) -> Column:
    """Trim leading and trailing ASCII whitespace. Non-breaking and other Unicode spaces are preserved."""
    return btrim(text, lit(ASCII_WHITESPACE))


def normalize_delimiters(line: Column) -> Column:
    """Remove ASCII whitespace around commas and at both ends of a line.

    Most lines only have a single space after each comma, so the slower regex runs only on lines with other whitespace.
    """
    compact = replace(line, lit(", "), lit(","))
    has_whitespace = reduce(or_, (compact.contains(char) for char in ASCII_WHITESPACE))
    return when(
        has_whitespace,
        regexp_replace(compact, r"(?<![^,])\s++|(?<!\s)\s++(?![^,])", ""),
    ).otherwise(compact)


def strip_trailing_period(line: Column) -> Column:
    """Remove a single trailing period, if present."""
    return when(line.endswith("."), left(line, length(line) - 1)).otherwise(line)


def clean_label(label: Column | str) -> Column:
    """Remove all periods, then trim leading and trailing whitespace."""
    return strip_token(replace(label, lit("."), lit("")))


def label_index(label: Column, classes: Sequence[str]) -> Column:
    """Return the zero-based index of a label in ``classes``, or -1 if it is not found."""
    return coalesce(array_position(lit(list(classes)), label), lit(0)) - 1


def one_hot(index: Column, depth: int) -> Column:
    """One-hot encode an index as a float array of length ``depth``. An out-of-range index produces all zeros."""
    return array(*((index == position).cast("float") for position in range(depth)))
