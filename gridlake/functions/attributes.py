"""Parsers for heights and birth dates, which the sources provide in several formats."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    coalesce,
    get,
    size,
    split,
    translate,
    trim,
    try_to_date,
    when,
)

from gridlake.functions.text import is_full_match

# Accepted birth date formats.
DATE_FORMATS = ("MM/dd/yyyy", "yyyy-MM-dd")

INCHES_PER_FOOT = 12
# Heights at or above this threshold are interpreted as inches, and lower values as feet.
MIN_HEIGHT_INCHES = 10


def listed_height(text: Column) -> Column:
    """Parse a roster height to one decimal place: ``6-2`` gives 6.2 and ``71`` (inches) gives 5.9.

    The two formats produce different scales, so use :func:`height_inches` for arithmetic.
    Rounding is half-even, using decimals rather than doubles so that ties are exact.
    """
    normalized = translate(trim(text), "-", ".")
    value = when(
        is_full_match(normalized, r"\d+(\.\d+)?"),
        normalized.try_cast("decimal(34, 14)"),
    )
    feet = when(value < MIN_HEIGHT_INCHES, value).otherwise(value / INCHES_PER_FOOT)
    return bround(feet, 1).cast("double")


def height_inches(text: Column) -> Column:
    """Parse ``feet-inches`` or whole inches into an exact height in inches."""
    parts = split(trim(text), "-")
    first, second = (
        get(parts, index).try_cast("int").cast("bigint") for index in (0, 1)
    )
    inches = when(size(parts) == 1, first).otherwise(first * INCHES_PER_FOOT + second)
    return when(is_full_match(trim(text), r"\d+(-\d+)?"), inches.try_cast("int"))


def parse_date(text: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse a date using the first exact match among the fixed-width numeric ``formats``.

    Input is checked against a regex first, since Spark's parser may be configured to be lenient
    or to raise.
    """

    def try_parse(date_format: str) -> Column:
        pattern = re.sub("[yMd]", r"\\d", re.escape(date_format))
        return try_to_date(when(is_full_match(text, pattern), text), date_format)

    return coalesce(*map(try_parse, formats))
