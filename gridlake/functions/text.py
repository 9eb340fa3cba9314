"""String matching and case conversion helpers."""

from pyspark.sql import Column


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether a regular expression matches all of ``text``."""
    return text.rlike(rf"\A(?:{pattern})\z")


def camel_case(name: str) -> str:
    """Convert snake_case to camelCase, e.g. ``game_id`` to ``gameId``."""
    first, *rest = name.split("_")
    return first + "".join(word.capitalize() for word in rest)
