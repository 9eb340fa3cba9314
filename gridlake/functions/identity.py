"""Join keys for matching players across sources.

Biographies are keyed by ``<name slug>/<id>``, tracking data by id, and the season roster by name.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    instr,
    lit,
    lower,
    replace,
    split,
    substr,
    substring,
    substring_index,
    when,
)


def name_slug(player_id: Column) -> Column:
    """Return the part of a biography key before the first slash, or the whole key if none."""
    return substring_index(player_id, "/", 1)


def id_text(player_id: Column) -> Column:
    """Return the second slash-delimited segment of a biography key."""
    return get(split(player_id, "/"), 1)


def linked_id(player_id: Column) -> Column:
    """Parse the ``nfl_id`` from a biography key. Non-canonical ids such as ``007`` return null."""
    raw_id = id_text(player_id)
    parsed_id = raw_id.try_cast("bigint")
    return when(parsed_id.cast("string") == raw_id, parsed_id)


def name_key(name: Column) -> Column:
    """Normalize a name to a slug by lowercasing it and removing spaces. Punctuation is kept."""
    return lower(replace(name, lit(" "), lit("")))


def short_name(name: Column) -> Column:
    """Abbreviate a name to match play descriptions: ``Al Ash Jr.`` becomes ``A.Ash Jr.``."""
    space_pos = instr(name, " ")
    initial = substring(name, 1, 1)
    surname = substr(name, space_pos + 1)
    return when(space_pos > 0, concat(initial, lit("."), surname))
