"""String column expressions: manifest tokens, message ids, quoted and joined id lists.

All are built from Spark built-ins, so they run inside whole-stage code
generation with no Python in the task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace characters removed from both ends of tokens and ids, line breaks included.
EDGE_SPACE = " \t\n\r\f\u000b"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove surrounding whitespace, including line breaks (plain ``trim`` keeps those)."""
    return F.btrim(_col(c), F.lit(EDGE_SPACE))


def manifest_tokens(text: Column | str) -> Column:
    """Split manifest text at commas into stripped, non-empty tokens; repeats stay.

    NULL text gives a NULL array, which explodes to no rows.
    """
    parts = F.transform(F.split(_col(text), ",", -1), strip_space)
    return F.filter(parts, lambda t: t != "")


def playlist_id_of(entry: Column | str) -> Column:
    """The text after a manifest entry's last colon, or the whole entry without one."""
    return F.substring_index(_col(entry), ":", -1)


def strip_enclosing_quotes(c: Column | str) -> Column:
    """Drop one pair of enclosing double quotes, only when both ends carry one."""
    s = _col(c)
    quoted = s.startswith('"') & s.endswith('"') & (F.length(s) >= 2)
    return F.when(quoted, s.substr(F.lit(2), F.length(s) - 2)).otherwise(s)


def message_id(value: Column | str) -> Column:
    """The artist id carried by a message value, or NULL.

    The binary value is decoded as UTF-8, surrounding whitespace is removed and
    then one pair of enclosing double quotes; NULL or blank results give NULL.
    """
    s = strip_enclosing_quotes(strip_space(_col(value).cast("string")))
    return F.when(strip_space(s) != "", s)


def join_non_blank(arr: Column | str, sep: str) -> Column:
    """Join array elements with ``sep``, skipping NULL and blank ones, others untrimmed.

    An array with no usable element gives an empty string.
    """
    return F.array_join(F.filter(_col(arr), lambda x: x.rlike(r"\S")), sep)


def quote_and_join(arr: Column | str, sep: str = " ") -> Column:
    """Wrap each non-blank element in double quotes and join them with ``sep``."""
    kept = F.filter(_col(arr), lambda x: x.rlike(r"\S"))
    return F.array_join(F.transform(kept, lambda x: F.concat(F.lit('"'), x, F.lit('"'))), sep)


def split_id_line(line: Column | str) -> Column:
    """Parse one id-file line into ids.

    One pair of enclosing double quotes is removed if present, the rest is split
    at comma-space, and empty tokens are dropped; order and repeats stay.
    """
    body = strip_enclosing_quotes(_col(line))
    return F.filter(F.split(body, ", ", -1), lambda t: t != "")


def plain_name(c: Column | str) -> Column:
    """A name in lower case with single inner spaces and none at its ends, for comparison; accents stay."""
    return F.trim(F.regexp_replace(F.lower(_col(c)), r"(?U)\s+", " "))
