"""Text helpers: Unicode white space, excerpts and case-folded matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's (?U) flag makes \s match every Unicode white-space character.
_WS_RUN = r"(?U)\s+"
_WS_EDGES = r"(?U)^\s+|\s+$"


def strip_ws(text: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(text, _WS_EDGES, "")


def collapse_ws(text: Column) -> Column:
    """Turn every run of white space into one space and trim the ends."""
    return strip_ws(F.regexp_replace(text, _WS_RUN, " "))


def is_json(text: Column) -> Column:
    """Whether the whole text is one JSON value.

    The parser stops after the first value, so the text is judged inside an
    array and inside an object: nothing can close both early.
    """
    def parses(before: str, after: str) -> Column:
        return F.try_parse_json(F.concat(F.lit(before), text, F.lit(after))).isNotNull()

    return (strip_ws(text) != "") & parses("[", "]") & parses('{"value":', "}")


def excerpt(text: Column, limit: int = 200, ellipsis: str = "…") -> Column:
    """Collapsed text cut to ``limit`` code points, with an ellipsis only when cut."""
    flat = collapse_ws(text)
    return F.when(F.char_length(flat) <= limit, flat).otherwise(
        F.concat(F.substring(flat, 1, limit), F.lit(ellipsis)))


def _like_pattern(query: str) -> str:
    """A LIKE pattern for 'contains'; ``%`` and ``_`` in the query stay wildcards."""
    return "%" + query.replace("\\", "\\\\").lower() + "%"


def like_folded(text: Column, query: str) -> Column:
    """Case-insensitive (Unicode) LIKE '%query%' where % and _ act as wildcards."""
    return F.lower(text).like(_like_pattern(query))


def contains_folded(text: Column, query: str) -> Column:
    """Case-insensitive literal substring test; null text never matches."""
    return F.coalesce(F.contains(F.lower(text), F.lit(query.lower())), F.lit(False))
