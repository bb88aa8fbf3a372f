"""Timestamp parsing and the local (fixed-offset) day.

Input times are ISO-8601 text with ``Z``, an offset, or no zone; text
without a zone is UTC.  The session zone is pinned to UTC by
:func:`fernlake.session.prepare`, so ``try_cast`` reads naive text as UTC.
The local offset is a parameter (default ``+09:00``) and the local day
turns at ``24h - offset`` UTC (15:00Z for +09:00).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_OFFSET = "+09:00"


def parse_instant(text: Column) -> Column:
    """ISO-8601 text as a timestamp; null when empty or unparseable."""
    return text.try_cast("timestamp")


def _with_fraction(ts: Column, base: Column) -> Column:
    """Append ``.ffffff`` to ``base`` only when ``ts`` has a sub-second part."""
    micros = F.unix_micros(ts) % F.lit(1_000_000)
    return F.when(micros == 0, base).otherwise(
        F.concat(base, F.lit("."), F.lpad(micros.cast("string"), 6, "0")))


def local_text(ts: Column, offset: str = LOCAL_OFFSET) -> Column:
    """``YYYY-MM-DDTHH:MM:SS[.ffffff]+HH:MM`` for an instant at a fixed offset."""
    shifted = F.from_utc_timestamp(ts, offset)
    base = F.date_format(shifted, "yyyy-MM-dd'T'HH:mm:ss")
    return F.concat(_with_fraction(ts, base), F.lit(offset))


def local_date(ts: Column, offset: str = LOCAL_OFFSET) -> Column:
    """The calendar date of an instant at a fixed offset."""
    return F.to_date(F.from_utc_timestamp(ts, offset))


def iso_offset_text(ts: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS[.ffffff]+00:00`` for an instant (UTC)."""
    base = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    return F.concat(_with_fraction(ts, base), F.lit("+00:00"))


def utc_z_text(text: Column) -> Column:
    """Whole-second UTC text ending in ``Z``; unparseable text passes through."""
    return F.coalesce(F.date_format(parse_instant(text), "yyyy-MM-dd'T'HH:mm:ss'Z'"), text)
