"""Event-time parsing and window columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Access-log time, as in [09/Jun/2026:08:00:01 +0000].
APACHE_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"

# An ISO 8601 date-time that states its offset: Z, +hh:mm or +hhmm. Seconds may be absent.
ISO_WITH_OFFSET = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})$"


def parse_apache_time(text: Column) -> Column:
    """Parse access-log time text to a UTC timestamp, null when it does not match."""
    return F.try_to_timestamp(text, F.lit(APACHE_TIME_FORMAT))


def parse_iso_time(text: Column) -> Column:
    """Parse ISO 8601 text with an explicit offset to a UTC timestamp, else null."""
    full = F.regexp_replace(text, r"^(.{16})(Z|[+-])", "$1:00$2")
    return F.when(text.rlike(ISO_WITH_OFFSET), F.try_to_timestamp(full))


def tumbling(ts: Column, size: str = "10 seconds") -> Column:
    """Epoch-aligned half-open window [start, start + size) holding ``ts``."""
    return F.window(ts, size)


def sliding(ts: Column, lookback: str, every: str = "1 minute") -> Column:
    """Windows [T - lookback, T) for every tick T on the ``every`` grid.

    An event belongs to each look-back that contains it; the tick is the
    window's end.
    """
    return F.window(ts, lookback, every)
