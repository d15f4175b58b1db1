"""UTC calendar helpers that do not depend on the session time zone.

A Spark timestamp is an instant; ``to_date`` and ``date_format`` read it in the session
time zone.  These helpers work on microseconds since the epoch, so a day or hour is always
the UTC one, whatever zone the session runs in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / _MICROS_PER_DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """The instant truncated to the start of its UTC hour."""
    micros = F.floor(F.unix_micros(_col(ts)) / _MICROS_PER_HOUR) * _MICROS_PER_HOUR
    return F.timestamp_micros(micros.cast("long"))


def utc_format(ts: Column | str, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Format an instant as UTC wall-clock text."""
    return F.date_format(F.to_utc_timestamp(_col(ts), F.current_timezone()), fmt)


def window_end(ts: Column | str, seconds: int) -> Column:
    """End of the epoch-aligned tumbling window of ``seconds`` holding ``ts``.

    A time exactly on a boundary opens the next window, so its window ends ``seconds``
    later.  Null times give null (``window()`` would drop the row instead).
    """
    step = seconds * 1_000_000
    start = F.floor(F.unix_micros(_col(ts)) / step) * step
    return F.timestamp_micros((start + step).cast("long"))
