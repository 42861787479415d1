"""Timestamp texts of the export: ``yyyy-MM-ddTHH:mm:ssZ`` in UTC.

The text is matched exactly (a space for ``T``, a missing ``Z`` or extra
characters fail) and must name a real time (Feb 30 or hour 24 fail). Parsing
appends an explicit ``+0000`` offset, so the instant never depends on the
session time zone. Calendar dates are taken from the text itself, which is
the UTC date, so day differences and weekdays are time-zone free as well.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The exact shape of a valid booking or visit text.
STAMP_REGEX = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z\z"
_OFFSET_PATTERN = "yyyy-MM-dd'T'HH:mm:ssZ"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_stamp(c: str | Column) -> Column:
    """Instant named by the text, or NULL if NULL, malformed or impossible."""
    text = _col(c)
    instant = F.try_to_timestamp(
        F.concat(F.substring(text, 1, 19), F.lit("+0000")), F.lit(_OFFSET_PATTERN)
    )
    return F.when(text.rlike(STAMP_REGEX), instant)


def stamp_ok(c: str | Column) -> Column:
    """False only when the text is present but does not parse."""
    return _col(c).isNull() | parse_stamp(c).isNotNull()


def stamp_date(c: str | Column) -> Column:
    """UTC calendar date of a valid text, else NULL."""
    text = _col(c)
    return F.when(parse_stamp(text).isNotNull(), F.to_date(F.substring(text, 1, 10)))


def wait_days_raw(booking: str | Column, visit: str | Column) -> Column:
    """Visit date minus booking date in whole UTC days; time of day ignored."""
    return F.datediff(stamp_date(visit), stamp_date(booking))


def clamp_lower(c: Column, low: int = 0) -> Column:
    """Replace values below ``low`` with ``low``; NULL stays NULL."""
    return F.when(c < F.lit(low), F.lit(low)).otherwise(c)


def visit_weekday(visit: str | Column) -> Column:
    """Weekday of the UTC visit date, 1 = Sunday to 7 = Saturday."""
    return F.dayofweek(stamp_date(visit))
