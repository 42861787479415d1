"""Column expressions. Each returns a ``Column`` and stays inside codegen."""

from attendflow.functions.dates import (
    STAMP_REGEX,
    clamp_lower,
    parse_stamp,
    stamp_date,
    stamp_ok,
    visit_weekday,
    wait_days_raw,
)
from attendflow.functions.encode import exact_indicator
from attendflow.functions.fingerprint import plain_fingerprint, row_fingerprint

__all__ = [
    "STAMP_REGEX",
    "clamp_lower",
    "exact_indicator",
    "parse_stamp",
    "plain_fingerprint",
    "row_fingerprint",
    "stamp_date",
    "stamp_ok",
    "visit_weekday",
    "wait_days_raw",
]
