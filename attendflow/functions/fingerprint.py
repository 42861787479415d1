"""Row fingerprints for change detection.

``row_fingerprint`` encodes each value as ``N`` (NULL) or ``V<length>:<text>``
before hashing, so two rows share a fingerprint exactly when all values are
equal: NULL differs from empty text, and a separator inside a value, or a
value moved to a neighbouring column, changes the hash.

``plain_fingerprint`` is the simple form (values joined with ``|``, NULLs
skipped), kept to measure how often it merges different rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _field(name: str) -> Column:
    text = F.col(name).cast("string")
    return F.when(text.isNull(), F.lit("N")).otherwise(
        F.concat(F.lit("V"), F.length(text).cast("string"), F.lit(":"), text)
    )


def row_fingerprint(columns: Sequence[str]) -> Column:
    """32 hex digits, equal exactly when every listed value is equal."""
    return F.md5(F.concat(*[_field(c) for c in columns]))


def plain_fingerprint(columns: Sequence[str], sep: str = "|") -> Column:
    """MD5 of the values joined with ``sep``, NULL values skipped."""
    return F.md5(F.concat_ws(sep, *[F.col(c).cast("string") for c in columns]))
