"""Exact text indicators (outcome label, gender code)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_indicator(c: str | Column, value: str) -> Column:
    """1 when the text equals ``value`` byte for byte, else 0 (NULL gives 0)."""
    col = F.col(c) if isinstance(c, str) else c
    return col.eqNullSafe(F.lit(value)).cast("int")
