"""A stored current table: one cleaned row per appointment, merged per delivery.

Layout under ``root``::

    current/version=V/      the table after the V-th merge
    _commits/version=V      marker: version V is complete

Each merge reads the latest committed version, merges the delivery's cleaned
rows into it by key (the latest-received delivery wins, then its lowest
``line_no``) and writes the next version before committing it. Versions are
never rewritten in place, so readers always see a complete table, a failed
merge leaves the previous version in force, and merging the same delivery
again gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from attendflow.operators.history import CURRENT_COLUMNS, delivery_versions, merge_current
from attendflow.schema import APPOINTMENTS, Preset
from attendflow.sources.tables import list_names, write_marker


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    names = list_names(spark, f"{root.rstrip('/')}/_commits")
    return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith("version="))


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    """The latest committed version (with arrival time and line), or ``None``."""
    versions = committed_versions(spark, root)
    if not versions:
        return None
    return spark.read.parquet(f"{root.rstrip('/')}/current/version={versions[-1]}")


def upsert_delivery(
    spark: SparkSession,
    lines: DataFrame,
    deliveries: DataFrame,
    root: str,
    preset: Preset = APPOINTMENTS,
) -> int:
    """Merge one delivery's lines into the current table; return the new version."""
    root = root.rstrip("/")
    versions = committed_versions(spark, root)
    current = read_current(spark, root)
    merged = merge_current(current, delivery_versions(lines, deliveries, preset))
    version = (versions[-1] if versions else 0) + 1
    merged.write.mode("overwrite").parquet(f"{root}/current/version={version}")
    write_marker(spark, f"{root}/_commits/version={version}", str(version))
    return version


def current_table(spark: SparkSession, root: str) -> DataFrame:
    """The latest committed version with the current-table columns."""
    current = read_current(spark, root)
    if current is None:
        raise ValueError(f"no committed version under {root}")
    return current.select(*CURRENT_COLUMNS)
