"""Each query of the catalog equals its reference SQL run by DuckDB."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from attendflow import catalog
from tests.compare import assert_same, duckdb_result
from tests.conftest import data_root

PACKAGE = Path(catalog.__file__).parent
SQL_FILES = {p.stem: p for p in PACKAGE.rglob("*.sql")}
NAMES = sorted(SQL_FILES)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, name, folder):
    path = os.path.join(data_root(), folder)
    sql = SQL_FILES[name].read_text()
    expected = duckdb_result(path, sql)
    actual = getattr(catalog, name)(spark, path)
    assert_same(actual, expected, places=9)
