"""Each standing analysis against its reference SQL, run by DuckDB."""

import os

import pytest

from compare import assert_same_rows, duckdb_rows
from seismiq.operators.analyses_sql import ANALYSIS_SQL
from seismiq.plans import catalog

NAMES = sorted(ANALYSIS_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} folder")
    actual = getattr(catalog, name)(spark, data_dir).collect()
    expected = duckdb_rows(data_dir, ANALYSIS_SQL[name])
    assert_same_rows(actual, expected, name)
