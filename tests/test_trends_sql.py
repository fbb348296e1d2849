"""Trend, seismology, spatial and quality operators against reference SQL."""

import os

import pytest

from compare import assert_same_rows, duckdb_rows
from seismiq.operators.trends_sql import TREND_SQL
from seismiq.plans import catalog


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(TREND_SQL))
def test_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} folder")
    actual = getattr(catalog, name)(spark, data_dir).collect()
    expected = duckdb_rows(data_dir, TREND_SQL[name])
    assert_same_rows(actual, expected, name)
