"""Analyses kept up to date by deliveries equal a full run over the merged catalog."""

import os

import pytest

from compare import assert_same_rows
from seismiq.operators import partials
from seismiq.operators.cleaning import clean_events
from seismiq.plans import catalog, dashboard
from seismiq.sources.tables import read_event_updates, read_raw_events
from seismiq.sources.versions import versions


def full_run(merged):
    return dashboard.chart_series(clean_events(merged.checkpoint()), "2026-01-01").collect()


@pytest.mark.parametrize("folder, kept", [("sf0.01", 1000), ("odd", 25)])
def test_equals_a_full_run(spark, data_root, tmp_path, monkeypatch, folder, kept):
    monkeypatch.setattr(partials, "LEADERS", kept)  # few leaders run short and are found anew
    data_dir, location = os.path.join(data_root, folder), str(tmp_path / "kept")
    found = dashboard.refresh_analyses_after_delivery(spark, data_dir, location).collect()
    assert_same_rows(found, full_run(catalog.upsert_event_revisions(spark, data_dir)), folder)
    # The same delivery again, and a stale one, change nothing.
    assert not dashboard.apply_delivery(spark, read_event_updates(spark, data_dir), location)
    assert not dashboard.apply_delivery(spark, read_raw_events(spark, data_dir), location)
    assert versions(f"{location}/totals") == [1, 2]
