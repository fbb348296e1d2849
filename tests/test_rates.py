"""Periods of steady rate and quantiles of location errors against plain computations."""

import datetime as dt
import math
import os
from itertools import combinations

import duckdb
import numpy as np
import pytest

from seismiq.operators.rates import rate_changes, steady_periods
from seismiq.plans import catalog, jobs


def cost(counts, cuts):
    total = 0.0
    for a, b in zip([0, *cuts], [*cuts, len(counts)]):
        n = sum(counts[a:b])
        total += 2 * math.log(len(counts)) + (2 * n * math.log((b - a) / n) if n else 0)
    return total


def test_best_of_all_divisions():
    rng = np.random.default_rng(2)
    for _ in range(30):
        counts = rng.poisson(rng.choice([0, 0.5, 6], 11) if rng.random() < 0.5 else np.repeat(rng.choice([0, 1, 9], 3), [3, 5, 3])).tolist()
        best = min(cost(counts, cuts) for k in range(11) for cuts in combinations(range(1, 11), k))
        periods = steady_periods(np.array(counts))
        assert math.isclose(cost(counts, [p[0] for p in periods[1:]]), best, abs_tol=1e-9)
        assert [sum(counts[a:b]) for a, b, _ in periods] == [n for *_, n in periods]


def test_periods_cover_all_days(spark, small_dir):
    rows = catalog.seismic_rate_changes(spark, small_dir).collect()
    by_country = {}
    for r in sorted(rows, key=lambda r: r.period_start):
        by_country.setdefault(r.country, []).append(r)
    for periods in by_country.values():
        assert periods[0].period_start == dt.date(2020, 1, 1) and periods[-1].period_end == dt.date(2025, 12, 31)
        assert all(b.period_start - a.period_end == dt.timedelta(1) for a, b in zip(periods, periods[1:]))
    events = catalog.latest_with_country(spark, small_dir, ("time",))
    assert sum(r.events for r in rows) == events.where("time >= '2020-01-01' AND time < '2026-01-01'").count()
    assert rate_changes(events.limit(0), dt.date(2020, 1, 1), dt.date(2020, 2, 1)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_location_quality_quantiles(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    found = jobs.location_quality_quantiles(spark, data_dir).collect()
    files = [f"{data_dir}/{t}.parquet" for t in ("quake_events", "quake_updates")]
    nets = {}
    for net, *values in duckdb.execute(
            "SELECT coalesce(net, 'Unknown'), rms, gap, dmin, depthError FROM read_parquet($1, union_by_name = true)", [files]).fetchall():
        for name, value in zip(("rms", "gap", "dmin", "depthError"), values):
            nets.setdefault((net, name), []).extend([] if value is None else [value])
    assert {(r.net, r.measure): r.value_count for r in found} == {k: len(v) for k, v in nets.items()}
    for r in found:
        values, n = nets[r.net, r.measure], r.value_count
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert (v is None) == (n == 0)
            assert n == 0 or v in values and sum(x < v for x in values) <= (q + 0.01) * n and sum(x <= v for x in values) >= (q - 0.01) * n
