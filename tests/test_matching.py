"""Matches between networks' reports against taking all pairs in order."""

import datetime as dt
import math
import os
import random

import numpy as np
import pytest

from seismiq.operators import matching
from seismiq.operators.matching import match_network_reports
from seismiq.plans import catalog


def in_order(events, max_seconds=16, max_km=100):
    events = sorted((t, i, n or "Unknown", a, o) for i, n, t, a, o in events if None not in (t, a, o))
    pairs = []
    for k, (t, i, n, a, o) in enumerate(events):
        for u, j, m, b, p in events[k + 1:]:
            if (u - t).total_seconds() > max_seconds:
                break
            x = math.sin(math.radians(b - a) / 2) ** 2 + math.cos(math.radians(a)) * math.cos(math.radians(b)) * math.sin(math.radians(p - o) / 2) ** 2
            if n != m and 2 * 6371.0 * math.asin(math.sqrt(x)) <= max_km:
                pairs.append(((u - t).total_seconds(), *sorted([(i, n), (j, m)])))
    taken, found = set(), set()
    for apart, (i, n), (j, m) in sorted(pairs):
        if not {(i, m), (j, n)} & taken:
            taken |= {(i, m), (j, n)}
            found.add((i, j, apart))
    return found


def test_crowded_moments(spark):
    # Made-up reports: many networks within seconds of each other, with ties and across the date line.
    rng, start = random.Random(8), dt.datetime(2024, 5, 1)
    rows = [(f"r{k:04d}", rng.choice([None, "aa", "bb", "cc", "dd"]), start + dt.timedelta(seconds=rng.randrange(300)),
             rng.choice([10.0, 10.3, 60.0]), rng.choice([179.9, -179.9, 20.0])) for k in range(700)]
    rows += [("x", "aa", None, 1.0, 1.0), ("y", "aa", start, None, 1.0)]
    frame = spark.createDataFrame(rows, "id string, net string, time timestamp, latitude double, longitude double")
    found = {tuple(r)[:3] for r in match_network_reports(frame).collect()}
    assert found == in_order(rows) and len(found) > 200
    assert match_network_reports(frame.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_catalog(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    events = catalog.latest_events(spark, data_dir, ["time", "latitude", "longitude", "net"])
    rows = [tuple(r) for r in events.select("id", "net", "time", "latitude", "longitude").collect()]
    assert {tuple(r)[:3] for r in catalog.match_network_reports(spark, data_dir).collect()} == in_order(rows)


def test_chain_beyond_the_margin(spark):
    # Made-up reports in a row, each a little closer to the next one, across a full hour.
    start, second = dt.datetime(2024, 5, 1, 0, 57), 0.0
    rows = []
    for k in range(60):
        rows.append((f"r{k:04d}", "ab"[k % 2], start + dt.timedelta(seconds=second), 10.0, 10.0))
        second += 15.9 - k * 0.1
    frame = spark.createDataFrame(rows, "id string, net string, time timestamp, latitude double, longitude double")
    assert {tuple(r)[:3] for r in match_network_reports(frame).collect()} == in_order(rows)


def test_crowd_is_matched_in_parts(monkeypatch):
    # A made-up crowd: every event could match nearly every other one.
    monkeypatch.setattr(matching, "PAIRS_AT_ONCE", 5000)
    rng, n = np.random.default_rng(3), 3000
    event = {"t": np.sort(rng.integers(0, 16_000_000, n)), "rank": rng.permutation(n), "net": rng.integers(0, 3, n), "lat": np.zeros(n), "lon": np.zeros(n)}
    a, b, _, unsure = matching.matches_in_order(event, np.zeros(n, bool), 16_000_000, 100)
    assert not unsure.any() and 2000 < len(a) <= 3 * n
    assert len({(x, event["net"][y]) for x, y in [*zip(a, b), *zip(b, a)]}) == 2 * len(a)
