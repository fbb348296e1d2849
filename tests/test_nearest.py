"""The nearest earlier event against a comparison of all pairs."""

import datetime as dt

import numpy as np
import pyarrow as pa
import pytest

from seismiq.operators import nearest


@pytest.mark.parametrize("period_rows", [2000, 40])
def test_nearest_earlier_event(spark, monkeypatch, period_rows):
    # Made-up events: a dense swarm across the date line, others anywhere, equal times and places, and missing values.
    monkeypatch.setattr(nearest, "PERIOD_ROWS", period_rows)
    rng, start, n = np.random.default_rng(6), dt.datetime(2021, 1, 1), 2000
    swarm = np.arange(n) % 3 == 0
    mag = np.round(2.0 + rng.exponential(0.6, n), 1)
    lat = np.where(swarm, 10 + rng.random(n) * 0.2, np.degrees(np.arcsin(rng.uniform(-1, 1, n))))
    lon = np.where(swarm, np.where(rng.random(n) < 0.5, 179.95, -179.95) + rng.random(n) * 0.04, rng.uniform(-180, 180, n))
    seconds = np.where(swarm, 3e7 + rng.integers(0, 9e5, n), rng.integers(0, 1.5e8, n)).astype(np.int64)
    lat[30:60], lon[30:60] = lat[30], lon[30]
    seconds[60:70] = seconds[60]
    rows = [(f"e{k:04d}", start + dt.timedelta(seconds=int(s)), float(a), float(o), float(m)) for k, (s, a, o, m) in enumerate(zip(seconds, lat, lon, mag))]
    odd = [("no time", None, 1.0, 1.0, 5.0), ("no place", start, None, 1.0, 5.0), ("no mag", start, 1.0, 1.0, None)]
    frame = spark.createDataFrame(rows + odd, "id string, time timestamp, latitude double, longitude double, mag double")

    p, q = np.radians(lat), np.radians(lon)
    square = np.sin((p - p[:, None]) / 2) ** 2 + np.cos(p) * np.cos(p[:, None]) * np.sin((q - q[:, None]) / 2) ** 2
    km = 2 * 6371.0 * np.arcsin(np.minimum(np.sqrt(square), 1))
    days = (seconds[:, None] - seconds) / 86400
    value = np.where(days > 0, days / 365.25 * np.maximum(km, 0.1) ** 1.6 * 10.0 ** -mag, np.inf)

    found = nearest.nearest_earlier_events(frame).collect()
    assert sorted(r.id for r in found) == [r[0] for r in rows]
    for r in found:
        k = int(r.id[1:])
        if np.isinf(value[k].min()):
            assert tuple(r)[1:] == (None,) * 4
            continue
        a = int(r.nearest_id[1:])
        assert r.proximity == pytest.approx(value[k].min(), rel=1e-7) and value[k, a] == pytest.approx(value[k].min(), rel=1e-7)
        assert r.distance_km == pytest.approx(km[k, a], abs=1e-5) and r.days_since == pytest.approx(days[k, a])


def test_pairs_in_parts(monkeypatch):
    rng = np.random.default_rng(1)
    run = lambda n, prefix, names: {prefix + c: [np.sort(rng.integers(0, 10 ** 9, n)) if c == "t" else rng.random(n)] for c in names}
    row = run(300, "", "txyz") | run(200, "parent_", ["t", "x", "y", "z", "mag"])
    row |= {"since": [row["t"][0] - 4 * 10 ** 8], "id": [[f"e{k}" for k in range(300)]], "parent_id": [[f"p{k}" for k in range(200)]]}
    found = lambda: [r for b in nearest._nearest(iter([pa.RecordBatch.from_pydict(row)])) for r in b.to_pylist()]
    whole = found()
    monkeypatch.setattr(nearest, "PAIRS_AT_ONCE", 50)
    assert found() == whole and len(whole) > 250


def test_no_events(spark):
    assert nearest.nearest_earlier_events(spark.createDataFrame(
        [], "id string, time timestamp, latitude double, longitude double, mag double")).count() == 0
