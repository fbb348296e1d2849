"""Declustering of a dense swarm against a comparison of all pairs."""

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from seismiq.operators import declustering
from seismiq.plans import catalog


def test_dense_swarm(spark, monkeypatch):
    # A made-up swarm with tied magnitudes across the date line, near the pole, and events that lack a value.
    monkeypatch.setattr(declustering, "BLOCK_ROWS", 700)
    rng, start = np.random.default_rng(4), dt.datetime(2023, 3, 1)
    n = 2400
    mag = np.round(2.5 + rng.exponential(0.4, n), 1)
    mag[5], mag[6] = 6.5, 6.4
    lon = np.where(rng.random(n) < 0.5, 180 - rng.random(n) * 0.4, -180 + rng.random(n) * 0.4)
    lat = np.where(np.arange(n) % 10 == 0, 89.9, 10 + rng.random(n) * 0.5)
    seconds = rng.integers(0, 40 * 86400, n)
    rows = [(f"e{k:04d}", start + dt.timedelta(seconds=int(s)), float(a), float(o), float(m)) for k, (s, a, o, m) in enumerate(zip(seconds, lat, lon, mag))]
    odd = [("no time", None, 1.0, 1.0, 5.0), ("no place", start, None, 1.0, 5.0), ("no mag", start, 1.0, 1.0, None)]
    frame = spark.createDataFrame(rows + odd, "id string, time timestamp, latitude double, longitude double, mag double")

    km = 10 ** (0.1238 * mag + 0.983)
    days = np.where(mag < 6.5, 10 ** (0.5409 * mag - 0.547), 10 ** (0.032 * mag + 2.7389))
    p, q = np.radians(lat), np.radians(lon)
    square = np.sin((p - p[:, None]) / 2) ** 2 + np.cos(p) * np.cos(p[:, None]) * np.sin((q - q[:, None]) / 2) ** 2
    later = seconds[:, None] - seconds
    reached = (mag > mag[:, None]) & (later >= 0) & (later <= days * 86400) & (2 * 6371.0 * np.arcsin(np.sqrt(square)) <= km)
    order = np.lexsort((np.arange(n), -mag))
    first = reached[:, order].argmax(axis=1)
    want = {f"e{k:04d}": f"e{order[f]:04d}" if reached[k].any() else None for k, f in enumerate(first)}
    assert {r.id: r.parent_id for r in declustering.decluster(frame).collect()} == want
    assert declustering.decluster(frame.limit(0)).count() == 0


def test_swarm_keeps_few_possible_parents():
    # A made-up swarm near one strong event, which outlasts and outreaches all others.
    n = 1000
    row = {"key": [1], "id": [[f"e{k}" for k in range(n)]], "mag": [[7.0] + [3.0] * (n - 1)], "t": [list(range(n))],
           "until": [[10 ** 9] + [10 ** 6 + k for k in range(n - 1)]], "km": [[70.0] + [22.0] * (n - 1)],
           "x": [[6371.0] * n], "y": [[k % 10 for k in range(n - 1)] + [60.0]], "z": [[0.0] * n]}
    row["y"][0] = [float(y) for y in row["y"][0]]
    kept = [i for b in declustering._possible_parents(iter([pa.RecordBatch.from_pydict(row)])) for i in b.column("id").to_pylist()]
    assert kept == ["e0", f"e{n - 1}"]


def test_hazard_declusters_without_names(spark, small_dir, monkeypatch):
    columns = []
    monkeypatch.setattr(declustering, "decluster", lambda events: columns.extend(events.columns) or events.select("id", F.lit(None).alias("parent_id")))
    catalog.hazard_rates_by_region(spark, small_dir)
    assert set(columns) == {"id", "updated", "time", "latitude", "longitude", "mag"}
