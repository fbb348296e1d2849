"""Space-time clusters against a brute-force union-find over all pairs."""

import collections
import datetime as dt
import math

import numpy as np
from pyspark.sql import functions as F

from seismiq.operators.clusters import aftershock_clusters
from seismiq.plans import catalog


def brute_force(rows, max_km=30.0, max_hours=48.0):
    n = len(rows)
    lat = np.radians([r[1] for r in rows])
    lon = np.radians([r[2] for r in rows])
    t = np.array([r[3] for r in rows], dtype=np.int64)
    parent = list(range(n))

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i in range(n):
        a = np.sin((lat - lat[i]) / 2) ** 2 + np.cos(lat[i]) * np.cos(lat) * np.sin((lon - lon[i]) / 2) ** 2
        d = 2 * 6371.0 * np.arcsin(np.sqrt(np.clip(a, 0, 1)))
        for j in np.nonzero((d <= max_km) & (np.abs(t - t[i]) <= int(max_hours * 3600e6)))[0]:
            ri, rj = find(i), find(int(j))
            if ri != rj:
                parent[ri] = rj
    groups = collections.defaultdict(list)
    for i in range(n):
        groups[find(i)].append(rows[i][0])
    return {x: (min(g), len(g)) for g in groups.values() for x in g}


def _run(spark, df):
    got = aftershock_clusters(df).collect()
    return {r["id"]: (r["cluster_id"], r["cluster_size"]) for r in got}


def test_clusters_match_brute_force_on_catalog(spark, small_dir):
    events = catalog.latest_events(spark, small_dir)
    located = events.where("time is not null and latitude is not null and longitude is not null")
    rows = [(r[0], r[1], r[2], r[3]) for r in located.select(
        "id", "latitude", "longitude", F.unix_micros("time")).collect()]
    assert _run(spark, events) == brute_force(rows)


def test_chains_and_boundaries(spark):
    # Made-up events for the test: a chain whose ends are far apart, pairs
    # exactly at the distance and time limits, and one just beyond them.
    km_per_deg = 2 * math.pi * 6371.0 / 360.0
    base = dt.datetime(2023, 3, 14)
    rows = []
    for i in range(6):  # chain along the equator, 25 km and 40 hours apart
        rows.append((f"c{i}", 0.0, i * 25.0 / km_per_deg, base + dt.timedelta(hours=40 * i)))
    rows.append(("edge_far", 10.0, 30.0 / km_per_deg * 0.999999, base))
    rows.append(("edge_ref", 10.0, 0.0, base))
    rows.append(("late_a", -20.0, 50.0, base))
    rows.append(("late_b", -20.0, 50.0, base + dt.timedelta(hours=48)))
    rows.append(("too_late", -20.0, 50.0, base + dt.timedelta(hours=96, microseconds=1)))
    rows.append(("antimeridian_w", 5.0, 179.99, base))
    rows.append(("antimeridian_e", 5.0, -179.99, base))
    rows.append(("alone", 45.0, 45.0, base))
    df = spark.createDataFrame(rows, "id string, latitude double, longitude double, time timestamp")
    got = _run(spark, df)
    expected = brute_force([(r[0], r[1], r[2], int((r[3] - dt.datetime(1970, 1, 1)).total_seconds() * 1e6))
                            for r in rows])
    assert got == expected
    assert got["c5"] == ("c0", 6)
    assert got["late_a"] == got["late_b"] and got["too_late"] == ("too_late", 1)
    assert got["antimeridian_w"][1] == 2


def test_small_distances_keep_far_cells_apart(spark):
    """Made-up events all over the globe, each with a neighbour 3 km away."""
    rng = np.random.default_rng(3)
    places = np.column_stack([rng.uniform(-70, 70, 400), rng.uniform(-179, 179, 400)])
    places = np.concatenate([places, places + [0.027, 0]])
    rows = [(f"e{k:04d}", float(a), float(b), 1_700_000_000_000_000) for k, (a, b) in enumerate(places)]
    events = spark.createDataFrame(rows, "id string, latitude double, longitude double, t long").withColumn(
        "time", F.timestamp_micros("t"))
    found = {r["id"]: (r["cluster_id"], r["cluster_size"]) for r in aftershock_clusters(events, max_km=5.0).collect()}
    assert found == brute_force(rows, max_km=5.0)
