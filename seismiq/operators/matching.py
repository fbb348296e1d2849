"""Reports of one earthquake that networks delivered under ids of their own.

Two events of different networks can match if they are close in time and place. The
closest pairs match first, and no event matches twice in one network. So whether a pair
matches depends on closer pairs of its two events, these on still closer ones, and so on.
Such chains are short, which allows each hour to be matched on its own:

* An hour is read with a margin on both sides. Pairs are taken in order, by growing time
  difference, and never listed all at once: what an event has matched rules out the rest.
* Events at the outer edge may have closer partners that the hour doesn't see. Pairs that
  depend on them are marked as open.
* If a pair within the hour itself is open, all is matched again with a wider margin.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismiq.schema import EARTH_RADIUS_KM, UNKNOWN
from seismiq.session import work_folder

HOUR_MICROS = 3_600_000_000
#: First margin, as a multiple of the greatest time difference, and its growth.
MARGIN = 10
WIDER = 8
#: Steps in which the time difference grows, as shares of the greatest one.
STEPS = (1 / 64, 1 / 16, 1 / 8, 1 / 4, 1 / 2, 1)
PAIRS_AT_ONCE = 1 << 21
FREE, TAKEN, OPEN = 0, 1, 2


def _close_pairs(event: dict, least: int, most: int, max_km: float, free) -> Iterator[tuple[np.ndarray, ...]]:
    """Pairs of rows, by time, whose times differ by `least` to `most`, both included."""
    t = event["t"]
    first = np.maximum(np.searchsorted(t, t + least, "left"), np.arange(len(t)) + 1)
    count = np.maximum(np.searchsorted(t, t + most, "right") - first, 0)
    parts = np.cumsum(count) // PAIRS_AT_ONCE
    edges = np.append(np.flatnonzero(np.append(True, parts[1:] != parts[:-1])), len(t))
    for start, end in zip(edges[:-1], edges[1:]):
        n = count[start:end]
        a = np.repeat(np.arange(start, end), n)
        b = np.arange(n.sum()) + np.repeat(first[start:end] - (np.cumsum(n) - n), n)
        kept = (event["net"][a] != event["net"][b]) & free(a, b)
        a, b = a[kept], b[kept]
        lat, lon = event["lat"], event["lon"]
        h = np.sin((lat[b] - lat[a]) / 2) ** 2 + np.cos(lat[a]) * np.cos(lat[b]) * np.sin((lon[b] - lon[a]) / 2) ** 2
        km = 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(h, 1.0)))
        near = km <= max_km
        yield a[near], b[near], km[near]


def matches_in_order(event: dict, edge: np.ndarray, max_micros: int, max_km: float) -> tuple[np.ndarray, ...]:
    """Matches (row, row, km, open) of events ordered by time, with `net` as a number and
    `rank` as their place in the order of ids. Events of `edge` may have unseen partners."""
    nets = int(event["net"].max()) + 1
    state = np.zeros(len(edge) * nets, np.int8)  # of each event towards each network
    place = np.zeros(len(state), np.int64)
    towards = lambda a, b: (a * nets + event["net"][b], b * nets + event["net"][a])

    def free(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        one, other = towards(a, b)
        return (state[one] != TAKEN) & (state[other] != TAKEN)

    found, least = [], 0
    for step in STEPS:
        most = int(max_micros * step)
        a, b, km = map(np.concatenate, zip(*_close_pairs(event, least, most, max_km, free)))
        least = most + 1
        ranks = event["rank"][a], event["rank"][b]
        order = np.lexsort((np.maximum(*ranks), np.minimum(*ranks), event["t"][b] - event["t"][a]))
        a, b, km = a[order], b[order], km[order]
        while len(a):
            one, other = towards(a, b)
            number = np.arange(len(a))
            # The last value written stays: the first pair of each event towards a network.
            place[np.column_stack([one, other]).ravel()[::-1]] = np.repeat(number, 2)[::-1]
            best = (place[one] == number) & (place[other] == number)
            unsure = edge[a] | edge[b] | (state[one] == OPEN) | (state[other] == OPEN)
            for chosen, value in ((best & ~unsure, TAKEN), (best & unsure, OPEN)):
                state[one[chosen]] = state[other[chosen]] = value
            found.append((a[best], b[best], km[best], unsure[best]))
            left = ~best & free(a, b)
            a, b, km = a[left], b[left], km[left]
    empty = np.zeros(0, np.int64)
    return tuple(map(np.concatenate, zip((empty, empty, np.zeros(0), np.zeros(0, bool)), *found)))


def _matched_hours(events: DataFrame, max_micros: int, max_km: float, margin: int) -> DataFrame:
    def match(group: pa.Table) -> pa.Table:
        group = group.sort_by("t")
        t, hour = group["t"].to_numpy(), group["hour"][0].as_py()
        rank = np.empty(len(t), np.int64)
        rank[pc.sort_indices(group["id"]).to_numpy()] = np.arange(len(t))
        event = {"t": t, "rank": rank, "net": group["net"].combine_chunks().dictionary_encode().indices.to_numpy().astype(np.int64),
                 "lat": np.radians(group["latitude"].to_numpy()), "lon": np.radians(group["longitude"].to_numpy())}
        start, end = hour * HOUR_MICROS, (hour + 1) * HOUR_MICROS
        edge = (t < start - margin + max_micros) | (t >= end + margin - max_micros)
        a, b, km, unsure = matches_in_order(event, edge, max_micros, max_km)
        own = (t[a] >= start) & (t[a] < end)
        a, b, km, unsure = a[own], b[own], km[own], unsure[own]
        swapped = rank[a] > rank[b]
        ids = group["id"].combine_chunks()
        return pa.table({"id_a": ids.take(pa.array(np.where(swapped, b, a))), "id_b": ids.take(pa.array(np.where(swapped, a, b))),
                         "seconds_apart": (t[b] - t[a]) / 1e6, "distance_km": km, "open": unsure})

    hour = lambda t: F.floor(t / HOUR_MICROS)
    return events.withColumn("hour", F.explode(F.sequence(hour(F.col("t") - margin), hour(F.col("t") + margin)))).groupBy("hour").applyInArrow(
        match, "id_a string, id_b string, seconds_apart double, distance_km double, open boolean")


def match_network_reports(events: DataFrame, max_seconds: float = 16, max_km: float = 100) -> DataFrame:
    """The matches between events of different networks: (id_a, id_b, seconds_apart,
    distance_km), `id_a` the smaller id.

    `events` holds one row per id with id, net, time, latitude and longitude. Rows without
    a time or place match none; a null network is 'Unknown'.
    """
    spark, max_micros = events.sparkSession, int(max_seconds * 1e6)
    placed = events.select("id", F.coalesce("net", F.lit(UNKNOWN)).alias("net"), F.unix_micros("time").alias("t"), "latitude", "longitude").dropna()
    margin = MARGIN * max_micros
    while True:
        path = work_folder(spark, "network-matches")
        _matched_hours(placed, max_micros, max_km, margin).write.parquet(path)
        matches = spark.read.parquet(path)
        if matches.where("open").isEmpty():
            return matches.drop("open")
        margin *= WIDER
