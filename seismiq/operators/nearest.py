"""The nearest earlier event in space and time, for every event.

The proximity of an event to an earlier one is t * r^1.6 * 10^-M: t years between them,
r their distance in km and M the magnitude of the earlier one. It may be near in time
and far away, or the other way round, so no single radius finds it. Instead:

* Events of the whole Earth are first searched by periods, each with the period before.
  Strong events stand in more of the periods that follow, ten times as many for each
  degree of magnitude; as they are few, this adds little.
* What is older than that can only be nearer if it is close by. The limit found so far
  gives each event a distance, and a second search takes the cells within it, with all
  of their past.

Both searches compare an event by rings of distance and by magnitude, and look back only
as far as its limit allows. No event is too old or too far away to be found.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismiq.functions.expressions import surface_point
from seismiq.operators.declustering import DAY_MICROS
from seismiq.schema import EARTH_RADIUS_KM
from seismiq.session import work_folder

GRADES = (3.0, 4.0, 5.0, 6.0, 7.0)
DISTANCE_POWER = 1.6
LEAST_KM = 0.1
YEAR_MICROS = 365.25 * DAY_MICROS
#: Outer limits of the rings; beyond the last one, events are found by time alone.
RINGS_KM = (1.0, 10.0, 100.0)
#: Events just before each one, in the whole run and nearby, that give the first limit.
EVENTS_BEFORE = 16
#: Events that are searched together.
PERIOD_ROWS = 32768
#: From this magnitude on, events stand in more than the next period.
LASTING_MAGNITUDE = 5.0
#: Widths of the cells of the second search. An event takes the first that is four times its distance.
CELLS_KM = (16.0, 128.0, 1024.0, 32768.0)
PAIRS_AT_ONCE = 1 << 20


def _proximity(later: dict, earlier: dict) -> tuple[np.ndarray, np.ndarray]:
    """Proximity and distance in km; infinite where `earlier` is not earlier."""
    square = sum((later[c] - earlier[c]) ** 2 for c in "xyz")
    km = 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(np.sqrt(square) / (2 * EARTH_RADIUS_KM), 1.0))
    years = (later["t"] - earlier["t"]) / YEAR_MICROS
    value = years * np.maximum(km, LEAST_KM) ** DISTANCE_POWER * 10.0 ** -earlier["mag"]
    return np.where(years > 0, value, np.inf), km


def _arrays(batch: pa.RecordBatch, row: int, names: dict[str, str]) -> dict[str, np.ndarray]:
    return {short: batch.column(name)[row].values.to_numpy(zero_copy_only=False) for short, name in names.items()}


def _cells(at: list[np.ndarray], width: float) -> np.ndarray:
    """One number for the cell of each point."""
    x, y, z = (np.floor(v / width).astype(np.int64) + (1 << 19) for v in at)
    return (x << 40) | (y << 20) | z


class _Index:
    """Parents in order of cell and time. `chosen` are their numbers, in order of time."""

    def __init__(self, parent: dict, chosen: np.ndarray, width: float):
        self.width, self.times = width, parent["t"][chosen]
        self.cells, cell = np.unique(_cells([parent[c][chosen] for c in "xyz"], width), return_inverse=True)
        rank = np.argsort(cell, kind="stable")
        self.order, self.places = chosen[rank], cell[rank] * (len(chosen) + 1) + rank

    def find(self, at: list[np.ndarray], first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of `order` in each point's cell, from the `first` to before the `last` by time."""
        numbers = _cells(at, self.width)
        cell = np.minimum(np.searchsorted(self.cells, numbers), len(self.cells) - 1)
        start = cell * (len(self.order) + 1)
        begin, end = np.searchsorted(self.places, start + first), np.searchsorted(self.places, start + last)
        return begin, np.where(self.cells[cell] == numbers, end, begin)


def _search(event: dict, parent: dict, bound: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each event's least proximity below `bound` and the number of that parent, or -1.

    `parent` is in order of time.
    """
    bound, best = bound.copy(), np.full(len(bound), -1)

    def compare(e: np.ndarray, order: np.ndarray, begin: np.ndarray, end: np.ndarray) -> None:
        some = np.flatnonzero(end > begin)
        e, begin, count = e[some], begin[some], (end - begin)[some]
        parts = np.cumsum(count) // PAIRS_AT_ONCE
        cuts = np.append(np.flatnonzero(np.diff(parts, prepend=-1)), len(parts))
        for a, b in zip(cuts[:-1], cuts[1:]):
            n, own = count[a:b], e[a:b]
            starts = np.cumsum(n) - n
            owner = np.repeat(np.arange(b - a), n)
            p = order[np.arange(n.sum()) + (begin[a:b] - starts)[owner]]
            value, _ = _proximity({c: event[c][own][owner] for c in "txyz"}, {c: v[p] for c, v in parent.items()})
            least = np.minimum.reduceat(value, starts)
            hits = np.flatnonzero((value == least[owner]) & (value < bound[own][owner]))
            of, hits = owner[hits], p[hits]
            bound[own[of]], best[own[of]] = least[of], hits

    everyone, last = np.arange(len(bound)), np.searchsorted(parent["t"], event["t"], "left")
    since = np.searchsorted(parent["t"], event["since"], "left")
    for width in (np.inf, 100.0, 4.0):
        index = _Index(parent, np.arange(len(parent["t"])), width)
        begin, end = index.find([event[c] for c in "xyz"], since, last)
        compare(everyone, index.order, np.maximum(begin, end - EVENTS_BEFORE), end)

    grades = np.searchsorted(GRADES, parent["mag"], "right")
    for grade in np.unique(grades)[::-1]:
        chosen = np.flatnonzero(grades == grade)
        strength = 10.0 ** parent["mag"][chosen].max()
        for inner, outer in zip((LEAST_KM, *RINGS_KM), (*RINGS_KM, np.inf)):
            index = _Index(parent, chosen, 2 * outer)
            # A little more than the limit allows, so that rounding excludes nothing.
            back = bound * strength / inner ** DISTANCE_POWER * (1 + 1e-6) * YEAR_MICROS + 2
            since = np.maximum(event["since"], event["t"] - np.minimum(back, 4e18).astype(np.int64))
            first, last = np.searchsorted(index.times, since, "left"), np.searchsorted(index.times, event["t"], "left")
            e = np.flatnonzero(first < last)
            for shift in product((-outer, outer), repeat=3) if outer < np.inf else [(0, 0, 0)]:
                compare(e, index.order, *index.find([event[c][e] + s for c, s in zip("xyz", shift)], first[e], last[e]))
    return bound, best


def _nearest(batches: Iterator[pa.RecordBatch], limited: bool = False) -> Iterator[pa.RecordBatch]:
    """For lists of events and of possible parents, each event's nearest one.

    With `limited`, only events with a parent nearer than their `bound` are returned.
    """
    for batch in batches:
        for k in range(batch.num_rows):
            event = _arrays(batch, k, {c: c for c in ("t", "since", "x", "y", "z")})
            parent = _arrays(batch, k, {c: f"parent_{c}" for c in ("mag", "t", "x", "y", "z")})
            if not len(event["t"]) or not len(parent["t"]):
                continue
            in_time = np.argsort(parent["t"], kind="stable")
            bound = _arrays(batch, k, {"bound": "bound"})["bound"] if limited else np.full(len(event["t"]), np.inf)
            # Neighbours stand together, which makes looking up their surroundings faster.
            placed = np.lexsort((event["t"], _cells([event[c] for c in "xyz"], RINGS_KM[1])))
            event = {c: v[placed] for c, v in event.items()}
            value, best = _search(event, {c: v[in_time] for c, v in parent.items()}, bound[placed])
            e = np.flatnonzero(best >= 0) if limited else np.arange(len(best))
            event, none, p = {c: v[e] for c, v in event.items()}, best[e] < 0, in_time[best[e]]
            _, km = _proximity(event, {c: v[p] for c, v in parent.items()})
            yield pa.RecordBatch.from_arrays([
                batch.column("id")[k].values.take(pa.array(placed[e])), *(pa.array(event[c]) for c in "txyz"), pa.array(value[e]),
                batch.column("parent_id")[k].values.take(pa.array(p, mask=none)), pa.array(km, mask=none),
                pa.array((event["t"] - parent["t"][p]) / DAY_MICROS, mask=none)], FOUND)


FOUND = ["id", "t", "x", "y", "z", "proximity", "nearest_id", "distance_km", "days_since"]
FOUND_SCHEMA = "id string, t long, x double, y double, z double, proximity double, nearest_id string, distance_km double, days_since double"


def _kept(frame: DataFrame, name: str) -> DataFrame:
    path = work_folder(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _together(rows: DataFrame, events: list[str]) -> DataFrame:
    """Lists for each `key`: of the columns `events` where `asks`, and of parents where `mag` isn't null."""
    return rows.groupBy("key").agg(
        *[F.collect_list(F.when(F.col("asks"), F.col(c))).alias(c) for c in events],
        *[F.collect_list(F.when(F.col("mag").isNotNull(), F.col(c))).alias(f"parent_{c}") for c in ("id", "mag", "t", "x", "y", "z")])


def nearest_earlier_events(events: DataFrame) -> DataFrame:
    """Each event's `nearest_id` among all events of smaller time, with their `proximity`,
    `distance_km` and `days_since`; all null where there is none.

    `events` holds one row per id with id, time, latitude, longitude and mag; rows that
    lack one of these are left out. Of equally near events, any one may be returned.
    """
    placed = _kept(events.select("id", "mag", "time", "latitude", "longitude").dropna().select(
        "id", "mag", F.unix_micros("time").alias("t"), *surface_point("latitude", "longitude")), "placed-events")
    size = placed.agg(F.count(F.lit(1)).alias("rows"), F.min("t").alias("start"), F.max("t").alias("end")).first()
    start, groups = size["start"] or 0, size["rows"] // PERIOD_ROWS + 1
    length = ((size["end"] or 0) - start) // groups + 1

    # A parent of magnitude M is seen for `length` at least, and 10^(M - LASTING_MAGNITUDE) times as long.
    period = F.floor((F.col("t") - start) / length)
    lasting = F.ceil(F.least(F.greatest(F.pow(F.lit(10.0), F.col("mag") - LASTING_MAGNITUDE), F.lit(1.0)), F.lit(float(groups))))
    recent = placed.withColumn("period", period).withColumn(
        "key", F.explode(F.sequence("period", F.least(F.col("period") + lasting, F.lit(groups - 1)))))
    first = _kept(_together(recent.withColumns({"asks": F.col("key") == F.col("period"), "since": F.lit(start)}), [
        "id", "t", "since", "x", "y", "z"]).mapInArrow(_nearest, FOUND_SCHEMA), "nearest-recent-events")

    # Older parents are nearer only within this distance.
    km = F.pow(F.col("proximity") * 10 ** LASTING_MAGNITUDE / (length / YEAR_MICROS), F.lit(1 / DISTANCE_POWER)) * (1 + 1e-6)
    first = first.withColumn("km", F.least(km, F.lit(4 * EARTH_RADIUS_KM)))
    looks = (F.col("km") >= LEAST_KM) & (F.col("t") - length > start)
    width = F.lit(CELLS_KM[-1])
    for w in CELLS_KM[-2::-1]:
        width = F.when(F.col("km") * 4 <= w, F.lit(w)).otherwise(width)
    cell = lambda value: F.floor(value / F.col("width"))
    area = F.xxhash64("width", "cx", "cy", "cz")
    looking = first.where(looks).withColumn("width", width)
    for c in "xyz":
        looking = looking.withColumn(f"c{c}", F.explode(F.sequence(cell(F.col(c) - F.col("km")), cell(F.col(c) + F.col("km")))))
    looking = looking.withColumn("area", area)
    # Wide cells are few. Most have nobody looking into them.
    parents = placed.withColumn("width", F.explode(F.array(*map(F.lit, CELLS_KM)))).withColumns({f"c{c}": cell(F.col(c)) for c in "xyz"}).withColumn("area", area)
    wanted = looking.where(F.col("width") > CELLS_KM[0]).select("area").distinct()
    parents = parents.where(F.col("width") == CELLS_KM[0]).unionByName(
        parents.where(F.col("width") > CELLS_KM[0]).join(F.broadcast(wanted), "area", "left_semi"))
    # Parents of a busy cell are dealt to several groups, and its events look into each.
    busy = F.broadcast(_kept(parents.groupBy("area").count().where(F.col("count") > 8 * PERIOD_ROWS).select(
        "area", F.ceil(F.col("count") / (8 * PERIOD_ROWS)).alias("parts")), "busy-areas"))
    parts = F.coalesce("parts", F.lit(1))
    key = F.pmod(F.xxhash64("area", "part"), F.lit(groups)).alias("key")  # areas that share a key do no harm
    nothing = lambda kind: F.lit(None).cast(kind)
    rows = looking.join(busy, "area", "left").withColumn("part", F.explode(F.sequence(F.lit(1).cast("long"), parts))).select(
        key, "id", nothing("double").alias("mag"), "t", "x", "y", "z", F.col("proximity").alias("bound"), F.lit(True).alias("asks")).unionByName(
        parents.join(busy, "area", "left").withColumn("part", F.pmod(F.xxhash64("id"), parts) + 1).select(
            key, "id", "mag", "t", "x", "y", "z", nothing("double").alias("bound"), F.lit(False).alias("asks")))
    older = _together(rows.withColumn("since", F.lit(start)), ["id", "t", "since", "x", "y", "z", "bound"]).mapInArrow(
        partial(_nearest, limited=True), FOUND_SCHEMA)

    result = ["proximity", "nearest_id", "distance_km", "days_since"]
    best = first.where(looks).select("id", *result).unionByName(older.select("id", *result)).groupBy("id").agg(
        F.min(F.struct(*result)).alias("best")).select("id", "best.*")
    return first.where(~looks).select("id", *result).unionByName(best).select(
        "id", "nearest_id", F.when(F.col("nearest_id").isNotNull(), F.col("proximity")).alias("proximity"), "distance_km", "days_since")
