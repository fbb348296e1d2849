"""Declustering: which events follow a stronger one closely, and the hazard that the
others, independent events, stand for.

An event of magnitude M reaches a distance and a time that grow with M. A weaker event
within both is its aftershock. For each event, the strongest one that reaches it is
searched without listing the pairs within a swarm:

* Events are dealt once to cells of space and time, in runs ordered by time.
* An event whose whole reach lies within that of a stronger one is nobody's strongest.
  Most events of a swarm are like that, and are dropped as possible parents.
* The parents that remain stand in every cell that they reach into, in blocks ordered by
  falling magnitude. An event takes the first one of a block that reaches it, and looks
  no further than its own magnitude.

Runs and blocks are cut from rows sorted over all tasks, so a swarm in one cell is
spread over many. Positions are points in space, so poles and the date line need no
care: the straight distance between two points fixes that along the surface.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismiq.functions.expressions import LOG10_E, surface_point
from seismiq.schema import EARTH_RADIUS_KM
from seismiq.session import work_folder

#: Width and length of the cells in which events meet their possible parents.
CELL_KM = 200.0
CELL_DAYS = 128
LONG_REACH_MAGNITUDE = 6.5
DAY_MICROS = 86_400_000_000
#: Parents in a block, and events that look through one together.
BLOCK_ROWS = 2048
#: Parents that are looked at together.
STEP = 64
#: Strong events that possible parents are compared with.
STRONGEST = 256


def reach_km(mag: Column) -> Column:
    return F.pow(F.lit(10.0), 0.1238 * mag + 0.983)


def reach_days(mag: Column) -> Column:
    return F.pow(F.lit(10.0), F.when(mag < LONG_REACH_MAGNITUDE, 0.5409 * mag - 0.547).otherwise(0.032 * mag + 2.7389))


def in_runs(rows: DataFrame, key: str, *order: Column | str) -> DataFrame:
    """Gather rows of equal `key`, a whole number, into arrays of up to `BLOCK_ROWS`
    values for each column. The rows of a key follow `order` from array to array."""
    schema = ", ".join(f"{f.name} " + ("long" if f.name == key else f"array<{f.dataType.simpleString()}>") for f in rows.schema)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column(key).to_numpy()
            changes = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            starts = np.union1d(changes, np.arange(0, len(keys), BLOCK_ROWS))
            offsets = pa.array(np.append(starts, len(keys)), pa.int32())
            columns = [pa.array(keys[starts]) if name == key else pa.ListArray.from_arrays(offsets, batch.column(name)) for name in batch.schema.names]
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return rows.repartitionByRange(key, *order).sortWithinPartitions(key, *order).mapInArrow(gather, schema)


def _kept(frame: DataFrame, name: str) -> DataFrame:
    path = work_folder(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _possible_parents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The events whose reach isn't seen to lie within that of a stronger one.

    Each is compared with strong events of its own run and of the cell's earlier ones.
    """
    columns = ("mag", "t", "until", "km", "x", "y", "z")
    cell, strong = None, None
    for batch in batches:
        for k in range(batch.num_rows):
            event = {c: batch.column(c)[k].values.to_numpy() for c in columns}
            if cell != batch.column("key")[k].as_py():
                cell, strong = batch.column("key")[k].as_py(), {c: v[:0] for c, v in event.items()}
            strong = {c: np.append(strong[c], v) for c, v in event.items()}
            lasting = np.flatnonzero(strong["until"] > event["t"][0])
            lasting = lasting[np.argsort(-strong["mag"][lasting], kind="stable")[:STRONGEST]]
            strong = {c: v[lasting] for c, v in strong.items()}
            left = np.arange(len(event["t"]))
            for at in range(0, len(lasting), STEP):
                s = {c: v[at: at + STEP] for c, v in strong.items()}
                e = {c: v[left, None] for c, v in event.items()}
                chord = np.sqrt((e["x"] - s["x"]) ** 2 + (e["y"] - s["y"]) ** 2 + (e["z"] - s["z"]) ** 2)
                apart = 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(chord / (2 * EARTH_RADIUS_KM), 1.0))
                within = (e["mag"] < s["mag"]) & (s["t"] <= e["t"]) & (e["until"] <= s["until"]) & (apart + e["km"] < s["km"] - 1e-6)
                left = left[~within.any(axis=1)]
            yield pa.RecordBatch.from_arrays([batch.column(c)[k].values.take(pa.array(left)) for c in ("id", *columns)], ["id", *columns])


def _first_parents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Look a run of events up in a block of parents: the first that reaches each."""
    for batch in batches:
        for k in range(batch.num_rows):
            get = lambda name: batch.column(name)[k].values.to_numpy()
            event = {c: get(c) for c in ("mag", "t", "x", "y", "z")}
            parent = {c: get(f"parent_{c}") for c in ("mag", "t", "x", "y", "z", "until", "square")}
            # Only parents that last into the run and begin before its end can reach it.
            near = np.flatnonzero((parent["until"] >= event["t"].min()) & (parent["t"] <= event["t"].max()))
            parent = {c: v[near] for c, v in parent.items()}
            waiting, events, parents = np.arange(len(event["t"])), [near[:0]], [near[:0]]
            for at in range(0, len(near), STEP):
                p = {c: v[at: at + STEP] for c, v in parent.items()}
                waiting = waiting[event["mag"][waiting] < p["mag"][0]]
                if not len(waiting):
                    break
                e = {c: v[waiting, None] for c, v in event.items()}
                square = (e["x"] - p["x"]) ** 2 + (e["y"] - p["y"]) ** 2 + (e["z"] - p["z"]) ** 2
                reached = (e["mag"] < p["mag"]) & (p["t"] <= e["t"]) & (e["t"] <= p["until"]) & (square <= p["square"])
                hit = reached.any(axis=1)
                events.append(waiting[hit])
                parents.append(near[at + reached[hit].argmax(axis=1)])
                waiting = waiting[~hit]
            found = pa.array(np.concatenate(parents))
            yield pa.RecordBatch.from_arrays([
                batch.column("id")[k].values.take(pa.array(np.concatenate(events))), batch.column("parent_id")[k].values.take(found),
                batch.column("parent_mag")[k].values.take(found)], ["id", "parent_id", "parent_mag"])


def decluster(events: DataFrame) -> DataFrame:
    """Each event's `parent_id`: the strongest event that it is an aftershock of, the
    one with the smallest id among equally strong ones; null for independent events.

    `events` holds one row per id with id, time, latitude, longitude and mag; rows that
    lack one of these are left out.
    """
    mag = F.col("mag")
    key = F.xxhash64("cx", "cy", "cz", "ct").alias("key")  # cells that share a key do no harm
    cell = lambda value: F.floor(value / CELL_KM)
    period = lambda t: F.floor(t / (CELL_DAYS * DAY_MICROS))
    placed = events.select("id", "mag", "time", "latitude", "longitude").dropna().select(
        "id", "mag", F.unix_micros("time").alias("t"), *surface_point("latitude", "longitude"))
    runs = _kept(in_runs(placed.withColumns({f"c{c}": cell(F.col(c)) for c in "xyz"} | {"ct": period(F.col("t"))}).select(
        key, "id", "mag", "t", "x", "y", "z"), "key", "t"), "placed-events")

    until = lambda t, m: t + F.floor(reach_days(m) * DAY_MICROS)
    reaches = runs.withColumns({"km": F.transform("mag", reach_km), "until": F.zip_with("t", "mag", until)})
    parents = _kept(reaches.mapInArrow(
        _possible_parents, "id string, mag double, t long, until long, km double, x double, y double, z double"), "possible-parents")
    for axis in "xyz":
        parents = parents.withColumn(f"c{axis}", F.explode(F.sequence(cell(F.col(axis) - F.col("km")), cell(F.col(axis) + F.col("km")))))
    parents = parents.withColumn("ct", F.explode(F.sequence(period(F.col("t")), period(F.col("until")))))
    blocks = in_runs(parents.select(key, "id", "mag", "t", "x", "y", "z"), "key", F.desc("mag"), "id")
    # Straight distance of two points that far apart on the surface, squared.
    square = lambda m: F.pow(2 * EARTH_RADIUS_KM * F.sin(F.least(reach_km(m) / (2 * EARTH_RADIUS_KM), F.lit(math.pi / 2))), 2.0)
    found = runs.join(blocks.select("key", *[F.col(c).alias(f"parent_{c}") for c in blocks.columns if c != "key"]), "key").withColumns({
        "parent_until": F.zip_with("parent_t", "parent_mag", until), "parent_square": F.transform("parent_mag", square)}).mapInArrow(
        _first_parents, "id string, parent_id string, parent_mag double")
    ids = runs.select(F.explode("id").alias("id"), F.lit(None).cast("string").alias("parent_id"), F.lit(None).cast("double").alias("parent_mag"))
    # The strongest parent comes first, then the smallest id.
    first = F.min(F.when(F.col("parent_id").isNotNull(), F.struct(-F.col("parent_mag"), "parent_id")))
    return ids.unionByName(found).groupBy("id").agg(first.alias("first")).select("id", "first.parent_id")


def hazard_rates(independent: DataFrame, years: int, least_mag: float = 4.0, least_events: int = 50,
                 magnitudes: tuple[int, ...] = (5, 6, 7)) -> DataFrame:
    """Yearly rates of events of at least each of `magnitudes` per country, from the
    independent ones of `years` years and `least_mag` or more.

    Magnitudes come in tenths, so the slope `b_value` counts from half a tenth below.
    """
    slope = LOG10_E / (F.avg("mag") - (least_mag - 0.05))
    regions = independent.where(F.col("mag") >= least_mag).groupBy("country").agg(
        F.count(F.lit(1)).alias("events"), slope.alias("b_value")).where(F.col("events") >= least_events)
    return regions.select("*", *[
        (F.col("events") / years * F.pow(F.lit(10.0), -F.col("b_value") * (m - least_mag))).alias(f"annual_rate_m{m}") for m in magnitudes])
