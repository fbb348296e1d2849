"""Space-time clustering: events linked when close in distance and in time.

Two events are linked when their great-circle distance is at most
`max_km` and their times differ by at most `max_hours`; clusters are the
connected components of that relation. The job never lists pairs of events:

1. Events are placed in space-time cells small enough that any two events of
   one cell are linked (cubes of side max_km / sqrt(3) in Earth-centred
   coordinates, time buckets of max_hours). Each cell is then one node.
2. Cells are dealt by tiles of many cells, each with a margin of the next
   ones, so that every pair of neighbours meets in one task. It compares them by
   the bounding boxes of their events: surely linked, surely apart, or
   undecided. Events are only compared for undecided cells that nothing else
   has linked so far.
3. Cells that stand in several tiles join the clusters found there. These few
   links go through rounds of min-label propagation with hooking and pointer
   jumping, each round checkpointed.

Every event takes its cell's component; a cluster's id is its smallest event
id and its size its number of events.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismiq.schema import EARTH_RADIUS_KM
from seismiq.session import work_folder

US_PER_HOUR = 3_600_000_000
#: Most bits that a spatial cell index may take in a cell's key.
MAX_INDEX_BITS = 15
#: Cells of a tile along each axis, and its time buckets.
TILE_CELLS = 32
TILE_BUCKETS = 16
#: Events that are linked together, about.
GROUP_ROWS = 65536
PAIRS_AT_ONCE = 1 << 20


def _cell_side_km(max_km: float, radius: float) -> float:
    """Cube side whose diagonal, as a chord, stays within `max_km` of arc."""
    chord = 2.0 * radius * math.sin(max_km / (2.0 * radius))
    return chord / math.sqrt(3.0) * (1.0 - 1e-9)


def _index_bits(max_km: float, radius: float) -> int:
    """Bits that hold every spatial cell index and its neighbours'."""
    bits = math.ceil(math.log2(2.0 * radius / _cell_side_km(max_km, radius) + 8))
    if bits > MAX_INDEX_BITS:
        raise ValueError(f"max_km={max_km} is too small: cell indexes would take {bits} bits")
    return bits


def _cell_key(cx, cy, cz, ct, bits: int):
    """Pack four cell indexes into one long, `bits` for each spatial one."""
    s = F.lit(1 << bits)
    half = F.lit(1 << (bits - 1))
    return ((ct * s + (cx + half)) * s + (cy + half)) * s + (cz + half)


def _placed(events: DataFrame, max_km: float, max_hours: float, radius: float) -> DataFrame:
    side = _cell_side_km(max_km, radius)
    lat, lon = F.radians("latitude"), F.radians("longitude")
    x = F.lit(radius) * F.cos(lat) * F.cos(lon)
    y = F.lit(radius) * F.cos(lat) * F.sin(lon)
    z = F.lit(radius) * F.sin(lat)
    t = F.unix_micros("time")
    span = int(max_hours * US_PER_HOUR)
    return events.select(
        "id", "latitude", "longitude", t.alias("t"),
        F.floor(x / side).alias("cx"), F.floor(y / side).alias("cy"), F.floor(z / side).alias("cz"), F.floor(t / F.lit(span)).alias("ct"))


def _tiled(points: DataFrame, groups: int, bits: int) -> DataFrame:
    """Each event in its own tile and in those whose last cells have it as a neighbour.

    Two neighbours always meet: in the tile that comes first along every axis.
    """
    tiles = points
    for c, reach, size in (("cx", 2, TILE_CELLS), ("cy", 2, TILE_CELLS), ("cz", 2, TILE_CELLS), ("ct", 1, TILE_BUCKETS)):
        tiles = tiles.withColumn(f"{c}_own", F.floor(F.col(c) / size)).withColumn(
            f"{c}_first", F.floor((F.col(c) - reach) / size)).withColumn(f"{c}_tile", F.explode(F.sequence(f"{c}_first", f"{c}_own")))
    axes = ("cx", "cy", "cz", "ct")
    every = lambda a, b: F.expr(" and ".join(f"{c}_{a} = {c}_{b}" for c in axes))
    return tiles.select(
        F.pmod(F.xxhash64(*[f"{c}_tile" for c in axes]), F.lit(groups)).alias("key"),  # tiles that share a key do no harm
        "id", "latitude", "longitude", "t", _cell_key(*[F.col(c) for c in axes], bits).alias("cell"),
        every("tile", "own").alias("own"), (~every("first", "own")).alias("shared"))


def _components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest node of each node's component, for links between `a` and `b`."""
    label = np.arange(n)
    while len(a):
        la, lb = label[a], label[b]
        apart = la != lb
        a, b, la, lb = a[apart], b[apart], la[apart], lb[apart]
        np.minimum.at(label, np.maximum(la, lb), np.minimum(la, lb))
        while (label[label] != label).any():
            label = label[label]
    return label


def _neighbours(cells: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of `cells`, which are in order, up to two steps apart in space and one in time."""
    pairs = []
    for dt, dx, dy, dz in product((0, 1), *[range(-2, 3)] * 3):
        if (dt, dx, dy, dz) > (0, 0, 0, 0):
            other = cells + ((((dt << bits) + dx << bits) + dy << bits) + dz)
            at = np.minimum(np.searchsorted(cells, other), len(cells) - 1)
            a = np.flatnonzero(cells[at] == other)
            pairs.append((a, at[a]))
    return tuple(np.concatenate(side) for side in zip(*pairs))


def _cell_labels(cell: np.ndarray, lat: np.ndarray, lon: np.ndarray, t: np.ndarray,
                 max_km: float, max_us: int, radius: float, bits: int) -> np.ndarray:
    """For each event, the smallest cell that its own is linked to by these events."""
    order = np.argsort(cell, kind="stable")
    phi, lmb, t = np.radians(lat[order]), np.radians(lon[order]), t[order]
    cells, starts, sizes = np.unique(cell[order], return_index=True, return_counts=True)
    place = np.stack([radius * np.cos(phi) * np.cos(lmb), radius * np.cos(phi) * np.sin(lmb), radius * np.sin(phi)])
    low, high = np.minimum.reduceat(place, starts, axis=1), np.maximum.reduceat(place, starts, axis=1)
    begin, end = np.minimum.reduceat(t, starts), np.maximum.reduceat(t, starts)
    chord = 2.0 * radius * math.sin(max_km / (2.0 * radius))

    a, b = _neighbours(cells, bits)
    far = np.sqrt((np.maximum(high[:, b] - low[:, a], high[:, a] - low[:, b]) ** 2).sum(axis=0))
    near = np.sqrt((np.maximum(0.0, np.maximum(low[:, b] - high[:, a], low[:, a] - high[:, b])) ** 2).sum(axis=0))
    far_t = np.maximum(end[b] - begin[a], end[a] - begin[b])
    near_t = np.maximum(begin[b] - end[a], begin[a] - end[b])
    sure = (far <= chord * (1 - 1e-9)) & (far_t <= max_us)
    undecided = ~sure & (near <= chord * (1 + 1e-9)) & (near_t <= max_us)
    label = _components(len(cells), a[sure], b[sure])

    def linked(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        h = np.sin((phi[q] - phi[p]) / 2) ** 2 + np.cos(phi[p]) * np.cos(phi[q]) * np.sin((lmb[q] - lmb[p]) / 2) ** 2
        return (np.abs(t[p] - t[q]) <= max_us) & (2.0 * radius * np.arcsin(np.sqrt(np.clip(h, 0.0, 1.0))) <= max_km)

    def within(one: int, other: int) -> np.ndarray:
        """Events of a cell that may reach the box of another."""
        e = np.arange(starts[one], starts[one] + sizes[one])
        gap = np.maximum(0.0, np.maximum(low[:, other, None] - place[:, e], place[:, e] - high[:, other, None]))
        return e[(np.sqrt((gap ** 2).sum(axis=0)) <= chord * (1 + 1e-9)) & (t[e] >= begin[other] - max_us) & (t[e] <= end[other] + max_us)]

    # Small pairs of cells come first, as what they link needn't be compared again.
    a, b = a[undecided], b[undecided]
    count = sizes[a] * sizes[b]
    rising = np.argsort(count, kind="stable")
    a, b, count = a[rising], b[rising], count[rising]
    while len(a):
        apart = label[a] != label[b]
        a, b, count = a[apart], b[apart], count[apart]
        n = int(np.searchsorted(np.cumsum(count), PAIRS_AT_ONCE, "right"))
        if n:
            owner = np.repeat(np.arange(n), count[:n])
            k = np.arange(len(owner)) - (np.cumsum(count[:n]) - count[:n])[owner]
            hit = linked(starts[a[owner]] + k // sizes[b[owner]], starts[b[owner]] + k % sizes[b[owner]])
            found = np.unique(owner[hit])
        elif len(a):
            n, p, q = 1, within(a[0], b[0]), within(b[0], a[0])
            step = max(1, PAIRS_AT_ONCE // max(1, len(q)))
            found = np.arange(any(linked(p[k: k + step, None], q[None]).any() for k in range(0, len(p), step)))
        else:
            break
        label = _components(len(cells), np.append(np.arange(len(cells)), a[found]), np.append(label, b[found]))
        a, b, count = a[n:], b[n:], count[n:]
    result = np.empty(len(cell), np.int64)
    result[order] = np.repeat(cells[label], sizes)
    return result


def _linked(table: pa.Table, labels: Callable[..., np.ndarray]) -> pa.Table:
    """Labels of a group's own events, and of the cells that other groups have too."""
    cell, lat, lon, t, own, shared = (table[c].to_numpy() for c in ("cell", "latitude", "longitude", "t", "own", "shared"))
    label = labels(cell, lat, lon, t)
    border = np.unique(np.stack([cell[shared], label[shared]]), axis=1)
    ids = table["id"].filter(pa.array(own)).combine_chunks()
    events = pa.table({"id": ids, "cell": pa.nulls(len(ids), pa.int64()), "label": label[own]})
    return pa.concat_tables([events, pa.table({"id": pa.nulls(border.shape[1], ids.type), "cell": border[0], "label": border[1]})])


def _kept(frame: DataFrame, name: str) -> DataFrame:
    path = work_folder(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Smallest node key of each node's component, for long node keys.

    Each round every node takes the smallest label among itself and its
    neighbours, every label node is hooked to the smallest label seen across
    its nodes' edges (so whole trees merge at once), and then each node jumps
    to its label's label. Labels only decrease and always name a node of the
    same component, so when a round changes nothing every component carries
    its smallest key. Each round's labels are checkpointed to the shared
    checkpoint folder, which also keeps the plans short.
    """
    both = edges.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        edges.select(F.col("b").alias("src"), F.col("a").alias("dst")))
    labels = nodes.select(F.col("node"), F.col("node").alias("label")).checkpoint()
    while True:
        ends = (
            both.join(labels.select(F.col("node").alias("src"), F.col("label").alias("l_src")), "src")
            .join(labels.select(F.col("node").alias("dst"), F.col("label").alias("l_dst")), "dst")
        )
        proposals = ends.select(F.col("src").alias("node"), F.col("l_dst").alias("label")).unionByName(
            ends.select(F.col("l_src").alias("node"), F.col("l_dst").alias("label")))
        relaxed = labels.unionByName(proposals).groupBy("node").agg(F.min("label").alias("label"))
        jumped = (
            relaxed.alias("r")
            .join(relaxed.alias("j"), F.col("r.label") == F.col("j.node"), "left")
            .select(F.col("r.node").alias("node"),
                    F.least(F.col("r.label"), F.coalesce(F.col("j.label"), F.col("r.label"))).alias("label"))
        ).checkpoint()
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "node").where(
            F.col("label") != F.col("old")).limit(1).count()
        labels = jumped
        if changed == 0:
            return labels


def aftershock_clusters(events: DataFrame, max_km: float = 30.0, max_hours: float = 48.0,
                        radius: float = EARTH_RADIUS_KM) -> DataFrame:
    """Cluster id (smallest member id) and size for every located, timed event.

    Input: one row per event with `id`, `time`, `latitude`, `longitude`.
    """
    located = events.where(
        F.col("time").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    bits = _index_bits(max_km, radius)
    points = _kept(_placed(located, max_km, max_hours, radius), "placed-events")
    labels = partial(_cell_labels, max_km=max_km, max_us=int(max_hours * US_PER_HOUR), radius=radius, bits=bits)
    found = _kept(_tiled(points, points.count() // GROUP_ROWS + 1, bits).groupBy("key").applyInArrow(
        lambda table: _linked(table, labels), "id string, cell long, label long"), "linked-events")
    # A shared cell links the labels that it has in its tiles.
    edges = found.where(F.col("cell").isNotNull()).groupBy("cell").agg(F.collect_set("label").alias("labels")).where(
        F.size("labels") > 1).select(F.array_min("labels").alias("a"), F.explode("labels").alias("b")).where(
        F.col("a") != F.col("b")).distinct().checkpoint()
    # Only labels with an edge need propagation; every other one is its own component.
    comp = connected_components(edges.select(F.explode(F.array("a", "b")).alias("node")).distinct(), edges)
    tagged = found.where(F.col("cell").isNull()).select("id", F.col("label").alias("node")).join(comp, "node", "left").select(
        "id", F.coalesce("label", "node").alias("label"))
    sizes = tagged.groupBy("label").agg(F.min("id").alias("cluster_id"), F.count(F.lit(1)).alias("cluster_size"))
    return tagged.join(sizes, "label").select("id", "cluster_id", "cluster_size")
