"""Hard negatives for contrastive training: rows of other labels that are nearly as
close to an anchor as its positives.

Vectors are scaled and rounded down to whole numbers, so scores (inner products) are
exact. Rows are ordered along a Hilbert curve, which keeps close vectors together,
and stored as Parquet rows of up to `BLOCK_ROWS` vectors with the least and greatest
value of each dimension. These bound the score of an anchor with any row of the
block, so an anchor is compared with a block only where a score could count:

* positives: where it could reach the anchor's worst positive within its own block;
* negatives: where it could fall into a window that the positives' scores set.

Rows with a null id, label or vector, or a null or non-finite component take no part.
Vectors are compared with those of the same length only. Exact repeats count
once. Other rows under one id are rows of their own, but never each other's positives
or negatives. Components beyond 2^20 after scaling count as 2^20, so that scores stay
exact in floating point for up to 8,192 dimensions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from seismiq.llm.common import stored

BLOCK_ROWS = 4096
#: Anchors that are compared with a block at a time.
PACK_ROWS = 512
#: Blocks whose bounds are looked at together.
ZONE_ROWS = 4096
LARGEST = 1 << 20

BLOCK = pa.schema([
    ("block", pa.int64()), ("size", pa.int32()), ("ids", pa.binary()), ("labels", pa.binary()), ("chosen", pa.binary()),
    ("vectors", pa.binary()), ("low", pa.binary()), ("high", pa.binary()),
])
BLOCK_DDL = "block long, size int, ids binary, labels binary, chosen binary, vectors binary, low binary, high binary"
#: What anchor `row` of a pack looks for: rows with scores from `least` to `most`.
WANT = pa.struct([("want", pa.int64()), ("row", pa.int64()), ("least", pa.int64()), ("most", pa.int64())])
PACK = pa.schema([
    ("pack", pa.int64()), ("size", pa.int32()), ("ids", pa.binary()), ("labels", pa.binary()), ("vectors", pa.binary()),
    ("wants", pa.list_(WANT)),
])
PACK_DDL = "pack long, size int, ids binary, labels binary, vectors binary, " \
    "wants array<struct<want: long, row: long, least: long, most: long>>"


def hilbert_keys(vectors: np.ndarray, width: float, bits: int = 2) -> np.ndarray:
    """The place of each vector on a Hilbert curve through a grid of 2^bits cells of
    `width` a dimension, as bytes that sort in its order. Outer cells have no end."""
    n, dims = vectors.shape
    half = 1 << (bits - 1)
    x = np.clip(np.floor(vectors / width) + half, 0, 2 * half - 1).astype(np.uint8).T.copy()
    top = 1 << (bits - 1)
    q = top
    while q > 1:  # undo the turns and mirrorings of the inner cubes
        low = np.uint8(q - 1)
        for d in range(dims):
            mirrored = (x[d] & q) > 0
            swapped = np.where(mirrored, 0, (x[0] ^ x[d]) & low).astype(np.uint8)
            x[0] ^= np.where(mirrored, low, swapped)
            x[d] ^= swapped
        q >>= 1
    for d in range(1, dims):  # Gray code
        x[d] ^= x[d - 1]
    turn = np.zeros(n, np.uint8)
    q = top
    while q > 1 and dims:
        turn ^= np.where((x[-1] & q) > 0, np.uint8(q - 1), np.uint8(0))
        q >>= 1
    x ^= turn
    planes = [np.packbits((x >> b) & 1, axis=0).T for b in reversed(range(bits))]
    return np.concatenate(planes, axis=1)


def ordered_rows(rows: DataFrame, is_anchor: Column, id_column: str, label: Column, vector_column: str, scale: float) -> DataFrame:
    """The rows that take part, along the curve."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(3)
            ends = lists.offsets.to_numpy()
            values, sizes = lists.values.to_numpy(zero_copy_only=False), np.diff(ends)
            for size in np.unique(sizes).tolist():
                at = np.flatnonzero(sizes == size)
                vectors = values[ends[at][:, None] + np.arange(size)].reshape(len(at), size)
                whole = np.clip(np.floor(vectors * scale), -LARGEST, LARGEST).astype(np.int32)
                # Unit vectors have components of about this size.
                keys = hilbert_keys(whole, scale / max(size, 1) ** 0.5)
                yield pa.RecordBatch.from_arrays([
                    *(batch.column(k).take(pa.array(at)) for k in range(3)), pa.array(np.full(len(at), size, np.int32)),
                    pa.array([k.tobytes() for k in keys], pa.binary()), pa.array([v.tobytes() for v in whole], pa.binary()),
                ], ["id", "label", "chosen", "size", "key", "vector"])

    there = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    valid = rows.select(
        F.col(id_column).cast("long").alias("id"), label.cast("long").alias("label"),
        F.coalesce(is_anchor, F.lit(False)).alias("chosen"), F.col(vector_column).cast("array<double>").alias("v"),
    ).where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("v").isNotNull() & F.forall("v", there))
    keys = ["size", "key", "id", "label", "vector"]
    return valid.mapInArrow(keyed, "id long, label long, chosen boolean, size int, key binary, vector binary") \
        .repartitionByRange(*keys[:3]).sortWithinPartitions(*keys)


def store_blocks(rows: DataFrame) -> DataFrame:
    """Write the ordered rows as blocks, each with the bounds of its dimensions."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, waiting, last = TaskContext.get().partitionId() << 32, [], None

        def block() -> pa.RecordBatch:
            nonlocal number, waiting
            ids, labels, chosen, sizes, vectors = zip(*waiting)
            values = np.frombuffer(b"".join(vectors), np.int32).reshape(len(ids), sizes[0])
            row = [number, sizes[0], np.array(ids, np.int64).tobytes(), np.array(labels, np.int64).tobytes(),
                   np.array(chosen, bool).tobytes(), values.tobytes(), values.min(0).tobytes(), values.max(0).tobytes()]
            number, waiting = number + 1, []
            return pa.RecordBatch.from_pylist([dict(zip(BLOCK.names, row))], BLOCK)

        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("id", "label", "chosen", "size", "vector"))):
                if waiting and (row[3] != last[3] or len(waiting) == BLOCK_ROWS):
                    yield block()
                if row != last:
                    waiting.append(row)
                last = row
        if waiting:
            yield block()

    return stored(rows.mapInArrow(blocks, BLOCK_DDL), "vector-blocks")


class Vectors:
    """The rows of a block or pack."""

    def __init__(self, row: dict) -> None:
        self.ids, self.labels = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["labels"], np.int64)
        self.vectors = np.frombuffer(row["vectors"], np.int32).reshape(len(self.ids), row["size"]).astype(np.float64)


def bounds(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest score that each anchor can have with rows between `low` and `high`."""
    plus, minus = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return plus @ low.T + minus @ high.T, plus @ high.T + minus @ low.T


def first_of_each(group: np.ndarray, score: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the first `count` entries of each group, by falling score, then rising id."""
    order = np.lexsort((ids, -score, group))
    ordered = group[order]
    starts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(ordered) else np.zeros(0, np.int64)
    place = np.arange(len(ordered)) - np.repeat(starts, np.diff(starts, append=len(ordered)))
    return order[place < count]


def best(anchors: Vectors, rows: np.ndarray, least: np.ndarray, most: np.ndarray, block: Vectors, same_label: bool,
         count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each want, its first `count` rows of the block: number of the want, id and score."""
    found = []
    for k in range(0, len(rows), PACK_ROWS):
        part = slice(k, k + PACK_ROWS)
        scores = anchors.vectors[rows[part]] @ block.vectors.T
        fits = (anchors.labels[rows[part], None] == block.labels) == same_label
        fits &= (scores >= least[part, None]) & (scores <= most[part, None]) & (anchors.ids[rows[part], None] != block.ids)
        if len(block.ids) > count:
            # No row below the last of the first few can be among them.
            scores = np.where(fits, scores, -np.inf)
            fits &= scores >= np.partition(scores, len(block.ids) - count, axis=1)[:, len(block.ids) - count, None]
        want, row = np.nonzero(fits)
        score = scores[want, row].astype(np.int64)
        chosen = first_of_each(want, score, block.ids[row], count)
        found.append((want[chosen] + k, block.ids[row[chosen]], score[chosen]))
    return tuple(np.concatenate(c) for c in zip(*found))


def pack_anchors(blocks: DataFrame, count: int) -> DataFrame:
    """The anchors of all blocks. Each wants same-label rows that score at least as much
    as the last of its first `count` within its own block."""

    def packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for data in batch.to_pylist():
                block = Vectors(data)
                chosen = np.flatnonzero(np.frombuffer(data["chosen"], bool))
                for at in range(0, len(chosen), PACK_ROWS):
                    part = chosen[at: at + PACK_ROWS]
                    least = np.full(len(part), np.iinfo(np.int64).min)
                    nothing = np.full(len(part), np.inf)
                    want, _, score = best(block, part, -nothing, nothing, block, True, count)
                    full = np.bincount(want, minlength=len(part)) == count
                    last = np.full(len(part), np.iinfo(np.int64).max)
                    np.minimum.at(last, want, score)
                    least[full] = last[full]
                    wants = [{"want": k * count, "row": k, "least": low, "most": np.iinfo(np.int64).max} for k, low in enumerate(least.tolist())]
                    vectors = np.frombuffer(data["vectors"], np.int32).reshape(len(block.ids), data["size"])[part]
                    row = [number, data["size"], block.ids[part].tobytes(), block.labels[part].tobytes(), vectors.tobytes(), wants]
                    yield pa.RecordBatch.from_pylist([dict(zip(PACK.names, row))], PACK)
                    number += 1

    return stored(blocks.select("size", "ids", "labels", "chosen", "vectors").mapInArrow(packs, PACK_DDL), "anchor-packs")


def search(packs: DataFrame, blocks: DataFrame, same_label: bool, count: int) -> DataFrame:
    """For each want, the first `count` rows of the same or another label by falling
    score, then rising id: (pack, want, anchor_id, id, score, rank)."""
    groups = 1 + blocks.count() // ZONE_ROWS
    zones = blocks.groupBy(F.pmod(F.xxhash64("block"), F.lit(groups)).alias("zone")).agg(
        F.collect_list(F.struct("block", "size", "low", "high")).alias("blocks"))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.to_pylist():
                near = [b for b in data["blocks"] if b["size"] == data["size"]]
                if not near:
                    continue
                low, high = (np.frombuffer(b"".join(b[c] for b in near), np.int32).reshape(len(near), data["size"]).astype(np.float64)
                             for c in ("low", "high"))
                lowest, highest = bounds(Vectors(data).vectors, low, high)
                row, least, most = (np.array([w[c] for w in data["wants"]], np.int64) for c in ("row", "least", "most"))
                reached = ((highest[row] >= least[:, None]) & (lowest[row] <= most[:, None])).any(axis=0)
                chosen = [b["block"] for b, r in zip(near, reached) if r]
                yield pa.RecordBatch.from_arrays([pa.array([data["pack"]] * len(chosen), pa.int64()), pa.array(chosen, pa.int64())], ["pack", "block"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.to_pylist():
                anchors, block = Vectors(data["anchors"]), Vectors(data["rows"])
                want, row, least, most = (np.array([w[c] for w in data["anchors"]["wants"]], np.int64) for c in WANT.names)
                lowest, highest = bounds(anchors.vectors, block.vectors.min(0)[None], block.vectors.max(0)[None])
                reached = np.flatnonzero((highest[row, 0] >= least) & (lowest[row, 0] <= most))
                if not len(reached):
                    continue
                k, ids, score = best(anchors, row[reached], least[reached], most[reached], block, same_label, count)
                k = reached[k]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(k), data["pack"])), pa.array(want[k]), pa.array(anchors.ids[row[k]]), pa.array(ids), pa.array(score)],
                    ["pack", "want", "anchor_id", "id", "score"])

    asked = packs.withColumn("zone", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))).join(zones, "zone")
    pairs = asked.drop("zone").mapInArrow(choose, "pack long, block long")
    anchors = packs.select("pack", F.struct("size", "ids", "labels", "vectors", "wants").alias("anchors"))
    rows = blocks.select("block", F.struct("size", "ids", "labels", "vectors").alias("rows"))
    found = pairs.join(anchors, "pack").join(rows, "block").select("pack", "anchors", "rows").mapInArrow(
        compare, "pack long, want long, anchor_id long, id long, score long")
    order = W.partitionBy("pack", "want").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least_percent: int = 50,
                        most_percent: int = 95, id_column: str = "vec_id", label: Column | str = "label",
                        vector_column: str = "embedding", scale: float = 256) -> DataFrame:
    """For each anchor and each of its first `positives` same-label rows, the first
    `negatives` rows of other labels that score from `least_percent` to `most_percent`
    of what the positive does.

    Rows of higher score come first, and of equal ones those of smaller id. Returns
    anchor_id, positive_id, rank, negative_id, positive_score and negative_score.
    """
    label = F.col(label) if isinstance(label, str) else label
    blocks = store_blocks(ordered_rows(rows, is_anchor, id_column, label, vector_column, scale))
    packs = pack_anchors(blocks, positives)
    near = stored(search(packs, blocks, True, positives).withColumn("want", F.col("want") + F.col("rank") - 1), "positives")
    score = F.col("score")
    # The least and greatest whole scores within the percentages; none if the score is negative.
    window = F.struct(
        "want", F.floor(F.col("want") / positives).alias("row"),
        F.ceil(score * least_percent / F.lit(100).cast("decimal(3,0)")).cast("long").alias("least"),
        F.floor(score * most_percent / F.lit(100).cast("decimal(3,0)")).cast("long").alias("most"))
    wants = near.where("score >= 0").groupBy("pack").agg(F.collect_list(window).alias("wants"))
    far = search(packs.drop("wants").join(wants, "pack"), blocks, False, negatives)
    return far.join(near.select("pack", "want", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), ["pack", "want"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
