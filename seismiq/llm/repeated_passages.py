"""Removing passages that occur earlier in the corpus.

Every byte covered by a string of `length` bytes that also starts earlier is
removed. Earlier means in a document with a smaller id, or further to the front
of the same one.

Each window of `length` bytes is known by the smallest hash of the short strings
in it. Equal windows share that anchor, so a shuffle on anchors brings all equal
windows together, and an anchor that occurs once proves its windows unique. A
bitmap of fixed size, made from the anchors that occur more often, holds back
nearly all others before the shuffle; it never holds back a repeated one.

What arrives at an anchor are the stretches of text around it. A stretch equal to
an earlier one is repeated as a whole; most of these are settled before the
shuffle, so a very frequent line sends few rows from each task. Where different stretches share an anchor,
a suffix array finds the windows they have in common: its Burrows-Wheeler
transform gives the step from each suffix to the next shorter one, along which
intervals of suffixes with a common prefix are extended backwards, one character
a round, and the expansion stops at `length`.

A phrase shorter than a window can stand in very many different surroundings, too
many for one task. The windows around such an anchor travel one by one instead, each
to the task that its own hash names, where all but the earliest are repeated.

Null and empty texts have no bytes. A document without an id comes after those
with one. Repeated rows (same id, same text) are one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismiq.llm.common import gather_runs, row_key, stored, text_bytes

ANCHOR_BYTES = 32
#: Bits of the bitmap of repeated anchors. It is sent to every task, 32 MB in all.
#: The more anchors repeat, the more unique ones pass as well.
FILTER_BITS = 1 << 28
#: Text handled at once, which bounds a task's memory. The arrays made from it are
#: many times larger and are quickest where they fit a processor's cache.
BATCH_BYTES = 1 << 19
BLOCK_BYTES = 1 << 17
#: Stretches around one anchor that may meet in one task; with more, their windows
#: are compared one by one.
MOST_STRETCHES = 10_000
#: Stretches and windows that a task remembers before the shuffle, until it starts afresh.
REMEMBERED = 400_000
PLACE_BITS = np.uint64(22)
FACTORS = np.random.default_rng(7).integers(1 << 62, size=8, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BYTE_HASHES = np.random.default_rng(8).integers(1 << 63, size=256, dtype=np.uint64)


def anchor_hashes(text: np.ndarray) -> np.ndarray:
    """Hash of the ANCHOR_BYTES bytes from each place on."""
    out, size = BYTE_HASHES[text], 1
    while size < ANCHOR_BYTES:
        out = out[:-size] * FACTORS[size.bit_length()] + out[size:]
        size *= 2
    return (out ^ (out >> np.uint64(29))) * FACTORS[0]


def stretches(texts: list[bytes], length: int) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with one anchor: all texts joined, and for each
    run its text's number, first window, number of windows and anchor hash."""
    joined = b"".join(texts)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    n = len(joined) - length + 1
    if n < 1:
        return joined, *(np.zeros(0, np.int64),) * 3, np.zeros(0, np.uint64)
    hashes = anchor_hashes(np.frombuffer(joined, np.uint8))
    least = hashes >> PLACE_BITS << PLACE_BITS | np.arange(len(hashes), dtype=np.uint64)
    span, size = length - ANCHOR_BYTES + 1, 1
    while size * 2 <= span:
        least, size = np.minimum(least[:-size], least[size:]), size * 2
    if size < span:
        least = np.minimum(least[: size - span], least[span - size:])
    at = (least & np.uint64((1 << int(PLACE_BITS)) - 1)).astype(np.int64)
    ends = np.cumsum(sizes)
    text_of = np.repeat(np.arange(len(texts)), sizes)[:n]
    whole = np.arange(n) + length <= ends[text_of]
    new = np.concatenate([[True], (at[1:] != at[:-1]) | (text_of[1:] != text_of[:-1])])
    first = np.flatnonzero(new & whole)
    stop = np.flatnonzero(np.append(new[1:], True) & whole | whole & ~np.append(whole[1:], False)) + 1
    return joined, text_of[first], first, stop - first, hashes[at[first]]


def _batches(batch: pa.RecordBatch, column: str, length: int) -> Iterator[tuple[int, list[bytes], int]]:
    """Slices of a batch's texts of bounded size: first row, texts, and offset in its
    text of a part of a longer one. Each window of `length` bytes is in one part."""
    rows, size, start = [], 0, 0
    for k, value in enumerate(batch.column(column)):
        text = value.as_py()
        if rows and size + len(text) > BATCH_BYTES:
            yield start, rows, 0
            rows, size = [], 0
        if len(text) > BATCH_BYTES:
            for offset in range(0, len(text), BATCH_BYTES - length + 1):
                yield k, [text[offset: offset + BATCH_BYTES]], offset
            continue
        if not rows:
            start = k
        rows.append(text)
        size += len(text)
    if rows:
        yield start, rows, 0


CANDIDATES = pa.schema([("anchor", pa.int64()), ("id", pa.int64()), ("row_key", pa.string()), ("start", pa.int64()),
                        ("stop", pa.int64()), ("stretch", pa.binary())])


def common_windows(text: np.ndarray, length: int) -> np.ndarray:
    """Number of the class of each place; places are in one class when the next
    `length` bytes are equal. The text counts as closed by zeros."""
    n = len(text)
    # Suffix array, sorted by at least the first `length` bytes: eight at first, then twice as many.
    padded = np.append(text, np.zeros(8, np.uint8))
    keys = np.lib.stride_tricks.sliding_window_view(padded, 8)[:n].copy().view(">u8").ravel().astype(np.uint64)
    size = 8
    while True:
        order = np.argsort(keys)
        rank = np.empty(n, np.uint64)
        rank[order] = np.cumsum(np.append(True, np.diff(keys[order]) != 0))
        if size >= length:
            break
        keys = rank << np.uint64(32)
        keys[: n - size] |= rank[size:]
        size *= 2
    place = np.empty(n + 1, np.int64)
    place[order] = np.arange(n)
    place[n] = n
    # Walking the transform from a suffix to the one behind its first character.
    behind = place[order + 1]
    starts = np.append(np.diff(text[order]) != 0, True)  # between suffix j and j + 1: their common prefix is shorter
    open_ = np.flatnonzero(~starts)
    for _ in range(1, length):
        if not len(open_):
            break
        interval = np.concatenate([[0], np.cumsum(starts)])  # one more for the end of the text
        parted = interval[behind[open_]] != interval[behind[open_ + 1]]
        starts[open_[parted]] = True
        open_ = open_[~parted]
    out = np.empty(n, np.int64)
    out[order] = np.concatenate([[0], np.cumsum(starts)[:-1]])
    return out


def repeated_windows(docs: DataFrame, length: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Ranges of bytes to remove: `row_key`, `start`, `stop`. They may overlap."""
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).cast("long").alias("id"), row_key(id_column, text_column).alias("row_key"),
                        text_bytes(text_column).alias("text"))

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, part, _ in _batches(batch, "text", length):
                found, n = np.unique(stretches(part, length)[4], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n, pa.int64())], ["anchor", "n"])

    slot = F.pmod("anchor", F.lit(FILTER_BITS)) + 1  # Spark's bitmaps count from 1
    bitmap, crowded = np.zeros(FILTER_BITS // 8, np.uint8), []
    repeated = texts.select("text").mapInArrow(anchors, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1")
    for row in repeated.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"),
            F.collect_list(F.when(F.col("n") > MOST_STRETCHES, F.col("anchor"))).alias("crowded")).toLocalIterator():
        crowded.extend(row["crowded"])
        bitmap[(row["bucket"] - 1) * 4096: row["bucket"] * 4096] = np.frombuffer(bytes(row["bits"]), np.uint8)
    seen = spark.sparkContext.broadcast(bitmap)
    one_by_one = spark.sparkContext.broadcast(frozenset(crowded))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_seen: dict[bytes, tuple] = {}
        for batch in batches:
            ids, keys = batch.column("id").to_pylist(), batch.column("row_key").to_pylist()
            for row, part, offset in _batches(batch, "text", length):
                joined, text_of, first, n, anchor = stretches(part, length)
                bit = (anchor.view(np.int64) % FILTER_BITS).astype(np.int64)
                kept = np.flatnonzero(seen.value[bit >> 3] >> (bit & 7).astype(np.uint8) & 1)
                begins = np.cumsum([0, *map(len, part)])
                rows = []
                for h, k, at, size in zip(anchor[kept].view(np.int64).tolist(), text_of[kept].tolist(), first[kept].tolist(),
                                          (n[kept] + length - 1).tolist()):
                    i, key, start, stretch = ids[row + k], keys[row + k], at - int(begins[k]) + offset, joined[at: at + size]
                    digest, place = xxhash.xxh3_128_digest(stretch), (i is None, i or 0, key, start)
                    if first_seen.setdefault(digest, place) < place:
                        # Settled; only the range travels on, to any task.
                        rows.append((hash(place), i, key, start, start + size, None))
                        continue
                    first_seen[digest] = place
                    if h not in one_by_one.value:
                        rows.append((h, i, key, start, start + size, stretch))
                        continue
                    settled: list[list[int]] = []
                    for at in range(start, start + size - length + 1):
                        # Told apart from stretches of one window, which have the same bytes.
                        digest, place = xxhash.xxh3_128_digest(stretch[at - start: at - start + length], 1), (i is None, i or 0, key, at)
                        if first_seen.setdefault(digest, place) < place:
                            if settled and settled[-1][1] == at + length - 1:
                                settled[-1][1] += 1
                            else:
                                settled.append([at, at + length])
                        else:
                            first_seen[digest] = place
                            rows.append((int.from_bytes(digest[:8], "little", signed=True), i, key, at, at + length, digest))
                    rows.extend((hash(place), i, key, a, b, None) for a, b in settled)
                if len(first_seen) > REMEMBERED:
                    first_seen.clear()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 6, CANDIDATES.types)], schema=CANDIDATES)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows arrive by anchor and then in the order of the corpus. Single windows
        come as digests, which are shorter than any stretch."""
        removed: list[tuple[str, int, int]] = []
        block: list[tuple[str, int, bytes]] = []
        size, anchor, last = 0, None, None
        different: dict[bytes, tuple[str, int, bytes]] = {}

        def settle() -> None:
            """Find the windows that different stretches have in common."""
            text = np.frombuffer(b"".join(s for _, _, s in block), np.uint8)
            sizes = np.array([len(s) for _, _, s in block])
            begins, windows = np.cumsum(sizes) - sizes, sizes - length + 1
            places = gather_runs(begins, windows, np.arange(len(text)))
            classes = common_windows(text, length)[places]
            again = np.ones(len(places), bool)
            again[np.unique(classes, return_index=True)[1]] = False
            owner = np.repeat(np.arange(len(block)), windows)
            joins = again[1:] & again[:-1] & (owner[1:] == owner[:-1])
            for a, b in zip(np.flatnonzero(again & ~np.append(False, joins)).tolist(), np.flatnonzero(again & ~np.append(joins, False)).tolist()):
                key, start, _ = block[owner[a]]
                shift = start - int(begins[owner[a]])
                removed.append((key, int(places[a]) + shift, int(places[b]) + shift + length))

        def ranges() -> pa.RecordBatch:
            keys, starts, stops = zip(*removed) if removed else ((), (), ())
            removed.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.string()), pa.array(starts, pa.int64()), pa.array(stops, pa.int64())], ["row_key", "start", "stop"])

        for batch in batches:
            for now, _, key, start, stop, stretch in zip(*(c.to_pylist() for c in batch.columns)):
                if stretch is None:
                    removed.append((key, start, stop))
                    continue
                if now != anchor:
                    if len(different) > 1:
                        found = [d for d in different.values() if len(d[2]) >= length]
                        block.extend(found)
                        size += sum(len(s) for _, _, s in found)
                        if size >= BLOCK_BYTES:
                            settle()
                            block, size = [], 0
                    anchor, different = now, {}
                if (key, start, stretch) == last:
                    continue
                last = key, start, stretch
                if stretch in different:
                    removed.append((key, start, stop))
                else:
                    different[stretch] = last
            yield ranges()
        if len(different) > 1:
            block.extend(d for d in different.values() if len(d[2]) >= length)
        if block:
            settle()
        yield ranges()

    order = ["anchor", F.col("id").asc_nulls_last(), "row_key", "start"]
    return texts.mapInArrow(candidates, "anchor long, id long, row_key string, start long, stop long, stretch binary").repartition(
        "anchor").sortWithinPartitions(*order).mapInArrow(compare, "row_key string, start long, stop long")


def merged(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The maximal runs that some ranges cover together."""
    if not len(starts):
        return starts, stops
    order = np.argsort(starts)
    starts, reach = starts[order], np.maximum.accumulate(stops[order])
    new = np.concatenate([[True], starts[1:] > reach[:-1]])
    return starts[new], reach[np.append(new[1:], True)]


def remove_repeated(docs: DataFrame, length: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's bytes without the passages that occur earlier.

    Adds `kept_bytes`, `n_bytes`, `n_removed` and `n_spans` to all columns; earlier
    columns of these names give way.
    """
    spans = stored(
        repeated_windows(docs, length, id_column, text_column).groupBy("row_key").agg(
            F.collect_list(F.struct("start", "stop")).alias("spans"))
        .select(F.col("row_key").alias("__row"), F.col("spans.start").alias("__starts"), F.col("spans.stop").alias("__stops")), "repeated-spans")

    @F.arrow_udf("struct<kept_bytes:binary,n_bytes:long,n_removed:long,n_spans:long>")
    def cut(texts: pa.Array, starts: pa.Array, stops: pa.Array) -> pa.Array:
        out = []
        for text, a, b in zip(texts.to_pylist(), starts.to_pylist(), stops.to_pylist()):
            a, b = merged(np.array(a or [], np.int64), np.array(b or [], np.int64))
            kept = b"".join(text[i:j] for i, j in zip([0, *b.tolist()], [*a.tolist(), len(text)]))
            out.append({"kept_bytes": kept, "n_bytes": len(text), "n_removed": len(text) - len(kept), "n_spans": len(a)})
        return pa.array(out, pa.struct([("kept_bytes", pa.binary()), *((c, pa.int64()) for c in ("n_bytes", "n_removed", "n_spans"))]))

    rows = docs.withColumn("__row", row_key(id_column, text_column)).join(spans, "__row", "left")
    return rows.withColumn("__cut", cut(text_bytes(text_column), F.col("__starts"), F.col("__stops"))).select(
        *[c for c in docs.columns if c not in ("kept_bytes", "n_bytes", "n_removed", "n_spans")], "__cut.*")
