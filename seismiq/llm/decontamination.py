"""Finding benchmark passages in a corpus with a positional inverted index.

The index is split by documents: each row of the stored index covers some
megabytes of text and holds, for every term there, the sorted positions at
which it occurs. A search goes through each part separately, so even the most
frequent term has a short list there and nothing is shuffled but the matches.

For each query window the search starts from the rarest of its terms in that
part, moves every position back by the term's offset in the window, and
intersects this list with the equally moved lists of the other terms, rarest
first. What remains are the exact occurrences. A proximity search instead asks
for all terms within a given number of words, in any order.

The queries are read in blocks of bounded size, and each block is searched in
all parts of the index.

Nulls and empty texts have no words: such a document is never hit, such an item
never occurs. Repeated items count once for each distinct id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismiq.llm.common import Numbering, gather_runs, row_key, stored, text_bytes

#: Letters A-Z become lower case; ASCII characters other than letters and digits
#: become spaces. All others belong to words.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

#: Text bytes in one part of the index, and query words in one block. They bound
#: the memory of a task; every text and query is covered whatever they are.
PART_BYTES = 16 << 20
BLOCK_WORDS = 1_000_000
CANDIDATES_AT_ONCE = 1 << 21

INDEX_SCHEMA = ("ids array<long>, row_keys array<string>, n_words array<long>, starts array<long>, "
                "terms binary, frequencies binary, postings binary")


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


def _planes(values: np.ndarray) -> bytes:
    """32-bit numbers as four planes of bytes, which compress well."""
    return np.ascontiguousarray(values.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel().astype(np.int64)


def build_index(docs: DataFrame, gap: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Store the postings of all documents. Between two documents lie `gap`
    unused positions, so no window or span of up to `gap` words crosses over."""

    def part(docs_in: list[tuple], terms: Numbering, found: list[np.ndarray]) -> pa.RecordBatch:
        ids, keys, lengths = (list(x) for x in zip(*docs_in))
        sizes = np.array(lengths, np.int64)
        starts = np.cumsum(sizes + gap) - sizes
        numbers = np.concatenate(found)
        places = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(len(numbers))
        order = np.sort(numbers.astype(np.uint64) << np.uint64(32) | places.astype(np.uint64))
        return pa.RecordBatch.from_arrays([
            pa.array([ids], pa.list_(pa.int64())), pa.array([keys], pa.list_(pa.string())),
            pa.array([lengths], pa.list_(pa.int64())), pa.array([starts.tolist()], pa.list_(pa.int64())),
            pa.array([b" ".join(terms)], pa.binary()),
            pa.array([_planes(np.bincount(numbers, minlength=len(terms)))], pa.binary()),
            pa.array([_planes(np.diff(order & np.uint64(0xFFFFFFFF), prepend=np.uint64(0)))], pa.binary()),
        ], ["ids", "row_keys", "n_words", "starts", "terms", "frequencies", "postings"])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs_in, terms, found, size = [], Numbering(), [], 0
        for batch in batches:
            for i, key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                text = text.as_py()
                numbers = terms.of(words_of(text))
                docs_in.append((i, key, len(numbers)))
                found.append(numbers)
                size += len(text) + gap
                if size >= PART_BYTES:
                    yield part(docs_in, terms, found)
                    docs_in, terms, found, size = [], Numbering(), [], 0
        if docs_in:
            yield part(docs_in, terms, found)

    rows = docs.select(F.col(id_column).cast("long").alias("id"), row_key(id_column, text_column).alias("row_key"),
                       text_bytes(text_column).alias("text"))
    return stored(rows.mapInArrow(index, INDEX_SCHEMA), "positional-index")


class Queries:
    """A block of query windows as term numbers; -1 fills those that are shorter."""

    def __init__(self, windows: list[tuple[str, list[bytes]]]) -> None:
        self.terms = Numbering()
        self.items = [item for item, _ in windows]
        width = max((len(w) for _, w in windows), default=1)
        self.windows = np.full((len(windows), width), -1, np.int64)
        for row, (_, words) in enumerate(windows):
            self.windows[row, : len(words)] = self.terms.of(words)
        self.lengths = (self.windows >= 0).sum(axis=1)


def query_blocks(items: DataFrame, window_words: int, id_column: str, text_column: str) -> Iterator[Queries]:
    """All windows of all items, a bounded number at a time. An item of fewer
    words than a window is one window."""
    block: list[tuple[str, list[bytes]]] = []
    rows = items.select(F.coalesce(F.col(id_column).cast("string"), F.lit("")).alias("item"), text_bytes(text_column).alias("text"))
    for row in rows.toLocalIterator():
        words = words_of(bytes(row["text"]))
        for start in range(max(1, len(words) - window_words + 1) if words else 0):
            block.append((row["item"], words[start: start + window_words]))
            if len(block) * window_words >= BLOCK_WORDS:
                yield Queries(block)
                block = []
    yield Queries(block)


class Part:
    """One part of the index, reduced to the terms of a block of queries."""

    def __init__(self, row: dict, queries: Queries) -> None:
        counts = _from_planes(row["frequencies"])
        ends = np.cumsum(counts)
        terms = row["terms"].split(b" ") if len(counts) else []
        wanted = np.fromiter((queries.terms.get(t, -1) for t in terms), np.int64, len(terms))
        positions = np.cumsum(_from_planes(row["postings"]).astype(np.uint32), dtype=np.uint32).astype(np.int64)
        here = np.flatnonzero(wanted >= 0)
        here = here[np.argsort(wanted[here])]
        n_terms = len(queries.terms)
        self.count = np.zeros(n_terms + 1, np.int64)
        self.count[wanted[here]] = counts[here]
        self.first = np.cumsum(self.count) - self.count
        self.positions = gather_runs(ends[here] - counts[here], counts[here], positions)
        self.keyed = np.repeat(np.arange(n_terms + 1), self.count) << 32 | self.positions

    def next_at(self, term: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The first position of each term at or after each place; -1 if there is none."""
        at = np.searchsorted(self.keyed, term << 32 | np.maximum(place, 0))
        hit = np.minimum(at, len(self.keyed) - 1)
        return np.where((at < len(self.keyed)) & (self.keyed[hit] >> 32 == term), self.keyed[hit] & 0xFFFFFFFF, -1)

    def search(self, queries: Queries, within: int | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number of the window, first position and length in words of each match."""
        frequency = np.where(queries.windows >= 0, self.count[queries.windows], np.iinfo(np.int64).max)
        possible = np.flatnonzero((frequency.min(axis=1) > 0) & (queries.lengths > 0))
        rare_first = np.argsort(frequency[possible], axis=1, kind="stable")
        anchors = frequency[possible].min(axis=1)
        found = []
        share = np.cumsum(anchors) // CANDIDATES_AT_ONCE
        for group in np.split(np.arange(len(possible)), np.flatnonzero(np.diff(share)) + 1):
            if len(group):
                search = self._phrases if within is None else self._near
                found.append(search(queries, possible[group], rare_first[group], anchors[group], within))
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3

    def _anchored(self, queries, window, order, anchors):
        rarest = queries.windows[window, order[:, 0]]
        return np.repeat(np.arange(len(window)), anchors), gather_runs(self.first[rarest], anchors, self.positions)

    def _phrases(self, queries, window, order, anchors, _):
        row, place = self._anchored(queries, window, order, anchors)
        start = place - order[row, 0]
        for column in range(1, order.shape[1]):
            offset = order[row, column]
            term = queries.windows[window[row], offset]
            kept = (term < 0) | (self.next_at(term, start + offset) == start + offset)
            row, start = row[kept], start[kept]
        return window[row], start, queries.lengths[window[row]]

    def _near(self, queries, window, order, anchors, within):
        row, place = self._anchored(queries, window, order, anchors)
        # The span starts at any of the `within` places up to the anchor.
        row = np.repeat(row, within)
        start = np.repeat(place, within) - np.tile(np.arange(within), len(place))
        first, last = np.repeat(place, within), np.repeat(place, within)
        for column in range(order.shape[1]):
            term = queries.windows[window[row], order[row, column]]
            at = np.where(term < 0, first, self.next_at(term, start))
            kept = (term < 0) | ((at >= start) & (at < start + within))
            row, start, first, last = row[kept], start[kept], np.minimum(first, at)[kept], np.maximum(last, at)[kept]
        return window[row], first, last - first + 1


def search_index(index: DataFrame, items: DataFrame, window_words: int, within: int | None = None,
                 id_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """The documents with their hits: `id`, `row_key`, `n_words`, `hits` (numbers of
    the words inside any match) and `items` (sorted ids, as text, of what occurs).

    Matches are exact windows of `window_words` words or, with `within`, places
    where all terms of a window lie within that many words. The index must have
    been built with a gap of at least that size.
    """

    def matches(queries: Queries):
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    window, start, length = Part(row, queries).search(queries, within)
                    starts, sizes = np.array(row["starts"]), np.array(row["n_words"])
                    covered = np.unique(gather_runs(start, length, np.arange(starts[-1] + sizes[-1] + 1)))
                    doc = np.searchsorted(starts, start, "right") - 1
                    hits: dict[int, list] = {d: [[], set()] for d in range(len(starts))}
                    for d, place in zip((np.searchsorted(starts, covered, "right") - 1).tolist(), covered.tolist()):
                        hits[d][0].append(place - row["starts"][d])
                    for d, w in set(zip(doc.tolist(), window.tolist())):
                        hits[d][1].add(queries.items[w])
                    yield pa.RecordBatch.from_arrays([
                        pa.array(row["ids"], pa.int64()), pa.array(row["row_keys"], pa.string()),
                        pa.array(row["n_words"], pa.int64()),
                        pa.array([h for h, _ in hits.values()], pa.list_(pa.int32())),
                        pa.array([sorted(i) for _, i in hits.values()], pa.list_(pa.string())),
                    ], ["id", "row_key", "n_words", "hits", "items"])

        return index.mapInArrow(search, "id long, row_key string, n_words long, hits array<int>, items array<string>")

    found = None
    for block in query_blocks(items, window_words, id_column, text_column):
        found = matches(block) if found is None else found.unionByName(matches(block))
    together = lambda name: F.array_sort(F.array_distinct(F.flatten(F.collect_list(name)))).alias(name)
    return found.groupBy("id", "row_key", "n_words").agg(together("hits"), together("items"))


def _text_report(docs: DataFrame, benchmark: DataFrame, window_words: int, least_share: float, id_column: str, text_column: str) -> DataFrame:
    """The report on each different document, by its `row_key`."""
    found = search_index(build_index(docs, window_words, id_column, text_column), benchmark, window_words)
    n_hit = F.size("hits").cast("long")
    return found.select(
        "row_key", "n_words", n_hit.alias("n_hit"), "items",
        ((n_hit > 0) & (n_hit >= F.ceil(F.lit(str(least_share)).cast("decimal(10,6)") * F.col("n_words")))).alias("contaminated"))


def contamination_report(docs: DataFrame, benchmark: DataFrame, window_words: int, least_share: float,
                         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For each document, how many of its words lie in benchmark passages
    (`n_hit` of `n_words`), which `items` occur, and whether at least
    `least_share` of its words are hit (`contaminated`). Repeated rows each get theirs."""
    report = _text_report(docs, benchmark, window_words, least_share, id_column, text_column)
    return docs.select(F.col(id_column), row_key(id_column, text_column).alias("row_key")).join(report, "row_key").select(
        id_column, "row_key", *report.columns[1:])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window_words: int, least_share: float,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents that are not contaminated, as they were."""
    report = _text_report(docs, benchmark, window_words, least_share, id_column, text_column)
    bad = stored(report.where("contaminated").select(F.col("row_key").alias("__row")).distinct(), "contaminated")
    return docs.withColumn("__row", row_key(id_column, text_column)).join(bad, "__row", "left_anti").select(*docs.columns)
