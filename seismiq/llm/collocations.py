"""Phrases whose words occur together far more often than they would by chance.

The corpus is a weighted graph: its nodes are phrases, and an edge leads from a phrase
to one that is a word longer. Texts fall into pieces at punctuation. From each word
on, only the longest phrase within the piece is counted, so every word gives one edge.
A shorter phrase is a node that these edges pass through: its count is the flow into
longer phrases plus the pieces that end with it. The empty phrase gets the number
of all words.

Where all of a phrase's flow goes on by one edge, or came by one, the node lies on an
unbranched path; the path is kept as its longest phrase, and its nodes are dropped.

Two neighbouring words that are rare as a pair are in no frequent phrase, so a piece
may as well end between them. A table of fixed size tells most of them apart: pairs
share its slots, so a slot below the limit means a rare pair for sure. Counts of
frequent phrases stay exact, whatever the table misses.

Null texts count as empty, null languages as `und`. Repeated rows count again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W
from xxhash import xxh3_64_intdigest

from seismiq.llm.common import Numbering, stored, text_bytes

SPLITS = b".,;:!?\n\v\f\r"
#: A byte that no UTF-8 text holds ends a piece.
PIECE_END = b"\xff"
MARKED = bytes(0xFF if b in SPLITS else 0x20 if b == 9 else b for b in range(256))
#: Slots that count pairs of words (a power of two), and how many travel in a row.
PAIR_SLOTS, ROW_SLOTS = 1 << 23, 1 << 16
#: Text that is split, and words that are counted, at a time.
SLICE_BYTES, BLOCK_WORDS = 1 << 22, 1 << 21
#: Different words that a task remembers.
REMEMBERED_WORDS = 1_000_000


class WordBlocks:
    """Numbers the words of one language in blocks; 0 marks the end of a piece."""

    def __init__(self) -> None:
        self.words = Numbering({PIECE_END: 0})
        self.hashes = np.zeros(1, np.uint64)
        self.parts: list[np.ndarray] = []
        self.size = 0

    def add(self, text: bytes) -> None:
        text, start = text.lower().translate(MARKED), 0
        while start < len(text):  # long texts are split a slice at a time, between words
            end = start + SLICE_BYTES
            if end < len(text):
                places = [p for p in (text.find(b" ", end), text.find(PIECE_END, end)) if p >= 0]
                end = min(places, default=len(text))
            ids = self.words.of(text[start:end].replace(PIECE_END, b" \xff ").split(b" "))
            start = end
            self.parts.append(ids)
            self.size += len(ids)
        self.parts.append(np.zeros(1, np.int64))

    def take(self) -> np.ndarray:
        """The numbers of all words so far. Empty stretches between blanks are no words."""
        ids = np.concatenate([*self.parts, np.zeros(1, np.int64)])
        self.parts, self.size = [], 0
        new = [xxh3_64_intdigest(w) for w in list(self.words)[len(self.hashes):]]
        self.hashes = np.concatenate([self.hashes, np.array(new, np.uint64)])
        return ids[ids != self.words[b""]]

    def pair_slots(self, ids: np.ndarray, lang: str, slots: int) -> np.ndarray:
        """The slot of each word with the next one."""
        mixed = self.hashes[ids[:-1]] * np.uint64(0x9E3779B97F4A7C15) + self.hashes[ids[1:]]
        mixed = (mixed ^ np.uint64(xxh3_64_intdigest(lang.encode()))) * np.uint64(0xC2B2AE3D27D4EB4F)
        return (mixed >> np.uint64(65 - slots.bit_length())).astype(np.int64)


def word_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, WordBlocks]]:
    """Languages with texts to count, each time that there are enough, and all at the end."""
    by_lang: dict[str, WordBlocks] = {}
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            block = by_lang.setdefault(lang, WordBlocks())
            block.add(text.as_py())
            if block.size >= BLOCK_WORDS:
                yield lang, block
                if len(block.words) > REMEMBERED_WORDS:
                    del by_lang[lang]
    yield from ((lang, block) for lang, block in by_lang.items() if block.size)


def frequent_slots(texts: DataFrame, least: int, slots: int) -> np.ndarray:
    """For each slot, whether the pairs in it occur at least so often together."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(slots, np.uint32)
        for lang, block in word_blocks(batches):
            ids = block.take()
            pairs = block.pair_slots(ids, lang, slots)[(ids[:-1] > 0) & (ids[1:] > 0)]
            counts += np.bincount(pairs, minlength=slots).astype(np.uint32)
        if counts.any():
            # Counts beyond the limit need not be told apart.
            rows = np.minimum(counts, least).astype(np.uint32 if least > 255 else np.uint8).reshape(-1, ROW_SLOTS)
            yield pa.RecordBatch.from_arrays([pa.array(range(len(rows)), pa.int32()), pa.array([r.tobytes() for r in rows])], ["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                counts = np.frombuffer(counts.as_py(), np.uint32 if least > 255 else np.uint8)
                sums[part] = np.minimum(sums.get(part, 0) + counts.astype(np.int64), least)
        full = [np.packbits(s >= least).tobytes() for s in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int32()), pa.array(full, pa.binary())], ["part", "full"])

    parts = texts.mapInArrow(count, "part int, counts binary").repartition("part").mapInArrow(add, "part int, full binary")
    full = np.zeros((slots // ROW_SLOTS, ROW_SLOTS // 8), np.uint8)
    for row in parts.collect():  # a bit for each slot
        full[row.part] = np.frombuffer(row.full, np.uint8)
    return full.ravel()


def longest_phrases(texts: DataFrame, full: np.ndarray, longest: int) -> DataFrame:
    """From each word on, the longest phrase of the piece: (lang, phrase, size, n)."""
    shared = texts.sparkSession.sparkContext.broadcast(full)

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, block in word_blocks(batches):
            ids = block.take()
            pairs = block.pair_slots(ids, lang, 8 * len(shared.value))
            joined = (ids[:-1] > 0) & (ids[1:] > 0) & (shared.value[pairs >> 3] >> (7 - (pairs & 7)) & 1).astype(bool)
            joined = np.concatenate([joined, np.zeros(longest, bool)])
            words = list(block.words)
            at = np.flatnonzero(ids > 0)
            number = ids[at]
            for size in range(1, longest + 1):
                # Phrases that cannot go on, or are as long as they may be, are counted here.
                going = joined[at + size - 1] if size < longest else np.zeros(len(at), bool)
                kinds, first, counts = np.unique(number[~going], return_index=True, return_counts=True)
                starts = at[~going][first]
                texts = [b" ".join([words[k] for k in row]) for row in ids[starts[:, None] + np.arange(size)].tolist()]
                yield pa.RecordBatch.from_arrays([
                    pa.array([lang] * len(kinds), pa.string()), pa.array(texts, pa.binary()).cast(pa.string()),
                    pa.array(np.full(len(kinds), size, np.int32)), pa.array(counts)], ["lang", "phrase", "size", "n"])
                at = at[going]
                if not len(at):
                    break
                _, number = np.unique(number[going] << 32 | ids[at + size], return_inverse=True)

    return texts.mapInArrow(phrases, "lang string, phrase string, size int, n long")


def phrase_counts(texts: DataFrame, longest: int, least: int, pair_slots: int = PAIR_SLOTS) -> DataFrame:
    """All phrases of up to `longest` words that occur at least so often, and the empty
    one: (lang, phrase, size, n)."""
    edges = longest_phrases(texts, frequent_slots(texts, least, pair_slots), longest)
    sizes = F.explode(F.sequence(F.lit(0), F.col("size")))
    flow = edges.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).select("lang", "phrase", "n", sizes.alias("size"))
    return flow.groupBy("lang", F.expr("substring_index(phrase, ' ', size)").alias("phrase"), "size").agg(
        F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("size") == 0))


def whole(column: Column | str) -> Column:
    return (F.col(column) if isinstance(column, str) else column).cast("decimal(19,0)")


def mine_collocations(docs: DataFrame, longest: int = 5, least: int = 100, top: int = 2000, covered_percent: int = 100,
                      pair_slots: int = PAIR_SLOTS, lang_column: str = "lang", text_column: str = "text") -> DataFrame:
    """The `top` phrases of each language by score.

    A phrase of 2 to `longest` words that occurs `a` times is cut in two, with counts
    `l` and `r`; among `n` words, it scores 1000 * a * n / (l * r), rounded down. Its
    worst cut counts, and the first of equally bad ones. Phrases are left out if a
    longer one that holds them occurs at least `covered_percent` as often.
    """
    texts = docs.select(F.coalesce(F.col(lang_column), F.lit("und")).alias("lang"), text_bytes(text_column).alias("text"))
    counts = stored(phrase_counts(texts, longest, least, pair_slots), "phrases")
    words = F.split("phrase", " ")
    long = counts.where("size > 1").withColumn("words", words)
    part = lambda start, size: F.array_join(F.slice("words", start, size), " ")

    k = F.col("k")
    cuts = long.select("lang", "phrase", F.col("n").alias("a"), "words", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", part(F.lit(1), k).alias("first"), part(k + 1, F.col("size") - k).alias("rest"))
    known = counts.where("size > 0")
    total = counts.where("size = 0").select("lang", F.col("n").alias("total"))
    scored = (
        cuts.join(known.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
        .join(known.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
        .join(total, "lang")
        .withColumns({"above": whole(F.col("a") * 1000) * whole("total"), "below": whole("l") * whole("r")})
        .withColumn("score", F.expr("above div below"))
        .groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "l", "r", "a", "total")).alias("cut"))
    )
    # A longer phrase that holds this one, and those between them, occur no more often
    # the longer they are; so those with one word more decide.
    within = long.where("size > 2").select("lang", F.col("n").alias("longer"), F.explode(
        F.array(part(F.lit(1), F.col("size") - 1), part(F.lit(2), F.col("size") - 1))).alias("phrase"))
    covering = within.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = scored.join(covering, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer") * 100 < F.col("cut.a") * covered_percent))
    ranked = W.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("cut.a"), "phrase")
    return kept.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "cut.a", "cut.l", "cut.r", F.col("cut.total").alias("n"), "cut.score")
