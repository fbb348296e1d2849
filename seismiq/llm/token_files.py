"""Files of token ids, compressed by pair replacement.

A shard file holds the ids of some documents, each closed by an end id. Frequent
pairs of neighbouring symbols are replaced by new symbols, again and again; the
file keeps these rules and the number of ids that each new symbol stands for. A
symbol never reaches over the end of a document, so any document, and any range
of ids in it, can be decoded without the rest of the shard.

Shards follow ascending document ids; documents without an id come first. Nulls
and empty texts have only the end id. A shard ends after `SHARD_TOKENS` ids, or
with the document that passes them.
"""

from __future__ import annotations

import codecs
import os
import struct
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from seismiq.llm.common import Numbering, gather_runs, stored, text_bytes
from seismiq.session import work_folder

END_ID = 2
SHARD_TOKENS = 4_000_000
#: A rule takes 16 bytes of a file, and each time it is used saves two or more.
LEAST_PAIRS = 9
#: Slots, as a power of two, in which pairs are counted and found again.
SLOT_BITS = 20
#: Words whose ids a worker remembers before it starts afresh.
REMEMBERED_WORDS = 1_000_000

MAGIC = b"PAIRTOK1"
#: Partition, number of the shard in it, documents, rules, symbols, bytes a symbol.
HEADER = struct.Struct("<8s6q")


def default_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordTokenizer:
    """Encodes each different word of the texts once.

    The tokenizer treats the stretches between white space separately, and
    lower-cases them. Only its special tokens tell case apart, so texts that may
    hold one are left as they are. Words of common lower-case characters, which it
    would not normalise, are cut here and go to its merge model many at a time; the
    model closes each part with an id that ends a word. Others go to it one by one.
    """

    #: How the tokenizer cuts a stretch.
    PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
    #: Characters other than ASCII capitals, Latin-1 small letters and signs, and common punctuation.
    UNCOMMON = regex.compile("[^!-@\\[-~\u00a1-\u00ac\u00ae-\u00bf\u00df-\u00ff\u2010-\u2027\u20ac]|<\\|")
    #: Characters that need no such look.
    PLAIN = bytes(c for c in range(0x21, 0x7F) if not 65 <= c <= 90 and c != ord("<"))
    #: The merge model reads bytes as characters: those that print stand for
    #: themselves, the others for characters from 256 on, in order.
    PRINTS = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    CHARACTERS = {b: chr(256 + n) for n, b in enumerate(sorted({*range(256)} - PRINTS))}

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.merges = Tokenizer(self.tokenizer.model)
        self.merges.pre_tokenizer = WhitespaceSplit()
        self.characters = "".join(chr(b) if chr(b).isspace() else self.CHARACTERS.get(b, chr(b)) for b in range(128)) + \
            "".join(self.CHARACTERS.get(b, chr(b)) for b in range(128, 256))
        vocabulary = self.tokenizer.get_vocab()
        self.ends_part = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_part[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.forget()

    def forget(self) -> None:
        self.words = Numbering()
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        if len(self.words) > REMEMBERED_WORDS:
            self.forget()
        parts = [self.words.of((t if b"<|" in t else t.lower()).split()) for t in texts]
        lengths, ids = self._encode_words(list(islice(self.words, len(self.lengths), None)))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, ids])
        return [gather_runs(self.starts[p], self.lengths[p], self.ids) for p in parts]

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The number of ids of each word, and all ids in order."""
        texts = [w.decode("utf-8", "replace") for w in words]
        odd = [k for k, w in enumerate(words) if w.translate(None, self.PLAIN) and self.UNCOMMON.search(texts[k])]
        others = self.tokenizer.encode_batch_fast([texts[k] for k in odd], add_special_tokens=False)
        for k in odd:
            texts[k] = ""
        cut = self.PARTS.sub(r"\g<0> ", "\n".join(texts))
        counts = np.array([line.count(" ") for line in cut.split("\n")][: len(texts)], np.int64)
        if not cut.isascii():
            cut, _ = codecs.charmap_decode(cut.encode(), "strict", self.characters)
        ids = np.array(self.merges.encode_batch_fast([cut])[0].ids, np.int32)
        part_ends = np.append(0, np.flatnonzero(self.ends_part[ids]) + 1)
        starts = part_ends[np.cumsum(counts) - counts]
        lengths = part_ends[np.cumsum(counts)] - starts
        found = [e.ids for e in others]
        starts[odd] = len(ids) + np.cumsum([0, *map(len, found)])[:-1]
        lengths[odd] = [*map(len, found)]
        ids = np.concatenate([ids, np.fromiter(chain.from_iterable(found), np.int32)])
        return lengths, gather_runs(starts, lengths, ids)


@cache
def load_tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def frequent_pairs(pairs: np.ndarray, slots: np.ndarray, least: int) -> np.ndarray:
    """The pairs that occur at least so often, the rarest first."""
    # Pairs are counted in their slots first; those in slots below the limit are rare for sure.
    ordered = np.sort(pairs[(np.bincount(slots, minlength=1 << SLOT_BITS) >= least)[slots]])
    starts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(ordered) else np.zeros(0, np.int64)
    counts = np.diff(starts, append=len(ordered))
    order = np.argsort(counts, kind="stable")
    return ordered[starts[order[counts[order] >= least]]]


def slots_of(pairs: np.ndarray) -> np.ndarray:
    return (pairs * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - SLOT_BITS)).astype(np.int32)


def replace_pairs(symbols: np.ndarray, closes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Replace pairs within documents until none pays for its rule.

    `closes` marks the last symbol of each document. Returns both for the shorter
    sequence, and the rules: row k holds what the k-th new symbol stands for.

    A round replaces all pairs above a limit at once, and the limit falls from round to
    round. Where two overlap, the more frequent one goes first; the next round finds
    what is left. While all symbols fit two bytes, a rule that would make them wider
    never pays, so the most frequent pairs get the last of these.
    """
    symbols, next_symbol = symbols.astype(np.uint32), int(symbols.max(initial=0)) + 1
    room = (1 << 16) - next_symbol if next_symbol < 1 << 16 else 1 << 31
    rules, least = [np.zeros((0, 2), np.int64)], max(LEAST_PAIRS, len(symbols) >> 10)
    while len(symbols) > 1 and room:
        pairs = symbols[:-1].astype(np.uint64) << np.uint64(32) | symbols[1:]
        inside = np.flatnonzero(~closes[:-1])
        pairs = pairs[inside]
        slots = slots_of(pairs)
        chosen = frequent_pairs(pairs, slots, least)
        if not len(chosen) and least == LEAST_PAIRS:
            break
        least = max(LEAST_PAIRS, least // 8)
        # Pairs that share a slot wait for a later round, the rarer for the more frequent.
        chosen = chosen[-room:]
        table = np.full(1 << SLOT_BITS, -1, np.int32)
        table[slots_of(chosen)] = np.arange(len(chosen))
        chosen = chosen[table[slots_of(chosen)] == np.arange(len(chosen))]
        if not len(chosen):
            continue
        table[slots_of(chosen)] = np.arange(len(chosen))
        rank = table[slots]
        found = np.flatnonzero(rank >= 0)
        found = found[chosen[rank[found]] == pairs[found]]
        at, rank = inside[found], rank[found]
        # Of two that overlap, the more frequent one stays; of equal ones, those at even places.
        touching = at[1:] == at[:-1] + 1
        first = (rank[:-1] > rank[1:]) | (rank[:-1] == rank[1:]) & (at[:-1] % 2 == 0)
        stays = np.append(True, ~(touching & first)) & np.append(~(touching & ~first), True)
        at, rank = at[stays], rank[stays]
        symbols[at] = next_symbol + rank
        closes[at] = closes[at + 1]
        kept = np.ones(len(symbols), bool)
        kept[at + 1] = False
        symbols, closes = symbols[kept], closes[kept]
        rules.append(np.stack([chosen >> np.uint64(32), chosen & np.uint64(0xFFFFFFFF)], axis=1).astype(np.int64))
        next_symbol, room = next_symbol + len(chosen), room - len(chosen)
    return symbols, closes, np.concatenate(rules)


def write_shard(partition: int, number: int, doc_ids: list[int | None], docs: list[np.ndarray]) -> bytes:
    tokens = np.array([len(d) for d in docs], np.int64)
    all_ids = np.concatenate(docs)
    first_new = int(all_ids.max()) + 1
    closes = np.zeros(len(all_ids), bool)
    closes[np.cumsum(tokens) - 1] = True
    symbols, closes, rules = replace_pairs(all_ids, closes)
    lengths = np.ones(first_new + len(rules), np.int64)
    for k, (a, b) in enumerate(rules.tolist(), first_new):
        lengths[k] = lengths[a] + lengths[b]
    width = 2 if first_new + len(rules) <= 1 << 16 else 4
    return b"".join([
        HEADER.pack(MAGIC, partition, number, len(docs), len(rules), len(symbols), width), struct.pack("<q", first_new),
        np.array([i is not None for i in doc_ids], np.uint8).tobytes(), np.array([i or 0 for i in doc_ids], "<i8").tobytes(),
        tokens.astype("<i8").tobytes(), np.diff(np.flatnonzero(closes), prepend=-1).astype("<i8").tobytes(),
        rules.astype("<u4").tobytes(), lengths[first_new:].astype("<i8").tobytes(), symbols.astype(f"<u{width}").tobytes(),
    ])


class Shard:
    """A shard file, decoded only where asked."""

    def __init__(self, data: bytes) -> None:
        magic, self.partition, self.number, n_docs, n_rules, n_symbols, width = HEADER.unpack_from(data)
        if magic != MAGIC:
            raise ValueError("not a token file")
        self.first_new, = struct.unpack_from("<q", data, HEADER.size)
        at = HEADER.size + 8

        def read(kind: str, n: int) -> np.ndarray:
            nonlocal at
            out = np.frombuffer(data, kind, n, at)
            at += out.nbytes
            return out

        has_id = read("u1", n_docs)
        self.doc_ids = [i if known else None for i, known in zip(read("<i8", n_docs).tolist(), has_id.tolist())]
        self.tokens = read("<i8", n_docs)
        self.symbol_ends = np.cumsum(read("<i8", n_docs))
        self.rules = read("<u4", 2 * n_rules).reshape(-1, 2)
        self.lengths = read("<i8", n_rules)
        self.symbols = read(f"<u{width}", n_symbols)

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        symbols = symbols.astype(np.int64)
        while len(new := np.flatnonzero(symbols >= self.first_new)):
            sizes = np.ones(len(symbols), np.int64)
            sizes[new] = 2
            out = np.repeat(symbols, sizes)
            left = (np.cumsum(sizes) - sizes)[new]
            out[left], out[left + 1] = self.rules[symbols[new] - self.first_new].T
            symbols = out
        return symbols

    def document(self, k: int, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Ids `start` to `stop` of the k-th document, decoding only what covers them."""
        stop = int(self.tokens[k]) if stop is None else min(stop, int(self.tokens[k]))
        part = self.symbols[self.symbol_ends[k - 1] if k else 0: self.symbol_ends[k]].astype(np.int64)
        sizes = np.ones(len(part), np.int64)
        new = part >= self.first_new
        sizes[new] = self.lengths[part[new] - self.first_new]
        ends = np.cumsum(sizes)
        a, b = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop) + 1
        skipped = int(ends[a - 1]) if a else 0
        return self.expand(part[a:b])[start - skipped: stop - skipped]


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str | None = None,
                      id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode all texts and write them as shard files to `path`, in ascending id order."""
    tokenizer_path = tokenizer_file or default_tokenizer()

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition, number = TaskContext.get().partitionId(), 0
        ids, tokens, size = [], [], 0

        def file() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([write_shard(partition, number, ids, tokens)], pa.binary())], ["shard"])

        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                ids.extend(part.column(0).to_pylist())
                encoded = load_tokenizer(tokenizer_path).encode(part.column(1).to_pylist())
                tokens.extend(np.append(e, np.int32(END_ID)) for e in encoded)
                size += sum(len(e) + 1 for e in encoded)
                if size >= SHARD_TOKENS:
                    yield file()
                    ids, tokens, size, number = [], [], 0, number + 1
        if ids:
            yield file()

    ordered = docs.select(F.col(id_column).cast("long").alias("id"), text_bytes(text_column).alias("text")) \
        .repartitionByRange("id").sortWithinPartitions("id")
    # A string column is written as the bytes it holds, on any file system that
    # Spark knows; with one row a file, that is a shard and a line end.
    ordered.mapInArrow(shards, "shard binary").select(F.col("shard").cast("string")).write.option("maxRecordsPerFile", 1).text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document, from its file: its id, place in the files, number and checksum of its ids."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0):
                shard = Shard(data.as_py())
                ids = shard.expand(shard.symbols).astype("<u4")
                ends = np.cumsum(shard.tokens)
                n = len(ends)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(n, shard.partition)), pa.array(np.full(n, shard.number)), pa.array(shard.doc_ids, pa.int64()),
                    pa.array(ends - shard.tokens), pa.array(shard.tokens),
                    pa.array([zlib.crc32(ids[b - k: b].tobytes()) for b, k in zip(ends.tolist(), shard.tokens.tolist())], pa.int64()),
                ], ["partition", "shard", "id", "start", "n_tokens", "ids_crc32"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInArrow(
        documents, "partition long, shard long, id long, start long, n_tokens long, ids_crc32 long")


def token_report(docs: DataFrame, path: str | None = None, tokenizer_file: str | None = None,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Write the files and report on each document from what they hold: where its
    ids start among all ids, how many there are, and their checksum."""
    path = path or work_folder(docs.sparkSession, "token-files")
    write_token_files(docs, path, tokenizer_file, id_column, text_column)
    rows = stored(read_token_files(docs.sparkSession, path), "token-report")
    shards = rows.groupBy("partition", "shard").agg(F.sum("n_tokens").alias("n"))
    in_order = W.partitionBy("partition").orderBy("shard")
    # As many rows as there are partitions.
    partitions = rows.groupBy("partition").agg(F.sum("n_tokens").alias("n")).select(
        "partition", (F.sum("n").over(W.orderBy("partition")) - F.col("n")).alias("before"))
    starts = shards.withColumn("earlier", F.sum("n").over(in_order) - F.col("n")).join(partitions, "partition")
    return rows.join(starts.drop("n"), ["partition", "shard"]).select(
        F.col("id").alias(id_column), (F.col("before") + F.col("earlier") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")
