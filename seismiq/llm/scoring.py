"""Scoring documents with an n-gram language model of the corpus itself.

The text is read once, in parts of some megabytes. A part sends each shard of the
model the distinct word pairs that belong there, with their counts in the
documents to learn from. A shard adds up the counts of all parts, builds its trie
from them, and answers each part with the probabilities of the pairs it sent. So
neither the model nor its vocabulary is ever in one place, and a frequent word
costs one message for each part.

Nulls and empty texts consist of the end token alone. Repeated rows are scored,
and learned from, each for itself. With nothing to learn from, every token is as
likely as the unknown one.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismiq.llm.common import Numbering, stored, text_bytes
from seismiq.llm.ngram_trie import Trie, restore

PART_BYTES = 32 << 20
#: Text for each shard of the model, so that shards stay alike as the corpus grows.
SHARD_BYTES = 16 << 20
#: Pairs of a shard that wait to be added up.
PAIRS_AT_ONCE = 4 << 20
#: White space never occurs in a word, so these cannot be mistaken for one.
BEGIN, END = b" ", b"\n"

PARTS = ("part string, shard int, ids array<long>, learned array<boolean>, n_tokens array<long>, tokens binary, "
         "hashes binary, contexts binary, fanout binary, words binary, counts binary")


class Part:
    """The tokens of some documents and their distinct pairs, in the order in which
    the shards hold them."""

    def __init__(self, hashes: np.ndarray, tokens: np.ndarray, n_tokens: np.ndarray, shards: int) -> None:
        """`hashes` are those of the part's words; the first is BEGIN, the second END."""
        shard = (hashes % np.uint64(shards)).astype(np.int64)
        self.order = np.lexsort((hashes, shard))
        rank = np.empty(len(hashes), np.int64)
        rank[self.order] = np.arange(len(hashes))
        before = np.concatenate([[0], tokens[:-1]])
        before[np.cumsum(n_tokens) - n_tokens] = 0
        self.context = rank[before]
        self.token_rank = rank[tokens]
        pairs = self.context.astype(np.uint64) << np.uint64(32) | (hashes >> np.uint64(32))[tokens]
        self.pairs, self.pair_of = np.unique(pairs, return_inverse=True)
        self.context_shard = shard[self.order]


def _bytes(a: np.ndarray) -> bytes:
    return np.ascontiguousarray(a).tobytes()


def read_parts(docs: DataFrame, learned: Column, shards: int, id_column: str, text_column: str) -> DataFrame:
    """For each part one row with its tokens (shard -1) and one for each shard."""
    schema = pa.schema([
        ("part", pa.string()), ("shard", pa.int32()), ("ids", pa.list_(pa.int64())), ("learned", pa.list_(pa.bool_())),
        ("n_tokens", pa.list_(pa.int64())), *((c, pa.binary()) for c in ("tokens", "hashes", "contexts", "fanout", "words", "counts"))])

    def part(name: str, ids: list, learns: list[bool], texts: list[np.ndarray], vocabulary: Numbering) -> pa.RecordBatch:
        hashes = np.fromiter((xxhash.xxh64_intdigest(w) for w in vocabulary), np.uint64, len(vocabulary))
        tokens, n_tokens = np.concatenate(texts), np.array([len(t) for t in texts], np.int64)
        p = Part(hashes, tokens, n_tokens, shards)
        counts = np.bincount(p.pair_of, np.repeat(np.array(learns, float), n_tokens), len(p.pairs)).astype("<u4")
        rows = [{"part": name, "shard": -1, "ids": ids, "learned": learns, "n_tokens": n_tokens.tolist(),
                 "tokens": _bytes(tokens.astype("<u4")), "hashes": _bytes(hashes)}]
        fanout = np.bincount((p.pairs >> np.uint64(32)).astype(np.int64), minlength=len(hashes))
        context_ends = np.searchsorted(p.context_shard, np.arange(shards), "right")
        pair_ends = np.concatenate([[0], np.cumsum(fanout)])[context_ends]
        a = i = 0
        for k, (b, j) in enumerate(zip(context_ends.tolist(), pair_ends.tolist())):
            if b > a:
                rows.append({"part": name, "shard": k, "contexts": _bytes(hashes[p.order[a:b]]), "fanout": _bytes(fanout[a:b].astype("<u4")),
                             "words": _bytes(p.pairs[i:j].astype("<u4")), "counts": _bytes(counts[i:j])})
            a, i = b, j
        return pa.RecordBatch.from_pylist(rows, schema=schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def fresh() -> tuple:
            vocabulary = Numbering()
            vocabulary.of([BEGIN, END])
            return [], [], [], vocabulary, 0

        (ids, learns, texts, vocabulary, size), number = fresh(), 0
        for batch in batches:
            for i, learn, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                text = text.as_py()
                ids.append(i)
                learns.append(learn)
                texts.append(vocabulary.of([*text.lower().split(), END]).astype(np.int32))
                size += len(text) + 1
                if size >= PART_BYTES:
                    yield part(f"{TaskContext.get().partitionId()}-{number}", ids, learns, texts, vocabulary)
                    (ids, learns, texts, vocabulary, size), number = fresh(), number + 1
        if ids:
            yield part(f"{TaskContext.get().partitionId()}-{number}", ids, learns, texts, vocabulary)

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(learned, F.lit(False)).alias("learned"),
                       text_bytes(text_column).alias("text"))
    return stored(rows.mapInArrow(read, PARTS), "text-parts")


def add_up(messages: list[tuple]) -> tuple:
    """Several messages as one with the learned pairs only: contexts in order, how many
    words follow each, those words in order, and their counts."""
    contexts, fanout, words, counts = zip(*messages)
    known = np.unique(np.concatenate(contexts))
    number = np.concatenate([np.repeat(np.searchsorted(known, c), f) for c, f in zip(contexts, fanout)]).astype(np.uint64)
    counts = np.concatenate(counts).astype(np.int64)
    learned = np.flatnonzero(counts)
    keys = (number << np.uint64(32) | np.concatenate(words))[learned]
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    totals = np.add.reduceat(counts[learned][order], first) if len(keys) else counts[:0]
    seen, kinds = np.unique((keys[first] >> np.uint64(32)).astype(np.int64), return_counts=True)
    return known[seen], kinds, keys[first].astype(np.uint32), totals


def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build one shard's trie from the messages of all parts and answer each.

    Messages wait in a temporary file meanwhile; memory holds the distinct pairs.
    """
    def read(batch: pa.RecordBatch) -> Iterator[tuple]:
        kinds = {"contexts": np.uint64, "fanout": "<u4", "words": "<u4", "counts": "<u4"}
        for k in range(batch.num_rows):
            yield tuple(np.frombuffer(batch.column(c)[k].as_buffer(), kind) for c, kind in kinds.items())

    with tempfile.TemporaryFile() as file:
        writer, sums, waiting = None, [], 0
        for batch in batches:
            writer = writer or pa.ipc.new_stream(file, batch.schema)
            writer.write_batch(batch)
            for message in read(batch):
                sums.append(message)
                waiting += len(message[2])
                if waiting > max(PAIRS_AT_ONCE, 2 * len(sums[0][2])):
                    sums, waiting = [add_up(sums)], 0
        writer.close()
        contexts, kinds, words, counts = add_up(sums)
        trie = Trie(contexts, kinds, words, counts)
        n_words = int((contexts != np.uint64(xxhash.xxh64_intdigest(BEGIN))).sum())
        del sums, contexts, kinds, words, counts
        file.seek(0)
        for batch in pa.ipc.open_stream(file):
            out: dict[str, list] = {k: [] for k in ("totals", "weights", "shares")}
            for c, f, w, _ in read(batch):
                i, total, weight = trie.of_contexts(c)
                for name, values in zip(out, (total, weight, trie.of_words(i, f, w))):
                    out[name].append(_bytes(values))
            yield pa.RecordBatch.from_pydict({
                "part": batch.column("part"), "shard": batch.column("shard"), "kinds": pa.array([n_words] * batch.num_rows, pa.int64()),
                **{k: pa.array(v, pa.binary()) for k, v in out.items()}})


def score_documents(docs: DataFrame, learned: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every document with a model of those for which `learned` holds.

    Returns the id, `learned`, `n_tokens` (words and the end), `n_known` (of tokens
    seen in the learned documents), `train_tokens`, and the log10 probability of
    the text by single words (`base_score`) and by the n-gram model (`score`).
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length(text_bytes(text_column)))).first()[0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // SHARD_BYTES))
    parts = read_parts(docs, learned, shards, id_column, text_column)
    texts = parts.where("shard = -1").select("part", "ids", "learned", "n_tokens", "tokens", "hashes")
    answers = stored(
        parts.where("shard >= 0").select("part", "shard", "contexts", "fanout", "words", "counts").groupBy("shard")
        .applyInArrow(answer, "part string, shard int, kinds long, totals binary, weights binary, shares binary"), "model-answers")
    sizes = texts.select(F.explode(F.arrays_zip("learned", "n_tokens")).alias("d")).where("d.learned").agg(
        F.sum("d.n_tokens").alias("tokens"), F.count(F.lit(1)).alias("ends")).first()
    n_tokens, ends = sizes["tokens"] or 0, sizes["ends"]
    per_shard = answers.groupBy("shard").agg(F.max("kinds").alias("kinds"))
    kinds = (per_shard.agg(F.sum("kinds")).first()[0] or 0) + (ends > 0)

    def score(text: pa.Table, replies: pa.Table) -> pa.Table:
        text, replies = text.to_pylist()[0], replies.sort_by("shard")
        whole = lambda name, kind: np.concatenate([np.frombuffer(b, kind) for b in replies[name].to_pylist()])
        sizes, tokens = np.array(text["n_tokens"], np.int64), np.frombuffer(text["tokens"], "<u4").astype(np.int64)
        part = Part(np.frombuffer(text["hashes"], np.uint64), tokens, sizes, shards)
        count = whole("totals", np.int64)[part.token_rank]
        count[tokens == 1] = ends
        single = (count + 0.5) / (n_tokens + 0.5 * (kinds + 1))
        chance = restore(whole("shares", np.uint8))[part.pair_of] + restore(whole("weights", np.uint8))[part.context] * single
        ends_at = np.cumsum(sizes)
        total = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[np.concatenate([[0], ends_at])])
        return pa.table({
            "id": pa.array(text["ids"], pa.int64()), "learned": pa.array(text["learned"], pa.bool_()), "n_tokens": sizes,
            "n_known": total((count > 0).astype(np.int64)), "train_tokens": np.full(len(sizes), n_tokens, np.int64),
            "base_score": total(np.log10(single)), "score": total(np.log10(np.minimum(chance, 1.0)))})

    scored = texts.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(
        score, "id long, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    return scored.withColumnRenamed("id", id_column)
