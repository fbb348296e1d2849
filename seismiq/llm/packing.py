"""Packing documents into training sequences of several context lengths.

Every document is closed by an end id. A document goes to the tier of the shortest
context that holds it, and each tier is packed into sequences of just that length.
What a long sequence has left is filled from the shorter tiers: whole documents
first, then the beginning of one that is cut there. So sequences are full, and no
padding is needed. Of a document longer than the longest context, whole sequences
are cut off, and the rest is routed like a document.

Each task packs the documents that it reads, and keeps no more than `POOL_TOKENS` of
them waiting. What does not fill a sequence at its end is gathered and packed
again in fewer tasks, so just one sequence of the whole corpus may stay short.

A null text counts as empty and has only the end id. Repeated rows are packed as
often as they come. Rows with a null id are packed too.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from seismiq.llm.common import stored, text_bytes
from seismiq.llm.token_files import END_ID, default_tokenizer, load_tokenizer

CONTEXTS = (512, 1024, 2048, 4096)
#: Tokens of one training step; all sequences of a step have the same length.
STEP_TOKENS = 1 << 20
#: Tokens that wait in a task for sequences that they fit.
POOL_TOKENS = 1 << 19
#: Tokens of the rest that one task packs again.
REST_TOKENS = 1 << 26

#: Rows of a few numbers that may be sent to every task.
SMALL_ROWS = 1_000_000

#: `context` is 0 for what is left to pack; `nth` counts the task's sequences of that context.
ROW = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("doc_tokens", pa.int64()), ("token_ids", pa.binary()), ("task", pa.int64()),
    ("context", pa.int32()), ("nth", pa.int64()), ("offset", pa.int32()),
])
ROW_DDL = "doc_id long, start long, doc_tokens long, token_ids binary, task long, context int, nth long, offset int"


class Packer:
    """Packs pieces of documents; `rows` are those placed so far."""

    def __init__(self, task: int, contexts: tuple[int, ...]) -> None:
        self.task, self.contexts = task, sorted(contexts)
        self.pool: list[tuple[int, int]] = []  # (length, number of the piece), in order
        self.pieces: dict[int, tuple] = {}
        self.number = self.waiting = 0
        self.sequences: dict[int, int] = defaultdict(int)
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, start: int, doc_tokens: int, ids: np.ndarray) -> None:
        longest = self.contexts[-1]
        whole = len(ids) - len(ids) % longest
        for k in range(0, whole, longest):
            self.place([(doc_id, start + k, doc_tokens, ids[k: k + longest])], longest)
        if whole < len(ids):
            self.wait((doc_id, start + whole, doc_tokens, ids[whole:]))

    def wait(self, piece: tuple) -> None:
        insort(self.pool, (len(piece[3]), self.number))
        self.pieces[self.number] = piece
        self.number += 1
        self.waiting += len(piece[3])

    def take(self, at: int) -> tuple:
        length, number = self.pool.pop(at)
        self.waiting -= length
        return self.pieces.pop(number)

    def place(self, pieces: list[tuple], context: int) -> None:
        offset = 0
        for doc_id, start, doc_tokens, ids in pieces:
            self.rows.append((doc_id, start, doc_tokens, ids.astype("<u4").tobytes(), self.task, context, self.sequences[context], offset))
            offset += len(ids)
        self.sequences[context] += bool(context)

    def pack(self, leave: int) -> None:
        """Fill sequences, those of the longest pieces first, until at most `leave` tokens wait."""
        while self.waiting > leave:
            context = next(c for c in self.contexts if c >= self.pool[-1][0])
            while context > self.waiting and context > self.contexts[0]:
                context = self.contexts[self.contexts.index(context) - 1]
            if context > self.waiting:
                return
            gap, chosen = context, []
            while gap:
                # The longest piece that fits, or else the shortest, cut.
                fits = bisect_right(self.pool, (gap, self.number)) - 1
                doc_id, start, doc_tokens, ids = self.take(max(fits, 0))
                if len(ids) > gap:
                    self.wait((doc_id, start + gap, doc_tokens, ids[gap:]))
                    ids = ids[:gap]
                chosen.append((doc_id, start, doc_tokens, ids))
                gap -= len(ids)
            self.place(chosen, context)

    def rest(self, last: bool) -> None:
        """Give out what fills no sequence: as the last, short one, or to be packed again."""
        left = [self.take(0) for _ in range(len(self.pool))]
        if last and left:
            total = sum(len(p[3]) for p in left)
            self.place(left, next(c for c in self.contexts if c >= total))
        else:
            for piece in left:
                self.place([piece], 0)

    def batch(self) -> pa.RecordBatch:
        rows, self.rows = self.rows, []
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), ROW)], schema=ROW)


def packed(pieces: DataFrame, contexts: tuple[int, ...], level: int, last: bool,
           read: Callable[[pa.RecordBatch], Iterator[tuple]]) -> DataFrame:
    """Pack each partition; `read` gives (id, start, tokens of the document, ids) of a batch's rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(level << 24 | TaskContext.get().partitionId(), contexts)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                for piece in read(batch.slice(at, 500)):
                    packer.add(*piece)
                    if packer.waiting > POOL_TOKENS:
                        packer.pack(POOL_TOKENS // 2)
                    if len(packer.rows) >= 2000:
                        yield packer.batch()
        packer.pack(0)
        packer.rest(last)
        if packer.rows:
            yield packer.batch()

    return stored(pieces.mapInArrow(run, ROW_DDL), "packed")


def pack_documents(docs: DataFrame, contexts: tuple[int, ...] = CONTEXTS, step_tokens: int = STEP_TOKENS,
                   tokenizer_file: str | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The pieces that make up the sequences, with their `token_ids` as little-endian
    unsigned 32-bit integers.

    A piece starts `start` ids into its document of `doc_tokens` ids, and `offset` ids
    into sequence `sequence_id` of length `context`. Sequences are dealt to training
    steps `step`, each of one context and `step_tokens` tokens; the last step of a
    context may be smaller.
    """
    path = tokenizer_file or default_tokenizer()

    def encoded(batch: pa.RecordBatch) -> Iterator[tuple]:
        for doc_id, ids in zip(batch.column(0).to_pylist(), load_tokenizer(path).encode(batch.column(1).to_pylist())):
            yield doc_id, 0, len(ids) + 1, np.append(ids, np.int32(END_ID))

    def reread(batch: pa.RecordBatch) -> Iterator[tuple]:
        for doc_id, start, doc_tokens, ids in zip(*(batch.column(k).to_pylist() for k in range(4))):
            yield doc_id, start, doc_tokens, np.frombuffer(ids, "<u4")

    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), text_bytes(text_column).alias("text"))
    levels = [packed(texts, contexts, 0, False, encoded)]
    last = False
    while not last:
        rest = levels[-1].where("context = 0").select("doc_id", "start", "doc_tokens", "token_ids")
        left = rest.agg(F.sum(F.octet_length("token_ids")) / 4).first()[0] or 0
        last = left <= REST_TOKENS
        levels.append(packed(rest.coalesce(1 + int(left // REST_TOKENS)), contexts, len(levels), last, reread))
    pieces = reduce(DataFrame.unionByName, levels).where("context > 0")

    # One row for each task and context: where its sequences come among all of that context.
    counts = stored(pieces.groupBy("task", "context").agg((F.max("nth") + 1).alias("n")), "sequence-counts")
    earlier = counts.select("task", "context", (F.sum("n").over(W.partitionBy("context").orderBy("task")) - F.col("n")).alias("earlier"))
    if counts.count() <= SMALL_ROWS:
        earlier = F.broadcast(earlier)  # the token ids then stay where they are
    of_step = F.greatest(F.lit(1), F.floor(F.lit(step_tokens) / F.col("context")))
    tier = F.array_position(F.array(*map(F.lit, contexts)), F.col("context"))
    return pieces.join(earlier, ["task", "context"]).select(
        F.col("doc_id").alias(id_column), "start", "doc_tokens", "token_ids", "context", "offset",
        (F.shiftleft("task", 32) + F.col("nth") * len(contexts) + tier - 1).alias("sequence_id"),
        F.struct("context", F.floor((F.col("earlier") + F.col("nth")) / of_step).alias("number")).alias("step"))
