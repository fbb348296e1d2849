"""SentencePiece encoding and decoding.

An Aho-Corasick automaton over all pieces reads a text once. At each position it
lists, along its output links, the pieces that end there, and each may improve
the best score up to that position; the best path is the encoding. Characters
that no piece covers are spelled in bytes.

A piece holds the mark for a space only at its front, so a text falls apart at
its spaces, and equal words are encoded only once for each batch.

Decoding gives back exactly the text that was encoded. To that end the mark
itself, where it stands in a text, is spelled in bytes. Nulls count as empty; an
empty text has no ids.
"""

from __future__ import annotations

import os
import re
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from seismiq.llm.common import Numbering, gather_runs, text_bytes

SPACE = "▁"
#: Stands for the space mark in a text; no valid text has a lone surrogate.
LITERAL_MARK = "\ud800"
CHUNKS = re.compile(f"{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+|\n")
#: How far a character without a piece scores below the worst piece.
UNKNOWN_PENALTY = 10.0


def default_model() -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class Pieces:
    """The pieces of a model file, which must exist on every executor."""

    def __init__(self, model_file: str) -> None:
        source = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.byte_ids: dict[int, int] = {}
        self.bytes_of: list[bytes] = []
        self.single: set[str] = set()
        self.automaton = ahocorasick.Automaton()
        worst = 0.0
        for i in range(source.get_piece_size()):
            piece, score = source.id_to_piece(i), source.get_score(i)
            if source.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.bytes_of.append(bytes([int(piece[3:5], 16)]))
            elif source.is_control(i) or source.is_unknown(i) or source.is_unused(i):
                self.bytes_of.append(b"")
            else:
                if SPACE in piece.lstrip(SPACE) or "\n" in piece:
                    raise ValueError(f"piece {i} reaches over a space or line end: {piece!r}")
                self.automaton.add_word(piece, (i, len(piece), score))
                self.bytes_of.append(piece.replace(SPACE, " ").encode())
                worst = min(worst, score)
                if len(piece) == 1:
                    self.single.add(piece)
        if len(self.byte_ids) < 256:
            raise ValueError("the model has no pieces for single bytes")
        self.automaton.make_automaton()
        self.unknown = worst - UNKNOWN_PENALTY

    def best_path(self, text: str) -> list[int]:
        """Ids of the best-scoring way to spell `text`, whose spaces are marks."""
        score = [0.0] + [-np.inf] * len(text)
        back: list[tuple[int, int]] = [(0, -1)] * (len(text) + 1)
        reached = 0

        def spell(up_to: int) -> None:
            """Let characters without a piece of their own stand alone."""
            nonlocal reached
            while reached < up_to:
                if text[reached] not in self.single and score[reached] + self.unknown > score[reached + 1]:
                    score[reached + 1], back[reached + 1] = score[reached] + self.unknown, (reached, -1)
                reached += 1

        for end, (i, length, value) in self.automaton.iter(text):
            spell(end)
            if score[end + 1 - length] + value > score[end + 1]:
                score[end + 1], back[end + 1] = score[end + 1 - length] + value, (end + 1 - length, i)
        spell(len(text))
        ids: list[int] = []
        end = len(text)
        while end:
            start, i = back[end]
            if i < 0:
                character = text[start].replace(LITERAL_MARK, SPACE)
                ids.extend(self.byte_ids[b] for b in reversed(character.encode()))
            else:
                ids.append(i)
            end = start
        return ids[::-1]

    def encode_batch(self, texts: list[bytes]) -> pa.ListArray:
        chunks = Numbering()
        parts = []
        for text in texts:
            marked = text.decode("utf-8", "replace").replace(SPACE, LITERAL_MARK).replace(" ", SPACE)
            parts.append(chunks.of(CHUNKS.findall(SPACE + marked) if marked else []))
        paths = [self.best_path(c) for c in chunks]
        lengths = np.fromiter(map(len, paths), np.int64, len(paths))
        ids = np.fromiter((i for p in paths for i in p), np.int32, int(lengths.sum()))
        flat = np.concatenate([*parts, np.zeros(0, np.int64)])
        ends = np.cumsum([0, *map(len, parts)])
        offsets = np.concatenate([[0], np.cumsum(lengths[flat])])[ends]
        values = gather_runs((np.cumsum(lengths) - lengths)[flat], lengths[flat], ids)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, pa.int32()))

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids))[1:].decode("utf-8", "replace")


@cache
def load_pieces(model_file: str) -> Pieces:
    return Pieces(model_file)


def encode(text_column: str, model_file: str | None = None) -> Column:
    """Piece ids of each whole text."""
    path = model_file or default_model()

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        return load_pieces(path).encode_batch(texts.to_pylist())

    # Spark repeats a deterministic function for every later use of its result.
    return encoded.asNondeterministic()(text_bytes(text_column))


def decode(ids_column: str, model_file: str | None = None) -> Column:
    """The text that an array of piece ids stands for."""
    path = model_file or default_model()

    @F.arrow_udf("string")
    def decoded(ids: pa.Array) -> pa.Array:
        pieces = load_pieces(path)
        return pa.array((pieces.decode(i.as_py() or []) for i in ids), pa.string())

    return decoded(F.col(ids_column))
