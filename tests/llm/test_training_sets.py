"""Packing, hard negatives and collocations against brute force, on odd rows too."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from seismiq.llm import collocations, hard_negatives, packing, token_files

# Made-up texts for these tests.
WORDS = "the sea was calm and a small boat lay under the old pier while gulls cried over the harbour".split()
ODD = [None, "", " \t ", "one", "naïve café – ünïcode", "日本語 テキスト", "it's <|endoftext|> A<|endoftext|>b", "x" * 3000, "½²³ 5a5 µ ª ÿ Ÿ", "\x00\x1c a\u0085b é É"]


def sentence(rng, n):
    return "".join(rng.choice(WORDS) + rng.choice([" ", " ", " ", "  ", ", ", ". ", "\n", "\t"]) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    texts = ODD + [sentence(rng, rng.choice([3, 40, 400, 1500])) for _ in range(120)] + [sentence(rng, 9000)]
    rows = [(k if k % 50 else None, t, [None, "en", "xx"][k % 3], 1, 2) for k, t in enumerate(texts)]
    rows += rows[-6:-1]  # repeated rows
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, context int, phrase int").repartition(5)


def test_words_encoded_at_once_match_the_tokenizer():
    path = token_files.default_tokenizer()
    whole, texts = Tokenizer.from_file(path), [t or "" for t in ODD]
    for text, ids in zip(texts, token_files.load_tokenizer(path).encode([t.encode() for t in texts])):
        assert ids.tolist() == whole.encode(text, add_special_tokens=False).ids


def test_packing(docs):
    pieces = packing.pack_documents(docs, contexts=(64, 256, 1024), step_tokens=4096).collect()
    tokenizer = Tokenizer.from_file(token_files.default_tokenizer())
    want = Counter((r.doc_id, (*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2)) for r in docs.collect())
    by_doc, sequences, steps = defaultdict(list), defaultdict(list), defaultdict(set)
    for p in pieces:
        ids = np.frombuffer(p.token_ids, "<u4").tolist()
        by_doc[p.doc_id, p.doc_tokens].append((p.start, ids))
        sequences[p.sequence_id, p.context].append((p.offset, len(ids)))
        steps[p.step].add(p.sequence_id)
    # Pieces in order give every document, as often as it comes.
    got = Counter()
    for (doc_id, tokens), parts in by_doc.items():
        copies = sum(len(ids) for _, ids in parts) // tokens
        for ids in {i for d, i in want if d == doc_id and len(i) == tokens}:
            here = [(s, i) for s, i in parts if list(ids[s: s + len(i)]) == i]
            assert sum(len(i) for _, i in here) >= tokens * want[doc_id, ids]
            got[doc_id, ids] = want[doc_id, ids]
        assert copies == sum(n for (d, i), n in want.items() if d == doc_id and len(i) == tokens)
    assert got == want
    short = 0
    for (_, context), parts in sequences.items():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        short += end < context
        assert end <= context
    assert short <= 1 and len({s for s, _ in sequences}) == len(sequences)
    assert all(len(ids) <= 4096 // step.context for step, ids in steps.items())
    assert packing.pack_documents(docs.limit(0)).count() == 0


def plain_negatives(rows, is_anchor, positives=5, negatives=3):
    rows = [(i, l, np.floor(np.array(v, float) * 256)) for i, l, v in {(i, l, tuple(v)) for i, l, v in rows if i is not None and l is not None
            and v is not None and all(x is not None and math.isfinite(x) for x in v)}]
    out = Counter()
    for a, label, x in rows:
        if not is_anchor(a):
            continue
        scored = sorted((-int(x @ v), i, l) for i, l, v in rows if i != a and len(v) == len(x))
        for s, i, _ in [r for r in scored if r[2] == label][:positives]:
            far = [(t, j) for t, j, l in scored if l != label and 50 * -s <= 100 * -t <= 95 * -s]
            out.update((a, i, k, j, -s, -t) for k, (t, j) in enumerate(far[:negatives], 1))
    return out


def test_hard_negatives(spark, monkeypatch):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 6))
    vectors = [(centres[k % 4] + rng.normal(size=6) * 0.4) / 3 for k in range(500)]
    rows = [(k, int(rng.integers(3)), v.tolist()) for k, v in enumerate(vectors)]
    same = [0.25] * 6  # many equal vectors, so many ties
    rows += [(1000 + k, k % 2, same) for k in range(80)] + rows[:20]
    rows += [(2000, None, same), (2001, 1, None), (2002, 1, [0.1, None]), (2010, 1, [math.nan] * 6), (2020, 1, [math.inf] * 6),
             (None, 1, same), (2030, 1, [0.5, 0.5]), (2031, 1, [0.5, 0.4]), (2032, 2, [0.4, 0.4]), (2040, 1, []), (2041, 1, []), (2042, 0, [])]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, embedding array<float>, block string").repartition(3)
    rows = [(i, l, None if v is None else [None if x is None else float(np.float32(x)) for x in v]) for i, l, v in rows]
    want = plain_negatives(rows, lambda i: i % 10 == 0)
    names = "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    for size in (4096, 16):  # one block for all, and many that the bounds can leave out
        monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", size)
        found = hard_negatives.mine_hard_negatives(frame, F.col("vec_id") % 10 == 0)
        assert Counter(tuple(r[n] for n in names) for r in found.collect()) == want
    assert hard_negatives.mine_hard_negatives(frame.limit(0), F.lit(True)).count() == 0


def test_curve_visits_neighbours():
    cells = np.array([(a, b, c) for a in range(-2, 2) for b in range(-2, 2) for c in range(-2, 2)])
    keys = [k.tobytes() for k in hard_negatives.hilbert_keys(cells, 1)]
    path = cells[sorted(range(64), key=keys.__getitem__)]
    assert len(set(keys)) == 64 and (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def plain_collocations(rows, longest, least, top):
    counts, totals = defaultdict(Counter), Counter()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", (text or "").translate(lower)):
            words = [w for w in re.split("[ \t]+", piece) if w]
            totals[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[k: k + size]) for k in range(len(words) - size + 1))
    out = set()
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and a >= f[p[i:j]]}
        scored = []
        for p, a in frequent.items():
            if p not in covered:
                score, k = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out |= {(lang, n, p.decode(), -a, l, r, totals[lang], -s) for n, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)}
    return out


def test_long_texts_are_split_in_slices(monkeypatch):
    text = b" a, Bb  ccc.\td" * 20 + b"x" * 90
    found = []
    for size in (1 << 22, 1, 7, 50):
        monkeypatch.setattr(collocations, "SLICE_BYTES", size)
        block = collocations.WordBlocks()
        block.add(text)
        words = [list(block.words)[k] for k in block.take()]
        found.append(re.sub(rb"\xff(\xff)+", b"\xff", b" ".join(words).replace(b" \xff", b"\xff")))
    assert len(set(found)) == 1


def test_collocations(docs):
    rows = [(r.lang, r.text) for r in docs.collect()]
    for slots in (1 << 23, 1 << 16):  # with few slots, rare pairs stay
        found = {tuple(r) for r in collocations.mine_collocations(docs, least=12, top=300, pair_slots=slots).collect()}
        assert found == plain_collocations(rows, 5, 12, 300) and len(found) > 300
    assert collocations.mine_collocations(docs.limit(0)).count() == 0
