"""Language identification with character language models.

Each language gets an interpolated Kneser-Ney model of the characters of its
words, kept as sorted arrays of n-gram hashes with their log probabilities. A text
gets the language under which its characters have the lowest cross-entropy. It is rejected when even
that is nearer to what texts in other languages get from this language's model
than to what its own texts get, and higher than nearly all of its own texts get.

Nulls and texts without a letter have the language `und` and are rejected. With
no labelled text to learn from, so are all. Repeated rows and ties are decided
alike: a tie goes to the language that sorts first.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismiq.llm.common import Numbering, text_bytes

UNKNOWN = "und"
ORDER = 5
#: The models are fitted on a sample of about this many characters, which bounds
#: their size and the memory to fit them. Each language has an equal part of it,
#: but LEAST_CHARACTERS at least, so rare ones are learned from a corpus of any size.
TRAINING_CHARACTERS = 10_000_000
LEAST_CHARACTERS = 50_000
#: A language's part is made up of about this many texts or more; of very long
#: texts, it has the beginnings.
LEAST_TEXTS = 50
PLACES = 1 << 30
#: Short texts vary more: the limit of rejection is higher by this many bits,
#: divided by the square root of the text's characters.
SHORT_TEXT_BITS = 4.0
#: At least this share of a language's own texts is within its limit of rejection.
OWN_SHARE = 0.99

#: Bounds the memory for scoring the words of a batch.
WORDS_AT_ONCE = 50_000

#: Upper-case ASCII becomes lower case; other ASCII characters but a-z end a word.
LETTER_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
FACTOR = np.uint64(0x9E3779B97F4A7C15)
START, END = 2, 3


def _padded(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words between their marks, and each one's place in its word."""
    text = "".join(f"\x02{w}\x03" for w in words)
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    starts = np.flatnonzero(points == START)
    lengths = np.diff(starts, append=len(points))
    return points, np.arange(len(points)) - np.repeat(starts, lengths)


def _hashes(points: np.ndarray, order: int) -> list[np.ndarray]:
    """For n from 0 to `order`, the hash of the n characters that end at each place."""
    out = [np.zeros(len(points), np.uint64)]
    for _ in range(order):
        before = np.concatenate([np.zeros(1, np.uint64), out[-1][:-1]])
        out.append((before ^ (before >> np.uint64(29))) * FACTOR + points + np.uint64(1))
    return out


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row of each key in a sorted array, and whether it is there."""
    at = np.minimum(np.searchsorted(table, keys), max(len(table) - 1, 0))
    return at, table[at] == keys if len(table) else np.zeros(len(keys), bool)


def short_text_slack(characters: np.ndarray) -> np.ndarray:
    return SHORT_TEXT_BITS / np.sqrt(np.maximum(characters, 1))


@dataclass
class CharacterModel:
    """The model of one language: for each order, sorted hashes of its n-grams and
    of their contexts, with log probabilities and log weights of the order below."""

    floor: float
    order: int = ORDER
    grams: list[np.ndarray] = field(default_factory=lambda: [np.zeros(0, np.uint64)])
    logs: list[np.ndarray] = field(default_factory=lambda: [np.zeros(0, np.float32)])
    contexts: list[np.ndarray] = field(default_factory=lambda: [np.zeros(0, np.uint64)])
    weights: list[np.ndarray] = field(default_factory=lambda: [np.zeros(0, np.float32)])

    @classmethod
    def fit(cls, counts: dict[str, int], floor: float, order: int = ORDER) -> CharacterModel:
        model = cls(floor, order)
        points, place = _padded(list(counts))
        times = np.fromiter(counts.values(), np.float64, len(counts))[np.cumsum(place == 0) - 1]
        hashes = _hashes(points, order + 1)
        for n in range(1, order + 1):
            model._add_order(n, hashes, place, times)
        return model

    def _add_order(self, n: int, hashes: list[np.ndarray], place: np.ndarray, times: np.ndarray) -> None:
        ends = np.flatnonzero((place >= n - 1) & (place > 0))
        grams, first, row = np.unique(hashes[n][ends], return_index=True, return_inverse=True)
        if n == self.order:
            count = np.bincount(row, times[ends], len(grams))
        else:  # below the highest order, the number of different characters before it
            whole = place[ends] == n - 1
            count = np.bincount(row[whole], times[ends[whole]], len(grams))
            longer = np.unique(hashes[n + 1][ends[~whole]], return_index=True)[1]
            count += np.bincount(row[~whole][longer], minlength=len(grams))
        last = ends[first]
        contexts, of = np.unique(hashes[n - 1][last - 1], return_inverse=True)
        total, kinds = np.bincount(of, count), np.bincount(of)
        once, twice = (count == 1).sum(), (count == 2).sum()
        discount = np.clip((once + 1) / (once + 2 * twice + 2), 0.1, 0.9)
        weight = discount * kinds / total
        lower = np.exp(self.log(n - 1, [h[last] for h in hashes], np.full(len(last), n - 1)))
        chance = np.maximum(count - discount, 0) / total[of] + weight[of] * lower
        self.grams.append(grams)
        self.logs.append(np.log(chance).astype(np.float32))
        self.contexts.append(contexts)
        self.weights.append(np.log(weight).astype(np.float32))

    def log(self, order: int, hashes: list[np.ndarray], longest: np.ndarray, before: list[np.ndarray] | None = None) -> np.ndarray:
        """Natural log probability of the character at each place."""
        out = np.zeros(len(longest))
        open_ = np.arange(len(longest))
        for n in range(order, 0, -1):
            tried = longest[open_] >= n
            now = open_[tried]
            at, hit = _find(self.grams[n], hashes[n][now])
            out[now[hit]] += self.logs[n][at[hit]]
            missed = now[~hit]
            if before is not None and len(missed):
                at, hit_context = _find(self.contexts[n], before[n - 1][missed])
                out[missed[hit_context]] += self.weights[n][at[hit_context]]
            tried[tried] = hit
            open_ = open_[~tried]
        out[open_] += self.floor
        return out


@dataclass
class LanguageModels:
    languages: list[str]
    order: int = ORDER
    models: list[CharacterModel] = field(default_factory=list)
    limits: np.ndarray | None = None

    @classmethod
    def fit(cls, counts: dict[str, dict[str, int]], order: int = ORDER) -> LanguageModels:
        """Fit on the word counts of each language."""
        languages = sorted(counts)
        characters = set().union(*(w for words in counts.values() for w in words))
        floor = -float(np.log(len(characters) + 3))  # the marks of a word, and one for all others
        return cls(languages, order, [CharacterModel.fit(counts[x], floor, order) for x in languages])

    def word_logs(self, words: list[str]) -> np.ndarray:
        """Natural log probability of each word, its end included, by language."""
        if len(words) > WORDS_AT_ONCE:
            return np.concatenate([self.word_logs(words[k: k + WORDS_AT_ONCE]) for k in range(0, len(words), WORDS_AT_ONCE)])
        if not words:
            return np.zeros((0, len(self.languages)))
        points, place = _padded(words)
        hashes = _hashes(points, self.order)
        ends = np.flatnonzero(place > 0)
        here, before = [h[ends] for h in hashes], [h[ends - 1] for h in hashes]
        longest, starts = np.minimum(place[ends] + 1, self.order), np.flatnonzero(place[ends] == 1)
        return np.stack([np.add.reduceat(m.log(self.order, here, longest, before), starts) for m in self.models], axis=1)

    def calibrate(self, texts: dict[str, list[bytes]]) -> None:
        """Set the limits of rejection from texts that the fit did not see.

        A limit lies midway between what a language's own texts get and what those
        of the nearest other get, but never below OWN_SHARE of its own texts. A few
        texts do not show how much a language's texts vary, so the spread around the
        median that all languages' texts show counts as well. A language without
        such texts rejects nothing.
        """
        bits = np.full((len(self.languages), len(self.languages)), np.nan)
        single = [np.zeros(0)] * len(self.languages)
        for k, lang in enumerate(self.languages):
            sums, characters = self._sums(texts.get(lang, []))
            if characters.any():
                bits[k] = -sums.sum(axis=0) / np.log(2) / characters.sum()
                known = characters > 0
                single[k] = -sums[known, k] / np.log(2) / characters[known] - short_text_slack(characters[known])
        own = np.diag(bits).copy()
        np.fill_diagonal(bits, -self.models[0].floor / np.log(2))
        self.limits = np.nan_to_num((own + np.nanmin(bits, axis=0)) / 2, nan=np.inf)
        around = np.concatenate([x - np.median(x) for x in single if len(x)] or [np.zeros(1)])
        spread = np.quantile(around, OWN_SHARE, method="higher")
        for k, x in enumerate(single):
            if len(x):
                self.limits[k] = max(self.limits[k], np.quantile(x, OWN_SHARE, method="higher"), np.median(x) + spread)

    def _sums(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Natural log probability of each text by language, and its characters."""
        found, parts = Numbering(), []
        for text in texts:
            words = text.translate(LETTER_BYTES).split()
            parts.append(found.of(words) if words and _has_letter(text) else np.zeros(0, np.int64))
        names = [w.decode("utf-8", "replace") for w in found]
        logs = self.word_logs(names)
        flat = np.concatenate([*parts, np.zeros(0, np.int64)])
        ends = np.cumsum([len(p) for p in parts], dtype=np.int64)
        total = lambda x: np.diff(np.concatenate([[0.0], np.cumsum(x[flat])])[np.concatenate([[0], ends])])
        n_chars = total(np.array([len(w) + 1 for w in names], np.float64))
        return np.stack([total(logs[:, k]) for k in range(len(self.languages))], axis=1), n_chars

    def classify(self, texts: list[bytes]) -> dict[str, np.ndarray]:
        """Language, confidence, cross-entropy in bits and characters of each text."""
        sums, n_chars = self._sums(texts)
        best = sums.argmax(axis=1)
        top = sums.max(axis=1)
        return {
            "language": best, "confidence": 1 / np.exp(sums - top[:, None]).sum(axis=1),
            "entropy": -top / np.log(2) / np.maximum(n_chars, 1), "characters": n_chars,
        }


def _has_letter(text: bytes) -> bool:
    return text.upper() != text.lower() or any(map(str.isalpha, text.decode("utf-8", "replace")))


def sample_of_labelled(labelled: DataFrame, text_column: str, lang_column: str, characters: int) -> dict[str, list[bytes]]:
    """Different texts of every language, chosen by a hash of the text: about an equal
    part of `characters` for each, or all that a language has."""
    place = F.pmod(F.xxhash64(F.lit("sample"), "text"), F.lit(PLACES))
    rows = labelled.select(F.col(lang_column).alias("lang"), F.col(text_column).alias("text")).where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"[A-Za-z\x{80}-\x{10FFFF}]")).withColumn("place", place)
    totals = rows.groupBy("lang").agg(F.sum(F.length("text")), F.count(F.lit(1)), F.min("place")).collect()
    if not totals:
        return {}
    part = max(characters // len(totals), LEAST_CHARACTERS)
    # The text at the first place is always in, however many copies of others there are.
    last = [(lang, max(first, int(PLACES * min(1.0, max(part / size, LEAST_TEXTS / n))))) for lang, size, n, first in totals]
    chosen = rows.join(F.broadcast(labelled.sparkSession.createDataFrame(last, "lang string, last long")), "lang").where("place <= last")
    found = chosen.select("lang", "place", text_bytes(F.substring("text", 1, part // LEAST_TEXTS)).alias("text")).distinct().toArrow()
    texts: dict[str, list[bytes]] = {}
    for lang, _, text in sorted(zip(*(c.to_pylist() for c in found.columns))):
        texts.setdefault(lang, []).append(text)
    return texts


def train(labelled: DataFrame, text_column: str = "text", lang_column: str = "lang",
          characters: int = TRAINING_CHARACTERS) -> LanguageModels:
    """Fit and calibrate on rows with a text and a language. A fifth of each
    language's sample sets its limit of rejection and is not used to fit; of a
    single text, it is the second half."""
    fitted, held_out = {}, {}
    for lang, texts in sample_of_labelled(labelled, text_column, lang_column, characters).items():
        if len(texts) == 1:
            words = texts[0].translate(LETTER_BYTES).split()
            half = (len(words) + 1) // 2
            texts = [b" ".join(words[:half]), b" ".join(words[half:] or words)]
        held_out[lang] = texts[1::5]
        counts = Counter(word for k, text in enumerate(texts) if k % 5 != 1 for word in text.translate(LETTER_BYTES).split())
        if counts:
            fitted[lang] = {word.decode("utf-8", "replace"): n for word, n in counts.items()}
    model = LanguageModels.fit(fitted)
    if model.languages:
        model.calibrate(held_out)
    return model


def _classified(model: LanguageModels, texts: Column) -> Column:
    @F.arrow_udf("struct<lang:string,confidence:double,entropy:double,characters:long,rejected:boolean>")
    def classify(column: pa.Array) -> pa.Array:
        n = len(column)
        if model.languages:
            found = model.classify(column.to_pylist())
            known = found["characters"] > 0
            names = np.where(known, np.array(model.languages, object)[found["language"]], UNKNOWN)
            rejected = ~known
            rejected |= found["entropy"] > model.limits[found["language"]] + short_text_slack(found["characters"])
            confidence = np.where(known, found["confidence"], 0.0)
        else:
            found = {"entropy": np.zeros(n), "characters": np.zeros(n)}
            names, confidence, rejected = np.full(n, UNKNOWN, object), np.zeros(n), np.ones(n, bool)
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(confidence), pa.array(found["entropy"]),
             pa.array(found["characters"].astype(np.int64)), pa.array(rejected)],
            ["lang", "confidence", "entropy", "characters", "rejected"])

    return classify(texts)


def identify(docs: DataFrame, model: LanguageModels, text_column: str = "text", result: str = "language") -> DataFrame:
    """Add a struct column `result`: lang, confidence (0 to 1), entropy (bits a
    character), characters and rejected."""
    return docs.withColumn(result, _classified(model, text_bytes(text_column)))
