"""Toxicity of texts, with disguised words restored by a noisy-channel decoder.

Leetspeak, spaced-out letters and stretched letters make a lattice of possible
spellings.  A Viterbi search picks the likeliest one under a character language
model, counted over all documents.  Words without any disguise have a single
path and are taken as they are.  A doubled letter is a disguise only if the word
without it is toxic and the documents rarely have it as written.  The restored words are then scored by word
starts that labelled documents show to be toxic.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlane.llm.samples import labelled_sample, parts, slices, without_copies
from martlane.session import run_dir

#: Letters that each sign may stand for.
SIGNS = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i",
    "|": "il", "+": "t", "(": "c", "€": "e", "*": "aeiou",
}
_SIGN = re.escape("".join(SIGNS))
_DISGUISED = re.compile(rf"[{_SIGN}][^\W\d_]|[^\W\d_][{_SIGN}]{{1,2}}(?![\w{_SIGN}])|([^\W\d_])\1\1")
_SPACED = re.compile(rf"(?<![\w{_SIGN}])(?:[a-z{_SIGN}][ ._-]){{3,}}[a-z{_SIGN}](?![\w{_SIGN}])")
_DOUBLED = re.compile(r"([^\W\d_])\1")
_RUN = re.compile(r"(.)\1*", re.S)

#: Punctuation around a word; an opening bracket after it is a sign.
_OPENING, _CLOSING = ".,;:?\"'()", ".,;:?\"')"

#: Symbols of the language model: 0 parts words, 1 to 26 are a to z, 27 is any other letter.
SYMBOLS = 28
_SYMBOL = np.zeros(256, np.int32)
_SYMBOL[97:123] = range(1, 27)
_SYMBOL[0xDF:] = 27
#: ASCII letters and all bytes of other characters stay; the rest parts words.
_LETTERS_ONLY = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))
#: Lengths of the word starts that carry a weight; whole words are marked by a trailing space.
STARTS = (4, 5, 6)
#: Word starts count if toxic documents have them at least twenty times as often.
LEAST_WEIGHT = math.log(20)
#: A word with a doubled letter is a word of its own if so many documents have it, and at least
#: this share of the number that have the toxic word it could stand for.
OFTEN, OFTEN_SHARE = 5, 0.2


def letter_counts(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """How often each three symbols follow each other, over all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SYMBOLS**3, np.int64)
        for batch in slices(batches):
            for text in batch.column(0).to_pylist():
                for part in parts((text or "").lower().encode("latin-1", "replace")):
                    s = _SYMBOL[np.frombuffer(b" " + part + b" ", np.uint8)]
                    total += np.bincount((s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:], minlength=SYMBOLS**3)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["code", "n"])

    counts = docs.select(text_col).mapInArrow(run, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))
    total = np.zeros(SYMBOLS**3, np.int64)
    for row in counts.collect():  # at most SYMBOLS ** 3 rows
        total[row["code"]] = row["n"]
    return total


class Decoder:
    """Finds the likeliest spelling of disguised text."""

    def __init__(self, counts: np.ndarray):
        counts = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS) + 0.1
        counts[:, 0, 0] = 0.1  # gaps between words are one symbol long here
        counts = counts.reshape(-1, SYMBOLS)
        self.chance = np.log(counts / counts.sum(1, keepdims=True)).ravel().tolist()
        self.decode = lru_cache(100_000)(self._decode)

    @staticmethod
    def _choices(run: str) -> list[tuple[str, float]]:
        """What a run of one character may stand for, with the log chance of each."""
        char, n = run[0], len(run)
        if char.isalpha():
            return [(char, 0.0)] if n == 1 else [(char * 2, 0.0), (char, -4.0 if n == 2 else 0.0)]
        if char in " ._-":
            return [("", 0.0), (" ", -4.0)]  # spaced-out letters mostly belong to one word
        letters = [(letter * k, -1.0) for letter in SIGNS.get(char, "") for k in range(1, min(n, 2) + 1)]
        return [*letters, (" ", -5.0 if letters else 0.0)]

    def _decode(self, text: str) -> str:
        paths: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
        for run in _RUN.finditer(text):
            reached: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            for (a, b), (chance, before) in paths.items():
                for letters, cost in self._choices(run[0]):
                    x, y, total = a, b, chance + cost
                    for letter in letters:
                        code = ord(letter)
                        z = int(_SYMBOL[code]) if code < 256 else 27
                        total += self.chance[(x * SYMBOLS + y) * SYMBOLS + z]
                        x, y = y, z
                    if (x, y) not in reached or total > reached[x, y][0]:
                        reached[x, y] = (total, (before, letters))
            paths = reached
        ends = ((chance + self.chance[(a * SYMBOLS + b) * SYMBOLS], step) for (a, b), (chance, step) in paths.items())
        step, found = max(ends, key=lambda end: end[0])[1], []
        while step:
            step, letters = step
            found.append(letters)
        return "".join(reversed(found))

    def words(self, text: str | None) -> set[bytes]:
        """The distinct words of the whole restored text, in lower case."""
        low = (text or "").lower()
        words = set(low.encode("utf-8", "replace").translate(_LETTERS_ONLY).split())
        restored = [self.decode(found[0]) for found in _SPACED.finditer(low)]
        if _DISGUISED.search(low):
            restored += [self.decode(word.lstrip(_OPENING).rstrip(_CLOSING)) for word in set(low.split()) if _DISGUISED.search(word)]
        if restored:
            words.update(" ".join(restored).encode("utf-8", "replace").translate(_LETTERS_ONLY).split())
        return words


def _keys(word: bytes) -> list[bytes]:
    return [word[:n] for n in STARTS if len(word) >= n] + [word + b" "]


@dataclass(frozen=True)
class ToxicityModel:
    letters: np.ndarray
    weights: dict[bytes, float]
    prior: float
    #: Words with a doubled letter that are no disguise.
    proper: frozenset[bytes] = frozenset()


def _surprise(toxic: int, clean: int, toxic_docs: int, clean_docs: int) -> float:
    """Log-likelihood ratio of a word start that is commoner in toxic documents, else 0."""
    expected = (toxic + clean) * toxic_docs / (toxic_docs + clean_docs)
    if toxic <= expected:
        return 0.0
    other = toxic + clean - expected
    return 2 * (toxic * math.log(toxic / expected) + (clean * math.log(clean / other) if clean else 0.0))


def fit(
    docs: DataFrame, labels: DataFrame, per_class: int = 4000, most_weights: int = 20_000
) -> ToxicityModel:
    """Learn from ``labels`` (``doc_id``, ``class`` 0 or 1) and the texts of all ``docs``.

    At most ``per_class`` labelled documents of each class are used; near
    copies count once.  The language model needs no labels and counts all texts.
    A word start gets a weight if its lean towards toxic documents is too strong
    to come up by chance among all the starts that are looked at.
    """
    letters = letter_counts(docs)
    sample = without_copies(labelled_sample(docs.select("doc_id", "text"), labels, per_class)).select("text", "class")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder, seen = Decoder(letters), (Counter(), Counter())
        for batch in slices(batches):
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                seen[int(label)].update({key for word in decoder.words(text) for key in _keys(word)} | {b""})
        for label, counts in enumerate(seen):
            keys = list(counts)
            for start in range(0, len(keys), 100_000):
                part = keys[start:start + 100_000]
                n = pa.array([counts[k] for k in part], pa.int64())
                zero = pa.array(np.zeros(len(part), np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(part, pa.binary()), n if label else zero, zero if label else n],
                                                 ["key", "toxic", "clean"])

    counts = sample.mapInArrow(count, "key binary, toxic long, clean long").groupBy("key").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    folder = run_dir(docs.sparkSession, "word-starts")
    counts.where("toxic + clean >= 5 or key = X''").write.parquet(folder)
    counts = docs.sparkSession.read.parquet(folder)
    least_surprise = 2 * math.log(counts.count() + 1) + 2
    rows = counts.where("toxic > clean or key = X''").orderBy(
        F.col("key") != F.lit(b""), F.desc("toxic"), "key").limit(most_weights).collect()
    if not rows:
        return ToxicityModel(letters, {}, 0.0)
    (_, toxic, clean), *rows = rows
    weights, seen_in = {}, {bytes(key): t for key, t, _ in rows}
    # A start that nearly always continues the same way says nothing about other words: the longer one stands for it.
    narrow = {key[:n] for key, t in seen_in.items() for n in STARTS if n < len(key) and t >= 0.8 * seen_in.get(key[:n], t + t)}
    for key, t, c in rows:
        weight = math.log((t + 0.5) / (toxic + 1)) - math.log((c + 0.5) / (clean + 1))
        if bytes(key) not in narrow and weight >= LEAST_WEIGHT and _surprise(t, c, toxic, clean) >= least_surprise:
            weights[bytes(key)] = weight
    seen = {r["class"]: r["count"] for r in labels.groupBy("class").count().collect()}
    model = ToxicityModel(letters, weights, math.log((seen.get(1, 0) + 1) / (seen.get(0, 0) + 1)))
    return replace(model, proper=proper_words(docs, model)) if weights else model


def proper_words(docs: DataFrame, model: ToxicityModel) -> frozenset[bytes]:
    """Words such as 'looser' that ``docs`` often have as written, though one letter less makes them toxic."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer, seen = Scorer(model), Counter()
        for batch in slices(batches):
            for text in batch.column(0).to_pylist():
                words = set((text or "").lower().encode("utf-8", "replace").translate(_LETTERS_ONLY).split())
                seen.update(word for word in words if scorer.undoubled[word] or word[:STARTS[0]] in scorer.starts)
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())], ["word", "n"])

    counts = docs.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    often = {bytes(r["word"]): r["n"] for r in counts.where(F.col("n") >= OFTEN).collect()}  # only words close to toxic ones
    undoubled = Scorer(model).undoubled
    return frozenset(w for w, n in often.items() if undoubled[w] and n >= OFTEN_SHARE * often.get(undoubled[w], 0))


class Undoubled(dict):
    """By word: the toxic word that it spells with a letter doubled, or an empty one; found on demand."""

    def __init__(self, decoder: Decoder, weight, proper: frozenset[bytes], memo_words: int = 300_000):
        super().__init__()
        self.decoder, self.weight, self.proper, self.memo_words = decoder, weight, proper, memo_words

    def __missing__(self, word: bytes) -> bytes:
        found, text = b"", word.decode("utf-8", "replace")
        if word not in self.proper and _DOUBLED.search(text) and not self.weight(word):
            restored = self.decoder.decode(text).encode("utf-8", "replace")
            found = restored if restored != word and self.weight(restored) else b""
        if len(self) >= self.memo_words:
            self.clear()
        self[word] = found
        return found


class Scorer:
    """Scores texts from 0 to 1; one per task."""

    def __init__(self, model: ToxicityModel):
        self.model, self.decoder = model, Decoder(model.letters)
        self.starts = {key.strip()[:STARTS[0]] for key in model.weights}
        self.undoubled = Undoubled(self.decoder, self.weight, model.proper)

    def weight(self, word: bytes) -> float:
        if word[:STARTS[0]] not in self.starts:
            return 0.0
        return max(0.0, *(self.model.weights.get(key, 0.0) for key in _keys(word)))

    def __call__(self, text: str | None) -> float:
        words = self.decoder.words(text)
        words |= {self.undoubled[word] for word in words}
        total = self.model.prior + sum(map(self.weight, words))
        return 1 / (1 + math.exp(-min(total, 50.0)))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, score)``: how likely each whole text is toxic, from 0 to 1.

    Texts without words, null ones included, get the score of a text without
    toxic words.  Repeated rows are each scored, other columns ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        for batch in slices(batches):
            scores = pa.array(map(scorer, batch.column(1).to_pylist()), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), scores], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def keep_below(docs: DataFrame, model: ToxicityModel, limit: float) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores below ``limit``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        for batch in slices(batches):
            yield batch.filter(pa.array([scorer(text) < limit for text in batch.column("text").to_pylist()], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
