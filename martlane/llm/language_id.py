"""Language identification in two steps: the family first, then the language within it.

Related languages share most letter sequences, so one classifier over all
languages spends itself on the easy distinctions.  Here linear support vector
machines first tell families apart; within a family, one machine for each pair
of languages votes.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlane.llm.samples import feature_matrix, labelled_sample, parts, slices

#: Families of languages by ISO 639-1 code; a language not named here is a family of its own.
FAMILIES = {
    "germanic": "en de nl sv da no is af", "romance": "fr es it pt ro ca gl", "slavic": "ru uk pl cs sk bg sr hr sl",
}
UNDETERMINED = "und"
SEQUENCES = 4096
#: a to z and the bytes of non-ASCII letters; everything else is one gap.
_BYTE = np.zeros(256, np.uint32)
_BYTE[97:123] = _BYTE[65:91] = range(1, 27)
_BYTE[128:] = range(27, 155)


def features(texts: list[bytes | None]) -> np.ndarray:
    """A row per text: roots of the shares of its hashed three-byte sequences."""
    x = np.zeros((len(texts), SEQUENCES), np.float32)
    for row, text in zip(x, texts):
        for part in parts(text or b""):
            s = _BYTE[np.frombuffer(b" " + part + b" ", np.uint8)]
            code = (s[:-2] * np.uint32(155) + s[1:-1]) * np.uint32(155) + s[2:]
            code = code[(s[:-2] + s[1:-1] > 0) & (s[1:-1] + s[2:] > 0)]
            row += np.bincount((code * np.uint32(2654435761)) >> np.uint32(20), minlength=SEQUENCES)
        row[:] = np.sqrt(row / max(row.sum(), 1))
    return x


def fit_svm(x: np.ndarray, y: np.ndarray, cost: float = 10.0, steps: int = 200) -> np.ndarray:
    """A linear support vector machine with squared hinge loss; the last weight is the bias.

    ``y`` is -1 or 1, both sides weigh the same.  Rows of ``x`` have length 1 at most.
    """
    x = np.column_stack([x, np.ones(len(x), np.float32)])
    share = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1)).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    rate = 1 / (1 + 4 * cost)  # the loss's curvature is at most this for such rows
    for step in range(steps):  # Nesterov's accelerated gradient
        missing = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - rate * (ahead - 2 * cost * (x.T @ (share * y * missing)))
        ahead = new + step / (step + 3) * (new - w)
        w = new
    return w


@dataclass(frozen=True)
class LanguageModel:
    """Machines by name: one for each family against the rest, one for each pair within a family."""

    members: dict[str, list[str]]
    family: np.ndarray
    pairs: dict[tuple[str, str], np.ndarray]

    def predict(self, texts: list[bytes | None]) -> tuple[list[str], np.ndarray]:
        """Languages and scores from 0 to 1."""
        x, names = features(texts), list(self.members)
        x = np.column_stack([x, np.ones(len(x), np.float32)])
        chance = lambda margin: 1 / (1 + np.exp(-np.clip(3.0 * margin, -50, 50)))
        by_family = chance(x @ self.family.T)
        best = by_family.argmax(1)
        found, scores = np.empty(len(x), object), by_family.max(1).astype(np.float64)
        for k, family in enumerate(names):
            rows, langs = np.flatnonzero(best == k), self.members[family]
            votes = np.zeros((len(rows), len(langs)))
            for a, b in combinations(range(len(langs)), 2):
                won = chance(x[rows] @ self.pairs[langs[a], langs[b]])
                votes[:, a] += won
                votes[:, b] += 1 - won
            found[rows] = np.array(langs, object)[votes.argmax(1)]
            scores[rows] *= votes.max(1) / (len(langs) - 1) if len(langs) > 1 else 1
        return found.tolist(), scores


def fit(docs: DataFrame, classes: DataFrame, per_class: int = 1000,
        families: Mapping[str, str] = FAMILIES) -> LanguageModel | None:
    """Learn from ``classes`` (``doc_id``, ``class``: a language), at most ``per_class`` documents of each.

    Returns None if there is no labelled document.
    """
    sample = labelled_sample(docs.select("doc_id", "text"), classes, per_class)
    x, langs = feature_matrix(sample, lambda batch: features(batch.column("text").cast(pa.binary()).to_pylist()))
    if not langs:
        return None
    langs = np.array(langs)
    family_of = {lang: name for name, members in families.items() for lang in members.split()}
    members: dict[str, list[str]] = {}
    for lang in sorted(set(langs.tolist())):
        members.setdefault(family_of.get(lang, lang), []).append(lang)
    family = np.array([
        fit_svm(x, np.where(np.isin(langs, own), 1, -1).astype(np.float32)) for own in members.values()
    ])
    pairs = {}
    for own in members.values():
        for a, b in combinations(own, 2):
            rows = np.isin(langs, [a, b])
            pairs[a, b] = fit_svm(x[rows], np.where(langs[rows] == a, 1, -1).astype(np.float32))
    return LanguageModel(members, family, pairs)


def predict(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``(doc_id, lang_pred, score)`` of every whole text.

    A text that is null or has no letter gets ``und`` with score 0, as does every
    text without a model.  Repeated rows are each predicted, other columns ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = part.column(1).cast(pa.binary()).to_pylist()
            found, scores = model.predict(texts) if model else ([UNDETERMINED] * len(texts), np.zeros(len(texts)))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(2), pa.array(found, pa.string()), pa.array(scores)],
                ["doc_id", "letters", "lang_pred", "score"],
            )

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters")
    found = docs.select(F.col("doc_id").cast("long"), "text", letters).mapInArrow(
        run, "doc_id long, letters boolean, lang_pred string, score double")
    return found.select(
        "doc_id", F.when(F.col("letters"), F.col("lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(F.col("letters"), F.col("score")).otherwise(0.0).alias("score"),
    )
