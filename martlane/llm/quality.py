"""Text quality by a factorisation machine over hashed words and structure.

The machine scores ``w0 + w.x`` plus every pairwise interaction ``<v_i, v_j> x_i
x_j``.  With ``k`` factors that sum is half of ``(V'x)^2 - (V^2)'(x^2)``, summed
over factors, so scoring is linear in the number of features.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlane.llm.samples import feature_matrix, labelled_sample, parts, slices

WORDS = 2048
#: Kinds of bytes whose shares describe a text's structure.
_KINDS = [
    bytes(range(65, 91)), bytes(range(97, 123)), bytes(range(48, 58)), b" ", b"\n", b"#*$%&|<>", b".,", b"!?;:",
    bytes(range(128, 256)),
]
_KIND = np.zeros((256, len(_KINDS)))
for _k, _bytes in enumerate(_KINDS):
    _KIND[list(_bytes), _k] = 1
_STRUCTURE = len(_KINDS) + 4


def features(texts: Sequence[bytes | None], metadata: np.ndarray) -> np.ndarray:
    """A row per text: roots of hashed word shares, structure statistics, logarithms of the metadata."""
    x = np.zeros((len(texts), WORDS + _STRUCTURE + metadata.shape[1]), np.float32)
    for row, text in zip(x, texts):
        words, kinds, n, letters = np.zeros(WORDS), np.zeros(256), 0, 0
        for part in parts(text or b""):
            found = part.split()
            words += np.bincount(np.fromiter(map(crc32, found), np.int64, len(found)) % WORDS, minlength=WORDS)
            kinds += np.bincount(np.frombuffer(part, np.uint8), minlength=256)
            n, letters = n + len(found), letters + sum(map(len, found))
        lines = (text or b"").split(b"\n")
        row[:WORDS] = np.sqrt(words / max(n, 1))
        row[WORDS:WORDS + len(_KINDS)] = kinds @ _KIND / max(kinds.sum(), 1)
        row[WORDS + len(_KINDS):WORDS + _STRUCTURE] = (
            math.log1p(n) / 10, letters / max(n, 1) / 10, 1 - len(set(lines)) / len(lines), (words**2).sum() / max(n, 1)**2,
        )
    x[:, WORDS + _STRUCTURE:] = np.log1p(np.clip(np.nan_to_num(metadata), 0, None)) / 10
    return x


@dataclass(frozen=True)
class FactorisationMachine:
    bias: float
    linear: np.ndarray
    factors: np.ndarray

    def logits(self, x: np.ndarray) -> np.ndarray:
        pairs = (x @ self.factors) ** 2 - (x**2) @ self.factors**2
        return self.bias + x @ self.linear + pairs.sum(1) / 2


def fit_machine(
    x: np.ndarray, y: np.ndarray, factors: int = 8, steps: int = 300, rate: float = 0.02, decay: float = 1e-4
) -> FactorisationMachine:
    """Fit by full-batch Adam on the logistic loss; ``y`` is 0 or 1."""
    rng = np.random.default_rng(0)
    w = [np.zeros(1), np.zeros(x.shape[1]), rng.normal(0, 0.05, (x.shape[1], factors))]
    w = [part.astype(np.float32) for part in w]
    first, second, squares = [0 * p for p in w], [0 * p for p in w], x**2
    for step in range(1, steps + 1):
        sums = x @ w[2]
        logits = w[0] + x @ w[1] + (sums**2 - squares @ w[2] ** 2).sum(1) / 2
        error = ((1 / (1 + np.exp(-np.clip(logits, -30, 30))) - y) / len(y)).astype(np.float32)
        slopes = [error.sum(keepdims=True), x.T @ error + decay * w[1],
                  x.T @ (error[:, None] * sums) - (squares.T @ error)[:, None] * w[2] + decay * w[2]]
        for k, slope in enumerate(slopes):
            first[k] = 0.9 * first[k] + 0.1 * slope
            second[k] = 0.99 * second[k] + 0.01 * slope**2
            w[k] = w[k] - rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-7)
    return FactorisationMachine(float(w[0][0]), w[1], w[2])


def _batch_features(batch: pa.RecordBatch, metadata: Sequence[str]) -> np.ndarray:
    numbers = [batch.column(c).cast(pa.float64()).fill_null(0).to_numpy(zero_copy_only=False) for c in metadata]
    return features(batch.column("text").cast(pa.binary()).to_pylist(),
                    np.column_stack(numbers) if numbers else np.zeros((batch.num_rows, 0)))


def fit(
    docs: DataFrame, labels: DataFrame, per_class: int = 2000, metadata: Sequence[str] = ("n_chars",)
) -> FactorisationMachine:
    """Learn from ``labels`` (``doc_id``, ``class`` 0 or 1), at most ``per_class`` documents of each class.

    Both classes weigh the same in the fit; the bias is then moved to their
    true shares.  Without labels of both classes every text scores that share.
    """
    sample = labelled_sample(docs.select("doc_id", "text", *metadata), labels, per_class)
    x, classes = feature_matrix(sample, lambda batch: _batch_features(batch, metadata))
    y = np.array([int(c) for c in classes], np.float32)
    seen = {r["class"]: r["count"] for r in labels.groupBy("class").count().collect()}
    odds = math.log((seen.get(1, 0) + 1) / (seen.get(0, 0) + 1))
    if len(set(classes)) < 2:
        width = WORDS + _STRUCTURE + len(metadata)
        return FactorisationMachine(odds, np.zeros(width, np.float32), np.zeros((width, 1), np.float32))
    machine = fit_machine(x, y)
    sampled = math.log((y.sum() + 1) / ((1 - y).sum() + 1))
    return FactorisationMachine(machine.bias + odds - sampled, machine.linear, machine.factors)


def _scored(
    batches: Iterator[pa.RecordBatch], machine: FactorisationMachine, metadata: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for part in slices(batches):
        logits = machine.logits(_batch_features(part, metadata)).astype(np.float64)
        yield part, 1 / (1 + np.exp(-np.clip(logits, -50, 50)))


def score(docs: DataFrame, machine: FactorisationMachine, metadata: Sequence[str] = ("n_chars",)) -> DataFrame:
    """``(doc_id, score)``: how likely each whole text has label 1, from 0 to 1.

    Null and empty texts are scored from their metadata, null metadata counts
    as zero, and repeated rows are each scored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, scores in _scored(batches, machine, metadata):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text", *metadata).mapInArrow(run, "doc_id long, score double")


def keep_from(
    docs: DataFrame, machine: FactorisationMachine, limit: float, metadata: Sequence[str] = ("n_chars",)
) -> DataFrame:
    """The rows of ``docs``, with all their columns, that score ``limit`` or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, scores in _scored(batches, machine, metadata):
            yield part.filter(pa.array(scores >= limit))

    return docs.mapInArrow(run, docs.schema)
