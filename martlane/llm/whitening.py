"""Whitening of embeddings: uncorrelated components of unit variance, the widest first.

The centred rows are reduced by QR decompositions, block by block and then of
the blocks' triangles, to one triangle R with the same covariance.  Householder
reflections make R bidiagonal.  The differential quotient-difference algorithm
(dqds) finds its singular values, the small ones as accurately as the large
ones, and twisted factorisations give the direction of each.  Products of
columns are never summed, so a large mean or a wide range of variances costs
no digits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlane.llm.pivot_search import usable

_EPS = np.finfo(float).eps


@dataclass
class Whitening:
    """``n`` vectors with the column ``sums``; unit ``directions`` as columns, by falling variance."""

    n: int
    sums: list
    variances: np.ndarray
    directions: np.ndarray
    total_variance: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(a, b, v)``: diagonal and upper diagonal of ``u.T @ r @ v`` for some orthogonal ``u``."""
    r, size = r.copy(), len(r)
    v = np.eye(size)

    def reflector(x: np.ndarray) -> np.ndarray:
        """A unit vector (or zero) whose reflection turns ``x`` into its first axis."""
        top = np.abs(x).max(initial=0)
        if not top:
            return np.zeros_like(x)
        w = x / top
        w[0] += np.copysign(np.linalg.norm(w), w[0])
        return w / np.linalg.norm(w)

    for k in range(size):
        w = reflector(r[k:, k])
        r[k:, k:] -= 2 * np.outer(w, w @ r[k:, k:])
        if k + 1 < size:
            w = reflector(r[k, k + 1:])
            r[k:, k + 1:] -= 2 * np.outer(r[k:, k + 1:] @ w, w)
            v[:, k + 1:] -= 2 * np.outer(v[:, k + 1:] @ w, w)
    return np.diag(r).copy(), np.diag(r, 1).copy(), v


def _parts(e: np.ndarray, scale: np.ndarray) -> list[slice]:
    """The parts between entries of ``e`` that are negligible beside ``scale``; each can be solved on its own."""
    cuts = [0, *(np.flatnonzero(e <= (4 * _EPS) ** 2 * scale) + 1).tolist(), len(e) + 1]
    return [slice(*ends) for ends in zip(cuts, cuts[1:])]


def squared_singular_values(q: np.ndarray, e: np.ndarray) -> list[float]:
    """Squared singular values of an upper bidiagonal matrix with the squares ``q`` on and ``e`` above the diagonal, by dqds."""
    found, waiting = [], [(q, e, 0.0)]
    while waiting:
        q, e, moved = waiting.pop()
        if len(q) == 1:
            found.append(float(moved + q[0]))
            continue
        parts = _parts(e, moved + np.maximum(q[:-1], q[1:]))
        if len(parts) > 1:
            waiting += [(q[part], e[part.start:part.stop - 1], moved) for part in parts]
            continue
        q, e = (q.tolist(), e.tolist()) if q[0] >= q[-1] else (q[::-1].tolist(), e[::-1].tolist())
        # Without a shift, the sum of 1/d is that of the inverse squares, so its inverse lies below the smallest of them.
        d, inverses = q[0], 1 / q[0] if q[0] else np.inf
        for above, below in zip(e, q[1:]):
            d *= below / (d + above)
            inverses += 1 / d if d else np.inf
        shift = (1 - 8 * len(q) * _EPS) / inverses
        while (step := _shifted(q, e, shift)) is None:  # rounding made the shift too large
            shift = shift / 2 if shift > 1e-300 else 0.0
        waiting.append((np.array(step[0]), np.array(step[1]), moved + shift))
    return found


def _shifted(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """The squares of a bidiagonal matrix whose squared singular values are less by ``shift``; None if one would be negative."""
    d, new_q, new_e = q[0] - shift, [], []
    for above, below in zip(e, q[1:]):
        if d < 0:
            return None
        new_q.append(d + above)
        ratio = below / new_q[-1]
        new_e.append(above * ratio)
        d = d * ratio - shift
    return None if d < 0 else ([*new_q, d], new_e)


def twisted_vector(a: np.ndarray, b: np.ndarray, value: float) -> np.ndarray:
    """The unit right singular vector of the bidiagonal matrix for the squared singular value ``value``.

    The shifted matrix of products is factorised from the top and from the
    bottom.  The vector starts where both meet with the smallest remainder.
    """
    size, floor = len(a), _EPS * _EPS * max(value, 1e-300)
    down, up = np.empty(size), np.empty(size)  # what is left of each diagonal entry from above and from below
    to_next, to_last = np.zeros(size), np.zeros(size)
    down[0], up[-1] = -value, a[-1] ** 2 - value
    for i in range(size - 1):
        pivot = down[i] + a[i] ** 2 or floor
        to_next[i] = a[i] * b[i] / pivot
        down[i + 1] = down[i] * (b[i] ** 2 / pivot) - value
    for i in range(size - 2, -1, -1):
        pivot = up[i + 1] + b[i] ** 2 or floor
        to_last[i + 1] = a[i] * b[i] / pivot
        up[i] = up[i + 1] * (a[i] ** 2 / pivot) - value
    start = int(np.abs(down + up + value).argmin())
    z = np.zeros(size)
    z[start] = 1
    for i in range(start - 1, -1, -1):
        z[i] = -to_next[i] * z[i + 1]
    for i in range(start + 1, size):
        z[i] = -to_last[i] * z[i - 1]
    return z / np.linalg.norm(z)


def _apart(a: np.ndarray, b: np.ndarray, value: float, z: np.ndarray, close: list[np.ndarray]) -> np.ndarray:
    """``z`` made orthogonal to the vectors of almost equal values; if it was one of them, another of their space."""

    def project(z: np.ndarray) -> np.ndarray:
        for w in close * 2:
            z = z - (w @ z) * w
        return z

    apart = project(z)
    if np.linalg.norm(apart) < 0.1:
        # Inverse iteration, with the values of the vectors found before moved far away.
        matrix = np.diag(a) + np.diag(b, 1)
        products = matrix.T @ matrix - value * (1 + 8 * _EPS) * np.eye(len(a))
        products += 10 * np.abs(products).max() * sum(np.outer(w, w) for w in close)
        apart = project(np.random.default_rng(len(close)).normal(size=len(a)))
        for _ in range(3):
            apart = project(np.linalg.solve(products, apart / np.linalg.norm(apart)))
    return apart / np.linalg.norm(apart)


def widest_directions(r: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest squared singular values of ``r``, and their right singular vectors as columns.

    Values that are zero up to rounding are left out.
    """
    scale = np.abs(r).max(initial=0)
    if not scale:
        return np.empty(0), np.empty((len(r), 0))
    a, b, v = bidiagonal(r / scale)
    parts = _parts(b**2, np.full(len(b), max(np.abs(a).max(), np.abs(b).max(initial=0)) ** 2))
    values = sorted(((value, i) for i, part in enumerate(parts)
                     for value in squared_singular_values(a[part] ** 2, b[part.start:part.stop - 1] ** 2)), reverse=True)
    values = [pair for pair in values[:k] if pair[0] > (len(r) * _EPS) ** 2 * values[0][0]]
    columns, found = np.zeros((len(r), len(values))), []
    for column, (value, i) in zip(columns.T, values):
        own = a[parts[i]], b[parts[i].start:parts[i].stop - 1]
        close = [z for other, j, z in found if j == i and other - value <= 1e-3 * value]
        z = _apart(*own, value, twisted_vector(*own, value), close)
        found.append((value, i, z))
        column[parts[i]] = z
    directions = v @ columns
    return np.array([value for value, _ in values]) * scale**2, directions


def _rows(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of one matrix; missing trailing components count as zero."""
    flat, lengths = vectors.flatten().to_numpy(), vectors.value_lengths().to_numpy()
    if (lengths == width).all():
        return flat.reshape(len(vectors), width)
    x = np.zeros((len(vectors), width), flat.dtype)
    x[np.arange(width) < lengths[:, None]] = flat
    return x


def _reduce(frame: DataFrame, schema: str, fold: Callable[[Iterator[pa.RecordBatch]], pa.RecordBatch | None], wide: int = 32) -> list:
    """Fold every partition of ``frame`` to one row, then about ``wide`` rows at a time, until one is left; none without rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = fold(batches)
        if row is not None:
            yield row

    parts = frame.rdd.getNumPartitions()
    frame = frame.mapInArrow(run, schema)
    while parts > 1:
        parts = -(-parts // wide)
        frame = frame.repartition(parts).mapInArrow(run, schema)
    return frame.collect()


def fit(vectors: DataFrame, k: int = 8, vector_col: str = "embedding") -> Whitening:
    """Learn the ``k`` widest components of all vectors.

    Vectors that are null or hold null or non-finite components take no part;
    shorter ones are padded with zeros.  Sums of whole numbers are exact.
    Directions without variance are left out, so an empty table has none.
    """
    rows = vectors.where(usable(F.col(vector_col))).select(F.col(vector_col).alias("x"))
    width = rows.agg(F.max(F.size("x"))).first()[0] or 0
    kind = rows.schema["x"].dataType.elementType
    whole = kind.typeName() in ("byte", "short", "integer", "long")
    number = "long" if whole else "double"
    rows = rows.select(F.col("x").cast(f"array<{number}>").alias("x"))

    def add(batches: Iterator[pa.RecordBatch]) -> pa.RecordBatch | None:
        n, sums = 0, np.zeros(width, np.int64 if whole else float)
        for batch in batches:
            if batch.num_columns == 1:
                n, sums = n + batch.num_rows, sums + _rows(batch.column(0), width).sum(0)
            else:
                n, sums = n + sum(batch.column(0).to_pylist()), sums + _rows(batch.column(1), width).sum(0)
        return pa.RecordBatch.from_pydict({"n": [n], "sums": pa.array([sums])}) if n else None

    found = _reduce(rows, f"n long, sums array<{number}>", add)
    if not found or not width:
        return Whitening(0, [0] * width, np.empty(0), np.empty((width, 0)), 0.0)
    n, sums = found[0]
    mean = np.array([s / n for s in sums])

    def triangle(batches: Iterator[pa.RecordBatch]) -> pa.RecordBatch | None:
        r = np.empty((0, width))
        for batch in batches:
            x = _rows(batch.column(0), width) - mean if batch.schema.names == ["x"] else \
                np.frombuffer(b"".join(batch.column(0).to_pylist())).reshape(-1, width)
            r = np.linalg.qr(np.concatenate([r, x]), mode="r")
        return pa.RecordBatch.from_pydict({"r": [r.tobytes()]}) if len(r) else None

    r = np.zeros((width, width))
    (last,), = _reduce(rows, "r binary", triangle)
    last = np.frombuffer(last).reshape(-1, width)
    r[:len(last)] = last
    values, directions = widest_directions(r, k)
    return Whitening(n, list(sums), values / n, directions, float((r**2).sum() / n))


def whiten(vectors: DataFrame, model: Whitening, vector_col: str = "embedding", out_col: str = "whitened") -> DataFrame:
    """``vectors`` with their components along the model's directions, each of unit variance over the fitted vectors.

    Rows whose vector is null or holds null or non-finite components are left out.
    """
    width, scale = len(model.sums), 1 / np.sqrt(model.variances)
    mean, directions = model.mean if model.n else np.zeros(width), model.directions * scale

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _rows(batch.column(vector_col).cast(pa.list_(pa.float64())), width)
            found = (x - mean) @ directions
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(found), pa.list_(pa.float64()))],
                                             [*batch.schema.names, out_col])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in vectors.schema)
    return vectors.where(usable(F.col(vector_col))).mapInArrow(run, f"{schema}, {out_col} array<double>")


def identity_error(whitened: DataFrame, k: int, column: str = "whitened") -> float:
    """The largest difference between the covariance of ``k`` whitened components and the identity."""

    def add(batches: Iterator[pa.RecordBatch]) -> pa.RecordBatch | None:
        total = np.zeros((k + 1, k + 1))
        for batch in batches:
            if batch.schema.names == ["w"]:
                w = np.column_stack([np.ones(batch.num_rows), _rows(batch.column(0), k)])
                total += w.T @ w
            else:
                total += np.array(batch.column(0).to_pylist()).sum(0).reshape(k + 1, k + 1)
        return pa.RecordBatch.from_pydict({"total": pa.array([total.ravel()])}) if total[0, 0] else None

    found = _reduce(whitened.select(F.col(column).alias("w")), "total array<double>", add)
    if not found or not k:
        return 0.0
    total = np.array(found[0]["total"]).reshape(k + 1, k + 1)
    total /= total[0, 0]
    return float(np.abs(total[1:, 1:] - np.outer(total[0, 1:], total[0, 1:]) - np.eye(k)).max())
