"""Bounded labelled samples for fitting, and whole texts in parts of bounded size."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from xxhash import xxh64_intdigest

from martlane.session import run_dir


def fold(id_col: str, folds: int) -> Column:
    """A row's fold from 0 to ``folds - 1``: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string")) % folds


def labelled_sample(docs: DataFrame, classes: DataFrame, per_class: int) -> DataFrame:
    """Texts of at most ``per_class`` documents of each class, chosen by a hash of their id.

    ``classes`` holds ``doc_id`` and ``class``; rows with a null class are left
    out.  The sample is written once, so that fitting doesn't scan ``docs`` again.
    """
    span = 1 << 40
    place = F.pmod(F.xxhash64("doc_id"), F.lit(span))
    known = classes.where("class is not null").select("doc_id", "class", place.alias("place"))
    sizes = F.broadcast(known.groupBy("class").count())  # a row per class
    # Twice the rows needed are ranked, however large a class is.
    near = known.join(sizes, "class").where(F.col("place").cast("double") * F.col("count") <= 2.0 * per_class * span)
    order = Window.partitionBy("class").orderBy("place", "doc_id")
    chosen = near.withColumn("nth", F.row_number().over(order))
    ids = chosen.where(F.col("nth") <= per_class).select("doc_id", "class")
    folder = run_dir(docs.sparkSession, "sample")
    docs.join(F.broadcast(ids), "doc_id").write.parquet(folder)  # per_class bounds the broadcast side
    return docs.sparkSession.read.parquet(folder)


def slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The batches in slices of few rows, so that only their texts are Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def parts(text: bytes, size: int = 1 << 20) -> Iterator[bytes]:
    """The text in parts of about ``size`` bytes, cut at white space."""
    start = 0
    while len(text) - start > size:
        end = min((p for p in (text.find(c, start + size) for c in (b" ", b"\n", b"\t", b"\r")) if p >= 0),
                  default=len(text))
        yield text[start:end]
        start = end
    yield text[start:]


def without_copies(sample: DataFrame, sketches: int = 4) -> DataFrame:
    """One document of each group of near copies in a class, so that no copied text counts as evidence twice.

    Texts that share the smallest hash of their three-word sequences, under any
    of several hash functions, count as copies: near copies almost always do,
    other texts hardly ever.
    """
    names = [f"sketch{k}" for k in range(sketches)]
    factors = np.random.default_rng(1).integers(0, 2**63, sketches, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = np.zeros((batch.num_rows, sketches), np.int64)
            for row, text in zip(rows, batch.column("text").cast(pa.binary()).to_pylist()):
                words = (text or b"").lower().split()
                shingles = map(b" ".join, zip(words, words[1:], words[2:])) if len(words) > 2 else [b" ".join(words)]
                hashes = np.fromiter(map(xxh64_intdigest, shingles), np.uint64)
                row[:] = [(hashes * factor).min().view(np.int64) for factor in factors]
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, rows.T.copy())],
                                             [*batch.schema.names, *names])

    schema = StructType([*sample.schema, *(StructField(name, LongType()) for name in names)])
    found = sample.mapInArrow(run, schema)
    for name in names:
        found = found.dropDuplicates(["class", name])
    return found.drop(*names)


def feature_matrix(sample: DataFrame, features: Callable[[pa.RecordBatch], np.ndarray]) -> tuple[np.ndarray, list]:
    """The features and classes of a bounded sample, gathered for fitting.

    ``features`` gets batches with the columns of ``sample`` and returns a row of
    32-bit floats for each document.  Most of them are zero, so rows travel
    compressed, and they are put in order here: a sort by Spark would gather
    whole rows as bounds of its ranges.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            rows = [zlib.compress(x.tobytes(), 1) for x in features(part).astype(np.float32)]
            yield pa.RecordBatch.from_arrays([part.column("class").cast(pa.string()), pa.array(rows, pa.binary())],
                                             ["class", "x"])

    found = sample.mapInArrow(run, "class string, x binary").toArrow().to_pydict()
    rows = sorted(zip(found["class"], map(zlib.decompress, found["x"])))
    x = np.frombuffer(b"".join(row for _, row in rows), np.float32)
    return x.reshape(len(rows), -1) if rows else x.reshape(0, 0), [name for name, _ in rows]
