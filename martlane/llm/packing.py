"""Packing documents into fixed-length token sequences, best fit after dominance reduction.

Only the lengths of the pieces matter for the packing, and there are at most
``capacity`` of them.  So the packing is planned on the count of each length:
a table whose size does not grow with the corpus.  The plan first fixes sets
that provably lose nothing (Martello and Toth's dominance criterion, for sets
of up to three pieces), then places the rest by best fit, longest first.  Spark
numbers the pieces of each length, and a piece's number gives its place.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlane.llm.encoding import Encoder
from martlane.session import run_dir


@dataclass(frozen=True)
class Slot:
    """Where the pieces of one length with ranks ``first_rank`` up to ``end_rank`` go.

    Sequences from ``first_sequence`` on take ``each`` of them, from ``offset`` on.
    """

    length: int
    first_rank: int
    end_rank: int
    each: int
    first_sequence: int
    offset: int


class _Stock:
    """Counts of the lengths not placed yet, with the searches that the criterion needs."""

    def __init__(self, counts: dict[int, int]):
        self.left = {w: n for w, n in counts.items() if n > 0}
        self.sizes = sorted(self.left)

    def take(self, length: int, n: int) -> None:
        self.left[length] -= n
        if not self.left[length]:
            del self.left[length]
            self.sizes.remove(length)

    def add(self, length: int, n: int) -> None:
        if length not in self.left:
            insort(self.sizes, length)
        self.left[length] = self.left.get(length, 0) + n

    def smallest(self, n: int, above: int = 0) -> list[int]:
        """The ``n`` smallest pieces longer than ``above``, with repeats; fewer if no more are left."""
        found: list[int] = []
        for w in self.sizes[bisect_right(self.sizes, above):][:n]:
            found += [w] * min(n, self.left[w])
        return found[:n]

    def largest(self, room: int) -> int | None:
        at = bisect_right(self.sizes, room)
        return self.sizes[at - 1] if at else None


def _dominating(stock: _Stock, room: int) -> list[int] | None:
    """Pieces that fill ``room`` at least as well as any others could, or None if that isn't certain."""
    fits = lambda pieces, n: len(pieces) == n and sum(pieces) <= room
    low = stock.smallest(3)
    if not fits(low[:1], 1):
        return []
    best = stock.largest(room)
    if best == room or not fits(low[:2], 2):
        return [best]
    if fits(low, 3):
        return None
    # At most two more fit.  The largest that fits, with the largest beside it, beats every
    # other pair unless two pieces longer than the second one also fit together.
    stock.take(best, 1)
    second = stock.largest(room - best)
    stock.add(best, 1)
    if second is None or fits(stock.smallest(2, above=second), 2):
        return None
    return [best, second]


def _best_fit(stock: _Stock, capacity: int) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """Best fit, longest first, over equal sequences at a time: ``(copies, [(length, each), ...])``."""
    opened: dict[int, list[tuple[int, list[tuple[int, int]]]]] = {}
    rooms = np.zeros(capacity + 1, bool)

    def put(room: int, copies: int, content: list[tuple[int, int]]) -> None:
        if copies:
            opened.setdefault(room, []).append((copies, content))
            rooms[room] = True

    for length in reversed(stock.sizes):
        n = stock.left[length]
        while n:
            found = np.flatnonzero(rooms[length:])
            room = length + int(found[0]) if len(found) else capacity
            each = min(n, room // length)
            if len(found):
                copies, content = opened[room].pop()
                rooms[room] = bool(opened[room])
            else:
                copies, content = n // each, []
            used = min(copies, n // each)
            put(room, copies - used, content)
            put(room - each * length, used, [*content, (length, each)])
            n -= used * each
    for groups in opened.values():
        yield from groups


def plan_sequences(counts: dict[int, int], capacity: int) -> list[Slot]:
    """Places for ``counts[length]`` pieces of each length in sequences of ``capacity`` tokens."""
    stock, patterns = _Stock(counts), []
    for length in sorted(counts, reverse=True):
        while stock.left.get(length):
            stock.take(length, 1)
            partners = _dominating(stock, capacity - length)
            stock.add(length, 1)
            if partners is None:
                break
            fixed = [length, *partners]
            copies = min(stock.left[w] // fixed.count(w) for w in fixed)
            for w in set(fixed):
                stock.take(w, copies * fixed.count(w))
            patterns.append((copies, [(w, fixed.count(w)) for w in dict.fromkeys(fixed)]))
    patterns += _best_fit(stock, capacity)

    slots, sequence, ranks = [], 0, dict.fromkeys(counts, 0)
    for copies, content in patterns:
        offset = 0
        for length, each in content:
            end = ranks[length] + copies * each
            slots.append(Slot(length, ranks[length], end, each, sequence, offset))
            ranks[length], offset = end, offset + length * each
        sequence += copies
    return slots


def cut_documents(
    docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Token pieces of every document: ``doc_id, piece, start, length, ids``.

    A document is its text's ids and ``end_id``.  One longer than ``capacity``
    is cut so that all pieces but the first are full.  ``ids`` holds unsigned
    little-endian 32-bit integers.  A null text counts as empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = Encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows: list[tuple] = []
            size = 0
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids, doc_id = encoder.encode(text.as_py()) + end, doc_id.as_py()
                total = len(ids) // 4
                first = total % capacity or min(total, capacity)
                bounds = [0, *range(first, total + 1, capacity)]
                rows += [(doc_id, k, a, b - a, ids[4 * a:4 * b]) for k, (a, b) in enumerate(zip(bounds, bounds[1:]))]
                size += len(ids)
                if size > 4 << 20:
                    yield _pieces(rows)
                    rows, size = [], 0
            if rows:
                yield _pieces(rows)

    ids = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return ids.mapInArrow(run, "doc_id long, piece int, start long, length long, ids binary")


def _pieces(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary()}
    columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), kinds.values())]
    return pa.RecordBatch.from_arrays(columns, list(kinds))


def pack_pieces(pieces: DataFrame, capacity: int = 2048, rows_per_salt: int = 200_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every row of ``pieces``.

    Only ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``) are read; all
    columns are carried along, so drop wide ones that aren't needed.  Sequences
    are gapless from offset 0.  Repeated rows are packed each time, and an
    empty table gives no rows.
    """
    spark = pieces.sparkSession
    folder = run_dir(spark, "pieces")
    pieces.write.parquet(folder)
    rows = spark.read.parquet(folder)
    counts = {r["length"]: r["count"] for r in rows.groupBy("length").count().collect()}  # at most capacity rows
    slots = plan_sequences(counts, capacity)
    table = spark.createDataFrame(
        [astuple(s) for s in slots],
        "length long, first_rank long, end_rank long, each long, first_sequence long, place long",
    )
    # A length may hold most pieces, so its rows are numbered in salted parts and the parts in order.
    salts = sum(counts.values()) // rows_per_salt + 1
    salted = rows.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(salts)))
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    bases = salted.groupBy("length", "salt").count().select(
        "length", "salt", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base")
    )
    within = Window.partitionBy("length", "salt").orderBy("doc_id", "piece")
    ranked = (
        salted.withColumn("nth", F.row_number().over(within) - 1).join(bases, ["length", "salt"])
        .withColumn("rank", F.col("base") + F.col("nth"))
    )
    placed = ranked.join(
        F.broadcast(table), (ranked["length"] == table["length"]) & F.col("rank").between(
            F.col("first_rank"), F.col("end_rank") - 1)
    )
    nth = F.col("rank") - F.col("first_rank")
    return placed.select(
        *[ranked[c] for c in pieces.columns],
        (F.col("first_sequence") + F.floor(nth / F.col("each"))).alias("sequence_id"),
        (F.col("place") + nth % F.col("each") * ranked["length"]).alias("offset"),
    )


def sequences(packed: DataFrame) -> DataFrame:
    """``(sequence_id, ids)``: the packed sequences, joined from pieces that kept their ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))  # at most one sequence's tokens
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.aggregate("parts.ids", F.lit(b""), lambda out, ids: F.concat(out, ids)).alias("ids")
    )
