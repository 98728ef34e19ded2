"""Near-duplicate groups by SimHash fingerprints and one-wildcard segment signatures.

A fingerprint has 64 bits.  Two fingerprints that differ in at most ``d`` bits,
cut into ``d // 2 + 1`` segments, have a segment that differs in at most one
bit.  So each segment is indexed once per bit with that bit left out, and equal
signatures bring every close pair together.  Signatures are first only counted:
most are alone or in twos, and two are checked from their minimum and maximum.
The few crowded ones are compared in blocks of bounded size that return a
spanning set of links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlane.operators.components import connected_components
from martlane.llm.samples import parts, slices
from martlane.session import run_dir
from martlane.sources.tables import spread

#: Most fingerprints of a crowded signature that one comparison block takes from one side.
BLOCK = 8192


def fingerprint(text: bytes | None, width: int = 3) -> int:
    """SimHash of the word shingles of ``text``, as an unsigned 64-bit integer.

    A-Z are lower-cased, words are parted by ASCII white space, and repeated
    shingles count each time.  A bit is set if over half of the shingles'
    XXH64 hashes (seed 42) have it.  Fewer than ``width`` words make one
    shingle; no words give zero.
    """
    set_bits, total, words = np.zeros(64, np.uint64), 0, []
    for part in parts((text or b"").lower()):
        words += part.split()
        if len(words) >= width:
            shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
            hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64)
            set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0)
            total += len(hashes)
            words = words[len(words) - width + 1:]
    if not total:
        return xxhash.xxh64_intdigest(b" ".join(words), 42) if words else 0
    return int(np.packbits(2 * set_bits > total, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, width: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, fp)`` of every row; ``fp`` holds the 64 bits as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            prints = [fingerprint(text, width) for text in batch.column(1).cast(pa.binary()).to_pylist()]
            fp = pa.array(np.array(prints, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), fp], ["doc_id", "fp"])

    ids = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return ids.mapInArrow(run, "doc_id long, fp long")


def _masks(max_bits: int) -> list[tuple[int, int, bool]]:
    """For every bit: its segment without it, the bit, and whether it is the segment's first bit."""
    parts = max_bits // 2 + 1
    edges = [64 * i // parts for i in range(parts + 1)]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    return [
        (signed(((1 << high) - (1 << low)) ^ (1 << bit)), signed(1 << bit), bit == low)
        for low, high in zip(edges, edges[1:]) for bit in range(low, high)
    ]


def _signatures(prints: DataFrame, max_bits: int) -> DataFrame:
    """One row per fingerprint and left-out bit: ``bit``, ``rest`` (the segment's other bits), ``side``."""
    masks = F.array(*[
        F.struct(F.lit(k).cast("short").alias("bit"), F.lit(mask).alias("mask"), F.lit(one).alias("one"),
                 F.lit(first).alias("first"))
        for k, (mask, one, first) in enumerate(_masks(max_bits))
    ])
    rows = prints.select("fp", F.explode(masks).alias("m"))
    return rows.select(
        "fp", "m.bit", "m.first", F.col("fp").bitwiseAND(F.col("m.mask")).alias("rest"),
        (F.col("fp").bitwiseAND(F.col("m.one")) != 0).alias("side"),
    )


def spanning_links(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same fingerprints as all pairs within ``max_bits`` would.

    A search from each group's first member compares newly reached members with
    those not reached yet, so dense groups take few comparisons.
    """
    rest, ends, centres = prints, [], []
    while len(rest) > 1:
        centre, fresh, rest = rest[0], rest[:1], rest[1:]
        while len(fresh) and len(rest):
            reached = np.zeros(len(rest), bool)
            for part in np.array_split(fresh, len(fresh) * len(rest) // 4_000_000 + 1):
                reached |= (np.bitwise_count((part[:, None] ^ rest[None, :]).view(np.uint64)) <= max_bits).any(0)
            fresh, rest = rest[reached], rest[~reached]
            ends.append(fresh)
            centres.append(np.full(len(fresh), centre))
    join = lambda parts: np.concatenate(parts) if parts else np.empty(0, prints.dtype)
    return join(ends), join(centres)


def links(prints: DataFrame, max_bits: int = 3, block: int = BLOCK) -> DataFrame:
    """Links ``(a, b)`` that join all distinct fingerprints ``fp`` within ``max_bits`` of each other."""
    keys = ["bit", "rest"]
    shared = (
        _signatures(prints, max_bits).groupBy(*keys)
        .agg(F.count("*").alias("n"), F.min("fp").alias("a"), F.max("fp").alias("b"),
             F.first("first").alias("first"), (F.min("side") != F.max("side")).alias("differ"))
        # Equal segments meet at every left-out bit; the first one is enough for them.
        .where((F.col("n") > 1) & (F.col("first") | F.col("differ")))
    )
    folder = run_dir(prints.sparkSession, "signatures")
    shared.select(*keys, "n", "a", "b").write.parquet(folder)
    shared = prints.sparkSession.read.parquet(folder)
    pairs = shared.where(
        (F.col("n") == 2) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    ).select("a", "b")

    blocks = F.ceil(F.col("n") / block).cast("int")
    # Signatures are 64 times as many as fingerprints, which Spark doesn't foresee when it looks for a side to broadcast.
    members = (
        _signatures(prints, max_bits).hint("merge").join(shared.where("n > 2").select(*keys, "n"), keys)
        .withColumn("blocks", blocks)
        .withColumn("own", F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .groupBy(*keys, F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
        .agg(F.collect_list("fp").alias("fps"))
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [spanning_links(np.unique(fps.values.to_numpy()), max_bits) for fps in batch.column(0)]
            if found:
                a, b = (np.concatenate(side) for side in zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return pairs.unionAll(members.select("fps").mapInArrow(compare, "a long, b long"))


def near_duplicates(
    docs: DataFrame, width: int = 3, max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text", share: int = 1_000_000
) -> DataFrame:
    """``(doc_id, fp, component_id)``: each row's fingerprint and near-duplicate group.

    Fingerprints link at ``max_bits`` or fewer differing bits, and
    ``component_id`` is the smallest id reachable over links.  A null or empty
    text has fingerprint zero and links like any other.  Repeated rows stay,
    other columns are ignored, and an empty table gives no rows.  Rows of one
    fingerprint are named in parts of about ``share``, however common it is.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "fingerprints")
    fingerprints(docs, width, id_col, text_col).write.parquet(folder)
    rows = spark.read.parquet(folder)
    distinct = rows.groupBy("fp").agg(F.min("doc_id").alias("first_id"), F.ceil(F.count("*") / share).alias("parts"))
    distinct.write.parquet(f"{folder}-distinct")
    distinct = spark.read.parquet(f"{folder}-distinct")
    # Every fingerprint gives many signatures, so even a small table is dealt out to all cores.
    groups = connected_components(links(spread(distinct.select("fp")), max_bits)).withColumnRenamed("node", "fp")
    named = groups.join(distinct, "fp").groupBy("component").agg(F.min("first_id").alias("group_id"))
    known = distinct.join(groups.join(named, "component").select("fp", "group_id"), "fp", "left").select(
        "fp", F.coalesce("group_id", "first_id").alias("component_id"), F.explode(F.sequence(F.lit(1).cast("long"), "parts")).alias("part"))
    common = F.broadcast(distinct.where("parts > 1").select("fp", "parts"))  # fewer than one for every ``share`` rows
    part = F.coalesce(F.pmod(F.xxhash64("doc_id"), F.col("parts")), F.lit(0)) + 1
    return rows.join(common, "fp", "left").withColumn("part", part).join(known, ["fp", "part"]).select("doc_id", "fp", "component_id")
