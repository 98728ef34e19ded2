"""Flat binary token files for training loaders, with 64-bit document offsets.

A shard is three files: ``<name>.ids`` holds the token ids of its documents end
to end as little-endian unsigned integers, of 16 bits if the vocabulary allows
and else of 32, ``<name>.offsets`` the place of every document and the shard's
end as unsigned 64-bit integers, and ``<name>.docs`` the document ids.  Shards follow each other in document order;
the prefix sum of their sizes gives each shard's place in the whole corpus.

Task attempts write under names of their own, and the manifest lists the shards
of the attempts that Spark committed, so a lost executor leaves no damage.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.fs as fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlane.llm.encoding import process_encoder
from martlane.llm.samples import slices

_MANIFEST = "shard int, name string, documents long, tokens long, width int"


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int = 2,
    id_col: str = "doc_id", text_col: str = "text",
) -> None:
    """Write the token ids of every text, each followed by ``end_id``, in ascending id order.

    ``folder`` must be new and reachable by every executor.  A null text counts
    as empty, repeated ids are all written, and an empty table gives an empty
    manifest.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        shard, name = TaskContext.get().partitionId(), f"part-{uuid.uuid4().hex}"
        encoder = process_encoder(tokenizer, 700_000)
        width = 2 if max(encoder.memo.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        lengths, ids, end = [], [], np.array([end_id], "<u4").tobytes()
        out = None
        for batch in slices(batches):
            if not batch.num_rows:
                continue
            if out is None:
                store.create_dir(root, recursive=True)
                out = store.open_output_stream(f"{root}/{name}.ids")
            encoded = [encoder.encode(text) for text in batch.column(1).to_pylist()]
            lengths += [len(tokens) // 4 + 1 for tokens in encoded]
            out.write(np.frombuffer(end.join([*encoded, b""]), "<u4").astype(f"<u{width}").tobytes())
            ids.append(batch.column(0).fill_null(-1).to_numpy())
        if out is None:
            return
        out.close()
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype("<u8")
        for kind, values in (("offsets", offsets), ("docs", np.concatenate(ids).astype("<i8"))):
            with store.open_output_stream(f"{root}/{name}.{kind}") as part:
                part.write(values.tobytes())
        row = [[shard], [name], [len(lengths)], [int(offsets[-1])], [width]]
        types = [pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.int32()]
        yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row, types)],
                                         ["shard", "name", "documents", "tokens", "width"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, _MANIFEST).write.parquet(f"{folder}/manifest")


def shard_bases(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest with ``base``: the number of tokens in all shards before each one."""
    shards = spark.read.parquet(f"{folder}/manifest").orderBy("shard").collect()  # a row per write task
    bases = accumulate((s["tokens"] for s in shards), initial=0)
    return spark.createDataFrame([(*s, base) for s, base in zip(shards, bases)], f"{_MANIFEST}, base long")


def _mapped(store: fs.FileSystem, path: str, kind: str) -> np.ndarray:
    """The file as an array: mapped into memory where it is a local file, else read."""
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, kind, mode="r")
    with store.open_input_file(path) as source:
        return np.frombuffer(source.read_buffer(), kind)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, start, ids)`` of every document, read back from the files.

    ``start`` counts the tokens before the document in the whole corpus, and
    ``ids`` holds its token ids as little-endian unsigned 32-bit integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, base, width in zip(*(column.to_pylist() for column in batch.columns)):
                tokens, offsets, docs = (
                    _mapped(store, f"{root}/{name}.{kind}", code)
                    for kind, code in (("ids", f"<u{width}"), ("offsets", "<u8"), ("docs", "<i8"))
                )
                offsets = offsets.astype(np.int64)
                first = 0
                while first < len(docs):  # about 4 MB of ids at a time, or one document
                    last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + (1 << 20), "right")) - 1)
                    ids = [tokens[a:b].astype("<u4").tobytes() for a, b in zip(offsets[first:last], offsets[first + 1:last + 1])]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(docs[first:last]), pa.array(offsets[first:last] + base), pa.array(ids, pa.binary())],
                        ["doc_id", "start", "ids"],
                    )
                    first = last

    shards = shard_bases(spark, folder)
    spread = shards.repartition(max(1, shards.count()), "shard")
    return spread.select("name", "base", "width").mapInArrow(run, "doc_id long, start long, ids binary")
