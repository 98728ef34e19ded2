"""Token totals by source, language and tokenizer version, maintained from changes.

Totals are additive, so a change of a document only adds its new counts and
takes away its old ones.  Each batch of changes is summed and appended to a
store under its batch id.  A batch applied again, after a failure or by mistake,
adds another attempt with the same id, and only one complete attempt counts.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlane.llm.encoding import process_encoder
from martlane.llm.samples import slices
from martlane.session import run_dir

KEYS = ["source", "lang", "tokenizer"]


def inserts(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` as the insert of a document."""
    return docs.select(F.lit(1).alias("sign"), "source", "lang", "text")


def deletes(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` as the removal of a document that was counted before."""
    return docs.select(F.lit(-1).alias("sign"), "source", "lang", "text")


def revisions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Documents whose text, source or language changed: the old rows go, the new ones come."""
    return deletes(before).unionAll(inserts(after))


def count_changes(changes: DataFrame, tokenizer: str, version: str) -> DataFrame:
    """Signed sums of ``changes`` (``sign``, ``source``, ``lang``, ``text``) by key.

    Null sources and languages are keys of their own, null texts have no tokens,
    and each repeated row is a change.  Keys whose changes cancel out are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = process_encoder(tokenizer)
        for batch in slices(batches):
            tokens = [len(encoder.encode(text)) // 4 for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("sign", "source", "lang")), pa.array(tokens, pa.int64())],
                ["sign", "source", "lang", "tokens"])

    counted = changes.select("sign", "source", "lang", "text").mapInArrow(
        run, "sign int, source string, lang string, tokens long")
    return counted.withColumn("tokenizer", F.lit(version)).groupBy(*KEYS).agg(
        F.sum(F.col("sign").cast("long")).alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens"),
    ).where("documents != 0 or tokens != 0")


def commit_batch(store: str, batch_id: str, sums: DataFrame) -> None:
    """Append the sums of one batch to ``store``; safe to repeat with the same ``batch_id``."""
    spark, staged = sums.sparkSession, run_dir(sums.sparkSession, "token-sums")
    sums.write.parquet(staged)
    sums = spark.read.parquet(staged)
    sums.select(
        F.lit(batch_id).alias("batch_id"), F.lit(uuid.uuid4().hex).alias("attempt"), F.lit(sums.count()).alias("rows"),
        *KEYS, "documents", "tokens",
    ).write.mode("append").parquet(store)


def totals(spark: SparkSession, store: str) -> DataFrame:
    """Current totals by key, over one complete attempt of every batch."""
    rows = spark.read.parquet(store)
    attempts = rows.groupBy("batch_id", "attempt").agg(F.count("*").alias("found"), F.max("rows").alias("rows"))
    counted = attempts.where("found = rows").groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    return rows.join(counted, ["batch_id", "attempt"], "left_semi").groupBy(*KEYS).agg(
        F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents != 0 or tokens != 0")
