"""Prepare a document corpus for training: drop toxic and poor texts and near copies, then pack the rest.

Each stage of ``STAGES`` takes ``(spark, docs, source_dir)`` and returns a
DataFrame.  ``run`` writes every stage's result to the shared folder and reads
it back as the next stage's documents, so a lost executor repeats one stage at
most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlane.llm import packing, quality, simhash, toxicity
from martlane.llm.encoding import default_tokenizer
from martlane.session import run_dir
from martlane.sources.tables import read_table

#: A document goes if its toxicity reaches the first or its quality falls below the second.
MOST_TOXIC, LEAST_QUALITY = 0.7, 0.3


def _kept(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is in ``verdicts``; texts are not moved if the ids fit in memory."""
    return docs.join(verdicts.select("doc_id").distinct(), "doc_id", "left_semi").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the toxicity classifier, fitted on all their labels, does not reject."""
    labels = read_table(spark, source_dir, "labels").select("doc_id", F.col("toxic").alias("class"))
    return toxicity.keep_below(docs, toxicity.fit(docs, labels), MOST_TOXIC)


def drop_poor(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted on all their labels, does not reject."""
    labels = read_table(spark, source_dir, "labels").select("doc_id", F.col("quality").alias("class"))
    return quality.keep_from(docs, quality.fit(docs, labels), LEAST_QUALITY)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The document with the smallest id of every near-duplicate group."""
    groups = simhash.near_duplicates(docs)
    return _kept(docs, groups.where("doc_id = component_id")).dropDuplicates(["doc_id"])


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Where the token pieces of every document go in training sequences of 2048 tokens."""
    pieces = packing.cut_documents(docs, default_tokenizer())
    return packing.pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near_duplicates", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``source_dir`` and return the last one's result."""
    folder, docs = run_dir(spark, "corpus"), read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
