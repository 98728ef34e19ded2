"""The text operators applied to a folder of tables: functions of ``(spark, source_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlane.llm import (
    disclosure, divergence, language_id, packing, pivot_search, quality, segmentations, simhash, token_files, toxicity,
    whitening,
)
from martlane.llm.encoding import default_tokenizer
from martlane.llm.samples import fold
from martlane.session import run_dir
from martlane.sources.tables import read_table


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each document's token pieces go in training sequences of 2048 tokens."""
    pieces = packing.cut_documents(read_table(spark, source_dir, "documents"), default_tokenizer())
    checked = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_pieces(checked).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def simhash_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    found = simhash.near_duplicates(read_table(spark, source_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def token_file_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents as binary token files and list what the files hold per document."""
    folder = run_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, source_dir, "documents"), folder, default_tokenizer())
    return token_files.read_token_files(spark, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def predicted_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of those that name theirs."""
    docs = read_table(spark, source_dir, "documents")
    known = docs.where(fold("doc_id", 3) != 1).select("doc_id", F.col("lang").alias("class"))
    found = language_id.predict(docs, language_id.fit(docs, known))
    return found.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each document is of good quality, learned from four fifths of the labels."""
    docs, labels = read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels")
    known = labels.where(fold("doc_id", 5) != 0).select("doc_id", F.col("quality").alias("class"))
    found = quality.score(docs, quality.fit(docs, known))
    return found.select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from two thirds of the labels."""
    docs, labels = read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels")
    known = labels.where(fold("doc_id", 3) != 1).select("doc_id", F.col("toxic").alias("class"))
    found = toxicity.score(docs, toxicity.fit(docs, known))
    return found.select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def prose_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plain measures of every document and whether its histograms look like its language's prose."""
    return divergence.judge(read_table(spark, source_dir, "documents"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five other embeddings with the highest inner product, for every fiftieth vector."""
    return pivot_search.top_products(read_table(spark, source_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def piece_segmentations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The four best SentencePiece segmentations of every document, with checksums of the ids and of the text decoded from them."""
    model = default_tokenizer("piece_bpe_32k.model")
    return segmentations.best_segmentations(read_table(spark, source_dir, "documents"), model).select(
        "doc_id", "rank", "score", (F.octet_length("ids") / 4).cast("long").alias("n_pieces"), F.crc32("ids").alias("ids_crc32"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"))


def private_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document, with the terms that disclose whose it is.

    Counts by kind, a checksum of the spans found by pattern, and all spans as
    ``kind:start:end``.
    """
    docs = read_table(spark, source_dir, "documents")
    found = disclosure.sanitise(docs, disclosure.disclosing_terms(docs))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    by_pattern = F.filter("spans", lambda s: s["kind"].isin(disclosure.KINDS))
    return found.select("doc_id", *map(count, disclosure.KINDS), F.sha2(written(by_pattern), 256).alias("base_sha256"), written("spans").alias("spans"))


def whitened_components(spark: SparkSession, source_dir: str, k: int = 8) -> DataFrame:
    """The ``k`` widest whitened components of all embeddings, one row each.

    Components are first made whole numbers (steps of 1/1024, moved by 100,000),
    so that ``deviation``, a vector's squared distance from the mean times n
    squared, is exact; it is null where it doesn't fit.
    """
    vectors = read_table(spark, source_dir, "embeddings").where(pivot_search.usable(F.col("embedding")))
    whole = F.transform("embedding", lambda c: F.floor(1024 * c.cast("double")).cast("long") + 100_000)
    rows = vectors.select("vec_id", whole.alias("x"))
    model = whitening.fit(rows, k, "x")
    folder = run_dir(spark, "whitened")
    whitening.whiten(rows, model, "x").write.parquet(folder)
    rows = spark.read.parquet(folder)
    gaps = F.zip_with("x", F.lit(model.sums).cast("array<long>"), lambda x, s: (model.n * x - s).cast("decimal(19,0)"))
    deviation = F.aggregate(gaps, F.lit(0).cast("decimal(38,0)"), lambda total, gap: (total + gap * gap).cast("decimal(38,0)"))
    shares = F.lit((model.variances / (model.total_variance or 1)).tolist()).cast("array<double>")
    error = whitening.identity_error(rows, len(model.variances))
    return rows.select("vec_id", deviation.try_cast("long").alias("deviation"), F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"))
