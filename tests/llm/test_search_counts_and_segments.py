"""Vector search, token totals and segmentations against plain versions of each."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from martlane.llm import pivot_search, queries, segmentations, token_rollups
from martlane.llm.encoding import Encoder, default_tokenizer
from martlane.session import run_dir


def plain_top(rows: list[tuple], k: int) -> set[tuple]:
    whole = {i: [math.floor(256 * c) for c in v] for i, v, *_ in rows if v is not None and all(
        c is not None and math.isfinite(c) for c in v)}
    found = set()
    for q in (i for i in whole if i % 5 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:k]
        found |= {(q, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)}
    return found


@pytest.mark.parametrize("blocks", [(1024, 16_384), (3, 40)])
def test_top_products_equal_all_products(spark, blocks):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(5, 6))
    rows = [(i, [float(np.float32(c)) for c in centres[i % 5] + rng.normal(size=6) * 0.1], 1) for i in range(200)]
    rows += [(200 + i, rows[i][1], 1) for i in range(12)]  # repeated vectors give ties
    rows += [(300, None, 1), (301, [1.0, None, 1.0], 1), (305, [float("nan")] * 6, 1), (310, [float("inf")] * 6, 1),
             (315, [], 1), (316, [2.0], 1), (320, [0.0] * 6, 1), (325, [1e6] * 6, 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score int")
    found = pivot_search.top_products(
        vectors, F.col("vec_id") % 5 == 0, sampled=50, n_pivots=7, query_block=blocks[0], block=blocks[1])
    assert {tuple(r) for r in found.collect()} == plain_top(rows, 5)


def test_queries_skip_groups_that_cannot_hold_a_result(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 8))
    x = (centres / np.linalg.norm(centres, axis=1, keepdims=True) * 900)[np.arange(1200) % 12] + rng.normal(size=(1200, 8)) * 5
    x = x.astype(np.int64)
    pivots = pivot_search.choose_pivots(x, 12)
    rows = spark.createDataFrame([(i, v.tolist(), i % 50 == 0) for i, v in enumerate(x)], "vec_id long, x array<long>, asks boolean")
    placed = pivot_search.place_vectors(rows, pivots, 8)
    groups = pivot_search.group_ranges(placed, len(pivots))
    assert groups["n"].sum() == 1200 and groups["asking"].sum() == 24
    home = {r.vec_id: r.home for r in placed.select("vec_id", "home").collect()}
    asking = placed.where("asks").withColumn("least", F.lit(None).cast("long"))
    assert pivot_search.groups_to_search(asking, groups).count() == 24 * 11  # without a product to reach, every group may hold one
    products = x @ x.T
    fifth = {i: int(sorted((products[i, j] for j in range(1200) if j != i and home[j] == home[i]), reverse=True)[4]) for i in range(0, 1200, 50)}
    least = spark.createDataFrame(list(fifth.items()), "vec_id long, least long")
    sent = {(r.vec_id, r.to) for r in pivot_search.groups_to_search(placed.join(least, "vec_id"), groups).collect()}
    assert len(sent) < 24 * 11 / 2
    needed = {(i, home[j]) for i in fifth for j in range(1200) if products[i, j] >= fifth[i] and home[j] != home[i]}
    assert needed <= sent


def test_search_stops_before_the_last_vector(monkeypatch):
    rng = np.random.default_rng(1)
    x = (np.repeat(rng.normal(size=(20, 4)) * 900, 200, 0) + rng.normal(size=(4000, 4))).astype(np.int64)
    steps, lexsort = [], np.lexsort
    monkeypatch.setattr(np, "lexsort", lambda keys: steps.append(1) or lexsort(keys))
    best = list(pivot_search.search_block(x[:1], np.array([0]), x, np.arange(4000), pivot_search.choose_pivots(x, 8), 5))
    products = x @ x[0]
    assert best == [(0, int(i), int(products[i])) for i in lexsort((np.arange(4000), -products)) if i][:5]
    assert len(steps) < 4


def test_search_in_an_empty_table(spark):
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert pivot_search.top_products(vectors, F.col("vec_id") % 5 == 0).count() == 0


def test_totals_follow_changes_and_count_each_batch_once(spark):
    encoder = Encoder(default_tokenizer())
    schema = "doc_id long, text string, lang string, source string, tokens string"
    old = [(1, "one two three", "en", "a", ""), (2, None, None, "a", ""), (3, "four", "en", None, ""), (3, "four", "en", None, "")]
    new = [(1, "one two three four five", "en", "b", "")]
    old_docs, new_docs = spark.createDataFrame(old, schema), spark.createDataFrame(new, schema)
    store = run_dir(spark, "totals")
    count = lambda changes: token_rollups.count_changes(changes, default_tokenizer(), "v1")
    first = count(token_rollups.inserts(old_docs))
    second = count(token_rollups.revisions(old_docs.where("doc_id = 1"), new_docs))
    for batch, sums in (("1", first), ("2", second), ("1", first), ("2", second)):
        token_rollups.commit_batch(store, batch, sums)
    # An attempt that lost a part of its rows before it was repeated counts for nothing.
    spark.read.parquet(store).where("batch_id = '1'").limit(1).withColumn("attempt", F.lit("0")).write.mode(
        "append").parquet(store)
    n = lambda text: len(encoder.encode(text)) // 4
    assert {tuple(r) for r in token_rollups.totals(spark, store).collect()} == {
        ("b", "en", "v1", 1, n(new[0][1])), ("a", None, "v1", 1, 0), (None, "en", "v1", 2, 2 * n("four"))}


def test_totals_of_no_changes(spark):
    store = run_dir(spark, "totals")
    docs = spark.createDataFrame([], "text string, lang string, source string")
    token_rollups.commit_batch(store, "1", token_rollups.count_changes(token_rollups.inserts(docs), default_tokenizer(), "v"))
    assert token_rollups.totals(spark, store).count() == 0


def every_path(segmenter: segmentations.Segmenter, text: str) -> list[float]:
    """Scores of all segmentations, best first."""
    if not text:
        return [0.0]
    scores = []
    for end in range(1, min(len(text), segmenter.longest) + 1):
        piece = segmenter.pieces.get(text[:end])
        own = piece[1] if piece else segmenter.byte_score * len(text[0].encode()) if end == 1 else None
        if own is not None:
            scores += [own + rest for rest in every_path(segmenter, text[end:])]
    return sorted(scores, reverse=True)


def test_segmentations_are_the_best_of_all():
    segmenter = segmentations.Segmenter(default_tokenizer("piece_bpe_32k.model"), best=6)
    for text in ["hello", "a b", "the then", "of the in", "naïve 東x", "a  b", " x ", "aaa aaa"]:
        found = segmenter.encode(text)
        best = every_path(segmenter, "▁" + text.replace(" ", "▁"))[:6]
        assert np.allclose([score for score, _ in found], best)
        assert len({ids for _, ids in found}) == len(found)
        assert {segmenter.decode(ids) for _, ids in found} == {text}
        assert {segmenter.processor.decode(np.frombuffer(ids, "<u4").tolist()) for _, ids in found} == {text}


def test_segmentations_of_odd_rows(spark):
    rng = random.Random(1)
    texts = [None, "", "one\ntwo\tthree", "é" * 300, " ".join(rng.choice(["ab", "cde", "f1!"]) for _ in range(3000))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    model = default_tokenizer("piece_bpe_32k.model")
    rows = segmentations.best_segmentations(docs, model, best=3).collect()
    segmenter = segmentations.Segmenter(model)
    assert {(r.doc_id, segmenter.decode(r.ids)) for r in rows} == {(i, t or "") for i, t in enumerate(texts)}
    assert [r.rank for r in rows if r.doc_id == 4] == [1, 2, 3]
    assert segmentations.best_segmentations(docs.where("false"), model).count() == 0


def test_every_segmentation_decodes_to_its_document(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", F.crc32(F.col("text").cast("binary")).alias("own"))
    found = queries.piece_segmentations(spark, sf0001).join(docs, "doc_id")
    assert found.count() > 0 and found.where("not text_crc32 <=> own").count() == 0
    odd = spark.createDataFrame([(1, None), (2, b"")], "doc_id long, ids binary")
    decoded = segmentations.decode_segmentations(odd, default_tokenizer("piece_bpe_32k.model"))
    assert {tuple(r) for r in decoded.select("doc_id", "text").collect()} == {(1, None), (2, "")}
