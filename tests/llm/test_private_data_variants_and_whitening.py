"""Private data, spelling variants and whitening against plain versions of each.

All personal data, words and vectors here are made up for the tests.
"""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from martlane.llm import disclosure, queries, spelling_variants, whitening

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text: str) -> list[tuple]:
    def holds(kind: str, found: str) -> bool:
        digits = re.sub("[^0-9]", "", found)
        if kind == "ip":
            return all(int(part) <= 255 for part in found.split("."))
        if kind == "card":
            doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
            return 16 <= len(digits) <= 19 and sum(d // 10 + d % 10 for d in doubled) % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    return [(kind, *m.span()) for kind, pattern in PLAIN.items() for m in re.finditer(pattern, text) if holds(kind, m[0])]


def test_pattern_spans_equal_plain_patterns():
    rng = random.Random(5)
    pieces = ["a", "b-", "@", "x@y.z", ".", "_", "é", " ", "1", "25", "256", "0", "10.0.0.7", "+", "+1 (372) 555-77", "-", "(", "4111111111111111",
              "4111 1111 1111 1111", "\n", "٣"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 14))) for _ in range(20_000)]
    texts += ["a@b.com_x@y.z", "a@b.c@d.e", "@@a@b.c", "0" * 6000 + ".1.1.1", "a" * 200_000, "1" * 200_000, "@" * 100_000, "+1 " * 50_000]
    for text in texts[:20_003]:
        assert disclosure.pattern_spans(text) == plain_spans(text), text
    for text in texts[20_003:]:  # long runs must not take quadratic time
        disclosure.pattern_spans(text)


def made_up_documents(rng: random.Random) -> list[str]:
    """Texts in which one nickname and one badge number always come with the same address."""
    common = ["alpha", "beta", "gamma", "delta", "omega", "sigma", "kappa", "theta"]
    filler = lambda n: " ".join(rng.choices(common, k=n))
    texts = [filler(20) for _ in range(400)]
    texts += [f"{filler(9)} Zorblax {filler(2)} jd@mail.example {filler(2)} 83120077 {filler(9)}" for _ in range(12)]
    texts += [f"{filler(3)} quendle {filler(2)} {i}@mail.example {filler(5)}" for i in range(12)]  # many owners
    texts += ["the vumpish team answers at help@mail.example every morning"] * 40  # copies of one wording
    return texts


def test_disclosing_terms_go_and_copied_or_common_ones_stay(spark):
    texts = made_up_documents(random.Random(2))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    terms = disclosure.disclosing_terms(docs)
    assert {r.term for r in terms.collect()} == {"zorblax", "83120077"}
    for row in disclosure.sanitise(docs, terms).collect():
        text = texts[row.doc_id]
        expected = re.sub("(?i)zorblax|83120077", "", re.sub(PLAIN["email"], "[EMAIL]", text))
        assert row.text == expected
        assert [text[s.start:s.end].lower() for s in row.spans if s.kind == "term"] == (["zorblax", "83120077"] if "jd@" in text else [])


def test_numbers_are_generalised_if_their_leading_digits_tell_little(spark):
    rng = random.Random(3)
    texts = made_up_documents(rng) + [f"order 8312{rng.randint(1000, 9999)} is on its way" for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    shown = {r.term: r.shown for r in disclosure.disclosing_terms(docs).collect()}
    assert shown == {"zorblax": "", "83120077": "8312####"}


def test_private_data_of_odd_rows(spark):
    rows = [(1, None), (2, ""), (None, "a@b.cd"), (3, "x " * 100_000 + "10.1.2.3"), (3, "a@b.cd"), (3, "a@b.cd")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = disclosure.sanitise(docs, disclosure.disclosing_terms(docs)).collect()
    assert sorted((r.doc_id or 0, len(r.text), len(r.spans)) for r in found) == [
        (0, 7, 1), (1, 0, 0), (2, 0, 0), (3, 7, 1), (3, 7, 1), (3, 200_004, 1)]
    assert disclosure.sanitise(docs.where("false"), disclosure.disclosing_terms(docs.where("false"))).count() == 0


def test_every_document_has_one_row_of_private_spans(spark, sf0001):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    found = queries.private_spans(spark, sf0001)
    assert dict(found.dtypes) == {"doc_id": "bigint", **{f"n_{k}": "bigint" for k in PLAIN}, "base_sha256": "string", "spans": "string"}
    rows = found.collect()
    assert len(rows) == len(docs)
    for row in rows:
        spans = plain_spans(docs[row.doc_id] or "")
        assert [row[f"n_{kind}"] for kind in PLAIN] == [sum(s[0] == kind for s in spans) for kind in PLAIN]
        assert row.spans.startswith(",".join(f"{k}:{a}:{b}" for k, a, b in spans))


def within_one_edit(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_variants_equal_all_pairs(spark):
    rng = random.Random(8)
    words = {"".join(rng.choices("abé", k=rng.randint(4, 8))) for _ in range(900)} | {"a" * n for n in (4, 5, 6, 40)} | {"b" * 5 + "𝒳", "b" * 6}
    counts = {word: int(5 ** rng.uniform(0, 6)) for word in words}
    near = {w: [o for o in words if within_one_edit(w, o)] for w in words}
    form = {}
    for word in words:
        best = min(near[word], key=lambda o: (-counts[o], o), default=None)
        form[word] = best if best and counts[best] >= 5 * counts[word] else None

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    rows = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = {tuple(r) for r in spelling_variants.group_variants(rows).select("word", "n", "n_near", "form", "form_n", "root").collect()}
    assert found == {(w, counts[w], len(near[w]), form[w], counts.get(form[w]), root(w)) for w in words}
    assert spelling_variants.group_variants(rows.where("false")).count() == 0


def test_pivots_are_the_cheapest_disjoint_grams():
    rng = random.Random(1)
    for _ in range(500):
        places = sorted(rng.sample(range(12), rng.randint(3, 7)))
        costs = [rng.randint(1, 9) for _ in places]
        pairs = [(costs[i] + costs[j]) for i, j in itertools.combinations(range(len(places)), 2) if places[j] - places[i] >= 2]
        i, j = spelling_variants.choose_pivots(places, costs)
        assert places[j] - places[i] >= 2 and costs[i] + costs[j] == min(pairs)


def test_words_of_odd_texts(spark):
    texts = [None, "", "Straße ÉTÉ don't x2y", "łódź"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [r.w for r in docs.select(spelling_variants.words(F.col("text")).alias("w")).collect()] == [
        [], [], ["straße", "ÉtÉ", "don", "t", "x", "y"], ["ód"]]
    rows = spark.createDataFrame([("abcdef",)] * 5 + [("abcde",)] * 9 + [("abcdeg",)] * 4 + [(None,)] * 6, "word string")
    assert [tuple(r) for r in spelling_variants.count_words(rows).collect()] == [("abcdef", 5)]


@pytest.mark.parametrize("partitions", [1, 40])
def test_whitening_equals_the_eigenvectors(spark, partitions):
    rng = np.random.default_rng(3)
    x = (rng.normal(size=(700, 12)) * np.geomspace(1, 1e-3, 12) @ np.linalg.qr(rng.normal(size=(12, 12)))[0] * 1e4).astype(int) + 10**6
    vectors = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(x)], "vec_id long, embedding array<long>, n string")
    vectors = vectors.unionAll(spark.createDataFrame([(900, None, "x"), (901, [1, None], "x")], vectors.schema)).repartition(partitions)
    model = whitening.fit(vectors, 5)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    assert (model.n, model.sums) == (700, x.sum(0).tolist())
    assert np.allclose(model.variances, values[::-1][:5], rtol=1e-9)
    assert np.isclose(model.total_variance, values.sum())
    found = whitening.whiten(vectors, model)
    rows = {r.vec_id: r.whitened for r in found.collect()}
    expected = (x - x.mean(0)) @ directions[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    assert np.allclose(np.abs([rows[i] for i in range(700)]), np.abs(expected), atol=1e-6) and len(rows) == 700
    assert whitening.identity_error(found, 5) < 1e-9


def test_directions_of_equal_and_missing_values():
    rng = np.random.default_rng(0)
    turn = np.linalg.qr(rng.normal(size=(30, 30)))[0]
    for values in ([5.0] * 6 + [1.0] * 24, np.linspace(9, 1, 30), [3.0, 3.0, 1e-6] + [0.0] * 27, 1 + 1e-9 * np.arange(30), [0.0] * 30):
        r = np.linalg.qr(np.diag(values) @ turn.T, mode="r")
        squares, directions = whitening.widest_directions(r, 30)
        exact = np.sort(np.square(values))[::-1]
        assert len(squares) == np.count_nonzero(values) and np.allclose(squares, exact[:len(squares)], rtol=1e-6)
        assert np.allclose(directions.T @ directions, np.eye(len(squares)), atol=1e-10)


def test_whitening_of_odd_tables(spark):
    schema = "vec_id long, embedding array<float>"
    for rows in ([], [(1, None)], [(1, [float("nan")])], [(1, [1.0, 2.0])], [(1, [1.0]), (2, [1.0])]):
        vectors = spark.createDataFrame(rows, schema)
        model = whitening.fit(vectors)
        found = whitening.whiten(vectors, model)
        assert len(model.variances) == 0 and whitening.identity_error(found, 0) == 0
        assert [r.whitened for r in found.collect()] == [[]] * model.n
    ragged = spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0]), (2, [3.0])], schema)
    assert whitening.fit(ragged).sums == [7.0, 2.0]


def test_whitened_embeddings(spark, sf0001):
    found = queries.whitened_components(spark, sf0001)
    assert found.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    x = {r.vec_id: np.floor(1024 * np.array(r.embedding, float)).astype(object) + 100_000
         for r in spark.read.parquet(f"{sf0001}/embeddings.parquet").collect()}
    total, rows = sum(x.values()), found.collect()
    assert len(rows) == 8 * len(x) and rows[0].n == len(x) and rows[0].identity_error < 1e-9
    assert all(r.deviation == ((len(x) * x[r.vec_id] - total)**2).sum() for r in rows)
