"""Classifiers and prose rules on small invented texts: held-out accuracy, plain recounts and odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from martlane.llm import divergence, language_id, quality, toxicity
from martlane.llm.samples import fold

#: Syllables and common words of made-up texts; only their letter sequences matter.
SOUNDS = {"en": "th er on ing wh ou st", "de": "sch ei ung ch ge ber z", "fr": "eau que oi eux ai ll", "es": "ción os ado ñ ra ja"}
COMMON = {"en": "the of and", "de": "der die und", "fr": "le la et", "es": "el los y"}
ODD = [None, "", " \n\t", "123 ... 456", "x", "word " * 30_000]


def text(rng: random.Random, lang: str, n: int = 90) -> str:
    made = lambda: "".join(rng.choice(SOUNDS[lang].split()) for _ in range(rng.randint(2, 4)))
    return " ".join(rng.choice(COMMON[lang].split()) if rng.random() < 0.4 else made() for _ in range(n)) + "."


@pytest.fixture(scope="module")
def rows():
    rng, found = random.Random(3), []
    for i in range(480):
        lang = rng.choice(list(SOUNDS))
        body, toxic, poor = text(rng, lang), int(rng.random() < 0.3), int(rng.random() < 0.2)
        if toxic:
            body = f"{body} {rng.choice(['scoundrel', 'blockhead'])} {text(rng, lang, 9)}"
        if poor:
            body = " ".join(w + "###" for w in body.split())
        found.append((i, body, lang, 1 - poor, toxic, len(body), "clash"))
    return found + [(1000 + i, t, None, None, None, None, "clash") for i, t in enumerate(ODD)] + [(1000, None, None, None, None, None, "clash")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    schema = "doc_id long, text string, lang string, quality int, toxic int, n_chars long, score string"
    return spark.createDataFrame(rows, schema).repartition(3)


def test_languages_are_told_apart_on_unseen_texts(docs, rows):
    known = docs.where(fold("doc_id", 3) != 1).select("doc_id", F.col("lang").alias("class"))
    found = language_id.predict(docs, language_id.fit(docs, known)).collect()
    langs = {i: lang for i, _, lang, *_ in rows}
    assert len(found) == len(rows)
    assert np.mean([r.lang_pred == langs[r.doc_id] for r in found if langs[r.doc_id]]) > 0.97
    odd = {r.doc_id: r for r in found if r.doc_id >= 1000}
    assert [odd[1000 + i].lang_pred == "und" for i in range(6)] == [True] * 4 + [False] * 2
    assert all(0 <= r.score <= 1 for r in found)
    assert language_id.predict(docs, language_id.fit(docs, known.where("false"))).where("lang_pred != 'und'").count() == 0


def test_quality_and_filter_agree(docs, rows):
    known = docs.where(fold("doc_id", 5) != 0).select("doc_id", F.col("quality").alias("class"))
    machine = quality.fit(docs, known)
    found = quality.score(docs, machine).collect()
    labels = {i: label for i, _, _, label, *_ in rows}
    assert np.mean([(r.score >= 0.3) == labels[r.doc_id] for r in found if labels[r.doc_id] is not None]) > 0.97
    kept = quality.keep_from(docs, machine, 0.3)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r.doc_id for r in found if r.score >= 0.3)
    assert quality.score(docs, quality.fit(docs, known.where("false"))).count() == len(rows)


def test_factor_sums_equal_all_pairs():
    rng = np.random.default_rng(0)
    machine = quality.FactorisationMachine(0.3, rng.normal(size=6), rng.normal(size=(6, 3)))
    x = rng.normal(size=6)
    pairs = sum(machine.factors[i] @ machine.factors[j] * x[i] * x[j] for i in range(6) for j in range(i))
    assert np.isclose(machine.logits(x[None])[0], 0.3 + machine.linear @ x + pairs)


def test_toxic_words_are_found_in_disguise(spark, docs, rows):
    known = docs.where(fold("doc_id", 3) != 1).select("doc_id", F.col("toxic").alias("class"))
    model = toxicity.fit(docs, known)
    labels = {i: label for i, _, _, _, label, *_ in rows}
    found = toxicity.score(docs, model).collect()
    assert all((r.score >= 0.7) == bool(labels[r.doc_id]) for r in found)
    assert toxicity.keep_below(docs, model, 0.7).count() == sum(not label for label in labels.values()) + 1
    disguised = ["the bl0ckhead", "the b l o c k h e a d", "the sc0undr3l", "the blooockhead", "the th3re of"]
    scored = toxicity.score(spark.createDataFrame(list(enumerate(disguised)), "doc_id long, text string"), model)
    assert [r.score >= 0.7 for r in scored.orderBy("doc_id").collect()] == [True] * 4 + [False]


def test_prose_rules_equal_a_plain_recount(docs, rows):
    found = {r.doc_id: r for r in divergence.judge(docs).collect()}
    for doc_id, body, lang, good, *_ in rows:
        words, r = re.findall(r"[^\x20\x09-\x0D]+", body or ""), found[doc_id]
        windows = list(zip(words, words[1:], words[2:]))
        times = Counter(windows)
        repeated = len({i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)})
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), repeated)
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", body or ""))
        assert r.base_failed == (len(words) < 50 or 2 * repeated > len(words))
        assert r.kept == (not r.base_failed and bool(good))
    assert divergence.judge(docs.where("false")).count() == 0


def test_prose_without_common_words_is_not_kept(spark):
    rng = random.Random(5)
    made = [text(rng, "en", 300) for _ in range(60)]
    made += [" ".join(w for w in text(rng, "en", 500).split() if w not in COMMON["en"].split()) for _ in range(3)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(made)], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in divergence.judge(docs).collect()}
    assert not any(r.base_failed for r in found.values())
    assert [i for i, r in found.items() if not r.kept] == [60, 61, 62]
    assert all(found[i].word_distance > divergence.MOST_WORD_DISTANCE for i in (60, 61, 62))


def test_doubled_letters_and_signs_at_the_end_are_disguises(spark, docs):
    # Made up for the test: disguised insults, and a proper word that differs from one by a doubled letter.
    proper = spark.createDataFrame([(5000 + i, "the blockheead of", None) for i in range(60)], "doc_id long, text string, toxic int")
    docs = docs.select("doc_id", "text", "toxic").unionAll(proper)
    model = toxicity.fit(docs, docs.where("toxic is not null").select("doc_id", F.col("toxic").alias("class")))
    score = toxicity.Scorer(model)
    texts = ["the scounddrel", "the sscoundrel", "the bloockhead", "the blockheead", "the of!", "the otter"]
    assert [score(t) >= 0.7 for t in texts] == [True] * 3 + [False] * 3
    decoder = toxicity.Decoder(toxicity.letter_counts(spark.createDataFrame([("the idiot in public",)], "text string")))
    assert b"idiot" in decoder.words("the idio+ in") and b"public" in decoder.words("in publi( the")
