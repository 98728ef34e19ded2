"""SimHash fingerprints and groups against plain loops over all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from martlane.llm import simhash
from martlane.operators.components import connected_components


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict[int, int], max_bits: int) -> dict[int, int]:
    group = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if group[a] < group[b] and (prints[a] ^ prints[b]).bit_count() <= max_bits:
                    group[b], changed = group[a], True
    return group


TEXTS = [None, "", " \n\t", "one", "One two", "a b c", "A B C", "a b c d", "É é e", "x y z " * 40, "x y z " * 41,
         "the same words again and again " * 3, "the same words again and again " * 3]


def test_fingerprint_equals_plain_loop():
    for text in TEXTS:
        assert simhash.fingerprint(text and text.encode()) == plain_fingerprint(text)


def test_long_text_is_cut_without_losing_shingles(monkeypatch):
    text = " ".join(str(random.Random(1).randrange(10**6) + i) for i in range(3000))
    whole = simhash.fingerprint(text.encode())
    cut = simhash.parts
    monkeypatch.setattr(simhash, "parts", lambda t: cut(t, 100))
    assert simhash.fingerprint(text.encode()) == whole == plain_fingerprint(text)


@pytest.mark.parametrize("share", [1_000_000, 2])
def test_groups_equal_all_pairs(spark, share):
    rng = random.Random(7)
    words = [f"w{i}" for i in range(300)]
    texts = list(TEXTS)
    for _ in range(25):
        base = [rng.choice(words) for _ in range(60)]
        for _ in range(rng.choice([1, 1, 4])):
            copy = list(base)
            copy[rng.randrange(60)] = rng.choice(words)
            texts.append(" ".join(copy))
    rows = [(i * 3 + 1, t, "x", 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp string, component_id int")
    found = {r.doc_id: r for r in simhash.near_duplicates(docs, share=share).collect()}
    prints = {i: plain_fingerprint(t) for i, t, *_ in rows}
    assert {k: r.fp % 2**64 for k, r in found.items()} == prints
    assert {k: r.component_id for k, r in found.items()} == plain_groups(prints, 3)


def test_links_connect_what_all_pairs_connect(spark):
    rng = np.random.default_rng(3)
    seeds = rng.integers(0, 2**63, 12, dtype=np.uint64)
    prints = set(map(int, seeds))
    for seed in seeds[:4]:  # dense groups of fingerprints, all within a few bits
        for _ in range(120):
            flips = rng.choice(64, rng.integers(1, 5), replace=False)
            prints.add(int(seed) ^ sum(1 << int(b) for b in flips))
    signed = [(p - 2**64 if p >> 63 else p,) for p in prints]
    for max_bits in (2, 3, 4):
        edges = simhash.links(spark.createDataFrame(signed, "fp long"), max_bits, block=50)
        found = {r.node % 2**64: r.component for r in connected_components(edges).collect()}
        expected = plain_groups({p: p for p in prints}, max_bits)
        sizes = {g: sum(v == g for v in expected.values()) for g in set(expected.values())}
        assert set(found) == {p for p, g in expected.items() if sizes[g] > 1}
        pairs = lambda groups: {frozenset(k for k in groups if groups[k] == g) for g in set(groups.values())}
        assert pairs(found) == pairs({p: expected[p] for p in found})


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(90, 91), (5, 5), (91, 90)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {**{i: 0 for i in range(41)}, 90: 90, 91: 90}


def test_signatures_are_not_broadcast(spark, scratch):
    """A table of fingerprints that is small enough to broadcast has 64 times as many signatures."""
    spark.range(200).selectExpr("xxhash64(id) as fp").write.parquet(f"{scratch}/prints")
    found = simhash.links(spark.read.parquet(f"{scratch}/prints"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
