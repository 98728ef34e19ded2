"""Token encoding, sequence packing and token files against the tokenizer and exact round trips."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from martlane.llm import packing, token_files
from martlane.llm.encoding import Encoder, default_tokenizer
from martlane.session import run_dir

TEXTS = [
    None, "", " ", "\n", "a", "  two  spaces ", "don't stop. 12ab\nIt's é à x", "日本 語", "<|endoftext|> a<|endoftext|>",
    "x\x1cy\tz", "'tis 's o'clock's.", "word,\nNext word!!! ### ª º x² Ⅷ", "lorem ipsum dolor " * 900, "b c " * 60,
]


@pytest.fixture(scope="module")
def encoder():
    return Encoder(default_tokenizer(), memo_words=5)


def ids_of(encoder: Encoder, text: str | None) -> list[int]:
    return encoder.memo.tokenizer.encode(text or "", add_special_tokens=False).ids


def test_memo_gives_the_tokenizer_ids(encoder):
    rng = random.Random(5)
    parts = ["the", "The", "é", "x1", ",", ".", "''", "\n", " ", "  ", "###", "don't", "\t"]
    for text in TEXTS + ["".join(rng.choice(parts) + rng.choice([" ", ""]) for _ in range(30)) for _ in range(200)]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids_of(encoder, text)


@pytest.mark.parametrize("seed", range(6))
def test_plan_places_every_piece_once(seed):
    rng = random.Random(seed)
    capacity = rng.choice([10, 50, 97])
    counts = {w: rng.randrange(1, 30) for w in rng.sample(range(1, capacity + 1), capacity // 2)}
    fill: dict[int, list[tuple[int, int]]] = {}
    placed = dict.fromkeys(counts, 0)
    for slot in packing.plan_sequences(counts, capacity):
        assert slot.first_rank == placed[slot.length]
        placed[slot.length] = slot.end_rank
        for nth in range(slot.end_rank - slot.first_rank):
            at = slot.offset + nth % slot.each * slot.length
            fill.setdefault(slot.first_sequence + nth // slot.each, []).append((at, slot.length))
    assert placed == counts
    for parts in fill.values():
        ends = [0] + [a + w for a, w in sorted(parts)]
        assert [a for a, _ in sorted(parts)] == ends[:-1] and ends[-1] <= capacity
    least = -(-sum(w * n for w, n in counts.items()) // capacity)
    halves = sum(n for w, n in counts.items() if 2 * w > capacity)
    assert len(fill) <= 11 * max(least, halves) // 9 + 1


def best_possible(pieces: tuple[int, ...], capacity: int) -> int:
    """Fewest sequences by trying every placement."""
    best = len(pieces)

    def place(k: int, rooms: list[int]) -> None:
        nonlocal best
        if len(rooms) >= best:
            return
        if k == len(pieces):
            best = len(rooms)
            return
        for i in {r: i for i, r in enumerate(rooms) if r >= pieces[k]}.values():
            place(k + 1, [r - pieces[k] * (j == i) for j, r in enumerate(rooms)])
        place(k + 1, [*rooms, capacity - pieces[k]])

    place(0, [])
    return best


def test_fixed_sets_lose_nothing():
    """Wherever the reduction alone places every piece, the plan is optimal."""
    rng, fully_reduced = random.Random(2), 0
    for _ in range(300):
        pieces = tuple(sorted((rng.randrange(2, 20) for _ in range(8)), reverse=True))
        counts = {w: pieces.count(w) for w in pieces}
        rest = []
        original = packing._best_fit
        packing._best_fit = lambda stock, capacity: rest.append(dict(stock.left)) or original(stock, capacity)
        try:
            slots = packing.plan_sequences(counts, 20)
        finally:
            packing._best_fit = original
        if not rest[0]:
            fully_reduced += 1
            used = max(s.first_sequence + -(-(s.end_rank - s.first_rank) // s.each) for s in slots)
            assert used == best_possible(pieces, 20)
    assert fully_reduced > 50


def test_packed_sequences_hold_every_document(spark, encoder):
    rows = [(i, t, 1, "a") for i, t in enumerate(TEXTS)] + [(3, "\n", 1, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int, offset string")
    pieces = packing.cut_documents(docs, default_tokenizer(), capacity=64)
    packed = packing.pack_pieces(pieces, capacity=64, rows_per_salt=7)
    whole = {r.sequence_id: np.frombuffer(r.ids, "<u4").tolist() for r in packing.sequences(packed).collect()}
    assert all(len(ids) <= 64 for ids in whole.values())
    found: dict[int, list[int]] = {}
    for r in packed.orderBy("doc_id", "piece").where("doc_id != 3").collect():
        ids = whole[r.sequence_id][r.offset:r.offset + r.length]
        assert ids == np.frombuffer(r.ids, "<u4").tolist() and r.start == len(found.get(r.doc_id, []))
        assert r.piece == 0 or r.length == 64
        found.setdefault(r.doc_id, []).extend(ids)
    assert found == {i: ids_of(encoder, t) + [0] for i, t, *_ in rows if i != 3}
    assert packed.where("doc_id = 3").count() == 2


def test_token_files_round_trip(spark, encoder):
    rows = [(7 * i % 15 - 3, t, "x") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(4)
    folder = run_dir(spark, "token-files")
    token_files.write_token_files(docs, folder, default_tokenizer())
    found = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: r.doc_id)
    start = 0
    for r, (doc_id, text, _) in zip(found, sorted(rows, key=lambda r: r[0]), strict=True):
        ids = ids_of(encoder, text) + [2]
        assert (r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) == (doc_id, start, ids)
        assert zlib.crc32(r.ids) == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_pieces(packing.cut_documents(docs, default_tokenizer())).count() == 0
    folder = run_dir(spark, "token-files")
    token_files.write_token_files(docs, folder, default_tokenizer())
    assert token_files.read_token_files(spark, folder).count() == 0
