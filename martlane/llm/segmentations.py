"""The n best segmentations of a text into the pieces of a SentencePiece vocabulary.

A forward Viterbi pass gives the best score of every prefix.  Those scores are
exact estimates of what is left for a search that runs backward from the end,
so the A* search completes paths in order of their score.  No piece crosses from
one word to the next, or from letters to punctuation, so the best path of each
such part is found once for all its occurrences.  Only the few words whose second choice loses least can differ
among the n best of a text; those are searched, and their choices merged.
"""

from __future__ import annotations

import heapq
import math
import re
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import count
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from martlane.llm.samples import slices

_GAP = "▁"
_LETTER = re.compile(r"[^\W\d_]")
Path = tuple[float, bytes]


def _word_pattern(pieces: Iterable[str]) -> re.Pattern:
    """Parts of a text that no piece reaches across: gaps with the letters, or the other characters, after them.

    Letters that share a piece with other characters count among those.
    """
    joined: set[str] = set()
    pieces = [piece.lstrip(_GAP) for piece in pieces]
    while True:
        apart = {piece: [c for c in piece if c not in joined and _LETTER.match(c)] for piece in pieces}
        found = {c for piece, letters in apart.items() if len(letters) < len(piece) for c in letters}
        if not found:
            break
        joined |= found
    letter = rf"[^\W\d_{re.escape(''.join(sorted(joined)))}]"
    return re.compile(rf"{_GAP}*(?:{letter}+|(?:(?!{letter})[^{_GAP}])+)|{_GAP}+")


class Segmenter(dict):
    """Segmentations of words by score, found on demand; a path is its log chance and 32-bit ids.

    A piece of rank r has a chance in proportion to 1 / (r + 1), as words in a
    text do.  Characters without a piece are spelled in bytes.
    """

    def __init__(self, model: str, best: int = 4, memo_words: int = 300_000):
        from sentencepiece import SentencePieceProcessor

        super().__init__()
        self.processor, self.best, self.memo_words = SentencePieceProcessor(model_file=model), best, memo_words
        sp, size = self.processor, self.processor.vocab_size()
        total = math.log(sum(1 / r for r in range(1, size + 1)))
        self.bytes = {int(sp.id_to_piece(i)[3:5], 16): i for i in range(size) if sp.is_byte(i)}
        self.byte_score = -math.log(size) - total - 1
        pieces = {
            sp.id_to_piece(i): ([i], -math.log(1 - sp.get_score(i)) - total) for i in range(size)
            if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i))
        }
        self.pieces, self.longest, self.words = pieces, max(map(len, pieces)), _word_pattern(pieces).findall
        # What each id spells, in bytes.
        self.spelled = [
            bytes([int(sp.id_to_piece(i)[3:5], 16)]) if sp.is_byte(i) else b"" if sp.is_control(i)
            else sp.decode([i]).encode() if sp.is_unknown(i) else sp.id_to_piece(i).replace(_GAP, " ").encode() for i in range(size)
        ]
        # By character: the tree of what may follow, and the ids and score of the piece that ends here, if any.
        self.tree: dict[str, tuple] = {}
        self.known: set[str] = set()  # characters that can be spelled
        for piece in sorted(pieces):  # shorter pieces come before those that they begin
            branch = self.tree
            for char in piece[:-1]:
                branch = branch.setdefault(char, ({}, None, 0.0))[0]
            branch[piece[-1]] = branch.get(piece[-1], ({},))[0], *pieces[piece]

    def spell_new(self, word: str) -> None:
        """Give every character of ``word`` that is no piece its spelling in bytes."""
        if self.known.issuperset(word):
            return
        self.known.update(word)
        for char in set(word):
            branch, ids, _ = self.tree.get(char, ({}, None, 0.0))
            if not ids:
                ids = [self.bytes[b] for b in char.encode("utf-8", "replace")]
                self.tree[char] = branch, ids, self.byte_score * len(ids)

    def lattice(self, word: str) -> tuple[list[float], list[list[tuple]]]:
        """The best score of every prefix, and the pieces that end at each place: start, ids, score."""
        self.spell_new(word)
        top, into = [0.0] + [-math.inf] * len(word), [[] for _ in range(len(word) + 1)]
        for start in range(len(word)):
            branch = self.tree
            for end, char in enumerate(word[start:start + self.longest], start + 1):
                if char not in branch:
                    break
                branch, ids, score = branch[char]
                if ids:
                    into[end].append((start, ids, score))
                    top[end] = max(top[end], top[start] + score)
        return top, into

    def search(self, word: str) -> list[Path]:
        """The best segmentations of one word, best first."""
        top, into = self.lattice(word)
        order, found = count(), []
        agenda = [(-top[-1], next(order), 0.0, len(word), None)]
        while agenda and len(found) < self.best:
            total, _, behind, at, path = heapq.heappop(agenda)
            if at == 0:
                ids: list[int] = []
                while path:
                    ids += path[0]
                    path = path[1]
                found.append((-total, np.array(ids, "<u4").tobytes()))
                continue
            for start, ids, score in into[at]:
                heapq.heappush(agenda, (-(top[start] + score + behind), next(order), score + behind, start, (ids, path)))
        return found

    def __missing__(self, word: str) -> tuple[float, bytes, float]:
        """Best score and ids, and what the second choice loses: the least that another last step into the path costs."""
        self.spell_new(word)
        size = len(word)
        top, second, last = [0.0] + [-math.inf] * size, [-math.inf] * (size + 1), [(0, [])] * (size + 1)
        for start in range(size):
            branch, before, end = self.tree, top[start], start
            for char in word[start:start + self.longest]:
                node = branch.get(char)
                if node is None:
                    break
                end += 1
                branch, ids, score = node
                if ids:
                    score += before
                    if score > top[end]:
                        second[end], top[end], last[end] = top[end], score, (start, ids)
                    elif score > second[end]:
                        second[end] = score
        at, path, loss = size, [], math.inf
        while at:
            loss = min(loss, top[at] - second[at])
            at, ids = last[at]
            path.append(ids)
        found = top[-1], np.array([i for ids in reversed(path) for i in ids], "<u4").tobytes(), loss
        if size <= 40:
            self[word] = found
        return found

    def encode(self, text: str | None) -> list[Path]:
        """The best segmentations of the whole text, best first; an empty text has one without pieces."""
        if not text:
            return [(0.0, b"")]
        if len(self) > self.memo_words:
            self.clear()
        words = self.words(_GAP + text.replace(" ", _GAP))
        scores, firsts, losses = zip(*map(self.__getitem__, words))
        score, best = sum(scores), list(firsts)
        # Only the words whose second choice loses least can differ in the n best.
        merged: list[tuple[float, tuple]] = [(0.0, ())]
        for k in np.argsort(losses, kind="stable")[:self.best - 1].tolist():
            if losses[k] == math.inf:
                break
            paths = self.search(words[k])
            options = [(loss + paths[0][0] - own, (*taken, (k, ids))) for loss, taken in merged for own, ids in paths]
            merged = heapq.nsmallest(self.best, options, key=lambda option: option[0])
        found = []
        for loss, taken in merged:
            for k, ids in taken:
                best[k] = ids
            found.append((score - loss, b"".join(best)))
        return found

    def decode(self, ids: bytes) -> str:
        """The text of a segmentation, without the gap put before its first word."""
        pieces = itemgetter(*np.frombuffer(ids, "<u4").tolist(), 0, 0)(self.spelled)[:-2] if ids else ()
        text = b"".join(pieces).decode(errors="replace")
        return text.removeprefix(" ")


@cache
def process_segmenter(model: str, best: int = 4) -> Segmenter:
    """The segmenter that all tasks of a Python worker share, so that later tasks know the words of earlier ones."""
    return Segmenter(model, best, memo_words=800_000)


def best_segmentations(docs: DataFrame, model: str, best: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, rank, score, ids, text)``: up to ``best`` segmentations of every whole text.

    ``ids`` holds unsigned little-endian 32-bit piece ids, and ``text`` is decoded
    from them again, so that a loss would show.  A null or empty text
    has one segmentation, without pieces.  Repeated rows are each segmented.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = process_segmenter(model, best)
        for batch in slices(batches, 64):
            rows = [(doc_id, rank, score, ids, segmenter.decode(ids))
                    for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                    for rank, (score, ids) in enumerate(segmenter.encode(text), 1)]
            if rows:
                types = [pa.int64(), pa.int32(), pa.float64(), pa.binary(), pa.string()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                                 ["doc_id", "rank", "score", "ids", "text"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        run, "doc_id long, rank int, score double, ids binary, text string")


def decode_segmentations(rows: DataFrame, model: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """``rows`` with the text that the piece ids in ``ids_col`` spell; null ids spell a null text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = process_segmenter(model).decode
        for batch in slices(batches, 64):
            texts = [None if ids is None else decode(ids) for ids in batch.column(ids_col).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, text_col])

    return rows.mapInArrow(run, StructType([*rows.schema.fields, StructField(text_col, StringType())]))
