"""Byte-level BPE encoding with a bounded memo of word encodings.

The tokenizer splits a text into words before it merges bytes, so a word that
follows one space always gets the same ids.  Encoding each distinct word once
and joining the stored ids gives exactly the ids of the whole text, several
times faster.  Texts with unusual white space are encoded whole.
"""

from __future__ import annotations

import os
import string
from functools import cache

import numpy as np

#: White space whose split depends on what surrounds it: runs, and anything but space and newline.
_RUNS = ("  ", " \n", "\n ", "\n\n")
_OTHER_SPACE = [chr(c) for c in range(0x3001) if chr(c).isspace() and chr(c) not in " \n"]


def default_tokenizer(name: str = "byte_bpe_50k.json") -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def has_plain_spacing(text: str) -> bool:
    """Whether words are parted by single spaces and newlines only."""
    return not (
        text[0].isspace() or text[-1].isspace()
        or any(run in text for run in _RUNS) or any(c in text for c in _OTHER_SPACE)
    )


class ByteLetters(dict):
    """Characters as the model spells their bytes, for ``str.translate``."""

    def __init__(self, pre_tokenizer):
        super().__init__()
        self.pre_tokenizer = pre_tokenizer

    def __missing__(self, code: int) -> str:
        self[code] = spelled = self.pre_tokenizer.pre_tokenize_str(chr(code))[0][0]
        return spelled


class WordMemo(dict):
    """Ids of words as little-endian unsigned 32-bit bytes, filled on demand.

    A key is a word that follows a space, or a word with the newline before it.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.letters = ByteLetters(self.tokenizer.pre_tokenizer)
        self.tails: dict[str, bytes] = {}
        self.newline = self.whole("\n")

    def whole(self, text: str) -> bytes:
        found = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        return np.array(found, "<u4").tobytes()

    def merged(self, word: str) -> bytes:
        """Ids of letters that form one word, merged without splitting again."""
        return np.array([t.id for t in self.model.tokenize(word.translate(self.letters))], "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if word.isalpha():
            self[word] = ids = self.merged(" " + word)
            return ids
        if word[0] == "\n" and word[1:].isalpha():
            self[word] = ids = self.newline + self.merged(word[1:])
            return ids
        head = word.rstrip(string.punctuation)
        if len(head) == len(word) or not head.lstrip("\n").isalpha():
            ids = self.whole(word if word[0] == "\n" else " " + word)
            if len(word) < 4:  # lone signs come often, long numbers hardly ever again
                self[word] = ids
            return ids
        tail = word[len(head):]
        if tail not in self.tails:
            if len(self.tails) > 10_000:
                self.tails.clear()
            self.tails[tail] = self.whole(tail)
        self[word] = ids = self[head] + self.tails[tail]
        return ids


class Encoder:
    """Encodes texts into token-id bytes; one per task, with bounded memory."""

    def __init__(self, path: str, memo_words: int = 300_000):
        self.memo = WordMemo(path)
        self.memo_words = memo_words

    def encode(self, text: str | None) -> bytes:
        """Ids of the whole text, four bytes each; a null or empty text has none."""
        if not text:
            return b""
        if not has_plain_spacing(text):
            return self.memo.whole(text)
        if len(self.memo) > self.memo_words:
            self.memo.clear()
        words = ("\n" + text).replace("\n", " \n").split(" ")
        return b"".join(map(self.memo.__getitem__, words[1:]))[len(self.memo.newline):]


@cache
def process_encoder(path: str, memo_words: int = 300_000) -> Encoder:
    """The encoder that all tasks of a Python worker share, so that later tasks know the words of earlier ones."""
    return Encoder(path, memo_words)
