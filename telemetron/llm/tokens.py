"""Token ids of whole texts, with each distinct word encoded once."""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterable

import numpy as np


class WordTokenizer(dict):
    """Encode texts with a word-level vocabulary file of the ``tokenizers`` library.

    The vocabulary drops white space and never joins characters across it, so
    the ids of a text are those of its space-separated words in order.  The
    dictionary remembers the ids of up to ``max_words`` words, and as many of
    their parts, which bounds memory; a full memory starts afresh.  A vocabulary that keeps white space is
    refused.
    """

    def __init__(self, path: str, max_words: int = 500_000):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        added = self._tokenizer.get_added_tokens_decoder().values()
        self._has_added = re.compile(b"|".join(re.escape(t.content.encode()) for t in added) or b"$.").search
        self._max_words = max_words
        self._parts: dict[str, bytes] = {}
        if self._encode_whole("a b") != self._encode_whole("a \n b") or self._encode_whole(" "):
            raise ValueError(f"{path} keeps white space, so words can't be encoded one by one")

    def encode(self, text: bytes | None) -> np.ndarray:
        """Ids of UTF-8 ``text``; null counts as empty."""
        return np.frombuffer(b"".join(map(self.__getitem__, (text or b"").split())), "<u4")

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= self._max_words:
            self.clear()
        self[word] = ids = self._encode_word(word)
        return ids

    def _encode_whole(self, text: str) -> bytes:
        return _packed(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _encode_word(self, word: bytes) -> bytes:
        if self._has_added(word):
            return self._encode_whole(word.decode())
        letters = word.rstrip(b".,;:!?")
        if letters.isalpha():  # ASCII letters, then perhaps punctuation: two parts that no rule changes but for case
            ids = self._encode_part(letters.decode().lower())
            return ids + self._encode_part(word[len(letters) :].decode()) if len(letters) < len(word) else ids
        text = self._tokenizer.normalizer.normalize_str(word.decode())
        return b"".join([self._encode_part(p) for p, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(text)])

    def _encode_part(self, part: str) -> bytes:
        ids = self._parts.get(part)
        if ids is None:
            if len(self._parts) >= self._max_words:
                self._parts.clear()
            self._parts[part] = ids = _packed([t.id for t in self._tokenizer.model.tokenize(part)])
        return ids


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


_open: dict[str, WordTokenizer] = {}


def tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this Python worker for ``path``, opened once."""
    if path not in _open:
        _open[path] = WordTokenizer(path)
    return _open[path]


def encoded(texts: Iterable[bytes | None], path: str, end_id: int) -> Iterable[np.ndarray]:
    """Ids of each text, closed by ``end_id``."""
    words, end = tokenizer(path), np.array([end_id], "<u4")
    for text in texts:
        yield np.concatenate([words.encode(text), end])
