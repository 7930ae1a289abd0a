"""Token ids of words, each encoded once per worker process."""

from __future__ import annotations

import numpy as np
from tokenizers import Tokenizer

#: Words that a worker remembers, and the longest word worth remembering.
REMEMBERED, LONG_WORD = 500_000, 64
_workers: dict[int, WordIds] = {}


class WordIds(dict):
    """Maps a word (UTF-8, A-Z in lower case) to its ids as little-endian 32-bit numbers.

    For tokenizers that ignore case and never join characters across white space.
    """

    def __init__(self, definition: str):
        super().__init__()
        tokenizer = Tokenizer.from_str(definition)
        self.tokenizer, self.model = tokenizer, tokenizer.model
        self.normalize, self.split = tokenizer.normalizer.normalize_str, tokenizer.pre_tokenizer.pre_tokenize_str

    def __missing__(self, word: bytes) -> bytes:
        if len(self) > REMEMBERED:
            self.clear()
        if word[-1:] in (b".", b",") and word[-2:-1].isalpha():  # a mark after a letter is a piece of its own
            ids = self[word[:-1]] + self[word[-1:]]
        elif word.isalpha():
            ids = self.of_pieces([word.decode()])
        else:
            ids = self.of_pieces([piece for piece, _ in self.split(self.normalize(word.decode()))])
        if len(word) <= LONG_WORD:
            self[word] = ids
        return ids

    def of_pieces(self, pieces: list[str]) -> bytes:
        return np.array([t.id for piece in pieces for t in self.model.tokenize(piece)], dtype="<u4").tobytes()

    def of_text(self, text: str) -> bytes:
        if "<|" in text:  # a special token may stand anywhere
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        return b"".join(map(self.__getitem__, text.encode().lower().split()))


def worker_ids(definition: str) -> WordIds:
    """The word memory of this worker process for a tokenizer definition (its JSON text)."""
    key = hash(definition)
    if key not in _workers:
        _workers[key] = WordIds(definition)
    return _workers[key]
