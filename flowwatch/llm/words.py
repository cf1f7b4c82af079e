"""Fast word hashing for the operators that read text as words."""

from __future__ import annotations

import numpy as np
import xxhash

# Lower-cases A-Z; every other ASCII character that is neither letter nor digit becomes a space.
LETTERS_AND_DIGITS = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)


class WordHashes(dict):
    """64-bit hashes of words, remembered in each worker.

    Words repeat so often that looking one up is far cheaper than hashing it.
    The memory is emptied when it reaches ``limit`` words, so it stays small
    however many distinct words a worker meets.
    """

    def __init__(self, limit: int = 500_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh64_intdigest(word)
        if len(self) >= self.limit:
            self.clear()
        if len(word) <= 64:
            self[word] = value
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
