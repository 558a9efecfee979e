"""Word splitting and hashing shared by the text operators.

Texts arrive as UTF-8 bytes.  Lower-casing and splitting bytes touches ASCII
only, so every other character stays part of its word, whatever its language.
"""

from __future__ import annotations

import numpy as np
import xxhash

from skylag.llm.word_cache import LONGEST_WORD

#: Words kept by a worker process between documents before the table starts anew.
CACHED_WORDS = 200_000

_MIX = np.uint64(0x9E3779B97F4A7C15)

_DELIMITERS = [*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]
_PLAIN = bytearray(range(256)).lower()
for _code in _DELIMITERS:
    _PLAIN[_code] = 0x20
_PLAIN = bytes(_PLAIN)


class WordHashes(dict):
    """64-bit hash of each word, computed once per worker for frequent words."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(word) <= LONGEST_WORD:
            self[word] = value
        return value


_HASHES = WordHashes()


def spaced_words(text: bytes | None) -> list[bytes]:
    """Lower-case words between white space; punctuation stays in them."""
    return text.lower().split() if text else []


def plain_words(text: bytes | None) -> list[bytes]:
    """Lower-case words of letters, digits and non-ASCII characters only."""
    return text.translate(_PLAIN).split() if text else []


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One unsigned 64-bit hash per word, in order."""
    if len(_HASHES) > CACHED_WORDS:
        _HASHES.clear()
    return np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))


def shingles(words: list[bytes], size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words.

    A text of fewer words has one shingle, the whole sequence; a text without
    words has none.
    """
    hashes = word_hashes(words)
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    runs = np.zeros(len(hashes) - size + 1, np.uint64)
    for k in range(size):
        runs *= _MIX
        runs ^= runs >> np.uint64(29)
        runs += hashes[k:k + len(runs)]
    runs *= _MIX
    runs ^= runs >> np.uint64(32)
    runs.sort()
    return runs[np.concatenate(([True], runs[1:] != runs[:-1]))]
