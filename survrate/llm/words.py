"""Words and word windows of whole texts as 64-bit hashes, for Arrow functions.

Words are runs of anything but the six ASCII white-space characters, which is
how ``bytes.split`` cuts a UTF-8 text.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

#: The same words as a regular expression of Spark SQL.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\x0c\r"
SPACE_PATTERN = r"[\x20\x09-\x0D]+"

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def word_hashes(text: bytes) -> np.ndarray:
    """One hash per word, in the order of the text."""
    words = text.split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return values ^ (values >> np.uint64(33))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` consecutive words.

    Windows of any size are joined from windows of powers of two, so the work
    grows with the logarithm of the size.
    """
    count = len(words) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    done, total, block, length = 0, np.zeros(count, np.uint64), words, 1
    while True:
        if size & length:
            total = total * np.uint64(pow(_BASE, length, _MASK + 1)) + block[done:done + count]
            done += length
        if length * 2 > size:
            return mixed(total)
        block = block[:-length] * np.uint64(pow(_BASE, length, _MASK + 1)) + block[length:]
        length *= 2


def shingles(text: bytes, size: int) -> np.ndarray:
    """The sorted set of word windows of a text.

    A text with fewer words than ``size`` has its whole sequence as the one
    member; a text without words has none.
    """
    words = word_hashes(text)
    if not len(words):
        return np.empty(0, np.uint64)
    return np.unique(window_hashes(words, min(size, len(words))))


def overlap(left: np.ndarray, right: np.ndarray) -> int:
    """How many members two sorted sets share."""
    if len(left) > len(right):
        left, right = right, left
    if not len(left):
        return 0
    at = np.searchsorted(right, left)
    at[at == len(right)] = 0
    return int(np.count_nonzero(right[at] == left))
