"""Word shingles of many texts at once, as 64-bit hashes in numpy.

Words are runs of bytes between ASCII white space, in lower case. A shingle is ``size``
consecutive words; a text with fewer words has one shingle of all of them, an empty text none.
"""

from __future__ import annotations

import numpy as np

SHINGLE = 5
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
SPACE = np.zeros(256, bool)
SPACE[list(b" \t\n\r\x0b\x0c")] = True


def folded(text: str | None) -> bytes:
    return (text or "").lower().encode()


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole word."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the number of words of each text."""
    data = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
    edges = np.flatnonzero(np.diff(SPACE[data].view(np.int8)))
    starts, ends = edges[::2] + 1, edges[1::2] + 1
    # The hash of a word is a difference of running sums, moved back to position 0.
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + 1) * _powers(BASE, len(data)))))
    hashes = mixed((sums[ends] - sums[starts]) * _powers(INVERSE, len(data))[starts])
    borders = np.cumsum([1, *(len(t) + 1 for t in texts)])
    return hashes, np.diff(np.searchsorted(starts, borders))


def shingle_hashes(texts: list[bytes], size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles in order, repeats included, and their number in each text."""
    words, counts = word_hashes(texts)
    padded = np.concatenate((words, np.zeros(size, np.uint64)))
    owner_end = np.repeat(np.cumsum(counts), counts)
    place = np.arange(len(words))
    value = np.zeros(len(words), np.uint64)
    for k in range(size):
        inside = place + k < owner_end
        value = value * np.uint64(BASE) + np.where(inside, padded[k : k + len(words)], np.uint64(k))
    first = place == np.repeat(np.cumsum(counts) - counts, counts)
    whole = first | (place + size <= owner_end)
    return mixed(value[whole]), np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
