"""Words of many texts as numpy arrays of 64-bit hashes, computed on the UTF-8 bytes.

A word is a run of bytes other than the six ASCII white-space characters, so multi-byte
characters stay whole.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

MULTIPLIER = 0x5851F42D4C957F2D
INVERSE = pow(MULTIPLIER, -1, 1 << 64)
BLANK = np.zeros(256, bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of a common hash function)."""
    with np.errstate(over="ignore"):
        values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word in an array of bytes."""
    edges = np.diff(np.concatenate([[True], BLANK[data], [True]]).astype(np.int8))
    return np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in order, and the number of words of each text."""
    data = np.frombuffer(b"\n".join(texts), np.uint8)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    size = 1 << int(len(data)).bit_length()
    starts, ends = word_spans(data)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(MULTIPLIER, size)[:len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _powers(INVERSE, size)[starts])
    text_ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
    counts = np.diff(np.searchsorted(starts, text_ends), prepend=0)
    return hashes, counts


def window_hashes(hashes: np.ndarray, width: int, salt: int = 1) -> np.ndarray:
    """One hash for every run of ``width`` consecutive words; runs may cross texts."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.full(n, salt, np.uint64)
    for k in range(width):
        out = out * np.uint64(MULTIPLIER) + hashes[k:k + n]
    return mix(out)
