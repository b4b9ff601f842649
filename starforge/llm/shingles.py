"""Word shingles of whole texts as sorted 63-bit hashes, computed for many texts at once.

Words are runs of characters other than space, tab, line feed, vertical tab, form
feed and carriage return, with A-Z lower-cased. A shingle is a number of consecutive
words; a text with fewer words has its whole sequence as its only shingle, and a text
without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: An odd base has an inverse modulo 2**64, so a word's hash can be cut out of a running sum.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
#: Texts are hashed in blocks of about this many bytes; a longer text is a block of its own.
BLOCK_BYTES = 1 << 20

_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _powers_up_to(size: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < size:
        _powers = np.full(size, BASE, np.uint64), np.full(size, BASE_INVERSE, np.uint64)
        for x in _powers:
            x[0] = 1
            np.cumprod(x, out=x)
    return _powers


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits of the hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(block: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a block of UTF-8 texts, and the position of each text's first word.

    ``starts`` has the first byte of each text and, at its end, the block's length.
    """
    space = (block == 32) | ((block >= 9) & (block <= 13))
    lowered = block + np.uint8(32) * ((block >= 65) & (block <= 90))
    powers, inverses = _powers_up_to(len(block) + 1)
    sums = np.zeros(len(block) + 1, np.uint64)
    np.cumsum((lowered.astype(np.uint64) + np.uint64(1)) * powers[: len(block)], out=sums[1:])
    breaks = np.ones(len(block) + 1, bool)  # a word also ends where its text does
    breaks[1:-1] = space[:-1]
    breaks[starts] = True
    begins = np.flatnonzero(breaks[:-1] & ~space)
    breaks[:-1] = space
    breaks[-1] = True
    breaks[starts] = True
    after = np.flatnonzero(breaks)
    ends = after[np.searchsorted(after, begins, side="right")]
    hashes = scramble((sums[ends] - sums[begins]) * inverses[begins])
    return hashes, np.searchsorted(begins, starts)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text in ascending order; null texts count as empty."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0), np.int64)
    factors = np.array([pow(BASE, 2 * i + 3, 1 << 64) for i in range(words)], np.uint64)
    done = 0
    while done < len(texts):
        bounds = np.cumsum(sizes[done:])
        n = max(1, int(np.searchsorted(bounds, BLOCK_BYTES, side="right")))
        block = np.frombuffer("".join(t for t in texts[done : done + n].to_pylist() if t).encode(), np.uint8)
        starts = np.concatenate([[0], bounds[:n]])
        done += n
        if not len(block):
            yield from [np.zeros(0, np.int64)] * n
            continue
        hashes, firsts = word_hashes(block, starts)
        last = max(0, len(hashes) - words + 1)
        mixed = sum((hashes[i : last + i] * f for i, f in enumerate(factors)), np.zeros(last, np.uint64))
        mixed = (scramble(mixed) >> np.uint64(1)).astype(np.int64)
        for a, b in zip(firsts[:-1], firsts[1:]):
            if b - a >= words:
                yield np.unique(mixed[a : b - words + 1])
            elif b > a:
                whole = (hashes[a:b] * factors[: b - a]).sum(keepdims=True) + np.uint64(b - a)
                yield (scramble(whole) >> np.uint64(1)).astype(np.int64)
            else:
                yield np.zeros(0, np.int64)
