"""Texts as byte arrays, so that numpy can hash and scan them in bulk.

Hashes are polynomials over random 64-bit letter codes, modulo 2**64, passed
through a finaliser.  The hash of any slice comes from one running sum.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text that are worked on together; a longer text forms a block alone.
BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_letters = np.random.RandomState(20240229).randint(0, 2**62, 256).astype(np.uint64) * np.uint64(4) + np.uint64(1)
#: Letter codes with A-Z told apart from a-z, and with A-Z read as a-z.
EXACT_CODES = _letters
FOLDED_CODES = _letters.copy()
FOLDED_CODES[65:91] = _letters[97:123]

#: Space, tab, line feed, vertical tab, form feed and carriage return.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True

_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    if len(_powers.get(base, ())) < n:
        steps = np.full(max(n, BLOCK_BYTES * 2), base % 2**64, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def powers(n: int) -> np.ndarray:
    return _powers_of(_BASE, n)


def inverse_powers(n: int) -> np.ndarray:
    return _powers_of(pow(_BASE, -1, 2**64), n)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def row_slices(batches: Iterable[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices, so that a task works on few texts at once."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def blocks(texts: Iterable[str | None]) -> Iterator[list[bytes]]:
    """The texts as UTF-8, in order, in lists of about BLOCK_BYTES."""
    block: list[bytes] = []
    size = 0
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass")
        if block and size + len(data) > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append(data)
        size += len(data) + 1
    if block:
        yield block


class Words:
    """The words of a block: runs of bytes other than ``breaks``, white space by default.

    ``hashes`` has a number for each word, ``starts`` where it begins in the
    joined block, and ``firsts[i]:firsts[i + 1]`` are the words of text i."""

    def __init__(self, block: list[bytes], codes: np.ndarray = FOLDED_CODES, breaks: np.ndarray = IS_SPACE) -> None:
        self.data = np.frombuffer(b" ".join(block), np.uint8)
        lengths = np.fromiter(map(len, block), np.int64, len(block))
        self.text_starts = np.concatenate([[0], np.cumsum(lengths + 1)])
        inside = ~breaks[self.data]
        before = np.concatenate([[False], inside[:-1]]) if len(inside) else inside
        self.starts = np.flatnonzero(inside & ~before)
        self.firsts = np.searchsorted(self.starts, self.text_starts)
        if len(self.starts):
            terms = codes[self.data] * powers(len(self.data))
            terms[~inside] = 0
            sums = np.add.reduceat(terms, self.starts)
            self.hashes = mixed(sums * inverse_powers(len(self.data))[self.starts])
        else:
            self.hashes = np.zeros(0, np.uint64)
