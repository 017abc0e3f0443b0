"""Hashes of words and word windows over Arrow batches of texts.

All hashes are polynomials modulo 2**64 over running sums, so the hash of every word
and of every window of words comes from two look-ups. They depend on content alone and
agree between tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Text bytes worked on together; longer texts are taken whole, their bytes in such pieces.
CHUNK = 1_000_000
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
BYTE_VALUES = np.random.Generator(np.random.PCG64(11)).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    if base not in _powers or len(_powers[base]) < n:
        factors = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        factors[0] = 1
        _powers[base] = np.cumprod(factors, dtype=np.uint64)
    return _powers[base][:n]


def _range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of values[start:end] for each range."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers(BASE, len(values)), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * powers(pow(BASE, -1, 2**64), len(values) + 1)[starts])


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole hash; one-to-one."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Rabin-Karp hash of every run of ``width`` words."""
    starts = np.arange(max(0, len(words) - width + 1))
    return _range_hashes(words, starts, starts + width)


def _word_hashes(data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of every word of a byte array; no word goes across a cut."""
    inside = np.ones(len(data) + 2, dtype=bool)
    inside[[0, -1]] = False
    inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    begins = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    split = cuts[inside[cuts] & inside[cuts + 1]]
    begins[split] = ends[split] = True
    starts = np.flatnonzero(begins)
    return _range_hashes(BYTE_VALUES[data], starts, np.flatnonzero(ends)), starts


def hashed_texts(texts: pa.Array, lower: bool = False) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Word hashes of a batch of texts, a bounded number of texts at a time.

    Yields (first text, hashes of all words, bounds): words bounds[i]:bounds[i + 1] belong to
    text ``first + i``. A missing text has no words. ``lower`` ignores the case of A-Z.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, dtype=np.uint8) if held is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK, side="right")) - 1)
        last = min(last, len(texts))
        own, begin = offsets[first : last + 1], offsets[first]
        hashes, starts = [], []
        while begin < own[-1]:
            end = min(begin + CHUNK, own[-1])
            # End a piece of a long text where a word ends.
            while end < own[-1] and data[end] != 32 and not 9 <= data[end] <= 13:
                end += 1
            piece = data[begin:end]
            if lower:
                piece = np.where((piece >= 65) & (piece <= 90), piece + 32, piece).astype(np.uint8)
            found, at = _word_hashes(piece, own - begin)
            hashes.append(found)
            starts.append(at + begin)
            begin = end
        words = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
        bounds = np.searchsorted(np.concatenate(starts), own) if starts else np.zeros(len(own), np.int64)
        yield first, words, bounds
        first = last


def within_texts(bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """First words of all windows that lie in one text, and the number of that text."""
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    starts = np.flatnonzero(np.arange(len(owner)) + width <= bounds[1:][owner])
    return starts, owner[starts]
