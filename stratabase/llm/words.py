"""Splitting Arrow batches of text into words and hashing them with numpy.

Words are found on the UTF-8 bytes: every separator is an ASCII character,
and ASCII bytes never occur inside a longer character. A word's 64-bit hash
is a polynomial over its bytes taken from running sums, so a whole batch is
hashed with a few array operations and no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at a time; longer only where a single word is longer.
PIECE = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next batch."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, PIECE + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_set(chars: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[np.frombuffer(chars.encode("ascii"), np.uint8)] = True
    return table


#: ``[\x20\x09-\x0D]`` separates words.
WHITE_SPACE = _byte_set(" \t\n\v\f\r")
#: Everything in ASCII but digits and letters separates words.
NOT_ALPHANUMERIC = _byte_set("".join(c for c in map(chr, range(128)) if not c.isalnum()))


class WordHasher:
    """Hashes the words of text batches; ``fold`` treats A-Z as a-z."""

    def __init__(self, separators: np.ndarray = WHITE_SPACE, fold: bool = False):
        self.separators = separators
        self.values = _BYTE_VALUES.copy()
        if fold:
            self.values[65:91] = self.values[97:123]

    def spans(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end offsets of the words in ``data``, which ends with a separator."""
        inside = np.empty(len(data) + 1, bool)
        inside[0] = False
        np.logical_not(self.separators[data], out=inside[1:])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        return edges[0::2], edges[1::2]

    def pieces(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (bytes, word starts, word ends, document of each word) for consecutive stretches.

        A stretch ends at a separator, so no word is cut. Null texts have no words.
        """
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        ended = pc.binary_join_element_wise(texts, *(pa.scalar(s, pa.large_string()) for s in ("", "\n")))
        if not len(ended):
            return
        offsets = np.frombuffer(ended.buffers()[1], np.int64)[ended.offset:ended.offset + len(ended) + 1]
        data = np.frombuffer(ended.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
        offsets = offsets - offsets[0]
        at = 0
        while at < len(data):
            end = min(at + PIECE, len(data))
            if end < len(data):
                back = np.flatnonzero(self.separators[data[at:end]])
                while not len(back):
                    end = min(end + PIECE, len(data))
                    back = np.flatnonzero(self.separators[data[at:end]])
                end = at + int(back[-1]) + 1
            starts, ends = self.spans(data[at:end])
            yield data[at:end], starts, ends, np.searchsorted(offsets, starts + at, "right") - 1
            at = end

    def hash_spans(self, data: np.ndarray, starts: np.ndarray, *ends: np.ndarray) -> list[np.ndarray]:
        """Hashes of data[start:end], one array for each array of ends."""
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * _power(_BASE, len(data)), out=sums[1:])
        back = _power(_INVERSE, len(data) + 1)[starts]
        return [mix((sums[e] - sums[starts]) * back) for e in ends]

    def hash_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(offsets, hashes): the words of text i are hashes[offsets[i]:offsets[i + 1]]."""
        hashes, counts = [np.zeros(0, np.uint64)], np.zeros(len(texts), np.int64)
        for data, starts, ends, owner in self.pieces(texts):
            hashes += self.hash_spans(data, starts, ends)
            counts += np.bincount(owner, minlength=len(texts))
        return np.concatenate([[0], np.cumsum(counts)]), np.concatenate(hashes)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every ``width`` consecutive word hashes, in order of their start."""
    if len(words) < width:
        return np.zeros(0, np.uint64)
    n = len(words) - width + 1
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total *= np.uint64(_BASE)
        total += words[k:k + n]
    return mix(total)


def row_ranges(texts: pa.Array, size: int) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about ``size`` bytes of text each, and one row at least."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + size, "right")))
        yield at, end
        at = end
