"""Hashes of the words of many texts at once, and of runs of consecutive words.

The texts of an Arrow column lie in one buffer. Running sums over that buffer give the hash of any stretch from
its two ends, so no word becomes a Python object. Hashes depend on the words alone: they are equal on every machine.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa

from lakeloom.llm.common import offsets

_GOLDEN = 0x9E3779B97F4A7C15
#: Odd multipliers: one for the bytes of a word, two for the words of a run.
BYTES, RUNS, RUNS_AGAIN = 0x5851F42D4C957F2D, 0xD1342543DE82EF95, 0xAF251AF3B0F025B5


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spreads each bit of a hash over all of its bits."""
    hashes = hashes ^ (hashes >> np.uint64(32))
    hashes = hashes * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(29))


@cache
def _powers(factor: int, n: int) -> np.ndarray:
    out = np.full(n, factor, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(factor: int, n: int) -> np.ndarray:
    """1, factor, factor squared and so on, modulo 2**64."""
    return _powers(factor, 1 << max(n, 1 << 19).bit_length())[:n]


class RunHashes:
    """Hashes of stretches of ``values``, whatever lies before them."""

    def __init__(self, values: np.ndarray, factor: int):
        self.back = powers(pow(factor, -1, 1 << 64), len(values) + 1)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers(factor, len(values)), out=self.sums[1:])

    def of(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return mixed((self.sums[stops] - self.sums[starts]) * self.back[starts])


class Words:
    """The words of a column of texts: ``hashes`` in order, and ``firsts``, the place of each text's first word."""

    def __init__(self, texts: pa.Array, letters: np.ndarray, folded: np.ndarray | None = None):
        """``letters`` says for each byte whether it belongs to words; ``folded`` gives the byte that stands for it."""
        ends = offsets(texts)
        self.bytes = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
        ends = ends - ends[0]
        inside = letters[self.bytes]
        cut = np.zeros(len(inside) + 1, bool)
        cut[ends] = True
        before, after = np.append(False, inside[:-1])[: len(inside)], np.append(inside[1:], False)[: len(inside)]
        self.starts = np.flatnonzero(inside & (~before | cut[:-1]))
        self.stops = np.flatnonzero(inside & (~after | cut[1:])) + 1
        codes = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_GOLDEN))
        codes = codes if folded is None else codes[folded]
        self.hashes = RunHashes(codes[self.bytes], BYTES).of(self.starts, self.stops)
        self.firsts = np.searchsorted(self.starts, ends)

    def text_of(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.firsts) - 1), np.diff(self.firsts))


def sliding(choose: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    """``choose`` (minimum or maximum) over each run of ``size`` values."""
    done = 1
    while 2 * done <= size:
        values, done = choose(values[:-done], values[done:]), 2 * done
    return choose(values[: len(values) - (size - done)], values[size - done :]) if done < size else values
