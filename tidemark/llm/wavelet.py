"""Wavelet matrix: a sequence of numbers as one bit plane per binary digit.

The planes take as many bits as the numbers themselves.  With a count of ones
every 512 bits they give any element, how often a number occurs before a
position, and where it occurs, without unpacking the sequence.
"""

from __future__ import annotations

import numpy as np

BLOCK = 512


class WaveletMatrix:
    """``planes`` hold the digits from the highest down, ``ones`` the counts before each block."""

    def __init__(self, length: int, planes: list[np.ndarray], ones: list[np.ndarray]):
        self.length, self.planes, self.ones = length, planes, ones
        self.zeros = [length - int(x[-1]) for x in ones]

    @classmethod
    def build(cls, numbers: np.ndarray, digits: int) -> WaveletMatrix:
        planes, ones, row = [], [], numbers
        for digit in range(digits - 1, -1, -1):
            high = (row >> row.dtype.type(digit)) & row.dtype.type(1) == 1
            plane = np.packbits(high, bitorder="little")
            plane = np.append(plane, np.zeros(-len(plane) % (BLOCK // 8), np.uint8))
            planes.append(plane)
            ones.append(_counts(plane))
            row = np.concatenate([np.compress(~high, row), np.compress(high, row)])
        return cls(len(numbers), planes, ones)

    @classmethod
    def load(cls, length: int, planes: list[bytes]) -> WaveletMatrix:
        arrays = [np.frombuffer(x, np.uint8) for x in planes]
        return cls(length, arrays, [_counts(x) for x in arrays])

    def numbers(self) -> np.ndarray:
        """The whole sequence."""
        row = np.zeros(self.length, np.uint32 if len(self.planes) > 16 else np.uint16)
        for digit, (plane, zeros) in enumerate(zip(self.planes[::-1], self.zeros[::-1])):
            high = np.unpackbits(plane, count=self.length, bitorder="little").view(bool)
            above = np.empty_like(row)
            above[~high] = row[:zeros]
            above[high] = row[zeros:] | row.dtype.type(1 << digit)
            row = above
        return row

    def _rank(self, level: int, at: np.ndarray) -> np.ndarray:
        """Ones before each position of a plane."""
        block = np.minimum(at // BLOCK, max(0, len(self.ones[level]) - 2))
        if not len(self.planes[level]):
            return np.zeros_like(at)
        bits = np.unpackbits(self.planes[level].reshape(-1, BLOCK // 8)[block], axis=-1, bitorder="little")
        return self.ones[level][block] + (bits * (np.arange(BLOCK) < (at - block * BLOCK)[..., None])).sum(axis=-1, dtype=np.int64)

    def _select(self, level: int, one: int, nth: np.ndarray) -> np.ndarray:
        """Position of the nth (from 0) one or zero of a plane."""
        before = self.ones[level] if one else np.arange(len(self.ones[level])) * BLOCK - self.ones[level]
        block = np.searchsorted(before, nth, side="right") - 1
        bits = np.unpackbits(self.planes[level].reshape(-1, BLOCK // 8)[block], axis=-1, bitorder="little") == one
        return block * BLOCK + np.argmax(bits.cumsum(axis=-1) == (nth - before[block] + 1)[..., None], axis=-1)

    def access(self, at: np.ndarray) -> np.ndarray:
        """The numbers at some positions."""
        at, out = np.asarray(at, np.int64), np.zeros(len(at), np.int64)
        for level, plane in enumerate(self.planes):
            one = (plane[at // 8] >> (at % 8).astype(np.uint8)) & 1 == 1
            ones = self._rank(level, at)
            at = np.where(one, self.zeros[level] + ones, at - ones)
            out = out * 2 + one
        return out

    def _range(self, number: int, start: int, end: int) -> tuple[int, int]:
        """Where the occurrences of a number between two positions stand below the last plane."""
        ends = np.array([start, end], np.int64)
        if number >> len(self.planes):
            return 0, 0
        for level in range(len(self.planes)):
            ones = self._rank(level, ends)
            ends = self.zeros[level] + ones if number >> (len(self.planes) - 1 - level) & 1 else ends - ones
        return int(ends[0]), int(ends[1])

    def count(self, number: int, start: int = 0, end: int | None = None) -> int:
        """How often a number occurs from ``start`` up to ``end``."""
        first, last = self._range(number, start, self.length if end is None else end)
        return last - first

    def positions(self, number: int, start: int = 0, end: int | None = None) -> np.ndarray:
        """Where a number occurs from ``start`` up to ``end``, ascending."""
        at = np.arange(*self._range(number, start, self.length if end is None else end), dtype=np.int64)
        for level in range(len(self.planes) - 1, -1, -1):
            if not len(at):
                break
            one = number >> (len(self.planes) - 1 - level) & 1
            at = self._select(level, one, at - self.zeros[level] if one else at)
        return at


def _counts(plane: np.ndarray) -> np.ndarray:
    """Ones before each block, and all of them at the end."""
    each = np.bitwise_count(plane.view(np.uint64)).reshape(-1, BLOCK // 64).sum(axis=1, dtype=np.int64)
    return np.append(0, np.cumsum(each))
