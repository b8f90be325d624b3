"""Word boundaries and 64-bit word hashes of whole Arrow batches, without a loop over words.

A word is a run of characters other than space and the controls 0x09 to 0x0D;
A-Z count as a-z.  All texts of a batch are read as one byte buffer.  Each word
is hashed from differences of one running sum of the buffer, so the cost is a
few vector operations per byte, whatever the number or length of the words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
# a random 64-bit value for each byte, so that words with equal byte sums differ
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
# bytes hashed in one go; longer batches are cut between texts
CHUNK_BYTES = 1 << 20


_powers_of: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2^64; kept up to the usual chunk size."""
    known = _powers_of.get(base, np.ones(0, np.uint64))
    if len(known) < n:
        known = np.full(n, base, dtype=np.uint64)
        known[0] = 1
        known = np.multiply.accumulate(known)
        if n <= 2 * CHUNK_BYTES:
            _powers_of[base] = known
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so distinct values stay distinct)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_buffers(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its texts; null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    data = column.buffers()[2]
    start, end = int(offsets[0]), int(offsets[-1])
    raw = np.frombuffer(data, np.uint8, end - start, start) if end > start else np.zeros(0, np.uint8)
    return raw, offsets - start


def word_hashes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each text the offset of its first word (one more at the end)."""
    raw, offsets = text_buffers(column)
    n, parts, counts = len(offsets) - 1, [], np.zeros(len(offsets), np.int64)
    at = 0
    while at < n:
        upto = max(at + 1, int(np.searchsorted(offsets, offsets[at] + CHUNK_BYTES, side="right")) - 1)
        hashes, starts = _hash_words(raw[offsets[at]:offsets[upto]], offsets[at:upto] - offsets[at])
        counts[at + 1:upto + 1] = np.diff(np.append(np.searchsorted(starts, offsets[at:upto] - offsets[at]), len(starts)))
        parts.append(hashes)
        at = upto
    return (np.concatenate(parts) if parts else np.zeros(0, np.uint64)), np.cumsum(counts)


def _hash_words(raw: np.ndarray, text_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(raw):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    word = ~_SPACE[raw]
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    first = text_starts[text_starts < len(raw)]
    begins[first] = word[first]  # a text's first word never continues the text before it
    starts = np.flatnonzero(begins)
    # a word ends at the next white space or at the next start, whichever comes first
    breaks = ~word
    breaks[starts] = True
    stops = np.append(np.flatnonzero(breaks), len(raw))
    ends = stops[np.searchsorted(stops, starts, side="right")]
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[_LOWER[raw]] * _powers(_BASE, len(raw)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(_BASE_INVERSE, len(raw))[starts]), starts


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` words, by its first position."""
    size = max(0, len(words) - n + 1)
    out = np.zeros(size, np.uint64)
    for k in range(n):
        out = mix(out * np.uint64(_BASE) + words[k:k + size] + np.uint64(k + 1))
    return out
