"""Token ids of whole Arrow batches, with every distinct word encoded once.

Words repeat, so the costly step runs over distinct words only.  A worker
keeps the ids of the words that it has met, up to a fixed number, and reuses
them for later batches and tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# words whose ids a worker keeps; when there are more, it starts afresh
KEPT_WORDS = 1 << 20
# text handled in one go, which bounds a worker's memory; a longer text is taken alone
SLICE_BYTES = 2 << 20


class WordCodes:
    """Looks up the ids of words, and encodes those that are new."""

    def __init__(self, encode: Callable[[pa.Array], pa.Array], kept_words: int = KEPT_WORDS):
        self.encode, self.kept_words = encode, kept_words
        self.words, self.codes = pa.array([], pa.large_binary()), pa.array([], pa.large_list(pa.int32()))

    def of(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in order, and where each word's ids begin (one more at the end)."""
        coded = words.dictionary_encode()
        distinct = coded.dictionary
        at = pc.index_in(distinct, value_set=self.words)
        if at.null_count:
            if len(self.words) + at.null_count > self.kept_words:
                self.words, self.codes = self.words[:0], self.codes[:0]
                at = pa.nulls(len(distinct), pa.int32())
            missing = at.is_null()
            new = distinct.filter(missing)
            known = len(self.words)
            self.words = pa.concat_arrays([self.words, new])
            self.codes = pa.concat_arrays([self.codes, self.encode(new)])
            at = at.fill_null(-1).to_numpy(zero_copy_only=False).copy()
            at[at < 0] = known + np.arange(len(new))
        else:
            at = at.to_numpy(zero_copy_only=False)
        codes = self.codes.take(pa.array(at[coded.indices.to_numpy(zero_copy_only=False)]))
        offsets = codes.offsets.to_numpy()
        return codes.values.to_numpy()[offsets[0]:offsets[-1]], offsets - offsets[0]


def byte_slices(raw: np.ndarray, starts: np.ndarray) -> pa.Array:
    """The buffer cut at ``starts`` (which ends with the buffer's length), without copying it."""
    return pa.Array.from_buffers(pa.large_binary(), len(starts) - 1,
                                 [None, pa.py_buffer(np.ascontiguousarray(starts, np.int64)), pa.py_buffer(raw)])


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                slice_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows so that each part has about ``slice_bytes`` of text at most."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < len(ends):
            upto = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + slice_bytes, side="right")))
            yield batch.slice(at, upto - at)
            at = upto
    # workers live on for later tasks, so they give back what this one no longer needs
    pa.default_memory_pool().release_unused()
