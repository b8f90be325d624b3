"""Byte-level BPE encoding and decoding of whole texts.

The vocabulary is a tokenizer file in the JSON format of the ``tokenizers``
library.  Texts are cut into words by the byte-level pattern, distinct words
are merged together, and ids are put back in the order of the text.

Merging uses an index from each pair of symbols to all positions where it
stands.  The pair of the lowest rank is merged everywhere at once, and the
lists of the pairs beside it are updated, until no pair with a rank is left.
"""

from __future__ import annotations

import hashlib
import heapq
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from tidemark.llm.word_codes import WordCodes, byte_slices, text_slices
from tidemark.llm.words import text_buffers

SPACE, LETTER, NUMBER, OTHER = range(4)

_DIGESTS = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"


@lru_cache(1)
def _kinds() -> np.ndarray:
    """The kind of every code point: white space, letter, number or other."""
    every = "".join(map(chr, (x for x in range(0x110000) if not 0xD800 <= x < 0xE000)))
    kinds = np.full(0x110000, OTHER, np.uint8)
    for kind, pattern in ((SPACE, r"\p{White_Space}+"), (LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
        for run in regex.finditer(pattern, every):
            kinds[ord(run[0][0]):ord(run[0][-1]) + 1] = kind
    return kinds


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


def word_starts(text: str, text_starts: np.ndarray) -> np.ndarray:
    """Positions of the characters that begin a word; ``text_starts`` are positions where a text begins.

    A word is a run of letters, of numbers or of other characters with at most
    one blank before it, an English contraction such as 's, or white space.
    """
    points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    if not len(points):
        return np.zeros(0, np.int64)
    kind = _kinds()[points]
    edge = np.zeros(len(points) + 2, bool)
    edge[text_starts] = True
    edge[len(points):] = True
    begins = edge[:-2].copy()
    begins[1:] |= kind[1:] != kind[:-1]
    # the last white space before a word is apart from the rest; a blank goes with the word
    after = np.flatnonzero(begins & (kind != SPACE) & ~edge[:-2])
    after = after[kind[after - 1] == SPACE]
    begins[after - 1] = True
    begins[after[points[after - 1] == 0x20]] = False
    # contractions
    mark = np.flatnonzero(begins & (points == ord("'")))
    mark = mark[~edge[mark + 1]]
    first = points[mark + 1]
    second = np.where(edge[mark + 2], 0, points[np.minimum(mark + 2, len(points) - 1)])
    short = np.isin(first, [ord(c) for c in "stmd"])
    long = np.zeros(len(mark), bool)
    for a, b in ("re", "ve", "ll"):
        long |= (first == ord(a)) & (second == ord(b))
    begins[mark[short | long] + 1] = False
    ends = np.concatenate([mark[short] + 2, mark[long] + 3])
    begins[ends[ends < len(points)]] = True
    return np.flatnonzero(begins)


class ByteBPE:
    """Encoder and decoder for one vocabulary."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        vocab = spec["model"]["vocab"]
        self.special = {x["content"].encode(): x["id"] for x in spec["added_tokens"]}
        self.special_pattern = regex.compile(b"|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))
                                             or b"(?!)")
        size = 1 + max(*vocab.values(), *self.special.values(), 0)
        symbols = byte_symbols()
        self.byte_ids = np.array([vocab[c] for c in symbols], np.int32)
        to_byte = {c: b for b, c in enumerate(symbols)}
        tokens = [b""] * size
        for token, number in vocab.items():
            if all(c in to_byte for c in token):
                tokens[number] = bytes(to_byte[c] for c in token)
        for token, number in self.special.items():
            tokens[number] = token
        self.tokens = pa.array(tokens, pa.large_binary())
        pairs = [x.split(" ") if isinstance(x, str) else x for x in spec["model"]["merges"]]
        self.left = np.array([vocab[a] for a, _ in pairs], np.int64)
        self.right = np.array([vocab[b] for _, b in pairs], np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int32)
        keys = self.left * size + self.right
        self.size, self.by_key = size, np.argsort(keys, kind="stable")
        self.keys = np.append(keys[self.by_key], np.iinfo(np.int64).max)
        self.codes = WordCodes(self.word_ids)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank at which each pair is merged, -1 for pairs that never are."""
        keys = left.astype(np.int64) * self.size + right
        at = np.searchsorted(self.keys, keys)
        found = (self.keys[at] == keys) & (right >= 0)
        return np.where(found, self.by_key[np.minimum(at, len(self.by_key) - 1)], -1)

    def merge(self, words: pa.Array) -> pa.Array:
        """The ids of each word."""
        raw, offsets = _bytes_of(words)
        n = len(raw)
        symbol = np.append(self.byte_ids[raw], np.int32(-1))  # the last stands for "no neighbour"
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        filled = np.diff(offsets) > 0
        after[offsets[1:][filled] - 1] = n
        before[offsets[:-1][filled]] = n
        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def add(at: np.ndarray) -> None:
            ranks = self.ranks(symbol[at], symbol[after[at]])
            at, ranks = at[ranks >= 0], ranks[ranks >= 0]
            if not len(at):
                return
            order = np.argsort(ranks, kind="stable")
            at, ranks = at[order], ranks[order]
            cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(at)]):
                rank = int(ranks[start])
                if rank not in index:
                    index[rank] = []
                    heapq.heappush(active, rank)
                index[rank].append(at[start:end])

        add(np.arange(n))
        while active:
            rank = heapq.heappop(active)
            found = index.pop(rank)
            at = np.sort(np.concatenate(found) if len(found) > 1 else found[0])
            left, right = self.left[rank], self.right[rank]
            fresh = (symbol[at] == left) & (symbol[after[at]] == right)
            fresh[1:] &= at[1:] != at[:-1]
            at = at[fresh]
            if left == right and len(at) > 1:  # in a run of equal symbols, every second pair from the left
                place = np.arange(len(at))
                chained = np.append(False, after[at[:-1]] == at[1:])
                at = at[(place - np.maximum.accumulate(np.where(chained, 0, place))) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            symbol[at], symbol[gone] = self.merged[rank], -2
            after[at] = after[gone]
            before[after[at]] = at
            beside = before[at]
            add(np.concatenate([beside[beside < n], at]))
        stays = symbol[:n] >= 0
        ends = np.append(0, np.cumsum(stays))
        return pa.LargeListArray.from_arrays(pa.array(ends[offsets]), pa.array(symbol[:n][stays]))

    def word_ids(self, words: pa.Array) -> pa.Array:
        """The ids of each word; a special token is a word of its own with one id."""
        ids = self.merge(words)
        special = pc.index_in(words, value_set=pa.array(list(self.special), pa.large_binary()))
        if special.null_count == len(words):
            return ids
        numbers = list(self.special.values())
        return pa.array([x if at is None else [numbers[at]] for x, at in zip(ids.to_pylist(), special.to_pylist())], ids.type)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in order, and where each text's ids begin (one more at the end)."""
        raw, offsets = text_buffers(column)
        whole = raw.tobytes()
        special = [x.span() for x in self.special_pattern.finditer(whole)]
        special = [(a, b) for a, b in special if np.searchsorted(offsets, a, "right") == np.searchsorted(offsets, b - 1, "right")]
        edges = np.unique(np.concatenate([offsets, np.array(special, np.int64).reshape(-1)]))
        edges = edges[edges < len(raw)]
        text = whole.decode()
        if len(text) == len(raw):
            starts = word_starts(text, edges)
        else:
            heads = np.flatnonzero((raw & 0xC0) != 0x80)  # bytes that begin a character
            starts = heads[word_starts(text, np.searchsorted(heads, edges))]
        for a, b in special:
            starts = starts[(starts <= a) | (starts >= b)]
        ids, ends = self.codes.of(byte_slices(raw, np.append(starts, len(raw))))
        return ids, ends[np.searchsorted(starts, offsets)]

    def decode(self, ids: np.ndarray) -> tuple[memoryview, np.ndarray]:
        """The bytes of all ids in a row, and where each id's bytes begin (one more at the end)."""
        pieces = self.tokens.take(pa.array(ids))
        raw, offsets = _bytes_of(pieces)
        return memoryview(raw), offsets


def _bytes_of(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    offsets = np.frombuffer(words.buffers()[1], np.int64, len(words) + 1, words.offset * 8)
    raw = np.frombuffer(words.buffers()[2] or b"", np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


@lru_cache(2)
def load(tokenizer_json: str) -> ByteBPE:
    """The encoder of a vocabulary; a worker builds it once."""
    return ByteBPE(tokenizer_json)


def round_trip_digests(documents: DataFrame, tokenizer_json: str) -> DataFrame:
    """Encode every whole text, decode its ids, and return digests of both.

    Returns doc_id, n_tokens, ids_sha256 (of the ids as little-endian unsigned
    32-bit integers) and decoded_sha256 (of the decoded text in UTF-8).  Null
    and empty texts have no ids.  Repeated rows are encoded each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load(tokenizer_json)
        for batch in text_slices(batches):
            ids, starts = encoder.encode(batch["text"])
            text, at = encoder.decode(ids)
            whole = memoryview(ids.astype("<u4")).cast("B")
            cuts, ends = at[starts].tolist(), (4 * starts).tolist()
            digests = [hashlib.sha256(whole[a:b]).hexdigest() for a, b in zip(ends, ends[1:])]
            decoded = [hashlib.sha256(str(text[a:b], "utf-8", "replace").encode()).hexdigest() for a, b in zip(cuts, cuts[1:])]
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_tokens": pa.array(np.diff(starts), pa.int64()),
                                   "ids_sha256": digests, "decoded_sha256": decoded})

    return documents.select("doc_id", "text").mapInArrow(run, _DIGESTS)


def encode_documents(documents: DataFrame, tokenizer_json: str) -> DataFrame:
    """The documents with all their columns and, as ``token_ids``, the ids of their texts.

    A column of that name is replaced.  Null and empty texts have no ids.
    """
    kept = documents.drop("token_ids")
    schema = StructType([*kept.schema.fields, StructField("token_ids", ArrayType(IntegerType(), False), False)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load(tokenizer_json)
        for batch in text_slices(batches):
            ids, starts = encoder.encode(batch["text"])
            ids = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids, pa.int32()))
            yield pa.record_batch([*batch.columns, ids], names=[*batch.schema.names, "token_ids"])

    return kept.mapInArrow(run, schema)
