"""Token ids of a corpus in compressed files that can be searched.

Documents are encoded in ascending order of doc_id, each ends with an end
token, and runs of documents form shards.  A shard is one Parquet file with one
row: its documents, where they end, and the bit planes of a wavelet matrix over
their ids.  The planes answer what stands at a position, how often a token
occurs and where, without reading other shards.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.wavelet import WaveletMatrix
from tidemark.llm.word_codes import WordCodes, byte_slices, text_slices
from tidemark.llm.words import text_buffers
from tidemark.operators.ordering import running_totals

END_TOKEN = 1
# ids in a shard, unless a single document has more; a task holds one shard at a time
SHARD_TOKENS = 1 << 22

_SHARDS = "part int, block int, n_tokens bigint, doc_ids array<bigint>, ends array<bigint>, planes array<binary>"
_DOCUMENTS = "part int, block int, doc_id bigint, at bigint, n_tokens bigint, ids_crc32 bigint"

_WHITE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])
_STOP = np.isin(np.arange(256), [ord(c) for c in ",.;:!?"])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class WordEncoder:
    """Encodes texts with a vocabulary that lower-cases and drops white space.

    White space always parts tokens there, and so does a stop after a letter,
    so the pieces between can be encoded apart, and each distinct one once.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.digits = max(1, (self.tokenizer.get_vocab_size() - 1).bit_length())
        self.codes = WordCodes(self._encode)

    def _encode(self, pieces: pa.Array) -> pa.Array:
        coded = self.tokenizer.encode_batch_fast(pieces.cast(pa.large_string()).to_pylist(), add_special_tokens=False)
        return pa.array([x.ids for x in coded], pa.large_list(pa.int32()))

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in order, and where each text's ids begin (one more at the end)."""
        raw, offsets = text_buffers(column)
        white = _WHITE[raw]
        begins = np.zeros(len(raw) + 1, bool)
        begins[1:-1] = white[:-1] | (_LETTER[raw[:-1]] & _STOP[raw[1:]]) if len(raw) else False
        begins[offsets] = True
        solid = np.append(0, np.cumsum(~white))
        # a piece begins at the first solid byte after each break
        total = int(solid[-1])
        starts = solid[:-1][begins[:-1]]
        starts = starts[(starts < total) & np.append(True, starts[1:] != starts[:-1])[:len(starts)]]
        raw = raw[~white]
        # marks that join the letter before them (0xCC, 0xCD) and special tokens are sensitive to case
        if not ((raw == 0xCC) | (raw == 0xCD)).any() and b"<|" not in raw.tobytes():
            raw = _LOWER[raw]
        ids, ends = self.codes.of(byte_slices(raw, np.append(starts, total)))
        return ids, ends[np.searchsorted(starts, solid[offsets])]


@lru_cache(2)
def load(tokenizer_json: str) -> WordEncoder:
    """The encoder of a vocabulary; a worker builds it once."""
    return WordEncoder(tokenizer_json)


def token_shards(documents: DataFrame, tokenizer_json: str, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """One row per shard, in ascending order of doc_id by (part, block)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, block = load(tokenizer_json), TaskContext.get().partitionId(), 0
        numbers = np.uint16 if encoder.digits <= 16 else np.uint32
        ids, doc_ids, sizes = [], [], []

        def shard() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.concatenate(ids), encoder.digits)
            row = {"part": part, "block": block, "n_tokens": matrix.length, "doc_ids": doc_ids,
                   "ends": np.cumsum(sizes).tolist(), "planes": [x.tobytes() for x in matrix.planes]}
            return pa.RecordBatch.from_pylist([row], schema=_ARROW)

        for batch in text_slices(batches, slice_bytes=2 * shard_tokens):
            found, starts = encoder.encode(batch["text"])
            # the end token after each document
            found = np.insert(found.astype(numbers), starts[1:], END_TOKEN)
            lengths = np.diff(starts) + 1
            if ids and sum(sizes) + len(found) > shard_tokens:
                yield shard()
                block, ids, doc_ids, sizes = block + 1, [], [], []
            ids.append(found)
            doc_ids += batch["doc_id"].to_pylist()
            sizes += lengths.tolist()
        if ids:
            yield shard()

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return ordered.mapInArrow(run, _SHARDS)


_ARROW = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                    ("ends", pa.list_(pa.int64())), ("planes", pa.list_(pa.binary()))])


def write_tokens(documents: DataFrame, tokenizer_json: str, path: str, shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode all documents and write one file per shard.

    Null and empty texts have the end token only.  Repeated rows are written
    each, next to one another; null ids come first.  An empty table gives a
    folder without shards.
    """
    shards = token_shards(documents, tokenizer_json, shard_tokens)
    shards.write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(path)


def read_documents_back(spark: SparkSession, path: str) -> DataFrame:
    """Place and digest of every document in the files.

    Returns doc_id, start (ids of all documents before it), n_tokens (with the
    end token) and ids_crc32 (of the ids as little-endian unsigned 32-bit
    integers).
    """
    shards = spark.read.schema(_SHARDS).parquet(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                ids = memoryview(WaveletMatrix.load(row["n_tokens"], row["planes"]).numbers().astype("<u4")).cast("B")
                ends = np.array(row["ends"], np.int64)
                starts = np.append(0, ends[:-1])
                sums = [zlib.crc32(ids[4 * a:4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.record_batch({
                    "part": pa.array([row["part"]] * len(ends), pa.int32()), "block": pa.array([row["block"]] * len(ends), pa.int32()),
                    "doc_id": pa.array(row["doc_ids"], pa.int64()), "at": starts, "n_tokens": ends - starts,
                    "ids_crc32": pa.array(sums, pa.int64())})

    before = running_totals(shards.select("part", "block", "n_tokens"), "part", ["block"], {"upto": F.col("n_tokens")})
    before = before.select("part", "block", (F.col("upto") - F.col("n_tokens")).alias("before"))
    return shards.mapInArrow(run, _DOCUMENTS).join(before, ["part", "block"]).select(
        "doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")


def find_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """Every occurrence of a token: doc_id and its position in the document."""
    shards = spark.read.schema(_SHARDS).parquet(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                found = WaveletMatrix.load(row["n_tokens"], row["planes"]).positions(token)
                ends = np.array(row["ends"], np.int64)
                document = np.searchsorted(ends, found, side="right")
                doc_ids = pa.array(row["doc_ids"], pa.int64()).take(pa.array(document))
                yield pa.record_batch({"doc_id": doc_ids, "position": found - np.append(0, ends)[document]})

    return shards.mapInArrow(run, "doc_id bigint, position bigint")
