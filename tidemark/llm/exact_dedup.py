"""Exact deduplication against an index of the digests seen so far.

The index is a minimal perfect hash per bucket of digests: n digests fill
exactly n slots, and a slot holds the full digest, the number of rows with it
and the locator of the row that stays.  A perfect hash sends a digest that it
has never seen to some slot too, so every lookup compares the slot's digest
byte by byte.  Digests found are repeats of the history; the others form
groups among themselves.

Batches are reduced to one row per digest before they meet the index, so a text
that a third of all rows share costs each bucket one lookup.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import ascii_lower, free_names, whole_text
from tidemark.llm.words import mix
from tidemark.session import checkpoint_root

# digests per bucket; a bucket with its slots is held in memory by one task
BUCKET_KEYS = 8192
# bits per key of each level of the hash; more bits need fewer levels
LEVEL_LOAD = 2

_INDEX = "bucket int, levels array<binary>, digests binary, winners binary, sizes binary"
_VERDICT = "digest binary, keep_id bigint, group_size bigint"


def text_digest(column: str = "text") -> Column:
    """SHA-256 (32 bytes) of the text with A-Z lower-cased; null counts as empty."""
    return F.unhex(F.sha2(ascii_lower(whole_text(column)), 256))


def digest_groups(digests: DataFrame) -> DataFrame:
    """One row per digest: the largest doc_id, and how many rows share it."""
    return digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(buckets)).cast("int")


def _words_of(digests: np.ndarray) -> np.ndarray:
    """Digests (n x 32 bytes) as n x 4 64-bit words."""
    return np.ascontiguousarray(digests).view("<u8")


def _position(words: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(words[:, 0] + np.uint64(level * 0x9E37 + 1)) ^ mix(words[:, 1] + np.uint64(level))) % np.uint64(size)


def build_levels(digests: np.ndarray) -> list[np.ndarray]:
    """Bit arrays of a minimal perfect hash over distinct digests.

    On each level the digests that hit a position alone take it; the rest go
    on to the next level.
    """
    levels, left = [], _words_of(digests)
    while len(left):
        size = LEVEL_LOAD * len(left) + 8
        at = _position(left, len(levels), size)
        alone = np.bincount(at.astype(np.int64), minlength=size) == 1
        levels.append(alone)
        left = left[~alone[at]]
    return levels


def slots(levels: list[np.ndarray], digests: np.ndarray) -> np.ndarray:
    """The slot of each digest, or -1 where no level holds its position (it is surely new)."""
    words, out, base = _words_of(digests), np.full(len(digests), -1, np.int64), 0
    left = np.arange(len(digests))
    for number, bits in enumerate(levels):
        at = _position(words[left], number, len(bits))
        here = bits[at]
        out[left[here]] = base + np.cumsum(bits)[at[here]] - 1
        base += int(bits.sum())
        left = left[~here]
    return out


def _digest_rows(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table["digest"].to_pylist()), np.uint8).reshape(-1, 32)


def build_index(groups: DataFrame, buckets: int) -> DataFrame:
    """One row per bucket with the hash levels and the slots of all its digests."""

    def build(key: tuple, table: pa.Table) -> pa.Table:
        digests = _digest_rows(table)
        levels = build_levels(digests)
        order = np.argsort(slots(levels, digests))
        number = lambda name: table[name].fill_null(-2**63).to_numpy()[order].astype("<i8").tobytes()
        return pa.table({
            "bucket": pa.array([key[0].as_py()], pa.int32()),
            "levels": pa.array([[np.packbits(x).tobytes() + len(x).to_bytes(8, "little") for x in levels]],
                               pa.list_(pa.binary())),
            "digests": pa.array([digests[order].tobytes()], pa.binary()),
            "winners": pa.array([number("keep_id")], pa.binary()),
            "sizes": pa.array([number("group_size")], pa.binary())})

    return groups.withColumn("bucket", _bucket(buckets)).groupBy("bucket").applyInArrow(build, _INDEX)


def look_up(groups: DataFrame, index: DataFrame, buckets: int) -> DataFrame:
    """Merge a batch's digest groups with the index: one row per digest of either.

    The row with the largest doc_id stays, whether it is in the history or in
    the batch.
    """

    def merge(batch: pa.Table, slot_rows: pa.Table) -> pa.Table:
        new = _digest_rows(batch)
        ids = batch["keep_id"].fill_null(-2**63).to_numpy().astype(np.int64)
        sizes = batch["group_size"].to_numpy().astype(np.int64)
        fresh = np.ones(len(new), bool)
        digests, winners, counts = np.zeros((0, 32), np.uint8), np.zeros(0, np.int64), np.zeros(0, np.int64)
        if slot_rows.num_rows:
            row = slot_rows.to_pylist()[0]
            digests = np.frombuffer(row["digests"], np.uint8).reshape(-1, 32)
            winners = np.frombuffer(row["winners"], "<i8").copy()
            counts = np.frombuffer(row["sizes"], "<i8").copy()
            levels = [np.unpackbits(np.frombuffer(x[:-8], np.uint8), count=int.from_bytes(x[-8:], "little")).astype(bool)
                      for x in row["levels"]]
            slot = slots(levels, new)
            fresh = (slot < 0) | (digests[slot] != new).any(axis=1)
            repeat = slot[~fresh]
            winners[repeat] = np.maximum(winners[repeat], ids[~fresh])
            counts[repeat] += sizes[~fresh]
        every = np.concatenate([digests, new[fresh]])
        keep = np.concatenate([winners, ids[fresh]])
        return pa.table({
            "digest": pa.array([x.tobytes() for x in every], pa.binary()),
            "keep_id": pa.array(keep, pa.int64(), mask=keep == -2**63),
            "group_size": pa.array(np.concatenate([counts, sizes[fresh]]), pa.int64())})

    batch = groups.withColumn("bucket", _bucket(buckets))
    return batch.groupBy("bucket").cogroup(index.groupBy("bucket")).applyInArrow(merge, _VERDICT)


def mark_repeats(documents: DataFrame, bucket_keys: int = BUCKET_KEYS) -> DataFrame:
    """Each row's group of equal texts, and whether the row stays.

    The lower half of the id range is the history that the index is built from;
    the upper half arrives as a batch and is looked up.  Returns doc_id,
    keep_id, group_size, kept, text_sha256 and repeated.

    Null and empty texts are equal.  Rows that repeat a whole document (id and
    text) are all marked kept, with ``repeated`` true; :func:`drop_repeats`
    leaves one of them.  A null doc_id loses to any other.  An empty table
    gives an empty result.
    """
    checkpoint_root(documents.sparkSession)
    digests = documents.select("doc_id", text_digest().alias("digest")).checkpoint()
    low, high, rows = digests.agg(F.min("doc_id"), F.max("doc_id"), F.count(F.lit(1))).first()
    middle = ((low or 0) + (high or 0)) // 2
    buckets = max(1, -(-rows // bucket_keys))
    old = F.coalesce(F.col("doc_id") <= middle, F.lit(True))
    index = build_index(digest_groups(digests.filter(old)), buckets)
    verdicts = look_up(digest_groups(digests.filter(~old)), index, buckets)
    same = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    # a repeated id is as rare as a faulty load; the few ids are counted apart
    twice = (digests.groupBy("doc_id", "digest").count().filter("count > 1")
             .select(F.col("doc_id").alias("_id"), F.col("digest").alias("_digest")))
    marked = digests.join(verdicts, "digest")
    return (marked.join(twice, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_digest")), "left")
            .select("doc_id", "keep_id", "group_size", same.alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256"), F.col("_digest").isNotNull().alias("repeated")))


def drop_repeats(documents: DataFrame, bucket_keys: int = BUCKET_KEYS) -> DataFrame:
    """The documents that stay, with all their columns: one row for each distinct text."""
    own, key, repeated, digest = free_names(documents, "_kept_id", "_kept_digest", "_repeated", "_digest")
    kept = mark_repeats(documents, bucket_keys).filter("kept").select(
        F.col("doc_id").alias(own), F.unhex("text_sha256").alias(key), F.col("repeated").alias(repeated)).distinct().checkpoint()
    of_row = F.col("doc_id").eqNullSafe(F.col(own)) & (text_digest() == F.col(key))
    once = documents.join(kept.filter(~F.col(repeated)), of_row, "left_semi")
    repeats = documents.join(kept.filter(repeated), of_row, "left_semi").withColumn(digest, text_digest())
    return once.unionByName(repeats.dropDuplicates(["doc_id", digest]).drop(digest))
