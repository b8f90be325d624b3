"""Scores of texts under a bigram model with deleted interpolation.

The probability of a token is a mixture of three estimates: how often it
follows the token before it, how often it occurs at all, and an even share for
every token.  The mixture weights depend on how often the token before it was
seen.  They are learned by expectation-maximisation on held-out counts: the
tokens of some training documents, with the counts that these documents have
added themselves taken off again.

Counts cover the whole training corpus.  Documents are packed into blocks.  A
block asks for the distinct words and word pairs that it holds, ranges of hashes
add up the counts of all blocks, and each block gets back the sums it asked for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import whole_text
from tidemark.llm.word_codes import text_slices
from tidemark.llm.words import mix, word_hashes
from tidemark.session import checkpoint_root, scratch_dir

# documents whose words make up one range of hashes
RANGE_DOCUMENTS = 4096
# text whose counts travel together; every block meets every range, so blocks should be large
BLOCK_BYTES = 8 << 20
SMOOTHING = 0.1
# classes of how often a context was seen: 0, 1, 2-3, 4-7, ...
BUCKETS = 24
ROUNDS = 40
# steps per power of two in which probabilities are grouped while weights are learned
STEPS, LOWEST = 4, -40

_END = np.uint64(0x5D0C5A1E2F0B7711)
_BLOCKS = "block bigint, documents binary"
_SUMS = "block bigint, range int, words binary, pairs binary, vocabulary bigint, tokens bigint"
_SCORES = "doc_id bigint, training boolean, n_tokens bigint, n_known bigint, base_score double, score double"


class Counts:
    """The distinct words and pairs of a block, in the order of their ranges, and where each token has its own."""

    def __init__(self, batch: pa.RecordBatch, ranges: int):
        hashes, starts = word_hashes(batch["text"])
        self.training = batch["training"].to_numpy(zero_copy_only=False).astype(bool)
        self.tokens = np.insert(hashes, starts[1:], _END)
        self.lengths = np.diff(starts) + 1
        self.starts = np.append(0, np.cumsum(self.lengths))
        before = np.append(_END, self.tokens[:-1])  # a text begins after the end of another
        counted = np.repeat(self.training, self.lengths)
        self.words, self.word_at, self.word_counts, self.word_cuts = _distinct(self.tokens, counted, ranges)
        pairs = mix(before * np.uint64(0x9E3779B97F4A7C15) + self.tokens)
        self.pairs, self.pair_at, self.pair_counts, self.pair_cuts = _distinct(pairs, counted, ranges)
        self.before_at = np.append(self.word_at[-1:], self.word_at[:-1])


def _distinct(keys: np.ndarray, counted: np.ndarray, ranges: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys by range, the place of each key among them, how many count, and where each range begins."""
    order = np.lexsort((keys, keys % np.uint64(ranges)))
    first = np.append(True, keys[order[1:]] != keys[order[:-1]])
    at = np.empty(len(keys), np.int64)
    at[order] = np.cumsum(first) - 1
    distinct = keys[order[first]]
    counts = np.bincount(at, weights=counted, minlength=len(distinct)).astype("<u4")
    return distinct, at, counts, np.searchsorted(distinct % np.uint64(ranges), np.arange(ranges + 1))


def _load(packed: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(packed.as_buffer()).read_next_batch()


def pack_blocks(documents: DataFrame, training: Column) -> DataFrame:
    """Blocks of documents, compressed: one row each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(text_slices(batches, slice_bytes=BLOCK_BYTES)):
            sink = pa.BufferOutputStream()
            own = pa.record_batch({name: pa.concat_arrays([batch[name]]) for name in batch.schema.names})
            with pa.ipc.new_stream(sink, own.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                writer.write_batch(own)
            yield pa.record_batch({"block": pa.array([(TaskContext.get().partitionId() << 32) + number], pa.int64()),
                                   "documents": pa.array([sink.getvalue().to_pybytes()], pa.binary())})

    rows = documents.select("doc_id", whole_text().alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    return rows.mapInArrow(run, _BLOCKS)


def corpus_counts(blocks: DataFrame, ranges: int) -> DataFrame:
    """For each block and range, the corpus counts of the words and pairs that the block holds."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, packed in zip(batch["block"].to_pylist(), batch["documents"]):
                own = Counts(_load(packed), ranges)
                cut = lambda values, cuts: pa.array([values[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())
                yield pa.record_batch({
                    "block": pa.array([block] * ranges, pa.int64()), "range": pa.array(range(ranges), pa.int32()),
                    "words": cut(own.words, own.word_cuts), "word_counts": cut(own.word_counts, own.word_cuts),
                    "pairs": cut((own.pairs >> np.uint64(32)).astype("<u4"), own.pair_cuts),
                    "pair_counts": cut(own.pair_counts, own.pair_cuts)})

    def add(keys: pa.ChunkedArray, counts: pa.ChunkedArray, kind: str) -> tuple[list[bytes], int, int]:
        parts = [np.frombuffer(x.as_buffer(), kind) for x in keys]
        every = np.concatenate(parts)
        order = np.argsort(every, kind="stable")
        at = np.empty(len(every), np.int64)
        at[order] = np.cumsum(np.append(True, every[order[1:]] != every[order[:-1]])[:len(every)]) - 1
        sums = np.bincount(at, weights=np.concatenate([np.frombuffer(x.as_buffer(), "<u4") for x in counts])).astype("<i8")
        ends = np.cumsum([len(x) for x in parts])
        return [sums[at[e - len(x):e]].tobytes() for e, x in zip(ends, parts)], int((sums > 0).sum()), int(sums.sum())

    def answer(table: pa.Table) -> pa.Table:
        words, vocabulary, tokens = add(table["words"], table["word_counts"], "<u8")
        pairs, _, _ = add(table["pairs"], table["pair_counts"], "<u4")
        n = table.num_rows
        return pa.table({"block": table["block"], "range": table["range"], "words": pa.array(words, pa.binary()),
                         "pairs": pa.array(pairs, pa.binary()), "vocabulary": pa.array([vocabulary] * n, pa.int64()),
                         "tokens": pa.array([tokens] * n, pa.int64())})

    asked = blocks.mapInArrow(ask, "block bigint, range int, words binary, word_counts binary, pairs binary, pair_counts binary")
    return asked.groupBy("range").applyInArrow(answer, _SUMS)


class Estimates:
    """Corpus counts of every token of a block, of the pair with the token before it, and of that one."""

    def __init__(self, blocks: pa.Table, sums: pa.Table, ranges: int):
        self.batch = _load(blocks["documents"][0])
        self.own = Counts(self.batch, ranges)
        sums = sums.sort_by("range")
        words, pairs = (np.frombuffer(b"".join(sums[x].to_pylist()), "<i8") for x in ("words", "pairs"))
        self.word, self.pair, self.before = words[self.own.word_at], pairs[self.own.pair_at], words[self.own.before_at]


def bucket(seen: np.ndarray) -> np.ndarray:
    """The class of contexts seen so often."""
    return np.minimum(np.frexp(np.maximum(seen, 0).astype(float))[1], BUCKETS - 1)


def learn_weights(table: np.ndarray, vocabulary: int) -> np.ndarray:
    """Mixture weights (BUCKETS x 3) that make held-out tokens likeliest.

    ``table`` has rows of bucket, pair estimate, word estimate and count.
    """
    weights = np.tile([0.4, 0.4, 0.2], (BUCKETS, 1))
    which = table[:, 0].astype(int)
    parts = np.column_stack([table[:, 1], table[:, 2], np.full(len(table), 1 / (vocabulary + 1))])
    for _ in range(ROUNDS):
        shares = weights[which] * parts
        shares *= (table[:, 3] / shares.sum(axis=1))[:, None]
        sums = np.column_stack([np.bincount(which, weights=x, minlength=BUCKETS) for x in shares.T]) + [1e-3, 1e-3, 1e-2]
        weights = sums / sums.sum(axis=1, keepdims=True)
    return weights


def _ratio(part: np.ndarray, whole: np.ndarray | int) -> np.ndarray:
    return np.where(np.asarray(whole) > 0, part / np.maximum(whole, 1), 0.0)


def score_texts(documents: DataFrame, training: Column, held_out: Column) -> DataFrame:
    """Log10 probability of every text under a model of the documents for which ``training`` holds.

    The mixture weights come from the training documents for which ``held_out``
    holds too.  Returns doc_id, training, n_tokens (words and one end), n_known
    (tokens that occur in training), train_tokens, base_score (additive
    smoothing of single tokens) and score.  Null and empty texts have the end
    only.  Repeated rows are scored each, and count each in training.  Without training documents every token
    has an even share.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    path = scratch_dir(spark, "language-model")
    ranges = max(1, -(-documents.count() // RANGE_DOCUMENTS))
    # held-out blocks ask for counts but add none: their documents are counted with the others
    held = pack_blocks(documents.filter(training & held_out), F.lit(False)).withColumn("block", -1 - F.col("block"))
    pack_blocks(documents, training).unionByName(held).write.option("compression", "none").parquet(f"{path}/blocks")
    blocks = spark.read.schema(_BLOCKS).parquet(f"{path}/blocks")
    corpus_counts(blocks, ranges).write.option("compression", "zstd").parquet(f"{path}/counts")
    sums = spark.read.schema(_SUMS).parquet(f"{path}/counts")
    every = sums.groupBy("range").agg(F.max("vocabulary").alias("vocabulary"), F.max("tokens").alias("tokens"))
    vocabulary, tokens = (x or 0 for x in every.agg(F.sum("vocabulary"), F.sum("tokens")).first())

    def study(block: pa.Table, counts: pa.Table) -> pa.Table:
        seen = Estimates(block, counts, ranges)
        document = np.repeat(np.arange(len(seen.own.lengths)), seen.own.lengths)
        before = seen.before - _repeats(document, seen.own.before_at)
        pair = _ratio(seen.pair - _repeats(document, seen.own.pair_at), before)
        word = _ratio(seen.word - _repeats(document, seen.own.word_at), tokens - seen.own.lengths[document])
        keys = np.column_stack([bucket(before), _step(pair), _step(word)])
        distinct, counted = np.unique(keys, axis=0, return_counts=True)
        return pa.table({"bucket": distinct[:, 0], "pair": distinct[:, 1], "word": distinct[:, 2], "tokens": counted})

    def score(block: pa.Table, counts: pa.Table) -> pa.Table:
        seen = Estimates(block, counts, ranges)
        mixed = weights[bucket(seen.before)]
        chance = (mixed[:, 0] * _ratio(seen.pair, seen.before) + mixed[:, 1] * _ratio(seen.word, tokens)
                  + mixed[:, 2] / (vocabulary + 1))
        base = (seen.word + SMOOTHING) / (tokens + SMOOTHING * (vocabulary + 1))
        total = lambda values: np.add.reduceat(values, seen.own.starts[:-1])
        return pa.table({"doc_id": seen.batch["doc_id"], "training": seen.batch["training"],
                         "n_tokens": seen.own.lengths.astype(np.int64), "n_known": total((seen.word > 0).astype(np.int64)),
                         "base_score": total(np.log10(base)), "score": total(np.log10(chance))})

    # as many rows as classes of context and steps of probability, whatever the corpus
    table = (blocks.filter("block < 0").groupBy("block").cogroup(sums.filter("block < 0").groupBy("block"))
             .applyInArrow(study, "bucket bigint, pair bigint, word bigint, tokens bigint")
             .groupBy("bucket", "pair", "word").agg(F.sum("tokens").alias("tokens")).toPandas().to_numpy(float).reshape(-1, 4))
    table[:, 1:3] = np.where(table[:, 1:3] <= LOWEST * STEPS, 0.0, 2.0 ** (table[:, 1:3] / STEPS))
    weights = learn_weights(table, vocabulary)
    scored = (blocks.filter("block >= 0").groupBy("block").cogroup(sums.filter("block >= 0").groupBy("block"))
              .applyInArrow(score, _SCORES))
    return scored.withColumn("train_tokens", F.lit(tokens).cast("long"))


def _repeats(document: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How often each token's key occurs in its own document."""
    order = np.lexsort((at, document))
    first = np.flatnonzero(np.append(True, (at[order[1:]] != at[order[:-1]]) | (document[order[1:]] != document[order[:-1]])))
    counts = np.diff(np.append(first, len(at)))
    out = np.empty(len(at), np.int64)
    out[order] = np.repeat(counts, counts)
    return out


def _step(chance: np.ndarray) -> np.ndarray:
    """Probabilities in steps of their logarithm; 0 and the smallest share the lowest."""
    with np.errstate(divide="ignore"):
        return np.maximum(np.round(np.log2(np.maximum(chance, 0)) * STEPS), LOWEST * STEPS).astype(np.int64)
