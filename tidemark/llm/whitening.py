"""Whitening of embeddings: their leading principal components, scaled to unit variance.

Entries are rounded down to a grid, and the model is fitted on each distinct
grid vector once, so copies don't weigh more.  Tasks sum up centred products
of their vectors; the sums meet in a tree, and the driver only sees one matrix
of the vectors' dimension.  The projection is small and goes to every task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from tidemark.llm.eigen import leading_pairs
from tidemark.session import scratch_dir

# grid steps in 1.0
GRID = 256
# entries beyond so many grid steps count as that, so that sums stay exact
FARTHEST = 2**40
# components with less than this share of the variance are rounding errors
LEAST_SHARE = 1e-13


class Whitening(NamedTuple):
    """What the fit found: rows and sums of the distinct vectors, and the components as columns."""

    n: int
    sums: tuple[int, ...]
    values: np.ndarray
    vectors: np.ndarray
    variance: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])

    @property
    def scaled(self) -> np.ndarray:
        """The components, each over the deviation along it."""
        return self.vectors / np.sqrt(self.values)


def grid_vectors(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Vectors on the grid as 64-bit integers in bytes, and which rows are whole: not null or empty, all entries finite."""
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.concatenate([[0], np.cumsum(sizes)])
    entries = column.flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
    bad = np.concatenate([[0], np.cumsum(~np.isfinite(entries))])
    whole = (sizes > 0) & (bad[ends[1:]] == bad[ends[:-1]])
    with np.errstate(over="ignore"):
        steps = np.clip(np.floor(np.nan_to_num(entries, posinf=0, neginf=0) * GRID), -FARTHEST, FARTHEST).astype(np.int64)
    vectors = pa.Array.from_buffers(pa.large_binary(), len(column), [None, pa.py_buffer(ends * 8), pa.py_buffer(steps)])
    return vectors.cast(pa.binary()), whole


def as_matrix(column: pa.Array, dimension: int) -> np.ndarray:
    """Grid vectors of one dimension as the rows of a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), np.int64).reshape(-1, dimension)


def distinct_vectors(embeddings: DataFrame, column: str) -> DataFrame:
    """Each grid vector once, as ``x``, written to the shared folder for several passes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, whole = grid_vectors(batch["_vector"])
            yield pa.record_batch([vectors.filter(pa.array(whole))], names=["x"])

    path = scratch_dir(embeddings.sparkSession, "whitening")
    embeddings.select(F.col(column).alias("_vector")).mapInArrow(run, "x binary").distinct().write.parquet(path)
    return embeddings.sparkSession.read.schema("x binary").parquet(path)


def summed(vectors: DataFrame, dimension: int, part: Callable[[np.ndarray], np.ndarray], zero: np.ndarray) -> np.ndarray:
    """The sum of ``part`` over all batches of vectors, added up in a tree of tasks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = zero
        for batch in batches:
            if len(batch):
                total = total + part(as_matrix(batch["x"], dimension))
        yield pa.record_batch({"total": pa.array([total.tobytes()], pa.binary())})

    parts = vectors.mapInArrow(run, "total binary").rdd.map(lambda row: np.frombuffer(row[0], zero.dtype))
    # as Python integers, whole sums can't overflow
    parts = parts.map(lambda x: x.astype(object)) if zero.dtype == np.int64 else parts
    return parts.treeAggregate(zero.ravel(), np.add, np.add, depth=3).reshape(zero.shape)


def fit_whitening(vectors: DataFrame, components: int) -> Whitening | None:
    """Leading components of distinct grid vectors; None without vectors.

    Vectors whose dimension isn't the commonest are left out of ``vectors``
    beforehand (see :func:`whiten`).
    """
    first = vectors.first()
    if first is None:
        return None
    dimension = len(first["x"]) // 8
    counted = summed(vectors, dimension, lambda x: np.append(x.sum(axis=0), len(x)), np.zeros(dimension + 1, np.int64))
    n, sums = int(counted[-1]), tuple(map(int, counted[:-1]))
    mean = np.array([s / n for s in sums])

    def products(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        return centred.T @ centred

    covariance = summed(vectors, dimension, products, np.zeros((dimension, dimension))) / n
    values, found = leading_pairs(covariance, components)
    variance = float(np.trace(covariance))
    held = values > LEAST_SHARE * variance
    return Whitening(n, sums, values[held], found[:, held], variance)


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """The largest difference between the covariance of whitened vectors and the identity, measured on all of them."""
    mean, scaled = model.mean, model.scaled
    size = len(model.values)

    def products(x: np.ndarray) -> np.ndarray:
        white = (x - mean) @ scaled
        return white.T @ white

    found = summed(vectors, len(model.sums), products, np.zeros((size, size))) / model.n
    return float(np.abs(found - np.eye(size)).max(initial=0.0))


def deviations(x: np.ndarray, n: int, sums: Sequence[int]) -> list[int | None]:
    """Sum over dimensions of (n * x - sum)^2, exact; None where it exceeds 64 bits."""
    farthest = n * int(np.abs(x).max(initial=0)) + max(map(abs, sums), default=0)
    if farthest**2 * x.shape[1] < 2**63:
        return ((n * x - np.array(sums, np.int64))**2).sum(axis=1).tolist()
    exact = ((n * x.astype(object) - np.array(sums, object))**2).sum(axis=1)
    return [int(v) if v < 2**63 else None for v in exact]


def whiten(embeddings: DataFrame, column: str = "embedding", components: int = 4, keep: Sequence[str] = ("vec_id",)) -> DataFrame:
    """One row per vector and component: the columns to keep, component (from 1), n, deviation, whitened, explained, identity_error.

    Left out are rows whose vector is null, empty, or holds null or non-finite
    entries, and those whose dimension isn't the commonest one (the smallest
    of equally common ones).  Repeated rows are each returned.  Components
    without variance can't be scaled and are left out, so a table with one
    distinct vector, like an empty one, gives no rows.  Columns to keep that
    are named like a result are left out.
    """
    spark = embeddings.sparkSession
    results = StructType([StructField("component", IntegerType()), StructField("n", LongType()), StructField("deviation", LongType()),
                          StructField("whitened", DoubleType()), StructField("explained", DoubleType()),
                          StructField("identity_error", DoubleType())])
    keep = [x for x in keep if x not in results.names]
    schema = StructType([*embeddings.select(*keep).schema.fields, *results.fields])
    vectors = distinct_vectors(embeddings, column)
    commonest = vectors.groupBy(F.octet_length("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if commonest is None:
        return spark.createDataFrame([], schema)
    vectors = vectors.filter(F.octet_length("x") == commonest["size"])
    model = fit_whitening(vectors, components)
    error = identity_error(vectors, model)
    dimension, mean, scaled = commonest["size"] // 8, model.mean, model.scaled
    count, explained = len(model.values), model.values / (model.variance or 1.0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, whole = grid_vectors(batch["_vector"])
            rows = np.flatnonzero(whole & (pc.fill_null(pc.binary_length(found), 0).to_numpy() == dimension * 8))
            x = as_matrix(found.take(pa.array(rows)), dimension)
            own = batch.select(keep).take(pa.array(np.repeat(rows, count)))
            yield pa.record_batch(
                [*own.columns, pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(len(x) * count, model.n)),
                 pa.array(deviations(x, model.n, model.sums), pa.int64()).take(pa.array(np.repeat(np.arange(len(x)), count))),
                 pa.array(((x - mean) @ scaled).ravel()), pa.array(np.tile(explained, len(x))),
                 pa.array(np.full(len(x) * count, error))], names=schema.names)

    return embeddings.select(*keep, F.col(column).alias("_vector")).mapInArrow(run, schema)
