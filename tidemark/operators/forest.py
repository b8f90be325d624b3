"""A random forest for a label of 0 and 1, grown level by level on all rows.

Feature values are replaced once by the numbers of their bins, and rows are
packed in blocks.  For each level, every task counts labels per tree, node,
feature and bin in its blocks.  Spark brings the counts of a tree together, and
its best splits are chosen there.  The driver gets the trees, never rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import checkpoint_root

BINS = 32
# A row's copies in the sample of a tree are Poisson(1) distributed; one entry for each 16-bit random number.
_COPIES = np.searchsorted(np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 9)])), np.arange(65536) / 65536, "right").astype(np.uint8)


def _binned(columns: Sequence[pd.Series], edges: Sequence[np.ndarray]) -> np.ndarray:
    """Bin numbers, row by row; bin b holds the values up to edge b."""
    return np.stack([np.searchsorted(e, c.to_numpy(np.float64)) for c, e in zip(columns, edges)], axis=1).astype(np.uint8).ravel()


def _descend(bins: np.ndarray, starts: np.ndarray, feature: np.ndarray, cut: np.ndarray, levels: int) -> np.ndarray:
    """The node that each row reaches in a tree, counted from 0 within its level; ``starts`` are the rows' places in ``bins``.

    All places exist; mode="clip" spares their check, which takes longer than the look-up.
    """
    node = np.zeros(len(starts), np.intp)
    for _ in range(levels):
        right = bins.take(starts + feature.take(node, mode="clip"), mode="clip") > cut.take(node, mode="clip")
        node += node + 1
        node += right
    return node - (2**levels - 1)


class Forest:
    """Complete binary trees: per tree, the feature and last left bin of each inner node, and the share of label 1 at each end.

    A branch that ends early goes on to the left.
    """

    def __init__(self, edges: list[np.ndarray], feature: np.ndarray, cut: np.ndarray, share: np.ndarray, gain: np.ndarray):
        self.edges, self.feature, self.cut, self.share, self.gain = edges, feature, cut, share, gain

    def probability(self, columns: Sequence[str]) -> Column:
        """The probability of label 1: the mean over all trees."""
        edges, feature, cut, share = self.edges, self.feature, self.cut, self.share
        levels = share.shape[1].bit_length() - 1

        def score(*values: pd.Series) -> pd.Series:
            bins, starts = _binned(values, edges), np.arange(len(values[0])) * len(values)
            total = np.zeros(len(starts))
            for tree in range(len(share)):
                total += share[tree].take(_descend(bins, starts, feature[tree], cut[tree], levels), mode="clip")
            return pd.Series(total / len(share))

        return F.pandas_udf(score, "double")(*columns)

    def importances(self) -> list[float]:
        """Each feature's part of the impurity removed, as a mean over trees; they sum to 1 if any tree has a split."""
        removed = self.gain.sum(axis=1, keepdims=True)
        parts = (self.gain / np.where(removed > 0, removed, 1)).sum(axis=0)
        return (parts / (parts.sum() or 1)).tolist()

    def save(self, path: str) -> None:
        spark = SparkSession.active()
        trees = [(i, *(x[i].tolist() for x in (self.feature, self.cut, self.share, self.gain))) for i in range(len(self.share))]
        spark.createDataFrame(trees, "tree int, feature array<int>, cut array<int>, share array<double>, gain array<double>").coalesce(
            1).write.mode("overwrite").parquet(f"{path}/trees")
        spark.createDataFrame([(i, e.tolist()) for i, e in enumerate(self.edges)], "feature int, edges array<double>").coalesce(
            1).write.mode("overwrite").parquet(f"{path}/edges")

    @classmethod
    def load(cls, path: str) -> Forest:
        spark = SparkSession.active()
        # one row per tree, and one per feature
        trees = sorted(spark.read.parquet(f"{path}/trees").collect(), key=lambda r: r["tree"])
        edges = sorted(spark.read.parquet(f"{path}/edges").collect(), key=lambda r: r["feature"])
        return cls([np.array(r["edges"]) for r in edges], np.array([r["feature"] for r in trees], np.intp),
                   np.array([r["cut"] for r in trees], np.uint8), *(np.array([r[x] for r in trees]) for x in ("share", "gain")))


def _blocks(rows: DataFrame, features: Sequence[str], label: str, edges: list[np.ndarray]) -> DataFrame:
    """Rows packed by the thousands.  The checkpoint keeps each row in its block, which the samples of the trees depend on."""
    def pack(parts: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield pd.DataFrame({"bins": [_binned([part[x] for x in features], edges).tobytes()],
                                "labels": [part[label].to_numpy(np.uint8).tobytes()]})

    checkpoint_root(rows.sparkSession)
    packed = rows.select(label, *features).mapInPandas(pack, "bins binary, labels binary")
    return packed.withColumn("block", F.monotonically_increasing_id()).checkpoint()


def fit(rows: DataFrame, features: Sequence[str], label: str, trees: int, depth: int, min_leaf: int, seed: int) -> Forest:
    """Grow ``trees`` trees, each on a bootstrap sample of all rows, with both labels weighing the same in total.

    Each node tries the square root of the number of features, rounded up, and
    takes the split that removes most Gini impurity and leaves ``min_leaf`` rows
    on both sides.  Features must not be NULL; rows without a label are left out.
    """
    rows = rows.filter(F.col(label).isNotNull())
    quantiles = rows.approxQuantile(list(features), np.linspace(0, 1, BINS).tolist(), 0.001)
    edges = [np.unique(x) for x in quantiles]
    blocks = _blocks(rows, features, label, edges)
    found = {int(r[0]): r[1] for r in rows.groupBy(label).count().collect()}
    weights = np.array([sum(found.values()) / (2 * found[x]) if x in found else 0.0 for x in (0, 1)])
    tries = int(np.ceil(np.sqrt(len(features))))
    # nodes without a split send all rows to the left
    feature, cut = np.zeros((trees, 2**depth - 1), np.intp), np.full((trees, 2**depth - 1), 255, np.uint8)
    share, gain = np.zeros((trees, 2**depth)), np.zeros((trees, len(features)))
    share[:, 0] = weights[1] * found.get(1, 0) / max(sum(found.values()) * (0.5 if len(found) == 1 else 1), 1)
    growing = [np.zeros(1, np.intp) for _ in range(trees)]
    for level in range(depth):
        tried = np.random.default_rng([seed, level]).random((trees, 2**level, len(features))).argsort(axis=2)[:, :, :tries]
        tried = np.ascontiguousarray(tried.transpose(0, 2, 1))
        counts = _label_counts(blocks, feature, cut, level, tried, growing, seed)
        splits = _best_splits(counts, tries, weights, min_leaf).collect()  # one row per tree
        nodes, growing = growing, [np.zeros(0, np.intp) for _ in range(trees)]
        for row in splits:
            tree, best = row["tree"], np.frombuffer(row["splits"], np.float64).reshape(-1, 7)
            split = best[:, 0] > 0
            node, best = nodes[tree][split], best[split]
            chosen = tried[tree, best[:, 1].astype(np.intp), node]
            feature[tree, node + 2**level - 1], cut[tree, node + 2**level - 1] = chosen, best[:, 2]
            np.add.at(gain[tree], chosen, best[:, 0])
            children, sides = np.concatenate([2 * node, 2 * node + 1]), np.concatenate([best[:, 3:5], best[:, 5:7]])
            weighted = sides * weights
            share[tree, children * 2**(depth - level - 1)] = weighted[:, 1] / weighted.sum(axis=1)
            growing[tree] = np.sort(children[(sides.sum(axis=1) >= 2 * min_leaf) & (sides.min(axis=1) > 0)])
        if not any(map(len, growing)):
            break
    return Forest(edges, feature, cut, share, gain)


def _label_counts(blocks: DataFrame, feature: np.ndarray, cut: np.ndarray, level: int, tried: np.ndarray, growing: list[np.ndarray],
                  seed: int) -> DataFrame:
    """For each task and tree, the sampled rows by growing node, tried feature, bin and label."""
    width, tries = 2 * BINS, tried.shape[1]
    # rows in nodes that do not grow are counted behind the others, and left out at the end
    first = np.stack([np.full(2**level, len(nodes) * width) for nodes in growing])
    for tree, nodes in enumerate(growing):
        first[tree, nodes] = np.arange(len(nodes)) * width

    def count(parts: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = {tree: np.zeros((tries, (len(nodes) + 1) * width)) for tree, nodes in enumerate(growing) if len(nodes)}
        for block, packed, labels in (row for part in parts for row in zip(part["block"], part["bins"], part["labels"])):
            bins, ones = np.frombuffer(packed, np.uint8), np.frombuffer(labels, np.uint8)
            features = len(bins) // max(len(ones), 1)
            cells = 2 * bins + ones.repeat(features)
            for tree, total in sums.items():
                random = np.random.SFC64([seed, block, tree]).random_raw(len(ones) // 4 + 1)
                copies = _COPIES.take(random.view(np.uint16)[:len(ones)], mode="clip")
                row = np.flatnonzero(copies > 0)
                starts, weight = row * features, copies.take(row, mode="clip").astype(np.float64)
                node = _descend(bins, starts, feature[tree], cut[tree], level)
                start = first[tree].take(node, mode="clip")
                for nth in range(tries):
                    cell = cells.take(starts + tried[tree, nth].take(node, mode="clip"), mode="clip").astype(np.intp)
                    cell += start
                    total[nth] += np.bincount(cell, weight, total.shape[1])
        for tree, total in sums.items():
            yield pd.DataFrame({"tree": [tree], "counts": [total[:, :-width].astype(np.int32).tobytes()]})

    return blocks.mapInPandas(count, "tree int, counts binary")


def _best_splits(counts: DataFrame, tries: int, weights: np.ndarray, min_leaf: int) -> DataFrame:
    """Per tree and growing node: impurity removed (0: no split), which tried feature, last left bin, labels 0 and 1 left and right."""
    def impurity(labels: np.ndarray) -> np.ndarray:
        weighted = labels * weights
        total = weighted.sum(axis=-1)
        return total - (weighted**2).sum(axis=-1) / np.where(total > 0, total, 1)

    def choose(part: pd.DataFrame) -> pd.DataFrame:
        counted = sum(np.frombuffer(x, np.int32).astype(np.int64) for x in part["counts"])
        left = counted.reshape(tries, -1, BINS, 2).swapaxes(0, 1).cumsum(axis=2)
        right = left[:, :, -1:] - left
        removed = impurity(left[:, :, -1:]) - impurity(left) - impurity(right)
        removed[(np.minimum(left.sum(axis=3), right.sum(axis=3)) < min_leaf) | (removed < 1e-9)] = 0
        nodes, best = np.arange(len(left)), removed.reshape(len(left), -1).argmax(axis=1)
        which, last = best // BINS, best % BINS
        rows = np.column_stack([removed[nodes, which, last], which, last, left[nodes, which, last], right[nodes, which, last]])
        return pd.DataFrame({"tree": part["tree"][:1], "splits": [rows.astype(np.float64).tobytes()]})

    return counts.groupBy("tree").applyInPandas(choose, "tree int, splits binary")
