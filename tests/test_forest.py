"""The random forest on small made-up tables."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidemark.operators import forest


@pytest.fixture(scope="module")
def rows(spark):
    # made up for the test: x and a bit of y decide the label, z is noise
    rng = np.random.default_rng(3)
    table = pd.DataFrame({"x": rng.random(3000), "y": rng.integers(0, 4, 3000).astype(float), "z": rng.random(3000)})
    table["label"] = ((table.x > 0.7) & (table.y > 0) | (rng.random(3000) < 0.05)).astype(int)
    return spark.createDataFrame(table).repartition(3, "x").cache()


def test_forest_finds_the_rule_and_survives_saving(rows, tmp_out):
    names = ["x", "y", "z"]
    grown = forest.fit(rows, names, "label", trees=20, depth=4, min_leaf=20, seed=1)
    found = rows.withColumn("p", grown.probability(names)).toPandas()
    rule = (found.x > 0.7) & (found.y > 0)
    assert found.p.between(0, 1).all() and ((found.p > 0.5) == rule).mean() > 0.97
    assert sum(grown.importances()) == pytest.approx(1) and np.argmax(grown.importances()) == 0
    grown.save(tmp_out)
    again = rows.withColumn("p", forest.Forest.load(tmp_out).probability(names)).toPandas()
    assert again.sort_values("x").p.tolist() == found.sort_values("x").p.tolist()


def test_first_split_removes_most_impurity(rows):
    """A tree of one level against all splits of its own sample, tried one by one."""
    edges = [np.linspace(0, 1, forest.BINS)]
    blocks = forest._blocks(rows, ["x"], "label", edges).cache()
    grow = [np.zeros(1, np.intp)]
    counts = forest._label_counts(blocks, np.zeros((1, 1), np.intp), np.full((1, 1), 255, np.uint8), 0, np.zeros((1, 1, 1), np.intp), grow, 1)
    sampled = sum(np.frombuffer(r["counts"], np.int32) for r in counts.collect()).reshape(forest.BINS, 2)
    assert 2700 < sampled.sum() < 3300
    weights = np.array([0.6, 3.0])

    def impurity(labels):
        weighted = labels * weights
        return weighted.sum() * (1 - ((weighted / max(weighted.sum(), 1)) ** 2).sum())

    removed = [impurity(sampled.sum(0)) - impurity(sampled[: b + 1].sum(0)) - impurity(sampled[b + 1:].sum(0))
               if min(sampled[: b + 1].sum(), sampled[b + 1:].sum()) >= 20 else 0 for b in range(forest.BINS)]
    best = np.frombuffer(forest._best_splits(counts, 1, weights, 20).first()["splits"])
    assert best[2] == np.argmax(removed) and best[0] == pytest.approx(max(removed))
    assert best[3:5].tolist() == sampled[: int(best[2]) + 1].sum(0).tolist()


def test_a_single_label_is_certain(rows):
    ones = rows.filter(F.col("label") == 1)
    grown = forest.fit(ones, ["x", "y"], "label", trees=2, depth=3, min_leaf=20, seed=1)
    assert ones.select(grown.probability(["x", "y"]).alias("p")).distinct().collect() == [(1.0,)]


def test_counts_of_growing_nodes(rows):
    """Labels per bin in the right half of a tree, whose left half has stopped, against a plain count."""
    edges = [np.linspace(0, 1, forest.BINS), np.arange(4.0)]
    blocks = forest._blocks(rows, ["x", "y"], "label", edges).cache()
    feature, cut, tried = np.array([[1, 0, 0]]), np.array([[1, 255, 255]], np.uint8), np.array([[[1, 0], [0, 1]]])
    counts = forest._label_counts(blocks, feature, cut, 1, tried, [np.array([1])], 5)
    counted = sum(np.frombuffer(r["counts"], np.int32) for r in counts.collect()).reshape(2, forest.BINS, 2)
    expected = np.zeros((2, forest.BINS, 2), int)
    for r in blocks.collect():
        labels = np.frombuffer(r["labels"], np.uint8)
        draws = np.frombuffer(np.random.Generator(np.random.SFC64([5, r["block"], 0])).bytes(2 * len(labels)), np.uint16)
        for (x, y), label, copies in zip(np.frombuffer(r["bins"], np.uint8).reshape(-1, 2), labels, forest._COPIES[draws]):
            if y > 1:
                expected[0, x, label] += copies
                expected[1, y, label] += copies
    assert expected.sum() > 1000 and counted.tolist() == expected.tolist()
