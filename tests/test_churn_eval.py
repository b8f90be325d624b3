"""Churn split and evaluation against brute-force NumPy / pandas versions."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidemark.operators import churn_model as cm
from tidemark.plans import churn


def _scored(spark, seed=5, n=300):
    # made-up scores for the test; rounding to two places creates many ties
    rng = np.random.default_rng(seed)
    rows = []
    for model in ("logistic", "forest"):
        y = rng.integers(0, 2, n)
        s = np.round(np.clip(0.3 * y + rng.normal(0.4, 0.2, n), 0, 1), 2)
        for i in range(n):
            rows.append((i, dt.date(2024, 1, 1), model, int(y[i]), float(s[i])))
    schema = "user_id long, snapshot_date date, model string, churned_30d int, churn_probability double"
    return spark.createDataFrame(rows, schema), pd.DataFrame(rows, columns=schema_names(schema))


def schema_names(schema):
    return [p.strip().split()[0] for p in schema.split(",")]


def _brute_auc(y, s):
    pos, neg = s[y == 1], s[y == 0]
    wins = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    return wins / (len(pos) * len(neg))


def test_roc_auc_counts_ties_as_half(spark):
    sdf, pdf = _scored(spark)
    got = {r["model"]: r for r in cm.roc_auc(sdf).collect()}
    for model, g in pdf.groupby("model"):
        y, s = g["churned_30d"].to_numpy(), g["churn_probability"].to_numpy()
        assert got[model]["n_pos"] == int((y == 1).sum())
        assert got[model]["auc"] == pytest.approx(_brute_auc(y, s), abs=1e-12)


def test_roc_curve_points_at_every_threshold(spark):
    sdf, pdf = _scored(spark)
    got = cm.roc_curve(sdf).toPandas()
    for model, g in pdf.groupby("model"):
        pts = got[got["model"] == model]
        assert len(pts) == g["churn_probability"].nunique() + 1
        y, s = g["churned_30d"].to_numpy(), g["churn_probability"].to_numpy()
        for t in np.unique(s)[::7]:
            row = pts[pts["threshold"] == t].iloc[0]
            assert row["tpr"] == pytest.approx(((s >= t) & (y == 1)).sum() / (y == 1).sum())
            assert row["fpr"] == pytest.approx(((s >= t) & (y == 0)).sum() / (y == 0).sum())
        assert pts["tpr"].max() == pytest.approx(1.0) and pts["fpr"].max() == pytest.approx(1.0)


def test_precision_lift_matches_sorted_prefixes(spark):
    sdf, pdf = _scored(spark)
    got = {(r["model"], r["pct"]): r for r in cm.precision_lift_at_k(sdf).collect()}
    for model, g in pdf.groupby("model"):
        g = g.sort_values(["churn_probability", "user_id", "snapshot_date"], ascending=[False, True, True])
        base = g["churned_30d"].mean()
        for pct in cm.PRECISION_PCTS:
            k = int(np.floor(len(g) * pct / 100))
            prec = g["churned_30d"].iloc[:k].sum() / k
            r = got[(model, pct)]
            assert r["k"] == k
            assert r["precision"] == pytest.approx(prec)
            assert r["lift"] == pytest.approx(prec / base)


def test_confusion_report_at_half(spark):
    sdf, pdf = _scored(spark)
    got = {r["model"]: r for r in cm.confusion_report(sdf).collect()}
    for model, g in pdf.groupby("model"):
        pred, y = g["churn_probability"] >= 0.5, g["churned_30d"] == 1
        tp, fp, fn = int((pred & y).sum()), int((pred & ~y).sum()), int((~pred & y).sum())
        r = got[model]
        assert (r["tp"], r["fp"], r["fn"], r["tn"]) == (tp, fp, fn, int((~pred & ~y).sum()))
        assert r["precision"] == pytest.approx(tp / (tp + fp))
        assert r["recall"] == pytest.approx(tp / (tp + fn))


def test_stratified_split_keeps_class_shares(spark, sf001):
    split = churn.stratified_split(spark, sf001).toPandas()
    feats = churn.churn_features(spark, sf001).toPandas()
    assert len(split) == len(feats) == len(feats.drop_duplicates(["user_id", "snapshot_date"]))
    for label, g in split.groupby("churned_30d"):
        assert (g["split"] == "test").sum() == int(np.floor(len(g) * 0.2 + 0.5))
    again = churn.stratified_split(spark, sf001).toPandas()
    key = ["user_id", "snapshot_date"]
    merged = split.merge(again, on=key)
    assert (merged["split_x"] == merged["split_y"]).all()


def test_scoring_takes_few_tasks(spark):
    """Every task loads the forest, so a table in many small parts must not have a task for each."""
    class Even:
        def score(self, df, model):
            return df.withColumn("churn_probability", F.lit(0.5))

    scored = cm.score_models(Even(), _scored(spark)[0].drop("model").repartition(50))
    assert scored.count() == 1200 and scored.rdd.getNumPartitions() <= 2 * spark.sparkContext.defaultParallelism


def test_split_finds_the_last_test_row_without_ranking_the_table(spark, monkeypatch):
    """Against a plain sort of each class; the smallest class has no test row, and one row has no label."""
    def refuse(*args, **kwargs):
        raise AssertionError("all rows were ranked")
    monkeypatch.setattr(cm, "global_row_number", refuse)
    day = dt.date(2024, 1, 1)
    rows = [(i, day if i % 7 else None, 1 if i % 5 == 0 else 0) for i in range(997)] + [(2000, day, 2), (2001, day, 2), (2002, day, None)]
    table = spark.createDataFrame(rows, "user_id long, snapshot_date date, churned_30d int").repartition(5)
    placed = table.withColumn("h", F.xxhash64(F.lit(7), "user_id", "snapshot_date")).collect()
    expected = {}
    for label in (0, 1, 2):
        members = sorted((r.h, r.user_id) for r in placed if r.churned_30d == label)
        expected |= {user: "test" if at < int(len(members) * 0.2 + 0.5) else "train" for at, (_, user) in enumerate(members)}
    assert {r.user_id: r.split for r in cm.stratified_split(table, seed=7).collect()} == expected
