"""Churn-model jobs: features, split, fits, evaluation and campaign value."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import churn_model as cm
from tidemark.operators import rfm, snapshots
from tidemark.plans.common import AS_OF, load, out_path, output_folder, write_and_read, write_table
from tidemark.session import scratch_dir

# folder of the saved models within the output of a training
MODELS = "churn_models"


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    (snaps,) = load(spark, data_dir, "churn_snapshots")
    return cm.churn_features(snaps)


def _split_tables(spark: SparkSession, data_dir: str):
    """The modelling table, the same with its split, and the rows for training and test; a row without a full key is in neither."""
    feats = _features(spark, data_dir).persist()
    split = cm.with_split(feats).dropna(subset=list(cm.KEY))
    return feats, split, split.filter(F.col("split") == "train").drop("split"), split.filter(F.col("split") == "test").drop("split")


def churn_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the modelling table (to ``out_dir``, else a fresh folder under the checkpoint root) and read it back."""
    path = out_path(out_dir or scratch_dir(spark, "churn-features"), "churn_features")
    write_table(_features(spark, data_dir), path)
    return spark.read.parquet(path)


def churn_snapshot_build(spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of: dt.date = AS_OF) -> DataFrame:
    """Write monthly snapshots of paying users, built from raw events and payments, by snapshot date; returns the table."""
    users, events, payments = load(spark, data_dir, "app_users", "product_events", "payments")
    table = snapshots.churn_snapshots(users, events, payments, as_of)
    path = out_path(output_folder(spark, out_dir, "churn-snapshots"), "churn_snapshots")
    write_table(table.hint("rebalance", "snapshot_date"), path, partition_by=["snapshot_date"])
    return spark.read.schema(table.schema).parquet(path).select(*table.columns)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return cm.stratified_split(_features(spark, data_dir))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = _features(spark, data_dir)
    return cm.class_balance(feats, cm.stratified_split(feats))


def _test_scores(spark: SparkSession, data_dir: str, models_dir: str | None) -> DataFrame:
    """Scores of the test split under the models saved in ``models_dir``, or under newly fitted ones."""
    _, _, train, test = _split_tables(spark, data_dir)
    models = cm.ChurnModels.load(out_path(models_dir, MODELS)) if models_dir else cm.fit_churn_models(train)
    # every evaluation runs several passes over the scores; score the 300 trees once
    return cm.score_models(models, test).persist()


def churn_model_training(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit both classifiers on the training split, score the test split, and save models and scores."""
    _, _, train, test = _split_tables(spark, data_dir)
    models = cm.fit_churn_models(train)
    out_dir = output_folder(spark, out_dir, "churn-models")
    models.save(out_path(out_dir, MODELS))
    return write_and_read(cm.score_models(models, test), out_path(out_dir, "churn_scores"))


def churn_campaign_targets(spark: SparkSession, data_dir: str, models_dir: str | None = None, out_dir: str | None = None,
                           share: float = 0.2) -> DataFrame:
    """Write the users that a retention campaign should reach, scored by saved models.

    ``models_dir`` is the folder that :func:`churn_model_training` wrote.
    Without one, the models are trained and saved first, then loaded from there.
    """
    out_dir = output_folder(spark, out_dir, "churn-campaign")
    if models_dir is None:
        models_dir = out_path(out_dir, "training")
        churn_model_training(spark, data_dir, models_dir)
    models = cm.ChurnModels.load(out_path(models_dir, MODELS))
    return write_and_read(cm.campaign_targets(models, _features(spark, data_dir), share), out_path(out_dir, "churn_campaign_targets"))


def cross_validated_auc(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Stratified k-fold ROC AUC of the forest on the training split."""
    _, _, train, _ = _split_tables(spark, data_dir)
    folds = cm.fold_assignment(train, k)
    data = train.join(folds, list(cm.KEY)).persist()
    parts = []
    for f in range(1, k + 1):
        fit_rows = data.filter(F.col("fold") != f).drop("fold")
        hold = data.filter(F.col("fold") == f).drop("fold")
        imputer = cm.fit_imputer(fit_rows)
        forest = cm.fit_forest(fit_rows, imputer)
        models = cm.ChurnModels(imputer, {}, {}, None, forest)
        scored = models.score(hold, "forest").select(*cm.KEY, F.lit("forest").alias("model"),
                                                    F.col(cm.LABEL).cast("int").alias(cm.LABEL), "churn_probability")
        auc = cm.roc_auc(scored).first()["auc"]
        parts.append((f, hold.count(), float(auc)))
    data.unpersist()
    aucs = [a for _, _, a in parts]
    mean = sum(aucs) / len(aucs)
    std = (sum((a - mean) ** 2 for a in aucs) / len(aucs)) ** 0.5
    rows = parts + [(0, sum(n for _, n, _ in parts), mean), (-1, None, std)]
    return spark.createDataFrame(rows, "fold int, fold_rows long, auc double")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, train, _ = _split_tables(spark, data_dir)
    imputer = cm.fit_imputer(train)
    return cm.feature_importance(cm.fit_forest(train, imputer), spark)


def roc_auc(spark: SparkSession, data_dir: str, models_dir: str | None = None) -> DataFrame:
    return cm.roc_auc(_test_scores(spark, data_dir, models_dir))


def roc_curve(spark: SparkSession, data_dir: str, models_dir: str | None = None) -> DataFrame:
    return cm.roc_curve(_test_scores(spark, data_dir, models_dir))


def precision_lift_at_k(spark: SparkSession, data_dir: str, models_dir: str | None = None) -> DataFrame:
    return cm.precision_lift_at_k(_test_scores(spark, data_dir, models_dir))


def churn_campaign_roi(spark: SparkSession, data_dir: str, models_dir: str | None = None) -> DataFrame:
    return cm.campaign_roi(cm.precision_lift_at_k(_test_scores(spark, data_dir, models_dir)))


def confusion_report(spark: SparkSession, data_dir: str, models_dir: str | None = None) -> DataFrame:
    return cm.confusion_report(_test_scores(spark, data_dir, models_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return cm.feature_correlations(_features(spark, data_dir))


def rfm_churn_features(spark: SparkSession, data_dir: str) -> DataFrame:
    (payments,) = load(spark, data_dir, "payments")
    return cm.rfm_at_snapshots(_features(spark, data_dir), payments)


def churn_risk_by_rfm_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    (payments,) = load(spark, data_dir, "payments")
    feats, _, train, _ = _split_tables(spark, data_dir)
    models = cm.fit_churn_models(train)
    return cm.churn_risk_by_segment(feats, rfm.rfm_user_segments(payments, AS_OF), models)
