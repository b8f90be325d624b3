"""Campaign lists and evaluations from saved churn models."""

import pytest

from tidemark.operators import churn_model as cm
from tidemark.plans import churn


@pytest.fixture(scope="module")
def trained(spark, sf001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("models"))
    return folder, churn.churn_model_training(spark, sf001, folder)


@pytest.fixture()
def no_fit(monkeypatch):
    def refuse(*args, **kwargs):
        raise AssertionError("a model was fitted")
    for name in ("fit_churn_models", "fit_forest", "fit_imputer"):
        monkeypatch.setattr(cm, name, refuse)


def test_targets_from_saved_models(spark, sf001, trained, no_fit):
    folder, scores = trained
    got = churn.churn_campaign_targets(spark, sf001, models_dir=folder).collect()
    features = churn._features(spark, sf001).select("user_id", "snapshot_date").collect()
    latest = max(r.snapshot_date for r in features)
    assert sorted((r.user_id, r.snapshot_date) for r in got) == sorted(tuple(r) for r in features if r.snapshot_date == latest)
    ranked = sorted(got, key=lambda r: (-r.churn_probability, r.user_id))
    assert [r.score_rank for r in ranked] == list(range(1, len(got) + 1))
    assert [r.targeted for r in ranked] == [at < len(got) // 5 for at in range(len(got))]
    fitted = {(r.user_id, r.snapshot_date, r.model): r.churn_probability for r in scores.collect()}
    both = [(p, fitted.get((r.user_id, r.snapshot_date, m))) for r in got
            for m, p in (("forest", r.churn_probability), ("logistic", r.logistic_probability))]
    assert all(0 <= p <= 1 for p, _ in both)
    known = [(p, q) for p, q in both if q is not None]
    assert known and all(p == pytest.approx(q, abs=1e-9) for p, q in known)


def test_evaluations_take_saved_models(spark, sf001, trained, no_fit):
    folder, scores = trained
    expected = {r.model: r.auc for r in cm.roc_auc(scores).collect()}
    assert {r.model: r.auc for r in churn.roc_auc(spark, sf001, folder).collect()} == pytest.approx(expected)
    assert churn.confusion_report(spark, sf001, folder).count() == 2


def test_no_users_no_targets(spark, sf001, trained):
    models = cm.ChurnModels.load(f"{trained[0]}/churn_models")
    assert cm.campaign_targets(models, churn._features(spark, sf001).limit(0)).count() == 0
