"""Jobs write their tables on every call, also without a folder of the caller's."""

import glob

import pytest

from tidemark.operators import churn_model as cm
from tidemark.plans import churn, cox, experiments, product, support
from tidemark.session import checkpoint_root, local_path

OUTPUTS = [
    (product.activation_funnel, ["funnel_user_flags", "activation_funnel"]),
    (product.cohort_retention_matrix, ["user_cohorts"]),
    (product.rfm_segmentation, ["rfm_segmentation"]),
    (product.rfm_crm_export, ["rfm_crm_export"]),
    (experiments.ab_test_readout, ["ab_test_readout"]),
    (support.fcr_churn_hypothesis, ["clean_subscribers", "clean_support_tickets", "clean_churn_log", "cleaning_ledger",
                                    "fcr_churn_verdict"]),
    (cox.cox_retention_model, ["cox_coefficients", "cox_baseline_hazard"]),
]


@pytest.mark.parametrize("job, tables", OUTPUTS, ids=lambda x: getattr(x, "__name__", ""))
def test_job_writes_without_a_given_folder(spark, sf0001, job, tables):
    pattern = f"{local_path(checkpoint_root(spark))}/tidemark-*"
    before = set(glob.glob(pattern))
    result = job(spark, sf0001)
    (folder,) = set(glob.glob(pattern)) - before
    written = {name: spark.read.parquet(f"{folder}/{name}") for name in tables}
    assert all(table.count() > 0 for table in written.values())
    last = written[tables[-1]]
    if last.columns == result.columns:
        assert sorted(map(str, last.collect())) == sorted(map(str, result.collect()))


def test_loaded_churn_models_give_the_saved_scores(spark, sf0001, tmp_out):
    scores = churn.churn_model_training(spark, sf0001, tmp_out)
    models = cm.ChurnModels.load(f"{tmp_out}/churn_models")
    again = cm.score_models(models, churn._split_tables(spark, sf0001)[3])
    old = {(*[r[k] for k in cm.KEY], r.model): r.churn_probability for r in scores.collect()}
    new = {(*[r[k] for k in cm.KEY], r.model): r.churn_probability for r in again.collect()}
    assert old and new == pytest.approx(old, abs=1e-12)
