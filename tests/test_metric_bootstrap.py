"""Bootstrap intervals of any metric against resampling the users themselves."""

import datetime as dt
import math

import numpy as np
import pytest

from tidemark.operators.metric_bootstrap import metric_bootstrap
from tidemark.plans import experiments
from tidemark.plans.common import load


def _close_to_resampling(row, control, treatment):
    rng = np.random.default_rng(3)
    means = [np.concatenate([rng.choice(x, (500, len(x))).mean(axis=1) for _ in range(20)]) for x in (control, treatment)]
    low, high = np.percentile(means[1] - means[0], [2.5, 97.5])
    error = math.sqrt(control.var() / len(control) + treatment.var() / len(treatment))
    assert row.control_mean == pytest.approx(control.mean()) and row.treatment_mean == pytest.approx(treatment.mean())
    assert row.observed_diff == pytest.approx(treatment.mean() - control.mean(), abs=1e-9)
    # both sides are drawn, so each may be off by a few hundredths of a standard error
    assert row.ci_low == pytest.approx(low, abs=0.15 * error) and row.ci_high == pytest.approx(high, abs=0.15 * error)


def test_intervals_of_made_up_metrics(spark):
    rng = np.random.default_rng(1)
    heavy, plain = rng.pareto(2.5, 900) * 40, rng.normal(1e6, 3, 900)
    rows = [(1, "control" if i % 3 else "treatment", float(heavy[i]), float(plain[i]), 19.99, None if i % 3 else 1.0) for i in range(900)]
    rows += [(2, "control", 1.0, math.nan, 19.99, 1.0), (2, "treatment", 4.0, 2.0, 19.99, 1.0)]
    table = spark.createDataFrame(rows, "experiment_id long, arm string, heavy double, plain double, same double, one_arm double")
    metrics = ["heavy", "plain", "same", "one_arm"]
    got = {(r.experiment_id, r.metric): r for r in metric_bootstrap(table, metrics).collect()}
    assert got.keys() == {(1, "heavy"), (1, "plain"), (1, "same"), (2, "heavy"), (2, "same"), (2, "one_arm")}
    control = np.arange(900) % 3 > 0
    for name, values in (("heavy", heavy), ("plain", plain)):
        _close_to_resampling(got[1, name], values[control], values[~control])
    for key in ((1, "same"), (2, "same"), (2, "heavy")):
        assert got[key].ci_low == got[key].ci_high == got[key].observed_diff
    assert got[2, "heavy"].observed_diff == 3
    again = {(r.experiment_id, r.metric): r for r in metric_bootstrap(table.repartition(7), metrics).collect()}
    assert again[1, "heavy"].ci_low == pytest.approx(got[1, "heavy"].ci_low)
    assert metric_bootstrap(table.limit(0), metrics).count() == 0


@pytest.mark.parametrize("folder", ["odd_dir", "sf0001"])
def test_onboarding_time_and_revenue(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    state = {}
    for p in load(spark, data_dir, "payments")[0].collect():
        if p.payment_id not in state or p.updated_at > state[p.payment_id].updated_at:
            state[p.payment_id] = p
    by_user = {}
    for p in state.values():
        if p.status == "success":
            by_user.setdefault(p.user_id, []).append(p)
    values = {}
    for r in experiments._assigned(spark, data_dir).collect():
        paid = [p.amount or 0 for p in by_user.get(r.user_id, []) if r.assigned_at <= p.paid_at < r.assigned_at + dt.timedelta(days=30)]
        values.setdefault((r.experiment_id, "revenue_30d"), {}).setdefault(r.arm, []).append(float(sum(paid)))
        if r.onboarding_time_sec is not None:
            values.setdefault((r.experiment_id, "onboarding_time_sec"), {}).setdefault(r.arm, []).append(r.onboarding_time_sec)
    got = {(r.experiment_id, r.metric): r for r in experiments.ab_metric_bootstrap(spark, data_dir).collect()}
    assert got and got.keys() == {key for key, arms in values.items() if len(arms) == 2}
    for key, arms in values.items():
        if len(arms) == 2 and min(map(len, arms.values())) >= 30:
            _close_to_resampling(got[key], np.array(arms["control"], float), np.array(arms["treatment"], float))
