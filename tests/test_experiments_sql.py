"""A/B test reports against their DuckDB reference SQL, and the tests of the readout against plain formulas."""

import math
from statistics import NormalDist

import pytest

from tests.compare import assert_same_rows, duck_rows
from tidemark.plans import experiments
from tidemark.plans.common import load
from tidemark.plans.experiments_sql import EXPERIMENTS_SQL


@pytest.mark.parametrize("name", sorted(EXPERIMENTS_SQL))
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_experiment_job_matches_sql(spark, name, folder, request):
    data_dir = request.getfixturevalue(folder)
    cols, rows = duck_rows(data_dir, EXPERIMENTS_SQL[name])
    assert_same_rows(getattr(experiments, name)(spark, data_dir), cols, rows)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_readout_follows_its_formulas(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    plans = {r.experiment_id: r for r in load(spark, data_dir, "experiments")[0].collect()}
    counts: dict = {}
    for r in experiments._assigned(spark, data_dir).collect():
        own = counts.setdefault(r.experiment_id, {"control": [0, 0], "treatment": [0, 0]})[r.arm]
        own[0], own[1] = own[0] + 1, own[1] + r.activated_7d
    got = {r.experiment_id: r for r in experiments.ab_test_readout(spark, data_dir).collect()}
    assert got and got.keys() == {k for k, arms in counts.items() if k in plans and all(n for n, _ in arms.values())}
    for key, r in got.items():
        (nc, xc), (nt, xt), plan = counts[key]["control"], counts[key]["treatment"], plans[key]
        pc, pt, pool, n = xc / nc, xt / nt, (xc + xt) / (nc + nt), nc + nt
        error = math.sqrt(pool * (1 - pool) * (1 / nc + 1 / nt))
        assert (r.control_users, r.treatment_users) == (nc, nt)
        assert (r.control_rate, r.treatment_rate, r.abs_uplift) == pytest.approx((pc, pt, pt - pc))
        if error:
            assert r.z_stat == pytest.approx((pt - pc) / error)
            assert r.p_value == pytest.approx(2 * NormalDist().cdf(-abs(r.z_stat)), abs=1e-7)
        share = plan.planned_treatment_share
        chi2 = (nt - n * share) ** 2 / (n * share) + (nc - n * (1 - share)) ** 2 / (n * (1 - share))
        assert r.srm_chi2 == pytest.approx(chi2) and r.srm_p == pytest.approx(2 * NormalDist().cdf(-math.sqrt(chi2)), abs=1e-7)
        assert r.srm_mismatch == (r.srm_p <= 0.05)
        base = plan.baseline_rate
        assert r.mde == pytest.approx((1.959964 + 0.841621) * math.sqrt(2 * base * (1 - base) / min(nc, nt)), rel=1e-6)
        assert r.powered == (plan.expected_effect >= r.mde)
        assert r.extra_activations == pytest.approx((pt - pc) * plan.monthly_users)
        assert r.extra_revenue_month == pytest.approx(r.extra_activations * plan.ltv)
        assert r.extra_revenue_year == pytest.approx(12 * r.extra_revenue_month)
