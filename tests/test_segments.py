"""RFM transitions, country readouts and rollout decisions against plain versions."""

import collections
import datetime as dt
import math
from statistics import NormalDist

import pytest

from tidemark.operators.rfm import rfm_user_segments
from tidemark.plans import experiments, product
from tidemark.plans.common import load


@pytest.mark.parametrize("folder", ["odd_dir", "sf001"])
def test_transitions_match_separate_snapshots(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    (payments,) = load(spark, data_dir, "payments")
    got = [r for r in product.rfm_segment_transitions(spark, data_dir).collect() if r.to_snapshot == dt.date(2025, 1, 1)]
    before, after = ({r.user_id: r.segment for r in rfm_user_segments(payments, day).collect()} for day in (dt.date(2024, 10, 1), dt.date(2025, 1, 1)))
    moves = collections.Counter((before.get(u, "none"), after.get(u, "none")) for u in before.keys() | after.keys())
    left = collections.Counter(a for a, _ in moves.elements())
    assert {(r.from_segment, r.to_segment): r.users for r in got} == moves
    assert all(abs(r.pct_of_from - 100 * r.users / left[r.from_segment]) <= 0.0500001 for r in got)


def test_country_readout(spark, odd_dir):
    (users,) = load(spark, odd_dir, "app_users")
    country = {r.user_id: (r.country or "").strip().lower() or "unknown" for r in users.collect()}
    counts = collections.defaultdict(lambda: {"control": [0, 0], "treatment": [0, 0]})
    for r in experiments._assigned(spark, odd_dir).collect():
        own = counts[r.experiment_id, country.get(r.user_id, "unknown")][r.arm]
        own[0], own[1] = own[0] + 1, own[1] + r.activated_7d
    expected, by_test = {}, collections.defaultdict(list)
    for key, arms in counts.items():
        (nc, xc), (nt, xt) = arms["control"], arms["treatment"]
        if nc and nt:
            pool = (xc + xt) / (nc + nt)
            error = math.sqrt(pool * (1 - pool) * (1 / nc + 1 / nt))
            p = 2 * NormalDist().cdf(-abs((xt / nt - xc / nc) / error)) if error else None
            expected[key] = [nc, nt, p, None]
            if p is not None:
                by_test[key[0]].append((p, key))
    for tests in by_test.values():
        largest = 0
        for place, (p, key) in enumerate(sorted(tests)):
            largest = max(largest, (len(tests) - place) * p)
            expected[key][3] = min(1, largest)
    got = {(r.experiment_id, r.country): r for r in experiments.ab_segment_readout(spark, odd_dir).collect()}
    assert got.keys() == expected.keys() and got
    for key, (nc, nt, p, corrected) in expected.items():
        r = got[key]
        assert (r.control_users, r.treatment_users) == (nc, nt)
        assert (r.p_value, r.p_holm) == (None, None) if p is None else (r.p_value, r.p_holm) == pytest.approx((p, corrected), abs=1e-9)
        assert r.significant == (corrected is not None and corrected < 0.05)


def test_rollout_decisions_follow_readout_and_guardrails(spark, odd_dir):
    readout = {r.experiment_id: r for r in experiments.ab_test_readout(spark, odd_dir).collect()}
    risen = {r.experiment_id for r in experiments.ab_guardrails(spark, odd_dir).collect() if r.direction == "up"}
    got = experiments.ab_rollout_decision(spark, odd_dir).collect()
    assert {r.experiment_id for r in got} == readout.keys()
    for r in got:
        own = readout[r.experiment_id]
        assert r.mde == pytest.approx(own.mde, rel=1e-5) and r.guardrails_ok == (r.experiment_id not in risen)
        proven = own.p_value is not None and own.p_value < 0.05
        assert r.decision == ("investigate" if own.srm_mismatch else "scale" if proven and own.abs_uplift > 0 and r.guardrails_ok
                              else "extend" if not r.powered and not proven else "stop")
