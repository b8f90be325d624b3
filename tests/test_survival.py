"""Kaplan-Meier, Nelson-Aalen, log-rank and Cox regression against NumPy versions."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.operators import cox, survival


def _lifetimes(spark, n=120, seed=2):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        plan = ["basic", "pro", "team"][i % 3]
        # whole-day durations with many ties, a third censored
        rows.append((i, plan, int(rng.integers(0, 40)), int(rng.random() < 0.66)))
    rows.append((n, "solo", 5, 1))  # a group with a single subject
    return spark.createDataFrame(rows, "user_id int, plan string, duration int, event int"), rows


def _km(durations, events):
    out = {}
    s = 1.0
    for t in sorted(set(durations)):
        at_risk = sum(d >= t for d in durations)
        dead = sum(1 for d, e in zip(durations, events) if d == t and e == 1)
        s *= 1 - dead / at_risk
        out[t] = (at_risk, dead, s)
    return out


def test_kaplan_meier_matches_product_limit(spark):
    df, rows = _lifetimes(spark)
    got = {(r.plan, r.t): r for r in survival.kaplan_meier(df).collect()}
    for plan in ("basic", "pro", "team", "solo", "all"):
        sub = [r for r in rows if plan == "all" or r[1] == plan]
        ref = _km([r[2] for r in sub], [r[3] for r in sub])
        for t, (at_risk, dead, s) in ref.items():
            row = got[(plan, t)]
            assert (row.at_risk, row.events) == (at_risk, dead)
            assert row.survival == pytest.approx(s, abs=1e-12)
            if 0 < s < 1:
                assert row.ci_lower <= s <= row.ci_upper


def test_nelson_aalen_and_median(spark):
    df, rows = _lifetimes(spark)
    na = {(r.plan, r.t): r.cumulative_hazard for r in survival.nelson_aalen(df).collect()}
    sub = [r for r in rows if r[1] == "pro"]
    h = 0.0
    for t in sorted({r[2] for r in sub}):
        h += sum(1 for r in sub if r[2] == t and r[3] == 1) / sum(r[2] >= t for r in sub)
        assert na[("pro", t)] == pytest.approx(h, abs=1e-12)
    med = {r.plan: r.median_days for r in survival.median_survival(survival.kaplan_meier(df)).collect()}
    ref = _km([r[2] for r in sub], [r[3] for r in sub])
    assert med["pro"] == min(t for t, (_, _, s) in ref.items() if s <= 0.5)


def _logrank(a, b):
    times = sorted({d for d, e in a + b if e == 1})
    o = e_ = v = 0.0
    for t in times:
        na = sum(d >= t for d, _ in a)
        nb = sum(d >= t for d, _ in b)
        da = sum(1 for d, e in a if d == t and e == 1)
        db = sum(1 for d, e in b if d == t and e == 1)
        n, d = na + nb, da + db
        o += da
        e_ += d * na / n
        if n > 1:
            v += d * (n - d) / (n - 1) * (na / n) * (1 - na / n)
    return o, e_, (o - e_) ** 2 / v


def test_logrank_pairwise_and_two_group_multivariate(spark):
    df, rows = _lifetimes(spark)
    two = df.filter(F.col("plan").isin("basic", "team"))
    got = {(r.plan_a, r.plan_b): r for r in survival.logrank_pairwise(df).collect()}
    a = [(r[2], r[3]) for r in rows if r[1] == "basic"]
    b = [(r[2], r[3]) for r in rows if r[1] == "team"]
    o, e_, chi2 = _logrank(a, b)
    r = got[("basic", "team")]
    assert r.observed_a == o
    assert r.expected_a == pytest.approx(e_, rel=1e-9)
    assert r.chi2 == pytest.approx(chi2, rel=1e-9)
    assert r.p_value == pytest.approx(math.erfc(math.sqrt(chi2 / 2)), rel=1e-6)
    multi = survival.logrank_multivariate(two).collect()[0]
    assert (multi.groups, multi.df) == (2, 1)
    assert multi.chi2 == pytest.approx(chi2, rel=1e-9)


def _cox_rows(spark, n=300, seed=9):
    rng = np.random.default_rng(seed)
    x = np.column_stack([rng.integers(0, 3, n), rng.normal(5, 2, n), rng.poisson(1.5, n),
                         rng.integers(0, 11, n), rng.integers(30, 900, n)]).astype(float)
    risk = np.exp(0.3 * x[:, 0] - 0.1 * x[:, 1] + 0.2 * x[:, 2] - 0.05 * x[:, 3])
    t = np.minimum(np.ceil(rng.exponential(60 / risk)), 120).astype(int)
    e = ((t < 120) & (rng.random(n) < 0.9)).astype(int)
    rows = [(i, int(t[i]), int(e[i]), *[float(v) for v in x[i]]) for i in range(n)]
    rows.append((n, 10, 1, None, 4.0, 1.0, 5.0, 100.0))  # NULL covariate: dropped from the fit
    schema = ("user_id int, duration int, event int, plan_encoded double, logins_per_week double, "
              "support_tickets double, nps_score double, account_age double")
    return spark.createDataFrame(rows, schema), x, t, e


def _efron_loglik(xb, t, e):
    ll = 0.0
    w = np.exp(xb)
    for s in np.unique(t[e == 1]):
        dead = (t == s) & (e == 1)
        d = dead.sum()
        risk = w[t >= s].sum()
        tied = w[dead].sum()
        ll += xb[dead].sum() - sum(math.log(risk - k / d * tied) for k in range(d))
    return ll


def test_cox_fit_is_the_penalised_efron_optimum(spark):
    df, x, t, e = _cox_rows(spark)
    fit = cox.cox_fit(df)
    assert fit.n == len(t)
    assert fit.loglik == pytest.approx(_efron_loglik(x @ fit.coef, t, e), rel=1e-9)
    means, sds = x.mean(0), x.std(0, ddof=1)
    z = (x - means) / sds

    def objective(b):
        return _efron_loglik(z @ b, t, e) - len(t) * cox.PENALIZER / 2 * b @ b

    h = 1e-5
    grad = [(objective(fit.beta_std + h * np.eye(5)[j]) - objective(fit.beta_std - h * np.eye(5)[j])) / (2 * h)
            for j in range(5)]
    assert np.max(np.abs(grad)) < 1e-3
    assert fit.coef[2] > 0 and fit.coef[1] < 0


def test_concordance_matches_all_pairs(spark):
    rng = np.random.default_rng(4)
    n = 150
    t = rng.integers(0, 25, n)
    e = (rng.random(n) < 0.7).astype(int)
    s = np.round(rng.normal(0, 1, n), 1)  # rounded so scores tie
    df = spark.createDataFrame([(int(a), int(b), float(c)) for a, b, c in zip(t, e, s)],
                               "_t int, _e int, _score double")
    got = cox.concordance(df).collect()[0].concordance
    conc = comparable = 0.0
    for i in range(n):
        for j in range(n):
            # i fails first: j outlives i, or j is censored at the same time
            if e[i] == 1 and (t[i] < t[j] or (t[i] == t[j] and e[j] == 0)):
                comparable += 1
                conc += 1.0 if s[i] > s[j] else 0.5 if s[i] == s[j] else 0.0
    assert got == pytest.approx(conc / comparable, abs=1e-12)
