"""The statistical tests of the support case against plain formulas on the clients' rows."""

import math
from statistics import NormalDist

import numpy as np
import pytest

from tidemark.plans import support


def _t_two_sided(t, df):
    """Two-sided tail of Student's t, by integrating its density from 0 to |t|."""
    x = np.linspace(0, abs(t), 200_001)
    scale = math.exp(math.lgamma((df + 1) / 2) - math.lgamma(df / 2)) / math.sqrt(df * math.pi)
    return 1 - 2 * np.trapezoid(scale * (1 + x * x / df) ** (-(df + 1) / 2), x)


def _rank_test(a, b):
    """Mann-Whitney U of ``a`` and its two-sided p, with mid-ranks and continuity correction."""
    every = np.concatenate([a, b])
    values, counts = np.unique(every, return_counts=True)
    ranks = dict(zip(values, np.cumsum(counts) - (counts - 1) / 2))
    n1, n2, n = len(a), len(b), len(every)
    u = sum(ranks[x] for x in a) - n1 * (n1 + 1) / 2
    spread = math.sqrt(n1 * n2 / 12 * (n + 1 - (counts ** 3 - counts).sum() / (n * (n - 1))))
    return u, min(1, 2 * NormalDist().cdf(-(abs(u - n1 * n2 / 2) - 0.5) / spread))


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_hypothesis_row(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    clients = support.client_fcr(spark, data_dir).toPandas()
    tickets = support.clean_support_tickets(spark, data_dir).toPandas()
    (r,) = support.fcr_churn_hypothesis(spark, data_dir).collect()
    share, churned = clients.client_fcr.to_numpy(float), clients.churned.to_numpy() == 1
    a, b = share[churned], share[~churned]
    closed = tickets.status == "Closed"
    resolved = (closed & (tickets.is_first_contact == 1)).sum()
    assert (r.fcr_rate_closed, r.fcr_rate_all) == pytest.approx((resolved / closed.sum(), resolved / len(tickets)))
    assert (r.mean_fcr_churned, r.mean_fcr_retained, r.mean_tickets) == pytest.approx((a.mean(), b.mean(), clients.tickets.mean()))
    va, vb = a.var(ddof=1) / len(a), b.var(ddof=1) / len(b)
    t, df = (a.mean() - b.mean()) / math.sqrt(va + vb), (va + vb) ** 2 / (va ** 2 / (len(a) - 1) + vb ** 2 / (len(b) - 1))
    assert (r.welch_t, r.welch_df) == pytest.approx((t, df)) and r.welch_p == pytest.approx(_t_two_sided(t, df), abs=1e-6)
    assert (r.mw_u, r.mw_p) == pytest.approx(_rank_test(a, b), abs=1e-6)
    corr = np.corrcoef(churned, share)[0, 1]
    assert r.pb_r == pytest.approx(corr)
    assert r.pb_p == pytest.approx(_t_two_sided(corr * math.sqrt((len(share) - 2) / (1 - corr ** 2)), len(share) - 2), abs=1e-6)
    assert r.confirmed == (r.welch_p < 0.05 and r.pb_r < 0)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_medians_and_rank_tests_by_churn(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    churned = {r.client_id for r in support.clean_churn_log(spark, data_dir).collect()}
    for table, value, report in ((support.clean_subscribers, "monthly_revenue", support.revenue_by_churn),
                                 (support.clean_support_tickets, "resolution_time_filled", support.resolution_time_by_churn)):
        rows = table(spark, data_dir).toPandas().dropna(subset=[value])
        left = rows.client_id.isin(churned)
        a, b = rows[value][left].to_numpy(float), rows[value][~left].to_numpy(float)
        (r,) = report(spark, data_dir).collect()
        assert (r.n_churned, r.n_retained) == (len(a), len(b))
        assert (r.median_churned, r.median_retained) == pytest.approx((np.median(a), np.median(b)))
        assert (r.mw_u, r.mw_p) == pytest.approx(_rank_test(a, b), abs=1e-6)
