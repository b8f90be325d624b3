"""Bootstrap replicates against the exact resampling distribution."""

import numpy as np
import pytest

from tidemark.operators.experiment import bootstrap_difference, bootstrap_replicates


@pytest.mark.parametrize("counts", [(500, 100, 480, 97), (2000, 400, 2100, 470), (50, 0, 60, 3), (40, 40, 40, 39)])
@pytest.mark.parametrize("seed", range(5))
def test_replicates_follow_the_exact_distribution(counts, seed):
    nc, _, nt, _ = counts
    control, treatment = bootstrap_replicates(*counts, 10000, seed)
    (low, high), p = bootstrap_difference(*counts)
    assert len(control) == len(treatment) == 10000
    assert np.mean(treatment * nc <= control * nt) == pytest.approx(p, abs=0.01)
    step = 1.5 / min(nc, nt)  # the quantiles of counts move in steps
    assert np.quantile(treatment / nt - control / nc, (0.025, 0.975)) == pytest.approx([low, high], abs=step)


def test_number_of_replicates_takes_effect():
    assert len(bootstrap_replicates(50, 10, 50, 12, 300, 1)[0]) == 300
