"""Support cleaning and churn reports against their DuckDB reference SQL."""

import pytest

from tests.compare import assert_same_rows, duck_rows
from tidemark.plans import support
from tidemark.plans.support_sql import SUPPORT_SQL


@pytest.mark.parametrize("name", sorted(SUPPORT_SQL))
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_support_job_matches_sql(spark, name, folder, request):
    data_dir = request.getfixturevalue(folder)
    cols, rows = duck_rows(data_dir, SUPPORT_SQL[name])
    assert_same_rows(getattr(support, name)(spark, data_dir), cols, rows)
