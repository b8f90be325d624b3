"""Product jobs against their DuckDB reference SQL on the sample tables."""

import pytest

from tests.compare import assert_same_rows, duck_rows
from tidemark.plans import product
from tidemark.plans.product_sql import PRODUCT_SQL


@pytest.mark.parametrize("name", sorted(PRODUCT_SQL))
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_product_job_matches_sql(spark, name, folder, request):
    data_dir = request.getfixturevalue(folder)
    cols, rows = duck_rows(data_dir, PRODUCT_SQL[name])
    assert_same_rows(getattr(product, name)(spark, data_dir), cols, rows)
