"""Survival summary and churn feature table against their DuckDB reference SQL."""

import pytest

from tests.compare import assert_same_rows, duck_rows
from tidemark.plans import churn, survival
from tidemark.plans.model_input_sql import MODEL_INPUT_SQL

JOBS = {"churn_snapshot_build": churn.churn_snapshot_build, "survival_summary": survival.survival_summary, "churn_features": churn.churn_features}


@pytest.mark.parametrize("name", sorted(MODEL_INPUT_SQL))
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_job_matches_sql(spark, name, folder, request):
    data_dir = request.getfixturevalue(folder)
    cols, rows = duck_rows(data_dir, MODEL_INPUT_SQL[name])
    assert_same_rows(JOBS[name](spark, data_dir), cols, rows)
