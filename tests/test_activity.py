"""Approximate user counts against exact ones."""

import pytest
from pyspark.sql import functions as F

from tidemark.operators import activity
from tidemark.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_small_days_are_counted_exactly(spark, folder, request):
    events = read_table(spark, request.getfixturevalue(folder), "product_events")
    exact = (activity.active_rows(events, None, None).groupBy(F.to_date("created_at").alias("activity_date"))
             .agg(F.countDistinct("user_id").alias("users")))
    both = activity.approx_daily_active_users(events).join(exact, "activity_date", "full")
    assert both.count() > 700
    assert both.filter("not approx_dau <=> cast(users as double)").count() == 0
