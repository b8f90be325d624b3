"""Retention offers from the event stream against a plain count of all events."""

import datetime as dt
import os
import tempfile

import duckdb
import pytest
from tidemark.streaming import offers

# actions per user and week, counted over the whole feed at once
WEEKLY_ACTIONS = """
WITH weeks AS (
    SELECT u.user_id, k, u.registered_at + to_days(CAST(7 * k AS INT)) AS starts, u.registered_at + to_days(CAST(7 * k + 7 AS INT)) AS ends
    FROM app_users u, range(4) t(k)),
counted AS (
    SELECT DISTINCT event_id, user_id, created_at FROM product_events
    WHERE event_type IN ('onboarding_complete', 'feature_used', 'invite_sent') AND ingested_at <= created_at + INTERVAL 3 DAY),
actions AS (
    SELECT w.user_id, k, ends, count(event_id) AS n FROM weeks w
    LEFT JOIN counted c ON c.user_id = w.user_id AND created_at >= starts AND created_at < ends GROUP BY ALL),
followed AS (SELECT *, lag(n) OVER (PARTITION BY user_id ORDER BY k) AS before FROM actions)
SELECT user_id, arg_min(ends, k), min(k), arg_min(n, k), arg_min(before, k) FROM followed
WHERE n < 3 AND before >= 3 AND ends <= TIMESTAMP '2024-12-28' GROUP BY user_id ORDER BY user_id"""


def expected(data_dir):
    con = duckdb.connect()
    for name in ("app_users", "product_events"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con.execute(WEEKLY_ACTIONS).fetchall()


def rows(found):
    return [tuple(r) for r in found.orderBy("user_id").collect()]


def test_later_batches_judge_only_weeks_that_closed_since(spark):
    # made-up actions: three in the first week of user 1, then silence; an event of it arrives again much later
    day = 86_400 * 1_000_000
    rows = [(event, 1, 0, 0, event * day) for event in (1, 2, 3)]
    later = [(3, 1, 0, 0, 4 * day), (9, 2, 20 * day, 0, 21 * day)]
    first = offers.add_actions(spark.createDataFrame([], offers.STORED), spark.createDataFrame(rows, offers.STORED), 0)
    both = offers.add_actions(first, spark.createDataFrame(later, offers.STORED), 0)
    assert sorted(r.event_id for r in both.collect()) == [1, 2, 3, 9]
    until = dt.datetime(2024, 12, 28)
    assert offers.offers(both, 3, until, 0, 13 * day).count() == 0
    assert [tuple(r)[2:] for r in offers.offers(both, 3, until, 0, 14 * day).collect()] == [(1, 0, 3)]
    assert offers.offers(both, 3, until, 14 * day, 28 * day).count() == 0
    assert [r.user_id for r in offers.add_actions(both, spark.createDataFrame(rows, offers.STORED), 28 * day).collect()] == [2]
