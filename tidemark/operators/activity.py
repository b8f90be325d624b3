"""Active users, stickiness and feature adoption from the event feed.

Distinct counts per period are planned by Spark as a two-level aggregate
(first per period and user, then per period), so redeliveries and a hot
account collapse map-side before any shuffle of user ids.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.numeric import pct_of_counts

REGISTRATION = "registration"


def _midnight(d: dt.date) -> dt.datetime:
    return dt.datetime(d.year, d.month, d.day)


def active_rows(events: DataFrame, as_of: dt.date | None = None, days: int | None = 90) -> DataFrame:
    """Rows that count as activity: known user, a type that is not exactly 'registration'.

    With ``as_of`` and ``days`` the rows are limited to as_of - days <=
    created_at < as_of; misspelled types still count as activity.
    """
    ev = events.filter(F.col("user_id").isNotNull() & F.col("event_type").isNotNull()
                       & (F.col("event_type") != REGISTRATION))
    if as_of is not None and days is not None:
        end = _midnight(as_of)
        ev = ev.filter((F.col("created_at") >= F.lit(end - dt.timedelta(days=days))) & (F.col("created_at") < F.lit(end)))
    return ev


def daily_active_users(events: DataFrame, as_of: dt.date, days: int = 90) -> DataFrame:
    return (active_rows(events, as_of, days).groupBy(F.to_date("created_at").alias("activity_date"))
            .agg(F.countDistinct("user_id").alias("dau")))


def weekly_active_users(events: DataFrame, as_of: dt.date, days: int = 90) -> DataFrame:
    """Distinct users per Monday-based week (``date_trunc('week')`` starts on Monday)."""
    return (active_rows(events, as_of, days)
            .groupBy(F.to_date(F.date_trunc("week", "created_at")).alias("week_start"))
            .agg(F.countDistinct("user_id").alias("wau")))


def monthly_active_users(events: DataFrame, as_of: dt.date, days: int = 90) -> DataFrame:
    return (active_rows(events, as_of, days).groupBy(F.trunc("created_at", "month").alias("month_start"))
            .agg(F.countDistinct("user_id").alias("mau")))


def stickiness(events: DataFrame, as_of: dt.date, days: int = 90) -> DataFrame:
    """DAU over that month's MAU, and DAU against the same weekday a week before.

    The week-ago value is looked up by calendar date (not by row position), so
    a day without activity gives NULL rather than shifting the comparison.
    """
    dau = daily_active_users(events, as_of, days)
    mau = monthly_active_users(events, as_of, days)
    ago = dau.select(F.date_add("activity_date", 7).alias("activity_date"), F.col("dau").alias("dau_7d_ago"))
    j = (dau.withColumn("month_start", F.trunc("activity_date", "month"))
         .join(mau, "month_start", "left").join(ago, "activity_date", "left"))
    return j.select(
        "activity_date", F.col("dau").cast("long"), F.col("mau").cast("long"),
        pct_of_counts("dau", "mau").alias("stickiness_pct"),
        F.col("dau_7d_ago").cast("long"),
        pct_of_counts(F.col("dau") - F.col("dau_7d_ago"), "dau_7d_ago").alias("dau_wow_pct"))


def feature_adoption(events: DataFrame, as_of: dt.date, days: int = 30, top_n: int = 10) -> DataFrame:
    """Most adopted event types with users, events and share of all active users.

    The denominator counts every user with any event in the window,
    registration included.  One grouping-sets aggregate yields both the per
    type counts and the grand total, so the feed is scanned once.
    """
    end = _midnight(as_of)
    ev = events.filter(F.col("user_id").isNotNull() & (F.col("created_at") >= F.lit(end - dt.timedelta(days=days)))
                       & (F.col("created_at") < F.lit(end)))
    ev = ev.withColumn("_type", F.when(F.col("event_type") != REGISTRATION, F.col("event_type")))
    g = ev.rollup("_type").agg(
        F.countDistinct("user_id").alias("users"), F.countDistinct("event_id").alias("events"),
        F.grouping("_type").alias("_total"))
    everything = Window.partitionBy()
    g = g.withColumn("_active", F.max(F.when(F.col("_total") == 1, F.col("users"))).over(everything))
    per = g.filter((F.col("_total") == 0) & F.col("_type").isNotNull())
    return (per.orderBy(F.col("users").desc(), F.col("_type").asc()).limit(top_n)
            .select(F.col("_type").alias("event_type"), F.col("users").cast("long"), F.col("events").cast("long"),
                    pct_of_counts("users", "_active").alias("pct_of_active")))


def approx_daily_active_users(events: DataFrame, log_entries: int = 14) -> DataFrame:
    """Approximate DAU over the whole history with theta sketches.

    A sketch keeps up to 2^log_entries hashes per day, so memory does not grow
    with the number of users.  Days with fewer users are counted exactly, and
    the relative error of the others is about 1%.
    """
    sketch = F.theta_sketch_agg("user_id", log_entries)
    return (active_rows(events, None, None).groupBy(F.to_date("created_at").alias("activity_date"))
            .agg(F.theta_sketch_estimate(sketch).cast("double").alias("approx_dau")))


def active_users_by_period(sketches: DataFrame) -> DataFrame:
    """Active users per day, Monday-based week and calendar month, from one sketch (``users``) per activity_date."""
    periods = F.inline(F.array(*[F.struct(F.lit(name).alias("period"), F.to_date(F.date_trunc(name, "activity_date")).alias("period_start"))
                                 for name in ("day", "week", "month")]))
    return (sketches.select("users", periods).groupBy("period", "period_start")
            .agg(F.theta_sketch_estimate(F.theta_union_agg("users", 14)).cast("double").alias("active_users")))
