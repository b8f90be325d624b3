"""Activation funnel of recently registered users.

The funnel steps are independent flags per user (onboarded within 7 days,
key feature within 14 days, first and repeat payment), so a later step can
hold more users than an earlier one.  Events and payments are each reduced to
one row per user *before* they meet the user table: the event feed is the
largest table and one account can send a tenth of its rows, and partial
aggregation collapses such a hot key map-side instead of joining it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.numeric import pct_of_counts
from tidemark.operators.payments import successful_payments

ONBOARDING = "onboarding_complete"
KEY_FEATURE = "feature_used"
FUNNEL_STEPS = ("registered", "onboarded", "key_feature", "first_payment", "repeat_payment")


def _midnight(d: dt.date) -> dt.datetime:
    return dt.datetime(d.year, d.month, d.day)


def recent_users(users: DataFrame, as_of: dt.date, days: int = 180) -> DataFrame:
    """Users with as_of - days <= registered_at < as_of."""
    start = _midnight(as_of) - dt.timedelta(days=days)
    return users.filter((F.col("registered_at") >= F.lit(start)) & (F.col("registered_at") < F.lit(_midnight(as_of))))


def first_event_times(events: DataFrame, types=(ONBOARDING, KEY_FEATURE)) -> DataFrame:
    """Per user, the earliest ``created_at`` of each listed event type (exact strings)."""
    ev = events.filter(F.col("user_id").isNotNull() & F.col("event_type").isin(*types))
    return ev.groupBy("user_id").agg(*[
        F.min(F.when(F.col("event_type") == t, F.col("created_at"))).alias(f"first_{t}") for t in types])


def last_event_times(events: DataFrame, types=(ONBOARDING, KEY_FEATURE)) -> DataFrame:
    """Per user, the latest ``created_at`` of each listed event type (exact strings)."""
    ev = events.filter(F.col("user_id").isNotNull() & F.col("event_type").isin(*types))
    return ev.groupBy("user_id").agg(*[
        F.max(F.when(F.col("event_type") == t, F.col("created_at"))).alias(f"last_{t}") for t in types])


def paid_counts(payments: DataFrame, as_of: dt.date) -> DataFrame:
    """Per user, the number of payments whose state is success, paid before as_of."""
    return (successful_payments(payments, before=as_of)
            .groupBy("user_id").agg(F.count(F.lit(1)).alias("payments")))


def funnel_user_flags(users: DataFrame, events: DataFrame, payments: DataFrame, as_of: dt.date,
                      days: int = 180, onboard_days: int = 7, feature_days: int = 14) -> DataFrame:
    """One row per recently registered user with the four funnel flags.

    A step counts when any event of its type has created_at <= registered_at
    + deadline (inclusive, no lower bound), which equals "the first such event
    is within the deadline".
    """
    u = recent_users(users, as_of, days).select("user_id", "registered_at", "country")
    ev = first_event_times(events)
    pay = paid_counts(payments, as_of)
    j = u.join(ev, "user_id", "left").join(pay, "user_id", "left")
    onb = F.col(f"first_{ONBOARDING}") <= F.col("registered_at") + F.expr(f"INTERVAL {onboard_days} DAYS")
    feat = F.col(f"first_{KEY_FEATURE}") <= F.col("registered_at") + F.expr(f"INTERVAL {feature_days} DAYS")
    n_pay = F.coalesce(F.col("payments"), F.lit(0)).cast("long")
    return j.select(
        "user_id", "registered_at", F.to_date("registered_at").alias("cohort_date"), "country",
        F.coalesce(onb, F.lit(False)).cast("int").alias("onboarded"),
        F.coalesce(feat, F.lit(False)).cast("int").alias("key_feature"),
        (n_pay >= 1).cast("int").alias("first_payment"),
        (n_pay >= 2).cast("int").alias("repeat_payment"),
        n_pay.alias("payments"))


def funnel_conversion(flags: DataFrame) -> DataFrame:
    """Five rows: users per step and conversion from the previous and first step."""
    totals = flags.agg(
        F.count(F.lit(1)).alias("s1"), F.sum("onboarded").alias("s2"), F.sum("key_feature").alias("s3"),
        F.sum("first_payment").alias("s4"), F.sum("repeat_payment").alias("s5"))
    rows = F.array(*[
        F.struct(F.lit(i + 1).alias("step_order"), F.lit(name).alias("funnel_step"),
                 F.coalesce(F.col(f"s{i + 1}"), F.lit(0)).cast("long").alias("users"),
                 F.coalesce(F.col(f"s{max(i, 1)}"), F.lit(0)).cast("long").alias("prev_users"),
                 F.col("s1").cast("long").alias("top_users"))
        for i, name in enumerate(FUNNEL_STEPS)])
    steps = totals.select(F.inline(rows))
    return steps.select(
        F.col("step_order").cast("int"), "funnel_step", "users",
        F.when(F.col("step_order") == 1, F.lit(100.0)).otherwise(
            pct_of_counts("users", "prev_users")).alias("conv_from_prev_pct"),
        pct_of_counts("users", "top_users").alias("conv_from_top_pct"))


def funnel_by_segment(users: DataFrame, events: DataFrame, payments: DataFrame, as_of: dt.date,
                      by: str = "country", top_n: int = 5, days: int = 180) -> DataFrame:
    """Reach of onboarding, key feature and payment for the largest segments.

    No step deadlines here.  Segments are ranked by users descending, ties by
    value ascending with NULL last; a NULL segment can take a top place and is
    then dropped from the report.
    """
    u = recent_users(users, as_of, days).select("user_id", by)
    ev = (events.filter(F.col("user_id").isNotNull() & F.col("event_type").isin(ONBOARDING, KEY_FEATURE))
          .groupBy("user_id").agg(
              F.max((F.col("event_type") == ONBOARDING).cast("int")).alias("onb"),
              F.max((F.col("event_type") == KEY_FEATURE).cast("int")).alias("feat")))
    pay = paid_counts(payments, as_of)
    per_user = u.join(ev, "user_id", "left").join(pay, "user_id", "left")
    seg = per_user.groupBy(by).agg(
        F.count(F.lit(1)).alias("n_users"),
        F.sum(F.coalesce("onb", F.lit(0))).alias("n_onb"),
        F.sum(F.coalesce("feat", F.lit(0))).alias("n_feat"),
        F.sum(F.when(F.col("payments") >= 1, 1).otherwise(0)).alias("n_paid"))
    top = seg.orderBy(F.col("n_users").desc(), F.col(by).asc_nulls_last()).limit(top_n)
    return top.filter(F.col(by).isNotNull()).select(
        F.col(by), F.col("n_users").cast("long"),
        pct_of_counts("n_onb", "n_users").alias("onboarding_pct"),
        pct_of_counts("n_feat", "n_users").alias("feature_pct"),
        pct_of_counts("n_paid", "n_users").alias("paid_pct"))
