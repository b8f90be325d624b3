"""Monthly snapshots of paying users for churn models, each with only what was known on its date.

All dates are built in one pass.  A row that a snapshot may use is copied to
the month starts it counts for, at most one per month of the longest window,
and summed up per user and date in the same stage, before anything is shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.payments import current_payments

ACTIVITIES = ("onboarding_complete", "feature_used", "invite_sent")
# a user with a successful payment in so many days is a paying user
PAYING_DAYS = 45
# a user without a successful payment in so many days after the snapshot has churned
LABEL_DAYS = 30


def month_starts(after: Column, until: Column, last: dt.date) -> Column:
    """All first days of months later than the time ``after`` and not later than ``until`` or ``last``."""
    first = F.add_months(F.trunc(after, "month"), 1)
    end = F.least(F.to_date(until), F.lit(last))
    months = F.sequence(first, F.greatest(first, end), F.expr("INTERVAL 1 MONTH"))
    return F.when(first <= end, months).otherwise(F.array().cast("array<date>"))


def known_payments(payments: DataFrame, last: dt.date) -> DataFrame:
    """Per user and snapshot date, what the payments known by then say of the last twelve months."""
    versions = Window.partitionBy("payment_id").orderBy("updated_at")
    # a row is a payment's state until the next one; copies of a row leave no time between them
    state = payments.withColumn("_until", F.lead("updated_at").over(versions))
    window_end = F.add_months(F.trunc("paid_at", "month"), 12)
    until = F.least(window_end, F.coalesce(F.to_date("_until"), window_end))
    dated = state.select("user_id", "paid_at", "amount", "status",
                         F.explode(month_starts(F.greatest("updated_at", "paid_at"), until, last)).alias("snapshot_date"))
    success = F.col("status") == "success"
    return dated.groupBy("user_id", "snapshot_date").agg(
        F.count_if(success).cast("int").alias("payments_12m"),
        F.avg(F.when(success, F.col("amount").cast("double"))).alias("avg_payment_amount"),
        F.max(F.when(success, F.col("paid_at"))).alias("last_paid_at"),
        F.count_if((F.col("status") == "failed") & (F.col("paid_at") >= F.add_months("snapshot_date", -3))).cast("int").alias("payment_failures_3m"))


def known_activity(events: DataFrame, last: dt.date) -> DataFrame:
    """Per user and snapshot date, features used in the last 30 days and the change of activity against the 30 before."""
    actions = events.filter(F.col("event_type").isin(*ACTIVITIES) & F.col("user_id").isNotNull())
    # a redelivered event was known from its first arrival on
    once = actions.groupBy("event_id").agg(F.min_by(F.struct("user_id", "event_type", "created_at", "ingested_at"), "ingested_at").alias("_e")).select("_e.*")
    until = F.col("created_at") + F.expr("INTERVAL 60 DAYS")
    dated = once.select("user_id", "event_type", "created_at",
                        F.explode(month_starts(F.greatest("created_at", "ingested_at"), until, last)).alias("snapshot_date"))
    recent = F.col("created_at") >= F.date_sub("snapshot_date", 30)
    return dated.groupBy("user_id", "snapshot_date").agg(
        F.count_if(recent & (F.col("event_type") == "feature_used")).cast("int").alias("features_used_30d"),
        F.sum(F.when(recent, 1.0).otherwise(-1.0)).alias("activity_trend"))


def churn_snapshots(users: DataFrame, events: DataFrame, payments: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per month start and user who was paying then, with features and the label churned_30d.

    The last snapshot is the last month start whose label can be told by
    ``as_of``.  Features use payments by their state, and events by their
    arrival, before the snapshot; the label uses the final state of payments.
    """
    last = as_of - dt.timedelta(days=LABEL_DAYS)
    # the snapshot date itself is the first day of the label's window
    paid_later = (current_payments(payments).filter(F.col("status") == "success")
                  .select("user_id", F.explode(month_starts(F.col("paid_at") - F.expr(f"INTERVAL {LABEL_DAYS} DAYS"), F.col("paid_at"), last))
                          .alias("snapshot_date")).distinct().withColumn("stayed", F.lit(1)))
    keys = ["user_id", "snapshot_date"]
    paying = known_payments(payments, last).filter(F.col("last_paid_at") >= F.date_sub("snapshot_date", PAYING_DAYS))
    rows = (paying.join(users.select("user_id", "registered_at", "plan_type"), "user_id")
            .filter(F.col("registered_at") < F.col("snapshot_date"))
            .join(known_activity(events, last), keys, "left").join(paid_later, keys, "left"))
    return rows.select(
        *keys, F.datediff("snapshot_date", "registered_at").alias("account_age_days"), "plan_type",
        F.coalesce("features_used_30d", F.lit(0)).alias("features_used_30d"),
        F.coalesce("activity_trend", F.lit(0.0)).alias("activity_trend"), "payments_12m", "avg_payment_amount",
        F.datediff("snapshot_date", "last_paid_at").alias("days_since_last_payment"), "payment_failures_3m",
        F.when(F.col("stayed").isNull(), 1).otherwise(0).alias("churned_30d"))
