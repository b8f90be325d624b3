"""Funnels whose steps must happen one after another.

A user reaches a step with the first occurrence that is strictly later than
their previous step and within the step's deadline.  Steps are matched in turn:
each joins the users with the occurrences of its own kind only, and all joins
and aggregates are keyed by user, so the users are shuffled once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.numeric import pct_of_counts
from tidemark.operators.funnel import KEY_FEATURE, ONBOARDING, recent_users
from tidemark.operators.ordering import exact_quantiles
from tidemark.operators.payments import successful_payments


class Step(NamedTuple):
    """A step after registration: an event type, or a successful payment where it is None; days after registration at most."""

    name: str
    event_type: str | None = None
    within_days: int | None = None


STEPS = (Step("onboarded", ONBOARDING, 7), Step("key_feature", KEY_FEATURE, 14), Step("first_payment"), Step("repeat_payment"))


def step_times(users: DataFrame, events: DataFrame, payments: DataFrame, as_of: dt.date, steps: Sequence[Step] = STEPS) -> DataFrame:
    """When each user reached each step: user_id, and as ``step_0`` (registration), ``step_1``... the times, null where not reached."""
    end = F.lit(dt.datetime(as_of.year, as_of.month, as_of.day))
    paid = successful_payments(payments, before=as_of).select("user_id", F.col("paid_at").alias("_at"))
    happened = events.filter(F.col("created_at") < end)
    reached = users.select("user_id", F.col("registered_at").alias("step_0"))
    for number, step in enumerate(steps, 1):
        found = paid if step.event_type is None else happened.filter(F.col("event_type") == step.event_type).select(
            "user_id", F.col("created_at").alias("_at"))
        counts = F.col("_at") > F.col(f"step_{number - 1}")
        if step.within_days is not None:
            counts &= F.col("_at") <= F.col("step_0") + F.expr(f"INTERVAL {step.within_days} DAYS")
        reached = (reached.join(found, "user_id", "left").groupBy(*reached.columns)
                   .agg(F.min(F.when(counts, F.col("_at"))).alias(f"step_{number}")))
    return reached


def ordered_funnel(users: DataFrame, events: DataFrame, payments: DataFrame, as_of: dt.date, steps: Sequence[Step] = STEPS,
                   days: int = 180) -> DataFrame:
    """Users per step, conversion from the previous and the first step, and median hours since the previous step.

    Covers users registered in the ``days`` before ``as_of``.  A step that
    nobody reached has 0 users and no median.
    """
    times = step_times(recent_users(users, as_of, days), events, payments, as_of, steps)
    micros = lambda number: F.unix_micros(F.col(f"step_{number}").cast("timestamp"))
    hours = [F.lit(0.0) if not n else (micros(n) - micros(n - 1)) / 3.6e9 for n in range(len(steps) + 1)]
    reached = times.select(F.inline(F.array(*[F.struct(F.lit(n + 1).alias("step_order"), value.alias("hours")) for n, value in enumerate(hours)])))
    found = exact_quantiles(reached, "hours", [0.5], by=["step_order"], names=["median"])
    names = F.array(*[F.struct(F.lit(n).alias("step_order"), F.lit(name).alias("funnel_step"))
                      for n, name in enumerate(["registered", *[s.name for s in steps]], 1)])
    # one row per step from here on
    in_order = Window.partitionBy().orderBy("step_order")
    report = (times.sparkSession.range(1).select(F.inline(names)).join(found, "step_order", "left")
              .withColumn("users", F.coalesce("n", F.lit(0)).cast("long")))
    report = report.withColumns({"_before": F.lag("users").over(in_order), "_top": F.first("users").over(in_order)})
    first = F.col("step_order") == 1
    return report.select(
        "step_order", "funnel_step", "users",
        F.when(first, 100.0).otherwise(pct_of_counts("users", "_before")).alias("conv_from_prev_pct"),
        pct_of_counts("users", "_top").alias("conv_from_top_pct"),
        F.when(~first, F.col("median")).alias("median_hours_from_prev"))
