"""Monthly payment cohorts and retention.

A user's cohort is the calendar month of their first successful payment over
all history (a look-back filter must never be pushed below that ``min``, or
cohorts would move).  Retention at offset K is the share of the cohort with a
successful payment K calendar months later.  Users are counted once per
(user, month), so the row-multiplying distinct-count plan is avoided.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.numeric import pct_of_counts
from tidemark.operators.payments import successful_payments


def user_months(payments: DataFrame, as_of: dt.date) -> DataFrame:
    """Distinct (user_id, activity_month) of successful payments before as_of."""
    return (successful_payments(payments, before=as_of)
            .select("user_id", F.trunc("paid_at", "month").alias("activity_month")).distinct())


def cohort_assign(months: DataFrame) -> DataFrame:
    """Per user, the first month with a successful payment (cohort_month)."""
    return months.groupBy("user_id").agg(F.min("activity_month").alias("cohort_month"))


def cohort_activity(months: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Each (user, month) with its cohort and the calendar months between them."""
    return (months.join(cohorts, "user_id")
            .withColumn("month_offset",
                        F.months_between("activity_month", "cohort_month").cast("int")))


def cohort_sizes(cohorts: DataFrame) -> DataFrame:
    return cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_users"))


def retention_matrix(payments: DataFrame, as_of: dt.date, months: int = 12, max_offset: int = 6,
                     cohorts_out: list | None = None) -> DataFrame:
    """cohort_month, m0_users and m0..m<max_offset> percentages for recent cohorts."""
    um = user_months(payments, as_of)
    cohorts = cohort_assign(um)
    if cohorts_out is not None:
        cohorts_out.append(cohorts)
    act = cohort_activity(um, cohorts).filter(F.col("cohort_month") >= F.add_months(F.lit(as_of), -months))
    act = act.filter(F.col("month_offset").between(0, max_offset))
    counts = act.groupBy("cohort_month").pivot("month_offset", list(range(max_offset + 1))).agg(
        F.count(F.lit(1)))
    cols = [F.col("cohort_month"), F.coalesce(F.col("0"), F.lit(0)).cast("long").alias("m0_users")]
    cols += [pct_of_counts(F.coalesce(F.col(str(k)), F.lit(0)), F.col("0")).alias(f"m{k}")
             for k in range(max_offset + 1)]
    return counts.select(*cols)


def retention_curve(payments: DataFrame, as_of: dt.date, months: int = 6, max_offset: int = 6) -> DataFrame:
    """Retention pooled over recent cohorts, one row per month offset 0..max_offset.

    A cohort enters the denominator of offset K only once the first day of
    cohort_month + K months is before as_of, so month 0 is 100.
    """
    um = user_months(payments, as_of)
    cohorts = cohort_assign(um).filter(F.col("cohort_month") >= F.add_months(F.lit(as_of), -months))
    sizes = cohort_sizes(cohorts)
    retained = (cohort_activity(um, cohorts)
                .filter(F.col("month_offset").between(0, max_offset))
                .groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("retained")))
    grid = (sizes.select("cohort_month", "cohort_users",
                         F.explode(F.sequence(F.lit(0), F.lit(max_offset))).alias("month_offset"))
            .filter(F.add_months("cohort_month", F.col("month_offset")) < F.lit(as_of)))
    per = grid.join(retained, ["cohort_month", "month_offset"], "left")
    agg = per.groupBy("month_offset").agg(
        F.sum("cohort_users").alias("total_cohort_users"),
        F.sum(F.coalesce("retained", F.lit(0))).alias("retained_users"))
    offsets = per.sparkSession.range(0, max_offset + 1).select(F.col("id").cast("int").alias("month_offset"))
    out = offsets.join(agg, "month_offset", "left")
    return out.select(
        F.col("month_offset").cast("int").alias("month_number"),
        F.coalesce("total_cohort_users", F.lit(0)).cast("long").alias("total_cohort_users"),
        F.coalesce("retained_users", F.lit(0)).cast("long").alias("retained_users"),
        pct_of_counts(F.coalesce("retained_users", F.lit(0)), F.col("total_cohort_users")).alias("avg_retention_pct"))


def cohort_revenue(payments: DataFrame, as_of: dt.date, max_offset: int = 12) -> DataFrame:
    """cohort_month, m0_users and m0..m<max_offset>: revenue so far per user of the cohort.

    An offset whose month has not begun by ``as_of`` is NULL.
    """
    monthly = (successful_payments(payments, before=as_of).groupBy("user_id", F.trunc("paid_at", "month").alias("activity_month"))
               .agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("_amount")))
    # every user has one row in the first month, so these rows count the cohort
    placed = monthly.withColumn("cohort_month", F.min("activity_month").over(Window.partitionBy("user_id")))
    offset = F.months_between("activity_month", "cohort_month").cast("int")
    sums = placed.groupBy("cohort_month").agg(
        F.count_if(offset == 0).alias("m0_users"),
        *[F.sum(F.when(offset <= k, F.col("_amount"))).alias(f"_m{k}") for k in range(max_offset + 1)])
    begun = [F.add_months("cohort_month", k) < F.lit(as_of) for k in range(max_offset + 1)]
    return sums.select("cohort_month", F.col("m0_users").cast("long"), *[
        F.when(ok, F.round(F.col(f"_m{k}") / F.col("m0_users").cast("decimal(18,0)"), 2)).cast("decimal(18,2)").alias(f"m{k}")
        for k, ok in enumerate(begun)])
