"""Recurring revenue: what moves it from month to month, and what becomes of failed payments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.numeric import pct_of_counts
from tidemark.operators.ordering import exact_quantiles
from tidemark.operators.payments import current_payments, successful_payments

# days after a payment during which its user counts as paying
PAID_DAYS = 45
_MONEY = "decimal(18,2)"


def paying_rates(payments: DataFrame, as_of: dt.date, paid_days: int = PAID_DAYS) -> DataFrame:
    """Per user and first day of a month: the amount of the latest payment of the ``paid_days`` days before.

    ``since`` is the time of the user's first payment.
    """
    following = F.add_months(F.trunc("paid_at", "month"), 1)
    last = F.trunc(F.col("paid_at") + F.lit(dt.timedelta(days=paid_days)), "month")
    days = F.when(following <= last, F.sequence(following, last, F.expr("interval 1 month")))
    latest = F.max_by(F.coalesce("amount", F.lit(0)), F.struct("paid_at", "payment_id"))
    rates = (successful_payments(payments, before=as_of).withColumn("day", F.explode_outer(days))
             .groupBy("user_id", "day").agg(latest.alias("rate"), F.min("paid_at").alias("_first")))
    # a user has no more rows than months here
    return rates.withColumn("since", F.min("_first").over(Window.partitionBy("user_id"))).drop("_first").filter("day is not null")


def revenue_movements(payments: DataFrame, as_of: dt.date, paid_days: int = PAID_DAYS) -> DataFrame:
    """Revenue at the start and end of each month, and the new, returning, changed and departed payers between them.

    One row per month from the first payment until ``as_of``, also without any
    payer.  Opening revenue plus gains minus losses is closing revenue.
    """
    nothing = F.lit(None).cast(_MONEY)
    # a day closes one month and opens the next
    sides = F.array(F.struct(F.add_months("day", -1).alias("month_start"), nothing.alias("before"), F.col("rate").cast(_MONEY).alias("after")),
                    F.struct(F.col("day").alias("month_start"), F.col("rate").cast(_MONEY).alias("before"), nothing.alias("after")))
    both = (paying_rates(payments, as_of, paid_days).select("user_id", "since", F.inline(sides)).filter(F.col("month_start") < F.lit(as_of))
            .groupBy("user_id", "month_start").agg(F.max("before").alias("before"), F.max("after").alias("after"), F.min("since").alias("since")))
    came, left = F.col("before").isNull(), F.col("after").isNull()
    new = came & (F.col("since") >= F.col("month_start"))
    rise = F.col("after") - F.col("before")
    amounts = {"opening_revenue": F.col("before"), "new_revenue": F.when(new, F.col("after")), "returning_revenue": F.when(came & ~new, F.col("after")),
               "expansion": F.when(rise > 0, rise), "contraction": F.when(rise < 0, -rise), "churned_revenue": F.when(left, F.col("before")),
               "closing_revenue": F.col("after")}
    payers = {"opening_payers": ~came, "new_payers": new, "returning_payers": came & ~new, "churned_payers": left, "closing_payers": ~left}
    monthly = both.groupBy("month_start").agg(*[F.sum(x).alias(name) for name, x in amounts.items()],
                                              *[F.count_if(x).alias(name) for name, x in payers.items()])
    first = successful_payments(payments, before=as_of).agg(F.trunc(F.min("paid_at"), "month").alias("first")).filter("first is not null")
    months = first.select(F.explode(F.sequence("first", F.date_sub(F.lit(as_of), 1), F.expr("interval 1 month"))).alias("month_start"))
    return months.join(monthly, "month_start", "left").select(
        "month_start", *[F.coalesce(name, F.lit(0)).cast(_MONEY).alias(name) for name in amounts],
        *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in payers])


def lost_payers(current: DataFrame, failed: DataFrame, paid_days: int = PAID_DAYS) -> DataFrame:
    """Per month, users who had paid before a payment failed for good and did not pay in the ``paid_days`` days after it.

    ``current`` has the state of all payments, ``failed`` the payment_id of those that failed at some time.
    """
    at = F.unix_micros(F.col("paid_at").cast("timestamp"))
    own = Window.partitionBy("user_id").orderBy("_at")
    paid = F.count_if(F.col("status") == "success")
    near = current.withColumn("_at", at).withColumns({
        "_before": paid.over(own.rangeBetween(Window.unboundedPreceding, -1)),
        "_after": paid.over(own.rangeBetween(0, paid_days * 86_400_000_000))})
    unpaid = near.filter((F.col("_before") > 0) & (F.col("_after") == 0) & ~F.col("status").eqNullSafe(F.lit("success")))
    return (unpaid.join(failed.select("payment_id"), "payment_id", "left_semi")
            .groupBy(F.trunc("paid_at", "month").alias("month_start")).agg(F.countDistinct("user_id").alias("lost_payers")))


def failed_payment_recovery(payments: DataFrame, as_of: dt.date, paid_days: int = PAID_DAYS) -> DataFrame:
    """Per month of failed payments: how many and how much was recovered, how fast, and how many payers were lost.

    ``lost_payers`` is NULL for months that end too late to tell.
    """
    own = Window.partitionBy("payment_id")
    rows = payments.withColumn("_failed", F.min(F.when(F.col("status") == "failed", F.col("updated_at"))).over(own))
    paid = F.min(F.when((F.col("status") == "success") & (F.col("updated_at") > F.col("_failed")), F.col("updated_at")))
    times = rows.filter("_failed is not null").groupBy("payment_id").agg(F.min("_failed").alias("_failed"), paid.alias("_paid"))
    current = current_payments(payments).filter(F.col("paid_at") < F.lit(as_of).cast("timestamp_ntz"))
    recovered = F.col("status").eqNullSafe(F.lit("success"))
    seconds = (F.unix_micros(F.col("_paid").cast("timestamp")) - F.unix_micros(F.col("_failed").cast("timestamp"))) / 1e6
    failed = current.join(times, "payment_id").select(
        "payment_id", F.trunc("paid_at", "month").alias("month_start"), F.coalesce("amount", F.lit(0)).alias("amount"),
        recovered.alias("recovered"), F.when(recovered, seconds / 3600).alias("hours")).checkpoint()
    monthly = failed.groupBy("month_start").agg(
        F.count(F.lit(1)).alias("failed_payments"), F.count_if("recovered").alias("recovered_payments"),
        F.sum("amount").cast(_MONEY).alias("failed_amount"),
        F.coalesce(F.sum(F.when(F.col("recovered"), F.col("amount"))), F.lit(0)).cast(_MONEY).alias("recovered_amount"))
    medians = exact_quantiles(failed, "hours", [0.5], ["month_start"], ["median_hours_to_recover"]).drop("n")
    told = F.add_months("month_start", 1) <= F.date_sub(F.lit(as_of), paid_days)
    return (monthly.join(medians, "month_start", "left").join(lost_payers(current, failed, paid_days), "month_start", "left").select(
        "month_start", "failed_payments", "recovered_payments", "failed_amount", "recovered_amount",
        pct_of_counts("recovered_payments", "failed_payments").alias("recovery_pct"), "median_hours_to_recover",
        F.when(told, F.coalesce("lost_payers", F.lit(0))).cast("long").alias("lost_payers")))
