"""Product analytics jobs: funnel, cohorts, RFM, active users and revenue."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import activity, cohort, funnel, recurring, revenue, rfm
from tidemark.operators import ordered_funnel as in_order
from tidemark.plans.common import AS_OF, load, out_path, output_folder, write_and_read, write_table


def activation_funnel(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      as_of: dt.date = AS_OF) -> DataFrame:
    """Five-step activation funnel of users registered in the last 180 days.

    Writes the per-user flag table and the report.
    """
    users, events, payments = load(spark, data_dir, "app_users", "product_events", "payments")
    flags = funnel.funnel_user_flags(users, events, payments, as_of)
    out_dir = output_folder(spark, out_dir, "activation-funnel")
    flags = write_and_read(flags, out_path(out_dir, "funnel_user_flags"))
    return write_and_read(funnel.funnel_conversion(flags), out_path(out_dir, "activation_funnel"))


def funnel_by_country(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Onboarding, key-feature and payment reach of the five largest countries."""
    users, events, payments = load(spark, data_dir, "app_users", "product_events", "payments")
    return funnel.funnel_by_segment(users, events, payments, as_of, by="country", top_n=5)


def ordered_funnel(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF,
                   steps: Sequence[in_order.Step] = in_order.STEPS) -> DataFrame:
    """Funnel of steps that each user must take in order, with the median time between them."""
    users, events, payments = load(spark, data_dir, "app_users", "product_events", "payments")
    return in_order.ordered_funnel(users, events, payments, as_of, steps)


def cohort_retention_matrix(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            as_of: dt.date = AS_OF) -> DataFrame:
    """Share of each monthly payment cohort of the last year paying in months 0..6; writes each user's cohort."""
    (payments,) = load(spark, data_dir, "payments")
    keep: list = []
    matrix = cohort.retention_matrix(payments, as_of, months=12, max_offset=6, cohorts_out=keep)
    write_table(keep[0], out_path(output_folder(spark, out_dir, "cohorts"), "user_cohorts"))
    return matrix


def cohort_retention_curve(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Retention pooled over the cohorts of the last six months, offsets 0..6."""
    (payments,) = load(spark, data_dir, "payments")
    return cohort.retention_curve(payments, as_of, months=6, max_offset=6)


def rfm_user_segments(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """RFM metrics, quartile scores and segment of every user paying in the last 365 days."""
    (payments,) = load(spark, data_dir, "payments")
    return rfm.rfm_user_segments(payments, as_of)


def rfm_segmentation(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     as_of: dt.date = AS_OF) -> DataFrame:
    """Size, behaviour and revenue share of each RFM segment, also written as a table."""
    (payments,) = load(spark, data_dir, "payments")
    report = rfm.rfm_summary(rfm.rfm_user_segments(payments, as_of))
    return write_and_read(report, out_path(output_folder(spark, out_dir, "rfm"), "rfm_segmentation"))


def rfm_segment_transitions(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Moves between RFM segments from quarter end to quarter end, since the first successful payment."""
    (payments,) = load(spark, data_dir, "payments")
    first = rfm.successful_payments(payments).agg(F.min("paid_at")).first()[0]
    quarters = [dt.date(year, month, 1) for year in range(first.year if first else as_of.year, as_of.year + 1) for month in (1, 4, 7, 10)]
    return rfm.segment_transitions(payments, [x for x in quarters if first and dt.datetime(x.year, x.month, x.day) > first and x <= as_of])


def rfm_crm_export(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   as_of: dt.date = AS_OF) -> DataFrame:
    """Campaign export of Champions, At Risk and Cant Lose Them users, in order.

    The export is written sorted (range-partitioned), so reading the part
    files in name order gives segment, rfm_total descending, user_id order.
    """
    payments, users = load(spark, data_dir, "payments", "app_users")
    export = rfm.rfm_crm_export(rfm.rfm_user_segments(payments, as_of), users)
    write_table(export, out_path(output_folder(spark, out_dir, "crm-export"), "rfm_crm_export"))
    return export


def daily_active_users(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    (events,) = load(spark, data_dir, "product_events")
    return activity.daily_active_users(events, as_of, 90)


def weekly_active_users(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    (events,) = load(spark, data_dir, "product_events")
    return activity.weekly_active_users(events, as_of, 90)


def monthly_active_users(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    (events,) = load(spark, data_dir, "product_events")
    return activity.monthly_active_users(events, as_of, 90)


def stickiness(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    (events,) = load(spark, data_dir, "product_events")
    return activity.stickiness(events, as_of, 90)


def feature_adoption(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    (events,) = load(spark, data_dir, "product_events")
    return activity.feature_adoption(events, as_of, 30, 10)


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    (events,) = load(spark, data_dir, "product_events")
    return activity.approx_daily_active_users(events)


def monthly_revenue(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    (payments,) = load(spark, data_dir, "payments")
    return revenue.monthly_revenue(payments, as_of, 12)


def revenue_movements(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """What changed recurring revenue in each month: new, returning, upgraded, downgraded and departed payers."""
    (payments,) = load(spark, data_dir, "payments")
    return recurring.revenue_movements(payments, as_of)


def failed_payment_recovery(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """How much failed payment revenue is recovered each month, how fast, and how many payers are lost."""
    (payments,) = load(spark, data_dir, "payments")
    return recurring.failed_payment_recovery(payments, as_of)


def cohort_revenue_ltv(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Revenue per user of each payment cohort, summed up over its first 12 months."""
    (payments,) = load(spark, data_dir, "payments")
    return cohort.cohort_revenue(payments, as_of)
