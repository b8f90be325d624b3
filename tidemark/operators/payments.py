"""Current state of payments written as status updates.

A payment is first written as success or failed and may later get rows with
a newer ``updated_at`` (a refund, or a retried failure that succeeded).  The
row with the latest ``updated_at`` is the payment's state.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAYMENT_COLUMNS = ("payment_id", "user_id", "amount", "paid_at", "status", "updated_at")


def current_payments(payments: DataFrame) -> DataFrame:
    """One row per ``payment_id``: the row with the latest ``updated_at``.

    A hash aggregate with ``max_by`` instead of a ranking window: it combines
    map-side, so repeated rows and hot ids shrink before the shuffle.  Rows
    equal in (payment_id, updated_at) are identical, so the winner is unique.
    """
    cols = [c for c in PAYMENT_COLUMNS if c in payments.columns]
    rest = [c for c in cols if c != "payment_id"]
    return (payments.groupBy("payment_id")
            .agg(F.max_by(F.struct(*rest), F.col("updated_at")).alias("_s"))
            .select("payment_id", *[F.col(f"_s.{c}").alias(c) for c in rest]))


def successful_payments(payments: DataFrame, before: dt.date | None = None,
                        since=None) -> DataFrame:
    """Payments whose current status is exactly 'success', optionally bounded on paid_at."""
    cur = current_payments(payments).filter(F.col("status") == "success")
    if before is not None:
        cur = cur.filter(F.col("paid_at") < F.lit(_ts(before)))
    if since is not None:
        cur = cur.filter(F.col("paid_at") >= F.lit(_ts(since)))
    return cur


def _ts(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    return dt.datetime(value.year, value.month, value.day)
