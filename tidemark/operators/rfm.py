"""Recency / frequency / monetary (RFM) segmentation of paying users."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.numeric import pct_half_up_decimal, pct_of_counts
from tidemark.operators.ordering import global_row_number, ntile_from_rank
from tidemark.operators.payments import successful_payments

# Segment rules, first match wins: (segment, condition on r, f, m scores).
SEGMENT_RULES: tuple[tuple[str, str], ...] = (
    ("Champions", "r = 4 AND f >= 3"),
    ("Loyal Customers", "r >= 3 AND f >= 3"),
    ("Potential Loyalists", "r >= 3 AND f <= 2 AND m >= 3"),
    ("Recent Customers", "r >= 3 AND f = 1"),
    ("At Risk", "r = 2 AND f >= 3 AND m >= 3"),
    ("Customers Needing Attention", "r = 2 AND f <= 2"),
    ("Cant Lose Them", "r = 1 AND f >= 3"),
    ("Hibernating", "r = 1 AND f <= 2 AND m >= 3"),
)
OTHERWISE_SEGMENT = "Lost"
CRM_SEGMENTS = ("Champions", "At Risk", "Cant Lose Them")


def rfm_metrics(payments: DataFrame, as_of: dt.date, days: int = 365) -> DataFrame:
    """Per paying user: recency_days, frequency and monetary over the window."""
    since = dt.datetime(as_of.year, as_of.month, as_of.day) - dt.timedelta(days=days)
    ok = successful_payments(payments, before=as_of, since=since)
    return ok.groupBy("user_id").agg(
        F.datediff(F.lit(as_of), F.to_date(F.max("paid_at"))).cast("int").alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum(F.coalesce(F.col("amount"), F.lit(0).cast("decimal(18,2)"))).cast("decimal(18,2)").alias("monetary"))


def rfm_scores(metrics: DataFrame, tiles: int = 4, by: Sequence[str] = ()) -> DataFrame:
    """NTILE scores over the whole population, or each group of ``by``, tie-broken by user_id; tile 4 is best.

    Each ranking is an exact distributed global rank, not a window over one
    partition.
    """
    groups = [F.col(x) for x in by]
    n = metrics.groupBy(*[F.col(x).alias(f"_{x}") for x in by], F.lit(1).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    r = global_row_number(metrics, [*groups, F.col("recency_days").desc(), F.col("user_id").asc()], "_rr", by)
    r = global_row_number(r, [*groups, F.col("frequency").asc(), F.col("user_id").asc()], "_fr", by)
    r = global_row_number(r, [*groups, F.col("monetary").asc(), F.col("user_id").asc()], "_mr", by)
    # n has one row per group
    r = r.join(F.broadcast(n), reduce(Column.__and__, [F.col(x) == F.col(f"_{x}") for x in by], F.col("_k") == 1))
    return r.select(
        *by, "user_id", "recency_days", "frequency", "monetary",
        ntile_from_rank("_rr", "_n", tiles).alias("r_score"),
        ntile_from_rank("_fr", "_n", tiles).alias("f_score"),
        ntile_from_rank("_mr", "_n", tiles).alias("m_score"))


def segment_of(rules=SEGMENT_RULES, otherwise: str = OTHERWISE_SEGMENT) -> Column:
    """The first segment whose rule holds for the scores r, f and m."""
    return F.coalesce(*[F.when(F.expr(rule), F.lit(name)) for name, rule in rules], F.lit(otherwise))


def rfm_segments(scores: DataFrame, rules=SEGMENT_RULES, otherwise: str = OTHERWISE_SEGMENT) -> DataFrame:
    """Add rfm_total and the first matching segment."""
    s = scores.withColumns({"r": F.col("r_score"), "f": F.col("f_score"), "m": F.col("m_score")})
    seg = segment_of(rules, otherwise)
    return s.select(
        F.col("user_id").cast("long"), F.col("recency_days").cast("int"), F.col("frequency").cast("long"),
        F.col("monetary").cast("decimal(18,2)"), F.col("r_score").cast("int"), F.col("f_score").cast("int"),
        F.col("m_score").cast("int"), (F.col("r") + F.col("f") + F.col("m")).cast("int").alias("rfm_total"),
        seg.alias("segment"))


def rfm_user_segments(payments: DataFrame, as_of: dt.date, days: int = 365, tiles: int = 4) -> DataFrame:
    return rfm_segments(rfm_scores(rfm_metrics(payments, as_of, days), tiles))


def rfm_summary(segments: DataFrame) -> DataFrame:
    """Per segment: size, behaviour and revenue share (at most nine rows)."""
    per = segments.groupBy("segment").agg(
        F.count(F.lit(1)).alias("users"),
        F.avg("recency_days").alias("_rec"), F.avg("frequency").alias("_freq"),
        F.avg("monetary").alias("_mon"), F.sum("monetary").alias("_rev"))
    everything = Window.partitionBy()
    per = per.withColumn("_all_users", F.sum("users").over(everything)).withColumn(
        "_all_rev", F.sum("_rev").over(everything))
    return per.select(
        "segment", F.col("users").cast("long"),
        pct_of_counts("users", "_all_users").alias("pct_users"),
        F.round(F.col("_rec").cast("decimal(38,6)"), 0).cast("double").alias("avg_recency"),
        F.round(F.col("_freq").cast("decimal(38,6)"), 1).cast("double").alias("avg_frequency"),
        F.round(F.col("_mon"), 0).cast("double").alias("avg_monetary"),
        F.round(F.col("_rev"), 0).cast("decimal(18,0)").alias("revenue"),
        pct_half_up_decimal("_rev", "_all_rev").alias("pct_revenue"))


def rfm_crm_export(segments: DataFrame, users: DataFrame, keep=CRM_SEGMENTS) -> DataFrame:
    """Users of the campaign segments with their country, in export order."""
    s = segments.filter(F.col("segment").isin(*keep))
    return (s.join(users.select("user_id", "country"), "user_id")
            .select("user_id", "segment", "country", "recency_days", "frequency", "monetary", "rfm_total")
            .orderBy("segment", F.col("rfm_total").desc(), "user_id"))


def segment_transitions(payments: DataFrame, snapshots: Sequence[dt.date], days: int = 365, tiles: int = 4) -> DataFrame:
    """How many users moved from which segment to which between neighbouring snapshots; 'none' is a user without one.

    A payment is copied to the few snapshots whose window holds it, and all
    snapshots are scored together, so the payments are read once.
    """
    dates = F.array(*[F.lit(x) for x in snapshots]).cast("array<date>")
    within = F.filter(dates, lambda x: (F.col("paid_at") < x) & (F.col("paid_at") >= F.date_sub(x, days)))
    amount = F.coalesce(F.col("amount"), F.lit(0).cast("decimal(18,2)"))
    metrics = (successful_payments(payments).select("user_id", "paid_at", amount.alias("amount"), F.explode(within).alias("snapshot"))
               .groupBy("snapshot", "user_id").agg(F.max("paid_at").alias("_last"), F.count(F.lit(1)).alias("frequency"), F.sum("amount").alias("monetary"))
               .withColumn("recency_days", F.datediff("snapshot", "_last")).drop("_last"))
    scores = rfm_scores(metrics, tiles, by=["snapshot"]).withColumnsRenamed({"r_score": "r", "f_score": "f", "m_score": "m"})
    segments = scores.select("user_id", "snapshot", segment_of().alias("segment"))
    pairs = F.array(*[F.struct(F.lit(a).alias("from_snapshot"), F.lit(b).alias("to_snapshot")) for a, b in zip(snapshots, snapshots[1:])])
    if len(snapshots) < 2:
        pairs = F.expr("cast(array() as array<struct<from_snapshot: date, to_snapshot: date>>)")
    mine = F.filter(pairs, lambda p: (p["from_snapshot"] == F.col("snapshot")) | (p["to_snapshot"] == F.col("snapshot")))
    side = lambda end: F.coalesce(F.max(F.when(F.col("snapshot") == F.col(end), F.col("segment"))), F.lit("none"))
    moves = (segments.select("*", F.inline(mine)).groupBy("from_snapshot", "to_snapshot", "user_id")
             .agg(side("from_snapshot").alias("from_segment"), side("to_snapshot").alias("to_segment"))
             .groupBy("from_snapshot", "to_snapshot", "from_segment", "to_segment").agg(F.count(F.lit(1)).alias("users")))
    left = Window.partitionBy("from_snapshot", "to_snapshot", "from_segment")
    return moves.withColumn("_all", F.sum("users").over(left)).withColumn("pct_of_from", pct_of_counts("users", "_all")).drop("_all")
