"""Survival curves and log-rank tests from right-censored durations.

Everything starts from counts per (group, duration): rows, events.  That
table has one row per distinct duration per group (durations are whole days),
so running sums and products over it are cheap and never touch row-level
data; the row-level work is one partial-aggregated group-by.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.distributions import chi2_sf
from tidemark.operators.payments import successful_payments

ALL_GROUP = "all"
# z quantile of the two-sided 95% confidence band.
Z_95 = 1.959964


def dedupe_lifetimes(df: DataFrame, key=("user_id", "started_at")) -> DataFrame:
    """Rows equal in the key are copies; keep one."""
    return df.dropDuplicates(list(key))


def survival_summary(df: DataFrame, group: str = "plan", duration: str = "duration", event: str = "event") -> DataFrame:
    """Subjects, events, censored, event rate and plain median duration per group and overall."""
    g = df.rollup(group).agg(
        F.grouping(group).alias("_total"), F.count(F.lit(1)).alias("subjects"),
        F.count_if(F.col(event) == 1).alias("events"), F.count_if(F.col(event) == 0).alias("censored"),
        F.median(F.col(duration)).alias("_med"))
    return g.select(
        F.when(F.col("_total") == 1, F.lit(ALL_GROUP)).otherwise(F.col(group)).alias(group),
        F.col("subjects").cast("long"), F.col("events").cast("long"), F.col("censored").cast("long"),
        F.bround(F.col("events") / F.col("subjects"), 2).alias("event_rate"),
        F.bround(F.col("_med").cast("double"), 2).alias("median_duration"))


def duration_counts(df: DataFrame, group: str = "plan", duration: str = "duration", event: str = "event",
                    with_all: bool = True) -> DataFrame:
    """Rows and events per (group, t); with ``with_all`` an extra group 'all' pools every row."""
    c = df.groupBy(F.col(group).alias("grp"), F.col(duration).cast("int").alias("t")).agg(
        F.count(F.lit(1)).alias("n_t"), F.sum(F.col(event)).alias("d_t"))
    if with_all:
        pooled = c.groupBy("t").agg(F.sum("n_t").alias("n_t"), F.sum("d_t").alias("d_t")).select(
            F.lit(ALL_GROUP).alias("grp"), "t", "n_t", "d_t")
        c = c.unionByName(pooled)
    return c


def risk_table(counts: DataFrame) -> DataFrame:
    """Add at_risk (rows with duration >= t) by a reverse running sum per group."""
    later = Window.partitionBy("grp").orderBy(F.col("t").desc()).rowsBetween(Window.unboundedPreceding,
                                                                              Window.currentRow)
    return counts.withColumn("at_risk", F.sum("n_t").over(later))


def kaplan_meier(df: DataFrame, group: str = "plan", duration: str = "duration", event: str = "event",
                 z: float = Z_95) -> DataFrame:
    """Kaplan-Meier curves, overall and per group, with log-log Greenwood bands."""
    r = risk_table(duration_counts(df, group, duration, event))
    upto = Window.partitionBy("grp").orderBy("t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    r = r.withColumn("survival", F.product(1 - F.col("d_t") / F.col("at_risk")).over(upto))
    r = r.withColumn("_v", F.sum(F.try_divide(F.col("d_t").cast("double"),
                                              F.col("at_risk") * (F.col("at_risk") - F.col("d_t")))).over(upto))
    s = F.col("survival")
    width = z * F.sqrt(F.col("_v")) / F.abs(F.log(s))
    edge = (s >= 1.0) | (s <= 0.0)
    lower = F.when(edge, s).otherwise(F.pow(s, F.exp(width)))
    upper = F.when(edge, s).otherwise(F.pow(s, F.exp(-width)))
    return r.select(F.col("grp").alias(group), "t", F.col("at_risk").cast("long"), F.col("d_t").cast("long").alias("events"),
                    (F.col("n_t") - F.col("d_t")).cast("long").alias("censored"), "survival",
                    lower.alias("ci_lower"), upper.alias("ci_upper"))


def median_survival(curve: DataFrame, group: str = "plan") -> DataFrame:
    """First t with survival (rounded to 12 decimals) at or below 0.5; NULL if never reached."""
    return curve.groupBy(group).agg(
        F.min(F.when(F.round("survival", 12) <= 0.5, F.col("t"))).cast("int").alias("median_days"))


def nelson_aalen(df: DataFrame, group: str = "plan", duration: str = "duration", event: str = "event") -> DataFrame:
    """Cumulative hazard sum(d / n) per group and overall."""
    r = risk_table(duration_counts(df, group, duration, event))
    upto = Window.partitionBy("grp").orderBy("t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return r.select(F.col("grp").alias(group), "t", F.col("at_risk").cast("long"), F.col("d_t").cast("long").alias("events"),
                    F.sum(F.col("d_t") / F.col("at_risk")).over(upto).alias("cumulative_hazard"))


def dense_risk_grid(df: DataFrame, group: str = "plan", duration: str = "duration", event: str = "event") -> DataFrame:
    """At-risk and event counts of every group at every distinct time, zeros included.

    A group is at risk at times where it has no row of its own, so the grid is
    the product of the group values and the distinct times (both small).
    """
    c = duration_counts(df, group, duration, event, with_all=False)
    groups = c.select("grp").distinct()
    times = c.select("t").distinct()
    grid = groups.withColumn("_k", F.lit(1)).join(times.withColumn("_k", F.lit(1)), "_k").drop("_k")
    g = grid.join(c, ["grp", "t"], "left").fillna(0, ["n_t", "d_t"])
    return risk_table(g)


def logrank_pairwise(df: DataFrame, group: str = "plan", duration: str = "duration", event: str = "event") -> DataFrame:
    """Two-group log-rank test for every pair of groups (a < b by name), 1 df."""
    g = dense_risk_grid(df, group, duration, event)
    a = g.select(F.col("grp").alias("plan_a"), "t", F.col("at_risk").alias("na"), F.col("d_t").alias("da"))
    b = g.select(F.col("grp").alias("plan_b"), "t", F.col("at_risk").alias("nb"), F.col("d_t").alias("db"))
    p = a.join(b, "t").filter(F.col("plan_a") < F.col("plan_b"))
    n = F.col("na") + F.col("nb")
    d = F.col("da") + F.col("db")
    p = p.filter(d > 0)
    var_term = F.when(n > 1, d * (n - d) / (n - 1) * (F.col("na") / n) * (1 - F.col("na") / n)).otherwise(F.lit(0.0))
    s = p.groupBy("plan_a", "plan_b").agg(
        F.sum("da").alias("observed_a"), F.sum(d * F.col("na") / n).alias("expected_a"), F.sum(var_term).alias("_v"))
    s = s.withColumn("chi2", F.try_divide(F.pow(F.col("observed_a") - F.col("expected_a"), 2), F.col("_v")))
    s = s.withColumn("p_value", chi2_sf("chi2", 1))
    return s.select(F.col("plan_a").alias("plan_a"), F.col("plan_b").alias("plan_b"),
                    F.col("observed_a").cast("long"), "expected_a", "chi2", "p_value",
                    (F.col("p_value") < 0.05).alias("significant"))


def logrank_multivariate(df: DataFrame, group: str = "plan", duration: str = "duration", event: str = "event") -> DataFrame:
    """One log-rank test across all k groups, k - 1 df.

    O - E per group and the covariance V are aggregated on Spark; only the
    k x k numbers reach the driver, where the (k-1)-square system is solved.
    """
    spark = df.sparkSession
    g = dense_risk_grid(df, group, duration, event)
    tot = g.groupBy("t").agg(F.sum("at_risk").alias("n"), F.sum("d_t").alias("d")).filter(F.col("d") > 0)
    j = g.join(tot, "t")
    oe = j.groupBy("grp").agg(F.sum(F.col("d_t") - F.col("d") * F.col("at_risk") / F.col("n")).alias("oe")).collect()
    h = j.select("t", F.col("grp").alias("h"), F.col("at_risk").alias("nh"))
    jj = j.join(h, "t")
    coef = F.when(F.col("n") > 1, F.col("d") * (F.col("n") - F.col("d")) / (F.col("n") - 1)).otherwise(F.lit(0.0))
    delta = (F.col("grp") == F.col("h")).cast("double")
    v = jj.groupBy("grp", "h").agg(F.sum(coef * F.col("at_risk") / F.col("n") * (delta - F.col("nh") / F.col("n")))
                                   .alias("v")).collect()
    names = sorted(r["grp"] for r in oe)
    k = len(names)
    keep = names[:-1]
    idx = {nme: i for i, nme in enumerate(keep)}
    vec = np.zeros(len(keep))
    mat = np.zeros((len(keep), len(keep)))
    for r in oe:
        if r["grp"] in idx:
            vec[idx[r["grp"]]] = r["oe"]
    for r in v:
        if r["grp"] in idx and r["h"] in idx:
            mat[idx[r["grp"]], idx[r["h"]]] = r["v"]
    chi2 = float(vec @ np.linalg.solve(mat, vec)) if len(keep) else None
    one = spark.createDataFrame([(k, k - 1, chi2)], "groups int, df int, chi2 double")
    return one.withColumn("p_value", chi2_sf("chi2", F.col("df")))


def payer_lifetimes(payments: DataFrame, users: DataFrame, as_of: dt.date, lapse_days: int = 45) -> DataFrame:
    """Per paying user: days from first to last successful payment, and whether they stopped.

    A user counts as churned (event 1) when the last payment is more than
    ``lapse_days`` before as_of; otherwise the lifetime is censored.
    """
    ok = successful_payments(payments, before=as_of)
    per = ok.groupBy("user_id").agg(F.min("paid_at").alias("_first"), F.max("paid_at").alias("_last"))
    cutoff = dt.datetime(as_of.year, as_of.month, as_of.day) - dt.timedelta(days=lapse_days)
    per = per.select("user_id", F.datediff(F.to_date("_last"), F.to_date("_first")).cast("int").alias("duration"),
                     (F.col("_last") < F.lit(cutoff)).cast("int").alias("event"))
    per = per.join(users.select("user_id", "plan_type"), "user_id", "left")
    return per.withColumn("plan_type", F.coalesce(F.col("plan_type"), F.lit("unknown")))


def payer_survival_curve(lifetimes: DataFrame) -> DataFrame:
    """Kaplan-Meier survival of paying lifetime per plan, at event times only."""
    c = duration_counts(lifetimes, "plan_type", "duration", "event", with_all=False)
    r = risk_table(c)
    upto = Window.partitionBy("grp").orderBy("t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    r = r.withColumn("survival", F.product(1 - F.col("d_t") / F.col("at_risk")).over(upto))
    return r.filter(F.col("d_t") > 0).select(F.col("grp").alias("plan_type"), F.col("t").cast("int"),
                                             F.col("at_risk").cast("long"), F.col("d_t").cast("long").alias("events"),
                                             "survival")
