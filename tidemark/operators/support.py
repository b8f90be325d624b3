"""Does first-contact resolution (FCR) explain client churn?

All functions read the cleaned tables of :mod:`tidemark.operators.cleaning`.
A client is churned when present in the cleaned churn log.  Membership flags
are left joins to the distinct churned ids, which are one row per client.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import floor_days_between
from tidemark.functions.numeric import safe_div
from tidemark.operators import stats
from tidemark.operators.ordering import exact_quantiles

CLOSED = "Closed"


def churn_flag(df: DataFrame, churn: DataFrame, key: str = "client_id", name: str = "churned") -> DataFrame:
    ids = churn.select(key).distinct().withColumn(name, F.lit(1))
    return df.join(ids, key, "left").withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast("int"))


def fcr_flag() -> F.Column:
    """First contact and closed; a missing flag or status counts as not resolved."""
    return F.coalesce((F.col("is_first_contact") == 1) & (F.col("status") == CLOSED), F.lit(False))


def fcr_rate(tickets: DataFrame) -> DataFrame:
    """FCR tickets over closed tickets and over all tickets (one row)."""
    a = tickets.agg(F.count_if(fcr_flag()).alias("fcr"), F.count_if(F.col("status") == CLOSED).alias("closed"),
                    F.count(F.lit(1)).alias("total"))
    return a.select(safe_div("fcr", "closed").alias("fcr_rate_closed"), safe_div("fcr", "total").alias("fcr_rate_all"))


def churn_rate(clients: DataFrame, churn: DataFrame) -> DataFrame:
    """Distinct churned clients over distinct clients (one row)."""
    c = clients.agg(F.countDistinct("client_id").alias("_clients"))
    ch = churn.agg(F.countDistinct("client_id").alias("_churned"))
    return c.withColumn("_k", F.lit(1)).join(ch.withColumn("_k", F.lit(1)), "_k").select(
        safe_div("_churned", "_clients").alias("churn_rate"))


def client_fcr(tickets: DataFrame, clients: DataFrame, churn: DataFrame) -> DataFrame:
    per = tickets.groupBy("client_id").agg(F.count(F.lit(1)).alias("tickets"),
                                           F.count_if(fcr_flag()).alias("fcr_tickets"))
    per = per.withColumn("client_fcr", F.col("fcr_tickets") / F.col("tickets"))
    per = churn_flag(per, churn)
    per = per.join(clients.select("client_id", "segment", "monthly_revenue"), "client_id", "left")
    return per.select(F.col("client_id").cast("long"), F.col("tickets").cast("long"), F.col("fcr_tickets").cast("long"),
                      F.col("client_fcr").cast("double"), "churned", "segment", "monthly_revenue")


def churn_by_fcr_bucket(cf: DataFrame, cut: float = 0.5) -> DataFrame:
    b = cf.withColumn("bucket", F.when(F.col("client_fcr") >= cut, "high").otherwise("low"))
    return b.groupBy("bucket").agg(F.count(F.lit(1)).alias("clients"), F.sum("churned").alias("churned")).select(
        "bucket", F.col("clients").cast("long"), F.col("churned").cast("long"),
        safe_div("churned", "clients").alias("churn_rate"))


def fcr_churn_hypothesis(tickets: DataFrame, clients: DataFrame, churn: DataFrame, cf: DataFrame) -> DataFrame:
    """One verdict row: rates, group means and four tests of "lower FCR, more churn".

    Confirmed only when Welch's p < 0.05 and the point-biserial r is negative.
    """
    rates = fcr_rate(tickets)
    cr = churn_rate(clients, churn)
    means = cf.agg(F.avg(F.when(F.col("churned") == 1, F.col("client_fcr"))).alias("mean_fcr_churned"),
                   F.avg(F.when(F.col("churned") == 0, F.col("client_fcr"))).alias("mean_fcr_retained"),
                   F.avg("tickets").alias("mean_tickets"))
    welch = stats.welch_ttest(cf, "client_fcr", "churned", 1, 0).select("welch_t", "welch_df", "welch_p")
    mw = stats.mann_whitney_u(cf, "client_fcr", "churned", 1, 0).select("mw_u", "mw_p")
    pb = stats.point_biserial(cf, "churned", "client_fcr").select("pb_r", "pb_p")
    tab = stats.contingency_table(cf.withColumn("_high", (F.col("client_fcr") >= 0.5).cast("int")), "churned", "_high")
    chi = stats.chi_square_independence(tab, "churned", "_high").select("chi2", F.col("p_value").alias("chi2_p"))
    out = rates
    for part in (cr, means, welch, mw, pb, chi):
        # every part is a single aggregate row
        out = out.withColumn("_k", F.lit(1)).join(part.withColumn("_k", F.lit(1)), "_k").drop("_k")
    confirmed = F.coalesce((F.col("welch_p") < 0.05) & (F.col("pb_r") < 0), F.lit(False))
    return out.select("fcr_rate_closed", "fcr_rate_all", "churn_rate", "mean_fcr_churned", "mean_fcr_retained",
                      F.col("mean_tickets").cast("double"), "welch_t", "welch_df", "welch_p", "mw_u", "mw_p", "pb_r",
                      "pb_p", "chi2", "chi2_p", confirmed.alias("confirmed"))


def churn_by_segment(clients: DataFrame, churn: DataFrame) -> DataFrame:
    c = churn_flag(clients, churn)
    return c.groupBy("segment").agg(F.count(F.lit(1)).alias("clients"), F.sum("churned").alias("churned"),
                                    F.avg("monthly_revenue").alias("avg_revenue")).select(
        "segment", F.col("clients").cast("long"), F.col("churned").cast("long"), "avg_revenue",
        safe_div("churned", "clients").alias("churn_rate"))


def lost_revenue(clients: DataFrame, churn: DataFrame) -> DataFrame:
    c = churn_flag(clients, churn)
    a = c.agg(F.sum("monthly_revenue").alias("total_revenue"),
              F.sum(F.when(F.col("churned") == 1, F.col("monthly_revenue"))).alias("lost_revenue"))
    return a.select(F.col("total_revenue").cast("double"),
                    F.coalesce(F.col("lost_revenue"), F.lit(0.0)).cast("double").alias("lost_revenue"),
                    safe_div(F.coalesce(F.col("lost_revenue"), F.lit(0.0)), "total_revenue").alias("lost_share"))


def churn_reasons(churn: DataFrame) -> DataFrame:
    return (churn.filter(F.col("reason_code").isNotNull()).groupBy("reason_code")
            .agg(F.count(F.lit(1)).cast("long").alias("clients")))


def fcr_by_segment(tickets: DataFrame, clients: DataFrame) -> DataFrame:
    j = tickets.join(clients.select("client_id", "segment"), "client_id")
    a = j.groupBy("segment").agg(F.count_if(F.col("status") == CLOSED).alias("closed_tickets"),
                                 F.count_if(fcr_flag()).alias("fcr_tickets"))
    return a.select("segment", F.col("closed_tickets").cast("long"), F.col("fcr_tickets").cast("long"),
                    safe_div("fcr_tickets", "closed_tickets").alias("fcr_rate"))


def _peak(df: DataFrame, rate: str, order_col: str) -> DataFrame:
    """Flag the row with the highest rate, ties to the first ``order_col`` (small tables only)."""
    best = Window.partitionBy().orderBy(F.col(rate).desc_nulls_last(), F.col(order_col).asc())
    return df.withColumn("is_peak", F.row_number().over(best) == 1)


def churn_by_revenue_decile(clients: DataFrame, churn: DataFrame, q: int = 10) -> DataFrame:
    """Churn per revenue decile; edges are interpolated quantiles, bins right-closed.

    decile = 1 + number of inner edges strictly below the value, so equal
    revenues always share a decile.  Empty deciles have no row.
    """
    probs = [i / q for i in range(q + 1)]
    edges = exact_quantiles(clients, "monthly_revenue", probs, names=[f"e{i}" for i in range(q + 1)]).drop("n")
    c = churn_flag(clients.filter(F.col("monthly_revenue").isNotNull()), churn)
    # edges is a single aggregate row
    c = c.withColumn("_k", F.lit(1)).join(F.broadcast(edges.withColumn("_k", F.lit(1))), "_k")
    below = sum((F.when(F.col(f"e{i}") < F.col("monthly_revenue"), 1).otherwise(0) for i in range(1, q)), F.lit(0))
    c = c.withColumn("decile", (below + 1).cast("int"))
    a = c.groupBy("decile").agg(F.count(F.lit(1)).alias("clients"), F.sum("churned").alias("churned"),
                                F.avg("monthly_revenue").alias("avg_revenue"))
    a = a.select("decile", F.col("clients").cast("long"), F.col("churned").cast("long"), "avg_revenue",
                 safe_div("churned", "clients").alias("churn_rate"))
    return _peak(a, "churn_rate", "decile")


def revenue_by_churn(clients: DataFrame, churn: DataFrame) -> DataFrame:
    c = churn_flag(clients, churn)
    med = exact_quantiles(c, "monthly_revenue", [0.5], by=["churned"], names=["median"])
    meds = med.agg(F.first(F.when(F.col("churned") == 1, F.col("median")), True).alias("median_churned"),
                   F.first(F.when(F.col("churned") == 0, F.col("median")), True).alias("median_retained"))
    mw = stats.mann_whitney_u(c, "monthly_revenue", "churned", 1, 0)
    j = mw.withColumn("_k", F.lit(1)).join(meds.withColumn("_k", F.lit(1)), "_k", "left")
    return j.select(F.col("n1").alias("n_churned"), F.col("n2").alias("n_retained"), "median_churned",
                    "median_retained", "mw_u", "mw_p")


def _describe_days(days: DataFrame, col: str, early: int) -> DataFrame:
    d = stats.describe_numeric(days, col)
    e = days.agg(F.count_if(F.col(col) < early).alias("early"), F.count(F.lit(1)).alias("_n"))
    empty = days.sparkSession.range(1).select(F.lit(1).alias("_k"))
    j = empty.join(d.withColumn("_k", F.lit(1)), "_k", "left").join(e.withColumn("_k", F.lit(1)), "_k", "left")
    return j.select(F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("n"), "mean", "std",
                    F.col("min").cast("long").alias("min"), "q25", "q50", "q75", F.col("max").cast("long").alias("max"),
                    F.coalesce(F.col("early"), F.lit(0)).cast("long").alias("early"),
                    safe_div("early", "_n").alias("early_share"))


def time_to_churn(churn: DataFrame, clients: DataFrame, early: int = 90) -> DataFrame:
    j = churn.join(clients.select("client_id", "contract_start"), "client_id")
    days = j.select(floor_days_between("churn_date", "contract_start").alias("days")).filter(
        F.col("days").isNotNull() & (F.col("days") >= 0))
    return _describe_days(days, "days", early)


def churn_by_quarter_cohort(clients: DataFrame, churn: DataFrame, min_size: int = 50) -> DataFrame:
    c = churn_flag(clients.filter(F.col("contract_start").isNotNull()), churn)
    c = c.withColumn("quarter", F.date_format("contract_start", "yyyy'Q'Q"))
    a = c.groupBy("quarter").agg(F.count(F.lit(1)).alias("clients"), F.sum("churned").alias("churned"))
    a = a.filter(F.col("clients") >= min_size).select(
        "quarter", F.col("clients").cast("long"), F.col("churned").cast("long"),
        safe_div("churned", "clients").alias("churn_rate"))
    return _peak(a, "churn_rate", "quarter")


def resolution_time_by_churn(tickets: DataFrame, churn: DataFrame) -> DataFrame:
    t = churn_flag(tickets.filter(F.col("resolution_time_filled").isNotNull()), churn)
    g = t.groupBy("churned").agg(F.avg("resolution_time_filled").alias("mean"))
    med = exact_quantiles(t, "resolution_time_filled", [0.5], by=["churned"], names=["median"]).join(g, "churned")
    one = med.agg(*[F.first(F.when(F.col("churned") == v, F.col(m)), True).alias(f"{m}_{lab}")
                    for v, lab in ((1, "churned"), (0, "retained")) for m in ("median", "mean")])
    mw = stats.mann_whitney_u(t, "resolution_time_filled", "churned", 1, 0)
    j = mw.withColumn("_k", F.lit(1)).join(one.withColumn("_k", F.lit(1)), "_k", "left")
    return j.select(F.col("n1").alias("n_churned"), F.col("n2").alias("n_retained"), "median_churned", "mean_churned",
                    "median_retained", "mean_retained", "mw_u", "mw_p")


def status_counts_by_churn(tickets: DataFrame, churn: DataFrame) -> DataFrame:
    t = churn_flag(tickets.filter(F.col("status").isNotNull()), churn)
    return stats.contingency_table(t, "churned", "status")


def status_mix_by_churn(tickets: DataFrame, churn: DataFrame) -> DataFrame:
    tab = status_counts_by_churn(tickets, churn)
    tot = F.sum("observed").over(Window.partitionBy("churned"))
    return tab.select(F.col("churned").cast("int"), "status", F.col("observed").alias("tickets"),
                      (F.col("observed") / tot).alias("share"))


def status_churn_chi_square(tickets: DataFrame, churn: DataFrame) -> DataFrame:
    return stats.chi_square_independence(status_counts_by_churn(tickets, churn), "churned", "status")


def ticket_to_churn_lag(churn: DataFrame, tickets: DataFrame, max_days: int = 365, early: int = 30) -> DataFrame:
    """Days from every ticket to its client's churn (an equi-join on client, one churn row per client)."""
    j = tickets.select("client_id", "created_at").join(churn.select("client_id", "churn_date"), "client_id")
    lag = j.select(floor_days_between("churn_date", "created_at").alias("lag_days")).filter(
        F.col("lag_days").between(0, max_days))
    return _describe_days(lag, "lag_days", early)


def revenue_box_stats(clients: DataFrame, churn: DataFrame) -> DataFrame:
    c = churn_flag(clients, churn)
    return stats.box_stats(c, "monthly_revenue", ["churned"])


def resolution_time_describe(tickets: DataFrame) -> DataFrame:
    t = tickets.filter(F.col("status").isNotNull() & F.col("resolution_time_filled").isNotNull())
    return stats.describe_numeric(t, "resolution_time_filled", ["status"])


def approx_resolution_time_quantiles(tickets: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 90th percentile of resolution time per status.

    ``percentile_approx`` keeps a bounded Greenwald-Khanna summary per group
    and returns observed values; with accuracy 10,000 the rank error is at
    most n / 10,000.
    """
    t = tickets.filter(F.col("status").isNotNull() & F.col("resolution_time_hours").isNotNull())
    qs = F.percentile_approx("resolution_time_hours", [0.25, 0.5, 0.75, 0.9], accuracy)
    a = t.groupBy("status").agg(F.count(F.lit(1)).alias("n"), qs.alias("_q"))
    return a.select("status", F.col("n").cast("long"), *[F.col("_q")[i].alias(n) for i, n in
                                                          enumerate(["q25", "q50", "q75", "q90"])])
