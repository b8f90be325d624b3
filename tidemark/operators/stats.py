"""Statistical tests and summaries computed as Spark aggregations.

Each test reduces the data to a handful of sufficient statistics on Spark
(counts, sums, rank sums) and derives the statistic and p-value from those
aggregated rows only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.distributions import chi2_sf, normal_two_sided_p, t_two_sided_p
from tidemark.operators.ordering import exact_quantiles, global_running_sum


def welch_ttest(df: DataFrame, value: str, group: str, first=1, second=0) -> DataFrame:
    """Welch's unequal-variance t-test of ``value`` between two groups (first minus second).

    One row: n1, n2, m1, m2, welch_t, welch_df, welch_p.
    """
    g1 = F.col(group) == F.lit(first)
    g2 = F.col(group) == F.lit(second)
    v = F.col(value).cast("double")
    a = df.filter(v.isNotNull()).agg(
        F.count(F.when(g1, 1)).alias("n1"), F.count(F.when(g2, 1)).alias("n2"),
        F.avg(F.when(g1, v)).alias("m1"), F.avg(F.when(g2, v)).alias("m2"),
        F.var_samp(F.when(g1, v)).alias("v1"), F.var_samp(F.when(g2, v)).alias("v2"))
    se2 = F.col("v1") / F.col("n1") + F.col("v2") / F.col("n2")
    t = F.try_divide(F.col("m1") - F.col("m2"), F.sqrt(se2))
    dfree = F.try_divide(se2 * se2, F.pow(F.col("v1") / F.col("n1"), 2) / (F.col("n1") - 1)
                         + F.pow(F.col("v2") / F.col("n2"), 2) / (F.col("n2") - 1))
    return a.select("n1", "n2", "m1", "m2", t.alias("welch_t"), dfree.alias("welch_df")).withColumn(
        "welch_p", t_two_sided_p("welch_t", F.col("welch_df")))


def mann_whitney_u(df: DataFrame, value: str, group: str, first=1, second=0) -> DataFrame:
    """Mann-Whitney U of the first group, normal approximation with tie correction.

    Mid-ranks come from a distributed running count over the distinct values,
    so the pooled sample is never sorted in one task.  One row: n1, n2, mw_u,
    mw_p (two-sided, continuity 0.5, capped at 1; NULL if a group is empty).
    """
    v = F.col(value).cast("double")
    sub = df.filter(v.isNotNull() & F.col(group).isin(first, second))
    per = sub.groupBy(v.alias("_v")).agg(
        F.count(F.when(F.col(group) == F.lit(first), 1)).alias("c1"),
        F.count(F.when(F.col(group) == F.lit(second), 1)).alias("c2")).withColumn(
        "c", F.col("c1") + F.col("c2"))
    cum = global_running_sum(per, [F.col("_v")], ["c"])
    mid = F.col("cum_c") - (F.col("c") - 1) / 2.0
    a = cum.agg(F.sum("c1").alias("n1"), F.sum("c2").alias("n2"), F.sum(F.col("c1") * mid).alias("r1"),
                F.sum(F.pow(F.col("c").cast("double"), 3) - F.col("c")).alias("ties"))
    n1, n2 = F.col("n1").cast("double"), F.col("n2").cast("double")
    big_n = n1 + n2
    u = F.col("r1") - n1 * (n1 + 1) / 2
    mu = n1 * n2 / 2
    var = n1 * n2 / 12 * (big_n + 1 - F.try_divide(F.col("ties"), big_n * (big_n - 1)))
    z = F.try_divide(F.abs(u - mu) - 0.5, F.sqrt(var))
    p = F.least(F.lit(1.0), F.when(z <= 0, F.lit(1.0)).otherwise(normal_two_sided_p(z)))
    empty = (F.coalesce(F.col("n1"), F.lit(0)) == 0) | (F.coalesce(F.col("n2"), F.lit(0)) == 0)
    return a.select(
        F.coalesce(F.col("n1"), F.lit(0)).cast("long").alias("n1"),
        F.coalesce(F.col("n2"), F.lit(0)).cast("long").alias("n2"),
        F.when(empty, F.lit(None).cast("double")).otherwise(u).alias("mw_u"),
        F.when(empty | (var <= 0), F.lit(None).cast("double")).otherwise(p).alias("mw_p"))


def point_biserial(df: DataFrame, flag: str, value: str) -> DataFrame:
    """Pearson r of a 0/1 flag with a value, and its t-test p-value (n - 2 df)."""
    x = F.col(flag).cast("double")
    y = F.col(value).cast("double")
    sub = df.filter(x.isNotNull() & y.isNotNull())
    a = sub.agg(F.count(F.lit(1)).alias("n"), F.covar_samp(x, y).alias("cov"),
                F.stddev_samp(x).alias("sx"), F.stddev_samp(y).alias("sy"))
    r = F.try_divide(F.col("cov"), F.col("sx") * F.col("sy"))
    t = F.try_divide(F.col("pb_r") * F.sqrt(F.col("n") - 2), F.sqrt(1 - F.col("pb_r") * F.col("pb_r")))
    return a.select("n", r.alias("pb_r")).withColumn("pb_p", t_two_sided_p(t, F.col("n") - 2))


def contingency_table(df: DataFrame, row: str, col: str) -> DataFrame:
    """Counts for every (row, col) pair of present values, zero cells included; NULL keys dropped."""
    sub = df.filter(F.col(row).isNotNull() & F.col(col).isNotNull())
    counts = sub.groupBy(row, col).agg(F.count(F.lit(1)).alias("observed"))
    rows = counts.select(row).distinct()
    cols = counts.select(col).distinct()
    # both margins hold one row per distinct category value
    grid = rows.withColumn("_k", F.lit(1)).join(cols.withColumn("_k", F.lit(1)), "_k").drop("_k")
    return grid.join(counts, [row, col], "left").withColumn(
        "observed", F.coalesce("observed", F.lit(0)).cast("long"))


def chi_square_independence(table: DataFrame, row: str, col: str) -> DataFrame:
    """Pearson chi-square test on a contingency table (Yates correction when df = 1).

    One row: df, chi2, p_value.
    """
    w_all = Window.partitionBy()
    t = (table.withColumn("_rt", F.sum("observed").over(Window.partitionBy(row)))
         .withColumn("_ct", F.sum("observed").over(Window.partitionBy(col)))
         .withColumn("_n", F.sum("observed").over(w_all))
         .withColumn("_nr", F.size(F.collect_set(row).over(w_all)))
         .withColumn("_nc", F.size(F.collect_set(col).over(w_all))))
    t = t.withColumn("_e", F.col("_rt") * F.col("_ct") / F.col("_n")).withColumn(
        "_df", (F.col("_nr") - 1) * (F.col("_nc") - 1))
    dev = F.abs(F.col("observed") - F.col("_e"))
    corr = F.when(F.col("_df") == 1, F.least(F.lit(0.5), dev)).otherwise(F.lit(0.0))
    t = t.withColumn("_term", F.try_divide(F.pow(dev - corr, 2), F.col("_e")))
    a = t.agg(F.first("_df").alias("df"), F.sum("_term").alias("chi2"))
    return a.select(F.col("df").cast("int"), F.col("chi2").cast("double"),
                    F.when(F.col("df") <= 0, F.lit(1.0)).otherwise(chi2_sf("chi2", F.col("df"))).alias("p_value"))


def describe_numeric(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """n, mean, sample std, min, interpolated quartiles and max per group."""
    v = F.col(value).cast("double")
    clean = df.filter(v.isNotNull())
    basic = clean.groupBy(*by).agg(
        F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"), F.min(v).alias("min"), F.max(v).alias("max"))
    q = exact_quantiles(clean, value, [0.25, 0.5, 0.75], by=by, names=["q25", "q50", "q75"])
    out = q.join(basic, list(by)) if by else q.withColumn("_k", F.lit(1)).join(
        basic.withColumn("_k", F.lit(1)), "_k").drop("_k")
    return out.select(*by, F.col("n").cast("long"), "mean", F.when(F.col("n") > 1, F.col("std")).alias("std"),
                      "min", "q25", "q50", "q75", "max")


def histogram(df: DataFrame, value: str, by: Sequence[str], bins: int = 30) -> DataFrame:
    """Equal-width bins over each group's own range, every bin reported.

    A zero range is widened by 0.5 on both sides; the last bin is closed.
    """
    v = F.col(value).cast("double")
    clean = df.filter(v.isNotNull()).select(*by, v.alias("_v"))
    rng = clean.groupBy(*by).agg(F.min("_v").alias("_lo0"), F.max("_v").alias("_hi0"), F.count(F.lit(1)).alias("_n"))
    rng = (rng.withColumn("_lo", F.when(F.col("_lo0") == F.col("_hi0"), F.col("_lo0") - 0.5).otherwise(F.col("_lo0")))
           .withColumn("_hi", F.when(F.col("_lo0") == F.col("_hi0"), F.col("_hi0") + 0.5).otherwise(F.col("_hi0")))
           .withColumn("_w", (F.col("_hi") - F.col("_lo")) / bins))
    binned = clean.join(rng.select(*by, "_lo", "_w"), list(by)).withColumn(
        "bin", F.least(F.floor((F.col("_v") - F.col("_lo")) / F.col("_w")).cast("int") + 1, F.lit(bins)))
    counts = binned.groupBy(*by, "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = rng.select(*by, "_lo", "_w", "_n", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counts, [*by, "bin"], "left")
    cnt = F.coalesce("count", F.lit(0)).cast("long")
    return out.select(*by, F.col("bin").cast("int"),
                      (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("bin_low"),
                      (F.col("_lo") + F.col("bin") * F.col("_w")).alias("bin_high"),
                      cnt.alias("count"), (cnt / (F.col("_n") * F.col("_w"))).alias("density"))


def box_stats(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Quartiles, whiskers at the furthest points within 1.5 IQR, and the outlier count."""
    v = F.col(value).cast("double")
    clean = df.filter(v.isNotNull()).select(*by, v.alias("_v"))
    q = exact_quantiles(clean, "_v", [0.25, 0.5, 0.75], by=by, names=["q1", "median", "q3"])
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    j = clean.join(q.select(*by, "q1", "q3", "iqr"), list(by))
    lo_f = F.col("q1") - 1.5 * F.col("iqr")
    hi_f = F.col("q3") + 1.5 * F.col("iqr")
    # a value below the low whisker is exactly a value below the low fence (and likewise
    # above), so whiskers and outliers come from one pass
    w = j.groupBy(*by).agg(
        F.min(F.when(F.col("_v") >= lo_f, F.col("_v"))).alias("whisker_low"),
        F.max(F.when(F.col("_v") <= hi_f, F.col("_v"))).alias("whisker_high"),
        F.count(F.when((F.col("_v") < lo_f) | (F.col("_v") > hi_f), 1)).alias("outliers"))
    return (q.join(w, list(by))
            .select(*by, F.col("n").cast("long"), "q1", "median", "q3", "iqr", "whisker_low", "whisker_high",
                    F.col("outliers").cast("long")))
