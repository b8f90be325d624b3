"""A/B test readouts for many experiments at once.

Every statistic is reduced to per (experiment, arm) counts and sums on Spark
first; one experiment may hold almost half of all assignments, and keyed
partial aggregation handles that without a hot task.  Tests then work on one
row per experiment.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.distributions import chi2_sf, normal_two_sided_p
from tidemark.functions.numeric import pct_of_counts
from tidemark.functions.text import strip_ws
from tidemark.operators import stats
from tidemark.operators.funnel import KEY_FEATURE, ONBOARDING
from tidemark.operators.payments import current_payments

ARMS = ("control", "treatment")
# Normal quantiles used by the power calculation: z(0.975) and z(0.80).
Z_ALPHA_HALF = 1.959964
Z_POWER = 0.841621
# Normal quantile of the two-sided 95% interval of the uplift.
Z_INTERVAL = 1.96
GUARDRAIL_METRICS = ("onboarding_dropout", "onboarding_time_sec")


def clean_assignments(assignments: DataFrame) -> DataFrame:
    """One row per (experiment, user) in exactly one arm.

    Rows with an arm other than 'control' or 'treatment' are ignored; a user
    seen in both arms of an experiment is dropped; otherwise the earliest
    assignment is kept (then the lowest activated_7d, then the lowest
    onboarding time).
    """
    a = assignments.filter(F.col("arm").isin(*ARMS))
    rest = ["arm", "assigned_at", "activated_7d", "activation_delay", "onboarding_dropout", "onboarding_time_sec"]
    g = a.groupBy("experiment_id", "user_id").agg(
        F.min("arm").alias("_a0"), F.max("arm").alias("_a1"),
        F.min_by(F.struct(*rest), F.struct("assigned_at", "activated_7d", F.isnull("onboarding_time_sec"), "onboarding_time_sec")).alias("_b"))
    return g.filter(F.col("_a0") == F.col("_a1")).select(
        "experiment_id", "user_id", *[F.col(f"_b.{c}").alias(c) for c in rest])


def _as_pct(c: str):
    """Rate rounded half to even to 4 decimals, shown as a percent."""
    return F.bround(F.bround(F.col(c), 4) * 100, 2)


def ab_summary(assigned: DataFrame) -> DataFrame:
    """Per experiment and arm: users, activations, rates (percent, 2 dp) and mean onboarding time."""
    g = assigned.groupBy("experiment_id", "arm").agg(
        F.count(F.lit(1)).alias("users"), F.sum("activated_7d").alias("activated"),
        F.avg("activated_7d").alias("_rate"), F.avg("onboarding_dropout").alias("_drop"),
        F.avg("onboarding_time_sec").alias("_sec"))
    return g.select("experiment_id", "arm", F.col("users").cast("long"), F.col("activated").cast("long"),
                    _as_pct("_rate").alias("activation_rate_pct"), _as_pct("_drop").alias("dropout_rate_pct"),
                    F.bround("_sec", 4).alias("avg_onboarding_sec"))


def arm_counts(assigned: DataFrame) -> DataFrame:
    """Per experiment with both arms: nc, nt, xc, xt."""
    c = F.col("arm") == "control"
    t = F.col("arm") == "treatment"
    g = assigned.groupBy("experiment_id").agg(
        F.count_if(c).alias("nc"), F.count_if(t).alias("nt"),
        F.sum(F.when(c, F.col("activated_7d"))).alias("xc"), F.sum(F.when(t, F.col("activated_7d"))).alias("xt"))
    return g.filter((F.col("nc") > 0) & (F.col("nt") > 0))


def ab_test_readout(assigned: DataFrame, experiments: DataFrame) -> DataFrame:
    """SRM check, MDE, pooled two-proportion z-test and business impact per experiment."""
    k = arm_counts(assigned).join(experiments, "experiment_id")
    nc, nt = F.col("nc").cast("double"), F.col("nt").cast("double")
    pc, pt = F.col("xc") / nc, F.col("xt") / nt
    k = k.withColumns({"control_rate": pc, "treatment_rate": pt})
    k = k.withColumn("abs_uplift", F.col("treatment_rate") - F.col("control_rate"))
    pool = (F.col("xc") + F.col("xt")) / (nc + nt)
    k = k.withColumn("z_stat", F.try_divide(F.col("abs_uplift"), F.sqrt(pool * (1 - pool) * (1 / nc + 1 / nt))))
    se = F.sqrt(F.col("control_rate") * (1 - F.col("control_rate")) / nc
                + F.col("treatment_rate") * (1 - F.col("treatment_rate")) / nt)
    share = F.col("planned_treatment_share")
    e_t, e_c = (nc + nt) * share, (nc + nt) * (1 - share)
    srm = F.try_divide(F.pow(nt - e_t, 2), e_t) + F.try_divide(F.pow(nc - e_c, 2), e_c)
    b = F.col("baseline_rate")
    mde = (Z_ALPHA_HALF + Z_POWER) * F.sqrt(2 * b * (1 - b) / F.least(nc, nt))
    k = k.withColumns({
        "rel_uplift": F.try_divide(F.col("abs_uplift"), F.col("control_rate")),
        "p_value": normal_two_sided_p("z_stat"),
        "ci_low": F.col("abs_uplift") - Z_INTERVAL * se, "ci_high": F.col("abs_uplift") + Z_INTERVAL * se,
        "srm_chi2": srm, "mde": mde})
    k = k.withColumns({"srm_p": chi2_sf("srm_chi2", 1),
                       "extra_activations": F.col("monthly_users") * F.col("abs_uplift")})
    k = k.withColumn("extra_revenue_month", F.col("extra_activations") * F.col("ltv"))
    return k.select(
        "experiment_id", F.col("nc").cast("long").alias("control_users"), F.col("nt").cast("long").alias("treatment_users"),
        "control_rate", "treatment_rate", "abs_uplift", "rel_uplift", "z_stat", "p_value", "ci_low", "ci_high",
        (F.col("p_value") < 0.05).alias("significant"), "srm_chi2", "srm_p", (F.col("srm_p") <= 0.05).alias("srm_mismatch"),
        "mde", (F.col("expected_effect") >= F.col("mde")).alias("powered"), "extra_activations",
        "extra_revenue_month", (F.col("extra_revenue_month") * 12).alias("extra_revenue_year"))


def with_holm(tests: DataFrame, by: str) -> DataFrame:
    """Add p_holm: Holm's stepwise correction of ``p_value`` over the tests of each ``by`` that have one."""
    own = Window.partitionBy(by)
    rising = own.orderBy(F.col("p_value").asc_nulls_last())
    left = F.count("p_value").over(own) - F.row_number().over(rising) + 1
    upto = rising.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    largest = F.max(F.col("_left") * F.col("p_value")).over(upto)
    return tests.withColumn("_left", left).withColumn("p_holm", F.when(F.col("p_value").isNotNull(), F.least(F.lit(1.0), largest))).drop("_left")


def ab_segment_readout(assigned: DataFrame, users: DataFrame) -> DataFrame:
    """Two-proportion z-test of activation per experiment and country, corrected for testing many countries.

    Countries differ neither by case nor by outer white space; users without
    one, or missing from ``users``, are 'unknown'.  Countries with users in one
    arm only are left out.
    """
    country = F.lower(strip_ws("country"))
    known = users.select("user_id", F.when(country != "", country).alias("country"))
    placed = assigned.join(known, "user_id", "left").withColumn("country", F.coalesce("country", F.lit("unknown")))
    control = F.col("arm") == "control"
    k = placed.groupBy("experiment_id", "country").agg(
        F.count_if(control).alias("control_users"), F.count_if(~control).alias("treatment_users"),
        F.sum(F.when(control, F.col("activated_7d"))).alias("_xc"), F.sum(F.when(~control, F.col("activated_7d"))).alias("_xt"))
    k = k.filter((F.col("control_users") > 0) & (F.col("treatment_users") > 0))
    k = k.withColumns({"control_rate": F.col("_xc") / F.col("control_users"), "treatment_rate": F.col("_xt") / F.col("treatment_users")})
    pool = (F.col("_xc") + F.col("_xt")) / (F.col("control_users") + F.col("treatment_users"))
    error = F.sqrt(pool * (1 - pool) * (1 / F.col("control_users") + 1 / F.col("treatment_users")))
    k = k.withColumn("abs_uplift", F.col("treatment_rate") - F.col("control_rate"))
    k = k.withColumn("z_stat", F.try_divide(F.col("abs_uplift"), error)).withColumn("p_value", normal_two_sided_p("z_stat"))
    # from here on there is one row per experiment and country
    return with_holm(k, "experiment_id").select("experiment_id", "country", "control_users", "treatment_users", "control_rate", "treatment_rate", "abs_uplift", "z_stat",
                    "p_value", "p_holm", F.coalesce(F.col("p_holm") < 0.05, F.lit(False)).alias("significant"))


def ab_rollout_decision(assigned: DataFrame, experiments: DataFrame, outcome: str = "activated_7d", alpha: float = 0.05,
                        power: float = 0.8) -> DataFrame:
    """Whether to 'scale' each treatment, 'stop', 'extend' the test or 'investigate' its sample ratio.

    ``outcome`` is a 0/1 column of the assignments.  A treatment that raises a
    guardrail metric is not scaled.
    """
    readout = ab_test_readout(assigned.withColumn("activated_7d", F.col(outcome)), experiments)
    z = NormalDist().inv_cdf(1 - alpha / 2) + NormalDist().inv_cdf(power)
    risen = ab_guardrails(assigned).groupBy("experiment_id").agg(F.coalesce(F.max(F.col("direction") == "up"), F.lit(False)).alias("_risen"))
    plan = experiments.select("experiment_id", "baseline_rate", "expected_effect")
    b = F.col("baseline_rate")
    k = readout.drop("mde", "powered").join(plan, "experiment_id").join(risen, "experiment_id")
    k = k.withColumn("mde", z * F.sqrt(2 * b * (1 - b) / F.least("control_users", "treatment_users")))
    k = k.withColumns({"powered": F.col("expected_effect") >= F.col("mde"), "guardrails_ok": ~F.col("_risen")})
    proven = F.coalesce(F.col("p_value") < alpha, F.lit(False))
    decision = (F.when(F.col("srm_mismatch"), "investigate").when(proven & (F.col("abs_uplift") > 0) & F.col("guardrails_ok"), "scale")
                .when(~F.col("powered") & ~proven, "extend").otherwise("stop"))
    return k.select("experiment_id", "abs_uplift", "p_value", "mde", "powered", "srm_mismatch", "guardrails_ok", decision.alias("decision"))


def ab_daily_rate(assigned: DataFrame, experiments: DataFrame) -> DataFrame:
    """Activation rate per arm and day since the experiment start (not cumulative)."""
    # reduce to one row per (experiment, arm, date) before meeting the experiment table
    daily = assigned.groupBy("experiment_id", "arm", F.to_date("assigned_at").alias("_d")).agg(
        F.count(F.lit(1)).alias("users"), F.sum("activated_7d").alias("_x"), F.count("activated_7d").alias("_n"))
    j = daily.join(experiments.select("experiment_id", "started_at"), "experiment_id")
    day = F.datediff(F.col("_d"), F.to_date("started_at")).cast("int")
    return j.select("experiment_id", "arm", day.alias("day"), F.col("users").cast("long"),
                    F.try_divide(F.col("_x").cast("double"), F.col("_n")).alias("activation_rate"))


def ab_guardrails(assigned: DataFrame, metrics=GUARDRAIL_METRICS) -> DataFrame:
    """Control and treatment means of guardrail metrics with the direction of change."""
    both = arm_counts(assigned).select("experiment_id")
    long = assigned.join(both, "experiment_id", "left_semi").unpivot(
        ["experiment_id", "arm"], [F.col(m).cast("double").alias(m) for m in metrics], "metric", "value")
    g = long.groupBy("experiment_id", "metric").agg(
        F.avg(F.when(F.col("arm") == "control", F.col("value"))).alias("control_mean"),
        F.avg(F.when(F.col("arm") == "treatment", F.col("value"))).alias("treatment_mean"))
    change = F.col("treatment_mean") - F.col("control_mean")
    direction = (F.when(change > 0, "up").when(change < 0, "down").when(change == 0, "flat"))
    return g.select("experiment_id", "metric", "control_mean", "treatment_mean", change.alias("change"),
                    direction.alias("direction"))


def onboarding_time_histogram(assigned: DataFrame, bins: int = 30) -> DataFrame:
    return stats.histogram(assigned, "onboarding_time_sec", ["experiment_id", "arm"], bins)


def ab_funnel_by_arm(assigned: DataFrame, events: DataFrame, payments: DataFrame) -> DataFrame:
    """Onboarding, key-feature and payment reach of each arm, counting only rows after assignment.

    "Any event at or after assigned_at" equals "the latest event is at or after
    assigned_at", so events and payments are first reduced to their latest
    time per user and only then joined to the assignments.
    """
    ev = (events.filter(F.col("user_id").isNotNull() & F.col("event_type").isin(ONBOARDING, KEY_FEATURE))
          .groupBy("user_id").agg(
              F.max(F.when(F.col("event_type") == ONBOARDING, F.col("created_at"))).alias("_onb"),
              F.max(F.when(F.col("event_type") == KEY_FEATURE, F.col("created_at"))).alias("_feat")))
    pay = (current_payments(payments).filter(F.col("status") == "success")
           .groupBy("user_id").agg(F.max("paid_at").alias("_paid")))
    j = assigned.select("experiment_id", "user_id", "arm", "assigned_at").join(ev, "user_id", "left").join(
        pay, "user_id", "left")
    def flag(c: str):
        return F.coalesce(F.col(c) >= F.col("assigned_at"), F.lit(False)).cast("int")

    g = j.groupBy("experiment_id", "arm").agg(
        F.count(F.lit(1)).alias("n_users"), F.sum(flag("_onb")).alias("_o"), F.sum(flag("_feat")).alias("_f"),
        F.sum(flag("_paid")).alias("_p"))
    return g.select("experiment_id", "arm", F.col("n_users").cast("long"),
                    pct_of_counts("_o", "n_users").alias("onboarding_pct"),
                    pct_of_counts("_f", "n_users").alias("feature_pct"),
                    pct_of_counts("_p", "n_users").alias("paid_pct"))


def _binomial_pmf(n: int, p: float) -> tuple[int, np.ndarray]:
    """Start index and pmf values of Binomial(n, p) over its non-negligible support."""
    if p <= 0.0 or p >= 1.0 or n == 0:
        k = 0 if p <= 0.0 else n
        return k, np.array([1.0])
    sd = math.sqrt(n * p * (1 - p))
    lo = max(0, int(math.floor(n * p - 12 * sd - 2)))
    hi = min(n, int(math.ceil(n * p + 12 * sd + 2)))
    ks = np.arange(lo, hi + 1, dtype=np.float64)
    lg = np.vectorize(math.lgamma)
    logpmf = lg(n + 1.0) - lg(ks + 1.0) - lg(n - ks + 1.0) + ks * math.log(p) + (n - ks) * math.log1p(-p)
    pmf = np.exp(logpmf)
    return lo, pmf / pmf.sum()


def bootstrap_difference(nc: int, xc: int, nt: int, xt: int, probs=(0.025, 0.975)):
    """Percentiles and P(diff <= 0) of the bootstrap distribution of a difference in rates.

    Resampling n 0/1 outcomes with replacement gives a sum distributed
    Binomial(n, observed rate), so the distribution of the treatment minus
    control mean over bootstrap replicates is that of Bt / nt - Bc / nc with
    independent binomials.  This returns its exact quantiles (the limit of
    ever more replicates) instead of a Monte Carlo estimate.
    """
    lo_c, pmf_c = _binomial_pmf(nc, xc / nc)
    lo_t, pmf_t = _binomial_pmf(nt, xt / nt)
    cdf_t = np.cumsum(pmf_t)
    c_vals = (lo_c + np.arange(len(pmf_c))) / nc

    def cdf(d: float) -> float:
        k = np.floor(nt * (d + c_vals) + 1e-9).astype(np.int64) - lo_t
        ft = np.where(k < 0, 0.0, cdf_t[np.clip(k, 0, len(cdf_t) - 1)])
        return float(np.dot(pmf_c, ft))

    out = []
    for q in probs:
        a, b = -1.0 - 1e-9, 1.0 + 1e-9
        for _ in range(80):
            m = (a + b) / 2
            if cdf(m) >= q:
                b = m
            else:
                a = m
        out.append(b)
    return out, min(1.0, cdf(0.0))


def bootstrap_replicates(nc: int, xc: int, nt: int, xt: int, n_boot: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Successes of ``n_boot`` resamples of the control and of the treatment arm.

    Each is drawn from Binomial(n, observed rate) by its inverse.  The draws are
    stratified: the pairs of uniform numbers are spread evenly over the unit
    square and shifted by the seed, which steadies the shares taken from them.
    """
    shift_c, shift_t = np.random.default_rng(seed).random(2)
    i = np.arange(n_boot)
    drawn = []
    for n, x, u in ((nc, xc, (i * (5 ** 0.5 - 1) / 2 + shift_c) % 1.0), (nt, xt, (i + shift_t) / n_boot)):
        low, pmf = _binomial_pmf(n, x / n)
        upto = np.cumsum(pmf)
        drawn.append(low + np.minimum(np.searchsorted(upto / upto[-1], u), len(pmf) - 1))
    return drawn[0], drawn[1]


def ab_bootstrap(assigned: DataFrame, n_boot: int = 10000, seed: int = 42) -> DataFrame:
    """Bootstrap interval and one-sided p for the treatment-minus-control activation rate.

    Counts per arm are aggregated on Spark; the replicates of each experiment
    are then drawn in a grouped pandas function over its two count rows.
    """
    counts = arm_counts(assigned)

    def one(pdf: pd.DataFrame) -> pd.DataFrame:
        r = pdf.iloc[0]
        nc, nt, xc, xt = int(r.nc), int(r.nt), int(r.xc), int(r.xt)
        control, treatment = bootstrap_replicates(nc, xc, nt, xt, n_boot, seed + int(r.experiment_id))
        lo, hi = np.quantile(treatment / nt - control / nc, (0.025, 0.975))
        p = float(np.mean(treatment * nc <= control * nt))
        return pd.DataFrame({"experiment_id": [int(r.experiment_id)], "observed_diff": [xt / nt - xc / nc],
                             "ci_low": [lo], "ci_high": [hi], "p_one_sided": [p], "n_boot": [n_boot]})

    schema = "experiment_id long, observed_diff double, ci_low double, ci_high double, p_one_sided double, n_boot int"
    return counts.groupBy("experiment_id").applyInPandas(one, schema)
