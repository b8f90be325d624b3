"""Ridge-penalised Cox proportional-hazards regression with Efron ties, on Spark.

Each Newton step is one distributed pass: rows are reduced to risk-set sums
per distinct duration (sum of w, w x, w x x' with w = exp(x . beta), for all
rows and for event rows), reverse running sums over that small per-time table
give the risk sets, and the Efron terms for l = 0..d-1 tied events are
generated and summed on Spark as (time, l) rows, in chunks, so a time holding
a large share of all events is still spread over many tasks.  Only the
p-vector gradient and p x p information matrix reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.distributions import chi2_sf, normal_two_sided_p
from tidemark.operators.ordering import global_running_sum
from tidemark.session import shuffle_partitions

COVARIATES = ("plan_encoded", "logins_per_week", "support_tickets", "nps_score", "account_age")
PENALIZER = 0.01
Z_95 = 1.959964
PREDICT_TIMES = (30, 90, 180, 365)
_CHUNK = 1 << 20


@dataclass
class CoxFit:
    covariates: tuple
    means: np.ndarray
    sds: np.ndarray
    beta_std: np.ndarray
    info_std: np.ndarray          # negative Hessian of the penalised objective, standardised scale
    n: int
    events: int
    loglik: float                 # Efron partial log-likelihood at the optimum, no penalty
    loglik_null: float
    baseline: DataFrame           # t, events, risk_sum, cumulative baseline hazard
    data: DataFrame               # standardised rows used in the fit

    @property
    def coef(self) -> np.ndarray:
        return self.beta_std / self.sds

    @property
    def cov_orig(self) -> np.ndarray:
        inv = np.linalg.inv(self.info_std)
        return inv / np.outer(self.sds, self.sds)


def _pairs(p: int):
    return [(j, k) for j in range(p) for k in range(j, p)]


def standardise(df: DataFrame, covariates=COVARIATES, duration: str = "duration", event: str = "event"):
    """Drop rows with a NULL covariate; centre and scale by the mean and sample deviation."""
    clean = df.dropna(subset=list(covariates))
    st = clean.agg(F.count(F.lit(1)).alias("_n"), *[F.avg(c).alias(f"m{i}") for i, c in enumerate(covariates)],
                   *[F.stddev_samp(c).alias(f"s{i}") for i, c in enumerate(covariates)]).first()
    p = len(covariates)
    means = np.array([float(st[f"m{i}"]) for i in range(p)])
    sds = np.array([float(st[f"s{i}"]) if st[f"s{i}"] else 1.0 for i in range(p)])
    z = clean.select(*[c for c in clean.columns if c not in covariates], *covariates,
                     *[((F.col(c) - means[i]) / sds[i]).alias(f"z{i}") for i, c in enumerate(covariates)],
                     F.col(duration).cast("int").alias("_t"), F.col(event).cast("int").alias("_e"))
    return z, means, sds, int(st["_n"])


def _per_time(z: DataFrame, beta: np.ndarray) -> DataFrame:
    p = len(beta)
    xb = sum((F.col(f"z{i}") * float(beta[i]) for i in range(p)), F.lit(0.0))
    rows = z.select("_t", "_e", *[f"z{i}" for i in range(p)], xb.alias("_xb")).withColumn("_w", F.exp("_xb"))
    ev = F.col("_e") == 1
    aggs = [F.count_if(ev).alias("d"), F.count(F.lit(1)).alias("n_t"), F.sum("_w").alias("S0"),
            F.sum(F.when(ev, F.col("_w")).otherwise(0.0)).alias("D0"),
            F.sum(F.when(ev, F.col("_xb")).otherwise(0.0)).alias("XB")]
    for j in range(p):
        aggs += [F.sum(F.col("_w") * F.col(f"z{j}")).alias(f"S1_{j}"),
                 F.sum(F.when(ev, F.col("_w") * F.col(f"z{j}")).otherwise(0.0)).alias(f"D1_{j}"),
                 F.sum(F.when(ev, F.col(f"z{j}")).otherwise(0.0)).alias(f"X1_{j}")]
    for j, k in _pairs(p):
        prod = F.col("_w") * F.col(f"z{j}") * F.col(f"z{k}")
        aggs += [F.sum(prod).alias(f"S2_{j}_{k}"), F.sum(F.when(ev, prod).otherwise(0.0)).alias(f"D2_{j}_{k}")]
    pt = rows.groupBy("_t").agg(*aggs)
    # one row per distinct duration: a small table, so an ordered window is cheap
    later = Window.orderBy(F.col("_t").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cols = ["S0"] + [f"S1_{j}" for j in range(p)] + [f"S2_{j}_{k}" for j, k in _pairs(p)]
    for c in cols:
        pt = pt.withColumn("R" + c[1:], F.sum(c).over(later))
    return pt


def _efron_terms(spark: SparkSession, pt: DataFrame, p: int) -> dict:
    """Sum the Efron log-likelihood, gradient and information terms on Spark."""
    ev = pt.filter(F.col("d") > 0)
    chunks = ev.withColumn("_c", F.explode(F.sequence(F.lit(0), F.floor((F.col("d") - 1) / _CHUNK).cast("int"))))
    chunks = chunks.repartition(shuffle_partitions(spark), "_t", "_c")
    lo = F.col("_c") * _CHUNK
    hi = F.least((F.col("_c") + 1) * _CHUNK, F.col("d")) - 1
    lrows = chunks.withColumn("_l", F.explode(F.sequence(lo.cast("int"), hi.cast("int"))))
    phi = F.col("_l") / F.col("d")
    a0 = F.col("R0") - phi * F.col("D0")
    a1 = [F.col(f"R1_{j}") - phi * F.col(f"D1_{j}") for j in range(p)]
    first = (F.col("_l") == 0).cast("double")
    aggs = [F.sum(F.log(a0)).alias("logA"), F.sum(first * F.col("XB")).alias("XB"),
            F.sum(first * F.col("d")).alias("events")]
    for j in range(p):
        aggs += [F.sum(a1[j] / a0).alias(f"g{j}"), F.sum(first * F.col(f"X1_{j}")).alias(f"x{j}")]
    for j, k in _pairs(p):
        a2 = F.col(f"R2_{j}_{k}") - phi * F.col(f"D2_{j}_{k}")
        aggs.append(F.sum(a2 / a0 - a1[j] * a1[k] / (a0 * a0)).alias(f"h{j}_{k}"))
    r = lrows.agg(*aggs).first()
    ll = float(r["XB"]) - float(r["logA"])
    grad = np.array([float(r[f"x{j}"]) - float(r[f"g{j}"]) for j in range(p)])
    info = np.zeros((p, p))
    for j, k in _pairs(p):
        info[j, k] = info[k, j] = float(r[f"h{j}_{k}"])
    return {"ll": ll, "grad": grad, "info": info, "events": int(r["events"])}


def cox_fit(df: DataFrame, covariates=COVARIATES, penalizer: float = PENALIZER, duration: str = "duration",
            event: str = "event", max_iter: int = 50, tol: float = 1e-9) -> CoxFit:
    """Newton-Raphson with step halving on the penalised Efron partial likelihood."""
    spark = df.sparkSession
    z, means, sds, n = standardise(df, covariates, duration, event)
    z = z.persist()
    p = len(covariates)
    beta = np.zeros(p)

    def evaluate(b):
        t = _efron_terms(spark, _per_time(z, b), p)
        t["pll"] = t["ll"] - n * penalizer / 2 * float(b @ b)
        t["pgrad"] = t["grad"] - n * penalizer * b
        t["pinfo"] = t["info"] + n * penalizer * np.eye(p)
        return t

    cur = evaluate(beta)
    null_ll = cur["ll"]
    for _ in range(max_iter):
        step = np.linalg.solve(cur["pinfo"], cur["pgrad"])
        scale = 1.0
        while True:
            cand = beta + scale * step
            nxt = evaluate(cand)
            if nxt["pll"] >= cur["pll"] - 1e-12 or scale < 1e-6:
                break
            scale /= 2
        done = abs(nxt["pll"] - cur["pll"]) < tol * (1 + abs(cur["pll"]))
        beta, cur = cand, nxt
        if done:
            break
    pt = _per_time(z, beta).select("_t", "d", "R0")
    later_or_now = Window.orderBy("_t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    base = pt.withColumn("cumulative_hazard", F.sum(F.col("d") / F.col("R0")).over(later_or_now)).select(
        F.col("_t").alias("t"), F.col("d").cast("long").alias("events"), F.col("R0").alias("risk_sum"),
        "cumulative_hazard")
    return CoxFit(tuple(covariates), means, sds, beta, cur["pinfo"], n, cur["events"], cur["ll"], null_ll, base, z)


def hazard_ratios(fit: CoxFit, spark: SparkSession) -> DataFrame:
    """Per covariate: coefficient, error, hazard ratio with 95% interval, z, p and direction."""
    se = np.sqrt(np.diag(fit.cov_orig))
    rows = [(c, float(b), float(s)) for c, b, s in zip(fit.covariates, fit.coef, se)]
    df = spark.createDataFrame(rows, "covariate string, coef double, se double")
    df = df.withColumns({"hazard_ratio": F.exp("coef"), "hr_lower": F.exp(F.col("coef") - Z_95 * F.col("se")),
                         "hr_upper": F.exp(F.col("coef") + Z_95 * F.col("se")), "z": F.col("coef") / F.col("se")})
    df = df.withColumn("p_value", normal_two_sided_p("z"))
    return df.select("covariate", "coef", "se", "hazard_ratio", "hr_lower", "hr_upper", "z", "p_value",
                     (F.col("p_value") < 0.05).alias("significant"),
                     F.when(F.col("coef") > 0, "raises risk").otherwise("lowers risk").alias("effect"))


def coefficient_table(fit: CoxFit, spark: SparkSession) -> DataFrame:
    rows = [(c, float(b), float(bs), float(m), float(s)) for c, b, bs, m, s in
            zip(fit.covariates, fit.coef, fit.beta_std, fit.means, fit.sds)]
    return spark.createDataFrame(rows, "covariate string, coef double, coef_standardised double, mean double, sd double")


def linear_scores(fit: CoxFit) -> DataFrame:
    """(x - mean) . beta in original units, which equals z . beta on the standardised scale."""
    xb = sum((F.col(f"z{i}") * float(fit.beta_std[i]) for i in range(len(fit.covariates))), F.lit(0.0))
    return fit.data.withColumn("_score", xb)


def concordance(scored: DataFrame, score: str = "_score", duration: str = "_t", event: str = "_e") -> DataFrame:
    """Harrell's concordance without forming pairs.

    Key k = 2 * duration + (1 - event): a pair (i, j) is comparable when i
    has the event and k_i < k_j.  Keys get a dense rank r; each comparable
    pair is counted once, at the highest bit where r_i and r_j differ, inside
    the group of rows sharing the higher bits.  Per (bit, group, score) the
    counts are summed, and a running count over ascending score gives, for
    each left-half event, the right-half rows scoring lower.  Work is rows x
    log2(number of keys).
    """
    key = F.col(duration) * 2 + (1 - F.col(event))
    keyed = scored.select(key.alias("_k"), F.col(event).alias("_ev"), F.col(score).alias("_s"))
    keys = keyed.select("_k").distinct()
    n_keys = keys.count()
    bits = max(1, int(np.ceil(np.log2(max(n_keys, 2)))))
    ranks = keys.withColumn("_r", F.dense_rank().over(Window.orderBy("_k")) - 1)  # one row per distinct key
    r = keyed.join(F.broadcast(ranks), "_k")
    exploded = r.withColumn("_b", F.explode(F.sequence(F.lit(0), F.lit(bits - 1))))
    exploded = exploded.withColumn("_g", F.expr("shiftright(_r, _b + 1)")).withColumn(
        "_bit", F.expr("shiftright(_r, _b) & 1"))
    per = exploded.groupBy("_b", "_g", "_s").agg(
        F.count_if((F.col("_bit") == 0) & (F.col("_ev") == 1)).alias("left_ev"),
        F.count_if(F.col("_bit") == 1).alias("right"))
    cum = global_running_sum(per, [F.col("_b"), F.col("_g"), F.col("_s")], ["right"], by=["_b", "_g"])
    agg = cum.agg(F.sum(F.col("left_ev") * (F.col("cum_right") - F.col("right"))).alias("conc"),
                  F.sum(F.col("left_ev") * F.col("right")).alias("ties"))
    per_key = keyed.groupBy("_k").agg(F.count(F.lit(1)).alias("n"), F.sum("_ev").alias("e"))
    # per_key has one row per distinct key
    after = Window.orderBy(F.col("_k").desc()).rowsBetween(Window.unboundedPreceding, -1)
    comp = per_key.withColumn("_later", F.coalesce(F.sum("n").over(after), F.lit(0))).agg(
        F.sum(F.col("e") * F.col("_later")).alias("comparable"))
    j = agg.withColumn("_x", F.lit(1)).join(comp.withColumn("_x", F.lit(1)), "_x")
    return j.select(F.try_divide(F.col("conc") + 0.5 * F.col("ties"), F.col("comparable").cast("double"))
                    .alias("concordance"))


def fit_metrics(fit: CoxFit) -> DataFrame:
    spark = fit.data.sparkSession
    p = len(fit.covariates)
    c = concordance(linear_scores(fit))
    lr = 2 * (fit.loglik - fit.loglik_null)
    one = spark.createDataFrame([(fit.n, fit.events, fit.loglik, -2 * fit.loglik + 2 * p, lr, p)],
                                "n long, events long, log_likelihood double, aic double, lr_chi2 double, lr_df int")
    one = one.withColumn("lr_p", chi2_sf("lr_chi2", F.col("lr_df")))
    return one.withColumn("_x", F.lit(1)).join(c.withColumn("_x", F.lit(1)), "_x").drop("_x")


def predict_survival(fit: CoxFit, times=PREDICT_TIMES, key=("user_id", "started_at")) -> DataFrame:
    """Breslow survival exp(-H0(t) exp((x - mean) . beta)) per fitted subject and time."""
    base = fit.baseline.filter(F.col("events") > 0).select("t", "cumulative_hazard")
    at = F.array(*[F.struct(F.lit(int(t)).alias("t")) for t in times])
    grid = fit.data.sparkSession.range(1).select(F.inline(at))
    # H0 at each requested time: the last event time at or before it (times x event times, both small)
    h = grid.join(base.withColumnRenamed("t", "_u"), F.col("_u") <= F.col("t"), "left").groupBy("t").agg(
        F.coalesce(F.max_by("cumulative_hazard", "_u"), F.lit(0.0)).alias("H0"))
    # one (t, H0) pair per requested time, attached to every subject as a literal array
    h0 = [F.struct(F.lit(int(r["t"])).alias("t"), F.lit(float(r["H0"])).alias("H0"))
          for r in h.orderBy("t").collect()]
    scored = linear_scores(fit).select(*key, "_score")
    rows = scored.select(*key, "_score", F.inline(F.array(*h0)))
    return rows.select(*key, F.col("t").cast("int"), F.exp(-F.col("H0") * F.exp("_score")).alias("survival"))


def ph_test(fit: CoxFit) -> DataFrame:
    """Proportional-hazards check by scaled Schoenfeld residuals (Grambsch and Therneau).

    For covariate j and a transform g of event time,
    T_j = D (V U)_j^2 / (V_jj sum_events (g - mean g)^2) with
    U = sum_events (g - mean g) r, r the Schoenfeld residual against the
    risk-set mean and V the coefficient covariance; chi-square with 1 df.
    """
    spark = fit.data.sparkSession
    p = len(fit.covariates)
    pt = _per_time(fit.data, fit.beta_std).filter(F.col("d") > 0)
    cols = ["_t", "d", "R0"] + [f"R1_{j}" for j in range(p)] + [f"X1_{j}" for j in range(p)]
    rows = pt.select(*cols).orderBy("_t").collect()  # one row per distinct event time
    t = np.array([r["_t"] for r in rows], dtype=float)
    d = np.array([r["d"] for r in rows], dtype=float)
    mean_x = np.array([[r[f"R1_{j}"] / r["R0"] for j in range(p)] for r in rows])
    x1 = np.array([[r[f"X1_{j}"] for j in range(p)] for r in rows])
    resid_sum = x1 - d[:, None] * mean_x
    cum = np.cumsum(d)
    rank = cum - (d - 1) / 2.0
    v = np.linalg.inv(fit.info_std)
    out = []
    total = d.sum()
    for name, g in (("identity", t), ("rank", rank)):
        gbar = float((d * g).sum() / total)
        u = ((g - gbar)[:, None] * resid_sum).sum(axis=0)
        denom = float((d * (g - gbar) ** 2).sum())
        vu = v @ u
        for j, cov in enumerate(fit.covariates):
            stat = float(total * vu[j] ** 2 / (v[j, j] * denom)) if denom > 0 else None
            out.append((cov, name, stat))
    df = spark.createDataFrame(out, "covariate string, transform string, test_statistic double")
    return df.withColumn("p_value", chi2_sf("test_statistic", 1))
