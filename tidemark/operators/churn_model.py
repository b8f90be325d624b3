"""Churn prediction: features, stratified split, MLlib fits and evaluation.

The logistic regression is MLlib's, the forest is that of
:mod:`tidemark.operators.forest`; each takes one distributed pass per optimiser
iteration or tree level.  Evaluation never sorts the scored table in one task: ranks and
running counts come from :mod:`tidemark.operators.ordering`.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import Imputer, ImputerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.numeric import safe_div
from tidemark.operators import forest as forests
from tidemark.operators.ordering import global_row_number, global_running_sum
from tidemark.operators.payments import current_payments
from tidemark.session import checkpoint_root

KEY = ("user_id", "snapshot_date")
LABEL = "churned_30d"
# Plan names and their codes in the churn model.
PLAN_CODES = {"free_trial": 0, "basic": 1, "pro": 2, "enterprise": 3}
FEATURES = (
    "account_age_days", "plan_encoded", "country_tier", "logins_30d", "sessions_30d", "features_used_30d",
    "support_tickets_30d", "activity_trend", "is_declining", "payments_12m", "avg_payment_amount",
    "days_since_last_payment", "payment_failures_3m", "nps_score", "low_nps", "logins_per_session",
    "high_support_burden", "last_survey_days",
)
SEED = 42
PRECISION_PCTS = tuple(range(5, 55, 5))


def churn_features(snapshots: DataFrame) -> DataFrame:
    """The 18-feature modelling table with its label, one row per (user, snapshot)."""
    pairs = []
    for k, v in PLAN_CODES.items():
        pairs += [F.lit(k), F.lit(v)]
    # copies are dropped last: without the plan's name, all columns are numbers and Spark need not sort the rows for it
    return snapshots.select(
        "user_id", "snapshot_date", "account_age_days",
        F.try_element_at(F.create_map(*pairs), F.col("plan_type")).cast("int").alias("plan_encoded"),
        "country_tier", "logins_30d", "sessions_30d", "features_used_30d", "support_tickets_30d", "activity_trend",
        (F.col("activity_trend") < -0.5).cast("int").alias("is_declining"), "payments_12m", "avg_payment_amount",
        "days_since_last_payment", "payment_failures_3m", "nps_score",
        (F.col("nps_score") <= 6).cast("int").alias("low_nps"),
        (F.col("logins_30d") / (F.col("sessions_30d") + 1)).cast("double").alias("logins_per_session"),
        (F.col("support_tickets_30d") >= 2).cast("int").alias("high_support_burden"),
        "last_survey_days", LABEL).dropDuplicates(list(KEY))


def _hash_order(seed: int):
    return F.xxhash64(F.lit(seed), *[F.col(k) for k in KEY])


def stratified_split(features: DataFrame, test_size: float = 0.2, seed: int = SEED) -> DataFrame:
    """Exactly round(test_size * n) rows of each class go to 'test' (half away from zero).

    Rows are ordered by a seeded hash of their key within each class, so the
    split depends only on the data and the seed, not on partitioning.
    """
    return with_split(features, test_size, seed).select(*KEY, LABEL, "split")


def with_split(features: DataFrame, test_size: float = 0.2, seed: int = SEED) -> DataFrame:
    """``features`` with the column ``split`` of :func:`stratified_split`.  Keys are unique; rows without a label are left out.

    Only the place of each class's last test row is looked up, so the table is neither sorted nor joined with itself:
    rows are counted per range of the hash, and just the range that holds this row is ranked.
    """
    place = F.struct(_hash_order(seed).alias("hash"), *KEY)
    placed = features.filter(F.col(LABEL).isNotNull()).select(LABEL, place.alias("_place")).withColumn(
        "_range", F.shiftright("_place.hash", 48))
    in_class = Window.partitionBy(LABEL)
    # at most 65,536 ranges per class
    ranges = placed.groupBy(LABEL, "_range").agg(F.count(F.lit(1)).alias("_n")).select(
        LABEL, "_range", "_n", F.sum("_n").over(in_class.orderBy("_range")).alias("_upto"),
        F.floor(F.sum("_n").over(in_class) * F.lit(test_size) + F.lit(0.5)).alias("_n_test"))
    before = F.col("_upto") - F.col("_n")
    last = ranges.filter((before < F.col("_n_test")) & (F.col("_n_test") <= F.col("_upto"))).select(
        LABEL, "_range", (F.col("_n_test") - before).alias("_nth"))
    ranked = placed.join(F.broadcast(last), [LABEL, "_range"]).withColumn("_r", F.row_number().over(in_class.orderBy("_place")))
    checkpoint_root(features.sparkSession)
    ends = ranked.filter(F.col("_r") == F.col("_nth")).select(LABEL, F.col("_place").alias("_end")).checkpoint()  # a row per class
    return features.filter(F.col(LABEL).isNotNull()).join(F.broadcast(ends), LABEL, "left").select(
        *features.columns, F.when(place <= F.col("_end"), "test").otherwise("train").alias("split"))


def fold_assignment(train: DataFrame, k: int = 5, seed: int = SEED + 1) -> DataFrame:
    """Stratified folds 1..k: within each class, the hash rank modulo k."""
    base = train.select(*KEY, LABEL).withColumn("_h", _hash_order(seed))
    ranked = global_row_number(base, [F.col(LABEL), F.col("_h"), *[F.col(k_) for k_ in KEY]], "_r", by=[LABEL])
    return ranked.select(*KEY, ((F.col("_r") - 1) % k + 1).cast("int").alias("fold"))


def class_balance(features: DataFrame, split: DataFrame) -> DataFrame:
    j = features.select(*KEY, LABEL).join(split.select(*KEY, "split"), list(KEY), "left")
    g = j.rollup("split").agg(F.grouping("split").alias("_all"), F.count(F.lit(1)).alias("rows"),
                              F.count_if(F.col(LABEL) == 1).alias("positives"),
                              F.count_if(F.col(LABEL) == 0).alias("negatives"))
    g = g.filter((F.col("_all") == 1) | F.col("split").isNotNull())
    return g.select(F.when(F.col("_all") == 1, "all").otherwise(F.col("split")).alias("split"),
                    F.col("rows").cast("long"), F.col("positives").cast("long"), F.col("negatives").cast("long"),
                    safe_div("positives", "rows").alias("churn_rate"))


class ChurnModels:
    """Fitted imputer, scaler statistics and both classifiers."""

    def __init__(self, imputer, means: dict, scales: dict, logistic, forest):
        self.imputer = imputer
        self.means = means
        self.scales = scales
        self.logistic = logistic
        self.forest = forest

    def _imputed(self, df: DataFrame) -> DataFrame:
        return self.imputer.transform(df.select(*[F.col(c) for c in df.columns if c not in FEATURES],
                                                *[F.col(c).cast("double").alias(c) for c in FEATURES]))

    def _scaled(self, df: DataFrame) -> DataFrame:
        return df.withColumns({c: (F.col(c) - F.lit(self.means[c])) / F.lit(self.scales[c]) for c in FEATURES})

    def score(self, df: DataFrame, model: str) -> DataFrame:
        imp = self._imputed(df)
        if model == "forest":
            return imp.withColumn("churn_probability", self.forest.probability(FEATURES))
        asm = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        out = self.logistic.transform(asm.transform(self._scaled(imp)))
        return out.withColumn("churn_probability", vector_to_array("probability")[1]).drop(
            "features", "rawPrediction", "probability", "prediction")

    def save(self, path: str) -> None:
        self.imputer.write().overwrite().save(f"{path}/imputer")
        self.logistic.write().overwrite().save(f"{path}/logistic")
        self.forest.save(f"{path}/forest")
        scaling = SparkSession.active().createDataFrame([(x, self.means[x], self.scales[x]) for x in FEATURES],
                                                        "feature string, mean double, scale double")
        scaling.write.mode("overwrite").parquet(f"{path}/scaling")

    @classmethod
    def load(cls, path: str) -> ChurnModels:
        """Models saved by :meth:`save`; they give the same scores."""
        scaling = SparkSession.active().read.parquet(f"{path}/scaling").collect()  # one row per feature
        return cls(ImputerModel.load(f"{path}/imputer"), {r.feature: r["mean"] for r in scaling},
                   {r.feature: r["scale"] for r in scaling}, LogisticRegressionModel.load(f"{path}/logistic"),
                   forests.Forest.load(f"{path}/forest"))


def _spread(df: DataFrame) -> DataFrame:
    """One partition per task slot of the session.

    A training table small enough for adaptive execution to coalesce into one
    partition would otherwise run every tree level and optimiser step as a
    single task. A fixed count is never coalesced.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def fit_forest(train: DataFrame, imputer_model, trees: int = 300, depth: int = 8, min_leaf: int = 20, seed: int = SEED) -> forests.Forest:
    """Class-weighted random forest on features without gaps."""
    imputed = imputer_model.transform(_spread(train.select(LABEL, *[F.col(c).cast("double").alias(c) for c in FEATURES])))
    return forests.fit(imputed, FEATURES, LABEL, trees, depth, min_leaf, seed)


def fit_imputer(train: DataFrame):
    cols = list(FEATURES)
    imp = Imputer(strategy="median", inputCols=cols, outputCols=cols)
    return imp.fit(train.select(*[F.col(c).cast("double").alias(c) for c in cols]))


def fit_churn_models(train: DataFrame, c: float = 0.5, max_iter: int = 500, trees: int = 300, depth: int = 8,
                     min_leaf: int = 20, seed: int = SEED) -> ChurnModels:
    """Fit the L2 logistic regression (on standardised features) and the weighted forest.

    The logistic objective mean(log-loss) + ||w||^2 / (2 C n) is MLlib's with
    regParam = 1 / (C n); features are centred and scaled with the training
    mean and population deviation (a constant column keeps scale 1).
    """
    train = _spread(train.select(*KEY, LABEL, *[F.col(x).cast("double").alias(x) for x in FEATURES])).persist()
    imputer = fit_imputer(train)
    imp = imputer.transform(train)
    stats = imp.agg(F.count(F.lit(1)).alias("_n"), *[F.avg(x).alias(f"m_{x}") for x in FEATURES],
                    *[F.stddev_pop(x).alias(f"s_{x}") for x in FEATURES]).first()
    n = stats["_n"]
    means = {x: float(stats[f"m_{x}"]) for x in FEATURES}
    scales = {x: (float(stats[f"s_{x}"]) if stats[f"s_{x}"] else 1.0) for x in FEATURES}
    scaled = imp.withColumns({x: (F.col(x) - F.lit(means[x])) / F.lit(scales[x]) for x in FEATURES})
    asm = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol=LABEL, regParam=1.0 / (c * n), elasticNetParam=0.0,
                            standardization=False, maxIter=max_iter, tol=1e-8)
    logistic = lr.fit(asm.transform(scaled.withColumn(LABEL, F.col(LABEL).cast("double"))))
    forest = fit_forest(train, imputer, trees, depth, min_leaf, seed)
    train.unpersist()
    return ChurnModels(imputer, means, scales, logistic, forest)


def score_models(models: ChurnModels, test: DataFrame) -> DataFrame:
    """One row per test row and model with the churn probability.

    Each task loads the whole forest first, so there is one per task slot and not one per shuffle partition.
    """
    test = _spread(test)
    parts = []
    for name in ("logistic", "forest"):
        s = models.score(test, name)
        parts.append(s.select(*KEY, F.lit(name).alias("model"), F.col(LABEL).cast("int").alias(LABEL),
                              F.col("churn_probability").cast("double")))
    return parts[0].unionByName(parts[1])


def campaign_targets(models: ChurnModels, features: DataFrame, share: float = 0.2) -> DataFrame:
    """Score every user of the latest snapshot; the ``share`` with the highest forest scores is targeted.

    Equal scores rank by user_id.  An empty table gives no rows.
    """
    latest = features.agg(F.max("snapshot_date")).first()[0]
    current = features.filter(F.col("snapshot_date") == F.lit(latest))
    forest = models.score(current, "forest").withColumnRenamed("churn_probability", "_forest")
    both = models.score(forest, "logistic").select(*KEY, F.col("_forest").alias("churn_probability"),
                                                   F.col("churn_probability").alias("logistic_probability"))
    checkpoint_root(both.sparkSession)
    both = both.checkpoint()  # ranking reads the scores twice
    ranked = global_row_number(both, [F.col("churn_probability").desc(), F.col("user_id").asc()], "score_rank")
    # one row
    size = ranked.agg(F.count(F.lit(1)).alias("_users"))
    return ranked.join(F.broadcast(size)).select(
        *KEY, "churn_probability", "logistic_probability", F.col("score_rank").cast("long"),
        (F.col("score_rank") <= F.floor(F.col("_users") * share)).alias("targeted"))


def score_counts(scored: DataFrame, score: str = "churn_probability") -> DataFrame:
    return scored.groupBy("model", F.col(score).alias("s")).agg(
        F.count_if(F.col(LABEL) == 1).alias("pos"), F.count_if(F.col(LABEL) == 0).alias("neg"))


def roc_auc(scored: DataFrame) -> DataFrame:
    """AUC = share of (positive, negative) pairs ordered correctly, ties one half.

    Computed as U / (P N) from running negative counts over ascending scores,
    without forming pairs.
    """
    c = score_counts(scored)
    cum = global_running_sum(c, [F.col("model"), F.col("s").asc()], ["neg"], by=["model"])
    below = F.col("cum_neg") - F.col("neg")
    a = cum.groupBy("model").agg(F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"),
                                 F.sum(F.col("pos") * (below + 0.5 * F.col("neg"))).alias("_u"))
    return a.select("model", F.col("n_pos").cast("long"), F.col("n_neg").cast("long"),
                    F.try_divide(F.col("_u"), F.col("n_pos") * F.col("n_neg")).alias("auc"))


def roc_curve(scored: DataFrame) -> DataFrame:
    """(fpr, tpr) at every distinct score threshold, from (0, 0); collinear points kept."""
    c = score_counts(scored)
    cum = global_running_sum(c, [F.col("model"), F.col("s").desc()], ["pos", "neg"], by=["model"])
    tot = c.groupBy("model").agg(F.sum("pos").alias("_p"), F.sum("neg").alias("_n"))
    pts = cum.join(tot, "model").select("model", F.col("s").alias("threshold"),
                                        safe_div("cum_neg", "_n").alias("fpr"), safe_div("cum_pos", "_p").alias("tpr"))
    start = tot.select("model", F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"),
                       F.lit(0.0).alias("tpr"))
    return start.unionByName(pts)


def precision_lift_at_k(scored: DataFrame, pcts=PRECISION_PCTS) -> DataFrame:
    """Precision, base rate and lift in the top pct% of scores per model (ties by key)."""
    ranked = global_row_number(scored, [F.col("model"), F.col("churn_probability").desc(),
                                        *[F.col(k) for k in KEY]], "_r", by=["model"])
    sizes = scored.groupBy("model").agg(F.count(F.lit(1)).alias("_n"), F.avg(F.col(LABEL)).alias("base_rate"))
    j = ranked.join(F.broadcast(sizes), "model")
    ks = {p: F.floor(F.col("_n") * p / 100) for p in pcts}
    hits = j.groupBy("model").agg(*[F.sum(F.when(F.col("_r") <= ks[p], F.col(LABEL)).otherwise(0)).alias(f"h{p}")
                                    for p in pcts])
    w = hits.join(sizes, "model")
    rows = F.array(*[F.struct(F.lit(p).alias("pct"), F.floor(F.col("_n") * p / 100).cast("long").alias("k"),
                              F.col(f"h{p}").alias("hits")) for p in pcts])
    long = w.select("model", "base_rate", F.inline(rows))
    precision = safe_div("hits", "k")
    return long.select("model", F.col("pct").cast("int"), "k", precision.alias("precision"), "base_rate",
                       F.try_divide(precision, F.col("base_rate")).alias("lift"))


def campaign_roi(precision: DataFrame, base: int = 50000, coverage: float = 0.2, revenue: int = 800,
                 cost: int = 150, success: float = 0.35, months: int = 3, pct: int = 20) -> DataFrame:
    """Expected return of a retention campaign at the top ``pct``% precision, per model."""
    p = precision.filter(F.col("pct") == pct).select("model", F.col("precision").alias("precision_at_20"))
    targeted = F.floor(F.lit(base) * F.lit(coverage)).cast("long")
    p = p.withColumn("targeted", targeted)
    p = p.withColumn("caught", F.floor(F.col("targeted") * F.col("precision_at_20")).cast("long"))
    p = p.withColumn("retained", F.floor(F.col("caught") * F.lit(success)).cast("long"))
    p = p.withColumn("revenue_saved", (F.col("retained") * revenue * months).cast("long"))
    p = p.withColumn("campaign_cost", (F.col("targeted") * cost).cast("long"))
    p = p.withColumn("net", F.col("revenue_saved") - F.col("campaign_cost"))
    return p.select("model", "precision_at_20", "targeted", "caught", "retained", "revenue_saved", "campaign_cost",
                    "net", (F.col("net") * 12).cast("long").alias("net_year"),
                    (F.col("retained") / F.lit(float(base))).alias("churn_reduction"))


def confusion_report(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    pred = F.col("churn_probability") >= threshold
    y = F.col(LABEL) == 1
    a = scored.groupBy("model").agg(F.count_if(pred & y).alias("tp"), F.count_if(pred & ~y).alias("fp"),
                                    F.count_if(~pred & ~y).alias("tn"), F.count_if(~pred & y).alias("fn"))
    precision = safe_div("tp", F.col("tp") + F.col("fp"))
    recall = safe_div("tp", F.col("tp") + F.col("fn"))
    a = a.select("model", *[F.col(c).cast("long") for c in ("tp", "fp", "tn", "fn")], precision.alias("precision"),
                 recall.alias("recall"))
    return a.withColumn("f1", F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))


def feature_correlations(features: DataFrame, cols=FEATURES + (LABEL,)) -> DataFrame:
    """Pearson r for every unordered pair of columns over rows where both are present.

    Each task folds its rows into pairwise moment matrices with NumPy (count,
    sum x, sum x^2 and sum xy, each over rows where both columns are
    present); the per-task matrices are summed cell by cell on Spark.  One
    scan, and the shuffled data is one small matrix per task.  r is NULL for
    fewer than two rows or a constant column.
    """
    names = sorted(cols)
    k = len(names)

    def partial(batches):
        n = np.zeros((k, k))
        sa = np.zeros((k, k))
        saa = np.zeros((k, k))
        sab = np.zeros((k, k))
        for pdf in batches:
            x = pdf[names].to_numpy(dtype="float64", na_value=np.nan)
            m = ~np.isnan(x)
            x0 = np.where(m, x, 0.0)
            mf = m.astype("float64")
            n += mf.T @ mf
            sa += x0.T @ mf
            saa += (x0 * x0).T @ mf
            sab += x0.T @ x0
        idx = np.arange(k * k)
        yield pd.DataFrame({"cell": idx, "n": n.ravel(), "sa": sa.ravel(), "saa": saa.ravel(), "sab": sab.ravel()})

    cells = features.select(*[F.col(c).cast("double") for c in names]).mapInPandas(
        partial, "cell int, n double, sa double, saa double, sab double")
    tot = cells.groupBy("cell").agg(*[F.sum(c).alias(c) for c in ("n", "sa", "saa", "sab")])
    a_side = tot.select((F.col("cell") / k).cast("int").alias("i"), (F.col("cell") % k).alias("j"), "n", "sa", "saa", "sab")
    b_side = tot.select((F.col("cell") % k).alias("i"), (F.col("cell") / k).cast("int").alias("j"),
                        F.col("sa").alias("sb"), F.col("saa").alias("sbb"))
    j = a_side.filter(F.col("i") < F.col("j")).join(b_side, ["i", "j"])
    nn = F.col("n")
    cab = F.col("sab") - F.col("sa") * F.col("sb") / nn
    caa = F.col("saa") - F.col("sa") * F.col("sa") / nn
    cbb = F.col("sbb") - F.col("sb") * F.col("sb") / nn
    tiny = 1e-12
    ok = (nn >= 2) & (caa > tiny * F.greatest(F.lit(1.0), F.col("saa"))) & (cbb > tiny * F.greatest(F.lit(1.0), F.col("sbb")))
    r = F.when(ok, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), cab / F.sqrt(caa * cbb))))
    label = F.element_at(F.array(*[F.lit(c) for c in names]), F.col("i") + 1)
    label_b = F.element_at(F.array(*[F.lit(c) for c in names]), F.col("j") + 1)
    return j.select(label.alias("col_a"), label_b.alias("col_b"), nn.cast("long").alias("n"), r.alias("r"))


def feature_importance(forest, spark, top_n: int = 12) -> DataFrame:
    """The largest impurity importances of a fitted forest (normalised to sum 1)."""
    df = spark.createDataFrame([*zip(FEATURES, forest.importances())], "feature string, importance double")
    ranked = df.orderBy(F.col("importance").desc(), F.col("feature").asc()).limit(top_n)
    return ranked.select(F.row_number().over(Window.orderBy(F.col("importance").desc(), F.col("feature").asc()))
                         .cast("int").alias("rank"), "feature", "importance")


def rfm_at_snapshots(features: DataFrame, payments: DataFrame, days: int = 365) -> DataFrame:
    """RFM metrics of each (user, snapshot) over successful payments in the year before the snapshot.

    Payments are first reduced to one row per user and day, so a user with a
    huge payment history meets each of their snapshots with at most one row
    per day instead of one per payment.
    """
    ok = current_payments(payments).filter(F.col("status") == "success")
    daily = ok.groupBy("user_id", F.to_date("paid_at").alias("_d")).agg(
        F.count(F.lit(1)).alias("_c"), F.sum(F.coalesce("amount", F.lit(0).cast("decimal(18,2)"))).alias("_m"))
    snaps = features.select(*KEY, LABEL)
    j = snaps.join(daily, "user_id", "left").filter(
        F.col("_d").isNull() | ((F.col("_d") >= F.date_sub("snapshot_date", days)) & (F.col("_d") < F.col("snapshot_date"))))
    inwin = F.col("_d").isNotNull()
    a = j.groupBy(*KEY, LABEL).agg(F.max(F.when(inwin, F.col("_d"))).alias("_last"),
                                   F.sum(F.when(inwin, F.col("_c"))).alias("_freq"),
                                   F.sum(F.when(inwin, F.col("_m"))).alias("_mon"))
    out = a.select(*KEY, F.col(LABEL).cast("int"),
                   F.datediff("snapshot_date", "_last").cast("int").alias("recency_days"),
                   F.coalesce("_freq", F.lit(0)).cast("long").alias("frequency"),
                   F.col("_mon").cast("decimal(18,2)").alias("monetary"))
    # snapshots whose user has payments, but none in the window, were filtered out above
    missing = snaps.join(out.select(*KEY), list(KEY), "left_anti").select(
        *KEY, F.col(LABEL).cast("int"), F.lit(None).cast("int").alias("recency_days"),
        F.lit(0).cast("long").alias("frequency"), F.lit(None).cast("decimal(18,2)").alias("monetary"))
    return out.unionByName(missing)


def churn_risk_by_segment(features: DataFrame, segments: DataFrame, models: ChurnModels) -> DataFrame:
    """Observed churn rate and mean forest score per RFM segment ('none' without one)."""
    j = features.join(segments.select("user_id", "segment"), "user_id", "left").withColumn(
        "segment", F.coalesce("segment", F.lit("none")))
    scored = models.score(j, "forest")
    g = scored.groupBy("segment").agg(F.count(F.lit(1)).alias("users"), F.avg(F.col(LABEL)).alias("churn_rate"),
                                      F.avg("churn_probability").alias("avg_score"))
    return g.select("segment", F.col("users").cast("long"), "churn_rate", "avg_score")
