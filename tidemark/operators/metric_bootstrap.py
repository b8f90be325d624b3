"""Bootstrap intervals for the treatment effect on any per-user metric.

Resampling users one by one would cost rows times replicates.  Here the values of
each arm are first counted in narrow bins, a small fraction of the arm's standard
deviation wide, and each bin keeps the mean of its values.  A resample of the
users is then one multinomial draw over the bins.  Every user counts, the arm's
mean stays exact, and its variance changes by less than one part in 40,000.  The
bins of an arm are few however many users it has: about the cube root of their
number, times a constant, if values are spread as widely as they can be.
"""

from __future__ import annotations

import datetime as dt
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.payments import successful_payments

BINS_PER_DEVIATION = 64
# tasks that share the replicates of one metric
BLOCKS = 8
# cells of a drawn table (replicates x bins) held at a time
CELLS = 1 << 21
_GROUP = ["experiment_id", "metric"]


def revenue_after(assigned: DataFrame, payments: DataFrame, days: int = 30, name: str = "revenue_30d") -> DataFrame:
    """Add the successful payments of each assigned user within ``days`` days of the assignment; 0 if there are none."""
    starts = assigned.select("experiment_id", "user_id", "assigned_at")
    since = F.col("paid_at") >= F.col("assigned_at")
    until = F.col("paid_at") < F.col("assigned_at") + F.lit(dt.timedelta(days=days))
    paid = (starts.join(successful_payments(payments).select("user_id", "paid_at", "amount"), "user_id").filter(since & until)
            .groupBy("experiment_id", "user_id").agg(F.sum("amount").alias("_paid")))
    return (assigned.join(paid, ["experiment_id", "user_id"], "left")
            .withColumn(name, F.coalesce(F.col("_paid").cast("double"), F.lit(0.0))).drop("_paid"))


def value_bins(assigned: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Users and mean value of each bin, per experiment, metric and arm; null and NaN values are left out."""
    values = assigned.unpivot(["experiment_id", "arm"], [F.col(m).cast("double").alias(m) for m in metrics], "metric", "value")
    values = values.filter(F.col("value").isNotNull() & ~F.isnan("value"))
    keys = [*_GROUP, "arm"]
    spread = values.groupBy(*keys).agg(F.avg("value").alias("_mean"), F.stddev_pop("value").alias("_deviation"))
    steps = F.try_divide((F.col("value") - F.col("_mean")) * BINS_PER_DEVIATION, F.col("_deviation"))
    placed = values.join(spread, keys).withColumn("bin", F.coalesce(F.floor(steps), F.lit(0)))
    return placed.groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("users"), F.avg("value").alias("value"))


def resampled_means(values: np.ndarray, users: np.ndarray, replicates: int, rng: np.random.Generator) -> np.ndarray:
    """Means of ``replicates`` resamples, each as large as the arm, of ``users[i]`` users with ``values[i]``."""
    size, centre = int(users.sum()), float(np.average(values, weights=users))
    if len(values) == 1:
        return np.full(replicates, values[0])
    rows = max(1, CELLS // len(values))
    drawn = [rng.multinomial(size, users / size, min(rows, replicates - at)) @ (values - centre) for at in range(0, replicates, rows)]
    return centre + np.concatenate(drawn) / size


def metric_bootstrap(assigned: DataFrame, metrics: Sequence[str], n_boot: int = 10000, seed: int = 42,
                     level: float = 0.95) -> DataFrame:
    """Mean of each metric per arm, their difference, and its bootstrap percentile interval.

    ``assigned`` has experiment_id, arm ('control' or 'treatment') and one column
    for each of ``metrics``.  A metric without values in one of the arms has no row.
    """
    bins = value_bins(assigned, metrics).checkpoint()
    control = F.col("arm") == "control"
    total = F.col("value") * F.col("users")
    means = bins.groupBy(*_GROUP).agg(*[
        # an arm whose values are all equal has that value as its mean, free of rounding
        F.when(F.count_if(arm) == 1, F.max(F.when(arm, F.col("value"))))
        .otherwise(F.try_divide(F.sum(F.when(arm, total)), F.sum(F.when(arm, F.col("users"))))).alias(f"{name}_mean")
        for name, arm in (("control", control), ("treatment", ~control))]).dropna()

    def draw(key: tuple, parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        experiment, metric, block = key
        rows = pd.concat(parts).sort_values(["arm", "bin"])
        arms = [rows[rows.arm == arm] for arm in ("treatment", "control")]
        if any(arm.empty for arm in arms):
            return
        rng = np.random.default_rng([seed, int(experiment) & (2**64 - 1), zlib.crc32(metric.encode()), int(block)])
        own = len(range(int(block), n_boot, BLOCKS))
        treatment, control = (resampled_means(a.value.to_numpy(), a.users.to_numpy(), own, rng) for a in arms)
        yield pd.DataFrame({"experiment_id": experiment, "metric": metric, "difference": treatment - control})

    blocks = bins.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1))))
    drawn = blocks.groupBy(*_GROUP, "block").applyInPandas(draw, "experiment_id long, metric string, difference double")
    tail = (1 - level) / 2
    limits = drawn.groupBy(*_GROUP).agg(F.percentile("difference", F.array(F.lit(tail), F.lit(1 - tail))).alias("_limits"))
    return means.join(limits, _GROUP).select(
        *_GROUP, "control_mean", "treatment_mean", (F.col("treatment_mean") - F.col("control_mean")).alias("observed_diff"),
        F.col("_limits")[0].alias("ci_low"), F.col("_limits")[1].alias("ci_high"))
