"""A/B test jobs over the experiment registry and assignment log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import experiment, metric_bootstrap
from tidemark.plans.common import load, out_path, output_folder, write_and_read


def _assigned(spark: SparkSession, data_dir: str) -> DataFrame:
    (eu,) = load(spark, data_dir, "experiment_users")
    return experiment.clean_assignments(eu)


def ab_test_readout(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per experiment: SRM, MDE, z-test on 7-day activation and business impact."""
    (experiments,) = load(spark, data_dir, "experiments")
    readout = experiment.ab_test_readout(_assigned(spark, data_dir), experiments)
    return write_and_read(readout, out_path(output_folder(spark, out_dir, "ab-test"), "ab_test_readout"))


def ab_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiment.ab_summary(_assigned(spark, data_dir))


def ab_daily_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    (experiments,) = load(spark, data_dir, "experiments")
    return experiment.ab_daily_rate(_assigned(spark, data_dir), experiments)


def ab_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiment.ab_bootstrap(_assigned(spark, data_dir))


def ab_metric_bootstrap(spark: SparkSession, data_dir: str, metrics: Sequence[str] = ("onboarding_time_sec", "revenue_30d"),
                        n_boot: int = 10000, seed: int = 42) -> DataFrame:
    """Bootstrap interval of the treatment effect on each metric, a column of the assignments or 'revenue_30d'."""
    assigned = _assigned(spark, data_dir)
    if "revenue_30d" in metrics:
        (payments,) = load(spark, data_dir, "payments")
        assigned = metric_bootstrap.revenue_after(assigned, payments)
    return metric_bootstrap.metric_bootstrap(assigned, metrics, n_boot, seed)


def ab_guardrails(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiment.ab_guardrails(_assigned(spark, data_dir))


def onboarding_time_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiment.onboarding_time_histogram(_assigned(spark, data_dir))


def ab_funnel_by_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    events, payments = load(spark, data_dir, "product_events", "payments")
    return experiment.ab_funnel_by_arm(_assigned(spark, data_dir), events, payments)


def ab_segment_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activation test of each experiment within each country, with Holm's correction."""
    (users,) = load(spark, data_dir, "app_users")
    return experiment.ab_segment_readout(_assigned(spark, data_dir), users)


def ab_rollout_decision(spark: SparkSession, data_dir: str, out_dir: str | None = None, outcome: str = "activated_7d",
                        alpha: float = 0.05, power: float = 0.8) -> DataFrame:
    """What to do with each treatment, also written as a table."""
    (experiments,) = load(spark, data_dir, "experiments")
    decisions = experiment.ab_rollout_decision(_assigned(spark, data_dir), experiments, outcome, alpha, power)
    return write_and_read(decisions, out_path(output_folder(spark, out_dir, "ab-rollout"), "ab_rollout_decision"))
