"""Survival jobs over subscription lifetimes and payment histories."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import survival
from tidemark.plans.common import AS_OF, load


def _lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    (pl,) = load(spark, data_dir, "plan_lifetimes")
    return survival.dedupe_lifetimes(pl)


def survival_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return survival.survival_summary(_lifetimes(spark, data_dir))


def kaplan_meier(spark: SparkSession, data_dir: str) -> DataFrame:
    return survival.kaplan_meier(_lifetimes(spark, data_dir))


def median_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    return survival.median_survival(survival.kaplan_meier(_lifetimes(spark, data_dir)))


def nelson_aalen(spark: SparkSession, data_dir: str) -> DataFrame:
    return survival.nelson_aalen(_lifetimes(spark, data_dir))


def logrank_pairwise(spark: SparkSession, data_dir: str) -> DataFrame:
    return survival.logrank_pairwise(_lifetimes(spark, data_dir))


def logrank_multivariate(spark: SparkSession, data_dir: str) -> DataFrame:
    return survival.logrank_multivariate(_lifetimes(spark, data_dir))


def payer_survival_curve(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Kaplan-Meier curve of paying lifetime per plan, from payment histories."""
    users, payments = load(spark, data_dir, "app_users", "payments")
    return survival.payer_survival_curve(survival.payer_lifetimes(payments, users, as_of))
