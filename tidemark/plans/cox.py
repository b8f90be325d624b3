"""Cox regression jobs over subscription lifetimes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import cox
from tidemark.plans.common import load, out_path, output_folder, write_table
from tidemark.plans.survival import _lifetimes


def _fit(spark: SparkSession, data_dir: str) -> cox.CoxFit:
    return cox.cox_fit(_lifetimes(spark, data_dir))


def cox_retention_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hazard ratios of the ridge Cox model; saves its coefficients and baseline hazard."""
    fit = _fit(spark, data_dir)
    out_dir = output_folder(spark, out_dir, "cox")
    write_table(cox.coefficient_table(fit, spark), out_path(out_dir, "cox_coefficients"))
    write_table(fit.baseline, out_path(out_dir, "cox_baseline_hazard"))
    return cox.hazard_ratios(fit, spark)


def cox_fit_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return cox.fit_metrics(_fit(spark, data_dir))


def cox_predict_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    return cox.predict_survival(_fit(spark, data_dir))


def cox_ph_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return cox.ph_test(_fit(spark, data_dir))
