"""Support-case jobs: audit, cleaning, and whether first-contact resolution explains churn."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import audit, cleaning, support
from tidemark.plans.common import load, out_path, output_folder, write_and_read, write_table

RAW = ("subscribers", "support_tickets", "churn_log", "error_log")


def _sheets(spark: SparkSession, data_dir: str) -> cleaning.SupportSheets:
    return cleaning.SupportSheets(*load(spark, data_dir, *RAW))


def support_cleaning(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the four sheets in the fixed order and report the rows removed per step.

    Writes the three cleaned tables and the ledger.
    """
    c = _sheets(spark, data_dir)
    out_dir = output_folder(spark, out_dir, "support-cleaning")
    for name, df in (("clean_subscribers", c.subscribers), ("clean_support_tickets", c.filled_tickets),
                     ("clean_churn_log", c.churn)):
        write_table(df, out_path(out_dir, name))
    return write_and_read(c.ledger(), out_path(out_dir, "cleaning_ledger"))


def clean_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sheets(spark, data_dir).subscribers


def clean_support_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sheets(spark, data_dir).filled_tickets


def clean_churn_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sheets(spark, data_dir).churn


def support_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    subs, tickets, churn, errors = load(spark, data_dir, *RAW)
    return audit.quality_audit(subs, tickets, churn, errors)


def support_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    subs, tickets, churn, errors = load(spark, data_dir, *RAW)
    return audit.table_profile({"subscribers": subs, "support_tickets": tickets, "churn_log": churn,
                                "error_log": errors})


def client_fcr(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _sheets(spark, data_dir)
    return support.client_fcr(c.tickets, c.subscribers, c.churn)


def fcr_churn_hypothesis(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Verdict row, also written; the cleaning runs first and its tables are what the tests read."""
    out_dir = output_folder(spark, out_dir, "fcr-churn")
    support_cleaning(spark, data_dir, out_dir)
    subs = spark.read.parquet(out_path(out_dir, "clean_subscribers"))
    tickets = spark.read.parquet(out_path(out_dir, "clean_support_tickets"))
    churn = spark.read.parquet(out_path(out_dir, "clean_churn_log"))
    # seven statistics and the rank passes of Mann-Whitney read this; aggregate it once
    cf = support.client_fcr(tickets, subs, churn).persist()
    verdict = support.fcr_churn_hypothesis(tickets, subs, churn, cf)
    written = write_and_read(verdict, out_path(out_dir, "fcr_churn_verdict"))
    cf.unpersist()
    return written


def churn_by_fcr_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _sheets(spark, data_dir)
    return support.churn_by_fcr_bucket(support.client_fcr(c.tickets, c.clients, c.churn))


def churn_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _sheets(spark, data_dir)
    return support.churn_by_segment(c.subscribers, c.churn)


def lost_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _sheets(spark, data_dir)
    return support.lost_revenue(c.subscribers, c.churn)


def churn_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return support.churn_reasons(_sheets(spark, data_dir).churn)


def fcr_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _sheets(spark, data_dir)
    return support.fcr_by_segment(c.tickets, c.clients)


def churn_by_revenue_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _sheets(spark, data_dir)
    return support.churn_by_revenue_decile(c.subscribers, c.churn)


def revenue_by_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _sheets(spark, data_dir)
    return support.revenue_by_churn(c.subscribers, c.churn)


def time_to_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _sheets(spark, data_dir)
    return support.time_to_churn(c.churn, c.clients)


def churn_by_quarter_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _sheets(spark, data_dir)
    return support.churn_by_quarter_cohort(c.clients, c.churn)


def resolution_time_by_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _sheets(spark, data_dir)
    return support.resolution_time_by_churn(c.filled_tickets, c.churn)


def status_mix_by_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _sheets(spark, data_dir)
    return support.status_mix_by_churn(c.tickets, c.churn)


def status_churn_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _sheets(spark, data_dir)
    return support.status_churn_chi_square(c.tickets, c.churn)


def ticket_to_churn_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _sheets(spark, data_dir)
    return support.ticket_to_churn_lag(c.churn, c.tickets)


def revenue_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _sheets(spark, data_dir)
    return support.revenue_box_stats(c.subscribers, c.churn)


def resolution_time_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    return support.resolution_time_describe(_sheets(spark, data_dir).filled_tickets)


def approx_resolution_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return support.approx_resolution_time_quantiles(_sheets(spark, data_dir).tickets)
