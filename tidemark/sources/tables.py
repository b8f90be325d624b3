"""Declared schemas of the raw tables and a reader that applies them.

Reading with a declared schema (instead of inferring one) keeps types stable
across files and lets Spark prune columns and push filters into the Parquet
scan.  Spreadsheet-born double columns can hold NaN; analysts treat NaN as a
missing value, so the reader turns NaN into NULL on load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Column layout of every raw table the jobs read.
SCHEMAS: dict[str, str] = {
    "app_users": "user_id BIGINT, registered_at TIMESTAMP_NTZ, plan_type STRING, country STRING",
    "product_events": ("event_id BIGINT, user_id BIGINT, event_type STRING, created_at TIMESTAMP_NTZ, "
                       "ingested_at TIMESTAMP_NTZ, platform STRING, props STRING"),
    "payments": ("payment_id BIGINT, user_id BIGINT, amount DECIMAL(18,2), paid_at TIMESTAMP_NTZ, "
                 "status STRING, updated_at TIMESTAMP_NTZ"),
    "experiments": ("experiment_id BIGINT, name STRING, started_at TIMESTAMP_NTZ, ended_at TIMESTAMP_NTZ, "
                    "planned_treatment_share DOUBLE, baseline_rate DOUBLE, expected_effect DOUBLE, "
                    "monthly_users BIGINT, ltv DOUBLE"),
    "experiment_users": ("experiment_id BIGINT, user_id BIGINT, arm STRING, assigned_at TIMESTAMP_NTZ, "
                         "activated_7d INT, activation_delay INT, onboarding_dropout INT, "
                         "onboarding_time_sec INT"),
    "churn_snapshots": ("user_id BIGINT, snapshot_date DATE, account_age_days INT, plan_type STRING, "
                        "country_tier INT, logins_30d INT, sessions_30d INT, features_used_30d INT, "
                        "support_tickets_30d INT, payments_12m INT, payment_failures_3m INT, "
                        "activity_trend DOUBLE, avg_payment_amount DOUBLE, days_since_last_payment INT, "
                        "nps_score INT, last_survey_days INT, churned_30d INT"),
    "plan_lifetimes": ("user_id BIGINT, plan STRING, plan_encoded INT, started_at TIMESTAMP_NTZ, "
                       "duration INT, event INT, logins_per_week DOUBLE, support_tickets INT, "
                       "nps_score INT, account_age INT"),
    "subscribers": "client_id BIGINT, segment STRING, contract_start_date STRING, monthly_revenue DOUBLE",
    "support_tickets": ("row_id BIGINT, ticket_id BIGINT, client_id BIGINT, created_at STRING, "
                        "status STRING, resolution_time_hours DOUBLE, is_first_contact INT"),
    "churn_log": "row_id BIGINT, client_id BIGINT, churn_date STRING, reason_code STRING",
    "error_log": "client_id BIGINT",
}


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with NULL in every floating-point column."""
    exprs = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = F.col(field.name)
            exprs.append(F.when(F.isnan(c), F.lit(None).cast(field.dataType)).otherwise(c).alias(field.name))
        else:
            exprs.append(F.col(field.name))
    return df.select(*exprs)


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet",
               path: str | None = None) -> DataFrame:
    """Read one raw table with its declared schema; NaN becomes NULL."""
    df = spark.read.schema(SCHEMAS[name]).format(fmt).load(path or table_path(data_dir, name, fmt))
    return nan_to_null(df)


def read_tables(spark: SparkSession, data_dir: str, names, fmt: str = "parquet") -> dict[str, DataFrame]:
    """Load a named set of tables lazily (nothing is scanned until an action)."""
    return {n: read_table(spark, data_dir, n, fmt) for n in names}
