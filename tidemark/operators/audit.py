"""Data-quality audit and profile of raw tables, before any cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.dates import parse_mixed_date

# Text columns that hold hand-typed dates, and categorical text columns.
DATE_TEXT_COLUMNS = ("contract_start_date", "created_at", "churn_date")
CATEGORY_COLUMNS = ("segment", "status", "reason_code")


def quality_audit(subscribers: DataFrame, tickets: DataFrame, churn_log: DataFrame,
                  error_log: DataFrame) -> DataFrame:
    """Ten (check_name, count) rows describing the dirt in the raw support sheets."""
    s = subscribers.agg(
        F.countDistinct("segment").alias("segment_spellings"),
        F.count_if(F.col("segment").isNull()).alias("segment_nulls"),
        F.count_if(F.col("contract_start_date").isNull()).alias("contract_date_nulls"),
        F.count_if(F.col("monthly_revenue").isNull()).alias("revenue_nulls"))
    t = tickets.agg(
        (F.count(F.lit(1)) - F.countDistinct("ticket_id")).alias("ticket_id_repeats"),
        F.count_if(F.col("resolution_time_hours") < 0).alias("negative_resolution"),
        F.count_if(F.col("resolution_time_hours").isNull()).alias("resolution_nulls"),
        F.count_if(F.col("is_first_contact").isNull()).alias("first_contact_nulls"))
    o = (churn_log.join(subscribers.select("client_id").distinct(), "client_id", "left_anti")
         .agg(F.count(F.lit(1)).alias("orphan_churn_rows")))
    b = error_log.agg(F.countDistinct("client_id").alias("blocked_clients"))

    def long_form(df: DataFrame) -> DataFrame:
        return df.unpivot([], [F.col(c).cast("long").alias(c) for c in df.columns], "check_name", "count")

    return long_form(s).unionByName(long_form(t)).unionByName(long_form(o)).unionByName(long_form(b))


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and column: rows, NULLs, distinct values, ranges and categories."""
    parts = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for f in df.schema.fields:
            c = F.col(f.name)
            aggs += [F.count_if(c.isNull()).alias(f"{f.name}__nulls"), F.countDistinct(c).alias(f"{f.name}__distinct")]
            numeric = isinstance(f.dataType, T.NumericType)
            aggs += [F.min(c).cast("double").alias(f"{f.name}__min") if numeric else F.lit(None).cast("double").alias(f"{f.name}__min"),
                     F.max(c).cast("double").alias(f"{f.name}__max") if numeric else F.lit(None).cast("double").alias(f"{f.name}__max")]
            if f.name in DATE_TEXT_COLUMNS:
                d = parse_mixed_date(c)
                aggs += [F.min(d).alias(f"{f.name}__dmin"), F.max(d).alias(f"{f.name}__dmax")]
            else:
                aggs += [F.lit(None).cast("timestamp_ntz").alias(f"{f.name}__dmin"),
                         F.lit(None).cast("timestamp_ntz").alias(f"{f.name}__dmax")]
            if f.name in CATEGORY_COLUMNS:
                # a categorical column holds a small, bounded set of spellings
                aggs.append(F.array_sort(F.collect_set(c)).alias(f"{f.name}__cats"))
            else:
                aggs.append(F.lit(None).cast("array<string>").alias(f"{f.name}__cats"))
        wide = df.agg(*aggs)
        rows = F.array(*[F.struct(
            F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"),
            F.col("_rows").cast("long").alias("rows"), F.col(f"{f.name}__nulls").cast("long").alias("nulls"),
            F.col(f"{f.name}__distinct").cast("long").alias("distinct_values"),
            F.col(f"{f.name}__min").alias("min_value"), F.col(f"{f.name}__max").alias("max_value"),
            F.col(f"{f.name}__dmin").alias("date_min"), F.col(f"{f.name}__dmax").alias("date_max"),
            F.col(f"{f.name}__cats").alias("categories")) for f in df.schema.fields])
        parts.append(wide.select(F.inline(rows)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
