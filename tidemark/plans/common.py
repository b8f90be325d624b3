"""Shared pieces of the jobs: report date, readers and writers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import scratch_dir
from tidemark.sources.tables import read_table

# Report date of the product analyses: windows end just before it.
AS_OF = dt.date(2025, 1, 1)


def load(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                fmt: str = "parquet") -> None:
    """Write (replacing) a result table; reruns give the same files."""
    w = df.write.mode("overwrite").format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    write_table(df, path)
    return df.sparkSession.read.parquet(path)


def output_folder(spark: SparkSession, out_dir: str | None, label: str) -> str:
    """``out_dir``, or a fresh folder under the session's checkpoint folder."""
    return out_dir or scratch_dir(spark, label)


def out_path(out_dir: str, name: str) -> str:
    return f"{out_dir.rstrip('/')}/{name}"
