"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# a word: characters other than space and the controls 0x09 to 0x0D
WORD = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of a data folder: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; other letters keep their case.

    ``lower`` is fast and gives the same on pure ASCII texts, the others take
    the slower ``translate``.
    """
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower()))


def whole_text(column: str = "text") -> Column:
    """The text, with null as an empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def free_names(documents: DataFrame, *names: str) -> list[str]:
    """The names, each with as many underscores in front as make it differ from all columns of the documents."""
    taken = {x.lower() for x in documents.columns}
    longest = max((len(x) - len(x.lstrip("_")) for x in taken), default=0)
    return [x if x.lower() not in taken else "_" * (longest + 1) + x.lstrip("_") for x in names]
