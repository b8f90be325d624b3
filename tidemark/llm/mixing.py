"""Mix sources to target weights, by words.

Every document gets a random key from a hash of its id and text.  Within a source the
documents are ordered by key, running word counts are taken over ranges of
keys, and the source is cut where its budget ends.  A budget above the size of
its source takes whole passes over it first.  The keys depend on ids and texts
alone, so a rerun takes the same documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.text import WORD, free_names, whole_text
from tidemark.operators.ordering import running_totals
from tidemark.session import checkpoint_root

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_PASSES = 2
# ranges of keys within a source; a source is never sorted as a whole
KEY_RANGES = 1024


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   most_passes: float = MOST_PASSES) -> DataFrame:
    """Words to take of each source: source, source_size, target.

    ``share`` times all words are divided by weight.  Weights repeat over the
    sources in code-point order, null last.  No target is above ``most_passes``
    times its source; what is cut off goes to the others by weight.  That is
    the level at which sources fill up: sources are ordered by how soon they
    are full, and the first that is not sets the level for all after it.
    """
    per = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    per = (per.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place + 1).cast("int")))
           .withColumn("most", F.col("source_size") * float(most_passes)))
    every = Window.partitionBy()
    earlier = (Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
               .rowsBetween(Window.unboundedPreceding, -1))
    left = F.sum("source_size").over(every) * float(share) - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))
    per = per.withColumn("level", left / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))))
    level = F.min(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.struct(F.col("most") / F.col("weight"), "level"))).over(every)
    return per.select("source", "source_size",
                      F.least("most", F.coalesce(level["level"] * F.col("weight"), "most")).alias("target"))


def mix_sources(documents: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                most_passes: float = MOST_PASSES, key_ranges: int = KEY_RANGES) -> DataFrame:
    """How many words the mix takes of each document.

    Returns doc_id, size, source_size, target (its source's) and taken, which
    counts repeats.  ``taken`` is a multiple of ``size`` except for the one
    document in which its source's budget ends.

    Null and empty texts have size 0 and nothing is taken of them; a null
    source is a source like any other; repeated rows count each.
    """
    return _mixed(documents, weights, share, most_passes, key_ranges).drop("source", "text_key")


def _mixed(documents: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
           most_passes: float = MOST_PASSES, key_ranges: int = KEY_RANGES) -> DataFrame:
    """What :func:`mix_sources` returns, with source and text_key (a hash of the text)."""
    checkpoint_root(documents.sparkSession)
    sizes = (documents.select("doc_id", "source", F.regexp_count(whole_text(), F.lit(WORD)).cast("long").alias("size"),
                              F.xxhash64(whole_text()).alias("text_key"))
             .withColumn("key", F.xxhash64("doc_id", "text_key", F.lit("mix"))).checkpoint())
    span = 2**64 // key_ranges
    sizes = sizes.withColumn("range", F.floor(F.col("key").cast("decimal(20,0)") / span).cast("int"))
    upto = running_totals(sizes, "range", ["key", "doc_id", "size"], {"upto": F.col("size")}, by=["source"])
    targets = source_targets(sizes, weights, share, most_passes).withColumnRenamed("source", "_source")
    mixed = upto.join(targets, F.col("source").eqNullSafe(F.col("_source")))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.round(F.col("target") - passes * F.col("source_size"))
    last = F.greatest(F.lit(0), F.least(F.col("size"), rest - (F.col("upto") - F.col("size"))))
    return mixed.select("doc_id", "source", "text_key", "size", "source_size", F.col("target").cast("double").alias("target"),
                        (passes * F.col("size") + last).cast("long").alias("taken"))


def take_mix(documents: DataFrame, **options) -> DataFrame:
    """The documents of the mix with all their columns, one row for each time that one is taken.

    Documents stay whole: the one in which a budget ends is taken in full.
    Rows that repeat id, source and text are all taken as often as the one taken most.
    """
    own, source, key, times, turn = free_names(documents, "_id", "_source", "_key", "_times", "_pass")
    taken = (_mixed(documents, **options).filter("taken > 0").groupBy("doc_id", "source", "text_key")
             .agg(F.max(F.ceil(F.col("taken") / F.col("size"))).cast("int").alias(times))
             .withColumnsRenamed({"doc_id": own, "source": source, "text_key": key}))
    of_row = (F.col("doc_id").eqNullSafe(F.col(own)) & F.col("source").eqNullSafe(F.col(source))
              & (F.xxhash64(whole_text()) == F.col(key)))
    repeated = documents.join(taken, of_row).withColumn(turn, F.explode(F.sequence(F.lit(1), F.col(times))))
    return repeated.select(*documents.columns)
