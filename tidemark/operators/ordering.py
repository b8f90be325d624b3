"""Exact global ranks, running sums and quantiles without a single-partition window.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one
task.  These helpers instead range-partition on the full sort key (tie-break
included, so heavily tied values still spread out), number or sum rows inside
each partition, and add the totals of earlier partitions from a table with one
row per partition.  The range-partitioned data is checkpointed (reliably, in
the session's checkpoint folder) before the totals are computed, so partition
ids cannot change between the two passes.  Tables of every size take this path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import checkpoint_root, shuffle_partitions

_PID = "_tm_pid"


def _in_ranges(df: DataFrame, order: Sequence[Column], n_parts: int | None) -> DataFrame:
    """``df`` with the number of the range of ``order`` that each row falls in."""
    spark = df.sparkSession
    checkpoint_root(spark)
    ranged = df.repartitionByRange(n_parts or shuffle_partitions(spark), *order)
    return ranged.withColumn(_PID, F.spark_partition_id()).checkpoint()


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "row_number",
                      by: Sequence[str] = (), n_parts: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order``.

    With ``by``, the number restarts at 1 in each group; ``order`` must then
    start with the ``by`` columns.  ``order`` should make rows unique, or the
    numbering among exact ties is arbitrary.
    """
    return running_totals(_in_ranges(df, order, n_parts), _PID, order, {name: F.lit(1)}, by).drop(_PID)


def _join_on_groups(left: DataFrame, right: DataFrame, by: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on the ``by`` columns treating NULL keys as equal; keeps the left key columns.

    The right side's keys are renamed first, so joining a table with an
    aggregate of itself is unambiguous.
    """
    ren = right
    for i, b in enumerate(by):
        ren = ren.withColumnRenamed(b, f"_tm_k{i}")
    cond = [F.col(b).eqNullSafe(F.col(f"_tm_k{i}")) for i, b in enumerate(by)]
    joined = left.join(ren, cond, how) if cond else left.join(ren, how=how)
    return joined.drop(*[f"_tm_k{i}" for i in range(len(by))])


def global_running_sum(df: DataFrame, order: Sequence[Column], weights: Sequence[str],
                       prefix: str = "cum_", by: Sequence[str] = (),
                       n_parts: int | None = None) -> DataFrame:
    """Add ``prefix + w`` = inclusive running sum of each weight column in ``order``.

    NULL weights count as 0.  With ``by`` the sums restart in each group;
    ``order`` must then start with the ``by`` columns.
    """
    sums = {prefix + w: F.coalesce(F.col(w).cast("double"), F.lit(0.0)) for w in weights}
    return running_totals(_in_ranges(df, order, n_parts), _PID, order, sums, by).drop(_PID)


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = (),
                    names: Sequence[str] | None = None, n_parts: int | None = None) -> DataFrame:
    """Exact quantiles with linear interpolation at position p * (n - 1).

    This is the definition NumPy, pandas and Spark's ``percentile`` use.  It
    does not hold a group's values in memory: rows are counted per distinct
    value, so repeated values collapse, and running counts tell which values
    stand at the two positions around each quantile.  Returns one row per group
    with ``n`` and one column per probability; without ``by``, an empty table
    gives one row with ``n`` 0 and NULL quantiles.
    """
    names = list(names or [f"q{int(round(p * 100))}" for p in probs])
    counts = (df.select(*by, F.col(value).cast("double").alias("_tm_v")).filter(F.col("_tm_v").isNotNull())
              .groupBy(*by, "_tm_v").agg(F.count(F.lit(1)).alias("_tm_c")))
    order = [*[F.col(b) for b in by], F.col("_tm_v")]
    upto = running_totals(_in_ranges(counts, order, n_parts), _PID, order, {"_tm_upto": F.col("_tm_c")}, by)
    sizes = upto.groupBy(*by).agg(F.sum("_tm_c").alias("_tm_n"))
    placed = _join_on_groups(upto, sizes, by)

    def position(p: float, n: str) -> Column:
        return F.lit(float(p)) * (F.col(n) - 1)

    around = []
    for i, p in enumerate(probs):
        at = position(p, "_tm_n")
        around += [F.min(F.when(F.col("_tm_upto") > F.floor(at), F.col("_tm_v"))).alias(f"_tm_lo{i}"),
                   F.min(F.when(F.col("_tm_upto") > F.ceil(at), F.col("_tm_v"))).alias(f"_tm_hi{i}")]
    found = placed.groupBy(*by).agg(F.coalesce(F.max("_tm_n"), F.lit(0)).alias("n"), *around)
    quantiles = []
    for i, name in enumerate(names):
        at, lo, hi = position(probs[i], "n"), F.col(f"_tm_lo{i}"), F.col(f"_tm_hi{i}")
        between = (F.ceil(at) - at) * lo + (at - F.floor(at)) * hi
        quantiles.append(F.when(lo == hi, lo).otherwise(between).alias(name))
    return found.select(*by, "n", *quantiles)


def running_totals(df: DataFrame, bucket: str, order: Sequence[Column], sums: dict[str, Column],
                   by: Sequence[str] = ()) -> DataFrame:
    """Add running sums over ``order``, restarting in each group of ``by``.

    ``bucket`` is a column that never falls along ``order`` and splits a group
    into parts that one task can sort.  Sums run inside each bucket and are
    shifted by the totals of earlier buckets, so no task holds a whole group.
    ``sums`` maps each new column to what it adds up; ``F.lit(1)`` gives ranks.
    Nothing runs until the result is used.
    """
    keys = [*by, bucket]
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*by).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    totals = df.groupBy(*keys).agg(*[F.sum(w).alias(f"_tm_all_{n}") for n, w in sums.items()])
    before = totals.select(*keys, *[F.coalesce(F.sum(f"_tm_all_{n}").over(earlier), F.lit(0)).alias(f"_tm_off_{n}")
                                    for n in sums])
    out = _join_on_groups(df.withColumns({n: F.sum(w).over(inside) for n, w in sums.items()}), before, keys)
    return out.withColumns({n: F.col(n) + F.col(f"_tm_off_{n}") for n in sums}).drop(*[f"_tm_off_{n}" for n in sums])


def ntile_from_rank(rank, total, tiles: int) -> Column:
    """The tile NTILE(tiles) gives to 1-based ``rank`` out of ``total`` rows.

    With q, m = divmod(total, tiles) the first m tiles hold q + 1 rows.
    """
    r = rank if isinstance(rank, Column) else F.col(rank)
    n = total if isinstance(total, Column) else F.col(total)
    q = F.floor(n / tiles)
    m = n - q * tiles
    big = m * (q + 1)
    return F.when(r <= big, F.floor((r - 1) / (q + 1)) + 1).otherwise(
        m + F.floor((r - 1 - big) / q) + 1).cast("int")
