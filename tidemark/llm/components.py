"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node that has an edge: node, component (its smallest node).

    ``edges`` has the columns a and b; direction, repeats and loops don't
    matter.  Rounds of two steps pull all nodes towards the smallest neighbour
    until every component is a star.  The number of rounds grows with the
    logarithm of the longest path, and no round holds a node's neighbours in one
    place.  Without edges the result is empty.
    """
    checkpoint_root(edges.sparkSession)
    stars = edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    seen = None
    while True:
        # every node links its larger neighbours to its smallest one
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("_a"), F.least("a", "least").alias("least"))
        large = (both.filter("b > a").join(least, F.col("a") == F.col("_a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .distinct())
        # every node links itself and its smaller neighbours to the smallest of them
        least = large.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("_a"), "least")
        small = large.join(least, F.col("a") == F.col("_a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
        stars = small.filter("a != b").unionByName(least.select(F.col("_a").alias("a"), F.col("least").alias("b"))).distinct().checkpoint()
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
