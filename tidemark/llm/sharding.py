"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

The ring has a fixed number of cells.  Every shard owns the cells before each
of its virtual nodes.  A shard takes its own documents in ring order until it
is full; the rest continue clockwise to the next shard with room.  Capacities
add up to the number of documents, so shard sizes differ by one row at most,
and only overflowing documents leave the shard that the ring gives them.

Only counts per cell are ever brought together, which the ring's size bounds;
documents are ranked within their cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.text import whole_text
from tidemark.session import checkpoint_root

RING_CELLS = 1 << 14
VIRTUAL_NODES = 128
# bytes that a stored row needs besides its text
ROW_OVERHEAD = 16


def ring(spark: SparkSession, shards: int, cells: int = RING_CELLS, virtual_nodes: int = VIRTUAL_NODES) -> DataFrame:
    """Owner of each cell: the shard of the first virtual node at or after it, clockwise."""
    nodes = (spark.range(shards * virtual_nodes, numPartitions=1)
             .select((F.col("id") % shards).cast("int").alias("shard"),
                     F.pmod(F.xxhash64(F.col("id") % shards, F.floor(F.col("id") / shards)), F.lit(cells)).alias("id"))
             .groupBy("id").agg(F.min("shard").alias("node")))
    # from the last cell back to this one
    onward = Window.orderBy(F.col("id").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first = F.min(F.when(F.col("node").isNotNull(), F.struct("id", "node"))).over(Window.partitionBy())["node"]
    return (spark.range(cells, numPartitions=1).join(nodes, "id", "left")
            .select(F.col("id").alias("cell"), F.coalesce(F.last("node", ignorenulls=True).over(onward), first).alias("owner")))


def _segments(counts: DataFrame, owners: DataFrame, shards: int) -> DataFrame:
    """Runs of ranks within a cell that go to one shard: cell, from_rank, to_rank, shard, base.

    ``base`` is the slot of the run's first document.  All tables here have at
    most a row per cell or shard.
    """
    spark = owners.sparkSession
    before = lambda *by: Window.partitionBy(*by).orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    zero = lambda c: F.coalesce(c, F.lit(0))
    total = Window.partitionBy()
    cells = (owners.join(counts, "cell", "left").withColumn("n", zero(F.col("n")))
             .withColumn("rows", F.sum("n").over(total))
             .withColumn("room", F.floor(F.col("rows") / shards) + (F.col("owner") < F.col("rows") % shards).cast("long"))
             .withColumn("base", zero(F.sum("n").over(before("owner"))))
             .withColumn("stay", F.greatest(F.lit(0), F.least("n", F.col("room") - F.col("base")))).checkpoint())
    own = cells.filter("stay > 0").select("cell", F.lit(0).alias("from_rank"), F.col("stay").alias("to_rank"),
                                          F.col("owner").alias("shard"), "base")
    # a shard's room is offered at its first cell; shards that own no cell offer theirs at cell 0
    rows = cells.agg(F.sum("n").alias("rows"))
    taken = cells.groupBy("owner").agg(F.sum("stay").alias("taken"), F.min("cell").alias("cell"))
    offers = (spark.range(shards, numPartitions=1).select(F.col("id").cast("int").alias("owner")).join(taken, "owner", "left")
              .join(F.broadcast(rows), how="cross")
              .select("owner", zero(F.col("cell")).alias("cell"), zero(F.col("taken")).alias("taken"),
                      (F.floor(F.col("rows") / shards) + (F.col("owner") < F.col("rows") % shards).cast("long")
                       - zero(F.col("taken"))).alias("free")).filter("free > 0"))
    steps = (cells.filter("n > stay").select("cell", F.lit(0).alias("kind"), (F.col("n") - F.col("stay")).alias("over"),
                                             F.lit(0).alias("free"), F.col("stay").alias("start"), F.lit(-1).alias("owner"))
             .unionByName(offers.select("cell", F.lit(1).alias("kind"), F.lit(0).alias("over"), "free",
                                        F.col("taken").alias("start"), "owner")))
    # start the round where the waiting line is shortest: from there no room is offered before it is needed
    line = Window.orderBy("cell", "kind", "owner").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = (steps.withColumn("place", F.row_number().over(line)).withColumn("waiting", F.sum(F.col("over") - F.col("free")).over(line)))
    lowest = F.min(F.struct("waiting", "place")).over(total)["place"]
    steps = steps.withColumn("turn", (F.col("place") <= lowest).cast("int")).checkpoint()
    # cut the line of waiting documents and the line of free slots at the same points
    round_ = Window.orderBy("turn", "place").rowsBetween(Window.unboundedPreceding, -1)
    steps = (steps.withColumn("over_at", zero(F.sum("over").over(round_))).withColumn("free_at", zero(F.sum("free").over(round_))))
    waiting = steps.filter("over > 0").select(F.col("over_at").alias("at"), F.struct("cell", "start", "over_at").alias("cut"),
                                              F.lit(None).cast("struct<owner:int,start:bigint,free_at:bigint>").alias("slot"))
    free = steps.filter("free > 0").select(F.col("free_at").alias("at"),
                                           F.lit(None).cast(waiting.schema["cut"].dataType).alias("cut"),
                                           F.struct("owner", F.col("start").cast("long").alias("start"), "free_at").alias("slot"))
    cuts = waiting.unionByName(free).groupBy("at").agg(F.first("cut", True).alias("cut"), F.first("slot", True).alias("slot"))
    so_far = Window.orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = (cuts.withColumn("until", F.lead("at").over(Window.orderBy("at")))
            .withColumn("cut", F.last("cut", True).over(so_far)).withColumn("slot", F.last("slot", True).over(so_far)))
    start = F.col("cut.start") + F.col("at") - F.col("cut.over_at")
    moved = runs.select(F.col("cut.cell").alias("cell"), start.alias("from_rank"),
                        F.coalesce(start + F.col("until") - F.col("at"), F.lit(2**62)).alias("to_rank"),
                        F.col("slot.owner").alias("shard"),
                        (F.col("slot.start") + F.col("at") - F.col("slot.free_at")).alias("base"))
    return own.unionByName(moved).checkpoint()


def assign_shards(documents: DataFrame, shards: int, cells: int = RING_CELLS,
                  virtual_nodes: int = VIRTUAL_NODES) -> DataFrame:
    """Shard and slot of every document.

    Returns doc_id, size (UTF-8 bytes and a fixed overhead), text_crc32, law
    ("rows": shard counts differ by one at most), shard, slot (0, 1, ... within
    the shard) and grown_shard, which is null because balanced shards depend on
    all documents, not on the id alone.

    A null text has no bytes.  Repeated rows are separate rows with slots of
    their own; an empty table gives an empty result.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    rows = documents.select(
        "doc_id", (F.octet_length(whole_text()) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(whole_text().cast("binary")).alias("text_crc32"), F.xxhash64("doc_id").alias("key"))
    rows = rows.withColumn("cell", F.pmod("key", F.lit(cells)))
    counts = rows.groupBy("cell").agg(F.count(F.lit(1)).alias("n"))
    segments = _segments(counts, ring(spark, shards, cells, virtual_nodes), shards)
    in_cell = Window.partitionBy("cell").orderBy("key", "doc_id", "text_crc32", "size")
    ranked = rows.withColumn("rank", F.row_number().over(in_cell) - 1)
    placed = ranked.join(segments, (ranked["cell"] == segments["cell"]) & (ranked["rank"] >= segments["from_rank"])
                         & (ranked["rank"] < segments["to_rank"]))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("shard").cast("int").alias("shard"),
                         (F.col("base") + F.col("rank") - F.col("from_rank")).cast("long").alias("slot"),
                         F.lit(None).cast("int").alias("grown_shard"))
