"""Drop lines that many documents repeat, and keep each in one place.

Lines are known by a hash of their key.  Hashes seen so far lie in sorted runs
on levels.  Documents come in batches, newest first.  Each batch is merged with
the runs: lines that no run holds are added as a run of their own, together
with the newest document that holds them; for the others only their count is
noted.  So every line stands in one run, and when a level has gathered several
runs they are compacted into one run of the next level.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import ascii_lower, whole_text
from tidemark.llm.word_codes import text_slices
from tidemark.session import checkpoint_root, scratch_dir

LEAST_CHARACTERS, LEAST_DOCUMENTS = 40, 5
BATCHES = 4
# runs of a level that are compacted into one of the next
LEVEL_RUNS = 2

_WHITE = " \t\n\x0b\f\r"


def long_lines(documents: DataFrame, least_characters: int = LEAST_CHARACTERS) -> DataFrame:
    """doc_id, text_key (a hash of the text), place and two hashes of every line whose key is long enough."""
    texts = documents.select("doc_id", "text", F.xxhash64(whole_text()).alias("text_key"))
    lines = texts.select("doc_id", "text_key", F.posexplode(F.split(whole_text(), "\n", -1)).alias("place", "line"))
    keys = lines.select("doc_id", "text_key", "place", ascii_lower(F.btrim("line", F.lit(_WHITE))).alias("key"))
    return keys.filter(F.char_length("key") >= least_characters).select(
        "doc_id", "text_key", "place", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))


class LineRuns:
    """Sorted runs of line hashes (h1, h2, newest) in a folder, and counts of lines that later batches repeat."""

    def __init__(self, spark, path: str, level_runs: int = LEVEL_RUNS):
        self.spark, self.path, self.level_runs = spark, path, level_runs
        self.levels: list[list[str]] = [[]]
        self.counts: list[str] = []
        self.written = 0

    def _write(self, rows: DataFrame) -> str:
        path = f"{self.path}/run-{self.written}"
        self.written += 1
        rows.repartitionByRange("h1", "h2").sortWithinPartitions("h1", "h2").write.parquet(path)
        return path

    def lines(self) -> DataFrame | None:
        """All lines seen so far, once each."""
        paths = [x for level in self.levels for x in level]
        return self.spark.read.parquet(*paths) if paths else None

    def add(self, batch: DataFrame) -> None:
        """Merge a batch of documents' lines (doc_id, h1, h2); its documents must be older than those before."""
        groups = (batch.select("doc_id", "h1", "h2").distinct().groupBy("h1", "h2")
                  .agg(F.max("doc_id").alias("newest"), F.count(F.lit(1)).alias("documents")).checkpoint())
        self.counts.append(self._write(groups.select("h1", "h2", "documents")))
        known = self.lines()
        new = groups if known is None else groups.join(known.select("h1", "h2"), ["h1", "h2"], "left_anti")
        self.levels[0].append(self._write(new.select("h1", "h2", "newest")))
        for level, runs in enumerate(self.levels):
            if len(runs) > self.level_runs:
                merged = self._write(self.spark.read.parquet(*runs))
                self.levels[level] = []
                if level + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[level + 1].append(merged)

    def repeated(self, least_documents: int) -> DataFrame:
        """Lines that enough documents hold, with the newest of them: h1, h2, newest."""
        counts = self.spark.read.parquet(*self.counts).groupBy("h1", "h2").agg(F.sum("documents").alias("documents"))
        return self.lines().join(counts.filter(F.col("documents") >= least_documents), ["h1", "h2"]).drop("documents")


def dropped_lines(documents: DataFrame, least_characters: int = LEAST_CHARACTERS, least_documents: int = LEAST_DOCUMENTS,
                  batches: int = BATCHES) -> DataFrame:
    """doc_id, text_key and the places of the text's lines that go."""
    spark = documents.sparkSession
    checkpoint_root(spark)
    lines = long_lines(documents, least_characters).checkpoint()
    cuts = documents.agg(F.percentile_approx("doc_id", [x / batches for x in range(1, batches)], 1000)).first()[0] or []
    place = sum((F.coalesce((F.col("doc_id") > x).cast("int"), F.lit(0)) for x in cuts), F.lit(0))
    runs = LineRuns(spark, scratch_dir(spark, "lines"))
    for number in range(len(cuts), -1, -1):
        runs.add(lines.filter(place == number))
    repeated = runs.repeated(least_documents).withColumnsRenamed({"h1": "_h1", "h2": "_h2"})
    found = lines.join(repeated, (F.col("h1") == F.col("_h1")) & (F.col("h2") == F.col("_h2"))).filter("not doc_id <=> newest")
    return found.groupBy("doc_id", "text_key").agg(F.collect_set("place").alias("places"))


def drop_repeated_lines(documents: DataFrame, **options) -> DataFrame:
    """The documents without lines that many repeat: doc_id, text, n_lines (before) and n_dropped.

    A line is compared without white space at its ends and with A-Z in lower
    case.  If its key is long and enough documents hold it, all its lines go
    except those of the largest doc_id.  Null and empty texts are one empty
    line.  Rows that repeat a doc_id count as one document, and each loses only
    its own repeated lines; lines of a null doc_id count as one document older than all.
    """
    dropped = dropped_lines(documents, **options).withColumnRenamed("doc_id", "_id")
    of_row = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64(whole_text()) == F.col("text_key"))
    joined = documents.select("doc_id", "text").join(dropped, of_row, "left").drop("_id", "text_key")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts, sizes, gone = [], [], []
            for text, places in zip(batch["text"].to_pylist(), batch["places"].to_pylist()):
                lines, places = (text or "").split("\n"), set(places or ())
                texts.append("\n".join(x for at, x in enumerate(lines) if at not in places) if places else text or "")
                sizes.append(len(lines))
                gone.append(len(places))
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": pa.array(texts, pa.string()),
                                   "n_lines": pa.array(sizes, pa.int64()), "n_dropped": pa.array(gone, pa.int64())})

    return joined.mapInArrow(run, "doc_id bigint, text string, n_lines bigint, n_dropped bigint")
