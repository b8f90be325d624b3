"""Toxicity scores from boosted trees over a few dense features.

A lexicon of insults is learned from labelled texts: beginnings of words, and
whole short words, that toxic texts have far more often than others.  The trees see how dense such
words are, how close they stand to words that address the reader, and how much
the text shouts or disguises its words.  Isotonic regression on rows that
neither lexicon nor trees have seen turns the trees' margin into a probability.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tidemark.llm.text import whole_text
from tidemark.llm.word_codes import text_slices
from tidemark.session import checkpoint_root

# labelled rows that the model is fitted on, at most; chosen by a hash of doc_id
TRAINING_ROWS = 20_000
# texts that must hold a beginning of a word, and how much likelier toxic ones must be (natural logarithm)
LEXICON_TEXTS, LEXICON_ODDS = 3, 2.0
LEXICON_SIZE = 5_000
STEMS = (4, 6)
# words from here on, but below the shortest beginning, are known as a whole
SHORTEST_WORD = 2
NEAR_WORDS = 5
# words that address the reader, in English, German, French and Spanish
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch tu toi te ton ta tes vous votre "
                          "tú ti usted ustedes vosotros".split())
# digits and signs that stand for letters in disguised words
DISGUISE = str.maketrans("013457@$", "oieastas")
FEATURES = ("density", "weight", "strongest", "hits", "addressed", "capitals", "shouts", "marks", "disguised", "words")

_TOKEN = re.compile(r"[^\s.,;:!?\"()]+")
_LETTERS = re.compile(r"[^\W\d_]+")
_INSIDE = re.compile(r"[^\W\d_][\d@$*#_-]+[^\W\d_]|([^\W\d_])\1\1")


def stems(word: str) -> set[str]:
    """The beginnings of a lower-case word that the lexicon knows words by; a short word is its own."""
    return {word[:n] for n in STEMS} if len(word) >= SHORTEST_WORD else set()


def plain_words(text: str) -> list[str]:
    """Lower-case words without disguise."""
    return ["".join(_LETTERS.findall(w.translate(DISGUISE) if not w.isalpha() else w)) for w in _TOKEN.findall(text.lower())]


def features(text: str, lexicon: dict[str, float]) -> list[float]:
    """The features of one text, in the order of FEATURES; all 0 for a text without words."""
    words = plain_words(text)
    if not words:
        return [0.0] * len(FEATURES)
    hits, weight, strongest, addressed, last = 0, 0.0, 0.0, 0, -NEAR_WORDS - 1
    waiting: list[int] = []
    for place, word in enumerate(words):
        if word in SECOND_PERSON:
            addressed += sum(place - x <= NEAR_WORDS for x in waiting)
            waiting, last = [], place
        elif len(word) >= SHORTEST_WORD:
            found = lexicon.get(word[:4], 0.0)
            if len(word) > 4:
                found = max(found, lexicon.get(word[:6], 0.0))
            if found:
                hits, weight, strongest = hits + 1, weight + found, max(strongest, found)
                if place - last <= NEAR_WORDS:
                    addressed += 1
                else:
                    waiting.append(place)
    n = len(words)
    return [hits / n, weight / n, strongest, math.log1p(hits), addressed / n, sum(map(str.isupper, text)) / len(text),
            text.count("!") / n, (text.count("?") + text.count("*")) / n, sum(1 for _ in _INSIDE.finditer(text)) / n,
            math.log1p(n)]


def with_features(documents: DataFrame, lexicon: dict[str, float], keep: Sequence[str]) -> DataFrame:
    """The columns to keep, and as ``_features`` the features of each text.

    Only the texts go through Python; the other columns stay where they are.
    """
    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            parts = text_slices([pa.record_batch([column], names=["text"])])
            found = [pa.array([features(x or "", lexicon) for x in part["text"].to_pylist()], pa.list_(pa.float64())) for part in parts]
            yield pa.concat_arrays(found) if found else pa.array([], pa.list_(pa.float64()))

    # as if it were random, so that a filter on the score does not compute the features a second time
    of_text = F.arrow_udf(run, ArrayType(DoubleType())).asNondeterministic()
    keep = [x for x in documents.columns if x in keep and x != "_features"]
    return documents.select(*keep, array_to_vector(of_text(whole_text())).alias("_features"))


def learn_lexicon(labelled: DataFrame) -> dict[str, float]:
    """Log odds of the beginnings of words that mark toxic texts; ``labelled`` has text and toxic."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                found = sorted(set().union(*map(stems, set(plain_words(text or "")))))
                yield pa.record_batch({"stem": pa.array(found, pa.string()), "toxic": pa.array([toxic] * len(found), pa.int32())})

    toxic, every = labelled.agg(F.sum("toxic"), F.count(F.lit(1))).first()
    toxic, clean = toxic or 0, every - (toxic or 0)
    counts = (labelled.select("text", "toxic").mapInArrow(run, "stem string, toxic int").groupBy("stem")
              .agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("texts")))
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("texts") - F.col("toxic") + 0.5) / (clean + 1))
    most = (counts.filter(F.col("toxic") >= LEXICON_TEXTS).withColumn("odds", odds).filter(F.col("odds") >= LEXICON_ODDS)
            .orderBy(F.col("odds").desc(), "stem").limit(LEXICON_SIZE))
    return {row["stem"]: row["odds"] for row in most.collect()}


def score_toxicity(documents: DataFrame, labels: DataFrame, training: Column, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Score every document: the columns to keep, score from 0 to 1 and predicted (1 from 0.5 on).

    ``labels`` has doc_id and toxic (0 or 1); the model learns from its rows
    for which ``training`` holds, TRAINING_ROWS of them at most.  Null and
    empty texts get the score of a text without features.  Where the training
    rows don't hold both labels, every score is their share of toxic rows (0
    without rows).  Rows with a null label are left out; repeated rows are
    scored each.  Columns named score or predicted are replaced.
    """
    checkpoint_root(documents.sparkSession)
    keep = [x for x in keep if x not in ("score", "predicted")]
    chosen = (labels.filter(training & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
              .select(F.col("doc_id").alias("_id"), F.col("toxic").cast("int").alias("toxic"))
              .dropDuplicates(["_id"]).orderBy(F.xxhash64("_id"), "_id").limit(TRAINING_ROWS))
    rows = (documents.select("doc_id", whole_text().alias("text"))
            .join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).drop("_id").checkpoint())
    apart = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(4)) == 0
    share = rows.agg(F.avg("toxic")).first()[0]
    if rows.filter(~apart).select("toxic").distinct().count() < 2:
        score = F.lit(float(share or 0.0))
        return documents.select(*keep, score.alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
    lexicon = learn_lexicon(rows.filter(~apart))
    labelled = with_features(rows, lexicon, ["doc_id", "toxic"]).withColumn("label", F.col("toxic").cast("double")).checkpoint()
    trees = GBTClassifier(featuresCol="_features", predictionCol="_class", maxIter=20, maxDepth=4, stepSize=0.2, seed=7,
                          minInstancesPerNode=5).setRawPredictionCol("_raw").setProbabilityCol("_chance").fit(labelled.filter(~apart))
    held = with_margin(trees, labelled.filter(apart))
    held = held if held.select("label").distinct().count() == 2 else with_margin(trees, labelled)
    isotonic = IsotonicRegression(featuresCol="_margin", predictionCol="_calibrated").fit(held)
    scored = isotonic.transform(with_margin(trees, with_features(documents, lexicon, keep)))
    # within a step of the calibrated curve, the margin still orders texts
    score = 0.99 * F.col("_calibrated") + 0.01 / (1 + F.exp(-2 * F.col("_margin")))
    return scored.select(*keep, score.alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def with_margin(trees: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    """Add the trees' margin, which is above 0 where they take a text for toxic."""
    return trees.transform(rows).withColumn("_margin", vector_to_array("_raw")[1]).drop("_raw", "_chance", "_class")


def drop_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents, with all their columns, that a model of all labels does not take for toxic."""
    marks = documents.select(F.struct("*").alias("_document"), "doc_id", "text")
    scored = score_toxicity(marks, labels, F.lit(True), keep=["_document"])
    return scored.filter("predicted = 0").select("_document.*")
