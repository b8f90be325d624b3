"""The pipeline from raw documents to token ids, on small rows with odd cases."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidemark.llm.exact_dedup import drop_repeats
from tidemark.llm.jaccard_join import drop_similar
from tidemark.llm.mixing import take_mix

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def numbered(*numbers):
    return " ".join(f"word{x}" for x in numbers)


@pytest.fixture()
def folder(spark, tmp_out):
    """Made-up documents: clean ones, insults, copies, near copies, and rows without text or id."""
    clean = [(i, numbered(*range(i * 50, i * 50 + 40)), "en", "web" if i % 3 else "books", 1) for i in range(60)]
    toxic = [(100 + i, f"you are a stupid oaf and you {numbered(i)} idiot!", "en", "web", 1) for i in range(60)]
    others = [(200, clean[1][1].upper(), "en", "web", 1), (201, clean[2][1] + " end", "en", "web", 1), (202, None, None, None, None),
              (None, numbered(*range(9000, 9040)), "en", None, 1), (204, numbered(*range(9999, 99999)), "en", "web", 1)]
    spark.createDataFrame(clean + toxic + others, SCHEMA).write.parquet(f"{tmp_out}/documents.parquet")
    labels = [(i, 1, 0) for i in range(60)] + [(100 + i, 0, 1) for i in range(60)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_out}/labels.parquet")
    return tmp_out


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs vocabulary files")
def test_every_stage_keeps_what_it_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        docs = docs.checkpoint()
        left.append({r.doc_id for r in docs.select("doc_id").collect()})
    clean = set(range(60))
    assert left[0] == clean | {200, 201, 202, None, 204}
    assert left[1] == left[0] - {1}
    # of two near copies, one stays
    assert len(left[2] & {2, 201}) == 1 and left[2] | {2, 201} == left[1]
    assert left[3] <= left[2] - {202}
    found = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in found.select("doc_id").collect()} == left[3] and "text" not in found.columns


def test_stages_keep_columns_with_clashing_names(spark):
    names = ["_id", "_key", "_kept_id", "_kept_digest", "_digest", "_source", "_times", "_pass", "repeated", "__id"]
    docs = spark.createDataFrame([(1, "One two.", "a"), (2, "one TWO.", "a"), (None, "three", None), (None, "three", None)],
                                 "doc_id long, text string, source string").withColumns({x: F.lit(7) for x in names})
    for stage, ids in ((drop_repeats, [None, 2]), (drop_similar, [None, None, 1]), (take_mix, None)):
        found = stage(docs)
        rows = found.collect()
        assert found.columns == docs.columns and {r[x] for r in rows for x in names} == {7}
        assert ids is None or sorted((r.doc_id for r in rows), key=lambda x: x or 0) == ids


def test_empty_table(spark, tmp_out):
    docs = spark.createDataFrame([], SCHEMA)
    docs.write.parquet(f"{tmp_out}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_out}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, tmp_out).collect() == []
