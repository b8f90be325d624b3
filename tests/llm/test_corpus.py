"""Corpus operators on small rows, against brute-force versions and the tokenizers library.

All texts are made up for the tests, insults included.
"""

import hashlib
import os
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm import (bpe, exact_dedup, jaccard_join, language_model, line_dedup, merkle, mixing, sharding, token_files,
                          toxicity)
from tidemark.llm.wavelet import WaveletMatrix
from tidemark.session import scratch_dir

LONG = "the same notice stands at the foot of every page here"
BASE = " ".join(f"word{i}" for i in range(60))
TEXTS = [None, "", "A b", "a B", "It's 12  o'clock <|endoftext|>\n\n x", BASE, BASE + " more", BASE.replace("word30", "other"),
         "ähnlich é 日本", *[f"start {i}\n {LONG.upper() if i % 2 else LONG} \nend" for i in range(6)]]
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars int, size int"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None, None if i % 5 == 0 else f"s{i % 3}", None, 7) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def vocabulary(name):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def test_bpe_equals_the_library_and_decodes_to_the_text(docs, empty):
    spec = vocabulary("byte_bpe_50k.json")
    library = Tokenizer.from_str(spec)
    found = {r.doc_id: r for r in bpe.round_trip_digests(docs, spec).collect()}
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[i].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert found[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert bpe.round_trip_digests(empty, spec).count() == 0


def test_token_files_hold_all_ids_in_order(spark, docs):
    spec, path = vocabulary("word_bpe_49k.json"), scratch_dir(spark, "test-tokens")
    library = Tokenizer.from_str(spec)
    token_files.write_tokens(docs, spec, path)
    ids = [library.encode(t or "", add_special_tokens=False).ids + [1] for t in TEXTS]
    found = sorted(token_files.read_documents_back(spark, path).collect())
    assert [r.n_tokens for r in found] == list(map(len, ids))
    assert [r.start for r in found] == [sum(map(len, ids[:i])) for i in range(len(ids))]
    ends = {(r.doc_id, r.position) for r in token_files.find_token(spark, path, 1).collect()}
    assert ends >= {(i, len(x) - 1) for i, x in enumerate(ids)}


def test_wavelet_matrix_answers_like_the_plain_sequence():
    numbers = np.random.default_rng(2).integers(0, 40, 3000).astype(np.uint16)
    matrix = WaveletMatrix.build(numbers, 6)
    assert (matrix.numbers() == numbers).all() and (matrix.access(np.arange(3000)) == numbers).all()
    assert matrix.positions(7, 100, 2000).tolist() == (100 + np.flatnonzero(numbers[100:2000] == 7)).tolist()
    assert matrix.count(7, 100, 2000) == (numbers[100:2000] == 7).sum() and matrix.count(99) == 0


def test_exact_groups_keep_the_largest_id(docs):
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.mark_repeats(docs).collect()}
    assert found[0] == found[1][:2] + (False,) == (1, 2, False) and found[2] == (3, 2, False) and found[5] == (5, 1, True)


def test_one_row_stays_of_each_text_that_repeats_under_one_id(spark):
    rows = [(None, "one"), (None, "one"), (None, "two"), (None, "two"), (4, "three"), (4, "three"), (4, "four"), (4, "four")]
    found = exact_dedup.drop_repeats(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert sorted(r.text for r in found.collect()) == ["four", "one", "three", "two"]


def test_similar_groups(docs, empty):
    found = {r.doc_id: r for r in jaccard_join.similar_groups(docs).collect()}
    assert [found[i].component_id for i in range(9)] == [0, 1, 2, 2, 4, 5, 5, 5, 8]
    assert found[0].n_shingles == 0 and found[2].n_shingles == 1 and found[5].n_shingles == 56
    assert jaccard_join.similar_groups(empty).count() == 0


def test_repeated_lines_stay_in_the_newest_document(docs, empty):
    found = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert found[9] == ("start 0\nend", 3, 1) and found[14] == (TEXTS[14], 3, 0) and found[0] == ("", 1, 0)
    assert line_dedup.drop_repeated_lines(empty).count() == 0


@pytest.mark.parametrize("shared_id", [None, 3])
def test_texts_with_one_id_lose_only_their_own_repeated_lines(spark, shared_id):
    rows = [(i, LONG) for i in range(10, 16)] + [(shared_id, f"{LONG}\nfirst"), (shared_id, f"second\n{LONG}\nthird")]
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert sorted(r.text for r in found.collect() if r.doc_id == shared_id) == ["first", "second\nthird"]


def test_fingerprints_of_edited_texts(docs, empty):
    found = {r.doc_id: r for r in merkle.compare_with_edits(docs).collect()}
    assert found[0].fingerprint == found[1].fingerprint and found[0].near_next == 1.0
    last = TEXTS[-1][:len(TEXTS[-1]) - len(TEXTS[-1]) // 2]  # the first document, which follows, is empty
    assert found[len(TEXTS) - 1].edited_sha256 == hashlib.sha256(last.encode()).hexdigest()
    trees = docs.limit(1).select(merkle.edited_paragraphs(merkle.sections(F.lit("a\nb\n\nc")), merkle.sections(F.lit("a\nx\n\nc"))))
    assert [tuple(x) for x in trees.first()[0]] == [(0, 1)]
    assert merkle.compare_with_edits(empty).count() == 0


def test_two_fingerprints_locate_an_edit(spark):
    rows = spark.createDataFrame([("a\nb. c\n\nd", "a\nb. x\n\nd")], "one string, other string")
    prints = rows.select(*[merkle.fingerprint(merkle.sections(F.col(x))).alias(x) for x in rows.columns])
    found = prints.select(merkle.edited_paragraphs(merkle.branches(F.col("one")), merkle.branches(F.col("other")))).first()[0]
    assert [tuple(x) for x in found] == [(0, 1)]


def test_half_edited_text_without_stops_stays_alike(spark):
    rows = [(1, " ".join(f"one{i}" for i in range(200))), (2, " ".join(f"two{i}" for i in range(200))), (3, "\n"), (4, "")]
    found = {r.doc_id: r for r in merkle.compare_with_edits(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert 0.2 < found[1].near_edited < 0.5 and found[1].near_next == 0 and found[3].near_next == 0


def test_ranges_stay_small_with_an_outlying_id_and_without_ids(spark, monkeypatch):
    monkeypatch.setattr(merkle, "RANGE_DOCUMENTS", 10)
    ids = [None] * 300 + list(range(699)) + [2**62]
    rows = spark.createDataFrame([(x, f"text {i}") for i, x in enumerate(ids)], "doc_id bigint, text string")
    sizes, ranged = [], merkle.range_number
    monkeypatch.setattr(merkle, "range_number", lambda *a: sizes.append(ranged(*a)) or sizes[0])
    found = merkle.with_next_text(rows).collect()
    assert sorted(r.next_text for r in found) == sorted(r.text for r in found)
    follows = {r.text: r.next_text for r in found}
    assert all(follows[f"text {i}"] == f"text {i + 1}" for i in range(300, 999))
    keyed = rows.withColumns({"key": F.coalesce("doc_id", F.lit(-2**63)), "mark": F.xxhash64("text")})
    assert keyed.groupBy(sizes[0]).count().agg(F.max("count")).first()[0] < 40


def test_language_model_counts(docs):
    found = {r.doc_id: r for r in language_model.score_texts(docs, F.col("doc_id") != 2, F.col("doc_id") == 3).collect()}
    assert found[2].n_tokens == 3 and found[2].n_known == 3 and found[0].n_tokens == 1
    assert found[2].train_tokens == sum(len((t or "").split()) + 1 for i, t in enumerate(TEXTS) if i != 2)
    assert all(r.score < 0 for r in found.values())


def test_mix_and_shards(docs, empty):
    mixed = mixing.mix_sources(docs).collect()
    assert all(0 <= r.taken <= 2 * r.size for r in mixed) and len(mixed) == len(TEXTS)
    placed = sharding.assign_shards(docs, 4).collect()
    counts = [sum(r.shard == s for r in placed) for s in range(4)]
    assert max(counts) - min(counts) <= 1 and sum(counts) == len(TEXTS)
    assert mixing.mix_sources(empty).count() == 0


@pytest.mark.parametrize("shared_id", [None, 3])
def test_mix_keeps_its_targets_when_documents_share_an_id(spark, shared_id):
    rows = [(shared_id, f"four words in {i}", f"s{i % 3}") for i in range(60)]
    taken = mixing.take_mix(spark.createDataFrame(rows, "doc_id bigint, text string, source string"))
    # 80 words a source; the targets are 160, 67 and 133 words
    assert {r.source: r["count"] for r in taken.groupBy("source").count().collect()} == {"s0": 40, "s1": 17, "s2": 34}


def test_toxicity_of_planted_insults(spark):
    rows = [(i, f"plain words number {i} are here" + (" you stupid1 numbskull" if i % 4 == 0 else ""), i % 4 == 0) for i in range(200)]
    made = spark.createDataFrame(rows, "doc_id bigint, text string, bad boolean")
    labels = made.select("doc_id", F.col("bad").cast("int").alias("toxic"))
    scored = toxicity.score_toxicity(made, labels, F.col("doc_id") < 150, keep=["doc_id", "bad"]).collect()
    assert all(r.predicted == int(r.bad) for r in scored)
    assert toxicity.score_toxicity(made, labels.limit(0), F.lit(True)).filter("score = 0").count() == 200


def test_short_insults_enter_the_lexicon(spark):
    rows = [(f"number {i} is an " + ("oaf" if i % 2 else "elm"), i % 2) for i in range(40)]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, toxic int"))
    assert set(lexicon) == {"oaf"}
    assert toxicity.features("you oaf", lexicon)[0] == 0.5 and toxicity.features("you elm", lexicon)[0] == 0
