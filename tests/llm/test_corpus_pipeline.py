"""Every stage of the corpus pipeline on a small corpus made up for these tests, odd rows included."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from trafficscope.llm import removal


def prose(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choice("abcdefghiklmnoprstu") for _ in range(pick.randint(2, 8))) for _ in range(n)]


ITEM = " ".join(prose(900, 30))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Folder with made-up tables, and the documents: good prose, junk, copies, a leak, personal data and odd rows."""
    folder, pick = str(tmp_path_factory.mktemp("corpus")), random.Random(1)
    good = {k: " ".join(w + "." * (n % 9 == 8) for n, w in enumerate(prose(k, 120))) for k in range(60)}
    junk = {100 + k: "".join(pick.choice("#$%&|<>1234567890 ") for _ in range(600)) for k in range(60)}
    texts = good | junk | {200: good[3], 201: good[3] + " end", 202: f"{' '.join(prose(700, 120))} {ITEM}", 203: f"{good[5][::-1]} a.b@mail.example.com", 204: None, 205: ""}
    rows = [(k, t, "en", "web", len(t or "")) for k, t in texts.items()] + [(None, " ".join(prose(800, 90)), None, None, None), (7, good[7], "en", "web", 5)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, int(k < 100), 0) for k in good | junk], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, "Yes"), (3, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, spark.read.parquet(f"{folder}/documents.parquet")


def ids(frame) -> list:
    return sorted((r.doc_id for r in frame.select("doc_id").collect()), key=repr)


def test_junk_goes_and_prose_stays(spark, corpus):
    kept = ids(corpus_pipeline.keep_good_quality(spark, corpus[1], corpus[0]))
    assert set(range(60)) <= set(kept) and not set(range(100, 160)) & set(kept) and None in kept


def test_one_copy_stays(spark, corpus):
    kept = ids(corpus_pipeline.keep_one_of_each_group(spark, corpus[1], corpus[0]))
    assert kept == sorted([k for k in ids(corpus[1].dropDuplicates(["doc_id"])) if k not in (200, 201)], key=repr)


@pytest.mark.parametrize("stage", ["keep_good_quality", "keep_one_of_each_group", "drop_benchmark_leaks"])
def test_texts_that_stay_are_not_shuffled(spark, corpus, stage):
    kept = getattr(corpus_pipeline, stage)(spark, corpus[1], corpus[0])
    shuffled = kept.filter(F.input_file_name() == "")  # only a task that reads the table knows the file
    assert set(ids(shuffled)) <= {7} and kept.count() > 60  # two rows have this id


@pytest.mark.parametrize("most_bits", [1 << 26, 1 << 15])
def test_just_the_named_documents_are_dropped(spark, monkeypatch, most_bits):
    monkeypatch.setattr(removal, "MOST_BITS", most_bits)
    docs = spark.range(40_000).selectExpr("cast(nullif(id div 2, 3) as int) doc_id", "cast(id as string) text")
    named = spark.range(0, 40_000, 3).selectExpr("nullif(id, 6) doc_id")
    kept = removal.drop_documents(docs, named)
    assert ids(kept) == sorted([None if k == 3 else k for k in range(20_000) if k == 3 or k % 3 or k == 6 for _ in "ab"], key=repr)
    assert kept.columns == docs.columns and kept.distinct().count() == kept.count()


def test_leaks_of_long_items_go(spark, corpus):
    docs = corpus[1].union(spark.createDataFrame([(300, "Yes yes", "en", "web", 7)], corpus[1].schema))
    assert ids(corpus_pipeline.drop_benchmark_leaks(spark, docs, corpus[0])) == [k for k in ids(docs) if k != 202]


def test_personal_data_is_replaced_and_every_row_stays(spark, corpus):
    clean = corpus_pipeline.remove_personal_data(spark, corpus[1], corpus[0])
    assert clean.columns == corpus[1].columns and ids(clean) == ids(corpus[1])
    row = clean.filter("doc_id = 203").first()
    assert "[EMAIL]" in row.text and "@" not in row.text and row.n_chars == len(row.text)


def test_the_whole_pipeline(spark, corpus):
    tokens = {r.doc_id: r for r in corpus_pipeline.run(spark, corpus[0]).collect()}
    assert set(range(60)) <= set(tokens) and not {200, 201, 202, *range(100, 160)} & set(tokens)
    assert all(r.token_ids and r.decoded for k, r in tokens.items() if k is not None and k < 60)


def test_no_stage_fails_without_documents(spark, corpus):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, corpus[1].limit(0), corpus[0]).count() == 0
