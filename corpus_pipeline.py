"""Prepares a text corpus for training, stage by stage.

Every stage takes the documents that the one before it kept and returns those that go on, with the
same columns; the last returns their tokens. Stages are written to the shared checkpoint folder, so
that a lost executor costs only the work of the current stage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficscope.llm import bpe, quality_model
from trafficscope.llm.decontamination import find_leaks
from trafficscope.llm.personal_data import sanitise
from trafficscope.llm.queries import KEEP_SCORE, held_out, table
from trafficscope.llm.removal import drop_documents, split_by_ids
from trafficscope.llm.similarity_join import similarity_join
from trafficscope.session import shared_path, shared_root

LEAST_ITEM_WORDS = 10


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects.

    Decisions go by ``doc_id``: of rows that share one, all go if one is rejected. Rows without an id can't be
    named and stay. Without labels nothing is rejected; null and empty texts are scored like others.
    """
    shared_root(spark)
    statistics = quality_model.document_statistics(docs).checkpoint()
    model = quality_model.fit(statistics, table(spark, sf_dir, "labels").filter(~held_out()))
    rejected = quality_model.score_quality(statistics, model).filter(F.col("score") < KEEP_SCORE)
    return drop_documents(docs, rejected)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each group of near duplicates; a repeated row stays once.

    A document without an id can't be named as a copy, and stays unless its text is repeated exactly.
    Only documents that are copies or share their id are shuffled with their texts.
    """
    found = (similarity_join(docs).groupBy("doc_id")
             .agg(F.max(F.col("doc_id") != F.col("component_id")).alias("is_copy"), F.count("*").alias("n"))
             .filter("is_copy or n > 1").checkpoint())
    single, others = split_by_ids(docs, found)
    return single.unionByName(others.join(found.filter("is_copy"), "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark.

    Benchmark items under LEAST_ITEM_WORDS words, such as "Yes", also stand in texts that have nothing to do with it,
    and no document is dropped for them. Null texts hold no passage.
    """
    leaks = find_leaks(docs, table(spark, sf_dir, "benchmark")).filter(F.col("n_words") >= LEAST_ITEM_WORDS)
    return drop_documents(docs, leaks)


def remove_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data, and terms that give it away, in the texts; every row stays, null texts stay null."""
    return sanitise(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with the text that they decode to; null and empty texts have no tokens."""
    automaton = bpe.load_automaton(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return bpe.encode_texts(docs.select("doc_id", "lang", "source", "text"), automaton, decoded="decoded", drop_text=True)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", remove_personal_data),
    ("tokenisation", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the last stage's tokens.

    What a stage has written is removed once the next one is complete, so only the tokens stay.
    """
    docs = table(spark, sf_dir, "documents")
    folder = shared_path(spark, "corpus", uuid.uuid4().hex)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if number:
            before = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{number - 1}")
            before.getFileSystem(spark._jsc.hadoopConfiguration()).delete(before, True)
    return docs
