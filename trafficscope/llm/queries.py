"""Jobs that apply the corpus operators to whole tables; each takes (spark, data folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficscope.llm import bpe, language, personal_data, quality_model, token_counts
from trafficscope.llm.decontamination import find_leaks
from trafficscope.llm.filter_audit import audit_filters
from trafficscope.llm.importance_resampling import resample
from trafficscope.llm.quality_rules import apply_rules
from trafficscope.llm.repeated_passages import remove_repeats
from trafficscope.llm.similarity_join import similarity_join
from trafficscope.llm.url_filter import judge_urls
from trafficscope.session import shared_root

KEEP_SCORE = 0.7


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of the documents, by a hash of their id, that models never learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score and verdict of every document, learned from the labels of the others."""
    shared_root(spark)
    statistics = quality_model.document_statistics(table(spark, sf_dir, "documents")).checkpoint()
    model = quality_model.fit(statistics, table(spark, sf_dir, "labels").filter(~held_out()))
    return (quality_model.score_quality(statistics, model)
            .select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted")))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document."""
    docs = table(spark, sf_dir, "documents")
    found = language.predict_language(docs, *language.train(docs.filter(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group of near-identical documents that each document belongs to."""
    return similarity_join(table(spark, sf_dir, "documents"))


def token_digests(spark: SparkSession, sf_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document.

    ``vocabulary`` is the path of the vocabulary file; by default the word-level one in the folder
    that the environment variable TOKENIZER_DIR names.
    """
    automaton = bpe.load_automaton(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoded = bpe.encode_texts(table(spark, sf_dir, "documents").select("doc_id", "text"), automaton, decoded="decoded", drop_text=True)
    return encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = personal_data.personal_data(table(spark, sf_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(*personal_data.KINDS[:4]))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = F.col("spans.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in personal_data.KINDS[:4]]
    return found.select("doc_id", *counts, F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, with the item and how much of it matches."""
    return find_leaks(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))


def quality_rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text measures of every document and whether the quality rules keep it."""
    return apply_rules(table(spark, sf_dir, "documents"))


URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block verdict of every page, by rule or by its redirects and canonical links."""
    return judge_urls(table(spark, sf_dir, "pages"), URL_RULES)


def repeated_passages_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that repeat passages of earlier ones, without those passages."""
    return remove_repeats(table(spark, sf_dir, "documents"))


TOKEN_LIMIT = 4_096


def document_token_counts(spark: SparkSession, sf_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Size and token count of every document, and whether it exceeds the context of a model.

    ``vocabulary`` is the path of the vocabulary file; by default the piece vocabulary in the folder
    that the environment variable TOKENIZER_DIR names.
    """
    model = token_counts.read_model(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    counts = token_counts.count_tokens(table(spark, sf_dir, "documents"), model)
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def target_like_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Weight of every document by its likeness to the benchmark's texts, and the rank of the five percent drawn."""
    return resample(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each of five filters removes per language, in every order of the filters."""
    return audit_filters(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))
