"""Benchmark decontamination with spaced seeds.

A mask picks some word positions of a window and ignores the others, so a window still matches
when a word at an ignored position was changed. The masked hashes of all benchmark windows are
joined with those of all document windows. Around each hit the document is laid over the benchmark
item, and most words of a stretch there have to be equal, whatever was substituted in between; equal words
elsewhere in a long item don't count. Items shorter than a window are found only as exact copies, by a hash
of all their words.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficscope.llm.text_columns import words_of

#: 1: the word counts, 0: any word may stand there.
MASKS = ("1101100101", "1011010011")
SPAN = 10
#: A leak has this share of so many consecutive words in place (of all words, if the item has fewer).
LEAST_SHARE, STRETCH = 0.8, 16
#: Masked benchmark windows sent to every task at once (24 bytes each); a larger benchmark takes several passes.
BLOCK_WINDOWS = 2_000_000


def _masked(table: DataFrame, kept: list[str]) -> DataFrame:
    """One row for each window and mask: its hash and the 1-based place of its first word.

    ``words`` stays a column, which costs nothing as long as the next step is planned into the same
    generated code: rows that don't match are never built.
    """
    windows = (table.filter(F.size("words") >= SPAN)
               .select(*kept, "words", F.explode(F.sequence(F.lit(1), F.size("words") - SPAN + 1)).alias("place")))
    word = lambda k: F.get("words", F.col("place") + (k - 1))
    hashes = [F.xxhash64(F.lit(m), *(word(k) for k, used in enumerate(mask) if used == "1")) for m, mask in enumerate(MASKS)]
    return windows.select(*kept, "words", "place", F.explode(F.array(*hashes)).alias("seed"))


def _short_leaks(docs: DataFrame, items: DataFrame) -> DataFrame | None:
    """Exact copies of items with fewer words than a window; None if the benchmark has no such item."""
    short = items.filter(F.size("words").between(1, SPAN - 1)).select("item_id", F.col("words").alias("item"), F.xxhash64("words").alias("key")).distinct()
    counts = {r.n: r["count"] for r in short.groupBy(F.size("item").alias("n")).count().collect()}
    if not counts:
        return None
    blocks = math.ceil(sum(counts.values()) / BLOCK_WINDOWS)
    runs = (docs.select("doc_id", words_of(F.lower("text")).alias("words")).select("doc_id", "words", F.explode(F.array(*map(F.lit, sorted(counts)))).alias("n"))
            .filter(F.size("words") >= F.col("n")).select("doc_id", "words", "n", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("n") + 1)).alias("start"))
            .select("doc_id", "start", "n", F.slice("words", F.col("start"), F.col("n")).alias("found")).withColumn("key", F.xxhash64("found")))
    hits = [runs.join(F.broadcast(short.filter(F.pmod("key", F.lit(blocks)) == k)), "key").filter("found = item") for k in range(blocks)]
    return (reduce(DataFrame.union, hits).groupBy("doc_id", "item_id", "n").agg(F.min("start").alias("start"))
            .select("doc_id", "item_id", "start", F.col("n").alias("n_words"), F.col("n").alias("n_equal")))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, start, n_words, n_equal)`` for each benchmark item found in a document.

    ``docs(doc_id, text)`` and ``benchmark(item_id, text)`` may have other columns, which are
    ignored. ``start`` is the 1-based word of the document where the item begins (below 1 if its
    beginning is cut off), ``n_words`` the item's length and ``n_equal`` the words in place. Several
    places of one item in one document give the best. Items under ten words are found only if all their
    words are in place; null texts have no words; repeated rows count once.
    """
    every = benchmark.select("item_id", words_of(F.lower("text")).alias("words"))
    items = every.filter(F.size("words") >= SPAN)
    windows = items.agg(F.sum(F.size("words")) * len(MASKS)).first()[0] or 0
    blocks = max(1, math.ceil(windows / BLOCK_WINDOWS))
    start = F.col("place") - F.col("item_place") + 1

    def hits_of(block: int) -> DataFrame:
        seeds = (_masked(items.filter(F.pmod(F.xxhash64("item_id", "words"), F.lit(blocks)) == block), ["item_id"])
                 .select("seed", "item_id", F.col("place").alias("item_place"), F.size("words").alias("n_words")).distinct())
        return (_masked(docs.select("doc_id", words_of(F.lower("text")).alias("words")), ["doc_id"]).join(F.broadcast(seeds), "seed")
                .select("doc_id", "item_id", start.alias("start"), "n_words", "item_place",
                        F.slice("words", F.greatest(start, F.lit(1)), F.col("n_words") + F.least(start - 1, F.lit(0))).alias("found")))

    hits = reduce(DataFrame.union, map(hits_of, range(blocks)))
    places = hits.groupBy("doc_id", "item_id", "start", "n_words").agg(F.first("found").alias("found"), F.collect_set("item_place").alias("hits"))
    laid = places.join(items.withColumnRenamed("words", "item"), "item_id")
    cut = F.greatest(1 - F.col("start"), F.lit(0))  # words of the item before the document begins
    item = F.slice("item", cut + 1, F.size("found"))
    count = lambda same: F.size(F.filter(same, lambda s: s))
    size = F.least(F.col("n_words"), F.lit(STRETCH))
    # the stretch has the hit in its middle, or ends where the document or the item ends
    begin = lambda place: F.greatest(F.least(place - cut - (STRETCH - SPAN) // 2, F.size("same") - size + 1), F.lit(1))
    real = F.exists("hits", lambda place: count(F.slice("same", begin(place), size)) >= LEAST_SHARE * size)
    best = (laid.withColumn("same", F.zip_with("found", item, lambda a, b: a == b)).withColumn("n_equal", count(F.col("same"))).filter(real)
            .groupBy("doc_id", "item_id").agg(F.max(F.struct("n_equal", (-F.col("start")).alias("s"), "n_words")).alias("best")))
    found = best.select("doc_id", "item_id", (-F.col("best.s")).alias("start"), "best.n_words", "best.n_equal")
    short = _short_leaks(docs, every)
    return found if short is None else found.union(short)
