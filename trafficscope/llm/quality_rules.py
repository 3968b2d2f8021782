"""Quality rules in a short-circuit cascade.

A document is dropped by the first rule that it breaks, so the order decides how much is computed,
not what is kept. Each rule's running time and share of rejected texts are measured on a bounded
sample, and rules run in order of rejections per second.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficscope.llm.text_columns import SPACES, bind, words_of

SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
#: Rows read to put the rules in order.
SAMPLE_ROWS = 500
#: Each rule is timed so often; a smaller difference to reading the rows alone is noise.
RUNS, LEAST_SECONDS = 2, 0.01


def _count(text: Column, letters: str) -> Column:
    """How many of these characters the text has."""
    return F.length(text) - F.length(reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), letters, text))


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    return bind(lines, lambda found: F.size(found) - F.size(F.array_distinct(found)))


def repeated_words(words: Column) -> Column:
    """Words inside three-word windows that the text has twice or more.

    Windows are hashed; only texts in which some window repeats sort them to find their places.
    """
    def covered(places: Column) -> Column:
        return F.aggregate(F.zip_with(places, F.slice(places, 2, F.size(places)), lambda a, b: F.least(F.lit(3), F.coalesce(b - a, F.lit(3)))),
                           F.lit(0), lambda total, n: total + n)

    def twice(ordered: Column) -> Column:
        return F.flatten(F.zip_with(ordered, F.slice(ordered, 2, F.size(ordered)),
                                    lambda a, b: F.when(a["w"] == b["w"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>"))))

    def places(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
        return bind(F.sort_array(F.array_distinct(bind(ordered, twice))), covered)

    def windows(hashes: Column) -> Column:
        size = F.greatest(F.size(hashes) - 2, F.lit(0))
        pairs = F.zip_with(hashes, F.slice(hashes, 2, F.size(hashes)), lambda a, b: F.xxhash64(a, b))
        return F.slice(F.zip_with(pairs, F.slice(hashes, 3, F.size(hashes)), lambda p, c: F.xxhash64(p, c)), F.lit(1), size)

    return bind(bind(F.transform(words, lambda w: F.xxhash64(w)), windows),
                lambda found: F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0)).otherwise(places(found)))


#: Each rule tells from the measures of a text, or from the text itself, whether to reject it.
RULES: dict[str, Callable[[], Column]] = {
    "few_words": lambda: F.col("n_words") < LEAST_WORDS,
    "repetition": lambda: 100 * F.col("n_repeat_words") > 50 * F.col("n_words"),
    "symbols": lambda: 20 * F.col("n_symbols") > F.col("word_chars"),
    "repeated_lines": lambda: 2 * F.col("n_dup_lines") > F.size(F.split("text", "\n")),
    "long_words": lambda: F.col("word_chars") > 20 * F.col("n_words"),
    "shouting": lambda: 5 * _count(F.col("text"), "!") > F.col("n_words"),
}


def measures() -> dict[str, Column]:
    """The measures that rules share, from the columns ``text`` and ``words``."""
    text, words = F.col("text"), F.col("words")
    return {"n_words": F.size(words).cast("long"), "word_chars": F.length(F.array_join(words, "")).cast("long"),
            "n_symbols": _count(text, SYMBOLS).cast("long"), "n_dup_lines": repeated_lines(text).cast("long"),
            "n_repeat_words": repeated_words(words).cast("long")}


def _prepared(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select("doc_id", text.alias("text")).withColumn("words", words_of(F.col("text")))


def cascade_order(docs: DataFrame) -> list[str]:
    """Names of the rules, those that reject most per second of work first.

    Each rule runs alone on a small sample, which comes from the first files of the table. What
    reading these rows takes without a rule is subtracted, and the fastest of several runs counts.
    """
    sample = _prepared(docs).select("text").head(SAMPLE_ROWS)
    if not sample:
        return list(RULES)
    rows = _prepared(docs.sparkSession.createDataFrame([(r.text,) for r in sample], "text string").selectExpr("0 as doc_id", "text").coalesce(1))

    def run(rule: Column) -> tuple[float, int]:
        began = time.perf_counter()
        rejected = rows.select("text", *(m.alias(n) for n, m in measures().items())).filter(rule).count()
        return time.perf_counter() - began, rejected

    idle = min(run(F.length("text") < 0)[0] for _ in range(RUNS))
    worth = {}
    for name, rule in RULES.items():
        runs = [run(rule()) for _ in range(RUNS)]
        worth[name] = (runs[0][1] + 0.5) / len(sample) / max(min(t for t, _ in runs) - idle, LEAST_SECONDS)
    return sorted(worth, key=worth.get, reverse=True)


def apply_rules(docs: DataFrame, order: list[str] | None = None) -> DataFrame:
    """The measures of every row of ``docs(doc_id, text)``, ``base_failed`` and ``kept``.

    ``base_failed`` covers the rules on few words and repetition; ``kept`` is true if no rule
    rejects the text. A null text counts as empty and fails. Other columns are ignored. ``order``
    fixes the order of the rules, which changes the running time only.
    """
    broken = F.lit(False)
    for name in reversed(order or cascade_order(docs)):
        broken = F.when(F.coalesce(RULES[name](), F.lit(False)), True).otherwise(broken)
    measured = _prepared(docs).select("doc_id", "text", *(m.alias(n) for n, m in measures().items()))
    return measured.select("doc_id", *measures(), (RULES["few_words"]() | RULES["repetition"]()).alias("base_failed"), (~broken).alias("kept"))
