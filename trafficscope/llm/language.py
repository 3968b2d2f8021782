"""Language identification with multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficscope.llm.characters import LETTER, classes, pieces

BUCKETS = 1 << 14
ORDERS = (1, 2, 3)
#: Added to every count, so that an n-gram unseen in a language doesn't rule it out.
SMOOTHING = 0.5
ROWS_AT_ONCE = 1_000
UNDETERMINED = "und"


def ngrams(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(text number, bucket)`` of all n-grams; runs of other characters than letters count as one space."""
    for owner, codes in pieces([t.lower() if t else t for t in texts]):
        letter = (classes()[codes] & LETTER) > 0
        keep = letter | np.concatenate([[False], letter[:-1]])
        owner, codes = owner[keep], np.where(letter, codes, 32)[keep].astype(np.uint64)
        for order in ORDERS:
            n = max(0, len(codes) - order + 1)
            value = np.full(n, order, dtype=np.uint64)
            for k in range(order):
                value = (value + codes[k:k + n]) * np.uint64(0x9E3779B97F4A7C15)
                value ^= value >> np.uint64(29)
            inside = (owner[:n] == owner[order - 1:order - 1 + n]) & ((codes[:n] != 32) | (order > 1))
            yield owner[:n][inside], (value[inside] % np.uint64(BUCKETS)).astype(np.int64)


def train(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and their log-probability matrix (bucket by language) from ``labelled(text, lang)``.

    Counts are summed over all rows by Spark; only languages times ``BUCKETS`` sums reach the
    planner, whatever the number of rows. The last row of the matrix holds the log shares of rows.
    Rows with a null text or language are left out. Without rows there are no languages.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                texts, langs = (c.to_pylist() for c in batch.slice(at, ROWS_AT_ONCE).columns)
                known, place = np.unique(np.array(langs, dtype=object), return_inverse=True)
                sums = np.zeros((len(known), BUCKETS + 1), dtype=np.int64)
                sums[:, BUCKETS] = np.bincount(place, minlength=len(known))
                for owner, bucket in ngrams(texts):
                    flat = np.bincount(place[owner] * (BUCKETS + 1) + bucket, minlength=sums.size)
                    sums += flat.reshape(sums.shape)
                for lang, row in zip(known, sums):
                    total[lang] = total[lang] + row if lang in total else row
        for lang, row in total.items():
            used = np.flatnonzero(row)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(row[used], pa.int64())],
                                             ["lang", "bucket", "n"])

    sums = (labelled.select(F.col("text").cast("string"), F.col("lang").cast("string")).filter("text is not null and lang is not null")
            .mapInArrow(count, "lang string, bucket int, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    langs = sorted(sums["lang"].unique())
    counts = np.zeros((BUCKETS + 1, len(langs)))
    if langs:
        counts[sums["bucket"].to_numpy(), np.searchsorted(langs, sums["lang"])] = sums["n"]
    grams = counts[:BUCKETS] + SMOOTHING
    rows = counts[BUCKETS:] / max(1, counts[BUCKETS].sum())
    return langs, np.log(np.vstack([grams / grams.sum(axis=0), rows]))


def predict_language(docs: DataFrame, langs: list[str], matrix: np.ndarray) -> DataFrame:
    """All rows of ``docs(doc_id, text)`` as ``(doc_id, lang_pred, score)``.

    ``score`` is the posterior probability of the predicted language. A text that is null or has
    no letter gives ``und`` and 0. Of equal languages the first in the alphabet wins.
    """
    shared = docs.sparkSession.sparkContext.broadcast((langs, matrix))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, logs = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(at, ROWS_AT_ONCE)
                n = rows.num_rows
                found, total = np.zeros(n, dtype=np.int64), np.tile(logs[BUCKETS], (n, 1))
                for owner, bucket in ngrams(rows.column(1).to_pylist()):
                    found += np.bincount(owner, minlength=n)
                    for k in range(len(names)):
                        total[:, k] += np.bincount(owner, weights=logs[bucket, k], minlength=n)
                if names:
                    best = total.argmax(axis=1)
                    odds = np.exp(total - total.max(axis=1, keepdims=True))
                    share = odds.max(axis=1) / odds.sum(axis=1)
                known = (found > 0) & bool(names)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array([names[best[i]] if known[i] else UNDETERMINED for i in range(n)], pa.string()),
                     pa.array([float(share[i]) if known[i] else 0.0 for i in range(n)], pa.float64())],
                    ["doc_id", "lang_pred", "score"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(score, "doc_id long, lang_pred string, score double"))
