"""Text-quality classifier: regularised quadratic discriminant analysis over document statistics.

Each class is a normal distribution of the transformed statistics. Its covariance is shrunk
towards the diagonal of the pooled covariance, which keeps it invertible when a statistic hardly
varies in a class. The score compares the two log densities; each needs one triangular solve with
the Cholesky factor that is computed once and sent to the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficscope.llm.characters import DIGIT, LETTER, PLAIN, SPACE, UPPER, classes, pieces
from trafficscope.llm.word_hashes import word_hashes

STATISTICS = ("log_words", "word_length", "symbols", "upper_case", "digits", "same_as_previous", "repeated_trios", "plain_marks")
SHRINKAGE = 0.1
#: Smallest variance of a statistic, so that a constant one can't decide alone.
LEAST_VARIANCE = 1e-3
#: Log-density differences are divided by this: statistics of real texts have heavier tails than a normal distribution.
TEMPER = 4.0
ROWS_AT_ONCE = 1_000


def document_statistics(docs: DataFrame) -> DataFrame:
    """``(doc_id, statistics)`` for every row; shares are variance-stabilised by arcsin of the root."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(at, ROWS_AT_ONCE)
                values = _statistics(rows.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(list(values), pa.list_(pa.float64()))], ["doc_id", "statistics"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(compute, "doc_id long, statistics array<double>"))


def _statistics(texts: list[str | None]) -> np.ndarray:
    n = len(texts)
    kinds = np.zeros((5, n))  # symbols, upper case, digits, plain marks, all but spaces
    letters = np.zeros(n)
    for owner, codes in pieces(texts):
        kind = classes()[codes]
        for i, hit in enumerate((kind == 0, kind & UPPER, kind & DIGIT, kind & PLAIN, (kind & SPACE) == 0)):
            kinds[i] += np.bincount(owner[hit != 0], minlength=n)
        letters += np.bincount(owner[(kind & LETTER) != 0], minlength=n)
    words, offsets = word_hashes(texts)
    count = np.diff(offsets)
    owner = np.repeat(np.arange(n), count)
    again = np.zeros(len(words), dtype=bool)
    again[1:] = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
    trios = np.zeros(len(words), dtype=np.uint64)
    trios[2:] = words[2:] * np.uint64(3) + words[1:-1] * np.uint64(5) + words[:-2] * np.uint64(7)
    repeated = np.array([1 - len(np.unique(trios[a + 2:b])) / (b - a - 2) if b - a > 2 else 0.0 for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())])
    share = lambda part, whole: np.arcsin(np.sqrt(np.clip(part / np.maximum(whole, 1), 0, 1)))
    return np.column_stack([
        np.log1p(count), np.log1p(kinds[4] / np.maximum(count, 1)), share(kinds[0], kinds[4]), share(kinds[1], letters), share(kinds[2], kinds[4]),
        share(np.bincount(owner[again], minlength=n), count), np.arcsin(np.sqrt(repeated)), share(kinds[3], kinds[4])])


@dataclass
class QualityModel:
    """Means, Cholesky factors, log determinants and log shares of class 0 and class 1."""

    means: np.ndarray
    factors: np.ndarray
    constants: np.ndarray

    def score(self, values: np.ndarray) -> np.ndarray:
        """Probability-like score of class 1 for each row of statistics."""
        logs = []
        for mean, factor, constant in zip(self.means, self.factors, self.constants):
            apart = (values - mean).T
            for k, row in enumerate(factor):  # forward substitution in the triangular factor
                apart[k] = (apart[k] - row[:k] @ apart[:k]) / row[k]
            logs.append(constant - 0.5 * (apart**2).sum(axis=0))
        return 1 / (1 + np.exp(np.clip((logs[0] - logs[1]) / TEMPER, -500, 500)))


def fit(statistics: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit to all rows of ``statistics`` that ``labels(doc_id, quality)`` marks 0 or 1.

    Spark sums counts, values and products per class; only these sums reach the planner. Rows
    labelled more than once count as often; null labels don't count. A class without rows gets the
    distribution of the other, so that scores follow the class shares alone. Without any labelled
    row nothing speaks against a text, and all score 1.
    """
    size = len(STATISTICS)
    value = lambda i: F.element_at("statistics", i + 1)
    rows = (statistics.join(labels.select(F.col("doc_id").cast("long"), F.col("quality").cast("int").alias("label")).filter("label in (0, 1)"), "doc_id")
            .groupBy("label").agg(F.count("*").alias("n"), F.array(*(F.sum(value(i)) for i in range(size))).alias("sums"),
                                  F.array(*(F.sum(value(i) * value(j)) for i in range(size) for j in range(i + 1))).alias("products"))
            .collect())
    count, sums, products = np.zeros(2), np.zeros((2, size)), np.zeros((2, size, size))
    for r in rows:
        count[r.label], sums[r.label] = r.n, r.sums
        products[r.label][np.tril_indices(size)] = r.products
        products[r.label] += np.tril(products[r.label], -1).T
    if not count.sum():
        return QualityModel(np.zeros((2, size)), np.stack([np.eye(size)] * 2), np.array([-1e4, 0.0]))
    empty = count == 0
    sums[empty], products[empty] = sums.sum(axis=0), products.sum(axis=0)
    weight = np.where(empty, count.sum(), count)
    means = sums / weight[:, None]
    spread = products / weight[:, None, None] - means[:, :, None] * means[:, None, :]
    pooled = np.diag(np.maximum(np.diagonal((spread * (weight / weight.sum())[:, None, None]).sum(axis=0)), LEAST_VARIANCE))
    factors = np.linalg.cholesky((1 - SHRINKAGE) * spread + SHRINKAGE * pooled + LEAST_VARIANCE * np.eye(size))
    constants = np.log((count + 1) / (count.sum() + 2)) - np.log(np.diagonal(factors, axis1=1, axis2=2)).sum(axis=1)
    return QualityModel(means, factors, constants)


def score_quality(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """``(doc_id, score)`` for every row; empty and null texts have statistics too, and so a score."""
    shared = statistics.sparkSession.sparkContext.broadcast(model)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shared.value.score(values))], ["doc_id", "score"])

    return statistics.select("doc_id", "statistics").mapInArrow(apply, "doc_id long, score double")
