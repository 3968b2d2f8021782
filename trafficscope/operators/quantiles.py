"""Exact and approximate quantiles of a numeric column.

Spark's exact ``percentile`` aggregate keeps every distinct value of the column in one task's memory.
:func:`exact_quantile` reads the input once into a table of counts per value, sums the counts up by value
range, and looks for the wanted ranks only in the ranges that hold them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import nan_to_null
from ..session import shared_root, shuffle_width


def exact_quantile(df: DataFrame, column: str, q: float, ranges: int | None = None) -> float | None:
    """Linearly interpolated ``q`` quantile of the non-null, non-NaN values of ``column``.

    With ``n`` values sorted ascending and ``p = q * (n - 1)``, the result is
    ``v[floor(p)] + (p - floor(p)) * (v[ceil(p)] - v[floor(p)])``. ``None`` when there is
    no value. A task holds one of ``ranges`` value ranges (by default the session's shuffle partitions).
    """
    spark = df.sparkSession
    shared_root(spark)
    counts = (df.select(nan_to_null(F.col(column)).alias("v")).where("v is not null")
              .groupBy("v").agg(F.count(F.lit(1)).alias("n")).checkpoint())
    parts = (counts.repartitionByRange(ranges or shuffle_width(spark), "v").groupBy(F.spark_partition_id())
             .agg(F.min("v").alias("low"), F.max("v").alias("high"), F.sum("n").alias("n")).collect())
    if not parts:
        return None
    p = q * (sum(part.n for part in parts) - 1)
    found, before = {}, 0
    for part in sorted(parts, key=lambda r: r.low):
        ranks = [r for r in {math.floor(p), math.ceil(p)} if before <= r < before + part.n]
        if ranks:
            upto = F.sum("n").over(Window.orderBy("v")) + before
            row = (counts.where(F.col("v").between(part.low, part.high)).select("v", upto.alias("upto"))
                   .agg(*[F.min(F.when(F.col("upto") > r, F.col("v"))) for r in ranks]).first())
            found |= dict(zip(ranks, row))
        before += part.n
    low = found[math.floor(p)]
    return low + (p - math.floor(p)) * (found[math.ceil(p)] - low)


def approx_quantile(column: Column, q: float, accuracy: int = 10_000) -> Column:
    """Aggregate: a value whose rank is within ``n / accuracy`` of ``q * n`` (GK sketch)."""
    return F.percentile_approx(nan_to_null(column), F.lit(q), F.lit(accuracy))
