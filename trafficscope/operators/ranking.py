"""Positions in a global order without moving every row into one task.

``row_number()`` over a window with no partition key sends the whole input to a single
task. :func:`rank_rows` instead range-sorts the rows across tasks, counts rows per sorted
partition, and adds to each row the number of rows in the partitions before it. The only
data gathered in one place is one count per partition, whose size is bounded by the
number of partitions, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import shared_root, shuffle_width

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def rank_rows(df: DataFrame, order: list[Column], name: str = "rank",
              partition_by: list[str] | None = None, dtype: str = "int") -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order`` (within ``partition_by``).

    ``order`` must be a total order (end it with a unique key) for the result to be
    repeatable. The sorted rows are checkpointed once, so the partition ids used for the
    offsets are the ones the rows actually landed in. Over 2^31 rows need ``dtype`` "long".
    """
    keys = list(partition_by or [])
    spark = df.sparkSession
    shared_root(spark)  # makes sure a checkpoint directory exists
    tagged = (
        df.orderBy(*[F.col(k).asc_nulls_first() for k in keys], *order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    stats = tagged.groupBy("_pid", *keys).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1) \
        if keys else Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    joined = tagged.join(F.broadcast(stats.select("_pid", *keys, "_offset", "_first")),
                         ["_pid", *keys], "inner") if not keys else \
        tagged.join(stats.select("_pid", *keys, "_offset", "_first"), ["_pid", *keys], "inner")
    ranked = joined.withColumn(name, (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast(dtype))
    return ranked.drop("_pid", "_mid", "_offset", "_first")


def top_k(df: DataFrame, order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``order`` with ``name`` = 1..k.

    ``limit`` after ``orderBy`` plans as a per-task top-k followed by a merge of at most
    ``k`` rows per task, so only O(k x tasks) rows meet in one place.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, keys: list[str], order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``order`` in every group, with ``name`` = 1..k.

    Spark cuts each group down to ``k`` rows inside every task before it shuffles. So that a group
    holding a large share of very many tasks doesn't end in one of them with all those rows, a first
    round merges them in shares of the session's shuffle partitions.
    """
    def best(rows: DataFrame, by: list[str]) -> DataFrame:
        return rows.withColumn(name, F.row_number().over(Window.partitionBy(*by).orderBy(*order))).where(F.col(name) <= k)

    shares = max(1, int(shuffle_width(df.sparkSession) ** 0.5))
    merged = best(df.withColumn("_share", F.pmod(F.spark_partition_id(), F.lit(shares))), [*keys, "_share"]).drop("_share", name)
    return best(merged, keys).withColumn(name, F.col(name).cast("int"))
