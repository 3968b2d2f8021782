"""Joins that find most rows without a partner before anything is shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of the broadcast bitmap, each with 64 bits: 16 MB at most, however many keys there are.
BITMAP_WORDS = 1 << 20


def _place(key: Column) -> tuple[Column, Column]:
    """Word and bit (as a number with that bit alone) that stand for a key."""
    code = F.xxhash64(key)
    bit = F.shiftrightunsigned(code, 40).bitwiseAND(F.lit(63)).cast("int")
    return code.bitwiseAND(F.lit(BITMAP_WORDS - 1)), F.call_function("shiftleft", F.lit(1).cast("long"), bit)


def _marked(rows: DataFrame, keys: DataFrame, key: Column, column: str) -> tuple[DataFrame, DataFrame, Column]:
    """Rows with their place, the bitmap of all keys, and whether a row's bit is set there."""
    (own_word, own_bit), (word, bit) = _place(key), _place(F.col(column))
    bitmap = (keys.where(F.col(column).isNotNull()).select(word.alias("_word"), bit.alias("_bits"))
              .groupBy("_word").agg(F.bit_or("_bits").alias("_bits")))
    hit = (F.col("_at") == F.col("_word")) & (F.col("_bits").bitwiseAND(F.col("_bit")) != 0)
    return rows.withColumns({"_at": own_word, "_bit": own_bit}), F.broadcast(bitmap), hit


def keep_likely_partners(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """``rows`` without most of those whose ``column`` is not in ``keys``; none with a partner is lost.

    The keys are hashed into a bitmap of fixed size, which every task gets. With a million keys about
    one row in 70 without a partner stays; with very many keys more do. A join on the column has to follow.
    """
    marked, bitmap, hit = _marked(rows, keys, F.col(column), column)
    return marked.join(bitmap, hit, "left_semi").drop("_at", "_bit")


def drop_partners(rows: DataFrame, keys: DataFrame, key: Column, column: str) -> DataFrame:
    """``rows`` whose ``key`` is not in ``column`` of ``keys``; rows without a key stay, repeated rows too.

    Rows that the bitmap clears stay where they are. Only the others are shuffled to be compared with the
    keys themselves, so removing a few keys from a large log costs two scans and no shuffle of the log.
    """
    marked, bitmap, hit = _marked(rows, keys, key, column)
    clear = marked.join(bitmap, hit, "left_anti")
    unsure = marked.join(bitmap, hit, "left_semi").withColumn("_key", key)
    kept = unsure.join(keys.select(F.col(column).alias("_partner")), F.col("_key") == F.col("_partner"), "left_anti")
    return clear.unionByName(kept.drop("_key")).drop("_at", "_bit")
