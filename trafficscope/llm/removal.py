"""Removal of documents by their ids that leaves the texts of all others where they are read.

A join by id would shuffle and sort every text to drop a few. Instead the ids to drop set bits of a
map of bounded size, which every task gets. Documents whose bit isn't set stay for certain and never
leave their task; only the others, most of which go, are joined with the ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficscope.session import shared_root

#: Bits for each id, so that few other documents share a bit with one.
BITS_PER_ID = 64
#: Most bits of a map (8 MB). With more ids than bits, more texts are shuffled than needed.
MOST_BITS = 1 << 26
#: Bits that one row of a map holds, the size of Spark's bitmaps.
BLOCK_BITS = 1 << 15


def split_by_ids(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of ``docs`` whose ``doc_id`` isn't in ``ids(doc_id)``, and the rest: all that are, with a few others.

    A null ``doc_id`` counts as an id like any other. ``ids`` is read twice.
    """
    bits = min(MOST_BITS, max(BLOCK_BITS, 1 << (BITS_PER_ID * ids.count()).bit_length()))
    slot = F.xxhash64(F.col("doc_id").cast(docs.schema["doc_id"].dataType)).bitwiseAND(F.lit(bits - 1))
    block, bit = F.floor(slot / BLOCK_BITS).alias("block"), slot.bitwiseAND(F.lit(BLOCK_BITS - 1)).alias("bit")
    marks = (ids.select(block, bit).repartition("block").groupBy("block").agg(F.bitmap_construct_agg("bit").alias("marks")))
    byte = F.substring("marks", F.floor(F.col("bit") / 8).cast("int") + 1, F.lit(1))
    is_set = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), F.col("bit").bitwiseAND(F.lit(7)).cast("int")) == 1
    marked = (docs.select("*", block, bit).join(F.broadcast(marks), "block", "left")
              .withColumn("is_set", F.coalesce(is_set, F.lit(False))))
    return marked.filter(~F.col("is_set")).select(docs.columns), marked.filter("is_set").select(docs.columns)


def drop_documents(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` without those whose ``doc_id`` is in ``ids(doc_id)``; rows without an id can't be named and stay."""
    shared_root(docs.sparkSession)
    ids = ids.select("doc_id").filter("doc_id is not null").distinct().checkpoint()
    clear, doubtful = split_by_ids(docs, ids)
    return clear.unionByName(doubtful.join(ids, "doc_id", "left_anti"))
