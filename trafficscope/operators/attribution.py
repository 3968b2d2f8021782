"""Which campaigns bring visitors in and which close the conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: One visitor's rows are ordered within such stretches of time, and only summaries across them.
DEFAULT_SLICE_SECONDS = 3600


def campaign_attribution(log: DataFrame, slice_seconds: int = DEFAULT_SLICE_SECONDS) -> DataFrame:
    """Conversions per campaign by the visitor's first and by the latest touch before them.

    A touch is a visit with a campaign; a visitor is an exact address, with visits in order of
    ``(ts, row_seq)``. The converting visit's own campaign counts, and earlier conversions don't cut touches
    off. Every campaign of the log has a row, with zeros if it gets no credit; conversions of unknown
    visitors and those without any touch are credited to none.

    A crawler's visits never meet in one task: the latest touch is carried along within one time slice
    of a visitor, which leaves a row per slice and touch, and only these rows are ordered per visitor.
    """
    converted = F.coalesce(F.col("conversion_flag") == "yes", F.lit(False))
    place = F.struct("ts", "row_seq")
    in_slice = Window.partitionBy("ip_address", "_slice").orderBy("ts", "row_seq")
    stretches = (log.where(F.col("ip_address").isNotNull() & (F.col("campaign_source").isNotNull() | converted))
                 .select("ip_address", "ts", "row_seq", "campaign_source", converted.cast("long").alias("_converted"),
                         F.floor(F.unix_micros("ts") / (slice_seconds * 1_000_000)).alias("_slice"))
                 .withColumn("_touch", F.last("campaign_source", ignorenulls=True).over(in_slice))
                 .groupBy("ip_address", "_slice", "_touch")
                 .agg(F.sum("_converted").alias("_conversions"), F.min(place).alias("_from"), F.max(place).alias("_to")))
    # a stretch without a touch is the first of its slice, so all touches that come before it are in earlier slices
    first = F.first("_touch", ignorenulls=True).over(Window.partitionBy("ip_address").orderBy("_from"))
    last = F.last("_touch", ignorenulls=True).over(Window.partitionBy("ip_address").orderBy("_to"))
    credited = stretches.select("_conversions", first.alias("_first"), last.alias("_last")).where("_conversions > 0")
    none = F.lit(0).cast("long")
    credits = credited.select(F.inline(F.array(
        F.struct(F.col("_first").alias("campaign_source"), F.col("_conversions").alias("_by_first"), none.alias("_by_last")),
        F.struct(F.col("_last").alias("campaign_source"), none.alias("_by_first"), F.col("_conversions").alias("_by_last")))))
    every = log.select("campaign_source", none.alias("_by_first"), none.alias("_by_last"))
    return (credits.unionByName(every).where(F.col("campaign_source").isNotNull()).groupBy("campaign_source")
            .agg(F.sum("_by_first").alias("first_touch_conversions"), F.sum("_by_last").alias("last_touch_conversions")))
