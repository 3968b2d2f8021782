"""Which pages lead to sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import pct
from ..functions.text import is_bot_label
from .membership import keep_likely_partners

DAY = 86_400_000_000


def converting_pages(log: DataFrame, requests: DataFrame) -> DataFrame:
    """Visits and conversions that each page leads to, and the share that converts.

    A page leads to a visit if the visit's address opened it in the 24 hours up to the visit, once or many
    times. Pages are paths up to the first ``?``. Bot visits don't count; requests delivered twice change nothing.

    Visits and page openings never meet in pairs. For a visit on one day, only an address's first opening of
    the page on that day and its last one on the day before matter: the page leads to all visits from the one
    on and up to 24 hours after the other. Both are places in the day's visits in order of time, and running
    counts at these places give the number of visits in between, to which the page doesn't lead.
    """
    at = F.unix_micros("ts")
    visits = log.where(F.col("ip_address").isNotNull() & F.col("ts").isNotNull() & ~is_bot_label(F.col("traffic_type")))
    converted = F.coalesce(F.col("conversion_flag") == "yes", F.lit(False)).cast("long")
    opened = (keep_likely_partners(requests.select("ip_address", "path", "ts"), visits, "ip_address")
              .where(F.col("path").isNotNull() & F.col("ts").isNotNull())
              .select("ip_address", F.substring_index("path", "?", 1).alias("page"), at.alias("_at"), F.floor(at / DAY).alias("_day"))
              .groupBy("ip_address", "page", "_day").agg(F.min("_at").alias("_first"), F.max("_at").alias("_last")))
    # at the same instant the first opening comes before a visit, and the end of the 24 hours after it
    none = F.lit(0).cast("long")
    place = lambda day, at, kind: F.struct(day.alias("_day"), at.alias("_at"), F.lit(kind).alias("_kind"))
    places = opened.select("ip_address", "page", F.inline(F.array(
        place(F.col("_day"), F.col("_first"), 0), place(F.col("_day") + 1, F.col("_last") + DAY, 2))), none.alias("_visit"), none.alias("_conversion"))
    events = places.unionByName(visits.select(
        "ip_address", F.lit(None).cast("string").alias("page"), F.floor(at / DAY).alias("_day"), at.alias("_at"), F.lit(1).alias("_kind"),
        F.lit(1).cast("long").alias("_visit"), converted.alias("_conversion")))
    day = Window.partitionBy("ip_address", "_day")
    so_far = day.orderBy("_at", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = events.select("ip_address", "_day", "page", "_kind", *[
        F.sum(c).over(w).alias(c + name) for c in ("_visit", "_conversion") for w, name in ((day, "_all"), (so_far, "_before"))]).where("page is not null and _visit_all > 0")

    def led_to(c: str):
        until_first = F.coalesce(F.max(F.when(F.col("_kind") == 0, F.col(f"{c}_before"))), F.max(f"{c}_all"))
        after_last = F.coalesce(F.max(F.when(F.col("_kind") == 2, F.col(f"{c}_before"))), none)
        return F.max(f"{c}_all") - F.greatest(until_first - after_last, none)

    return (counted.groupBy("ip_address", "_day", "page").agg(led_to("_visit").alias("_visits"), led_to("_conversion").alias("_conversions"))
            .groupBy("page").agg(F.sum("_visits").alias("visits"), F.sum("_conversions").alias("conversions")).where("visits > 0")
            .select("page", "visits", "conversions", pct(F.col("conversions"), F.col("visits")).alias("conversion_rate")))
