"""Removes what the logs hold about visitors who asked for it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import strip_ws
from .membership import drop_partners, keep_likely_partners


def same_address(address: Column) -> Column:
    """What two spellings of one address have in common: no white space around it, lower case."""
    return F.lower(strip_ws(address))


def erase_visitors(asked: DataFrame, visits: DataFrame, requests: DataFrame, signals: DataFrame) -> dict[str, DataFrame]:
    """The three logs without the rows of the addresses in ``asked(ip_address)``, by table name.

    Visits and request lines go by their own address, readings by the request that they belong to. All
    other rows and columns stay as they are, also repeated rows and those without an address. A null or
    blank address in ``asked`` names nobody, and asking twice is the same as asking once.
    """
    erased = asked.select(same_address(F.col("ip_address")).alias("_address")).where("_address <> ''").distinct()
    addressed = requests.select("request_id", same_address(F.col("ip_address")).alias("_address"))
    lines = (keep_likely_partners(addressed, erased, "_address").join(erased, "_address", "left_semi")
             .where(F.col("request_id").isNotNull()).select(F.col("request_id").alias("_request")).distinct())
    own = same_address(F.col("ip_address"))
    return {"traffic_log": drop_partners(visits, erased, own, "_address"),
            "web_requests": drop_partners(requests, erased, own, "_address"),
            "request_signals": drop_partners(signals, lines, F.col("request_id"), "_request")}


def account_for_erasure(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Rows before, rows erased and rows left for each table."""
    none = F.lit(0).cast("long")
    counts = [table.agg(F.count(F.lit(1)).alias("_n")).select(F.lit(name).alias("table_name"), *columns)
              for tables, columns in ((before, [F.col("_n").alias("_before"), none.alias("_left")]),
                                      (after, [none.alias("_before"), F.col("_n").alias("_left")]))
              for name, table in tables.items()]
    return (reduce(DataFrame.unionByName, counts).groupBy("table_name").agg(F.sum("_before").alias("rows_before"), F.sum("_left").alias("rows_left"))
            .select("table_name", "rows_before", (F.col("rows_before") - F.col("rows_left")).alias("rows_erased"), "rows_left"))
