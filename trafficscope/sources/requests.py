"""Raw HTTP request lines: read under the declared schema, drop repeated deliveries, write."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .schema import WEB_REQUESTS_SCHEMA
from .traffic import read_table, write_table


def read_web_requests(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Load request lines under their declared schema (client address aliases accepted)."""
    aliases = {"ip_address": ["ip_address", "client_ip", "IP", "ip", "source_ip"]}
    return read_table(spark, path, WEB_REQUESTS_SCHEMA, fmt, aliases=aliases)


def distinct_requests(requests: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``request_id``, keeping ``columns`` (all by default, id always).

    A line delivered twice repeats its id and every column, so the distinct rows of any
    column set that includes the id are exactly one row per request. Lines are shuffled by
    their id before they are merged: a task that reads a large, well compressed file
    would otherwise hold all of its rows in memory. Keeping only the needed columns
    narrows the shuffle.
    """
    if columns is not None:
        requests = requests.select("request_id", *[c for c in columns if c != "request_id"])
    return requests.repartition("request_id").distinct()


def ingest_web_requests(spark: SparkSession, source: str, target: str, fmt: str = "parquet") -> DataFrame:
    """Read request lines, drop repeated deliveries and write the request table.

    Nothing else is dropped or altered; late arrivals stay. A rerun replaces the table.
    Returns the table as written.
    """
    write_table(distinct_requests(read_web_requests(spark, source, fmt)), target)
    return spark.read.parquet(target)
