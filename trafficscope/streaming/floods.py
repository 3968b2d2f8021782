"""Alarms while an address floods the site, from request lines as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..sources.releases import merge_rows, read_merged
from ..sources.schema import WEB_REQUESTS_SCHEMA
from .jobs import _trigger, file_stream

#: Requests of one address in a minute above which it is a flood; the abuse score stops rising there.
FLOOD_REQUESTS = 25
_KEYS = ["ip_address", "minute"]


def request_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Request line files landing in ``folder``."""
    return file_stream(spark, folder, WEB_REQUESTS_SCHEMA, max_files_per_trigger)


def request_floods(stream: DataFrame, limit: int = FLOOD_REQUESTS, watermark: str | None = None) -> DataFrame:
    """Addresses and UTC minutes with more than ``limit`` requests, with the errors among them.

    A request that is delivered again counts once. Without ``watermark`` no line is ever too late, and the state
    keeps every request id. With one (for example ``"2 days"``) ids and minutes older than that are forgotten
    and lines that arrive later are left out, so the state stays bounded.
    """
    lines = stream.where(F.col("ip_address").isNotNull() & F.col("ts").isNotNull()).select(
        "request_id", "ip_address", F.date_trunc("minute", "ts").alias("minute"), F.coalesce(F.col("status") >= 400, F.lit(False)).alias("_error"))
    if watermark:
        lines = lines.withWatermark("minute", watermark).dropDuplicates(["request_id", "minute"])
    else:
        lines = lines.dropDuplicates(["request_id"])
    return lines.groupBy(*_KEYS).agg(F.count(F.lit(1)).alias("requests"), F.count_if("_error").alias("errors")).where(F.col("requests") > limit)


def start_request_floods(stream: DataFrame, target: str, checkpoint: str, available_now: bool = False,
                         processing_time: str | None = "5 seconds", watermark: str | None = None) -> StreamingQuery:
    """Keep the table of floods; an address enters it with the batch in which it passes the limit.

    :func:`read_request_floods` reads the table. A batch that is run again after a stop changes nothing.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        merge_rows(batch.sparkSession, target, batch, _KEYS)

    writer = (request_floods(stream, watermark=watermark).writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, processing_time).start()


def read_request_floods(spark: SparkSession, target: str) -> DataFrame | None:
    """All floods so far; None before the first batch."""
    return read_merged(spark, target)
