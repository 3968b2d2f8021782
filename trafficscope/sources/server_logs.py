"""Raw text logs of web servers, each file with its own order of fields.

A line ``#Fields:`` names the fields of a file, and every other line has one value for each, separated by
single spaces. ``-`` stands for no value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .releases import publish, read_release
from .requests import distinct_requests

#: Column and type for each field that the request table takes over; date and time make up its ``ts``.
COLUMNS = {"c-ip": ("ip_address", "string"), "cs-method": ("method", "string"), "cs-uri": ("path", "string"), "sc-status": ("status", "int"),
           "sc-bytes": ("bytes_sent", "bigint"), "cs(User-Agent)": ("user_agent", "string"), "cs(Referer)": ("referrer", "string")}
_DIRECTIVE = "^#(Version|Fields|Software|Start-Date|End-Date|Date|Remark):"


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``(file, line)`` for every line of the text logs in ``folder``."""
    return spark.read.text(folder).select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("line"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """The request columns of each line, with ``line``, ``file`` and ``broken``.

    A line is broken if it has more or fewer values than its file has fields, lacks its id or time, or holds text
    where a number belongs. So are all lines of a file that doesn't name its fields. Empty lines are left out.
    """
    fields = (lines.where(F.startswith("line", F.lit("#Fields:"))).groupBy("file")
              .agg(F.split(F.trim(F.substring(F.min("line"), 9, 1 << 30)), " +").alias("_fields")))
    places = {field: F.array_position("_fields", field).cast("int") - 1 for field in ("x-request-id", "date", "time", *COLUMNS)}
    fields = fields.select("file", F.size("_fields").alias("_n"), F.struct(*(p.alias(f"_{i}") for i, p in enumerate(places.values()))).alias("_at"))
    # One small row for each file, so that the lines stay where they are read. Missing values become null in one
    # place: with a test in each column, the compiled code gets too long for the JVM to optimise.
    rows = (lines.where((F.col("line") != "") & ~((F.substring("line", 1, 1) == "#") & F.rlike("line", F.lit(_DIRECTIVE))))
            .join(F.broadcast(fields), "file", "left").withColumn("_values", F.transform(F.split("line", " "), lambda v: F.when(~v.isin("-", ""), v))))

    def text(field: str) -> Column:
        return F.get("_values", F.col("_at")[f"_{list(places).index(field)}"])

    ts = F.try_to_timestamp(F.concat(text("date"), F.lit(" "), text("time"), F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))
    columns = {name: text(field).try_cast(kind) for field, (name, kind) in COLUMNS.items()}
    unread = [text(field).isNotNull() & columns[name].isNull() for field, (name, kind) in COLUMNS.items() if kind != "string"]
    whole = F.coalesce(F.size("_values") == F.col("_n"), F.lit(False))
    for fault in unread:
        whole = whole & ~fault
    # a generator, as filters on the result would otherwise repeat the parsing for each column that they name
    parsed = F.struct(text("x-request-id").alias("request_id"), ts.alias("ts"), *(c.alias(name) for name, c in columns.items()), whole.alias("_whole"))
    return (rows.select("file", "line", F.inline(F.array(parsed)))
            .withColumn("broken", ~(F.col("_whole") & F.col("request_id").isNotNull() & F.col("ts").isNotNull()))
            .select("request_id", "ts", *columns, "broken", "file", "line"))


def ingest_server_logs(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Load the text logs in ``folder`` into the request table; broken lines go to a quarantine.

    Lines that were written twice are kept once. Both tables are put in place together in ``target`` and replace
    those of an earlier run. Returns the request table as written.
    """
    parsed = parse_lines(read_lines(spark, folder))
    publish(spark, target, {"web_requests": parsed.where(~F.col("broken")).drop("broken", "file", "line").transform(distinct_requests),
                            "quarantine": parsed.where("broken").select("file", "line")})
    return read_release(spark, target)["web_requests"]
