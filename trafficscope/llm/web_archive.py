"""Resolution of not-modified revisits in web archives.

A crawler that is told "304 Not Modified" stores a revisit record without a body. Each revisit is
joined as of its time to the latest earlier full response of the same canonical address. If the
validators agree, the stored headers are updated with those that a 304 response may change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficscope.llm.url_filter import host_of, path_of

#: Headers that a not-modified response updates; all others describe the stored body and stay.
PERMITTED = ("age", "cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")
#: Records of one address are ordered within such stretches of time, and only summaries across them.
STRETCH_SECONDS = 3600


def canonical_url(url: Column) -> Column:
    """Host, path and query without scheme, default port, fragment and closing slash."""
    host = F.regexp_replace(host_of(url), r":(80|443)$", "")
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^[^?#]*(\?[^#]*)", 1)
    return F.concat(host, F.rtrim(path_of(url), F.lit("/")), query)


def _lower_names(headers: Column) -> Column:
    entries = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    names = F.array_distinct(F.transform(entries, lambda e: e["key"]))
    return F.map_from_arrays(names, F.transform(names, lambda n: F.element_at(F.filter(entries, lambda e: e["key"] == n), -1)["value"]))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """``(record_id, refers_to, outcome, headers)`` for each revisit record.

    ``records`` has ``record_id``, ``url``, ``captured_at``, ``status`` and ``headers`` (a map);
    status 304 marks a revisit and 200 a full response; other rows and columns are ignored.
    ``outcome`` is ``resolved``, ``changed`` (an entity tag, or else a modification date, given by
    both differs) or ``missing`` (no earlier response, no address or no time); only the first has
    merged headers and only the last no ``refers_to``. A response of the same moment isn't earlier;
    of several responses of one moment the highest id counts. Repeated rows are all returned.
    """
    used = records.filter("status in (200, 304)").select(
        "record_id", canonical_url(F.col("url")).alias("address"), "captured_at", (F.col("status") == 200).alias("full"),
        _lower_names(F.coalesce("headers", F.create_map().cast("map<string,string>"))).alias("headers"))
    used = used.withColumn("stretch", F.floor(F.unix_timestamp("captured_at") / STRETCH_SECONDS))
    known = used.filter("address <> '' and captured_at is not null")
    response = F.when(F.col("full"), F.struct("captured_at", "record_id", F.map_entries("headers").alias("entries")))
    known = known.withColumn("response", response)
    within = Window.partitionBy("address", "stretch").orderBy("captured_at", "full", "record_id").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("address").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    latest = (known.groupBy("address", "stretch").agg(F.max("response").alias("latest"))
              .select("address", "stretch", F.last("latest", ignorenulls=True).over(before).alias("carried")))
    revisits = (known.withColumn("own", F.last("response", ignorenulls=True).over(within)).filter("not full")
                .join(latest, ["address", "stretch"]).select("record_id", "headers", F.coalesce("own", "carried").alias("found")))
    lost = (used.filter("not full and (address = '' or captured_at is null)")
            .select("record_id", "headers", F.lit(None).cast(revisits.schema["found"].dataType).alias("found")))
    stored = F.map_from_entries("found.entries")
    plain = lambda tag: F.regexp_replace(tag, "^W/", "")  # revisits compare entity tags weakly
    differs = lambda name: plain(F.element_at("headers", name)) != plain(F.element_at(stored, name))
    changed = F.coalesce(differs("etag"), differs("last-modified"), F.lit(False))
    fresh = F.map_filter("headers", lambda name, _: name.isin(*PERMITTED))
    merged = F.map_concat(F.map_filter(stored, lambda name, _: ~F.array_contains(F.map_keys(fresh), name)), fresh)
    outcome = F.when(F.col("found").isNull(), "missing").when(changed, "changed").otherwise("resolved")
    return (revisits.unionByName(lost).withColumn("outcome", outcome)
            .select("record_id", F.col("found.record_id").alias("refers_to"), "outcome", F.when(F.col("outcome") == "resolved", merged).alias("headers")))
