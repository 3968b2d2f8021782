"""Repeatable samples of the visit log.

Every sample draws from a 63-bit hash of ``(seed, row_seq)``, so the chosen rows depend on
the data and the seed only, never on how the input is split into tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import strip_ws
from ..session import shared_root

_HASH_SPACE = float(2 ** 63)
_BIN_BITS = 20          # the exact stratified sample counts hash values in 2^20 bins
_BIN_SHIFT = 63 - _BIN_BITS


def sample_key(seed: int, key: str = "row_seq") -> Column:
    """Uniform non-negative 63-bit draw per row for ``seed``."""
    return F.xxhash64(F.lit(seed), F.col(key)).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))


def sample_log(log: DataFrame, n: int = 500, seed: int = 42, key: str = "row_seq") -> DataFrame:
    """``min(n, rows)`` rows without replacement, each row equally likely.

    The rows with the ``n`` smallest draws are kept; ``orderBy().limit()`` runs as a
    per-task top-n and a merge of at most ``n`` rows per task.
    """
    draw = sample_key(seed, key)
    return (log.withColumn("_draw", draw).orderBy("_draw", key).limit(n).drop("_draw"))


def stratum_of(log: DataFrame, by: str) -> Column:
    """Stratum key: the column with surrounding white space removed, case kept."""
    return strip_ws(F.col(by)) if by in log.columns else F.lit(None).cast("string")


def stratified_sample(log: DataFrame, by: str = "traffic_type", fraction: float = 0.1,
                      seed: int = 42, key: str = "row_seq") -> DataFrame:
    """Exactly ``ceil(fraction * N)`` rows from every stratum of ``N`` rows.

    Keeps, per stratum, the rows with the smallest draws, up to a cut-off that is found from counts. The
    draws are counted in 2^20 bins per stratum; a running count over that bounded table tells the bin
    that the quota ends in, and only the keys of that bin's rows (about ``N / 2^20``) are shuffled and
    ranked. The log itself is then filtered in place. A null label is a stratum of its own; ``key`` is unique.
    """
    value = stratum_of(log, by)
    stratum = F.struct(value.isNull().alias("is_null"), F.coalesce(value, F.lit("")).alias("value"))
    draw = sample_key(seed, key)
    draws = log.select(stratum.alias("_stratum"), draw.alias("_draw"), F.col(key).alias("_key"), F.shiftright(draw, _BIN_SHIFT).alias("_bin"))
    by_bin = Window.partitionBy("_stratum").orderBy("_bin")
    upto = F.sum("_n").over(by_bin)
    total = F.sum("_n").over(Window.partitionBy("_stratum"))
    ends = (draws.groupBy("_stratum", "_bin").agg(F.count(F.lit(1)).alias("_n"))
            .select("_stratum", "_bin", (upto - F.col("_n")).alias("_before"), upto.alias("_upto"),
                    F.ceil(total * F.lit(float(fraction))).cast("long").alias("_quota"))
            .where((F.col("_before") < F.col("_quota")) & (F.col("_quota") <= F.col("_upto"))))
    in_bin = Window.partitionBy("_stratum", "_bin").orderBy("_draw", "_key")
    cuts = (draws.join(_small(ends), ["_stratum", "_bin"])
            .withColumn("_place", F.col("_before") + F.row_number().over(in_bin)).where(F.col("_place") == F.col("_quota"))
            .select("_stratum", F.struct("_draw", "_key").alias("_cut")))
    kept = log.withColumns({"_stratum": stratum, "_at": F.struct(draw.alias("_draw"), F.col(key).alias("_key"))})
    return kept.join(_small(cuts), "_stratum").where(F.col("_at") <= F.col("_cut")).select(*log.columns)


#: Strata that are looked up without a shuffle; more are joined by one.
_BROADCAST_STRATA = 100_000


def _small(strata: DataFrame) -> DataFrame:
    """One row per stratum, computed once, to be broadcast if there are few enough of them."""
    shared_root(strata.sparkSession)
    strata = strata.checkpoint()
    return F.broadcast(strata) if strata.count() <= _BROADCAST_STRATA else strata


def stratified_sample_approx(log: DataFrame, by: str = "traffic_type", fraction: float = 0.1,
                             seed: int = 42, key: str = "row_seq",
                             fractions: dict | None = None) -> DataFrame:
    """Keep each row independently with probability ``fraction`` (per-stratum if given).

    A filter on the row's hash draw: no shuffle, repeatable, class shares approximately
    preserved. ``fractions`` maps stratum values to their own probability.
    """
    draw = sample_key(seed, key)
    if fractions:
        stratum = stratum_of(log, by)
        p = F.lit(float(fraction))
        for value, f in fractions.items():
            p = F.when(stratum == F.lit(value), F.lit(float(f))).otherwise(p)
    else:
        p = F.lit(float(fraction))
    return log.where(draw.cast("double") < p * F.lit(_HASH_SPACE))
