"""What to expect of the coming week: visits per country, and which visits convert."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import utc_day
from ..functions.numeric import nan_to_null
from ..functions.text import strip_ws
from ..sources.schema import TRAFFIC_CLASSES
from .kpis import country_groups

#: Weeks that the forecast looks back.
WEEKS = 3


def demand_forecast(log: DataFrame, as_of: datetime, weeks: int = WEEKS) -> DataFrame:
    """Expected visits per country for each of the seven UTC days from ``as_of`` on.

    The total of a day is the mean of the same weekday in the last ``weeks`` weeks, over the days that have any
    visits. Every country gets its share of the visits of these weeks, as single countries have too few visits
    to tell weekdays apart. Countries that were last seen earlier are expected to have none.
    """
    today = utc_day(F.lit(as_of))
    age = F.datediff(today, utc_day(F.col("ts")))
    counts = (country_groups(log).where(F.col("ts") < F.lit(as_of))
              .groupBy("country", F.when(age.between(1, 7 * weeks), age).alias("_age")).agg(F.count(F.lit(1)).alias("_n")))
    shares = counts.groupBy("country").agg(F.coalesce(F.sum(F.when(F.col("_age").isNotNull(), F.col("_n"))), F.lit(0)).alias("_own"))
    ahead = F.pmod(-F.col("_age"), F.lit(7))
    days = (counts.where("_age is not null").groupBy(ahead.alias("_ahead")).agg(F.sum("_n").alias("_n"), F.count_distinct("_age").alias("_days"))
            .select("_ahead", (F.col("_n") / F.col("_days")).alias("_expected"), F.sum("_n").over(Window.partitionBy()).alias("_all")))
    return (shares.select("*", F.explode(F.sequence(F.lit(0), F.lit(6))).alias("_ahead")).join(F.broadcast(days), "_ahead", "left")
            .select("country", F.date_add(today, F.col("_ahead")).alias("day"),
                    F.coalesce(F.col("_expected") * F.col("_own") / F.col("_all"), F.lit(0.0)).alias("expected_visits")))


#: Visits of the wider group that are added to the visits of a profile, so that rare profiles lean on it.
PRIOR_VISITS = 20
#: Lead scores are told apart in steps of 20; the last band is for visits without one.
SCORE_STEP, BANDS = 20, 7


def _profile() -> list[Column]:
    """Traffic class and lead score band of a visit, as numbers."""
    label = F.lower(strip_ws(F.col("traffic_type")))
    kind = F.lit(len(TRAFFIC_CLASSES))
    for i, name in enumerate(TRAFFIC_CLASSES):
        kind = F.when(label == name.lower(), F.lit(i)).otherwise(kind)
    band = F.floor(F.least(F.greatest(nan_to_null(F.col("lead_score")), F.lit(0.0)), F.lit(100.0)) / SCORE_STEP)
    return [kind.alias("_kind"), F.coalesce(band, F.lit(BANDS - 1)).cast("int").alias("_band")]


def conversion_odds(log: DataFrame, as_of: datetime, days: int = 7) -> DataFrame:
    """Chance to convert of every visit in the ``days`` from ``as_of`` on, learned from earlier visits.

    The chance is the share of earlier visits of the same traffic class and lead score band that converted. Where
    these are few, it leans on the share of the whole class, and that on the share of all visits. Only whole
    numbers are summed up, so the same log gives the same chances on any cluster. ``open_lead`` marks the
    visits to call: not converted, with a lead score over 60.
    """
    known = log.where((F.col("ts") < F.lit(as_of)) & F.col("conversion_flag").isin("yes", "no"))
    seen = known.groupBy(*_profile()).agg(F.count_if(F.col("conversion_flag") == "yes").alias("_yes"), F.count(F.lit(1)).alias("_n"))
    cell = F.col("id").cast("int")
    cells = (log.sparkSession.range((len(TRAFFIC_CLASSES) + 1) * BANDS).select(F.floor(cell / BANDS).cast("int").alias("_kind"), (cell % BANDS).alias("_band"))
             .join(seen, ["_kind", "_band"], "left").fillna(0, ["_yes", "_n"]))
    total = lambda c, *by: F.sum(c).over(Window.partitionBy(*by))
    overall = (total("_yes") + 1) / (total("_n") + 2)
    of_kind = (total("_yes", "_kind") + PRIOR_VISITS * overall) / (total("_n", "_kind") + PRIOR_VISITS)
    chances = cells.select("_kind", "_band", of_kind.alias("_of_kind"), "_yes", "_n").select(
        "_kind", "_band", ((F.col("_yes") + PRIOR_VISITS * F.col("_of_kind")) / (F.col("_n") + PRIOR_VISITS)).alias("conversion_probability"))
    lead = (F.col("conversion_flag") == "no") & (nan_to_null(F.col("lead_score")) > 60)
    new = log.where((F.col("ts") >= F.lit(as_of)) & (F.col("ts") < F.lit(as_of + timedelta(days=days))))
    return (new.select("row_seq", "log_id", F.coalesce(lead, F.lit(False)).alias("open_lead"), *_profile())
            .join(F.broadcast(chances), ["_kind", "_band"]).select("row_seq", "log_id", "open_lead", "conversion_probability"))
