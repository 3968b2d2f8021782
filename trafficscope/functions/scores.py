"""Per-visit risk scores.

Both scores are weighted sums of the same inputs, clipped to 0..100 and rounded with
:func:`~trafficscope.functions.numeric.s1`. Every input goes through ``num`` (null, NaN
or a missing column reads as 0) before any clipping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import reuse_per_context
from .numeric import clip, num, s1
from ..sources.schema import BOT_INDICATORS

SCORE_INPUTS = ("bot_score", "requests_per_ip", "error_count", *BOT_INDICATORS)


def _weighted_score(df: DataFrame, w_bot: float, w_rate: float, w_err: float, w_flags: float) -> Column:
    present = tuple(name for name in SCORE_INPUTS if name in df.columns)
    return _score(present, w_bot, w_rate, w_err, w_flags)


@reuse_per_context
def _score(present: tuple, w_bot: float, w_rate: float, w_err: float, w_flags: float) -> Column:
    def value(name: str) -> Column:
        return num(F.col(name)) if name in present else F.lit(0.0)

    flags = value(BOT_INDICATORS[0]) + value(BOT_INDICATORS[1]) + value(BOT_INDICATORS[2])
    raw = (
        value("bot_score") * w_bot
        + clip(value("requests_per_ip"), 0.0, 25.0) * w_rate
        + value("error_count") * w_err
        + flags * w_flags
    )
    return s1(clip(raw, 0.0, 100.0))


def anomaly_score(df: DataFrame) -> Column:
    """Lead-side anomaly score: 22 bot score, 1.5 request rate (capped at 25), 8 errors, 12 flags."""
    return _weighted_score(df, 22.0, 1.5, 8.0, 12.0)


def abuse_score(df: DataFrame) -> Column:
    """Threat-side abuse score: 40 bot score, 2.5 request rate (capped at 25), 12 errors, 18 flags."""
    return _weighted_score(df, 40.0, 2.5, 12.0, 18.0)
