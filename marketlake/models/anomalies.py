"""Unsupervised anomaly scoring of bars, used to rank likely provider errors first."""

import math

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lag,
    lead,
    least,
    lit,
    log1p,
    percentile_approx,
    signum,
    struct,
    when,
)

from marketlake.functions.numbers import is_finite
from marketlake.functions.windows import history_window
from marketlake.models.features import log_ratio
from marketlake.schemas import BAR_KEY
from marketlake.sources.scratch import materialize

SPIKE_FACTOR = 20

# Valid bars are heavy-tailed too, so deviations are modelled with a Student's t distribution.
_DEGREES_OF_FREEDOM = 4
# Lower bound on a feature's scale, for features that are nearly constant across bars.
_MIN_SCALE = 0.001


def score_bars(bars: DataFrame) -> DataFrame:
    """Compute a finite anomaly ``score`` for each bar, relative to all bars.

    The first pass estimates each feature's median, spread and null rate; the second sums each bar's
    negative log likelihoods. ``spike`` flags closes more than 20 times above or below both adjacent
    closes. It is only for validating the scores and does not contribute to them.
    """
    features = _log_ratio_features()
    enriched = _with_adjacent_bars(bars).withColumns({"spike": _is_spike(), **features})
    features_df = materialize(enriched.select(*BAR_KEY, "spike", *features))
    stats = features_df.agg(*map(_describe, features)).first()
    score = sum(_negative_log_likelihood(name, stats[name]) for name in features)
    return features_df.select(*BAR_KEY, "spike", score.alias("score"))


def _with_adjacent_bars(bars: DataFrame) -> DataFrame:
    return bars.withColumns(
        {
            "previous_close": lag("close").over(history_window()),
            "next_close": lead("close").over(history_window()),
            "previous_volume": lag("volume").over(history_window()),
        }
    )


def _log_ratio_features() -> dict[str, Column]:
    """Return log ratios within a bar and to adjacent bars; null where missing or non-finite."""
    from_previous = log_ratio("close", "previous_close")
    from_next = log_ratio("close", "next_close")
    # Count only the part of a move that reverts on the next bar. The excursion is zero for a split,
    # a crash, or a valid bar next to a bad one.
    reversal = least(F.abs(from_previous), F.abs(from_next)) * signum(from_previous)
    features = {
        "move": from_previous,
        "excursion": when(from_previous * from_next > 0, reversal).otherwise(0.0),
        "body": log_ratio("close", "open"),
        "headroom": log_ratio("high", "close"),
        "legroom": log_ratio("close", "low"),
        "volume_change": log_ratio(col("volume") + 1.0, col("previous_volume") + 1.0),
    }
    return {name: when(is_finite(value), value) for name, value in features.items()}


def _describe(measure: str) -> Column:
    null_rate = (count("*") - count(measure) + 1) / (count("*") + 1)
    quantiles = percentile_approx(measure, [0.1, 0.5, 0.9], 1_000)
    return struct(quantiles.alias("quantiles"), null_rate.alias("undefined")).alias(
        measure
    )


def _negative_log_likelihood(measure: str, stats: Row) -> Column:
    """Return a feature's negative log likelihood, up to a constant."""
    low, median, high = stats.quantiles or (0.0, 0.0, 0.0)
    deviation = (col(measure) - median) / max((high - low) / 2, _MIN_SCALE)
    nll = (
        (_DEGREES_OF_FREEDOM + 1)
        / 2
        * log1p(deviation * deviation / _DEGREES_OF_FREEDOM)
    )
    return coalesce(nll, lit(-math.log(stats.undefined)))


def _is_spike() -> Column:
    close = col("close")
    previous = col("previous_close")
    following = col("next_close")
    spike_up = close > SPIKE_FACTOR * greatest(previous, following)
    spike_down = close < least(previous, following) / SPIKE_FACTOR
    return coalesce(
        (previous > 0) & (following > 0) & (spike_up | spike_down), lit(False)
    )
