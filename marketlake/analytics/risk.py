"""Historical value at risk (VaR) and expected shortfall, backtested against realised losses."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    avg,
    ceil,
    col,
    collect_list,
    explode,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
)

from marketlake.operators.returns import log_returns

_BREACH_TOLERANCE = 1e-9


def compute_historical_risk(
    bars: DataFrame,
    confidences: Sequence[int] = (95, 99),
    lookback: int = 250,
    min_periods: int = 100,
) -> DataFrame:
    """Compute VaR and expected shortfall for each return and confidence level (in percent).

    Each estimate uses up to ``lookback`` prior returns and requires at least ``min_periods``. VaR
    is the smallest loss in the tail, and expected shortfall is the mean tail loss. Each symbol's
    history is one array, bounded in size by the calendar, that is sliced and sorted in the JVM.
    """
    history = sort_array(collect_list(struct("date", "log_return")))
    series = col("series")
    pos = col("place")
    window_size = col("returns")
    max_tail_size = math.ceil(lookback * (100 - min(confidences)) / 100)
    worst_returns = F.slice(
        sort_array(F.slice(series, pos - window_size + 1, window_size)),
        1,
        max_tail_size,
    )
    tail = F.slice(
        "worst", 1, ceil(window_size * (100 - col("confidence")) / 100).cast("int")
    )
    return (
        log_returns(bars)
        .groupBy("symbol")
        .agg(history["date"].alias("dates"), history["log_return"].alias("series"))
        .select("symbol", series, posexplode("dates").alias("place", "date"))
        .filter(pos >= min_periods)
        .withColumn("returns", least(pos, lit(lookback)))
        .select(
            "symbol",
            "date",
            window_size,
            (-series[pos]).alias("loss"),
            worst_returns.alias("worst"),
        )
        .withColumn("confidence", explode(lit(list(confidences))))
        .select(
            *("symbol", "date", "confidence", window_size),
            (-array_max(tail)).alias("value_at_risk"),
            (aggregate(tail, lit(0.0), lambda acc, x: acc - x) / size(tail)).alias(
                "expected_shortfall"
            ),
            "loss",
        )
        .withColumn("breach", col("loss") - col("value_at_risk") > _BREACH_TOLERANCE)
    )


def compute_breach_rates(risk_metrics: DataFrame) -> DataFrame:
    """Compute the ``observed`` and ``expected`` VaR breach rates for each confidence level."""
    rates = risk_metrics.groupBy("confidence").agg(
        avg(col("breach").cast("int")).alias("observed")
    )
    return rates.withColumn("expected", (100 - col("confidence")) / 100)
