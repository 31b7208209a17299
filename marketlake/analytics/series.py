"""Price history transforms: forward fill, resampling, split adjustment and point-in-time lookup."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_sub,
    inline,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    trunc,
    try_divide,
    try_sum,
    when,
    zeroifnull,
)

from marketlake.functions.numbers import nan_to_null
from marketlake.functions.windows import history_window
from marketlake.operators.corporate_actions import with_split_factors
from marketlake.operators.feed import latest_versions, usable_quotes
from marketlake.operators.indicators import latest_indicators
from marketlake.operators.sessions import join_sessions_between, sessions
from marketlake.schemas import BAR_KEY


def forward_fill_sessions(bars: DataFrame, index_bars: DataFrame) -> DataFrame:
    """Forward-fill each symbol's close over all trading sessions from its first bar to its last.

    A ``filled`` row repeats the close of ``source_date`` and has a volume of 0.
    """
    valid_through = coalesce(date_sub(lead("date").over(history_window()), 1), "date")
    validity_ranges = bars.select(
        *BAR_KEY, "close", "volume", valid_through.alias("last_valid")
    )
    calendar = sessions(index_bars).withColumnRenamed("date", "session")
    is_filled = col("date") < col("session")
    return join_sessions_between(
        validity_ranges, calendar, col("date"), col("last_valid")
    ).select(
        "symbol",
        col("session").alias("date"),
        col("date").alias("source_date"),
        "close",
        when(is_filled, 0).otherwise(col("volume")).alias("volume"),
        is_filled.alias("filled"),
    )


def resample(bars: DataFrame, grains: tuple[str, ...] = ("week", "month")) -> DataFrame:
    """Resample bars by week (starting Monday), month, quarter or year, ignoring nulls and NaNs."""
    periods = [
        struct(lit(grain).alias("grain"), trunc("date", grain).alias("period_start"))
        for grain in grains
    ]
    date_with_open = when(nan_to_null("open").isNotNull(), col("date"))
    return (
        bars.select("*", inline(array(*periods)))
        .groupBy("symbol", "grain", "period_start")
        .agg(
            min_by("open", date_with_open).alias("open"),
            F.max(nan_to_null("high")).alias("high"),
            F.min(nan_to_null("low")).alias("low"),
            max_by("close", "date").alias("close"),
            try_sum("volume").alias("volume"),
            count("*").cast("int").alias("bars"),
        )
    )


def adjust_for_splits(raw_bars: DataFrame) -> DataFrame:
    """Return each bar's split-adjusted close, volume and dividend, with its ``split_factor``."""
    factor = col("split_factor")
    return with_split_factors(raw_bars).select(
        *BAR_KEY,
        factor,
        try_divide("close", factor).alias("split_close"),
        (col("volume") * factor).alias("split_volume"),
        try_divide(zeroifnull("dividend"), factor).alias("split_dividend"),
    )


def get_latest_bars_known_at(feed: DataFrame, known_at: datetime) -> DataFrame:
    """Return each symbol's latest bar and indicators using only data fetched by ``known_at``.

    Ignores later revisions to avoid look-ahead bias in backtests. ``known_at`` must be
    timezone-aware.
    """
    if known_at.tzinfo is None:
        raise ValueError("known_at needs a time zone")
    bars = latest_versions(usable_quotes(feed.filter(col("fetched_at") <= known_at)))
    return latest_indicators(bars).select(
        *BAR_KEY,
        "quote_id",
        "close",
        col("bar_number").cast("long").alias("bars"),
        "sma_20",
        "sma_200",
        "daily_return",
    )
