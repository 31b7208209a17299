"""The 14 technical indicators in the silver layer.

Window frames are measured in bars, not days, and partial frames still produce a value. Despite
their names, ``ema_12``, ``ema_26`` and the averages behind ``rsi_14`` are simple moving averages,
and downstream consumers depend on that. The recursive forms are in
:mod:`marketlake.analytics.recursive`.
"""

from collections.abc import Callable
from datetime import date
from functools import cache
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    avg,
    col,
    collect_list,
    datediff,
    expr,
    inline,
    least,
    lit,
    max_by,
    row_number,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from marketlake.functions.clock import date_parts
from marketlake.functions.frames import (
    co_moment,
    frame_element_exprs,
    trailing_frame,
    total,
)
from marketlake.functions.windows import history_window, trailing_window
from marketlake.schemas import BARS, INDICATORS, SILVER

# Silver moving average columns, keyed by window length.
_SHORT_MEANS = {12: "ema_12", 20: "sma_20", 26: "ema_26"}
_LONG_MEANS = {50: "sma_50", 200: "sma_200"}
MEAN_COLUMNS = _SHORT_MEANS | _LONG_MEANS
LONGEST_FRAME = max(MEAN_COLUMNS)
FAST_BARS = 12
SLOW_BARS = 26
SIGNAL_BARS = 9
RSI_BARS = 14
BAND_BARS = 20
BAND_STDDEVS = 2
VOLUME_BARS = 20

# The only columns that indicators need from earlier bars.
FRAME_COLUMNS = ("date", "close", "volume")

# The two long moving averages are built from partial sums over blocks of this many bars.
_BLOCK_BARS = 25


def relative_strength_index(avg_gain: Column, avg_loss: Column) -> Column:
    """Compute the RSI (0 to 100) from average gain and loss. It is 100 when the loss is zero."""
    ratio = try_divide(avg_gain, avg_loss)
    return when(avg_loss == 0, 100.0).otherwise(100.0 - 100.0 / (1.0 + ratio))


def gain_and_loss(change: Column) -> dict[str, Column]:
    """Split a price change into non-negative ``gain`` and ``loss``; both are 0 when it is null."""
    return {
        "gain": when(change > 0, change).otherwise(0.0),
        "loss": when(change < 0, -change).otherwise(0.0),
    }


def add_indicators(bars: DataFrame, price: str = "close") -> DataFrame:
    """Add ``price`` and volume indicators to every bar, using one shuffle and one sort.

    Intermediate columns are also returned: ``bar_number``, ``previous_price``, ``price_change``,
    ``gain``, ``loss``, ``avg_gain``, ``avg_loss`` and ``std_20``. Spark prunes any columns that the
    caller does not use.
    """
    return (
        bars.withColumns(_price_frame(price))
        .withColumns(_short_window_stats())
        .withColumns(_macd_and_price_changes(price))
        .withColumns(_secondary_window_columns())
        .withColumns(_long_means() | _ratios())
        .drop("prices", "block_sum", "blocks")
    )


def latest_with_frame(bars: DataFrame) -> DataFrame:
    """Return each symbol's latest bar with a ``frame`` of all closes and volumes, newest first."""
    latest = max_by(_bar_struct(bars), "date").alias("bar")
    return _collect_frame(bars, latest).select("symbol", "bar.*", "frame")


def indicators_from_frame(bars_with_frame: DataFrame) -> DataFrame:
    """Replace each bar's ``frame`` array with the columns of :func:`add_indicators`.

    For a few bars per symbol, this is much cheaper than a sliding window over the full history.
    """
    return (
        bars_with_frame.withColumns(
            {"prices": col("frame.close"), "bar_number": size("frame")}
        )
        .withColumns(_short_window_stats() | _frame_means())
        .withColumns(_macd_and_price_changes("close"))
        .withColumns(_ratios())
        .drop("prices", "block_sum", "frame")
    )


def latest_indicators(bars: DataFrame) -> DataFrame:
    """Compute the :func:`add_indicators` output for each symbol's latest bar only."""
    return indicators_from_frame(latest_with_frame(bars))


def lookback_indicators(
    bars: DataFrame, start_date: date, lookback_days: int
) -> DataFrame:
    """Compute indicators for bars from ``start_date`` on, each over its own calendar lookback."""

    def is_in_lookback(frame_bar: Column) -> Column:
        return datediff("date", frame_bar["date"]).between(0, lookback_days)

    target_bars = collect_list(
        when(col("date") >= start_date, _bar_struct(bars))
    ).alias("bars")
    bars_with_frame = _collect_frame(bars, target_bars).select(
        "symbol", inline("bars"), "frame"
    )
    return indicators_from_frame(
        bars_with_frame.withColumn("frame", F.filter("frame", is_in_lookback))
    )


def select_silver_columns(bars_with_indicators: DataFrame) -> DataFrame:
    """Add the date parts and select the 25 silver columns, dropping intermediate ones."""
    return bars_with_indicators.withColumns(date_parts("date")).select(SILVER.names)


def to_silver(bars: DataFrame) -> DataFrame:
    """Transform a history of bars into silver rows."""
    return select_silver_columns(add_indicators(bars))


def shuffle_silver(
    bars_with_indicators: DataFrame, shuffle: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``shuffle`` and return the bars with their 14 indicators.

    Indicators compress poorly, so the five that can be derived from other columns are dropped
    before the shuffle and recomputed afterwards.
    """
    derived_columns = {"macd": _macd()} | _mean_offset_indicators()
    base_columns = [name for name in INDICATORS if name not in derived_columns]
    shuffled = shuffle(
        bars_with_indicators.select(*BARS.names, *base_columns, "std_20")
    )
    return shuffled.withColumns(derived_columns).select(*BARS.names, *INDICATORS)


def _bar_struct(bars: DataFrame) -> Column:
    return struct(*(name for name in bars.columns if name != "symbol"))


def _collect_frame(bars: DataFrame, agg_expr: Column) -> DataFrame:
    """Aggregate to one row per symbol, with ``agg_expr`` and the collected ``frame``.

    A symbol has at most one bar per date, so the array size is bounded by the number of dates.
    """
    frame = sort_array(collect_list(struct(*FRAME_COLUMNS)), asc=False)
    return (
        bars.repartition("symbol").groupBy("symbol").agg(agg_expr, frame.alias("frame"))
    )


def _frame_size(length: int) -> Column:
    return least("bar_number", lit(length))


def _mean(terms: list[str]) -> Column:
    return total(terms) / _frame_size(len(terms))


@cache
def _price_frame(price: str) -> dict[str, Column]:
    return {
        "bar_number": row_number().over(history_window()),
        "prices": trailing_frame(price, SLOW_BARS),
    }


@cache
def _short_window_stats() -> dict[str, Column]:
    prices = frame_element_exprs("prices", SLOW_BARS)
    band_size = _frame_size(BAND_BARS)
    sum_squared_deviations = co_moment(
        prices[:BAND_BARS], prices[:BAND_BARS], band_size
    )
    changes = [f"({new} - {old})" for new, old in pairwise(prices[: RSI_BARS + 1])]
    return {
        "previous_price": expr(prices[1]),
        "block_sum": total(prices[:_BLOCK_BARS]),
        "std_20": sqrt(try_divide(sum_squared_deviations, band_size - 1)),
        "avg_gain": _mean([f"greatest({change}, 0D)" for change in changes]),
        "avg_loss": F.abs(_mean([f"least({change}, 0D)" for change in changes])),
        **{name: _mean(prices[:n]) for n, name in _SHORT_MEANS.items()},
    }


def _macd() -> Column:
    return col("ema_12") - col("ema_26")


@cache
def _macd_and_price_changes(price: str) -> dict[str, Column]:
    change = col(price) - col("previous_price")
    return {"macd": _macd(), "price_change": change, **gain_and_loss(change)}


@cache
def _secondary_window_columns() -> dict[str, Column]:
    return {
        "blocks": trailing_frame(
            "block_sum", LONGEST_FRAME // _BLOCK_BARS, step=_BLOCK_BARS
        ),
        "macd_signal": avg("macd").over(trailing_window(SIGNAL_BARS)),
        "volume_sma_20": avg("volume").over(trailing_window(VOLUME_BARS)),
    }


@cache
def _long_means() -> dict[str, Column]:
    return {
        name: total(frame_element_exprs("blocks", length // _BLOCK_BARS))
        / _frame_size(length)
        for length, name in _LONG_MEANS.items()
    }


@cache
def _ratios() -> dict[str, Column]:
    return _mean_offset_indicators() | {
        "rsi_14": relative_strength_index(col("avg_gain"), col("avg_loss")),
        "daily_return": try_divide("price_change", "previous_price"),
    }


@cache
def _mean_offset_indicators() -> dict[str, Column]:
    """Return the indicators defined relative to a moving average."""
    half_band = BAND_STDDEVS * col("std_20")
    return {
        "macd_histogram": _macd() - col("macd_signal"),
        "bollinger_upper": col("sma_20") + half_band,
        "bollinger_lower": col("sma_20") - half_band,
        "volume_ratio": try_divide("volume", "volume_sma_20"),
    }


@cache
def _frame_means() -> dict[str, Column]:
    def array_mean(values: Column) -> Column:
        return try_divide(
            aggregate(values, lit(0.0), lambda acc, x: acc + x), size(values)
        )

    def macd_at_offset(_: Column, offset: Column) -> Column:
        fast, slow = (
            F.slice("prices", offset + 1, length) for length in (FAST_BARS, SLOW_BARS)
        )
        return array_mean(fast) - array_mean(slow)

    return {
        "macd_signal": array_mean(
            transform(F.slice("prices", 1, SIGNAL_BARS), macd_at_offset)
        ),
        "volume_sma_20": array_mean(
            array_compact(F.slice("frame.volume", 1, VOLUME_BARS))
        ),
        **{
            name: array_mean(F.slice("prices", 1, n)) for n, name in _LONG_MEANS.items()
        },
    }
