"""Common technical indicators in addition to the 14 in the silver table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    pmod,
    signum,
    struct,
    try_multiply,
    try_sum,
    unix_date,
    when,
    zeroifnull,
)

from marketlake.functions.numbers import finite_or, is_finite
from marketlake.functions.windows import (
    history_window,
    cumulative_window,
    trailing_window,
)
from marketlake.operators.indicators import add_indicators
from marketlake.operators.returns import priced_bars
from marketlake.schemas import BAR_KEY, PRICE_INDICATORS

RANGE_BARS = 14
YEAR_DAYS = 52 * 7


def compute_adjusted_indicators(bars: DataFrame) -> DataFrame:
    """Compute silver's price indicators on the adjusted close, so splits do not distort them."""
    indicators = add_indicators(priced_bars(bars), price="adj_close")
    return indicators.select(*BAR_KEY, "adj_close", *PRICE_INDICATORS)


def compute_range_volume_indicators(bars: DataFrame) -> DataFrame:
    """Compute true range, average true range, the stochastic oscillator and on-balance volume.

    Drops bars without a finite close. A null or non-finite high or low falls back to the close.
    """
    close, high, low, prev_close = map(col, ("close", "high", "low", "previous"))
    window = trailing_window(RANGE_BARS)
    ranges = (
        bars.filter(is_finite(close))
        .withColumns({"high": finite_or(high, close), "low": finite_or(low, close)})
        .withColumns(
            {
                "previous": lag(close).over(history_window()),
                "highest": F.max(high).over(window),
                "lowest": F.min(low).over(window),
            }
        )
    )
    true_range = greatest(high - low, F.abs(high - prev_close), F.abs(low - prev_close))
    price_range = col("highest") - col("lowest")
    signed_volume = try_multiply("volume", signum(close - prev_close).cast("long"))
    return ranges.select(
        *BAR_KEY,
        true_range.alias("true_range"),
        avg(true_range).over(window).alias("atr_14"),
        when(price_range > 0, 100 * (close - col("lowest")) / price_range).alias(
            "stochastic_14"
        ),
        try_sum(zeroifnull(signed_volume))
        .over(cumulative_window())
        .alias("on_balance_volume"),
    )


def compute_52_week_extremes(bars: DataFrame) -> DataFrame:
    """Compute each bar's 52-week closing high and low, and flag new highs and lows."""
    close = col("close")
    prior_high = col("prior_high")
    prior_low = col("prior_low")
    high = greatest(prior_high, struct("close", "date"))
    return _with_prior_extremes(bars, YEAR_DAYS).select(
        *BAR_KEY,
        high["close"].alias("high_52w"),
        least(prior_low, close).alias("low_52w"),
        high["date"].alias("high_date"),
        coalesce(close > prior_high["close"], lit(False)).alias("new_high"),
        coalesce(close < prior_low, lit(False)).alias("new_low"),
    )


def _with_prior_extremes(bars: DataFrame, days: int) -> DataFrame:
    """Add the max and min close of the ``days`` days before each bar, at constant cost per bar.

    Dates are bucketed into blocks of that length, so each window is a prefix of the bar's block
    plus a suffix of the previous one (van Herk, 1992). Replicating each bar into the next block
    lets two running aggregates replace a 250-bar sliding window.
    """
    is_replica = col("carried")
    epoch_day = unix_date("date")
    replicated = bars.select(
        *BAR_KEY, "close", explode(lit([False, True])).alias("carried")
    )
    bucketed = replicated.withColumns(
        {
            "block": floor(epoch_day / days) + is_replica.cast("int"),
            "offset": pmod(epoch_day, days),
        }
    )
    block_window = Window.partitionBy("symbol", "block")
    prefix_window = block_window.orderBy("offset").rowsBetween(
        Window.unboundedPreceding, -1
    )
    suffix_window = block_window.orderBy(desc("offset"), is_replica.desc()).rowsBetween(
        Window.unboundedPreceding, 0
    )

    def aggregate_blocks(agg_func, value: Column) -> tuple[Column, Column]:
        current_block = when(~is_replica, value)
        previous_block = when(is_replica, value)
        return agg_func(current_block).over(prefix_window), agg_func(
            previous_block
        ).over(suffix_window)

    return bucketed.withColumns(
        {
            "prior_high": greatest(*aggregate_blocks(F.max, struct("close", "date"))),
            "prior_low": least(*aggregate_blocks(F.min, col("close"))),
        }
    ).filter(~is_replica)
