"""Trading signals: moving average crossovers, RSI episodes and trend reversals."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    bool_or,
    col,
    collect_list,
    concat,
    count,
    count_if,
    inline,
    last,
    lead,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from marketlake.functions.numbers import PRICE_TOLERANCE, is_finite, nan_to_null
from marketlake.functions.windows import preceding_window, history_window
from marketlake.operators.indicators import (
    LONGEST_FRAME,
    RSI_BARS,
    SIGNAL_BARS,
    SLOW_BARS,
    add_indicators,
)
from marketlake.operators.returns import priced_bars
from marketlake.operators.runs import group_by_run

OVERBOUGHT_THRESHOLD = 70
OVERSOLD_THRESHOLD = 30

_FIRST_FULL_MACD_SIGNAL = SLOW_BARS + SIGNAL_BARS - 1
_REVERSALS_TYPE = (
    "array<struct<date: date, direction: string, price: double,"
    " extreme_date: date, extreme_price: double>>"
)


def find_crossovers(bars: DataFrame) -> DataFrame:
    """Find bars where the 50-bar SMA crosses the 200-bar SMA or the MACD crosses its signal line.

    Requires full lookback windows. Lines that only touch do not count as a crossover.
    """
    return find_crossovers_from_silver(add_indicators(bars), ["sma", "macd"])


def find_crossovers_from_silver(silver: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Find the given kinds of crossover in bars that already have indicators and ``bar_number``."""
    direction_by_kind = {
        "sma": _gap_direction(col("sma_50") - col("sma_200"), LONGEST_FRAME),
        "macd": _gap_direction(col("macd_histogram"), _FIRST_FULL_MACD_SIGNAL),
    }
    crossover_cols = {
        kind: when(
            direction != last(direction, ignorenulls=True).over(preceding_window()),
            direction,
        )
        for kind, direction in direction_by_kind.items()
        if kind in kinds
    }
    return (
        silver.withColumns(crossover_cols)
        .unpivot(["symbol", "date", "close"], list(crossover_cols), "kind", "direction")
        .filter(col("direction").isNotNull())
        .select("symbol", "kind", "date", "direction", "close")
    )


def find_macd_crossovers_on_date(silver: DataFrame, day: date) -> DataFrame:
    """Find the MACD crossovers on ``day``, given all silver bars up to that day.

    Only that day's bar and the latest earlier bar with a finite, nonzero histogram matter. An
    aggregation selects and numbers those two, which avoids shuffling the full history.
    """
    date_col = col("date")
    bar = struct("date", "close", "macd_histogram")
    is_prior = date_col < day
    has_direction = _is_finite_nonzero(col("macd_histogram")).eqNullSafe(True)
    previous_bar = F.max(when(is_prior & has_direction, bar))
    neutral_dates = collect_list(when(is_prior & ~has_direction, date_col))
    skipped_count = size(F.filter(neutral_dates, lambda d: d > previous_bar["date"]))
    comparison_bars = array(
        previous_bar.withField("bar_number", count_if(is_prior) - skipped_count),
        F.max(when(date_col == day, bar)).withField(
            "bar_number", count_if(is_prior) + 1
        ),
    )
    bars = silver.groupBy("symbol").agg(array_compact(comparison_bars).alias("bars"))
    return find_crossovers_from_silver(bars.select("symbol", inline("bars")), ["macd"])


def rsi_zone() -> Column:
    """Classify a bar's RSI as ``overbought`` or ``oversold``, or null if it is neither."""
    rsi = F.round(nan_to_null("rsi_14"), 6)
    return when(rsi > OVERBOUGHT_THRESHOLD, "overbought").when(
        rsi < OVERSOLD_THRESHOLD, "oversold"
    )


def find_rsi_episodes(bars: DataFrame) -> DataFrame:
    """Find each symbol's runs of consecutive overbought or oversold bars after the RSI warm-up."""
    bars_with_zone = (
        add_indicators(bars)
        .filter(col("bar_number") > RSI_BARS)
        .withColumns(
            {
                "zone": rsi_zone(),
                "is_last": lead("date").over(history_window()).isNull(),
            }
        )
    )
    extreme_rsi = when(col("zone") == "overbought", F.max("rsi_14")).otherwise(
        F.min("rsi_14")
    )
    episodes = group_by_run(bars_with_zone, "zone").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        count("*").cast("int").alias("bars"),
        extreme_rsi.alias("extreme_rsi"),
        bool_or("is_last").alias("ongoing"),
    )
    return episodes.filter(col("zone").isNotNull()).select(
        "symbol", "first_date", "last_date", "zone", "bars", "extreme_rsi", "ongoing"
    )


def find_reversals(bars: DataFrame) -> DataFrame:
    """Find bars where the adjusted price reverses by 10% from the current trend leg's extreme.

    Every symbol starts in a rising leg. Each leg depends on where the previous one ended, so each
    history is folded in date order inside the JVM. Its size is bounded by the number of dates.
    """
    price_path = sort_array(collect_list(struct("date", "price")))
    initial_state = _make_leg_state(
        lit(True), col("path")[0], array().cast(_REVERSALS_TYPE)
    )
    reversals = aggregate(
        "path", initial_state, _update_leg_state, lambda leg: leg["turns"]
    )
    price_paths = priced_bars(bars).groupBy("symbol").agg(price_path.alias("path"))
    return price_paths.select("symbol", inline(reversals))


def _is_finite_nonzero(gap: Column) -> Column:
    return is_finite(gap) & (F.abs(gap) > PRICE_TOLERANCE)


def _gap_direction(gap: Column, min_bar_number: int) -> Column:
    """Return ``up`` or ``down`` by sign; null during warm-up or for a near-zero or non-finite gap."""
    has_direction = (col("bar_number") >= min_bar_number) & _is_finite_nonzero(gap)
    return when(has_direction, when(gap > 0, "up").otherwise("down"))


def _make_leg_state(
    is_rising: Column, extreme_bar: Column, reversals: Column
) -> Column:
    return struct(
        is_rising.alias("rising"),
        extreme_bar.alias("extreme"),
        reversals.alias("turns"),
    )


def _update_leg_state(leg: Column, bar: Column) -> Column:
    is_rising = leg["rising"]
    price = bar["price"]
    extreme = leg["extreme"]["price"]
    # Integer factors avoid the rounding error that 0.9 and 1.1 would add to a move of exactly 10%.
    is_reversal = when(is_rising, 10 * price <= 9 * extreme).otherwise(
        10 * price >= 11 * extreme
    )
    is_new_extreme = when(is_rising, price > extreme).otherwise(price < extreme)
    reversal = struct(
        bar["date"].alias("date"),
        when(is_rising, "down").otherwise("up").alias("direction"),
        price.alias("price"),
        leg["extreme"]["date"].alias("extreme_date"),
        extreme.alias("extreme_price"),
    )
    return (
        when(is_new_extreme, _make_leg_state(is_rising, bar, leg["turns"]))
        .when(
            is_reversal,
            _make_leg_state(~is_rising, bar, concat(leg["turns"], array(reversal))),
        )
        .otherwise(leg)
    )
