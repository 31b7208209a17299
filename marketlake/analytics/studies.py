"""Full-history analyses: event studies, pattern searches and backtests of simple trading rules."""

import math
import statistics
from datetime import date
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lag,
    lead,
    lit,
    log,
    map_from_arrays,
    max_by,
    month,
    product,
    row_number,
    sqrt,
    trunc,
    try_divide,
    when,
    year,
)

from marketlake.functions.frames import (
    co_moment,
    frame_element_exprs,
    trailing_frame,
    total,
)
from marketlake.functions.numbers import (
    PRICE_TOLERANCE,
    is_finite,
    is_finite_positive,
    nan_to_null,
)
from marketlake.functions.windows import history_window
from marketlake.operators.indicators import BAND_BARS, MEAN_COLUMNS, add_indicators
from marketlake.operators.returns import priced_bars
from marketlake.operators.sessions import index_levels
from marketlake.operators.skew import exact_medians, with_position
from marketlake.schemas import DATE, DOUBLE, INT, STRING, struct
from marketlake.sources.parquet import create_empty_dataframe
from marketlake.sources.scratch import materialize

_MATCHES_SCHEMA = struct(rank=INT, symbol=STRING, end_date=DATE, correlation=DOUBLE)


def compute_returns_after_breakouts(
    bars: DataFrame, horizons: tuple[int, ...] = (1, 5, 20)
) -> DataFrame:
    """Summarize adjusted forward returns for closes above, below or inside the Bollinger Bands."""
    close = col("close")
    upper = col("bollinger_upper")
    lower = col("bollinger_lower")
    band_position = (
        when(close - upper > PRICE_TOLERANCE, "above")
        .when(lower - close > PRICE_TOLERANCE, "below")
        .otherwise("inside")
    )
    price = when(is_finite_positive("adj_close"), col("adj_close"))
    forward_returns = array(
        *(
            lead(price, horizon).over(history_window()) / price - 1
            for horizon in horizons
        )
    )
    bar_returns = (
        add_indicators(bars)
        .withColumn("forward", forward_returns)
        .filter((col("bar_number") >= BAND_BARS) & is_finite(upper) & is_finite(lower))
        .select(band_position.alias("side"), "forward")
    )
    return_by_horizon = map_from_arrays(lit(list(horizons)), "forward")
    observations = (
        materialize(bar_returns)
        .select("side", explode(return_by_horizon).alias("horizon", "outcome"))
        .filter(col("outcome").isNotNull())
    )
    group_cols = ["side", "horizon"]
    summary = observations.groupBy(group_cols).agg(
        count("*").alias("cases"),
        avg("outcome").alias("mean_return"),
        (count_if(col("outcome") > 0) / count("*")).alias("up_share"),
    )
    return summary.join(
        exact_medians(observations, "outcome", group_cols), group_cols
    ).select(
        *group_cols,
        "cases",
        "mean_return",
        col("median").alias("median_return"),
        "up_share",
    )


def backtest_crossover_rules(bars: DataFrame) -> DataFrame:
    """Backtest holding a stock only while its fast SMA is above its slow SMA, versus buy-and-hold.

    Covers every pair of silver's SMA lengths. Signals take effect on the next bar, with no
    transaction costs.
    """
    sma_pairs = list(combinations(sorted(MEAN_COLUMNS), 2))
    bar_number = col("bar_number")
    price = col("price")

    def has_long_signal(fast: int, slow: int) -> Column:
        spread = col(MEAN_COLUMNS[fast]) - col(MEAN_COLUMNS[slow])
        return (bar_number >= slow) & (spread > PRICE_TOLERANCE)

    def build_rule_metrics(rule_index: int, fast: int, slow: int) -> Column:
        is_held = col("held")[rule_index]
        was_held = col("was_held")[rule_index]
        growth = product(when(is_held, price / col("previous_price")).otherwise(1.0))
        return F.struct(
            lit(fast).alias("fast"),
            lit(slow).alias("slow"),
            count_if(is_held).cast("int").alias("held_bars"),
            count_if(is_held & ~was_held).cast("int").alias("entries"),
            growth.alias("growth"),
            (max_by(price, bar_number) / F.max(when(bar_number == slow, price))).alias(
                "hold_growth"
            ),
        )

    rule_metrics = array(
        *(build_rule_metrics(i, *pair) for i, pair in enumerate(sma_pairs))
    )
    return (
        add_indicators(priced_bars(bars), price="price")
        .withColumn("on", array(*(has_long_signal(*pair) for pair in sma_pairs)))
        .withColumns(
            {
                "held": lag("on", 1).over(history_window()),
                "was_held": lag("on", 2).over(history_window()),
            }
        )
        .groupBy("symbol")
        .agg(count("*").alias("bars"), rule_metrics.alias("outcomes"))
        .select("symbol", "bars", inline("outcomes"))
        .filter(col("bars") > col("slow"))
        .drop("bars")
    )


def compute_momentum_deciles(bars: DataFrame, formation_months: int = 3) -> DataFrame:
    """Rank stocks into monthly momentum deciles and average each decile's next-month log return."""
    month_window = Window.partitionBy("symbol").orderBy(
        12 * year("month") + month("month")
    )

    def price_at_offset(months: int) -> Column:
        return F.max("price").over(month_window.rangeBetween(months, months))

    monthly_momentum = (
        priced_bars(bars)
        .repartition("symbol")
        .groupBy("symbol", trunc("date", "month").alias("month"))
        .agg(max_by("price", "date").alias("price"))
        .select(
            "symbol",
            "month",
            log(col("price") / price_at_offset(-formation_months)).alias("momentum"),
            log(price_at_offset(1) / col("price")).alias("next_return"),
        )
        .filter(col("momentum").isNotNull())
        .withColumn("level", F.round("momentum", 9))
    )
    decile = expr("10 * (position - 1) DIV group_total + 1").cast("int")
    return (
        with_position(monthly_momentum, order=["level", "symbol"], groups=["month"])
        .groupBy("month", decile.alias("decile"))
        .agg(
            count("*").alias("symbols"),
            avg("momentum").alias("mean_momentum"),
            count("next_return").alias("followed"),
            avg("next_return").alias("mean_next_return"),
        )
    )


def find_windows_similar_to_index(
    bars: DataFrame,
    index_bars: DataFrame,
    as_of: date,
    length: int = 20,
    max_matches: int = 100,
) -> DataFrame:
    """Find the price windows most correlated with the index's last ``length`` levels."""
    levels = index_levels(index_bars).filter(col("date") <= as_of).orderBy(desc("date"))
    recent_levels = [row.level for row in levels.take(length)]
    if len(recent_levels) < length or len(set(recent_levels)) == 1:
        return create_empty_dataframe(bars.sparkSession, _MATCHES_SCHEMA)

    mean = statistics.fmean(recent_levels)
    index_norm = math.hypot(*(level - mean for level in recent_levels))
    prices = frame_element_exprs("prices", length)
    dot_product = total(
        f"({price} - {prices[0]}) * {(level - mean) / index_norm!r}D"
        for price, level in zip(prices, recent_levels, strict=True)
    )
    price_norm = sqrt(co_moment(prices, prices, lit(length)))
    sort_order = [desc("level"), "symbol", "end_date"]
    top_matches = (
        priced_bars(bars)
        .select(
            "symbol",
            col("date").alias("end_date"),
            trailing_frame("price", length).alias("prices"),
        )
        .filter(f"{prices[-1]} IS NOT NULL")
        .withColumn("correlation", try_divide(dot_product, price_norm))
        .select(
            *_MATCHES_SCHEMA.names[1:],
            F.round(nan_to_null("correlation"), 9).alias("level"),
        )
        .orderBy(sort_order)
        .limit(max_matches)
        .filter(col("level").isNotNull())
    )
    rank = row_number().over(Window.orderBy(sort_order))
    return top_matches.withColumn("rank", rank).select(_MATCHES_SCHEMA.names)
