"""Market-wide analytics: screener, leaderboards, breadth, turnover and an equal-weighted index."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    datediff,
    exp,
    explode,
    inline,
    lit,
    min_by,
    row_number,
    stddev_samp,
    struct,
    trunc,
    when,
)

from marketlake.functions.clock import month_label, year_label
from marketlake.functions.numbers import (
    PRICE_TOLERANCE,
    is_finite,
    is_finite_positive,
    ordered_sum,
)
from marketlake.functions.windows import cumulative_date_window
from marketlake.operators.indicators import add_indicators, latest_indicators
from marketlake.operators.returns import log_returns
from marketlake.operators.skew import with_group_aggregates, with_position
from marketlake.schemas import BAR_KEY
from marketlake.sources.scratch import materialize

INDEX_BASE = 100
SCREENER_COLUMNS = ("close", "sma_50", "sma_200", "rsi_14", "volume_ratio")


def build_screener(bars: DataFrame, as_of: date) -> DataFrame:
    """Return each symbol's latest indicators up to ``as_of``, with its RSI percentile rank."""
    return build_screener_from_latest(
        latest_indicators(bars.filter(col("date") <= as_of)), as_of
    )


def build_screener_from_latest(latest: DataFrame, as_of: date) -> DataFrame:
    """Like :func:`build_screener`, but for one bar per symbol with precomputed indicators."""
    latest = latest.select(
        *BAR_KEY, *SCREENER_COLUMNS, F.round("rsi_14", 6).alias("rsi_level")
    )
    ordered = with_position(materialize(latest), ["rsi_level", "symbol"])
    ranked = with_group_aggregates(
        ordered, "rsi_level", "symbol", lower=(F.min, col("position") - 1)
    )
    return ranked.select(
        *BAR_KEY,
        datediff(lit(as_of), "date").alias("age_days"),
        *SCREENER_COLUMNS,
        (col("lower") / col("group_total")).alias("rsi_percentile"),
    )


def build_leaderboards(bars: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank each day's top ``gainers``, ``losers`` and ``volume`` surges."""
    return build_leaderboards_from_silver(add_indicators(bars), top_n)


def build_leaderboards_from_silver(silver: DataFrame, top_n: int = 10) -> DataFrame:
    """Like :func:`build_leaderboards`, but for bars with precomputed indicators.

    Spark pushes the rank limit down to each task before the shuffle, which avoids a full sort of
    each day's rows.
    """

    def build_entry(board: Column, value: Column, score: Column) -> Column:
        return struct(
            board.alias("board"), value.alias("value"), score.alias("strength")
        )

    daily_return = col("daily_return")
    volume_ratio = col("volume_ratio")
    entries = array(
        build_entry(
            when(daily_return > 0, "gainers").otherwise("losers"),
            daily_return,
            F.abs(daily_return),
        ),
        build_entry(lit("volume"), volume_ratio, volume_ratio),
    )
    rank_window = Window.partitionBy("date", "board").orderBy(
        F.round("strength", 9).desc(), "symbol"
    )
    return (
        silver.select(*BAR_KEY, inline(entries))
        .filter(is_finite_positive("strength"))
        .select(
            "date",
            "board",
            row_number().over(rank_window).alias("rank"),
            "symbol",
            "value",
        )
        .filter(col("rank") <= top_n)
    )


def compute_market_breadth(bars: DataFrame) -> DataFrame:
    """Compute daily advances, declines, stocks above their SMAs and the advance-decline line."""
    close = col("close")
    previous_price = col("previous_price")

    def count_above(sma_col: str) -> Column:
        is_above = is_finite(sma_col) & (close - col(sma_col) > PRICE_TOLERANCE)
        return count_if(is_above).alias(f"above_{sma_col}")

    daily = (
        add_indicators(bars)
        .groupBy("date")
        .agg(
            count("*").alias("symbols"),
            count_if(close > previous_price).alias("advances"),
            count_if(close < previous_price).alias("declines"),
            count_if(close == previous_price).alias("unchanged"),
            count_above("sma_50"),
            count_above("sma_200"),
        )
    )
    ad_line = F.sum(col("advances") - col("declines")).over(cumulative_date_window())
    return daily.withColumn("advance_decline_line", ad_line)


def compute_turnover_by_period(bars: DataFrame) -> DataFrame:
    """Aggregate turnover by month, by year and overall, with the top symbol and its share.

    Per-symbol sums use a deterministic order, so symbols with identical trading tie exactly.
    """
    traded_bars = bars.filter(is_finite_positive("close") & (col("volume") > 0))
    monthly = (
        traded_bars.select(*BAR_KEY, (col("close") * col("volume")).alias("turnover"))
        .repartition("symbol")
        .groupBy("symbol", trunc("date", "month").alias("month"))
        .agg(count("*").alias("bars"), ordered_sum("turnover").alias("turnover"))
    )
    periods = array(month_label("month"), year_label("month"), lit("all"))
    per_symbol = (
        monthly.withColumn("period", explode(periods))
        .groupBy("symbol", "period")
        .agg(F.sum("bars").alias("bars"), ordered_sum("turnover").alias("turnover"))
    )
    return per_symbol.groupBy("period").agg(
        F.sum("bars").alias("bars"),
        count("*").alias("symbols"),
        F.sum("turnover").alias("turnover"),
        min_by("symbol", struct(-col("turnover"), "symbol")).alias("top_symbol"),
        (F.max("turnover") / F.sum("turnover")).alias("top_share"),
    )


def compute_geometric_index(bars: DataFrame) -> DataFrame:
    """Compute an equal-weighted geometric index and the daily dispersion of log returns."""
    daily = (
        log_returns(bars)
        .groupBy("date")
        .agg(
            count("*").alias("members"),
            avg("log_return").alias("mean_return"),
            stddev_samp("log_return").alias("dispersion"),
        )
    )
    return daily.withColumn(
        "level", INDEX_BASE * exp(F.sum("mean_return").over(cumulative_date_window()))
    )
