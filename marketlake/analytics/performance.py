"""Per-stock return and risk metrics, computed on adjusted prices."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    broadcast,
    col,
    expr,
    inline,
    least,
    lit,
    log,
    max_by,
    row_number,
    sqrt,
    struct,
    try_divide,
    unix_date,
    when,
)

from marketlake.functions.frames import (
    co_moment,
    shifted_sum,
    frame_element_exprs,
    trailing_frame,
    total,
)
from marketlake.functions.periods import PERIOD_MONTHS
from marketlake.functions.windows import history_window, cumulative_window
from marketlake.operators.returns import log_returns, priced_bars
from marketlake.operators.sessions import index_levels
from marketlake.schemas import BAR_KEY
from marketlake.settings import SESSIONS_PER_YEAR

RISK_WINDOW_SIZE = 60
MIN_RISK_RETURNS = 20

_RETURNS_PER_BLOCK = 6
_NUM_BLOCKS = RISK_WINDOW_SIZE // _RETURNS_PER_BLOCK


def compute_period_returns(bars: DataFrame, as_of: date) -> DataFrame:
    """Compute each symbol's trailing returns for the standard periods its history covers.

    A period runs from the last bar on or before its start to the last bar on or before ``as_of``.
    """
    starts = {
        name: add_months(lit(as_of), -months) for name, months in PERIOD_MONTHS.items()
    }
    starts["ytd"] = lit(date(as_of.year - 1, 12, 31))

    def get_base_bar(period: str, start: Column) -> Column:
        eligible_date = when(col("date") <= start, col("date"))
        return struct(
            lit(period).alias("period"),
            F.max(eligible_date).alias("base_date"),
            max_by("price", eligible_date).alias("base_price"),
        )

    total_return = col("end_price") / col("base_price") - 1
    return (
        priced_bars(bars.filter(col("date") <= as_of))
        .groupBy("symbol")
        .agg(
            F.max("date").alias("end_date"),
            max_by("price", "date").alias("end_price"),
            array(
                *(get_base_bar(period, start) for period, start in starts.items())
            ).alias("bases"),
        )
        .select("*", inline("bases"))
        .filter(col("base_date") < col("end_date"))
        .select(
            "symbol",
            "period",
            "base_date",
            "end_date",
            total_return.alias("total_return"),
        )
    )


def compute_max_drawdowns(bars: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown, with its peak, trough and recovery dates."""
    peak = F.max(struct("price", "date")).over(cumulative_window())
    drawdown = struct(
        "drawdown", (-unix_date("date")).alias("earliness"), "date", "peak"
    )
    max_drawdown = F.max(when(col("drawdown") > 0, drawdown)).over(
        Window.partitionBy("symbol")
    )
    is_after_trough = col("date") > col("worst.date")
    is_recovered = is_after_trough & (col("price") >= col("worst.peak.price"))
    return (
        priced_bars(bars)
        .withColumn("peak", peak)
        .withColumn("drawdown", 1 - col("price") / col("peak.price"))
        .withColumn("worst", max_drawdown)
        .groupBy("symbol")
        .agg(
            F.max("drawdown").alias("max_drawdown"),
            F.max("worst.peak.date").alias("peak_date"),
            F.max("worst.date").alias("trough_date"),
            F.min(when(is_recovered, col("date"))).alias("recovery_date"),
            max_by("drawdown", "date").alias("current_drawdown"),
        )
    )


def compute_volatility_and_beta(bars: DataFrame, index_bars: DataFrame) -> DataFrame:
    """Compute annualised volatility and beta to the index over a rolling 60-return window.

    The index return spans the same two dates as the stock's, so a trading halt does not bias beta.
    The window's moments are merged from ten consecutive blocks (Chan et al., 1979), so each row
    reads 16 rows instead of 60.
    """
    levels = broadcast(index_levels(index_bars))
    window_size = least("number", lit(RISK_WINDOW_SIZE))
    windowed = (
        log_returns(bars)
        .join(levels, "date")
        .join(levels.toDF("previous_date", "previous_level"), "previous_date")
        .withColumn("index_return", log(col("level") / col("previous_level")))
        .select(
            *BAR_KEY,
            row_number().over(history_window()).alias("number"),
            trailing_frame("index_return", _RETURNS_PER_BLOCK).alias("x"),
            trailing_frame("log_return", _RETURNS_PER_BLOCK).alias("y"),
        )
        .withColumn("block", _block_moments())
        .withColumn(
            "blocks", trailing_frame("block", _NUM_BLOCKS, step=_RETURNS_PER_BLOCK)
        )
        .filter(col("number") >= MIN_RISK_RETURNS)
    )

    def merge_co_moments(a: str, b: str) -> Column:
        means_a, means_b, block_co_moments, block_sizes = (
            frame_element_exprs("blocks", _NUM_BLOCKS, field)
            for field in (a, b, a + b, "size")
        )
        return total(block_co_moments) + co_moment(
            means_a, means_b, window_size, block_sizes
        )

    return windowed.select(
        *BAR_KEY,
        window_size.alias("returns"),
        sqrt(merge_co_moments("y", "y") / (window_size - 1) * SESSIONS_PER_YEAR).alias(
            "volatility"
        ),
        try_divide(merge_co_moments("x", "y"), merge_co_moments("x", "x")).alias(
            "beta"
        ),
    )


def _block_moments() -> Column:
    """Return a struct with the size, means and co-moments of the ``x`` and ``y`` frames."""
    size = least("number", lit(_RETURNS_PER_BLOCK)).cast("double")
    frames = {name: frame_element_exprs(name, _RETURNS_PER_BLOCK) for name in "xy"}
    return struct(
        size.alias("size"),
        *(
            (expr(xs[0]) + shifted_sum(xs) / size).alias(name)
            for name, xs in frames.items()
        ),
        *(
            co_moment(frames[a], frames[b], size).alias(a + b)
            for a, b in ("xx", "xy", "yy")
        ),
    )
