"""A backtest that buys every oversold stock and sells it once it is overbought."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lag,
    last,
    lead,
    when,
    zeroifnull,
)

from marketlake.analytics.signals import rsi_zone
from marketlake.functions.windows import (
    preceding_window,
    cumulative_date_window,
    history_window,
    cumulative_window,
)
from marketlake.operators.indicators import RSI_BARS, add_indicators
from marketlake.operators.returns import priced_bars
from marketlake.operators.sessions import join_sessions_between
from marketlake.schemas import BAR_KEY


def trade_rsi_signals(bars: DataFrame) -> DataFrame:
    """Return each priced bar with its ``trade`` (if any), ``held`` flag and ``cost`` basis.

    A signal executes on the stock's next bar, at the adjusted price. A position is open exactly
    when the latest prior signal is a buy, so window functions replace an iterative simulation.
    """
    signal = when(col("bar_number") > RSI_BARS, rsi_zone())
    is_held = col("held")
    position_changed = is_held != lag(is_held, default=False).over(history_window())
    entry_price = when(col("trade") == "buy", col("price"))
    return (
        add_indicators(priced_bars(bars), price="price")
        .withColumn(
            "held",
            last(signal, ignorenulls=True)
            .over(preceding_window())
            .eqNullSafe("oversold"),
        )
        .withColumn(
            "trade", when(position_changed, when(is_held, "buy").otherwise("sell"))
        )
        .withColumn(
            "cost", last(entry_price, ignorenulls=True).over(cumulative_window())
        )
        .select(*BAR_KEY, "price", "trade", "held", "cost")
        .withColumn("next_date", lead("date").over(history_window()))
    )


def build_positions(backtest: DataFrame) -> DataFrame:
    """Return each position's entry and exit dates and prices; the exit is null while it is open."""
    trades = backtest.filter(col("trade").isNotNull()).select(
        "symbol",
        "trade",
        col("date").alias("buy_date"),
        col("price").alias("buy_price"),
        lead("date").over(history_window()).alias("sell_date"),
        lead("price").over(history_window()).alias("sell_price"),
    )
    return trades.filter(col("trade") == "buy").drop("trade")


def compute_daily_pnl(backtest: DataFrame) -> DataFrame:
    """Compute daily trade counts, open positions, P&L and drawdown, with a notional of 1 per buy.

    Positions are marked to market at the latest price, including on dates the stock has no bar.
    """
    position_value = col("price") / col("cost")
    is_sell = col("trade") == "sell"
    daily = backtest.groupBy("date").agg(
        count_if(col("trade") == "buy").alias("buys"),
        count_if(is_sell).alias("sells"),
        F.sum(when(is_sell, position_value - 1).otherwise(0.0)).alias("gains"),
    )
    calendar = daily.select(col("date").alias("session"))
    holdings = (
        join_sessions_between(
            backtest.filter("held"), calendar, col("date"), col("next_date") - 1
        )
        .groupBy(col("session").alias("date"))
        .agg(count("*").alias("positions"), F.sum(position_value).alias("market_value"))
    )
    return (
        daily.join(holdings, "date", "left")
        .withColumns({name: zeroifnull(name) for name in ("positions", "market_value")})
        .withColumn("realised", F.sum("gains").over(cumulative_date_window()))
        .withColumn("profit", col("realised") + col("market_value") - col("positions"))
        .withColumn(
            "drawdown", F.max("profit").over(cumulative_date_window()) - col("profit")
        )
        .drop("gains")
    )
