"""Checks for data quality issues that cleaning misses or masks."""

from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    broadcast,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    lag,
    least,
    lit,
    struct,
    when,
)

from marketlake.functions.numbers import nan_to_null
from marketlake.functions.windows import history_window, recency_rank
from marketlake.operators.cleaning import bar_date, clean, filter_complete_rows
from marketlake.operators.indicators import LONGEST_FRAME
from marketlake.operators.runs import group_by_run
from marketlake.operators.sessions import join_sessions_between, sessions
from marketlake.schemas import BAR_KEY, PRICES, VALUES
from marketlake.settings import LOOKBACK_DAYS


def find_conflicting_duplicates(raw_bars: DataFrame) -> DataFrame:
    """Find (symbol, date) keys whose duplicates differ, so that deduplication order matters.

    ``copies`` is the row count per key and ``versions`` the number of distinct value combinations.
    """
    versions = (
        filter_complete_rows(raw_bars)
        .groupBy(*BAR_KEY, *VALUES)
        .agg(count("*").alias("copies"))
    )
    key_stats = versions.groupBy(BAR_KEY).agg(
        F.sum("copies").alias("copies"),
        count("*").alias("versions"),
        F.min("close").alias("min_close"),
        F.max("close").alias("max_close"),
        F.max(struct("volume", "close"))["close"].alias("kept_close"),
    )
    return key_stats.filter(col("versions") > 1)


def find_rule_violations(bars: DataFrame, index_bars: DataFrame) -> DataFrame:
    """Return one row per bar and violated price or calendar ``rule``. NaN counts as missing."""
    prices = {name: nan_to_null(name) for name in PRICES}
    volume = col("volume")

    def is_outside_range(name: str) -> Column:
        return (prices[name] > prices["high"]) | (prices[name] < prices["low"])

    rules = {
        "missing_field": reduce(
            or_, (value.isNull() for value in (*prices.values(), volume))
        ),
        "nonpositive_price": least(*prices.values()) <= 0,
        "negative_volume": volume < 0,
        "high_below_low": prices["high"] < prices["low"],
        "outside_range": is_outside_range("open") | is_outside_range("close"),
        "off_calendar": col("is_session").isNull(),
    }
    violations = array_compact(
        array(*(when(cond, name) for name, cond in rules.items()))
    )
    calendar = sessions(index_bars).withColumn("is_session", lit(True))
    return bars.join(broadcast(calendar), "date", "left").select(
        *BAR_KEY, explode(violations).alias("rule"), "close", "volume"
    )


def find_session_gaps(raw_bars: DataFrame, index_bars: DataFrame) -> DataFrame:
    """Find ranges of missing sessions between a symbol's bars, which indicator windows skip.

    ``whole_days`` counts sessions with no bronze rows at all; a backfill restores only these.
    """
    stored_dates = (
        raw_bars.select(bar_date()).distinct().withColumn("stored", lit(True))
    )
    calendar = sessions(index_bars).join(broadcast(stored_dates), "date", "left")
    gaps = (
        clean(raw_bars)
        .select(*BAR_KEY, lag("date").over(history_window()).alias("previous_date"))
        .filter(datediff("date", "previous_date") > 1)
    )
    missing_sessions = join_sessions_between(
        gaps,
        calendar.withColumnRenamed("date", "session"),
        first=date_add("previous_date", 1),
        last=date_sub("date", 1),
    )
    return (
        missing_sessions.groupBy(BAR_KEY)
        .agg(
            F.min("session").alias("gap_start"),
            F.max("session").alias("gap_end"),
            count("*").cast("int").alias("sessions"),
            count_if(col("stored").isNull()).cast("int").alias("whole_days"),
        )
        .drop("date")
    )


def find_stale_runs(bars: DataFrame, min_bars: int = 5) -> DataFrame:
    """Find runs of at least ``min_bars`` consecutive bars with an unchanged close.

    Nonzero ``traded_bars`` indicates a stale feed; zero indicates a stock that did not trade.
    """
    runs = group_by_run(bars, "close").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        count("*").cast("int").alias("bars"),
        count_if(col("volume") > 0).cast("int").alias("traded_bars"),
    )
    return runs.filter(col("bars") >= min_bars).select(
        "symbol", "first_date", "last_date", "bars", "close", "traded_bars"
    )


def compare_lookback_means(
    bars: DataFrame, as_of: date, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Compare the 50- and 200-bar SMAs on ``as_of`` between a backfill and the daily lookback."""
    recent_bars = (
        bars.filter(col("date") <= as_of)
        .withColumn("recency", recency_rank())
        .filter(col("recency") <= LONGEST_FRAME)
    )
    close = col("close")
    lookback_close = when(col("date") >= as_of - timedelta(days=lookback_days), close)
    in_last_50 = col("recency") <= 50
    means = recent_bars.groupBy("symbol").agg(
        F.max("date").alias("last_date"),
        count(close).cast("int").alias("bars_full"),
        count(lookback_close).cast("int").alias("bars_daily"),
        avg(close).alias("sma_200_full"),
        avg(lookback_close).alias("sma_200_daily"),
        avg(when(in_last_50, close)).alias("sma_50_full"),
        avg(when(in_last_50, lookback_close)).alias("sma_50_daily"),
    )
    return (
        means.filter(col("last_date") == as_of)
        .drop("last_date")
        .withColumn("truncated", col("bars_daily") < col("bars_full"))
    )
