"""The trading calendar, defined as the dates on which the market index has a bar.

These tables have one row per date, so they stay small enough to broadcast at any data volume.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    greatest,
    least,
    sequence,
    struct,
    when,
)

from marketlake.functions.clock import local_date
from marketlake.functions.numbers import is_finite_positive
from marketlake.functions.windows import cumulative_date_window


def sessions(index_bars: DataFrame) -> DataFrame:
    """Return the distinct trading ``date`` values, including those whose bars have no prices."""
    return index_bars.select(local_date("bar_ts").alias("date")).distinct()


def index_levels(index_bars: DataFrame) -> DataFrame:
    """Pick one finite, positive close per date as ``level``, by highest volume, then close."""
    return (
        index_bars.filter(is_finite_positive("close"))
        .groupBy(local_date("bar_ts").alias("date"))
        .agg(F.max(struct("volume", "close"))["close"].alias("level"))
    )


def with_last_session(runs: DataFrame, index_bars: DataFrame) -> DataFrame:
    """Add the ``last_session`` on or before each ``as_of``, and a ``traded`` flag for ``as_of``."""
    as_of_dates = runs.select(col("as_of").alias("date"))
    trading_days = sessions(index_bars).withColumn("session", col("date"))
    last_sessions = (
        trading_days.unionByName(as_of_dates, allowMissingColumns=True)
        .groupBy("date")
        .agg(F.max("session").alias("session"))
        .select(
            col("date").alias("as_of"),
            F.max("session").over(cumulative_date_window()).alias("last_session"),
        )
    )
    return runs.join(broadcast(last_sessions), "as_of").select(
        *runs.columns,
        "last_session",
        col("last_session").eqNullSafe(col("as_of")).alias("traded"),
    )


def join_sessions_between(
    date_ranges: DataFrame, calendar: DataFrame, first: Column, last: Column
) -> DataFrame:
    """Join each date range to the ``calendar`` sessions from ``first`` to ``last``, inclusive.

    Ranges are clipped to the calendar's bounds and exploded into days. This turns the range join
    into an equi-join whose cost is proportional to its output.
    """
    start = greatest(first, calendar.agg(F.min("session")).scalar())
    end = least(last, calendar.agg(F.max("session")).scalar())
    with_days = date_ranges.withColumn("days", when(start <= end, sequence(start, end)))
    exploded = with_days.select(*date_ranges.columns, explode("days").alias("session"))
    return exploded.join(broadcast(calendar), "session")
