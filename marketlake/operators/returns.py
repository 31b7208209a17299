"""Adjusted prices and log returns, used by the performance and risk analyses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lag, log

from marketlake.functions.numbers import is_finite_positive
from marketlake.functions.windows import history_window


def priced_bars(bars: DataFrame) -> DataFrame:
    """Keep bars with a finite, positive adjusted close and add that value as ``price``."""
    return bars.filter(is_finite_positive("adj_close")).withColumn(
        "price", col("adj_close")
    )


def with_log_returns(bars: DataFrame) -> DataFrame:
    """Return priced bars with ``previous_date`` and ``log_return`` (null for a symbol's first)."""
    return priced_bars(bars).withColumns(
        {
            "previous_date": lag("date").over(history_window()),
            "log_return": log(col("price") / lag("price").over(history_window())),
        }
    )


def log_returns(bars: DataFrame) -> DataFrame:
    """Return all non-null log returns, each dated by its later bar regardless of gaps."""
    return with_log_returns(bars).filter(col("log_return").isNotNull())
