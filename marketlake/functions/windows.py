"""Window specs over bars. A symbol has at most one bar per date, which bounds partition size."""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import desc, row_number


def history_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by date."""
    return Window.partitionBy("symbol").orderBy("date")


def trailing_window(num_bars: int) -> WindowSpec:
    """Return a per-symbol window of up to ``num_bars`` bars, ending at the current one."""
    return history_window().rowsBetween(1 - num_bars, Window.currentRow)


def cumulative_window() -> WindowSpec:
    """Return a per-symbol window of all bars up to and including the current one."""
    return history_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_window() -> WindowSpec:
    """Return a per-symbol window of all bars before the current one."""
    return history_window().rowsBetween(Window.unboundedPreceding, -1)


def latest_first_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by date descending."""
    return Window.partitionBy("symbol").orderBy(desc("date"))


def recency_rank() -> Column:
    """Rank each symbol's bars by recency, starting at 1 for the latest."""
    return row_number().over(latest_first_window())


def cumulative_date_window() -> WindowSpec:
    """Return an unpartitioned cumulative window by date, for tables with one row per date."""
    return Window.orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
