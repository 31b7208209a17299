"""Runs of consecutive bars with the same value (gaps and islands)."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, count_if, lag

from marketlake.functions.windows import history_window, cumulative_window


def group_by_run(bars: DataFrame, column: str) -> GroupedData:
    """Group each symbol's bars into maximal consecutive runs with the same ``column`` value.

    Calendar gaps do not end a run. The grouping columns are ``symbol``, ``run`` and ``column``.
    """
    has_changed = ~col(column).eqNullSafe(lag(column).over(history_window()))
    return (
        bars.withColumn("starts_run", has_changed)
        .withColumn("run", count_if("starts_run").over(cumulative_window()))
        .groupBy("symbol", "run", column)
    )
