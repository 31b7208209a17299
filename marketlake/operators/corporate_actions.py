"""Splits and dividends, read from two legacy bronze columns that cleaning drops."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, product, struct, when

from marketlake.functions.numbers import is_finite_positive
from marketlake.functions.windows import latest_first_window
from marketlake.operators.cleaning import (
    bar_date,
    required_precedence_columns,
    has_close,
)
from marketlake.schemas import ADJUSTED_CLOSES, BAR_KEY


def with_split_factors(raw_bars: DataFrame) -> DataFrame:
    """Return cleaned closes and volumes with each day's ``dividend`` and ``split_factor``.

    The factor is the product of all later splits. A split or dividend is counted once per day, even
    if it appears on a row that cleaning drops.
    """

    def max_valid_value(column: str) -> Column:
        return F.max(when(is_finite_positive(column), col(column)))

    later_days = latest_first_window().rowsBetween(Window.unboundedPreceding, -1)
    return (
        raw_bars.dropna(subset=["bar_time", "symbol"])
        .groupBy("symbol", bar_date())
        .agg(
            F.max(
                when(has_close(), struct(*required_precedence_columns(ADJUSTED_CLOSES)))
            ).alias("bar"),
            max_valid_value("stock_splits").alias("split"),
            max_valid_value("dividends").alias("dividend"),
        )
        .withColumn(
            "split_factor", coalesce(product("split").over(later_days), lit(1.0))
        )
        .filter(col("bar").isNotNull())
        .select(*BAR_KEY, "bar.*", "dividend", "split_factor")
    )
