"""Infer stock splits from prices and reconcile them with the splits recorded in bronze.

Loads no longer store the split column, so recent splits can only be detected from prices.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lead, lit, try_divide, when

from marketlake.functions.numbers import is_finite_positive
from marketlake.functions.windows import latest_first_window
from marketlake.operators.corporate_actions import with_split_factors
from marketlake.schemas import BAR_KEY

# A dividend changes the adjustment factor by a few percent; the smallest common split, by 25%.
MIN_SPLIT_RATIO = 1.2
MAX_STABLE_RATIO = 1.05


def implied_splits(raw_bars: DataFrame) -> DataFrame:
    """Find bars where the ratio of close to adjusted close shows a persistent step change.

    A bad price also shifts the ratio, but only for one bar, so the ratio must be stable over the
    two bars on each side. ``status`` is ``confirmed`` if splits announced since ``previous_date``
    explain the change, ``unannounced`` if there are none, and ``mismatch`` otherwise.
    """
    adjustment = col("adjustment")

    def lag_bars(column: Column | str, offset: int = 1) -> Column:
        return lead(column, offset).over(latest_first_window())

    stable_before = (
        _max_min_ratio(lag_bars(adjustment, 2), lag_bars(adjustment))
        <= MAX_STABLE_RATIO
    )
    stable_after = (
        _max_min_ratio(adjustment, lag_bars(adjustment, -1)) <= MAX_STABLE_RATIO
    )
    implied = col("implied_ratio")
    announced = col("announced_ratio")
    no_split = lit(1.0)
    status = (
        when(_max_min_ratio(implied, announced) <= MAX_STABLE_RATIO, "confirmed")
        .when(announced == no_split, "unannounced")
        .otherwise("mismatch")
    )
    return (
        with_split_factors(raw_bars)
        .withColumn("adjustment", try_divide("close", "adj_close"))
        .filter((col("close") > 0) & is_finite_positive(adjustment))
        .select(
            *BAR_KEY,
            lag_bars("date").alias("previous_date"),
            (lag_bars(adjustment) / adjustment).alias("implied_ratio"),
            try_divide(lag_bars("split_factor"), "split_factor").alias(
                "announced_ratio"
            ),
            (stable_before & stable_after).alias("lasts"),
        )
        .filter(col("lasts") & (_max_min_ratio(implied, no_split) >= MIN_SPLIT_RATIO))
        .drop("lasts")
        .withColumn("status", status)
    )


def _max_min_ratio(left: Column, right: Column) -> Column:
    """Divide the larger of two positive numbers by the smaller."""
    return greatest(try_divide(left, right), try_divide(right, left))
