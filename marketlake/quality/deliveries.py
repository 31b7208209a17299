"""Late-arrival metrics for the quote feed, and its reconciliation with the lake."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, greatest, lit, when

from marketlake.functions.clock import is_local_midnight, local_date
from marketlake.operators.feed import latest_versions, usable_quotes
from marketlake.schemas import BAR_KEY


def reconcile(feed: DataFrame, bars: DataFrame) -> DataFrame:
    """Compare the latest feed version of each bar with the lake.

    Return the bars that are missing from either side or differ in close or volume.
    """

    def select_with_prefix(df: DataFrame, prefix: str) -> DataFrame:
        value_columns = (
            col(name).alias(f"{prefix}_{name}") for name in ("close", "volume")
        )
        return df.select(*BAR_KEY, *value_columns)

    same_close = col("feed_close") == col("bronze_close")
    same_volume = col("feed_volume").eqNullSafe(col("bronze_volume"))
    status = (
        when(col("bronze_close").isNull(), "feed_only")
        .when(col("feed_close").isNull(), "bronze_only")
        .when(~(same_close & same_volume), "differs")
    )
    return (
        select_with_prefix(latest_versions(usable_quotes(feed)), "feed")
        .join(select_with_prefix(bars, "bronze"), BAR_KEY, "full")
        .withColumn("status", status)
        .filter(col("status").isNotNull())
        .select(
            *BAR_KEY,
            "status",
            "feed_close",
            "bronze_close",
            "feed_volume",
            "bronze_volume",
        )
    )


def lateness_by_day(feed: DataFrame) -> DataFrame:
    """Count, per date, the closing bars first fetched after that date, too late for its load."""
    closing_quotes = usable_quotes(feed).filter(is_local_midnight("bar_ts"))
    delay_days = greatest(datediff(local_date(F.min("fetched_at")), "date"), lit(0))
    symbol_count = count("*")
    late_count = count_if(col("delay") > 0)
    return (
        closing_quotes.groupBy(BAR_KEY)
        .agg(delay_days.alias("delay"))
        .groupBy("date")
        .agg(
            symbol_count.alias("symbols"),
            late_count.alias("late_symbols"),
            (late_count / symbol_count).alias("late_share"),
            F.max("delay").alias("max_delay_days"),
        )
    )
