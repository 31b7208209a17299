"""Feed health metrics over a one-hour sliding window."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, when, window

from marketlake.functions.clock import local_date
from marketlake.operators.feed import is_usable
from marketlake.schemas import DATE, INSTANT, LONG, struct
from marketlake.streaming.job import StreamJob
from marketlake.streaming.merging import MergeOnReadTable

_COUNT_COLUMNS = ("deliveries", "unusable", "late")
HEALTH_WINDOWS = struct(
    window_start=INSTANT, **dict.fromkeys(_COUNT_COLUMNS, LONG), date=DATE
)


class FeedHealth(StreamJob):
    """Counts total, unusable and late deliveries in one-hour windows sliding every 15 minutes."""

    @cached_property
    def table(self) -> MergeOnReadTable:
        """The counts for each window with at least one delivery."""
        return self._merging_table("health", HEALTH_WINDOWS, _sum_window_counts)

    def prepare(self, stream: DataFrame) -> DataFrame:
        is_late = local_date("fetched_at") > local_date("bar_ts")
        counts_df = stream.select(
            window("fetched_at", "60 minutes", "15 minutes")["start"].alias(
                "window_start"
            ),
            lit(1).alias("deliveries"),
            when(is_usable(), 0).otherwise(1).alias("unusable"),
            when(is_usable() & is_late, 1).otherwise(0).alias("late"),
        )
        return counts_df.withColumn("date", local_date("window_start"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.add(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.table.read().drop("date")


def _sum_window_counts(windows: DataFrame) -> DataFrame:
    return windows.groupBy("window_start", "date").agg(
        *(F.sum(c).alias(c) for c in _COUNT_COLUMNS)
    )
