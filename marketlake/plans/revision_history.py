"""The revision history table, which stores every version of every bar."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketlake.functions.clock import on_or_after
from marketlake.operators.feed import usable_quotes
from marketlake.operators.revisions import VERSIONS, bar_versions
from marketlake.sources.dated_table import (
    MONTHLY_PARTITION_COLUMNS,
    DatePartitionedTable,
)


def revision_table(spark: SparkSession, path: str) -> DatePartitionedTable:
    """Return the revision history table at ``path``, partitioned by bar month."""
    return DatePartitionedTable(spark, path, VERSIONS, levels=MONTHLY_PARTITION_COLUMNS)


def update_revisions(
    table: DatePartitionedTable, feed: DataFrame, fetched_since: date | None = None
) -> None:
    """Build the revision history from the feed, or update it incrementally from ``fetched_since``.

    A new quote can change adjacent versions, so each affected partition is recomputed from the
    feed. The result matches a full rebuild regardless of the order in which quotes arrived.
    """
    quotes = usable_quotes(feed)
    if fetched_since:
        partitions = table.sizes(
            quotes.filter(on_or_after("fetched_at", fetched_since))
        )
        if not partitions:
            return
        quotes = quotes.filter(
            on_or_after("bar_ts", min(partitions))
            & table.partition_column(quotes).isin(*partitions)
        )
    table.replace(bar_versions(quotes))
