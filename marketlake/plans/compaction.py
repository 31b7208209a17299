"""Compact bronze partitions that have multiple files or inconsistently padded paths."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    isnan,
    make_date,
    regexp_replace,
)

from marketlake.functions.lake_keys import padded_partition_path
from marketlake.sources.dated_table import DAILY_PARTITION_COLUMNS
from marketlake.sources.lake import BronzeTable, Lake

log = logging.getLogger(__name__)


def compact_bronze(lake: Lake) -> list[date]:
    """Rewrite each fragmented partition as one file at its zero-padded path; return the dates.

    No cleaning is applied: every row keeps its partition date and all columns of its source file.
    An interrupted compaction is completed by the next run. This is a no-op on a compacted lake.
    """
    lake.bronze.recover()
    days = _find_fragmented_days(lake.bronze)
    if days:
        table = lake.bronze.with_columns(lake.bronze.stored_columns(days))
        table.rewrite(table.read_partitions(days))
    log.info("compacted %d days", len(days))
    return days


def day_inventory(lake: Lake) -> DataFrame:
    """Return each bronze partition's ``folder`` and its file, bar, symbol and null-close counts."""
    row_stats = (
        lake.raw_bars()
        .groupBy(make_date(*DAILY_PARTITION_COLUMNS).alias("date"))
        .agg(
            count("*").alias("bars"),
            count_distinct("symbol").alias("symbols"),
            count_if(col("close").isNull() | isnan("close")).alias("null_closes"),
        )
    )
    return _day_files(lake.bronze).drop("misplaced").join(row_stats, "date")


def _day_files(bronze: BronzeTable) -> DataFrame:
    folder = regexp_replace("object_key", "/[^/]*$", "")
    return (
        bronze.files()
        .groupBy("date")
        .agg(
            F.min(folder).alias("folder"),
            count("*").cast("int").alias("files"),
            bool_or(folder != padded_partition_path("date")).alias("misplaced"),
        )
    )


def _find_fragmented_days(bronze: BronzeTable) -> list[date]:
    """Return the dates with multiple files or a file outside the zero-padded partition path."""
    return sorted(
        row.date
        for row in _day_files(bronze).filter("files > 1 OR misplaced").collect()
    )
