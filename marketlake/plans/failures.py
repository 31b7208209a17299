"""Report tables of the listed symbols that failed to load."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame

from marketlake.schemas import DATE, STRING, struct
from marketlake.sources.dated_table import DatePartitionedTable
from marketlake.sources.lake import Lake

DAILY, BACKFILL = "daily", "backfill"
FAILED_SYMBOLS = struct(run_date=DATE, symbol=STRING, reason=STRING)


def failures_table(lake: Lake, job: str) -> DatePartitionedTable:
    """Return the table of failed symbols for the ``daily`` or ``backfill`` job."""
    return lake.report_table(f"failed_symbols/{job}", FAILED_SYMBOLS, "run_date")


def record_failures(
    lake: Lake, job: str, failed: DataFrame, run_dates: Collection[date]
) -> None:
    """Overwrite a job's failed symbols for ``run_dates``, clearing dates with no failures."""
    failures_table(lake, job).replace(failed.select(FAILED_SYMBOLS.names), run_dates)
