"""Silver job: clean bronze data and compute indicators, for one day or the full history."""

import logging
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from marketlake.functions.clock import calendar_days, date_literal, date_parts, today
from marketlake.operators.cleaning import bar_date
from marketlake.operators.indicators import (
    add_indicators,
    lookback_indicators,
    shuffle_silver,
)
from marketlake.plans.corrections import corrected_histories
from marketlake.settings import DEFAULT_SILVER_MODE, LOOKBACK_DAYS, SILVER_MODES
from marketlake.sources.dated_table import DAILY_PARTITION_COLUMNS
from marketlake.sources.lake import Lake

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SilverReport:
    """Number of bronze rows read by a run, before cleaning. ``as_of`` is None for a backfill."""

    as_of: date | None
    rows_loaded: int


def run_silver(
    lake: Lake,
    mode: str = DEFAULT_SILVER_MODE,
    as_of: date | None = None,
    bronze: DataFrame | None = None,
) -> SilverReport:
    """Build silver for ``as_of`` in ``daily`` mode, or for all dates in ``backfill`` mode.

    Only partitions that have bars are overwritten. Raw bars come from ``bronze`` if provided,
    otherwise from the lake's bronze layer. Recorded corrections take precedence in both cases.
    """
    if mode not in SILVER_MODES:
        raise ValueError(
            f"unknown mode {mode!r}; choose from {', '.join(SILVER_MODES)}"
        )
    if mode == "daily":
        as_of = as_of or today()
        return build_days(lake, as_of, as_of, bronze=bronze)[0]

    raw_bars = _read_raw_bars_since(date.min, lake, bronze)
    bars = add_indicators(corrected_histories(raw_bars, lake))
    lake.silver.replace(shuffle_silver(bars, lake.silver.gathered))
    report = SilverReport(None, raw_bars.count())
    log.info("%s", report)
    return report


def build_days(
    lake: Lake,
    start: date,
    end: date,
    lookback_days: int = LOOKBACK_DAYS,
    bronze: DataFrame | None = None,
) -> list[SilverReport]:
    """Build silver for ``start`` through ``end`` in one pass, each day with its own lookback.

    200 calendar days contain only about 135 bars, so the daily ``sma_200`` differs from the
    backfill value. Use :func:`marketlake.plans.full_frames.extend_silver` to match the backfill.
    """
    lookback = timedelta(days=lookback_days)
    raw_bars = _read_raw_bars_since(start - lookback, lake, bronze)
    row_counts = lake.silver.sizes(raw_bars)
    if any(start <= day <= end for day in row_counts) or lake.corrections.months():
        bars = corrected_histories(
            raw_bars.filter(bar_date() <= end), lake, start - lookback, end
        )
        bars = lookback_indicators(bars, start, lookback_days)
        lake.silver.replace(shuffle_silver(bars, lake.silver.gathered))

    reports = [
        SilverReport(
            as_of, sum(n for day, n in row_counts.items() if day >= as_of - lookback)
        )
        for as_of in calendar_days(start, end)
    ]
    for report in reports:
        log.info("%s", report)
    return reports


def rows_loaded_by_mode(lake: Lake, as_of: date) -> DataFrame:
    """Count the raw rows each mode reads per daily partition. The lookback has no upper bound."""

    def count_by_partition(mode: str, start: date) -> DataFrame:
        grouped = lake.raw_bars(start).groupBy(
            lit(mode).alias("mode"), *DAILY_PARTITION_COLUMNS
        )
        return grouped.agg(count("*").alias("rows_loaded"))

    cutoff = as_of - timedelta(days=LOOKBACK_DAYS)
    return count_by_partition("backfill", date.min).unionByName(
        count_by_partition("daily", cutoff)
    )


def _read_raw_bars_since(
    start: date, lake: Lake, bronze: DataFrame | None
) -> DataFrame:
    """Read raw bars from ``start`` onward, including the year, month and day partition columns.

    These columns allow lake rows to be counted from Parquet footers alone.
    """
    if bronze is None:
        lake.bronze.recover()
        return lake.raw_bars(start)
    recent_bars = bronze.filter(
        col("bar_time") >= date_literal(start).cast("timestamp_ntz")
    )
    return recent_bars.withColumns(date_parts("bar_time"))
