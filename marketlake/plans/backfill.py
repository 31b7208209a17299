"""Backfill missing bronze partitions from the provider's historical data."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, explode, lit, size, when

from marketlake.functions.clock import (
    is_on_dates,
    local_date,
    on_or_after,
    on_or_before,
    today,
)
from marketlake.functions.periods import DEFAULT_PERIOD
from marketlake.functions.tickers import ticker_to_symbol
from marketlake.operators.feed import as_raw_bars, is_in_period
from marketlake.operators.universe import (
    coverage_by_batch,
    list_entries,
    distinct_listed_symbols,
    only_listed,
)
from marketlake.plans.failures import BACKFILL, record_failures
from marketlake.settings import BACKFILL_BATCH_SIZE
from marketlake.sources.lake import Lake
from marketlake.sources.landing import Landing
from marketlake.sources.scratch import materialized

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BackfillReport:
    """Counts of symbol list entries with and without history, and of dates by load status."""

    succeeded: int
    failed: int
    dates_written: int
    dates_skipped: int
    dates_left: int


def backfill(
    landing: Landing,
    lake: Lake,
    period: str = DEFAULT_PERIOD,
    as_of: date | None = None,
    max_days: int | None = None,
    days_per_commit: int = 250,
) -> BackfillReport:
    """Load the dates missing from bronze for the period ending on ``as_of``.

    Existing partitions are skipped even if incomplete; :mod:`marketlake.plans.top_up` fills those
    gaps. Dates are committed in batches of ``days_per_commit``, oldest first, so an interrupted
    backfill resumes when rerun. ``max_days`` limits the number of dates loaded per run. Listed
    symbols with no bars in the period are recorded in the failures table.
    """
    as_of = as_of or today()
    with materialized(_dates_by_symbol(landing, period, as_of)) as symbol_dates:
        dates = {
            day for (day,) in symbol_dates.select(explode("dates")).distinct().collect()
        }
        has_bars = coalesce(size("dates") > 0, lit(False))
        entries = list_entries(landing.listings)
        batches = coverage_by_batch(
            entries, symbol_dates.filter(has_bars), BACKFILL_BATCH_SIZE
        )
        succeeded, failed = batches.agg(F.sum("returned"), F.sum("failed")).first()
        reason = when(col("dates").isNull(), "absent").otherwise("out_of_range")
        with_reasons = symbol_dates.withColumns(
            {"run_date": lit(as_of), "reason": reason}
        )
        record_failures(lake, BACKFILL, with_reasons.filter(~has_bars), [as_of])

    lake.bronze.recover()
    missing_dates = sorted(dates - lake.bronze.stored_days())
    dates_to_load = missing_dates[:max_days]
    for start in range(0, len(dates_to_load), days_per_commit):
        _load_days(landing, lake, dates_to_load[start : start + days_per_commit])

    report = BackfillReport(
        succeeded=succeeded or 0,
        failed=failed or 0,
        dates_written=len(dates_to_load),
        dates_skipped=len(dates) - len(missing_dates),
        dates_left=len(missing_dates) - len(dates_to_load),
    )
    log.info("%s", report)
    return report


def _dates_by_symbol(landing: Landing, period: str, as_of: date) -> DataFrame:
    """Return each listed symbol's ``dates`` in the period, or null if it is not in the feed."""
    feed = landing.quote_feed
    date_in_period = when(is_in_period(feed, period, as_of), local_date("bar_ts"))
    by_symbol = feed.groupBy(ticker_to_symbol("ticker").alias("symbol"))
    dates = by_symbol.agg(collect_set(date_in_period).alias("dates"))
    return distinct_listed_symbols(landing.listings).join(dates, "symbol", "left")


def _load_days(landing: Landing, lake: Lake, days: list[date]) -> None:
    in_range = on_or_after("bar_ts", days[0]) & on_or_before("bar_ts", days[-1])
    bars = as_raw_bars(landing.quote_feed.filter(in_range)).filter(
        is_on_dates("bar_time", days)
    )
    lake.store_raw_bars(only_listed(bars, landing.listings))
