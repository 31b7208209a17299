"""Ingest each trading day's bars from the provider's responses into bronze."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql.functions import col, lit

from marketlake.functions.clock import (
    calendar_days,
    is_on_dates,
    on_or_after,
    on_or_before,
    today,
)
from marketlake.operators.responses import (
    failed_symbols,
    load_totals,
    missing_tickers,
    same_day_bars,
)
from marketlake.operators.sessions import sessions
from marketlake.operators.universe import only_listed
from marketlake.plans.failures import DAILY, record_failures
from marketlake.schemas import BOOLEAN, DATE, LONG, STRING, struct
from marketlake.sources.dated_table import DatePartitionedTable
from marketlake.sources.lake import Lake
from marketlake.sources.landing import Landing
from marketlake.sources.scratch import materialized

log = logging.getLogger(__name__)

MISSING_TICKERS = struct(
    response_id=LONG, ticker=STRING, run_date=DATE, empty_response=BOOLEAN
)


@dataclass(frozen=True)
class IngestReport:
    """Summary counts for one daily load.

    ``succeeded``, ``failed`` and ``total`` count symbol list entries. ``missing`` counts each
    occurrence of a requested ticker missing from a response.
    """

    run_date: date
    traded: bool
    succeeded: int = 0
    failed: int = 0
    total: int = 0
    rows_written: int = 0
    missing: int = 0


def missing_tickers_table(lake: Lake) -> DatePartitionedTable:
    """Return the table of tickers missing from each response, partitioned by trading day."""
    return lake.report_table("missing_tickers", MISSING_TICKERS, "run_date")


def ingest_day(landing: Landing, lake: Lake, as_of: date | None = None) -> IngestReport:
    """Overwrite the bronze partition for ``as_of`` (default today) with bars fetched that day."""
    as_of = as_of or today()
    return ingest_days(landing, lake, as_of, as_of)[0]


def ingest_days(
    landing: Landing, lake: Lake, first: date, last: date
) -> list[IngestReport]:
    """Run the daily loads from ``first`` through ``last`` in one pass; return a report per day.

    Non-trading days and days with no bars are left unchanged. A failed response never aborts the
    load; the affected symbols are recorded in the failures table.
    """
    if first > last:
        raise ValueError(f"the first day, {first}, is after the last, {last}")
    loaded = _load_sessions(landing, lake, first, last)
    reports = [
        loaded.get(day, IngestReport(day, False)) for day in calendar_days(first, last)
    ]
    for report in reports:
        log.info("%s", report)
    return reports


def _load_sessions(
    landing: Landing, lake: Lake, first: date, last: date
) -> dict[date, IngestReport]:
    run_days = (
        sessions(landing.index_bars)
        .filter(col("date").between(first, last))
        .select(col("date").alias("run_date"), lit(True).alias("traded"))
    )
    trading_days = [row.run_date for row in run_days.collect()]
    if not trading_days:
        return {}

    fetched_in_range = on_or_after("fetched_at", first) & on_or_before(
        "fetched_at", last
    )
    responses = landing.quote_responses.filter(fetched_in_range)
    session_bars = same_day_bars(responses).filter(
        is_on_dates("bar_time", trading_days)
    )
    with materialized(only_listed(session_bars, landing.listings)) as bars:
        totals = load_totals(run_days, bars, landing.listings).collect()
        if any(row.rows_written for row in totals):
            lake.store_raw_bars(bars)

    record_failures(
        lake,
        DAILY,
        failed_symbols(responses, landing.listings, trading_days),
        trading_days,
    )
    table = missing_tickers_table(lake)
    table.replace(
        missing_tickers(responses).filter(is_on_dates("run_date", trading_days)),
        trading_days,
    )
    missing_counts = dict.fromkeys(trading_days, 0) | table.sizes(
        table.scan(first, last)
    )
    return {
        row.run_date: IngestReport(**row.asDict(), missing=missing_counts[row.run_date])
        for row in totals
    }
