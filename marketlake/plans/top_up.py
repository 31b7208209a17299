"""Recover missing bars in recent bronze partitions from previously fetched responses.

Each response covers five days, but the daily load keeps only the latest. If a symbol's request
fails, the next day's response includes the missing bar and the load discards it. A backfill would
not restore it either, because it skips existing partitions.
"""

import logging
from dataclasses import dataclass
from datetime import date

from marketlake.functions.clock import is_on_dates, on_or_after
from marketlake.operators.changes import find_missing_bars
from marketlake.operators.responses import earlier_day_bars
from marketlake.schemas import RAW_BARS
from marketlake.sources.lake import Lake, to_bronze_names
from marketlake.sources.landing import Landing
from marketlake.sources.scratch import materialized

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TopUpReport:
    """Number of bars appended and the affected dates. Silver is stale from the earliest onward."""

    rows_written: int
    days: list[date]


def top_up(landing: Landing, lake: Lake, fetched_since: date) -> TopUpReport:
    """Append missing bars found in later responses to existing bronze partitions.

    Existing rows are unchanged; each affected partition gains a file that compaction later merges.
    Missing partitions are left to the backfill, which would skip them if partially populated.
    """
    lake.bronze.recover()
    responses = landing.quote_responses.filter(on_or_after("fetched_at", fetched_since))
    with materialized(
        earlier_day_bars(responses, landing.listings, landing.index_bars)
    ) as candidate_bars:
        existing_bars = lake.raw_bars_on(
            *(day for (day,) in candidate_bars.select("date").distinct().collect())
        )
        eligible_bars = candidate_bars.filter(
            is_on_dates("date", lake.bronze.sizes(to_bronze_names(existing_bars)))
        )
        missing_bars = to_bronze_names(
            find_missing_bars(existing_bars, eligible_bars).select(RAW_BARS.names)
        )
        row_counts = lake.bronze.sizes(missing_bars)
        if row_counts:
            lake.bronze.append(missing_bars)
    report = TopUpReport(sum(row_counts.values()), sorted(row_counts))
    log.info("%s", report)
    return report
