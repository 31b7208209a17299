"""Jobs that span bronze and silver: evening refresh, catch-up and lake bootstrap."""

import logging
from dataclasses import dataclass
from datetime import date

from marketlake.functions.clock import calendar_days, today
from marketlake.plans.backfill import BackfillReport, backfill
from marketlake.plans.ingest import IngestReport, ingest_days
from marketlake.plans.silver import SilverReport, build_days, run_silver
from marketlake.sources.lake import Lake
from marketlake.sources.landing import Landing

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshReport:
    """Result of one day's refresh. ``status`` is ``loaded``, or ``skipped`` with no new bars."""

    as_of: date
    status: str
    ingest: IngestReport
    silver: SilverReport


class RefreshError(RuntimeError):
    """Raised when a refresh fails. Names the failed stage and chains the original exception."""


def refresh(landing: Landing, lake: Lake, as_of: date | None = None) -> RefreshReport:
    """Run the evening refresh: load bronze if it is a trading day, then build that day's silver.

    The date is resolved once, so it does not change if the run crosses midnight. Silver is built
    even if nothing was loaded, but not if the load failed.
    """
    as_of = as_of or today()
    return catch_up(landing, lake, as_of, as_of)[0]


def catch_up(
    landing: Landing, lake: Lake, first: date, last: date
) -> list[RefreshReport]:
    """Refresh ``first`` through ``last`` in one batch, with the same result as daily refreshes.

    A day's silver never depends on later days, so all loads run first and each layer is written
    once. Both writes overwrite whole days, so it is safe to rerun after any interruption.
    """
    stage = "bronze"
    try:
        loads = ingest_days(landing, lake, first, last)
        stage = "silver"
        builds = build_days(lake, first, last)
    except Exception as error:
        raise RefreshError(
            f"refresh of {first} to {last} failed in {stage}: {error}"
        ) from error
    log.info("refresh of %s to %s succeeded", first, last)
    return [
        RefreshReport(day, "loaded" if load.rows_written else "skipped", load, build)
        for day, load, build in zip(
            calendar_days(first, last), loads, builds, strict=True
        )
    ]


def bootstrap(
    landing: Landing, lake: Lake, period: str = "max", as_of: date | None = None
) -> tuple[BackfillReport, SilverReport]:
    """Initialize a lake: backfill bronze from the feed, then build all of silver from bronze."""
    return backfill(landing, lake, period, as_of), run_silver(lake, "backfill")
