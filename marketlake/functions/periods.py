"""Named lookback periods that a backfill can request from the provider."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import add_months, lit, trunc, when

# Period lengths, in trading days (dates with bars in the feed) and calendar months respectively.
PERIOD_DATES = {"1d": 1, "5d": 5}
PERIOD_MONTHS = {"1mo": 1, "3mo": 3, "6mo": 6, "1y": 12, "2y": 24, "5y": 60, "10y": 120}
PERIODS = (*PERIOD_DATES, *PERIOD_MONTHS, "ytd", "max")
DEFAULT_PERIOD = "5y"


def validate_period(period: str) -> None:
    """Raise ``ValueError`` unless ``period`` is one of ``PERIODS``."""
    if period not in PERIODS:
        raise ValueError(f"unknown period {period!r}; choose from {', '.join(PERIODS)}")


def calendar_start(period: Column, as_of: Column | date) -> Column:
    """Return the start date of a period ending on ``as_of``, or null if not calendar-based."""
    end = lit(as_of)
    start = when(period == "ytd", trunc(end, "year"))
    for name, months in PERIOD_MONTHS.items():
        start = start.when(period == name, add_months(end, -months))
    return start
