"""The provider's long-format feed, where a bar may be delivered, polled and revised many times."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    col,
    desc,
    explode,
    lit,
    struct,
    when,
)

from marketlake.functions.clock import (
    date_literal,
    local_date,
    local_time,
    on_or_after,
    on_or_before,
)
from marketlake.functions.numbers import nan_to_null
from marketlake.functions.periods import (
    PERIOD_DATES,
    PERIODS,
    calendar_start,
    validate_period,
)
from marketlake.functions.tickers import is_exchange_ticker, ticker_to_symbol
from marketlake.operators.cleaning import has_close
from marketlake.operators.universe import only_listed
from marketlake.schemas import BAR_KEY, PRICES, VALUES


def is_usable() -> Column:
    """Check that a feed row has a ticker on this exchange, a timestamp and a close. Never null."""
    is_complete = col("ticker").isNotNull() & col("bar_ts").isNotNull() & has_close()
    return is_complete & is_exchange_ticker("ticker")


def usable_quotes(feed: DataFrame) -> DataFrame:
    """Keep the usable feed rows and add each bar's ``symbol`` and ``date``."""
    return feed.filter(is_usable()).withColumns(
        {"symbol": ticker_to_symbol("ticker"), "date": local_date("bar_ts")}
    )


def latest_versions(quotes: DataFrame) -> DataFrame:
    """Return the latest version of each bar by ``fetched_at``, then highest ``quote_id``."""
    latest = F.max(struct("fetched_at", "quote_id", *VALUES)).alias("latest")
    columns = [f"latest.{name}" for name in (*VALUES, "quote_id", "fetched_at")]
    return quotes.groupBy(BAR_KEY).agg(latest).select("date", "symbol", *columns)


def late_corrections(feed: DataFrame, fetched_since: date) -> DataFrame:
    """Return each bar's latest late-arriving version fetched on or after ``fetched_since``.

    A version is late if it was fetched after the bar's date, when that date was already loaded.
    """
    quotes = usable_quotes(feed.filter(on_or_after("fetched_at", fetched_since)))
    return latest_versions(quotes.filter(local_date("fetched_at") > col("date")))


def period_start_dates(
    feed: DataFrame, periods: tuple[str, ...], as_of: date
) -> dict[str, Column]:
    """Return the start date of each period ending on ``as_of``.

    ``1d`` and ``5d`` count dates on which the feed has at least one bar, not calendar days.
    """
    for period in periods:
        validate_period(period)
    num_dates = max(PERIOD_DATES.get(period, 0) for period in periods)
    recent_dates = _last_dates(feed, as_of, num_dates) if num_dates else []

    def get_start_date(period: str) -> Column:
        if period in PERIOD_DATES:
            return lit(min(recent_dates[: PERIOD_DATES[period]], default=as_of))
        return (
            date_literal(date.min)
            if period == "max"
            else calendar_start(lit(period), as_of)
        )

    return {period: get_start_date(period) for period in periods}


def is_in_period(feed: DataFrame, period: str, as_of: date) -> Column:
    """Check that a feed row's bar falls within the period ending on ``as_of``."""
    start = period_start_dates(feed, (period,), as_of)[period]
    return on_or_after("bar_ts", start) & on_or_before("bar_ts", as_of)


def deliveries_in_period(feed: DataFrame, period: str, as_of: date) -> DataFrame:
    """Return this exchange's feed rows in the period ending on ``as_of``, as raw bars."""
    return as_raw_bars(feed.filter(is_in_period(feed, period, as_of)))


def as_raw_bars(feed: DataFrame) -> DataFrame:
    """Convert this exchange's feed rows to raw bars."""
    return feed.filter(is_exchange_ticker("ticker")).select(
        local_time("bar_ts").alias("bar_time"),
        ticker_to_symbol("ticker").alias("symbol"),
        *(nan_to_null(price).alias(price) for price in PRICES),
        "volume",
    )


def history_bars(
    feed: DataFrame, listings: DataFrame, period: str, as_of: date
) -> DataFrame:
    """Return the raw bars to backfill: the period's feed rows for listed symbols."""
    return only_listed(deliveries_in_period(feed, period, as_of), listings)


def history_by_period(
    feed: DataFrame,
    listings: DataFrame,
    as_of: date,
    periods: tuple[str, ...] = PERIODS,
) -> DataFrame:
    """Return the row count, date count and date range for each period and listed symbol.

    Periods are nested, so rows are aggregated once per interval between consecutive start dates,
    then rolled up into every period that covers the interval.
    """
    starts = period_start_dates(feed, periods, as_of)
    interval_start = array_max(
        array(*(when(col("date") >= day, day) for day in starts.values()))
    )
    interval_stats = (
        feed.filter(on_or_before("bar_ts", as_of))
        .groupBy("ticker", local_date("bar_ts").alias("date"))
        .agg(F.count("*").alias("feed_rows"))
        .groupBy("ticker", interval_start.alias("stretch"))
        .agg(
            F.sum("feed_rows").alias("feed_rows"),
            F.count("*").alias("dates"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    matching_periods = array(
        *(when(col("stretch") >= day, name) for name, day in starts.items())
    )
    return (
        only_listed(
            interval_stats.withColumn("symbol", ticker_to_symbol("ticker")), listings
        )
        .withColumn("period", explode(array_compact(matching_periods)))
        .groupBy("period", "symbol")
        .agg(
            F.sum("feed_rows").alias("feed_rows"),
            F.sum("dates").alias("dates"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )


def _last_dates(feed: DataFrame, as_of: date, count: int) -> list[date]:
    dates = feed.filter(on_or_before("bar_ts", as_of)).select(
        local_date("bar_ts").alias("date")
    )
    return [row.date for row in dates.distinct().orderBy(desc("date")).take(count)]
